"""Parse JSON match lists and explode them to one row per match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.matches import (
    extract_match_fields,
    distinct_filter_ids,
    pieces,
)
from rulegauge.functions.payloads import SLOTS, Slot, decode_list, embedded_list


def decode_matches(df: DataFrame) -> DataFrame:
    """Replace `matches_json` with `match_list`, which is null if the input is not a JSON array."""
    return df.withColumn("match_list", decode_list(F.col("matches_json"))).drop(
        "matches_json"
    )


def extract_embedded_matches(
    verdicts: DataFrame, slots: Sequence[Slot] = SLOTS
) -> DataFrame:
    """Replace `other_verdicts_json` with the `match_list` of its embedded filter verdict."""
    decoded_df = verdicts.withColumn(
        "match_list", embedded_list(F.col("other_verdicts_json"), slots)
    )
    return decoded_df.drop("other_verdicts_json")


def explode_matches(df: DataFrame) -> DataFrame:
    """Explode `match_list` into `match_text` and a 1-based `match_index`.

    Duplicate and null elements are kept. A null or empty list produces no rows.
    """
    # With a bare column, Spark would infer a non-empty filter and parse the JSON again for it.
    elements = F.posexplode(F.coalesce("match_list", F.array())).alias(
        "match_index", "match_text"
    )
    return df.select("*", elements).withColumn("match_index", F.col("match_index") + 1)


def parse_match_fields(df: DataFrame) -> DataFrame:
    """Parse `match_text` and add its four fields as columns."""
    split_df = df.withColumn("_pieces", pieces(F.col("match_text")))
    return split_df.withColumns(extract_match_fields(F.col("_pieces"))).drop("_pieces")


def explode_filters(df: DataFrame) -> DataFrame:
    """Explode `match_list` to one row per distinct `filter_id`."""
    return df.withColumn(
        "filter_id", F.explode(distinct_filter_ids(F.col("match_list")))
    )
