"""Audit match lists for malformed texts, missed embedded lists and mismatches between logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.days import partition_day
from rulegauge.functions.matches import full_body, pieces
from rulegauge.functions.payloads import SLOTS, embedded_list_lengths
from rulegauge.operators.events import has_ad, is_from_filters, count_match_texts
from rulegauge.operators.matches import (
    decode_matches,
    explode_filters,
    parse_match_fields,
)
from rulegauge.vocabulary import FILTER_KEY, MATCHES_KEY, MISSPELT_MATCHES_KEY


def match_format_audit(decisions: DataFrame) -> DataFrame:
    """Report match texts without exactly four fields, recovering values split by unescaped pipes."""
    fields = pieces(F.col("match_text"))
    has_extra_fields = F.array_size(fields) > 4
    has_missing_fields = F.array_size(fields) < 4
    problem = (
        F.when(fields.isNull(), "null")
        .when(has_missing_fields, "short")
        .when(has_extra_fields, "piped")
    )
    audited = parse_match_fields(count_match_texts(decisions)).select(
        "site_code",
        "match_text",
        problem.alias("problem"),
        "filter_id",
        "filter_version",
        F.when(has_extra_fields, full_body(fields)).alias("full_body"),
        F.when(has_extra_fields, F.element_at(fields, -1)).alias(
            "true_default_decision"
        ),
        "occurrences",
    )
    return audited.dropna(subset="problem")


def _match_key_entries(lengths: Column, slot: Column) -> Column:
    """Return an array of the match keys in one embedded verdict, each with its list length."""

    def build_entry(key: str) -> Column:
        is_readable = slot.isin([position for position, name in SLOTS if name == key])
        entry = F.struct(
            slot.alias("slot"),
            F.lit(key).alias("key_name"),
            lengths[key].alias("length"),
            is_readable.alias("readable"),
        )
        return F.when(lengths[key].isNotNull(), entry)

    return F.array_compact(
        F.array(build_entry(MATCHES_KEY), build_entry(MISSPELT_MATCHES_KEY))
    )


def audit_embedded_slots(verdicts: DataFrame) -> DataFrame:
    """Count the embedded matches present and those read, per source, slot and key spelling."""
    lengths = embedded_list_lengths(
        F.col("other_verdicts_json"), [MATCHES_KEY, MISSPELT_MATCHES_KEY]
    )
    entries = F.flatten(F.transform(lengths, _match_key_entries))
    verdict_entries = verdicts.where(~is_from_filters()).select(
        "source", entries.alias("entries")
    )
    first_readable = F.get(F.filter("entries", lambda entry: entry.readable), 0)
    exploded_entries = verdict_entries.select(
        "source",
        first_readable.slot.alias("slot_read"),
        F.inline(F.coalesce("entries", F.array())),
    )
    is_selected = F.col("readable") & (F.col("slot") == F.col("slot_read"))
    return exploded_entries.groupBy("source", "slot", "key_name").agg(
        F.count("*").alias("entries"),
        F.sum("length").alias("match_count"),
        F.sum(F.when(is_selected, F.col("length")).otherwise(0)).alias("matches_read"),
    )


def reconcile_triggers_verdicts(decisions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count the ads that appear in both logs or in only one, per day and filter."""

    def extract_filter_matches(log_df: DataFrame, is_trigger: bool) -> DataFrame:
        matches = explode_filters(
            decode_matches(log_df.where(is_from_filters() & has_ad()))
        )
        return matches.select(
            partition_day().alias("partition_day"),
            *FILTER_KEY,
            "ad_id",
            F.lit(is_trigger).alias("is_trigger"),
        )

    ad_flags = (
        extract_filter_matches(decisions, True)
        .unionByName(extract_filter_matches(verdicts, False))
        .groupBy("partition_day", *FILTER_KEY, "ad_id")
        .agg(
            F.max("is_trigger").alias("triggered"),
            F.max(~F.col("is_trigger")).alias("judged"),
        )
    )
    return ad_flags.groupBy("partition_day", *FILTER_KEY).agg(
        F.count_if(F.col("triggered") & F.col("judged")).alias("in_both"),
        F.count_if(~F.col("judged")).alias("only_triggers"),
        F.count_if(~F.col("triggered")).alias("only_verdicts"),
    )
