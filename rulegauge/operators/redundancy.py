"""Compute redundancy scores by comparing filter hits with same-day rejections and other detectors.

Partition days are scored independently, so `partition_day` is part of every key and the same query
plan works for a single day or the full history.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.days import (
    ALL_DAYS,
    DateRange,
    day_partition_columns,
    partition_day,
)
from rulegauge.functions.payloads import (
    CORRECTED_SLOTS,
    SLOTS,
    decode_list,
    embedded_list,
)
from rulegauge.operators.events import is_from_filters, rejections, select_scorer_flags
from rulegauge.operators.matches import explode_matches, parse_match_fields
from rulegauge.options import DEFAULT_OPTIONS, LoadOptions
from rulegauge.sources.schemas import FILTER_REDUNDANCY_SCHEMA
from rulegauge.vocabulary import AD_KEY, MATCH_FIELDS, NO_OTHER_RULES, SCORER_SOURCE

AD_DAY_KEY = [*AD_KEY, "partition_day"]

_FLAG_COLUMNS = [
    "filter_detection",
    "filter_detection_only",
    "filter_fp",
    "filter_fp_only",
]
COUNT_COLUMNS = ["hit_count", *_FLAG_COLUMNS]


def add_other_rule_flag(verdicts: DataFrame) -> DataFrame:
    """Add `other_rule`: whether `rules_json` references anything other than the filters.

    The check compares the raw JSON string, so `[ ]` counts as referencing another rule.
    """
    has_other_rule = ~F.col("rules_json").isin(*NO_OTHER_RULES)
    return verdicts.withColumn("other_rule", F.coalesce(has_other_rule, F.lit(False)))


def add_verdict_origin(verdicts: DataFrame) -> DataFrame:
    """Add `origin`: 'own' for direct filter verdicts, 'embedded' for those from other detectors.

    Also adds `co_detected`: whether another detector contributed to the verdict. Verdicts with a
    null source have neither origin and are dropped.
    """
    is_direct = is_from_filters()
    is_from_scorer = F.col("source") == SCORER_SOURCE
    return add_other_rule_flag(verdicts.where(F.isnotnull("source"))).withColumns(
        {
            "partition_day": partition_day(),
            "origin": F.when(is_direct, "own").otherwise("embedded"),
            "co_detected": F.when(is_direct, F.col("other_rule")).otherwise(
                is_from_scorer
            ),
        }
    )


def decode_verdicts(
    verdicts: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Decode each verdict's `match_list` according to its origin, in a single scan of the log."""
    slots = CORRECTED_SLOTS if options.mend_first_slot else SLOTS
    direct_matches = decode_list(F.col("matches_json"))
    embedded_matches = embedded_list(F.col("other_verdicts_json"), slots)
    match_list = (
        F.when(is_from_filters(), direct_matches)
        .otherwise(embedded_matches)
        .alias("match_list")
    )
    return add_verdict_origin(verdicts).select(
        *AD_DAY_KEY, "origin", match_list, "co_detected"
    )


def deduplicate_verdicts(decoded_df: DataFrame) -> DataFrame:
    """Deduplicate by ad, day, origin and match list, setting `co_detected` if any duplicate has it.

    This sets the grain at which hits are counted, and pre-aggregates hot ads before the shuffle.
    """
    groups = decoded_df.groupBy(*AD_DAY_KEY, "origin", "match_list")
    return groups.agg(F.max("co_detected").alias("co_detected"))


def get_filter_verdicts(
    verdicts: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return deduplicated direct and embedded verdicts. A match list found in both counts twice."""
    return deduplicate_verdicts(decode_verdicts(verdicts, options))


def get_direct_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the deduplicated verdicts emitted directly by the filters."""
    return get_filter_verdicts(verdicts.where(is_from_filters()))


def get_embedded_verdicts(
    verdicts: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the deduplicated filter verdicts embedded in other detectors' verdicts."""
    return get_filter_verdicts(verdicts.where(~is_from_filters()), options)


def explode_verdict_hits(deduplicated_df: DataFrame) -> DataFrame:
    """Explode deduplicated verdicts to one row per match, with the parsed match fields."""
    return parse_match_fields(explode_matches(deduplicated_df)).drop(
        "match_list", "match_index", "match_text"
    )


def rejected_ads(decisions: DataFrame) -> DataFrame:
    """Return the distinct ads rejected on each day, used as ground truth for the scores."""
    return rejections(decisions).distinct()


def get_scorer_flagged_ads(verdicts: DataFrame) -> DataFrame:
    """Return the distinct ads flagged by the scorer on each day."""
    return select_scorer_flags(verdicts).distinct()


def add_ad_membership_flags(df: DataFrame, **ad_sets: DataFrame) -> DataFrame:
    """Add a boolean column per named ad set: whether the set contains the row's ad and day.

    The sets are unioned first, so the wide input is joined once regardless of the number of sets.
    """
    labelled_sets = (
        ads.select(*AD_DAY_KEY, F.lit(name).alias("set"))
        for name, ads in ad_sets.items()
    )
    membership_aggs = (F.max(F.col("set") == name).alias(name) for name in ad_sets)
    membership_df = (
        reduce(DataFrame.unionByName, labelled_sets)
        .groupBy(AD_DAY_KEY)
        .agg(*membership_aggs)
    )
    return skew_safe_lookup(df, membership_df, AD_DAY_KEY).fillna(
        False, subset=list(ad_sets)
    )


def classify_hits(
    flagged_df: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add the four 0/1 flags summed into the scores, from `rejected`, `scored` and `co_detected`.

    A hit with a null ad id is neither a true positive nor a false positive.
    """
    rejected = F.col("rejected")
    scored = F.col("scored")
    is_false_positive = F.col("ad_id").isNotNull() & ~rejected
    flags = {
        "filter_detection": rejected,
        "filter_detection_only": rejected & ~scored & ~F.col("co_detected"),
        "filter_fp": is_false_positive,
        "filter_fp_only": (
            is_false_positive & ~scored
            if options.mend_shared_false_positives
            else is_false_positive
        ),
    }
    return flagged_df.withColumns(
        {name: flag.cast("int") for name, flag in flags.items()}
    )


def classify_verdicts(
    verdicts: DataFrame, decisions: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return deduplicated verdicts with classification flags that apply to all their matches."""
    flagged_df = add_ad_membership_flags(
        get_filter_verdicts(verdicts, options),
        rejected=rejections(decisions),
        scored=select_scorer_flags(verdicts),
    )
    return classify_hits(flagged_df, options)


def aggregate_match_counts(classified_df: DataFrame, weight: Column) -> DataFrame:
    """Sum the weighted hits and flags of classified verdicts per site, day and match text."""
    flag_sums = (F.sum(weight * F.col(name)).alias(name) for name in _FLAG_COLUMNS)
    match_groups = explode_matches(classified_df).groupBy(
        "site_code", "partition_day", "match_text"
    )
    return match_groups.agg(F.sum(weight).alias("hit_count"), *flag_sums)


def filter_scorecard(classified_df: DataFrame) -> DataFrame:
    """Aggregate classified verdicts into scores and `hit_count` per site, match fields and day.

    Matches are pre-aggregated by text, so that each distinct text is parsed only once.
    """
    return build_scorecard(aggregate_match_counts(classified_df, F.lit(1)))


def build_scorecard(match_counts: DataFrame) -> DataFrame:
    """Build the scorecard from the output of `aggregate_match_counts`."""
    filter_groups = parse_match_fields(match_counts).groupBy(
        "site_code", "partition_day", *MATCH_FIELDS
    )
    return filter_groups.agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    ).select(
        "site_code",
        *MATCH_FIELDS,
        "hit_count",
        "filter_detection",
        "filter_detection_only",
        (F.col("filter_fp") / F.col("hit_count")).alias("avg_filter_false_positive"),
        F.col("filter_fp_only").alias("filter_false_positive_only"),
        *(
            value.alias(name)
            for name, value in day_partition_columns(F.col("partition_day")).items()
        ),
    )


def to_redundancy_schema(scorecard: DataFrame) -> DataFrame:
    """Select and cast scorecard columns to match the redundancy table schema."""
    return scorecard.select(
        [F.col(field.name).cast(field.dataType) for field in FILTER_REDUNDANCY_SCHEMA]
    )


def filter_redundancy(
    verdicts: DataFrame,
    decisions: DataFrame,
    days: DateRange = ALL_DAYS,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the redundancy table rows for `days`."""
    partition_filter = days.partitions()
    classified_df = classify_verdicts(
        verdicts.where(partition_filter), decisions.where(partition_filter), options
    )
    return to_redundancy_schema(filter_scorecard(classified_df))


def coverage_percent(detections: Column, exclusive_detections: Column) -> Column:
    """Return the percentage of true positives shared with another detector.

    The result is null when there are no true positives.
    """
    return F.try_divide(100.0 * (detections - exclusive_detections), detections)


def add_filter_coverage(scores: DataFrame) -> DataFrame:
    """Add `coverage`. A filter near 100 could be removed with almost no loss of true positives."""
    coverage = coverage_percent(
        F.col("filter_detection"), F.col("filter_detection_only")
    )
    return scores.withColumn("coverage", coverage)


def add_filter_precision(scores: DataFrame) -> DataFrame:
    """Add `precision_pct`, the percentage of hits that were not false positives."""
    return scores.withColumn(
        "precision_pct", 100 - 100 * F.col("avg_filter_false_positive")
    )
