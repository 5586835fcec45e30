"""Reports on how the filters' standalone decisions combine to determine an ad's route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.matches import filter_id, pieces, route, strictness
from rulegauge.operators.events import select_filter_triggers, mark_ever_rejected
from rulegauge.operators.matches import decode_matches, explode_filters
from rulegauge.vocabulary import FILTER_KEY


def combined_decision_consistency(decisions: DataFrame) -> DataFrame:
    """Count triggers by their recorded decision and the strictest one among their matches.

    `piped_triggers` counts triggers with a pipe delimiter inside a rule body, which causes the
    standalone decision to be parsed incorrectly.
    """
    strictest_decision = route(F.array_max(F.transform("match_list", strictness)))
    expected_decision = F.when(F.isnull("match_list"), "unknown").otherwise(
        strictest_decision
    )
    has_pipe_in_body = F.exists(
        "match_list", lambda match: F.array_size(pieces(match)) > 4
    )
    return (
        decode_matches(select_filter_triggers(decisions))
        .groupBy(
            "site_code", expected_decision.alias("expected_decision"), "filter_decision"
        )
        .agg(
            F.count("*").alias("trigger_count"),
            F.count_if(has_pipe_in_body).alias("piped_triggers"),
        )
        .withColumn(
            "agrees", F.col("expected_decision").eqNullSafe(F.col("filter_decision"))
        )
    )


def filter_retirement_impact(decisions: DataFrame) -> DataFrame:
    """Simulate how each filter's triggers would have been routed with only that filter disabled.

    Only the filter with the strictest match can change the route, so each match list is scanned
    twice in total instead of once per filter.
    """
    strictness_levels = F.transform(
        "match_list",
        lambda match: F.struct(
            strictness(match).alias("level"), filter_id(match).alias("id")
        ),
    )
    strictest = F.col("strictest")
    other_matches = F.filter("levels", lambda match: match["id"] != strictest["id"])
    triggers = (
        decode_matches(select_filter_triggers(decisions).dropna(subset="site_code"))
        .withColumn("levels", strictness_levels)
        .withColumn("strictest", F.array_max("levels"))
        .withColumn("runner_up", F.array_max(other_matches))
    )
    is_strictest_filter = F.col("filter_id") == strictest["id"]
    strictest_remaining = F.when(is_strictest_filter, F.col("runner_up")).otherwise(
        strictest
    )
    routes = {
        "route_with": route(strictest["level"]),
        "route_without": route(strictest_remaining["level"]),
    }
    per_ad = (
        explode_filters(triggers)
        .withColumns(routes)
        .groupBy(*FILTER_KEY, *routes, "ad_id")
        .count()
    )
    return (
        mark_ever_rejected(per_ad, decisions)
        .groupBy(*FILTER_KEY, *routes)
        .agg(
            F.sum("count").alias("trigger_count"),
            F.count_if("rejected").alias("rejected_ads"),
        )
    )
