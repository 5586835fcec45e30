"""Predict the probability that a queued ad is rejected, given the filters that fired on it.

The model has two parts. A target-encoding table holds review and rejection counts for every
observed signal, regardless of cardinality, and is joined to the triggers. A small logistic
regression then combines each trigger's smoothed reject rates.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.matches import distinct_filter_ids
from rulegauge.operators.events import ended_in
from rulegauge.session import materialize

# Probabilities are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-6

# Pseudocount added to each outcome when smoothing a signal's reject rate.
_PRIOR_REVIEWS = 2

_SIGNAL_TYPES = ("queue", "site", "filter", "site filter")
_SIGNAL_KEY = ["kind", "value"]


def _build_signals() -> Column:
    """Build a trigger's signals: its queue, its site, and its filters both globally and per site.

    Filter versions are excluded so that a new version does not reset the filter's statistics.
    """
    filters = distinct_filter_ids(F.col("match_list"))
    site = F.col("site_code")

    def make_signal(kind: str, *values: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.concat_ws("|", *values).alias("value")
        )

    return F.concat(
        F.array(
            make_signal("queue", F.col("filter_decision")), make_signal("site", site)
        ),
        F.transform(filters, lambda id_: make_signal("filter", id_)),
        F.transform(filters, lambda id_: make_signal("site filter", site, id_)),
    )


def _with_features(
    cases: DataFrame, counts: DataFrame, leave_one_out: bool = False
) -> DataFrame:
    """Add `features` to distinct cases: log signal count, and mean and max log odds per kind.

    Use `leave_one_out` in training to exclude a case's own review from its filters' counts.
    Otherwise target leakage would make rare filters look like perfect predictors.
    """
    rejected = F.zeroifnull("rejected")
    passed = F.zeroifnull(F.col("reviews") - F.col("rejected"))
    if leave_one_out:
        is_filter = F.col("kind").endswith("filter").cast("int")
        rejected = rejected - is_filter * F.col("label")
        passed = passed - is_filter * (1 - F.col("label"))
    log_odds = F.log((rejected + _PRIOR_REVIEWS) / (passed + _PRIOR_REVIEWS))
    agg_exprs = (
        F.zeroifnull(agg_func(F.when(F.col("kind") == kind, log_odds)))
        for kind in _SIGNAL_TYPES
        for agg_func in (F.avg, F.max)
    )
    return (
        skew_safe_lookup(
            cases.select("*", F.inline("signals")).drop("signals"), counts, _SIGNAL_KEY
        )
        .groupBy(*cases.drop("signals").columns)
        .agg(F.array(F.log(F.count("*")), *agg_exprs).alias("features"))
    )


def train_rejection_model(
    reviews: DataFrame, model_path: str, prior_stddev: float = 0.6
) -> None:
    """Fit the model to `reviews` and save it to `model_path`, which must not already exist.

    The weights of the standardised features have a normal prior with standard deviation
    `prior_stddev`. Reviews with the same signals and outcome are merged into one weighted case.
    """
    spark = reviews.sparkSession
    cases = materialize(
        reviews.groupBy(
            _build_signals().alias("signals"),
            ended_in("reject").cast("long").alias("label"),
        )
        .agg(F.count("*").alias("weight"))
        .withColumn("case", F.monotonically_increasing_id())
    )
    cases.select("*", F.inline("signals")).groupBy(_SIGNAL_KEY).agg(
        F.sum("weight").alias("reviews"),
        F.sum(F.col("weight") * F.col("label")).alias("rejected"),
    ).write.parquet(f"{model_path}/signals")
    examples = _with_features(
        cases, spark.read.parquet(f"{model_path}/signals"), leave_one_out=True
    )

    # One synthetic example per class keeps the fit defined when there are few or no reviews.
    zero_features = F.array_repeat(F.lit(0.0), 2 * len(_SIGNAL_TYPES) + 1)
    synthetic_examples = spark.range(2, numPartitions=1).select(
        "id", F.lit(1), zero_features
    )
    examples = materialize(examples.drop("case").union(synthetic_examples))
    (total_weight,) = examples.agg(F.sum("weight")).first()
    l2_penalty = 1 / (total_weight * prior_stddev**2)
    regression = LogisticRegression(weightCol="weight", regParam=l2_penalty, tol=1e-4)
    model = regression.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    model.save(f"{model_path}/regression")


def score_triggers(triggers: DataFrame, model_path: str) -> DataFrame:
    """Add `reject_probability` using the model saved at `model_path`.

    `triggers` needs `site_code`, `filter_decision` and `match_list`. Unseen filters get even odds.
    """
    with_signals = triggers.withColumn("signals", _build_signals()).withColumn(
        "case", F.xxhash64("signals")
    )
    counts = triggers.sparkSession.read.parquet(f"{model_path}/signals")
    cases = _with_features(with_signals.select("case", "signals").distinct(), counts)
    scored = LogisticRegressionModel.load(f"{model_path}/regression").transform(
        cases.withColumn("features", array_to_vector(F.col("features")))
    )
    probability = vector_to_array("probability")[1]
    clipped = F.greatest(
        F.lit(_PROBABILITY_EPSILON),
        F.least(probability, F.lit(1 - _PROBABILITY_EPSILON)),
    )
    predictions = scored.select("case", clipped.alias("reject_probability"))
    return skew_safe_lookup(with_signals, predictions, ["case"]).select(
        *triggers.columns, "reject_probability"
    )
