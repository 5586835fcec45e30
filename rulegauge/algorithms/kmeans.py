"""Lloyd's k-means with multiple given initialisations, all fitted in the same passes over the data."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = list[list[float]]


def _nearest(point: Column, centres: Column) -> Column:
    def score_centre(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("scatter"), index.alias("cluster"))

    return F.array_min(F.transform(centres, score_centre))


def nearest_centre(point: Column, centres: Centres) -> Column:
    """Return the nearest centre's index (`cluster`) and the squared distance to it (`scatter`)."""
    return _nearest(
        point, F.from_json(F.lit(json.dumps(centres)), "array<array<double>>")
    )


def fit_best_centres(
    points: DataFrame, centre_sets: list[Centres], max_iterations: int = 100
) -> Centres:
    """Fit each initialisation on `point` and return the lowest-inertia fit with no empty cluster."""
    coordinate_means = [
        F.avg(F.col("point")[axis]) for axis in range(len(centre_sets[0][0]))
    ]
    aggregates = F.array(*coordinate_means), F.sum("nearest.scatter")
    assignments = F.transform(
        "starts", lambda centres: _nearest(F.col("point"), centres)
    )
    for _ in range(max_iterations):
        current_centres = F.from_json(
            F.lit(json.dumps(centre_sets)), "array<array<array<double>>>"
        )
        clusters = (
            points.withColumn("starts", current_centres)
            .select("point", F.posexplode(assignments).alias("start", "nearest"))
            .groupBy("start", "nearest.cluster")
            .agg(*aggregates)
        )
        centre_sets, inertias, max_shift = (
            [list(centres) for centres in centre_sets],
            [[] for _ in centre_sets],
            0.0,
        )
        for run, cluster, mean, inertia in clusters.collect():
            max_shift = max(
                max_shift,
                *(abs(a - b) for a, b in zip(mean, centre_sets[run][cluster]))
            )
            centre_sets[run][cluster] = mean
            inertias[run].append(inertia)
        if max_shift < 1e-12:
            break
    fits = zip(inertias, centre_sets)
    valid_fits = [
        (sum(inertia), centres)
        for inertia, centres in fits
        if len(inertia) == len(centres)
    ]
    if not valid_fits:
        raise RuntimeError("Every start of k-means left a cluster empty.")
    return min(valid_fits)[1]
