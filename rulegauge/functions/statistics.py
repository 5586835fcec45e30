"""Statistical functions for count columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so counts in the billions multiply exactly, without overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval, without continuity correction."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    denominator = trials + z * z
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator)
    upper = F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator)
    return lower, upper


def two_proportion_z(
    hits_a: Column, trials_a: Column, hits_b: Column, trials_b: Column
) -> Column:
    """Return the pooled z-score of rate A versus rate B, or null if the pooled rate is 0 or 1."""
    pooled_rate = (hits_a + hits_b) / (trials_a + trials_b)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / trials_a + 1 / trials_b)
    )
    return F.try_divide(hits_a / trials_a - hits_b / trials_b, standard_error)


def cohen_kappa(both: str, first_only: str, second_only: str, neither: str) -> Column:
    """Return Cohen's kappa for two raters, or null if the expected chance agreement is 1.

    The numerator and denominator are exact integers, so chance-level agreement gives exactly 0.
    """
    a, b, c, d = (
        to_wide_decimal(name) for name in (both, first_only, second_only, neither)
    )
    numerator = (a * d - b * c) * 2
    denominator = (a + b) * (b + d) + (a + c) * (c + d)
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
