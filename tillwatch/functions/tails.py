"""P-values of the drift tests. They are computed once per test, never per input row."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.session import register_pickle_by_value

P_VALUE_CUTOFF = 1e-12


def kolmogorov_tail(x: Column) -> Column:
    """Return the upper-tail probability of the limiting Kolmogorov distribution.

    Uses two series expansions, one that converges quickly below 1 and one above; five terms give full precision.
    """
    term_indices = F.sequence(F.lit(1), F.lit(5))

    def sum_series(term_fn) -> Column:
        return F.aggregate(term_indices, F.lit(0.0), lambda acc, k: acc + term_fn(k))

    small_x_sum = sum_series(lambda k: F.exp(-F.pow((2 * k - 1) * math.pi / x, 2) / 8))
    large_x_sum = sum_series(
        lambda k: F.pow(F.lit(-1), k - 1) * F.exp(-2 * F.pow(k * x, 2))
    )
    return _zero_below_cutoff(
        F.when(x <= 0, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) / x * small_x_sum)
        .otherwise(2 * large_x_sum)
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability: 1 for zero degrees of freedom, null for a null statistic."""

    @F.pandas_udf("double")
    def chi_square_sf_udf(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        pairs = zip(statistics, dofs)
        return pd.Series(
            [None if pd.isna(x) else chi_square_sf(x, int(k)) for x, k in pairs],
            dtype=float,
        )

    return _zero_below_cutoff(chi_square_sf_udf(statistic, dof))


def normal_two_sided_tail(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_square_tail(z * z, F.lit(1))


def normal_upper_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return _zero_below_cutoff(
        F.when(z > 0, 0).otherwise(1)
        + F.when(z > 0, 0.5).otherwise(-0.5) * normal_two_sided_tail(z)
    )


def chi_square_sf(statistic: float, dof: int) -> float:
    """Evaluate the chi-square survival function for a scalar statistic.

    For integer degrees of freedom this is a finite sum of Poisson-like terms, plus a normal tail when
    ``dof`` is odd. Only terms near the mode matter, so it stays cheap for columns with billions of values.
    """
    if dof == 0 or statistic <= 0:
        return 1.0
    rate, odd_offset = statistic / 2, dof % 2 / 2
    half_width = 12 * math.sqrt(rate) + 50
    orders = (
        np.arange(max(0, int(rate - half_width)), min(dof // 2, int(rate + half_width)))
        + odd_offset
    )
    terms = (
        math.exp(order * math.log(rate) - rate - math.lgamma(order + 1))
        for order in orders
    )
    return min(
        1.0, math.fsum(terms) + (math.erfc(math.sqrt(rate)) if odd_offset else 0.0)
    )


def _zero_below_cutoff(p_value: Column) -> Column:
    return F.when(p_value < P_VALUE_CUTOFF, 0.0).otherwise(p_value)


register_pickle_by_value(__name__)
