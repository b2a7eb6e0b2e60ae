"""Exact quantiles for groups of any size, and ranking of values against approximate quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.plans.ordering import overall, scan, cumulative


def compute_exact_quantiles(
    df: DataFrame, by: Sequence[str], value: Column, probabilities: dict[str, float]
) -> DataFrame:
    """Return one row per group with a linearly interpolated quantile column per probability. Nulls are ignored.

    Spark's ``percentile`` collects a group's distinct values in a single task. This counts the values and
    ranks them across range partitions instead.
    """
    values_df = df.select(*by, value.alias("_value")).filter("_value is not null")
    counts_df = values_df.groupBy(*by, "_value").agg(F.count("*").alias("_n"))
    ranked_df = scan(
        counts_df, by, ["_value"], _rank=cumulative("_n"), _size=overall("_n")
    )

    def interpolate_quantile(probability: float) -> Column:
        position = f"{probability}d * (_size - 1)"
        low = f"min(if(_rank > floor({position}), _value, null))"
        high = f"min(if(_rank > ceil({position}), _value, null))"
        return F.expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")

    return ranked_df.groupBy(*by).agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )


def quantile_cuts_sql(value_sql: str, n_cuts: int) -> str:
    """Return aggregate SQL for sorted, approximate cut points that each represent an equal fraction of the rows.

    For any value, the fraction of cut points at or below it is within ``0.7 / n_cuts`` of the empirical CDF.
    """
    probabilities = ", ".join(f"{(index + 0.5) / n_cuts}d" for index in range(n_cuts))
    return f"percentile_approx({value_sql}, array({probabilities}), {5 * n_cuts})"


def with_cut_ranks(
    df: DataFrame, value_sql: str, cuts_column: str, n_cuts: int
) -> DataFrame:
    """Replace the array ``cuts_column`` with counts of the cut points below, and at or below, the value.

    The binary search is unrolled into projections. Unlike a higher-order function over the array, these
    compile into the join that supplies the cut points, so the array is never copied per row.
    """
    comparisons = {"cuts_below": "<", "cuts_upto": "<="}
    df = df.withColumns({name: F.lit(0) for name in comparisons})
    for power in reversed(range(n_cuts.bit_length())):
        step = 2**power
        df = df.withColumns(
            {
                name: F.expr(
                    f"{name} + if(get({cuts_column}, {name} + {step - 1}) {operator} {value_sql}, {step}, 0)"
                )
                for name, operator in comparisons.items()
            }
        )
    return df.drop(cuts_column)
