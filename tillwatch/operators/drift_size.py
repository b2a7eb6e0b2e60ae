"""Drift effect sizes, computed on quantile bins of the reference data.

With billions of rows, a significance test reports any difference as drift. These metrics measure its
magnitude instead. The current data is only binned and counted, so no shuffle grows with its row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null_sql, quoted
from tillwatch.operators.drift import join_feature_table
from tillwatch.plans.quantiles import (
    quantile_cuts_sql,
    compute_exact_quantiles,
    with_cut_ranks,
)
from tillwatch.plans.reshape import summarize_columns, unpivot_columns
from tillwatch.sources.storage import materialize

# Conventional thresholds for the population stability index (PSI).
MODERATE_SHIFT_THRESHOLD = 0.1
MAJOR_SHIFT_THRESHOLD = 0.25


def estimate_ks_distances(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    n_cuts: int = 500,
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance to within ``0.7 / n_cuts``.

    The reference is approximated by ``n_cuts`` of its quantiles, and the distance to that sketch is exact.
    """
    value_exprs = {name: finite_or_null_sql(quoted(name)) for name in columns}
    aggregations = {"n_ref": "count({0})", "cuts": quantile_cuts_sql("{0}", n_cuts)}
    sketch = summarize_columns(reference, [], value_exprs, aggregations, "feature")
    with_cuts = join_feature_table(
        unpivot_columns(current, by, value_exprs, "feature"), sketch
    )
    ranked = with_cut_ranks(with_cuts, "value", "cuts", n_cuts)
    bin_counts = ranked.groupBy(*by, "feature", "n_ref", "cuts_below", "cuts_upto").agg(
        F.count("value").alias("n")
    )

    # A group has at most two bins per cut point, so the window partitions stay small.
    window = Window.partitionBy(*by, "feature")
    cumulative_counts = bin_counts.withColumns(
        {
            "seen": F.sum("n").over(window.orderBy("cuts_below", "cuts_upto")),
            "n_cur": F.sum("n").over(window),
        }
    )
    gap = f"""greatest(abs(try_divide(seen, n_cur) - cuts_upto / {n_cuts}),
        abs(try_divide(seen - n, n_cur) - cuts_below / {n_cuts}))"""
    return cumulative_counts.groupBy(*by, "feature", "n_ref", "n_cur").agg(
        F.expr(f"max(if(n > 0 and n_ref > 0, {gap}, null)) as statistic")
    )


def stability_index(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    n_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index for each group and column with finite values in both datasets.

    Bin edges are the exact reference quantiles. A pseudocount of 0.5 per bin keeps the index finite for empty bins.
    """
    value_exprs = {name: finite_or_null_sql(quoted(name)) for name in columns}
    quantile_levels = {f"q{i}": i / n_bins for i in range(1, n_bins)}
    quantiles = compute_exact_quantiles(
        unpivot_columns(reference, [], value_exprs, "feature"),
        ["feature"],
        F.col("value"),
        quantile_levels,
    )
    cuts = materialize(
        quantiles.select("feature", F.array(*quantile_levels).alias("cuts"))
    )

    def compute_bin_proportions(
        df: DataFrame, group_keys: Sequence[str], side: str
    ) -> DataFrame:
        finite_values = unpivot_columns(df, group_keys, value_exprs, "feature").filter(
            "value is not null"
        )
        ranked = with_cut_ranks(
            join_feature_table(finite_values, cuts),
            "value",
            "cuts",
            len(quantile_levels),
        )
        proportion_exprs = (
            f"(count_if(cuts_below = {i}) + 0.5d) / (count(*) + {n_bins / 2}d)"
            for i in range(n_bins)
        )
        return ranked.groupBy(*group_keys, "feature").agg(
            F.count("*").alias(f"n_{side}"),
            F.expr(f"array({', '.join(proportion_exprs)}) as {side}_shares"),
        )

    terms = F.zip_with(
        "cur_shares", "ref_shares", lambda cur, ref: (cur - ref) * F.ln(cur / ref)
    )
    psi = F.col("stability_index")
    severity = F.when(psi >= MAJOR_SHIFT_THRESHOLD, "major").when(
        psi >= MODERATE_SHIFT_THRESHOLD, "moderate"
    )
    return (
        join_feature_table(
            compute_bin_proportions(current, by, "cur"),
            compute_bin_proportions(reference, [], "ref"),
        )
        .withColumn(
            "stability_index",
            F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term),
        )
        .select(
            *by,
            "feature",
            "n_ref",
            "n_cur",
            psi,
            severity.otherwise("stable").alias("shift"),
        )
    )
