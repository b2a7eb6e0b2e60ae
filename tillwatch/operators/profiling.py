"""Data profiling: missing values, duplicates, ordering, outliers, summary statistics and sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import (
    finite_or_null,
    finite_or_null_sql,
    or_zero,
    quoted,
    sample_std_sql,
)
from tillwatch.functions.times import MICROS_PER_SECOND, to_epoch_micros
from tillwatch.operators.rules import is_missing_sql
from tillwatch.plans.joins import lookup
from tillwatch.plans.ordering import before, overall, scan, cumulative
from tillwatch.plans.quantiles import compute_exact_quantiles
from tillwatch.plans.reshape import merge_summaries, summarize_columns
from tillwatch.schema import LABEL_COLUMN, RAW_COLUMNS
from tillwatch.sources.tables import create_small_dataframe

OUTLIER_Z_THRESHOLD = 3
MAX_CATEGORY_SHARE = 0.5

_PROFILE_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def count_nulls(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count nulls, and NaNs in floating-point columns, per group and column."""
    dtypes = dict(df.dtypes)
    missing_exprs = {name: is_missing_sql(name, dtypes[name]) for name in columns}
    aggregations = {"n_rows": "count(*)", "n_missing": "count_if({0})"}
    counts_df = summarize_columns(
        df, group_by, missing_exprs, aggregations, "column_name"
    )
    return counts_df.withColumn("missing_share", F.try_divide("n_missing", "n_rows"))


def find_duplicate_keys(
    transactions_df: DataFrame, keys: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Summarize keys that occur more than once. One variant means exact duplicates; more mean conflicting records.

    Duplicates are detected from the key columns alone, so only the matching rows are shuffled in full.
    """
    duplicate_keys_df = (
        transactions_df.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    variants_df = (
        lookup(
            transactions_df, duplicate_keys_df, keys, "left_semi", spread_by=["row_id"]
        )
        .groupBy(*keys, "batch_date", F.struct(*RAW_COLUMNS).alias("content"))
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("row_id"))
    )
    summary_df = variants_df.groupBy(*keys).agg(
        F.min("row_id").alias("first_row_id"),
        (F.sum("copies") - 1).alias("duplicates"),
        F.count_distinct("batch_date").alias("n_batches"),
        F.count_distinct("content").alias("n_variants"),
    )
    return summary_df.select(
        "first_row_id", *keys, "duplicates", "n_batches", "n_variants"
    )


def check_timestamp_order(
    df: DataFrame,
    group_by: Sequence[str],
    order_column: str = "row_id",
    timestamp_column: str = "ts",
) -> DataFrame:
    """Report how often, and by how much at most, consecutive non-null timestamps decrease within each group."""
    timestamps_df = df.select(
        *group_by, order_column, to_epoch_micros(timestamp_column).alias("at")
    )
    marked_df = timestamps_df.withColumn(
        "mark", F.when(F.col("at").isNotNull(), F.struct(order_column, "at"))
    )
    decrease_micros = F.col("previous.at") - F.col("at")
    return (
        scan(marked_df, group_by, [order_column], previous=before("mark", F.max))
        .groupBy(*group_by)
        .agg(
            F.count("at").alias("n_timed"),
            F.count_if(decrease_micros > 0).alias("n_decreases"),
            (F.greatest(F.max(decrease_micros), F.lit(0)) / MICROS_PER_SECOND).alias(
                "max_step_back_seconds"
            ),
        )
        .withColumn("is_ordered", F.col("n_decreases") == 0)
    )


def is_outlier(value_column: str, mean_column: str, std_column: str) -> Column:
    """Return whether a finite value is strictly more than three standard deviations from the mean."""
    abs_deviation = F.abs(finite_or_null(value_column) - F.col(mean_column))
    return (F.col(std_column) > 0) & (
        abs_deviation > OUTLIER_Z_THRESHOLD * F.col(std_column)
    )


def find_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is an outlier relative to the whole table, with their ``z_score``."""
    value_sql = finite_or_null_sql(quoted(column))
    stats_df = df.selectExpr(
        f"avg({value_sql}) as _mean", f"{sample_std_sql(value_sql)} as _std"
    )
    return (
        lookup(df, stats_df, [])
        .filter(is_outlier(column, "_mean", "_std"))
        .select(
            *df.columns, F.expr(f"try_divide({value_sql} - _mean, _std) as z_score")
        )
    )


def summarize_by_label(transactions_df: DataFrame) -> DataFrame:
    """Compute the row count, date range and exact amount statistics per label value and overall."""
    label_groups = F.array(
        F.coalesce(F.col(LABEL_COLUMN).cast("string"), F.lit("missing")), F.lit("all")
    )
    exploded_df = transactions_df.select(
        F.explode(label_groups).alias("label_group"),
        "ts",
        finite_or_null("amount").alias("amount"),
    )
    stats_df = exploded_df.groupBy("label_group").agg(
        F.count("*").alias("n_rows"),
        F.try_divide(F.count("*"), F.lit(transactions_df.count())).alias("row_share"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("amount").alias("n_amounts"),
        F.avg("amount").alias("amount_mean"),
        F.expr(sample_std_sql("amount")).alias("amount_std"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
    )
    quantile_levels = {"amount_q25": 0.25, "amount_median": 0.5, "amount_q75": 0.75}
    quartiles_df = compute_exact_quantiles(
        exploded_df, ["label_group"], F.col("amount"), quantile_levels
    )
    leading_columns = [name for name in stats_df.columns if name != "amount_max"]
    overall_group_df = create_small_dataframe(
        transactions_df.sparkSession, [("all",)], "label_group string"
    )
    summary_df = merge_summaries(
        ["label_group"], stats_df, quartiles_df, overall_group_df
    ).fillna(0, ["n_rows", "n_amounts"])
    return summary_df.select(*leading_columns, *quantile_levels, "amount_max")


def compute_value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Rank the column's non-null values by frequency, flagging any whose share exceeds ``MAX_CATEGORY_SHARE``."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_rows"))
    )
    order_by = [F.desc("n_rows"), column]
    ranked_df = scan(
        counts_df.withColumn("one", F.lit(1)),
        [],
        order_by,
        rank=cumulative("one"),
        total=overall("n_rows"),
    )
    return ranked_df.selectExpr(
        quoted(column),
        "n_rows",
        "n_rows / total as share",
        "int(rank) as frequency_rank",
        f"n_rows / total > {MAX_CATEGORY_SHARE} as overrepresented",
    )


def profile_numeric_columns(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count, min and max and approximate quantiles per group and column in a single pass."""
    levels_sql = ", ".join(f"{level}d" for level in _PROFILE_QUANTILES.values())
    aggregations = {
        "n_values": "count({0})",
        "min_value": "min({0})",
        "max_value": "max({0})",
        "quantiles": f"percentile_approx({{0}}, array({levels_sql}), {round(1 / rank_error)})",
    }
    value_exprs = {name: finite_or_null_sql(quoted(name)) for name in columns}
    profile_df = summarize_columns(
        df, group_by, value_exprs, aggregations, "column_name"
    )
    quantile_columns = {
        name: F.get("quantiles", index) for index, name in enumerate(_PROFILE_QUANTILES)
    }
    return profile_df.withColumns(quantile_columns).drop("quantiles")


def estimate_cardinalities(
    df: DataFrame, date_column: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate each column's distinct count per date and cumulatively, to within about 1%.

    Each date yields one mergeable HyperLogLog sketch per column, so the cumulative estimate needs no second pass.
    """
    # HLL sketches ignore empty strings, so hash the values first.
    hash_exprs = {
        name: f"if({quoted(name)} is null, null, xxhash64({quoted(name)}))"
        for name in columns
    }
    aggregations = {"n_values": "count({0})", "sketch": "hll_sketch_agg({0}, 14)"}
    sketches_df = summarize_columns(
        df, [date_column], hash_exprs, aggregations, "column_name"
    )
    cumulative_window = (
        Window.partitionBy("column_name")
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches_df.select(
        date_column,
        "column_name",
        "n_values",
        or_zero(F.hll_sketch_estimate("sketch")).alias("distinct_in_batch"),
        or_zero(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window))
        ).alias("distinct_so_far"),
    )
