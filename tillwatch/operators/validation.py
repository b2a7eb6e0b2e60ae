"""Batch-level validation: schema, null, duplicate and distribution checks.

All ``by`` groups (such as daily batches or files) are processed together, but each is validated independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import SchemaError
from tillwatch.functions.numbers import (
    finite_or_null,
    finite_or_null_sql,
    null_as_false,
    or_zero,
    sample_std_sql,
)
from tillwatch.operators.profiling import MAX_CATEGORY_SHARE, is_outlier
from tillwatch.operators.rules import (
    LOADER_COLUMNS,
    ROW_RULES,
    UNIQUE_RULE,
    Rule,
    violates_any_rule,
    find_row_rule_violations,
    is_missing_sql,
    find_duplicate_rows,
    require_raw_columns,
)
from tillwatch.plans.joins import lookup
from tillwatch.plans.quantiles import compute_exact_quantiles
from tillwatch.plans.reshape import merge_summaries, union_all
from tillwatch.schema import LABEL_COLUMN, RAW_TYPES

SCHEMA_NAMES = ("raw", "processed")
PROCESSED_COLUMNS = ("transaction_id", LABEL_COLUMN)
CHECK_COLUMNS = ("schema_ok", "nulls_ok", "duplicates_ok", "distributions_ok")
FINDING_COLUMN_TYPES = {
    "finding": "string",
    "column_name": "string",
    "failures": "bigint",
    "first_row": "bigint",
    "observed": "double",
}

# Warning thresholds for the distribution check.
FRAUD_RATE_RANGE = (0.001, 0.05)
MAX_OUTLIER_SHARE = 0.05
MAX_MEAN_VELOCITY = 50

_DISTRIBUTION_INPUT_COLUMNS = ("amount", "transactions_last_24h", "merchant_category")
# Maps each warning to the metric that triggers it.
_WARNING_FINDINGS = {
    "warn_fraud_rate": "fraud_rate",
    "warn_outliers": "amount_outliers",
    "warn_velocity": "velocity_mean",
    "warn_category": "top_share",
}


def build_distribution_report(
    transactions_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Report each group's fraud rate, amount statistics, mean velocity, top category and warning flags."""
    medians_df = compute_exact_quantiles(
        transactions_df, by, finite_or_null("amount"), {"amount_median": 0.5}
    )
    metrics_df = merge_summaries(
        by,
        _figures(transactions_df, by),
        _find_top_category(transactions_df, by),
        medians_df,
    )
    return _with_warnings(metrics_df).select(
        *by,
        "fraud_rate",
        "velocity_mean",
        "amount_mean",
        "amount_median",
        "amount_std",
        "amount_outliers",
        "top_category",
        "top_share",
        *_WARNING_FINDINGS,
        F.col("distributions_ok").alias("is_valid"),
    )


def build_validation_report(
    transactions_df: DataFrame,
    by: Sequence[str],
    schema: str = "raw",
    with_warnings: bool = False,
) -> DataFrame:
    """Report the four checks and overall result per group; ``with_warnings`` adds each warning and its metric.

    The 'raw' schema is strict. The 'processed' schema allows extra columns and requires only unique
    transaction ids and labels of 0 or 1; its result is always reported as ``processed_schema_ok``.
    """
    require_columns(transactions_df.columns, schema, besides=(*LOADER_COLUMNS, *by))
    null_column_count_sql = " + ".join(
        f"int(count_if({rule.broken}) > 0)"
        for rule in _build_not_null_rules(transactions_df, by)
    )
    row_checks = [
        F.expr(null_column_count_sql).alias("null_columns"),
        F.expr(
            f"count_if(transaction_id is null or ({LABEL_COLUMN} in (0, 1)) is not true) as unusable_rows"
        ),
    ]
    if schema == "raw":
        row_checks.append(F.count_if(violates_any_rule()).alias("broken_rows"))
    df = _with_distribution_inputs(transactions_df)
    metrics_df = merge_summaries(
        by,
        _figures(df, by, row_checks),
        _find_top_category(df, by),
        _count_duplicates(df, by),
    )
    processed_ok_sql = "unusable_rows = 0 and duplicates = 0"
    raw_ok_sql = "broken_rows = 0 and duplicates = 0 and not warn_fraud_rate"
    warning_columns = (
        [*_WARNING_FINDINGS, *_WARNING_FINDINGS.values()] if with_warnings else []
    )
    return _with_warnings(metrics_df).selectExpr(
        *by,
        "total_rows",
        "fraud_rate",
        "null_columns",
        "duplicates",
        f"{raw_ok_sql if schema == 'raw' else processed_ok_sql} as schema_ok",
        "null_columns = 0 as nulls_ok",
        "duplicates = 0 as duplicates_ok",
        "distributions_ok",
        f"{' and '.join(CHECK_COLUMNS)} as overall_valid",
        f"{processed_ok_sql} as processed_schema_ok",
        *[name for name in warning_columns if name != "fraud_rate"],
    )


def build_validation_findings(
    transactions_df: DataFrame,
    by: Sequence[str],
    schema: str = "raw",
    report: DataFrame | None = None,
) -> DataFrame:
    """List the reasons groups fail :func:`build_validation_report`, with one row per group, finding and column.

    Rule violations and 'duplicates' findings include the ``failures`` count and the lowest failing ``row_id``.
    Warnings include the ``observed`` metric. To save three passes over the data, pass a ``report`` built on
    exactly these groups using ``with_warnings``; its warnings are then reused.
    """
    require_columns(transactions_df.columns, schema, besides=(*LOADER_COLUMNS, *by))
    label_rules = [
        rule
        for rule in ROW_RULES
        if (rule.column, rule.name) == (LABEL_COLUMN, "allowed")
    ]
    rules = (
        ROW_RULES
        if schema == "raw"
        else [*_build_not_null_rules(transactions_df, by), *label_rules]
    )
    key_column, unique_rule_name = UNIQUE_RULE
    duplicate_findings_sql = f"stack(2, null, 'duplicates', '{key_column}', '{unique_rule_name}') as (column_name, rule_name)"
    duplicates_df = find_duplicate_rows(transactions_df, by).selectExpr(
        "*", duplicate_findings_sql
    )
    failure_counts_df = (
        union_all(
            find_row_rule_violations(transactions_df, rules, by),
            duplicates_df.filter(f"column_name is null or {key_column} is not null"),
        )
        .groupBy(*by, F.col("rule_name").alias("finding"), "column_name")
        .agg(F.count("*").alias("failures"), F.min("row_id").alias("first_row"))
    )
    if report is None:
        df = _with_distribution_inputs(transactions_df)
        report = _with_warnings(
            merge_summaries(by, _figures(df, by), _find_top_category(df, by))
        )
    stack_args = ", ".join(
        f"'{warning}', {warning}, double({metric})"
        for warning, metric in _WARNING_FINDINGS.items()
    )
    warnings_df = report.selectExpr(
        *by,
        f"stack({len(_WARNING_FINDINGS)}, {stack_args}) as (finding, raised, observed)",
    )
    return union_all(failure_counts_df, warnings_df.filter("raised").drop("raised"))


def require_schema_name(schema: str) -> None:
    """Raise ``ValueError`` if the schema name is unknown."""
    if schema not in SCHEMA_NAMES:
        raise ValueError(f"Unknown schema {schema!r}; choose from {SCHEMA_NAMES}")


def require_columns(
    columns: Sequence[str], schema: str, besides: Sequence[str] = ()
) -> None:
    """Raise :class:`SchemaError` unless the columns conform to the named schema."""
    require_schema_name(schema)
    if duplicate_columns := sorted(
        {name for name in columns if list(columns).count(name) > 1}
    ):
        raise SchemaError(f"Columns named more than once: {duplicate_columns}")
    if schema == "raw":
        require_raw_columns(columns, besides)
    elif missing_columns := [name for name in PROCESSED_COLUMNS if name not in columns]:
        raise SchemaError(f"Not the processed schema: missing {missing_columns}")


def _build_not_null_rules(df: DataFrame, by: Sequence[str]) -> list[Rule]:
    data_columns = [
        (name, dtype) for name, dtype in df.dtypes if name not in (*LOADER_COLUMNS, *by)
    ]
    return [
        Rule(name, "not_null", is_missing_sql(name, dtype))
        for name, dtype in data_columns
    ]


def _with_distribution_inputs(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in _DISTRIBUTION_INPUT_COLUMNS if name not in df.columns
    ]
    return df.withColumns(
        {name: F.lit(None).cast(RAW_TYPES[name]) for name in missing_columns}
    )


def _figures(
    df: DataFrame, by: Sequence[str], extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Compute per-group metrics in two passes: a column-pruned one for the amount's mean and stddev, then the rest."""
    amount_stats_df = df.groupBy(*by).agg(
        F.avg(finite_or_null("amount")).alias("amount_mean"),
        F.expr(sample_std_sql(finite_or_null_sql("amount"))).alias("amount_std"),
    )
    return (
        lookup(df, amount_stats_df, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("total_rows"),
            F.avg(LABEL_COLUMN).alias("fraud_rate"),
            F.avg("transactions_last_24h").alias("velocity_mean"),
            F.max("amount_mean").alias("amount_mean"),
            F.max("amount_std").alias("amount_std"),
            F.count_if(is_outlier("amount", "amount_mean", "amount_std")).alias(
                "amount_outliers"
            ),
            *extra_aggregates,
        )
    )


def _find_top_category(df: DataFrame, by: Sequence[str]) -> DataFrame:
    category_counts_df = (
        df.filter("merchant_category is not null")
        .groupBy(*by, "merchant_category")
        .count()
    )
    return category_counts_df.groupBy(*by).agg(
        F.expr(
            "min(struct(-count, merchant_category)).merchant_category as top_category"
        ),
        F.expr("max(count) / sum(count) as top_share"),
    )


def _count_duplicates(df: DataFrame, by: Sequence[str]) -> DataFrame:
    id_counts_df = df.groupBy(*by, "transaction_id").count()
    return id_counts_df.groupBy(*by).agg(
        or_zero(F.sum(F.col("count") - 1)).alias("duplicates")
    )


def _with_warnings(metrics_df: DataFrame) -> DataFrame:
    warning_conditions = (
        ~null_as_false(F.col("fraud_rate").between(*FRAUD_RATE_RANGE)),
        null_as_false(
            F.try_divide("amount_outliers", "total_rows") > MAX_OUTLIER_SHARE
        ),
        null_as_false(F.col("velocity_mean") > MAX_MEAN_VELOCITY),
        null_as_false(F.col("top_share") > MAX_CATEGORY_SHARE),
    )
    flagged_df = metrics_df.withColumns(
        dict(zip(_WARNING_FINDINGS, warning_conditions))
    )
    return flagged_df.withColumn(
        "distributions_ok", ~F.expr(" or ".join(_WARNING_FINDINGS))
    )
