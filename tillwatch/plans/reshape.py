"""Reshaping helpers: unpivot columns, merge summaries and avoid recomputing expensive expressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import quoted


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive ``select`` expression so that downstream filters cannot be pushed below it.

    Spark pushes a filter below a projection by inlining the projected expression, so each predicate
    on a model's score would run the model again. A generator's output is never inlined that way.
    """
    return F.explode(F.array(expr))


def union_all(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def merge_summaries(group_cols: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Merge summaries that have one row per group, equivalent to a full outer join in a single shuffle."""
    unioned_df = union_all(*summaries)
    metric_cols = [
        quoted(name) for name in unioned_df.columns if name not in group_cols
    ]
    return unioned_df.groupBy(*group_cols).agg(
        *[F.expr(f"first({name}, true) as {name}") for name in metric_cols]
    )


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    value_exprs: dict[str, str],
    variable_col: str,
) -> DataFrame:
    """Unpivot named SQL expressions, with each name in ``variable_col`` and its result in ``value``."""
    columns = [
        F.expr(f"{sql} as {quoted(column)}") for column, sql in value_exprs.items()
    ]
    return df.unpivot(list(id_cols), columns, variable_col, "value")


def summarize_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    value_exprs: dict[str, str],
    agg_exprs: dict[str, str],
    variable_col: str,
) -> DataFrame:
    """Compute the same aggregates over many columns in one pass, returning one row per group and column.

    ``value_exprs`` maps each column name to its SQL expression, and ``agg_exprs`` maps output names to
    aggregate SQL with ``{0}`` as the value placeholder. Columns are unpivoted only after aggregation,
    so input rows are never duplicated.
    """

    def agg_struct_sql(column: str) -> str:
        return (
            "struct("
            + ", ".join(
                f"{sql.format(column)} as {alias}" for alias, sql in agg_exprs.items()
            )
            + ")"
        )

    # Project first so that each expression is evaluated once per row rather than once per aggregate.
    aliases = {column: f"_value_{index}" for index, column in enumerate(value_exprs)}
    projected_df = df.select(
        *group_cols,
        *[
            F.expr(value_exprs[column]).alias(alias)
            for column, alias in aliases.items()
        ],
    )
    wide_df = projected_df.groupBy(*group_cols).agg(
        *[
            F.expr(agg_struct_sql(alias)).alias(column)
            for column, alias in aliases.items()
        ]
    )
    long_df = wide_df.unpivot(
        list(group_cols),
        [quoted(column) for column in value_exprs],
        variable_col,
        "_figures",
    )
    return long_df.select(*group_cols, variable_col, "_figures.*")
