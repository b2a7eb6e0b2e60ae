"""Feature scalers, stored as a table of centre and scale parameters per column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import double_sql, finite_or_null_sql, quoted
from tillwatch.plans.joins import lookup
from tillwatch.plans.quantiles import compute_exact_quantiles
from tillwatch.plans.reshape import summarize_columns, unpivot_columns
from tillwatch.sources.storage import materialize
from tillwatch.sources.tables import create_small_dataframe

SCALING_METHODS = ("standard", "robust", "none")


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler. ``table`` has the columns ``by``, ``column_name``, ``centre`` and ``scale``."""

    table: DataFrame
    columns: Sequence[str]
    by: Sequence[str] = ()

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace each fitted column with its scaled value.

        The result is null if the input is not finite or the column had no finite values during fitting.
        """
        if not self.columns:
            return rows
        joined_df, parameters = (
            self._joined_parameters(rows)
            if self.by
            else (rows, self._constant_parameters())
        )

        def scale_column_sql(name: str) -> str:
            centre, scale = parameters[name]
            return f"({finite_or_null_sql(quoted(name))} - {centre}) / {scale} as {quoted(name)}"

        return joined_df.selectExpr(
            *[
                scale_column_sql(c) if c in parameters else quoted(c)
                for c in rows.columns
            ]
        )

    def parameters(self) -> dict[str, tuple[float | None, float | None]]:
        """Return each column's (centre, scale) for an ungrouped scaler; both are None if it had no values."""
        fitted_params = {
            row.column_name: (row.centre, row.scale) for row in self.table.collect()
        }
        return {name: fitted_params.get(name, (None, None)) for name in self.columns}

    def _constant_parameters(self) -> dict[str, tuple[str, ...]]:
        return {
            name: tuple(map(double_sql, values))
            for name, values in self.parameters().items()
        }

    def _joined_parameters(
        self, rows: DataFrame
    ) -> tuple[DataFrame, dict[str, tuple[str, ...]]]:
        param_columns = {
            name: (f"_centre_{i}", f"_scale_{i}") for i, name in enumerate(self.columns)
        }
        group_params_df = self.table.groupBy(*self.by).agg(
            *[
                F.max(F.when(F.col("column_name") == name, F.col(source))).alias(target)
                for name, targets in param_columns.items()
                for source, target in zip(("centre", "scale"), targets)
            ]
        )
        return lookup(rows, group_params_df, self.by), param_columns


def fit_scaler(
    rows: DataFrame,
    columns: Sequence[str],
    method: str = "standard",
    by: Sequence[str] = (),
) -> Scaler:
    """Fit a scaler on the finite values of ``columns``, separately for each ``by`` group.

    'standard' uses the mean and population standard deviation, 'robust' uses the exact median and
    interquartile range, and 'none' leaves values unchanged. A scale of 0 is replaced with 1.
    """
    if method not in SCALING_METHODS:
        raise ValueError(
            f"Unknown scaling method {method!r}; choose from {SCALING_METHODS}"
        )
    if method == "none" or not columns:
        empty_df = rows.selectExpr(
            *by, "'' as column_name", "0d as centre", "1d as scale"
        ).filter("false")
        return Scaler(empty_df, [], by)
    values = {name: finite_or_null_sql(quoted(name)) for name in columns}
    params_df = (_fit_standard_params if method == "standard" else _fit_robust_params)(
        rows, by, values
    )
    if by:
        return Scaler(materialize(params_df), columns, by)
    return Scaler(
        create_small_dataframe(
            rows.sparkSession, params_df.collect(), params_df.schema
        ),
        columns,
    )


def _fit_standard_params(
    rows: DataFrame, by: Sequence[str], values: dict[str, str]
) -> DataFrame:
    # Detect constant columns with min and max, since rounding error can make their standard deviation nonzero.
    aggregates = {
        "low": "min({0})",
        "high": "max({0})",
        "mean": "avg({0})",
        "deviation": "stddev_pop({0})",
    }
    return summarize_columns(rows, by, values, aggregates, "column_name").selectExpr(
        *by,
        "column_name",
        "if(low = high, low, mean) as centre",
        "if(low = high or deviation = 0, 1d, deviation) as scale",
    )


def _fit_robust_params(
    rows: DataFrame, by: Sequence[str], values: dict[str, str]
) -> DataFrame:
    keys = [*by, "column_name"]
    probabilities = {"q1": 0.25, "centre": 0.5, "q3": 0.75}
    quartiles_df = compute_exact_quantiles(
        unpivot_columns(rows, by, values, "column_name"),
        keys,
        F.col("value"),
        probabilities,
    )
    return quartiles_df.selectExpr(*keys, "centre", "if(q3 = q1, 1d, q3 - q1) as scale")
