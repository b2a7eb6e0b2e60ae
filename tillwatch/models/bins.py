"""Fixed binning of payment fields for count-based models.

Bins are data-independent: numeric values use a logarithmic grid, and each string value, including null, is its own bin.
Counts are therefore additive across batches. They are kept in a DataFrame because strings can have high cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import double_sql, finite_or_null_sql
from tillwatch.plans.joins import lookup
from tillwatch.plans.reshape import unpivot_columns
from tillwatch.schema import REQUEST_STRING_FIELDS

_GRID_SIZE = 64


def _grid_bin_sql(value_sql: str, scale_template: str = "2 * log2(1 + {0})") -> str:
    """Build the SQL expression for a number's bin index. Bin 0 holds missing values and bin 1 negative values."""
    value_sql = finite_or_null_sql(value_sql)
    index_sql = f"2 + int(least({scale_template.format(value_sql)}, {_GRID_SIZE - 3}))"
    return f"case when {value_sql} >= 0 then {index_sql} when {value_sql} < 0 then 1 else 0 end"


_NUMBER_BINS = {
    "amount": _grid_bin_sql("amount"),
    "hour_of_day": _grid_bin_sql("hour_of_day", "{0}"),
    "day_of_week": _grid_bin_sql("day_of_week", "{0}"),
    "is_online": _grid_bin_sql("is_online", "{0}"),
    "is_weekend": _grid_bin_sql("is_weekend", "{0}"),
    "transactions_last_24h": _grid_bin_sql("transactions_last_24h"),
    "total_amount_last_24h": _grid_bin_sql("total_amount_last_24h", "log2(1 + {0})"),
    "transactions_last_1h": _grid_bin_sql("transactions_last_1h"),
    "distance_from_home": _grid_bin_sql("distance_from_home", "log2(1 + {0})"),
}


def explode_field_bins(payments: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per payment and request ``field``, with the ``bin`` that its value falls in."""
    bin_exprs = {name: f"string({sql})" for name, sql in _NUMBER_BINS.items()} | {
        name: name for name in REQUEST_STRING_FIELDS
    }
    return unpivot_columns(
        payments, passthrough_columns, bin_exprs, "field"
    ).withColumnRenamed("value", "bin")


def with_weight_sum(
    payments: DataFrame, output_column: str, weights: DataFrame
) -> DataFrame:
    """Add the sum of each payment's bin weights from a ``field``, ``bin``, ``weight`` table. Missing bins count as 0."""
    # The grid size bounds the number of numeric bins, so collect their weights and inline them as literals.
    numeric_rows = weights.filter(F.col("field").isin(list(_NUMBER_BINS))).collect()
    numeric_weights = {(row.field, int(row.bin)): row.weight for row in numeric_rows}
    terms = [
        f"array({', '.join(double_sql(numeric_weights.get((field, bin_index), 0.0)) for bin_index in range(_GRID_SIZE))})[{sql}]"
        for field, sql in _NUMBER_BINS.items()
    ]
    weight_columns = [f"_weight_{field}" for field in REQUEST_STRING_FIELDS]
    for field, column in zip(REQUEST_STRING_FIELDS, weight_columns):
        field_weights = weights.filter(F.col("field") == field).selectExpr(
            f"bin as {field}", f"weight as {column}"
        )
        payments = lookup(payments, field_weights, [field])
        terms.append(f"coalesce({column}, 0)")
    return payments.withColumn(output_column, F.expr(" + ".join(terms))).drop(
        *weight_columns
    )
