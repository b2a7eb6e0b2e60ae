"""Lookup joins that avoid both oversized broadcasts and skew from hot keys.

Adaptive query execution splits skewed joins only when both sides come directly from a shuffle. A lookup
table is usually a fresh aggregate on the join key, which prevents that, so hot keys are salted here.
All joins in this module are null-safe: null keys match each other.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillwatch.functions.numbers import quoted
from tillwatch.session import BROADCAST_BYTES, HOT_KEY_ROWS, get_tuning_value
from tillwatch.sources.storage import materialize

_MAX_SALTED_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per join key.

    The table is materialized and its size estimated. It is broadcast if it fits the broadcast limit, and
    joined with :func:`salted_join` otherwise. With no keys it has a single row, whose values are added as literals.
    """
    if not keys:
        lookup_row = table.first()
        return rows.withColumns(
            {name: F.lit(lookup_row[name]).cast(dtype) for name, dtype in table.dtypes}
        )
    table = materialize(table)
    if can_broadcast(rows, table.selectExpr(f"sum({row_bytes_sql(table)})").first()[0]):
        return join_on(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, find_hot_keys(rows, keys), how, spread_by)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " and ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def row_bytes_sql(table: DataFrame) -> str:
    """Return SQL that estimates a row's in-memory size in bytes, including nested values."""
    return " + ".join(
        [
            "16L",
            *(
                _value_bytes_sql(quoted(field.name), field.dataType)
                for field in table.schema
            ),
        ]
    )


def can_broadcast(rows: DataFrame, table_bytes: int | None) -> bool:
    """Return whether ``table_bytes`` is within the broadcast limit of the session that owns ``rows``."""
    return (table_bytes or 0) <= get_tuning_value(rows.sparkSession, BROADCAST_BYTES)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts it needs, most frequent key first.

    Hot keys are estimated from a sample and only affect salting, so a missed key still joins correctly.
    The result is capped, and any key excluded by the cap holds at most 0.1% of the rows.
    """
    row_threshold = get_tuning_value(rows.sparkSession, HOT_KEY_ROWS)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    key_counts_df = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    hot_key_counts = (
        key_counts_df.filter(F.col("count") > row_threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_SALTED_KEYS)
    )
    return {
        key: _SALTS_PER_TASK
        * min(math.ceil(count / fraction / row_threshold), n_partitions)
        for key, count in hot_key_counts
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each key from :func:`find_hot_keys` in proportion to its row count.

    A row's salt is a hash of ``spread_by`` (all columns by default), so a retried task sends it to the
    same partition. Only the lookup rows for hot keys are replicated.
    """
    if not hot_keys:
        return join_on(rows, table, keys, how)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hashes = ", ".join(f"{key}L" for key in hot_keys)
    salt_counts = ", ".join(map(str, hot_keys.values()))
    n_salts = F.expr(
        f"if({key_hash} in ({hashes}), map_from_arrays(array({hashes}), array({salt_counts}))[{key_hash}], 1)"
    )
    return join_on(
        rows.withColumn(
            "_salt", F.pmod(F.hash(*map(quoted, spread_by or rows.columns)), n_salts)
        ),
        table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _value_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size as an 8-byte slot plus any variable-length content."""
    match data_type:
        case StringType() | BinaryType():
            content_sizes = [f"octet_length({value_sql})"]
        case StructType():
            content_sizes = [
                _value_bytes_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
                for field in data_type
            ]
        case ArrayType():
            content_sizes = [
                f"aggregate({value_sql}, 8L, (total, item) -> total + {_value_bytes_sql('item', data_type.elementType)})"
            ]
        case MapType():
            element_types = {
                "map_keys": data_type.keyType,
                "map_values": data_type.valueType,
            }
            content_sizes = [
                _value_bytes_sql(f"{accessor}({value_sql})", ArrayType(element_type))
                for accessor, element_type in element_types.items()
            ]
        case _:
            content_sizes = []
    return " + ".join(
        ["8L", *(f"coalesce({size_sql}, 0)" for size_sql in content_sizes)]
    )
