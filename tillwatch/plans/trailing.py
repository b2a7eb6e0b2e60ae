"""Trailing time-window sums per key, with handling for skewed keys.

Regular keys use a range frame, which needs one shuffle. A range frame processes each key in a single task
and re-aggregates the whole frame for every row, so hot keys use a sweep line over time buckets instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import or_zero
from tillwatch.functions.times import MICROS_PER_SECOND, to_epoch_micros
from tillwatch.plans.joins import lookup
from tillwatch.plans.ordering import after, before, scan
from tillwatch.session import HOT_KEY_ROWS, get_tuning_value
from tillwatch.sources.storage import materialize


class TrailingSum(NamedTuple):
    """Specification for summing ``column`` over rows less than ``seconds`` before the current row."""

    column: str
    seconds: int


def with_trailing_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    sum_specs: dict[str, TrailingSum],
    include_now: bool = False,
) -> DataFrame:
    """Add a column for each trailing sum, using 0 for empty windows. ``time_col`` must not contain nulls.

    The current row and other rows with the same timestamp are included only if ``include_now`` is set.
    """
    df = materialize(df)
    min_gap_micros = 0 if include_now else 1
    key_counts_df = df.groupBy(*key_cols).agg(F.count("*").alias("_key_rows"))
    hot_keys_df = materialize(
        key_counts_df.filter(
            F.col("_key_rows") > get_tuning_value(df.sparkSession, HOT_KEY_ROWS)
        )
    )
    if hot_keys_df.isEmpty():
        return _sum_with_range_frame(df, key_cols, time_col, sum_specs, min_gap_micros)
    flagged_df = lookup(df, hot_keys_df, key_cols)
    regular_df = flagged_df.filter("_key_rows is null").drop("_key_rows")
    skewed_df = flagged_df.filter("_key_rows is not null").drop("_key_rows")
    return _sum_with_range_frame(
        regular_df, key_cols, time_col, sum_specs, min_gap_micros
    ).unionByName(
        _sum_with_sweep_line(skewed_df, key_cols, time_col, sum_specs, min_gap_micros)
    )


def _sum_with_range_frame(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    sum_specs: dict[str, TrailingSum],
    min_gap_micros: int,
) -> DataFrame:
    window = Window.partitionBy(*key_cols).orderBy("_at")
    sum_exprs = {
        name: or_zero(
            F.sum(column).over(
                window.rangeBetween(1 - seconds * MICROS_PER_SECOND, -min_gap_micros)
            )
        )
        for name, (column, seconds) in sum_specs.items()
    }
    return (
        df.withColumn("_at", to_epoch_micros(time_col))
        .withColumns(sum_exprs)
        .drop("_at")
    )


def _sum_with_sweep_line(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    sum_specs: dict[str, TrailingSum],
    min_gap_micros: int,
) -> DataFrame:
    """Compute trailing sums by expanding each row into an entry event, one expiry per window and a query event.

    Time is split into buckets as long as the longest window. A window's sum covers values that entered in
    the current bucket and have not expired, plus unexpired values from the previous bucket. For the longest
    window neither part needs subtraction, so a very large value leaves no floating-point error once it expires.
    """
    window_micros = sorted(
        {seconds * MICROS_PER_SECOND for _, seconds in sum_specs.values()}
    )
    value_cols = sorted({column for column, _ in sum_specs.values()})
    offsets_sql = ", ".join(f"{offset}L" for offset in (min_gap_micros, *window_micros))

    def bucket_start_sql(time_expr: str) -> str:
        return f"({time_expr} - pmod({time_expr}, {window_micros[-1]}L))"

    delta_exprs, scan_outputs = [], {}
    for name, (column, seconds) in sum_specs.items():
        is_expiry = f"_offset = {seconds * MICROS_PER_SECOND}L"
        is_same_bucket = (
            f"{bucket_start_sql('_time + _offset')} = {bucket_start_sql('_time')}"
        )
        delta_exprs += [
            f"case when _offset = {min_gap_micros} then {column}"
            f" when {is_expiry} and {is_same_bucket} then -{column} end as _gain_{name}",
            f"if({is_expiry} and not {is_same_bucket}, {column}, null) as _due_{name}",
        ]
        scan_outputs |= {
            f"_new_{name}": before(f"_gain_{name}"),
            f"_old_{name}": after(f"_due_{name}"),
        }

    # A null offset marks the row's query event. On timestamp ties, expiries sort first; entries sort before
    # queries if the current timestamp is included in the window, and after them otherwise.
    events_df = df.select(
        *key_cols,
        *value_cols,
        F.struct("*").alias("_row"),
        F.hash(*df.columns).alias("_spread"),
        to_epoch_micros(time_col).alias("_time"),
        F.explode(F.expr(f"array(null, {offsets_sql})")).alias("_offset"),
    ).selectExpr(
        *key_cols,
        f"if(_offset > {min_gap_micros}, _time + _offset, _time) as _at",
        f"{bucket_start_sql('_at')} as _period",
        f"case when _offset is null then 1 when _offset = {min_gap_micros} then {2 * min_gap_micros} else 0 end as _turn",
        "_spread",
        "if(_offset is null, _row, null) as _row",
        *delta_exprs,
    )
    query_events_df = scan(
        events_df, [*key_cols, "_period"], ["_at", "_turn", "_spread"], **scan_outputs
    ).filter("_turn = 1")
    return query_events_df.selectExpr(
        "_row.*", *[f"_new_{name} + _old_{name} as {name}" for name in sum_specs]
    )
