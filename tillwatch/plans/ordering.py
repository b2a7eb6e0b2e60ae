"""Running totals and row numbers over ordered groups of any size.

A plain window function sends each group to a single task. Here rows are range-partitioned by group and
sort keys into slices, so a large group spans many slices. Each slice is processed independently, then
adjusted by offsets from a small table of per-slice totals.

Range boundaries come from sampling, so the slices are materialized before anything is derived from them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import or_zero
from tillwatch.plans.joins import find_hot_keys, join_on, lookup
from tillwatch.sources.storage import materialize

SLICE = "_slice"

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """A sum or maximum of a column over a window frame relative to the current row."""

    column: str
    frame: tuple[int, int]
    aggregate: Callable[[str], Column] = F.sum

    def combine(self, *parts: Column) -> Column:
        """Merge partial results. An empty sum is 0 and an empty maximum is null."""
        if self.aggregate is F.sum:
            return sum(map(or_zero, parts[1:]), or_zero(parts[0]))
        return F.greatest(*parts) if len(parts) > 1 else parts[0]


def before(column: str, aggregate: Callable[[str], Column] = F.sum) -> RunningAggregate:
    """Define an ``F.sum`` or ``F.max`` over the group's preceding rows."""
    return RunningAggregate(column, (_FIRST, -1), aggregate)


def cumulative(
    column: str, aggregate: Callable[[str], Column] = F.sum
) -> RunningAggregate:
    """Define an ``F.sum`` or ``F.max`` over the group's preceding rows and the current row."""
    return RunningAggregate(column, (_FIRST, 0), aggregate)


def after(column: str) -> RunningAggregate:
    """Define a sum over the group's following rows."""
    return RunningAggregate(column, (1, _LAST))


def overall(column: str) -> RunningAggregate:
    """Define a sum over the whole group."""
    return RunningAggregate(column, (_FIRST, _LAST))


def range_partition(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Range-partition and materialize the rows, with the partition id in ``SLICE``; higher ids hold greater keys."""
    return materialize(
        rows.repartitionByRange(*keys).withColumn(SLICE, F.spark_partition_id())
    )


def scan(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    small_groups: bool = False,
    **outputs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, such as ``seen=cumulative("n")``, within each ``by`` group sorted by ``order``.

    Rows that tie in ``order`` share a slice, so pre-aggregate ties or add an id as the final sort key.
    Set ``small_groups`` when group size is bounded for any input; it skips slicing and uses one shuffle instead of two.
    """
    if small_groups:
        windowed_df = _scan_within_slices(rows, by, order, outputs)
        return windowed_df.select(
            *rows.columns,
            *[spec.combine(F.col(name)).alias(name) for name, spec in outputs.items()],
        )
    sliced_df = range_partition(rows, [*by, *order])
    n_slices = max(1, sliced_df.rdd.getNumPartitions())
    # Send each slice to the partition with the same id to keep the tasks balanced.
    partial_df = _scan_within_slices(
        sliced_df.repartitionById(n_slices, SLICE), [SLICE, *by], order, outputs
    )
    partials = {name: [F.col(name)] for name in outputs}
    if n_slices > 1:
        partial_df = join_on(
            partial_df,
            F.broadcast(_compute_slice_offsets(sliced_df, by, outputs)),
            [SLICE, *by],
        )
        partials = {name: [F.col(name), F.col(f"_other_{name}")] for name in outputs}
    output_columns = [
        spec.combine(*partials[name]).alias(name) for name, spec in outputs.items()
    ]
    return partial_df.select(*rows.columns, *output_columns)


def numbered(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    distinct: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``, in one shuffle. The result stays sorted.

    With ``distinct``, ``order`` must contain column names, and the same shuffle deduplicates rows that tie on them.
    """
    keys = [*by, *order]
    if distinct and find_hot_keys(rows, keys):
        # Deduplicate map-side first so a hot key's duplicates do not all reach one task. This costs an extra shuffle.
        rows = rows.dropDuplicates(keys)
    partitioned_df = rows.repartitionByRange(*keys)
    sliced_df = materialize(
        (partitioned_df.dropDuplicates(keys) if distinct else partitioned_df)
        .sortWithinPartitions(*keys)
        .withColumns(
            {SLICE: F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
        )
    )
    slice_stats_df = sliced_df.groupBy(SLICE, *by).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_start")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy(SLICE).rowsBetween(_FIRST, -1)
    )
    offsets_df = slice_stats_df.select(
        SLICE, *by, (or_zero(preceding_count) - F.col("_start") + 1).alias("_shift")
    )
    if by:
        joined_df = lookup(sliced_df, offsets_df, [SLICE, *by], spread_by=["_serial"])
    else:
        # The offsets have one row per slice, so they are small enough to broadcast.
        joined_df = sliced_df.join(F.broadcast(offsets_df), SLICE)
    return joined_df.select(
        *rows.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def _scan_within_slices(
    sliced_df: DataFrame,
    partition_keys: Sequence[str],
    order: Sequence[str | Column],
    outputs: dict[str, RunningAggregate],
) -> DataFrame:
    partition_window = Window.partitionBy(*partition_keys)
    forward_window = partition_window.orderBy(*order)
    # Spark recomputes an unbounded-following frame for every row, so compute those sums in reverse order.
    reverse_window = partition_window.orderBy(F.desc("_step")).rowsBetween(_FIRST, -1)
    return sliced_df.withColumn(
        "_step", F.row_number().over(forward_window)
    ).withColumns(
        {
            name: spec.aggregate(spec.column).over(
                forward_window.rowsBetween(*spec.frame)
                if spec.frame[0] == _FIRST
                else reverse_window
            )
            for name, spec in outputs.items()
        }
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], outputs: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute, for each group and slice, the offset contributed by the group's other slices.

    Only groups that cross a slice boundary are included, so there are at most two rows per slice.
    """
    totals_df = sliced_df.groupBy(SLICE, *by).agg(
        *[spec.aggregate(spec.column).alias(name) for name, spec in outputs.items()]
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(_FIRST, -1)
    following_window = group_window.orderBy(F.desc(SLICE)).rowsBetween(_FIRST, -1)

    def build_offset(name: str, spec: RunningAggregate) -> Column:
        windows = [
            window
            for window, bound in ((preceding_window, _FIRST), (following_window, _LAST))
            if bound in spec.frame
        ]
        return spec.combine(
            *[spec.aggregate(name).over(window) for window in windows]
        ).alias(f"_other_{name}")

    spans_slices = (F.count("*").over(group_window) > 1).alias("_spanning")
    offsets_df = totals_df.select(
        SLICE,
        *by,
        spans_slices,
        *[build_offset(name, spec) for name, spec in outputs.items()],
    )
    return offsets_df.filter("_spanning").drop("_spanning")
