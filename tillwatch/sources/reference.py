"""The reference dataset for drift detection: a stored table of the most recently delivered transactions."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import or_zero
from tillwatch.plans.ordering import before, scan
from tillwatch.schema import LABEL_COLUMN
from tillwatch.sources.versioned import VersionedTable

DEFAULT_CAPACITY = 100_000

# Row ids are unique, so a block of ids holds at most 2**14 rows.
_BLOCK_EXPR = "shiftright(row_id, 14) as block"
_TOTAL_EXPRS = {
    "n_rows": "count(*)",
    "n_labels": f"count({LABEL_COLUMN})",
    "label_sum": f"sum(coalesce({LABEL_COLUMN}, 0))",
}


class ReferenceState(NamedTuple):
    """The row count and fraud rate (mean label) of the reference at a point in time."""

    n_rows: int
    fraud_rate: float | None


class RollingReference:
    """A rolling window of batches appended in date order.

    Every append after the first trims the table to the last ``capacity`` rows, ordered by ``batch_date``
    and then ``row_id``. The table metadata tracks which dates have been appended.
    """

    def __init__(
        self, spark: SparkSession, folder: str, capacity: int = DEFAULT_CAPACITY
    ) -> None:
        if capacity < 1:
            raise ValueError("The capacity must be at least one row")
        self.capacity = capacity
        self._table = VersionedTable(spark, folder)

    def read(self) -> DataFrame | None:
        """Return the reference rows, or None if no batch has been appended."""
        snapshot = self._table.latest()
        return snapshot.rows if snapshot else None

    def history(self) -> dict[date, ReferenceState]:
        """Return the state of the reference after each appended batch, keyed by batch date."""
        snapshot = self._table.latest()
        metadata = snapshot.notes if snapshot else {}
        return {
            date.fromisoformat(day): ReferenceState(*state)
            for day, state in metadata.items()
        }

    def append(self, batches_df: DataFrame, revised: Sequence[date] = ()) -> None:
        """Append all new batches in a single write, with the same result as appending them one at a time.

        Batches for the ``revised`` dates replace the rows previously appended for those dates.
        """
        history, existing_df = {
            day: state for day, state in self.history().items() if day not in revised
        }, self.read()
        merged_df = batches_df.filter(~F.col("batch_date").isin(list(history)))
        if existing_df is not None:
            merged_df = existing_df.filter(
                F.col("batch_date").isin(list(history))
            ).unionByName(merged_df)
        batch_offsets = _get_offsets_by_date(merged_df)
        new_dates = sorted(batch_offsets.keys() - history.keys())
        if not new_dates:
            return

        # After each append, the reference is a contiguous range of the merged rows ending at the latest batch so far.
        end_offsets = {day: batch_offsets[max([day, *history])] for day in new_dates}
        n_dropped = {
            day: max(0, end.n_rows - self.capacity) for day, end in end_offsets.items()
        }
        if not history:
            n_dropped[new_dates[0]] = 0
        start_offsets = {
            0: _Mark(),
            **_get_offsets_by_position(
                merged_df, sorted(set(n_dropped.values()) - {0})
            ),
        }
        history |= {
            day: end_offsets[day].since(start_offsets[n_dropped[day]])
            for day in new_dates
        }

        retained_df = merged_df.filter(
            start_offsets[n_dropped[new_dates[-1]]].lies_before_row()
        )
        self._table.write(
            retained_df.hint("rebalance"),
            {str(day): state for day, state in history.items()},
        )


class _Mark(NamedTuple):
    """An offset into the ordered rows: the cumulative totals up to it and the key of the preceding row."""

    n_rows: int = 0
    n_labels: int = 0
    label_sum: int = 0
    batch_date: date | None = None
    row_id: int | None = None

    def since(self, start: "_Mark") -> ReferenceState:
        n_labels = self.n_labels - start.n_labels
        fraud_rate = (self.label_sum - start.label_sum) / n_labels if n_labels else None
        return ReferenceState(self.n_rows - start.n_rows, fraud_rate)

    def lies_before_row(self) -> Column:
        if self.row_id is None:
            return F.lit(True)
        date_col = F.col("batch_date")
        return (date_col > self.batch_date) | (
            (date_col == self.batch_date) & (F.col("row_id") > self.row_id)
        )


def _build_total_columns() -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in _TOTAL_EXPRS.items()]


def _get_offsets_by_date(df: DataFrame) -> dict[date, _Mark]:
    running_totals, offsets = dict.fromkeys(_TOTAL_EXPRS, 0), {}
    for batch in sorted(
        df.groupBy("batch_date")
        .agg(*_build_total_columns(), F.max("row_id").alias("row_id"))
        .collect()
    ):
        running_totals = {
            name: total + batch[name] for name, total in running_totals.items()
        }
        offsets[batch.batch_date] = _Mark(
            **running_totals, batch_date=batch.batch_date, row_id=batch.row_id
        )
    return offsets


def _get_offsets_by_position(df: DataFrame, positions: list[int]) -> dict[int, _Mark]:
    """Return the offset just after the row at each 1-based position.

    To avoid a global sort of the rows, order the id blocks and sort only within those containing a position.
    """
    if not positions:
        return {}
    keyed_df = df.selectExpr("batch_date", "row_id", LABEL_COLUMN, _BLOCK_EXPR)
    blocks_df = keyed_df.groupBy("batch_date", "block").agg(*_build_total_columns())
    cumulative_df = scan(
        blocks_df,
        [],
        ["batch_date", "block"],
        **{f"{name}_before": before(name) for name in _TOTAL_EXPRS},
    )
    start = F.col("n_rows_before")
    target_blocks_df = cumulative_df.filter(
        F.exists(
            F.lit(positions),
            lambda pos: pos.between(start + 1, start + F.col("n_rows")),
        )
    )

    block_window = Window.partitionBy("batch_date", "block").orderBy("row_id")
    running_totals = {
        name: or_zero(f"{name}_before") + F.expr(sql).over(block_window)
        for name, sql in _TOTAL_EXPRS.items()
    }
    # Safe to broadcast: there is only one target block per position.
    candidates_df = keyed_df.join(
        F.broadcast(target_blocks_df.drop(*_TOTAL_EXPRS)), ["batch_date", "block"]
    ).withColumns(running_totals)
    offsets_df = candidates_df.filter(F.col("n_rows").isin(positions)).select(
        *_Mark._fields
    )
    return {row.n_rows: _Mark(*row) for row in offsets_df.collect()}
