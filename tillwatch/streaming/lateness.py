"""Watermarking and late data handling for the authorization stream.

Authorizations arrive in ``received_at`` order, so the latest arrival time serves as the stream clock. Event time
cannot be used for this: a terminal whose clock runs ahead would make on-time payments look late.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import null_as_false
from tillwatch.functions.times import MICROS_PER_SECOND, to_epoch_micros
from tillwatch.policy import LATENESS_THRESHOLD_SECONDS
from tillwatch.sources.storage import materialize
from tillwatch.sources.versioned import ExpiringTable, Snapshot
from tillwatch.streaming.base import (
    StatefulStreamJob,
    MicroBatchResult,
    build_range_filter,
)


def is_late() -> Column:
    """Return whether the delay between event time and arrival exceeds the lateness threshold."""
    return null_as_false(
        to_epoch_micros("received_at") - to_epoch_micros("ts")
        > LATENESS_THRESHOLD_SECONDS * MICROS_PER_SECOND
    )


def advance_clock(batch_df: DataFrame, state: Snapshot | None) -> int:
    """Return the latest arrival time seen so far, in epoch microseconds."""
    max_received_at = batch_df.agg(F.max(to_epoch_micros("received_at"))).first()[0]
    return max(max_received_at, state.notes["clock"]) if state else max_received_at


def compute_watermark(clock: int) -> int:
    """Return the event time before which all on-time payments have arrived."""
    return clock - LATENESS_THRESHOLD_SECONDS * MICROS_PER_SECOND


def deduplicate_against_state(payments: DataFrame, state: Snapshot | None) -> DataFrame:
    """Deduplicate payments by ``auth_id`` and drop those already in the state.

    Duplicates share the same event time, so only the batch's time range is read from the state.
    """
    new_payments = payments.dropDuplicates(["auth_id"])
    if state:
        new_payments = new_payments.join(
            state.rows.filter(build_range_filter(payments, "ts")),
            "auth_id",
            "left_anti",
        )
    return materialize(new_payments)


class WatermarkedJob(StatefulStreamJob):
    """Base class for jobs that store each on-time payment once and emit results as the watermark advances.

    Other payments are rejected as 'incomplete', 'late', or 'held_back' (delayed by the feed until the watermark
    had passed their event time).
    """

    columns: list[str]
    is_complete = "ts is not null"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.state = ExpiringTable(spark, self.state.folder, "ts")

    @abstractmethod
    def settle(
        self, payments: DataFrame, previous_watermark: int | None, watermark: int | None
    ) -> DataFrame:
        """Return the results finalized between ``previous_watermark`` and ``watermark``; None means unbounded."""

    @abstractmethod
    def expired_until(self, watermark: int) -> int:
        """Return the event time up to which payments can be evicted because no pending result needs them."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.columns, "received_at")

    def advance(self, batch_df: DataFrame, state: Snapshot | None) -> MicroBatchResult:
        clock = advance_clock(batch_df, state)
        previous_watermark = compute_watermark(state.notes["clock"]) if state else None
        watermark = compute_watermark(clock)
        rejection_reason = F.when(~F.expr(self.is_complete), "incomplete").when(
            is_late(), "late"
        )
        classified_df = batch_df.withColumn(
            "reason",
            rejection_reason.when(
                to_epoch_micros("ts") < previous_watermark, "held_back"
            ),
        )
        new_payments = deduplicate_against_state(
            classified_df.filter("reason is null").select(*self.columns), state
        )
        finalized_df = self.settle(
            state.rows.unionByName(new_payments) if state else new_payments,
            previous_watermark,
            watermark,
        )
        metadata = {"clock": clock, "expired_until": self.expired_until(watermark)}
        return MicroBatchResult(
            new_payments,
            metadata,
            finalized_df,
            classified_df.filter("reason is not null"),
        )

    def remainder(self, state: Snapshot) -> DataFrame:
        return self.settle(state.rows, compute_watermark(state.notes["clock"]), None)
