"""Velocity features from the authorization stream, per payment and as a per-cardholder lookup table.

Each payment is stored once and never rewritten. A micro-batch recomputes only the cardholders it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import microdollars_to_dollars, to_microdollars
from tillwatch.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    in_time_range,
    to_epoch_micros,
)
from tillwatch.operators.velocity import IS_PAYMENT_SQL, PAYMENT_COLUMNS, with_velocity
from tillwatch.plans.joins import lookup
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.sources.versioned import ExpiringTable
from tillwatch.streaming.base import StreamJob, is_replay
from tillwatch.streaming.lateness import (
    WatermarkedJob,
    advance_clock,
    deduplicate_against_state,
)

_VELOCITY_SCHEMA = "transactions_last_24h bigint, total_amount_last_24h double, transactions_last_1h bigint"
_STORE_SCHEMA = f"cardholder_no bigint, {_VELOCITY_SCHEMA}, last_ts timestamp_ntz"


class PaymentVelocity(WatermarkedJob):
    """Emit velocity features for each on-time payment once the watermark passes its event time.

    Rejected payments are excluded from both the output and the aggregates. State is evicted as soon as no pending
    payment can need it.
    """

    columns = PAYMENT_COLUMNS
    is_complete = IS_PAYMENT_SQL
    result_schema = (
        f"auth_id bigint, cardholder_no bigint, ts timestamp_ntz, {_VELOCITY_SCHEMA}"
    )

    def settle(
        self, payments: DataFrame, previous_watermark: int | None, watermark: int | None
    ) -> DataFrame:
        should_emit = in_time_range("ts", previous_watermark, watermark)
        if previous_watermark is None:
            return with_velocity(payments.filter(should_emit)).drop("amount")
        history = _filter_by_cardholders(
            payments.filter(
                in_time_range(
                    "ts",
                    previous_watermark - SECONDS_PER_DAY * MICROS_PER_SECOND,
                    watermark,
                )
            ),
            payments.filter(should_emit),
        )
        return with_velocity(history).filter(should_emit).drop("amount")

    def expired_until(self, watermark: int) -> int:
        return watermark - SECONDS_PER_DAY * MICROS_PER_SECOND


class VelocityStore(StreamJob):
    """Maintain each active cardholder's velocity as of the stream clock, for lookup by the scoring service.

    A payment counts for 24 hours from its event time, however late it arrives. Each micro-batch upserts the
    cardholders who have a new payment or a payment leaving the 1-hour or 24-hour window. Reads return the latest
    row per cardholder, and inactive cardholders expire.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._live = ExpiringTable(spark, f"{folder}/state", "ts")
        self._store = ExpiringTable(spark, f"{folder}/store", "last_ts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*PAYMENT_COLUMNS, "received_at")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the affected cardholders into the store, then add the new payments to the state.

        The order matters: if the job stops between the two writes, the replayed batch upserts the same rows.
        """
        state = self._live.latest()
        if batch_df.isEmpty() or is_replay(state, batch_id):
            return
        clock = advance_clock(batch_df, state)
        changed_payments = payments = new_payments = deduplicate_against_state(
            batch_df.filter(IS_PAYMENT_SQL).select(*PAYMENT_COLUMNS), state
        )
        if state:
            exited_1h_window, exited_24h_window = (
                in_time_range(
                    "ts",
                    state.notes["clock"] - window_seconds * MICROS_PER_SECOND + 1,
                    clock - window_seconds * MICROS_PER_SECOND + 1,
                )
                for window_seconds in (SECONDS_PER_HOUR, SECONDS_PER_DAY)
            )
            changed_payments = state.rows.filter(
                exited_1h_window | exited_24h_window
            ).unionByName(new_payments)
            payments = state.rows.unionByName(new_payments)

        metadata = {
            "clock": clock,
            "expired_until": clock - SECONDS_PER_DAY * MICROS_PER_SECOND,
            "delivery": batch_id,
        }
        unexpired_payments = _filter_by_cardholders(
            payments.filter(to_epoch_micros("ts") > metadata["expired_until"]),
            changed_payments,
        )
        totals = unexpired_payments.groupBy("cardholder_no").agg(
            F.count("*").alias("transactions_last_24h"),
            microdollars_to_dollars(F.sum(to_microdollars("amount"))).alias(
                "total_amount_last_24h"
            ),
            F.count_if(
                to_epoch_micros("ts") > clock - SECONDS_PER_HOUR * MICROS_PER_SECOND
            ).alias("transactions_last_1h"),
            F.max("ts").alias("last_ts"),
        )
        self.reject(
            batch_df.filter(f"not ({IS_PAYMENT_SQL})").withColumn(
                "reason", F.lit("incomplete")
            ),
            batch_id,
        )
        self._store.write(
            totals.withColumn("delivery", F.lit(batch_id).cast("bigint")), metadata
        )
        self._live.write(new_payments, metadata)

    def results(self) -> DataFrame:
        if (snapshot := self._store.latest()) is None:
            return create_small_dataframe(self.spark, [], _STORE_SCHEMA)
        latest_record = F.max_by(
            F.struct(*snapshot.rows.drop("delivery").columns), "delivery"
        )
        return (
            snapshot.rows.groupBy("cardholder_no")
            .agg(latest_record.alias("newest"))
            .select("newest.*")
        )


def _filter_by_cardholders(
    payments: DataFrame, reference_payments: DataFrame
) -> DataFrame:
    """Return the payments whose cardholder appears in ``reference_payments``."""
    return lookup(
        payments,
        reference_payments.select("cardholder_no").distinct(),
        ["cardholder_no"],
        "left_semi",
        ["auth_id"],
    )
