"""Payment totals per hour and merchant category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, or_zero
from tillwatch.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    in_time_range,
    window_start,
)
from tillwatch.streaming.lateness import WatermarkedJob


class HourlyTotals(WatermarkedJob):
    """Aggregate each hourly window once, when the watermark reaches its end. Rejected payments are excluded."""

    columns = ["auth_id", "ts", "merchant_category", "is_online", "amount"]
    result_schema = """window_start timestamp_ntz, merchant_category string, n_payments bigint,
        n_online bigint, total_amount double, max_amount double"""

    def settle(
        self, payments: DataFrame, previous_watermark: int | None, watermark: int | None
    ) -> DataFrame:
        closed_window_payments = payments.filter(
            in_time_range(
                "ts",
                previous_watermark and _truncate_to_hour(previous_watermark),
                watermark and _truncate_to_hour(watermark),
            )
        )
        return closed_window_payments.groupBy(
            window_start("ts", SECONDS_PER_HOUR).alias("window_start"),
            "merchant_category",
        ).agg(
            F.count("*").alias("n_payments"),
            F.count_if("is_online").alias("n_online"),
            or_zero(F.sum(finite_or_null("amount"))).alias("total_amount"),
            F.max(finite_or_null("amount")).alias("max_amount"),
        )

    def expired_until(self, watermark: int) -> int:
        return _truncate_to_hour(watermark) - 1


def _truncate_to_hour(epoch_micros: int) -> int:
    return epoch_micros - epoch_micros % (SECONDS_PER_HOUR * MICROS_PER_SECOND)
