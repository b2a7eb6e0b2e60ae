"""Velocity features: each cardholder's payment count and spend over trailing time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import microdollars_to_dollars, to_microdollars
from tillwatch.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tillwatch.plans.trailing import TrailingSum, with_trailing_sums

PAYMENT_COLUMNS = ["auth_id", "cardholder_no", "ts", "amount"]
IS_PAYMENT_SQL = "cardholder_no is not null and ts is not null"


def deduplicate_payments(auths_df: DataFrame) -> DataFrame:
    """Keep authorizations that have a cardholder and a timestamp, deduplicated by ``auth_id``."""
    return auths_df.filter(IS_PAYMENT_SQL).dropDuplicates(["auth_id"])


def with_velocity(payments_df: DataFrame) -> DataFrame:
    """Add the velocity columns based on event time, regardless of arrival order.

    Both window bounds are exclusive: only strictly earlier payments count, and a payment exactly one
    hour or one day earlier falls outside the corresponding window.
    """
    trailing_sums = {
        "transactions_last_24h": TrailingSum("_one", SECONDS_PER_DAY),
        "total_amount_last_24h": TrailingSum("_spend", SECONDS_PER_DAY),
        "transactions_last_1h": TrailingSum("_one", SECONDS_PER_HOUR),
    }
    prepared_df = payments_df.withColumns(
        {"_one": F.lit(1), "_spend": to_microdollars("amount")}
    )
    return (
        with_trailing_sums(prepared_df, ["cardholder_no"], "ts", trailing_sums)
        .withColumn(
            "total_amount_last_24h",
            microdollars_to_dollars(F.col("total_amount_last_24h")),
        )
        .drop("_one", "_spend")
    )
