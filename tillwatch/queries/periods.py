"""Date split of the transaction table into the two periods that the built-in queries compare."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST_WEEK_START = date(2025, 3, 24)


def split_history_and_latest_week(
    transactions: DataFrame, start: date = LATEST_WEEK_START
) -> tuple[DataFrame, DataFrame]:
    """Split transactions by ``batch_date`` into those before ``start`` and those on or after it."""
    return transactions.filter(F.col("batch_date") < start), transactions.filter(
        F.col("batch_date") >= start
    )
