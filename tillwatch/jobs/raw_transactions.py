"""Build and publish the raw transactions table from card authorizations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    timestamp_literal,
    to_epoch_micros,
)
from tillwatch.operators.features import (
    device_fingerprint,
    format_padded_id,
    with_calendar_features,
    with_home_location_features,
)
from tillwatch.operators.velocity import (
    PAYMENT_COLUMNS,
    deduplicate_payments,
    with_velocity,
)
from tillwatch.plans.joins import lookup
from tillwatch.plans.parallel import run_concurrently
from tillwatch.schema import RAW_COLUMNS
from tillwatch.sources.files import infer_format
from tillwatch.sources.partitions import replace_partitions, list_partition_dates
from tillwatch.sources.storage import materialize

OUTPUT_FORMATS = ("csv", "parquet")
MINIMUM_AMOUNT = 1.0

_SORT_COLUMNS = ["batch_date", "ts", "row_id"]


def build_raw_transactions(
    auths: DataFrame, cardholders: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return the raw columns, ``auth_id`` and ``received_at`` for each authorization with a cardholder and timestamp.

    Amounts are clamped to a one-dollar minimum and rounded to cents before any features are derived from them.
    Velocity features are computed over ``history``, which must include ``auths`` and defaults to it.
    """
    amount = F.when(
        is_finite("amount"), F.round(F.greatest("amount", F.lit(MINIMUM_AMOUNT)), 2)
    )
    payment_history = deduplicate_payments(
        (auths if history is None else history).select(*PAYMENT_COLUMNS)
    )
    velocity = with_velocity(payment_history.withColumn("amount", amount)).drop(
        "cardholder_no", "ts", "amount"
    )
    # Deduplication leaves the wide rows partitioned by ID, so this join does not shuffle them again.
    payments = deduplicate_payments(
        with_home_location_features(auths, cardholders, with_name=True)
    ).join(velocity, "auth_id")
    derived_columns = {
        "transaction_id": format_padded_id("TXN", "auth_id", 8),
        "cardholder_id": format_padded_id("CH", "cardholder_no", 6),
        "device_fingerprint": device_fingerprint(),
        "amount": amount,
        "amount_log": F.log1p(amount),
    }
    return (
        with_calendar_features(payments)
        .withColumns(derived_columns)
        .select("auth_id", "received_at", *RAW_COLUMNS)
    )


def publish_raw_transactions(
    auths: DataFrame,
    cardholders: DataFrame,
    output: str,
    formats: Sequence[str] = OUTPUT_FORMATS,
    batch_date: date | None = None,
) -> DataFrame:
    """Write raw transactions in time order to ``output/transactions.FORMAT``, and return those written.

    An authorization belongs to the batch of the day it arrived, and ``auth_id`` becomes its ``row_id``. A run writes
    the batch of ``batch_date``; by default the last one published, which may have grown, and all after it. It replaces
    those dates and no other, and reads only the history that their velocity needs.
    """
    spark = auths.sparkSession
    format_by_path = {
        (path := f"{output}/transactions.{name}"): infer_format(path, OUTPUT_FORMATS)
        for name in formats
    }
    start_date = batch_date or min(
        max(list_partition_dates(spark, path), default=date.min)
        for path in format_by_path
    )
    if start_date == date.min:
        raw_df = build_raw_transactions(auths, cardholders)
    else:
        range_sql = f"timestamp_ntz'{start_date}' and timestamp_ntz'{batch_date or date.max} 23:59:59.999999'"
        batch_auths = auths.filter(f"received_at between {range_sql}")
        raw_df = build_raw_transactions(
            batch_auths, cardholders, _get_payment_history(batch_auths, auths)
        )

    output_df = raw_df.selectExpr(
        "auth_id as row_id", *RAW_COLUMNS, "to_date(received_at) as batch_date"
    )
    sorted_df = materialize(
        output_df.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
            *_SORT_COLUMNS
        )
    )

    def write(path: str) -> None:
        replace_partitions(
            sorted_df.sortWithinPartitions(*_SORT_COLUMNS),
            path,
            ["batch_date"],
            format_by_path[path],
            arranged=True,
        )

    run_concurrently(spark, [lambda path=path: write(path) for path in format_by_path])
    return sorted_df.selectExpr("row_id as auth_id", *RAW_COLUMNS)


def _get_payment_history(batch_auths: DataFrame, auths: DataFrame) -> DataFrame:
    """Return the payments of the batch's cardholders within the batch's ``ts`` range, plus a one-day lookback."""
    min_micros, max_micros = (
        value or 0
        for value in batch_auths.agg(
            F.min(to_epoch_micros("ts")), F.max(to_epoch_micros("ts"))
        ).first()
    )
    auths_in_range = auths.filter(
        F.col("ts").between(
            timestamp_literal(min_micros - SECONDS_PER_DAY * MICROS_PER_SECOND),
            timestamp_literal(max_micros),
        )
    )
    return lookup(
        auths_in_range,
        batch_auths.select("cardholder_no").distinct(),
        ["cardholder_no"],
        "left_semi",
        ["auth_id"],
    )
