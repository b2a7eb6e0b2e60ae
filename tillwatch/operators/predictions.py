"""Deduplicate, filter and summarize the prediction log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null_sql
from tillwatch.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    to_epoch_micros,
    to_micros,
)
from tillwatch.schema import PROBABILITY_COLUMN

SPIKE_SHARE_THRESHOLD = 0.10


def deduplicate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Deduplicate predictions by ``prediction_id`` and add ``scored_date``."""
    return predictions_df.dropDuplicates(["prediction_id"]).withColumn(
        "scored_date", F.to_date("scored_at")
    )


def filter_recent_predictions(
    predictions_df: DataFrame,
    run_time: datetime | None = None,
    lookback_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return deduplicated predictions made less than ``lookback_seconds`` before ``run_time``, with ``age_seconds``.

    ``run_time`` defaults to the latest prediction's timestamp. The result is empty if none falls in the window.
    """
    run_time_micros = (
        to_micros(run_time)
        if run_time
        else predictions_df.agg(F.max(to_epoch_micros("scored_at"))).first()[0] or 0
    )
    window_start = timestamp_literal(
        run_time_micros - lookback_seconds * MICROS_PER_SECOND + 1
    )
    window_end = timestamp_literal(run_time_micros)
    recent_df = predictions_df.filter(
        F.col("scored_at").between(window_start, window_end)
    ).dropDuplicates(["prediction_id"])
    return recent_df.withColumn(
        "age_seconds",
        (F.lit(run_time_micros) - to_epoch_micros("scored_at")) / MICROS_PER_SECOND,
    )


def flagged_share(predictions_df: DataFrame) -> DataFrame:
    """Compute the daily share of flagged predictions, with running totals and a spike indicator."""
    daily_df = (
        deduplicate_predictions(predictions_df)
        .groupBy("scored_date")
        .agg(
            F.count("*").alias("n_predictions"),
            F.count_if(F.col("prediction") == 1).alias("n_flagged"),
        )
    )
    cumulative_window = Window.orderBy("scored_date")
    share = F.col("n_flagged") / F.col("n_predictions")
    return daily_df.withColumns(
        {
            "flagged_share": share,
            "predictions_total": F.sum("n_predictions").over(cumulative_window),
            "predictions_fraud": F.sum("n_flagged").over(cumulative_window),
            "is_spike": share >= SPIKE_SHARE_THRESHOLD,
        }
    )


def compute_confidence_distribution(predictions_df: DataFrame) -> DataFrame:
    """Compute the prediction count and flagged share per day, model version and probability band of width 0.1.

    Band -1 holds predictions without a finite probability. Empty bands are included so that days are comparable.
    """
    group_by = ["scored_date", "model_version"]
    band_index_sql = " + ".join(
        f"int({finite_or_null_sql(PROBABILITY_COLUMN)} >= 0.{tenth}d)"
        for tenth in range(1, 10)
    )
    banded_df = deduplicate_predictions(predictions_df).withColumn(
        "band", F.expr(f"coalesce({band_index_sql}, -1)")
    )
    band_counts_sql = ", ".join(
        f"struct({band} as band, count_if(band = {band}) as n, count_if(band = {band} and prediction = 1) as n_flagged)"
        for band in range(-1, 10)
    )
    counts_df = banded_df.groupBy(*group_by).agg(
        F.count("*").alias("total"), F.expr(f"array({band_counts_sql})").alias("bands")
    )
    return counts_df.selectExpr(*group_by, "total", "inline(bands)").selectExpr(
        *group_by,
        "band",
        "case when band = -1 then 'none' when band between 2 and 7 then 'medium' else 'high' end as confidence",
        "n as n_predictions",
        "n / total as band_share",
        "n_flagged",
        "try_divide(n_flagged, n) as flagged_share",
    )
