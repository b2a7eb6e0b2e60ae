"""Smoothing, severity classification and alerting for gauge metrics scraped from the service's replicas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    from_epoch_micros,
    to_epoch_micros,
    window_start,
)
from tillwatch.plans.ordering import before, scan, cumulative
from tillwatch.plans.trailing import TrailingSum, with_trailing_sums
from tillwatch.policy import DEFAULT_DRIFT_POLICY, MIN_SERVING_AUC

DRIFT_GAUGE = "drift_score"
AUC_GAUGE = "model_auc"
AUC_WARNING_THRESHOLD = 0.80


def get_valid_readings(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return the finite readings of the given metrics, deduplicated by metric, replica and scrape time."""
    valid_samples = samples.filter(
        F.col("metric_name").isin(*metrics) & is_finite("reading")
    )
    return valid_samples.dropDuplicates(["metric_name", "replica_name", "scraped_at"])


def hourly_mean(samples: DataFrame, metric: str = DRIFT_GAUGE) -> DataFrame:
    """Return each reading with its replica's unweighted one-hour rolling mean, including the reading itself."""
    readings = get_valid_readings(samples, metric).select(
        "replica_name", "scraped_at", "reading", F.lit(1).alias("one")
    )
    trailing_sums = {
        "n_samples": TrailingSum("one", SECONDS_PER_HOUR),
        "total": TrailingSum("reading", SECONDS_PER_HOUR),
    }
    return with_trailing_sums(
        readings, ["replica_name"], "scraped_at", trailing_sums, include_now=True
    ).selectExpr(
        "replica_name",
        "scraped_at",
        "reading",
        "n_samples",
        "total / n_samples as hourly_mean",
    )


def detect_sustained_alerts(
    samples: DataFrame,
    threshold: float = DEFAULT_DRIFT_POLICY.severe_from,
    min_duration_seconds: int = 600,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Return one row per period in which a replica's drift gauge exceeded ``threshold`` for the minimum duration.

    A period ends at a reading at or below the threshold, or at a scrape gap longer than ``max_gap_seconds``.
    """
    readings = get_valid_readings(samples, DRIFT_GAUGE).select(
        "replica_name", to_epoch_micros("scraped_at").alias("at"), "reading"
    )
    with_sample = readings.withColumn("sample", F.struct("at", "reading"))
    breaches = scan(
        with_sample, ["replica_name"], ["at"], previous=before("sample", F.max)
    ).filter(F.col("reading") > threshold)

    scrape_time = F.col("at")
    is_continuation = (F.col("previous.reading") > threshold) & (
        scrape_time - F.col("previous.at") <= max_gap_seconds * MICROS_PER_SECOND
    )
    with_period_start = breaches.select(
        *readings.columns,
        F.when(is_continuation, None).otherwise(scrape_time).alias("start")
    )
    fired_at = F.min(
        F.when(
            scrape_time - F.col("since") >= min_duration_seconds * MICROS_PER_SECOND,
            scrape_time,
        )
    )
    return (
        scan(
            with_period_start,
            ["replica_name"],
            ["at"],
            since=cumulative("start", F.max),
        )
        .groupBy("replica_name", from_epoch_micros(F.col("since")).alias("started_at"))
        .agg(
            from_epoch_micros(fired_at).alias("fired_at"),
            from_epoch_micros(F.max(scrape_time)).alias("ended_at"),
            F.count("*").alias("n_samples"),
            F.max("reading").alias("peak_reading"),
        )
        .filter("fired_at is not null")
    )


def summarize_alert_levels(samples: DataFrame) -> DataFrame:
    """Count ok, warning and critical readings per gauge and hour, and report the highest severity."""
    reading = F.col("reading")
    is_drift = F.col("metric_name") == DRIFT_GAUGE
    is_critical = F.when(
        is_drift, reading > DEFAULT_DRIFT_POLICY.severe_from
    ).otherwise(reading < MIN_SERVING_AUC)
    is_ok = F.when(is_drift, reading <= DEFAULT_DRIFT_POLICY.detected_from).otherwise(
        reading >= AUC_WARNING_THRESHOLD
    )
    max_severity = "case when n_critical > 0 then 'critical' when n_warning > 0 then 'warning' else 'ok' end"
    return (
        get_valid_readings(samples, DRIFT_GAUGE, AUC_GAUGE)
        .groupBy(
            "metric_name",
            window_start("scraped_at", SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(
            F.count_if(is_ok).alias("n_ok"),
            F.count_if(~is_ok & ~is_critical).alias("n_warning"),
            F.count_if(is_critical).alias("n_critical"),
            F.count_distinct(F.when(is_critical, F.col("replica_name"))).alias(
                "critical_replicas"
            ),
        )
        .withColumn("worst_band", F.expr(max_severity))
    )
