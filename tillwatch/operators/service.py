"""Health metrics for the scoring service, computed from its access log."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite, or_zero
from tillwatch.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_epoch_micros,
    window_start,
)
from tillwatch.plans.quantiles import compute_exact_quantiles
from tillwatch.plans.reshape import merge_summaries

WINDOW_SECONDS = 300

# Upper bounds of the dashboard's latency buckets, in seconds.
LATENCY_BUCKETS = {
    "le_10ms": 0.01,
    "le_50ms": 0.05,
    "le_100ms": 0.1,
    "le_500ms": 0.5,
    "le_1s": 1.0,
    "le_5s": 5.0,
}

# (warning, critical) thresholds; a metric must exceed a threshold to reach that alert level.
ERROR_PERCENT_LIMITS = (1, 5)
LATENCY_P95_LIMITS = (0.1, 0.2)
ROLLBACK_ERROR_RATE_THRESHOLD = 0.05


def request_rate(calls_df: DataFrame) -> DataFrame:
    """Compute the call count and requests per second by window, endpoint, method and status."""
    grouped = _deduplicate_and_window(calls_df).groupBy(
        "window_start", "endpoint", "http_method", "status_code"
    )
    return grouped.agg(
        F.count("*").alias("n_calls"),
        (F.count("*") / WINDOW_SECONDS).alias("requests_per_second"),
    )


def compute_api_health(calls_df: DataFrame) -> DataFrame:
    """Compute the error percentage, exact latency percentiles and alert levels for each window.

    ``silent_windows_before`` counts the consecutive windows with no traffic immediately before each one.
    """
    windowed_df = _deduplicate_and_window(calls_df)
    by = ["window_start"]
    counts_df = windowed_df.groupBy(*by).agg(
        F.count("*").alias("n_calls"),
        (100 * _count_errors() / F.count("*")).alias("error_percent"),
    )
    probabilities = {"latency_p50": 0.5, "latency_p95": 0.95, "latency_p99": 0.99}
    latencies_df = compute_exact_quantiles(
        windowed_df, by, _valid_latency(), probabilities
    )
    # An unpartitioned window is safe here because the data is aggregated to one row per five minutes.
    gap_micros = to_epoch_micros("window_start") - F.lag(
        to_epoch_micros("window_start")
    ).over(Window.orderBy(*by))
    return merge_summaries(by, counts_df, latencies_df).withColumns(
        {
            "error_band": _alert_level(F.col("error_percent"), *ERROR_PERCENT_LIMITS),
            "latency_band": _alert_level(F.col("latency_p95"), *LATENCY_P95_LIMITS),
            "silent_windows_before": or_zero(
                (gap_micros / (WINDOW_SECONDS * MICROS_PER_SECOND)).cast("bigint") - 1
            ),
        }
    )


def compute_latency_histogram(calls_df: DataFrame) -> DataFrame:
    """Compute a cumulative latency histogram per window and endpoint, and interpolate the p95 from its buckets."""
    histogram_df = (
        _deduplicate_and_window(calls_df.filter(_has_valid_latency()))
        .groupBy("window_start", "endpoint")
        .agg(
            F.count("*").alias("n_calls"),
            *[
                F.expr(f"count_if(latency_seconds <= {bound}d) as {name}")
                for name, bound in LATENCY_BUCKETS.items()
            ],
        )
    )
    when_clauses = [
        f"when 100 * {count} >= 95 * n_calls"
        f" then {low}d + ({high}d - {low}d) * (0.95d * n_calls - {prev_count}) / ({count} - {prev_count})"
        for (prev_count, low), (count, high) in pairwise(
            [("0", 0), *LATENCY_BUCKETS.items()]
        )
    ]
    max_bound = max(LATENCY_BUCKETS.values())
    return histogram_df.withColumn(
        "bucket_p95", F.expr(f"case {' '.join(when_clauses)} else {max_bound}d end")
    )


def compare_canary_versions(calls_df: DataFrame) -> DataFrame:
    """Compare each model version's hourly traffic and error rate with those of the other versions.

    ``roll_back`` marks the first hour in which a version exceeds the error rate threshold.
    """
    hourly_df = (
        calls_df.filter("model_version is not null")
        .dropDuplicates(["call_id"])
        .groupBy(
            window_start("started_at", SECONDS_PER_HOUR).alias("hour_start"),
            "model_version",
        )
        .agg(
            F.count("*").alias("n_calls"),
            _count_errors().alias("errors"),
            F.avg(_valid_latency()).alias("mean_latency"),
        )
    )
    n_calls = F.col("n_calls")
    errors = F.col("errors")
    hour_window = Window.partitionBy("hour_start")
    total_calls = F.sum(n_calls).over(hour_window)
    total_errors = F.sum(errors).over(hour_window)
    is_breach = errors / n_calls > ROLLBACK_ERROR_RATE_THRESHOLD
    cumulative_breaches = F.count_if(is_breach).over(
        Window.partitionBy("model_version").orderBy("hour_start")
    )
    return hourly_df.select(
        "hour_start",
        "model_version",
        n_calls,
        (n_calls / total_calls).alias("traffic_share"),
        (errors / n_calls).alias("error_rate"),
        F.try_divide(total_errors - errors, total_calls - n_calls).alias(
            "others_error_rate"
        ),
        "mean_latency",
        is_breach.alias("breach"),
        (is_breach & (cumulative_breaches == 1)).alias("roll_back"),
    )


def _deduplicate_and_window(calls_df: DataFrame) -> DataFrame:
    return calls_df.dropDuplicates(["call_id"]).withColumn(
        "window_start", window_start("started_at", WINDOW_SECONDS)
    )


def _has_valid_latency() -> Column:
    return is_finite("latency_seconds") & (F.col("latency_seconds") >= 0)


def _valid_latency() -> Column:
    return F.when(_has_valid_latency(), F.col("latency_seconds"))


def _count_errors() -> Column:
    return F.count_if(F.col("status_code").between(500, 599))


def _alert_level(
    metric: Column, warning_threshold: float, critical_threshold: float
) -> Column:
    return (
        F.when(metric > critical_threshold, "critical")
        .when(metric > warning_threshold, "warning")
        .when(metric.isNotNull(), "ok")
    )
