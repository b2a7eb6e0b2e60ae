"""Monitoring queries for the production scoring service: decisions, live performance, traffic and gauges."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import (
    canary,
    decisions,
    gauges,
    performance,
    predictions,
    service,
)
from tillwatch.sources.tables import load


def risk_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map logged probabilities to decisions and risk levels, flagging borderline cases for analyst review."""
    return decisions.compute_risk_decisions(load(spark, sf_dir, "prediction_log"))


def fallback_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each transaction against the fallback rules used when no model is available."""
    flags_df = decisions.with_fallback_flags(load(spark, sf_dir, "card_transactions"))
    return flags_df.select(
        "row_id", "large_amount", "foreign_late", "high_velocity", "flagged"
    )


def flagged_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily share of flagged predictions, with cumulative counts and a spike flag."""
    return predictions.flagged_share(load(spark, sf_dir, "prediction_log"))


def confidence_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute prediction counts and the flagged share per day, model version and confidence band."""
    return predictions.compute_confidence_distribution(
        load(spark, sf_dir, "prediction_log")
    )


def version_ab_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test whether each staged version has a significantly higher catch rate than production on days both served."""
    return canary.compare_with_production(
        *_load_predictions_and_labels(spark, sf_dir),
        load(spark, sf_dir, "model_versions")
    )


def track_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each model version on its labelled live predictions and flag degradation."""
    return performance.compute_performance_by_version(
        *_load_predictions_and_labels(spark, sf_dir)
    )


def daily_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily live metrics per model, alerting when average precision is over 5% below the holdout baseline."""
    return performance.compute_daily_performance(
        *_load_predictions_and_labels(spark, sf_dir),
        load(spark, sf_dir, "holdout_scores")
    )


def business_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily catch rate, false-positive rate, estimated savings and customers incorrectly flagged."""
    return performance.compute_business_metrics(
        *_load_predictions_and_labels(spark, sf_dir)
    )


def missed_fraud_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank merchant category and channel combinations by missed fraud count for each week."""
    return performance.summarize_missed_frauds(
        *_load_predictions_and_labels(spark, sf_dir)
    )


def label_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily label coverage and delay, which indicate when a day's metrics become reliable."""
    return performance.compute_label_delays(
        *_load_predictions_and_labels(spark, sf_dir)
    )


def request_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute requests per second by five-minute window, endpoint, HTTP method and status code."""
    return service.request_rate(load(spark, sf_dir, "api_calls"))


def api_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute error percentage, exact latency percentiles, alert levels and traffic gaps per five-minute window."""
    return service.compute_api_health(load(spark, sf_dir, "api_calls"))


def latency_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dashboard's latency histogram and interpolated p95 per endpoint and five-minute window."""
    return service.compute_latency_histogram(load(spark, sf_dir, "api_calls"))


def canary_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare concurrently serving versions by hour, recommending rollback when the error rate exceeds 5%."""
    return service.compare_canary_versions(load(spark, sf_dir, "api_calls"))


def drift_gauge_hourly_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the trailing one-hour moving average of each replica's drift gauge."""
    return gauges.hourly_mean(load(spark, sf_dir, "gauge_samples"))


def sustained_drift_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each period in which a replica reported severe drift for at least ten minutes."""
    return gauges.detect_sustained_alerts(load(spark, sf_dir, "gauge_samples"))


def gauge_alert_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify drift and AUC gauge readings as ok, warning or critical, aggregated hourly across all replicas."""
    return gauges.summarize_alert_levels(load(spark, sf_dir, "gauge_samples"))


def _load_predictions_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, sf_dir, "prediction_log"), load(spark, sf_dir, "fraud_labels")
