"""Hourly monitoring job: collect predictions, check drift and performance, alert, report and request retraining.

A run accepts either the full input tables or only their new rows. It detects changed hours in each table using a row
count and an ID checksum, then processes only those hours, in one batch. Late-arriving predictions and labels create a
new revision of an hour's report; its alert and retraining request are emitted only once.

Output layout: ``predictions``, ``verdicts`` and ``field_drift`` as Parquet; ``alerts``, ``retraining_requests`` and
``reports`` as JSON Lines; and the ``progress`` checkpoint, which is written last. Nothing is overwritten: an hour's
current report is the one with the highest ``revision``.
"""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import null_as_false, or_zero
from tillwatch.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    to_micros,
    window_start_micros,
    window_start,
)
from tillwatch.operators.drift import Reference, compute_drift_scores
from tillwatch.operators.performance import is_degraded, compute_live_auc
from tillwatch.operators.predictions import deduplicate_predictions
from tillwatch.plans.joins import lookup
from tillwatch.plans.parallel import run_concurrently
from tillwatch.plans.reshape import merge_summaries, union_all
from tillwatch.policy import DEFAULT_DRIFT_POLICY, DriftPolicy
from tillwatch.schema import REQUEST_FIELDS, TABLE_SCHEMAS, to_ddl
from tillwatch.sources.labelled import LabelledPredictionStore
from tillwatch.sources.partitions import (
    append_new,
    collect_partition_values,
    read_partitions,
)
from tillwatch.sources.storage import append_document, read_latest_document, materialize
from tillwatch.sources.tables import create_small_dataframe

_PER_HOUR = ["hour_start"]
_DRIFT = """hour_start timestamp_ntz, drifted_features string, drift_score double, drift_detected boolean,
    severe_drift boolean"""
_ALERTS = "hour_start timestamp_ntz, severity string, drift_score double, drifted_features string, action string"
_REPORTS = """hour_start timestamp_ntz, predictions_analyzed bigint, drifted_features string,
    drift_score double, drift_detected boolean, severity string, retrain boolean, current_auc double,
    performance_degraded boolean, status string, revision int"""


def run_hourly_monitoring(
    log: DataFrame,
    output: str,
    reference: DataFrame | Reference | None = None,
    verdicts: DataFrame | None = None,
    first_hour: datetime = datetime.min,
    last_hour: datetime = datetime.max,
    policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
    now: datetime | None = None,
) -> DataFrame:
    """Update and return the reports for the hours that start between ``first_hour`` and ``last_hour``.

    Hours that have not ended by ``now`` (default: the current time) are deferred to a later run. The drift check is
    skipped without ``reference``, and the performance check is skipped without ``verdicts``.
    """
    spark = log.sparkSession
    lower_bound = timestamp_literal(to_micros(first_hour))
    upper_bound = timestamp_literal(to_micros(last_hour))
    # Filter on the raw timestamp so the predicate is pushed down to the scan.
    log = log.filter(
        F.col("scored_at").between(lower_bound, upper_bound + F.expr("interval 1 hour"))
    )
    log = log.filter(
        window_start("scored_at", SECONDS_PER_HOUR).between(lower_bound, upper_bound)
    )
    if verdicts is None:
        verdicts = create_small_dataframe(
            spark, [], to_ddl(TABLE_SCHEMAS["fraud_labels"])
        )

    checkpoint = read_latest_document(spark, f"{output}/progress") or {
        "log": {},
        "verdicts": {},
        "waiting": [],
    }
    checksum_tasks = (
        lambda: _compute_hourly_checksums(log, "scored_at", "prediction_id"),
        lambda: _compute_hourly_checksums(verdicts, "labeled_at", "label_id"),
    )
    checksums = dict(zip(("log", "verdicts"), run_concurrently(spark, checksum_tasks)))
    changed_log_hours, changed_verdict_hours = (
        {int(hour) for hour, _ in checksums[name].items() - checkpoint[name].items()}
        for name in checksums
    )
    pending_hours = changed_log_hours | set(checkpoint["waiting"])
    due_hours = {
        hour
        for hour in pending_hours
        if hour + SECONDS_PER_HOUR * MICROS_PER_SECOND
        <= to_micros(now or datetime.now(UTC))
    }

    if changed_log_hours or changed_verdict_hours or due_hours:
        changed_dfs = log.filter(
            _in_hours("scored_at", changed_log_hours)
        ), verdicts.filter(_in_hours("labeled_at", changed_verdict_hours))
        _update_hourly_reports(*changed_dfs, due_hours, reference, output, policy)
        progress = {name: checkpoint[name] | checksums[name] for name in checksums}
        append_document(
            spark,
            f"{output}/progress",
            {**progress, "waiting": sorted(pending_hours - due_hours)},
        )
    return (
        _load_latest_reports(spark, output)
        .filter(F.col("hour_start").between(lower_bound, upper_bound))
        .drop("revision")
    )


def load_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Load the drift alerts: one per drifted hour, recorded when the drift was first detected."""
    return read_partitions(spark, f"{output}/alerts", _ALERTS, "json")


def _compute_hourly_checksums(
    rows: DataFrame, time_col: str, key: str
) -> dict[str, str]:
    """Return a checksum of each hour's row count and IDs, keyed by the hour's start in epoch microseconds."""
    checksum = F.concat_ws(":", F.count("*"), F.sum(F.hash(key)))
    return dict(
        rows.groupBy(window_start_micros(time_col, SECONDS_PER_HOUR).cast("string"))
        .agg(checksum)
        .collect()
    )


def _in_hours(time_col: str, hours: Collection[int], date: str | None = None) -> Column:
    """Build a predicate matching the given hours, with range bounds for file skipping and date partition pruning."""
    if not hours:
        return F.lit(False)
    start = timestamp_literal(min(hours))
    end = timestamp_literal(max(hours) + SECONDS_PER_HOUR * MICROS_PER_SECOND)
    predicate = F.col(time_col).between(start, end) & window_start_micros(
        time_col, SECONDS_PER_HOUR
    ).isin(list(hours))
    return (
        predicate & F.col(date).between(F.to_date(start), F.to_date(end))
        if date
        else predicate
    )


def _load_latest_reports(spark: SparkSession, output: str) -> DataFrame:
    reports = read_partitions(spark, f"{output}/reports", _REPORTS, "json")
    latest_revision = F.max("revision").over(Window.partitionBy(*_PER_HOUR))
    return (
        reports.withColumn("newest", latest_revision)
        .filter("revision = newest")
        .drop("newest")
    )


def _update_hourly_reports(
    log: DataFrame,
    verdicts: DataFrame,
    due_hours: set[int],
    reference: DataFrame | Reference | None,
    output: str,
    policy: DriftPolicy,
) -> None:
    """Store the new rows, analyze the due hours, and recompute performance for hours whose labels changed."""
    spark = log.sparkSession
    store = LabelledPredictionStore(spark, output)
    previous_reports = _load_latest_reports(spark, output)
    stored_predictions = store.predictions().filter(
        _in_hours("scored_at", due_hours, "scored_date")
    )
    predictions = materialize(
        deduplicate_predictions(union_all(log, stored_predictions))
    )
    due_predictions = predictions.filter(_in_hours("scored_at", due_hours)).withColumn(
        "hour_start", window_start("scored_at", SECONDS_PER_HOUR)
    )
    hourly_counts = due_predictions.groupBy(*_PER_HOUR).agg(
        F.count("*").alias("predictions_analyzed")
    )
    relabelled_hours = _find_hours_with_verdicts(verdicts, store) - due_hours

    def check_performance() -> DataFrame:
        run_concurrently(
            spark,
            (
                lambda: store.add_predictions(predictions),
                lambda: store.upsert_verdicts(verdicts),
            ),
        )
        labelled_df = store.read(
            _in_hours("scored_at", due_hours | relabelled_hours, "scored_date")
        )
        return compute_live_auc(
            labelled_df.withColumn(
                "hour_start", window_start("scored_at", SECONDS_PER_HOUR)
            ),
            _PER_HOUR,
        )

    check_results = run_concurrently(
        spark,
        (
            lambda: _check_drift(
                due_predictions, hourly_counts, reference, output, policy
            ),
            check_performance,
        ),
    )
    relabelled_reports = previous_reports.filter(
        _in_hours("hour_start", relabelled_hours)
    ).withColumnRenamed("retrain", "severe_drift")
    hourly_metrics = merge_summaries(
        _PER_HOUR, hourly_counts, relabelled_reports, *check_results
    ).filter("predictions_analyzed is not null")
    changed_reports = _build_reports(hourly_metrics).subtract(
        previous_reports.drop("revision")
    )
    versioned_reports = changed_reports.join(
        previous_reports.select(*_PER_HOUR, "revision"), _PER_HOUR, "left"
    )
    _write_reports(
        materialize(versioned_reports.withColumn("revision", or_zero("revision") + 1)),
        output,
    )


def _find_hours_with_verdicts(
    verdicts: DataFrame, store: LabelledPredictionStore
) -> set[int]:
    """Return the scoring hours of the stored predictions that match the verdicts on ``transaction_id``."""
    stored_predictions = store.predictions().withColumn(
        "hour", window_start_micros("scored_at", SECONDS_PER_HOUR)
    )
    if not stored_predictions.inputFiles():
        return set()
    labelled_ids = verdicts.select("transaction_id").distinct()
    return set(
        collect_partition_values(
            lookup(
                stored_predictions,
                labelled_ids,
                ["transaction_id"],
                "left_semi",
                ["prediction_id"],
            ),
            "hour",
        )
    )


def _check_drift(
    predictions: DataFrame,
    hourly_counts: DataFrame,
    reference: DataFrame | Reference | None,
    output: str,
    policy: DriftPolicy,
) -> DataFrame:
    """Append the per-field drift results and return the hourly drift scores.

    An hour's latest field results are those with the highest ``predictions_analyzed``.
    """
    if reference is None or predictions.isEmpty():
        return create_small_dataframe(predictions.sparkSession, [], _DRIFT)
    if isinstance(reference, DataFrame):
        reference = Reference.of(reference, REQUEST_FIELDS)
    field_drift = materialize(
        reference.report(predictions, _PER_HOUR, policy).join(hourly_counts, _PER_HOUR)
    )
    append_new(
        field_drift,
        f"{output}/field_drift",
        [*_PER_HOUR, "feature", "predictions_analyzed"],
    )
    return compute_drift_scores(field_drift, _PER_HOUR, policy)


def _build_reports(hourly_metrics: DataFrame) -> DataFrame:
    detected = null_as_false(F.col("drift_detected"))
    severe = null_as_false(F.col("severe_drift"))
    degraded = is_degraded("auc_roc")
    return hourly_metrics.select(
        "hour_start",
        "predictions_analyzed",
        F.coalesce("drifted_features", F.lit("")).alias("drifted_features"),
        "drift_score",
        detected.alias("drift_detected"),
        F.when(severe, "SEVERE").when(detected, "MODERATE").alias("severity"),
        severe.alias("retrain"),
        F.col("auc_roc").alias("current_auc"),
        degraded.alias("performance_degraded"),
        F.when(detected | degraded, "degraded").otherwise("healthy").alias("status"),
    )


def _write_reports(reports: DataFrame, output: str) -> None:
    def append_records(df: DataFrame, table_name: str, *extra_keys: str) -> None:
        append_new(
            df, f"{output}/{table_name}", [*_PER_HOUR, *extra_keys], file_format="json"
        )

    drift_columns = ("hour_start", "drift_score", "drifted_features")
    action_expr = "if(retrain, 'retrain', 'watch') as action"
    write_tasks = (
        lambda: append_records(
            reports.filter("drift_detected").selectExpr(
                *drift_columns, "severity", action_expr
            ),
            "alerts",
        ),
        lambda: append_records(
            reports.filter("retrain").select(*drift_columns), "retraining_requests"
        ),
    )
    run_concurrently(reports.sparkSession, write_tasks)
    append_records(reports, "reports", "revision")
