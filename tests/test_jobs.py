"""Tests for the outputs of scheduled jobs and for idempotent reruns after an interruption."""

import json
from bisect import bisect
from datetime import date, datetime
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_data_files,
    run_sql,
    make_valid_transaction,
    stopping_at,
    make_table,
)
from tillwatch.cli import main
from tillwatch.errors import NotFittedError
from tillwatch.functions.times import to_epoch_micros
from tillwatch.jobs import analyst_review, daily_data, hourly_monitoring
from tillwatch.jobs.analyst_review import (
    load_review_queue,
    load_reviewed_training_rows,
    run_analyst_review,
)
from tillwatch.jobs.daily_data import (
    load_preprocessor,
    load_rejection_findings,
    run_daily_data,
)
from tillwatch.jobs.hourly_monitoring import run_hourly_monitoring, load_alerts
from tillwatch.jobs.raw_transactions import publish_raw_transactions
from tillwatch.jobs.retraining import run_retraining
from tillwatch.jobs.scoring import run_batch_scoring
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.drift import Reference
from tillwatch.plans.reshape import union_all
from tillwatch.policy import DriftPolicy
from tillwatch.queries import drift_sql, jobs_sql, storage_sql
from tillwatch.schema import REQUEST_FIELDS
from tillwatch.sources.files import read_table
from tillwatch.sources.reference import RollingReference
from tillwatch.sources.tables import load
from tillwatch.streaming.feed import split_into_batches


def test_daily_job_publishes_valid_batches_exactly_once(
    spark, awkward_tables, tmp_path
):
    transactions = load(spark, awkward_tables, "card_transactions")
    output_dir = str(tmp_path)
    options = {"last_date": date(2025, 3, 22), "reference_capacity": 70}
    with stopping_at(daily_data, "append_new"):
        run_daily_data(transactions, output_dir, **options)
    runs = sorted(run_daily_data(transactions, output_dir, **options).collect())
    assert sorted(run_daily_data(transactions, output_dir, **options).collect()) == runs

    outcomes = [
        (run.validation_status, run.processed_rows, run.reference_rows) for run in runs
    ]
    assert outcomes == [("passed", 50, 50), ("failed", 0, 50), ("passed", 50, 70)]
    processed = spark.read.parquet(f"{output_dir}/processed")
    assert processed.count() == 100
    reference = RollingReference(spark, f"{output_dir}/reference").read()
    assert reference.agg(F.count("*"), F.avg("is_fraud")).first() == runs[2][-2:]
    reports = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("quality_reports/*/part-*"))
    ]
    assert [report["report_date"] for report in reports] == ["2025-03-20", "2025-03-22"]

    is_last_day = F.col("batch_date") == options["last_date"]
    reprocessed = load_preprocessor(spark, output_dir, options["last_date"]).transform(
        transactions.filter(is_last_day)
    )
    assert_same_rows(
        reprocessed.select(*processed.columns).toArrow(),
        processed.filter(is_last_day).toArrow(),
    )
    with pytest.raises(NotFittedError):
        load_preprocessor(spark, output_dir, date(2025, 3, 21))


def test_rejected_batch_records_findings_and_publishes_once_when_corrected_or_extended(
    spark, tmp_path
):
    day = date(2025, 3, 3)
    next_day = date(2025, 3, 4)
    output_dir = str(tmp_path)

    def run_job(n_rows, **overrides):
        rows = [
            make_valid_transaction(
                n, is_fraud=int(n == 0), **(overrides if n == 7 else {})
            )
            for n in range(n_rows)
        ]
        rows += [
            make_valid_transaction(100 + n, is_fraud=int(n == 0), batch_date=next_day)
            for n in range(20)
        ]
        runs = sorted(
            run_daily_data(
                make_table(spark, "card_transactions", rows), output_dir
            ).collect()
        )
        return [(run.validation_status, run.processed_rows) for run in runs]

    assert run_job(20, card_last4="12") == [("failed", 0), ("passed", 20)]
    assert load_rejection_findings(spark, output_dir).collect() == [
        (day, "pattern", "card_last4", 1, 7, None)
    ]
    next_day_files = list_data_files(tmp_path / f"processed/batch_date={next_day}")
    for n_rows in (20, 25):
        assert run_job(n_rows) == [("passed", n_rows), ("passed", 20)]
        reference = RollingReference(spark, f"{output_dir}/reference").read()
        for stored_df in (spark.read.parquet(f"{output_dir}/processed"), reference):
            assert sorted(row.row_id for row in stored_df.collect()) == [
                *range(n_rows),
                *range(100, 120),
            ]
    files = list_data_files(tmp_path)
    run_job(25)
    assert (
        next_day_files < files == list_data_files(tmp_path)
        and load_rejection_findings(spark, output_dir).isEmpty()
    )


def test_hourly_job_writes_no_duplicates_after_interruption(
    spark, awkward_tables, tmp_path
):
    table_names = ("prediction_log", "card_transactions", "fraud_labels")
    log, history, labels = (load(spark, awkward_tables, name) for name in table_names)
    with stopping_at(hourly_monitoring, "append_new", call=4):
        run_hourly_monitoring(
            log, str(tmp_path), history, labels, first_hour=datetime(2025, 3, 31, 1)
        )
    assert (
        not load_alerts(spark, str(tmp_path)).isEmpty()
        and not (tmp_path / "reports").exists()
    )
    run_hourly_monitoring(log, str(tmp_path), history, labels)
    reports = run_hourly_monitoring(log, str(tmp_path), history, labels)

    assert_same_rows(
        reports.toArrow(), run_sql(awkward_tables, jobs_sql.HOURLY_MONITORING_JOB)
    )
    assert_same_rows(
        load_alerts(spark, str(tmp_path)).toArrow(),
        run_sql(awkward_tables, jobs_sql.DRIFT_ALERTS),
    )
    assert (
        spark.read.json(f"{tmp_path}/retraining_requests").count()
        == reports.filter("retrain").count()
        > 0
    )
    assert spark.read.parquet(f"{tmp_path}/field_drift").count() == 11 * reports.count()
    assert (
        spark.read.parquet(f"{tmp_path}/predictions").count() == log.distinct().count()
    )


@pytest.mark.parametrize("only_new_rows", [False, True])
def test_incremental_hourly_runs_match_single_full_run(
    spark, small_tables, tmp_path, only_new_rows
):
    table_names = ("prediction_log", "card_transactions", "fraud_labels")
    log, history, labels = (load(spark, small_tables, name) for name in table_names)
    log_batches = [
        *split_into_batches(log, F.col("prediction_id")),
        log.filter("false"),
    ]
    first_labels, *later_labels = split_into_batches(
        labels, to_epoch_micros("labeled_at"), 4
    )
    feeds = [
        log_batches,
        [
            first_labels.union(later_labels[0]),
            labels.filter("false"),
            *later_labels[1:],
        ],
    ]
    reference = Reference.of(history, REQUEST_FIELDS).kept_in(f"{tmp_path}/reference")
    for log_batch, label_batch in zip(
        *(feeds if only_new_rows else [accumulate(feed, union_all) for feed in feeds])
    ):
        reports = run_hourly_monitoring(
            log_batch, str(tmp_path), reference, label_batch
        )

    assert_same_rows(
        reports.toArrow(), run_sql(small_tables, jobs_sql.HOURLY_MONITORING_JOB)
    )
    alert_hours = [
        row.hour_start for row in load_alerts(spark, str(tmp_path)).collect()
    ]
    drift_hours = {row.hour_start for row in reports.filter("drift_detected").collect()}
    assert (
        len(alert_hours) == len(set(alert_hours))
        and drift_hours
        and drift_hours <= set(alert_hours)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/predictions").count() == log.distinct().count()
    )


def test_incomplete_hour_is_deferred_and_late_prediction_updates_only_its_hour(
    spark, transactions, tmp_path
):
    def run_job(now, *id_hours):
        rows = [
            {
                "prediction_id": n,
                "scored_at": datetime(2025, 4, 1, hour),
                "prediction": 0,
            }
            for n, hour in id_hours
        ]
        reports = run_hourly_monitoring(
            make_table(spark, "prediction_log", rows),
            str(tmp_path),
            transactions,
            now=now,
        )
        return {
            report.hour_start.hour: report.predictions_analyzed
            for report in reports.collect()
        }

    assert run_job(datetime(2025, 4, 1, 17, 5), (1, 16), (2, 17)) == {16: 1}
    assert run_job(datetime(2025, 4, 1, 18)) == {16: 1, 17: 1}
    assert run_job(datetime(2025, 4, 1, 19), (1, 16), (2, 17), (3, 16)) == {
        16: 2,
        17: 1,
    }
    files = list_data_files(tmp_path)
    assert run_job(datetime(2025, 4, 1, 20), (1, 16), (2, 17), (3, 16)) == {
        16: 2,
        17: 1,
    }
    assert (
        list_data_files(tmp_path) == files
        and spark.read.json(f"{tmp_path}/reports").count() == 3
    )
    assert (
        spark.read.parquet(f"{tmp_path}/field_drift")
        .filter("ref_mean is not null")
        .count()
        == 3 * 9
    )


def test_persisted_reference_does_not_reread_source(transactions, tmp_path):
    Reference.of(transactions, REQUEST_FIELDS).kept_in(str(tmp_path))
    saved = Reference.of(
        transactions.filter("raise_error('read again') is null"), REQUEST_FIELDS
    ).kept_in(str(tmp_path))
    assert saved.report(transactions).agg(
        F.max("statistic"), F.count("ref_std")
    ).first() == pytest.approx((0, 9))


def test_analyst_review_is_independent_of_input_batching(
    spark, medium_tables, tmp_path
):
    log = load(spark, medium_tables, "prediction_log")
    labels = load(spark, medium_tables, "fraud_labels")
    run_analyst_review(
        log.filter("prediction_id % 2 = 1"),
        labels.filter("label_id % 3 > 0"),
        str(tmp_path),
    )
    remaining_inputs = log.filter("prediction_id % 2 = 0"), labels.filter(
        "label_id % 3 = 0"
    )
    with stopping_at(analyst_review, "numbered"):
        run_analyst_review(*remaining_inputs, str(tmp_path))
    cases = run_analyst_review(*remaining_inputs, str(tmp_path))

    assert_same_rows(
        cases.toArrow(), run_sql(medium_tables, jobs_sql.ANALYST_REVIEW_JOB)
    )
    queue = load_review_queue(spark, str(tmp_path))
    examples = load_reviewed_training_rows(spark, str(tmp_path))
    assert queue.count() == cases.filter("status = 'open'").count() > 0 and set(
        REQUEST_FIELDS
    ) < set(queue.columns)
    reviewed = cases.filter("status = 'reviewed'").join(
        log.distinct(), ["transaction_id", "prediction_id"]
    )
    assert_same_rows(
        examples.toArrow(),
        reviewed.selectExpr(*examples.columns[:-1], "decision as is_fraud").toArrow(),
    )


def test_hourly_job_skips_checks_with_missing_inputs(spark, awkward_tables, tmp_path):
    hour = datetime(2025, 3, 31, 1)
    log = load(spark, awkward_tables, "prediction_log")
    (report,) = run_hourly_monitoring(
        log, str(tmp_path), first_hour=hour, last_hour=hour
    ).collect()
    assert (
        report.hour_start,
        report.drift_score,
        report.current_auc,
        report.status,
    ) == (hour, None, None, "healthy")


def test_scoring_logs_accepted_items_once_and_records_rejected_requests(
    spark, awkward_tables, saved_model, tmp_path
):
    requests = load(spark, awkward_tables, "score_requests")
    with pytest.raises(NotFittedError):
        run_batch_scoring(requests, f"{tmp_path}/no_model", str(tmp_path))
    run_batch_scoring(requests.filter("request_id < 10"), saved_model, str(tmp_path))
    predictions = run_batch_scoring(requests, saved_model, str(tmp_path)).collect()

    validation_results = run_sql(
        awkward_tables, storage_sql.VALIDATE_SCORE_REQUESTS
    ).to_pylist()
    accepted = [
        result for result in validation_results if result["verdict"] == "accepted"
    ]
    expected_keys = [
        (result["request_id"], item_no)
        for result in accepted
        for item_no in range(result["n_items"])
    ]
    assert sorted(row[:2] for row in predictions) == sorted(expected_keys)
    assert spark.read.parquet(f"{tmp_path}/refused").count() == len(
        validation_results
    ) - len(accepted)
    for row in predictions:
        assert None not in row and row.is_fraud == (row.fraud_probability > 0.5)
        assert (
            row.risk_level
            == ("low", "medium", "high")[bisect([0.3, 0.7], row.fraud_probability)]
        )


def test_raw_transactions_are_sorted_by_timestamp_and_overwritten_on_rerun(
    spark, small_tables, tmp_path
):
    tables = load(spark, small_tables, "card_auths"), load(
        spark, small_tables, "cardholders"
    )
    with pytest.raises(ValueError, match="Unsupported"):
        publish_raw_transactions(*tables, str(tmp_path), ["json"])
    raw_df = publish_raw_transactions(*tables, str(tmp_path))
    assert (
        0
        < publish_raw_transactions(*tables, str(tmp_path)).count()
        < raw_df.count() / 10
    )

    csv_df, parquet_df = (
        read_table(spark, f"{tmp_path}/transactions.{suffix}")
        for suffix in ("csv", "parquet")
    )
    assert (
        csv_df.dtypes == parquet_df.dtypes
        and csv_df.count() == parquet_df.count() == raw_df.count()
    )
    for partition in tmp_path.glob("transactions.parquet/batch_date=*"):
        timestamps = [
            ts
            for path in sorted(partition.glob("part-*"))
            for ts in pq.read_table(path)["ts"].to_pylist()
        ]
        assert timestamps and timestamps == sorted(timestamps)


def test_incremental_raw_builds_store_each_id_once_with_full_history_velocity(
    spark, small_tables, tmp_path
):
    auths = load(spark, small_tables, "card_auths")
    cardholders = load(spark, small_tables, "cardholders")
    publish_raw_transactions(
        auths.filter("received_at < '2025-03-29 12:00'"),
        cardholders,
        str(tmp_path),
        ["parquet"],
    )
    files_before = list_data_files(tmp_path)
    incremental_df = publish_raw_transactions(
        auths, cardholders, str(tmp_path), ["parquet"]
    )
    assert {path.parent.name for path in files_before - list_data_files(tmp_path)} == {
        "batch_date=2025-03-29"
    }
    publish_raw_transactions(
        auths, cardholders, str(tmp_path), ["parquet"], date(2025, 3, 10)
    )

    incremental_filter = (
        "auth_id in (select auth_id from card_auths where received_at >= '2025-03-29')"
    )
    full_query = f"from ({jobs_sql.BUILD_RAW_TRANSACTIONS})"
    assert_same_rows(
        incremental_df.toArrow(),
        run_sql(small_tables, f"{full_query} where {incremental_filter}"),
    )
    stored_ids = spark.read.parquet(f"{tmp_path}/transactions.parquet").toArrow()[
        "row_id"
    ]
    assert sorted(stored_ids.to_pylist()) == sorted(
        run_sql(small_tables, full_query)["auth_id"].to_pylist()
    )


def test_retraining_requires_severe_drift_and_registers_one_version_per_day(
    spark, medium_tables, tmp_path
):
    tables = [
        load(spark, medium_tables, name)
        for name in ("card_transactions", "prediction_log", "fraud_labels")
    ]
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    skipped = run_retraining(
        *tables, str(tmp_path), policy=DriftPolicy(severe_from=0.99)
    ).first()
    assert (skipped.retrained, skipped.candidate_ap, skipped.promoted) == (
        False,
        None,
        False,
    ) and registry.versions().isEmpty()

    first, second = (run_retraining(*tables, str(tmp_path)).first() for _ in range(2))
    latest = max(
        run_sql(medium_tables, drift_sql.DATASET_DRIFT_SCORE).to_pylist(),
        key=lambda row: row["scored_date"],
    )
    assert first == second and first[:3] == (
        latest["scored_date"],
        pytest.approx(latest["drift_score"]),
        True,
    )
    assert (
        first.promoted == (first.candidate_ap > first.current_ap)
        and first.candidate_ap > 0.3
    )
    (candidate,) = registry.versions().filter("run_key is not null").collect()
    (production,) = registry.versions().filter("model_stage = 'Production'").collect()
    archived = registry.stage_changes().filter(
        "old_stage = 'Production' and new_stage = 'Archived'"
    )
    assert (candidate == production) == (archived.count() == 1) == first.promoted
    assert (
        candidate.model_version == 1 + tables[1].agg(F.max("model_version")).first()[0]
    )


def test_retraining_reevaluates_candidate_when_labels_arrive(
    spark, medium_tables, saved_model, tmp_path
):
    history = load(spark, medium_tables, "card_transactions")
    labels = load(spark, medium_tables, "fraud_labels")
    constant_score_log = load(spark, medium_tables, "prediction_log").withColumn(
        "fraud_probability", F.lit(0.5)
    )
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    serving_version = registry.register("logistic", saved_model, {}, "serving")
    registry.promote(serving_version, "the first model")

    def run_job(available_labels):
        return run_retraining(
            history, constant_score_log, available_labels, str(tmp_path)
        ).first()

    assert run_job(labels.filter("false"))[2:] == (True, 0, None, None, False)
    newer_version = registry.register("logistic", saved_model, {}, "later")
    registry.promote(newer_version, "released in the meantime")
    superseded = run_job(labels)
    assert (
        superseded.candidate_ap > superseded.current_ap
        and not superseded.promoted
        and registry.production_version() == newer_version
    )

    registry.roll_back(newer_version)
    assert (
        run_job(labels).promoted
        and registry.production_version() == serving_version + 1
    )
    assert registry.versions().count() == 3
