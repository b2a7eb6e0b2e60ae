"""Tests that streaming results are independent of micro-batch boundaries and of failures before a commit."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    run_sql,
    stopping_at,
    make_table,
)
from tillwatch.jobs.scoring import run_batch_scoring
from tillwatch.queries import streams_sql
from tillwatch.sources import versioned
from tillwatch.sources.tables import load
from tillwatch.streaming.drift_blocks import BlockDriftJob
from tillwatch.streaming.feed import FileStreamSource
from tillwatch.streaming.ingest import AuthIngest
from tillwatch.streaming.labels import DailyConfusionJob, union_label_events
from tillwatch.streaming.quality import QualityCounts
from tillwatch.streaming.scoring import RequestScoringJob
from tillwatch.streaming.traffic import RequestRate
from tillwatch.streaming.velocity import PaymentVelocity, VelocityStore
from tillwatch.streaming.windows import HourlyTotals


def make_micro_batches(spark, data_dir, table, order_by=None):
    """Split a table into three micro-batches that overlap by one row, shuffling the rows unless ``order_by`` is set."""
    rows = run_sql(
        data_dir, f"select distinct * from {table} order by {order_by or 'all'}"
    )
    if order_by is None:
        rows = rows.take(random.Random(8).sample(range(len(rows)), len(rows)))
    boundaries = [0, len(rows) // 4, 2 * len(rows) // 3, len(rows)]
    schema = load(spark, data_dir, table).schema
    return [
        spark.createDataFrame(rows[start : end + 1], schema)
        for start, end in pairwise(boundaries)
    ]


def run_and_stop_before_commit(job, stream_df):
    """Fail the job after it writes a micro-batch but before Spark commits it, so the batch is replayed on restart."""
    original_take = job.take

    def process_then_fail(batch_df, batch_id):
        original_take(batch_df, batch_id)
        raise Stop

    job.take = process_then_fail
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.start(stream_df).awaitTermination()


def replay_with_restart(job_factory, source, micro_batches):
    for batch_id, batch_df in enumerate(micro_batches):
        source.deliver(batch_df)
        if batch_id == 1:
            run_and_stop_before_commit(job_factory(), source.stream())
        job_factory().start(source.stream()).awaitTermination()
    job = job_factory()
    job.close()
    job.close()
    return job.results()


@pytest.mark.parametrize(
    ("job_class", "table", "order", "sql"),
    [
        pytest.param(
            AuthIngest, "card_auths", None, streams_sql.STREAM_INGEST, id="ingest"
        ),
        pytest.param(
            PaymentVelocity,
            "card_auths",
            "received_at",
            streams_sql.STREAM_VELOCITY,
            id="velocity",
        ),
        pytest.param(
            VelocityStore,
            "card_auths",
            "received_at",
            streams_sql.STREAM_VELOCITY_STORE,
            id="store",
        ),
        pytest.param(
            HourlyTotals,
            "card_auths",
            "received_at",
            streams_sql.STREAM_WINDOW_TOTALS,
            id="totals",
        ),
        pytest.param(
            RequestRate, "api_calls", None, streams_sql.STREAM_REQUEST_RATE, id="rate"
        ),
    ],
)
def test_cross_batch_duplicates_and_batch_replay_do_not_change_results(
    spark, awkward_tables, tmp_path, job_class, table, order, sql
):
    source = FileStreamSource(spark, f"{tmp_path}/inbox", table)
    micro_batches = make_micro_batches(spark, awkward_tables, table, order)
    result_df = replay_with_restart(
        lambda: job_class(spark, str(tmp_path)), source, micro_batches
    )
    expected = run_sql(awkward_tables, sql)
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)


def test_quality_counts_are_idempotent_on_batch_replay(spark, awkward_tables, tmp_path):
    micro_batches = load(spark, awkward_tables, "card_transactions").randomSplit(
        [1.0, 1.0], seed=0
    )
    source = FileStreamSource(spark, f"{tmp_path}/inbox", "card_transactions")
    result_df = replay_with_restart(
        lambda: QualityCounts(spark, str(tmp_path)), source, micro_batches
    )
    assert_same_rows(
        result_df.toArrow(), run_sql(awkward_tables, streams_sql.STREAM_QUALITY_COUNTS)
    )


def test_velocity_state_expires_and_failure_before_state_commit_adds_no_duplicates(
    spark, awkward_tables, tmp_path
):
    job = PaymentVelocity(spark, str(tmp_path))
    source = FileStreamSource(spark, f"{tmp_path}/inbox", "card_auths")
    first_batch, second_batch, third_batch = make_micro_batches(
        spark, awkward_tables, "card_auths", "received_at"
    )
    source.replay([first_batch], job.start)
    with stopping_at(versioned, "write_document", raises=StreamingQueryException):
        source.replay([second_batch], job.start)
    job.start(source.stream()).awaitTermination()

    state = job.state.latest()
    min_ts_micros = state.rows.agg(
        F.min(F.unix_micros(F.col("ts").cast("timestamp")))
    ).first()[0]
    assert state.notes["clock"] - min_ts_micros < 25 * 3600 * 10**6
    source.replay([third_batch], job.start)
    job.close()
    assert_same_rows(
        job.results().toArrow(), run_sql(awkward_tables, streams_sql.STREAM_VELOCITY)
    )
    with pytest.raises(StreamingQueryException, match="was closed"):
        source.replay([third_batch], job.start)


def test_late_payment_does_not_reopen_closed_window(spark, tmp_path):
    def make_batch(auth_id, hour):
        ts = datetime(2025, 3, 3, hour)
        return make_table(
            spark, "card_auths", [{"auth_id": auth_id, "received_at": ts, "ts": ts}]
        )

    job = HourlyTotals(spark, str(tmp_path))
    for batch_id, hour in enumerate((8, 12, 8)):
        job.take(make_batch(batch_id, hour), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.take(make_batch(9, 13), 0)
    job.close()
    assert sorted(
        (row.window_start.hour, row.n_payments) for row in job.results().collect()
    ) == [(8, 1), (12, 1)]
    assert job.rejected().select("auth_id", "reason", "delivery").collect() == [
        (2, "held_back", 2)
    ]


@pytest.mark.parametrize("job_class", [PaymentVelocity, VelocityStore, HourlyTotals])
def test_small_batch_writes_only_changed_rows(spark, tmp_path, job_class):
    def make_batch(minute, cardholders):
        ts = datetime(2025, 3, 3, 8, minute)
        rows = [
            {
                "auth_id": 1000 * minute + n,
                "cardholder_no": n,
                "received_at": ts,
                "ts": ts,
            }
            for n in cardholders
        ]
        return make_table(spark, "card_auths", rows)

    job = job_class(spark, str(tmp_path))
    job.take(make_batch(0, range(500)), 0)
    files_before = list_data_files(tmp_path)
    job.take(make_batch(10, [7]), 1)
    assert files_before < list_data_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - files_before
        )
        <= 2
    )


def test_velocity_store_is_correct_after_each_batch_and_evicts_expired_payments(
    spark, tmp_path
):
    job = VelocityStore(spark, str(tmp_path))
    start = datetime(2025, 3, 3)
    payments = []
    for batch_id, (hours, cardholder) in enumerate(
        [(0, 1), (0.5, 1), (1, 2), (24, 3), (24.5, 3), (60, 2), (61, 2)]
    ):
        now = start + timedelta(hours=hours)
        payments.append(
            {
                "auth_id": batch_id,
                "cardholder_no": cardholder,
                "received_at": now,
                "ts": now,
            }
        )
        job.take(make_table(spark, "card_auths", payments[-2:]), batch_id)
        counts_24h, counts_1h = (
            Counter(
                payment["cardholder_no"]
                for payment in payments
                if now - payment["ts"] < timedelta(hours=window_hours)
            )
            for window_hours in (24, 1)
        )
        actual = (
            job.results()
            .select("cardholder_no", "transactions_last_24h", "transactions_last_1h")
            .collect()
        )
        assert sorted(actual) == sorted(
            (cardholder_no, n, counts_1h[cardholder_no])
            for cardholder_no, n in counts_24h.items()
        )
    assert not list(tmp_path.glob("state/v000000000001-*"))


def test_out_of_order_prediction_is_rejected(spark, transactions, tmp_path):
    job = BlockDriftJob(spark, str(tmp_path), transactions)
    for batch_id, ids in enumerate([[1, 5], [3, 5, 6]]):
        job.take(
            job.prepare(
                make_table(spark, "prediction_log", [{"prediction_id": n} for n in ids])
            ),
            batch_id,
        )
    assert job.rejected().select("prediction_id", "reason").collect() == [
        (3, "out_of_order")
    ]


def test_label_join_reads_only_matching_event_log_bucket(spark, small_tables, tmp_path):
    predictions_df = load(spark, small_tables, "prediction_log")
    labels_df = load(spark, small_tables, "fraud_labels")
    job = DailyConfusionJob(spark, str(tmp_path))
    transaction_id = predictions_df.first().transaction_id
    job.take(union_label_events(predictions_df, labels_df.filter("false")), 0)
    for path in list_data_files(tmp_path / "events"):
        if transaction_id not in pq.read_table(path)["transaction_id"].to_pylist():
            # Deliberately corrupt the file so that the test fails if the job reads it.
            path.write_bytes(b"not parquet")
    label = {
        "label_id": 1,
        "transaction_id": transaction_id,
        "labeled_at": datetime(2025, 5, 1),
        "is_fraud": 1,
    }
    job.take(
        union_label_events(
            predictions_df.filter("false"), make_table(spark, "fraud_labels", [label])
        ),
        1,
    )
    n_scored = (
        predictions_df.filter(F.col("transaction_id") == transaction_id)
        .distinct()
        .count()
    )
    assert (
        job.results().agg(F.expr("sum(true_positives + false_negatives)")).first()[0]
        == n_scored
    )


def test_drift_blocks_are_independent_of_batch_boundaries(
    spark, awkward_tables, tmp_path
):
    job = BlockDriftJob(
        spark,
        str(tmp_path),
        load(spark, awkward_tables, "card_transactions"),
        block_size=100,
    )
    micro_batches = make_micro_batches(
        spark, awkward_tables, "prediction_log", "prediction_id"
    )
    FileStreamSource(spark, f"{tmp_path}/inbox", "prediction_log").replay(
        micro_batches, job.start
    )
    assert [row.n_predictions for row in job.results().collect()] == [100] * 3
    job.close()
    assert_same_rows(
        job.results().toArrow(), run_sql(awkward_tables, streams_sql.drift_blocks(100))
    )


def test_streaming_scores_match_batch_scores(
    spark, awkward_tables, saved_model, tmp_path
):
    source = FileStreamSource(spark, f"{tmp_path}/inbox", "score_requests")
    micro_batches = make_micro_batches(spark, awkward_tables, "score_requests")
    streamed_df = replay_with_restart(
        lambda: RequestScoringJob(spark, f"{tmp_path}/stream", saved_model),
        source,
        micro_batches,
    )
    batch_df = run_batch_scoring(
        load(spark, awkward_tables, "score_requests"), saved_model, f"{tmp_path}/batch"
    )
    assert_same_rows(
        streamed_df.drop("scored_at").toArrow(), batch_df.drop("scored_at").toArrow()
    )


def test_label_join_handles_labels_arriving_before_or_after_predictions(
    spark, awkward_tables, tmp_path
):
    tables = ("prediction_log", "fraud_labels")
    sources = [
        FileStreamSource(spark, f"{tmp_path}/{table}", table) for table in tables
    ]
    for batch_id, batch_dfs in enumerate(
        zip(*(make_micro_batches(spark, awkward_tables, table) for table in tables))
    ):
        for source, batch_df in zip(sources, batch_dfs):
            source.deliver(batch_df)
        events_df = union_label_events(*(source.stream() for source in sources))
        if batch_id == 1:
            run_and_stop_before_commit(
                DailyConfusionJob(spark, str(tmp_path)), events_df
            )
        DailyConfusionJob(spark, str(tmp_path)).start(events_df).awaitTermination()
    result_df = DailyConfusionJob(spark, str(tmp_path)).results()
    assert_same_rows(
        result_df.toArrow(), run_sql(awkward_tables, streams_sql.STREAM_LABEL_JOIN)
    )
