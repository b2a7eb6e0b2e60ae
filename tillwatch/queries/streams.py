"""Queries that replay a full table through each streaming job in batches, restarting the job between batches."""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import to_epoch_micros
from tillwatch.jobs.scoring import train_scoring_model
from tillwatch.plans.reshape import union_all
from tillwatch.schema import LABEL_COLUMN, PROBABILITY_COLUMN
from tillwatch.sources.storage import new_scratch_path
from tillwatch.sources.tables import load
from tillwatch.streaming.base import StreamJob
from tillwatch.streaming.drift_blocks import BlockDriftJob
from tillwatch.streaming.feed import FileStreamSource, split_into_batches
from tillwatch.streaming.ingest import AuthIngest
from tillwatch.streaming.labels import DailyConfusionJob, union_label_events
from tillwatch.streaming.quality import QualityCounts
from tillwatch.streaming.scoring import RequestScoringJob
from tillwatch.streaming.traffic import RequestRate
from tillwatch.streaming.velocity import PaymentVelocity, VelocityStore
from tillwatch.streaming.windows import HourlyTotals


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the authorization stream into a date-partitioned table with exactly-once semantics."""
    ingested_df = _replay_table(
        AuthIngest(spark, new_scratch_path(spark, "ingest")), sf_dir, "card_auths"
    )
    return ingested_df.select(
        "auth_id",
        "received_at",
        "ts",
        "cardholder_no",
        "amount",
        "received_date",
        "is_late",
    )


def stream_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 24-hour and 1-hour velocity for each streamed payment, allowing events up to an hour out of order."""
    return _replay_table(
        PaymentVelocity(spark, new_scratch_path(spark, "velocity")),
        sf_dir,
        "card_auths",
    )


def stream_rejected_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the authorizations rejected by the velocity job, with the rejection reason."""
    job = PaymentVelocity(spark, new_scratch_path(spark, "velocity"))
    _replay_table(job, sf_dir, "card_auths")
    empty_df = job.prepare(load(spark, sf_dir, "card_auths")).filter("false")
    return union_all(empty_df, job.rejected()).drop("delivery").distinct()


def stream_velocity_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the velocity lookup table for active cardholders at the end of the stream."""
    return _replay_table(
        VelocityStore(spark, new_scratch_path(spark, "velocity-store")),
        sf_dir,
        "card_auths",
    )


def stream_window_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the payment stream by hour and merchant category, with one hour of allowed lateness."""
    return _replay_table(
        HourlyTotals(spark, new_scratch_path(spark, "totals")), sf_dir, "card_auths"
    )


def stream_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model, then score the request stream, logging each prediction once."""
    job_dir = new_scratch_path(spark, "stream-scoring")
    train_scoring_model(load(spark, sf_dir, "card_transactions"), f"{job_dir}/model")
    scored_df = _replay_table(
        RequestScoringJob(spark, job_dir, f"{job_dir}/model"), sf_dir, "score_requests"
    )
    return scored_df.select(
        "request_id",
        "item_no",
        "received_at",
        "amount",
        PROBABILITY_COLUMN,
        LABEL_COLUMN,
        "risk_level",
    )


def stream_drift_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each block of 1,000 streamed predictions for drift against the training data."""
    job = BlockDriftJob(
        spark,
        new_scratch_path(spark, "blocks"),
        load(spark, sf_dir, "card_transactions"),
    )
    return _replay_table(job, sf_dir, "prediction_log", F.col("prediction_id"))


def stream_quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the streamed transactions that violate each type of schema rule, per batch date."""
    job = QualityCounts(spark, new_scratch_path(spark, "quality"))
    return _replay_table(job, sf_dir, "card_transactions", F.col("row_id"))


def stream_label_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily confusion matrix counts from interleaved streams of predictions and delayed labels."""
    job = DailyConfusionJob(spark, new_scratch_path(spark, "confusion"))
    ts_columns = {"prediction_log": "scored_at", "fraud_labels": "labeled_at"}
    sources = [
        FileStreamSource(spark, f"{job.folder}/inbox/{table}", table)
        for table in ts_columns
    ]
    batches_per_source = [
        split_into_batches(load(spark, sf_dir, table), to_epoch_micros(ts_column))
        for table, ts_column in ts_columns.items()
    ]
    for batches in zip_longest(*batches_per_source):
        for source, batch_df in zip(sources, batches):
            if batch_df is not None:
                source.deliver(batch_df)
        job.start(
            union_label_events(*(source.stream() for source in sources))
        ).awaitTermination()
    return job.results()


def stream_request_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute requests per second from the access log stream by five-minute window, endpoint, method and status."""
    job = RequestRate(spark, new_scratch_path(spark, "request-rate"))
    return _replay_table(job, sf_dir, "api_calls", F.col("call_id"))


def _replay_table(
    job: StreamJob, sf_dir: str, table: str, order_by: Column | None = None
) -> DataFrame:
    """Replay the table through the job, in arrival order by default, then close the job and return its results."""
    sort_key = to_epoch_micros("received_at") if order_by is None else order_by
    batches = split_into_batches(load(job.spark, sf_dir, table), sort_key)
    FileStreamSource(job.spark, f"{job.folder}/inbox", table).replay(batches, job.start)
    job.close()
    return job.results()
