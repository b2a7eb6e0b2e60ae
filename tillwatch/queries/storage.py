"""Queries for file and request ingestion, and for dataset storage, export and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, or_zero
from tillwatch.functions.text import join_distinct_names
from tillwatch.functions.times import seconds_between
from tillwatch.operators import predictions
from tillwatch.plans.ordering import numbered
from tillwatch.plans.parallel import run_concurrently
from tillwatch.plans.reshape import merge_summaries, union_all
from tillwatch.schema import LABEL_COLUMN, PROBABILITY_COLUMN, TABLE_SCHEMAS
from tillwatch.sources.files import read_table, write_table
from tillwatch.sources.inventory import list_files, store_files
from tillwatch.sources.labelled import LabelledPredictionStore
from tillwatch.sources.landing import (
    HEADER_ERROR_TYPES,
    IS_CSV,
    parse_file_headers,
    parse_records,
)
from tillwatch.sources.partitions import read_partitions, replace_partitions
from tillwatch.sources.reference import DEFAULT_CAPACITY, RollingReference
from tillwatch.sources.requests import parse_requests
from tillwatch.sources.retention import PredictionArchive
from tillwatch.sources.storage import new_scratch_path, store
from tillwatch.sources.tables import load, create_small_dataframe
from tillwatch.streaming.feed import split_into_batches

_PREVIEW_ROWS = 10
_REFERENCE_CAPACITIES = (DEFAULT_CAPACITY, 1000)


def check_file_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each landing file's header against the raw schema, reporting missing, extra and duplicate columns."""
    error_columns = [
        join_distinct_names(F.col(error_type)).alias(f"{error_type}_columns")
        for error_type in HEADER_ERROR_TYPES
    ]
    headers_df = parse_file_headers(load(spark, sf_dir, "landing_lines"))
    return headers_df.select(
        "file_name", F.size("names").alias("n_columns"), *error_columns, "columns_ok"
    )


def ingest_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the landing CSV files into typed transactions, flagging malformed lines and invalid values."""
    return parse_records(load(spark, sf_dir, "landing_lines").filter(IS_CSV))


def validate_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each JSON scoring request. One invalid item rejects the whole batch."""
    requests_df = load(spark, sf_dir, "score_requests").select("request_id", "payload")
    return parse_requests(requests_df.dropDuplicates(["request_id"])).drop("items")


def file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the landing files to storage and list those under ``raw`` with their sizes."""
    root = new_scratch_path(spark, "landing")
    store_files(load(spark, sf_dir, "landing_lines"), root)
    return list_files(spark, root, "raw")


def csv_export_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the transactions through CSV. Only empty strings and NaN become null."""
    return _export_and_reload(spark, sf_dir, "transactions.csv")


def json_export_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the transactions through JSON arrays. Only NaN and infinity become null."""
    return _export_and_reload(spark, sf_dir, "transactions.json")


def write_daily_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write transactions partitioned by batch date, overwrite the latest partition, and summarize each partition."""
    transactions_df = load(spark, sf_dir, "card_transactions")
    output_dir = new_scratch_path(spark, "transactions")
    replace_partitions(transactions_df, output_dir, ["batch_date"])
    latest_date = transactions_df.agg(F.max("batch_date")).first()[0]
    replace_partitions(
        transactions_df.filter(F.col("batch_date") == latest_date),
        output_dir,
        ["batch_date"],
    )
    return (
        read_partitions(spark, output_dir, transactions_df.schema)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("transaction_id").alias("n_ids"),
            F.count_if(F.col(LABEL_COLUMN) == 1).alias("n_frauds"),
            or_zero(F.sum(finite_or_null("amount"))).alias("total_amount"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def sort_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all transactions in global timestamp order and return each row's rank."""
    order_by = [F.asc_nulls_last("ts"), "row_id"]
    ranked_df = numbered(
        load(spark, sf_dir, "card_transactions"), [], order_by, "time_rank"
    )
    return store(ranked_df, new_scratch_path(spark, "sorted")).select(
        "row_id", "time_rank", "ts", "transaction_id"
    )


def preview_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all columns of the ten earliest transactions, without a full sort."""
    return (
        load(spark, sf_dir, "card_transactions")
        .orderBy(F.asc_nulls_last("ts"), "row_id")
        .limit(_PREVIEW_ROWS)
    )


def recent_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the last hour's predictions, used as the current dataset for drift detection."""
    recent_df = predictions.filter_recent_predictions(
        load(spark, sf_dir, "prediction_log")
    )
    current_df = store(recent_df, new_scratch_path(spark, "current"))
    return current_df.select(
        "prediction_id",
        "transaction_id",
        "scored_at",
        "age_seconds",
        PROBABILITY_COLUMN,
        "prediction",
    )


def expire_old_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the 90-day retention policy to a stored copy of the prediction log and return row counts per date."""
    archive = PredictionArchive(
        load(spark, sf_dir, "prediction_log").dropDuplicates(["prediction_id"])
    )
    deleted_df = create_small_dataframe(
        spark, archive.expire().items(), "scored_date date, rows_deleted bigint"
    )
    retained_df = (
        archive.read()
        .groupBy("scored_date")
        .agg(F.count("*").alias("rows_kept"), F.min("scored_at").alias("oldest_kept"))
    )
    summary_df = merge_summaries(["scored_date"], deleted_df, retained_df).fillna(0)
    return summary_df.selectExpr(
        "scored_date",
        "rows_deleted + rows_kept as rows_before",
        "* except (scored_date)",
    )


def rolling_reference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all batches to a default-capacity and a small drift reference, and return the rows each retains."""
    transactions_df = load(spark, sf_dir, "card_transactions")
    batches = split_into_batches(transactions_df, F.unix_date("batch_date"), 2)

    def build_reference(capacity: int) -> DataFrame:
        reference = RollingReference(
            spark, new_scratch_path(spark, "reference"), capacity
        )
        for batch_df in batches:
            reference.append(batch_df)
        stored_df = reference.read()
        output_columns = ("batch_date", "transaction_id", LABEL_COLUMN)
        reference_df = (
            transactions_df.filter("false") if stored_df is None else stored_df
        ).select("row_id", *output_columns)
        ranked_df = numbered(reference_df, [], ["batch_date", "row_id"], "ref_position")
        return ranked_df.select(
            F.lit(capacity).alias("capacity"), "row_id", "ref_position", *output_columns
        )

    return union_all(
        *run_concurrently(
            spark,
            [lambda size=size: build_reference(size) for size in _REFERENCE_CAPACITIES],
        )
    )


def merge_delayed_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected labels batch by batch, and return the stored predictions with their labels."""
    prediction_store = LabelledPredictionStore(
        spark, new_scratch_path(spark, "labelled")
    )
    prediction_store.add_predictions(load(spark, sf_dir, "prediction_log"))
    for batch_df in split_into_batches(
        load(spark, sf_dir, "fraud_labels"), F.col("label_id"), 2
    ):
        prediction_store.upsert_verdicts(batch_df)
    delay = seconds_between("scored_at", "labeled_at").alias("delay_seconds")
    return prediction_store.read().select(
        "prediction_id",
        "transaction_id",
        "scored_at",
        "prediction",
        PROBABILITY_COLUMN,
        LABEL_COLUMN,
        "labeled_at",
        delay,
    )


def _export_and_reload(spark: SparkSession, sf_dir: str, file_name: str) -> DataFrame:
    path = f"{new_scratch_path(spark, 'export')}/{file_name}"
    write_table(load(spark, sf_dir, "card_transactions"), path)
    return read_table(spark, path, TABLE_SCHEMAS["card_transactions"])
