"""Daily data pipeline: land, validate, preprocess, publish, update the rolling drift reference and report.

Each batch is validated and preprocessed independently, but all pending batches go through each step
together, so backfilling a month takes the same number of Spark jobs as a single day.

The output directory contains ``landed.csv``, ``processed``, ``quality_reports`` and ``findings``, partitioned by
batch date, plus ``preprocessors``, ``reference`` and ``runs``. A date's row in ``runs`` is written last and includes
a checksum of the batch, so later corrections or additions are detected and the batch is reprocessed.
"""

from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import NotFittedError
from tillwatch.operators.encoding import encoded_name
from tillwatch.operators.preprocessing import Preprocessor
from tillwatch.operators.validation import (
    CHECK_COLUMNS,
    FINDING_COLUMN_TYPES,
    build_validation_findings,
    build_validation_report,
)
from tillwatch.plans.parallel import run_concurrently
from tillwatch.schema import LABEL_COLUMN, REQUEST_BOOLEAN_FIELDS, TABLE_SCHEMAS, to_ddl
from tillwatch.sources.files import build_csv_reader
from tillwatch.sources.partitions import append_new, read_partitions, replace_partitions
from tillwatch.sources.reference import (
    DEFAULT_CAPACITY,
    ReferenceState,
    RollingReference,
)
from tillwatch.sources.storage import generate_unique_name, working_copy
from tillwatch.sources.tables import create_small_dataframe

_PER_BATCH = ["batch_date"]
_RUNS = """batch_date date, total_samples bigint, fraud_rate double, validation_status string,
    processed_rows bigint, encoder_entries bigint, reference_rows bigint, reference_fraud_rate double,
    preprocessor_path string, checksum bigint, attempt int"""


class _PendingBatch(NamedTuple):
    """The checksum and attempt number of a batch that needs processing."""

    checksum: int
    attempt: int


def run_daily_data(
    transactions_df: DataFrame,
    output: str,
    first_date: date = date.min,
    last_date: date = date.max,
    reference_capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Process new or changed batches in the date range, and return the latest run for every batch in the range.

    A batch that fails validation is not published, and leaves the reference and any previously accepted version of
    its date unchanged; later batches still run. Use :func:`load_rejection_findings` to see why it failed.
    """
    spark = transactions_df.sparkSession
    date_filter = F.expr(f"batch_date between date'{first_date}' and date'{last_date}'")
    batches_df = transactions_df.filter(date_filter).select(
        *TABLE_SCHEMAS["card_transactions"]
    )
    pending, is_clustered = _find_pending_batches(
        batches_df, _load_latest_runs(spark, output)
    )
    if pending:
        with working_copy(
            _land_batches(
                batches_df, list(pending), f"{output}/landed.csv", is_clustered
            )
        ) as landed_df:
            _process_batches(
                landed_df,
                pending,
                output,
                RollingReference(spark, f"{output}/reference", reference_capacity),
            )
    return (
        _load_latest_runs(spark, output)
        .filter(date_filter)
        .drop("preprocessor_path", "checksum", "attempt")
    )


def load_rejection_findings(spark: SparkSession, output: str) -> DataFrame:
    """Load the rule violations, duplicates and warnings for batches whose latest run failed validation."""
    failed_runs_df = _load_latest_runs(spark, output).filter(
        "validation_status = 'failed'"
    )
    findings_df = read_partitions(
        spark,
        f"{output}/findings",
        to_ddl({"batch_date": "date", **FINDING_COLUMN_TYPES}),
    )
    return findings_df.join(failed_runs_df, _PER_BATCH, "left_semi")


def load_preprocessor(
    spark: SparkSession, output: str, batch_date: date
) -> Preprocessor:
    """Load the preprocessor fitted on the published batch for ``batch_date``."""
    runs_df = read_partitions(spark, f"{output}/runs", _RUNS).filter(
        F.col("batch_date") == batch_date
    )
    run = (
        runs_df.filter("preprocessor_path is not null")
        .orderBy(F.desc("attempt"))
        .first()
    )
    if run is None:
        raise NotFittedError(f"No batch of {batch_date} was accepted")
    return Preprocessor.load(spark, f"{output}/{run.preprocessor_path}").for_group(
        batch_date=batch_date
    )


def _load_latest_runs(spark: SparkSession, output: str) -> DataFrame:
    runs_df = read_partitions(spark, f"{output}/runs", _RUNS)
    return (
        runs_df.groupBy(*_PER_BATCH)
        .agg(F.max_by(F.struct(*runs_df.columns), "attempt").alias("run"))
        .select("run.*")
    )


def _find_pending_batches(
    batches_df: DataFrame, runs: DataFrame
) -> tuple[dict[date, _PendingBatch], bool]:
    """Return the new or changed batches, and whether their Spark partitions hold roughly one date each."""
    partition_id = F.spark_partition_id().alias("task")
    grouped_hashes = batches_df.select(
        "batch_date", partition_id, F.hash(*batches_df.columns).alias("hash")
    ).groupBy("batch_date", "task")
    partial_sums = grouped_hashes.agg(F.sum("hash").alias("hash")).groupBy("batch_date")
    actions = (
        partial_sums.agg(F.sum("hash"), F.count("*"), F.max("task")).collect,
        runs.collect,
    )
    batch_stats, completed_runs = run_concurrently(batches_df.sparkSession, actions)
    last_runs = {
        run.batch_date: _PendingBatch(run.checksum, run.attempt)
        for run in completed_runs
    }
    pending = {}
    n_date_partition_pairs = 0
    n_partitions = 0
    for day, checksum, n_batch_partitions, max_partition_id in batch_stats:
        if day not in last_runs or last_runs[day].checksum != checksum:
            pending[day] = _PendingBatch(
                checksum, last_runs[day].attempt + 1 if day in last_runs else 1
            )
            n_date_partition_pairs = n_date_partition_pairs + n_batch_partitions
            n_partitions = max(n_partitions, max_partition_id + 1)
    return pending, n_date_partition_pairs <= 2 * n_partitions


def _land_batches(
    batches_df: DataFrame, dates: list[date], path: str, is_clustered: bool
) -> DataFrame:
    """Write the batches for ``dates`` as CSV and read them back, so downstream steps use the landed data."""
    replace_partitions(
        batches_df.filter(F.col("batch_date").isin(dates)),
        path,
        _PER_BATCH,
        "csv",
        is_clustered,
    )
    reader = build_csv_reader(batches_df.sparkSession).schema(
        to_ddl(TABLE_SCHEMAS["card_transactions"])
    )
    landed_df = reader.options(mode="FAILFAST", basePath=path).load(
        [f"{path}/batch_date={day}" for day in dates]
    )
    return landed_df.select(*batches_df.columns)


def _process_batches(
    landed_df: DataFrame,
    pending: dict[date, _PendingBatch],
    output: str,
    reference: RollingReference,
) -> None:
    spark = landed_df.sparkSession
    report_df = build_validation_report(landed_df, _PER_BATCH, with_warnings=True)
    results = sorted(report_df.collect())
    passed = [result for result in results if result.overall_valid]
    passed_dates = [result.batch_date for result in passed]
    is_accepted = _is_accepted(results)
    accepted_df = landed_df.filter(is_accepted)

    preprocessor_path = f"preprocessors/{generate_unique_name('fit')}"
    published_counts = {}
    steps = []
    if passed:
        steps += [
            lambda: published_counts.update(
                _publish_batches(accepted_df, passed_dates, output, preprocessor_path)
            ),
            lambda: reference.append(accepted_df, revised=passed_dates),
            lambda: _write_quality_reports(
                create_small_dataframe(spark, passed, report_df.schema),
                f"{output}/quality_reports",
            ),
        ]
    if failed := [result for result in results if not result.overall_valid]:
        failed_report_df = create_small_dataframe(spark, failed, report_df.schema)
        steps.append(
            lambda: _write_findings(
                landed_df.filter(~is_accepted), failed_report_df, f"{output}/findings"
            )
        )
    run_concurrently(spark, steps)

    history, run_records = reference.history(), []
    for result in results:
        day = result.batch_date
        last_append_date = max(
            (append_date for append_date in history if append_date <= day), default=None
        )
        reference_state = history.get(last_append_date, ReferenceState(0, None))
        outcome = (
            ("passed", *published_counts[day])
            if result.overall_valid
            else ("failed", 0, 0)
        )
        path = preprocessor_path if result.overall_valid else None
        run_records.append(
            (
                day,
                result.total_rows,
                result.fraud_rate,
                *outcome,
                *reference_state,
                path,
                *pending[day],
            )
        )
    append_new(
        create_small_dataframe(spark, run_records, _RUNS),
        f"{output}/runs",
        [*_PER_BATCH, "attempt"],
    )


def _is_accepted(verdicts: list[Row]) -> Column:
    """Build a predicate for rows in accepted batches, given all landed batches' validation results in date order.

    Date ranges let the Parquet scan skip pages, whereas a long or negated IN list prunes almost nothing.
    """
    passed_groups = [
        list(group)
        for passed, group in groupby(verdicts, lambda result: result.overall_valid)
        if passed
    ]
    predicates = [
        f"batch_date between date'{group[0].batch_date}' and date'{group[-1].batch_date}'"
        for group in passed_groups
    ]
    return F.expr(" or ".join(predicates) or "false")


def _write_findings(rejected_df: DataFrame, verdicts: DataFrame, path: str) -> None:
    replace_partitions(
        build_validation_findings(rejected_df, _PER_BATCH, report=verdicts),
        path,
        _PER_BATCH,
    )


def _publish_batches(
    accepted_df: DataFrame, dates: list[date], output: str, preprocessor_path: str
) -> dict[date, tuple[int, int]]:
    """Fit, save and apply one preprocessor per batch, and return published row and encoder entry counts by date."""
    processed_path = f"{output}/processed"
    preprocessor = (
        Preprocessor(by=_PER_BATCH)
        .fit(accepted_df)
        .save(f"{output}/{preprocessor_path}")
    )
    columns = [
        "batch_date",
        "row_id",
        *preprocessor.feature_names,
        *REQUEST_BOOLEAN_FIELDS,
        LABEL_COLUMN,
    ]
    processed_df = preprocessor.transform(accepted_df).select(*columns)
    replace_partitions(processed_df, processed_path, _PER_BATCH)

    # Each batch's categories are indexed from 0, so the highest published index plus one is the category count.
    entry_count = sum(
        F.max(encoded_name(name)) + 1 for name in preprocessor.encoders.sizes
    )
    published_df = read_partitions(
        accepted_df.sparkSession, processed_path, processed_df.schema
    )
    counts_df = (
        published_df.filter(F.col("batch_date").isin(dates))
        .groupBy(*_PER_BATCH)
        .agg(F.count("*"), entry_count)
    )
    return {day: (n_rows, n_entries) for day, n_rows, n_entries in counts_df.collect()}


def _write_quality_reports(verdicts: DataFrame, path: str) -> None:
    reports_df = verdicts.selectExpr(
        "batch_date",
        "batch_date as report_date",
        "struct(total_rows as total_samples, fraud_rate, 'passed' as validation_status) as metrics",
        f"struct({', '.join(CHECK_COLUMNS)}, null_columns, duplicates) as quality_checks",
    )
    replace_partitions(reports_df, path, _PER_BATCH, "json")
