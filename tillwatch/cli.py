"""The command line: one command for each scheduled flow, for the streaming jobs and for the queries."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.analyst_review import run_analyst_review
from tillwatch.jobs.daily_data import load_rejection_findings, run_daily_data
from tillwatch.jobs.drift_report import write_drift_report, write_feature_drift_report
from tillwatch.jobs.hourly_monitoring import run_hourly_monitoring
from tillwatch.jobs.model_release import roll_back_release, run_model_release
from tillwatch.jobs.raw_transactions import OUTPUT_FORMATS, publish_raw_transactions
from tillwatch.jobs.retraining import run_retraining
from tillwatch.jobs.scoring import run_batch_scoring, train_scoring_model
from tillwatch.jobs.validate_files import validate_path
from tillwatch.jobs.weekly_training import run_weekly_training
from tillwatch.models.classifier import BOOSTED_KINDS, MODEL_KINDS
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.drift import Reference
from tillwatch.operators.validation import SCHEMA_NAMES
from tillwatch.queries import get_all_queries
from tillwatch.schema import REQUEST_FIELDS
from tillwatch.session import build_session
from tillwatch.sources.files import write_table
from tillwatch.sources.reference import DEFAULT_CAPACITY, RollingReference
from tillwatch.sources.storage import fingerprint_paths
from tillwatch.sources.tables import load, load_if_present
from tillwatch.streaming.base import StreamJob
from tillwatch.streaming.drift_blocks import BlockDriftJob
from tillwatch.streaming.feed import FileStreamSource
from tillwatch.streaming.ingest import AuthIngest
from tillwatch.streaming.labels import DailyConfusionJob, union_label_events
from tillwatch.streaming.quality import QualityCounts
from tillwatch.streaming.scoring import RequestScoringJob
from tillwatch.streaming.traffic import RequestRate
from tillwatch.streaming.velocity import PaymentVelocity, VelocityStore
from tillwatch.streaming.windows import HourlyTotals

# The streaming jobs that need nothing but one table.
_SIMPLE_STREAM_JOBS = {
    "ingest": (AuthIngest, "card_auths"),
    "velocity": (PaymentVelocity, "card_auths"),
    "velocity-store": (VelocityStore, "card_auths"),
    "hourly-totals": (HourlyTotals, "card_auths"),
    "quality": (QualityCounts, "card_transactions"),
    "request-rate": (RequestRate, "api_calls"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit code."""
    options = _build_parser().parse_args(argv)
    try:
        result = options.run(spark or build_session(), options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    result.show(options.show, truncate=60)
    return result.first().exit_code if options.run is _validate_file else 0


def _daily_data(spark: SparkSession, options: Namespace) -> DataFrame:
    """Land, validate, preprocess and publish the daily batches that are new or have changed."""
    transactions = load(spark, options.tables, "card_transactions")
    runs = run_daily_data(
        transactions,
        options.output,
        options.first,
        options.last,
        options.reference_capacity,
    )
    _show_if_not_empty(
        load_rejection_findings(spark, options.output).join(
            runs, "batch_date", "left_semi"
        ),
        options,
    )
    return runs


def _weekly_training(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train, evaluate and store models on balanced data."""
    transactions = load(spark, options.tables, "card_transactions")
    registry = _registry(spark, options)
    return run_weekly_training(
        transactions, options.output, options.date, options.kinds, registry=registry
    )


def _release(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and gate the week's model, or roll one back, and score the requests with the version then in production."""
    registry = ModelRegistry(spark, options.registry)
    requests = load(spark, options.tables, "score_requests")
    if options.roll_back is not None:
        return roll_back_release(requests, registry, options.output, options.roll_back)
    if (
        versions := load_if_present(spark, options.tables, "model_versions")
    ) is not None:
        registry.adopt(versions)
    transactions = load(spark, options.tables, "card_transactions")
    return run_model_release(
        transactions, requests, registry, options.output, options.date
    )


def _analyst_review(spark: SparkSession, options: Namespace) -> DataFrame:
    """Queue borderline predictions for analysts, close decided cases, and write their training rows."""
    tables = [
        load(spark, options.tables, name) for name in ("prediction_log", "fraud_labels")
    ]
    return run_analyst_review(*tables, options.output)


def _hourly_monitoring(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check drift and performance for the finished hours that are new or have gained predictions or labels."""
    if options.rolling_reference:
        reference = RollingReference(spark, options.rolling_reference).read()
    else:
        reference = load_if_present(spark, options.tables, "card_transactions")
    if reference is not None:
        version = fingerprint_paths(spark, *map(unquote, reference.inputFiles()))
        reference = Reference.of(reference, REQUEST_FIELDS).kept_in(
            f"{options.output}/references/{version}"
        )
    log = load(spark, options.tables, "prediction_log")
    verdicts = load_if_present(spark, options.tables, "fraud_labels")
    return run_hourly_monitoring(
        log, options.output, reference, verdicts, options.first, options.last
    )


def _retrain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Retrain if a day drifted severely, and promote the new model if it is better."""
    tables = [
        load(spark, options.tables, name)
        for name in ("card_transactions", "prediction_log", "fraud_labels")
    ]
    return run_retraining(
        *tables,
        options.output,
        options.date,
        options.kind,
        registry=_registry(spark, options),
    )


def _build_raw(spark: SparkSession, options: Namespace) -> DataFrame:
    """Derive and publish the raw transaction table from authorizations."""
    auths = load(spark, options.tables, "card_auths")
    cardholders = load(spark, options.tables, "cardholders")
    return publish_raw_transactions(
        auths, cardholders, options.output, options.formats, options.date
    )


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score the waiting requests with a saved model, or with the one in production."""
    if options.train:
        if not options.model:
            raise ValueError("--train needs --model")
        train_scoring_model(
            load(spark, options.tables, "card_transactions"),
            options.model,
            options.train,
        )
    return run_batch_scoring(
        load(spark, options.tables, "score_requests"),
        _resolve_model_source(spark, options),
        options.output,
    )


def _validate_file(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate a CSV or Parquet data set and say what is wrong with it; exits with 0 only if it passes."""
    report = validate_path(
        spark, options.path, options.schema, options.loader_columns, options.multiline
    )
    _show_if_not_empty(report.selectExpr("inline(findings)"), options)
    if options.save:
        write_table(report, options.save)
    return report.drop("findings")


def _drift_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Test the columns that two CSV or Parquet data sets share, or the model features, and write a JSON report."""
    sides_and_report = options.reference, options.current, options.report
    if options.model_features:
        return write_feature_drift_report(spark, *sides_and_report)
    types = dict(declared.split("=", 1) for declared in options.types)
    return write_drift_report(spark, *sides_and_report, options.ignore, types=types)


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job on the files that arrive in its table's folder."""
    job, stream = _build_stream_job(spark, options)
    job.start(stream, options.every).awaitTermination()
    if options.close:
        job.close()
    _show_if_not_empty(
        job.rejected()
        .groupBy("reason")
        .count()
        .withColumnRenamed("count", "rejected_rows"),
        options,
    )
    return job.results()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query."""
    result = get_all_queries()[options.name](spark, options.tables)
    if options.save:
        write_table(result, options.save)
    return result


def _show_if_not_empty(rows: DataFrame, options: Namespace) -> None:
    if not rows.isEmpty():
        rows.show(options.show, truncate=60)


def _registry(spark: SparkSession, options: Namespace) -> ModelRegistry | None:
    return ModelRegistry(spark, options.registry) if options.registry else None


def _resolve_model_source(
    spark: SparkSession, options: Namespace
) -> str | ModelRegistry:
    if bool(options.model) == bool(options.registry):
        raise ValueError("Scoring needs either --model or --registry")
    return options.model or _registry(spark, options)


def _build_stream_job(
    spark: SparkSession, options: Namespace
) -> tuple[StreamJob, DataFrame]:
    def stream_of(table: str) -> DataFrame:
        return FileStreamSource(
            spark, f"{options.tables}/{table}.parquet", table
        ).stream()

    if options.job == "scoring":
        return RequestScoringJob(
            spark, options.output, _resolve_model_source(spark, options)
        ), stream_of("score_requests")
    if options.job == "drift-blocks":
        history = load(spark, options.tables, "card_transactions")
        return BlockDriftJob(spark, options.output, history), stream_of(
            "prediction_log"
        )
    if options.job == "confusion":
        events = union_label_events(
            stream_of("prediction_log"), stream_of("fraud_labels")
        )
        return DailyConfusionJob(spark, options.output), events
    job_class, table = _SIMPLE_STREAM_JOBS[options.job]
    return job_class(spark, options.output), stream_of(table)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillwatch", description="Card fraud analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, tables: bool = True, output: bool = True) -> Callable:
        """Add the command that the function is named for; returns the way to add its options."""
        name = run.__name__.strip("_").replace("_", "-")
        purpose = inspect.getdoc(run)
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        if tables:
            subparser.add_argument(
                "--tables",
                required=True,
                help="folder with a NAME.parquet for each table",
            )
        if output:
            subparser.add_argument(
                "--output", required=True, help="folder for all that the job stores"
            )
        return subparser.add_argument

    option = command(_daily_data)
    option(
        "--first", type=date.fromisoformat, default=date.min, help="first batch date"
    )
    option("--last", type=date.fromisoformat, default=date.max, help="last batch date")
    option(
        "--reference-capacity",
        type=int,
        default=DEFAULT_CAPACITY,
        help="rows kept in the drift reference",
    )

    option = command(_weekly_training)
    option(
        "--date",
        type=date.fromisoformat,
        help="run date; by default that of the latest batch",
    )
    option("--kinds", nargs="+", choices=MODEL_KINDS, default=BOOSTED_KINDS)
    option("--registry", help="registry folder in which to stage the best model")

    option = command(_release)
    option("--registry", required=True, help="folder of the model registry")
    option(
        "--date",
        type=date.fromisoformat,
        help="run date; by default that of the latest batch",
    )
    option(
        "--roll-back",
        type=int,
        metavar="VERSION",
        help="instead, put back the version that this one replaced",
    )

    command(_analyst_review)

    option = command(_hourly_monitoring)
    option(
        "--first",
        type=datetime.fromisoformat,
        default=datetime.min,
        help="start of the first hour, UTC",
    )
    option(
        "--last",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="start of the last hour, UTC",
    )
    option(
        "--rolling-reference",
        help="the daily flow's reference folder, to use instead of all transactions",
    )

    option = command(_retrain)
    option(
        "--date",
        type=date.fromisoformat,
        help="day to check; by default the latest in the log",
    )
    option("--kind", choices=MODEL_KINDS, default="logistic")
    option(
        "--registry",
        help="folder of the model registry; by default one below the output",
    )

    option = command(_build_raw)
    option("--formats", nargs="+", choices=OUTPUT_FORMATS, default=OUTPUT_FORMATS)
    option(
        "--date",
        type=date.fromisoformat,
        help="day of arrival; by default the last one published and all later",
    )

    option = command(_score)
    option("--model", help="folder of the saved model")
    option("--registry", help="registry folder whose production model scores")
    option(
        "--train",
        choices=MODEL_KINDS,
        help="first train a model of this kind and save it there",
    )

    option = command(_validate_file, tables=False, output=False)
    option("path")
    option("--schema", choices=SCHEMA_NAMES, default="raw")
    option(
        "--loader-columns",
        action="store_true",
        help="allow row_id and batch_date beside the raw columns",
    )
    option(
        "--multiline",
        action="store_true",
        help="allow line breaks in CSV values; parses less strictly",
    )
    option(
        "--save",
        help="new path ending in .json or .parquet, for the verdict and its findings",
    )

    option = command(_drift_report, tables=False, output=False)
    option("reference")
    option("current")
    option("report", help="path of the new JSON document")
    option("--ignore", nargs="*", default=[], help="columns not to test")
    option(
        "--types",
        nargs="*",
        default=[],
        metavar="NAME=TYPE",
        help="types of CSV columns that no table declares",
    )
    option(
        "--model-features",
        action="store_true",
        help="test the request fields and the features derived from them",
    )

    option = command(_stream)
    option(
        "job", choices=[*_SIMPLE_STREAM_JOBS, "scoring", "drift-blocks", "confusion"]
    )
    option(
        "--every",
        help="keep running at this interval, such as '5 minutes'; by default stop when caught up",
    )
    option(
        "--close",
        action="store_true",
        help="the feed has ended: also write the results still open",
    )
    option("--model", help="folder of the saved model, for scoring")
    option(
        "--registry",
        help="registry folder whose production model scores, following promotions",
    )

    option = command(_query, output=False)
    option(
        "name",
        choices=list(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    option("--save", help="new path ending in .csv, .json or .parquet")
    return parser
