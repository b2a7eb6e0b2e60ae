"""Batch scoring job: score pending requests with a saved model.

Output layout: ``predictions``, partitioned by the date the request was received, and ``refused`` with the
validation errors of rejected requests. Requests are deduplicated by ID, so each is logged only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import from_epoch_micros
from tillwatch.models.classifier import FraudModel, TrainingSet
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.decisions import REPORTED_DECIMALS, risk_level
from tillwatch.plans.parallel import run_concurrently
from tillwatch.schema import (
    LABEL_COLUMN,
    PROBABILITY_COLUMN,
    REQUEST_NUMERIC_FIELDS,
    REQUEST_TYPES,
    to_ddl,
)
from tillwatch.sources.partitions import append_new, read_partitions
from tillwatch.sources.requests import (
    explode_accepted_items,
    parse_requests,
    get_rejected_requests,
)
from tillwatch.sources.storage import materialize

_PREDICTION_TYPES = {
    "request_id": "bigint",
    "item_no": "int",
    "received_at": "timestamp_ntz",
    **REQUEST_TYPES,
    **dict.fromkeys(REQUEST_NUMERIC_FIELDS, "double"),
    PROBABILITY_COLUMN: "double",
    LABEL_COLUMN: "int",
    "risk_level": "string",
    "model_version": "bigint",
    "scored_at": "timestamp_ntz",
    "received_date": "date",
}


def train_scoring_model(
    transactions: DataFrame, folder: str, kind: str = "logistic"
) -> None:
    """Train on all labelled transactions and save the model with its preprocessor."""
    TrainingSet.of(transactions).fit(kind).save(transactions.sparkSession, folder)


def load_serving_model(spark: SparkSession, source: str | ModelRegistry) -> FraudModel:
    """Load a saved model from a path, or the production model from a registry."""
    return (
        source.production_model()
        if isinstance(source, ModelRegistry)
        else FraudModel.load(spark, source)
    )


def run_batch_scoring(
    requests: DataFrame, model: str | ModelRegistry, output: str
) -> DataFrame:
    """Score the requests with the model from :func:`load_serving_model` and return all logged predictions."""
    spark = requests.sparkSession
    score_and_log(load_serving_model(spark, model), requests, output)
    return load_logged_predictions(spark, output)


def score_and_log(model: FraudModel, requests: DataFrame, output: str) -> None:
    """Log a prediction for each item of the accepted requests, and the validation errors of the rejected ones."""
    parsed_df = materialize(parse_requests(requests.dropDuplicates(["request_id"])))
    score = F.col("score")
    output_columns = {
        PROBABILITY_COLUMN: F.round(score, REPORTED_DECIMALS),
        LABEL_COLUMN: (score > model.threshold).cast("int"),
        "risk_level": risk_level(score),
        "model_version": F.lit(model.version).cast("bigint"),
        "scored_at": from_epoch_micros(F.unix_micros(F.current_timestamp())),
        "received_date": F.to_date("received_at"),
    }
    predictions = (
        model.score(explode_accepted_items(parsed_df), "score")
        .withColumns(output_columns)
        .select(*_PREDICTION_TYPES)
    )
    rejected_df = get_rejected_requests(parsed_df).withColumn(
        "received_date", output_columns["received_date"]
    )
    write_tasks = (
        lambda: append_new(
            predictions,
            f"{output}/predictions",
            ["request_id", "item_no"],
            "received_date",
        ),
        lambda: append_new(
            rejected_df, f"{output}/refused", ["request_id"], "received_date"
        ),
    )
    run_concurrently(requests.sparkSession, write_tasks)


def load_logged_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Load the logged predictions with their request fields, model version and scoring timestamp."""
    return read_partitions(spark, f"{output}/predictions", to_ddl(_PREDICTION_TYPES))
