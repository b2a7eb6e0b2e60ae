"""Retraining job: retrain on severe drift and promote the new model only if it outperforms the serving model.

Output layout: ``candidates`` with the saved models, and ``registry`` unless a registry is passed in.
"""

from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwatch.models.classifier import TrainingSet
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.drift import Reference, compute_drift_scores
from tillwatch.operators.evaluation import evaluate, filter_valid_scores
from tillwatch.operators.labels import with_labels
from tillwatch.operators.predictions import deduplicate_predictions
from tillwatch.plans.parallel import run_concurrently
from tillwatch.policy import DEFAULT_DRIFT_POLICY, DriftPolicy
from tillwatch.schema import ARCHIVED, LABEL_COLUMN, PRODUCTION, REQUEST_FIELDS, STAGING
from tillwatch.sources.storage import materialize, generate_unique_name
from tillwatch.sources.tables import create_small_dataframe

_RESULT_SCHEMA = """run_date date, drift_score double, retrained boolean, eval_rows bigint, current_ap double,
    candidate_ap double, promoted boolean"""


def run_retraining(
    transactions: DataFrame,
    log: DataFrame,
    verdicts: DataFrame,
    output: str,
    run_date: date | None = None,
    kind: str = "logistic",
    policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
    registry: ModelRegistry | None = None,
) -> DataFrame:
    """Check one day of predictions (default: the latest) for drift, and retrain if the drift is severe.

    The candidate is trained on the transactions and all labelled predictions before that day. It is
    compared with the serving model by average precision on that day's labelled predictions. A rerun for
    the same day reuses the registered candidate and re-evaluates both models to include late-arriving labels.
    It never undoes a promotion or rollback, or replaces a newer version.
    """
    spark = log.sparkSession
    run_date = run_date or log.agg(F.to_date(F.max("scored_at"))).first()[0]
    if run_date is None:
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)
    scored_date = F.to_date("scored_at")
    daily_predictions = materialize(
        deduplicate_predictions(log.filter(scored_date == run_date))
    )
    test_df = materialize(
        filter_valid_scores(with_labels(daily_predictions, verdicts, "inner"))
    )
    check_tasks = (
        lambda: _compute_drift(transactions, daily_predictions, policy),
        lambda: evaluate(test_df, []).first(),
    )
    drift, current_metrics = run_concurrently(spark, check_tasks)

    candidate_ap, promoted = None, False
    if drift.severe_drift:
        registry = registry or ModelRegistry(spark, f"{output}/registry")
        run_key = f"retraining of {run_date}"
        if registry.versions().isEmpty():
            registry.adopt(_infer_versions_from_log(log, run_date))
        if registry.find(run_key) is None:
            train_df = _build_training_examples(
                transactions, log.filter(scored_date < run_date), verdicts
            )
            candidate = TrainingSet.of(train_df).fit(kind)
            path = f"{output}/candidates/{generate_unique_name(kind)}"
            candidate.save(spark, path)
            metrics = evaluate(candidate.score(test_df), []).first()
            registry.register(
                kind,
                path,
                metrics.asDict(),
                run_key,
                candidate.params,
                f"labels before {run_date}",
            )
        version = registry.find(run_key).model_version
        candidate_ap = (
            evaluate(registry.model(version).score(test_df), [])
            .first()
            .average_precision
        )
        promoted = _promote_if_better(
            registry, version, candidate_ap, current_metrics.average_precision
        )

    outcome = (
        drift.severe_drift,
        current_metrics.n_rows or 0,
        current_metrics.average_precision,
        candidate_ap,
        promoted,
    )
    return create_small_dataframe(
        spark, [(run_date, drift.drift_score, *outcome)], _RESULT_SCHEMA
    )


def _compute_drift(
    transactions: DataFrame, predictions: DataFrame, policy: DriftPolicy
) -> Row:
    field_drift = Reference.of(transactions, REQUEST_FIELDS).test(
        predictions, policy=policy
    )
    return compute_drift_scores(field_drift, policy=policy).first()


def _build_training_examples(
    transactions: DataFrame, log: DataFrame, verdicts: DataFrame
) -> DataFrame:
    columns = [LABEL_COLUMN, *REQUEST_FIELDS]
    labelled_predictions = with_labels(deduplicate_predictions(log), verdicts, "inner")
    return materialize(
        transactions.select(*columns).unionByName(labelled_predictions.select(*columns))
    )


def _infer_versions_from_log(log: DataFrame, run_date: date) -> DataFrame:
    """Infer model versions from the prediction log to bootstrap a new registry.

    The version with the most predictions on ``run_date`` is marked as production, and the rest as archived.
    """
    version_usage = (
        log.filter("model_version is not null")
        .groupBy("model_version")
        .agg(
            F.min("scored_at").alias("registered_at"),
            F.count_if(F.to_date("scored_at") == run_date).alias("calls"),
        )
    )
    is_most_used = (
        F.row_number().over(Window.orderBy(F.desc("calls"), F.desc("model_version")))
        == 1
    )
    return version_usage.withColumn(
        "model_stage", F.when(is_most_used, PRODUCTION).otherwise(ARCHIVED)
    ).drop("calls")


def _promote_if_better(
    registry: ModelRegistry,
    version: int,
    candidate_ap: float | None,
    current_ap: float | None,
) -> bool:
    """Promote the staged version if it improves average precision and no newer version is in production.

    Return whether it has been promoted, by this run or an earlier one.
    """
    if registry.entry(version).model_stage != STAGING:
        return True
    is_better = None not in (candidate_ap, current_ap) and candidate_ap > current_ap
    if not is_better or (registry.production_version() or 0) > version:
        return False
    registry.promote(
        version, f"average precision {candidate_ap:.4f} against {current_ap:.4f}"
    )
    return True
