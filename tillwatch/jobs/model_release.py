"""Model release job: stage the weekly model, compare it with production, and score with the resulting production model.

Output layout: the weekly training job's outputs, ``baselines`` with the model that bootstraps a new registry, and
``scores/VERSION`` with the predictions of each version that has been in production.
"""

import json
from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.jobs.scoring import load_logged_predictions, score_and_log
from tillwatch.jobs.weekly_training import WeeklyRun
from tillwatch.models.classifier import TrainingSet
from tillwatch.models.experiment import side
from tillwatch.models.registry import ModelRegistry, decide_promotions
from tillwatch.operators.decisions import REPORTED_DECIMALS
from tillwatch.operators.evaluation import evaluate
from tillwatch.plans.reshape import union_all
from tillwatch.schema import LABEL_COLUMN, PROBABILITY_COLUMN, PRODUCTION, STAGING
from tillwatch.sources.storage import (
    exists,
    read_document,
    generate_unique_name,
    write_document,
)
from tillwatch.sources.tables import create_small_dataframe

_DECISION_TYPES = {
    "previous_version": "bigint",
    "previous_ap": "double",
    "candidate_ap": "double",
    "candidate_recall": "double",
    "promoted": "boolean",
}


def run_model_release(
    transactions: DataFrame,
    requests: DataFrame,
    registry: ModelRegistry,
    output: str,
    run_date: date | None = None,
    overrides: Mapping[str, dict[str, Any]] | None = None,
) -> DataFrame:
    """Train and stage the week's best model, promote it if it passes the promotion gate, and score the requests.

    If no saved model is in production, a logistic regression baseline is promoted first. Each prediction includes its
    model version, the ``previous_probability`` from the previous production version, and the decision metrics.
    The decision is persisted once per run date, so a rerun neither registers duplicates nor undoes a rollback.
    """
    spark = transactions.sparkSession
    weekly_run = WeeklyRun.of(transactions, output, run_date)
    if not registry.has_production_model():
        _promote_baseline_model(
            weekly_run,
            registry,
            f"{output}/baselines/{generate_unique_name('logistic')}",
        )
    weekly_run.train(overrides=overrides)
    candidate = weekly_run.stage_best(registry)

    decision_path = f"{weekly_run.experiment.folder}/release.json"
    if not exists(spark, decision_path):
        write_document(
            spark,
            decision_path,
            _decide(registry, candidate, side(weekly_run.split, "test")),
        )
    decision = read_document(spark, decision_path)
    if decision["promoted"] and registry.entry(candidate).model_stage == STAGING:
        registry.promote(
            candidate, f"released on {weekly_run.run_date}: {json.dumps(decision)}"
        )

    previous_model = registry.model(decision["previous_version"])
    comparison_df = previous_model.score(
        score_with_production_model(requests, registry, output), "previous_probability"
    )
    decision_columns = {
        name: F.lit(decision[name]).cast(dtype)
        for name, dtype in _DECISION_TYPES.items()
    }
    return comparison_df.withColumns(
        {
            **decision_columns,
            "previous_probability": F.round("previous_probability", REPORTED_DECIMALS),
        }
    )


def roll_back_release(
    requests: DataFrame, registry: ModelRegistry, output: str, version: int
) -> DataFrame:
    """Restore the version that ``version`` replaced and return its predictions. The rollback is idempotent."""
    registry.roll_back(version)
    return score_with_production_model(requests, registry, output)


def score_with_production_model(
    requests: DataFrame, registry: ModelRegistry, output: str
) -> DataFrame:
    """Score the requests with the production model and return all predictions logged for that version."""
    model = registry.production_model()
    scores_path = f"{output}/scores/{model.version}"
    score_and_log(model, requests, scores_path)
    return load_logged_predictions(requests.sparkSession, scores_path)


def _promote_baseline_model(
    weekly_run: WeeklyRun, registry: ModelRegistry, path: str
) -> None:
    run_key = f"baseline of {weekly_run.run_date}"
    if registry.find(run_key) is None:
        model = TrainingSet.of(side(weekly_run.split, "train")).fit("logistic")
        model.save(registry.spark, path)
        metrics = (
            evaluate(model.score(side(weekly_run.split, "test")), []).first().asDict()
        )
        registry.register(
            model.kind, path, metrics, run_key, model.params, weekly_run.data_version
        )
    registry.promote(
        registry.find(run_key).model_version, "no saved model was in production"
    )


def _decide(
    registry: ModelRegistry, candidate: int, test_rows: DataFrame
) -> dict[str, Any]:
    """Apply the promotion gate to only the candidate and production versions, using the same test set."""
    previous_version = registry.production_version()
    stages = {previous_version: PRODUCTION, candidate: STAGING}
    scored_dfs = [
        registry.model(version)
        .score(test_rows)
        .select(F.lit(version).alias("model_version"), LABEL_COLUMN, PROBABILITY_COLUMN)
        for version in stages
    ]
    versions_df = create_small_dataframe(
        registry.spark, stages.items(), "model_version bigint, model_stage string"
    )
    results_by_version = {
        row.model_version: row
        for row in decide_promotions(versions_df, union_all(*scored_dfs)).collect()
    }
    return {
        "previous_version": previous_version,
        "previous_ap": results_by_version[previous_version].average_precision,
        "candidate_ap": results_by_version[candidate].average_precision,
        "candidate_recall": results_by_version[candidate].recall_at_precision,
        "promoted": results_by_version[candidate].promoted,
    }
