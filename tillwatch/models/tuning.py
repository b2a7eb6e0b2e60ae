"""Tune the logistic model's regularization penalty with stratified cross-validation."""

from collections.abc import Sequence
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.classifier import FraudModel, TrainingSet, is_large_training_set
from tillwatch.operators.evaluation import evaluate
from tillwatch.operators.sampling import with_folds
from tillwatch.plans.parallel import run_concurrently
from tillwatch.plans.reshape import union_all
from tillwatch.schema import LABEL_COLUMN, PROBABILITY_COLUMN, to_ddl
from tillwatch.sources.storage import write_document
from tillwatch.sources.tables import create_small_dataframe

PENALTY_WEIGHTS = (1, 10, 100)

# Large folds are cached during training. Running two at a time lets one use the cores while the other plans queries.
_MAX_CONCURRENT_LARGE_FOLDS = 2
_TRIAL_COLUMN_TYPES = {
    "penalty_weight": "int",
    "fold": "int",
    "fold_rows": "bigint",
    "fold_frauds": "bigint",
    "auc_roc": "double",
    "average_precision": "double",
    "mean_average_precision": "double",
    "is_best": "boolean",
}


def tune_penalty(
    transactions_df: DataFrame,
    folder: str,
    weights: Sequence[int] = PENALTY_WEIGHTS,
    n_folds: int = 5,
) -> DataFrame:
    """Return one row per penalty weight and fold, and write all trials to ``folder/search.json``.

    Weights multiply the default penalty. The best has the highest mean average precision; ties go to the larger weight.
    """
    spark = transactions_df.sparkSession
    folds_df = with_folds(transactions_df, n_folds)
    fold_tasks = [
        lambda fold=fold: _evaluate_fold(folds_df, fold, weights)
        for fold in range(1, n_folds + 1)
    ]
    max_concurrency = (
        _MAX_CONCURRENT_LARGE_FOLDS if is_large_training_set(folds_df.count()) else None
    )
    trials = [
        trial
        for fold_trials in run_concurrently(spark, fold_tasks, max_concurrency)
        for trial in fold_trials
    ]

    mean_scores = {}
    for weight in weights:
        fold_scores = [
            trial["average_precision"]
            for trial in trials
            if trial["penalty_weight"] == weight
        ]
        non_null_scores = [score for score in fold_scores if score is not None]
        mean_scores[weight] = fmean(non_null_scores) if non_null_scores else None
    best_weight = max(weights, key=lambda weight: (mean_scores[weight] or 0.0, weight))
    for trial in trials:
        weight = trial["penalty_weight"]
        trial.update(
            mean_average_precision=mean_scores[weight], is_best=weight == best_weight
        )

    write_document(
        spark,
        f"{folder}/search.json",
        {"best": {"penalty_weight": best_weight}, "trials": trials},
    )
    return create_small_dataframe(
        spark,
        [[trial[name] for name in _TRIAL_COLUMN_TYPES] for trial in trials],
        to_ddl(_TRIAL_COLUMN_TYPES),
    )


def _evaluate_fold(
    folds_df: DataFrame, fold: int, weights: Sequence[int]
) -> list[dict[str, Any]]:
    """Evaluate every penalty weight on one held-out fold. The models share a preprocessor fitted on the other folds."""
    training_set = TrainingSet.of(folds_df.filter(F.col("fold") != fold))
    validation_df = folds_df.filter(F.col("fold") == fold)
    models = training_set.fit_each(
        "logistic", [{"regParam": weight / training_set.n_rows} for weight in weights]
    )

    def score_validation_fold(weight: int, model: FraudModel) -> DataFrame:
        return model.score(validation_df).select(
            F.lit(weight).alias("weight"), LABEL_COLUMN, PROBABILITY_COLUMN
        )

    scored_df = union_all(*map(score_validation_fold, weights, models))
    metrics = {
        row.weight: row.asDict() for row in evaluate(scored_df, ["weight"]).collect()
    }
    return [
        {
            "penalty_weight": weight,
            "fold": fold,
            "fold_rows": metrics.get(weight, {}).get("n_rows", 0),
            "fold_frauds": metrics.get(weight, {}).get("n_frauds", 0),
            "auc_roc": metrics.get(weight, {}).get("auc_roc"),
            "average_precision": metrics.get(weight, {}).get("average_precision"),
        }
        for weight in weights
    ]
