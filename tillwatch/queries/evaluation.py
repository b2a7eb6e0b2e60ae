"""Evaluation metrics and decision thresholds per model version, computed from holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import decisions, evaluation, thresholds
from tillwatch.sources.tables import load

_VERSION_GROUP_KEYS = ["model_version"]


def evaluate_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision, plus precision, recall and F1 at the default threshold."""
    return evaluation.evaluate(
        load(spark, sf_dir, "holdout_scores"), _VERSION_GROUP_KEYS
    )


def approx_ranking_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision without sorting, for very large evaluation sets."""
    return evaluation.estimate_ranking_metrics(
        load(spark, sf_dir, "holdout_scores"), _VERSION_GROUP_KEYS
    )


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model version."""
    return evaluation.compute_roc_curve(
        load(spark, sf_dir, "holdout_scores"), _VERSION_GROUP_KEYS
    )


def precision_recall_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each model version."""
    return evaluation.compute_precision_recall_curve(
        load(spark, sf_dir, "holdout_scores"), _VERSION_GROUP_KEYS
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix at the default threshold."""
    return evaluation.compute_confusion_matrix(
        load(spark, sf_dir, "holdout_scores"), _VERSION_GROUP_KEYS
    )


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each model version's per-class precision, recall, F1 and support, with averages and accuracy."""
    return evaluation.build_classification_report(
        load(spark, sf_dir, "holdout_scores"), _VERSION_GROUP_KEYS
    )


def best_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each model version's best decision threshold for F1, for precision and for recall."""
    return thresholds.find_best_thresholds(
        load(spark, sf_dir, "holdout_scores"), _VERSION_GROUP_KEYS
    )


def cost_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the threshold that minimizes the total cost of false negatives and false positives."""
    return thresholds.find_min_cost_threshold(
        load(spark, sf_dir, "holdout_scores"), _VERSION_GROUP_KEYS
    )


def operating_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model version's precision at 90% recall and recall at 90% precision, with their thresholds."""
    return thresholds.compute_operating_points(
        load(spark, sf_dir, "holdout_scores"), _VERSION_GROUP_KEYS
    )


def ensemble_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate all model versions' scores per example, flagging it if any fraud probability exceeds 0.7."""
    return decisions.compute_ensemble_vote(load(spark, sf_dir, "holdout_scores"))
