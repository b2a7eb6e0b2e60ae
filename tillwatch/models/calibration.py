"""Calibrate each model version's raw scores to probabilities that match the observed fraud rate."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.operators.evaluation import aggregate_by_threshold
from tillwatch.plans.joins import lookup
from tillwatch.plans.quantiles import with_cut_ranks
from tillwatch.schema import PROBABILITY_COLUMN
from tillwatch.session import register_pickle_by_value

_MAPPING_SCHEMA = (
    "model_version bigint, step_starts array<double>, probabilities array<double>"
)


def fit_calibration(scores: DataFrame, n_bins: int = 2000) -> DataFrame:
    """Fit an isotonic regression step function for each model version that has both classes.

    Scores are first aggregated into ``n_bins`` equal-frequency bins, which bounds the number of rows in each
    version's fit. All scores are used, and binning adds at most ``1 / n_bins`` to the squared error.
    """
    threshold_counts = aggregate_by_threshold(scores, ["model_version"]).where(
        "n_frauds > 0 and n_legits > 0"
    )
    bin_no = F.expr(f"(tp + fp - frauds - legits) * {n_bins} div (n_frauds + n_legits)")
    bins = threshold_counts.groupBy("model_version", bin_no.alias("bin_no")).agg(
        F.min("threshold").alias("start"),
        F.sum("frauds").alias("frauds"),
        F.expr("sum(frauds + legits) as n"),
    )
    return bins.groupBy("model_version").applyInPandas(
        _pool_adjacent_violators, _MAPPING_SCHEMA
    )


def calibrate(scores: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``, keeping only finite scores from model versions that have a mapping."""
    joined = lookup(
        scores.where(is_finite(PROBABILITY_COLUMN)),
        mappings,
        ["model_version"],
        "inner",
    )
    max_steps = mappings.agg(F.max(F.size("step_starts"))).first()[0] or 1
    ranked = with_cut_ranks(joined, PROBABILITY_COLUMN, "step_starts", max_steps)
    calibrated = F.expr(
        "probabilities[greatest(cuts_upto - 1, 0)] as calibrated_probability"
    )
    return ranked.select(*scores.columns, calibrated)


def _pool_adjacent_violators(bins: pd.DataFrame) -> pd.DataFrame:
    steps: list[tuple[float, int, int]] = []
    for start, frauds, n in sorted(
        zip(*(bins[name].tolist() for name in ("start", "frauds", "n")))
    ):
        while steps and steps[-1][1] * n >= frauds * steps[-1][2]:
            start, prev_frauds, prev_n = steps.pop()
            frauds, n = frauds + prev_frauds, n + prev_n
        steps.append((start, frauds, n))
    mapping = {
        "model_version": bins["model_version"].iat[0],
        "step_starts": [start for start, _, _ in steps],
        "probabilities": [frauds / n for _, frauds, n in steps],
    }
    return pd.DataFrame([mapping])


register_pickle_by_value(__name__)
