"""Tests for block-based training on large datasets, compared against MLlib's built-in estimators."""

from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.support import settings
from tillwatch.jobs.scoring import run_batch_scoring, train_scoring_model
from tillwatch.jobs.weekly_training import run_weekly_training
from tillwatch.models import classifier
from tillwatch.models.classifier import FraudModel, TrainingSet, prepare_training_data
from tillwatch.operators.sampling import label_counts
from tillwatch.schema import LABEL_COLUMN, REQUEST_FIELDS
from tillwatch.sources.tables import load


@pytest.fixture(scope="module")
def large(spark):
    """Build a training set with features x, x^2, x^3, y, z (pure noise) and a constant."""
    df = spark.range(200_000).selectExpr(
        *(f"pmod(xxhash64(id, '{name}'), 30) / 10 as {name}" for name in "xyz"),
        "int(pmod(xxhash64(id), 1000) / 1000 < 1 / (1 + exp(5 - x * x + y))) as is_fraud",
    )
    features_df = df.withColumn(
        "features", array_to_vector(F.expr("array(x, x * x, x * x * x, y, z, 1d)"))
    )
    counts = label_counts(df)
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        return TrainingSet(None, prepare_training_data(features_df, counts), counts)


@contextmanager
def only_in_blocks():
    with patch.object(
        Estimator, "fit", side_effect=AssertionError("fitted row by row")
    ):
        with patch.object(classifier, "_LEAST_ROWS_FOR_BLOCKS", 0):
            yield


def probabilities(model, training_set):
    scored_df = model.transform(training_set.vectors.limit(2_000))
    return (
        scored_df.select(vector_to_array(F.col("probability"))[1])
        .toArrow()[0]
        .to_numpy()
    )


def test_large_training_set_has_one_partition_per_core(spark, large):
    assert large.vectors.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_logistic_regression_converges_for_each_penalty_in_few_jobs(spark, large):
    param_grid = [{"regParam": 1e-4}, {"regParam": 1e-2}]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "penalties")
    models = large.fit_each("logistic", param_grid)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("penalties")) < 40
    converged = large.fit_each(
        "logistic", [params | {"tol": 1e-12} for params in param_grid]
    )
    for model, expected in zip(models, converged):
        assert list(model.classifier.coefficients) == pytest.approx(
            list(expected.classifier.coefficients), abs=1e-3
        )
        assert model.classifier.intercept == pytest.approx(
            expected.classifier.intercept, abs=1e-3
        )


@pytest.mark.parametrize("kind", classifier.BOOSTED_KINDS)
def test_boosting_without_subsampling_matches_mllib_scores(large, kind):
    params = {"maxIter": 3, "maxDepth": 4, "subsamplingRate": 1.0}
    expected = large.fit(kind, featureSubsetStrategy="all", **params).classifier
    with only_in_blocks(), patch.dict(
        classifier._BOOSTING, featureSubsetStrategy="1.0"
    ):
        actual = large.fit(kind, **params).classifier
    assert actual.treeWeights == expected.treeWeights
    assert probabilities(actual, large) == pytest.approx(
        probabilities(expected, large), abs=1e-6
    )


def test_weekly_job_trains_on_balanced_rows_in_blocks(spark, medium_tables, tmp_path):
    transactions = load(spark, medium_tables, "card_transactions")
    fast_overrides = dict.fromkeys(classifier.BOOSTED_KINDS, {"maxIter": 8})
    with only_in_blocks():
        runs = run_weekly_training(
            transactions, str(tmp_path), overrides=fast_overrides
        ).collect()
    assert [run.fitted_rows for run in runs] == [
        2 * (label_counts(transactions)[0] * 4 // 5)
    ] * 2
    assert min(run.auc_roc for run in runs) > 0.75


def test_weekly_job_prunes_columns_before_scoring(transactions, tmp_path):
    kind = "boosted_weighted"
    with only_in_blocks(), patch.object(
        FraudModel, "score", autospec=True, side_effect=FraudModel.score
    ) as score_spy:
        run_weekly_training(
            transactions, str(tmp_path), kinds=[kind], overrides={kind: {"maxIter": 1}}
        )
    assert score_spy.call_args.args[1].columns == [LABEL_COLUMN, *REQUEST_FIELDS]


def test_random_forest_scores_and_feature_importances_are_close_to_mllib(large):
    expected = large.fit(
        "random_forest", numTrees=30, maxDepth=5, bootstrap=True
    ).classifier
    with only_in_blocks():
        actual = large.fit("random_forest", numTrees=30, maxDepth=5).classifier
    assert len(actual.trees) == 30 and max(tree.depth for tree in actual.trees) == 5
    assert (
        np.abs(probabilities(actual, large) - probabilities(expected, large)).mean()
        < 0.02
    )
    assert actual.featureImportances.toArray()[3:] == pytest.approx(
        expected.featureImportances.toArray()[3:], abs=0.01
    )


def test_boosting_subsamples_deterministically_unpersists_blocks_and_reloads(
    spark, large, tmp_path
):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with only_in_blocks():
        models = large.fit_each(
            "boosted_weighted",
            [{"maxIter": 22, "maxDepth": 1, "seed": n} for n in (1, 1, 2)],
        )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    baseline, same_seed, other_seed = (model.classifier for model in models)
    same_seed.save(f"{tmp_path}/model")
    assert (
        probabilities(baseline, large)
        == probabilities(type(same_seed).load(f"{tmp_path}/model"), large)
    ).all()
    assert (probabilities(baseline, large) != probabilities(other_seed, large)).any()
    roots = (
        spark.read.parquet(f"{tmp_path}/model/data")
        .filter("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    assert [
        n_sampled / large.n_rows for (n_sampled,) in roots.collect()
    ] == pytest.approx([0.8] * 22, abs=0.005)


def test_block_trained_model_scores_match_row_trained_model(
    spark, small_tables, saved_model, tmp_path
):
    with only_in_blocks():
        train_scoring_model(
            load(spark, small_tables, "card_transactions"), f"{tmp_path}/model"
        )

    def score_requests(model_path, subdir):
        scored_df = run_batch_scoring(
            load(spark, small_tables, "score_requests"),
            model_path,
            f"{tmp_path}/{subdir}",
        )
        return {
            (row.request_id, row.item_no): row.fraud_probability
            for row in scored_df.collect()
        }

    assert score_requests(f"{tmp_path}/model", "blocks") == pytest.approx(
        score_requests(saved_model, "rows"), abs=0.005
    )
