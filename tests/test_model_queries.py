"""Tests for the built-in model training queries and the release job, using reduced ensemble sizes."""

import json
from unittest.mock import patch

import pytest

from tests.support import assert_same_rows, stopping_at
from tillwatch.errors import NotFittedError
from tillwatch.jobs import model_release
from tillwatch.jobs.model_release import roll_back_release, run_model_release
from tillwatch.jobs.scoring import run_batch_scoring
from tillwatch.models import classifier
from tillwatch.models.registry import ModelRegistry
from tillwatch.sources.tables import load
from tillwatch.streaming.scoring import RequestScoringJob

SERVING_QUERIES = ["model_release_job", "batch_scoring_job", "stream_scoring"]
NEIGHBOUR_QUERIES = ["minority_neighbours", "approx_minority_neighbours"]


def test_promotion_changes_scores_and_rollback_restores_them(
    spark, small_tables, transactions, tmp_path
):
    requests = load(spark, small_tables, "score_requests")
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    with pytest.raises(NotFittedError):
        run_batch_scoring(requests, registry, f"{tmp_path}/batch")

    def run_release():
        fast_overrides = dict.fromkeys(classifier.BOOSTED_KINDS, {"maxIter": 2})
        return run_model_release(
            transactions, requests, registry, str(tmp_path), overrides=fast_overrides
        )

    with stopping_at(model_release, "write_document"):
        run_release()
    stream = RequestScoringJob(spark, f"{tmp_path}/stream", registry)
    stream.take(requests.filter("request_id % 2 = 1"), 0)
    # Force promotion, since a two-tree model would not meet the promotion criteria.
    original_decide = model_release._decide
    with patch.object(
        model_release,
        "_decide",
        lambda *args: original_decide(*args) | {"promoted": True},
    ):
        released = run_release()
    stream.take(requests.filter("request_id % 2 = 0"), 1)
    assert released.select(
        "previous_version", "model_version"
    ).distinct().collect() == [(1, 2)]
    assert not released.filter("fraud_probability != previous_probability").isEmpty()
    assert set(
        stream.results().selectExpr("request_id % 2", "model_version").collect()
    ) == {(1, 1), (0, 2)}
    assert (
        json.loads(registry.entry(2).params)["maxIter"] == 2
        and "2025-03-30" in registry.entry(2).data_version
    )

    for _ in range(2):
        restored = roll_back_release(requests, registry, str(tmp_path), 2)
    previous_scores = released.selectExpr(
        "request_id", "item_no", "previous_probability as fraud_probability"
    )
    for scores in (restored, run_release()):
        assert_same_rows(
            scores.select(previous_scores.columns).toArrow(), previous_scores.toArrow()
        )
    stages = registry.versions().select("model_version", "model_stage")
    assert dict(stages.collect()) == {1: "Production", 2: "Archived"}
    assert registry.stage_changes().filter("reason like 'rollback%'").count() == 2
