import json
import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_valid_transaction, make_table
from tillwatch.models.anomaly import AnomalyModel
from tillwatch.models.classifier import BOOSTED_KINDS
from tillwatch.models.explanation import explain
from tillwatch.models.incremental import IncrementalModel
from tillwatch.models.tuning import tune_penalty
from tillwatch.operators.sampling import with_split
from tillwatch.schema import REQUEST_FIELDS
from tillwatch.sources.tables import load

# Boosting runs six Spark jobs per tree, so these tests train small ensembles.
FAST_TRAINING_OVERRIDES = {
    "boosted_weighted": {"maxIter": 8},
    "boosted_balanced": {"maxIter": 8},
}


@pytest.fixture(scope="module")
def split(spark, medium_tables):
    return with_split(
        load(spark, medium_tables, "card_transactions").select(
            "row_id", "is_fraud", *REQUEST_FIELDS
        )
    )


@pytest.fixture(scope="module")
def strange_payments(spark):
    records = [
        {"row_id": 0},
        make_valid_transaction(
            1, merchant_category="never seen", merchant_country=None
        ),
        make_valid_transaction(
            2,
            amount=1e100,
            distance_from_home=-1e300,
            total_amount_last_24h=float("nan"),
        ),
    ]
    return make_table(spark, "card_transactions", records)


def test_tune_penalty_reuses_folds_and_records_best_weight(transactions, tmp_path):
    trials = (
        tune_penalty(transactions, str(tmp_path), weights=(10, 100), n_folds=2)
        .toArrow()
        .to_pandas()
    )
    assert (trials.groupby("fold")[["fold_rows", "fold_frauds"]].nunique() == 1).all(
        axis=None
    )
    mean_ap = trials.groupby("penalty_weight").average_precision.mean()
    assert trials.mean_average_precision.tolist() == pytest.approx(
        mean_ap[trials.penalty_weight].tolist()
    )
    assert trials.penalty_weight[trials.is_best].tolist() == [mean_ap.idxmax()] * 2
    assert json.loads((tmp_path / "search.json").read_text())["best"] == {
        "penalty_weight": mean_ap.idxmax()
    }


def test_unseen_categories_never_collide_with_known_categories(
    spark, transactions, tmp_path
):
    countries = ["USA", *(f"Country{n}" for n in range(2_000))]
    records = [
        make_valid_transaction(0, merchant_country=country) for country in countries
    ]
    model = IncrementalModel(spark, str(tmp_path))
    model.learn(transactions.withColumn("batch_date", F.lit(date(2025, 3, 3))))
    scored_df = model.score(
        AnomalyModel.fit(transactions).score(
            make_table(spark, "card_transactions", records)
        )
    )
    known, unseen = (
        scored_df.groupBy("anomaly_score", "fraud_evidence")
        .count()
        .orderBy("anomaly_score")
        .collect()
    )
    assert (known["count"], unseen["count"]) == (
        1,
        2_000,
    ) and known.fraud_evidence < unseen.fraud_evidence
