"""Tests that approximate queries match the exact results within their documented error bounds."""

import numpy as np
import pytest

from tests.support import run_sql
from tillwatch.operators.drift import Reference
from tillwatch.operators.drift_size import estimate_ks_distances
from tillwatch.operators.evaluation import estimate_ranking_metrics, evaluate
from tillwatch.operators.predictions import deduplicate_predictions
from tillwatch.queries import drift, evaluation, quality
from tillwatch.schema import REQUEST_NUMERIC_FIELDS
from tillwatch.sources.tables import load


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_close(approx_df, exact_df, keys, tolerances):
    """Assert that columns in `tolerances` match within their absolute tolerance and all others are equal."""
    expected_by_key = {
        tuple(row[key] for key in keys): row for row in exact_df.collect()
    }
    rows = approx_df.collect()
    assert len(rows) == len(expected_by_key)
    for row in rows:
        expected = expected_by_key[tuple(row[key] for key in keys)]
        for name in set(approx_df.columns) - set(keys):
            assert row[name] == pytest.approx(
                expected[name], abs=tolerances.get(name, 0)
            ), (name, row)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, tables):
    batches = dict(
        list(
            run_sql(tables, "from card_transactions").to_pandas().groupby("batch_date")
        )
    )
    rows = quality.approx_numeric_profile(spark, tables).collect()
    assert len(rows) == 8 * len(batches)
    for row in rows:
        values = batches[row.batch_date][row.column_name].to_numpy(float)
        values = np.sort(values[np.isfinite(values)])
        if not len(values):
            assert row[2:] == (0, *[None] * 6)
            continue
        assert row[2:5] == (len(values), values[0], values[-1])
        for level, estimate in zip((0.25, 0.5, 0.75, 0.99), row[5:]):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - level * len(values)).min() <= 0.005 * len(values) + 1


def test_cardinalities_are_within_five_percent(spark, tables):
    transactions_pdf = run_sql(tables, "from card_transactions").to_pandas()
    for row in quality.approx_cardinalities(spark, tables).collect():
        batch_values = transactions_pdf.loc[
            transactions_pdf.batch_date == row.batch_date, row.column_name
        ]
        cumulative_values = transactions_pdf.loc[
            transactions_pdf.batch_date <= row.batch_date, row.column_name
        ]
        assert row.n_values == batch_values.count()
        assert row[3:] == pytest.approx(
            (batch_values.nunique(), cumulative_values.nunique()), rel=0.05
        )


def test_approx_ranking_metrics_are_within_tolerance(spark, tables):
    approx_df = evaluation.approx_ranking_metrics(spark, tables)
    exact_df = evaluation.evaluate_models(spark, tables)
    assert_close(
        approx_df,
        exact_df,
        ["model_version"],
        {"auc_roc": 0.002, "average_precision": 0.01},
    )


def test_approx_ranking_metrics_with_more_positives_than_bins_and_clustered_scores(
    spark,
):
    score_exprs = (
        "array(1 - exp(-9 * signal - 20), pow(signal / 2, 40), round(signal, 1))"
    )
    scores = spark.range(40_000).selectExpr(
        "int(rand(1) < 0.3) as is_fraud", "rand(2) + 0.4 * is_fraud as signal"
    )
    scores = scores.selectExpr(
        "is_fraud", f"posexplode({score_exprs}) as (shape, fraud_probability)"
    )
    approx_df = estimate_ranking_metrics(scores, ["shape"])
    exact_df = evaluate(scores, ["shape"])
    assert_close(
        approx_df, exact_df, ["shape"], {"auc_roc": 0.0004, "average_precision": 0.002}
    )


def test_approx_drift_statistics_are_within_tolerance(spark, tables):
    live = deduplicate_predictions(load(spark, tables, "prediction_log"))
    exact = Reference.of(
        load(spark, tables, "card_transactions"), REQUEST_NUMERIC_FIELDS
    ).test(live, ["scored_date"])
    assert_close(
        drift.approx_drift_numeric(spark, tables),
        exact,
        ["scored_date", "feature"],
        {"statistic": 0.0015},
    )


def test_ks_estimate_is_null_for_empty_reference(transactions):
    estimate = estimate_ks_distances(
        transactions.where("false"), transactions, ["amount"]
    ).first()
    assert (estimate.n_ref, estimate.statistic) == (0, None)
