"""Tests for physical plan properties that keep queries efficient on large tables."""

import re
from datetime import datetime

import pytest

from tests.support import FORCE_SHUFFLE_CONF, settings
from tillwatch.jobs.raw_transactions import build_raw_transactions
from tillwatch.models.classifier import FraudModel
from tillwatch.operators.encoding import fit_encoders
from tillwatch.operators.predictions import filter_recent_predictions
from tillwatch.queries import features, monitoring
from tillwatch.schema import RAW_STRING_COLUMNS
from tillwatch.sources.tables import load


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        features.engineer_features,
        features.scale_standard,
        features.split_stratified,
        monitoring.fallback_rules,
    ],
)
def test_row_level_queries_avoid_shuffles_python_udfs_and_text_columns(
    spark, small_tables, plan_of, query
):
    assert not re.search(
        "Exchange|Python|user_agent", plan_of(query(spark, small_tables))
    )


def test_recent_predictions_time_filter_is_pushed_down(spark, small_tables, plan_of):
    recent_df = filter_recent_predictions(
        load(spark, small_tables, "prediction_log"), datetime(2025, 4, 1)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(scored_at.*LessThanOrEqual\(scored_at",
        plan_of(recent_df),
    )


def test_filtering_on_score_does_not_reevaluate_model_udf(
    spark, saved_model, transactions, plan_of
):
    scored_df = FraudModel.load(spark, saved_model).score(transactions)
    filtered_df = scored_df.filter("fraud_probability between 0.4 and 0.6")
    assert plan_of(filtered_df).count("UDF") == plan_of(scored_df).count("UDF") > 0


def test_large_encoders_shuffle_full_rows_once(spread_out, transactions, plan_of):
    encoded_df = (
        fit_encoders(transactions, RAW_STRING_COLUMNS)
        .transform(transactions)
        .drop(*RAW_STRING_COLUMNS)
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*distance_from_home", plan_of(encoded_df)))
        == 1
    )


def test_build_raw_transactions_shuffles_wide_rows_once(spark, small_tables, plan_of):
    raw_df = build_raw_transactions(
        load(spark, small_tables, "card_auths"),
        load(spark, small_tables, "cardholders"),
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert len(re.findall(r"\) Exchange\nInput \[\d\d+\]", plan_of(raw_df))) == 1
