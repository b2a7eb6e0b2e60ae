"""Tests for drift detection and model metrics, using cases small enough to verify by hand."""

import json
from collections import Counter
from datetime import datetime

import pytest

from tests.support import assert_same_rows, make_table
from tillwatch.errors import SchemaError
from tillwatch.jobs.drift_report import write_drift_report, write_feature_drift_report
from tillwatch.operators.canary import compare_with_production
from tillwatch.operators.drift import Reference
from tillwatch.operators.evaluation import evaluate
from tillwatch.operators.predictions import (
    compute_confidence_distribution,
    filter_recent_predictions,
)
from tillwatch.operators.preprocessing import Preprocessor
from tillwatch.operators.thresholds import find_best_thresholds, find_min_cost_threshold
from tillwatch.policy import DriftPolicy
from tillwatch.sources.files import write_table
from tillwatch.sources.tables import load, create_small_dataframe


def make_scores_df(spark, *rows):
    return create_small_dataframe(spark, rows, "is_fraud int, fraud_probability double")


def test_ties_get_half_weight_in_auc_and_full_weight_in_average_precision(spark):
    metrics = evaluate(
        make_scores_df(spark, (1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (None, 0.7)), []
    ).first()
    assert metrics[:4] == pytest.approx((4, 2, 3.5 / 4, (1 + 2 / 3) / 2))
    assert (metrics.precision, metrics.recall, metrics.f1) == pytest.approx(
        (2 / 3, 1, 0.8)
    )


def test_precision_target_uses_default_threshold_when_perfect_precision_is_unreachable(
    spark,
):
    scores_df = make_scores_df(spark, (0, 0.9), (1, 0.8), (0, 0.2))
    assert dict(
        find_best_thresholds(scores_df, [])
        .select("target_metric", "threshold")
        .collect()
    ) == {
        "f1": 0.8,
        "precision": 0.5,
        "recall": 0.2,
    }
    with pytest.raises(ValueError, match="Unknown metric"):
        find_best_thresholds(scores_df, [], ["accuracy"])


@pytest.mark.parametrize(("false_alarms", "threshold"), [(20, 0.1), (21, None)])
def test_min_cost_threshold_is_null_only_when_flagging_nothing_is_cheaper(
    spark, false_alarms, threshold
):
    scores_df = make_scores_df(spark, (1, 0.1), *[(0, 0.9)] * false_alarms)
    assert find_min_cost_threshold(scores_df, []).first().threshold == threshold


def test_selects_drift_test_by_type_and_applies_yates_correction_to_two_categories(
    spark,
):
    schema = "number int, text string, same string, empty double"
    reference_df = create_small_dataframe(
        spark, [(n, "ab"[n >= 30], "x", 1.0) for n in range(40)], schema
    )
    current_df = create_small_dataframe(
        spark, [(n + 30, "ab"[n >= 5], "x", None) for n in range(20)], schema
    )
    results = {
        row.feature: row
        for row in Reference.of(reference_df, reference_df.columns)
        .test(current_df)
        .collect()
    }

    assert (results["number"].test_name, results["number"].statistic) == (
        "kolmogorov_smirnov",
        0.75,
    )
    assert results["text"].statistic == pytest.approx(
        60 * (abs(30 * 15 - 10 * 5) - 30) ** 2 / (40 * 20 * 35 * 25)
    )
    assert results["same"][-3:] == (0, 1, False)
    assert results["empty"][-4:] == (0, None, None, False)


def test_empty_inputs_return_one_row_per_column(transactions):
    empty_df = transactions.filter("false")
    results = (
        Reference.of(empty_df, ["amount", "merchant_country"]).test(empty_df).collect()
    )
    assert [row[2:] for row in results] == [(0, 0, None, None, False)] * 2


def test_drift_report_accepts_paths_and_tests_only_common_columns(
    spark, transactions, tmp_path
):
    write_table(
        transactions.select("card_last4", "amount", "is_online"), f"{tmp_path}/old.csv"
    )
    write_table(
        transactions.selectExpr("amount * 3 as amount", "card_last4", "ts"),
        f"{tmp_path}/new.parquet",
    )
    report = write_drift_report(
        spark,
        f"{tmp_path}/old.csv",
        f"{tmp_path}/new.parquet",
        f"{tmp_path}/report.json",
    )

    assert dict(report.select("feature", "drifted").collect()) == {
        "amount": True,
        "card_last4": False,
    }
    report_json = json.loads((tmp_path / "report.json").read_text())
    assert (
        report_json["drift_score"],
        report_json["severe_drift"],
        len(report_json["columns"]),
    ) == (0.5, True, 2)


@pytest.mark.parametrize(
    "write_report", [write_drift_report, write_feature_drift_report]
)
def test_csv_and_parquet_reports_match_dataframe_report(
    spark, small_tables, transactions, tmp_path, write_report
):
    if write_report is write_drift_report:
        processed_df = Preprocessor().fit_transform(transactions)
        input_dfs = processed_df, processed_df.withColumn(
            "velocity_ratio", processed_df.velocity_ratio + 5
        )
    else:
        input_dfs = transactions.replace("grocery", ""), load(
            spark, small_tables, "prediction_log"
        )
    expected = write_report(spark, *input_dfs, f"{tmp_path}/tables.json").toArrow()
    for suffix in ("csv", "parquet"):
        paths = [f"{tmp_path}/{name}.{suffix}" for name in ("old", "new")]
        for df, path in zip(input_dfs, paths):
            write_table(df, path)
        assert_same_rows(
            write_report(spark, *paths, f"{tmp_path}/{suffix}.json").toArrow(), expected
        )
    columns = {
        column["feature"]: column
        for column in json.loads((tmp_path / "csv.json").read_text())["columns"]
    }
    assert (
        columns["velocity_ratio"]["test_name"] == "kolmogorov_smirnov"
        and columns["velocity_ratio"]["cur_std"] > 0
    )


def test_unknown_csv_column_requires_explicit_type(spark, tmp_path):
    paths = [f"{tmp_path}/old.csv", f"{tmp_path}/new.csv"]
    for start, path in zip((0, 100), paths):
        write_table(spark.range(start, start + 50).toDF("basket_size"), path)
    with pytest.raises(SchemaError, match="basket_size"):
        write_drift_report(spark, *paths, f"{tmp_path}/report.json")
    report = write_drift_report(
        spark, *paths, f"{tmp_path}/report.json", types={"basket_size": "int"}
    ).first()
    assert (report.statistic, report.ref_mean, report.cur_mean, report.drifted) == (
        1,
        24.5,
        124.5,
        True,
    )


def test_canary_is_compared_only_on_overlapping_days(spark):
    # Maps (model version, day, label, prediction) to the number of transactions.
    counts = {
        (2, 1, 1, 1): 9,
        (2, 1, 1, 0): 1,
        (2, 1, 0, 1): 1,
        (2, 1, 0, 0): 3,
        (2, 1, None, 0): 2,
    }
    counts |= {
        (1, 1, 1, 1): 5,
        (1, 1, 1, 0): 5,
        (1, 1, 0, 0): 2,
        (1, 2, 1, 1): 30,
        (3, 3, 1, 1): 4,
    }
    rows = [
        {
            "prediction_id": n,
            "label_id": n,
            "transaction_id": f"T{n}",
            "model_version": version,
            "prediction": prediction,
        }
        | {
            "is_fraud": label,
            "scored_at": datetime(2025, 4, day),
            "labeled_at": datetime(2025, 5, 1),
        }
        for n, (version, day, label, prediction) in enumerate(
            Counter(counts).elements()
        )
    ]
    tables = make_table(spark, "prediction_log", rows), make_table(
        spark, "fraud_labels", rows
    )
    stages = [
        (0, "Production"),
        (1, "Production"),
        (2, "Staging"),
        (3, "Staging"),
        (4, "staging"),
    ]
    versions_df = create_small_dataframe(
        spark, stages, "model_version bigint, model_stage string"
    )
    better_canary, no_overlap_canary = sorted(
        compare_with_production(*tables, versions_df).collect()
    )
    assert better_canary == pytest.approx(
        (2, 1, 1, 14, 12, 10, 10, 0.9, 0.5, 0.25, 0, 1.9518, 0.02548, True), abs=1e-4
    )
    assert no_overlap_canary == (3, 1, 0, 0, 0, 0, 0, *[None] * 6, False)
    assert compare_with_production(
        *tables, versions_df.filter("model_version > 1")
    ).isEmpty()


def test_confidence_bands_include_lower_bound(spark):
    predictions = [(0.3, 0), (0.39, 1), (0.29999, 0), (7.0, 1), (float("nan"), 1)]
    rows = [
        {
            "prediction_id": n,
            "scored_at": datetime(2025, 4, 1),
            "fraud_probability": probability,
            "prediction": prediction,
        }
        for n, (probability, prediction) in enumerate(predictions)
    ]
    bands = sorted(
        row[2:]
        for row in compute_confidence_distribution(
            make_table(spark, "prediction_log", rows * 2)
        ).collect()
    )
    assert len(bands) == 11 and bands[1] == (0, "high", 0, 0, 0, None)
    assert [band for band in bands if band[2]] == [
        (-1, "none", 1, 0.2, 1, 1),
        (2, "medium", 1, 0.2, 0, 0),
        (3, "medium", 2, 0.4, 1, 0.5),
        (9, "high", 1, 0.2, 1, 1),
    ]


def test_drift_rejects_missing_columns_and_unordered_thresholds(
    spark, transactions, tmp_path
):
    with pytest.raises(SchemaError, match="in common"):
        write_drift_report(
            spark,
            transactions.select("amount"),
            transactions.select("ts"),
            f"{tmp_path}/r.json",
        )
    with pytest.raises(SchemaError, match="No such columns"):
        Reference.of(transactions, ["amount"]).test(transactions.select("ts"))
    with pytest.raises(ValueError, match="must be above"):
        DriftPolicy(detected_from=0.2, severe_from=0.2)


def test_recent_predictions_filter_accepts_custom_run_time(spark):
    timestamps = [
        datetime(2025, 4, 1, 9),
        datetime(2025, 4, 1, 9, 0, 0, 1),
        datetime(2025, 4, 1, 11),
    ]
    log_df = make_table(
        spark,
        "prediction_log",
        [{"prediction_id": n, "scored_at": ts} for n, ts in enumerate(timestamps)],
    )
    recent_df = filter_recent_predictions(log_df, datetime(2025, 4, 1, 10)).select(
        "prediction_id", "age_seconds"
    )
    assert recent_df.collect() == [(1, 3599.999999)]
    assert filter_recent_predictions(log_df.filter("false")).isEmpty()
