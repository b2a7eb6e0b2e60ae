from datetime import date

import pytest

from tests.support import assert_same_rows, make_valid_transaction, make_table
from tillwatch.errors import NotFittedError
from tillwatch.operators.encoding import fit_encoders
from tillwatch.operators.features import with_engineered_features
from tillwatch.operators.preprocessing import Preprocessor
from tillwatch.operators.scaling import fit_scaler
from tillwatch.schema import REQUEST_FIELDS
from tillwatch.sources.tables import create_small_dataframe


def test_interaction_features_can_be_disabled(transactions):
    full_df = with_engineered_features(transactions)
    base_df = with_engineered_features(transactions, interactions=False)
    dropped_columns = set(full_df.columns) - set(base_df.columns)
    assert len(dropped_columns) == 5 and all("_x_" in name for name in dropped_columns)


def test_encoder_orders_by_code_point_and_encodes_null_as_nan_string(spark):
    train_df = create_small_dataframe(
        spark, [("😀",), ("￮",), (None,), ("nan",), ("",)], "text string"
    )
    encoders = fit_encoders(train_df, ["text"])
    entries = sorted(encoders.table.select("code", "text_value", "n_rows").collect())
    assert entries == [(0, "", 1), (1, "nan", 2), (2, "￮", 1), (3, "😀", 1)]
    test_df = create_small_dataframe(spark, [(None,), ("NaN",)], "text string")
    assert dict(encoders.transform(test_df).collect()) == {None: 1, "NaN": -1}


@pytest.mark.parametrize("method", ["standard", "robust"])
def test_scaler_maps_constant_column_to_zero_and_all_null_column_to_null(spark, method):
    df = create_small_dataframe(
        spark, [(0.1, None)] * 7, "constant double, empty double"
    ).repartition(3)
    scaler = fit_scaler(df, df.columns, method)
    assert set(scaler.transform(df.fillna(5.0)).collect()) == {(0.0, None)}


def test_scaling_method_none_is_noop_and_unknown_method_raises(transactions):
    assert (
        fit_scaler(transactions, ["amount"], "none").transform(transactions)
        is transactions
    )
    with pytest.raises(ValueError, match="Unknown scaling method"):
        fit_scaler(transactions, ["amount"], "minmax")


def test_unfitted_preprocessor_raises_not_fitted_error(spark, transactions, tmp_path):
    for operation in (
        lambda p: p.transform(transactions),
        lambda p: p.save(f"{tmp_path}/p"),
        lambda p: p.feature_names,
    ):
        with pytest.raises(NotFittedError):
            operation(Preprocessor())
    with pytest.raises(NotFittedError):
        Preprocessor.load(spark, str(tmp_path))


def test_preprocessor_save_and_load_preserves_options_and_output(
    spark, transactions, tmp_path
):
    df = transactions.select("row_id", "transaction_id", *REQUEST_FIELDS)
    preprocessor = Preprocessor(
        scaling="robust", interactions=False, passthrough=["transaction_id"]
    )
    expected_df = preprocessor.fit_transform(df)
    preprocessor.save(f"{tmp_path}/saved")
    assert (
        "transaction_id" in expected_df.columns
        and "amount_x_hour" not in expected_df.columns
    )
    assert_same_rows(
        Preprocessor.load(spark, f"{tmp_path}/saved").transform(df).toArrow(),
        expected_df.toArrow(),
    )


def test_grouped_fit_matches_fitting_each_group_separately(spark):
    days = [date(2025, 3, 3), date(2025, 3, 4)]
    records = [
        make_valid_transaction(n, batch_date=days[n > 1], amount=float(n * n + 1))
        for n in range(9)
    ]
    df = make_table(spark, "card_transactions", records).select(
        "row_id", "batch_date", *REQUEST_FIELDS
    )
    second_day_df = df.filter(df.batch_date == days[1])
    grouped = Preprocessor(by=["batch_date"]).fit(df)
    expected = Preprocessor().fit_transform(second_day_df).toArrow()
    assert_same_rows(grouped.transform(second_day_df).toArrow(), expected)
    assert_same_rows(
        grouped.for_group(batch_date=days[1]).transform(second_day_df).toArrow(),
        expected,
    )
