"""Shared test helpers."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest

from tillwatch.schema import TABLE_SCHEMAS, to_ddl
from tillwatch.session import BLOCK_ROWS, BROADCAST_BYTES, CELL_POINTS, HOT_KEY_ROWS
from tillwatch.sources.tables import create_small_dataframe

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "40",
    BLOCK_ROWS: "25",
    CELL_POINTS: "16",
}


@contextmanager
def settings(spark, conf):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(module, function, call=1, raises=Stop):
    """Patch ``function`` in ``module`` to raise ``Stop`` on call number ``call``, and expect the block to raise ``raises``."""
    original = getattr(module, function)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop
        return original(*args, **kwargs)

    with patch.object(module, function, fail_on_nth_call), pytest.raises(raises):
        yield


def make_valid_transaction(row_id, **changes):
    """Build a synthetic transaction that passes all validation rules, then apply the overrides in ``changes``."""
    amount = changes.get("amount", 25.0)
    return {
        "row_id": row_id,
        "batch_date": date(2025, 3, 3),
        "transaction_id": f"TXN{row_id % 10**8:08d}",
        "ts": datetime(2025, 3, 3, 14, 30),
        "cardholder_id": "CH000001",
        "cardholder_name": "Test Person",
        "amount": amount,
        "merchant_name": "Test Shop",
        "merchant_category": ("grocery", "travel", "utilities")[row_id % 3],
        "merchant_city": "Testville",
        "merchant_country": "USA",
        "card_last4": "0042",
        "device_fingerprint": "0123456789abcdef",
        "ip_address": "192.0.2.1",
        "user_agent": "TestAgent/1.0",
        "is_online": False,
        "hour_of_day": 14,
        "day_of_week": 0,
        "is_weekend": False,
        "transactions_last_24h": 2,
        "total_amount_last_24h": 80.0,
        "transactions_last_1h": 0,
        "amount_log": math.log1p(amount) if amount and amount > 0 else 0.0,
        "distance_from_home": 0.0,
        "is_fraud": 0,
        **changes,
    }


def make_table(spark, table_name, records):
    """Create a DataFrame from dicts using the table's declared schema. Missing columns are null."""
    rows = [
        [record.get(column) for column in TABLE_SCHEMAS[table_name]]
        for record in records
    ]
    return create_small_dataframe(spark, rows, to_ddl(TABLE_SCHEMAS[table_name]))


def list_data_files(directory):
    return set(Path(urlparse(str(directory)).path).rglob("part-*"))


def get_formatted_plan(df):
    """Return the ``explain("formatted")`` output. Capturing stdout instead would interleave plans from concurrent threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"create view {path.stem} as from '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order. Floats use a 1e-9 tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def to_sorted_rows(table):
        return sorted(
            table.to_pylist(), key=lambda row: [str(row[name]) for name in sort_columns]
        )

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def brute_force_auc(labels, scores):
    """Compute ROC AUC by comparing every fraud score with every legitimate score."""
    fraud_scores = [score for label, score in zip(labels, scores) if label == 1]
    legit_scores = [score for label, score in zip(labels, scores) if label == 0]
    return sum(
        (fraud > legit) + (fraud == legit) / 2
        for fraud in fraud_scores
        for legit in legit_scores
    ) / (len(fraud_scores) * len(legit_scores))


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
