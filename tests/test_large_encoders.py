"""Tests for encoders too large to broadcast: correct codes for any row IDs, with few shuffles of few columns."""

import pytest

from tests.support import get_formatted_plan
from tillwatch.operators.encoding import fit_encoders
from tillwatch.sources.tables import create_small_dataframe

EXPECTED_CODES = {"": 0, "hot": 1, "nan": 2, None: 2, "z": 3, "unseen": -1}
CATEGORY_PAIRS = [*zip(EXPECTED_CODES, reversed(EXPECTED_CODES)), *[("hot", None)] * 60]
ROW_ID_GENERATORS = {
    "unique": lambda n: n,
    "repeated": lambda n: n // 2,
    "null": lambda n: n or None,
}


@pytest.fixture(scope="module")
def encoders(spark):
    train_df = create_small_dataframe(
        spark,
        [(value, value) for value in EXPECTED_CODES if value != "unseen"],
        "a string, b string",
    )
    return {columns: fit_encoders(train_df, list(columns)) for columns in ("a", "ab")}


def make_rows_with_ids(spark, id_mode):
    records = [
        (ROW_ID_GENERATORS[id_mode](n), *categories)
        for n, categories in enumerate(CATEGORY_PAIRS)
    ]
    return records, create_small_dataframe(
        spark, records, "row_id bigint, a string, b string"
    )


@pytest.mark.parametrize("columns", ["a", "ab"])
@pytest.mark.parametrize("ids", ROW_ID_GENERATORS)
def test_encodes_every_row_correctly(spark, spread_out, encoders, columns, ids):
    records, df = make_rows_with_ids(spark, ids)
    expected = [
        (*record, *(EXPECTED_CODES[value] for value in record[1 : 1 + len(columns)]))
        for record in records
    ]
    assert sorted(
        map(tuple, encoders[columns].transform(df).collect()), key=str
    ) == sorted(expected, key=str)


@pytest.mark.parametrize(("columns", "n_shuffles"), [("a", 2), ("ab", 4)])
def test_unique_row_ids_skip_hashing_and_limit_shuffles(
    spark, spread_out, encoders, columns, n_shuffles
):
    _, df = make_rows_with_ids(spark, "unique")
    plan = get_formatted_plan(encoders[columns].transform(df.localCheckpoint()))
    assert plan.count(") Exchange") == n_shuffles and "sha2" not in plan
    assert encoders[columns].transform(df.filter("false")).isEmpty()
