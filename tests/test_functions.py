import math
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tillwatch.functions.numbers import (
    microdollars_to_dollars,
    fraction_sort_key,
    to_microdollars,
)
from tillwatch.functions.space import find_k_nearest
from tillwatch.functions.tails import (
    chi_square_sf,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from tillwatch.functions.text import csv_fields_sql, strict_cast_sql
from tillwatch.functions.times import from_epoch_micros, to_epoch_micros, to_micros
from tillwatch.operators.features import format_padded_id
from tillwatch.sources.tables import load, create_small_dataframe


def evaluate_expression(spark, values, data_type, expression):
    return [
        row[0]
        for row in create_small_dataframe(
            spark, [(v,) for v in values], f"x {data_type}"
        )
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("critical", "dof"),
    [(3.841459, 1), (5.991465, 2), (11.070498, 5), (124.342113, 100)],
)
def test_chi_square_sf_matches_five_percent_critical_values(critical, dof):
    assert chi_square_sf(critical, dof) == pytest.approx(0.05, abs=1e-7)


def test_chi_square_sf_is_approximately_normal_for_large_dof():
    dof = 10**8
    assert chi_square_sf(dof + 1.644854 * math.sqrt(2 * dof), dof) == pytest.approx(
        0.05, abs=1e-4
    )
    assert chi_square_sf(dof / 2, dof) == pytest.approx(1)
    assert chi_square_sf(dof * 2, dof) == 0


def test_kolmogorov_and_normal_tails_match_tabulated_values(spark):
    p_values = evaluate_expression(
        spark,
        [0.0, 0.5, 1.0, 1.358099, 9.0, None],
        "double",
        kolmogorov_tail(F.col("x")),
    )
    assert p_values == pytest.approx([1, 0.963945, 0.270000, 0.05, 0, None], abs=1e-6)
    p_values = evaluate_expression(
        spark, [0.0, -1.959964, 30.0, None], "double", normal_two_sided_tail(F.col("x"))
    )
    assert p_values == pytest.approx([1, 0.05, 0, None], abs=1e-6)


def test_fraction_sort_key_orders_fractions_beyond_double_precision(spark):
    pairs = [(10**12, 10**12 + 1), (10**12 - 1, 10**12), (1, 3), (2, 6)]
    assert pairs[0][0] / pairs[0][1] == pairs[1][0] / pairs[1][1] and Fraction(
        *pairs[0]
    ) > Fraction(*pairs[1])
    rows = (
        create_small_dataframe(spark, pairs, "a bigint, b bigint")
        .select(fraction_sort_key(F.col("a"), F.col("b")))
        .collect()
    )
    assert rows[0] > rows[1] > rows[2] == rows[3]


def test_microdollar_sum_rounds_half_cent_up(spark):
    amounts = [0.7, 0.1, 0.005, math.nan, None]
    assert 0.7 + 0.1 + 0.005 < 0.805
    assert evaluate_expression(
        spark, amounts, "double", microdollars_to_dollars(F.sum(to_microdollars("x")))
    ) == [0.81]


def test_ids_are_padded_but_never_truncated(spark):
    ids = evaluate_expression(
        spark, [7, -7, 1234567], "bigint", format_padded_id("CH", "x", 6)
    )
    assert ids == ["CH000007", "CH-00007", "CH1234567"]


def test_csv_lines_are_parsed_strictly(spark):
    # The malformed lines are synthetic.
    cases = {
        'a,"b,""c""",\\': ["a", 'b,"c"', "\\"],
        ',"", ': ["", "", " "],
        'a"b': None,
        '"a': None,
        '"a" ,b': None,
        "": None,
    }
    assert evaluate_expression(
        spark, cases, "string", F.expr(csv_fields_sql("x"))
    ) == list(cases.values())


def test_strict_bigint_cast_accepts_only_in_range_integers(spark):
    cases = {
        "3.0": 3,
        "-1e3": -1000,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "7.5": None,
        "3.0000000000000000000001": None,
        "1e-40": None,
        "1e999999999": None,
        "1e-999999999": None,
        "3 ": None,
    }
    assert evaluate_expression(
        spark, cases, "string", F.expr(strict_cast_sql("x", "bigint"))
    ) == list(cases.values())


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    n_points=st.integers(1, 500),
    n_values=st.sampled_from([2, 5, 1000]),
)
def test_find_k_nearest_matches_brute_force(seed, n_points, n_values):
    rng = np.random.default_rng(seed)
    scale = np.array([1.0, 4.0, 0.5])
    points, queries = (
        rng.integers(n_values, size=(n, 3)).astype(float) for n in (n_points, 20)
    )
    ids = rng.permutation(n_points)
    expected = [
        (index, neighbour, distance)
        for index, query in enumerate(queries)
        for distance, neighbour in sorted(
            zip(np.sqrt((((points - query) / scale) ** 2).sum(axis=1)), ids)
        )[:5]
    ]
    assert (
        list(zip(*find_k_nearest(ids, points, queries, np.full(20, np.inf), scale, 5)))
        == expected
    )


def test_epoch_conversions_ignore_session_time_zone_and_load_preserves_conf(
    spark, small_tables
):
    # The first timestamp falls in the daylight saving gap in America/New_York.
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1500, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    user_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.hugeMethodLimit": "9000",
    }
    with support.settings(spark, user_conf):
        load(spark, small_tables, "card_auths")
        assert {key: spark.conf.get(key) for key in user_conf} == user_conf
        assert evaluate_expression(
            spark, timestamps, "timestamp_ntz", to_epoch_micros("x")
        ) == list(map(to_micros, timestamps))
        assert (
            evaluate_expression(
                spark,
                timestamps,
                "timestamp_ntz",
                from_epoch_micros(to_epoch_micros("x")),
            )
            == timestamps
        )
