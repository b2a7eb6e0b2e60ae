"""Tests that scale-out plans match plain windows and joins, and spread hot keys across partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings
from tillwatch.plans.joins import find_hot_keys, join_on, lookup
from tillwatch.plans.ordering import (
    SLICE,
    after,
    before,
    numbered,
    overall,
    scan,
    range_partition,
    cumulative,
)
from tillwatch.plans.parallel import run_concurrently
from tillwatch.plans.quantiles import compute_exact_quantiles, with_cut_ranks
from tillwatch.plans.trailing import TrailingSum, with_trailing_sums
from tillwatch.session import BROADCAST_BYTES
from tillwatch.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None, "a", "z"]
    rows = [
        (row_id, rng.choice(keys), rng.choice([None, *range(20)]))
        for row_id in range(600)
    ]
    return create_small_dataframe(spark, rows, "id bigint, key string, x bigint")


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("by", [["key"], []])
def test_scan_matches_plain_window(spread_out, skewed, by):
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    window = Window.partitionBy(*by).orderBy(F.desc("id"))
    frames = {"a": (start, -1), "b": (start, 0), "c": (1, end), "d": (start, end)}
    expected = skewed.withColumns(
        {
            name: F.coalesce(F.sum("x").over(window.rowsBetween(*frame)), F.lit(0))
            for name, frame in frames.items()
        }
    ).withColumn("e", F.max("x").over(window.rowsBetween(start, -1)))

    outputs = {
        "a": before("x"),
        "b": cumulative("x"),
        "c": after("x"),
        "d": overall("x"),
        "e": before("x", F.max),
    }
    assert_same_rows(
        scan(skewed, by, [F.desc("id")], **outputs).toArrow(), expected.toArrow()
    )


def test_hot_key_is_split_across_range_partitions(spread_out, skewed):
    partition_ids = (
        range_partition(skewed, ["key", "id"])
        .filter("key = 'hot'")
        .select(SLICE)
        .distinct()
    )
    assert partition_ids.count() >= 3
    assert (
        max_partition_share(
            scan(skewed, ["key"], ["id"], seen=cumulative("x")).filter("seen >= 0")
        )
        < 0.4
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_numbered_matches_row_number(spread_out, skewed, by):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*by).orderBy("x", "id"))
    )
    assert_same_rows(
        numbered(skewed, by, ["x", "id"], "n").toArrow(), expected.toArrow()
    )


def test_exact_quantiles_match_percentile(spread_out, skewed):
    levels = {"low": 0.0, "third": 1 / 3, "high": 1.0}
    expected = skewed.groupBy("key").agg(
        *[F.percentile("x", level).alias(name) for name, level in levels.items()]
    )
    assert_same_rows(
        compute_exact_quantiles(skewed, ["key"], F.col("x"), levels).toArrow(),
        expected.toArrow(),
    )


def test_cut_ranks_handle_duplicate_cut_points(spark):
    cuts = [1.0, 2.0, 2.0, 2.0, 5.0]
    df = create_small_dataframe(
        spark,
        [(x, cuts) for x in (0.0, 1.0, 2.0, 3.0, 9.0)],
        "x double, cuts array<double>",
    )
    ranked_rows = sorted(with_cut_ranks(df, "x", "cuts", len(cuts)).collect())
    assert [tuple(row)[1:] for row in ranked_rows] == [
        (0, 0),
        (0, 1),
        (1, 4),
        (4, 4),
        (5, 5),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, spread_out, skewed, how):
    dim_df = create_small_dataframe(
        spark, [("hot", 1), (None, 2), ("absent", 3)], "key string, found int"
    )
    assert_same_rows(
        lookup(skewed, dim_df, ["key"], how).toArrow(),
        join_on(skewed, dim_df, ["key"], how).toArrow(),
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spread_out, skewed):
    dim_df = skewed.groupBy("key").count()
    assert find_hot_keys(skewed, ["key"]) and not find_hot_keys(skewed, ["id"])
    assert max_partition_share(join_on(skewed, dim_df, ["key"], "inner")) > 0.7
    assert max_partition_share(lookup(skewed, dim_df, ["key"], "inner")) < 0.5


def test_lookup_broadcasts_only_tables_below_size_threshold(
    spark, spread_out, skewed, capsys
):
    small_df, large_df = (
        create_small_dataframe(spark, [("hot", "x" * size)], "key string, text string")
        for size in (10, 5000)
    )
    with settings(spark, {BROADCAST_BYTES: "1000"}):
        assert "BroadcastHashJoin" in capture_plan(
            lookup(skewed, small_df, ["key"]), capsys
        )
        assert "Broadcast" not in capture_plan(
            lookup(skewed, large_df, ["key"]), capsys
        )


@pytest.mark.parametrize(
    "nested",
    [
        "array(text, null)",
        "struct(text as `a.b`)",
        "map(1, text)",
        "array(struct(array(text)), null)",
    ],
)
def test_lookup_size_estimate_includes_nested_strings(
    spark, spread_out, skewed, capsys, nested
):
    def get_lookup_plan(size):
        dim_df = create_small_dataframe(
            spark, [("hot", "x" * size), ("a", None)], "key string, text string"
        )
        return capture_plan(
            lookup(skewed, dim_df.selectExpr("key", f"{nested} as found"), ["key"]),
            capsys,
        )

    with settings(spark, {BROADCAST_BYTES: "1000"}):
        assert "BroadcastHashJoin" in get_lookup_plan(10)
        assert "Broadcast" not in get_lookup_plan(5000)


@pytest.mark.parametrize("include_now", [False, True])
def test_trailing_sums_match_brute_force_after_extreme_value(
    spark, spread_out, include_now
):
    rng = random.Random(2)
    start = datetime(1969, 12, 31, 23, 50)
    rows = [
        (
            n,
            rng.choice("hhhhhq"),
            start + timedelta(seconds=10 * rng.randrange(120)),
            0.25,
        )
        for n in range(150)
    ]
    rows.append((-1, "h", start, 1e300))

    def brute_force_sum(key, now, window_seconds):
        aged_values = [
            ((now - ts).total_seconds(), x)
            for _, row_key, ts, x in rows
            if row_key == key
        ]
        return sum(
            x
            for age, x in aged_values
            if 0 < age < window_seconds or (include_now and age == 0)
        )

    df = create_small_dataframe(
        spark, rows, "id int, key string, at timestamp_ntz, x double"
    )
    actual = with_trailing_sums(
        df, ["key"], "at", {"total": TrailingSum("x", 100)}, include_now
    )
    assert {row.id: row.total for row in actual.collect()} == {
        n: brute_force_sum(key, ts, 100) for n, key, ts, _ in rows
    }


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, [lambda: 1, lambda: 2]) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_assert_same_rows_detects_small_differences(skewed):
    original, perturbed = (
        skewed.withColumn("x", F.col("x") / divisor).toArrow()
        for divisor in (3, 3.0001)
    )
    with pytest.raises(AssertionError):
        assert_same_rows(original, perturbed)
