"""Check that row numbering and drift tests on small blocks shuffle few rows and exactly match the general plan."""

import random
from unittest.mock import patch

import pytest

from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    get_formatted_plan,
    settings,
    make_table,
)
from tillwatch.operators import drift
from tillwatch.operators.drift import Reference
from tillwatch.plans import ordering
from tillwatch.plans.ordering import numbered, overall, scan, cumulative
from tillwatch.session import HOT_KEY_ROWS
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.streaming.drift_blocks import BlockDriftJob

EDGE_CASE_VALUES = [None, float("nan"), float("inf"), -0.0, 0.0]


def test_small_group_statistics_match_general_plan(spark):
    rng = random.Random(3)
    schema = "block int, smooth double, tied double, flag boolean, unknown double"

    def make_row(block, shift, unknown):
        tied = rng.choice([*EDGE_CASE_VALUES, round(rng.gauss(shift, 1), 1)])
        return (
            block,
            rng.gauss(shift, 1),
            tied,
            rng.choice([True, False, None]),
            unknown,
        )

    history = [make_row(0, 0, None) for _ in range(3001)]
    shifts = {None: 0, 1: 0.1, 2: -0.5, 3: 100, 4: -100}
    current = [
        make_row(block, shift, rng.random())
        for block, shift in shifts.items()
        for _ in range(400)
    ]
    current += [*history, history[0], (5, None, None, None, None), make_row(6, 0, 1.0)]
    history, current = create_small_dataframe(
        spark, history, schema
    ), create_small_dataframe(spark, current, schema)
    with settings(spark, {**FORCE_SHUFFLE_CONF, HOT_KEY_ROWS: "4000"}):
        general_ref = Reference.of(history, history.columns[1:])
        small_group_ref = general_ref.for_groups_of(4000)
        assert (
            small_group_ref.cuts is not None
            and general_ref.for_groups_of(4001).cuts is None
        )
        actual, expected = (
            set(reference.test(current, ["block"]).collect())
            for reference in (small_group_ref, general_ref)
        )
        assert actual == expected and len(actual) == 8 * 4
        assert small_group_ref.test(current.filter("false"), ["block"]).isEmpty()


def test_most_block_values_are_pruned_before_sorting_with_reference(
    spark, transactions, tmp_path
):
    job = BlockDriftJob(spark, str(tmp_path), transactions)
    rng = random.Random(4)
    records = [{"prediction_id": n, "amount": rng.uniform(0, 200)} for n in range(1000)]
    with patch.object(drift, "scan", wraps=scan) as scan_spy:
        job.take(
            job.prepare(make_table(spark, "prediction_log", records + records[:10])), 0
        )
    assert scan_spy.call_args.args[0].filter("side != 0").count() < 200
    assert [row[:4] for row in job.results().collect()] == [(1, 1000, 0, 999)]


def test_pruning_values_adds_no_extra_sort(transactions):
    reference = Reference.of(transactions, ["amount"]).for_groups_of(1000)
    with patch.object(drift, "materialize", wraps=drift.materialize) as materialize_spy:
        reference.test(transactions, ["batch_date"])
    assert (
        get_formatted_plan(materialize_spy.call_args.args[0].select("*")).count(
            ") Sort"
        )
        == 1
    )


def test_small_groups_are_scanned_in_one_shuffle(spark, spread_out):
    records = [(n, [None, "a", "b"][n % 3], n % 5 or None) for n in range(60)]
    df = create_small_dataframe(spark, records, "id int, k string, x int")
    outputs = {"seen": cumulative("x"), "total": overall("x")}
    result = scan(df, ["k"], ["id"], small_groups=True, **outputs)
    assert get_formatted_plan(result).count(
        ") Exchange"
    ) == 1 and "ExistingRDD" not in get_formatted_plan(result)
    assert_same_rows(result.toArrow(), scan(df, ["k"], ["id"], **outputs).toArrow())


@pytest.mark.parametrize(("copies", "n_shuffles"), [(2, 1), (200, 2)])
def test_deduplication_reuses_row_numbering_shuffle_unless_key_is_hot(
    spark, spread_out, copies, n_shuffles
):
    ids = [None, *range(50)]
    df = create_small_dataframe(
        spark, [(n, str(n)) for n in [*ids, *ids, *[7] * copies]], "id int, text string"
    )
    with patch.object(
        ordering, "materialize", wraps=ordering.materialize
    ) as materialize_spy:
        numbered_rows = (
            numbered(df, [], ["id"], "place", distinct=True).orderBy("place").collect()
        )
    assert numbered_rows == [
        (n, str(n), row_number) for row_number, n in enumerate(ids, 1)
    ]
    assert (
        get_formatted_plan(materialize_spy.call_args.args[0].select("*")).count(
            ") Exchange"
        )
        == n_shuffles
    )
