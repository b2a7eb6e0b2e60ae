"""Tests for train/test splits, cross-validation folds, nearest neighbours and oversampling."""

import math
from collections import Counter

import numpy as np
import pytest

from tillwatch.operators.neighbours import find_nearest_neighbours
from tillwatch.operators.oversampling import (
    minority_neighbours,
    oversample,
    select_valid_rows,
)
from tillwatch.operators.sampling import with_folds, with_split
from tillwatch.queries import features
from tillwatch.schema import REQUEST_NUMERIC_FIELDS
from tillwatch.sources.tables import create_small_dataframe


def make_labelled_ids(spark, count, num_partitions=3):
    return spark.range(count, numPartitions=num_partitions).selectExpr(
        "id as row_id", "int(id % 7 = 0) as is_fraud"
    )


@pytest.mark.parametrize("count", [0, 1, 15, 30_001])
def test_test_split_holds_one_fifth_of_each_label_rounded_up(spark, count):
    sizes = Counter(
        (row.is_fraud, row.split_name)
        for row in with_split(make_labelled_ids(spark, count)).collect()
    )
    assert sizes.total() == count
    for label in (0, 1):
        assert sizes[label, "test"] == -(
            -(sizes[label, "test"] + sizes[label, "train"]) // 5
        )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    def get_test_ids(df, **options):
        split_df = with_split(df, stratify=False, **options)
        return {row.row_id for row in split_df.collect() if row.split_name == "test"}

    test_ids = get_test_ids(make_labelled_ids(spark, 4000))
    assert test_ids == get_test_ids(
        make_labelled_ids(spark, 4000, 1).orderBy("is_fraud").repartition(5)
    )
    assert test_ids != get_test_ids(make_labelled_ids(spark, 4000), seed=1)
    for count in Counter(row_id // 400 for row_id in test_ids).values():
        assert abs(count / 400 - 0.2) < 2 / math.sqrt(400)


def test_only_stratified_split_excludes_unlabelled_rows(spark, awkward_tables):
    all_rows = features.split_random(spark, awkward_tables).collect()
    assert Counter(row.split_name for row in all_rows)["test"] == math.ceil(
        len(all_rows) / 5
    )
    labelled_ids = {row.row_id for row in all_rows if row.is_fraud in (0, 1)}
    assert len(labelled_ids) < len(all_rows)
    assert {
        row.row_id for row in features.split_stratified(spark, awkward_tables).collect()
    } == labelled_ids


def test_remainder_of_each_label_is_assigned_to_first_folds(spark):
    sizes = Counter(
        (row.is_fraud, row.fold)
        for row in with_folds(make_labelled_ids(spark, 79)).collect()
    )
    assert [sizes[1, fold] for fold in range(1, 6)] == [3, 3, 2, 2, 2]
    assert [sizes[0, fold] for fold in range(1, 6)] == [14, 14, 13, 13, 13]


def test_invalid_test_share_or_fold_count_raises(spark):
    with pytest.raises(ValueError, match="share"):
        with_split(make_labelled_ids(spark, 5), test_share=1)
    with pytest.raises(ValueError, match="folds"):
        with_folds(make_labelled_ids(spark, 5), 1)


def compute_neighbours_and_distances(spark, points, tolerance):
    columns = [f"c{axis}" for axis in range(points.shape[1])]
    schema = ", ".join(["row_id bigint", *(f"{name} double" for name in columns)])
    points_df = create_small_dataframe(
        spark, [(index, *point) for index, point in enumerate(points.tolist())], schema
    )
    neighbours_df = find_nearest_neighbours(
        points_df, dict.fromkeys(columns, 2.0), tolerance=tolerance
    )
    distances = np.sqrt((((points[:, None] - points) / 2) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    return sorted(neighbours_df.collect()), distances


def test_neighbours_across_many_cells_match_brute_force(spark, spread_out):
    rng = np.random.default_rng(3)
    tied = rng.integers(4, size=(250, 4))
    duplicates = np.ones((150, 4))
    outlier = np.full((1, 4), 1e6)
    neighbours, distances = compute_neighbours_and_distances(
        spark, rng.permutation(np.vstack([tied, duplicates, outlier])), 0
    )
    assert [row.neighbour_row_id for row in neighbours] == np.argsort(
        distances, kind="stable"
    )[:, :5].ravel().tolist()


def test_approximate_neighbours_meet_distance_and_recall_bounds(spark, spread_out):
    neighbours, distances = compute_neighbours_and_distances(
        spark, np.random.default_rng(4).normal(size=(600, 7)), 0.5
    )
    exact = np.sort(distances)[:, :5]
    actual = np.array([row.distance for row in neighbours]).reshape(exact.shape)
    assert actual.ravel() == pytest.approx(
        [distances[row.row_id, row.neighbour_row_id] for row in neighbours]
    )
    assert (actual <= 1.5 * exact + 1e-9).all()
    assert (actual <= exact[:, 4:] + 1e-9).mean() > 0.9


def test_oversampling_balances_classes_and_interpolates_between_neighbours(
    spark, medium_tables
):
    rows = features.oversample_minority(spark, medium_tables).collect()
    originals_by_id = {row.row_id: row for row in rows if not row.is_synthetic}
    synthetic_rows = [row for row in rows if row.is_synthetic]
    ranks = {
        row[::2]: row.neighbour_rank
        for row in features.minority_neighbours(spark, medium_tables).collect()
    }

    assert 2 * sum(row.is_fraud for row in rows) == len(rows)
    assert {ranks[row.row_id, row.neighbour_row_id] for row in synthetic_rows} == {
        1,
        2,
        3,
        4,
        5,
    }
    assert np.mean([row.fraction for row in synthetic_rows]) == pytest.approx(
        0.5, abs=0.02
    )
    for row in synthetic_rows:
        start, end = originals_by_id[row.row_id], originals_by_id[row.neighbour_row_id]
        assert all(
            row[c] == start[c] + row.fraction * (end[c] - start[c])
            for c in REQUEST_NUMERIC_FIELDS
        )


def test_minority_neighbours_is_empty_without_valid_rows(transactions):
    assert minority_neighbours(
        select_valid_rows(transactions.filter("false"))
    ).isEmpty()


def test_oversampling_is_deterministic_and_requires_two_fraud_rows(transactions):
    valid_df = select_valid_rows(transactions)
    assert Counter(
        oversample(valid_df).select("row_id", "fraction").collect()
    ) == Counter(
        oversample(valid_df.repartition(3)).select("row_id", "fraction").collect()
    )
    single_fraud_df = valid_df.filter("is_fraud = 0").union(
        valid_df.filter("is_fraud = 1").limit(1)
    )
    assert oversample(single_fraud_df).filter("is_synthetic").isEmpty()
