"""Deterministic train/test splits and folds of exact sizes, and class weights for imbalanced labels.

Rows are assigned to splits by comparing a seeded hash of their key against cut points. The cut
points are computed from small histograms of the hashes, so no row is sorted or shuffled, and the
result does not depend on the order or partitioning of the input.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import double_sql, quoted
from tillwatch.policy import SEED, TEST_SHARE
from tillwatch.schema import LABEL_COLUMN

FRAUD_WEIGHT = 10.0

_BITS_PER_PASS = 12


def labelled(rows: DataFrame) -> DataFrame:
    """Filter to rows whose label is 0 or 1."""
    return rows.filter(F.col(LABEL_COLUMN).isin(0, 1))


def label_counts(rows: DataFrame) -> dict[int, int]:
    """Return the row count for each label (0 or 1) present in the data."""
    return dict(labelled(rows).groupBy(LABEL_COLUMN).count().collect())


def with_split(
    rows: DataFrame,
    stratify: bool = True,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    key: str = "row_id",
) -> DataFrame:
    """Add ``split_name``: 'test' for exactly ``test_share`` of the rows (rounded up) and 'train' for the rest.

    A stratified split drops unlabelled rows and applies ``test_share`` to each label separately.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    test_fraction = Fraction(str(test_share))
    rows = labelled(rows) if stratify else rows
    split_index = _assign_splits(
        rows,
        LABEL_COLUMN if stratify else "0",
        key,
        seed,
        lambda size: [math.ceil(size * test_fraction)],
    )
    return rows.withColumn(
        "split_name", F.when(split_index == 0, "test").otherwise("train")
    )


def with_folds(
    rows: DataFrame, n_folds: int = 5, seed: int = SEED, key: str = "row_id"
) -> DataFrame:
    """Assign labelled rows to a stratified ``fold`` from 1 to ``n_folds``; any remainder goes to the lowest folds."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")

    def get_fold_boundaries(size: int) -> list[int]:
        fold_size, remainder = divmod(size, n_folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]

    rows = labelled(rows)
    return rows.withColumn(
        "fold", _assign_splits(rows, LABEL_COLUMN, key, seed, get_fold_boundaries) + 1
    )


def balanced_weight(counts: dict[int, int]) -> Column:
    """Return a weight column that gives each class the same total weight, with a mean row weight of 1."""
    weights = {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }
    return F.expr(
        f"if({LABEL_COLUMN} = 1, {double_sql(weights.get(1))}, {double_sql(weights.get(0))})"
    )


def fixed_weight() -> Column:
    """Return a weight column that is ``FRAUD_WEIGHT`` for fraud rows and 1 otherwise."""
    return F.when(F.col(LABEL_COLUMN) == 1, FRAUD_WEIGHT).otherwise(1.0)


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Return the labelled rows with ``balanced_weight`` and ``fixed_weight`` columns added."""
    weights = {
        "balanced_weight": balanced_weight(label_counts(rows)),
        "fixed_weight": fixed_weight(),
    }
    return labelled(rows).withColumns(weights)


def _assign_splits(
    rows: DataFrame,
    stratum: str,
    key: str,
    seed: int,
    get_boundaries: Callable[[int], list[int]],
) -> Column:
    """Return each row's zero-based split index.

    ``get_boundaries`` maps a stratum's size to the cumulative row counts at which its splits end.
    """
    hash_sql = f"xxhash64({seed}, {quoted(key)})"
    cut_points = _find_cut_points(
        rows.selectExpr(f"{stratum} as stratum", f"{hash_sql} as draw"), get_boundaries
    )
    indicators = [
        f"int({stratum} = {value} and {hash_sql} >= bigint('{cut}'))"
        for value, cut in cut_points
        if cut < 2**63
    ]
    return F.expr(" + ".join(["0", *indicators]))


def _find_cut_points(
    hashes_df: DataFrame, get_boundaries: Callable[[int], list[int]]
) -> list[tuple[int, int]]:
    """Return (stratum, cut point) pairs, each with exactly the requested number of hashes below the cut point.

    Each pass builds a histogram of the next few hash bits, restricted to buckets that still contain a
    cut point. A trillion rows take four passes over two columns.
    """
    shift = 64 - _BITS_PER_PASS
    histograms = _collect_histograms(hashes_df.withColumn("parent", F.lit(0)), shift)
    searches = [
        (stratum, parent, rank)
        for (stratum, parent), buckets in histograms.items()
        for rank in get_boundaries(sum(count for _, count in buckets))
    ]
    cut_points = []
    while searches:
        pending = []
        for stratum, parent, rank in searches:
            bucket, rank_in_bucket = _find_bucket_for_rank(
                histograms[stratum, parent], rank
            )
            if rank_in_bucket == 0 or shift == 0:
                cut_points.append((stratum, bucket << shift))
            else:
                pending.append((stratum, bucket, rank_in_bucket))
        if searches := pending:
            bucketed_df = hashes_df.withColumn("parent", F.shiftright("draw", shift))
            shift = max(0, shift - _BITS_PER_PASS)
            parents = [parent for _, parent, _ in searches]
            histograms = _collect_histograms(
                bucketed_df.filter(F.col("parent").isin(parents)), shift
            )
    return cut_points


def _collect_histograms(
    hashes_df: DataFrame, shift: int
) -> dict[tuple[int, int], list[tuple[int, int]]]:
    histograms = defaultdict(list)
    counts_df = hashes_df.groupBy(
        "stratum", "parent", F.shiftright("draw", shift)
    ).count()
    for stratum, parent, bucket, count in sorted(counts_df.collect()):
        histograms[stratum, parent].append((bucket, count))
    return histograms


def _find_bucket_for_rank(buckets: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the bucket containing the hash at zero-based ``rank``, and that hash's rank within the bucket."""
    for bucket, count in buckets:
        if rank < count:
            return bucket, rank
        rank -= count
    return buckets[-1][0] + 1, 0
