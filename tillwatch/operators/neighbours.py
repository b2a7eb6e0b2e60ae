"""Distributed k-nearest-neighbour search that avoids an all-pairs comparison.

The space is partitioned into cells with similar point counts. Each point is first searched within its own
cell, which gives an upper bound on its search radius, and then only in the other cells within that radius.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import uniform_hash
from tillwatch.functions.space import Boxes, find_k_nearest
from tillwatch.plans.joins import lookup
from tillwatch.session import (
    BLOCK_ROWS,
    CELL_POINTS,
    register_pickle_by_value,
    get_tuning_value,
)
from tillwatch.sources.storage import materialize

_MAX_CELLS = 2**16
_SAMPLED_POINTS_PER_CELL = 16
# Approximate results depend on the partitioning, so cell size is derived from the data, not from session config.
_MIN_APPROXIMATE_CELLS = 8
_MAX_APPROXIMATE_CELL_POINTS = 10_000
_NEIGHBOUR_PAIR_SCHEMA = "id bigint, neighbour bigint, distance double"


def find_nearest_neighbours(
    df: DataFrame,
    scales: dict[str, float],
    k: int = 5,
    tolerance: float = 0.0,
    id_column: str = "row_id",
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours, by Euclidean distance over columns divided by their ``scales``.

    Values must be finite, and ties are broken by the lower id. The search is exact by default. A nonzero
    ``tolerance`` prunes cells that could only reduce a neighbour's distance by a factor below
    ``1 + tolerance``, which avoids most cross-cell queries; the returned distances are still exact. Approximate
    search uses several cells at any input size, so accuracy on a small table is representative of a large one.
    """
    coord_columns = [f"x{index}" for index in range(len(scales))]
    coord_exprs = [
        F.col(name).cast("double").alias(alias)
        for name, alias in zip(scales, coord_columns)
    ]
    points_df = materialize(
        df.select(F.col(id_column).cast("bigint").alias("id"), *coord_exprs)
    )

    # Among duplicate points, only the first k + 1 can be neighbours of any point. Spark applies this limit
    # before the shuffle, so heavily duplicated points do not skew a single task.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*coord_columns).orderBy("id")
    )
    capped_df = materialize(
        points_df.withColumn("copy_no", duplicate_rank).where(F.col("copy_no") <= k + 1)
    )
    n_points, max_duplicate_rank = capped_df.agg(F.count("*"), F.max("copy_no")).first()

    scale = np.array(list(scales.values()), dtype=float)
    pairs_df = _find_candidate_pairs(
        capped_df.drop("copy_no"), n_points, coord_columns, scale, k, tolerance
    )
    if max_duplicate_rank == k + 1:
        pairs_df = pairs_df.unionByName(
            _pair_duplicate_points(points_df, capped_df, coord_columns, k)
        )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour")
    )
    return (
        pairs_df.withColumn("neighbour_rank", rank)
        .where(F.col("neighbour_rank") <= k)
        .select(
            F.col("id").alias(id_column),
            "neighbour_rank",
            F.col("neighbour").alias(f"neighbour_{id_column}"),
            "distance",
        )
    )


def _pair_duplicate_points(
    points_df: DataFrame, capped_df: DataFrame, coord_columns: Sequence[str], k: int
) -> DataFrame:
    """Pair each duplicate point excluded from the search with its retained duplicates, at distance 0."""
    duplicate_groups_df = (
        capped_df.groupBy(*coord_columns)
        .agg(F.collect_list("id").alias("ids"))
        .where(F.size("ids") > k)
    )
    excluded_df = lookup(
        points_df, duplicate_groups_df, coord_columns, "inner", spread_by=["id"]
    ).where(F.col("id") > F.array_max("ids"))
    return excluded_df.select(
        "id", F.explode("ids").alias("neighbour"), F.lit(0.0).alias("distance")
    )


def _compute_cell_splits(
    points_df: DataFrame,
    n_points: int,
    coord_columns: Sequence[str],
    scale: np.ndarray,
    is_exact: bool,
) -> Broadcast:
    """Compute and broadcast the cell boundaries from a sample of at most about a million points."""
    spark = points_df.sparkSession
    approx_cell_size = min(
        _MAX_APPROXIMATE_CELL_POINTS, n_points // _MIN_APPROXIMATE_CELLS + 1
    )
    cell_size = max(
        get_tuning_value(spark, CELL_POINTS) if is_exact else approx_cell_size,
        n_points // _MAX_CELLS,
    )
    sample = np.empty((0, len(coord_columns)))
    fraction = min(1.0, _SAMPLED_POINTS_PER_CELL / cell_size)
    if n_points > cell_size:
        sample = (
            points_df.where(uniform_hash(F.col("id")) < fraction)
            .select(*coord_columns)
            .toArrow()
            .to_pandas()
            .to_numpy()
        )
    return spark.sparkContext.broadcast(
        Boxes.around(sample, scale, round(cell_size * fraction)).splits
    )


def _find_candidate_pairs(
    points_df: DataFrame,
    n_points: int,
    coord_columns: list[str],
    scale: np.ndarray,
    k: int,
    tolerance: float,
) -> DataFrame:
    """Return candidate pairs that include each point's ``k`` nearest neighbours, at most ``k`` per point and cell."""
    splits = _compute_cell_splits(
        points_df, n_points, coord_columns, scale, is_exact=not tolerance
    )

    @F.pandas_udf("bigint")
    def assign_cell(batch_pdf: pd.DataFrame) -> pd.Series:
        cell_ids = np.zeros(len(batch_pdf), dtype=np.int64)
        for cell, indices in Boxes(splits.value, scale).homes(batch_pdf.to_numpy()):
            cell_ids[indices] = cell
        return pd.Series(cell_ids)

    def search_within_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        """Add each point's neighbours within the cell, its search radius and the other cells to search."""
        ids = cell_pdf["id"].to_numpy()
        coords = cell_pdf[coord_columns].to_numpy()
        _, neighbour_ids, distances = find_k_nearest(
            ids, coords, coords, np.full(len(ids), np.inf), scale, k + 1
        )
        neighbour_ids = neighbour_ids.reshape(len(ids), -1)
        distances = distances.reshape(len(ids), -1)
        radius = distances[:, k] if len(ids) > k else np.full(len(ids), np.inf)
        cells_to_search = [[] for _ in ids]
        for cell, indices in Boxes(splits.value, scale).reached(
            coords, radius / (1 + tolerance)
        ):
            if cell != cell_pdf["cell"].iat[0]:
                for index in indices.tolist():
                    cells_to_search[index].append(cell)
        return cell_pdf.assign(
            neighbour=list(neighbour_ids),
            distance=list(distances),
            radius=radius,
            visits=cells_to_search,
        )

    def search_across_cells(
        queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if queries_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        ids = cell_pdf["id"].to_numpy()
        coords = cell_pdf[coord_columns].to_numpy()
        query_coords = queries_pdf[coord_columns].to_numpy()
        radius = queries_pdf["radius"].to_numpy()
        query_indices, neighbour_ids, distances = find_k_nearest(
            ids, coords, query_coords, radius, scale, k
        )
        return pd.DataFrame(
            {
                "id": queries_pdf["id"].to_numpy()[query_indices],
                "neighbour": neighbour_ids,
                "distance": distances,
            }
        )

    assigned_df = points_df.withColumn("cell", assign_cell(F.struct(*coord_columns)))
    result_fields = "neighbour array<bigint>, distance array<double>, radius double, visits array<bigint>"
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in assigned_df.dtypes), result_fields]
    )
    local_results_df = materialize(
        assigned_df.groupBy("cell").applyInPandas(search_within_cell, schema)
    )
    local_pairs_df = local_results_df.select(
        "id", F.inline(F.arrays_zip("neighbour", "distance"))
    ).where("id != neighbour")
    if not splits.value:
        return local_pairs_df
    query_groups, cell_groups = _group_cross_cell_queries(
        local_results_df, coord_columns
    )
    return local_pairs_df.unionByName(
        query_groups.cogroup(cell_groups).applyInPandas(
            search_across_cells, _NEIGHBOUR_PAIR_SCHEMA
        )
    )


def _group_cross_cell_queries(
    local_results_df: DataFrame, coord_columns: Sequence[str]
) -> tuple[GroupedData, GroupedData]:
    """Group query points into buckets of bounded size, and replicate the target cell's points to each bucket."""
    bucket_size = get_tuning_value(local_results_df.sparkSession, BLOCK_ROWS)
    queries_df = local_results_df.select(
        F.explode("visits").alias("cell"), "id", "radius", *coord_columns
    )
    # Safe to broadcast: there is one row per cell, and the sample size bounds the number of cells.
    bucket_counts_df = F.broadcast(
        queries_df.groupBy("cell").agg(
            F.ceil(F.count("*") / bucket_size).alias("n_parties")
        )
    )

    def group_by_bucket(points_df: DataFrame, bucket_sql: str) -> GroupedData:
        # Both sides of the cogroup derive from one DataFrame, so alias the columns to avoid ambiguous references.
        aliased_columns = [f"{name} as {name}" for name in points_df.columns]
        return (
            points_df.join(bucket_counts_df, "cell")
            .selectExpr(*aliased_columns, f"{bucket_sql} as party")
            .groupBy("cell", "party")
        )

    return (
        group_by_bucket(queries_df, "pmod(xxhash64(id), n_parties)"),
        group_by_bucket(
            local_results_df.select("cell", "id", *coord_columns),
            "explode(sequence(0L, n_parties - 1))",
        ),
    )


register_pickle_by_value(__name__)
