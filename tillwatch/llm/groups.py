"""Skew-tolerant group aggregates and connected components, implemented entirely with the DataFrame API."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.plans.joins import find_hot_keys, join_on, salted_join
from tillwatch.sources.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = Lock()
_SAMPLED_ROWS_PER_PARTITION = 40
# Smaller groups are not worth treating as hot keys, regardless of table size.
_MIN_HOT_KEY_ROWS = 100


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage and clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            # Spark reads this setting when the plan is created.
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)


def spread_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that grows with the corpus and has one row per key, salting the hot keys of ``df``."""
    return salted_join(df, lookup_df, keys, find_hot_keys(df, keys), how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add fixed-size group aggregates to each row. ``df`` is scanned several times, so it should be materialized.

    Regular groups need one shuffle. Hot keys, which would fill over half a partition, are detected by sampling,
    partially aggregated and broadcast-joined back to their rows; there are at most two of them per partition.
    """
    n_rows = max(1, df.count())
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_PARTITION * _n_shuffle_partitions(df) / n_rows
    )
    counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    hot_keys = counts.filter(
        F.col("count") > _hot_key_threshold(df, n_rows) * fraction
    ).collect()
    return _aggregate_with_hot_keys(
        df, keys, [key_hash for key_hash, _ in hot_keys], aggregates
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null columns of the same orderable type. Large-star and small-star steps (Kiveris et
    al., 2014) alternate until every component is a star. The number of edges never grows.
    """
    endpoint_cols = edges.columns
    pairs = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links = settle(pairs.filter("node != root").distinct())
    hot_key_threshold = _hot_key_threshold(links, 2 * links.count())
    min_root_agg = {"least": F.min("root")}
    while True:
        undirected = links.union(links.select("root", "node"))
        nodes = undirected.groupBy("node").agg(
            F.count("*").alias("n"), F.min("root").alias("low"), F.max("root")
        )
        needs_iteration, hot_key_hashes = nodes.agg(
            F.bool_or(
                (F.col("low") < F.col("node")) & (F.col("low") != F.col("max(root)"))
            ),
            F.collect_list(F.when(F.col("n") > hot_key_threshold, F.xxhash64("node"))),
        ).first()
        if not needs_iteration:
            return links
        to_larger = _aggregate_with_hot_keys(
            undirected, ["node"], hot_key_hashes, min_root_agg
        ).filter("root > node")
        large_star = to_larger.selectExpr("root as node", "least(node, least) as root")
        to_smaller = _aggregate_with_hot_keys(
            large_star, ["node"], hot_key_hashes, min_root_agg
        )
        links = settle(
            to_smaller.selectExpr(
                "if(root = least, node, root) as node", "least as root"
            ).distinct()
        )


def _aggregate_with_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: list[int],
    aggregates: dict[str, Column],
) -> DataFrame:
    window_aggs = {
        name: aggregate.over(Window.partitionBy(*keys))
        for name, aggregate in aggregates.items()
    }
    if not hot_key_hashes:
        return df.withColumns(window_aggs)
    is_hot = F.expr(
        f"xxhash64({', '.join(keys)}) in ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
    )
    hot_df = df.filter(is_hot)
    hot_aggs = hot_df.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    # Spark estimates a join's size as the product of its sides and checkpoints keep that estimate, so in a loop its
    # digit count doubles with each join until the driver runs out of memory. Collapsing to one row keeps it small.
    hot_aggs = hot_aggs.agg(F.collect_list(F.struct("*")).alias("crowds")).select(
        F.inline("crowds")
    )
    return (
        df.filter(~is_hot)
        .withColumns(window_aggs)
        .unionByName(join_on(hot_df, F.broadcast(hot_aggs), keys))
    )


def _n_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_threshold(df: DataFrame, n_rows: int) -> float:
    return max(_MIN_HOT_KEY_ROWS, n_rows / _n_shuffle_partitions(df) / 2)
