"""Split documents into contiguous shards of near-equal byte size.

Rows are range-partitioned in id order. Cumulative partition totals give each partition its starting byte offset, so it
can compute its part of the global prefix sum independently. Shard boundaries are evenly spaced byte offsets.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.llm.groups import settle
from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Per-record storage overhead in addition to the text: an id and a length.
RECORD_OVERHEAD_BYTES = 16


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless, 0-based shard index).

    A row is assigned to the shard containing its byte midpoint, so a shard deviates from its target size by at most
    the size of the largest row, and can be empty only if a row exceeds the target. Null text counts as zero bytes.
    Null ids sort last, ties are broken by checksum and size, and duplicate rows each get a slot. Other columns are
    ignored, and empty input returns an empty result.
    """
    sharded = _assign_shard_and_rank(settle(_compute_size_and_checksum(docs)), n_shards)
    # Safe to broadcast: one row per shard.
    first_ranks = F.broadcast(
        sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    slot = (F.col("rank") - F.col("first_rank")).alias("slot")
    return sharded.join(first_ranks, "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot
    )


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write each row as a ``document`` struct with its global ``rank`` to ``shard=N`` partitions in a new directory.

    Shard assignment matches :func:`assign_shards`. A large shard is written by multiple tasks as multiple files.
    """
    sharded = _assign_shard_and_rank(
        _compute_size_and_checksum(docs, F.struct("*").alias("document")), n_shards
    )
    sharded.select("shard", "rank", "document").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_size_and_checksum(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        *extra_columns,
    )


def _assign_shard_and_rank(df: DataFrame, n_shards: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sort_keys = [F.asc_nulls_last("doc_id"), "text_crc32", "size"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so materialize the partitions before computing their totals.
    partitioned = settle(sorted_df.withColumn("part", F.spark_partition_id()))
    totals = sorted(
        partitioned.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    )
    byte_offsets = [0, *accumulate(n_bytes for _, n_bytes, _ in totals)]
    row_offsets = [0, *accumulate(n_rows for _, _, n_rows in totals)]
    start_offsets = {
        partition_id: start
        for (partition_id, _, _), *start in zip(totals, byte_offsets, row_offsets)
    }
    # Boundaries are in half-byte units so that row midpoints are integers.
    boundaries = np.array(
        [-(-2 * byte_offsets[-1] * shard // n_shards) for shard in range(1, n_shards)],
        np.int64,
    )

    def append_shard_and_rank(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_offsets = dict(start_offsets)
        for batch in batches:
            for partition_id, first_row, n_rows in zip(
                *np.unique(batch["part"], return_index=True, return_counts=True)
            ):
                rows = batch.slice(first_row, n_rows)
                offset, rank = current_offsets[partition_id]
                sizes = rows["size"].to_numpy()
                ends = offset + np.cumsum(sizes)
                current_offsets[partition_id] = ends[-1], rank + n_rows
                shards = pa.array(
                    np.searchsorted(boundaries, 2 * ends - sizes, side="right"),
                    pa.int32(),
                )
                yield rows.append_column("shard", shards).append_column(
                    "rank", pa.array(rank + np.arange(n_rows))
                )

    return partitioned.mapInArrow(
        append_shard_and_rank,
        StructType(
            [*partitioned.schema, *StructType.fromDDL("shard int, rank bigint")]
        ),
    )
