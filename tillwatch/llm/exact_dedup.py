"""Incremental exact deduplication of a corpus that arrives in batches.

Texts are duplicates if they are identical after removing ASCII whitespace. Each batch is committed as an immutable
:class:`Snapshot`. A new batch is first grouped by SHA-256 to find its own duplicates. One digest per group is then
probed against each snapshot's binary fuse filters, and only the positives are joined with the snapshot's stored
contents for a byte-for-byte comparison. Those contents are bucketed by digest, so they never need a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    deduplicate_documents,
    text_hash,
    texts,
    exclude_documents,
)
from tillwatch.llm.fuse_filter import FuseFilter
from tillwatch.llm.groups import with_group_aggregates, settle
from tillwatch.llm.words import WHITESPACE
from tillwatch.plans.joins import lookup
from tillwatch.plans.reshape import union_all
from tillwatch.session import BLOCK_ROWS, register_pickle_by_value, get_tuning_value
from tillwatch.sources.storage import (
    ManagedFolder,
    exists,
    qualify_path,
    read_document,
    get_shared_folder,
    store,
    generate_unique_name,
    write_document,
)

register_pickle_by_value(__name__)

_MEMBERS = (
    "doc_id bigint, text_hash bigint, n_chars int, text_sha256 string, origin int"
)
_FILTERS = "shard bigint, seed bigint, segment_length bigint, table binary"
_BUCKETS = "digest bigint, contents array<binary>"


@dataclass(frozen=True)
class Snapshot:
    """A committed batch, stored in an immutable folder.

    ``members`` lists its documents, each with an ``origin``: the first generation that contained its text.
    ``buckets`` holds the distinct texts for each 64-bit digest, and ``filters`` holds one fuse filter per digest shard.
    All three are stored in the subfolder of one write ``attempt``. ``snapshot.json`` is written last as the commit
    marker and records that attempt.
    """

    spark: SparkSession
    folder: str
    attempt: str
    generation: int
    n_shards: int
    n_buckets: int

    @classmethod
    def seal(
        cls,
        batch: DataFrame,
        folder: str,
        previous_snapshots: Sequence["Snapshot"] = (),
    ) -> "Snapshot":
        """Commit a batch as the generation after ``previous_snapshots``. Safe to retry if interrupted."""
        spark = batch.sparkSession
        attempt = generate_unique_name("attempt")
        if exists(spark, f"{folder}/snapshot.json"):
            raise FileExistsError(f"A snapshot already exists in {folder}")
        members = store(
            find_origin_generation(batch, previous_snapshots),
            f"{folder}/{attempt}/members",
        )
        n_blocks = math.ceil(members.count() / get_tuning_value(spark, BLOCK_ROWS))
        metadata = {
            "attempt": attempt,
            "generation": _next_generation(previous_snapshots),
            "n_shards": max(n_blocks, spark.sparkContext.defaultParallelism),
            "n_buckets": int(spark.conf.get("spark.sql.shuffle.partitions")),
        }
        snapshot = cls(spark, folder, **metadata)
        snapshot._write_filters(members)
        snapshot._write_buckets(batch)
        write_document(spark, f"{folder}/snapshot.json", metadata)
        return snapshot

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Open a previously committed snapshot."""
        return cls(spark, folder, **read_document(spark, f"{folder}/snapshot.json"))

    def members(self) -> DataFrame:
        """Read the snapshot's documents, as returned by :func:`find_origin_generation`."""
        return self.spark.read.schema(_MEMBERS).parquet(self._part("members"))

    def screen(self, digests: DataFrame, n_digests: int) -> DataFrame:
        """Filter distinct digests to those the snapshot may contain, probing each shard's filter in blocks."""
        n_blocks = self.n_shards * max(
            1,
            math.ceil(
                n_digests / self.n_shards / get_tuning_value(self.spark, BLOCK_ROWS)
            ),
        )
        blocks = digests.groupBy(F.pmod("digest", F.lit(n_blocks)).alias("block")).agg(
            F.collect_list("digest").alias("digests")
        )
        filters = self.spark.read.schema(_FILTERS).parquet(self._part("filters"))
        joined_df = blocks.join(
            filters, F.col("block") % self.n_shards == F.col("shard")
        )
        return joined_df.mapInArrow(_probe_filters, "digest bigint")

    def buckets(self) -> DataFrame:
        """Read the stored contents as a bucketed table, so Spark knows they are partitioned by digest."""
        table_name = _unique_table_name()
        bucket_clause = f"clustered by (digest) into {self.n_buckets} buckets"
        self.spark.sql(
            f"create table {table_name} ({_BUCKETS}) using parquet {bucket_clause} location {{path}}",
            path=self._part("buckets"),
        )
        try:
            return self.spark.table(table_name)
        finally:
            _drop_catalog_table(self.spark, table_name)

    def _part(self, name: str) -> str:
        """Return a dataset's fully qualified path, since the catalog resolves relative paths against the warehouse."""
        return qualify_path(self.spark, f"{self.folder}/{self.attempt}/{name}")

    def _write_filters(self, members: DataFrame) -> None:
        shard = F.pmod("digest", F.lit(self.n_shards)).alias("shard")
        digests = members.select(_digest()).distinct().select(shard, "digest")
        digests.groupBy("shard").applyInArrow(
            _build_shard_filter, _FILTERS
        ).write.parquet(self._part("filters"))

    def _write_buckets(self, batch: DataFrame) -> None:
        contents = (
            texts(batch)
            .select(_normalized_content())
            .withColumn("text_sha256", F.sha2("content", 256))
        )
        # The aggregation's partitions match the buckets, so each bucket is written by one task with no extra shuffle.
        buckets = contents.groupBy(_digest()).agg(
            F.collect_set("content").alias("contents")
        )
        table_name = _unique_table_name()
        buckets.write.bucketBy(self.n_buckets, "digest").saveAsTable(
            table_name, "parquet", path=self._part("buckets")
        )
        _drop_catalog_table(self.spark, table_name)


def find_origin_generation(
    batch: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return each document in a batch with ``text_sha256`` and ``origin``, the first generation containing its text.

    Texts not found in any snapshot are assigned the next generation. Only the snapshots' filters and buckets are read.
    """
    members = texts(batch, text_hash()).select(
        "doc_id",
        "text_hash",
        F.length("text").alias("n_chars"),
        F.sha2(_normalized_content(), 256).alias("text_sha256"),
    )
    generation = F.lit(_next_generation(snapshots))
    if not snapshots:
        return members.distinct().withColumn("origin", generation)
    members = settle(members.distinct())
    groups = members.groupBy("text_sha256").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("speaker")
    )
    representatives = settle(groups.select("speaker.*", "text_sha256", _digest()))

    digests = representatives.select("digest")
    n_digests = representatives.count()
    filter_hits = union_all(
        *[
            snapshot.screen(digests, n_digests).withColumn(
                "origin", F.lit(snapshot.generation)
            )
            for snapshot in snapshots
        ]
    )
    positives = representatives.join(
        filter_hits.groupBy("digest").agg(F.collect_set("origin").alias("origins")),
        "digest",
    )
    positives_with_text = lookup(
        texts(batch, text_hash()), positives, ["doc_id", "text_hash"], "inner"
    )
    candidates = settle(
        positives_with_text.select(
            "digest", "text_sha256", "origins", _normalized_content()
        )
    )

    confirmed_matches = [
        candidates.filter(F.array_contains("origins", snapshot.generation))
        .join(snapshot.buckets(), "digest")
        .filter(F.array_contains("contents", F.col("content")))
        .select("text_sha256", F.lit(snapshot.generation).alias("origin"))
        for snapshot in snapshots
    ]
    origins = (
        union_all(*confirmed_matches)
        .groupBy("text_sha256")
        .agg(F.min("origin").alias("origin"))
    )
    return lookup(members, origins, ["text_sha256"]).withColumn(
        "origin", F.coalesce("origin", generation)
    )


def group_with_snapshots(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Group duplicate texts across a batch and all previous snapshots.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.
    Each group keeps the text with the most code points, breaking ties by smallest id.
    """
    members = union_all(
        settle(find_origin_generation(batch, snapshots)),
        *[snapshot.members() for snapshot in snapshots],
    )
    return _with_best_in_group(members).selectExpr(
        "doc_id",
        "best.doc_id as keep_id",
        "group_size",
        "merit = best as kept",
        "text_sha256",
        "text_hash",
    )


def select_new_documents(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return one row, with all columns, for each text in the batch that is not in any snapshot.

    A committed text takes precedence even if the batch has a longer copy. Within the batch, tie-breaking and edge cases
    follow :func:`find_exact_duplicates`. The snapshots' members are not read.
    """
    members = _with_best_in_group(settle(find_origin_generation(batch, snapshots)))
    return exclude_documents(
        deduplicate_documents(batch),
        members.filter(f"origin < {_next_generation(snapshots)} or merit != best"),
    )


def find_exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Run :func:`group_with_snapshots` on a static corpus split into batches. ``n_batches`` does not affect the result.

    Null, empty and whitespace-only texts are equal. Duplicate rows count as one document, null ids lose ties, other
    columns are ignored, and empty input produces empty output. Temporary snapshots are written to the shared folder.
    """
    folder = ManagedFolder(
        docs.sparkSession, get_shared_folder(docs.sparkSession), "snapshots"
    )
    batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
    *previous_batches, incoming_batch = (
        docs.filter(batch_id == index) for index in range(n_batches)
    )
    snapshots: list[Snapshot] = []
    try:
        for index, batch in enumerate(previous_batches):
            snapshots.append(Snapshot.seal(batch, f"{folder.path}/{index}", snapshots))
        return settle(group_with_snapshots(incoming_batch, snapshots))
    finally:
        folder.remove()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per duplicate group from :func:`find_exact_duplicates`, preserving all columns."""
    return exclude_documents(
        deduplicate_documents(docs), find_exact_duplicates(docs).filter("not kept")
    )


def _with_best_in_group(members: DataFrame) -> DataFrame:
    """Add each member's sort key (``merit``), its duplicate group's minimum key (``best``) and ``group_size``."""
    ranked_df = members.withColumn(
        "merit", F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "text_hash")
    )
    return with_group_aggregates(
        ranked_df,
        ["origin", "text_sha256"],
        best=F.min("merit"),
        group_size=F.count("*"),
    )


def _normalized_content() -> Column:
    """Return the text as bytes without ASCII whitespace. Literal replacements are several times faster than a regex."""
    stripped = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITESPACE, F.col("text")
    )
    return stripped.cast("binary").alias("content")


def _digest() -> Column:
    """Return the 64-bit key for filters and buckets. It can collide across billions of texts, hence the byte check."""
    return F.xxhash64("text_sha256").alias("digest")


def _next_generation(snapshots: Sequence[Snapshot]) -> int:
    return max((snapshot.generation + 1 for snapshot in snapshots), default=0)


def _build_shard_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(digests["digest"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": digests["shard"][0].as_py(), **asdict(fuse_filter)}]
    )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for filter_fields, block in zip(
            batch.select(["seed", "segment_length", "table"]).to_pylist(),
            batch["digests"],
        ):
            digests = block.values.to_numpy()
            yield pa.record_batch(
                {"digest": digests[FuseFilter(**filter_fields).may_hold(digests)]}
            )


def _unique_table_name() -> str:
    return generate_unique_name("snapshot").replace("-", "_")


def _drop_catalog_table(spark: SparkSession, table: str) -> None:
    """Drop the catalog entry, which Spark needs only for bucketing metadata. The table is external, so files remain."""
    spark.sql(f"drop table {table}")
