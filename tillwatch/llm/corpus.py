"""Input conventions and helpers shared by the corpus operators.

A corpus has an integer ``doc_id`` and a ``text`` column. Other columns are ignored, regardless of name. Null text is
treated as empty, and invalid UTF-8 is replaced with U+FFFD. A null id is a valid id and sorts last.

Operators that process each text independently return one row per input row. Operators that compare documents return
one row per distinct (id, text) pair: duplicate rows count as one document, and different texts with the same id count
as different documents.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.groups import settle
from tillwatch.plans.joins import lookup
from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Composite key that identifies a document inside the operators. Neither column is ever null.
DOCUMENT_KEY = ["id", "twin"]

_NULL_ID_SENTINEL = 2**63 - 1
# Sized so that a chunk's working arrays fit in the CPU cache and its row indices fit in 11 bits.
_CHUNK_BYTES = 2**18
_CHUNK_ROWS = 2**11


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the named table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the named table in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish documents that share an id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the normalised ``doc_id`` and ``text`` of every row, plus any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *extra_columns,
        text_or_empty().alias("text"),
    )


def held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus never trained on. Null ids are in it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its ``DOCUMENT_KEY`` columns and ``text``.

    ``twin`` is the text hash for rows with a duplicate id and 0 otherwise, so it adds almost no shuffle overhead. Only
    rows with a duplicate id are shuffled here.
    """
    texts_df = texts(docs).select(
        F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)).alias("id"), "text"
    )
    duplicate_ids = settle(
        texts_df.groupBy("id").count().where("count > 1").select("id")
    )
    default_hash = F.lit(0).cast("long")
    if duplicate_ids.isEmpty():
        return texts_df.withColumn("twin", default_hash)
    deduped_df = (
        lookup(texts_df, duplicate_ids, ["id"], "left_semi")
        .withColumn("twin", text_hash())
        .dropDuplicates(DOCUMENT_KEY)
    )
    return (
        lookup(texts_df, duplicate_ids, ["id"], "left_anti")
        .withColumn("twin", default_hash)
        .unionByName(deduped_df)
    )


def doc_id_from_key(id_column: str) -> Column:
    """Convert the ``id`` column of a ``DOCUMENT_KEY`` back to a nullable ``doc_id``."""
    return F.nullif(F.col(id_column), F.lit(_NULL_ID_SENTINEL))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id`` and ``text_hash``, preserving all columns."""
    join_keys = ["doc_id", "text_hash"]
    return lookup(
        _pack_rows(docs),
        excluded_df.select(join_keys).distinct(),
        join_keys,
        "left_anti",
        spread_by=join_keys,
    ).select("row.*")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deterministically keep one row per document, preserving all columns."""
    packed_df = _pack_rows(docs)
    duplicate_ids = settle(
        packed_df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    unique_df, duplicates_df = (
        lookup(packed_df, duplicate_ids, ["doc_id"], how, ["text_hash"])
        for how in ("left_anti", "left_semi")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy(F.xxhash64(F.to_json("row")))
    )
    return unique_df.select("row.*").union(
        duplicates_df.withColumn("turn", row_number).where("turn = 1").select("row.*")
    )


def chunk_slices(
    values: pa.Array, max_bytes: int = _CHUNK_BYTES, max_rows: int = _CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices that split an array of texts into size-limited chunks. An oversized text gets its own chunk."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict | list[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of rows with a ``text`` column. It must return a dict of columns or a list of rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                result = func(batch[row_slice])
                build_batch = (
                    pa.RecordBatch.from_pydict
                    if isinstance(result, dict)
                    else pa.RecordBatch.from_pylist
                )
                yield build_batch(result, schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside its key, so input column names cannot collide with internal ones."""
    return texts(docs, F.struct("*").alias("row"), text_hash()).drop("text")
