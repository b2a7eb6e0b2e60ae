"""Write landing files from their lines and list stored files."""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.text import full_match_sql
from tillwatch.plans.reshape import union_all
from tillwatch.session import register_pickle_by_value
from tillwatch.sources.storage import exists, materialize, qualify_path
from tillwatch.sources.tables import create_small_dataframe

# File names are untrusted input. This pattern rules out path traversal and hidden files.
_SAFE_NAME_PATTERN = r"([a-z0-9]{1,50}/){0,9}[a-z0-9][a-z0-9_]{0,99}\.[a-z]{1,9}"
_LISTING_SCHEMA = "file_path string, size_bytes bigint"


def store_files(lines_df: DataFrame, root: str) -> None:
    """Write newline-terminated lines to their files under a new directory, skipping unsafe file names.

    Lines are concatenated into blocks in parallel, so the single task that writes each file only has to
    stream its blocks out in order.
    """
    if exists(lines_df.sparkSession, root):
        raise FileExistsError(root)
    sorted_lines_sql = "sort_array(collect_list(struct(line_no, concat(coalesce(line_text, ''), '\\n') as line)))"
    blocks_df = (
        lines_df.filter(full_match_sql("file_name", _SAFE_NAME_PATTERN))
        .groupBy("file_name", F.shiftright("line_no", 10).alias("block"))
        .agg(
            F.expr(
                f"encode(array_join({sorted_lines_sql}.line, ''), 'UTF-8') as content"
            )
        )
        .repartition("file_name")
        .sortWithinPartitions("file_name", "block")
    )
    uri = _to_arrow_uri(lines_df.sparkSession, root)
    written_df = blocks_df.mapInArrow(
        lambda batches: _write_files(uri, batches), "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Recursively list the files under ``root/prefix`` with their path relative to ``root``, extension and size.

    File contents are not read. Directories are traversed breadth-first, with each level listed in parallel. Names
    starting with a dot or an underscore are internal to the storage layer and are skipped.
    """
    uri = _to_arrow_uri(spark, root)
    level_dfs = [
        create_small_dataframe(spark, [(prefix.strip("/"), None)], _LISTING_SCHEMA)
    ]
    while not (dirs_df := level_dfs[-1].filter("size_bytes is null")).isEmpty():
        repartitioned_df = dirs_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        level_dfs.append(
            materialize(
                repartitioned_df.mapInArrow(
                    lambda batches: _list_folders(uri, batches), _LISTING_SCHEMA
                )
            )
        )
    files_df = union_all(*level_dfs).filter("size_bytes is not null")
    return files_df.select(
        "file_path",
        F.regexp_extract("file_path", r"\.([^./]*)\z", 1).alias("suffix"),
        "size_bytes",
    )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return qualify_path(spark, path).replace("s3a://", "s3://", 1)


def _list_folders(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the immediate children of each directory. Subdirectories have a null size."""
    file_system, root = FileSystem.from_uri(root_uri)
    for directory in (
        name for batch in batches for name in batch["file_path"].to_pylist()
    ):
        entries = file_system.get_file_info(
            FileSelector(posixpath.join(root, directory), allow_not_found=True)
        )
        visible_entries = [
            entry for entry in entries if not entry.base_name.startswith((".", "_"))
        ]
        paths = pa.array(
            [posixpath.join(directory, entry.base_name) for entry in visible_entries],
            pa.string(),
        )
        yield pa.record_batch(
            {
                "file_path": paths,
                "size_bytes": pa.array(
                    [entry.size for entry in visible_entries], pa.int64()
                ),
            }
        )


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temporary path and then rename it, so a failed task exposes no partial file."""
    file_system, root = FileSystem.from_uri(root_uri)
    blocks = (
        block
        for batch in batches
        for block in zip(batch["file_name"].to_pylist(), batch["content"])
    )
    for file_name, file_blocks in groupby(blocks, key=itemgetter(0)):
        path = posixpath.join(root, file_name)
        temp_path = posixpath.join(
            posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
        )
        file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for _, content in file_blocks:
                stream.write(content.as_buffer())
        file_system.move(temp_path, path)
        yield pa.record_batch({"file_name": [file_name]})


register_pickle_by_value(__name__)
