"""Utilities for folders and small JSON documents on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which all executors can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(prefix)}"


def generate_unique_name(prefix: str) -> str:
    """Generate a file name that is unique across attempts and runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, folder: str, by: Sequence[str] = ()) -> DataFrame:
    """Write the rows to a new Parquet folder, partitioned by the ``by`` columns, and read them back."""
    rows.write.partitionBy(*by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme, as Spark reports it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_document(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a new JSON document atomically, so it can serve as a commit marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/{generate_unique_name('_draft')}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not publish {path}")


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by :func:`write_document`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def append_document(spark: SparkSession, folder: str, document: dict[str, Any]) -> None:
    """Write a document to the folder under the next sequence number."""
    last_number = max(
        (int(name.removesuffix(".json")) for name in _list_documents(spark, folder)),
        default=0,
    )
    write_document(spark, f"{folder}/{last_number + 1:012d}.json", document)


def read_latest_document(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Read the latest document written by :func:`append_document`, or return None if there is none."""
    names = _list_documents(spark, folder)
    return read_document(spark, f"{folder}/{names[-1]}") if names else None


def fingerprint_paths(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every data file under ``paths``, without opening any file.

    Folder modification times are not used: they miss nested changes, and object stores do not track them.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


class ManagedFolder:
    """A new folder owned by this run. The library only ever deletes from managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self._path = f"{parent}/{generate_unique_name(prefix)}"

    @property
    def path(self) -> str:
        """The full path of the folder."""
        return self._path

    @property
    def name(self) -> str:
        """The final component of the path."""
        return self._path.rpartition("/")[2]

    def remove(self) -> None:
        """Recursively delete the folder."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)

    def remove_children(self, names: set[str]) -> None:
        """Recursively delete the direct children with the given names."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        for status in file_system.listStatus(hadoop_path):
            if status.getPath().getName() in names:
                file_system.delete(status.getPath(), True)


@contextmanager
def working_copy(rows: DataFrame, by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of the rows in the shared folder, and delete it on exit.

    Unlike :func:`materialize`, this supports column pruning, so each scan reads only the columns it needs.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark), "working-copy")
    try:
        yield store(rows, folder.path, by)
    finally:
        folder.remove()


def _list_documents(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_children(spark, folder) if name.endswith(".json")]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
