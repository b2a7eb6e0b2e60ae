"""Versioned tables with atomic commits, which stay readable during writes."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.times import timestamp_literal, to_epoch_micros
from tillwatch.sources.storage import (
    ManagedFolder,
    list_children,
    exists,
    read_document,
    store,
    write_document,
)

_MARKER = "_committed.json"
_VERSIONS_KEPT = 3


@dataclass(frozen=True)
class Snapshot:
    """A committed table version: its version number, rows and commit metadata (``notes``)."""

    version: int
    rows: DataFrame
    notes: dict[str, Any]


class VersionedTable:
    """A table in which each write replaces all rows, using a new folder that is published by a commit marker.

    An interrupted write leaves the previous version current. The table assumes a single writer at a
    time, and a writer only cleans up old folders that it wrote itself.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._last_needed: dict[ManagedFolder, int] = {}

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if nothing has been committed."""
        marker = self._marker()
        return self._snapshot(marker) if marker else None

    def write(self, rows: DataFrame, notes: dict[str, Any] | None = None) -> Snapshot:
        """Commit the next version. ``rows`` may be derived from the current version."""
        previous_marker = self._marker() or {"version": 0, "parts": {}}
        notes = notes or {}
        version = previous_marker["version"] + 1
        target = ManagedFolder(self.spark, self.folder, f"v{version:012d}")
        parts = self._parts_after(
            previous_marker["parts"], target.name, store(rows, target.path), notes
        )
        marker = {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "notes": notes,
            "parts": parts,
        }
        write_document(self.spark, f"{target.path}/{_MARKER}", marker)

        self._last_needed |= {
            folder: version for folder in self._last_needed if folder.name in parts
        } | {target: version}
        for stale_folder in [
            folder
            for folder, last_used in self._last_needed.items()
            if last_used <= version - _VERSIONS_KEPT
        ]:
            stale_folder.remove()
            del self._last_needed[stale_folder]
        return self._snapshot(marker)

    def _parts_after(
        self,
        parts: dict[str, Any],
        new_part: str,
        rows: DataFrame,
        notes: dict[str, Any],
    ) -> dict[str, Any]:
        """Return the folders that make up the table after ``rows`` are written to the folder ``new_part``."""
        return {new_part: None}

    def _snapshot(self, marker: dict[str, Any]) -> Snapshot:
        paths = [f"{self.folder}/{name}" for name in marker["parts"]]
        df = self.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
            *paths
        )
        return Snapshot(marker["version"], df, marker["notes"])

    def _marker(self) -> dict[str, Any] | None:
        for name in reversed(list_children(self.spark, self.folder)):
            if exists(self.spark, path := f"{self.folder}/{name}/{_MARKER}"):
                return {"parts": {name: None}, **read_document(self.spark, path)}
        return None


class ExpiringTable(VersionedTable):
    """A versioned table in which writes append rows, so write cost depends on the new data, not the table size.

    Rows expire once their ``time`` column is at or before ``notes["expired_until"]``, in epoch microseconds.
    """

    def __init__(self, spark: SparkSession, folder: str, time: str) -> None:
        super().__init__(spark, folder)
        self.time = time

    def _parts_after(
        self,
        parts: dict[str, Any],
        new_part: str,
        rows: DataFrame,
        notes: dict[str, Any],
    ) -> dict[str, Any]:
        max_times = {
            **parts,
            new_part: rows.agg(F.max(to_epoch_micros(self.time))).first()[0],
        }
        return {
            part: time
            for part, time in max_times.items()
            if time is not None and time > notes["expired_until"]
        }

    def _snapshot(self, marker: dict[str, Any]) -> Snapshot:
        snapshot = super()._snapshot(marker)
        unexpired_df = snapshot.rows.filter(
            F.col(self.time) > timestamp_literal(snapshot.notes["expired_until"])
        )
        return Snapshot(snapshot.version, unexpired_df, snapshot.notes)
