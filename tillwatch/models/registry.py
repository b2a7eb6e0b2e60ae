"""The model registry and the quality gate for promoting a version to production."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.errors import NotFittedError
from tillwatch.functions.numbers import null_as_false
from tillwatch.models.classifier import FraudModel
from tillwatch.operators.evaluation import AVERAGE_PRECISION_SQL, aggregate_by_threshold
from tillwatch.operators.thresholds import operating_point_aggregates
from tillwatch.schema import ARCHIVED, PRODUCTION, STAGING, TABLE_SCHEMAS, to_ddl
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.sources.versioned import VersionedTable

# A version must strictly exceed both thresholds to pass the quality gate.
MIN_PROMOTION_AVERAGE_PRECISION = 0.85
MIN_PROMOTION_RECALL_AT_PRECISION = 0.80

_DETAIL_COLUMNS = ("run_key", "model_path", "metrics", "params", "data_version")
_REGISTRY_COLUMN_TYPES = (
    TABLE_SCHEMAS["model_versions"]
    | dict.fromkeys(_DETAIL_COLUMNS, "string")
    | {"replaced_version": "bigint"}
)
_STAGE_CHANGE_SCHEMA = "model_version bigint, old_stage string, new_stage string, reason string, changed_at string"


def decide_promotions(versions_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Evaluate each version on its holdout scores and determine its new stage.

    Among the staged versions that pass the quality gate and outperform the current production model, the one
    with the highest average precision is promoted, and all existing production versions are archived.
    """
    metrics_df = (
        aggregate_by_threshold(holdout_df, ["model_version"])
        .groupBy("model_version")
        .agg(
            F.expr(f"{AVERAGE_PRECISION_SQL} as average_precision"),
            *operating_point_aggregates(),
        )
    )
    stage = F.col("model_stage")
    avg_precision = F.col("average_precision")
    # The registry has only one row per version, so an unpartitioned window is cheap.
    global_window = Window.partitionBy()
    production_avg_precision = F.max_by(
        avg_precision, F.when(stage == PRODUCTION, F.col("model_version"))
    ).over(global_window)
    passes_gate = (avg_precision > MIN_PROMOTION_AVERAGE_PRECISION) & (
        F.col("recall_at_precision") > MIN_PROMOTION_RECALL_AT_PRECISION
    )
    is_eligible = (stage == STAGING) & F.col("passes_gate") & F.col("beats_current")
    best_version = F.max_by(
        "model_version", F.when(is_eligible, F.struct(avg_precision, "model_version"))
    ).over(global_window)
    is_promoted = F.col("model_version").eqNullSafe(F.col("winner"))
    is_replaced = F.col("winner").isNotNull() & (stage == PRODUCTION)
    return (
        versions_df.join(metrics_df, "model_version", "left")
        .withColumn("passes_gate", null_as_false(passes_gate))
        .withColumn(
            "beats_current",
            null_as_false(
                avg_precision
                > F.coalesce(production_avg_precision, F.lit(float("-inf")))
            ),
        )
        .withColumn("winner", best_version)
        .select(
            "model_version",
            avg_precision,
            "recall_at_precision",
            "passes_gate",
            "beats_current",
            is_promoted.alias("promoted"),
            F.when(is_promoted, PRODUCTION)
            .when(is_replaced, ARCHIVED)
            .otherwise(stage)
            .alias("new_stage"),
        )
    )


class ModelRegistry:
    """A small persisted table of model versions. Stage changes are committed together with their audit records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._table = VersionedTable(spark, folder)

    def versions(self) -> DataFrame:
        """Return all versions with their stages."""
        snapshot = self._table.latest()
        return (
            snapshot.rows
            if snapshot
            else create_small_dataframe(self.spark, [], to_ddl(_REGISTRY_COLUMN_TYPES))
        )

    def stage_changes(self) -> DataFrame:
        """Return the audit log of stage changes, with the reason and timestamp of each."""
        changes_df = create_small_dataframe(
            self.spark, self._changes(), _STAGE_CHANGE_SCHEMA
        )
        return changes_df.withColumn(
            "changed_at", F.col("changed_at").cast("timestamp_ntz")
        )

    def adopt(self, versions_df: DataFrame) -> None:
        """Import externally registered versions with their stages. Existing versions are left unchanged."""
        entries = self._entries()
        existing_versions = {entry["model_version"] for entry in entries}
        if new_entries := [
            row.asDict()
            for row in versions_df.collect()
            if row.model_version not in existing_versions
        ]:
            self._commit([*entries, *new_entries], [])

    def find(self, run_key: str) -> Row | None:
        """Return the entry registered by the given run, if any."""
        return self.versions().filter(F.col("run_key") == run_key).first()

    def entry(self, version: int) -> Row:
        """Return the registry entry for a version."""
        if (
            row := self.versions().filter(F.col("model_version") == version).first()
        ) is None:
            raise KeyError(f"No model version {version}")
        return row

    def register(
        self,
        kind: str,
        model_path: str,
        metrics: dict[str, Any],
        run_key: str,
        params: dict[str, Any] | None = None,
        data_version: str | None = None,
    ) -> int:
        """Register a saved model as the next version, in staging. Idempotent per ``run_key``."""
        if existing := self.find(run_key):
            return existing.model_version
        entries = self._entries()
        version = 1 + max((entry["model_version"] for entry in entries), default=0)
        details = (
            run_key,
            model_path,
            json.dumps(metrics),
            json.dumps(params or {}),
            data_version,
        )
        entry = dict(
            zip(_REGISTRY_COLUMN_TYPES, (version, kind, STAGING, _utc_now(), *details))
        )
        self._commit(
            [*entries, entry], [(version, None, STAGING, f"registered by {run_key}")]
        )
        return version

    def promote(self, version: int, reason: str) -> None:
        """Promote a version to production and archive any other production versions."""
        self._put_in_production(
            version, reason, replaced_version=self.production_version()
        )

    def roll_back(self, version: int) -> None:
        """If the given version is in production, restore the version it replaced."""
        entry = self.entry(version)
        if entry.model_stage != PRODUCTION:
            return
        if (
            entry.replaced_version is None
            or self.entry(entry.replaced_version).model_path is None
        ):
            raise NotFittedError(f"Version {version} replaced no stored model")
        self._put_in_production(
            entry.replaced_version, f"rollback of version {version}"
        )

    def production_version(self) -> int | None:
        """Return the highest production version, if any."""
        return (
            self.versions()
            .filter(F.col("model_stage") == PRODUCTION)
            .agg(F.max("model_version"))
            .first()[0]
        )

    def has_production_model(self) -> bool:
        """Return whether there is a saved model for :meth:`production_model` to load."""
        version = self.production_version()
        return version is not None and self.entry(version).model_path is not None

    def production_model(self) -> FraudModel:
        """Load the model of the highest production version."""
        if (version := self.production_version()) is None:
            raise NotFittedError("No model is in production")
        return self.model(version)

    def model(self, version: int) -> FraudModel:
        """Load the model for the given version."""
        if (path := self.entry(version).model_path) is None:
            raise NotFittedError(f"Version {version} has no stored model")
        return replace(FraudModel.load(self.spark, path), version=version)

    def _put_in_production(self, version: int, reason: str, **details: Any) -> None:
        entries, changes = self._entries(), []
        if version not in {entry["model_version"] for entry in entries}:
            raise KeyError(f"No model version {version}")
        for entry in entries:
            old_stage = entry["model_stage"]
            new_stage = (
                PRODUCTION
                if entry["model_version"] == version
                else ARCHIVED if old_stage == PRODUCTION else old_stage
            )
            if new_stage != old_stage:
                entry.update(
                    details if new_stage == PRODUCTION else {}, model_stage=new_stage
                )
                changes.append((entry["model_version"], old_stage, new_stage, reason))
        if changes:
            self._commit(entries, changes)

    def _entries(self) -> list[dict[str, Any]]:
        return [row.asDict() for row in self.versions().collect()]

    def _changes(self) -> list[list]:
        snapshot = self._table.latest()
        return snapshot.notes["changes"] if snapshot else []

    def _commit(self, entries: list[dict[str, Any]], changes: list[tuple]) -> None:
        entries_df = create_small_dataframe(
            self.spark,
            [[entry.get(name) for name in _REGISTRY_COLUMN_TYPES] for entry in entries],
            to_ddl(_REGISTRY_COLUMN_TYPES),
        )
        audit_log = [
            *self._changes(),
            *([*change, str(_utc_now())] for change in changes),
        ]
        self._table.write(entries_df.hint("rebalance"), {"changes": audit_log})


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
