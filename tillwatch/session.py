"""Spark session setup and library-specific tuning settings."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"

DEFAULT_CONF = {
    # Wide projections would otherwise generate methods too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

RECOMMENDED_CONF = {
    CLEAN_CHECKPOINTS: "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Jobs repeat many small plans, and recompiling them costs more than running them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These settings affect plan selection only, never results. Set them like any other Spark config.
BROADCAST_BYTES = "spark.tillwatch.broadcastBytes"
HOT_KEY_ROWS = "spark.tillwatch.hotKeyRows"
BLOCK_ROWS = "spark.tillwatch.blockRows"
CELL_POINTS = "spark.tillwatch.cellPoints"

TUNING_DEFAULTS = {
    BROADCAST_BYTES: 32 * 2**20,
    HOT_KEY_ROWS: 10_000,
    BLOCK_ROWS: 100_000,
    CELL_POINTS: 10_000,
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings; ``conf`` takes precedence."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_CONF, **DEFAULT_CONF, **(conf or {})}
    ).getOrCreate()


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to an existing session without overriding explicitly set values."""
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_tuning_value(spark: SparkSession, key: str) -> int:
    """Return the session's value for a tuning setting, or its default if unset."""
    return int(spark.conf.get(key, str(TUNING_DEFAULTS[key])))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
