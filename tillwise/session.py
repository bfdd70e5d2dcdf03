"""Default SparkSession setup. The jobs also work with any other session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "tillwise",
    "spark.ui.enabled": "false",
    # Training checkpoints every few steps; this lets Spark remove the checkpoints that are no longer needed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Training loops reuse the same plans; the default cache size of 100 would recompile them on every iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with `overrides` applied on top of `DEFAULT_SPARK_CONF`."""
    return SparkSession.builder.config(
        map=DEFAULT_SPARK_CONF | (overrides or {})
    ).getOrCreate()
