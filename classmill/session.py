"""Recommended Spark settings for the jobs. They affect performance only, not results."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile larger methods, which makes generated code for wide tables ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Training iterations and micro-batches repeat the same plans; these two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Write valid and quarantined rows concurrently, avoiding a sort on the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Avoid the extra JVM calls that record the call site of every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with `SETTINGS` applied. The deployment configures the master, memory and shared folder."""
    return SparkSession.builder.appName("classmill").config(map=SETTINGS)
