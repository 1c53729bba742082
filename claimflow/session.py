"""Build a SparkSession with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # zstd compresses documents to half the size snappy does, with the same read and write speed.
    "spark.sql.parquet.compression.codec": "zstd",
    # Longer jobs and every streaming micro-batch exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With ICU, the first upper() or lower() call stalls each JVM for several seconds to build case mapping tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master, memory and partition counts come from the cluster config."""
    return (
        SparkSession.builder.appName("claimflow")
        .config(map=SPARK_CONFIG | dict(overrides or {}))
        .getOrCreate()
    )
