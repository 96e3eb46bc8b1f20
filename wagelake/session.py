"""Spark sessions for the command line. Library functions use the session passed by the caller."""

import atexit
import sys
import tempfile

from pyspark.sql import SparkSession

_JAVA_OPTIONS = ["-XX:+UseParallelGC", "-XX:ReservedCodeCacheSize=512m"]
if sys.platform == "linux":
    _JAVA_OPTIONS += [
        "-XX:+UseTransparentHugePages",
        "-Djdk.lang.Process.launchMechanism=vfork",
    ]


def session_builder() -> SparkSession.Builder:
    """Return a builder with settings common to all environments. Master and resources are left to spark-submit."""
    return (
        SparkSession.builder.appName("wagelake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session for development and small inputs.

    Without its native library, Hadoop spawns a ``chmod`` process for every local file, which dominates
    the cost of writing a lake. Disabling checksum files halves the file count. Small tasks also need neither
    large memory pages nor a per-session class loader.

    The catalog and its default database directory exist only for the lifetime of the process.
    """
    catalog_dir = tempfile.TemporaryDirectory(prefix="wagelake-catalog-")
    atexit.register(catalog_dir.cleanup)
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", " ".join(_JAVA_OPTIONS))
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.hadoop.parquet.hadoop.vectored.io.enabled", "false")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
        .config("spark.sql.warehouse.dir", catalog_dir.name)
        .getOrCreate()
    )
