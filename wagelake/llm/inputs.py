"""Utilities for reading corpus tables and preparing rows for Python workers."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.operators.skew import input_bytes

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

_BYTES_PER_CORE = 3 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 << 20
# Use the system allocator for both Arrow and NumPy, and release large blocks to the OS as soon as they are freed.
_WORKER_ALLOCATOR_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(8 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(16 << 20),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir`` with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: Column | str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Assign each document a deterministic fold from 0 to ``num_folds - 1`` by hashing its ID."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % num_folds


def sample_by_label(
    docs: DataFrame,
    label_column: str,
    text_column: str,
    samples_per_label: int,
    max_labels: int,
) -> tuple[dict[str, int], DataFrame]:
    """Return the row count per label, sorted by label name, and a stratified sample of distinct texts.

    The sample holds about ``samples_per_label`` untruncated texts per label, in the columns ``label`` (an index
    into the sorted labels) and ``text``. Sampling is by text hash, at a rate based on the label's distinct
    count. Duplicates therefore count once: a heavily repeated text neither inflates the sample nor displaces
    other texts. Rows with a null label are dropped.
    """
    name = F.col(label_column).cast("string")
    df = docs.filter(name.isNotNull()).select(
        name.alias("name"), sanitize_text(text_column).alias("text")
    )
    counts_df = df.groupBy("name").agg(F.count("*"), F.approx_count_distinct("text"))
    stats = counts_df.orderBy("name").take(max_labels + 1)
    if len(stats) > max_labels:
        raise ValueError(f"{label_column} has more than {max_labels} values")
    row_counts = {name: count for name, count, _ in stats}
    label = (
        F.array_position(F.lit(list(row_counts)).cast("array<string>"), F.col("name"))
        - 1
    ).cast("int")
    rate = F.get(
        F.lit([samples_per_label / max(distinct, 1) for *_, distinct in stats]).cast(
            "array<double>"
        ),
        label,
    )
    return (
        row_counts,
        df.filter(uniform_hash("text") < rate)
        .select(label.alias("label"), "text")
        .distinct(),
    )


def uniform_hash(*values: Column | str) -> Column:
    """Hash the values to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input that has too few files to use all available cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _BYTES_PER_CORE // 4 < input_bytes(df) < cores * _BYTES_PER_CORE
    return df.repartition(cores) if is_small and len(df.inputFiles()) < cores else df


def configure_workers(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` and reduce their memory usage.

    Workers are reused across tasks and would otherwise retain each allocator's peak memory from earlier jobs.
    Defaults to 12 MB Arrow batches and a single allocator, without overriding existing session settings.

    Workers import the package from the same path as the driver, which works on a single machine or with
    a shared installation. On other clusters, install it or pass it to ``spark-submit --py-files``.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    for name, value in _WORKER_ALLOCATOR_ENV.items():
        environment.setdefault(name, value)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
