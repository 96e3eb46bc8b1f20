"""Write binary files from executors using Spark's output committer.

This works on any storage Spark can write to, and failed or retried tasks leave no partial output.
Spark has no binary sink, but its text sink passes bytes through and appends a line separator to each row.
Formats written here therefore end each chunk with a zero byte, which the sink writes as that separator.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.files import Folder, ScratchFolder

CHUNK_SCHEMA = "file string, position long, chunk binary"
_RENAMES_AT_ONCE = 16


def write_chunks(chunks_df: DataFrame, path: str) -> None:
    """Write the chunks of each ``file``, ordered by ``position``, to a single file in ``path/file=NAME``.

    All chunks of a file must be in the same partition, and each must end with a zero byte. File names
    may contain only letters, digits, dots and dashes.
    """
    chunk_size = F.length("chunk")
    payload = F.when(
        F.substring("chunk", -1, 1) == F.lit(b"\0"),
        F.substring("chunk", F.lit(1), chunk_size - 1),
    )
    payload = payload.otherwise(F.raise_error("A chunk does not end with a zero byte"))
    output_df = chunks_df.sortWithinPartitions("file", "position").select(
        "file", payload.cast("string").alias("value")
    )
    output_df.write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=0
    ).partitionBy("file").text(path)


def write_files(chunks_df: DataFrame, path: str) -> None:
    """Like ``write_chunks``, but write each file under its own name in the new folder ``path``.

    This costs one rename per file, so use it for formats where other tools rely on file names. Renames run
    on executors after all files are committed, falling back to the driver if Arrow cannot open the storage.
    A ``_SUCCESS`` marker indicates that the folder is complete.
    """
    target = require_new_folder(chunks_df.sparkSession, path)
    scratch_folder = ScratchFolder(chunks_df.sparkSession, target.path, "_stage")
    try:
        staging_folder = scratch_folder.child("files")
        staging_prefix = f"{scratch_folder.name}/files"
        write_chunks(chunks_df, staging_folder.path)
        if (target_fs := _open(target, f"{staging_prefix}/_SUCCESS")) is None:
            _rename_on_driver(staging_folder, target)
        else:
            # A retried task may find that some of its files have already been moved.
            staged_files_df = chunks_df.sparkSession.read.format("binaryFile").load(
                staging_folder.path,
                recursiveFileLookup=True,
                pathGlobFilter="part-*",
                ignoreMissingFiles=True,
            )
            part_paths_df = staged_files_df.select(
                F.substring_index("path", "/", -2).alias("part")
            )
            part_paths_df.mapInArrow(
                partial(_rename_in_task, target_fs, staging_prefix), "part string"
            ).count()
    finally:
        scratch_folder.remove()
    target.write_text("_SUCCESS", "")


def _rename_in_task(
    folder: fs.FileSystem, within: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part_path in batch["part"].to_pylist():
            file_name = part_path.partition("/")[0].removeprefix("file=")
            try:
                folder.move(f"{within}/{part_path}", file_name)
            except OSError:
                if not folder.get_file_info(file_name).is_file:
                    raise
        yield batch


def _rename_on_driver(staging_folder: Folder, target: Folder) -> None:
    def move_part_file(partition_name: str) -> None:
        partition_folder = staging_folder.child(partition_name)
        (part_file,) = (
            name for name in partition_folder.names() if name.startswith("part-")
        )
        partition_folder.move(part_file, target, partition_name.removeprefix("file="))

    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        list(
            pool.map(
                move_part_file,
                [name for name in staging_folder.names() if name.startswith("file=")],
            )
        )


def require_new_folder(spark: SparkSession, path: str) -> Folder:
    target = Folder(spark, path)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    return target


def direct_access(spark: SparkSession, path: str) -> fs.FileSystem | None:
    """Open a complete folder as an Arrow file system so tasks can seek. Returns None if only Spark can access it."""
    require_complete(spark, path)
    return _open(Folder(spark, path), "_SUCCESS")


def _open(location: Folder, marker_file: str) -> fs.FileSystem | None:
    """Return an Arrow file system rooted at ``location``, or None if it cannot see the Spark-written ``marker_file``."""
    try:
        base_fs, root_path = fs.FileSystem.from_uri(
            quote(location.path.replace("s3a://", "s3://", 1), ":/@")
        )
        subtree_fs = fs.SubTreeFileSystem(root_path, base_fs)
        return subtree_fs if subtree_fs.get_file_info(marker_file).is_file else None
    except (OSError, ValueError):
        return None


def require_complete(spark: SparkSession, path: str) -> None:
    if not Folder(spark, path).holds("_SUCCESS"):
        raise FileNotFoundError(f"{path} does not exist or was not written to the end")


def read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the ``file`` name and ``content`` of each matching file in a folder written by ``write_files``."""
    require_complete(spark, path)
    files_df = spark.read.format("binaryFile").load(path, pathGlobFilter=pattern)
    return files_df.select(F.col("_metadata.file_name").alias("file"), "content")
