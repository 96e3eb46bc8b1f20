"""Store a tokenized corpus in wavelet-matrix files that can be searched without decoding.

A store consists of shard files (see ``wavelet``) holding documents in ascending id order, and a manifest table
with each shard's start position. Shards stay where Spark's committer wrote them, in directories named
``RANGE-OFFSET-TOKENS``: the range partition id, the token offset within that partition and the token count.
Readers therefore need only one start position per partition and avoid a join on the shard contents.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.files import ScratchFolder
from wagelake.llm import blobs
from wagelake.llm.arrays import pack_binary_runs, split_by_weight, lengths_to_offsets
from wagelake.llm.inputs import configure_workers, sanitize_text
from wagelake.llm.tokens import END_ID, encoder_for, broadcast_tokenizer
from wagelake.llm.wavelet import Shard, WaveletMatrix

SHARD_TOKENS = 1 << 22
_MANIFEST_PATH = "_meta/manifest"


def write_token_store(
    docs: DataFrame,
    path: str,
    *,
    tokenizer_path: str | None = None,
    end_id: int | None = END_ID,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> "TokenStore":
    """Tokenize each text without truncation, append ``end_id`` and write the ids to the new directory ``path``.

    Documents are never split across shards. A shard holds at most ``shard_tokens`` tokens, unless a
    single document exceeds that. Null text is treated as an empty string, and null ids sort first.
    Rows with duplicate ids are all stored, ordered by text hash. Empty input produces a store with no
    shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    build_shards = partial(
        _build_shards, broadcast_tokenizer(spark, tokenizer_path), end_id, shard_tokens
    )
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    # Use the input partition id as the final tiebreaker so identical rows can span range partitions.
    keyed_docs = texts.withColumns(
        {"hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = ["doc_id", "hash", "origin"]
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shard_dir = ScratchFolder(
        spark, blobs.require_new_folder(spark, path).path, "shards"
    )
    try:
        blobs.write_chunks(
            sorted_docs.mapInArrow(build_shards, blobs.CHUNK_SCHEMA),
            f"{shard_dir.path}/files",
        )
    except Exception:
        shard_dir.remove()
        raise

    files = _read_shard_files(spark, path)
    tokens_by_range = dict(
        files.groupBy("range").agg(F.sum("tokens")).orderBy("range").collect()
    )
    start = _shard_start(
        dict(
            zip(
                tokens_by_range,
                lengths_to_offsets(list(tokens_by_range.values())).tolist(),
            )
        )
    )
    files.select("file", "range", start.alias("start"), "tokens").write.parquet(
        f"{path}/{_MANIFEST_PATH}"
    )
    return TokenStore(spark, path)


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard file. Only reading ``content`` opens files; filters on other columns prune them."""
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="part-*", recursiveFileLookup=True
    )
    relative_path = F.substring_index("_metadata.file_path", "/", -4)
    path_fields = (
        F.regexp_extract(relative_path, r"file=(\d+)-(\d+)-(\d+)", group).cast("long")
        for group in (1, 2, 3)
    )
    return files.select(relative_path, *path_fields, "content").toDF(
        "file", "range", "offset", "tokens", "content"
    )


def _shard_start(range_starts: dict[int, int]) -> Column:
    starts_csv = ",".join(
        str(range_starts.get(range_id, 0))
        for range_id in range(max(range_starts, default=0) + 1)
    )
    return F.get(
        F.split(F.lit(starts_csv), ",").cast("array<long>"), F.col("range").cast("int")
    ) + F.col("offset")


def _build_shards(
    definition: Broadcast,
    end_id: int | None,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    range_id = TaskContext.get().partitionId()
    offset = 0
    for shard_index, (doc_ids, lengths, ids) in enumerate(
        _encode_into_shards(definition, end_id, shard_tokens, batches)
    ):
        shard = Shard(
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.null_count,
            lengths,
            WaveletMatrix.build(ids),
        )
        file_name = f"{range_id}-{offset}-{len(ids)}.{shard_index}"
        offset += len(ids)
        yield pa.record_batch(
            {"file": [file_name], "position": [0], "chunk": [shard.to_bytes()]}
        )


def _encode_into_shards(
    definition: Broadcast,
    end_id: int | None,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize a sorted partition and yield the document ids, lengths and token ids of each shard."""
    pending_shard = None
    for batch in batches:
        for row_slice, ids, lengths in encoder_for(definition.value).encode(
            batch["text"], end_id
        ):
            doc_ids = batch["doc_id"][row_slice]
            if pending_shard:
                doc_ids = pa.concat_arrays([pending_shard[0], doc_ids])
                lengths, ids = np.concatenate(
                    [pending_shard[1], lengths]
                ), np.concatenate([pending_shard[2], ids])
            doc_offsets = lengths_to_offsets(lengths)
            *full_shards, pending_shard = (
                (
                    doc_ids[doc_slice],
                    lengths[doc_slice],
                    ids[doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]],
                )
                for doc_slice in split_by_weight(np.maximum(lengths, 1), shard_tokens)
            )
            yield from full_shards
    if pending_shard:
        yield pending_shard


class TokenStore:
    """Distributed reader for a token store. Positions are zero-based token offsets across all documents."""

    def __init__(self, spark: SparkSession, path: str):
        blobs.require_complete(spark, f"{path}/{_MANIFEST_PATH}")
        configure_workers(spark)
        self._spark, self._path = spark, path
        ranges = (
            self.manifest()
            .groupBy("range")
            .agg(F.min("start"), F.sum("tokens"))
            .collect()
        )
        self._start = _shard_start({range_id: start for range_id, start, _ in ranges})
        self.total_tokens: int = sum(n_tokens for *_, n_tokens in ranges)

    def manifest(self) -> DataFrame:
        """Return each shard's relative ``file`` path, ``range`` partition, ``start`` position and ``tokens`` count."""
        schema = "file string, range long, start long, tokens long"
        return self._spark.read.schema(schema).parquet(f"{self._path}/{_MANIFEST_PATH}")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for every document."""

        def read_documents(shard: Shard, shard_start: int) -> dict:
            return {
                "doc_id": _get_doc_ids(shard, np.arange(len(shard.lengths))),
                "start": shard_start + lengths_to_offsets(shard.lengths)[:-1],
                "n_tokens": shard.lengths,
                "token_ids": pack_binary_runs(shard.tokens.decode(), shard.lengths),
            }

        return self._scan(
            read_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def tokens_at(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)``, reading only overlapping shards."""

        def read_tokens(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, shard.tokens.size)
            )
            return {
                "position": shard_start + positions,
                "token": shard.tokens.access(positions).astype(np.int64),
            }

        overlaps = (F.col("start") < stop) & (F.col("start") + F.col("tokens") > start)
        return self._scan(read_tokens, "position long, token long", overlaps)

    def token_counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the total ``occurrences`` and document frequency (``n_docs``) of each given token."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, _: int) -> dict:
            doc_offsets = lengths_to_offsets(shard.lengths)
            counts = [
                np.diff(shard.tokens.rank(token, doc_offsets)) for token in tokens
            ]
            return {
                "token": np.array(tokens, np.int64),
                "occurrences": np.array([count.sum() for count in counts], np.int64),
                "n_docs": np.array(
                    [np.count_nonzero(count) for count in counts], np.int64
                ),
            }

        counts_by_token = self._scan(
            count_tokens, "token long, occurrences long, n_docs long"
        ).groupBy("token")
        return counts_by_token.agg(
            F.sum("occurrences").alias("occurrences"), F.sum("n_docs").alias("n_docs")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and ``offset`` within that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_offsets = lengths_to_offsets(shard.lengths)
            doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
            return {
                "position": shard_start + positions,
                "doc_id": _get_doc_ids(shard, doc_indices),
                "offset": positions - doc_offsets[doc_indices],
            }

        return self._scan(find_occurrences, "position long, doc_id long, offset long")

    def _scan(
        self,
        read_fn: Callable[[Shard, int], dict],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, content in zip(batch["start"], batch["content"]):
                    yield pa.record_batch(
                        read_fn(Shard.from_bytes(content.as_py()), start.as_py())
                    )

        shards = (
            _read_shard_files(self._spark, self._path)
            .withColumn("start", self._start)
            .filter(predicate)
        )
        return shards.select("start", "content").mapInArrow(read_shards, schema)


def _get_doc_ids(shard: Shard, doc_indices: np.ndarray) -> pa.Array:
    return pa.array(shard.doc_ids[doc_indices], mask=doc_indices < shard.unnamed)
