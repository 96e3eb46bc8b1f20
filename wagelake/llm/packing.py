"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

A single corpus-wide plan (see ``packing_plan``) is built from the histogram of piece lengths and assigns
a position to the n-th piece of each length. Spark ranks the pieces and joins them to their positions.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.arrays import pack_binary_runs, expand_ranges
from wagelake.llm.inputs import repartition_small_input, sanitize_text
from wagelake.llm.packing_plan import PackingPlan, plan_packing
from wagelake.llm.tokens import END_ID, encoder_for, broadcast_tokenizer
from wagelake.operators.skew import get_shuffle_partitions
from wagelake.scratch import materialize

SEQUENCE_CAPACITY = 4096
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SLOT_COLUMNS = (
    "length",
    "bucket",
    "first_rank",
    "end_rank",
    "skipped",
    "first_sequence",
    "per_sequence",
    "base",
)


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    *,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns the ID, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids`` of each piece; only a
    document's last piece may be shorter than ``capacity``. Null or empty texts produce only ``end_id``.
    Duplicate rows and rows with a null ID are processed normally, and other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    split_fn = partial(
        _tokenize_and_split,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id,
        capacity,
    )
    texts_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return (
        repartition_small_input(texts_df)
        .mapInArrow(split_fn, _PIECE_SCHEMA)
        .withColumnRenamed("doc_id", id_column)
    )


def _tokenize_and_split(
    definition: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, token_ids, doc_lengths in encoder_for(definition.value).encode(
            batch["text"], end_id
        ):
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "token_ids": pack_binary_runs(token_ids, piece_lengths),
                }
            )


def pack(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add or replace each piece's zero-based ``sequence_id`` and its ``offset`` (contiguous from 0 per sequence).

    Every row, including duplicates, is assigned and keeps its columns; empty input produces no rows. Raises
    ``ValueError`` if any ``length`` is null or outside 1 to ``capacity``. Ties are broken by row hash,
    so packing is deterministic for the same input and shuffle settings.
    """
    spark = pieces_df.sparkSession
    passthrough_columns = [
        name
        for name in pieces_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    row = F.struct(*(pieces_df[f"`{name}`"] for name in passthrough_columns))
    df = materialize(
        pieces_df.select(row.alias("row"), F.col("length").cast("long").alias("length"))
    )
    df = df.withColumn("hash", F.xxhash64("row"))

    length = F.col("length")
    valid_length = F.when(length.between(1, capacity), length).alias("length")
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Salt frequent lengths to avoid skew when ranking; each bucket holds a fraction of one task's rows.
    rows_per_bucket = max(
        1, sum(histogram.values()) // (2 * get_shuffle_partitions(df))
    )
    bucket_counts_csv = ",".join(
        str(-(-histogram.get(size, 1) // rows_per_bucket))
        for size in range(1, capacity + 1)
    )
    bucket_count = F.element_at(
        F.split(F.lit(bucket_counts_csv), ",").cast("array<long>"), length.cast("int")
    )
    df = df.withColumn("bucket", F.pmod("hash", bucket_count))
    bucket_sizes = sorted(df.groupBy("length", "bucket").count().collect())

    # The slot table has O(capacity log capacity + shuffle partitions) rows, regardless of corpus size.
    slots = np.array(
        list(_allocate_slots(plan_packing(histogram, capacity), bucket_sizes)), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))
    ranked_df = df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("length", "bucket").orderBy("hash")) - 1,
    )
    assigned_df = ranked_df.join(F.broadcast(slots), ["length", "bucket"])
    assigned_df = assigned_df.filter(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    )
    assigned_df = assigned_df.withColumn(
        "place", F.col("rank") - F.col("first_rank") + F.col("skipped")
    )
    return assigned_df.select(
        "row.*",
        (F.col("first_sequence") + F.expr("place div per_sequence")).alias(
            "sequence_id"
        ),
        (F.col("base") + F.col("place") % F.col("per_sequence") * length).alias(
            "offset"
        ),
    )


def _allocate_slots(
    plan: PackingPlan, bucket_sizes: list[tuple[int, int, int]]
) -> Iterator[tuple[int, ...]]:
    """Allocate the plan's runs to buckets of the same piece length, yielding rows in ``_SLOT_COLUMNS`` order."""
    runs_by_length = defaultdict(list)
    filled = Counter()
    for run in reversed(plan.runs):
        runs_by_length[run.length].append(run)
    for length, bucket, size in bucket_sizes:
        rank = 0
        while rank < size:
            run = runs_by_length[length][-1]
            run_capacity = run.sequences * run.per_sequence
            num_pieces = min(size - rank, run_capacity - filled[run])
            yield length, bucket, rank, rank + num_pieces, filled[
                run
            ], run.first_sequence, run.per_sequence, run.offset
            rank += num_pieces
            filled[run] += num_pieces
            if filled[run] == run_capacity:
                runs_by_length[length].pop()


def assemble_sequences(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate packed pieces by sequence into ``token_ids``, ``length`` and ``segments`` (for attention masks)."""
    segment = F.struct("offset", "length", id_column, "piece")
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct(segment.alias("segment"), "token_ids"))
    )
    sequences_df = df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.segment").alias("segments"),
    )
