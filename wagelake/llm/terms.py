"""Exact term counts by language and source.

A term is a run of ASCII letters and non-ASCII characters. Only ASCII letters are lower-cased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.arrays import (
    pack_binary_runs,
    byte_lengths,
    concat_bytes,
    split_by_weight,
    lengths_to_offsets,
)
from wagelake.llm.inputs import configure_workers

_CELL_KEYS = ["lang", "source", "term"]
_BYTES_AT_ONCE = 4 << 20
_MAX_BUFFERED_CELLS = 1_500_000

# Maps each UTF-8 byte to its normalised value, or to zero if it is a term delimiter.
_TERM_BYTE_MAP = np.array(
    [b if b > 127 else ord(chr(b).lower()) * chr(b).isalpha() for b in range(256)],
    np.uint8,
)


def count_terms(docs: DataFrame) -> DataFrame:
    """Compute each term's frequency (``count``) and document frequency (``documents``) by language and source.

    ``lang``, ``source`` and ``text`` must be non-null. Map-side aggregation keeps frequent terms and large
    sources from skewing the shuffle. The result is partitioned by language and term, so downstream
    operations across a term's sources need no second shuffle.
    """
    configure_workers(docs.sparkSession)
    schema = "lang string, source string, term string, count long, documents long"
    partial_counts = docs.select("lang", "source", "text").mapInArrow(
        _count_partition_terms, schema
    )
    grouped = partial_counts.repartition("lang", "term").groupBy(*_CELL_KEYS)
    return grouped.agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_counts = []
    for batch in batches:
        for row_slice in split_by_weight(
            byte_lengths(batch["text"]) + 64, _BYTES_AT_ONCE
        ):
            buffered_counts.append(_count_slice_terms(batch[row_slice]))
            if sum(map(len, buffered_counts)) >= _MAX_BUFFERED_CELLS:
                yield from _merge_counts(buffered_counts)
                buffered_counts = []
    if buffered_counts:
        yield from _merge_counts(buffered_counts)


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(counts).group_by(_CELL_KEYS, use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("documents", "sum")]).select(
        [*_CELL_KEYS, "count_sum", "documents_sum"]
    )
    return sums.rename_columns(counts[0].schema.names).to_batches(1 << 16)


def _count_slice_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    padded_texts = pc.binary_join_element_wise(docs["text"].cast(pa.string()), "", " ")
    normalised_bytes = _TERM_BYTE_MAP[concat_bytes(padded_texts)]
    is_term_byte = normalised_bytes != 0
    term_starts, term_ends = (
        np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    )
    terms = pack_binary_runs(
        normalised_bytes[is_term_byte], term_ends - term_starts
    ).dictionary_encode()
    terms_per_doc = np.diff(
        np.searchsorted(term_starts, lengths_to_offsets(byte_lengths(padded_texts)))
    )

    lang, source = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _CELL_KEYS[:2]
    )
    _, group_first_rows, group_ids = np.unique(
        lang * len(docs) + source, return_index=True, return_inverse=True
    )
    # A single sort by (term, group, document) gives both term frequency and document frequency.
    shift = len(docs).bit_length()
    group_doc_keys = np.repeat(group_ids << shift | np.arange(len(docs)), terms_per_doc)
    keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 2 * shift | group_doc_keys
    )
    run_starts = np.flatnonzero(np.diff(keys >> shift, prepend=-1))
    bounds = np.append(run_starts, len(keys))
    representative_rows = group_first_rows[keys[run_starts] >> shift & (1 << shift) - 1]
    return pa.record_batch(
        {
            "lang": docs["lang"].take(representative_rows),
            "source": docs["source"].take(representative_rows),
            "term": terms.dictionary.cast(pa.string()).take(
                keys[run_starts] >> 2 * shift
            ),
            "count": np.diff(bounds),
            "documents": np.diff(
                lengths_to_offsets(np.diff(keys, prepend=-1) != 0)[bounds]
            ),
        }
    )
