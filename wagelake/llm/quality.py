"""Quality scoring with a byte-level convolutional network (``byte_cnn``).

The network is trained on a bounded sample of labelled documents. Scoring is a single pass over every
byte of every text, needs no shuffle, and depends only on the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm import byte_cnn
from wagelake.llm.arrays import byte_lengths, concat_bytes, split_by_weight
from wagelake.llm.byte_cnn import ByteCnn, Chunks
from wagelake.llm.inputs import configure_workers, sanitize_text
from wagelake.scratch import Scratch

QUALITY_THRESHOLD = 0.7
_BYTES_AT_ONCE = 4 << 20


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6_000,
    max_bytes: int = 32 << 20,
    steps: int = 500,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ByteCnn:
    """Train the network on the full text of documents labelled 0 or 1.

    The sample is selected by id hash and capped at ``max_documents`` documents and ``max_bytes`` bytes.
    Null ids and other label values are dropped, multiple labels for a document are averaged, and null
    text is treated as empty. With no training data, the model scores every text 0.5. If all labels
    belong to one class, the model learns to predict that class.
    """
    label = F.col(label_column).cast("double")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.avg(label).alias("label"))
    )
    matched_labels = doc_labels.join(
        docs.select(F.col(id_column).alias("id")), "id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_documents)

    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    texts = texts.filter(F.octet_length("text") <= max_bytes).join(
        F.broadcast(sampled_labels), "id"
    )
    sample = _collect_bounded_sample(texts, max_documents, max_bytes)

    texts = sample["text"].combine_chunks()
    return byte_cnn.train(
        Chunks(concat_bytes(texts), byte_lengths(texts)),
        sample["label"].to_numpy(),
        steps,
    )


def _collect_bounded_sample(
    texts: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect rows in hash order, up to ``max_documents`` rows and ``max_bytes`` bytes.

    Selection uses only the text lengths, so no task gathers texts that would exceed the limits.
    """
    sort_keys = {"id_hash": F.xxhash64("id"), "text_hash": F.xxhash64("text")}
    running_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with Scratch(texts.sparkSession) as scratch:
        metadata_columns = {
            "row": F.monotonically_increasing_id(),
            "bytes": F.octet_length("text"),
        }
        texts = scratch.keep(texts.withColumns(sort_keys | metadata_columns))
        # The limit only has an effect when there are duplicate ids.
        sizes = (
            texts.select(*sort_keys, *metadata_columns)
            .orderBy(*sort_keys)
            .limit(max_documents)
        )
        selected = sizes.withColumn(
            "bytes", F.sum("bytes").over(running_window)
        ).filter(F.col("bytes") <= max_bytes)
        sample = texts.join(
            F.broadcast(selected.select("row")), "row", "left_semi"
        ).toArrow()
    return sample.sort_by([(name, "ascending") for name in sort_keys])


def with_quality(
    docs: DataFrame,
    model: ByteCnn,
    *,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Each row is scored independently regardless of length, so identical texts get identical scores. Null
    text is scored as empty text. Other columns pass through, and empty input returns no rows.
    """
    scored = docs.withColumn("score", _predict_quality(docs, model, text_column))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: ByteCnn,
    *,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with their columns unchanged."""
    return docs.filter(_predict_quality(docs, model, text_column) >= threshold)


def _predict_quality(docs: DataFrame, model: ByteCnn, text_column: str) -> Column:
    configure_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        lengths = byte_lengths(texts)
        scores = np.zeros(len(texts))
        for row_slice in split_by_weight(lengths + 2 * byte_cnn.BLOCK, _BYTES_AT_ONCE):
            scores[row_slice] = model.probabilities(
                Chunks(concat_bytes(texts[row_slice]), lengths[row_slice])
            )
        return pa.array(scores)

    return quality_score(sanitize_text(text_column))
