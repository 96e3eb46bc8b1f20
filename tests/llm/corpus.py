"""Helpers for building small test corpora. All texts, languages and low-quality samples are synthetic."""

import os
import random
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wagelake.llm.inputs import SCHEMAS

SYLLABLES = {
    "north": ["th", "ing", "er", "wh", "ou", "ea", "st", "ly"],
    "south": ["ción", "ado", "ll", "ña", "que", "os", "rr", "ía"],
    "east": ["ко", "ва", "ни", "ст", "ль", "ры", "же", "бо"],
}

# Regression inputs for text operators: blank text, unusual whitespace, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two\twords",
    "ÀB İstanbul ΣΟΦΟΣ é ́x a b c \x00 \x1c \x85",
    "it's we'LL 'tis 3.14159 <|endoftext|>x<|startoftext|> 🙂👍🏽",
    "日本語のテキスト",
    "x" * 3_000,
    "line\r\n\r\nWARC/1.1\r\n\r\nline\n",
]


def prose(seed: int, words: int, language: str = "north") -> str:
    rng = random.Random(f"{language}{seed}")

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0]
        for _ in range(words)
    )


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions, so no test passes only because all rows share a task."""
    schema = StructType.fromDDL(schema_ddl)
    arrays = {
        name: pa.array([row[i] for row in rows]) for i, name in enumerate(schema.names)
    }
    df = (
        spark.createDataFrame(pa.table(arrays), schema)
        if rows
        else spark.createDataFrame([], schema)
    )
    return df.repartition(3)


def write_table(
    spark: SparkSession, data_dir: os.PathLike, name: str, rows: Sequence[tuple]
) -> str:
    """Write a corpus table to ``data_dir`` as Parquet and return the directory path."""
    table(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def plain_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Return reference token ids by encoding the full text directly with ``tokenizers`` and appending the EOS id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def brute_force_components(nodes: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Find connected components by propagating the minimum label over a dense adjacency matrix."""
    labels = np.array(nodes)
    while True:
        new_labels = np.where(
            adjacency | np.eye(len(nodes), dtype=bool), labels, labels.max()
        ).min(axis=1)
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels
