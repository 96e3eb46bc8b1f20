"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``run``
checkpoints each stage's output as Parquet in the shared directory, so losing an executor recomputes
at most one stage, and releases each checkpoint once the next one is written.
Every stage except the last returns rows of ``docs`` unchanged, including extra columns. Empty input
produces empty output, and no stage truncates long texts. See the operators' docstrings for details
on each case.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR NEW_OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm import language, mixing, packing, quality, simhash
from wagelake.llm.inputs import repartition_small_input, read_corpus_table
from wagelake.scratch import Scratch, release_scratch
from wagelake.session import session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.7 by a neural network trained on the ``labels`` table.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If no documents
    are labelled, the model cannot be trained and all rows are kept.
    """
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model) if model.trained else docs


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the ``lang`` column.

    Language is detected from the text, so a document's ``lang`` may be null. If it is null in every row,
    all rows are kept. Duplicate rows are kept or dropped together.
    """
    model = language.train_language_model(docs)
    return language.filter_by_language(docs, model) if model.languages else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance at most 2), keeping the row with the lowest id per group.

    Null, empty and blank texts count as duplicates of each other. Identical rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample high-resource languages across all sources until 75% of the tokens remain.

    Nothing is upsampled, and a language below its target share is kept in full. Language is inferred from the
    text, so ``lang`` may be null; if it is null in every row, all rows are kept. A text that matches two languages
    equally counts half towards each, null text has zero tokens, and duplicate rows are kept or dropped together.
    """
    return mixing.sample_mixture(
        docs,
        mixing.train_domain_model(docs, domain_column="lang"),
        size=0.75,
        max_rate=1.0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 4,096-token sequence.

    Null text is treated as empty, and duplicate rows are packed individually.
    """
    return packing.pack(
        packing.split_into_pieces(docs).withColumn("ids_crc32", F.crc32("token_ids"))
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result is valid until ``release_scratch`` is called."""
    docs = repartition_small_input(read_corpus_table(spark, sf_dir, "documents"))
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        docs = current_scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch.release()
        previous_scratch = current_scratch
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    spark = session_builder().getOrCreate()
    try:
        packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
