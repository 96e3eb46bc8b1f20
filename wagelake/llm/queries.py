"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm import (
    divergence,
    embeddings,
    language,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
    token_store,
    warc,
    whitening,
)
from wagelake.llm.inputs import assign_fold, repartition_small_input, read_corpus_table
from wagelake.scratch import materialize, create_scratch_folder


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate cluster (Hamming distance <= 2)."""
    return simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and the truncated token total at each length."""
    return token_counts.compute_length_histogram(
        read_corpus_table(spark, data_dir, "documents")
    )


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    stored_docs = token_store.write_token_store(
        docs, create_scratch_folder(spark, "tokens")
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = packing.split_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (same label, cosine similarity >= 0.93) and its cluster."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Labels from one of four folds are held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold("doc_id", 4) == 2
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = quality.with_quality(
        repartition_small_input(docs.select("doc_id", "text")), model
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that upsample low-resource languages across all sources.

    Every source contains every language, so the domain model is trained on documents with a language label.
    Each row includes its most probable domain (ties broken by name) and that domain's token totals.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    model = mixing.train_domain_model(docs, domain_column="lang")
    scored = mixing.with_posteriors(
        repartition_small_input(docs.select("doc_id", "source", "text")), model
    ).drop("text")
    mixture = mixing.fit_sampling_rates(scored, model.domains)
    max_posterior = F.array_max("posteriors")

    def get_top_domain_value(values: Iterable, element_type: str) -> Column:
        position = F.array_position("posteriors", max_posterior).cast("int")
        return F.get(F.lit(list(values)).cast(f"array<{element_type}>"), position - 1)

    totals = {
        "available": mixture.available,
        "target": mixture.targets,
        "expected": mixture.expected,
    }
    return mixing.with_copy_count(mixture.rated).select(
        "doc_id",
        "source",
        "n_tokens",
        get_top_domain_value(model.domains, "string").alias("domain"),
        max_posterior.alias("posterior"),
        "rate",
        "copies",
        *(
            get_top_domain_value(tokens.values(), "double").alias(f"domain_{name}")
            for name, tokens in totals.items()
        ),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all pages as seekable WARC archives and list the records. Fails if a record does not match the index."""
    path = create_scratch_folder(spark, "archives")
    warc.export_pages(read_corpus_table(spark, data_dir, "pages"), path)
    join_keys = ["archive", "offset", "length", "record_id"]
    index_entries = warc.read_index(spark, path).select(
        *join_keys, F.lit(True).alias("indexed")
    )
    records = warc.read_records(spark, path, payloads=False).join(
        index_entries, join_keys, "left"
    )
    index_mismatch_error = F.raise_error(
        F.concat(F.lit("The index does not lead to "), "record_id")
    )
    return records.select(
        F.when(F.col("indexed"), warc.parse_page_id("record_id"))
        .otherwise(index_mismatch_error)
        .alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count. One of three folds is held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold("doc_id", 3) == 1
    model = language.train_language_model(docs.filter(~is_held_out))
    scored = language.with_language(
        repartition_small_input(docs.select("doc_id", "text")), model
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise finite vectors in steps of 1/256 and whiten them on the distinct vectors' top four components.

    ``deviation`` is n squared times the squared distance from the mean, which is an integer. It is null if
    it overflows a long. Vectors without the most common dimension get null ``deviation`` and ``whitened``.
    """
    finite = read_corpus_table(spark, data_dir, "embeddings").filter(
        whitening.is_finite("embedding")
    )
    quantised = finite.select(
        "vec_id",
        F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("x"),
    )
    distinct = materialize(quantised.select("x").distinct())
    model = whitening.fit_whitening(distinct, vector_column="x", components=4)

    whitened = whitening.with_whitened(quantised, model, "x").withColumn(
        "deviation", _scaled_squared_deviation(distinct, model)
    )
    variance_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select(
        "vec_id",
        "deviation",
        "whitened",
        F.posexplode(variance_ratios).alias("place", "explained"),
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", "place").alias("whitened"),
        "explained",
        F.lit(whitening.identity_error(distinct, model, "x")).alias("identity_error"),
    )


def _scaled_squared_deviation(
    vectors: DataFrame, model: whitening.WhiteningModel
) -> Column:
    """Sum (n * x - S)^2, splitting the vector sum S into n * quotient + remainder to avoid intermediate overflow."""
    is_valid = F.size("x") == model.dimensions
    sums = (
        vectors.filter(is_valid)
        .select(F.posexplode("x"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28,0)")))
    )
    divmod_pairs = [divmod(int(total), model.n) for _, total in sorted(sums.collect())]
    quotients, remainders = (
        F.lit([pair[i] for pair in divmod_pairs]).cast("array<long>") for i in (0, 1)
    )

    def centre_and_scale(x: Column, index: Column) -> Column:
        scaled = F.try_multiply(
            F.try_subtract(x, F.get(quotients, index)), F.lit(model.n)
        )
        return F.try_subtract(scaled, F.get(remainders, index))

    def add_square(acc: Column, value: Column) -> Column:
        return F.try_add(acc, F.try_multiply(value, value))

    return F.when(
        is_valid,
        F.aggregate(
            F.transform("x", centre_and_scale), F.lit(0).cast("long"), add_square
        ),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergence within each language, and each source's 200 most overrepresented terms."""
    return divergence.audit_sources(
        read_corpus_table(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards in two regions, and report their shard after adding a 17th in a third region.

    Assignment depends only on the document id, recorded as ``key`` in the ``law`` column. Null text is treated as empty.
    """
    tree = sharding.ShardTree.regular(16)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(materialize(digests), tree)
    return assigned.withColumn(
        "grown_shard", tree.with_shard("region-2", "rack-0").shard_of(F.col("doc_id"))
    )
