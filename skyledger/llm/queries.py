"""Queries that run each corpus operator with its production settings on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    language,
    mixing,
    quality,
    repeats,
    simhash,
    top_k,
    toxicity,
    url_filter,
)
from skyledger.llm.settings import (
    SITE_RULES,
    TRAINING_MIX,
    held_out,
    read_table,
    tokenizer_path,
    with_domain,
)

NEIGHBOURS = 5
QUERY_EVERY = 50
QUANTIZATION_STEPS = 256


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the thresholds for its language and source."""
    evaluated = quality.evaluate_quality(read_table(spark, sf_dir, "documents"))
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id",
        *signals,
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("reasons")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed, with the site rule or URL terms that determined the result."""
    classified = url_filter.classify_urls(
        read_table(spark, sf_dir, "pages"), SITE_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and report the positions of the removed spans."""
    return repeats.remove_duplicate_spans(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out labels."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = toxicity.train_toxicity_model(
        toxicity.sample_labelled_documents(docs, labels.filter(~held_out()))
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.load_bpe(spark, tokenizer_path())
    return bpe.encode_and_decode(
        read_table(spark, sf_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out())
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by inner product after quantization."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", top_k.quantize("embedding", QUANTIZATION_STEPS)
    )
    return top_k.find_top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled document and epoch."""
    return mixing.mix_documents(
        with_domain(read_table(spark, sf_dir, "documents")), TRAINING_MIX
    )
