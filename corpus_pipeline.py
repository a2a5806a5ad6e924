"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the shared directory
set by ``spark.checkpoint.dir``, so losing an executor recomputes at most the current stage. Every stage handles nulls
in any column, empty and very long texts, duplicate rows and empty input. Columns outside the ``documents`` schema are
ignored, regardless of their names.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, language, mixing, repeats, simhash
from skyledger.llm.batches import configure_arrow_batch_size
from skyledger.llm.settings import (
    TRAINING_MIX,
    held_out,
    read_table,
    tokenizer_path,
    with_domain,
)
from skyledger.session import session_builder
from skyledger.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(spark)
    return docs.select(DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents with a confident language prediction and set ``lang`` to the predicted language.

    The model is trained on the labels of documents outside the holdout set. Texts that are null, contain no letters
    or match no trained language are dropped. If no document has a label, all rows are dropped.
    """
    docs = _select_document_columns(spark, docs)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out()))
    )
    accepted = predictions.filter(F.col("score") >= language.MIN_SCORE)
    return accepted.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(
        _select_document_columns(spark, docs),
        simhash.SHINGLE_WORDS,
        simhash.MAX_DISTANCE,
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines and spans, keeping the first occurrence.

    Modified documents have ``n_chars`` recomputed and are dropped if they become empty. Other rows are unchanged.
    """
    cleaned = repeats.remove_duplicate_spans(_select_document_columns(spark, docs))
    is_modified = F.col("removed_chars") > 0
    n_chars = F.when(is_modified, F.length("text").cast("long")).otherwise(
        F.col("n_chars")
    )
    return (
        cleaned.filter(~is_modified | (F.col("text") != ""))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build the training mix.

    A document sampled in two epochs appears twice. A null language or source is its own leaf in the mixing hierarchy.
    """
    return mixing.mix_documents(
        with_domain(_select_document_columns(spark, docs)), TRAINING_MIX
    ).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens.

    ``round_trip`` indicates whether the token IDs decode back to the original text.
    """
    encoded = bpe.encode_and_decode(
        _select_document_columns(spark, docs), bpe.load_bpe(spark, tokenizer_path())
    )
    is_lossless = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return encoded.withColumn("round_trip", is_lossless).drop("text", "decoded_text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the result")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
