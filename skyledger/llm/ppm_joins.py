"""Compute exact PPM code lengths for context trees that are too large to send to every task.

The counts stay in a DataFrame. Each distinct n-gram in the texts is scored once by joining it to its contexts. Tasks
receive the scores of the most frequent n-grams and sum them map-side, so only a text's rare n-grams are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import ppm
from skyledger.llm.batches import PIECE_BYTES, map_texts
from skyledger.llm.frames import expand_struct
from skyledger.sources.scratch import materialize

_PARTIAL_SCORE_SCHEMA = (
    "bits array<double>, n_bytes long, rare array<struct<gram: long, uses: long>>"
)


def explode_suffixes(order: int) -> Column:
    """Generate one row per ``depth`` from 0 to ``order``, with ``gram`` truncated to that context length."""
    suffixes = (
        F.col("gram").bitwiseAND(ppm.suffix_mask(depth)) for depth in range(order + 1)
    )
    return F.posexplode(F.array(*suffixes)).alias("depth", "gram")


def _compute_context_stats(counts: DataFrame) -> DataFrame:
    """Compute each context's ``total``, its number of distinct bytes, and their count in the next shorter context."""
    nodes = counts.selectExpr(
        "*",
        "shiftright(gram, 8) AS context",
        "gram & (shiftleft(1L, 8 * depth) - 1) AS suffix",
    )
    suffix_counts = counts.selectExpr(
        "lang", "depth + 1 AS depth", "gram AS suffix", "n AS in_shorter"
    )
    return (
        nodes.join(suffix_counts, ["lang", "depth", "suffix"], "left")
        .groupBy("lang", "depth", "context")
        .agg(
            F.sum("n").alias("total"),
            F.count("*").alias("escapes"),
            F.sum("in_shorter").alias("ruled_out"),
        )
    )


def score_ngrams(grams: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Add ``bits``, an array of code lengths ordered by language name, to distinct rows of ``gram`` and ``uses``."""
    suffixes = grams.select(
        F.col("gram").alias("whole"), "uses", explode_suffixes(order)
    )
    suffixes = suffixes.withColumn("context", F.shiftright("gram", 8))
    # Escaping from a context unseen in a language costs zero bits, so the inner join can drop it.
    suffixes = suffixes.join(
        materialize(_compute_context_stats(counts)), ["depth", "context"]
    )
    suffixes = suffixes.join(counts, ["lang", "depth", "gram"], "left")

    backoff_window = Window.partitionBy("whole").orderBy("lang", F.desc("depth"))
    has_longer_context = F.lag("lang").over(backoff_window) == F.col("lang")

    def get_from_longer_context(column: str) -> Column:
        return F.when(has_longer_context, F.lag(column).over(backoff_window))

    denominator = (
        F.col("total")
        - F.zeroifnull(get_from_longer_context("ruled_out"))
        + F.col("escapes")
    )
    uniform_bits = F.expr("IF(depth = 0 AND n IS NULL, log2(256 - escapes), 0)")
    bits = F.when(
        get_from_longer_context("n").isNull(),
        F.log2(denominator / F.coalesce("n", "escapes")) + uniform_bits,
    )
    lang_scores = (
        suffixes.withColumn("bits", bits)
        .groupBy("whole", "uses", "lang")
        .agg(F.sum("bits").alias("bits"))
    )
    bits_by_lang = F.sort_array(F.collect_list(F.struct("lang", "bits")))["bits"]
    return (
        lang_scores.groupBy("whole", "uses")
        .agg(bits_by_lang.alias("bits"))
        .withColumnRenamed("whole", "gram")
    )


@dataclass(frozen=True)
class _NgramScoreTable:
    """Lookup table of code lengths for a subset of n-grams, stored as the (n-gram, language) matrix ``bits``."""

    order: int
    grams: pd.Index
    bits: np.ndarray

    def subtotals(self, texts: pa.Array) -> pa.Array:
        stream, starts = ppm.to_byte_stream(texts, self.order)
        streams = np.split(stream, starts[1:])
        bits, rare_grams = zip(*map(self._subtotal, streams), strict=True)
        n_bytes = (np.array(list(map(len, streams))) - self.order) * ppm.has_letter(
            texts
        )
        rare_grams = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, rare_grams)]), pa.concat_arrays(rare_grams)
        )
        return pa.StructArray.from_arrays(
            [pa.array(bits), pa.array(n_bytes), rare_grams], ["bits", "n_bytes", "rare"]
        )

    def _subtotal(self, stream: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return one text's total bits for n-grams found in the table, and the remaining n-grams with their counts."""
        bits = np.zeros(self.bits.shape[1])
        rare_grams = []
        for start in range(0, len(stream), PIECE_BYTES):
            grams = ppm.extract_ngrams(
                stream, self.order, start, start + PIECE_BYTES
            ).astype(np.int64)
            grams, counts = np.unique(
                grams[grams & 0xFF != ppm.START_BYTE], return_counts=True
            )
            indices = self.grams.get_indexer(grams)
            bits += (counts[indices >= 0, None] * self.bits[indices[indices >= 0]]).sum(
                axis=0
            )
            rare_grams.append(
                pa.StructArray.from_arrays(
                    [grams[indices < 0], counts[indices < 0]], ["gram", "uses"]
                )
            )
        return bits, pa.concat_arrays(rare_grams)


def code_lengths(
    texts: DataFrame,
    ngram_scores: DataFrame,
    order: int,
    n_languages: int,
    max_scores: int,
) -> DataFrame:
    """Return ``bits`` per language and ``n_bytes`` (0 if the ``text`` has no letters) for each ``key``.

    ``ngram_scores`` must cover every n-gram in the texts. At most ``max_scores`` of its scores are sent to each task.
    """
    top_grams = (
        ngram_scores.orderBy(F.desc("uses"), "gram")
        .limit(max_scores // n_languages)
        .toArrow()
    )
    top_gram_bits = (
        top_grams["bits"].combine_chunks().flatten().to_numpy().reshape(-1, n_languages)
    )
    lookup = _NgramScoreTable(
        order, pd.Index(top_grams["gram"].to_numpy()), top_gram_bits
    )
    subtotals = expand_struct(
        texts, map_texts("text", lambda: lookup.subtotals, _PARTIAL_SCORE_SCHEMA)
    ).drop("text")
    subtotals = materialize(subtotals.dropDuplicates(["key"]))

    rare_scores = subtotals.select("key", F.inline("rare")).join(
        ngram_scores.select("gram", "bits"), "gram"
    )
    partials = subtotals.selectExpr("key", "bits", "n_bytes", "1L AS uses").unionByName(
        rare_scores, allowMissingColumns=True
    )
    total_bits = (
        F.sum(F.col("uses") * F.col("bits")[lang_idx])
        for lang_idx in range(n_languages)
    )
    return partials.groupBy("key").agg(
        F.array(*total_bits).alias("bits"), F.max("n_bytes").alias("n_bytes")
    )
