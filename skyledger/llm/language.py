"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import ppm, ppm_joins
from skyledger.llm.batches import PIECE_BYTES, map_texts, iter_text_chunks
from skyledger.llm.frames import (
    join_lookup,
    sanitize_text,
    get_unique_column_name,
    expand_struct,
)
from skyledger.sources.scratch import materialize

UNDETERMINED = "und"
ORDER = 3
# Maximum number of model nodes sent to each task, at about 30 bytes per node. Does not affect predictions.
SHIPPED_NODES = 2_000_000
MIN_SCORE = 0.65

_COUNTS_HELD = 500_000
_VERDICT = "lang_pred string, score double, bits_per_byte double"


def _predict_languages(
    languages: Sequence[str], bits: np.ndarray, n_bytes: np.ndarray
) -> pa.Array:
    """Predict languages from the (text, language) matrix of code lengths ``bits``. Zero-byte texts are undetermined."""
    n_texts = len(n_bytes)
    is_scorable = (n_bytes > 0) & bool(languages)
    labels = np.full(n_texts, UNDETERMINED, object)
    scores = np.zeros(n_texts)
    bits_per_byte = np.zeros(n_texts)
    if is_scorable.any():
        bits = bits[is_scorable]
        n_bytes = n_bytes[is_scorable]
        min_bits = bits.min(axis=1)
        # Include the uncompressed size as a baseline, so a text that no model compresses scores near 0.
        relative_bits = np.column_stack([bits, 8.0 * n_bytes]) - min_bits[:, None]
        labels[is_scorable] = np.array(languages, object)[bits.argmin(axis=1)]
        scores[is_scorable] = np.exp2(-np.logaddexp2.reduce(-relative_bits, axis=1))
        bits_per_byte[is_scorable] = min_bits / n_bytes
    fields = [
        pa.array(labels, pa.string()),
        pa.array(scores),
        pa.array(bits_per_byte, mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "bits_per_byte"])


@dataclass(frozen=True)
class LanguageModel:
    """In-memory context trees, small enough to send to every task so that texts are scored without a shuffle."""

    order: int
    trees: dict[str, ppm.ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (text, language) matrix of code lengths in bits, and the number of bytes encoded per text."""
        stream, starts = ppm.to_byte_stream(texts, self.order)
        offsets = np.append(starts, len(stream))
        bits = np.zeros((len(texts), len(self.trees)))
        for start in range(0, len(stream), PIECE_BYTES):
            grams = pa.array(
                ppm.extract_ngrams(stream, self.order, start, start + PIECE_BYTES)
            ).dictionary_encode()
            unique = grams.dictionary.to_numpy().astype(np.int64)
            inverse = grams.indices.to_numpy().astype(np.intp)
            chunk_offsets = (offsets - start).clip(0, len(grams))
            text_idx = np.flatnonzero(np.diff(chunk_offsets))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[text_idx, lang_idx] += np.add.reduceat(
                    tree.code_lengths(unique)[inverse], chunk_offsets[text_idx]
                )
        return bits, np.diff(offsets) - self.order

    def predict(self, texts: pa.Array) -> pa.Array:
        bits, n_bytes = self.code_lengths(texts)
        return _predict_languages(
            list(self.trees), bits, n_bytes * ppm.has_letter(texts)
        )

    def identify(self, docs: DataFrame, text_column: str) -> DataFrame:
        return expand_struct(
            docs, map_texts(text_column, lambda: self.predict, _VERDICT)
        )


@dataclass(frozen=True)
class DistributedLanguageModel:
    """Context trees of any size, stored in the ``counts`` DataFrame. Predictions match ``LanguageModel``."""

    order: int
    languages: list[str]
    counts: DataFrame
    shipped_nodes: int

    def identify(self, docs: DataFrame, text_column: str) -> DataFrame:
        languages = self.languages

        @F.arrow_udf(_VERDICT)
        def predict_udf(bits: pa.Array, n_bytes: pa.Array) -> pa.Array:
            return _predict_languages(
                languages,
                bits.flatten().to_numpy().reshape(-1, len(languages)),
                n_bytes.to_numpy(),
            )

        join_key = F.unhex(F.sha2(sanitize_text(text_column), 256))
        temp_col = get_unique_column_name(docs, "language")
        texts = docs.select(
            join_key.alias("key"), sanitize_text(text_column).alias("text")
        )
        grams = _count_ngrams(
            texts.selectExpr("'' AS lang", "text"), self.order
        ).selectExpr("gram", "n AS uses")
        ngram_scores = materialize(
            ppm_joins.score_ngrams(grams, self.counts, self.order)
        )
        lengths = ppm_joins.code_lengths(
            texts, ngram_scores, self.order, len(languages), self.shipped_nodes
        )
        predictions = materialize(
            lengths.select("key", predict_udf("bits", "n_bytes").alias("verdict"))
        )
        return expand_struct(
            join_lookup(docs, join_key, predictions, temp_col),
            F.col(temp_col)["verdict"],
        ).drop(temp_col)


def _count_batch_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[pa.Table]:
    for language in batch["lang"].unique():
        for texts in iter_text_chunks(
            batch["text"].filter(pc.equal(batch["lang"], language))
        ):
            stream, _ = ppm.to_byte_stream(texts, order)
            for start in range(0, len(stream), PIECE_BYTES):
                grams, counts = np.unique(
                    ppm.extract_ngrams(stream, order, start, start + PIECE_BYTES),
                    return_counts=True,
                )
                table = pa.table(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams.astype(np.int64),
                        "n": counts,
                    }
                )
                yield table.filter(grams & 0xFF != ppm.START_BYTE)


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "n"})


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``n``) of each full-order ``gram`` in ``text``, per ``lang``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            buffer.extend(_count_batch_ngrams(batch, order))
            if sum(map(len, buffer)) > _COUNTS_HELD:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _COUNTS_HELD // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    return (
        texts.mapInArrow(count_partition, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def count_contexts(
    docs: DataFrame,
    order: int = ORDER,
    label_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Count the occurrences (``n``) of each ``gram`` across all rows, per ``lang`` and context length (``depth``)."""
    if not 1 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {ppm.MAX_ORDER}")
    labelled = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    suffixes = _count_ngrams(labelled.filter("lang IS NOT NULL"), order).select(
        "lang", ppm_joins.explode_suffixes(order), "n"
    )
    return suffixes.groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n"))


def train_language_model(
    docs: DataFrame,
    order: int = ORDER,
    shipped_nodes: int = SHIPPED_NODES,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel | DistributedLanguageModel:
    """Train one static context tree per language on the full text of all labelled documents.

    Rows with a null label or empty text are ignored, and duplicate rows are each counted. Counts are never pruned: if
    the trees exceed ``shipped_nodes`` nodes in total, they stay in a DataFrame and texts are scored with joins.
    """
    counts = materialize(count_contexts(docs, order, label_column, text_column))
    tree_sizes = dict(counts.groupBy("lang").count().collect())
    if sum(tree_sizes.values()) > shipped_nodes:
        return DistributedLanguageModel(
            order, sorted(tree_sizes), counts, shipped_nodes
        )
    nodes, trees = counts.toArrow(), {}
    for language in sorted(tree_sizes):
        lang_nodes = nodes.filter(pc.equal(nodes["lang"], language))
        trees[language] = ppm.ContextTree(
            order, *(lang_nodes[name].to_numpy() for name in ("depth", "gram", "n"))
        )
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame,
    model: LanguageModel | DistributedLanguageModel,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``bits_per_byte``, computed on the untruncated text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty. Ties go to
    the language that sorts first. Duplicate rows get the same prediction, and empty input gives an empty result.
    Existing columns with those three names are overwritten, and all others pass through.
    """
    return model.identify(docs, text_column)
