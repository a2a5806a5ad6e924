"""Substring deduplication by line or paragraph hashing.

Normalised units are grouped by digest across the corpus. The first occurrence of each is kept, and later ones are
removed from their texts. The same shuffle includes a few anchors per text. When an anchor is duplicated, the passages
around it are deduplicated in a second pass, which finds every quotation that does not align with line boundaries.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    document_key,
    join_lookup,
    sanitize_text,
    get_unique_column_name,
    expand_struct,
)
from skyledger.llm.text_units import WordRanges, DedupUnits, remove_word_ranges
from skyledger.sources.scratch import materialize

# Number of occurrences a task buffers for local deduplication before the shuffle.
_LOCAL_DEDUP_BUFFER_SIZE = 500_000

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)

# Maps a batch of documents to their keys and, per document, the ranges to deduplicate and optionally the anchors.
Segmenter = Callable[
    [pa.RecordBatch], tuple[pa.Array, Iterable[tuple[WordRanges, ...]]]
]


def _lists_to_numpy(lists: pa.Array) -> np.ndarray:
    return lists.to_numpy(zero_copy_only=False)


def _mark_local_duplicates(
    keys: pa.Array, buffered_ranges: list[tuple[int, bool, WordRanges]]
) -> pa.RecordBatch:
    """Return one row per occurrence, with ``settled`` set if this buffer alone proves that it is a duplicate."""
    doc_indices, anchor_flags, ranges = zip(*buffered_ranges, strict=True)
    sizes = [len(part.digest) for part in ranges]
    digest, start, end = map(np.concatenate, zip(*ranges, strict=True))
    doc_index = np.repeat(doc_indices, sizes)
    is_anchor = np.repeat(anchor_flags, sizes)

    key_tuples = list(
        zip(*(field.to_pylist() for field in keys.flatten()), strict=True)
    )
    key_ranks = {key: rank for rank, key in enumerate(sorted(set(key_tuples)))}
    position = np.array([key_ranks[key] for key in key_tuples])[doc_index] << 32 | start

    order = np.lexsort((position, digest))
    is_first = np.diff(digest[order], prepend=~digest[order[:1]]) != 0
    # Duplicate input rows produce identical occurrences, so keep only one.
    is_distinct = is_first | (np.diff(position[order], prepend=-1) != 0)
    order = order[is_distinct]
    is_first = is_first[is_distinct]
    first_index = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    is_duplicate = (
        position[order] - position[order[first_index]] >= (end - start)[order]
    )
    # Two occurrences of an anchor must reach its digest group, so that the first is also detected as shared.
    is_known_duplicate = np.where(
        is_anchor[order], np.arange(len(order)) - first_index >= 2, is_duplicate
    )
    return pa.record_batch(
        {
            **dict(
                zip(keys.type.names, keys.take(doc_index[order]).flatten(), strict=True)
            ),
            "digest": digest[order].view(np.int64),
            "start": start[order].astype(np.int32),
            "words": (end - start)[order].astype(np.int32),
            "is_anchor": is_anchor[order],
            "settled": is_known_duplicate,
        }
    )


def _find_duplicate_ranges(
    docs: DataFrame, id_type: str, segmenter: Segmenter
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of duplicate ranges and the shared ``anchors`` for each document ``key``.

    To avoid skew on frequent digests, each task sends only the earliest occurrences to the digest's window partition.
    The rest are already known to be duplicates and are salted to distribute them evenly.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, buffered_ranges, buffer_size = [], [], 0
        for batch in batches:
            batch_keys, batch_ranges = segmenter(batch)
            for doc_index, doc_ranges in enumerate(batch_ranges, sum(map(len, keys))):
                buffered_ranges.extend(
                    (doc_index, bool(kind), ranges)
                    for kind, ranges in enumerate(doc_ranges)
                )
                buffer_size += 10 + sum(len(ranges.digest) for ranges in doc_ranges)
            keys.append(pa.concat_arrays([batch_keys]))
            if buffer_size >= _LOCAL_DEDUP_BUFFER_SIZE:
                yield _mark_local_duplicates(pa.concat_arrays(keys), buffered_ranges)
                keys, buffered_ranges, buffer_size = [], [], 0
        if buffered_ranges:
            yield _mark_local_duplicates(pa.concat_arrays(keys), buffered_ranges)

    key_fields = ("anonymous", "id", "content")
    occurrence_schema = (
        "digest long, start int, words int, is_anchor boolean, settled boolean"
    )
    rows = docs.mapInArrow(
        extract_occurrences,
        f"anonymous boolean, id {id_type}, content long, {occurrence_schema}",
    )
    rows = rows.withColumn(
        "digest", F.when(rows.settled, F.xxhash64(*rows.columns)).otherwise(rows.digest)
    )

    end = rows.start + rows.words
    window = Window.partitionBy("digest").orderBy(*key_fields, "start")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_first_doc = rows.id.eqNullSafe(F.first("id").over(window)) & (
        rows.content == F.first("content").over(window)
    )
    # Keep a passage that overlaps its own first occurrence, since removing it would delete part of that occurrence.
    is_duplicate = ~in_first_doc | (rows.start >= F.first(end).over(window))
    should_collect = rows.settled | F.when(
        rows.is_anchor, F.count("*").over(window) > 1
    ).otherwise(is_duplicate)
    by_doc = (
        rows.withColumn("wanted", should_collect)
        .filter("wanted")
        .groupBy(F.struct(*key_fields).alias("key"))
    )
    return by_doc.agg(
        F.collect_list(F.when(~rows.is_anchor, rows.start)).alias("starts"),
        F.collect_list(F.when(~rows.is_anchor, end)).alias("ends"),
        F.collect_list(F.when(rows.is_anchor, rows.start)).alias("anchors"),
    )


def _remove_ranges(text: Column, starts: Column, ends: Column) -> Column:
    @F.arrow_udf(f"text string, spans {_SPANS_SCHEMA}")
    def remove_ranges_udf(
        texts: pa.Array, all_starts: pa.Array, all_ends: pa.Array
    ) -> pa.Array:
        rows = zip(
            texts.to_pylist(),
            _lists_to_numpy(all_starts),
            _lists_to_numpy(all_ends),
            strict=True,
        )
        return pa.array(
            [
                (None, []) if row[0] is None else remove_word_ranges(*row)
                for row in rows
            ],
            _REMOVAL_ARROW_TYPE,
        )

    return remove_ranges_udf(F.when(F.size(starts) > 0, text), starts, ends)


def remove_duplicate_spans(
    docs: DataFrame,
    units: DedupUnits = DedupUnits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all rows with duplicate units removed from the text, adding ``removed_spans`` and ``removed_chars``.

    A unit is a duplicate if it occurs in a document with a smaller id, or earlier in the same document. To change
    this priority, pass a rank as ``id_column``. Spans are half-open code point ranges of the original text. Null ids
    sort last, and ties are broken by a hash of the text. Rows with the same id and text are treated as one document
    and get the same result. Null and empty texts are unchanged, texts are compared in full regardless of length, and
    a fully duplicated text becomes empty.
    """
    # Every digest is shuffled with its document key. If ids are unique, a constant can replace the text hash.
    ids_are_unique = (
        docs.select(F.col(id_column).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    key = document_key(id_column, F.lit(0) if ids_are_unique else text_column)
    texts = docs.select(key.alias("key"), sanitize_text(text_column).alias("text"))
    id_type = texts.schema["key"].dataType["id"].dataType.simpleString()
    match_column = get_unique_column_name(docs, "found")
    sanitized_column = get_unique_column_name(docs, "text")

    def extract_parts_and_anchors(batch: pa.RecordBatch):
        return batch["key"], map(units.parts_and_anchors, batch["text"].to_pylist())

    def extract_passages(batch: pa.RecordBatch):
        matches = batch["row"].field(match_column)
        candidate_texts = batch["row"].field(sanitized_column).to_pylist()
        match_offsets = (
            _lists_to_numpy(matches.field(name))
            for name in ("anchors", "starts", "ends")
        )
        return matches.field("key"), zip(
            map(units.passages, candidate_texts, *match_offsets)
        )

    duplicates = materialize(
        _find_duplicate_ranges(texts, id_type, extract_parts_and_anchors)
    )
    if units.passage_words is not None:
        # Use the same columns as the final join, so that Spark reuses one shuffle of the documents for both.
        candidates = join_lookup(docs, key, duplicates, match_column).filter(
            F.size(F.col(match_column)["anchors"]) > 0
        )
        candidates = candidates.withColumn(
            sanitized_column, sanitize_text(text_column)
        ).drop(text_column)
        combined = duplicates.unionByName(
            _find_duplicate_ranges(
                candidates.select(F.struct("*").alias("row")), id_type, extract_passages
            )
        )
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name) for name in ("starts", "ends")
        )
        duplicates = combined.filter("size(starts) > 0").groupBy("key").agg(*agg_exprs)

    deduplicated = _remove_ranges(
        sanitize_text(text_column),
        F.col(match_column)["starts"],
        F.col(match_column)["ends"],
    )
    result = expand_struct(
        join_lookup(docs, key, duplicates, match_column),
        F.struct(deduplicated.alias(match_column)),
    )
    spans = F.col(match_column)["spans"]
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    text = F.coalesce(F.col(match_column)["text"], text_column)
    return result.withColumns(
        {text_column: text, "removed_spans": spans, "removed_chars": n_removed}
    ).drop(match_column)
