"""Near-duplicate detection by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint is split into three segments. If two fingerprints differ in at most two bits, then some segment is equal
and the next one differs in at most one bit; at three bits, some two segments differ in at most one bit each. A segment
that may differ is replaced by Golay codewords: the nearest one for indexing, and all nearby ones for probing. Every
near-duplicate pair therefore shares a blocking key, and is then verified by its exact Hamming distance.

Exact duplicates share a fingerprint and are searched once. Only fingerprints and ids are shuffled during the search.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm import golay
from skyledger.llm.batches import map_texts
from skyledger.llm.frames import document_key, join_lookup, get_unique_column_name
from skyledger.operators.graph import connected_components
from skyledger.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Buckets that index more distinct fingerprints than this are resolved without pairwise comparison.
HOT_BUCKET_THRESHOLD = 128

_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lower-cased. A text shorter than one shingle is hashed whole, and one without words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint_texts(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text_column, lambda: fingerprint_batch, "long")


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a matrix of blocking keys for each segment pair, with one row per fingerprint.

    The first key in a row is used for indexing, and all of its keys are used for probing.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [golay.find_nearby_codewords(segment) for segment in segments]
    for pair_index, segment in enumerate(segments):
        leading = (
            segment[:, None] if max_distance < len(segments) else codewords[pair_index]
        )
        trailing = codewords[(pair_index + 1) % len(segments)]
        keys = (
            pair_index << golay.WORD_BITS | leading[:, :, None]
        ) << golay.INDEX_BITS | trailing[:, None, :]
        yield keys.reshape(len(fingerprints), leading.shape[1] * trailing.shape[1])


def _explode_blocking_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for keys in generate_blocking_keys(values, max_distance):
                sorted_keys = np.sort(keys, axis=1)
                row, column = np.nonzero(np.diff(sorted_keys, axis=1, prepend=-1))
                key = sorted_keys[row, column]
                yield pa.record_batch(
                    {
                        "fingerprint": values[row],
                        "key": key,
                        "filed": key == keys[row, 0],
                    }
                )

    return fingerprints.select("fingerprint").mapInArrow(
        explode_batches, "fingerprint long, key long, filed boolean"
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give a dense cluster the same connectivity as all its near-duplicate pairs, in linear time.

    Two near-duplicate fingerprints reach a common midpoint by each flipping half of the bits in which they differ.
    All fingerprints that reach a midpoint are linked to one hub, and their count is bounded by the number of flip masks.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    bits = [-(1 << 63), *(1 << position for position in range(63))]
    flip_masks = [
        sum(subset)
        for weight in range(outer_radius + 1)
        for subset in combinations(bits, weight)
    ]
    exploded = fingerprints.withColumn(
        "flip", F.explode(F.from_json(F.lit(str(flip_masks)), "array<long>"))
    )
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hub = F.min(F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))).over(
        midpoint_window
    )
    return exploded.select(F.col("fingerprint").alias("a"), hub.alias("b")).filter(
        "a != b"
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return enough near-duplicate edges (``a``, ``b``) to connect all fingerprint pairs within ``max_distance``.

    The input's ``fingerprint`` column must contain distinct values.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(
            "three segments find all pairs only up to a distance of 3 bits"
        )
    keyed = materialize(_explode_blocking_keys(fingerprints, max_distance))
    hot_keys = materialize(
        keyed.filter("filed")
        .groupBy("key")
        .count()
        .filter(F.col("count") > hot_bucket_threshold)
    )
    indexed = materialize(
        keyed.filter("filed")
        .join(hot_keys, "key", "left_anti")
        .selectExpr("key", "fingerprint AS b")
    )
    candidates = keyed.selectExpr("key", "fingerprint AS a").join(indexed, "key")
    verified = candidates.filter(
        f"a > b AND bit_count(a ^ b) <= {max_distance}"
    ).select("a", "b")
    if hot_keys.isEmpty():
        return verified
    hot_fingerprints = (
        keyed.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
    )
    return verified.union(_link_via_midpoints(hot_fingerprints, max_distance))


def _assign_clusters(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's document ``key`` and ``fingerprint``, with the smallest key in its cluster as ``leader``."""
    key = document_key(id_column, text_column)
    fingerprint = fingerprint_texts(text_column, shingle_words)
    rows = materialize(docs.select(key.alias("key"), fingerprint.alias("fingerprint")))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("key").alias("first")))
    components = connected_components(link_fingerprints(distinct, max_distance))
    joined = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    assignments = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    # Materializing both sides of each join lets Spark split the skewed key of a large cluster.
    representatives = materialize(
        assignments.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return rows.join(
        assignments.join(representatives, "component").select("fingerprint", "leader"),
        "fingerprint",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate cluster.

    Clusters are connected components, so matches are transitive. Null and blank texts have fingerprint 0 and are
    clustered like any other text. All rows are returned, including those with null or duplicate ids. Sharing an id
    does not link rows, and ``component_id`` is null only if all ids in the cluster are null.
    """
    clusters = _assign_clusters(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return clusters.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row, the one with the smallest id, per cluster of ``cluster_near_duplicates``.

    Null ids sort last. Rows with the same id are ranked by a hash of their text, and then by their other columns.
    """
    clusters = _assign_clusters(
        docs, shingle_words, max_distance, id_column, text_column
    )
    representatives = materialize(
        clusters.filter("key = leader").groupBy("key").count()
    )
    match_column = get_unique_column_name(docs, "leader")
    rank_column = get_unique_column_name(docs, "rank")
    joined = join_lookup(
        docs, document_key(id_column, text_column), representatives, match_column
    )
    unique_docs = joined.filter(F.col(match_column)["count"] == 1).drop(match_column)
    if representatives.filter("count > 1").isEmpty():
        return unique_docs
    # Rank only rows that share both id and text, which avoids a second shuffle for all other rows.
    tied = joined.filter(F.col(match_column)["count"] > 1).withColumn(
        rank_column, F.xxhash64(F.to_json(F.struct("*")))
    )
    tied = tied.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(match_column).orderBy(rank_column)),
    )
    return unique_docs.union(
        tied.filter(F.col(rank_column) == 1).drop(match_column, rank_column)
    )
