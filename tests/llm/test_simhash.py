import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import golay
from skyledger.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    generate_blocking_keys,
    link_fingerprints,
    cluster_near_duplicates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents_df,
    make_df,
    generate_text,
    with_clashing_columns,
)

BIT_MASKS = [-(1 << 63), *(1 << position for position in range(63))]


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_equivalence_classes(values, edges) -> set[frozenset]:
    classes = {value: frozenset([value]) for value in values}
    for a, b in edges:
        classes.update(dict.fromkeys(merged := classes[a] | classes[b], merged))
    return set(classes.values())


def test_fingerprint_is_bitwise_majority_of_spark_xxhash64_values(spark):
    cases = {
        "A b\tc  D\na b c": ["a b c", "b c d", "c d a", "d a b", "a b c"],
        "a b c d": ["a b c", "b c d"],
        " Éa\u00a0B\x0bz ": ["Éa\u00a0b z"],
    }
    for text, shingles in cases.items():
        hashes = (
            spark.range(1)
            .select(*(F.xxhash64(F.lit(shingle)) for shingle in shingles))
            .first()
        )
        expected = sum(
            bit
            for bit in BIT_MASKS
            if 2 * sum(bool(value & bit) for value in hashes) > len(hashes)
        )
        assert compute_fingerprint(text.encode()) == expected
    assert compute_fingerprint(b" \n") == 0


def test_list_decoding_finds_exactly_the_codewords_within_four_bits():
    message_bits = np.arange(1 << 12) << 11
    codewords = message_bits | golay.compute_syndromes(message_bits)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(1).integers(0, 1 << 23, 500)
    for word, candidates in zip(words, golay.find_nearby_codewords(words), strict=True):
        distances = np.bitwise_count(codewords ^ word)
        assert candidates[0] == distances.argmin() and set(candidates) == set(
            np.flatnonzero(distances <= 4)
        )


@pytest.mark.parametrize("max_distance", [2, 3])
def test_fingerprints_within_max_distance_share_a_blocking_key(max_distance):
    flip_masks = np.array(
        [
            sum(bits)
            for size in range(max_distance + 1)
            for bits in combinations(BIT_MASKS, size)
        ]
    )
    for fingerprint in np.random.default_rng(2).integers(-(2**63), 2**63, 5):
        key_matches = [
            (keys == keys[0, 0]).any(axis=1)
            for keys in generate_blocking_keys(fingerprint ^ flip_masks, max_distance)
        ]
        assert np.any(key_matches, axis=0).all()


@pytest.mark.parametrize(
    ("max_distance", "crowded_from"), [(1, 3), (2, 3), (2, 1000), (3, 20)]
)
def test_connected_components_match_brute_force(
    spark, many_tasks, max_distance, crowded_from
):
    rng = random.Random(4)
    centres = [0, -1, *(rng.getrandbits(63) for _ in range(20))]
    centres += centres[:2] * 9
    fingerprints = {
        rng.choice(centres) ^ sum(rng.sample(BIT_MASKS, rng.randint(0, 4)))
        for _ in range(600)
    }
    fingerprints_df = make_df(
        spark, zip(fingerprints), pa.schema({"fingerprint": pa.int64()})
    )
    edges = collect_sorted_rows(
        link_fingerprints(fingerprints_df, max_distance, crowded_from)
    )
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_equivalence_classes(fingerprints, edges) == find_equivalence_classes(
        fingerprints, similar_pairs
    )


def test_clustering_and_deduplication_match_brute_force(spark):
    texts = [
        f"{generate_text(doc_id % 12, 900)} {generate_text(doc_id, doc_id % 5)}"
        for doc_id in range(90)
    ]
    fingerprints = [compute_fingerprint(text.encode()) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = sorted(
        (doc_id, min(component))
        for component in find_equivalence_classes(range(90), similar_pairs)
        for doc_id in component
    )
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    docs_df = make_documents_df(spark, enumerate(texts))
    assert (
        collect_sorted_rows(cluster_near_duplicates(docs_df), "doc_id", "component_id")
        == expected
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == sorted(
        {(component_id,) for _, component_id in expected}
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    clusters_df = cluster_near_duplicates(docs_df)
    assert clusters_df.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(clusters_df.filter("NOT doc_id <=> component_id")) == [
        (None, 0, 5),
        (6, 0, 5),
        (7, 0, 5),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -10,
        1,
        1,
        5,
        8,
        9,
        2**63 - 1,
    ]
    assert_clashing_columns_preserved(deduplicated_df)
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
