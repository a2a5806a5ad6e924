import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import language
from skyledger.llm.language import (
    MIN_SCORE,
    ORDER,
    DistributedLanguageModel,
    identify_language,
    train_language_model,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 60, lang), lang)
    for doc_id in range(20)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(
            spark, [*TRAINING_ROWS, (0, "unlabelled", None), (0, None, "zz")]
        )
    )


def iter_byte_contexts(text: str):
    data = b"\xff" * ORDER + re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())
    for position in range(ORDER, len(data)):
        yield [
            data[position - depth : position] for depth in range(ORDER, -1, -1)
        ], data[position]


def compute_expected_bits(text: str, lang: str) -> float:
    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        pair
        for _, training_text, label in TRAINING_ROWS
        if label == lang
        for pair in iter_byte_contexts(training_text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("piece_bytes", [16, 1 << 20])
def test_code_lengths_match_bytewise_reference_coder(model, monkeypatch, piece_bytes):
    monkeypatch.setattr(language, "PIECE_BYTES", piece_bytes)
    texts = [
        generate_text("new", 40, "aa"),
        "",
        "Ta, 12  RE!",
        generate_text("new", 9, "bb") + " 漢字 " + generate_text("new", 9, "cc"),
        "x",
    ]
    bits, _ = model.code_lengths(pa.array(texts))
    assert list(model.trees) == list(SYLLABLES)
    assert np.allclose(
        bits,
        [[compute_expected_bits(text, lang) for lang in SYLLABLES] for text in texts],
    )


@pytest.mark.parametrize(("order", "shipped_nodes"), [(3, 100_000), (5, 600)])
def test_identifies_language_of_unseen_texts(spark, order, shipped_nodes):
    trained_model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS), order, shipped_nodes
    )
    rows = [
        (0, generate_text(-size, size, lang).upper(), lang)
        for size in range(3, 40)
        for lang in SYLLABLES
    ]
    unseen_df = make_documents_df(spark, rows)
    assert (
        identify_language(unseen_df, trained_model)
        .filter("lang_pred != lang OR score < 0.99")
        .isEmpty()
    )


@pytest.mark.parametrize("shipped_nodes", [0, 900])
def test_distributed_model_matches_in_memory_predictions(spark, model, shipped_nodes):
    distributed_model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS), shipped_nodes=shipped_nodes
    )
    assert isinstance(distributed_model, DistributedLanguageModel)
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (11, "12 + 🛫"), (12, "ta 漢字 sch"), (13, "e")]
        )
    )
    predictions_df = identify_language(docs_df, distributed_model)
    assert_tables_equal(
        predictions_df.toArrow(), identify_language(docs_df, model).toArrow()
    )
    assert_clashing_columns_preserved(predictions_df, "lang_pred", "score")


def test_distributed_model_handles_empty_input(spark, model):
    distributed_model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS), shipped_nodes=30
    )
    empty_df = make_documents_df(spark, [])
    predictions_df = identify_language(empty_df, distributed_model)
    assert (
        predictions_df.isEmpty()
        and predictions_df.dtypes == identify_language(empty_df, model).dtypes
    )


def test_prediction_uses_full_text_and_unknown_scripts_score_low(model):
    texts = [
        f"{generate_text(1, 2000, 'aa')} {generate_text(1, 9000, 'bb')}",
        "これは別の言語です" * 5,
    ]
    mixed, unknown = model.predict(pa.array(texts)).to_pylist()
    assert (
        mixed["lang_pred"] == "bb"
        and unknown["lang_pred"] in SYLLABLES
        and unknown["score"] < MIN_SCORE
    )


@pytest.mark.parametrize("shipped_nodes", [100, 100_000])
def test_breaks_language_ties_alphabetically(spark, shipped_nodes):
    docs_df = make_documents_df(
        spark, [(1, generate_text(1, 99), "zz"), (2, generate_text(1, 99), "yy")]
    )
    predictions_df = identify_language(
        docs_df, train_language_model(docs_df, shipped_nodes=shipped_nodes)
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2
    )


def test_handles_edge_case_rows(spark, model):
    predictions_df = identify_language(
        with_clashing_columns(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (11, "12 + 🛫")])
        ),
        model,
    )
    assert (
        predictions_df.filter("score BETWEEN 0 AND 1").count()
        == len(EDGE_CASE_ROWS) + 1
    )
    undetermined = collect_sorted_rows(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == [(doc_id, 0.0) for doc_id in (None, 5, 6, 7, 11)]
    assert_clashing_columns_preserved(predictions_df, "lang_pred", "score")
    empty_model = train_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_language(make_documents_df(spark, [(1, "text")]), empty_model),
        "lang_pred",
    ) == [("und",)]
