"""Tests for toxicity scoring, using synthetic sentences with injected insults."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from skyledger.llm.toxicity import (
    sample_labelled_documents,
    score_toxicity,
    train_toxicity_model,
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

INSULTS = ("idiot", "stupid", "worthless", "pathetic", "moron")
LABELLED_TEXT_SCHEMA = pa.schema({"text": pa.string(), "toxic": pa.int32()})
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def generate_sentence(seed: object, insult: str = "") -> str:
    return f"{generate_text(seed, random.Random(str(seed)).randint(2, 30))} {insult} {generate_text((seed, 1), 4)}."


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [(generate_sentence(i, INSULTS[i % 5]), 1) for i in range(100)]
    clean_rows = [(generate_sentence(i), 0) for i in range(100, 600)]
    return train_toxicity_model(
        make_df(
            spark,
            [*toxic_rows, *clean_rows, *clean_rows[:9], (None, 0), ("idiot", None)],
            LABELLED_TEXT_SCHEMA,
        )
    )


def collect_predictions(spark, model, texts: list[str]) -> list[int]:
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [
        prediction
        for _, prediction in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ]


def test_kernel_sums_over_common_subsequences():
    kernel = SubsequenceKernel()
    words = np.array(["a", "idiot", "idxiot", "banana", "ananas", "größe"], object)

    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights, sum_of_squares = f" {word} ", Counter(), 0
        for length in kernel.lengths:
            for indices in combinations(range(len(padded)), length):
                if (gap := indices[-1] - indices[0] + 1 - length) <= kernel.max_gap:
                    weights["".join(padded[index] for index in indices)] += (
                        kernel.decay**gap
                    )
                    sum_of_squares += kernel.decay ** (2 * gap)
        return Counter(
            {
                subsequence: weight / sum_of_squares**0.5
                for subsequence, weight in weights.items()
            }
        )

    features = list(map(compute_subsequence_weights, words))
    expected = [
        [
            sum(weight * b[subsequence] for subsequence, weight in a.items())
            for b in features
        ]
        for a in features
    ]
    assert np.allclose(Landmarks(kernel, words).similarities(words), expected)


def test_svm_is_exact_when_all_words_are_landmarks():
    words = np.array([*INSULTS, *set(generate_text(1, 30).split())], object)
    signs = np.ones(5)
    signs = np.append(signs, -np.ones(len(words) - 5))
    landmarks = Landmarks(SubsequenceKernel(), words)
    margins = fit_svm(landmarks, words, signs > 0, np.full(len(words), 2.0)).margins(
        words
    )
    dual_coefs = 2.0 * signs * np.maximum(0, 1 - signs * margins)
    assert np.allclose(
        (landmarks.similarities(words) + 1) @ dual_coefs, margins, atol=1e-3
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "mo\u200bron",
        "stuupid",
        "worthlss",
        "pathxetic",
        "wor7thless",
    ]
    texts = [generate_sentence(f"new {word}", word) for word in (*INSULTS, *obfuscated)]
    assert collect_predictions(spark, model, texts) == [1] * len(texts)
    assert (
        collect_predictions(
            spark, model, [generate_sentence(f"new {i}") for i in range(200)]
        )
        == [0] * 200
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 100_000)
    assert collect_predictions(
        spark, model, [long_text, f"{long_text} worthless moron"]
    ) == [0, 1]


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_toxicity(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    assert scored_df.filter("score BETWEEN 0 AND 0.3 AND predicted = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        collect_sorted_rows(
            scored_df.filter("doc_id IN (5, 6, 7)"), "score", "worst_word"
        )
        == [(0.0, None)] * 3
    )
    assert_clashing_columns_preserved(scored_df, "score")
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("only clean text", 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, rows):
    assert collect_predictions(
        spark,
        train_toxicity_model(make_df(spark, rows, LABELLED_TEXT_SCHEMA)),
        ["idiot", ""],
    ) == [0, 0]


def test_sampling_respects_limit_and_resolves_labels(spark):
    docs_df = make_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(30)])
    labels_df = make_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (99, 1)], LABEL_SCHEMA
    )
    assert collect_sorted_rows(sample_labelled_documents(docs_df, labels_df)) == [
        ("1", True),
        ("2", False),
    ]
    assert sample_labelled_documents(docs_df, labels_df, max_labelled=1).count() == 1
