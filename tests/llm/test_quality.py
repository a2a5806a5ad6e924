import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import quantile_sketch
from skyledger.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    fit_thresholds,
    sketch_signals,
    add_quality_signals,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_signals(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_code_like_text(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", "& ")


def test_signals_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "b ",
        "A ",
        "ü\n",
        "a\n",
        "\n",
        "#",
        "<>",
        "\t",
        "\r\n",
        "🛫 ",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(120)] + [
        row[1] for row in EDGE_CASE_ROWS
    ]
    actual = collect_sorted_rows(
        add_quality_signals(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        *SIGNALS,
    )
    assert actual == [
        (doc_id, *compute_expected_signals(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    typical_rows = [
        (doc_id, generate_text(doc_id, 80), "aa", "news") for doc_id in range(200)
    ]
    typical_rows += [
        (doc_id, generate_code_like_text(doc_id), "aa", "code")
        for doc_id in range(200, 260)
    ]
    outlier_rows = [
        (-1, generate_code_like_text(1), "aa", "news"),
        (-2, generate_code_like_text(2), "aa", "tiny"),
        (-3, generate_text(3, 80).upper(), "aa", "news"),
    ]
    evaluated_df = evaluate_quality(
        make_documents_df(spark, typical_rows + outlier_rows)
    )
    assert collect_sorted_rows(
        evaluated_df.filter("NOT kept"), "doc_id", "base_failed", "broken_rules"
    ) == [
        (-3, False, ["capitals"]),
        (-2, False, ["symbols"]),
        (-1, False, ["symbols"]),
    ]


def test_base_rules_at_boundary_values(spark):
    half_repeated = "a " * 30 + generate_text(1, 30)
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        f"a {half_repeated}",
    ]
    evaluated_df = evaluate_quality(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(evaluated_df, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    df = spark.range(1, 5001).selectExpr(
        "id % 7 AS part", "0 AS whole", "IF(id % 10 = 0, 0, pow(id, 1.5)) AS value"
    )
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["whole", "part"], "value"), ["whole"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.build_sketches(df, ["whole"], "value")
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    exact = np.quantile(
        collect_sorted_rows(df, "value"),
        list(probabilities.values()),
        method="inverted_cdf",
    )
    (estimates,) = collect_sorted_rows(
        quantile_sketch.quantiles(merged_df, ["whole"], probabilities), *probabilities
    )
    assert estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR, abs=1e-8
    )


def test_evaluates_every_edge_case_row(spark):
    evaluated_df = evaluate_quality(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert (
        evaluated_df.count() == len(EDGE_CASE_ROWS)
        and evaluated_df.filter("kept IS NULL OR base_failed IS NULL").isEmpty()
    )
    assert collect_sorted_rows(evaluated_df.filter("kept"), "doc_id") == [
        (None,),
        (None,),
        (1,),
        (1,),
        (1,),
        (8,),
    ]
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_filter_returns_passing_rows_unchanged(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    filtered_df = filter_by_quality(
        docs_df, fit_thresholds(sketch_signals(add_quality_signals(docs_df)))
    )
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == 6
        and filtered_df.filter(F.length("text") < 100).isEmpty()
    )
    assert_clashing_columns_preserved(filtered_df)
