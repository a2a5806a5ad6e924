import random
import re
import string

import pytest

from skyledger.llm.repeats import remove_duplicate_spans
from skyledger.llm.text_units import PARAGRAPHS, DedupUnits
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


def compute_expected_deduplicated_words(
    texts: list[str], units: DedupUnits
) -> list[list[str]]:
    """Deduplicate lines and passages in one sequential scan and return the remaining words of each text."""
    seen_lines = set()
    seen_passages = {}
    remaining_words = []
    for doc_id, text in enumerate(texts):
        words, removed_positions = [], set()
        for line in text.split("\n"):
            line_words = tuple(
                word.casefold().strip(string.punctuation) for word in line.split()
            )
            if len(line_words) >= units.min_words and line_words in seen_lines:
                removed_positions.update(
                    range(len(words), len(words) + len(line_words))
                )
            seen_lines.add(line_words)
            words += line_words
        duplicate_line_positions = set(removed_positions)
        for start in range(len(words) - units.passage_words + 1):
            positions = range(start, start + units.passage_words)
            if not duplicate_line_positions.issuperset(positions):
                passage = tuple(words[start : positions.stop])
                first_doc_id, first_end = seen_passages.setdefault(
                    passage, (doc_id, positions.stop)
                )
                if first_doc_id != doc_id or start >= first_end:
                    removed_positions.update(positions)
        remaining_words.append(
            [
                word
                for position, word in enumerate(text.split())
                if position not in removed_positions
            ]
        )
    return remaining_words


@pytest.mark.parametrize(
    "units", [DedupUnits(), DedupUnits(min_words=2, passage_words=7)]
)
def test_matches_sequential_reference_implementation(spark, many_tasks, units):
    rng = random.Random(3)
    shared_passages = [
        generate_text(f"shared {size}", size)
        for size in (3, 8, 19, 20, 49, 50, 51, 120)
    ] + ["ha " * 130, "a b " * 40]

    def generate_fragment() -> str:
        text = (
            rng.choice(shared_passages)
            if rng.random() < 0.5
            else generate_text(rng.random(), rng.randint(0, 60))
        )
        return rng.choice([str, str, str.upper])(text) + rng.choice(
            [" ", "\n", ".\n\n", " \r\n "]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 8)))
        for _ in range(150)
    ]
    texts += texts[:10]
    result = collect_sorted_rows(
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts)), units),
        "doc_id",
        "text",
        "removed_spans",
    )
    assert [
        text.split() for _, text, _ in result
    ] == compute_expected_deduplicated_words(texts, units)
    for doc_id, text, spans in result:
        removed_positions = {
            position for span in spans for position in range(span["start"], span["end"])
        }
        assert text == "".join(
            char
            for position, char in enumerate(texts[doc_id])
            if position not in removed_positions
        )


def test_removes_mid_line_duplicate_passages_of_at_least_50_words(spark):
    long_passage = generate_text(1, 50, "bb")
    short_passage = generate_text(2, 49)
    texts = [
        f"a {long_passage} b {short_passage} c",
        f"🛫 d {long_passage} e {short_passage} f",
    ]
    result = collect_sorted_rows(
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
        "removed_spans",
    )
    assert result == [
        (0, texts[0], []),
        (1, f"🛫 d e {short_passage} f", [{"start": 4, "end": 5 + len(long_passage)}]),
    ]


def test_keeps_only_first_occurrence_of_line_regardless_of_length(spark, many_tasks):
    # The heading and the licence line are synthetic test data.
    licence = "Free to share under the Example Licence."
    first_body = generate_text(1, 12)
    second_body = generate_text(2, 12)
    texts = [
        f"Menu\n{first_body}\n{licence}",
        f"MENU:\n{licence}\n{second_body}\n\nend\nend",
        f"Menu\n{first_body}\n{licence}",
    ]
    result = collect_sorted_rows(
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert result == [(0, texts[0]), (1, f"{second_body}\n\nend"), (2, "")]


def test_punctuation_lines_match_only_identical_punctuation(spark):
    texts = ["one\n---", "two\n}\n ---", "one\n---"]
    result = collect_sorted_rows(
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert result == [(0, texts[0]), (1, "two\n}"), (2, "")]


def test_paragraph_matching_ignores_case_line_wrapping_and_punctuation(spark):
    texts = [
        "Über uns:\nwir drei\n\nend",
        "start\n \n  U\u0308BER uns wir\tdrei!\n\nwir drei",
    ]
    units = DedupUnits(PARAGRAPHS, min_words=2, passage_words=None)
    result = collect_sorted_rows(
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts)), units),
        "doc_id",
        "text",
    )
    assert result[0][1] == texts[0] and re.split(r"\s*\n\s*", result[1][1]) == [
        "start",
        "wir drei",
    ]


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, EDGE_CASE_ROWS[4][1]), (21, EDGE_CASE_ROWS[8][1])]
    result_df = remove_duplicate_spans(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert collect_sorted_rows(
        result_df.filter("removed_chars > 0"), "doc_id", "text"
    ) == [(None, ""), (21, "")]
    unchanged_df = make_documents_df(
        spark, [row for i, row in enumerate(rows[:-1]) if i != 4]
    )
    assert collect_sorted_rows(
        result_df.filter("removed_chars = 0"), *unchanged_df.columns
    ) == collect_sorted_rows(unchanged_df)
    assert_clashing_columns_preserved(result_df, "removed_spans")
    assert remove_duplicate_spans(make_documents_df(spark, [])).isEmpty()
