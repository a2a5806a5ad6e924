import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.batches import flatten_to_bytes
from skyledger.llm.bpe import (
    ByteBpe,
    FragmentEncoder,
    decode_token_ids,
    encode,
    encode_and_decode,
)
from skyledger.llm.settings import TOKENIZER_FILE
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents_df,
    with_clashing_columns,
)

EDGE_CASE_STRINGS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
    ),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "'S",
        "s",
        "t",
        "qz",
        "xj",
        "the",
        "A",
        "1",
        "20",
        "٣",
        "#",
        "$",
        ".",
        "!",
        "-",
    ),
    *(
        "é",
        "è",
        "à",
        "ß",
        "e\u0301",
        "漢",
        "🛫",
        "<|endoftext|>",
        "<|",
        "endoftext",
        "|>",
    ),
]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_json(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()
    )


@pytest.fixture(scope="module")
def library(bpe) -> Tokenizer:
    return Tokenizer.from_str(bpe.definition)


@pytest.fixture(scope="module")
def encoder(bpe) -> FragmentEncoder:
    return FragmentEncoder(bpe)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=2), max_size=30
        ).map("".join),
        min_size=1,
    )
)
def test_fragment_encoding_matches_full_text_encoding(bpe, encoder, library, texts):
    ids = encoder(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe.decode(ids).to_pylist() == texts


def test_splits_between_bytes_that_never_merge(bpe):
    data, _ = flatten_to_bytes(pa.array(["the cat, qz"]))
    assert bpe.cuts(data).tolist() == [3, 7, 8, 10]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(bpe, library):
    id_lists = [[], [127], [8582, 249], [50256, 64, 60_000], list(range(256))]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    batch = pa.array([*id_lists, None, [None, -1, 64]], pa.list_(pa.int32()))
    assert bpe.decode(batch).to_pylist() == [*expected, "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_json(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )


def test_round_trips_edge_case_rows(spark, bpe, library):
    encoded_df = encode(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), bpe
    )
    rows = collect_sorted_rows(
        encoded_df.select(
            "text", "token_ids", "n_tokens", decode_token_ids("token_ids", bpe)
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, n_tokens, decoded_text in rows:
        assert (ids, n_tokens, decoded_text) == (
            library.encode(text or "").ids,
            len(ids),
            text or "",
        )
    assert_clashing_columns_preserved(encoded_df, "token_ids", "n_tokens")
    round_trip_df = encode_and_decode(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), bpe
    )
    assert (
        collect_sorted_rows(
            round_trip_df, "text", "token_ids", "n_tokens", "decoded_text"
        )
        == rows
    )
    assert (
        encode(make_documents_df(spark, []), bpe).isEmpty()
        and encode_and_decode(make_documents_df(spark, []), bpe).isEmpty()
    )
