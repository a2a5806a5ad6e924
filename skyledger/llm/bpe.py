"""Byte-level BPE tokenization that splits text at guaranteed token boundaries and caches the encoded fragments.

If two bytes are never adjacent within any token, no merge can join them, so a text can be split between them without
changing its tokens. Such boundaries surround almost every word. The resulting fragments repeat heavily, so each task
encodes every distinct fragment once and assembles its documents from the cached results.
"""

import json
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.batches import flatten_to_bytes, map_texts
from skyledger.llm.frames import expand_struct
from skyledger.sources.filesystem import read_text

# Limits of the per-task token cache: number of fragments and characters per fragment.
MAX_CACHED_FRAGMENTS = 400_000
MAX_CACHED_FRAGMENT_LENGTH = 64

# Contraction suffixes that the byte-level pre-tokenizer treats as separate words.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_WHITE_SPACE = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    extra_code_points = count(256)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(extra_code_points)
        ): byte
        for byte in range(256)
    }


def _require_plain_byte_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "fragments are independent only under a byte-level BPE without normalizer or word marks"
        )


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer's JSON ``definition``, the bytes of each token, and a mask of byte pairs that occur within tokens."""

    definition: str
    token_bytes: pa.Array
    joinable: np.ndarray

    @classmethod
    def from_json(cls, definition: str) -> "ByteBpe":
        spec = json.loads(definition)
        _require_plain_byte_bpe(spec)
        alphabet = _byte_alphabet()
        added_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        vocab_entries = (
            (token_id, token)
            for token, token_id in spec["model"]["vocab"].items()
            if token_id not in added_tokens
        )
        tokens = {
            token_id: bytes(alphabet[char] for char in token)
            for token_id, token in vocab_entries
        } | added_tokens
        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                a << 8 | b
                for token in (*tokens.values(), *_CONTRACTIONS)
                for a, b in zip(token, token[1:])
            ]
        ] = True
        token_bytes = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        )
        return cls(definition, token_bytes, joinable)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets in UTF-8 ``data`` that are token boundaries regardless of the surrounding text.

        The pre-tokenizer uses lookahead after whitespace, and its handling of an apostrophe depends on the preceding
        text. Boundaries after whitespace, before an apostrophe or inside a multi-byte character are therefore excluded.
        """
        candidates = (
            np.flatnonzero(~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]])
            + 1
        )
        next_bytes = data[candidates]
        is_safe = (next_bytes & 0xC0 != 0x80) & (next_bytes != ord("'"))
        previous_bytes = np.zeros(len(candidates), np.int32)
        for width in (1, 2, 3):
            previous_bytes |= data[np.maximum(candidates - width, 0)].astype(
                np.int32
            ) << 8 * (width - 1)
            whitespace_codes = [
                int.from_bytes(space) for space in _WHITE_SPACE if len(space) == width
            ]
            is_safe &= np.isin(
                previous_bytes, whitespace_codes, invert=True, kind="sort"
            )
        return candidates[is_safe]

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.token_bytes))
        )
        data, token_offsets = flatten_to_bytes(
            self.token_bytes.take(pc.if_else(in_vocab, flat_ids, None))
        )
        text_ends = token_offsets[
            np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                part.tobytes().decode(errors="replace")
                for part in np.split(data, text_ends)[:-1]
            ],
            pa.string(),
        )


class FragmentEncoder:
    """Per-task text encoder that caches token ids by fragment."""

    def __init__(self, bpe: ByteBpe):
        self._bpe = bpe
        self._merger = Tokenizer.from_str(bpe.definition)
        self._merger.no_truncation()
        self._merger.no_padding()
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self._bpe.cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = fragments.dictionary_encode()
        distinct_fragments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = [
            self._known.get(fragment) or self._merge(fragment)
            for fragment in distinct_fragments
        ]
        id_bytes, id_byte_offsets = flatten_to_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        list_offsets = id_byte_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), id_bytes.view(np.int32)
        )

    def _merge(self, fragment: str) -> bytes:
        packed_ids = array(
            "i", self._merger.encode(fragment, add_special_tokens=False).ids
        ).tobytes()
        if len(self._known) == MAX_CACHED_FRAGMENTS:
            self._known.clear()
        if len(fragment) <= MAX_CACHED_FRAGMENT_LENGTH:
            self._known[fragment] = packed_ids
        return packed_ids


def load_bpe(spark: SparkSession, path: str) -> ByteBpe:
    """Read a ``tokenizers`` JSON file from any file system Spark supports. Executors do not need access to it."""
    return ByteBpe.from_json(read_text(spark, path))


def encode(docs_df: DataFrame, bpe: ByteBpe, text_column: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` without a shuffle, matching the ``tokenizers`` library exactly.

    No special tokens are inserted, and no padding or truncation is applied. A special token already in the text is
    encoded as its own id. Null or empty texts produce no tokens, and duplicate rows are preserved.
    """
    ids = map_texts(text_column, lambda: FragmentEncoder(bpe), "array<int>")
    return expand_struct(docs_df, F.struct(ids.alias("token_ids"))).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def encode_and_decode(
    docs_df: DataFrame, bpe: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Add the ``encode`` columns and ``decoded_text`` in one UDF, so each task needs only one Python process."""

    def make_mapper() -> Callable[[pa.Array], pa.Array]:
        encoder = FragmentEncoder(bpe)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            fields = [ids, ids.value_lengths().cast(pa.int64()), bpe.decode(ids)]
            return pa.StructArray.from_arrays(
                fields, ["token_ids", "n_tokens", "decoded_text"]
            )

        return round_trip

    result_type = "token_ids array<int>, n_tokens long, decoded_text string"
    return expand_struct(docs_df, map_texts(text_column, make_mapper, result_type))


def decode_token_ids(ids: str | Column, bpe: ByteBpe) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return bpe.decode(batch)

    return decode(ids)
