"""Prefilter a large table by the keys of a smaller one during the scan, before any shuffle.

A semi join only avoids the shuffle if Spark can broadcast the keys. This module uses a blocked Bloom filter instead:
each key sets four bits in one 64-bit word. The filter has one row per non-zero word, so it is tiny for a few keys and
never exceeds ``BLOOM_FILTER_WORDS`` rows. With ten million keys, the false positive rate is below 1%.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 1 << 21

_WORD_INDEX_SQL = f"pmod(_digest, {BLOOM_FILTER_WORDS})"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
    for shift in (32, 38, 44, 50)
)


def apply_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all rows that match ``lookup_keys`` on ``key_cols``, possibly with some false positives.

    The key columns must have the same types on both sides. The filter depends only on those columns, so rows with the
    same key are either all kept or all dropped.
    """
    # Using a generator hashes the key only once and stops the filter from being pushed into every branch of a union.
    hash_sql = f"explode(array(xxhash64({', '.join(key_cols)}))) AS _digest"
    bloom_filter = (
        lookup_keys.selectExpr(hash_sql)
        .groupBy(F.expr(f"{_WORD_INDEX_SQL} AS _word"))
        .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
    )
    might_contain = F.expr(
        f"{_WORD_INDEX_SQL} = _word AND (({_BIT_MASK_SQL}) & ~_bits) = 0"
    )
    return (
        df.selectExpr("*", hash_sql)
        .join(F.broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_digest")
    )
