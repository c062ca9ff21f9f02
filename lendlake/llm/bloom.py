"""A DataFrame-backed Bloom filter that keeps unmatched rows out of a join's shuffle.

Each key sets a few bits in a single 64-bit word, so a membership test is one lookup in a broadcast
table of bounded size. The implementation uses only DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

# Caps the broadcast bit array at 16 MB.
MAX_WORDS = 2_000_000
# At this load factor the false positive rate is about 50%, so a second scan is not worth its cost.
MAX_KEYS_PER_WORD = 32
# Offsets of the six-bit fields in a key that select which bits to set.
_HASH_BIT_OFFSETS = (46, 52, 58)


def split_by_membership(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for ``key`` in ``lookup_df``.

    Keys must be non-null 64-bit hashes. Each row appears in exactly one of the two results. If the
    key count exceeds the filter's capacity, all rows are returned as possible matches.
    """
    n_keys = lookup_df.count()
    if n_keys > MAX_WORDS * MAX_KEYS_PER_WORD:
        return df, df.limit(0)
    word_col, bits_col = f"{key}_word", f"{key}_bits"
    word_index = pmod(key, lit(min(max(n_keys, 1), MAX_WORDS)))
    mask = _bit_mask(key)
    bloom_df = lookup_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed_df = df.join(broadcast(bloom_df), word_index == col(word_col), "left")
    may_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(may_match).drop(word_col, bits_col), probed_df.filter(
        ~may_match
    ).drop(word_col, bits_col)


def _bit_mask(key: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(({key} >> {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
    )
