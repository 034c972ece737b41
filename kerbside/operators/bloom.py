"""A blocked Bloom filter stored as a DataFrame, so that it can scale beyond the memory of a single machine.

Each key sets two bits in each of the four words of one block. The filter is built with a `bit_or` per block and probed
with a join on the block. At about two bytes per key, the false positive rate is roughly 1 in 250. There are no false
negatives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, isnotnull, lit, pmod, xxhash64

KEYS_PER_BLOCK = 20
BYTES_PER_KEY_IN_MEMORY = 4

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_BITS_PER_WORD = 2


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_mask(key: str, word: str) -> Column:
    """Return a key's bit mask for one word. Each bit position comes from a separate six bits of a second hash."""
    offset = _WORD_COLUMNS.index(word) * _BITS_PER_WORD
    positions = (
        f"int(shiftright(xxhash64(`{key}`, 1), {6 * (offset + bit)}) & 63)"
        for bit in range(_BITS_PER_WORD)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def build_bloom_filter(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Build a filter for up to `n_keys` keys. The block count is stored as column metadata, which Parquet preserves."""
    n_blocks = max(1, math.ceil(n_keys / KEYS_PER_BLOCK))
    by_block = df.groupBy(_block_index(key, n_blocks).alias("block"))
    filter_df = by_block.agg(
        *(bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS)
    )
    return filter_df.withMetadata("block", {"n_blocks": n_blocks})


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only for keys absent from the filter. `df` should be unique on `key`."""
    n_blocks = bloom_filter.schema["block"].metadata["n_blocks"]
    all_bits_set = isnotnull("block")
    for word in _WORD_COLUMNS:
        all_bits_set &= col(word).bitwiseAND(_bit_mask(key, word)) == _bit_mask(
            key, word
        )
    joined = df.join(bloom_filter, _block_index(key, n_blocks) == col("block"), "left")
    return joined.select(*df.columns, all_bits_set.alias(flag_col))
