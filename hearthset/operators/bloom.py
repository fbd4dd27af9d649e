"""A split-block Bloom filter stored as a DataFrame of blocks.

Each key sets one bit in every word of one block. The filter is built with an aggregation and probed
with a join, so it never has to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthset.functions.sql import exprs

WORDS_PER_BLOCK = 8


def build_filter(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    """Build a Bloom filter of at most ``n_blocks`` rows, each with a ``block`` index and its 64-bit ``words``."""
    words_sql = ", ".join(
        f"bit_or({_bit_mask_sql(word_index)})" for word_index in range(WORDS_PER_BLOCK)
    )
    hashed_df = df.selectExpr(
        f"{_block_index_sql(keys, n_blocks)} AS block", _bit_pattern_sql(keys)
    )
    return hashed_df.groupBy("block").agg(*exprs(f"array({words_sql}) AS words"))


def probe_filter(
    df: DataFrame, keys: Sequence[str], blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Add a ``maybe_seen`` membership flag, which can have false positives but no false negatives."""
    all_bits_set = " AND ".join(
        f"(words[{word_index}] & {_bit_mask_sql(word_index)}) != 0"
        for word_index in range(WORDS_PER_BLOCK)
    )
    joined_df = df.selectExpr("*", _bit_pattern_sql(keys)).join(
        blocks, F.expr(f"{_block_index_sql(keys, n_blocks)} = block"), "left"
    )
    return joined_df.selectExpr(*df.columns, f"({all_bits_set}) IS TRUE AS maybe_seen")


def _block_index_sql(keys: Sequence[str], n_blocks: int) -> str:
    return f"pmod(xxhash64({', '.join(keys)}), {n_blocks}L)"


def _bit_pattern_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}, 'pattern') AS bit_pattern"


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bit_pattern, {6 * word_index}) & 63))"
