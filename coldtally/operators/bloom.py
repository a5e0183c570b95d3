"""A distributed Bloom filter, stored as a table so it can scale beyond one machine.

The filter is split into blocks of eight words (Putze, Sanders and Singler, 2007). Each key maps to
one block and sets one bit in each word, so building is an aggregation and probing is a join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.storage.scratch import pin

#: A block and its index take 72 bytes: 2.25 bytes per key, for a false positive rate near 0.1%.
KEYS_PER_BLOCK = 32

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("_hash"), F.lit(num_blocks))


def _bit_masks() -> dict[str, Column]:
    return {
        word: F.expr(f"shiftleft(1L, int(shiftrightunsigned(_hash, {6 * i}) & 63))")
        for i, word in enumerate(_WORD_COLUMNS)
    }


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Build a filter sized for the distinct keys; return its non-empty blocks and block count."""
    hashes = pin(df.select(F.xxhash64(*keys).alias("_hash")).distinct())
    num_blocks = hashes.count() // KEYS_PER_BLOCK + 1
    words = (F.bit_or(mask).alias(word) for word, mask in _bit_masks().items())
    return (
        hashes.groupBy(_block_index(num_blocks).alias("block")).agg(*words),
        num_blocks,
    )


def filter_definitely_absent(
    df: DataFrame, keys: Sequence[str], bloom: DataFrame, num_blocks: int
) -> DataFrame:
    """Return rows whose key is definitely not in the filter. False positives are missed."""
    probes = df.withColumn("_hash", F.xxhash64(*keys)).withColumn(
        "block", _block_index(num_blocks)
    )
    unset_bits = (
        F.zeroifnull(word).bitwiseAND(mask) == 0 for word, mask in _bit_masks().items()
    )
    absent = probes.join(bloom, "block", "left").filter(
        reduce(Column.__or__, unset_bits)
    )
    return absent.select(df.columns)
