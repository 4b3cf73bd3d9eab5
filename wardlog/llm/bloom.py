"""A blocked Bloom filter built and probed using only DataFrame functions."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wardlog.cluster.scratch import stage

MAX_FILTER_BYTES = 64 << 20

# A block is one cache line of eight 64-bit words. A key sets one bit in each word of its block.
_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_BLOCK_BYTES = 64


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as one row per non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_col: str,
        bytes_per_key: int = 2,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BlockedBloomFilter":
        """Build a filter from ``key_col``. Two bytes per key gives a false positive rate of about 0.1%.

        The filter is capped at ``max_bytes``, so it is safe to broadcast. Beyond the cap, additional keys
        only increase the false positive rate.
        """
        n_blocks = max(1, min(df.count() * bytes_per_key, max_bytes) // _BLOCK_BYTES)
        word_aggs = [
            bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(key_col))
        ]
        return cls(
            stage(
                df.groupBy(_block_index(key_col, n_blocks).alias("_block")).agg(
                    *word_aggs
                )
            ).rows,
            n_blocks,
        )

    def probe(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add a ``possible_hit`` column, which has no false negatives. Does not shuffle ``df``."""
        joined = df.join(
            broadcast(self.blocks),
            _block_index(key_col, self.n_blocks) == col("_block"),
            "left",
        )
        bit_checks = (
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(key_col))
        )
        possible_hit = reduce(operator.and_, bit_checks, isnotnull("_block"))
        return joined.withColumn("possible_hit", possible_hit).drop(
            "_block", *_WORD_COLUMNS
        )


def _block_index(key_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(n_blocks))


def _bit_masks(key_col: str) -> list[Column]:
    """Return a single-bit mask per word, each derived from six bits of a second hash."""
    second_hash = xxhash64(lit(1), key_col)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    )
    return [call_function("shiftleft", one, position) for position in bit_positions]
