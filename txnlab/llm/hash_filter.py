"""A size-bounded Bloom filter for dropping non-matching rows before a join's shuffle."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB. Exceeding capacity raises the false positive rate but never causes false negatives.
_MAX_BLOCKS = 2**22

# The high bits of a hash select three bits in a 64-bit block. The bits below them select the block.
_BIT_SHIFTS = (58, 52, 46)
_BLOCK_SHIFT = 24


def build_bloom_filter(
    df: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter over a long column of hashes and return its membership test.

    The test runs on executors, takes unsigned hashes and may return false positives.
    """
    n_blocks = min(1 << (4 * df.count()).bit_length(), _MAX_BLOCKS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_blocks = (
        df.select(F.col(column).alias("hash"))
        .groupBy(
            F.shiftright("hash", _BLOCK_SHIFT).bitwiseAND(n_blocks - 1).alias("block")
        )
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    broadcast = df.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        block_bits = broadcast.value[
            ((hashes >> _BLOCK_SHIFT) & (n_blocks - 1)).view(np.int64)
        ]
        all_bits_set = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= block_bits >> ((hashes >> shift) & 63)
        return all_bits_set.astype(bool)

    return might_contain
