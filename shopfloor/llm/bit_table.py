"""Tables of fixed size that tell most 64-bit hashes outside a set from those inside it.

Rows that a table turns away need not be shuffled to find that they have no partner.  A
table takes 16 MB however large the set is; when the set outgrows it, fewer rows are
turned away, and none wrongly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_LOG2 = 27


def bit_of(hashed: Column) -> Column:
    """The place of a hash in a table: its highest bits."""
    return F.shiftrightunsigned(hashed, 64 - BITS_LOG2).cast("int")


def bit_table(bits: DataFrame) -> np.ndarray:
    """The table with the places in column ``bit`` set."""
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, bit & 63)")).alias("bits")).toArrow()
    table = np.zeros((1 << BITS_LOG2) // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, False if it is certainly not in the set."""
    bit = (hashes.view(np.uint64) >> np.uint64(64 - BITS_LOG2)).astype(np.int64)
    return (table[bit >> 6] >> (bit & 63)) & 1 > 0
