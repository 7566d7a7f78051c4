"""A blocked Bloom filter stored as a table, so its size is not limited by a single machine.

Each row holds one block of a few 64-bit words. A key hashes to one block and sets one bit in each of its
words (Putze, Sanders and Singler, 2007), so inserts and membership tests amount to a join on the block.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from priceloom.operators.joins import union_all
from priceloom.operators.ranking import earliest_per_key
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable

WORD_BITS = 64
WORD_COLUMNS = [f"word_{n}" for n in range(8)]


class BloomFilter:
    """Table-backed Bloom filter that stores bits, not keys. Always reopen with the same ``capacity`` and ``error_rate``."""

    def __init__(self, table: StoredTable, capacity: int, error_rate: float):
        self.table = table
        self.blocks = max(1, math.ceil(capacity / _keys_per_block(error_rate)))

    @property
    def size_bytes(self) -> int:
        return self.blocks * len(WORD_COLUMNS) * WORD_BITS // 8

    def add(self, df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
        """Insert keys as if sequentially by ``order_by`` and return the ``order_by`` columns of rows considered new.

        Duplicate keys are never returned. False positives drop new keys at approximately the error rate.
        """
        bit_masks = {
            word: call_function(
                "shiftleft", lit(1).cast("bigint"), F.hash(lit(word), key)
            )
            for word in WORD_COLUMNS
        }
        deduplicated = earliest_per_key(df.select(key, *order_by), [key], order_by)
        probes = deduplicated.withColumns(
            {"block": pmod(xxhash64(key), lit(self.blocks)), **bit_masks}
        ).drop(key)
        # Stored blocks have null ordering columns, so they sort before the probes of the same block.
        entries = stage(
            union_all([probes, self.table.read()]) if self.table.exists() else probes
        )
        self.table.replace(
            entries.groupBy("block").agg(
                *(bit_or(word).alias(word) for word in WORD_COLUMNS)
            )
        )

        preceding_window = (
            Window.partitionBy("block")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        unset_flags = (
            coalesce(bit_or(word).over(preceding_window), lit(0)).bitwiseAND(col(word))
            == 0
            for word in WORD_COLUMNS
        )
        return (
            entries.withColumn("is_new", greatest(*unset_flags))
            .where("is_new")
            .select(*order_by)
            .dropna(how="all")
        )


def _keys_per_block(error_rate: float) -> float:
    """Return the mean number of keys per block that keeps the false positive rate within ``error_rate``."""
    load = 2.0 * WORD_BITS
    while _false_positive_rate(load) > error_rate:
        load *= 0.98
    return load


def _false_positive_rate(load: float) -> float:
    """Return the false positive rate, averaged over the Poisson-distributed number of keys per block."""
    return sum(
        math.exp(num_keys * math.log(load) - load - math.lgamma(num_keys + 1))
        * (1 - (1 - 1 / WORD_BITS) ** num_keys) ** len(WORD_COLUMNS)
        for num_keys in range(4 * WORD_BITS)
    )
