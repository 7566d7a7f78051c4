"""Exact all-pairs comparison within a group, without loading the whole group into one task.

Each group is hash-partitioned into blocks of bounded weight. A tile is a pair of blocks, identified by the group keys
and ``TILE_COLUMNS``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    explode,
    greatest,
    least,
    lit,
    nvl2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from priceloom.sources.scratch import stage

TILE_COLUMNS = ["tile_row", "tile_column"]


def block_count(weight: Column, capacity: int) -> Column:
    """Return an aggregate expression for the number of blocks a group needs."""
    return ceil(F.sum(weight) / capacity)


def replicate_to_triangle_tiles(
    df: DataFrame, n_blocks: Column, id_col: str
) -> DataFrame:
    """Replicate rows so every pair in a group shares a tile. Adds ``TILE_COLUMNS`` and the row's own ``block``.

    Rows from different blocks share exactly one tile. Rows from the same block share all of its tiles and should be
    compared only in the diagonal one.
    """
    with_block = df.withColumn("block", pmod(xxhash64(id_col), n_blocks))
    replicated = with_block.withColumn(
        "partner", explode(sequence(lit(0), n_blocks - 1))
    )
    tile_coords = [least("block", "partner"), greatest("block", "partner")]
    return replicated.withColumns(dict(zip(TILE_COLUMNS, tile_coords))).drop("partner")


def replicate_to_grid_tiles(
    df: DataFrame,
    keys: Sequence[str],
    is_left: Column,
    weight: Column,
    capacity: int,
    id_col: str,
) -> DataFrame:
    """Replicate rows so every left-right pair in a group shares exactly one tile. Adds ``TILE_COLUMNS``.

    Groups missing either side have no pairs to compare and are dropped.
    """
    block_counts = df.groupBy(*keys).agg(
        block_count(when(is_left, weight), capacity).alias("_left"),
        block_count(when(~is_left, weight), capacity).alias("_right"),
    )

    def select_by_side(left: str | Column, right: str | Column) -> Column:
        return nvl2(when(is_left, True), left, right)

    with_counts = df.join(
        stage(block_counts.dropna(subset=["_left", "_right"])), list(keys)
    )
    replicated = with_counts.withColumn(
        "_partner", explode(sequence(lit(0), select_by_side("_right", "_left") - 1))
    )
    block = pmod(xxhash64(id_col), select_by_side("_left", "_right"))
    tile_coords = [select_by_side(block, "_partner"), select_by_side("_partner", block)]
    return replicated.withColumns(dict(zip(TILE_COLUMNS, tile_coords))).drop(
        "_left", "_right", "_partner"
    )
