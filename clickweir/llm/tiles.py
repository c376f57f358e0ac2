"""Tiled pairwise comparison within groups that may be too large for a single task.

Each input row is a *membership*: it assigns ``id`` to a ``group`` with an integer ``weight``, on either the probe
side (``visitor`` is true) or the build side. Each side of a group is hash-partitioned into blocks of bounded
weight, and a task processes one *tile* of two blocks at a time. Pairs are only generated inside that task, which
outputs a summary of at most a few rows per membership.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.operators.joins import lookup_join
from clickweir.session import materialize, spread


def assign_grid_tiles(memberships_df: DataFrame, block_weight: int) -> DataFrame:
    """Replicate rows across tiles so that each probe/build pair in a group shares exactly one ``tile``."""
    side_filters = {
        "visitor_blocks": F.col("visitor"),
        "resident_blocks": ~F.col("visitor"),
    }
    block_counts = [
        F.ceil(F.sum(F.when(side, F.col("weight"))) / block_weight).alias(name)
        for name, side in side_filters.items()
    ]
    # Materialize the grids so their size is known. If they are small, the join avoids shuffling the memberships.
    grids_df = materialize(memberships_df.groupBy("group").agg(*block_counts).dropna())
    width, height = map(F.col, side_filters)
    column, row = _block_id(width), _block_id(height)
    column_tiles = F.sequence(column, column + (height - 1) * width, width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    tile_ids = F.when(F.col("visitor"), column_tiles).otherwise(row_tiles)
    return (
        lookup_join(memberships_df, grids_df, ["group"])
        .withColumn("tile", F.explode(tile_ids))
        .drop("weight", *side_filters)
    )


def assign_ring_tiles(memberships_df: DataFrame, block_weight: int) -> DataFrame:
    """Assign each row to at most two ``tile``s so that adjacent tiles of a group overlap, forming a ring."""
    rings_df = memberships_df.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    block_id = _block_id(F.col("blocks"))
    tile_ids = F.array_distinct(F.array(block_id, (block_id + 1) % F.col("blocks")))
    return (
        lookup_join(memberships_df, rings_df, ["group"])
        .withColumn("tile", F.explode(tile_ids))
        .drop("weight", "blocks")
    )


def map_tiles(
    tiles_df: DataFrame, summarize: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``summarize`` to each tile."""
    return (
        spread(tiles_df, "group", "tile")
        .groupBy("group", "tile")
        .applyInArrow(lambda tile: summarize(tile), schema)
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)
