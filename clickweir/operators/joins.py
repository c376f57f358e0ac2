"""Skew-resistant equi-joins and temporal joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import SECOND, period_index, shift_timestamp
from clickweir.operators.timeline import Timeline, last_before, first_after
from clickweir.session import (
    materialize,
    get_shuffle_partitions,
    spread,
    configure_session,
)

BANDS_PER_SLOT = 4
TILE_ROWS = 256
SAMPLES_PER_TILE = 4
TILES_PER_SHUFFLE_PARTITION = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small and otherwise splits skewed
    partitions of ``df``. Skew handling only applies when both sides are read directly from a shuffle, which
    is not the case if the lookup table was just aggregated on the join keys. A null-safe join uses derived
    keys, so it always forces that shuffle on both sides.
    """
    configure_session(df.sparkSession)
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, making the output much larger than the input.

    AQE only sees input sizes, so hot keys are detected by sampling. Their left rows are hashed into salt buckets
    (tiles) of ``tile_rows`` or more and their right rows are replicated to each bucket, distributing the output.
    """
    sample = left.sample(min(SAMPLES_PER_TILE / tile_rows, 1.0), seed=1)
    max_salts = F.lit(
        TILES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(left.sparkSession)
    )
    salts_per_key = F.least(F.ceil(F.count("*") / SAMPLES_PER_TILE), max_salts).alias(
        "_tiles"
    )
    hot_keys = materialize(
        sample.groupBy(*keys).agg(salts_per_key).filter(F.col("_tiles") > 1)
    )
    num_salts = F.coalesce("_tiles", F.lit(1))
    salted_keys = [*keys, "_tile"]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return spread(
            df.join(hot_keys, list(keys), "left")
            .withColumn("_tile", salt)
            .drop("_tiles"),
            *salted_keys,
        )

    row_salt = F.pmod(F.xxhash64(*left.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(left, row_salt)
        .join(add_salt(right, all_salts), salted_keys)
        .drop("_tile")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    asof_ts: Column,
    *,
    tie_is_before: bool,
) -> DataFrame:
    """Join each ``left`` row to the nearest ``right`` rows before and after ``asof_ts``.

    The new columns ``before`` and ``after`` hold the matched row as a struct, or null. ``right`` is ordered
    by ``ts``, then ``seq``; ``tie_is_before`` sets whether rows exactly at ``asof_ts`` count as before or after.
    Both inputs need ``seq``. They are unioned into one timeline, so no candidate pairs are generated.
    """

    def pack_non_key_columns(df: DataFrame) -> Column:
        return F.struct(*(name for name in df.columns if name not in keys))

    left_packed = left.select(
        *keys,
        asof_ts.alias("at"),
        F.lit(tie_is_before).alias("turn"),
        "seq",
        pack_non_key_columns(left).alias("row"),
    )
    right_packed = right.select(
        *keys,
        F.col("ts").alias("at"),
        F.lit(not tie_is_before).alias("turn"),
        "seq",
        pack_non_key_columns(right).alias("other"),
    )
    unioned = left_packed.unionByName(right_packed, allowMissingColumns=True)
    return (
        Timeline.of(unioned, keys, ["at", "turn", "seq"])
        .scan(before=last_before(F.col("other")), after=first_after(F.col("other")))
        .rows.filter(F.col("row").isNotNull())
        .select(*keys, "row.*", "before", "after")
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    lower: timedelta,
    upper: timedelta,
) -> DataFrame:
    """Join rows with the same ``key`` where the right timestamp minus the left timestamp is in ``[lower, upper]``.

    A coarse time slot is added to the join key, so a frequent key is distributed across tasks and each row is
    only compared with rows close in time. The join is also salted to handle skew within a slot.
    ``time_cols`` names each side's timestamp column. ``key`` must be the only column name the inputs share.
    """
    if lower > upper:
        raise ValueError("the band's lower bound lies above its upper bound")
    left_ts, right_ts = time_cols
    slot_width = BANDS_PER_SLOT * max(upper - lower, SECOND)
    earliest = shift_timestamp(left_ts, lower)
    latest = shift_timestamp(left_ts, upper)
    left = left.withColumn(
        "_slot",
        F.explode(
            F.sequence(
                period_index(earliest, slot_width), period_index(latest, slot_width)
            )
        ),
    )
    right = right.withColumn("_slot", period_index(right_ts, slot_width))
    return (
        salted_join(left, right, [key, "_slot"])
        .filter(F.col(right_ts).between(earliest, latest))
        .drop("_slot")
    )
