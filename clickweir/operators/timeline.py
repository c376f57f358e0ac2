"""Ordered per-key scans that stay parallel under key skew.

A window function sends all rows of a key to one task. This module samples the input to detect hot keys
and range-partitions each into blocks of consecutive rows. The window function runs per block, and one
aggregate row per block carries the rest of the key's history across block boundaries. Boundaries use the
full sort key, so even rows with the same key and timestamp are distributed. Results never depend on where
the boundaries fall, and without hot keys the plan is a plain window function.

A large input with hot keys is repartitioned based on its row count. Adaptive query execution would use
compressed size instead, coalescing the blocks into tasks that need ten times as much memory to sort.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickweir.operators.frames import with_column_no_inline
from clickweir.session import estimate_size_bytes, get_shuffle_partitions

MIN_BLOCK_ROWS_KEY = "spark.clickweir.minBlockRows"
DEFAULT_BLOCK_ROWS = 50_000
ROWS_PER_TASK = 500_000
SMALL_ROW_BYTES = 32
SAMPLES_PER_BLOCK = 32
BOUNDARIES_PER_SHUFFLE_PARTITION = 4
MAX_BOUNDARIES = 8192


@dataclass(frozen=True)
class Scan:
    """An associative aggregate over the rows strictly before, or strictly after, each row."""

    value: Column
    over: Callable[[str, WindowSpec], Column]
    block_total: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_before(value: Column) -> Scan:
    """Scan for the nearest preceding non-null ``value``. Wrap it in a struct to always get the previous row."""
    return Scan(
        value,
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        block_total=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def first_after(value: Column) -> Scan:
    """Scan for the nearest following non-null ``value``. Wrap it in a struct to always get the next row."""
    return Scan(
        value,
        over=lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        block_total=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def max_before(value: Column) -> Scan:
    """Scan for the maximum ``value`` of the preceding rows, or null if there are none."""
    return Scan(
        value,
        over=lambda name, window: F.max(name).over(_preceding_frame(window)),
        block_total=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def count_before(condition: Column | None = None) -> Scan:
    """Scan for the number of preceding rows, optionally counting only those that satisfy ``condition``."""
    return Scan(
        F.lit(1) if condition is None else condition.cast("int"),
        over=lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_frame(window)), F.lit(0)
        ),
        block_total=lambda column, _: F.sum(column),
        combine=lambda block_count, offset: block_count + F.coalesce(offset, F.lit(0)),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows totally ordered within each key. Create one with ``Timeline.of``; null is treated as a regular key."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool
    # Partition count for the next scan, or None if Spark decides or the blocks are already repartitioned.
    tasks: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ts", "seq")
    ) -> "Timeline":
        """Order ``df`` per key. ``order_by`` must be unique within a key. Runs a sampling job unless ``df`` is small."""
        block_rows = int(
            df.sparkSession.conf.get(MIN_BLOCK_ROWS_KEY, str(DEFAULT_BLOCK_ROWS))
        )
        if estimate_size_bytes(df) <= block_rows * SMALL_ROW_BYTES:
            return cls(df, keys, order_by, is_cut=False)
        key_hash = F.xxhash64(F.lit(0), *keys)
        sort_key = F.struct(key_hash.alias("_key"), *order_by)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        sample_stats = _sample_block_boundaries(
            df, sort_key, block_rows, num_partitions
        )
        if not sample_stats.cuts:
            return cls(df, keys, order_by, is_cut=False)
        num_tasks = min(
            math.ceil(sample_stats.row_count / ROWS_PER_TASK),
            max(MAX_BOUNDARIES, num_partitions),
        )
        if num_tasks > BOUNDARIES_PER_SHUFFLE_PARTITION * num_partitions:
            sample_stats = _sample_block_boundaries(df, sort_key, block_rows, num_tasks)
        num_tasks = (
            max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
            if num_tasks > 1
            else None
        )
        with_sort_key = df.withColumns(
            {"_hot": key_hash.isin(sample_stats.hot_keys), "_place": sort_key}
        )
        return cls(
            _with_block_id(with_sort_key, sample_stats.cuts),
            keys,
            order_by,
            is_cut=True,
            tasks=num_tasks,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added by all scans so far."""
        return self.blocked.drop("_hot", "_block")

    def scan(self, **scans: Scan) -> "Timeline":
        """Add one column per scan. Subsequent calls can reference these columns."""
        partition_cols = [*self.keys, "_hot", "_block"] if self.is_cut else self.keys
        scan_inputs = self.blocked.withColumns(
            {name: scan.value for name, scan in scans.items()}
        )
        within_block = Window.partitionBy(*partition_cols).orderBy(*self.order)
        partitioned = (
            scan_inputs.repartition(self.tasks, *self.keys, "_block")
            if self.tasks
            else scan_inputs
        )
        block_results = partitioned.withColumns(
            {name: scan.over(name, within_block) for name, scan in scans.items()}
        )
        if not self.is_cut:
            return replace(self, blocked=block_results)

        sort_key = F.struct(*self.order)
        across_blocks = Window.partitionBy(*self.keys).orderBy("_block")
        cross_block_results = (
            scan_inputs.filter("_hot")
            .groupBy(*partition_cols)
            .agg(
                *(
                    scan.block_total(F.col(name), sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
            .withColumns(
                {name: scan.over(name, across_blocks) for name, scan in scans.items()}
            )
            .select(
                F.struct(*partition_cols).alias("_part"),
                F.struct(*scans).alias("_outside"),
            )
        )
        # Only keys that contain a boundary are hot, so the broadcast side has at most 2 * MAX_BOUNDARIES rows.
        joined = block_results.withColumn("_part", F.struct(*partition_cols)).join(
            F.broadcast(cross_block_results), "_part", "left"
        )
        combined_cols = {
            name: scan.combine(F.col(name), F.col("_outside")[name])
            for name, scan in scans.items()
        }
        return replace(
            self,
            blocked=joined.withColumns(combined_cols).drop("_part", "_outside"),
            tasks=None,
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_block_boundaries(
    df: DataFrame, sort_key: Column, block_rows: int, num_partitions: int
) -> Row:
    """Return a row with up to ``MAX_BOUNDARIES`` sorted JSON block boundaries (``cuts``) and their ``hot_keys``.

    The sample size is capped, so on large inputs each block grows to a fraction of one of ``num_partitions``.
    The sample keeps the smallest hashes, and the fraction of the hash range it covers is used to estimate ``row_count``.
    """
    max_boundaries = min(
        MAX_BOUNDARIES, BOUNDARIES_PER_SHUFFLE_PARTITION * num_partitions
    )
    samples_per_block = min(SAMPLES_PER_BLOCK, block_rows)
    sample = (
        df.sample(samples_per_block / block_rows, seed=1)
        .select(sort_key.alias("place"))
        .repartition(1 + max_boundaries // 256)
        .orderBy(F.xxhash64("place"))
        .limit(max_boundaries * samples_per_block)
    )
    position = (
        F.row_number().over(Window.partitionBy("place._key").orderBy("place")) - 1
    )
    is_boundary = (F.col("position") > 0) & (F.col("position") % samples_per_block == 0)
    hash_range_fraction = F.max(F.xxhash64("place")) / 2.0**64 + 0.5
    return (
        sample.withColumn("position", position)
        .withColumn("cut", F.when(is_boundary, F.col("place")))
        .agg(
            F.transform(
                F.sort_array(F.collect_list("cut")),
                lambda boundary: F.to_json(boundary),
            ).alias("cuts"),
            F.collect_set("cut._key").alias("hot_keys"),
            (F.count("*") / hash_range_fraction * block_rows / samples_per_block).alias(
                "row_count"
            ),
        )
        .first()
    )


def _with_block_id(df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Assign a block ID to each hot-key row by binary search for its sort key in ``boundaries``.

    Each search level is a separate projection, which supports code generation whereas a lambda would be
    interpreted. The result must not be inlined, or the optimizer would nest the levels and double the plan at each.
    """
    boundaries_type = ArrayType(df.schema["_place"].dataType)
    block_id = F.col("_block")
    result = df.withColumn("_block", F.lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
        pivot = F.get(F.from_json(F.lit(f"[{pivots}]"), boundaries_type), block_id)
        next_bit = F.when(F.col("_hot") & (pivot <= F.col("_place")), 1).otherwise(0)
        result = result.withColumn("_block", 2 * block_id + next_bit)
    return with_column_no_inline(result.drop("_place"), "_block", block_id)
