"""Top-N rankings and changelogs between ranking snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.operators.joins import lookup_join
from clickweir.operators.windows import SlidingWindow, split_into_blocks, sum_per_window
from clickweir.session import materialize

# Above this many windows per event, pruning candidates first is cheaper than ranking every key.
PRUNE_THRESHOLD = 24


def top_n(
    df: DataFrame, group_cols: Sequence[str], key: str, n: int, by: str = "cnt"
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``, ordered by ``by`` descending, then ``key`` ascending.

    Spark limits each input partition to ``n`` rows per group before the shuffle, so very large groups are safe.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(F.desc(by), key))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def top_n_per_window(
    spans: DataFrame,
    key: str,
    windows: SlidingWindow,
    n: int,
    by: str = "cnt",
    also: Sequence[str] = (),
) -> DataFrame:
    """Return each window's ``n`` keys with the highest positive sum of ``by``, plus sums of the ``also`` columns."""
    if windows.overlap > PRUNE_THRESHOLD:
        spans = prune_top_n_candidates(spans, key, windows, n, by)
    totals = sum_per_window(spans, [key], windows, [*also, by])
    return top_n(totals.filter(F.col(by) > 0), ["window_end"], key, n, by)


def prune_top_n_candidates(
    spans: DataFrame,
    key: str,
    windows: SlidingWindow,
    n: int,
    by: str = "cnt",
    *,
    is_spread: bool = False
) -> DataFrame:
    """Keep the parts of ``spans`` that can affect a top ``n``, so long-tail keys are never exploded into windows.

    Within a short block of windows, simple sums give a lower and an upper bound on each key's total. A key
    whose upper bound is below the lower bounds of ``n`` other keys cannot rank in any window of that block.

    Set ``is_spread`` if ``spans`` is already partitioned by ``key``, so it can be filtered without a reshuffle. The
    per-block thresholds are then materialized eagerly, which lets the planner see how small that table is.
    """
    block_length = max(1, windows.overlap // 2)
    block_spans = split_into_blocks(spans, block_length)
    value = F.col(by)
    covers_block = F.col("last") - F.col("first") == block_length - 1
    lower_bounds = (
        block_spans.filter(covers_block | (value < 0))
        .groupBy("block", key)
        .agg(F.sum(value).alias("at_least"))
    )
    # A ranked key already needs a total of at least 1, so only higher thresholds prune anything further.
    thresholds = (
        top_n(lower_bounds.filter(F.col("at_least") > 1), ["block"], key, n, "at_least")
        .filter(F.col("rank") == n)
        .select("block", F.col("at_least").alias("bar"))
    )
    upper_bound = F.sum(F.when(covers_block | (value > 0), value).otherwise(0))
    is_candidate = F.col("at_most") >= F.greatest("bar", F.lit(1))
    if is_spread:
        bounded_spans = block_spans.withColumn(
            "at_most", upper_bound.over(Window.partitionBy(key, "block"))
        )
        return (
            lookup_join(bounded_spans, materialize(thresholds), ["block"], "left")
            .filter(is_candidate)
            .select(spans.columns)
        )
    upper_bounds = block_spans.groupBy("block", key).agg(upper_bound.alias("at_most"))
    candidates = lookup_join(upper_bounds, thresholds, ["block"], "left").filter(
        is_candidate
    )
    return lookup_join(block_spans, candidates, ["block", key], "left_semi").drop(
        "block"
    )


def compute_changelog(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the additions and retractions (``is_add`` false) from ``old`` to ``new``. Both must have distinct rows."""
    deltas = new.withColumn("_vote", F.lit(1)).unionByName(
        old.withColumn("_vote", F.lit(-1))
    )
    return (
        deltas.groupBy(*new.columns)
        .agg(F.sum("_vote").alias("_vote"))
        .filter(F.col("_vote") != 0)
        .select((F.col("_vote") > 0).alias("is_add"), *new.columns)
    )


def apply_changelog(changelog: DataFrame) -> DataFrame:
    """Return the rows that remain after applying all additions and retractions."""
    columns = [name for name in changelog.columns if name != "is_add"]
    net_count = F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("_balance")
    return (
        changelog.groupBy(*columns)
        .agg(net_count)
        .filter(F.col("_balance") > 0)
        .drop("_balance")
    )
