"""Unique visitor (UV) metrics: exact, bitmap and HyperLogLog counts, and cohort retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.hashing import (
    DEFAULT_BITS,
    DEFAULT_MULTIPLIER,
    bloom_bit_index,
)
from clickweir.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_end,
    period_start,
    utc_day,
)
from clickweir.operators.frames import union_all_by_name
from clickweir.operators.timeline import Timeline, count_before
from clickweir.operators.windows import (
    SlidingWindow,
    count_spans,
    distinct_spans,
    sum_per_window,
)
from clickweir.plans.events import filter_views
from clickweir.session import materialize, spread
from clickweir.sources.tables import Output

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def visitor_sketch_agg() -> Column:
    """Aggregate a group's user IDs into a mergeable HyperLogLog ``sketch`` column."""
    return F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch")


def get_visitors_per_window(behavior: DataFrame, size: timedelta) -> DataFrame:
    """Deduplicate views to one row per tumbling window and user."""
    return (
        filter_views(behavior, "user_id", "ts")
        .select(period_end("ts", size).alias("window_end"), "user_id")
        .distinct()
    )


def unique_visitors(behavior: DataFrame, *, size: timedelta = HOUR) -> DataFrame:
    """Return the exact unique visitor count per tumbling window."""
    return (
        get_visitors_per_window(behavior, size)
        .groupBy("window_end")
        .agg(F.count("*").alias("uv"))
    )


def unique_visitors_bloom(
    behavior: DataFrame,
    *,
    size: timedelta = HOUR,
    bits: int = DEFAULT_BITS,
    multiplier: int = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Return each window's bitmap visitor count (set bits), exact count and undercount from hash collisions."""
    return (
        get_visitors_per_window(behavior, size)
        .select(
            "window_end",
            bloom_bit_index(F.col("user_id"), bits, multiplier).alias("bit"),
        )
        .groupBy("window_end")
        .agg(F.count_distinct("bit").alias("uv"), F.count("*").alias("exact_uv"))
        .withColumn("hidden", F.col("exact_uv") - F.col("uv"))
    )


def running_visitor_counts(behavior: DataFrame, *, size: timedelta = HOUR) -> DataFrame:
    """Return the window's running unique visitor count after each view, in arrival order."""
    views = filter_views(behavior, "user_id", "ts").select(
        "seq", period_end("ts", size).alias("window_end"), "user_id"
    )
    flagged_views = (
        Timeline.of(views, ["window_end", "user_id"], ["seq"])
        .scan(earlier_views=count_before())
        .rows.select("seq", "window_end", (F.col("earlier_views") == 0).alias("is_new"))
    )
    prior_counts = (
        Timeline.of(flagged_views, ["window_end"], ["seq"])
        .scan(uv=count_before(F.col("is_new")))
        .rows
    )
    return prior_counts.withColumn("uv", F.col("uv") + F.col("is_new").cast("long"))


def sliding_unique_visitors(
    behavior: DataFrame, *, size: timedelta = HOUR, slide: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return exact page views and unique visitors per sliding window. Anonymous views count only as views."""
    windows = SlidingWindow(size, slide)
    spans = union_all_by_name(
        count_spans(filter_views(behavior, "ts"), [], windows).withColumnRenamed(
            "cnt", "views"
        ),
        distinct_spans(
            filter_views(behavior, "user_id", "ts"), [], "user_id", windows
        ).withColumnRenamed("cnt", "uv"),
    )
    return sum_per_window(
        spans.fillna(0, ["views", "uv"]), [], windows, ["views", "uv"]
    )


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by the UTC day of their first view."""
    # Both window functions see at most one row per calendar day in each partition.
    active_days = (
        filter_views(behavior, "user_id", "ts")
        .select("user_id", utc_day("ts").alias("day"))
        .distinct()
    )
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def build_hourly_visitor_sketches(behavior: DataFrame) -> DataFrame:
    """Build one mergeable, bounded-size HyperLogLog visitor sketch per UTC hour."""
    hour_start = period_start("ts", HOUR).alias("hour_start")
    return (
        filter_views(behavior, "user_id", "ts")
        .groupBy(hour_start)
        .agg(visitor_sketch_agg())
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall unique visitors using only the ``build_hourly_visitor_sketches`` output."""
    grain = F.col("grain")
    day_start = period_start("hour_start", DAY)
    return (
        sketches.withColumn("grain", F.explode(F.lit(["hour", "day", "all"])))
        .withColumn(
            "start", F.when(grain == "hour", F.col("hour_start")).otherwise(day_start)
        )
        .groupBy("grain", F.when(grain != "all", F.col("start")))
        .agg(
            F.min("start").alias("period_start"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "grain",
            "period_start",
            F.hll_sketch_estimate("sketch").alias("uv_estimate"),
        )
    )


def visitor_sketch_rollup(output: Output, behavior: DataFrame) -> DataFrame:
    """Write the hourly sketches to the ``sketches`` table and their rolled-up estimates to ``visitors``."""
    sketches = output.store("sketches", build_hourly_visitor_sketches(behavior))
    return output.store("visitors", roll_up_sketches(sketches))


def category_audience_overlap_approx(behavior: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of categories.

    Users are pre-aggregated into one sketch per category, so the join produces only one row per category pair.
    """
    category_sketches = (
        filter_views(behavior, "user_id", "category_id")
        .groupBy("category_id")
        .agg(visitor_sketch_agg())
    )
    sketches_with_size = materialize(
        category_sketches.withColumn("size", F.hll_sketch_estimate("sketch"))
    )
    indexed_sketches = (
        Timeline.of(sketches_with_size, [], ["category_id"])
        .scan(index=count_before())
        .rows
    )
    sketches_a, sketches_b = (
        indexed_sketches.toDF(
            f"category_{side}", f"sketch_{side}", f"size_{side}", f"index_{side}"
        )
        for side in "ab"
    )
    category_pairs = spread(
        sketches_b.filter(F.col("index_b") > 0), "index_b"
    ).withColumn("index_a", F.explode(F.sequence(F.lit(0), F.col("index_b") - 1)))
    union_size = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    raw_intersection_size = F.greatest(
        F.col("size_a") + F.col("size_b") - F.col("either_estimate"), F.lit(0)
    )
    intersection_size = F.least(
        raw_intersection_size, "size_a", "size_b", "either_estimate"
    )
    return (
        category_pairs.join(sketches_a, "index_a")
        .withColumn("either_estimate", union_size)
        .select(
            "category_a",
            "category_b",
            "either_estimate",
            intersection_size.alias("both_estimate"),
        )
    )
