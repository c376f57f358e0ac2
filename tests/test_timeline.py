"""Tests for ordered scans and skew-resistant joins."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clickweir.functions.times import SECOND
from clickweir.operators.joins import band_join, lookup_join, asof_join, salted_join
from clickweir.operators.timeline import (
    MIN_BLOCK_ROWS_KEY,
    MAX_BOUNDARIES,
    Timeline,
    count_before,
    max_before,
    last_before,
    first_after,
)
from tests.support import (
    assert_same_rows,
    create_events_df,
    get_final_plan,
    create_df,
    collect_tuples,
)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_across_block_boundaries_match_sequential_reference(
    spark, tiny_blocks, keys
):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{i}"]),
            rng.choice([None] * 25 + [rng.randrange(99)]),
            rng.randrange(5),
        )
        for i in range(400)
    ]
    value = F.col("value")
    timeline = Timeline.of(create_events_df(spark, "key string, value int", rows), keys)
    scanned = timeline.scan(
        last=last_before(value),
        next=first_after(value),
        peak=max_before(value),
        all=count_before(),
        odd=count_before(value % 2 == 1),
    )

    expected = []
    sorted_rows = sorted(
        (str(key) if keys else "", ts, seq, value)
        for seq, (key, value, ts) in enumerate(rows, 1)
    )
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        group = list(group)
        for i, (_, _, seq, _) in enumerate(group):
            before, after = (
                [row[3] for row in part if row[3] is not None]
                for part in (group[:i], group[i + 1 :])
            )
            neighbours = (before or [None])[-1], (after or [None])[0]
            expected.append(
                (
                    seq,
                    *neighbours,
                    max(before, default=None),
                    i,
                    sum(number % 2 for number in before),
                )
            )
    assert timeline.is_cut
    assert_same_rows(
        scanned.rows.select("seq", "last", "next", "peak", "all", "odd"), expected
    )


def test_rows_with_same_key_and_timestamp_are_split_across_blocks(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(1_500_000).select(
        key.alias("key"), F.lit(0).alias("ts"), F.col("id").alias("seq")
    )
    block_counts_df = (
        Timeline.of(df, ["key"]).blocked.filter("_hot").groupBy("key", "_block").count()
    )
    block_sizes = [count for _, _, count in collect_tuples(block_counts_df)]
    assert sum(block_sizes) == 500_000
    assert max(block_sizes) < 150_000


def test_partition_size_stays_bounded_with_few_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    numbered_df = (
        Timeline.of(session.range(5_000_000), [], ["id"])
        .scan(number=count_before())
        .rows
    )
    partition_counts_df = (
        numbered_df.filter("number = id").groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [count for _, count in collect_tuples(partition_counts_df)]
    assert sum(partition_sizes) == 5_000_000
    assert max(partition_sizes) < 1_500_000


def test_scan_supports_thousands_of_block_boundaries(spark):
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_KEY, "4")
    session.conf.set("spark.sql.shuffle.partitions", "4000")
    timeline = Timeline.of(session.range(MAX_BOUNDARIES * 4), [], ["id"])
    session.conf.set("spark.sql.shuffle.partitions", "4")
    numbered_df = timeline.scan(number=count_before()).blocked
    assert collect_tuples(
        numbered_df.agg(F.count_distinct("_block"), F.bool_and(F.expr("number = id")))
    ) == [(MAX_BOUNDARIES, True)]


def test_scan_without_hot_keys_uses_single_shuffle(spark):
    df = spark.range(1000).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("seq")
    )
    plan = get_final_plan(
        Timeline.of(df, ["key"], ["seq"])
        .scan(a=count_before())
        .scan(b=last_before(F.col("a")))
        .rows
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_lookup_join_on_aggregate_allows_aqe_skew_handling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(200_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(500))
    )
    key_counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" in get_final_plan(
        lookup_join(skewed_df, key_counts_df, ["key"]).agg(
            F.sum(F.col("id") * F.col("count"))
        )
    )


@pytest.mark.parametrize(
    ("tie_is_before", "around_ten"), [(True, (3, 4)), (False, (1, 2))]
)
def test_asof_join_assigns_ties_to_configured_side(spark, tie_is_before, around_ten):
    left_df = create_events_df(spark, "key string", [("a", 10), ("a", 0), ("b", 10)])
    right_df = create_events_df(
        spark, "key string", [("a", 9), ("a", 10), ("a", 10), ("a", 11)]
    )
    joined_df = asof_join(
        left_df, right_df, ["key"], F.col("ts"), tie_is_before=tie_is_before
    )
    assert_same_rows(
        joined_df.select("seq", "before.seq", "after.seq"),
        [(1, *around_ten), (2, None, 1), (3, None, None)],
    )


@pytest.mark.parametrize(("lower", "upper"), [(-3, 5), (0, 0), (2, 4), (-9, -7)])
def test_band_join_returns_each_matching_pair_once(spark, lower, upper):
    timestamps = list(range(-40, 40))
    left_df = create_df(spark, "key int, a timestamp", [(1, ts) for ts in timestamps])
    right_df = create_df(
        spark,
        "key int, b timestamp",
        [(key, ts) for key in (1, 2, None) for ts in timestamps],
    )
    joined_df = band_join(
        left_df, right_df, "key", ("a", "b"), lower * SECOND, upper * SECOND
    )
    assert_same_rows(
        joined_df,
        [(1, a, b) for a in timestamps for b in timestamps if lower <= b - a <= upper],
    )


def test_salted_join_matches_inner_join_and_splits_hot_key_across_partitions(spark):
    left_df = create_df(spark, "key int, a int", [(min(a, 2), a) for a in range(100)])
    right_df = create_df(spark, "key int, b int", [(b % 4, b) for b in range(12)])
    joined_df = salted_join(left_df, right_df, ["key"], tile_rows=5)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .filter("key = 2")
        .count()
        > 1
    )
