"""Tests for helpers shared by several operators: sampling, tiling, connected components and text splitting."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import functions as F

from clickweir.llm.arrays import TEXT_SLICE_BYTES, split_words, iter_text_slices
from clickweir.llm.components import connected_components
from clickweir.llm.sampling import bounded_sample
from clickweir.llm.tiles import assign_grid_tiles
from tests.llm.made_up import reference_connected_components
from tests.support import create_df, collect_tuples


def test_connected_components_are_independent_of_task_count(spark):
    rng = random.Random(1)
    chain = list(pairwise(range(-20, 100)))
    star = [(leaf, 300) for leaf in range(200, 300)]
    random_edges = [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)
    ]
    edges = [*chain, *star, *random_edges, (7, 8), (999, 999)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    for edges_per_task in (1000, 60):
        assert (
            dict(
                collect_tuples(
                    connected_components(
                        create_df(spark, "a bigint, b bigint", edges), edges_per_task
                    )
                )
            )
            == expected
        )


def test_tiles_are_bounded_and_cover_each_probe_build_pair_once(spark):
    input_rows = [(0, n, n % 3 == 0, 1) for n in range(300)] + [
        (1, 300, True, 1),
        (1, 301, False, 1),
        (2, 302, True, 1),
    ]
    tiles_df = assign_grid_tiles(
        create_df(
            spark, "group bigint, id bigint, visitor boolean, weight int", input_rows
        ),
        block_weight=25,
    )
    tiled_rows = collect_tuples(tiles_df.select("group", "tile", "id", "visitor"))
    pair_counts = Counter(
        (probe[2], build[2])
        for probe in tiled_rows
        if probe[3]
        for build in tiled_rows
        if not build[3] and build[:2] == probe[:2]
    )
    assert pair_counts == Counter(
        (probe[1], build[1])
        for probe in input_rows
        if probe[2]
        for build in input_rows
        if not build[2] and build[0] == probe[0]
    )
    assert max(Counter(row[:2] for row in tiled_rows).values()) < 75


def test_bounded_sample_respects_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn(
        "kind", F.when(F.col("id") < 7, "rare").otherwise("common")
    )
    samples = [
        sorted(collect_tuples(bounded_sample(df.repartition(n), "id", 50, per="kind")))
        for n in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert Counter(kind for _, kind in samples[0]) == {"rare": 7, "common": 50}
    assert bounded_sample(df, "id", 50, budget=(F.lit(10), 95)).count() == 9


def test_splits_words_on_ascii_whitespace_only():
    words, offsets = split_words(
        pa.array(["skipped", " a\tb\x0bc\xa0d ", None, "", "e"])[1:]
    )
    assert words.to_pylist() == ["a", "b", "c\xa0d", "e"]
    assert offsets.tolist() == [0, 3, 3, 3, 4]


def test_text_slices_cover_input_without_splitting_texts():
    texts = pa.array(
        ["x" * size for size in (10, 3 * TEXT_SLICE_BYTES, 0, 5, TEXT_SLICE_BYTES)]
        + [None]
    )
    chunks = [texts[text_slice] for text_slice in iter_text_slices(texts)]
    assert len(chunks) > 1 and all(chunks) and pa.concat_arrays(chunks) == texts
