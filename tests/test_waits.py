"""Tests for anchored waits and pointer chain traversal against sequential reference results."""

import random

import pytest

from clickweir.operators.waits import compute_anchored_waits, follow_chain
from tests.support import assert_same_rows, create_events_df, create_df


def reference_waits(rows: list[tuple]) -> list[tuple]:
    waits, open_waits = [], {}
    for seq, (key, side, deadline, ts) in sorted(
        enumerate(rows, 1), key=lambda entry: entry[1][3]
    ):
        wait = open_waits.pop(key, None)
        if wait and ts <= wait["deadline"] and side != wait["side"]:
            wait["ended_ts"] = ts
        elif wait and ts <= wait["deadline"]:
            wait.update(size=wait["size"] + 1, last_ts=ts)
            open_waits[key] = wait
        elif deadline is not None:
            wait = dict(
                key=key,
                ts=ts,
                seq=seq,
                side=side,
                deadline=deadline,
                size=1,
                last_ts=ts,
                ended_ts=None,
            )
            open_waits[key] = wait
            waits.append(wait)
    return [tuple(wait.values()) for wait in waits]


@pytest.mark.parametrize(
    ("chunk_rows", "other_side_share"), [(1024, 0.3), (16, 0.3), (16, 0.0)]
)
def test_anchored_waits_match_sequential_reference(
    spark, tiny_blocks, chunk_rows, other_side_share
):
    rng, rows = random.Random(chunk_rows), []
    for _ in range(400):
        ts = rng.randrange(-20, 60)
        deadline = rng.choice([None, ts, ts + 2, ts + 2, ts + 2, ts + 15])
        rows.append(
            (
                rng.choice([1, 1, 1, 2, rng.randrange(99)]),
                rng.random() >= other_side_share,
                deadline,
                ts,
            )
        )
    waits_df = compute_anchored_waits(
        create_events_df(spark, "key int, side boolean, deadline timestamp", rows),
        ["key"],
        chunk_rows,
    )
    assert_same_rows(waits_df, reference_waits(rows))


def test_follow_chain_can_skip_whole_chunks_or_end_on_chunk_boundary(spark):
    pointers = {"far": {0: 13, 13: 14, 14: 15, 15: 24}, "border": {0: 3, 3: 4, 4: 8}}
    lengths = {"far": 27, "border": 8}
    rows = [
        (key, i, pointers[key].get(i, i + 1))
        for key, length in lengths.items()
        for i in range(length)
    ]
    visited_df = follow_chain(
        create_df(spark, "key string, index bigint, next bigint", rows),
        ["key"],
        chunk_rows=4,
    )
    expected = [("far", i) for i in (0, 13, 14, 15, 24, 25, 26)] + [
        ("border", i) for i in (0, 3, 4)
    ]
    assert_same_rows(visited_df.select("key", "index"), expected)
