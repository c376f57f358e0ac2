"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and crashes."""

import inspect
import os

import pytest
from pyspark.sql.streaming import StreamingQuery

from clickweir import jobs
from clickweir.queries import ads, items, orders, pages
from clickweir.session import DEFAULT_SETTINGS
from clickweir.sources.tables import Output
from clickweir.streaming.run import CATCH_UP, FINISH, LiveRun
from clickweir.streaming.shoppers import behavior_dedup_stream
from tests import deliveries, odd_logs
from tests.deliveries import (
    MAX_OUT_OF_ORDERNESS,
    crash_after_writes,
    split,
    make_crashing_replay,
)
from tests.statements import LIVE_QUERIES
from tests.support import assert_matches_sql, assert_same_rows

JOBS = {job.__name__: job for job in jobs.BATCH_JOBS + jobs.STREAMING_JOBS}


@pytest.mark.parametrize("query", LIVE_QUERIES)
def test_recovers_from_crash_after_first_write_of_batch(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(
        inspect.getmodule(query), "replay", make_crashing_replay(tmp_path)
    )
    assert_matches_sql(query(spark, odd_dir), odd_dir, LIVE_QUERIES[query])


@pytest.mark.parametrize(
    ("query", "writes"),
    [
        (ads.ad_clicks_by_province_stream, 3),
        (orders.order_timeout_stream, 3),
        (pages.hot_pages_stream, 4),
    ]
    + [(items.hot_items_table, 3)],
)
def test_recovers_from_crash_after_pending_state_is_written(
    spark, odd_dir, tmp_path, monkeypatch, query, writes
):
    monkeypatch.setattr(
        inspect.getmodule(query), "replay", make_crashing_replay(tmp_path, writes)
    )
    assert_matches_sql(query(spark, odd_dir), odd_dir, LIVE_QUERIES[query])


def test_unconfigured_session_defaults_to_rocksdb_state_store(
    spark, odd_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    for key in DEFAULT_SETTINGS:
        session.conf.unset(key)
    monkeypatch.setattr(items, "replay", make_crashing_replay(tmp_path))
    assert_matches_sql(
        items.hot_items_stream(session, odd_dir), odd_dir, items.HOT_ITEMS_SQL
    )
    assert {key: session.conf.get(key) for key in DEFAULT_SETTINGS} == DEFAULT_SETTINGS
    assert list(tmp_path.rglob("*.changelog"))


def test_rocksdb_row_count_tracking_is_opt_in_and_can_change_on_restart(
    spark, tmp_path, monkeypatch
):
    state_row_counts = []
    original_await_termination = StreamingQuery.awaitTermination

    def spy_await_termination(query):
        original_await_termination(query)
        state_row_counts.append(query.recentProgress[0].stateOperators[0].numRowsTotal)

    def run_job(mode: str, rows: list[tuple], settings: dict[str, str]) -> None:
        session = spark.newSession()
        for key in DEFAULT_SETTINGS:
            session.conf.unset(key)
        for key, value in settings.items():
            session.conf.set(key, value)
        output = Output(session, str(tmp_path / "output"))
        behavior_dedup_stream(
            LiveRun(output, mode),
            deliveries.write_input_file(tmp_path, "behavior_log", rows),
        )

    monkeypatch.setattr(StreamingQuery, "awaitTermination", spy_await_termination)
    null_event = (None, None, None, None, 50)
    view_event = (1, 5, 1, "pv", 51)
    run_job(
        CATCH_UP,
        [(1, *null_event), (2, *view_event)],
        {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"},
    )
    run_job(FINISH, [(3, *null_event), (4, *view_event)], {})
    assert_same_rows(
        Output(spark, str(tmp_path / "output")).read("events"), [null_event, view_event]
    )
    assert state_row_counts == [2, 0]


@pytest.mark.parametrize(
    ("backfill", "tables"),
    [
        ("order_timeout", ["paid", "timeouts"]),
        ("login_fail_pairs", ["alerts"]),
        ("abandoned_carts", ["reminders"]),
        ("tx_interval_match", ["pairs"]),
        (
            "tx_reconcile",
            ["matched", "unmatched_pays", "unmatched_receipts", "superseded"],
        ),
    ],
)
def test_stream_assigns_same_csv_sequence_numbers_as_backfill(
    spark, tmp_path, backfill, tables
):
    logs = [
        jobs.INPUTS[name]
        for name in inspect.signature(JOBS[backfill]).parameters
        if name in jobs.INPUTS
    ]
    paths = [str(tmp_path / log.name) for log in logs]
    output = Output(spark, str(tmp_path / "output"))

    def write_input_batch(batch_index: int) -> None:
        for log in logs:
            rows = [
                row
                for row in odd_logs.generate_edge_case_rows()[log.name]
                if None not in row and 0 <= row[-1] < 2**31
            ]
            csv_path = tmp_path / log.name / f"{batch_index}.csv"
            csv_path.parent.mkdir(exist_ok=True)
            csv_path.write_text(
                "".join(
                    ",".join(map(str, row[1:])) + "\n"
                    for row in split(log.name, rows)[batch_index]
                )
            )
            os.utime(csv_path, (odd_logs.MIDNIGHT + batch_index,) * 2)

    def run_job(mode: str) -> None:
        JOBS[f"{backfill}_stream"](
            LiveRun(output, mode, "text"), *paths, disorder=MAX_OUT_OF_ORDERNESS
        )

    write_input_batch(0)
    run_job(CATCH_UP)
    write_input_batch(1)
    with crash_after_writes(1):
        run_job(CATCH_UP)
    write_input_batch(2)
    run_job(FINISH)
    expected_df = JOBS[backfill](
        *(log.read(spark, path, "text") for log, path in zip(logs, paths, strict=True))
    )
    assert (
        output.read(*tables).dtypes == expected_df.dtypes and not expected_df.isEmpty()
    )
    assert_same_rows(output.read(*tables), expected_df)
