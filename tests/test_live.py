"""Tests for streaming job behavior: when results are emitted and which rows are rejected."""

import math
import re
import threading
import time
from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickweir.functions.times import HOUR, MILLISECOND, MINUTE, SECOND, ZERO
from clickweir.operators.ranking import apply_changelog
from clickweir.queries import pages as page_queries
from clickweir.queries import visitors as visitor_queries
from clickweir.sources.logs import ORDERS
from clickweir.sources.tables import Output
from clickweir.streaming import (
    ads,
    feeds,
    ingest,
    items,
    logins,
    orders,
    pages,
    payments,
    shoppers,
    visitors,
)
from clickweir.streaming.run import CATCH_UP, FINISH, FOLLOW, LiveRun, MicroBatch
from tests.deliveries import crash_after_writes, write_input_file, make_crashing_replay
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_duckdb_rows,
    record_written_plans,
    collect_tuples,
)


class StreamingJobHarness:
    """Manage a job's input and output directories so tests can add text files between runs."""

    def __init__(self, spark, base_dir: Path):
        self.folder = base_dir
        self.output = Output(spark, str(base_dir / "output"))

    def drop(self, *lines: str, feed: str = "input") -> str:
        feed_dir = self.folder / feed
        feed_dir.mkdir(parents=True, exist_ok=True)
        (feed_dir / f"{len(list(feed_dir.iterdir()))}.csv").write_text(
            "".join(f"{line}\n" for line in lines)
        )
        return str(feed_dir)

    def run(self, mode: str = CATCH_UP, **settings) -> LiveRun:
        return LiveRun(self.output, mode, "text", **settings)

    def rows(self, table: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_tuples(self.output.read(table).select(*columns or "*")), key=str
        )


@pytest.fixture
def rig(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def make_request_line(second: int, url: str) -> str:
    return f"192.0.2.1 - - 01/01/1970:00:{second // 60:02}:{second % 60:02} +0000 GET {url}"


def test_emits_window_once_after_watermark_and_rejects_bad_rows(rig):
    def run_job(mode: str, *lines: str) -> None:
        items.hot_items_stream(
            rig.run(mode), rig.drop(*lines), size=2 * MINUTE, slide=MINUTE, n=1
        )

    run_job(
        CATCH_UP,
        "1,5,1,pv,61",
        "1,6,1,pv,62",
        "2,6,1,pv,63",
        "1,x,1,pv,999",
        "1,5,1,buy,119",
    )
    assert rig.rows("ranking") == []
    run_job(CATCH_UP, "1,7,1,buy,600")
    assert rig.rows("ranking") == [(120, 6, 2, 1), (180, 6, 2, 1)]
    run_job(FINISH, "1,5,1,pv,65", "1,7,1,pv,600")
    assert rig.rows("ranking") == [
        (120, 6, 2, 1),
        (180, 6, 2, 1),
        (660, 7, 1, 1),
        (720, 7, 1, 1),
    ]
    assert rig.rows("rejects", "line", "reason") == [
        ("1,5,1,pv,65", "late"),
        ("1,x,1,pv,999", "bad_number"),
    ]
    expected_text = (
        "时间：1970-01-01 00:02:00.0\nTop1: 商品ID=6  访问量=2\n=====================\n"
    )
    assert rig.rows("leaderboards")[0] == (120, expected_text)


@pytest.mark.parametrize(
    ("job", "table"),
    [(items.hot_items_sql, "changelog"), (items.hot_items_table, "result")],
)
def test_new_top_item_retracts_previous_top_item(rig, job, table):
    for lines in (["1,5,1,pv,61"], ["1,6,1,pv,62", "2,6,1,pv,62"]):
        job(rig.run(), rig.drop(*lines), size=MINUTE, slide=MINUTE, n=1)
    assert rig.rows(table, "is_add", "item_id", "cnt") == [
        (False, 5, 1),
        (True, 5, 1),
        (True, 6, 2),
    ]


def test_stream_and_counts_are_queryable_by_name(spark, rig, tmp_path):
    path = rig.drop("1,5,1,pv,61", "1,6,1,pv,61")
    items.hot_items_table(
        rig.run(), path, table="all_counts", size=MINUTE, slide=MINUTE, n=1
    )
    items.hot_items_sql(
        StreamingJobHarness(spark, tmp_path / "other").run(), path, view="clicks"
    )
    assert_same_rows(
        spark.sql("SELECT item_id, cnt, window_end FROM all_counts"),
        [(5, 1, 120), (6, 1, 120)],
    )
    assert spark.table("clicks").isStreaming
    assert spark.table("clicks").columns == ["item_id", "behavior", "ts", "clock"]


def test_ranks_new_windows_without_reaggregating_counts(rig, monkeypatch):
    plans = record_written_plans(monkeypatch)
    items.hot_items_table(rig.run(), rig.drop("1,5,1,pv,61", "1,6,1,pv,62"))
    assert any("WindowGroupLimit" in plan for plan in plans)
    assert not any(
        re.search(r"hashpartitioning\(window_end#\d+, item_id", plan) for plan in plans
    )


def test_looks_up_only_windows_that_may_have_stored_counts(rig, monkeypatch):
    looked_up_windows = []
    original_stored = MicroBatch.stored

    def spy_stored(batch, name, df, *keys):
        if name == "counts":
            looked_up_windows.append(
                sorted(
                    end for (end,) in collect_tuples(df.select("window_end").distinct())
                )
            )
        return original_stored(batch, name, df, *keys)

    monkeypatch.setattr(MicroBatch, "stored", spy_stored)
    batches = [
        [(None, 61), (5, None)],
        [(5, 61), (6, 62), (6, 62), (7, 181)],
        [(8, -1), (5, 63), (5, 63), (None, 64), (8, 121), (7, 182), (9, 241)],
        [],
    ]
    for batch_index, views in enumerate(batches):
        rows = [
            (10 * batch_index + i, None, item, 1, "pv", second)
            for i, (item, second) in enumerate(views)
        ]
        path = write_input_file(rig.folder, "behavior_log", rows)
        items.hot_items_table(
            LiveRun(rig.output, CATCH_UP),
            path,
            table="counts",
            size=MINUTE,
            slide=MINUTE,
            n=1,
        )

    top_items = [
        (8, 1, 0, 1),
        (5, 3, 120, 1),
        (8, 1, 180, 1),
        (7, 2, 240, 1),
        (9, 1, 300, 1),
    ]
    assert_same_rows(
        apply_changelog(rig.output.read("result").drop("label")), top_items
    )
    assert rig.rows("counts") == [
        (0, 8, 1),
        (120, 5, 3),
        (120, 6, 2),
        (180, 8, 1),
        (240, 7, 2),
        (300, 9, 1),
    ]
    assert rig.rows("rejects", "seq", "reason") == [
        (0, "missing_item_id"),
        (1, "missing_ts"),
        (23, "missing_item_id"),
    ]
    assert looked_up_windows == [[], [], [120, 180, 240], []]


def test_late_event_counts_in_open_windows_for_stream_and_sql_jobs(
    spark, rig, tmp_path
):
    sql_harness = StreamingJobHarness(spark, tmp_path / "sql")
    window_options = {"size": 3 * MINUTE, "slide": MINUTE}
    for mode, lines in [
        (CATCH_UP, ["1,5,1,pv,601", "1,6,1,buy,720"]),
        (FINISH, ["1,7,1,pv,719", "1,8,1,pv,599"]),
    ]:
        path = rig.drop(*lines)
        items.hot_items_stream(rig.run(mode), path, **window_options)
        items.hot_items_sql(sql_harness.run(mode), path, **window_options)
    expected = [
        (660, 5, 1, 1),
        (720, 5, 1, 1),
        (780, 5, 1, 1),
        (780, 7, 1, 2),
        (840, 7, 1, 1),
    ]
    assert rig.rows("ranking") == expected
    final_df = apply_changelog(sql_harness.output.read("changelog"))
    assert_same_rows(
        final_df.select("window_end", "item_id", "cnt", "row_num"), expected
    )
    assert (
        rig.rows("rejects", "line")
        == sql_harness.rows("rejects", "line")
        == [("1,8,1,pv,599",)]
    )


def test_hot_items_sql_finds_top_n_candidates_in_two_passes(rig, monkeypatch):
    plans = record_written_plans(monkeypatch)
    items.hot_items_sql(
        rig.run(), rig.drop("1,5,1,pv,601", "2,5,1,pv,602", "1,6,1,pv,603"), n=1
    )
    assert (
        len(
            re.findall(
                r"hashpartitioning\(item_id#\d+L, \d+\), REPARTITION_BY_NUM",
                "".join(plans),
            )
        )
        == 2
    )
    assert not any("LeftSemi" in plan for plan in plans)
    assert rig.rows("changelog", "item_id", "cnt") == [(5, 2)] * 12


def test_hot_items_sql_evicts_closed_windows_from_state(spark, rig):
    items.hot_items_sql(rig.run(), rig.drop("1,5,1,pv,601", "1,6,1,fav,9000"))
    state_df = spark.read.format("statestore").load(
        f"{rig.output.folder.path}/_checkpoint"
    )
    assert_same_rows(state_df.groupBy("key.item_id").count(), [(6, 1)])


@pytest.mark.parametrize(("start", "size"), [(6000, 180), (6000, 150), (-6000, 180)])
def test_hot_items_sql_stores_one_count_per_pane_and_sums_across_batches(
    spark, rig, start, size
):
    batches = [
        [(5, 1), (6, 2), (6, 3), (7, 4)],
        [(5, 61), (5, 62), (7, 5), (7, 40), (7, 41)],
    ]
    for batch_index, views in enumerate(batches):
        rows = [
            (10 * batch_index + i, 1, item, 1, "pv", start + second)
            for i, (item, second) in enumerate(views)
        ]
        path = write_input_file(rig.folder, "behavior_log", rows)
        items.hot_items_sql(
            LiveRun(rig.output, CATCH_UP), path, size=size * SECOND, slide=MINUTE, n=1
        )

    views, expected = [*batches[0], *batches[1]], []
    for offset in range(-120, 120, 60):
        [(item, count)] = Counter(
            item for item, second in views if offset <= second < offset + size
        ).most_common(1)
        expected.append((item, count, start + offset + size, 1))
    assert_same_rows(apply_changelog(rig.output.read("changelog")), expected)
    state_df = spark.read.format("statestore").load(
        f"{rig.output.folder.path}/_checkpoint"
    )
    assert state_df.count() == len(
        {(item, second // math.gcd(size, 60)) for item, second in views}
    )


@pytest.mark.parametrize(("echo", "expected"), [(0, [0]), (5, [0, 1])])
def test_no_data_batch_caches_events_only_when_echo_is_enabled(
    rig, monkeypatch, echo, expected
):
    cached_batch_ids = []
    original_cache = MicroBatch.cache

    def spy_cache(batch, df):
        cached_batch_ids.append(batch.id)
        return original_cache(batch, df)

    monkeypatch.setattr(MicroBatch, "cache", spy_cache)
    shoppers.behavior_dedup_stream(
        rig.run(FINISH, echo=echo), rig.drop("1,5,1,pv,61", "1,5,1,pv,61")
    )
    assert rig.rows("events") == [(1, 5, 1, "pv", 61)]
    assert cached_batch_ids == expected


def test_writes_edge_case_events_exactly_once_after_crash_in_no_data_batch(rig):
    def run_job(mode: str, first_seq: int, *events: tuple) -> None:
        path = write_input_file(
            rig.folder,
            "behavior_log",
            [(seq, *event) for seq, event in enumerate(events, first_seq)],
        )
        shoppers.behavior_dedup_stream(LiveRun(rig.output, mode), path, disorder=ZERO)

    null_event = (None, None, None, None, 50)
    pre_epoch_event = (1, 5, 1, "", -7)
    latest_event = (1, 5, 1, "pv", 100)
    with crash_after_writes(1):
        run_job(
            CATCH_UP,
            0,
            null_event,
            null_event,
            pre_epoch_event,
            pre_epoch_event,
            latest_event,
            (1, 5, 1, "pv", None),
        )
    assert_same_rows(rig.rows("events"), [null_event, pre_epoch_event])
    run_job(CATCH_UP, 10, null_event, latest_event, (2, 5, 1, "pv", 200))
    run_job(FINISH, 20)
    assert_same_rows(
        rig.rows("events"),
        [null_event, pre_epoch_event, latest_event, (2, 5, 1, "pv", 200)],
    )
    assert_same_rows(
        rig.rows("rejects", "seq", "reason"), [(5, "missing_ts"), (10, "late")]
    )


def test_rejects_malformed_lines_in_later_batches_of_same_run(rig):
    # The malformed line is synthetic test data.
    for line in ("1,5,1,pv,61", "1,x,1,pv,62", "1,6,1,pv,99"):
        path = rig.drop(line)
        time.sleep(0.02)
    shoppers.behavior_dedup_stream(rig.run(files_per_batch=1), path)
    assert rig.rows("events") == [(1, 5, 1, "pv", 61)]
    assert rig.rows("rejects", "line", "reason") == [("1,x,1,pv,62", "bad_number")]


def test_no_data_batch_preserves_state_when_no_pane_closes(rig):
    for mode, line in [
        (CATCH_UP, "1,5,1,pv,10"),
        (CATCH_UP, "2,5,1,pv,20"),
        (FINISH, "1,5,1,pv,30"),
    ]:
        visitors.unique_visitors_stream(rig.run(mode), rig.drop(line))
    assert rig.rows("visitors") == [(3600, 2)]


def test_page_views_advance_watermark_and_trigger_cart_reminder(rig):
    for lines, reminders in [
        (["1,5,1,cart,100", "2,6,1,pv,1002"], []),
        (["2,6,1,pv,1003"], [(1, 5, 1, 100, 1000)]),
    ]:
        shoppers.abandoned_carts_stream(rig.run(), rig.drop(*lines))
        assert rig.rows("reminders") == reminders


def test_redelivered_late_record_is_counted_once(rig, tmp_path):
    def make_record(offset: int, item: int, second: int) -> tuple:
        return offset, "views", 0, f"1,{item},1,pv,{second}", 0

    first_record = make_record(1, 5, 601)
    late_record = make_record(3, 5, 602)
    options = {"size": 3 * MINUTE, "slide": MINUTE, "n": 1}
    batches = [
        [first_record, make_record(2, 6, 660)],
        [first_record, late_record],
        [late_record],
    ]
    for mode, records in zip([CATCH_UP, CATCH_UP, FINISH], batches, strict=True):
        broker = write_input_file(tmp_path, "topic_records", records)
        items.hot_items_from_topic(
            LiveRun(rig.output, mode),
            broker,
            topic="views",
            start="earliest",
            **options,
        )
    assert rig.rows("ranking") == [
        (660, 5, 1, 1),
        (720, 5, 2, 1),
        (780, 5, 2, 1),
        (840, 6, 1, 1),
    ]


def test_page_view_closes_conversion_windows_and_late_event_skips_only_closed_ones(rig):
    lines = (
        "1,5,9,cart,61",
        "2,5,9,pv,120",
        "1,6,9,buy,62",
        "3,5,9,cart,5",
        "2,5,9,pv,180",
    )
    shoppers.cart_conversion_stream(
        rig.run(), rig.drop(*lines), size=2 * MINUTE, slide=MINUTE
    )
    assert rig.rows("conversion") == [(120, 9, 1, 0, 0, 0.0), (180, 9, 1, 1, 1, 1.0)]
    assert rig.rows("late_actions", "seq", "watermark_ts") == [(4, 120)]
    assert rig.rows("_carried/spans") == []


def test_resequence_emits_lines_in_event_time_order_and_evicts_them_from_state(rig):
    def run_job(*lines: str) -> list[tuple]:
        rig.drop(*lines, feed="input/receipt")
        feeds.feed_resequence_stream(rig.run(), str(rig.folder / "input"))
        return rig.rows("released", "release_no", "line_no", "line")

    assert run_job("a,x,103", "b,x,100", "broken") == [(1, 2, "b,x,100")]
    assert run_job("c,x,99", "d,x,102", "e,x,106") == [
        (1, 2, "b,x,100"),
        (2, 5, "d,x,102"),
        (3, 1, "a,x,103"),
    ]
    assert [
        rig.rows(table, "line_no") for table in ("late", "no_time", "_carried/held")
    ] == [[(4,)], [(3,)], [(6,)]]


def test_late_request_updates_ranking_only_within_allowed_lateness(rig):
    def run_job(*lines: str) -> None:
        pages.hot_pages_stream(
            rig.run(), rig.drop(*lines), size=10 * SECOND, slide=10 * SECOND, n=1
        )

    run_job(make_request_line(1, "/b"), make_request_line(70, "/"))
    assert rig.rows("ranking") == [(10, "/b", 1, 1)]
    run_job(
        make_request_line(2, "/a"),
        make_request_line(71, "/"),
        make_request_line(3, "/b"),
        "cut short",
    )
    assert rig.rows("ranking") == [(10, "/a", 1, 1)]
    assert rig.rows("late_requests", "ts", "url", "watermark_ts") == [(3, "/b", 70)]
    assert rig.rows("rejects", "line", "reason") == [("cut short", "no_url")]
    expected_text = "时间：1970-01-01 00:00:10.0\nTop:1:  页面url=/a 访问量：1\n=====================\n"
    assert rig.rows("leaderboards") == [(10, expected_text)]


def test_emits_every_intermediate_page_ranking(spark, odd_dir):
    sql = f"""SELECT w, watermark >= w AND watermark NOT NULL, greatest(w, watermark), url
              FROM {page_queries.ACCEPTED_REQUESTS}"""
    expected = []
    for window_end, requests in groupby(
        sorted(fetch_duckdb_rows(odd_dir, sql)), lambda row: row[0]
    ):
        counts, previous_ranking = Counter(), None
        for (is_revision, as_of), group in groupby(requests, lambda row: row[1:3]):
            counts.update(row[3] for row in group)
            ranking = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[
                :5
            ]
            if ranking != previous_ranking:
                expected += [
                    (window_end, as_of, *entry, rank, is_revision)
                    for rank, entry in enumerate(ranking, 1)
                ]
            previous_ranking = ranking
    assert any(row[-1] for row in expected)
    assert_same_rows(
        page_queries.hot_pages_live_updates(spark, odd_dir).drop("push"), expected
    )


def test_latest_updates_match_final_rankings_after_restarts(spark, odd_dir, tmp_path):
    updates_df = make_crashing_replay(tmp_path)(
        spark, odd_dir, pages.hot_pages_live_updates, "access_log"
    ).read("updates")
    latest_entry = F.max_by(
        F.struct("url", "cnt"), F.struct("as_of", "is_revision", "push")
    ).alias("entry")
    final_df = (
        updates_df.groupBy("window_end", "rank")
        .agg(latest_entry)
        .select("window_end", "entry.*", "rank")
    )
    assert_matches_sql(final_df, odd_dir, page_queries.REVISED_HOT_PAGES_SQL)
    initial_updates_df = updates_df.filter("NOT is_revision").select(
        "window_end", "rank"
    )
    assert initial_updates_df.count() == initial_updates_df.distinct().count()


def test_sketches_survive_restarts(spark, odd_dir, tmp_path):
    output = make_crashing_replay(tmp_path)(
        spark, odd_dir, visitors.daily_visitors_approx_stream, "behavior_log"
    )
    assert_same_rows(
        output.read("visitors"),
        visitor_queries.daily_visitors_approx_stream(spark, odd_dir),
    )


def test_bloom_upsert_includes_open_windows_and_is_idempotent(rig):
    lines = "1,5,1,pv,10", "2,5,1,pv,11", "9,5,1,pv,12"
    for _ in range(2):
        visitors.unique_visitors_bloom_upsert(rig.run(), rig.drop(*lines), bits=8)
        assert rig.rows("visitors") == [(3600, 2)]


def test_emits_burst_alert_when_other_users_advance_watermark_past_deadline(rig):
    def run_job(*lines: str) -> list[tuple]:
        logins.login_fail_bursts_stream(rig.run(), rig.drop(*lines))
        return rig.rows("alerts")

    assert run_job("1,a,fail,101", "1,a,fail,100", "2,a,success,105") == []
    assert run_job("2,a,success,106") == [
        (1, 100, 101, 2, "login fail in 2s for 2 times.")
    ]


def test_equal_timestamps_preserve_arrival_order_within_and_across_files(rig):
    orders.order_status_stream(
        rig.run(),
        rig.drop("1,create,,100", "1,pay,t,100", "2,pay,u,100", "3,create,,100"),
    )
    orders.order_status_stream(
        rig.run(FINISH), rig.drop("2,create,,100", "3,pay,v,1001", "4,pay,w,100")
    )
    assert rig.rows("paid", "order_id", "status") == [
        (1, "paid"),
        (2, "paid_before_create"),
    ]
    assert rig.rows("exceptions", "order_id", "status") == [
        (3, "paid_late"),
        (4, "pay_without_create"),
    ]


def test_parses_input_with_bom_and_crlf_line_endings(rig):
    orders.order_timeout_stream(
        rig.run(FINISH), rig.drop("\N{BYTE ORDER MARK}1,create,,100\r", "1,pay,t,101\r")
    )
    assert rig.rows("paid", "order_id", "pay_ts") == [(1, 101)]
    assert rig.rows("rejects") == []


def test_click_blacklist_handles_late_clicks_and_evicts_closed_days(spark, rig):
    batches = [
        ["1,1,a,b,10", "1,1,a,b,10", "2,1,a,b,11"],
        ["1,1,a,b,9", "1,1,a,b,12", "1,1,a,b,86400"],
    ]
    for lines in [*batches, ["4,1,a,b,13", "3,1,a,b,86401"]]:
        ads.ad_click_blacklist_stream(rig.run(), rig.drop(*lines), limit=2)
    assert rig.rows("passed", "user_id", "ts") == [
        (1, 10),
        (1, 10),
        (1, 86400),
        (2, 11),
    ]
    assert rig.rows("warnings", "user_id", "warned_ts", "message") == [
        (1, 9, "click over 2 times today")
    ]
    assert rig.rows("rejects", "line", "reason") == [("4,1,a,b,13", "late")]
    assert rig.rows("_carried/held", "user_id", "arrived") == [(3, 1), (3, None)]
    assert (
        spark.read.format("statestore")
        .load(f"{rig.output.folder.path}/_checkpoint")
        .count()
        == 2
    )


def test_late_click_counts_only_in_open_windows(rig):
    for mode, lines in [
        (CATCH_UP, ["1,1,a,b,61", "2,1,a,b,130"]),
        (FINISH, ["3,1,a,b,62", "4,1,a,b,5"]),
    ]:
        ads.ad_clicks_by_province_stream(
            rig.run(mode), rig.drop(*lines), size=2 * MINUTE, slide=MINUTE
        )
    assert rig.rows("counts") == [("a", 120, 1), ("a", 180, 3), ("a", 240, 1)]
    assert rig.rows("rejects", "line", "reason") == [("4,1,a,b,5", "late")]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (payments.tx_reconcile_stream, "matched"),
        (payments.tx_interval_match_stream, "pairs"),
    ],
)
def test_buffers_payments_while_receipt_stream_lags(rig, job, table):
    job(
        rig.run(),
        rig.drop("1,pay,a,100", "2,pay,b,9000", feed="pays"),
        rig.drop("z,card,50", feed="receipts"),
    )
    job(
        rig.run(FINISH),
        rig.drop("3,create,,9001", feed="pays"),
        rig.drop("a,card,102", feed="receipts"),
    )
    assert rig.rows(table, "tx_id", "pay_ts", "receipt_ts") == [("a", 100, 102)]
    assert rig.rows("rejects") == []


def test_interval_join_keeps_rows_at_watermark_and_evicts_expired_state(rig):
    batches = [
        (["1,pay,a,10", "2,pay,b,500"], ["a,card,10", "z,card,500"]),
        ([], ["b,card,500", "b,card,499"]),
    ]
    for payment_lines, receipt_lines in batches:
        paths = rig.drop(*payment_lines, feed="pays"), rig.drop(
            *receipt_lines, feed="receipts"
        )
        payments.tx_interval_match_stream(rig.run(), *paths, disorder=ZERO)
    assert rig.rows("pairs", "tx_id", "receipt_ts") == [("a", 10), ("b", 500)]
    assert rig.rows("rejects", "line", "reason") == [("b,card,499", "late")]
    assert rig.rows("_carried/recent", "side", "tx_id") == [
        ("pay", "b"),
        ("receipt", "b"),
        ("receipt", "z"),
    ]


def test_interval_join_spreads_skewed_key_across_tasks(rig):
    paths = rig.drop(*["1,pay,t,100"] * 8000, feed="pays"), rig.drop(
        *["t,card,100"] * 5, feed="receipts"
    )
    payments.tx_interval_match_stream(rig.run(), *paths)
    rows_per_task = [
        count
        for _, count in collect_tuples(
            rig.output.read("pairs").groupBy(F.input_file_name()).count()
        )
    ]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) < 30_000


def test_finish_mode_with_small_batches_reads_all_files_first(rig):
    for hour in range(3):
        path = rig.drop(f"1,5,1,pv,{hour * 3600 + 1}")
        time.sleep(0.02)
    visitors.unique_visitors_stream(rig.run(FINISH, files_per_batch=1), path, size=HOUR)
    assert_same_rows(rig.rows("visitors"), [(3600, 1), (7200, 1), (10800, 1)])


def test_follow_mode_processes_new_files_until_stopped(spark, rig, capsys):
    run = rig.run(FOLLOW, interval=100 * MILLISECOND, echo=5)
    job_thread = threading.Thread(
        target=ingest.access_log_ingest,
        args=(run, rig.drop(make_request_line(1, "/first"))),
    )
    job_thread.start()
    while job_thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    [query] = spark.streams.active
    try:
        query.processAllAvailable()
        rig.drop(make_request_line(2, "/second"))
        query.processAllAvailable()
    finally:
        query.stop()
        job_thread.join()
    assert rig.rows("requests", "url") == [("/first",), ("/second",)]
    assert "|requests|" in capsys.readouterr().out


def test_ingest_is_idempotent_and_output_is_readable_downstream(spark, rig):
    rig.drop(
        "1,create,,100",
        "order_id,event_type,tx_id,time",
        "1,pay,t,101",
        feed="input/order",
    )
    rig.drop("t,card,102", feed="input/receipt")
    rig.drop("1,2", feed="input/refund")
    for _ in range(2):
        ingest.csv_ingest(rig.run(), str(rig.folder / "input"), feeds=("order",))
    orders_df = ORDERS.read(spark, rig.output.table("order").folder.path)
    assert_same_rows(orders_df, [(1, 1, "create", "", 100), (3, 1, "pay", "t", 101)])
    assert rig.rows("rejects", "feed", "reason") == [
        ("order", "bad_number"),
        ("refund", "unknown_feed"),
    ]
    assert all(
        path.endswith(f"{feed}/0.csv")
        for feed, path in rig.rows("rejects", "feed", "origin.file_path")
    )
    assert not rig.output.table("receipt").exists()


def test_strict_mode_fails_on_first_malformed_line_and_loads_nothing(rig):
    path = rig.drop(make_request_line(1, "/"), "first bad line", "second bad line")
    with pytest.raises(
        StreamingQueryException, match="2 rows cannot be used.*first bad line"
    ):
        ingest.access_log_ingest(rig.run(strict=True), path)
    assert not rig.output.table("requests").exists()


def test_parses_log_timestamps_in_configured_time_zone(rig):
    ingest.access_log_ingest(
        rig.run(), rig.drop(make_request_line(1, "/")), time_zone="Asia/Shanghai"
    )
    assert rig.rows("requests", "ts") == [(1 - 8 * 3600,)]
