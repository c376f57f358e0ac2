"""Boundary tests for the business rules, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from clickweir.functions.hashing import bloom_bit_index
from clickweir.functions.parsing import log_time, parse_strict_integer
from clickweir.functions.times import MINUTE
from clickweir.plans import (
    ads,
    items,
    logins,
    orders,
    pages,
    payments,
    shoppers,
    site,
    visitors,
)
from tests.support import assert_same_rows, create_events_df, create_df

BEHAVIOR_SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string"
REQUEST_SCHEMA = "ip string, url string"
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)
LOGIN_SCHEMA = "user_id bigint, event_type string"
ORDER_SCHEMA = "order_id bigint, event_type string, tx_id string"
RECEIPT_SCHEMA = "tx_id string, pay_channel string"


def test_login_fail_bursts_and_pairs_differ_at_boundaries(spark):
    attempts = {
        1: [("fail", 0), ("fail", 2)],
        2: [("fail", 0), ("fail", 1), ("success", 2)],
        3: [("fail", 0), (None, 0), ("fail", 1)],
        4: [("fail", second) for second in (4, 3, 2, 1, 0)],
    }
    df = create_events_df(
        spark,
        LOGIN_SCHEMA,
        [(user, *attempt) for user, history in attempts.items() for attempt in history],
    )
    assert_same_rows(
        logins.login_fail_bursts(df).drop("message"),
        [(1, 0, 2, 2), (4, 0, 2, 3), (4, 3, 4, 2)],
    )
    pairs_df = logins.login_fail_pairs(df).select("user_id", "first_fail_ts")
    assert_same_rows(pairs_df, [(2, 0), (4, 0), (4, 1), (4, 2), (4, 3)])


def test_order_outcomes(spark):
    histories = {
        1: [("create", 0), ("modify", 5), ("pay", 899)],
        2: [("create", 0), ("create", 1), ("pay", 900)],
        3: [("pay", 0), ("create", 0)],
        4: [("create", 0)],
        5: [("pay", 0)],
    }
    df = create_events_df(
        spark,
        ORDER_SCHEMA,
        [
            (order, event_type, "", ts)
            for order, history in histories.items()
            for event_type, ts in history
        ],
    )
    statuses = [
        "paid",
        "paid_late",
        "paid_before_create",
        "timeout",
        "pay_without_create",
    ]
    assert_same_rows(
        orders.order_status(df).select("order_id", "status"),
        list(enumerate(statuses, 1)),
    )
    outcomes_df = orders.order_timeout(df).select("order_id", "pay_ts", "timeout_ts")
    assert_same_rows(
        outcomes_df,
        [
            (1, 899, None),
            (2, None, 900),
            (2, 900, None),
            (3, None, 900),
            (4, None, 900),
        ],
    )


def test_receipt_matching_at_join_interval_bounds(spark):
    offsets = {"a": -4, "b": -3, "c": 5, "d": 6, "e": 2, "": 0, None: 0}
    payments_df = create_events_df(
        spark,
        ORDER_SCHEMA,
        [*((1, "pay", tx, 10) for tx in offsets), (2, "modify", "e", 11)],
    )
    receipts_df = create_events_df(
        spark,
        RECEIPT_SCHEMA,
        [(tx, "card", 10 + offset) for tx, offset in offsets.items()],
    )
    pairs_df = payments.tx_interval_match(payments_df, receipts_df).select(
        "tx_id", "order_id"
    )
    assert_same_rows(pairs_df, [("b", 1), ("c", 1), ("e", 1), ("e", 2)])

    expected = [
        ("b", "matched", 1),
        ("c", "matched", 1),
        ("e", "superseded", 1),
        ("e", "matched", 2),
    ]
    expected += [
        (tx, *unmatched)
        for tx in "ad"
        for unmatched in [("unmatched_pay", 1), ("unmatched_receipt", None)]
    ]
    assert_same_rows(
        payments.tx_reconcile(payments_df, receipts_df).select(
            "tx_id", "status", "order_id"
        ),
        expected,
    )


def test_click_limit_applies_per_user_ad_and_day(spark):
    clicks = [(1, 1, 86_399)] * 4 + [(1, 2, 86_399), (1, 1, 86_400), (1, None, 5)]
    result_df = ads.ad_click_blacklist(
        create_events_df(spark, "user_id bigint, ad_id bigint", clicks), limit=2
    )
    expected = [(seq, "kept", None) for seq in (1, 2, 5, 6)]
    expected += [(3, "warned", 86_400), (4, "dropped", 86_400), (7, "invalid", None)]
    assert_same_rows(result_df.select("seq", "status", "blocked_until"), expected)


def test_gap_of_exactly_30_minutes_continues_session(spark):
    views = [(1, 5, "pv", ts) for ts in (0, 1800, 3601)]
    df = create_events_df(
        spark, "user_id bigint, item_id bigint, behavior string", views
    )
    assert_same_rows(
        shoppers.user_sessions(df),
        [(1, 0, 1800, 2, 2, 0, 1), (1, 3601, 3601, 1, 1, 0, 1)],
    )


def test_receipt_offset_buckets_split_at_interval_bounds_and_match_daily_settlement(
    spark,
):
    # Receipt "a" is four seconds early for its closest payment, but within the join interval of the other one.
    payments_df = create_events_df(
        spark,
        ORDER_SCHEMA,
        [(1, "pay", "a", 109), *((1, "pay", tx, 100) for tx in "abcdefg")],
    )
    offsets = {"a": 5, "b": -3, "c": 0, "d": -4, "e": 6, "f": 7, "g": 8, "unpaid": 0}
    receipts_df = create_events_df(
        spark,
        RECEIPT_SCHEMA,
        [(tx, "card", 100 + offset) for tx, offset in offsets.items()],
    )
    expected = [
        ("in_time", -3, 5, 3, 3 / 8),
        ("early", -4, -4, 1, 4 / 8),
        ("late", 6, 6, 1, 4 / 8),
    ]
    expected += [("late", 7, 8, 2, 6 / 8), ("no_payment", None, None, 1, None)]
    assert_same_rows(
        payments.receipt_offset_profile(payments_df, receipts_df).drop("pay_channel"),
        expected,
    )
    assert_same_rows(
        payments.channel_settlement_daily(payments_df, receipts_df),
        [(FIRST_DAY, "card", 8, 3, 4, 1, 3 / 8)],
    )


def test_item_rankings_by_visitors_by_growth_and_after_corrections(spark):
    views = [
        (1, 5, 0),
        (1, 5, 1),
        (2, 6, 2),
        (1, 5, 60),
        (3, 6, 3),
        (4, 6, 4),
        (1, 7, 61),
    ]
    df = create_events_df(
        spark, BEHAVIOR_SCHEMA, [(user, item, 1, "pv", ts) for user, item, ts in views]
    )
    options = {"size": MINUTE, "slide": MINUTE, "n": 1}
    assert_same_rows(
        items.hot_items_by_visitors(df, **options), [(60, 6, 3, 1), (120, 5, 1, 1)]
    )
    assert_same_rows(
        items.rising_items(df, **options), [(60, 6, 3, 0, 3, 1), (120, 7, 1, 0, 1, 1)]
    )
    assert_same_rows(
        items.hot_items_corrections(df, **options),
        [(False, 60, 5, 2, 1), (True, 60, 6, 3, 1)],
    )


def test_funnel_retention_and_running_visitors(spark):
    actions = [
        (1, "pv", 0),
        (1, "fav", 1),
        (1, "buy", 2),
        (2, "cart", 3),
        (2, "pv", 4),
        (2, "buy", 5),
        (1, "pv", 6),
    ]
    df = create_events_df(
        spark,
        BEHAVIOR_SCHEMA,
        [
            (user, 5, 1, behavior, ts)
            for user, behavior, ts in [*actions, (2, "pv", 86_400)]
        ],
    )
    assert_same_rows(shoppers.purchase_funnel(df), [(1, 2, 1, 1, 0.5)])
    assert_same_rows(
        visitors.visitor_retention(df),
        [(FIRST_DAY, 0, 2, 2, 1.0), (FIRST_DAY, 1, 1, 2, 0.5)],
    )
    expected_counts = [
        (1, 3600, True, 1),
        (5, 3600, True, 2),
        (7, 3600, False, 2),
        (8, 90_000, True, 1),
    ]
    assert_same_rows(visitors.running_visitor_counts(df), expected_counts)


def test_visit_spans_midnight_and_ends_after_inactivity_gap(spark):
    df = create_events_df(
        spark,
        REQUEST_SCHEMA,
        [("a", "/", 86_390), ("a", "/x", 88_190), ("a", "/x", 89_991), ("b", "/", 5)],
    )
    expected = [
        (FIRST_DAY, "/", 2, 2, 2, 1, 1, 1800.0),
        (SECOND_DAY, "/x", 2, 2, 1, 2, 1, None),
    ]
    assert_same_rows(pages.page_engagement_daily(df), expected)


def test_page_paths_have_no_max_length_and_count_once_per_visit(spark):
    urls_by_ip = {"a": "aabababababa", "b": "abababababac", "c": "c"}
    df = create_events_df(
        spark,
        REQUEST_SCHEMA,
        [
            (ip, url, ts)
            for ip, urls in urls_by_ip.items()
            for ts, url in enumerate(urls)
        ],
    )
    common_paths = {
        "abababababa"[start:stop] for start in (0, 1) for stop in range(start + 2, 12)
    }
    expected = [(" ".join(path), len(path), 2, 2 / 3) for path in common_paths]
    assert_same_rows(pages.frequent_page_paths(df, min_visits=2), expected)


def test_reports_late_rows_and_open_windows_per_watermark_delay(spark):
    df = create_events_df(spark, "unused int", [(0, 301), (0, None), (0, 299)])
    late_df = site.late_rows_by_disorder(
        df, *[df.limit(0)] * 5, df, tolerances_s=(0, 1, 2)
    )
    expected = [("behavior_log", 0, 301, 11), ("behavior_log", 1, 300, 11)]
    expected += [("receipt_log", 0, 301, None), ("receipt_log", 1, 300, None)]
    assert_same_rows(late_df.drop("seq", "ts"), expected)


@pytest.mark.parametrize(("bits", "multiplier"), [(2**30, 61), (1000, 2**40 + 1)])
def test_bloom_hash_matches_reference_implementation(spark, bits, multiplier):
    def compute_reference_hash(user_id: int) -> int:
        bit_index = 0
        for character in str(user_id):
            bit_index = (bit_index * multiplier + ord(character)) % bits
        return bit_index

    user_ids = [0, 7, -7, 543_462, 1_234_567_890_123, 2**63 - 1, -(2**63)]
    ids_df = create_df(spark, "id bigint", [(user_id,) for user_id in user_ids])
    hashed_df = ids_df.select("id", bloom_bit_index(F.col("id"), bits, multiplier))
    assert_same_rows(
        hashed_df, [(user_id, compute_reference_hash(user_id)) for user_id in user_ids]
    )


def test_fields_are_parsed_strictly(spark):
    # Most of these values are intentionally malformed.
    integer_cases = {
        "+7": 7,
        "-007": -7,
        " 7": None,
        "7\n": None,
        "7.0": None,
        "٧": None,
        "2147483648": None,
    }
    timestamp_cases = {
        "01/01/1970:00:01:00": 60,
        "01/01/70:00:00:00": 3_155_760_000,
        "29/02/2023:00:00:00": None,
    }
    timestamp_cases |= {"01/01/1970:00:00:60": None, "1/01/1970:00:00:00": None}
    for parse, cases in [
        (lambda text: parse_strict_integer(text, "int"), integer_cases),
        (log_time, timestamp_cases),
    ]:
        df = create_df(spark, "text string", [(text,) for text in cases])
        assert_same_rows(df.select("text", parse(F.col("text"))), list(cases.items()))
