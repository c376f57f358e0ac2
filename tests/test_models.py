"""Tests that models beat their baselines on holdout data, avoid data leakage, and handle edge-case or empty input."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweir.functions.times import DAY, period_index
from clickweir.models.abuse import abusive_account_scores, rescore_accounts
from clickweir.models.forecast import category_traffic_forecast
from clickweir.models.login_anomaly import login_anomaly_scores
from clickweir.models.propensity import purchase_propensity
from clickweir.models.recommendations import item_recommendations
from clickweir.queries import duck, learned
from clickweir.queries.folders import load, load_logs, create_temp_output
from clickweir.sources.logs import AD_CLICKS, BEHAVIOR, LOGINS, REVIEWS
from tests.support import (
    assert_same_rows,
    fetch_duckdb_rows,
    create_events_df,
    get_final_plan,
    collect_tuples,
)

ACTIONS = f"""(
    SELECT *, {duck.to_utc_date()} = max({duck.to_utc_date()}) OVER () AS held_out FROM {duck.BEHAVIOR}
    WHERE user_id IS NOT NULL AND t IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
)"""


def roc_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for label, score in labelled_scores if label == target])
        for target in (1, 0)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives) + 1) / 2)


def is_last_day(df):
    day = period_index("ts", DAY)
    return day == df.agg(F.max(day)).first()[0]


def test_abuse_scores(spark, shop_dir):
    reviews_df, *log_dfs = load_logs(
        spark, shop_dir, REVIEWS, AD_CLICKS, LOGINS, BEHAVIOR
    )
    output = create_temp_output(spark)
    rows = collect_tuples(abusive_account_scores(output, reviews_df, *log_dfs))
    scores = {user: score for user, _, score in rows}
    labels = dict(
        fetch_duckdb_rows(shop_dir, "SELECT user_id, abusive FROM account_reviews")
    )
    auc = roc_auc(
        [(labels[user], score) for user, split, score in rows if split == "test"]
    )
    assert auc >= 0.9
    assert output.read("quality").first().roc_auc == pytest.approx(auc, abs=0.01)

    rescored = dict(
        collect_tuples(
            rescore_accounts(*log_dfs, model=output.table("model").folder.path)
        )
    )
    assert rescored == pytest.approx({user: scores[user] for user in rescored})

    flipped_labels_df = reviews_df.withColumn(
        "abusive", F.col("abusive") != is_last_day(reviews_df)
    )
    retrained_scores_df = abusive_account_scores(
        output, flipped_labels_df, *log_dfs
    ).drop("split")
    assert dict(collect_tuples(retrained_scores_df)) == pytest.approx(scores, abs=1e-9)


def test_purchase_propensity(spark, shop_dir):
    behavior_df = load(spark, shop_dir, BEHAVIOR)
    output = create_temp_output(spark)
    rows = collect_tuples(purchase_propensity(output, behavior_df))
    auc = roc_auc([row[2:] for row in rows])
    assert auc >= 0.7
    assert output.read("quality").first().roc_auc == pytest.approx(auc, abs=0.01)

    relabelled_df = behavior_df.withColumn(
        "behavior", F.when(is_last_day(behavior_df), "buy").otherwise(F.col("behavior"))
    )
    retrained_scores_df = purchase_propensity(output, relabelled_df).select(
        "user_id", "score"
    )
    assert dict(collect_tuples(retrained_scores_df)) == pytest.approx(
        {row[0]: row[3] for row in rows}, abs=1e-9
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_every_user_gets_a_probability(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users_sql = " UNION ".join(
        f"SELECT user_id FROM {log.name}"
        for log in (REVIEWS, AD_CLICKS, LOGINS, BEHAVIOR)
    )
    splits_sql = f"""
        SELECT user_id, coalesce(split, 'unreviewed') FROM ({users_sql}) LEFT JOIN (
            SELECT user_id, if({duck.to_utc_date()} = max({duck.to_utc_date()}) OVER (), 'test', 'train') AS split
            FROM {duck.with_event_time(REVIEWS.name)} WHERE abusive IS NOT NULL AND t IS NOT NULL
        ) USING (user_id) WHERE user_id IS NOT NULL
    """
    histories_sql = f"""SELECT user_id, count(*) FILTER (NOT held_out) AS events, bool_or(held_out AND behavior = 'buy')
                    FROM {ACTIONS} GROUP BY user_id HAVING events > 0"""
    for query, sql in [
        (learned.abusive_account_scores, splits_sql),
        (learned.purchase_propensity, histories_sql),
    ]:
        rows = collect_tuples(query(spark, data_dir))
        assert sorted(row[:-1] for row in rows) == sorted(
            fetch_duckdb_rows(data_dir, sql)
        )
        assert all(0 <= row[-1] <= 1 for row in rows)


def test_recommendations(spark, any_dir, shop_dir):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recs_by_user = defaultdict(list)
    sql = f"SELECT user_id, item_id, held_out FROM {ACTIONS} WHERE item_id IS NOT NULL"
    for user, item, held_out in fetch_duckdb_rows(any_dir, sql):
        (holdout_items if held_out else train_items)[user].add(item)
    output = create_temp_output(spark)
    for user, item, rank, score in collect_tuples(
        item_recommendations(output, load(spark, any_dir, BEHAVIOR))
    ):
        recs_by_user[user].append((rank, -score, item))

    users_per_item = Counter(item for items in train_items.values() for item in items)
    items_by_popularity = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )
    hits = baseline_hits = 0
    for user, items in train_items.items():
        candidates = [item for item in items_by_popularity if item not in items]
        recs = sorted(recs_by_user.pop(user, []))
        recommended_items = {item for _, _, item in recs}
        assert [rec[0] for rec in recs] == list(range(1, min(len(candidates), 10) + 1))
        assert [rec[1] for rec in recs] == sorted(rec[1] for rec in recs)
        assert len(recommended_items.intersection(candidates)) == len(recs)
        hits += bool(recommended_items & holdout_items[user])
        baseline_hits += bool(holdout_items[user].intersection(candidates[:10]))
    assert not recs_by_user
    assert collect_tuples(output.read("quality")) == [(hits, baseline_hits)]
    if any_dir == shop_dir:
        assert hits > 1.5 * baseline_hits


def test_segments(spark, any_dir, shop_dir):
    count_exprs = ", ".join(
        f"count(*) FILTER (behavior = '{name}')"
        for name in ("pv", "cart", "fav", "buy")
    )
    sql = f"""SELECT user_id, {count_exprs} FROM behavior_log
              WHERE user_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY ALL"""
    rows = collect_tuples(learned.user_segments(spark, any_dir))
    assert sorted(row[:5] for row in rows) == sorted(fetch_duckdb_rows(any_dir, sql))
    if not rows:
        return
    features = np.log1p([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    if any_dir == shop_dir:
        assert (
            squared_distances[np.arange(len(rows)), segments].sum()
            <= 0.3 * ((features - features.mean(axis=0)) ** 2).sum()
        )


def test_forecast(spark, any_dir, shop_dir):
    sql = f"SELECT category_id, t FROM {duck.VIEWS} WHERE category_id IS NOT NULL"
    views = fetch_duckdb_rows(any_dir, sql)
    holdout_start = max((ts // 86400 * 86400 for _, ts in views), default=0)
    train_counts = Counter(category for category, ts in views if ts < holdout_start)
    train_hours = 24 * len({ts // 86400 for _, ts in views if ts < holdout_start})
    actual_counts = Counter(
        (category, ts // 3600 * 3600 + 3600) for category, ts in views
    )
    forecast_keys = [
        (category, holdout_start + 3600 * hour)
        for category in train_counts
        for hour in range(1, 25)
    ]

    output = create_temp_output(spark)
    rows = collect_tuples(
        category_traffic_forecast(output, load(spark, any_dir, BEHAVIOR))
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, actual_counts[key]) for key in forecast_keys
    )
    assert all(0 <= row[3] < math.inf for row in rows)
    if any_dir == shop_dir:
        error = sum(abs(count - forecast) for _, _, count, forecast in rows)
        baseline_error = sum(
            abs(count - train_counts[category] / train_hours)
            for category, _, count, _ in rows
        )
        assert error < 0.9 * baseline_error
        assert collect_tuples(output.read("quality")) == [
            pytest.approx((error, baseline_error))
        ]


@pytest.mark.parametrize("model", [item_recommendations, category_traffic_forecast])
def test_holdout_day_does_not_leak_into_predictions(spark, odd_dir, model):
    behavior_df = load(spark, odd_dir, BEHAVIOR)
    spike_df = behavior_df.filter(is_last_day(behavior_df)).withColumns(
        {"item_id": F.lit(3), "category_id": F.lit(2)}
    )
    expected_df, actual_df = (
        model(create_temp_output(spark), df).drop("actual")
        for df in (behavior_df, behavior_df.unionByName(spike_df))
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_night_logins_from_unknown_ip_score_higher_than_routine_logins(spark):
    # Synthetic data: 20 evening logins from the user's home IP, then a brute-force attack at 03:00.
    routine_logins = [
        (1, "192.0.2.1", "success", day * 86400 + 19 * 3600) for day in range(20)
    ]
    attack_logins = [
        (1, "203.0.113.9", "fail", 20 * 86400 + 3 * 3600 + second)
        for second in range(200)
    ]
    extra_logins = [
        (1, "203.0.113.9", "success", 20 * 86400 + 3 * 3600 + 200),
        (2, None, None, 5),
        (None, "", "fail", 5),
    ]
    logins_df = create_events_df(
        spark,
        "user_id bigint, ip string, event_type string",
        routine_logins + attack_logins + extra_logins,
    )
    scores = [
        score
        for _, score in sorted(
            collect_tuples(login_anomaly_scores(logins_df).select("seq", "score"))
        )
    ]
    assert len(scores) == 222
    assert min(scores[20:221]) > max(scores[:20]) + 3


def test_multi_day_attack_on_account_without_history_stays_anomalous(spark):
    # Synthetic data: a week of routine logins with one mistyped password, and a week-long brute-force attack on user 0.
    routine_logins = [
        (user, f"192.0.2.{user}", "success", day * 86400 + user)
        for user in range(1, 30)
        for day in range(7)
    ]
    routine_logins.append((1, "192.0.2.1", "fail", 3 * 86400))
    attack_logins = [
        (0, "203.0.113.9", "fail", day * 86400 + second)
        for day in range(7)
        for second in range(100)
    ]
    logins_df = create_events_df(
        spark,
        "user_id bigint, ip string, event_type string",
        routine_logins + attack_logins,
    )
    scores = [
        score
        for _, score in sorted(
            collect_tuples(login_anomaly_scores(logins_df).select("seq", "score"))
        )
    ]
    assert min(scores[len(routine_logins) :]) > max(scores[: len(routine_logins)]) + 3


def test_login_scores_detect_analyst_confirmed_attacks(spark, shop_dir):
    scores_df = learned.login_anomaly_scores(spark, shop_dir).select("seq", "score")
    scores = dict(collect_tuples(scores_df))
    reviews = fetch_duckdb_rows(
        shop_dir, "SELECT attack, login_seq FROM login_reviews WHERE attack IS NOT NULL"
    )
    assert (
        roc_auc(
            [(is_attack, scores[seq]) for is_attack, seq in reviews if seq in scores]
        )
        >= 0.95
    )
    longest_attack = fetch_duckdb_rows(
        shop_dir,
        f"SELECT seq FROM {duck.LOGINS} QUALIFY user_id = mode(user_id) OVER ()",
    )
    assert np.median([scores[seq] for seq, in longest_attack]) > np.quantile(
        list(scores.values()), 0.9
    )
    assert get_final_plan(scores_df).count("login_log") == 1


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_every_login_gets_a_finite_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = collect_tuples(
        learned.login_anomaly_scores(spark, data_dir).select("seq", "score")
    )
    assert sorted(row[:1] for row in scores) == fetch_duckdb_rows(
        data_dir, f"SELECT seq FROM {duck.LOGINS} ORDER BY seq"
    )
    assert all(0 <= score < math.inf for _, score in scores)
