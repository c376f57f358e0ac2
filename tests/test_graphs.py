"""Tests for login rings, exposure hops, co-occurrence, set similarity and attribution against brute-force baselines."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise, takewhile

import numpy as np
import pytest

from clickweir.operators.cooccurrence import find_cooccurring_pairs
from clickweir.operators.graphs import connected_components
from clickweir.operators.markov import removal_probabilities
from clickweir.operators.similarity import find_similar_sets
from clickweir.queries import ads, duck, logins, marketing, site
from tests.support import assert_same_rows, fetch_duckdb_rows, create_df, collect_tuples

TRANSITIONS_SCHEMA = "source string, target string, won boolean, cnt bigint"


def get_ips_by_user(data_dir: str, outcome: str) -> dict[int, set[str]]:
    sql = f"SELECT user_id, list(ip) FROM login_log WHERE event_type = '{outcome}' AND ip <> '' GROUP BY ALL"
    return {
        user: set(ips)
        for user, ips in fetch_duckdb_rows(data_dir, sql)
        if user is not None
    }


def compute_hop_distances(
    source: int, ips_by_user: dict[int, set[str]]
) -> dict[int, int]:
    distances, frontier = {}, {source}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier_ips = set().union(*(ips_by_user.get(user, ()) for user in frontier))
        frontier = {
            user
            for user, ips in ips_by_user.items()
            if user not in distances and ips & frontier_ips
        }
    return distances


def test_failed_login_rings(spark, any_dir):
    ips_by_user = get_ips_by_user(any_dir, "fail")
    expected = {}
    for user in sorted(ips_by_user):
        if user not in expected:
            ring = compute_hop_distances(user, ips_by_user)
            ips = set().union(*(ips_by_user[member] for member in ring))
            expected |= {member: (member, user, len(ring), len(ips)) for member in ring}
    assert_same_rows(logins.failed_login_rings(spark, any_dir), list(expected.values()))


def test_long_sorted_chain_forms_one_connected_component(spark):
    edges_df = create_df(spark, "a bigint, b bigint", [*pairwise(range(600)), (-1, -1)])
    assert_same_rows(
        connected_components(edges_df).groupBy("component").count().select("count"),
        [(600,), (1,)],
    )


def test_exposure_hops(spark, any_dir):
    ips_by_user = get_ips_by_user(any_dir, "success")
    nearest_sources = {}
    for (source,) in fetch_duckdb_rows(
        any_dir,
        f"SELECT DISTINCT user_id FROM {duck.NUMBERED_CLICKS} WHERE number > 100",
    ):
        for user, hops in compute_hop_distances(source, ips_by_user).items():
            nearest_sources[user] = min(
                nearest_sources.get(user, (hops, source)), (hops, source)
            )
    assert_same_rows(
        site.blacklist_exposure_hops(spark, any_dir),
        [(user, *nearest) for user, nearest in nearest_sources.items()],
    )


def test_cooccurring_pairs_with_varying_basket_sizes(spark):
    rng = random.Random(9)
    baskets = [
        {int(rng.paretovariate(0.4)) % 60 for _ in range(rng.choice([1, 2, 3, 8, 90]))}
        for _ in range(50)
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_df(spark, "basket int, item int", rows)
    assert_same_rows(
        find_cooccurring_pairs(basket_items_df),
        [(*pair, count) for pair, count in counts.items() if count > 1],
    )


def test_cooccurring_pairs_avoids_row_explosion_on_skewed_basket_and_item(spark):
    """Enumerating the large basket's item pairs, or the hot item's basket pairs, would produce five billion rows."""
    ids_df = spark.range(1, 100_001)
    basket_items_df = spark.range(100_001).selectExpr("0L AS basket", "id AS item")
    basket_items_df = basket_items_df.union(ids_df.selectExpr("id", "0L")).union(
        ids_df.selectExpr("id", "id")
    )
    assert_same_rows(
        find_cooccurring_pairs(basket_items_df).groupBy("item_a", "together").count(),
        [(0, 2, 100_000)],
    )


def test_lockstep_clickers(spark, any_dir, empty_dir):
    sql = "SELECT user_id, list(ad_id) FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY ALL"
    ads_by_user = {
        user: set(ad_ids)
        for user, ad_ids in fetch_duckdb_rows(any_dir, sql)
        if len(set(ad_ids)) >= 8
    }
    scored_pairs = (
        (
            a,
            b,
            len(ads_by_user[a] & ads_by_user[b]),
            len(ads_by_user[a] & ads_by_user[b]) / len(ads_by_user[a] | ads_by_user[b]),
        )
        for a, b in combinations(sorted(ads_by_user), 2)
    )
    expected = {pair for pair in scored_pairs if pair[3] >= 0.8}
    actual = collect_tuples(ads.lockstep_clickers_approx(spark, any_dir))
    assert expected or any_dir == empty_dir
    assert len(actual) == len(set(actual))
    assert set(actual) <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_similar_sets_prunes_pairs_sharing_only_frequent_elements(spark):
    """The 30,000 sets have a Jaccard similarity of about 0.5, so MinHash alone would yield hundreds of millions of candidates."""
    elements_expr = "explode(concat(sequence(-8L, -1L), sequence(4 * greatest(id, 1), 4 * greatest(id, 1) + 3)))"
    memberships_df = spark.range(30_000).selectExpr(
        "id AS owner", f"{elements_expr} AS element"
    )
    assert_same_rows(
        find_similar_sets(memberships_df.filter("owner > 0 OR element != 7"), 0.8, 8),
        [(0, 1, 11, 11 / 12)],
    )


def compute_conversion_probability(
    transitions: Counter, removed_state: object = None
) -> float:
    states = sorted({source for source, _ in transitions} - {removed_state}, key=str)
    outgoing_counts = defaultdict(int)
    for (source, _), count in transitions.items():
        outgoing_counts[source] += count
    transition_matrix = np.array(
        [
            [
                transitions[source, target] / outgoing_counts[source]
                for target in [*states, "won"]
            ]
            for source in states
        ]
    )
    return np.linalg.solve(
        np.eye(len(states)) - transition_matrix[:, :-1], transition_matrix[:, -1]
    )[states.index("start")]


def test_channel_removal_effect(spark, any_dir):
    sql = f"""SELECT user_id, behavior, channel FROM {duck.MARKETING} WHERE behavior IN ('CLICK', 'INSTALL')
              AND channel IS NOT NULL AND ms IS NOT NULL AND user_id <> '' ORDER BY user_id, ms, seq"""
    transitions, touch_counts = Counter(), Counter()
    for _, rows in groupby(fetch_duckdb_rows(any_dir, sql), lambda row: row[0]):
        rows = list(rows)
        clicks = [
            (channel,)
            for _, _, channel in takewhile(lambda row: row[1] == "CLICK", rows)
        ]
        transitions.update(
            pairwise(["start", *clicks, "won" if len(clicks) < len(rows) else "lost"])
        )
        touch_counts.update(clicks)

    actual = {
        row[:1]: row[1:]
        for row in collect_tuples(marketing.channel_removal_effect(spark, any_dir))
    }
    assert actual.keys() == touch_counts.keys()
    for channel, count in touch_counts.items():
        baseline_prob = compute_conversion_probability(transitions)
        removal_prob = compute_conversion_probability(transitions, channel)
        assert actual[channel] == pytest.approx(
            (count, baseline_prob, removal_prob, 1 - removal_prob / baseline_prob),
            abs=1e-9,
        )


def test_removal_probabilities_match_hand_computed_values(spark):
    transitions = [
        (None, "a", False, 4),
        ("a", "b", False, 2),
        ("a", None, True, 1),
        ("a", None, False, 1),
    ]
    transitions += [
        ("b", "b", False, 1),
        ("b", None, True, 30_000),
        ("b", None, False, 10_000),
    ]
    assert_same_rows(
        removal_probabilities(create_df(spark, TRANSITIONS_SCHEMA, transitions)),
        [("a", 0.625, 0.0), ("b", 0.625, 0.25)],
    )


def test_removal_probabilities_with_many_channels_and_high_probability_cycles(spark):
    rng = random.Random(3)
    transitions = Counter({("0", "0"): 10**9, ("1", "2"): 500, ("2", "1"): 500})
    for channel in range(510):
        neighbour = channel // 10 * 10 + rng.randrange(10)
        transitions.update(
            {
                (str(channel), target): rng.randint(1, 9)
                for target in (str(neighbour), "won", "lost")
            }
        )
        transitions["start", str(channel)] = rng.randint(1, 9)
    sentinel_states = {"start": None, "won": None, "lost": None}
    rows = [
        (sentinel_states.get(a, a), sentinel_states.get(b, b), b == "won", count)
        for (a, b), count in transitions.items()
    ]
    actual = {
        state: probabilities
        for state, *probabilities in collect_tuples(
            removal_probabilities(create_df(spark, TRANSITIONS_SCHEMA, rows))
        )
    }
    assert len(actual) == 510
    for state in ("0", "1", "2", "509"):
        assert actual[state] == pytest.approx(
            [
                compute_conversion_probability(transitions),
                compute_conversion_probability(transitions, state),
            ],
            abs=1e-11,
        )
