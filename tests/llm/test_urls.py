"""Tests for URL rules on hand-written cases and for the tree model on held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickweir.llm.queries import URL_RULES, url_verdicts
from clickweir.llm.urls import UrlModel, is_known_bad, lexical_features
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(rng: random.Random, count: int) -> list[tuple[str, bool]]:
    """Generate benign URLs and three blocked types: random hex hosts, tracking links and ``.invalid`` hosts."""

    def random_word() -> str:
        return "".join(rng.choices("aeioulmnrst", k=rng.randint(4, 8)))

    url_factories = [
        (
            lambda: f"https://{random_word()}.example/{random_word()}/{random_word()}",
            False,
        ),
        (
            lambda: f"https://www.{random_word()}.test/{random_word()}?page={rng.randrange(9)}",
            False,
        ),
        (lambda: f"https://{rng.getrandbits(48):x}.example/{random_word()}", True),
        (
            lambda: f"https://{random_word()}.test/?"
            + "&".join(f"{random_word()}={rng.randrange(99)}" for _ in range(4)),
            True,
        ),
        (
            lambda: f"https://{random_word()}.invalid/{random_word()}/{random_word()}",
            True,
        ),
    ]
    return [
        (make_url(), blocked)
        for make_url, blocked in rng.choices(url_factories, k=count)
    ]


def test_longest_matching_rule_takes_precedence(table):
    cases = {
        "https://WWW.Example.com/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/es/://com/": ("net", "/es/://com/", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.example.net:80/fr/\n": ("É.example.net:80", "/fr/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = UrlModel.fit(table(LABELLED_SCHEMA, [])).judge(
        table(PAGES_SCHEMA, list(enumerate(cases))), URL_RULES
    )
    assert verdicts_df.columns == [
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    ]
    assert_same_rows(
        verdicts_df, [(n, *expected, 0.0) for n, expected in enumerate(cases.values())]
    )


def test_is_known_bad_matches_block_rules_and_whole_words_in_host(table):
    cases = {
        "http://a.example.net/es/": True,
        "http://Top-Casino7.test/": True,
        "http://roads.test/casino": False,
    }
    cases |= {"http://a.example.net/en/": False, None: False}
    labelled_df = table(PAGES_SCHEMA, list(enumerate(cases))).select(
        "url", is_known_bad(F.col("url"), URL_RULES)
    )
    assert_same_rows(labelled_df, list(cases.items()))


def test_lexical_features_match_expected_values(table):
    url = "http://a-1.example/x/22/?p=1&q#r=2"
    features = lexical_features(F.col("url"))
    actual = table(PAGES_SCHEMA, [(1, url)]).withColumns(features).first()
    char_frequencies = [count / len(url) for count in Counter(url).values()]
    expected = {
        "length": 34,
        "host_depth": 2,
        "path_depth": 2,
        "digit_ratio": 5 / 34,
        "parameters": 2,
    }
    expected |= {
        "filled_parameters": 1,
        "entropy": -sum(freq * math.log2(freq) for freq in char_frequencies),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_tree_model_classifies_held_out_and_edge_case_urls(table):
    rng = random.Random(1)
    labelled_df = table(
        LABELLED_SCHEMA, [*generate_labelled_urls(rng, 900), (None, True), ("x", None)]
    )
    model = UrlModel.fit(labelled_df, trees=4, sample_rows=600)
    held_out = generate_labelled_urls(rng, 300)
    edge_cases = [
        (None, None),
        (-1, ""),
        (-1, ""),
        (-2, "https://a.test/" + "é/" * 100_000),
    ]
    verdicts = model.judge(
        table(
            PAGES_SCHEMA, [(n, url) for n, (url, _) in enumerate(held_out)] + edge_cases
        )
    ).toPandas()
    assert (
        len(verdicts) == len(held_out) + len(edge_cases)
        and verdicts["block_score"].between(0, 1).all()
    )
    is_blocked = (
        verdicts[verdicts["page_id"] >= 0].sort_values("page_id")["verdict"] == "block"
    )
    assert (is_blocked == [label for _, label in held_out]).mean() >= 0.98
    assert model.judge(table(PAGES_SCHEMA, [])).isEmpty()


def test_url_verdicts_classifies_every_crawled_page(spark, shop_dir):
    verdicts = url_verdicts(spark, shop_dir).toPandas()
    assert len(verdicts) == spark.read.parquet(f"{shop_dir}/pages.parquet").count()
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    rule_verdicts = verdicts.dropna()
    assert (
        rule_verdicts["verdict"] == rule_verdicts["rule"].map(verdict_by_rule)
    ).all()
    model_verdicts = verdicts[verdicts["rule"].isna()]
    assert 0 < (model_verdicts["verdict"] == "block").mean() < 0.2
    assert (
        (model_verdicts["verdict"] == "block") == (model_verdicts["block_score"] > 0.5)
    ).all()
