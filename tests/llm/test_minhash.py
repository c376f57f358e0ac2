"""Tests for MinHash deduplication, checked against brute-force pairwise Jaccard similarity."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from clickweir.llm.minhash import (
    MIN_WEIGHT,
    MinHash,
    hamming_components,
    near_duplicates,
)
from clickweir.llm.queries import document_duplicates
from tests.llm.made_up import (
    DOCS_SCHEMA,
    apply_random_edits,
    prose,
    reference_connected_components,
)
from tests.support import (
    assert_same_rows,
    create_df,
    record_written_plans,
    collect_tuples,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_deduplicate(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap and overlap >= threshold * len(shingles[a] | shingles[b])
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(get_shingles(text)),
            component_ids.get(doc_id),
            doc_id is not None and component_ids[doc_id] == doc_id,
        )
        for doc_id, text in rows
    ]


def test_handles_clusters_spanning_multiple_tasks_and_edge_cases(table):
    rng = random.Random(1)
    base_text = prose(rng, 150)
    long_text = prose(rng, 60_000)
    numbered_words = [f"w{n}" for n in range(24)]
    cluster = [
        apply_random_edits(rng, base_text, rng.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(120)
    ]
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    at_threshold = [" ".join(numbered_words), " ".join(numbered_words[:21])]
    below_threshold = [
        " ".join(numbered_words[::-1]),
        " ".join(numbered_words[::-1][:20]),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    edge_cases += ["x " * 50, "x " * 9]
    texts = (
        cluster
        + chain
        + at_threshold
        + below_threshold
        + edge_cases
        + [long_text, f"{long_text} end", long_text[:200_000]]
    )
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), (-5, texts[0]), (None, base_text)]
    result_df = near_duplicates(
        table(DOCS_SCHEMA, rows), MinHash(threshold=0.85), block_shingles=8 * MIN_WEIGHT
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same_rows(result_df, brute_force_deduplicate(rows, Fraction(85, 100)))


@pytest.mark.parametrize("chunk_errors", [0, 2])
def test_finds_all_pairs_within_hamming_radius(spark, chunk_errors):
    minhash = MinHash(threshold=0.9, symbols=48, chunk_errors=chunk_errors)
    rng = np.random.default_rng(1)
    signatures = []
    for pair_index in range(60):
        original = rng.integers(256, size=minhash.symbols, dtype=np.uint8)
        distance = minhash.radius + pair_index % 2
        # Evenly spread differences are the worst case for the pigeonhole argument.
        spread_positions = (
            np.arange(distance) * minhash.symbols // distance + pair_index
        ) % minhash.symbols
        mutated = original.copy()
        mutated[
            (
                spread_positions
                if pair_index < 30
                else rng.permutation(minhash.symbols)[:distance]
            )
        ] ^= 1
        signatures += [bytes(original), bytes(mutated)]
    signatures_df = create_df(
        spark, "id bigint, signature binary", list(enumerate(signatures))
    )
    expected = [(n, n - n % 2) for n in range(len(signatures)) if n % 4 < 2]
    assert_same_rows(
        hamming_components(signatures_df, minhash, block_rows=100), expected
    )


def test_broadcasts_only_shuffle_stages_with_runtime_statistics(
    spark, table, monkeypatch
):
    rng = random.Random(2)
    base_text = prose(rng, 150)
    rows = list(
        enumerate(
            [
                base_text,
                apply_random_edits(rng, base_text, 1),
                *(prose(rng, 30) for _ in range(20)),
            ]
        )
    )
    conf_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    original_conf = {key: spark.conf.get(key, None) for key in conf_keys}
    plans = record_written_plans(monkeypatch)
    assert_same_rows(
        near_duplicates(table(DOCS_SCHEMA, rows)),
        brute_force_deduplicate(rows, Fraction(80, 100)),
    )
    broadcast_sources = re.findall(
        r"- BroadcastExchange .*?(ShuffleQueryStage|Generate|Scan)",
        "".join(plans),
        re.DOTALL,
    )
    assert set(broadcast_sources) == {"ShuffleQueryStage"}
    assert {key: spark.conf.get(key, None) for key in original_conf} == original_conf


def test_empty_input_returns_empty_result(table):
    assert near_duplicates(table(DOCS_SCHEMA, [])).isEmpty()


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="too short"):
        MinHash(threshold=0.01)


def test_corpus_clusters_match_brute_force(spark, shop_dir):
    rows = collect_tuples(
        spark.read.parquet(f"{shop_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = brute_force_deduplicate(rows, Fraction(85, 100))
    assert not all(kept for *_, kept in expected)
    assert_same_rows(document_duplicates(spark, shop_dir), expected)
