"""Tests for the quality model's gradient, learned attention weights and scores on held-out documents."""

import random

import numpy as np
import pytest

from clickweir.llm.attention import Weights, forward, compute_gradient, init_weights
from clickweir.llm.quality import PASSAGE_WORDS, QualityModel
from clickweir.llm.queries import document_quality
from tests.llm.made_up import DOCS_SCHEMA, junk, prose
from tests.support import create_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_passages(
    rng: random.Random, count: int, spoiled: int | None = None
) -> str:
    passages = (
        (junk if index == spoiled else prose)(rng, PASSAGE_WORDS)
        for index in range(count)
    )
    return "\n".join(" ".join(passage.split()[:PASSAGE_WORDS]) for passage in passages)


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    """Train a model on eight-passage documents that contain at most one junk passage each."""
    rng = random.Random(1)
    docs = [
        (n, generate_passages(rng, 8, None if n % 2 else rng.randrange(8)))
        for n in range(300)
    ]
    labels = [(n, n % 2) for n in range(300)]
    docs += [docs[0], (None, "no id"), (300, None), (301, "no label")]
    labels += [labels[0], (None, 1), (300, 0), (301, None), (302, 1)]
    return QualityModel.fit(
        create_df(spark, DOCS_SCHEMA, docs), create_df(spark, LABELS_SCHEMA, labels)
    )


def assess_quality(table, model: QualityModel, texts: list) -> list[tuple]:
    texts_df = table("text string", [(text,) for text in texts])
    return collect_tuples(
        texts_df.select(model.assess("text").alias("verdict")).select("verdict.*")
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *(rng.normal(scale=0.5, size=values.shape) for values in init_weights(5))
    )
    instances = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probabilities = forward(
            weights._replace(**{name: getattr(weights, name) + delta}),
            instances,
            offsets,
        ).probability
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        compute_gradient(weights, instances, offsets, labels)._asdict().items()
    ):
        step = rng.normal(scale=1e-6, size=gradient.shape)
        assert (gradient * step).sum() == pytest.approx(
            (compute_loss(name, step) - compute_loss(name, -step)) / 2, rel=1e-4
        )


def test_attention_locates_junk_passage_using_only_document_labels(table, model):
    rng = random.Random(2)
    junk_results = assess_quality(
        table, model, [generate_passages(rng, 12, index) for index in range(12)]
    )
    assert [np.argmax(attention) for _, attention in junk_results] == list(range(12))
    assert max(score for score, _ in junk_results) < 0.3
    assert (
        min(
            score
            for score, _ in assess_quality(
                table, model, [generate_passages(rng, 12) for _ in range(12)]
            )
        )
        > 0.7
    )


def test_long_text_is_not_truncated(table, model):
    [(_, attention)] = assess_quality(
        table, model, [generate_passages(random.Random(3), 3000, spoiled=2999)]
    )
    assert np.argmax(attention) == 2999 and sum(attention) == pytest.approx(1)


def test_null_or_blank_text_is_scored_as_one_empty_passage(table, model):
    first, *others = assess_quality(table, model, [None, "", " \n", ""])
    assert 0 <= first[0] <= 1 and first[1] == [1.0]
    assert [score for score, _ in others] == pytest.approx([first[0]] * 3)
    assert assess_quality(table, model, []) == []


def test_score_defaults_to_one_half_without_labels(table):
    model = QualityModel.fit(
        table(DOCS_SCHEMA, [(1, "text")]), table(LABELS_SCHEMA, [])
    )
    assert [score for score, _ in assess_quality(table, model, ["text", None])] == [
        0.5,
        0.5,
    ]


def test_per_class_recall_on_held_out_documents(spark, shop_dir):
    labels_df = spark.read.parquet(f"{shop_dir}/labels.parquet")
    predictions = (
        document_quality(spark, shop_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (predictions["predicted"] == predictions["quality"]).groupby(
        predictions["quality"]
    ).mean().min() >= 0.9
