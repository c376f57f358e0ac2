"""Tests for language identification on held-out texts."""

import random

import pytest

from clickweir.llm.language import LanguageModel
from clickweir.llm.queries import document_languages
from tests.llm.made_up import SYLLABLES, prose
from tests.support import create_df, collect_tuples

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(1)
    rows = [
        (prose(rng, rng.randint(2, 200), lang), lang)
        for lang in SYLLABLES
        for _ in range(80)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "only digits"),
        ("unlabelled", None),
        rows[0],
        rows[0],
    ]
    return LanguageModel.fit(
        create_df(spark, LABELLED_SCHEMA, rows + edge_cases),
        centroids=3,
        sample_docs=60,
    )


def identify_languages(table, model: LanguageModel, texts: list) -> list[tuple]:
    df = table("text string", [(text,) for text in texts])
    return collect_tuples(
        df.select(model.identify("text").alias("verdict")).select("verdict.*")
    )


def test_fits_multiple_centroids_per_language(model):
    assert model.languages == [lang for lang in SYLLABLES for _ in range(3)]


def test_identifies_unseen_texts_of_any_length(table, model):
    rng = random.Random(2)
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (3, 10, 100, 100_000)
    ]
    predictions = identify_languages(
        table, model, [prose(rng, num_words, lang).title() for lang, num_words in cases]
    )
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0 < score <= 1 for _, score, _ in predictions)


def test_prediction_uses_full_text(table, model):
    rng = random.Random(3)
    assert (
        identify_languages(
            table, model, [f"{prose(rng, 2000, 'aa')} {prose(rng, 40_000, 'cc')}"]
        )[0][0]
        == "cc"
    )


def test_unknown_languages_get_nearest_label_but_are_rejected(table, model):
    texts = [
        "Съешь же ещё этих мягких французских булок",
        "The quick brown fox jumps over the lazy dog, twice.",
    ]
    assert all(
        lang in SYLLABLES and rejected
        for lang, _, rejected in identify_languages(table, model, texts)
    )


def test_texts_without_letters_are_undetermined(table, model):
    assert (
        identify_languages(table, model, [None, "", " \n", "12 ½ ?!", "12 ½ ?!"])
        == [("und", 0.0, True)] * 5
    )
    assert identify_languages(table, model, []) == []


def test_model_fit_on_empty_input_predicts_undetermined(table):
    model = LanguageModel.fit(table(LABELLED_SCHEMA, []))
    assert identify_languages(table, model, ["word", None]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_accuracy_and_rejection_rate_on_held_out_documents(spark, shop_dir):
    docs_df = spark.read.parquet(f"{shop_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        document_languages(spark, shop_dir)
        .join(docs_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (predictions["lang_pred"] == predictions["lang"]).mean() >= 0.98
    assert predictions["rejected"].mean() <= 0.03
