"""Tests for each corpus pipeline stage, using a synthetic corpus with known bad and duplicate documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    SYLLABLES,
    apply_random_edits,
    junk,
    prose,
    get_tokenizer_path,
)
from tests.support import get_final_plan, create_df, collect_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
CLEAN, JUNK = range(240), range(240, 320)
FOREIGN, NO_TEXT, EXACT_COPY, NEAR_COPY, VERY_LONG = range(1000, 1005)


def write_corpus(data_dir, docs_df, labels: list[tuple]) -> str:
    get_tokenizer_path("word_bpe_49k.json")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(docs_df.sparkSession, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def planted(table, tmp_path) -> str:
    rng, langs = random.Random(1), list(SYLLABLES)
    rows = [
        (n, (prose if n in CLEAN else junk)(rng, 150, langs[n % 3]), langs[n % 3])
        for n in [*CLEAN, *JUNK]
    ]
    foreign_text = prose(rng, 150).translate(str.maketrans("kaiutmn", "каиутмн"))
    rows += [
        (FOREIGN, foreign_text, None),
        (NO_TEXT, None, "aa"),
        (VERY_LONG, prose(rng, 50_000), None),
        rows[7],
    ]
    rows += [
        (EXACT_COPY, rows[0][1], None),
        (NEAR_COPY, apply_random_edits(rng, rows[3][1], 2), "aa"),
    ]
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN, *JUNK] if n % 4] + [(NO_TEXT, 1)]
    return write_corpus(tmp_path, table(DOCUMENTS_SCHEMA, rows), labels)


def test_each_stage_drops_only_expected_documents(spark, planted, tmp_path):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    columns, dropped_ids = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        input_ids = set(collect_tuples(docs_df.select("doc_id")))
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        dropped_ids[name] = {
            doc_id
            for doc_id, in input_ids - set(collect_tuples(docs_df.select("doc_id")))
        }
    assert dropped_ids == {
        "quality": set(JUNK),
        "language": {FOREIGN, NO_TEXT},
        "near_duplicates": {EXACT_COPY, NEAR_COPY},
        "packing": set(),
    }
    assert docs_df.filter("start = 0").count() == len(CLEAN) + 1


def test_deduplication_avoids_broadcast_join(spark, tmp_path):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "one text", "aa"), (2, "one text", "aa"), (3, "another text", "aa")],
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_copy(
        spark, docs_df, str(tmp_path)
    )
    assert "Broadcast" not in get_final_plan(deduplicated_df)
    assert sorted(collect_tuples(deduplicated_df)) == [
        (1, "one text", "aa"),
        (3, "another text", "aa"),
    ]


def test_empty_corpus_returns_empty_result(spark, table, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, table(DOCUMENTS_SCHEMA, []), [])
    ).isEmpty()
