"""Tests for sharding by extendible hashing against a recursive reference implementation."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clickweir.llm.queries import document_shards
from clickweir.llm.sharding import Directory, write_shards
from tests.llm.made_up import DOCS_SCHEMA
from tests.support import assert_same_rows, create_df, collect_tuples


def reference_split_shards(
    rows: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len({bits for bits, _ in rows}) == 1:
        return (
            [
                (
                    int(f"1{prefix}", 2),
                    prefix,
                    len(rows),
                    total_bytes,
                    total_bytes > max_bytes,
                )
            ]
            if rows
            else []
        )
    splits = (
        (
            [row for row in rows if row[0].startswith(prefix + bit)],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    )
    return [shard for split in splits for shard in reference_split_shards(*split)]


def test_recursively_splits_only_oversized_buckets(table):
    rng = random.Random(1)
    rows = [(n, "é" * rng.randrange(40)) for n in range(900)]
    rows += [
        (900, "x" * 5000),
        (901, None),
        (902, ""),
        (None, "a"),
        (None, "b"),
        (903, "y" * 60),
        (903, "y" * 60),
    ]
    docs_df = table(DOCS_SCHEMA, rows)
    size_col = F.coalesce(F.octet_length("text"), F.lit(0))
    directory = Directory.build(
        docs_df, "doc_id", F.octet_length("text"), max_bytes=100
    )
    assert len(directory.levels) > 2

    assignments = collect_tuples(
        directory.assign(docs_df).select(
            F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"), size_col, "shard_id"
        )
    )
    expected = reference_split_shards([row[:2] for row in assignments], 100)
    assert_same_rows(directory.shards(), expected)
    assert len(assignments) == len(rows) and all(
        bits.startswith(bin(shard)[3:]) for bits, _, shard in assignments
    )
    assert Counter(row[2] for row in assignments) == {
        shard[0]: shard[2] for shard in expected
    }
    assert sorted(shard[3] for shard in expected if shard[4]) == [120, 5000]


def test_adding_documents_reassigns_only_rows_in_split_shards(spark):
    def get_shard_prefixes(num_docs: int) -> dict[int, str]:
        docs_df = create_df(
            spark, DOCS_SCHEMA, [(n, "x" * 10) for n in range(num_docs)]
        )
        assigned_df = Directory.build(
            docs_df, "doc_id", F.length("text"), max_bytes=300
        ).assign(docs_df)
        return dict(collect_tuples(assigned_df.select("doc_id", F.bin("shard_id"))))

    before = get_shard_prefixes(400)
    after = get_shard_prefixes(460)
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert (
        0
        < sum(after[doc_id] != prefix for doc_id, prefix in before.items())
        < len(before) / 2
    )


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, table, tmp_path):
    docs_df = table(
        DOCS_SCHEMA, [(n, "x" * (n % 50)) for n in range(200)] + [(0, ""), (None, None)]
    )
    shards_df = write_shards(docs_df, str(tmp_path / "out"), max_bytes=1000)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).drop("shard_id"),
        docs_df.drop("shard_id"),
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "out" / "_manifest")), shards_df)
    assert len(list(tmp_path.glob("out/shard_id=*/*.parquet"))) == shards_df.count() > 4


def test_empty_table_produces_no_shards(table, tmp_path):
    assert write_shards(table(DOCS_SCHEMA, []), str(tmp_path / "out")).isEmpty()


def test_document_shards_assigns_each_document_to_one_shard(spark, shop_dir):
    assignments = document_shards(spark, shop_dir).toPandas()
    assert (
        assignments["doc_id"].nunique()
        == len(assignments)
        == spark.read.parquet(f"{shop_dir}/documents.parquet").count()
    )
    assert (
        assignments.groupby("shard_id")["n_bytes"].transform("sum")
        == assignments["shard_bytes"]
    ).all()
