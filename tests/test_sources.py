"""Tests for output tables, text input, topics and scratch directories."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickweir.functions.times import HOUR, ZERO
from clickweir.session import (
    materialize,
    materialized,
    create_scratch_dir,
    scratch_scope,
)
from clickweir.sources import topics
from clickweir.sources.logs import ACCESS, LOGINS, REVIEWS, Period
from clickweir.sources.tables import POINTER_FILE, MergeSpec, Output, Table
from clickweir.streaming.ingest import topic_ingest_merge
from clickweir.streaming.run import CATCH_UP, LiveRun
from tests.support import assert_same_rows, fetch_duckdb_rows, create_df


def read_via_pointer_file(spark, table_dir: Path):
    return spark.sql(json.loads((table_dir / POINTER_FILE).read_text())["sql"])


def test_rerun_replaces_table_and_failed_write_leaves_it_unchanged(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    Table(spark, str(tmp_path)).replace(spark.range(5))
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(spark.range(2).select(F.raise_error("lost").cast("long")))
    assert_same_rows(table.read(), [(0,)])
    assert_same_rows(read_via_pointer_file(spark, tmp_path), [(0,)])
    assert (tmp_path / "notes.txt").exists()


def test_store_by_status_overwrites_table_when_status_has_no_rows(spark, tmp_path):
    statuses_by_table = {"good": ["a", "b"], "bad": ["c"]}
    for statuses in ("abc", "ab"):
        rows = [(status,) for status in statuses]
        stored_df = Output(spark, str(tmp_path)).store_by_status(
            create_df(spark, "status string", rows), statuses_by_table
        )
        assert_same_rows(stored_df, rows)
    assert_same_rows(Output(spark, str(tmp_path)).read("bad"), [])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["bad", "good"]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_upsert_merges_each_version_once(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    merge_spec = MergeSpec(["key"], {"total": "sum"})
    initial_rows = [(1, "a", 1), (2, "b", 1), (3, "c", 1)]
    for version, rows in [
        (0, []),
        (1, initial_rows),
        (2, [(2, "B", 5)]),
        (2, [(2, "replayed", 5)]),
        (3, []),
    ]:
        table.upsert(
            create_df(spark, "key int, name string, total bigint", rows),
            version,
            merge_spec,
        )
    assert_same_rows(table.read(), [(1, "a", 1), (2, "B", 6), (3, "c", 1)])
    assert_same_rows(read_via_pointer_file(spark, tmp_path), table.read())
    assert_same_rows(
        table.read_before(2, like=create_df(spark, "key int", [(2,), (9,)])),
        [(2, "b", 1)],
    )


def test_small_upserts_into_large_table_limit_write_amplification_and_directory_count(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    merge_spec = MergeSpec(["id"], {"total": "sum"})
    for version, num_rows in enumerate([10_000] + [1] * 12):
        table.upsert(
            spark.range(num_rows, numPartitions=1).selectExpr("id", "1L AS total"),
            version,
            merge_spec,
        )
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 10_012
    )
    assert len(table.paths()) <= 4
    assert_same_rows(table.read().filter("id < 2"), [(0, 13), (1, 1)])


@pytest.mark.parametrize(
    ("retention", "left"), [(ZERO, [0, 4, 5]), (HOUR, [0, 1, 2, 3, 4, 5])]
)
def test_cleanup_deletes_only_current_run_versions_past_retention(
    spark, tmp_path, retention, left
):
    Table(spark, str(tmp_path)).replace(spark.range(1), 0)
    table = Table(spark, str(tmp_path), retention)
    for version in range(1, 6):
        table.replace(spark.range(version, version + 1), version)
    assert sorted(path.name for path in tmp_path.glob("version-*")) == [
        f"version-{number}" for number in left
    ]
    assert_same_rows(table.read_before(5), [(4,)])
    assert_same_rows(table.read(), [(5,)])


def test_text_lines_are_numbered_in_order_across_file_splits(
    spark, tiny_blocks, tmp_path
):
    (tmp_path / "logins.csv").write_text(
        "\r\n".join(f"{line},192.0.2.1,fail,5" for line in range(1, 301))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        numbered_df = LOGINS.read(spark, str(tmp_path), "text").select("seq", "user_id")
        assert_same_rows(numbered_df, [(line, line) for line in range(1, 301)])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_malformed_csv_line_fails_batch_job(spark, tmp_path):
    (tmp_path / "logins.csv").write_text(
        "1,192.0.2.1,fail,5\n1,192.0.2.1,fail,1709251200000\n"
    )
    with pytest.raises(PySparkException, match="bad_time in .*logins.csv"):
        LOGINS.read(spark, str(tmp_path), "text").count()


def test_reviews_are_read_from_csv(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text("1,true,100\n2,false,101\n3,,102\n")
    reviews_df = REVIEWS.read(spark, str(tmp_path), "text").drop("seq")
    assert_same_rows(reviews_df, [(1, True, 100), (2, False, 101), (3, None, 102)])


def test_time_range_filter_is_pushed_down_to_parquet_scan(spark, odd_dir, capsys):
    time_range = Period(
        datetime(2024, 3, 1), datetime.fromisoformat("2024-03-01T01:00:03.5+01:00")
    )
    logins_df = LOGINS.read(
        spark, f"{odd_dir}/login_log.parquet", period=time_range
    ).select("seq")
    logins_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(epoch_s,1709251200), LessThan(epoch_s,1709251204)"
        in capsys.readouterr().out
    )
    sql = "SELECT seq FROM login_log WHERE epoch_s BETWEEN 1709251200 AND 1709251203"
    assert_same_rows(logins_df, fetch_duckdb_rows(odd_dir, sql))


def test_access_log_reader_skips_malformed_lines(spark, tmp_path):
    (tmp_path / "server.log").write_text(
        "broken\n192.0.2.1 ann - 01/01/00:00:00:01 +0900 GET /a?b HTTP/1.1\n"
    )
    assert_same_rows(
        ACCESS.read(spark, str(tmp_path), "text"),
        [(2, "192.0.2.1", "ann", 946_684_801, "GET", "/a?b")],
    )


def test_published_lines_can_be_consumed_from_latest_offset(spark, tmp_path):
    broker = str(tmp_path / "broker")
    output = Output(spark, str(tmp_path / "output"))
    for file_index, text in enumerate(["old\n", "ａ,b\n\nａ,b\n"]):
        (tmp_path / f"{file_index}.txt").write_text(text)
        topics.topic_publish(
            spark, str(tmp_path / f"{file_index}.txt"), broker, topic="lines"
        )
        topics.topic_publish(
            spark, str(tmp_path / f"{file_index}.txt"), broker, topic="other"
        )
        topic_ingest_merge(
            LiveRun(output, CATCH_UP), broker, topic="lines", start=topics.LATEST
        )
    ingested_df = output.read("records").select("topic", "message_key", "payload")
    assert_same_rows(
        ingested_df, [("lines", None, payload) for payload in ("ａ,b", "", "ａ,b")]
    )


def test_messages_round_trip_through_kafka_schema(spark):
    kafka_df = topics.to_kafka(
        create_df(spark, "payload string", [("é,1",), ("",)]), "lines"
    )
    metadata_cols = {
        "key": F.lit(None),
        "partition": F.lit(2),
        "offset": F.lit(9),
        "timestamp": F.timestamp_millis(F.lit(5)),
    }
    records_df = topics.from_kafka(kafka_df.withColumns(metadata_cols))
    assert_same_rows(
        records_df, [("lines", 2, 9, None, payload, 5) for payload in ("é,1", "")]
    )
    assert topics.get_kafka_options("kafka://a:9092,b:9092") == {
        "kafka.bootstrap.servers": "a:9092,b:9092"
    }


def test_materialize_writes_to_shared_scratch_dir_and_scope_cleans_up(spark):
    with scratch_scope(spark):
        [file_uri] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        file_path = Path(file_uri.removeprefix("file:"))
        assert file_path.exists()
    assert file_path.is_relative_to(
        Path(create_scratch_dir(spark).removeprefix("file:")).parent
    )
    assert not file_path.exists()


def test_materialized_decorator_deletes_intermediate_tables(spark):
    intermediates = []

    @materialized
    def double_ids(df):
        intermediates.append(materialize(df))
        intermediates.extend(intermediates[0].inputFiles())
        return intermediates[0].selectExpr("2 * id AS id")

    assert_same_rows(double_ids(spark.range(2)), [(0,), (2,)])
    assert not Path(intermediates[1].removeprefix("file:")).exists()
