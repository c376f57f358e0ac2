"""Test helpers for creating a Spark session, building small DataFrames and comparing results."""

from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir.session import SMALL_RUN_SETTINGS, get_session

# The tests run many tiny queries, which are too short-lived to benefit from the optimizing JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=512m"


def create_local_session() -> SparkSession:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        # A half-hour UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("clickweir tests", SMALL_RUN_SETTINGS | settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, with timestamp values given in epoch seconds."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema.replace("timestamp", "bigint"))
    )
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    timestamp_cols = [
        field.split()[0] for field in schema.split(", ") if field.endswith("timestamp")
    ]
    return spark.createDataFrame(table).withColumns(
        {name: F.timestamp_seconds(name) for name in timestamp_cols}
    )


def create_events_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create an events DataFrame from rows in arrival order. Each row ends with its event time in epoch seconds."""
    return create_df(
        spark,
        f"seq bigint, {schema}, ts timestamp",
        [(seq, *row) for seq, row in enumerate(rows, 1)],
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, converting timestamps to epoch seconds."""
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def to_python_values(column: pa.ChunkedArray) -> list:
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        return [
            micros and micros / 1_000_000
            for micros in column.cast(pa.int64()).to_pylist()
        ]

    return list(zip(*map(to_python_values, table.columns)))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, rounding floats of magnitude below 1e6 to nine significant digits."""

    def normalize(value):
        return (
            float(f"{value:.9g}")
            if isinstance(value, float) and abs(value) < 1e6
            else value
        )

    def count_rows(rows) -> Counter:
        return Counter(
            tuple(map(normalize, row))
            for row in (rows if isinstance(rows, list) else collect_tuples(rows))
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    differences = {
        "surplus": list(actual_counts - expected_counts)[:5],
        "missing": list(expected_counts - actual_counts)[:5],
    }
    assert differences == {"surplus": [], "missing": []}


@cache
def duck(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def fetch_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return collect_tuples(duck(data_dir, sql))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = duck(data_dir, sql)
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def record_written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Patch the Parquet writer and return a list that collects the ``get_final_plan`` output of each later write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_final_plan(writer._df.select("*")))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
