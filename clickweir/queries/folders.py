"""Helpers for running jobs against a data directory and writing their output to the session's scratch space."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickweir.session import create_scratch_dir
from clickweir.sources.logs import Log
from clickweir.sources.tables import Output
from clickweir.streaming.run import FINISH, LiveRun


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, log: Log) -> DataFrame:
    """Read the events of one log from ``data_dir``."""
    return log.read(spark, table_path(data_dir, log.name))


def load_logs(spark: SparkSession, data_dir: str, *logs: Log) -> list[DataFrame]:
    """Read several logs from ``data_dir``, returning one DataFrame per log."""
    return [load(spark, data_dir, log) for log in logs]


def create_temp_output(spark: SparkSession) -> Output:
    """Create an empty output directory that exists for the lifetime of the application."""
    return Output(spark, create_scratch_dir(spark))


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., None],
    *table_names: str,
    **options,
) -> Output:
    """Run a streaming job to completion over the given stored tables and return its output.

    All existing files are read in the first micro-batch, before a watermark is set, so no row is
    treated as late regardless of row order.
    """
    output = create_temp_output(spark)
    job(
        LiveRun(output, FINISH),
        *(table_path(data_dir, name) for name in table_names),
        **options,
    )
    return output
