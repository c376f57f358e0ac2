"""Batch and streaming readers for Parquet and raw text files."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.operators.timeline import Timeline, count_before
from clickweir.sources.files import Location

PARQUET = "parquet"
TEXT = "text"
INPUT_FORMATS = (PARQUET, TEXT)
DEFAULT_FEED = ""


def read_files(
    spark: SparkSession, path: str, input_format: str, schema: str
) -> DataFrame:
    """Read Parquet files with ``schema``, or text files as ``origin`` (a sortable input position) and ``line``."""
    reader = spark.read.option("recursiveFileLookup", True)
    if _is_parquet(input_format):
        return reader.schema(schema).parquet(path)
    return with_line_order(_select_lines(reader.text(path)))


def stream_files(
    spark: SparkSession,
    path: str,
    input_format: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files like ``read_files``. For text, the caller must apply ``with_line_order`` to each micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = _to_stream_path(spark, path)
    return (
        reader.schema(schema).parquet(path)
        if _is_parquet(input_format)
        else _select_lines(reader.text(path))
    )


def with_line_order(df: DataFrame) -> DataFrame:
    """Populate ``origin.row`` with an increasing ID. The lines must still be in their original read order."""
    if "origin" not in df.columns:
        return df
    return df.withColumn(
        "origin", F.col("origin").withField("row", F.monotonically_increasing_id())
    )


def get_feed_column(df: DataFrame) -> Column:
    """Return the ``feed`` column, or a ``DEFAULT_FEED`` literal if it is missing."""
    return F.col("feed") if "feed" in df.columns else F.lit(DEFAULT_FEED)


def with_seq(df: DataFrame, seq_offsets: Mapping[str, int] | None = None) -> DataFrame:
    """Add the arrival sequence number ``seq`` to rows read from text. Parquet logs already have it.

    Lines are numbered per feed, starting at 1 or continuing after the feed's value in ``seq_offsets``. Files are
    ordered by modification time, then path. They are read in splits, so they can be of any size.
    """
    if "origin" not in df.columns:
        return df
    partition_cols = [name for name in df.columns if name == "feed"]
    numbered_df = (
        Timeline.of(df, partition_cols, ["origin"]).scan(seq=count_before()).rows
    )
    offset_exprs = (
        F.when(get_feed_column(df) == feed, offset)
        for feed, offset in (seq_offsets or {}).items()
    )
    return numbered_df.select(
        (F.coalesce(*offset_exprs, F.lit(0)) + F.col("seq") + 1).alias("seq"),
        *df.columns,
    )


def _is_parquet(input_format: str) -> bool:
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"input format must be one of {INPUT_FORMATS}, not {input_format!r}"
        )
    return input_format == PARQUET


def _select_lines(text_df: DataFrame) -> DataFrame:
    arrived_ms = F.unix_millis("_metadata.file_modification_time").alias("arrived_ms")
    row_placeholder = F.lit(None).cast("long").alias("row")
    origin = F.struct(
        arrived_ms, "_metadata.file_path", "_metadata.file_block_start", row_placeholder
    )
    return text_df.select(origin.alias("origin"), F.col("value").alias("line"))


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to a glob, since the streaming file source requires a directory or glob."""
    if not Location(spark, path).is_file():
        return path
    return re.sub(r"([^/]+)$", r"{\1}", path)
