"""Streaming unique visitor counts: exact, bitmap-based, or estimated with HyperLogLog sketches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.hashing import (
    DEFAULT_BITS,
    DEFAULT_MULTIPLIER,
    bloom_bit_index,
)
from clickweir.functions.times import DAY, HOUR, ZERO, floor_div, period_end
from clickweir.operators.windows import SlidingWindow, explode_windows
from clickweir.plans.events import VIEW, is_behavior
from clickweir.plans.visitors import get_visitors_per_window, visitor_sketch_agg
from clickweir.sources.logs import BEHAVIOR
from clickweir.sources.tables import MergeSpec
from clickweir.streaming.closing import process_closed_panes, process_closed_windows
from clickweir.streaming.run import LiveRun, MicroBatch, flag_invalid_rows

WORD_BITS = 64
BITMAP_MERGE_SPEC = MergeSpec(["window_end", "word_index"], {"word": "bit_or"})


def unique_visitors_stream(
    run: LiveRun, behavior: str, *, size: timedelta = HOUR, disorder: timedelta = ZERO
) -> None:
    """Append the exact distinct visitor count of each tumbling window to ``visitors`` when the window closes."""

    def write_batch(batch: MicroBatch) -> None:
        by_window = batch.rows.groupBy(period_end("ts", size).alias("window_end"))
        batch.append("visitors", by_window.agg(F.count("*").alias("uv")))

    process_closed_panes(
        run,
        _read_views(run, behavior),
        write_batch,
        keys=["user_id"],
        pane=size,
        disorder=disorder,
    )


def unique_visitors_bloom_upsert(
    run: LiveRun,
    behavior: str,
    *,
    size: timedelta = HOUR,
    bits: int = DEFAULT_BITS,
    multiplier: int = DEFAULT_MULTIPLIER,
) -> None:
    """Upsert the number of set bits in each window's visitor bitmap into ``visitors``, including open windows.

    Bitmaps are stored in the ``bitmaps`` table, one row per non-zero 64-bit word, so a window never takes more
    than ``bits`` / 64 rows. Setting a bit is idempotent, so input can be replayed safely.
    Each batch writes only the bits that are not already set.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        hashed_df = get_visitors_per_window(batch.rows, size).withColumn(
            "bit", bloom_bit_index(F.col("user_id"), bits, multiplier)
        )
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (F.col("bit") % WORD_BITS).cast("int")
        )
        word_index = floor_div(F.col("bit"), WORD_BITS)
        words_df = batch.cache(
            BITMAP_MERGE_SPEC.apply(
                hashed_df.select(
                    "window_end", word_index.alias("word_index"), bit_mask.alias("word")
                )
            )
        )
        stored_df = batch.stored(
            "bitmaps", words_df, *BITMAP_MERGE_SPEC.keys
        ).withColumnRenamed("word", "known")
        new_bits = F.col("word").bitwiseAND(
            F.bitwise_not(F.coalesce("known", F.lit(0)))
        )
        new_bits_df = (
            words_df.join(stored_df, BITMAP_MERGE_SPEC.keys, "left")
            .select(*BITMAP_MERGE_SPEC.keys, new_bits.alias("word"))
            .filter("word != 0")
        )
        batch.upsert("bitmaps", batch.cache(new_bits_df), BITMAP_MERGE_SPEC)
        increments_df = new_bits_df.groupBy("window_end").agg(
            F.sum(F.bit_count("word")).alias("uv")
        )
        batch.upsert(
            "visitors", increments_df, MergeSpec(["window_end"], {"uv": "sum"})
        )

    run.execute(_read_views(run, behavior), upsert_batch)


def daily_visitors_approx_stream(
    run: LiveRun,
    behavior: str,
    *,
    size: timedelta = DAY,
    slide: timedelta = HOUR,
    disorder: timedelta = ZERO,
) -> None:
    """Append exact views and estimated visitors per sliding window to ``visitors``. State is one sketch per pane."""
    windows = SlidingWindow(size, slide)

    def write_batch(batch: MicroBatch) -> None:
        uv_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
            "uv_estimate"
        )
        closed_df = explode_windows(batch.rows, windows)
        batch.append(
            "visitors",
            closed_df.groupBy("window_end").agg(
                F.sum("cnt").alias("views"), uv_estimate
            ),
        )

    views_df = _read_views(run, behavior)
    measures = [visitor_sketch_agg()]
    process_closed_windows(
        run,
        views_df,
        write_batch,
        keys=[],
        measures=measures,
        windows=windows,
        disorder=disorder,
    )


def _read_views(run: LiveRun, path: str) -> DataFrame:
    return flag_invalid_rows(
        run.read(BEHAVIOR, path), "behavior", "user_id", "ts", only=is_behavior(VIEW)
    )
