"""App marketing count and attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import marketing
from clickweir.queries import duck
from clickweir.queries.folders import load, create_temp_output, replay
from clickweir.sources.logs import MARKETING
from clickweir.streaming import marketing as live

WINDOW_BOUNDS = f"{duck.to_timestamp('w - 3600')} AS window_start, {duck.to_timestamp('w')} AS window_end"
WINDOWED_EVENTS = duck.explode_windows(duck.MARKETING, 3600, 5)

MARKETING_BY_CHANNEL_SQL = f"""
    SELECT {WINDOW_BOUNDS}, channel, behavior, count(*) AS cnt
    FROM {WINDOWED_EVENTS} WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY w, channel, behavior
"""


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill event counts per channel and behaviour over one-hour windows that slide every five seconds."""
    counts = marketing.marketing_by_channel(load(spark, data_dir, MARKETING))
    return create_temp_output(spark).store("marketing_by_channel", counts)


def marketing_by_channel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all counts per channel and behaviour emitted by the streaming job."""
    return replay(
        spark, data_dir, live.marketing_by_channel_stream, MARKETING.name
    ).read("counts")


MARKETING_TOTAL_SQL = f"""
    SELECT {WINDOW_BOUNDS}, 'total' AS channel, 'total' AS behavior, count(*) AS cnt
    FROM {WINDOWED_EVENTS} events WHERE events.behavior IS DISTINCT FROM 'INSTALL' GROUP BY w
"""


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill event totals across all channels over one-hour windows that slide every five seconds."""
    return create_temp_output(spark).store(
        "marketing_total", marketing.marketing_total(load(spark, data_dir, MARKETING))
    )


def marketing_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all totals emitted by the streaming job."""
    return replay(spark, data_dir, live.marketing_total_stream, MARKETING.name).read(
        "counts"
    )


MARKETING_CHANNEL_FUNNEL_SQL = f"""
    SELECT channel, count(*) AS clicked, count(*) FILTER (story LIKE '%C%D%') AS downloaded,
           count(*) FILTER (story LIKE '%C%D%I%') AS installed,
           count(*) FILTER (story LIKE '%C%D%I%U%') AS uninstalled, installed / clicked AS install_rate
    FROM (SELECT channel, string_agg(behavior[1], '' ORDER BY ms, seq) AS story FROM {duck.MARKETING}
          WHERE channel IS NOT NULL AND ms IS NOT NULL AND user_id <> ''
            AND behavior IN ('CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL')
          GROUP BY channel, user_id)
    WHERE story LIKE '%C%' GROUP BY channel
"""


def marketing_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per channel at each funnel stage: click, download, install and uninstall."""
    return marketing.marketing_channel_funnel(load(spark, data_dir, MARKETING))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect: the share of installs that would be lost without it."""
    return marketing.channel_removal_effect(load(spark, data_dir, MARKETING))
