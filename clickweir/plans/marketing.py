"""App marketing analyses: activity per channel, conversion funnels and install attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import HOUR, SECOND
from clickweir.operators.markov import removal_probabilities
from clickweir.operators.sequences import compute_funnel
from clickweir.operators.timeline import (
    Timeline,
    count_before,
    last_before,
    first_after,
)
from clickweir.operators.windows import (
    SlidingWindow,
    count_spans,
    sum_per_window,
    with_window_start,
)
from clickweir.plans.events import is_behavior, drop_nulls
from clickweir.session import materialize

CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"
CHANNEL_KEYS = ["channel", "behavior"]


def is_other_behavior(behavior: str) -> Column:
    """Return whether a row's behaviour is null or differs from ``behavior``."""
    return ~F.col("behavior").eqNullSafe(behavior)


def with_total_labels(totals: DataFrame) -> DataFrame:
    """Label cross-channel totals as ``total`` so that they match the schema of the per-channel counts."""
    return totals.select(
        "window_end", *(F.lit("total").alias(name) for name in CHANNEL_KEYS), "cnt"
    )


def marketing_by_channel(
    marketing: DataFrame,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * SECOND,
    exclude: str = UNINSTALL
) -> DataFrame:
    """Count events per sliding window, channel and behaviour, omitting the ``exclude`` behaviour."""
    windows = SlidingWindow(size, slide)
    spans = count_spans(
        drop_nulls(marketing, "ts").filter(is_other_behavior(exclude)),
        CHANNEL_KEYS,
        windows,
    )
    return with_window_start(sum_per_window(spans, CHANNEL_KEYS, windows), windows)


def marketing_total(
    marketing: DataFrame,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * SECOND,
    exclude: str = INSTALL
) -> DataFrame:
    """Count events per sliding window across all channels, omitting the ``exclude`` behaviour.

    The default excludes installs, not uninstalls, so this is not the sum of ``marketing_by_channel``.
    """
    windows = SlidingWindow(size, slide)
    spans = count_spans(
        drop_nulls(marketing, "ts").filter(is_other_behavior(exclude)), [], windows
    )
    return with_window_start(
        with_total_labels(sum_per_window(spans, [], windows)), windows
    )


def marketing_channel_funnel(marketing: DataFrame) -> DataFrame:
    """Count devices per channel at each stage of the ordered click, download, install and uninstall funnel."""
    stages = {
        "clicked": CLICK,
        "downloaded": DOWNLOAD,
        "installed": INSTALL,
        "uninstalled": UNINSTALL,
    }
    conditions = {name: is_behavior(behavior) for name, behavior in stages.items()}
    counts = compute_funnel(
        _filter_attributable(marketing), "channel", "user_id", conditions
    )
    return counts.withColumn("install_rate", F.col("installed") / F.col("clicked"))


def channel_removal_effect(marketing: DataFrame) -> DataFrame:
    """Estimate the share of installs that would be lost if a channel were removed from all click paths.

    A path is a device's clicks up to its first install. The transitions of all paths define a Markov chain.
    """
    transitions = materialize(_count_path_transitions(marketing))
    touches = transitions.groupBy(F.col("target").alias("state")).agg(
        F.sum("cnt").alias("touches")
    )
    return touches.join(removal_probabilities(transitions), "state").select(
        F.col("state").alias("channel"),
        "touches",
        F.col("probability").alias("install_probability"),
        F.col("without").alias("without_channel"),
        F.round(1 - F.try_divide("without", "probability"), 9).alias("removal_effect"),
    )


def _filter_attributable(marketing: DataFrame) -> DataFrame:
    return drop_nulls(marketing, "channel", "ts").filter(F.col("user_id") != "")


def _count_path_transitions(marketing: DataFrame) -> DataFrame:
    """Count the transitions into each path event, plus the drop-off after the last click of a non-converting path."""
    channel = F.col("channel")
    path_events = (
        Timeline.of(
            _filter_attributable(marketing).filter(is_behavior(CLICK, INSTALL)),
            ["user_id"],
        )
        .scan(
            installs=count_before(is_behavior(INSTALL)),
            came_from=last_before(channel),
            goes_on=first_after(F.col("seq")),
        )
        .rows.filter(F.col("installs") == 0)
    )

    def build_transition(source: Column, target: Column, converted: Column) -> Column:
        return F.struct(
            source.alias("source"), target.alias("target"), converted.alias("won")
        )

    incoming = build_transition(
        F.col("came_from"), F.when(is_behavior(CLICK), channel), is_behavior(INSTALL)
    )
    drop_off = F.when(
        is_behavior(CLICK) & F.col("goes_on").isNull(),
        build_transition(channel, F.lit(None), F.lit(False)),
    )
    transitions = path_events.select(
        F.inline(F.array_compact(F.array(incoming, drop_off)))
    )
    return transitions.groupBy("source", "target", "won").agg(F.count("*").alias("cnt"))
