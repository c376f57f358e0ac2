"""Next-day forecast of hourly views per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import DAY, HOUR, period_index, utc_hour
from clickweir.plans.events import filter_views
from clickweir.session import materialize
from clickweir.sources.tables import Output

HOURS_PER_DAY = DAY // HOUR
# Days of history at which a category's own daily seasonality is weighted equally with the site-wide one.
# Promotions distort individual days, so it takes weeks to separate a category's seasonality from that noise.
SITE_SEASONALITY_DAYS = 28


def category_traffic_forecast(output: Output, behavior: DataFrame) -> DataFrame:
    """Forecast the last day of the log from the preceding days. Writes ``forecast`` and ``quality``.

    The forecast distributes a category's mean daily views over the hours using a weighted average of category
    and site-wide daily seasonality. ``quality`` reports the total absolute error alongside that of a uniform
    baseline.
    """
    group_cols = (
        "category_id",
        period_index("ts", DAY).alias("day"),
        utc_hour("ts").alias("hour"),
    )
    counts_df = materialize(
        filter_views(behavior, "category_id", "ts").groupBy(*group_cols).count()
    )
    target_day, day_count = counts_df.agg(
        F.coalesce(F.max("day"), F.lit(0)), F.count_distinct("day")
    ).first()
    history_days = max(day_count - 1, 1)
    in_history = F.col("day") < target_day
    site_views_by_hour = dict(
        counts_df.filter(in_history).groupBy("hour").agg(F.sum("count")).collect()
    )
    site_shares = F.lit(
        [
            site_views_by_hour.get(hour, 0) / max(sum(site_views_by_hour.values()), 1)
            for hour in range(HOURS_PER_DAY)
        ]
    )

    exploded_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias(
        "hour"
    )
    grid_df = (
        counts_df.filter(in_history)
        .groupBy("category_id")
        .agg(F.sum("count").alias("total"))
        .select("*", exploded_hours)
    )
    observed_df = counts_df.groupBy("category_id", "hour").agg(
        F.sum(F.when(in_history, F.col("count"))).alias("past"),
        F.sum(F.when(~in_history, F.col("count"))).alias("actual"),
    )
    category_weight = history_days / (history_days + SITE_SEASONALITY_DAYS)
    smoothed_views = (
        category_weight * F.col("past")
        + (1 - category_weight) * F.col("total") * site_shares[F.col("hour")]
    )
    hourly_df = grid_df.join(observed_df, ["category_id", "hour"], "left").fillna(
        0, ["past", "actual"]
    )
    hourly_df = hourly_df.withColumn("forecast", smoothed_views / history_days)

    uniform_baseline = F.col("total") / (HOURS_PER_DAY * history_days)
    error, baseline_error = (
        F.sum(F.abs(prediction - F.col("actual")))
        for prediction in (F.col("forecast"), uniform_baseline)
    )
    output.store(
        "quality",
        hourly_df.agg(
            error.alias("absolute_error"), baseline_error.alias("baseline_error")
        ),
    )
    window_end = F.timestamp_seconds(
        (F.col("hour").cast("long") + 1 + target_day * HOURS_PER_DAY) * 3600
    )
    return output.store(
        "forecast",
        hourly_df.select(
            "category_id", window_end.alias("window_end"), "actual", "forecast"
        ),
    )
