"""Queries that return the output of the machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.models import (
    abuse,
    forecast,
    login_anomaly,
    propensity,
    recommendations,
    segments,
)
from clickweir.queries.folders import load, load_logs, create_temp_output
from clickweir.sources.logs import AD_CLICKS, BEHAVIOR, LOGINS, REVIEWS


def abusive_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account is abusive."""
    inputs = load_logs(spark, data_dir, REVIEWS, AD_CLICKS, LOGINS, BEHAVIOR)
    return abuse.abusive_account_scores(create_temp_output(spark), *inputs)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known user's purchase probability for the last day."""
    return propensity.purchase_propensity(
        create_temp_output(spark), load(spark, data_dir, BEHAVIOR)
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new items to each user."""
    return recommendations.item_recommendations(
        create_temp_output(spark), load(spark, data_dir, BEHAVIOR)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments."""
    return segments.user_segments(load(spark, data_dir, BEHAVIOR))


def category_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly views per category for the last day."""
    return forecast.category_traffic_forecast(
        create_temp_output(spark), load(spark, data_dir, BEHAVIOR)
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each login relative to its account's usual activity."""
    return login_anomaly.login_anomaly_scores(load(spark, data_dir, LOGINS))
