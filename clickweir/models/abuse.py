"""Abuse scoring for all accounts, trained on the subset labelled by analysts."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import utc_hour
from clickweir.models.learning import (
    evaluate_classifier,
    fit_classifier,
    with_age_in_days,
    with_score,
)
from clickweir.operators.frames import union_and_sum
from clickweir.plans.events import ACTIONS, action_counts, drop_nulls
from clickweir.plans.logins import is_failed_login
from clickweir.session import materialize
from clickweir.sources.tables import Output, Table

FEATURES = [
    "clicks",
    "night_clicks",
    "ads",
    "top_ad_clicks",
    "logins",
    "fails",
    "addresses",
    *ACTIONS,
]
NIGHT_END_HOUR = 6


def build_account_features(
    clicks: DataFrame,
    logins: DataFrame,
    behavior: DataFrame,
    *extra_user_dfs: DataFrame
) -> DataFrame:
    """Compute ``FEATURES``, which are log-scaled activity counts, for every user in any input."""
    is_night = utc_hour("ts") < NIGHT_END_HOUR
    ad_clicks_df = clicks.groupBy("user_id", "ad_id").agg(
        F.count("*").alias("all"), F.count_if(is_night).alias("night")
    )
    counts_df = union_and_sum(
        ["user_id"],
        ad_clicks_df.groupBy("user_id").agg(
            F.sum("all").alias("clicks"),
            F.sum("night").alias("night_clicks"),
            F.count("ad_id").alias("ads"),
            F.max("all").alias("top_ad_clicks"),
        ),
        logins.groupBy("user_id").agg(
            F.count("*").alias("logins"),
            F.count_if(is_failed_login()).alias("fails"),
            F.count_distinct("ip").alias("addresses"),
        ),
        behavior.groupBy("user_id").agg(*action_counts()),
        *(users_df.select("user_id") for users_df in extra_user_dfs),
    )
    return drop_nulls(counts_df, "user_id").select(
        "user_id", *(F.log1p(name).alias(name) for name in FEATURES)
    )


def abusive_account_scores(
    output: Output,
    reviews: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    behavior: DataFrame,
) -> DataFrame:
    """Train on the review labels and score every account. Writes ``model``, ``scores`` and ``quality``.

    Labels from the last day with reviews are held out as the test set.
    """
    split = F.when(F.col("age") == 0, "test").otherwise("train").alias("split")
    labels_df = with_age_in_days(drop_nulls(reviews, "abusive", "ts")).select(
        "user_id", "abusive", split
    )
    features_df = build_account_features(clicks, logins, behavior, reviews)
    accounts_df = materialize(
        features_df.join(labels_df, "user_id", "left").fillna({"split": "unreviewed"})
    )

    model = fit_classifier(
        accounts_df.filter(F.col("split") == "train"), FEATURES, "abusive"
    )
    output.table("model").replace_with(model.save)
    scored_df = with_score(accounts_df, model)
    output.store(
        "quality",
        evaluate_classifier(scored_df.filter(F.col("split") == "test"), "abusive"),
    )
    return output.store("scores", scored_df.select("user_id", "split", "score"))


def rescore_accounts(
    clicks: DataFrame, logins: DataFrame, behavior: DataFrame, *, model: str
) -> DataFrame:
    """Score accounts in new logs using the ``model`` folder of an earlier run that covered a similar time span."""
    (latest_model_path,) = Table(clicks.sparkSession, model).paths()
    features_df = build_account_features(clicks, logins, behavior)
    return with_score(features_df, PipelineModel.load(latest_model_path)).select(
        "user_id", "score"
    )
