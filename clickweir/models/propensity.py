"""Next-day purchase propensity, predicted from browsing history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.models.learning import (
    evaluate_classifier,
    fit_classifier,
    with_age_in_days,
    with_score,
)
from clickweir.plans.events import ACTIONS, action_counts, filter_actions
from clickweir.session import materialize
from clickweir.sources.tables import Output

FEATURES = [
    "active_share",
    *(f"{kind}_{name}" for kind in ("daily", "recent") for name in ACTIONS),
]


def purchase_propensity(output: Output, behavior: DataFrame) -> DataFrame:
    """Predict each existing user's probability of buying on the last day of the log. Writes ``scores`` and ``quality``.

    The model is trained on the same target for the previous active day, so the last day is only used for evaluation.
    """
    daily_counts_df = materialize(
        with_age_in_days(filter_actions(behavior, "user_id", "ts"))
        .groupBy("user_id", "age")
        .agg(*action_counts())
    )
    train_age, history_days = (
        daily_counts_df.filter(F.col("age") > 0)
        .agg(F.min("age"), F.count_distinct("age"))
        .first()
    )
    train_df = materialize(
        _build_examples_as_of(daily_counts_df, train_age or 1, history_days - 1)
    )
    scored_df = with_score(
        _build_examples_as_of(daily_counts_df, 0, history_days),
        fit_classifier(train_df, FEATURES, "bought"),
    )
    scores_df = output.store(
        "scores", scored_df.select("user_id", "history_events", "bought", "score")
    )
    output.store("quality", evaluate_classifier(scores_df, "bought"))
    return scores_df


def _build_examples_as_of(
    daily_counts_df: DataFrame, target_age: int, history_days: int
) -> DataFrame:
    """Build ``FEATURES`` and the ``bought`` label as of the day at ``target_age``, for users with earlier history.

    Totals are normalized by history length, so a model trained on one day applies to the next day's features.
    """
    relative_age = F.col("age") - target_age
    num_days = max(history_days, 1)

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        daily_counts_df.groupBy("user_id")
        .agg(
            sum(sum_if(name, relative_age > 0) for name in ACTIONS).alias(
                "history_events"
            ),
            (sum_if("buys", relative_age == 0) > 0).alias("bought"),
            (F.count_if(relative_age > 0) / num_days).alias("active_share"),
            *(
                F.log1p(sum_if(name, relative_age > 0) / num_days).alias(
                    f"daily_{name}"
                )
                for name in ACTIONS
            ),
            *(
                F.log1p(sum_if(name, relative_age == 1)).alias(f"recent_{name}")
                for name in ACTIONS
            ),
        )
        .filter(F.col("history_events") > 0)
    )
