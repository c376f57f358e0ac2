"""Login anomaly scoring against per-account baselines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.times import DAY, floor_div, period_index, utc_hour
from clickweir.operators.joins import lookup_join
from clickweir.plans.events import drop_nulls
from clickweir.plans.logins import REQUIRED_COLUMNS, SUCCESS, is_failed_login
from clickweir.session import materialize

HOURS_PER_DAYPART = 4
DAYPARTS = 24 // HOURS_PER_DAYPART
# The site-wide prior is weighted as this many of the account's own logins.
PRIOR_LOGINS = 4.0
# Cap the baseline so that a failure is never more likely than a success, however often the account has failed.
MAX_BASELINE_FAIL_RATE = 0.5
LOGIN_CONTEXT_KEYS = ["user_id", "ip", "day", "daypart"]


def login_anomaly_scores(logins: DataFrame) -> DataFrame:
    """Score each login by the surprisal, in bits, of its time of day, IP address and outcome for its account.

    An account's baseline uses its logins from *earlier days*, smoothed with a site-wide prior, so an ongoing
    attack cannot poison it. ``guessing`` adds a brute-force signal based on the ratio of failures to successes
    from the login's IP address over the whole day, across all accounts. This also detects attacks on accounts
    with no history.
    """
    period_cols = {
        "day": period_index("ts", DAY),
        "daypart": floor_div(utc_hour("ts"), HOURS_PER_DAYPART).cast("int"),
    }
    valid_df = drop_nulls(logins, *REQUIRED_COLUMNS).withColumns(period_cols)
    outcome_probability = F.when(is_failed_login(), F.col("fail_rate")).otherwise(
        1 - F.col("fail_rate")
    )
    score_components = {
        "hour_surprise": -F.log2("hour_chance"),
        "address_surprise": F.when(
            F.col("ip") != "", -F.log2("address_chance")
        ).otherwise(0.0),
        "outcome_surprise": -F.log2(outcome_probability),
        "guessing": F.when(
            F.col("ip") != "", F.log2(1 + F.col("fails_per_success"))
        ).otherwise(0.0),
    }
    scored_df = lookup_join(
        valid_df, _compute_baselines(valid_df), LOGIN_CONTEXT_KEYS
    ).withColumns(score_components)
    score = sum(map(F.col, score_components)).alias("score")
    return scored_df.select(
        "seq", "user_id", "ts", "ip", "event_type", *score_components, score
    )


def _compute_baselines(logins_df: DataFrame) -> DataFrame:
    """Compute baselines per ``LOGIN_CONTEXT_KEYS``. Logins are pre-aggregated, so a hot account reduces to a few rows."""
    outcome_filters = {
        "attempts": F.lit(True),
        "fails": is_failed_login(),
        "successes": F.col("event_type") == SUCCESS,
    }
    outcome_counts = (
        F.count_if(condition).alias(name) for name, condition in outcome_filters.items()
    )
    counts_df = materialize(logins_df.groupBy(*LOGIN_CONTEXT_KEYS).agg(*outcome_counts))

    def with_history(
        contexts_df: DataFrame, keys: Sequence[str], **source_cols: str
    ) -> DataFrame:
        history_window = (
            Window.partitionBy(*keys)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_totals = (
            F.coalesce(F.sum(F.sum(source)).over(history_window), F.lit(0)).alias(name)
            for name, source in source_cols.items()
        )
        return lookup_join(
            contexts_df,
            counts_df.groupBy(*keys, "day").agg(*running_totals),
            [*keys, "day"],
        )

    history_df = with_history(
        counts_df,
        ["user_id"],
        past_attempts="attempts",
        past_fails="fails",
        past_successes="successes",
    )
    history_df = with_history(
        history_df, ["user_id", "daypart"], at_this_time="successes"
    )
    history_df = with_history(history_df, ["user_id", "ip"], from_here="successes")
    ip_fail_ratios_df = counts_df.groupBy("ip", "day").agg(
        (F.sum("fails") / (1 + F.sum("successes"))).alias("fails_per_success")
    )
    history_df = materialize(lookup_join(history_df, ip_fail_ratios_df, ["ip", "day"]))

    def site_rate(numerator: Column, denominator: Column) -> Column:
        return (F.coalesce(F.sum(numerator), F.lit(0)) + 1) / (
            F.coalesce(F.sum(denominator), F.lit(0)) + 2
        )

    successes = F.col("successes")
    is_new_address = F.col("from_here") == 0
    returning_successes = F.when(F.col("past_successes") > 0, successes)
    fail_rate, new_address_rate, *daypart_shares = history_df.select(
        site_rate(F.col("fails"), F.col("attempts")),
        site_rate(F.when(is_new_address, returning_successes), returning_successes),
        *(
            site_rate(F.when(F.col("daypart") == daypart, successes), successes)
            for daypart in range(DAYPARTS)
        ),
    ).first()

    def smoothed_rate(hits_col: str, trials_col: str, prior: Column | float) -> Column:
        return (F.col(hits_col) + PRIOR_LOGINS * prior) / (
            F.col(trials_col) + PRIOR_LOGINS
        )

    address_prior = F.when(is_new_address, new_address_rate).otherwise(
        1 - new_address_rate
    )
    return history_df.select(
        *LOGIN_CONTEXT_KEYS,
        smoothed_rate(
            "at_this_time", "past_successes", F.lit(daypart_shares)[F.col("daypart")]
        ).alias("hour_chance"),
        smoothed_rate("from_here", "past_successes", address_prior).alias(
            "address_chance"
        ),
        F.least(
            smoothed_rate("past_fails", "past_attempts", fail_rate),
            F.lit(MAX_BASELINE_FAIL_RATE),
        ).alias("fail_rate"),
        "fails_per_success",
    )
