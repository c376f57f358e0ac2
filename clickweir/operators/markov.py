"""Removal effects in an absorbing Markov chain: each state's contribution to the conversion probability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.frames import union_and_sum
from clickweir.operators.joins import lookup_join
from clickweir.session import materialize, materialized, spread

TOLERANCE = 1e-13


@materialized
def removal_probabilities(steps: DataFrame) -> DataFrame:
    """Return, per ``state``, the overall conversion ``probability`` and the probability ``without`` that state.

    ``steps`` holds transition counts: ``source`` (null for the start state), ``target`` (null for an absorbing
    state), ``won`` (whether that absorbing state is a conversion) and ``cnt``. It is read multiple times. Every
    state must be able to reach an absorbing state.
    """
    source = F.col("source")
    target = F.col("target")
    state = F.coalesce("source", "target").alias("state")
    visits = _expected_visits(steps)
    probability = (
        visits.filter(state.isNull()).select(F.sum("visits")).first()[0] or 0.0
    )
    metric_filters = {
        "arrivals": source.isNull(),
        "returns": source == target,
        "wins": target.isNull(),
    }
    metric_dfs = (
        visits.filter(condition).select(state, F.col("visits").alias(name))
        for name, condition in metric_filters.items()
    )
    # Removing a state subtracts P(reaching the state) * P(converting from the state).
    remaining = probability - F.col("arrivals") / (1 + F.col("returns")) * F.col("wins")
    probability_without = (
        F.when(remaining > 100 * TOLERANCE * probability, remaining)
        .otherwise(0.0)
        .alias("without")
    )
    return (
        union_and_sum(["state"], *metric_dfs)
        .dropna()
        .select("state", F.lit(probability).alias("probability"), probability_without)
    )


def _expected_visits(steps: DataFrame) -> DataFrame:
    """Compute the expected number of visits to ``target`` from ``source``. A null target is the conversion state.

    This is the sum of all powers of the transition matrix. ``chance`` holds the current power and each
    iteration squares it, so the number of iterations is logarithmic in the path length.
    """
    # Drop self-loops, which do not affect the probability of reaching any other state.
    steps = steps.filter(
        F.col("target").isNull() | ~F.col("target").eqNullSafe(F.col("source"))
    )
    outgoing_counts = steps.groupBy("source").agg(F.sum("cnt").alias("leaving"))
    transition_prob = F.col("cnt") / F.col("leaving")
    transitions = lookup_join(
        steps.filter(F.col("target").isNotNull() | F.col("won")),
        outgoing_counts,
        ["source"],
    )
    walks = materialize(
        transitions.select(
            "source",
            "target",
            transition_prob.alias("visits"),
            transition_prob.alias("chance"),
        )
    )
    while True:
        unabsorbed = walks.filter(F.col("target").isNotNull() & (F.col("chance") > 0))
        if (unabsorbed.select(F.sum("chance")).first()[0] or 0) <= TOLERANCE:
            return walks
        prefixes = spread(
            unabsorbed.select("source", "target", "chance").toDF(
                "source", "via", "reach"
            ),
            "via",
        )
        suffixes = spread(walks.withColumnRenamed("source", "via"), "via")
        extended = prefixes.join(suffixes, "via").selectExpr(
            "source", "target", "reach * visits", "reach * chance"
        )
        grouped = (
            walks.withColumn("chance", F.lit(0.0))
            .union(extended)
            .groupBy("source", "target")
        )
        walks = materialize(
            grouped.agg(
                F.sum("visits").alias("visits"), F.sum("chance").alias("chance")
            )
        )
