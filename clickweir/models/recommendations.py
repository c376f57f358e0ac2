"""Personalized item recommendations based on each user's long-term category affinities.

The model assumes that a user picks a category in proportion to how many of its items they have seen, or
occasionally the whole catalog, and then an item within it in proportion to the item's number of users.
Within one ``shelf`` (a category or the whole catalog), all users therefore rank items in the same order. A user's
best new items are the top unseen items of their categories, so the exact top ``n`` can be found without scoring
every user-item pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.models.learning import with_age_in_days
from clickweir.operators.frames import union_and_sum
from clickweir.operators.joins import lookup_join
from clickweir.operators.ranking import top_n
from clickweir.operators.timeline import Timeline, count_before
from clickweir.plans.events import filter_actions, drop_nulls
from clickweir.session import materialize
from clickweir.sources.tables import Output

# Sentinel category containing all items. It is smaller than any 32-bit category id.
GLOBAL_CATEGORY_ID = -(1 << 40)
# The global popularity prior is weighted as this many seen items.
PRIOR_STRENGTH = 10.0
USER_CATEGORY_KEYS = ["user_id", "shelf"]


def item_recommendations(
    output: Output, behavior: DataFrame, *, n: int = 10
) -> DataFrame:
    """Recommend ``n`` unseen items to each user. Writes ``suggestions`` and ``quality``.

    The last day of the log is held out. ``quality`` counts the users who interacted with a recommended item
    on that day, alongside the same count for a popularity baseline.
    """
    events_df = with_age_in_days(filter_actions(behavior, "user_id", "item_id", "ts"))
    history_df = events_df.filter(F.col("age") > 0)
    seen_df = materialize(history_df.select("user_id", "item_id").distinct())
    item_ranks_df = materialize(_rank_items_by_popularity(history_df, seen_df))
    seen_ranks_df = lookup_join(seen_df, item_ranks_df, ["item_id"]).select(
        *USER_CATEGORY_KEYS, "place"
    )
    affinities_df = materialize(
        _compute_category_affinities(
            seen_ranks_df, item_ranks_df, total_fans=seen_df.count()
        )
    )
    candidates_df = lookup_join(
        _top_unseen_ranks(affinities_df, seen_ranks_df, n),
        item_ranks_df,
        ["shelf", "place"],
    )
    candidates_df = materialize(
        candidates_df.select(
            *USER_CATEGORY_KEYS,
            "item_id",
            (F.col("per_fan") * F.col("fans")).alias("score")
        )
    )

    scores_df = (
        candidates_df.repartition("user_id")
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"))
    )
    top_items_df = top_n(scores_df, ["user_id"], "item_id", n, "score").select(
        "user_id", "item_id", "rank", "score"
    )
    recommendations_df = output.store("suggestions", top_items_df)
    holdout_df = (
        events_df.filter(F.col("age") == 0).select("user_id", "item_id").distinct()
    )

    def count_hits(recommended_df: DataFrame, metric_name: str) -> DataFrame:
        return recommended_df.join(holdout_df, ["user_id", "item_id"]).agg(
            F.count_distinct("user_id").alias(metric_name)
        )

    baseline_df = candidates_df.filter(F.col("shelf") == GLOBAL_CATEGORY_ID)
    output.store(
        "quality",
        union_and_sum(
            [],
            count_hits(recommendations_df, "hits"),
            count_hits(baseline_df, "baseline_hits"),
        ),
    )
    return recommendations_df


def _rank_items_by_popularity(history_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return each item's user count (``fans``) and popularity rank (``place``), globally and in its most common category."""
    primary_categories_df = (
        drop_nulls(history_df, "category_id")
        .groupBy("item_id", "category_id")
        .count()
        .groupBy("item_id")
        .agg(
            F.max(F.struct("count", "category_id"))["category_id"].alias("category_id")
        )
    )
    category_items_df = (
        seen_df.groupBy("item_id")
        .agg(F.count("*").alias("fans"))
        .join(primary_categories_df, "item_id", "left")
        .withColumn(
            "shelf",
            F.explode(
                F.array_compact(F.array(F.lit(GLOBAL_CATEGORY_ID), "category_id"))
            ),
        )
        .select("shelf", "item_id", "fans", (-F.col("fans")).alias("rarity"))
    )
    by_popularity = Timeline.of(
        materialize(category_items_df), ["shelf"], ["rarity", "item_id"]
    )
    return by_popularity.scan(place=count_before()).rows.drop("rarity")


def _compute_category_affinities(
    seen_ranks_df: DataFrame, item_ranks_df: DataFrame, total_fans: int
) -> DataFrame:
    """Compute ``per_fan`` for each user, for the global category and every category they have seen.

    Multiplying ``per_fan`` by an item's user count gives the probability that the user picks that item.
    """
    counts_df = seen_ranks_df.groupBy(*USER_CATEGORY_KEYS).agg(
        F.count("*").alias("cnt")
    )
    category_totals_df = item_ranks_df.groupBy("shelf").agg(
        F.sum("fans").alias("shelf_fans")
    )
    weight = F.when(F.col("shelf") != GLOBAL_CATEGORY_ID, F.col("cnt")).otherwise(0)
    total_weight = F.sum(weight).over(Window.partitionBy("user_id")) + PRIOR_STRENGTH
    weighted_df = counts_df.withColumn("all_weight", total_weight)
    affinity = (
        weight / F.col("shelf_fans") + PRIOR_STRENGTH / max(total_fans, 1)
    ) / F.col("all_weight")
    return lookup_join(weighted_df, category_totals_df, ["shelf"]).select(
        *USER_CATEGORY_KEYS, affinity.alias("per_fan")
    )


def _top_unseen_ranks(
    affinities_df: DataFrame, seen_ranks_df: DataFrame, n: int
) -> DataFrame:
    """Expand each row of ``affinities_df`` to the top ``n`` ranks in its category whose items the user has not seen.

    A seen item is excluded if fewer than ``n`` unseen items rank above it. Each excluded rank is backfilled
    with the next rank after the first ``n``.
    """
    numbered_df = (
        Timeline.of(seen_ranks_df, USER_CATEGORY_KEYS, ["place"])
        .scan(known_ahead=count_before())
        .rows
    )
    excluded_df = numbered_df.filter(F.col("place") - F.col("known_ahead") < n)
    backfill_df = excluded_df.select(
        *USER_CATEGORY_KEYS, (F.col("known_ahead") + n).alias("place")
    )
    top_ranks_df = affinities_df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    )
    candidate_ranks_df = top_ranks_df.unionByName(
        lookup_join(backfill_df, affinities_df, USER_CATEGORY_KEYS)
    )
    return candidate_ranks_df.join(
        excluded_df, [*USER_CATEGORY_KEYS, "place"], "left_anti"
    )
