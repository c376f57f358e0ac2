"""Frequent contiguous subsequence mining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.joins import lookup_join
from clickweir.session import materialize, materialized


@materialized
def frequent_paths(steps: DataFrame, min_support: int) -> DataFrame:
    """Return each ``path`` (an array of consecutive values) with a ``support`` of at least ``min_support`` sequences.

    ``steps`` has a ``sequence``, a consecutive ``position`` within it and a ``value``. Every subpath of a
    frequent path is also frequent (the Apriori property). Each iteration therefore extends only the longest
    frequent occurrences, appending each frequent occurrence that directly follows, which doubles the length
    covered. Sequences are never collected into a single row or task, so they can be of any length.
    """

    def filter_frequent(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
        supports = occurrences.groupBy("path").agg(
            F.count_distinct("sequence").alias("support")
        )
        frequent = materialize(supports.filter(F.col("support") >= min_support))
        return frequent, lookup_join(occurrences, frequent, ["path"], "left_semi")

    all_frequent, new_occurrences = filter_frequent(
        steps.select("sequence", "position", F.array("value").alias("path"))
    )
    occurrences, length = new_occurrences.limit(0), 1
    while not all_frequent.filter(F.size("path") == length).isEmpty():
        new_occurrences = materialize(new_occurrences)
        occurrences = occurrences.union(new_occurrences)
        prefixes = new_occurrences.filter(F.size("path") == length).select(
            "sequence", F.col("position") + length, "path"
        )
        extended = prefixes.toDF("sequence", "position", "head").join(
            occurrences, ["sequence", "position"]
        )
        start = (F.col("position") - length).alias("position")
        path = F.concat("head", "path").alias("path")
        frequent, new_occurrences = filter_frequent(
            extended.select("sequence", start, path)
        )
        all_frequent = all_frequent.union(frequent)
        length = 2 * length
    return all_frequent
