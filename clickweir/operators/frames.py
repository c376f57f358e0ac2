"""Helpers for creating, combining and extending DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can recognize as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum each non-key column per key (default 0), replacing chained outer joins with one shuffle."""
    unioned = union_all_by_name(*dfs)
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in unioned.columns
        if name not in keys
    )
    return unioned.groupBy(*keys).agg(*sums)


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but keep its expensive expression from being inlined into filters and joins.

    Catalyst inlines a projected expression at every reference to its column. It does not inline
    through a generator, so a single-element ``explode`` ensures one evaluation per row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
