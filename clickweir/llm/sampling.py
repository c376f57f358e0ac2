"""Size-bounded sampling. Models and indexes are only ever fitted on these samples."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_RANGE = 1 << 62
OVERSAMPLING_FACTOR = 1.25
EXTRA_SAMPLE_ROWS = 20


def bounded_sample(
    df: DataFrame,
    key: str,
    max_rows: int,
    budget: tuple[Column, int] | None = None,
    per: str | None = None,
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, overall or per value of the low-cardinality string column ``per``.

    ``budget`` is a pair of a row size expression and a limit on the total size. Rows are selected by the hash of
    ``key``, so the sample is independent of partitioning and retries. Only slightly more rows than requested
    are shuffled.
    """
    stratum = F.col(per) if per else F.lit("")
    stratum_counts = df.groupBy(stratum).count().collect()
    if not stratum_counts:
        return df.limit(0)
    target_rows = OVERSAMPLING_FACTOR * max_rows + EXTRA_SAMPLE_ROWS
    cutoffs = [
        F.lit(entry)
        for name, total in stratum_counts
        for entry in (name, math.ceil(HASH_RANGE * min(target_rows / total, 1)))
    ]
    sample_hash = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(HASH_RANGE))
    candidates_df = df.filter(sample_hash < F.create_map(*cutoffs)[stratum]).distinct()

    row_size, size_limit = budget or (F.lit(1), max_rows)
    running_window = (
        Window.partitionBy(stratum)
        .orderBy(sample_hash, *df.columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limits = (F.count("*").over(running_window) <= max_rows) & (
        F.sum(row_size).over(running_window) <= size_limit
    )
    flagged_df = candidates_df.filter(row_size <= size_limit).select(
        F.struct("*").alias("row"), within_limits.alias("fits")
    )
    return flagged_df.filter("fits").select("row.*")
