"""Set similarity join using MinHash LSH and prefix filtering, with exact verification of candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.joins import lookup_join, salted_join
from clickweir.operators.timeline import Timeline, count_before
from clickweir.session import materialize

NUM_HASHES = 64
MAX_FALSE_NEGATIVE_RATE = 0.001


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` with their ``shared`` count and Jaccard ``similarity`` >= ``threshold``.

    ``memberships`` has ``owner`` and ``element`` columns. Sets smaller than ``min_size`` are ignored. Returned
    values are exact; a pair at the threshold is missed with probability at most ``MAX_FALSE_NEGATIVE_RATE``, and
    more similar pairs far less often. Sets are never collected into arrays. Identical sets are deduplicated and
    represented by their smallest owner, so duplicates add no comparisons.
    """
    memberships = materialize(memberships.distinct())
    signatures = materialize(
        _compute_signatures(memberships, threshold).filter(F.col("size") >= min_size)
    )
    representatives = materialize(
        signatures.groupBy("fingerprint", "size", "bands").agg(
            F.min("owner").alias("owner")
        )
    )
    similar_pairs = (
        _find_candidate_pairs(representatives, memberships, threshold)
        .join(memberships.toDF("a", "element"), "a")
        .join(memberships.toDF("b", "element"), ["b", "element"])
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"))
        .select(
            "a",
            "b",
            "shared",
            (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
    self_pairs = representatives.select("owner", "owner", "size", F.lit(1.0))

    with_representative = lookup_join(
        signatures,
        representatives.select("fingerprint", F.col("owner").alias("delegate")),
        ["fingerprint"],
    )
    owner_mapping = with_representative.select("delegate", "owner")
    left_expanded = materialize(
        similar_pairs.union(self_pairs).join(owner_mapping.toDF("a", "x"), "a")
    )
    return (
        salted_join(left_expanded, owner_mapping.toDF("b", "y"), ["b"])
        .filter((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
        .select(
            F.least("x", "y").alias("owner_a"),
            F.greatest("x", "y").alias("owner_b"),
            "shared",
            "similarity",
        )
    )


def _choose_band_width(threshold: float) -> int:
    """Return the most hashes per band that satisfy ``MAX_FALSE_NEGATIVE_RATE``, to minimize false positives."""
    for width in range(NUM_HASHES, 0, -1):
        if (1 - threshold**width) ** (NUM_HASHES // width) <= MAX_FALSE_NEGATIVE_RATE:
            return width
    raise ValueError(
        f"a similarity of {threshold} is too low to be found with {NUM_HASHES} hashes"
    )


def _compute_signatures(memberships: DataFrame, threshold: float) -> DataFrame:
    """Compute each owner's set ``size``, a 128-bit ``fingerprint`` and one hash per MinHash band."""
    width = _choose_band_width(threshold)
    hashes = [F.xxhash64("element", F.lit(seed)) for seed in range(NUM_HASHES)]
    bands = (
        F.xxhash64(
            F.lit(start),
            *(F.min(element_hash) for element_hash in hashes[start : start + width]),
        )
        for start in range(0, NUM_HASHES - width + 1, width)
    )
    return memberships.groupBy("owner").agg(
        F.count("*").alias("size"),
        F.array(F.bit_xor(hashes[0]), F.bit_xor(hashes[1])).alias("fingerprint"),
        F.array(*bands).alias("bands"),
    )


def _find_candidate_pairs(
    representatives: DataFrame, memberships: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs ``a`` < ``b`` to verify, with the sum of their set sizes in ``sizes``.

    A pair must share an LSH band and an element of each set's prefix: its rarest elements, one more than the
    number a similar set may lack. Every similar pair passes this prefix filter. It prunes the large groups
    of sets that collide in a band only because of a few very common elements.
    """
    frequencies = memberships.groupBy("element").agg(F.count("*").alias("frequency"))
    elements = lookup_join(
        lookup_join(memberships, representatives.select("owner", "size"), ["owner"]),
        frequencies,
        ["element"],
    )
    ranked_elements = (
        Timeline.of(elements, ["owner"], ["frequency", "element"])
        .scan(rarer=count_before())
        .rows
    )
    prefix_elements = ranked_elements.filter(
        (F.col("size") - F.col("rarer")) / F.col("size") >= threshold
    )
    buckets = materialize(
        lookup_join(
            prefix_elements, representatives.select("owner", "bands"), ["owner"]
        )
        .withColumn("band", F.explode("bands"))
        .select(F.xxhash64("band", "element").alias("bucket"), "owner", "size")
    )
    return (
        salted_join(
            buckets.toDF("bucket", "a", "size_a"),
            buckets.toDF("bucket", "b", "size_b"),
            ["bucket"],
        )
        .filter(F.col("a") < F.col("b"))
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
        )
        .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
        .distinct()
    )
