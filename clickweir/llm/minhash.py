"""Near-duplicate text detection using b-bit MinHash and a multi-index Hamming join.

The fraction of symbols in which two signatures differ approximates the Jaccard distance of their shingle sets.
If they differ in at most ``radius`` symbols and are split into enough chunks, some chunk has at most
``chunk_errors`` mismatches. Indexing each chunk once per way of masking that many symbols therefore puts *every*
pair within the radius into a shared bucket (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with
Multi-Index Hashing", 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickweir.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    hash_strings,
    splitmix64,
    offsets_to_segment_ids,
    split_words,
    iter_text_slices,
    limit_arrow_batch_size,
)
from clickweir.llm.components import (
    connected_components,
    relabel_components,
    union_edges,
)
from clickweir.llm.tiles import assign_grid_tiles, map_tiles, assign_ring_tiles
from clickweir.operators.joins import lookup_join
from clickweir.session import materialize, materialized, measured_broadcasts

BLOCK_SHINGLES = 1 << 20
# Each text counts as at least this many shingles, which bounds a block's row count as well as its size in bytes.
MIN_WEIGHT = 1024
COMPARISON_BATCH_SIZE = 64


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and signature parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``. A signature has
    ``symbols`` MinHash values of ``bits`` bits each. ``miss_rate`` is the probability that a pair exactly at the
    threshold falls outside the Hamming radius; it drops steeply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    symbols: int = 128
    bits: int = 8
    chunk_errors: int = 1
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 1 <= self.bits <= 8 and self.shingle_words >= 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], bits in 1 to 8, and a shingle needs a word"
            )
        if self.symbols // self.chunks <= self.chunk_errors:
            raise ValueError("the signature is too short for so low a threshold")

    @cached_property
    def radius(self) -> int:
        """Maximum Hamming distance, in symbols, between the signatures of a candidate pair."""
        p_mismatch = (1 - self.threshold) * (1 - 2.0**-self.bits)
        n = self.symbols
        cdf = accumulate(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        )
        return next(
            (
                k
                for k, probability in enumerate(cdf)
                if probability >= 1 - self.miss_rate
            ),
            n,
        )

    @property
    def chunks(self) -> int:
        """Minimum number of chunks such that one has at most ``chunk_errors`` of the ``radius`` mismatches."""
        return self.radius // (self.chunk_errors + 1) + 1

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


@measured_broadcasts
@materialized
def near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than one shingle yields a single
    shingle of all its words. Every match is verified on the full shingle sets, comparing shingles by 64-bit
    hash. ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    Null or blank texts match nothing. A row with a null id is excluded from matching: its component is null
    and it is not kept. Duplicate rows get the same result, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
    )
    schema = "id bigint, n_shingles bigint, fingerprint binary, signature binary"
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, scheme=scheme), schema)
    )
    agg_exprs = [
        F.min("id").alias("id"),
        F.max("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
    ]
    unique_docs = materialize(
        signatures.dropna().groupBy("fingerprint").agg(*agg_exprs)
    )

    candidate_components = hamming_components(
        unique_docs.select("id", "signature"), scheme, block_shingles // MIN_WEIGHT
    )
    candidates = unique_docs.join(candidate_components.toDF("id", "bucket"), "id")
    verified_components = _verify_components(candidates, texts, scheme, block_shingles)

    with_canonical = lookup_join(
        signatures,
        unique_docs.select("fingerprint", F.col("id").alias("original")),
        ["fingerprint"],
        "left",
    )
    canonical_id = F.when(F.col("id").isNotNull(), F.coalesce("original", "id"))
    return relabel_components(
        with_canonical.select("id", "n_shingles", canonical_id.alias("component")),
        verified_components,
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"),
    )


@measured_broadcasts
@materialized
def hamming_components(
    signatures: DataFrame, scheme: MinHash, block_rows: int
) -> DataFrame:
    """Return ``id`` and ``component`` for ``signatures`` (``id``, ``signature``) with a neighbour within the radius."""
    bucket_keys = _lsh_bucket_keys(signatures, scheme)
    shared_buckets = (
        bucket_keys.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        lookup_join(bucket_keys, shared_buckets.drop("size"), ["bucket"])
    ).withColumn("weight", F.lit(1))
    non_roots = _cluster_buckets(
        members, signatures, scheme, max(block_rows, 1)
    ).filter("id != component")
    return non_roots.select(
        F.explode(F.array("id", "component")).alias("id"), "component"
    ).distinct()


def _lsh_bucket_keys(signatures: DataFrame, scheme: MinHash) -> DataFrame:
    """Return an (``id``, ``bucket``) row for each signature chunk and each combination of masked symbols."""
    probes = [
        f"named_struct('start', {chunk[0] + 1}, 'size', {len(chunk)}, 'blanks', array({', '.join(map(str, mask))}))"
        for chunk in np.array_split(np.arange(scheme.symbols), scheme.chunks)
        for mask in combinations(range(1, len(chunk) + 1), scheme.chunk_errors)
    ]
    chunk = F.substring("signature", F.col("start"), F.col("size"))
    for i in range(scheme.chunk_errors):
        chunk = F.overlay(chunk, F.lit(b"\0"), F.col("blanks")[i])
    with_probes = signatures.select(
        "*", F.inline(F.expr(f"array({', '.join(probes)})"))
    )
    return with_probes.select(
        "id", F.xxhash64("start", "blanks", chunk).alias("bucket")
    )


@materialized
def _verify_components(
    suspects: DataFrame, texts: DataFrame, scheme: MinHash, block_shingles: int
) -> DataFrame:
    """Split each candidate ``bucket`` into components verified by Jaccard similarity on the full shingle sets."""

    @F.arrow_udf("array<bigint>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(*_shingle_sets(batch[row_slice], scheme))
                for row_slice in iter_text_slices(batch)
            ]
        )

    leader = F.col("bucket").alias("leader")
    weight = F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
    with_shingles = lookup_join(texts, suspects, ["id"]).withColumn(
        "shingles", compute_shingles("text")
    )
    candidates = materialize(
        with_shingles.select("id", "bucket", leader, weight, "signature", "shingles")
    )
    members = candidates.select("id", "bucket", "leader", "weight")
    features = candidates.select("id", "signature", "shingles")
    return _cluster_buckets(members.distinct(), features, scheme, block_shingles)


def _cluster_buckets(
    members: DataFrame, features: DataFrame, scheme: MinHash, block_weight: int
) -> DataFrame:
    """Return ``id`` and ``component`` for ``members``, as if all pairs per ``bucket`` were compared on ``features``.

    A linear-cost first pass groups each id with the smallest ``leader`` of its buckets, which connects even a
    very large cluster of near duplicates. The second pass guarantees completeness: in any bucket that still has
    several components, rows outside the largest one are compared against the whole bucket.
    """

    def find_components(tiles: DataFrame) -> DataFrame:
        edges = map_tiles(
            tiles.join(features, "id"),
            partial(_find_tile_edges, scheme=scheme),
            "a bigint, b bigint",
        )
        return connected_components(edges)

    assignments = members.groupBy("id").agg(
        F.min("leader").alias("group"), F.max("weight").alias("weight")
    )
    assignments = materialize(assignments).withColumn("component", F.col("id"))
    with_leaders = assignments.select(
        "group", F.explode(F.array("id", "group")).alias("id"), "weight"
    )
    group_members = with_leaders.groupBy("group", "id").agg(
        F.max("weight").alias("weight")
    )
    labels = relabel_components(
        assignments,
        find_components(
            assign_ring_tiles(
                group_members.withColumn("component", F.col("id")), block_weight
            )
        ),
    )
    labels = labels.select("id", "component")

    labelled = members.select(F.col("bucket").alias("group"), "id", "weight").join(
        labels, "id"
    )
    component_weights = labelled.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(F.struct("weight", "component"))["component"].alias("largest")
    split_buckets = (
        component_weights.groupBy("group")
        .agg(largest, F.count("*").alias("parts"))
        .filter("parts > 1")
        .drop("parts")
    )
    probe_flags = F.array_distinct(
        F.array(F.lit(False), F.col("component") != F.col("largest"))
    )
    tile_inputs = (
        lookup_join(labelled, split_buckets, ["group"])
        .withColumn("visitor", F.explode(probe_flags))
        .drop("largest")
    )
    return relabel_components(
        labels,
        find_components(assign_grid_tiles(materialize(tile_inputs), block_weight)),
    )


def _find_tile_edges(tile: pa.Table, scheme: MinHash) -> pa.Table:
    """Return a spanning forest of the matches in a tile, skipping pairs that are already connected.

    Rows flagged ``visitor`` (the probe side) are compared with the unflagged rows; without that column, all
    pairs are compared. Without a ``shingles`` column, matches are based on signatures alone.
    """
    component_ids, component_idx = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    shingle_sets = (
        tile["shingles"].combine_chunks() if "shingles" in tile.column_names else None
    )
    if "visitor" in tile.column_names:
        is_probe = tile["visitor"].to_numpy()
        build_rows = np.flatnonzero(~is_probe)
        comparisons = ((row, build_rows) for row in np.flatnonzero(is_probe))
    else:
        comparisons = (
            (row, np.arange(row + 1, len(tile))) for row in range(len(tile) - 1)
        )

    def filter_unconnected(row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[roots[component_idx[candidates]] != roots[component_idx[row]]]

    for row, candidates in comparisons:
        candidates = filter_unconnected(row, candidates)
        distances = np.count_nonzero(signatures[candidates] != signatures[row], axis=1)
        nearest_first = candidates[
            np.argsort(distances)[: np.count_nonzero(distances <= scheme.radius)]
        ]
        while len(matches := nearest_first[:COMPARISON_BATCH_SIZE]):
            if shingle_sets is not None:
                matches = matches[
                    _meets_jaccard_threshold(
                        shingle_sets[row].values.to_numpy(),
                        shingle_sets.take(matches),
                        scheme.exact_threshold,
                    )
                ]
            union_edges(
                roots, component_idx[matches], np.full(len(matches), component_idx[row])
            )
            nearest_first = filter_unconnected(
                row, nearest_first[COMPARISON_BATCH_SIZE:]
            )
    merged_idx = np.flatnonzero(component_ids[roots] != component_ids)
    return pa.table(
        {"a": component_ids[roots[merged_idx]], "b": component_ids[merged_idx]}
    )


def _meets_jaccard_threshold(
    query_set: np.ndarray, candidate_sets: pa.ListArray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the ``candidate_sets`` that meet the Jaccard threshold against the sorted ``query_set``."""
    values = candidate_sets.values.to_numpy()
    offsets = candidate_sets.offsets.to_numpy().astype(np.int64)
    overlap = np.diff(
        sizes_to_offsets(
            query_set.take(np.searchsorted(query_set, values), mode="clip") == values
        )[offsets]
    )
    return (
        overlap * threshold.denominator
        >= (len(query_set) + np.diff(offsets) - overlap) * threshold.numerator
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], scheme: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            shingles, offsets = _shingle_sets(batch["text"][row_slice], scheme)
            sizes = np.diff(offsets)
            signatures = np.zeros((len(sizes), scheme.symbols), np.uint8)
            signatures[sizes > 0] = _compute_minhashes(
                shingles, offsets[:-1][sizes > 0], scheme
            )
            fingerprints = [
                xxh3_128_digest(shingles[start:stop].data)
                for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"][row_slice],
                    "n_shingles": sizes,
                    "fingerprint": pa.array(fingerprints, pa.binary(), mask=sizes == 0),
                    "signature": pa.array(map(bytes, signatures), pa.binary()),
                }
            )


def _shingle_sets(texts: pa.Array, scheme: MinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, along with per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross text boundaries and a short text yields exactly one.
    padding = scheme.shingle_words - 1
    padded = np.zeros(len(words) + padding * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + padding * offsets_to_segment_ids(offsets)] = (
        hash_strings(words)
    )
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for position in range(scheme.shingle_words):
        hashes = splitmix64(hashes + padded[position : position + len(hashes)])
    starts = offsets[:-1] + padding * np.arange(len(texts))
    sizes = np.diff(offsets)
    stops = starts + np.maximum(sizes - padding, sizes > 0)
    sorted_hashes = [
        np.sort(hashes[start:stop].view(np.int64))
        for start, stop in zip(starts, stops, strict=True)
    ]
    shingle_sets = [
        np.append(values[:1], values[1:][values[1:] != values[:-1]])
        for values in sorted_hashes
    ]
    return np.concatenate(shingle_sets), sizes_to_offsets(
        [len(values) for values in shingle_sets]
    )


def _compute_minhashes(
    shingles: np.ndarray, starts: np.ndarray, scheme: MinHash
) -> np.ndarray:
    """Return one row of b-bit MinHash values per shingle set, given the sets' start offsets in ``starts``."""
    low = shingles.astype(np.uint32)
    high = (shingles >> 32).astype(np.uint32)
    multipliers = splitmix64(np.arange(1, scheme.symbols + 1)).astype(np.uint32) | 1
    min_hashes = np.stack(
        [
            np.minimum.reduceat(low * multiplier + high, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return splitmix64(min_hashes) >> (64 - scheme.bits)
