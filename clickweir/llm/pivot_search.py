"""Exact top-k inner product search on a pivot-distance index (Jagadish et al., "iDistance", 2005).

Indexed vectors are augmented with one extra coordinate that gives them all the same norm, so a higher inner
product means a smaller Euclidean distance (Bachrach et al., 2014). Each vector is keyed by its nearest pivot and
its distance to that pivot. By the triangle inequality, any vector within a given radius of the query lies in an
annulus of that half-width around each pivot, so the search expands only until the k-th best score prunes the rest.

Results are exact for any data, but the speedup is data-dependent: uniformly distributed high-dimensional vectors
allow little pruning, and the search then costs as much as a blocked brute-force scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.llm.arrays import to_matrix, iter_slices
from clickweir.llm.tiles import assign_grid_tiles, map_tiles
from clickweir.llm.vectors import (
    MAX_MATRIX_CELLS,
    SAMPLE_ROWS,
    is_finite,
    fit_kmeans,
    sample_matrix,
    squared_distances,
)
from clickweir.session import materialize

VECTOR_SCHEMA = "id bigint, vector array<bigint>"
KEY_SCHEMA = "group bigint, distance double"
MAX_PIVOTS = 1024
ANNULUS_ROWS = 256
BLOCK_VALUES = 1 << 20
NO_SCORE = -np.iinfo(np.int64).max
# Widen search radii by this fraction of the vector norms so that rounding errors never prune a valid result.
DISTANCE_TOLERANCE = 1e-6


def fixed_point(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to an integer. Return null unless all components are finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class Sphere:
    """The augmented space of ``width`` + 1 dimensions, in which every indexed vector has norm ``length``."""

    width: int
    length: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        squared_residuals = np.maximum(
            self.length**2 - np.square(vectors).sum(axis=1), 0
        )
        return np.column_stack([vectors, np.sqrt(squared_residuals)])

    def radii(self, query_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the maximum distance from each query at which a vector can still reach the given score."""
        squared_radii = np.maximum(
            np.square(query_norms) + self.length**2 - 2.0 * scores, 0
        )
        return np.sqrt(squared_radii) + DISTANCE_TOLERANCE * (query_norms + self.length)


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors in ``entries`` (``id``, ``vector``, ``group``, ``distance``), keyed by nearest pivot.

    ``pivots`` and ``spans`` (the minimum and maximum distance of each pivot's vectors) have at most
    ``MAX_PIVOTS`` rows. Only these are sent to every task; entries and queries stay distributed.
    """

    entries: DataFrame
    sphere: Sphere
    pivots: np.ndarray
    spans: np.ndarray

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        sample_rows: int = SAMPLE_ROWS,
    ) -> "PivotIndex":
        """Index all rows, fitting the pivots on a sample of at most ``sample_rows``.

        Rows with a null id, vector or component are dropped. Short vectors are treated as zero-padded,
        duplicate rows are indexed once per occurrence, and other columns are ignored.
        """
        vectors = _to_integer_vectors(rows, id_col, vector_col)
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        )
        n_vectors, n_dims, max_norm = vectors.select(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        sphere = Sphere(n_dims or 1, max_norm or 0.0)
        sample = (
            sample_matrix(vectors, sphere.width, sample_rows)
            if n_vectors
            else np.zeros((1, sphere.width))
        )
        pivots = fit_kmeans(
            sphere.lift(sample), min(math.isqrt(n_vectors) // 4 + 1, MAX_PIVOTS)
        )

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, pivots):
                distances = _pivot_distances(
                    sphere.lift(to_matrix(batch["vector"], sphere.width)), pivots
                )
                keys = {
                    "group": distances.argmin(axis=1),
                    "distance": distances.min(axis=1),
                }
                yield pa.record_batch(
                    {"id": batch["id"], "vector": batch["vector"], **keys}
                )

        entries = materialize(
            vectors.mapInArrow(assign_pivots, f"{VECTOR_SCHEMA}, {KEY_SCHEMA}")
        )
        spans = np.full((len(pivots), 2), np.inf)
        for pivot_id, *span in (
            entries.groupBy("group").agg(F.min("distance"), F.max("distance")).collect()
        ):
            spans[pivot_id] = span
        return cls(entries, sphere, pivots, spans)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by the smaller id, and entries with the query's own id are excluded. Queries with a null
        id, vector or component return no results, and queries are deduplicated by id. Each task holds two blocks
        of about ``block_values`` values at a time.

        Each query first searches its nearest pivot's partition. The k-th best score found there is then used
        to prune the remaining pivots.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = (
            _to_integer_vectors(queries, id_col, vector_col)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        initial_hits = materialize(
            self._visit(
                queries.withColumn("floor", F.lit(NO_SCORE)),
                k,
                block_values,
                at_home=True,
            )
        )
        min_scores = (
            initial_hits.filter(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        bounded_queries = queries.join(min_scores, "id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(NO_SCORE))
        )
        return _top_k_hits(
            initial_hits.union(
                self._visit(bounded_queries, k, block_values, at_home=False)
            ),
            k,
        )

    def _visit(
        self, queries: DataFrame, k: int, block_values: int, at_home: bool
    ) -> DataFrame:
        """Return the top-k hits scoring at least ``floor``, from the nearest pivot if ``at_home``, else the others."""
        route = partial(
            _route_queries,
            sphere=self.sphere,
            pivots=self.pivots,
            spans=self.spans,
            at_home=at_home,
        )
        routed_queries = queries.mapInArrow(
            route, f"{VECTOR_SCHEMA}, floor bigint, {KEY_SCHEMA}"
        )
        tile_inputs = routed_queries.withColumn("visitor", F.lit(True)).unionByName(
            self.entries.withColumn("visitor", F.lit(False)), allowMissingColumns=True
        )
        tiles = assign_grid_tiles(
            tile_inputs.withColumn("weight", F.lit(self.sphere.width + 2 * k)),
            block_values,
        )
        search_tile = partial(_search_annuli, sphere=self.sphere, k=k)
        return _top_k_hits(
            map_tiles(
                tiles, search_tile, "query_id bigint, vec_id bigint, score bigint"
            ),
            k,
        )


def _to_integer_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    if not vectors.schema["vector"].dataType.simpleString().endswith("int>"):
        raise TypeError(
            "exact scores need vectors of integers; convert them with fixed_point"
        )
    valid_vectors = vectors.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))
    return valid_vectors.withColumn("vector", F.col("vector").cast("array<bigint>"))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(len(batch), MAX_MATRIX_CELLS // pivots.size)
    )


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squared_distances(points, pivots), 0))


def _distance_lower_bounds(distances: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return triangle-inequality lower bounds on the distance to each annulus, given distances to its pivot."""
    return np.maximum(spans[:, 0] - distances, distances - spans[:, 1])


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    sphere: Sphere,
    pivots: np.ndarray,
    spans: np.ndarray,
    at_home: bool,
) -> Iterator[pa.RecordBatch]:
    """Emit each query once per pivot it must search, along with its distance to that pivot."""
    for batch in _split_batches(batches, pivots):
        queries = np.pad(to_matrix(batch["vector"], sphere.width), [(0, 0), (0, 1)])
        distances = _pivot_distances(queries, pivots)
        radii = sphere.radii(np.linalg.norm(queries, axis=1), batch["floor"].to_numpy())
        is_nearest = np.arange(len(pivots)) == distances.argmin(axis=1)[:, None]
        rows, pivot_ids = np.nonzero(
            (_distance_lower_bounds(distances, spans) <= radii[:, None])
            & (is_nearest == at_home)
        )
        routed_queries = batch.take(rows).append_column("group", pa.array(pivot_ids))
        yield routed_queries.append_column(
            "distance", pa.array(distances[rows, pivot_ids])
        )


def _search_annuli(tile: pa.Table, sphere: Sphere, k: int) -> pa.Table:
    """Search one block of a pivot's vectors for one block of queries, scanning each query's closest annuli first."""
    query_table = tile.filter(tile["visitor"])
    entries = tile.filter(pc.invert(tile["visitor"])).sort_by("distance")
    query_ids = query_table["id"].to_numpy()
    ids = entries["id"].to_numpy()
    distances = entries["distance"].to_numpy()
    queries, vectors = (
        to_matrix(side["vector"], sphere.width) for side in (query_table, entries)
    )
    query_norms = np.linalg.norm(queries, axis=1)
    score_bound = query_norms.max(initial=0) * sphere.length
    if score_bound >= 2.0**63:
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    # Floating point is much faster, but only exact while every sum fits in its 53-bit significand.
    if score_bound >= 2.0**52:
        queries, vectors = (
            to_matrix(side["vector"], sphere.width, np.int64)
            for side in (query_table, entries)
        )

    annuli = list(iter_slices(len(entries), ANNULUS_ROWS))
    spans = np.array([distances[annulus][[0, -1]] for annulus in annuli]).reshape(-1, 2)
    lower_bounds = _distance_lower_bounds(
        query_table["distance"].to_numpy()[:, None], spans
    )
    best_scores = np.full((len(query_table), k), NO_SCORE)
    best_ids = np.zeros((len(query_table), k), np.int64)
    for next_annuli in np.argsort(lower_bounds, axis=1).T:
        min_scores = np.maximum(query_table["floor"].to_numpy(), best_scores[:, -1])
        is_active = lower_bounds[
            np.arange(len(query_table)), next_annuli
        ] <= sphere.radii(query_norms, min_scores)
        if not is_active.any():
            break
        for annulus_idx in np.unique(next_annuli[is_active]):
            rows, annulus = (
                np.flatnonzero(is_active & (next_annuli == annulus_idx)),
                annuli[annulus_idx],
            )
            scores = (queries[rows] @ vectors[annulus].T).astype(np.int64)
            hits = np.nonzero(
                (scores >= min_scores[rows, None])
                & (ids[annulus] != query_ids[rows, None])
            )
            top_k = _merge_hits(
                best_scores[rows],
                best_ids[rows],
                hits[0],
                scores[hits],
                ids[annulus][hits[1]],
            )
            best_scores[rows], best_ids[rows] = top_k
    found = best_scores > NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[found.nonzero()[0]],
            "vec_id": best_ids[found],
            "score": best_scores[found],
        }
    )


def _merge_hits(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits into the per-query top-k scores and ids. ``rows`` gives the query row of each hit."""
    n_queries, k = best_scores.shape
    rows = np.append(np.repeat(np.arange(n_queries), k), rows)
    scores = np.append(best_scores, scores)
    ids = np.append(best_ids, ids)
    order = np.lexsort((ids, -scores, rows))
    top_k_idx = order[
        np.searchsorted(rows[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return scores[top_k_idx], ids[top_k_idx]
