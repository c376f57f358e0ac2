"""Near-duplicate embedding detection using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised by its own codebook, and the two codes identify its cell in a product grid.
A vector is indexed in its home cell and probes its nearest cells for candidates, which are verified by exact cosine
similarity. The grid is partitioned by first code, so a vector is shuffled once per probed grid row, not once per cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import to_list_array, to_matrix, iter_slices
from clickweir.llm.components import (
    connected_components,
    relabel_components,
    union_edges,
)
from clickweir.llm.tiles import assign_grid_tiles, map_tiles
from clickweir.llm.vectors import (
    MAX_MATRIX_CELLS,
    SAMPLE_ROWS,
    is_finite,
    fit_kmeans,
    sample_matrix,
    squared_distances,
)
from clickweir.operators.joins import lookup_join
from clickweir.session import materialize, materialized

ROWS_PER_CELL = 32
SAMPLES_PER_CODE = 4
BLOCK_VALUES = 1 << 21
CALIBRATION_PAIRS = 2048


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with one codebook for the first half of the dimensions and one for the second."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, codes: int) -> "MultiIndex":
        return cls(
            *(
                fit_kmeans(half, codes)
                for half in np.array_split(unit_vectors, 2, axis=1)
            )
        )

    def walk(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using a vectorised multi-sequence traversal.

        With both codebooks sorted by distance, the next cell is the nearest among the first unvisited cells of
        the grid rows. Only the first ``step + 1`` rows can contain it.
        """
        halves = zip(
            np.array_split(unit_vectors, 2, axis=1),
            (self.first, self.second),
            strict=True,
        )
        distances = [squared_distances(half, codebook) for half, codebook in halves]
        rows, columns = (np.argsort(half, axis=1, kind="stable") for half in distances)
        row_costs, column_costs = (np.sort(half, axis=1) for half in distances)
        column_costs = np.pad(column_costs, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = row_costs + column_costs[:, :1]
        visited = np.zeros_like(rows)
        idx = np.arange(len(unit_vectors))
        for step in range(len(self.first) * len(self.second)):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited[idx, row]
            yield rows[idx, row] * len(self.second) + columns[idx, column]
            visited[idx, row] += 1
            frontier[idx, row] = row_costs[idx, row] + column_costs[idx, column + 1]

    def probes_for(
        self, recall: float, threshold: float, unit_vectors: np.ndarray
    ) -> int:
        """Estimate the number of probes needed to reach ``recall`` on worst-case pairs, exactly at the threshold.

        Such pairs are too rare to sample, so they are synthesised by rotating sampled vectors towards one another.
        """
        rng = np.random.default_rng(0)
        queries, others = unit_vectors[
            rng.integers(len(unit_vectors), size=(2, CALIBRATION_PAIRS))
        ]
        others = others + rng.normal(scale=1e-3, size=others.shape)
        orthogonal = _l2_normalize(
            others - queries * (queries * others).sum(axis=1, keepdims=True)
        )
        target_cells = next(
            self.walk(
                _l2_normalize(
                    threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
                )
            )
        )
        hits, probes, cells = 0, 0, self.walk(queries)
        while hits < recall * CALIBRATION_PAIRS:
            hits = hits + np.count_nonzero(next(cells) == target_cells)
            probes = probes + 1
        return probes


@materialized
def near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = SAMPLE_ROWS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if the index retrieves the pair and their double-precision cosine similarity is at least
    ``threshold``. Identical vectors are always linked. ``n_links`` counts direct neighbours, ``component_id`` is
    the smallest id in the connected component, and ``kept`` flags the row with that id. The codebooks are fitted on
    at most ``sample_rows`` vectors, but all vectors are indexed. Each task holds two blocks of about
    ``block_values`` values in memory at a time.

    Null, empty, zero and non-finite vectors are never linked, and shorter vectors are zero-padded. Rows with a null
    id are excluded from matching: their component is null and ``kept`` is false. Duplicate rows count as
    neighbours of each other. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must lie in (0, 1]")
    vector = F.col("vector")
    is_valid = (
        F.col("id").isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    fingerprint = F.when(
        is_valid, F.array(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    ).alias("fingerprint")
    vectors = rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    distinct_df = (
        vectors.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    distinct_df = materialize(distinct_df)

    matches = _find_similar_embeddings(
        distinct_df, threshold, recall, sample_rows, block_values
    )
    link_counts = matches.groupBy("id").agg(F.sum("partners").alias("partners"))
    n_links = (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    labels = distinct_df.join(link_counts, "id", "left").select(
        fingerprint, n_links, F.col("id").alias("component")
    )
    labels = relabel_components(
        labels,
        connected_components(
            matches.select("root", "id").toDF("a", "b").filter("a != b")
        ),
    )
    return lookup_join(
        vectors.select("id", fingerprint), labels, ["fingerprint"], "left"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(False)).alias(
            "kept"
        ),
    )


def _find_similar_embeddings(
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    block_values: int,
) -> DataFrame:
    """Return the link count (``partners``) and union-find ``root`` of each ``id`` per tile where it has links."""
    schema = "id bigint, partners bigint, root bigint"
    count, width = distinct_df.select(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return distinct_df.sparkSession.createDataFrame([], schema)
    sample = _l2_normalize(sample_matrix(distinct_df, width, sample_rows))
    index = MultiIndex.fit(
        sample,
        math.ceil(
            min(math.sqrt(count / ROWS_PER_CELL), len(sample) / SAMPLES_PER_CODE)
        ),
    )
    probes = index.probes_for(recall, threshold, sample)

    @F.arrow_udf("array<bigint>")
    def nearest_cells(batch: pa.Array) -> pa.Array:
        chunks = iter_slices(
            len(batch),
            MAX_MATRIX_CELLS // max(len(index.first), len(index.second), width),
        )
        traversals = (
            islice(index.walk(_l2_normalize(to_matrix(batch[chunk], width))), probes)
            for chunk in chunks
        )
        cells = np.concatenate(
            [np.stack(list(traversal), axis=1) for traversal in traversals]
        )
        return to_list_array(cells.ravel(), probes * np.arange(len(batch) + 1))

    def grid_row(cell: Column) -> Column:
        return F.floor(cell / len(index.second))

    indexed = materialize(distinct_df.withColumn("cells", nearest_cells("vector")))
    indexed = indexed.withColumns(
        {"home": F.col("cells")[0], "weight": F.lit(width + probes)}
    )
    candidates = indexed.withColumns(
        {"group": grid_row(F.col("home")), "visitor": F.lit(False)}
    )
    queries = indexed.withColumn(
        "group", F.explode(F.array_distinct(F.transform("cells", grid_row)))
    ).withColumns(
        {
            "cells": F.filter("cells", lambda cell: grid_row(cell) == F.col("group")),
            "visitor": F.lit(True),
        }
    )
    tiles = assign_grid_tiles(candidates.unionByName(queries), block_values)
    return materialize(
        map_tiles(
            tiles,
            partial(
                _verify_candidates, width=width, probes=probes, threshold=threshold
            ),
            schema,
        )
    )


def _verify_candidates(
    tile: pa.Table, width: int, probes: int, threshold: float
) -> pa.Table:
    ids, copies, home_cells = (
        tile[name].to_numpy() for name in ("id", "copies", "home")
    )
    unit_vectors = _l2_normalize(to_matrix(tile["vector"], width))
    cells = to_matrix(tile["cells"], probes, np.int64)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for queries, candidates in _iter_candidate_blocks(tile):
        is_match = unit_vectors[queries] @ unit_vectors[candidates].T >= threshold
        is_match &= ids[queries, None] != ids[candidates]
        if not is_match.any():
            continue
        queries = queries[is_match.any(axis=1)]
        is_match = is_match[is_match.any(axis=1)]
        # Vectors that probe each other's home cell match twice. Count the pair only when the query has the smaller id.
        query_cells, cell_idx = np.unique(home_cells[queries], return_inverse=True)
        is_mutual = np.stack(
            [(cells[candidates] == cell).any(axis=1) for cell in query_cells]
        )
        is_match &= (ids[queries, None] < ids[candidates]) | ~is_mutual[cell_idx]
        link_counts[queries] += is_match @ copies[candidates]
        link_counts[candidates] += copies[queries] @ is_match
        left, right = np.nonzero(is_match)
        union_edges(roots, queries[left], candidates[right])
    return pa.table({"id": ids, "partners": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _iter_candidate_blocks(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell, yield the row indices of its queries in chunks, paired with those of all its candidates."""
    is_query = tile["visitor"].to_numpy()
    home_cells = tile["home"].to_numpy()
    cell_lists = tile["cells"].combine_chunks()
    row_idx = pc.list_parent_indices(cell_lists).to_numpy()
    cells = cell_lists.flatten().to_numpy()
    probe_idx = np.flatnonzero(is_query[row_idx])
    probe_idx = probe_idx[np.argsort(cells[probe_idx])]
    row_idx = row_idx[probe_idx]
    cells = cells[probe_idx]
    for cell in np.unique(home_cells[~is_query]):
        candidates = np.flatnonzero(~is_query & (home_cells == cell))
        queries = row_idx[slice(*np.searchsorted(cells, [cell, cell + 1]))]
        for chunk in iter_slices(len(queries), MAX_MATRIX_CELLS // len(candidates)):
            yield queries[chunk], candidates


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, in two steps to avoid overflow when squaring. Zero vectors are unchanged."""
    vectors = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).smallest_subnormal
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
