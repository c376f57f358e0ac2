"""Connected components of a graph, each labelled with its smallest node id."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import splitmix64
from clickweir.operators.joins import lookup_join
from clickweir.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each node in the bigint ``edges`` (``a``, ``b``).

    Each iteration partitions the edges evenly, regardless of node degree, and contracts each partition locally.
    A node that appears in several partitions picks one of its local roots at random, which shortens chains by a
    constant factor. The remaining edges between contracted nodes are the input to the next iteration.
    """
    label_history = []
    while True:
        edges = materialize(edges)
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        contract = partial(_contract_edges, seed=len(label_history))
        local_roots = edges.repartition(num_partitions).mapInArrow(
            contract, "id bigint, root bigint, draw bigint"
        )
        labels = materialize(
            local_roots.groupBy("id").agg(F.min_by("root", "draw").alias("component"))
        )
        if num_partitions == 1:
            break
        label_history.append(labels)
        cross_edges = lookup_join(
            lookup_join(edges, labels.toDF("a", "x"), ["a"]),
            labels.toDF("b", "y"),
            ["b"],
        ).filter("x != y")
        edges = cross_edges.select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
        ).distinct()
    for previous_labels in reversed(label_history):
        labels = relabel_components(previous_labels, labels)
    return labels


def relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap ``component`` in ``df`` using a later ``connected_components`` result. Unmatched rows keep their label."""
    joined = lookup_join(df, labels.toDF("component", "merged"), ["component"], "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply edges in place to the union-find array ``roots``, which maps each index to its component's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        ids, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(ids))
        union_edges(roots, *indices.reshape(2, -1))
        yield pa.record_batch(
            {
                "id": ids,
                "root": ids[roots],
                "draw": splitmix64(splitmix64(ids[roots]) + seed).view(np.int64),
            }
        )
