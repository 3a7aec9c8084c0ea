"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.joins import fully_salted_join
from barrelwise.session import register_module_by_value
from barrelwise.workspace import materialize

register_module_by_value(__name__)

_EDGES_PER_TASK = 1_000_000


def component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's component minimum for an in-memory graph of nodes 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while not np.array_equal(roots[left], roots[right]):
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) per node in undirected edges (a, b); root is the component minimum."""
    stars = non_root_components(edges)
    return stars.union(stars.select("root", "root").distinct())


def non_root_components(edges: DataFrame) -> DataFrame:
    """Return `connected_components` without the rows for root nodes. `edges` is read twice.

    The graph is contracted by alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). These never increase the edge count, and
    the number of iterations is logarithmic in the graph size. No task holds more than one Arrow
    batch of edges in memory.
    """
    oriented_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    # Larger partitions contract more, so use only as many as the edge or core count requires.
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, oriented_edges.count() // _EDGES_PER_TASK)
    graph = materialize(_small_star(oriented_edges, n_partitions))
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph), n_partitions))
    return graph


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = graph.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = fully_salted_join(graph, min_neighbours, ["root"], F.col("node"), "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(graph: DataFrame, n_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest known node in their component.

    An extra map-side contraction before the shuffle leaves each node with one edge per partition,
    regardless of its degree.
    """
    return _contract_graph(
        _contract_graph(graph, n_partitions).repartition(n_partitions, "node"),
        n_partitions,
    )


def _contract_graph(graph: DataFrame, n_partitions: int) -> DataFrame:
    """Contract each partition, sorting on all columns so that task retries are deterministic."""
    sorted_edges = graph.coalesce(n_partitions).sortWithinPartitions("node", "root")
    return sorted_edges.mapInArrow(_contract_batches, graph.schema.toNullable())


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch into stars, carrying over the last node as its edges may span batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        edges = pa.concat_batches([*carryover, batch])
        endpoints = pa.concat_arrays(edges.columns).to_numpy(zero_copy_only=False)
        codes, nodes = pd.factorize(endpoints, sort=True)
        roots = component_roots(len(nodes), *np.split(codes, 2))
        is_leaf = roots != np.arange(len(nodes))
        stars = pa.record_batch(
            [nodes[is_leaf], nodes[roots[is_leaf]]], schema=batch.schema
        )
        carryover = [stars[-1:]]
        yield stars[:-1]
    yield from carryover


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    occurrences = graph.select("node").union(graph.select("root").distinct())
    return occurrences.groupBy("node").count().where("count > 1").isEmpty()
