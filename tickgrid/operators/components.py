"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tickgrid.runtime import materialize

LINKS_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by the undirected edges ``a``, ``b``.

    The component id is an arbitrary member node. Each iteration contracts every node into its
    neighbour with the smallest hash, which shrinks the graph by a constant factor, so even a long
    chain needs only O(log n) iterations. Once at most ``edges_per_task`` edges remain, a single
    task finishes with union-find, which avoids further iterations over a tiny graph.
    """
    contractions = []
    edges = materialize(_normalize_links(edges))
    while edges.count() > edges_per_task:
        contraction = materialize(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(contraction.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = materialize(_normalize_links(edges))

    # Later contractions are smaller, so they are joined first.
    components = materialize(_union_find(edges))
    for contraction in reversed(contractions):
        resolved = contraction.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _normalize_links(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_has_lower_hash, col("a")).otherwise(col("b")).alias("leader"),
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64("leader", lit(seed))).alias("component")
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(a)] = find_root(b)
        nodes = list(parents)
        columns = [
            pa.array(values, pa.int64()) for values in (nodes, map(find_root, nodes))
        ]
        yield pa.record_batch(columns, names=["node", "component"])

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
