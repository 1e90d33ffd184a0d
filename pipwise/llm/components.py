"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.runtime import Setting, Stage

# The graph is contracted with joins until at most this many edges remain. A single task then processes the rest.
LINKS_PER_TASK = Setting("spark.pipwise.linksPerTask", 2**18)


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root `node` in `edges` to its `root`, the smallest node in its component.

    `edges` is a staged table with bigint columns `one` and `other`. Each round hooks every node to its smallest
    neighbour and contracts the resulting trees, which at least halves the node count every two rounds.
    """
    levels = []
    while edges.count() > LINKS_PER_TASK.of(edges.sparkSession):
        roots = _hook_and_compress(edges, stage)
        contracted = map_to_roots(map_to_roots(edges, "one", roots), "other", roots)
        edges = stage(_normalize_links(contracted).distinct())
        levels.append(roots)
    components = stage(
        edges.repartition(1).mapInArrow(
            _compute_local_components, "node long, root long"
        )
    )
    for roots in reversed(levels):
        components = stage(
            map_to_roots(roots, "root", components).unionByName(components)
        )
    return components


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots. Relies on adaptive query execution to handle skewed join keys."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_root", column))
        .select(*df.columns)
    )


def _normalize_links(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("one") != F.col("other"))
    return without_self_loops.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )


def _hook_and_compress(edges: DataFrame, stage: Stage) -> DataFrame:
    """Hook each node to its smallest lower-numbered neighbour, then apply pointer jumping until all point to a root."""
    roots = stage(
        _normalize_links(edges)
        .groupBy(F.col("other").alias("node"))
        .agg(F.min("one").alias("root"))
    )
    while not roots.join(
        roots.select(F.col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        roots = stage(map_to_roots(roots, "root", roots))
    return roots


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute connected components in memory, using hooking and pointer jumping on NumPy arrays."""
    edge_arrays = [np.column_stack([batch["one"], batch["other"]]) for batch in batches]
    nodes, edges = np.unique(
        np.concatenate([np.zeros((0, 2), np.int64), *edge_arrays]), return_inverse=True
    )
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )
