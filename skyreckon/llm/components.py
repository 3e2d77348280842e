"""Connected components of linked rows, for operators that compare rows in tiles.

A tile compares two bounded blocks of nodes, where a node represents all exact duplicates of a row.
Instead of pairs, it emits each linked node with its linked row count and a representative of its
component. The output is therefore linear in the tile size, regardless of edge density.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyreckon.llm.frames import skew_safe_left_join
from skyreckon.runtime import SizedTable, materialize_with_size

LINKS_SCHEMA = "node long, root long, links long"
_NODES_PER_BATCH = 1 << 18


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph that fits in one task."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def summarise_links(
    tiles: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``(nodes, row_counts, src, dst)`` tiles into ``LINKS_SCHEMA`` batches.

    ``src`` and ``dst`` index into the tile's nodes. Each edge must appear once across all tiles.
    """
    buffer, buffer_size = [], 0
    for nodes, row_counts, src, dst in tiles:
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, src, row_counts[dst])
        np.add.at(link_counts, dst, row_counts[src])
        roots = nodes[find_component_roots(len(nodes), src, dst)]
        buffer.append(np.stack([nodes, roots, link_counts])[:, link_counts > 0])
        if (buffer_size := buffer_size + 1 + buffer[-1].shape[1]) > _NODES_PER_BATCH:
            yield _merge_links(np.hstack(buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield _merge_links(np.hstack(buffer))


def _merge_links(summaries: np.ndarray) -> pa.RecordBatch:
    nodes, (node_indices, root_indices) = np.unique(summaries[:2], return_inverse=True)
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, node_indices, summaries[2])
    roots = nodes[find_component_roots(len(nodes), node_indices, root_indices)]
    return pa.record_batch([nodes, roots, link_counts], ["node", "root", "links"])


def connected_components(edges: DataFrame | SizedTable) -> DataFrame:
    """Map each ``node`` with an edge to a smaller ``root`` to the smallest node in its component.

    Each iteration keeps only a node's smallest root, links its other roots to that one, and then
    shortcuts every edge to its root's root (following Liu and Tarjan, 2019). The edge count never
    grows, and path lengths halve. A large component's root is only a join key, salted if it is hot.
    """
    edges = materialize_with_size(edges)
    while True:
        directed_edges = edges.frame.filter("root < node").select("node", "root")
        parents = directed_edges.groupBy("node").agg(F.min("root").alias("parent"))
        relinked = directed_edges.join(parents, "node").selectExpr(
            "if(root = parent, node, root) AS node",
            "parent AS root",
            "root != parent AS moved",
        )
        with_grandparents = skew_safe_left_join(
            relinked, replace(edges, frame=parents.toDF("root", "parent")), ["root"]
        )
        changes = Observation()
        observed = with_grandparents.observe(
            changes, F.expr("count_if(moved OR parent IS NOT NULL) AS n")
        )
        edges = materialize_with_size(
            observed.selectExpr("node", "coalesce(parent, root) AS root").distinct()
        )
        if not edges.rows or not changes.get["n"]:
            return edges.frame


def label_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to rows with ``id``, ``node`` and ``copies`` columns.

    A node is identified by its smallest row id. Rows with a null node have no links.
    """
    links = materialize_with_size(links)
    node_stats = links.frame.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = node_stats.join(connected_components(links), "node", "left")
    members = members.withColumn("node", F.coalesce("node", "id"))
    return skew_safe_left_join(members, node_stats, ["node"]).withColumns(
        {
            "component_id": F.coalesce("root", "node"),
            "n_links": F.expr("coalesce(copies, 1) - 1 + coalesce(links, 0)"),
        }
    )
