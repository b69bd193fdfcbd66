"""Distributed connected components for graphs with 64-bit integer node IDs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from loadcurve.functions.frames import salted_join
from loadcurve.llm.batches import Columns, map_batches
from loadcurve.llm.tables import settle
from loadcurve.storage.scratch import Workspace

# Edges point from the larger node ID to the smaller.
EDGE_SCHEMA = "node bigint, parent bigint"

_EDGE_BYTES = 16


class Forest:
    """Union-find over one batch's ``nodes``, which may repeat and are referenced by index."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._rank = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        endpoints = np.stack([self._rank[left], self._rank[right]])
        while (endpoints := self._roots[endpoints]).size:
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            np.minimum.at(self._roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (
                endpoints.size
                and ((grandparents := self._roots[self._roots]) != self._roots).any()
            ):
                self._roots = grandparents

    def stars(self) -> Columns:
        """Return a star forest: an edge from each non-root node to its component's minimum node.

        This is the minimum number of edges that preserves connectivity.
        """
        is_child = self._roots != np.arange(len(self._nodes))
        return {
            "node": self._nodes[is_child],
            "parent": self._nodes[self._roots[is_child]],
        }


def _contract_edges(links: pa.RecordBatch) -> Columns:
    forest = Forest(np.concatenate([links["node"], links["parent"]]))
    forest.link(*np.arange(2 * links.num_rows).reshape(2, -1))
    return forest.stars()


def _is_star_forest(links: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = links.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    excess_edges = endpoints.groupBy("node").agg(
        (F.sum("is_child") - F.min("is_child")).alias("extra")
    )
    return excess_edges.where("extra > 0").count() == 0


def _compress_paths(links: DataFrame) -> DataFrame:
    """Attach each node's other parents to its minimum parent, then do one pointer-jumping step."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    reparented = salted_join(links, min_parents, ["node"], salt_by="parent").selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
    grandparents = min_parents.toDF("parent", "grandparent")
    with_grandparents = salted_join(
        reparented, grandparents, ["parent"], salt_by="node", how="left"
    )
    return with_grandparents.select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def connected_components(links: DataFrame, links_per_task: int = 2**20) -> DataFrame:
    """Map each node to the minimum node of its component, returned as ``parent``.

    ``links`` must match `EDGE_SCHEMA` and is read twice. The minimum nodes get no row of their own.

    The edge count never increases, and the number of iterations is logarithmic in the longest path.
    Each iteration is materialised, so losing an executor recomputes at most one.
    """
    # Processing more edges per task reduces the number of iterations.
    num_tasks = 1 + links.count() // links_per_task
    with Workspace(links.sparkSession, "components") as workspace:
        while True:
            rebalanced = links.hint("rebalance", "parent").coalesce(num_tasks)
            links = map_batches(
                rebalanced, _contract_edges, EDGE_SCHEMA, links_per_task * _EDGE_BYTES
            )
            links = settle(links, workspace)
            if _is_star_forest(links):
                return settle(links)
            links = _compress_paths(links)
