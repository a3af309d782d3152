"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.tasks import Columns, map_groups
from salesloom.scratch import Stage

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Contract edges from a ``node`` to a smaller ``root`` until every root is the smallest node in its component.

    The result has exactly one row per non-root node. Each iteration contracts edges locally within each task, then
    applies pointer jumping, so long chains converge in few iterations. Edges are partitioned by their larger
    endpoint to avoid skew on the hub of a large component.
    """
    while True:
        forest = stage(map_groups(edges, "node", _contract_edges, EDGE_SCHEMA))
        children = forest.select(
            "node", F.lit(1).alias("parents"), F.lit(0).alias("is_root")
        )
        roles = children.union(forest.select("root", F.lit(0), F.lit(1))).groupBy(
            "node"
        )
        if (
            not roles.agg((F.sum("parents") + F.max("is_root")).alias("roles"))
            .where("roles > 1")
            .count()
        ):
            return forest
        root_parents = stage(
            forest.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        edges = forest.join(root_parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


class UnionFind:
    """Vectorised union-find over the nodes of a single task."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = np.unique(nodes)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        left = np.searchsorted(self._nodes, left)
        right = np.searchsorted(self._nodes, right)
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def links(self) -> Columns:
        """Return an edge from each non-root node to the smallest node in its component."""
        roots = self._nodes[self._roots]
        return {
            "node": self._nodes[roots != self._nodes],
            "root": roots[roots != self._nodes],
        }


def _contract_edges(edges: pa.RecordBatch) -> Iterator[Columns]:
    nodes = edges["node"].to_numpy()
    roots = edges["root"].to_numpy()
    forest = UnionFind(np.r_[nodes, roots])
    forest.link(nodes, roots)
    yield forest.links()
