"""Iterative graph algorithms: score propagation, connected components and root finding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.scale.joins import HotKeys, Lookup, shuffle_partitions
from hustings.scale.lineage import materialize_to_storage

# Planning time grows quickly with the number of iterations in a single query plan.
ITERATIONS_PER_CHECKPOINT = 2
# Number of edges a task buffers before contracting them, which bounds its memory usage.
CONTRACTION_EDGES = 4_000_000


class Propagation:
    """Weighted ``source``, ``target``, ``weight`` edges, partitioned once for iterative score propagation.

    The edges stay partitioned by source, so each iteration shuffles only partial sums. Edges of high-degree nodes are
    salted across tasks. Use as a context manager, with edges that are cheap to reload if an executor is lost.
    """

    def __init__(self, edges: DataFrame):
        self._hubs = HotKeys(edges, ["source"])
        num_partitions = shuffle_partitions(edges.sparkSession)
        self._edges = self._hubs.scatter(edges).repartition(
            num_partitions, *self._hubs.join_columns
        )

    def __enter__(self) -> "Propagation":
        self._edges.persist().count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._edges.unpersist()

    def push(self, scores: DataFrame) -> DataFrame:
        """Return each target's weighted sum of source scores. Input and output columns are ``node``, ``score``."""
        source_scores = self._hubs.replicate(scores.withColumnRenamed("node", "source"))
        return (
            self._edges.join(
                source_scores.hint("shuffle_hash"), self._hubs.join_columns
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("score") * F.col("weight")).alias("score"))
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``component`` (its minimum reachable id), given undirected ``node``, ``neighbour`` edges.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), which converges quickly even on long chains. Each task contracts its local edges before every iteration.
    """
    edges = edges.filter(F.col("node") != F.col("neighbour")).select(
        "node", "neighbour"
    )
    while True:
        contracted = edges.hint("rebalance", "neighbour").mapInArrow(
            _contract, "node bigint, neighbour bigint"
        )
        edges = materialize_to_storage(contracted.distinct())
        if _is_star_forest(edges):
            centres = edges.select(
                F.col("neighbour").alias("node"), "neighbour"
            ).distinct()
            return edges.unionByName(centres).withColumnRenamed(
                "neighbour", "component"
            )
        edges = _small_star(_large_star(edges))


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``node``, ``parent`` links and return the ``status``, ``root`` and ``depth`` of each non-root node.

    The status is ``resolved`` if the path ends at a node without a parent, ``missing`` if an ancestor is not in the
    table and ``cycle`` if it never ends. Uses pointer jumping, doubling the distance each iteration. A finite path
    has a node at every distance from its end, so once an iteration completes no paths, the rest all lead to cycles.
    """
    parents = nodes.select(
        F.col("node").alias("root"), F.col("parent").isNull().alias("is_root")
    )
    children = nodes.filter(F.col("parent").isNotNull()).select(
        "node", F.col("parent").alias("root")
    )
    status = F.when(F.col("is_root").isNull(), "missing").when(
        F.col("is_root"), "resolved"
    )
    paths = Lookup(parents, ["root"]).attach(children, "left")
    paths = paths.select(
        "node", "root", F.lit(1).cast("bigint").alias("depth"), status.alias("status")
    )

    is_pending = F.col("status").isNull()
    previous_pending_count = None
    while True:
        paths = materialize_to_storage(paths)
        pending_count = paths.filter(is_pending).count()
        if pending_count in (0, previous_pending_count):
            break
        previous_pending_count = pending_count
        ancestor_lookup = Lookup(
            paths.toDF("root", "next_root", "next_depth", "next_status"), ["root"]
        )
        extended = ancestor_lookup.attach(paths.filter(is_pending))
        extended = extended.select(
            "node", "next_root", F.col("depth") + F.col("next_depth"), "next_status"
        )
        paths = paths.filter(~is_pending).union(extended).hint("rebalance", "node")

    is_resolved = F.col("status") == "resolved"
    return paths.select(
        "node",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(is_resolved, F.col("root")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _min_neighbour_lookup(edges: DataFrame) -> Lookup:
    return Lookup(
        edges.groupBy("node").agg(
            F.least(F.min("neighbour"), F.col("node")).alias("least")
        ),
        ["node"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum. Edges point from larger to smaller ids."""
    reversed_edges = edges.select("neighbour", "node").toDF("node", "neighbour")
    new_edges = (
        _min_neighbour_lookup(_symmetrize_edges(edges))
        .attach(reversed_edges)
        .select("neighbour", "least")
    )
    return materialize_to_storage(new_edges.toDF("node", "neighbour").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    lookup = _min_neighbour_lookup(edges)
    new_edges = (
        lookup.attach(edges)
        .select("neighbour", "least")
        .union(lookup.table)
        .toDF("node", "neighbour")
    )
    return new_edges.filter(F.col("node") != F.col("neighbour"))


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(buffered_batch.num_rows for buffered_batch in buffer)
            >= CONTRACTION_EDGES
        ):
            yield contract_to_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield contract_to_stars(pa.Table.from_batches(buffer))


def contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Link each node directly to the minimum id in its component of ``edges``, preserving connectivity."""
    ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    left, right = np.split(endpoints, 2)
    parents = np.arange(len(ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    is_leaf = ids != ids[parents]
    return pa.record_batch({"node": ids[is_leaf], "neighbour": ids[parents][is_leaf]})
