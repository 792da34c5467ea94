"""Group records that are linked, directly or transitively, by shared values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.columns import to_column
from martwright.operators.skew import lookup_join
from martwright.session import get_min_task_rows
from martwright.storage import pin


def group_linked_records(
    df: DataFrame, id_column: str, link_on: Sequence[Column]
) -> DataFrame:
    """Return the ``group_id`` and ``group_size`` for each row's unique integer id.

    Two rows are linked if they match on any ``link_on`` value; nulls never match. The
    ``group_id`` is the minimum id in the group.

    Each row is linked only to the minimum id that shares its value, so a value shared by n rows
    produces n edges rather than n squared.
    """
    node = to_column(id_column).cast("bigint").alias("node")
    link_values = F.posexplode(F.array(*(value.cast("string") for value in link_on)))
    values = df.select(node, link_values.alias("kind", "value")).where(
        F.col("value").isNotNull()
    )
    min_ids = (
        values.groupBy("kind", "value")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("last"))
        .where(F.col("neighbour") < F.col("last"))
    )
    edges = lookup_join(values, min_ids, ["kind", "value"], "inner").select(
        "node", "neighbour"
    )
    components = pin(connected_components(edges))
    sizes = components.groupBy("root").agg(F.count("*").alias("group_size"))
    components_with_size = lookup_join(components, sizes, "root", "inner")
    return (
        df.select(node)
        .join(components_with_size, "node", "left")
        .select(
            F.col("node").alias(id_column),
            F.coalesce("root", "node").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node that has a neighbour to ``root``, the minimum node id in its component.

    ``edges`` has the bigint columns ``node`` and ``neighbour``. Each iteration contracts every
    node into the node with the minimum hash among itself and its neighbours, which is expected to
    remove at least a quarter of the nodes in any graph (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). A chain therefore takes a logarithmic number of
    iterations over a shrinking edge set. Once the remaining edges fit in a single task, that task
    computes their roots.
    """
    edges = pin(edges.where(F.col("node") != F.col("neighbour")))
    parent_mappings = []
    while edges.count() > get_min_task_rows(edges.sparkSession):
        parent_mappings.append(
            pin(_select_parent_nodes(edges, seed=len(parent_mappings)))
        )
        edges = pin(_contract_edges(edges, parent_mappings[-1]))
    roots = _find_roots_in_single_task(edges)
    if not parent_mappings:
        return roots
    for parents in reversed(parent_mappings):
        resolved = lookup_join(
            parents, roots.withColumnRenamed("node", "parent"), "parent"
        )
        roots = pin(resolved.select("node", F.coalesce("root", "parent").alias("root")))
    min_ids = roots.groupBy("root").agg(F.min("node").alias("least"))
    return lookup_join(roots, min_ids, "root", "inner").select(
        "node", F.col("least").alias("root")
    )


def _select_parent_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's parent: the node with the minimum hash among itself and its neighbours."""

    def rank(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    parent = F.when(rank("node") < rank("neighbour"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    endpoint = F.explode(F.array("node", "neighbour"))
    candidates = edges.select(parent.alias("winner"), endpoint.alias("node"))
    return candidates.groupBy("node").agg(
        F.min_by("winner", rank("winner")).alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and duplicate edges."""
    for endpoint in ("node", "neighbour"):
        edges = lookup_join(
            edges, parents.withColumnRenamed("node", endpoint), endpoint, "inner"
        )
        edges = edges.drop(endpoint).withColumnRenamed("parent", endpoint)
    low = F.least("node", "neighbour")
    high = F.greatest("node", "neighbour")
    return (
        edges.where(low != high)
        .select(low.alias("node"), high.alias("neighbour"))
        .distinct()
    )


def _find_roots_in_single_task(edges: DataFrame) -> DataFrame:
    """Compute component roots in a single task. The caller must check that the edges fit."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not pairs:
            return
        nodes, node_indices = np.unique(np.hstack(pairs), return_inverse=True)
        endpoints = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    coalesced_edges = edges.select("node", "neighbour").coalesce(1)
    return coalesced_edges.mapInArrow(find_roots, "node bigint, root bigint")
