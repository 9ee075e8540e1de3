"""Connected components and ancestor chains, computed in a logarithmic number of iterations."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, expr

from vulnscope.operators.placement import prepare_for_skew_join
from vulnscope.session import materialize

# Number of Arrow batches of edges contracted at a time, which bounds memory use per task.
_BATCHES_PER_MERGE = 100


def build_star_edges(
    members: DataFrame, node_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build edges (`a`, `b`) from each node to its group's minimum node, excluding self-loops."""
    group_roots = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("last"))
        .where("b < last")
    )
    joined = members.join(prepare_for_skew_join(group_roots), list(group_cols))
    return joined.select(F.col(node_col).alias("a"), "b").where("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its connected component.

    `edges` has bigint columns `a` and `b`. Roots have no row of their own in the result.
    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) reduce each component to a star. Edges are also contracted within each
    partition between iterations.
    """
    links = _contract_within_partitions(edges.select("a", "b").where("a != b"))
    while not _is_star_forest(links):
        links = _contract_within_partitions(_small_star(_large_star(links)))
    return links


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the minimum node of each row's component. Isolated nodes map to themselves."""
    roots = connected_components(edges).toDF(node_col, output_col)
    return df.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def ancestor_chains(parents: DataFrame) -> DataFrame:
    """Return the root-to-node path (`chain`) for each node in a forest of (`node`, `parent`) rows.

    Roots have a null parent. Pointer jumping doubles the resolved path length on each iteration.
    """
    chains = materialize(parents.select("node", array("node").alias("chain"), "parent"))
    while not chains.where("parent IS NOT NULL").isEmpty():
        parent_chains = chains.toDF("parent", "upper_chain", "upper_parent")
        extended = chains.join(parent_chains, "parent").select(
            "node", concat("upper_chain", "chain"), "upper_parent"
        )
        chains = materialize(chains.where("parent IS NULL").union(extended))
    return chains.select("node", "chain")


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        links.groupBy("node").agg(F.min("root").alias("least"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its smaller endpoint points to, if any."""
    next_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    return links.join(next_roots, "root", "left").select(
        "node", expr("nvl(least, root) AS root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    return links.join(_min_root_per_node(links), "node").selectExpr(
        "if(root = least, node, root) AS a", "least AS b"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    node_status = endpoints.groupBy("end").agg(
        expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with stars that preserve its connected components."""

    def contract_edges(endpoints: np.ndarray) -> pa.RecordBatch:
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = node_indices.reshape(endpoints.shape)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            low, high = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        is_child = nodes[root] != nodes
        return pa.record_batch({"node": nodes[is_child], "root": nodes[root][is_child]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            yield contract_edges(
                np.array(
                    [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
                )
            )

    return materialize(
        edges.distinct().mapInArrow(contract_partition, "node bigint, root bigint")
    )
