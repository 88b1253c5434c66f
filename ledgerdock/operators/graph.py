"""Connected components and multi-source shortest paths on undirected ``src``/``dst`` edges.

Both algorithms use the same steps at any scale, and no step depends on node degree or component
size. Each step is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one step.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerdock.operators import graph_tasks
from ledgerdock.operators.skew import skew_aware_join
from ledgerdock.runtime.session import get_shuffle_partitions
from ledgerdock.runtime.workspace import materialize

EDGES_PER_TASK = 250_000

# Pickle the task function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with a ``leader`` that identifies its component."""
    *earlier_mappings, leaders = _contract_graph(materialize(edges, "edges"))
    for mapping in reversed(earlier_mappings):
        leaders = materialize(_update_leaders(mapping, leaders), "leaders")
    return leaders


def find_nearest_origins(
    edges: DataFrame, seeds: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node``, ``distance`` and ``origin`` for all seeds and nodes reachable from them.

    ``seeds`` has one row per starting ``node``, with its ``origin``. Ties are broken by the
    smallest origin.

    A join-based search would need one iteration per edge of the longest path. Instead, the graph is
    partitioned into connected regions of at most ``edges_per_task`` edges, which are distributed
    across tasks. Each iteration propagates distances across a whole region, until none improves.
    """
    edges = materialize(edges, "edges")
    num_partitions = max(
        get_shuffle_partitions(edges.sparkSession),
        math.ceil(edges.count() / edges_per_task),
    )
    edges = _assign_regions(edges, _contract_graph(edges), edges_per_task)
    labels = materialize(
        seeds.selectExpr("node", "struct(0L distance, origin) label"), "labels"
    )
    while not (
        updates := materialize(
            _compute_shortcuts(edges, labels, num_partitions), "shortcuts"
        )
    ).isEmpty():
        best_labels = (
            labels.union(updates).groupBy("node").agg(F.min("label").alias("label"))
        )
        labels = materialize(best_labels, "labels")
    return labels.select("node", "label.*")


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain and return each step's node-to-leader mapping.

    Each node merges into the lowest-ranked of itself and its neighbours. Nodes are ranked by a new
    hash at each step, which shrinks even a path graph by a constant factor (Bögeholz, Brand and
    Todor, "In-database connected component analysis", ICDE 2020).
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_select_leaders(edges, step=len(mappings)), "leaders")
        )
        contracted_edges = _join_node_labels(edges, mappings[-1]).selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        edges = materialize(contracted_edges.filter("src <> dst").distinct(), "edges")
    return mappings


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Select leaders by following each node's lowest-ranked neighbour twice, to save passes."""
    src, dst = (
        struct(
            xxhash64(lit(step), endpoint).alias("rank"), col(endpoint).alias("leader")
        )
        for endpoint in ("src", "dst")
    )
    min_neighbours = (
        edges.select(
            explode(array("src", "dst")).alias("node"), least(src, dst).alias("end")
        )
        .groupBy("node")
        .agg(F.min("end")["leader"].alias("leader"))
    )
    return _update_leaders(min_neighbours, min_neighbours)


def _update_leaders(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each row's ``leader`` with the node it was merged into, if any."""
    joined = skew_aware_join(
        df, mapping.select("node", "leader").toDF("leader", "next"), "leader", "left"
    )
    return joined.withColumn("leader", coalesce("next", "leader")).select(df.columns)


def _assign_regions(
    edges: DataFrame, mappings: list[DataFrame], edges_per_task: int
) -> DataFrame:
    """Set each edge's ``region`` to its last contraction group that fits ``edges_per_task``."""
    edges = edges.selectExpr(
        "src", "dst", "src AS leader", "xxhash64(src, dst) AS region"
    )
    for step, mapping in enumerate(mappings):
        edges = _update_leaders(edges, mapping)
        with_counts = skew_aware_join(edges, edges.groupBy("leader").count(), "leader")
        region = expr(
            f"if(count <= {edges_per_task}, xxhash64({step}, leader), region)"
        )
        edges = materialize(
            with_counts.withColumn("region", region).drop("count"), "regions"
        )
    return edges


def _compute_shortcuts(
    edges: DataFrame, labels: DataFrame, num_partitions: int
) -> DataFrame:
    return (
        _join_node_labels(edges, labels)
        .repartition(num_partitions, "region")
        .select("src", "src_label", "dst", "dst_label")
        .mapInArrow(graph_tasks.local_shortcuts, labels.schema)
    )


def _join_node_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a two-column DataFrame of nodes and labels."""
    for endpoint in ("src", "dst"):
        edges = skew_aware_join(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint, "left"
        )
    return edges
