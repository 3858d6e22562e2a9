"""Graph traversals of arbitrary depth, in a number of iterations that is logarithmic in the depth.

Each iteration is materialized to shared storage, which truncates the lineage and limits recomputation after an
executor failure to part of one iteration.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from carelens.operators.joins import skew_join
from carelens.operators.rows import union_all
from carelens.sources.storage import materialize


def ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Compute the transitive closure of `(node, parent)` as `(node, ancestor, distance)`.

    Every node is its own ancestor at distance 0. Parents missing from `nodes` are excluded, and cycles are traversed
    once. Each iteration doubles the maximum distance by joining the longest paths to all known paths.
    """
    edges = nodes.filter(col("node") != col("parent")).select(
        "node", col("parent").alias("ancestor")
    )
    edges = skew_join(
        edges, nodes.select(col("node").alias("ancestor")), "ancestor", "left_semi"
    )
    self_paths = nodes.select(
        "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    paths = self_paths.unionByName(edges.withColumn("distance", lit(1)))
    max_hops = 1
    while True:
        frontier = paths.filter(col("distance") == max_hops).select(
            "node", col("ancestor").alias("via")
        )
        suffixes = paths.select(
            col("node").alias("via"),
            "ancestor",
            (col("distance") + max_hops).alias("distance"),
        )
        extended = paths.unionByName(
            skew_join(frontier, suffixes, "via", "inner").drop("via")
        )
        paths = materialize(
            extended.groupBy("node", "ancestor").agg(
                F.min("distance").alias("distance")
            )
        )
        max_hops *= 2
        if paths.filter(col("distance") == max_hops).isEmpty():
            return paths


def chain_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each `(node, parent)` to the last node of its parent chain, returning `(node, root, depth, is_broken)`.

    `is_broken` is true if the root references a parent missing from `nodes`. `root`, `depth` and `is_broken` are null
    for nodes in or below a cycle. Uses pointer jumping, so the work per iteration is linear in the number of nodes.
    If an iteration resolves no nodes, only cycles and their descendants remain.
    """
    parents = nodes.select(col("node").alias("parent"), lit(True).alias("has_parent"))
    is_root = col("has_parent").isNull()
    pointers = materialize(
        skew_join(nodes, parents, "parent").select(
            "node",
            when(is_root, col("node")).otherwise(col("parent")).alias("root"),
            when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            when(is_root, col("parent").isNotNull()).alias("is_broken"),
        )
    )
    is_resolved = col("is_broken").isNotNull()
    resolved_dfs = [pointers.filter(is_resolved)]
    while True:
        newly_resolved_count, unresolved_count = pointers.agg(
            count_if(is_resolved), count_if(~is_resolved)
        ).first()
        unresolved = pointers.filter(~is_resolved)
        if not newly_resolved_count or not unresolved_count:
            return union_all([*resolved_dfs, unresolved.select("node")])
        sources = unresolved.select(
            "node", col("root").alias("target"), col("depth").alias("walked")
        )
        targets = union_all([*resolved_dfs, unresolved]).withColumnRenamed(
            "node", "target"
        )
        pointers = materialize(
            skew_join(sources, targets, "target", "inner").select(
                "node",
                "root",
                (col("walked") + col("depth")).alias("depth"),
                "is_broken",
            )
        )
        resolved_dfs.append(pointers.filter(is_resolved))


def edges_by_shared_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Return `(a, b)` edges connecting nodes that share a key, with one edge per row to the key's minimum node."""
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("last"))
        .filter(col("b") < col("last"))
    )
    return skew_join(df, hubs, keys, "inner").select(col(node_col).alias("a"), "b")


def connected_components(
    nodes: DataFrame, edges: DataFrame, node_col: str, max_task_edges: int = 0
) -> DataFrame:
    """Add a `component` column that labels each node's connected component in the graph of `(a, b)` edges.

    The label is an arbitrary member of the component. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each node merges into the neighbour with the lowest hash, which shrinks the graph by a constant factor per
    iteration regardless of its shape, and fully contracted components drop out. Once at most `max_task_edges` edges
    remain, a single task runs union-find on them to avoid many small final iterations.
    """
    mappings = []
    edges = materialize(_simple_edges(edges))
    for iteration in count():
        edge_count = edges.count()
        if edge_count <= max_task_edges:
            mappings += [_find_roots_in_single_task(edges)] if edge_count else []
            break
        mapping = _min_hash_neighbours(edges, seed=iteration)
        mappings.append(mapping)
        edges = materialize(
            _simple_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    labelled = nodes.withColumn("component", col(node_col))
    if not mappings:
        return labelled
    # Compose in reverse, so the small late mappings are joined first and the large first one is joined only once.
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _relabel_nodes(mappings.pop(), "into", final_mapping)
    return _relabel_nodes(labelled, "component", final_mapping)


def _simple_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return `(merged, into)`, mapping each node to the one with the lowest hash among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("merged"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("into"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("merged").agg(
        F.min(struct("hash", "into"))["into"].alias("into")
    )


def _find_roots_in_single_task(edges: DataFrame) -> DataFrame:
    """Return `(merged, into)`, mapping each node to its root using union-find.

    The worker function is nested so that executors do not need this package installed.
    """

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: object) -> object:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            for a, b in zip(*batch.to_pydict().values()):
                parents[find_root(b)] = find_root(a)
        columns = [list(parents), [find_root(node) for node in parents]]
        yield pa.record_batch(
            [pa.array(column, batch["a"].type) for column in columns],
            names=["merged", "into"],
        )

    return materialize(
        edges.coalesce(1).mapInArrow(union_find, edges.toDF("merged", "into").schema)
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply a `(merged, into)` mapping to the nodes in a column, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("merged").alias(column), col("into").alias("_into"))
    return (
        skew_join(df, lookup, column)
        .withColumn(column, coalesce("_into", column))
        .drop("_into")
    )
