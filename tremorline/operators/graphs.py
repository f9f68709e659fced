"""Connected components and tree roots, in a number of iterations logarithmic in the length of the longest path."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from tremorline.scratch import materialize

# At or below this many edges, finishing in a single task is faster than running more distributed iterations.
MAX_SINGLE_TASK_EDGES = 200_000
# Each task compresses paths in chunks of this many Arrow batches (10,000 rows each by default).
BATCHES_PER_CHUNK = 50


def _label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edges = pd.concat(batches)
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]))
    endpoints = codes.reshape(2, -1)
    labels = np.arange(len(nodes))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(
            labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    yield pd.DataFrame({"node": nodes, "component": nodes[labels]})


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    labelled = df.join(labels.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _dedupe_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for each node with an ``a``-``b`` edge to another.

    Each iteration contracts every node into the neighbour with the lowest hash, which removes a constant fraction of
    the nodes regardless of graph topology (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges, contractions = _dedupe_edges(edges), []
    for salt in count():
        edge_count = edges.count()
        if edge_count <= max_single_task_edges:
            break
        min_endpoint = least(
            *(struct(xxhash64(end, lit(salt)), col(end).alias("node")) for end in "ab")
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        contractions.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))
            )
        )
        edges = _dedupe_edges(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )

    labels = edges.toDF("node", "component")
    if edge_count:
        labels = materialize(
            edges.coalesce(1).mapInPandas(_label_components, labels.schema)
        )
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "component", labels))
    return labels


def with_components(
    df: DataFrame,
    column: str,
    edges: DataFrame,
    max_single_task_edges: int = MAX_SINGLE_TASK_EDGES,
) -> DataFrame:
    """Replace each node in ``column`` with the representative node of its connected component."""
    return _relabel(df, column, connected_components(edges, max_single_task_edges))


def _compress_paths_in_chunks(
    stretch_batches: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Point each row at its root, or at its first ancestor outside the chunk if the path leaves it."""
    for chunk in batched(batches, stretch_batches):
        pdf = pd.concat(chunk)
        ancestor, steps, reached_root = (
            pdf[name].to_numpy(copy=True) for name in ("ancestor", "steps", "arrived")
        )
        ancestor_idx = np.where(
            reached_root, -1, pd.Index(pdf["id"]).get_indexer(ancestor)
        )
        while (active := np.flatnonzero(ancestor_idx >= 0)).size:
            hop = ancestor_idx[active]
            steps[active] += steps[hop]
            ancestor[active], reached_root[active], ancestor_idx[active] = (
                ancestor[hop],
                reached_root[hop],
                ancestor_idx[hop],
            )
        yield pdf.assign(ancestor=ancestor, steps=steps, arrived=reached_root)


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with the path in ``next_paths`` that starts at its current ancestor, if any."""
    segments = next_paths.select(
        col("id").alias("ancestor"), struct("ancestor", "steps", "arrived").alias("leg")
    )
    updated_cols = {
        "ancestor": coalesce("leg.ancestor", "ancestor"),
        "steps": col("steps") + zeroifnull("leg.steps"),
        "arrived": coalesce("leg.arrived", "arrived"),
    }
    return (
        paths.join(segments, "ancestor", "left")
        .withColumns(updated_cols)
        .select(*paths.columns)
    )


def find_tree_roots(
    nodes: DataFrame, order: str, stretch_batches: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return each ``id`` and ``parent_id`` in a forest with its ``root_id`` and ``generation`` (depth).

    Most path compression happens locally, in chunks sorted by ``order``, which should keep parents close to their
    children. Later iterations process only the nodes where paths enter another chunk, and each iteration at least
    doubles the path length covered.
    """

    def compress_paths(paths: DataFrame) -> DataFrame:
        ordered = paths.repartitionByRange(order, "id").sortWithinPartitions(order)
        return materialize(
            ordered.mapInPandas(
                partial(_compress_paths_in_chunks, stretch_batches), paths.schema
            )
        )

    is_root = col("parent_id").isNull()
    is_unresolved = ~col("arrived")
    initial_cols = {
        "ancestor": coalesce("parent_id", "id"),
        "steps": (~is_root).cast("int"),
        "arrived": is_root,
    }
    paths = compress_paths(
        nodes.select("id", "parent_id", order).withColumns(initial_cols)
    )
    if not paths.where(is_unresolved).isEmpty():
        boundary_ids = (
            paths.where(is_unresolved).select(col("ancestor").alias("id")).distinct()
        )
        boundary_paths = compress_paths(paths.join(boundary_ids, "id", "left_semi"))
        while not boundary_paths.where(is_unresolved).isEmpty():
            boundary_paths = compress_paths(
                _extend_paths(boundary_paths, boundary_paths)
            )
        paths = _extend_paths(paths, boundary_paths)
    return paths.drop(order, "arrived").toDF("id", "parent_id", "root_id", "generation")
