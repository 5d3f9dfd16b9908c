"""The k-core and connected components of the bipartite user-business visit graph."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import to_list_array
from nearbite.operators.encoding import SIDES, select_entities, count_ids
from nearbite.operators.hot_keys import salt_hot_keys
from nearbite.operators.joins import skew_join
from nearbite.operators.numbering import add_global_row_index
from nearbite.workspace import discard, materialize, materialize_with_metrics

# Graph contraction stops once at most this many edges remain, few enough to finish in a single task.
CLOSING_LINKS = 500_000
# A node is a pruning candidate if its degree is below this multiple of the minimum degree.
_FRAGILE = 3


def compute_k_core(
    visits: DataFrame, min_degree: int, edges_per_task: int = CLOSING_LINKS
) -> DataFrame:
    """Return the largest set of visits where every node has at least ``min_degree``, with endpoint degrees in that set.

    ``visits`` must be unique on ``user_id`` and ``business_id``. Each iteration removes the nodes below ``min_degree``
    and any pruning candidates that drop below it as a result; tasks propagate this cascade to any depth. Iteration
    stops when no node is below ``min_degree``.
    """
    visits, stale_tables = materialize(visits), ()
    while True:
        degrees = count_ids(visits).withColumnRenamed("n_rows", "degree")
        nodes, metrics = materialize_with_metrics(
            degrees, n_weak=F.count_if(F.col("degree") < min_degree)
        )
        discard(*stale_tables)
        if not metrics["n_weak"]:
            return _with_degrees(visits, nodes)
        candidate_edges = _with_degrees(
            visits, nodes.where(f"degree < {_FRAGILE * min_degree}")
        )
        low_degree = nodes.where(f"degree < {min_degree}").select("side", "entity_id")
        pruned_nodes = materialize(
            low_degree.union(
                _find_nodes_to_prune(candidate_edges, min_degree, edges_per_task)
            )
        )
        remaining = visits
        stale_tables = (visits, nodes, pruned_nodes)
        for side in SIDES:
            remaining = skew_join(
                remaining,
                _select_side_nodes(pruned_nodes, side),
                f"{side}_id",
                "left_anti",
            )
        visits = materialize(remaining)


def connected_components(
    visits: DataFrame, closing_links: int = CLOSING_LINKS
) -> DataFrame:
    """Return ``side``, ``entity_id``, ``component_id``, ``n_users`` and ``n_businesses`` for every node in ``visits``.

    A component is identified by its smallest business id. Each user is first contracted into their most popular
    business, which leaves a much smaller business-only graph. ``visits`` may contain duplicates and is read twice.
    """
    nodes, _ = add_global_row_index(
        visits.groupBy("business_id").count(), [F.desc("count"), "business_id"], "node"
    )
    visits = materialize(
        skew_join(visits, nodes, "business_id").selectExpr("user_id", "node AS b")
    )
    user_nodes = materialize(visits.groupBy("user_id").agg(F.min("b").alias("node")))
    edges = (
        skew_join(visits, user_nodes, "user_id")
        .selectExpr("node AS a", "b")
        .where("a != b")
    )
    members = select_entities(nodes, "business", "node").union(
        select_entities(user_nodes, "user", "node")
    )
    members = materialize(
        _relabel(members, "node", label_components(materialize(edges), closing_links))
    )
    components = members.groupBy("node").agg(
        F.expr("min(if(side = 'business', entity_id, NULL))").alias("component_id"),
        F.expr("count_if(side = 'user')").alias("n_users"),
        F.expr("count_if(side = 'business')").alias("n_businesses"),
    )
    return skew_join(members, components, "node").drop("node")


def label_components(edges: DataFrame, closing_links: int = CLOSING_LINKS) -> DataFrame:
    """Assign each ``node`` in ``edges`` a ``label`` that identifies its connected component.

    ``edges`` has the bigint endpoints ``a`` and ``b``. It should be materialized, and is discarded if a scratch table.

    Each step contracts every node into the lowest-ordered of itself and its neighbours. The first step orders by node
    id, which merges most nodes into the hubs. Later steps use random orderings, which shrink any graph by a constant
    factor on average, so even a long chain takes few steps (Bögeholz et al. 2020).
    """
    mappings = []
    for step in itertools.count():
        sort_key = f"xxhash64({{}}, {step})".format if step else str
        neighbours = edges.selectExpr(
            "stack(2, a, b, b, a) AS (node, neighbour)"
        ).groupBy("node")
        min_neighbours = neighbours.agg(
            F.expr(f"min_by(neighbour, {sort_key('neighbour')}) AS first")
        )
        label_expr = (
            f"if({sort_key('node')} < {sort_key('first')}, node, first) AS label"
        )
        mappings.append(materialize(min_neighbours.selectExpr("node", label_expr)))
        contracted = _relabel(
            _relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a != b")
        previous_edges = edges
        next_edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, metrics = materialize_with_metrics(next_edges, n_links=F.count("*"))
        discard(previous_edges)
        if metrics["n_links"] <= closing_links:
            break
    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, mappings[0].schema
    )
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "label", labels)
    return labels


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using in-memory union-find with pointer jumping."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _with_degrees(visits: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the visits with both endpoints in ``nodes`` and add each endpoint's degree."""
    for side in SIDES:
        visits = skew_join(
            visits,
            _select_side_nodes(nodes, side, f"degree AS {side}_degree"),
            f"{side}_id",
        )
    return visits.select("user_id", "business_id", "user_degree", "business_degree")


def _find_nodes_to_prune(
    visits: DataFrame, min_degree: int, edges_per_task: int
) -> DataFrame:
    """Find nodes that drop below ``min_degree`` during k-core peeling. Each task peels its partition to a fixed point.

    Any partitioning of the visits is correct, but a cascade stops at a partition boundary. When several tasks are
    needed, each connected component is therefore colocated as far as it fits.
    """
    visits, metrics = materialize_with_metrics(visits, n_links=F.count("*"))
    n_tasks = math.ceil(metrics["n_links"] / edges_per_task)
    task_id = F.lit(0)
    if n_tasks > 1:
        visits = visits.withColumns(
            {"a": F.xxhash64("user_id"), "b": F.expr("~xxhash64(business_id)")}
        )
        visits = _relabel(
            visits, "a", label_components(visits.select("a", "b"), edges_per_task)
        )
        visits, _ = salt_hot_keys(materialize(visits), "a", "user_id", edges_per_task)
        task_id = F.pmod(F.xxhash64("a", "shard"), F.lit(n_tasks))

    def peel_nodes(edges: pa.Table) -> pa.Table:
        endpoints = {
            side: edges[f"{side}_id"].combine_chunks().dictionary_encode()
            for side in SIDES
        }
        n_users = len(endpoints["user"].dictionary)
        nodes = np.append(
            endpoints["user"].indices,
            endpoints["business"].indices.to_numpy() + n_users,
        )
        degrees = np.zeros(nodes.max() + 1, np.int64)
        degrees[nodes] = np.append(edges["user_degree"], edges["business_degree"])
        mask = _compute_prune_mask(
            nodes, np.roll(nodes, len(edges)), degrees, min_degree
        ) & (degrees >= min_degree)
        ids = pa.concat_arrays([endpoints[side].dictionary for side in SIDES])
        return pa.table(
            {"side": np.where(np.arange(len(ids)) < n_users, *SIDES), "entity_id": ids}
        ).filter(mask)

    return (
        visits.withColumn("task", task_id)
        .groupBy("task")
        .applyInArrow(peel_nodes, "side string, entity_id string")
    )


def _compute_prune_mask(
    nodes: np.ndarray, neighbours: np.ndarray, degrees: np.ndarray, min_degree: int
) -> np.ndarray:
    """Flag the nodes that end up below ``min_degree`` as each pruned node decrements its neighbours' degrees."""
    adjacency = to_list_array(neighbours[np.argsort(nodes)], np.bincount(nodes))
    degrees, is_pruned = degrees.copy(), degrees < min_degree
    frontier = np.flatnonzero(is_pruned)
    while len(frontier):
        affected, decrements = np.unique(
            adjacency.take(frontier).flatten(), return_counts=True
        )
        degrees[affected] -= decrements
        frontier = affected[(degrees[affected] < min_degree) & ~is_pruned[affected]]
        is_pruned[frontier] = True
    return is_pruned


def _label_remaining_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the connected components of the edges that remain after contraction."""
    batches = list(filter(len, batches))
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in batches]
    ).dictionary_encode()
    roots = find_component_roots(
        len(endpoints.dictionary), *endpoints.indices.to_numpy().reshape(2, -1)
    )
    yield pa.record_batch(
        {"node": endpoints.dictionary, "label": endpoints.dictionary.take(roots)}
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels. Unlabelled nodes are left unchanged."""
    labelled = skew_join(
        rows, labels.selectExpr(f"node AS {column}", "label AS _label"), column, "left"
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _select_side_nodes(nodes: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    return nodes.where(f"side = '{side}'").selectExpr(
        f"entity_id AS {side}_id", *extra_exprs
    )
