"""Algorithms on the bipartite graph of users and the movies they rated."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from halfstar.functions.expressions import named_exprs, stack_sql
from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.operators.joins import lookup_join
from halfstar.session import get_rows_per_task
from halfstar.storage.scratch import materialize, materialize_with_metrics
from halfstar.storage.sizes import inherit_size_estimate

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_k_core(edges: DataFrame, min_movies: int, min_users: int) -> DataFrame:
    """Return the largest subset of the distinct user-movie ``edges`` in which every node meets its minimum degree.

    Degrees are updated incrementally: each iteration aggregates only the edges of the nodes it removes
    and subtracts those counts. The edges are rematerialized whenever half of them have been removed.
    """
    has_min_degree = f"degree >= if(key = 'user_id', {min_movies}, {min_users})"
    metric_exprs = {
        "leaving": f"count_if(NOT {has_min_degree})",
        "links": "coalesce(sum(degree), 0) / 2",
    }

    def filter_edges(df: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
        return lookup_join(
            df,
            nodes.where(f"key = '{key}'").selectExpr(f"id AS {key}"),
            key,
            "left_semi",
            origin=edges,
        )

    def induce_subgraph(nodes: DataFrame) -> DataFrame:
        return filter_edges(filter_edges(edges, nodes, "user_id"), nodes, "movie_id")

    edges = materialize(edges)
    endpoints = edges.selectExpr(
        stack_sql("key, id", (f"'{key}', {key}" for key in USER_MOVIE_KEY))
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("key", "id").agg(*named_exprs(degree="count(*)")),
        **metric_exprs,
    )
    stored_edge_count = metrics["links"]
    while metrics["leaving"]:
        if 2 * metrics["links"] < stored_edge_count:
            edges, stored_edge_count = (
                materialize(induce_subgraph(nodes)),
                metrics["links"],
            )
        movies, users = (
            filter_edges(edges, nodes.where(f"NOT {has_min_degree}"), key).selectExpr(
                f"'{other}' AS key", f"{other} AS id"
            )
            for key, other in (USER_MOVIE_KEY, USER_MOVIE_KEY[::-1])
        )
        retained = nodes.where(has_min_degree).join(
            movies.union(users).groupBy("key", "id").count(), ["key", "id"], "left"
        )
        updated_nodes = retained.selectExpr(
            "key", "id", "degree - coalesce(count, 0) AS degree"
        )
        nodes, metrics = materialize_with_metrics(updated_nodes, **metric_exprs)
    return induce_subgraph(nodes)


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Label every user and movie with its connected component.

    Returns ``kind`` (``user`` or ``movie``), ``id``, ``component`` (the component's smallest movie
    id) and the component's counts of ``users`` and ``movies``.
    """
    # Contract each user into one of their movies, which leaves a much smaller movie-only graph.
    anchors = materialize(
        ratings.groupBy("user_id").agg(*named_exprs(anchor="min(movie_id)"))
    )
    labels = label_connected_components(
        lookup_join(ratings, anchors, "user_id").selectExpr(
            "anchor AS a", "movie_id AS b"
        )
    )

    members = ratings.selectExpr("movie_id AS node", "0 AS users").unionByName(
        anchors.selectExpr("anchor AS node", "1 AS users")
    )
    movies = materialize(
        members.groupBy("node")
        .agg(*named_exprs(users="sum(users)"))
        .join(labels, "node", "left")
        .selectExpr("node AS anchor", "coalesce(label, node) AS label", "users")
    )
    component_sizes = materialize(
        movies.groupBy("label").agg(
            *named_exprs(component="min(anchor)", users="sum(users)", movies="count(*)")
        )
    )
    users = lookup_join(anchors, movies.drop("users"), "anchor").selectExpr(
        "'user' AS kind", "user_id AS id", "label"
    )
    nodes = users.unionByName(
        movies.selectExpr("'movie' AS kind", "anchor AS id", "label")
    )
    return lookup_join(nodes, component_sizes, "label").drop("label")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to every ``node`` that an (``a``, ``b``) edge connects to another node.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020). The edges are hash-partitioned into
    shards of bounded size. Each node is mapped to the lowest-hash node it is connected to in any shard,
    and the resulting self-loops are dropped. Each iteration removes at least a constant fraction of the
    nodes, so even a long chain converges quickly.
    """
    mappings: list[DataFrame] = []
    edges, num_edges = _simplify_edges(edges)
    while num_edges:
        seed, num_shards = len(mappings), math.ceil(
            num_edges / get_rows_per_task(edges.sparkSession)
        )
        rank_exprs = (
            f"xxhash64({endpoint}, {seed}) AS rank_{endpoint}" for endpoint in "ab"
        )
        mapping = materialize(
            edges.selectExpr(
                "a",
                "b",
                *rank_exprs,
                f"pmod(xxhash64(a, b, {seed}), {num_shards}) AS shard",
            )
            .groupBy("shard")
            .applyInArrow(
                _find_local_component_roots, "node bigint, label bigint, rank bigint"
            )
            .groupBy("node")
            .agg(*named_exprs(label="min_by(label, rank)"))
        )
        mappings.append(mapping)
        relabeled = lookup_join(
            edges, inherit_size_estimate(mapping, mapping.toDF("a", "new_a")), "a"
        )
        relabeled = lookup_join(
            relabeled,
            inherit_size_estimate(mapping, mapping.toDF("b", "new_b")),
            "b",
            origin=edges,
        )
        edges, num_edges = _simplify_edges(
            relabeled.selectExpr("new_a AS a", "new_b AS b")
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping,
            inherit_size_estimate(labels, labels.toDF("label", "final")),
            "label",
        )
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final, label) AS label")
        )
    return labels


def _find_local_component_roots(shard: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node of its component within the shard, along with that rank."""
    ranks, first_idx, edges = np.unique(
        np.append(shard["rank_a"], shard["rank_b"]),
        return_index=True,
        return_inverse=True,
    )
    nodes = np.append(shard["a"], shard["b"])[first_idx]
    parent = np.arange(len(ranks))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"node": nodes, "label": nodes[parent], "rank": ranks[parent]})


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct undirected edges without self-loops, and return them with their count."""
    simplified = (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(simplified, edges="count(*)")
    return materialized, metrics["edges"]
