"""Connected components of the user graph, for experiments with network effects."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tallyloom.operators.joins import join_group_summary, lookup_join
from tallyloom.sources.reuse import checkpoint

EDGES_PER_CHUNK = 1_000_000


def find_mutual_edges(messages: DataFrame) -> DataFrame:
    """Return the edges (`low` < `high`) between users who have messaged each other in both directions."""
    sender = col("sender_id")
    receiver = col("receiver_id")
    pairs = messages.where(sender != receiver).groupBy(
        least(sender, receiver).alias("low"), greatest(sender, receiver).alias("high")
    )
    pairs = pairs.agg(
        (bool_or(sender < receiver) & bool_or(sender > receiver)).alias("mutual")
    )
    return pairs.where("mutual").drop("mutual")


def cluster_users(
    edges: DataFrame, users: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign each user in `edges` or `users` a `cluster_id` (the cluster's lowest user ID) and `cluster_size`."""
    members = connected_components(edges, chunk_size).withColumnRenamed(
        "node", "user_id"
    )
    clusters = members.groupBy("root").agg(
        F.min("user_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    connected_users = join_group_summary(members, clusters, ["root"]).drop("root")
    isolated_users = users.select("user_id").join(members, "user_id", "left_anti")
    return connected_users.unionByName(
        isolated_users.withColumns(
            {"cluster_id": col("user_id"), "cluster_size": lit(1)}
        )
    )


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` of the `low`-`high` edges with a `root` that identifies its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the lowest-hash node reachable within one chunk of edges and drops the resulting self-loops.
    The graph shrinks by a constant factor in expectation, so long paths take a logarithmic number of
    iterations. A task holds one chunk in memory at a time, regardless of node degree.
    """
    contraction_maps, edges = [], checkpoint(edges)
    while not contraction_maps or not edges.isEmpty():
        contraction_maps.append(
            checkpoint(
                _compute_contraction_map(edges, len(contraction_maps), chunk_size)
            )
        )
        edges = checkpoint(_contract_edges(edges, contraction_maps[-1]))
    roots = contraction_maps.pop()
    for contraction_map in reversed(contraction_maps):
        final_roots = roots.select(
            col("node").alias("root"), col("root").alias("final")
        )
        roots = checkpoint(
            lookup_join(contraction_map, final_roots, ["root"]).select(
                "node", coalesce("final", "root").alias("root")
            )
        )
    return roots


def _compute_contraction_map(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    def find_candidate_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _find_chunk_roots(pd.concat(chunk))
                chunk = []
        if chunk:
            yield _find_chunk_roots(pd.concat(chunk))

    def hash_rank(node_col: str) -> Column:
        return xxhash64(lit(seed), col(node_col).cast("bigint"))

    ranked = edges.select(
        "low",
        "high",
        hash_rank("low").alias("low_rank"),
        hash_rank("high").alias("high_rank"),
    )
    candidates = ranked.mapInPandas(find_candidate_roots, "node bigint, root bigint")
    return candidates.groupBy("node").agg(
        min_by("root", hash_rank("root")).alias("root")
    )


def _find_chunk_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node reachable through these edges. Ranks must be unique per node."""
    ranks = edges[["low_rank", "high_rank"]].to_numpy().ravel()
    _, first_indices, endpoint_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = edges[["low", "high"]].to_numpy().ravel()[first_indices]
    parent = np.arange(len(first_indices))
    pairs = endpoint_indices.reshape(-1, 2)
    while len(pairs):
        np.minimum.at(parent, pairs.max(axis=1), pairs.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        pairs = parent[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pd.DataFrame({"node": nodes, "root": nodes[parent]})


def _contract_edges(edges: DataFrame, contraction_map: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, dropping self-loops and duplicate edges."""
    for endpoint in ("low", "high"):
        edges = lookup_join(
            edges, contraction_map.toDF(endpoint, f"{endpoint}_root"), [endpoint]
        )
    roots = col("low_root"), col("high_root")
    return (
        edges.where(roots[0] != roots[1])
        .select(least(*roots), greatest(*roots))
        .toDF("low", "high")
        .distinct()
    )
