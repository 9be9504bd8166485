"""Alias resolution: clustering ids of the same vulnerability, linked directly or transitively by advisories."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.functions.basic import string_array
from vulncast.operators.dedup import has_id, source_priority_order
from vulncast.operators.relational import keep_first
from vulncast.operators.skew import salted_left_join
from vulncast.session import materialize

# Number of Arrow batches a task processes at once: half a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 50


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    The graph is contracted until no edges remain: each node is grouped under the lowest-hash node it is known to
    reach, and the groups become the nodes of the next iteration (based on Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Each iteration roughly halves a path, so the iteration count
    is logarithmic. Adjacency lists are never collected, and joins are salted against skew from hubs and large groups.
    """
    levels = []
    while not levels or not edges.isEmpty():
        stars = materialize(
            _contract_local_components(edges, len(levels), batches_per_chunk)
        )
        groups = materialize(
            stars.groupBy("node").agg(
                F.min(F.struct("hash", "centre"))["centre"].alias("component")
            )
        )
        levels.append(groups)
        edges = materialize(_build_contracted_edges(groups, stars))

    components = levels.pop()
    for groups in reversed(levels):
        merged = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        components = salted_left_join(
            groups, merged, "component", spread_by="node"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return materialize(components) if levels else components


def _contract_local_components(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    """Link each ``node`` to the lowest-hash node (``centre``) of its component within a bounded chunk of edges.

    The resulting star graphs preserve connectivity, and each node has one link per chunk regardless of its degree.
    """
    sort_keys = [("hash", "ascending"), ("node", "ascending")]

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            chunk_edges = pa.Table.from_batches(chunk)
            endpoints = [
                chunk_edges.select([end, f"{end}_hash"]).rename_columns(
                    ["node", "hash"]
                )
                for end in "ab"
            ]
            nodes = (
                pa.concat_tables(endpoints)
                .group_by(["node", "hash"])
                .aggregate([])
                .sort_by(sort_keys)
            )
            a, b = (
                pc.index_in(chunk_edges[end], nodes["node"].combine_chunks()).to_numpy()
                for end in "ab"
            )
            # Union-find: attach each root to its lowest adjacent root and compress paths until no edge spans two sets.
            parent = np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            roots = nodes.take(parent)
            yield from pa.table(
                {"node": nodes["node"], "hash": roots["hash"], "centre": roots["node"]}
            ).to_batches()

    hashed = edges.select(
        "a", "b", *[F.xxhash64(F.lit(seed), end).alias(f"{end}_hash") for end in "ab"]
    )
    return hashed.mapInArrow(contract_chunks, "node STRING, hash BIGINT, centre STRING")


def _build_contracted_edges(groups: DataFrame, stars: DataFrame) -> DataFrame:
    star_edges = stars.filter(F.col("node") != F.col("centre"))
    with_centre_group = salted_left_join(
        star_edges, groups.toDF("centre", "a"), "centre", spread_by="node"
    )
    cross_group_edges = with_centre_group.join(groups.toDF("node", "b"), "node").filter(
        F.col("a") != F.col("b")
    )
    return cross_group_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def identifier_clusters(advisories: DataFrame) -> DataFrame:
    """Return every id referenced by an advisory, with its cluster's smallest id and size."""
    all_ids = F.concat(
        F.array("advisory_id"), F.coalesce("identifiers.value", string_array([]))
    )
    ids = advisories.select(F.filter(all_ids, lambda value: value != "").alias("ids"))
    # Linking a row's ids to the first one connects them all. The self-loop keeps isolated ids in the graph.
    edges = ids.select(F.get("ids", 0).alias("a"), F.explode("ids").alias("b"))
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_left_join(components, clusters, "component", spread_by="node").select(
        F.col("node").alias("vuln_id"), "cluster_id", "cluster_size"
    )


def best_record_per_cluster(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the highest-priority record of each alias cluster, with the number of records and ids merged."""
    records_with_id = records.filter(has_id()).select("record_id", "vuln_id", "source")
    best_per_id = keep_first(
        records_with_id, ["vuln_id"], source_priority_order(), records=F.count("*")
    )
    clustered = best_per_id.join(clusters, "vuln_id", "left").select(
        F.coalesce("cluster_id", "vuln_id").alias("cluster_id"), *best_per_id.columns
    )
    return keep_first(
        clustered,
        ["cluster_id"],
        source_priority_order(),
        records=F.sum("records"),
        distinct_ids=F.count("*"),
    )
