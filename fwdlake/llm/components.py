"""Compute connected components of a graph with 64-bit node IDs in a few rounds of star contraction.

Each task contracts a bounded partition of the edges into stars. Where stars from different tasks share a node, their
centres are connected, and this much smaller graph is contracted recursively. Centres are chosen by a new random
priority in each round, so long paths shrink as fast as any other topology.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.llm.workers import Batches, map_batches
from fwdlake.operators.lineage import ScratchSpace
from fwdlake.operators.skew import lookup_join, get_max_group_rows


def min_component_labels(
    node_count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node in `range(node_count)` with the smallest node in its connected component."""
    root = np.arange(node_count)
    while (is_unmerged := root[sources] != root[targets]).any():
        sources = root[sources[is_unmerged]]
        targets = root[targets[is_unmerged]]
        np.minimum.at(root, np.maximum(sources, targets), np.minimum(sources, targets))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_to_stars(batches: Batches) -> Iterator[tuple]:
    if not (all_batches := list(batches)):
        return
    source, target, source_priority, target_priority = (
        column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
    )
    endpoints = np.rec.fromarrays(
        [np.append(source_priority, target_priority), np.append(source, target)],
        names="lot,node",
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    centres = nodes[min_component_labels(len(nodes), *node_indices.reshape(2, -1))]
    yield nodes["node"].copy(), centres["node"].copy(), centres["lot"].copy()


def find_component_roots(
    edges_df: DataFrame, edge_count: int, scratch: ScratchSpace, iteration: int = 0
) -> tuple[DataFrame, int]:
    """Return each `node` of the (`source`, `target`) edges with its component's `root`, and the node count."""
    num_partitions = max(
        1, math.ceil(edge_count / get_max_group_rows(edges_df.sparkSession))
    )
    edge_cols = ("source", "target")
    prioritised_df = edges_df.select(
        *edge_cols,
        *(
            F.xxhash64(F.lit(iteration), edge_col).alias(f"{edge_col}_lot")
            for edge_col in edge_cols
        ),
    )
    prioritised_df = prioritised_df.repartitionById(
        num_partitions,
        F.pmod(F.xxhash64(*edge_cols), F.lit(num_partitions)).cast("int"),
    )
    stars_df, star_edge_count = scratch.store_counted(
        map_batches(
            prioritised_df, _contract_to_stars, "node long, centre long, lot long"
        )
    )
    roots_df, node_count = scratch.store_counted(
        stars_df.groupBy("node").agg(F.min_by("centre", "lot").alias("root"))
    )
    if node_count == star_edge_count:
        return roots_df, node_count

    for edge_col, join_key in zip(edge_cols, ("node", "centre")):
        stars_df = lookup_join(
            stars_df,
            roots_df.toDF(join_key, edge_col),
            [join_key],
            table_rows=node_count,
        )
    contracted_edges_df = (
        stars_df.filter(F.col("source") != F.col("target"))
        .select(F.least(*edge_cols), F.greatest(*edge_cols))
        .toDF(*edge_cols)
    )
    contracted_roots_df, contracted_node_count = find_component_roots(
        *scratch.store_counted(contracted_edges_df.distinct()), scratch, iteration + 1
    )
    joined_df = lookup_join(
        roots_df,
        contracted_roots_df.toDF("root", "top"),
        ["root"],
        "left",
        contracted_node_count,
    )
    return (
        scratch.store(
            joined_df.select("node", F.coalesce("top", "root").alias("root"))
        ),
        node_count,
    )
