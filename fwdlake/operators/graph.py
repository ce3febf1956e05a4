"""Graph algorithms on a DataFrame of distinct edges (`source`, `target`) without self-loops.

Each iteration is a join and an aggregation. Joins use `lookup_join` and aggregations combine map-side before the
shuffle, so the edges of a high-degree node are never concentrated in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.columns import total
from fwdlake.operators.lineage import (
    ScratchSpace,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from fwdlake.operators.skew import lookup_join

_ENDPOINT_COLUMNS = ("source", "target")


def _add_reverse_edges(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Emit each edge in both directions, with `forward` marking the original."""
    directions = F.array(
        F.struct(F.lit(True).alias("forward"), "source", "target"),
        F.struct(
            F.lit(False).alias("forward"),
            F.col("target").alias("source"),
            F.col("source").alias("target"),
        ),
    )
    return edges.select(*graph_keys, F.inline(directions))


def _with_endpoint_labels(
    edges: DataFrame,
    labels: DataFrame,
    label_count: int,
    graph_keys: Sequence[str] = (),
) -> DataFrame:
    """Add `source_label` and `target_label` from a (`node`, `label`) lookup table."""
    for endpoint in _ENDPOINT_COLUMNS:
        lookup_df = labels.select(
            *graph_keys,
            F.col("node").alias(endpoint),
            F.col("label").alias(f"{endpoint}_label"),
        )
        edges = lookup_join(
            edges, lookup_df, [*graph_keys, endpoint], table_rows=label_count
        )
    return edges


def _with_component_sizes(
    members: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    members, member_count = materialize_with_count(members)
    sizes = members.groupBy(*graph_keys, "component").agg(F.count("*").alias("size"))
    return lookup_join(
        members, sizes, [*graph_keys, "component"], table_rows=member_count
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute the `in_degree` and `out_degree` of each `node`."""
    return (
        _add_reverse_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(
            F.count_if(~F.col("forward")).alias("in_degree"),
            F.count_if("forward").alias("out_degree"),
        )
    )


def _iter_contractions(
    edges: DataFrame, scratch: ScratchSpace
) -> Iterator[tuple[DataFrame, int]]:
    """Contract the graph until no edges remain, yielding each iteration's (`node`, `label`) table and node count.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the smallest
    hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, regardless of diameter.
    """
    for iteration in count():
        source_rank, target_rank = (
            F.struct(
                F.xxhash64(F.lit(iteration), endpoint), F.col(endpoint).alias("node")
            )
            for endpoint in _ENDPOINT_COLUMNS
        )
        representative = F.min(F.least(source_rank, target_rank))["node"]
        labels, node_count = materialize_with_count(
            _add_reverse_edges(edges)
            .groupBy("source")
            .agg(representative)
            .toDF("node", "label")
        )
        if node_count == 0:
            return
        yield labels, node_count
        label_columns = ("source_label", "target_label")
        contracted_edges = (
            _with_endpoint_labels(edges, labels, node_count)
            .select(F.least(*label_columns), F.greatest(*label_columns))
            .toDF(*_ENDPOINT_COLUMNS)
        )
        edges = scratch.store(
            contracted_edges.filter(F.col("source") != F.col("target")).distinct()
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its weakly connected `component` (its smallest node) and the component's `size`."""
    edges = materialize(edges.select(*_ENDPOINT_COLUMNS))
    roots = edges.toDF("node", "root").limit(0)
    root_count = 0
    with ScratchSpace(edges.sparkSession) as scratch:
        contractions = list(_iter_contractions(edges, scratch))
    for labels, node_count in reversed(contractions):
        joined_df = lookup_join(
            labels, roots.toDF("label", "root"), ["label"], "left", root_count
        )
        roots = joined_df.select("node", F.coalesce("root", "label").alias("root"))
        root_count = node_count
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, ["root"], table_rows=root_count).drop("root")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` and the `distance` in hops.

    Uses multi-source breadth-first search, breaking ties by smallest origin.
    """
    edges = materialize(edges)
    frontier, frontier_size = materialize_with_count(
        origins.select("node", F.col("node").alias("origin")).distinct()
    )
    levels = [frontier.withColumn("distance", F.lit(0))]
    while frontier_size:
        candidates, candidate_count = materialize_with_count(
            lookup_join(
                edges,
                frontier.withColumnRenamed("node", "source"),
                ["source"],
                table_rows=frontier_size,
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.min("origin").alias("origin"))
        )
        # Materialize only the new level. Earlier levels are just scanned to exclude visited nodes.
        visited = lookup_join(
            reduce(DataFrame.union, levels).select("node"),
            candidates,
            ["node"],
            "left_semi",
            candidate_count,
        )
        frontier, frontier_size = materialize_with_count(
            lookup_join(candidates, visited, ["node"], "left_anti", candidate_count)
        )
        levels.append(frontier.withColumn("distance", F.lit(len(levels))))
    return reduce(DataFrame.union, levels).select("node", "distance", "origin")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its degrees and PageRank `score`. Scores of dangling nodes are redistributed uniformly."""
    edges = materialize(edges)
    nodes, node_count = materialize_with_count(compute_degrees(edges))
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))
    out_degrees = nodes.select(F.col("node").alias("source"), "out_degree")
    edges = materialize(
        lookup_join(edges, out_degrees, ["source"], table_rows=node_count)
    )

    # Scores sum to 1, so each score is the node's incoming contributions plus a uniform share of the remainder.
    inflow = out_degrees.select("source", F.lit(0.0).alias("inflow")).limit(0)
    base_score = 1 / node_count
    for _ in range(iterations):
        contribution = (
            (F.coalesce("inflow", F.lit(0.0)) + base_score)
            * damping
            / F.col("out_degree")
        )
        inflow, total_inflow = materialize_with_metric(
            lookup_join(edges, inflow, ["source"], "left", node_count)
            .groupBy(F.col("target").alias("source"))
            .agg(F.sum(contribution).alias("inflow")),
            total("inflow"),
        )
        base_score = (1 - total_inflow) / node_count
    joined_df = nodes.join(inflow.withColumnRenamed("source", "node"), "node", "left")
    return joined_df.withColumn(
        "score", F.coalesce("inflow", F.lit(0.0)) + base_score
    ).drop("inflow")


def _propagate_min_labels(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Label each node with its smallest ancestor and smallest descendant, counting the node itself as both."""
    bidirectional_edges = _add_reverse_edges(edges, graph_keys)
    direction_keys = [*graph_keys, "forward"]
    # Each node starts as its own label in both directions, even if it has no outgoing edge in one of them.
    nodes = (
        bidirectional_edges.select(*graph_keys, "source")
        .distinct()
        .withColumn("forward", F.explode(F.lit([True, False])))
    )
    labels, updated_count = materialize_with_count(
        nodes.withColumns({"smallest": F.col("source"), "is_news": F.lit(True)})
    )
    while updated_count:
        messages = lookup_join(
            bidirectional_edges,
            labels.filter("is_news"),
            [*direction_keys, "source"],
            table_rows=updated_count,
        )
        labels, updated_count = materialize_with_metric(
            labels.select(
                *direction_keys, "source", "smallest", F.lit(False).alias("is_news")
            )
            .union(messages.select(*direction_keys, "target", "smallest", "is_news"))
            .groupBy(*direction_keys, "source")
            .agg(F.min(F.struct("smallest", "is_news")).alias("best"))
            .select(*direction_keys, "source", "best.*"),
            F.count_if("is_news"),
        )
    upstream = F.min(F.when(F.col("forward"), F.col("smallest"))).alias("upstream")
    downstream = F.min(F.when(~F.col("forward"), F.col("smallest"))).alias("downstream")
    return labels.groupBy(*graph_keys, F.col("source").alias("node")).agg(
        F.struct(upstream, downstream).alias("label")
    )


def _trim_sources_and_sinks(
    edges: DataFrame, graph_keys: Sequence[str], scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Remove sources and sinks, which cannot be on a cycle, until an iteration drops fewer than 10% of the edges."""
    edges, edge_count = scratch.store_counted(edges)
    while previous_edge_count := edge_count:
        has_in_and_out_edges = F.bool_or("forward") & ~F.bool_and("forward")
        nodes = (
            _add_reverse_edges(edges, graph_keys)
            .groupBy(*graph_keys, "source")
            .agg(has_in_and_out_edges.alias("inner"))
        )
        internal_nodes, internal_count = materialize_with_count(
            nodes.filter("inner").drop("inner")
        )
        for endpoint in _ENDPOINT_COLUMNS:
            edges = lookup_join(
                edges,
                internal_nodes.toDF(*graph_keys, endpoint),
                [*graph_keys, endpoint],
                "left_semi",
                internal_count,
            )
        edges, edge_count = scratch.store_counted(
            edges.select(*graph_keys, *_ENDPOINT_COLUMNS)
        )
        if edge_count > 0.9 * previous_edge_count:
            break
    return edges, edge_count


def strongly_connected_components(
    edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Return each `node` on a cycle with its strongly connected `component` and its `size`, per `graph_keys` group.

    After trimming, labels are propagated in both directions. A node whose upstream and downstream labels match belongs
    to that label's component. Edges between differently labelled nodes cannot be on a cycle, so each iteration resolves
    some components and splits up the remaining graph.
    """
    columns = [*graph_keys, *_ENDPOINT_COLUMNS]
    members = edges.select(*columns).toDF(*graph_keys, "node", "component").limit(0)
    labels_match = F.col("source_label") == F.col("target_label")
    is_resolved = F.col("source_label.upstream") == F.col("source_label.downstream")
    with ScratchSpace(edges.sparkSession) as scratch:
        edges, edge_count = _trim_sources_and_sinks(
            edges.select(*columns), graph_keys, scratch
        )
        while edge_count:
            labels, node_count = materialize_with_count(
                _propagate_min_labels(edges, graph_keys)
            )
            same_label_edges = _with_endpoint_labels(
                edges, labels, node_count, graph_keys
            ).filter(labels_match)
            resolved_members = (
                same_label_edges.filter(is_resolved)
                .select(*graph_keys, "source", "source_label.upstream")
                .distinct()
            )
            members = members.union(resolved_members)
            edges, edge_count = _trim_sources_and_sinks(
                same_label_edges.filter(~is_resolved).select(*columns),
                graph_keys,
                scratch,
            )
        return _with_component_sizes(members, graph_keys)
