"""Brute-force reference implementations of the graph operators."""

from collections import Counter, defaultdict


def shortest_distances(start, edges) -> dict:
    successors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for successor in successors[node]:
            if successor not in distances:
                distances[successor] = distances[node] + 1
                queue.append(successor)
    return distances


def get_nodes(edges) -> set:
    return {node for edge in edges for node in edge}


def connected_components(edges) -> set[tuple]:
    undirected_edges = [*edges, *((target, source) for source, target in edges)]
    members, unvisited = set(), get_nodes(edges)
    while unvisited:
        component = set(shortest_distances(unvisited.pop(), undirected_edges))
        members |= {(node, min(component), len(component)) for node in component}
        unvisited -= component
    return members


def strong_components(edges) -> set[tuple]:
    reachable = {node: shortest_distances(node, edges) for node in get_nodes(edges)}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return {
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    }


def nearest_origins(edges, origins) -> dict:
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, distance in shortest_distances(origin, edges).items():
            candidates_by_node[node].append((distance, origin))
    return {node: min(candidates) for node, candidates in candidates_by_node.items()}


def page_rank(edges, iterations) -> dict:
    nodes = get_nodes(edges)
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degree
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores
    return scores
