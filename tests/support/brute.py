"""Brute-force reference implementations for graphs stored as ``{vertex: set of neighbours}``."""

from collections import Counter, defaultdict
from itertools import combinations, count

from tests.support import tables


def build_adjacency(pairs) -> dict:
    graph = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            graph[a].add(b)
            graph[b].add(a)
    return dict(graph)


def read_follow_graph(data_dir: str) -> dict:
    return build_adjacency(
        tables.read(data_dir, "follow_edges", "user_id", "follower_id")
    )


def read_friend_graph(data_dir: str) -> dict:
    return build_adjacency(
        tables.read(data_dir, "friend_edges", "user_id", "friend_id")
    )


def induced_subgraph(graph: dict, vertices) -> dict:
    vertices = set(vertices)
    return {vertex: graph[vertex] & vertices for vertex in vertices}


def supports(graph: dict) -> dict:
    return {(u, v): len(graph[u] & graph[v]) for u in graph for v in graph[u] if u < v}


def triangles(graph: dict) -> set:
    return {
        (a, b, c)
        for a in graph
        for b in graph[a]
        if a < b
        for c in graph[a] & graph[b]
        if b < c
    }


def vertex_triangles(graph: dict) -> Counter:
    return Counter(vertex for triangle in triangles(graph) for vertex in triangle)


def components(graph: dict) -> list[set]:
    unvisited, result = set(graph), []
    while unvisited:
        frontier, component = {unvisited.pop()}, set()
        while frontier:
            component |= frontier
            frontier = set().union(*(graph[vertex] for vertex in frontier)) - component
        unvisited -= component
        result.append(component)
    return result


def core_numbers(graph: dict) -> dict:
    core_by_vertex = {}
    for k in count(1):
        while any(len(neighbors) < k for neighbors in graph.values()):
            graph = induced_subgraph(
                graph, (vertex for vertex in graph if len(graph[vertex]) >= k)
            )
        if not graph:
            return core_by_vertex
        core_by_vertex |= dict.fromkeys(graph, k)


def k_truss(graph: dict, k: int) -> dict:
    edges = supports(graph)
    while any(support < k - 2 for support in edges.values()):
        edges = supports(
            build_adjacency(edge for edge, support in edges.items() if support >= k - 2)
        )
    return edges


def trussness(graph: dict) -> dict:
    trussness_by_edge = {}
    for k in count(2):
        edges = k_truss(graph, k)
        if not edges:
            return trussness_by_edge
        trussness_by_edge = trussness_by_edge | dict.fromkeys(edges, k)
        graph = build_adjacency(edges)


def maximal_cliques(graph: dict) -> set:
    maximal, cliques = set(), triangles(graph)
    while cliques:
        candidates = {
            clique: set.intersection(*(graph[member] for member in clique))
            for clique in cliques
        }
        maximal |= {clique for clique in cliques if not candidates[clique]}
        cliques = {
            (*clique, vertex)
            for clique in cliques
            for vertex in candidates[clique]
            if vertex > clique[-1]
        }
    return maximal


def triangle_connected_components(graph: dict) -> Counter:
    all_triangles = triangles(graph)
    edge_graph = build_adjacency(
        pair
        for triangle in all_triangles
        for pair in combinations(combinations(triangle, 2), 2)
    )
    labels = {}
    for component in components(edge_graph):
        labels |= dict.fromkeys(component, min(component))
    return Counter(
        (*labels[triangle[:2]], vertex)
        for triangle in all_triangles
        for vertex in triangle
    )


def shared_neighbor_clusters(graph: dict) -> dict:
    similar = build_adjacency(
        (u, v)
        for (u, v), s in supports(graph).items()
        if 4 * (s + 2) ** 2 >= (len(graph[u]) + 1) * (len(graph[v]) + 1)
    )
    cores = {}
    for cluster in components(
        induced_subgraph(
            similar, (vertex for vertex in similar if len(similar[vertex]) >= 3)
        )
    ):
        cores |= dict.fromkeys(cluster, min(cluster))
    candidate_clusters = {
        x: [cores[y] for y in similar[x] if y in cores]
        for x in similar
        if x not in cores
    }
    borders = {
        vertex: min(clusters)
        for vertex, clusters in candidate_clusters.items()
        if clusters
    }
    labels = cores | borders
    roles = {
        x: "hub" if len({labels[y] for y in graph[x] if y in labels}) > 1 else "outlier"
        for x in graph
    }
    roles |= dict.fromkeys(cores, "core") | dict.fromkeys(borders, "border")
    return {vertex: (role, labels.get(vertex)) for vertex, role in roles.items()}


def support_weights(graph: dict) -> dict:
    return {x: {y: 1 + len(graph[x] & graph[y]) for y in graph[x]} for x in graph}


def support_rank(graph: dict, iterations: int) -> dict:
    weights = support_weights(graph)
    strength = {vertex: sum(weights[vertex].values()) for vertex in graph}
    score = {vertex: 1 / len(graph) for vertex in graph}
    for _ in range(iterations):
        inflow = {
            x: sum(score[y] * weight / strength[y] for y, weight in weights[x].items())
            for x in graph
        }
        score = {vertex: 0.15 / len(graph) + 0.85 * inflow[vertex] for vertex in graph}
    return {vertex: (strength[vertex], score[vertex]) for vertex in graph}


def propagate_labels(graph: dict, iterations: int) -> dict:
    weights, labels = support_weights(graph), {vertex: vertex for vertex in graph}
    for _ in range(iterations):
        votes_by_vertex = {
            vertex: Counter({labels[vertex]: max(weights[vertex].values())})
            for vertex in graph
        }
        for vertex, votes in votes_by_vertex.items():
            for neighbor, weight in weights[vertex].items():
                votes[labels[neighbor]] += weight
        labels = {
            vertex: max(sorted(votes), key=votes.get)
            for vertex, votes in votes_by_vertex.items()
        }
    return labels


def weighted_community_clustering(graph: dict, labels: dict) -> dict:
    """Return each vertex's weighted community clustering (WCC) for the given community labels."""
    sizes, result = Counter(labels.values()), {}
    for x in graph:
        neighborhood = induced_subgraph(graph, graph[x])
        internal = induced_subgraph(
            neighborhood, (y for y in neighborhood if labels[y] == labels[x])
        )
        partners, internal_partners = (
            sum(map(bool, subgraph.values())) for subgraph in (neighborhood, internal)
        )
        closed_wedges, internal_closed_wedges = (
            sum(map(len, subgraph.values())) for subgraph in (neighborhood, internal)
        )
        compactness = partners and partners / (
            partners + sizes[labels[x]] - 1 - internal_partners
        )
        result[x] = internal_closed_wedges / max(closed_wedges, 1) * compactness
    return result


def sampling_tolerance(graph: dict) -> float:
    """Return four standard deviations of a triangle estimate from a 25% edge sample, plus a fixed margin."""
    edge_sharing_pairs = sum(
        support * (support - 1) for support in supports(graph).values()
    )
    return 200 + 4 * (63 * len(triangles(graph)) + 3 * edge_sharing_pairs) ** 0.5
