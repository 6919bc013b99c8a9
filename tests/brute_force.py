"""Naive single-machine reference implementations used to validate the Spark jobs."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np


def principal_components(matrix, n_components):
    """Compute PCA variances, loadings and scores from the SVD of the centred matrix."""
    centred = matrix - matrix.mean(axis=0)
    _, singular_values, vt = np.linalg.svd(centred, full_matrices=False)
    loadings = vt[:n_components].T
    loadings = loadings * np.sign(
        loadings[np.abs(loadings).round(9).argmax(axis=0), range(n_components)]
    )
    return (
        singular_values[:n_components] ** 2 / (len(matrix) - 1),
        loadings,
        centred @ loadings,
    )


def pairwise_distances(queries, candidates):
    return np.array(
        [np.sqrt(((candidates - query) ** 2).sum(axis=1)) for query in queries]
    )


def neighbor_lists(vectors, k):
    """Return exact kNN rows (src, dst, distance, rank) keyed by row index, breaking ties by lowest index."""
    rows = []
    for src, vector in enumerate(vectors):
        distances = pairwise_distances([vector], vectors)[0]
        nearest = [
            dst
            for dst in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if dst != src
        ][:k]
        rows += [
            (src, dst, float(distances[dst]), rank)
            for rank, dst in enumerate(nearest, 1)
        ]
    return rows


def _group_by_source(listings):
    by_source = defaultdict(dict)
    for src, dst, distance, *_ in listings:
        by_source[src][dst] = distance
    return by_source


def fuzzy_weights(listings):
    weights = defaultdict(float)
    for src, neighbors in _group_by_source(listings).items():
        rho = min((d for d in neighbors.values() if d > 0), default=0)
        k = len(neighbors) + 1
        shifted = np.maximum(np.array(list(neighbors.values())) - rho, 0)
        low = max(1e-3 * sum(neighbors.values()) / k, 1e-100)
        high = 1e100
        for _ in range(70):
            mid = math.sqrt(low * high)
            low, high = (
                (low, mid)
                if np.exp(-shifted / mid).sum() >= math.log2(k)
                else (mid, high)
            )
        for dst, membership in zip(neighbors, np.exp(-shifted / high)):
            pair = min(src, dst), max(src, dst)
            weights[pair] += membership - weights[pair] * membership
    return dict(weights)


def gaussian_weights(listings):
    by_source = _group_by_source(listings)
    variances = {
        src: statistics.median([0, *(d * d for d in neighbors.values())])
        for src, neighbors in by_source.items()
    }
    weights = {}
    for src, dst, distance, *_ in sorted(listings, key=lambda row: -row[2]):
        src_var = variances[src]
        dst_var = variances.get(dst, 0)
        total_var = src_var + dst_var
        amplitude = (
            math.sqrt(2 * math.sqrt(src_var * dst_var) / total_var)
            if total_var
            else None
        )
        weight = (
            amplitude * math.exp(-(distance**2) / total_var)
            if total_var
            else distance == 0
        )
        weights[min(src, dst), max(src, dst)] = float(weight)
    return weights


WEIGHTINGS = {"umap": fuzzy_weights, "gauss": gaussian_weights}


def adjacency(edges):
    graph = defaultdict(dict)
    for src, dst, weight in edges:
        graph[src][dst] = graph[dst][src] = weight
    return dict(graph)


def components(edges):
    """Map each node that has an edge to the smallest node ID in its connected component."""
    graph, component_ids = adjacency(edges), {}
    for root in sorted(graph):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(graph[node])
    return component_ids


def spread(labels, edges):
    graph = adjacency(edges)
    assigned = {cell: (label, 0) for cell, label in labels.items() if label is not None}
    for hop in range(1, len(labels) + 1):
        frontier = {}
        for cell in labels.keys() - assigned.keys():
            votes = Counter()
            for neighbor, weight in graph.get(cell, {}).items():
                if neighbor in assigned:
                    votes[assigned[neighbor][0]] += weight
            if votes:
                frontier[cell] = (
                    min((-round(weight, 9), label) for label, weight in votes.items())[
                        1
                    ],
                    hop,
                )
        if not frontier:
            break
        assigned |= frontier
    return sorted((cell, *assigned.get(cell, (None, None))) for cell in labels)


class Objective:
    """Modularity or constant Potts model (CPM) objective for a graph."""

    def __init__(self, edges, resolution=1.0, potts=False):
        self.edges = [edge for edge in edges if edge[2] > 0]
        self.adjacent = adjacency(self.edges)
        self.total = sum(weight for *_, weight in self.edges)
        self.potts = potts
        self.masses = {
            node: 1 if potts else sum(neighbors.values())
            for node, neighbors in self.adjacent.items()
        }
        self.scale = resolution if potts else resolution / (2 * self.total)

    def _label_masses(self, labels, masses):
        sums = Counter()
        for node, mass in masses.items():
            sums[labels[node]] += mass
        return sums

    def quality(self, labels):
        internal_weight = sum(
            weight for src, dst, weight in self.edges if labels[src] == labels[dst]
        )
        pairs = sum(
            mass * (mass - self.potts) / 2
            for mass in self._label_masses(labels, self.masses).values()
        )
        return (internal_weight - self.scale * pairs) / (
            1 if self.potts else self.total
        )

    def best_merge(self, labels):
        """Return the largest gain from merging two clusters, as a fraction of the total edge weight."""
        masses = self._label_masses(labels, self.masses)
        cut_weights = Counter()
        for src, dst, weight in self.edges:
            if labels[src] != labels[dst]:
                cut_weights[frozenset((labels[src], labels[dst]))] += weight
        return (
            max(
                (
                    w - self.scale * masses[a] * masses[b]
                    for (a, b), w in cut_weights.items()
                ),
                default=0,
            )
            / self.total
        )

    def is_connected(self, labels):
        component_ids = components(
            [edge for edge in self.edges if labels[edge[0]] == labels[edge[1]]]
        )
        return len({component_ids.get(node, node) for node in labels}) == len(
            set(labels.values())
        )

    def sequential_leiden(self, n_passes=2):
        rng, result = random.Random(1), {node: node for node in self.adjacent}
        for _ in range(n_passes):
            graph, masses, labels, supernodes = (
                self.adjacent,
                self.masses,
                dict(result),
                {node: node for node in result},
            )
            while True:
                while self._sweep(graph, masses, labels, rng):
                    pass
                refined = {node: node for node in graph}
                self._sweep(graph, masses, refined, rng, within=labels)
                if len(set(refined.values())) == len(graph):
                    break
                coarse_graph = {label: Counter() for label in refined.values()}
                for node, neighbors in graph.items():
                    for neighbor, weight in neighbors.items():
                        if refined[node] != refined[neighbor]:
                            coarse_graph[refined[node]][refined[neighbor]] += weight
                graph, masses = coarse_graph, self._label_masses(refined, masses)
                supernodes = {
                    node: refined[supernode] for node, supernode in supernodes.items()
                }
            result = {node: labels[supernode] for node, supernode in supernodes.items()}
        return result

    def _sweep(self, graph, masses, labels, rng, within=None):
        """Run one local-moving pass. If `within` is set, move only singletons, and only inside those clusters."""
        totals = self._label_masses(labels, masses)
        sizes = Counter(labels[node] for node in graph)
        moved = False
        for node in rng.sample(list(graph), len(graph)):
            if within and sizes[labels[node]] > 1:
                continue
            totals[labels[node]] -= masses[node]
            label_weights = Counter({labels[node]: 1e-9})
            for neighbor, weight in graph[node].items():
                if not within or within[neighbor] == within[node]:
                    label_weights[labels[neighbor]] += weight
            gains = {
                label: w - self.scale * masses[node] * totals[label]
                for label, w in label_weights.items()
            }
            best_label = (
                max(gains, key=gains.get) if max(gains.values()) >= 0 else object()
            )
            moved |= best_label != labels[node]
            sizes.update({best_label: 1})
            sizes.subtract({labels[node]: 1})
            labels[node] = best_label
            totals[best_label] += masses[node]
        return moved


def is_numbered_by_size(labels):
    """Check that clusters are numbered from 0 by descending size, with ties broken by smallest member ID."""
    members = defaultdict(list)
    for cell, label in labels.items():
        members[str(label)].append(cell)
    sorted_labels = sorted(
        members, key=lambda label: (-len(members[label]), min(members[label]))
    )
    return sorted_labels == [str(i) for i in range(len(sorted_labels))]


def kmeans_cost(vectors, n_clusters, seed):
    """Run k-means to convergence with k-means++ initialisation and return the final cost."""
    rng = np.random.default_rng(seed)
    centroids = vectors[[rng.integers(len(vectors))]]
    sq_distances = pairwise_distances(centroids, vectors)[0] ** 2
    while len(centroids) < n_clusters:
        centroids = np.vstack(
            [
                centroids,
                vectors[rng.choice(len(vectors), p=sq_distances / sq_distances.sum())],
            ]
        )
        sq_distances = np.minimum(
            sq_distances, pairwise_distances(centroids[-1:], vectors)[0] ** 2
        )
    cost = math.inf
    while (
        new_cost := (
            (distances := pairwise_distances(centroids, vectors)).min(axis=0) ** 2
        ).sum()
    ) < cost:
        cost, labels = new_cost, distances.argmin(axis=0)
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return cost
