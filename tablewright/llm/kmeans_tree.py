"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tablewright.llm.vectors import squared_distances

LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Leaves have no children, and nodes with nearby ids are close in the tree."""

    centers: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Recursively split the sample into at most ``branching`` clusters per node, down to ``leaf_size`` points."""
        rng = np.random.default_rng(seed)
        centers = [np.zeros(sample.shape[1])]
        children = [range(0)]
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) <= leaf_size:
                continue
            clusters = _run_kmeans(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            if len(clusters) > 1:
                children[node] = range(len(centers), len(centers) + len(clusters))
                centers += [cluster.mean(axis=0) for cluster in clusters]
                children += [range(0)] * len(clusters)
                stack += zip(children[node], clusters)
        return cls(np.array(centers), children)

    @property
    def width(self) -> int:
        return self.centers.shape[1]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest center at every level."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not (children := self.children[node]):
                leaves[indices] = node
                continue
            labels = squared_distances(points[indices], self.centers[children]).argmin(
                axis=1
            )
            stack += [
                (children[label], indices[labels == label])
                for label in np.unique(labels)
            ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, resuming from the nearest unexplored branch after each leaf."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = np.square(
                    self.centers[children.start : children.stop] - query
                ).sum(axis=1)
                (_, node), *unexplored = sorted(zip(distances.tolist(), children))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def _run_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialization. Duplicate points can result in fewer than k clusters."""
    centers = [points[rng.integers(len(points))]]
    min_sq_distances = np.square(points - centers[0]).sum(axis=1)
    while len(centers) < k and min_sq_distances.any():
        centers.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(points - centers[-1]).sum(axis=1)
        )
    for _ in range(LLOYD_ITERATIONS):
        labels = squared_distances(points, np.array(centers)).argmin(axis=1)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centers = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
