"""A hierarchical k-means tree (Muja and Lowe, 2009), small enough to broadcast to every task."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Clusters need not be optimal, because the search is calibrated on the fitted tree.
_LLOYD_ITERATIONS = 10


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - 0.5 * (centroids**2).sum(axis=1), axis=1)


def _split_by_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Cluster points by k-means with distinct initial centroids. Equal points share a cluster."""
    _, unique_indices = np.unique(
        points @ rng.normal(size=points.shape[1]), return_index=True
    )
    centroids = points[rng.permutation(unique_indices)[:num_clusters]]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroid(points, centroids)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree numbered depth-first from root 0, so nearby node ids are close in space.

    ``reach`` estimates how far a node's points extend beyond its centroid along any one direction.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching_factor: int, leaf_size: float, seed: int
    ) -> "KMeansTree":
        """Split the points recursively until each leaf holds about ``leaf_size`` of them."""
        rng = np.random.default_rng(seed)
        centroids, radii, children = [], [], []
        stack = [(points, [])]
        while stack:
            members, siblings = stack.pop()
            siblings.append(len(centroids))
            centroids.append(members.mean(axis=0))
            radii.append(
                math.sqrt(2 * math.log(len(members)) * members.var(axis=0).mean())
            )
            children.append([])
            num_clusters = min(branching_factor, round(len(members) / leaf_size))
            if (
                num_clusters > 1
                and len(clusters := _split_by_kmeans(members, num_clusters, rng)) > 1
            ):
                stack += [(cluster, children[-1]) for cluster in clusters]
        return cls(np.stack(centroids), np.array(radii), children)

    @property
    def width(self) -> int:
        """The number of dimensions the tree was fitted on."""
        return self.centres.shape[1]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children[node]):
                nearest = _nearest_centroid(points[rows], self.centres[children])
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the node with the highest estimated inner product."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                scores = (
                    self.centres[children] @ query + query_norm * self.reach[children]
                )
                for entry in zip((-scores).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node
