"""Fit a router on a bounded sample of unit vectors: partition their k-NN graph, then train a partition classifier."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np

from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.vectors import normalise_rows

# Maximum relative deviation of a partition's size from the mean.
_MAX_IMBALANCE = 0.1

_REFINEMENT_SWEEPS = 12
_TRAINING_STEPS = 120
_MATMUL_BATCH_SIZE = 256


@dataclass(frozen=True)
class Router:
    """A softmax classifier over whitened unit vectors."""

    centre: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return (normalise_rows(vectors) - self.centre) @ self.weights + self.biases


@dataclass(frozen=True)
class RouterTree:
    """Hierarchical router. ``below`` maps partitions to subtrees; the rest are leaves, numbered left to right."""

    router: Router
    below: Mapping[int, "RouterTree"] = field(default_factory=dict)

    @property
    def leaves(self) -> int:
        return int(self._first_leaves()[-1])

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily following the most probable partition at each level."""
        predicted = self.router.logits(vectors).argmax(axis=1)
        leaf_ids = self._first_leaves()[predicted]
        for partition in self.below.keys() & set(predicted.tolist()):
            leaf_ids[predicted == partition] += self.below[partition].homes(
                vectors[predicted == partition]
            )
        return leaf_ids

    def likeliest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` leaves for each vector, in descending order of probability."""
        batches = map(
            self._log_chances,
            np.split(
                vectors, range(_MATMUL_BATCH_SIZE, len(vectors), _MATMUL_BATCH_SIZE)
            ),
        )
        return np.vstack(
            [
                np.argsort(-log_probs, axis=1, kind="stable")[:, :k].copy()
                for log_probs in batches
            ]
        )

    def grown(
        self, routers: Mapping[int, Router], leaf_offset: int = 0
    ) -> "RouterTree":
        """Return a new tree in which each leaf whose id is a key of ``routers`` is replaced by that router."""
        children = {}
        for partition, leaf_id in enumerate(
            (leaf_offset + self._first_leaves()[:-1]).tolist()
        ):
            if partition in self.below:
                children[partition] = self.below[partition].grown(routers, leaf_id)
            elif leaf_id in routers:
                children[partition] = RouterTree(routers[leaf_id])
        return RouterTree(self.router, children)

    def _first_leaves(self) -> np.ndarray:
        partitions = range(len(self.router.biases))
        return lengths_to_offsets(
            [
                self.below[partition].leaves if partition in self.below else 1
                for partition in partitions
            ]
        )

    def _log_chances(self, vectors: np.ndarray) -> np.ndarray:
        logits = self.router.logits(vectors)
        log_probs = np.hsplit(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True), logits.shape[1]
        )
        for partition, subtree in self.below.items():
            log_probs[partition] = log_probs[partition] + subtree._log_chances(vectors)
        return np.hstack(log_probs)


def find_nearest_rows(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest points to each query, in no particular order."""
    batches = np.split(
        queries.astype(np.float32),
        range(_MATMUL_BATCH_SIZE, len(queries), _MATMUL_BATCH_SIZE),
    )
    points_t = points.astype(np.float32).T
    return np.vstack(
        [
            np.argpartition(batch @ points_t, -k, axis=1)[:, -k:].copy()
            for batch in batches
        ]
    )


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign points to ``num_partitions`` partitions of nearly equal size while keeping the edge cut small.

    Recursive bisection gives a balanced initial assignment. Balanced label propagation (Ugander and Backstrom, 2013)
    then moves points to the partition with most of their neighbours, highest gain first, subject to the size limits.
    """
    labels = _bisect(points[graph].mean(axis=1), num_partitions)
    edges = np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    src, dst = np.hstack([edges, edges[::-1]])[:, np.tile(edges[0] != edges[1], 2)]
    neighbours = np.split(
        dst[np.argsort(src, kind="stable")],
        np.cumsum(np.bincount(src, minlength=len(graph))),
    )
    sizes = np.bincount(labels, minlength=num_partitions)
    mean_size = len(points) / num_partitions
    min_size = math.floor(mean_size * (1 - _MAX_IMBALANCE))
    max_size = math.ceil(mean_size * (1 + _MAX_IMBALANCE))
    for _ in range(_REFINEMENT_SWEEPS):
        votes = np.bincount(
            src * num_partitions + labels[dst], minlength=len(points) * num_partitions
        ).reshape(-1, num_partitions)
        gains = votes.max(axis=1) - votes[np.arange(len(points)), labels]
        for point in np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains)
        ].tolist():
            current = labels[point]
            point_votes = np.bincount(
                labels[neighbours[point]], minlength=num_partitions
            )
            best = (point_votes * (sizes < max_size)).argmax()
            if (
                point_votes[best] > point_votes[current]
                and sizes[best] < max_size
                and sizes[current] > min_size
            ):
                labels[point], sizes[current], sizes[best] = (
                    best,
                    sizes[current] - 1,
                    sizes[best] + 1,
                )
    return labels


def train_router(
    points: np.ndarray, graph: np.ndarray, labels: np.ndarray, num_partitions: int
) -> Router:
    """Fit a router to the partition distribution of each point's neighbours, using gradient descent with momentum."""
    centre = points.mean(axis=0)
    variances, axes = np.linalg.eigh(
        (points - centre).T @ (points - centre) / len(points)
    )
    whitening = axes / np.sqrt(
        np.maximum(variances, 0) + 1e-3 * variances.max() + 1e-12
    )
    inputs = np.hstack(
        [(points - centre) @ whitening, np.ones((len(points), 1))]
    ).astype(np.float32)
    targets = (
        sum(
            np.eye(num_partitions, dtype=np.float32)[labels[column]]
            for column in graph.T
        )
        / graph.shape[1]
    )
    weights, velocity = np.zeros((2, inputs.shape[1], num_partitions), np.float32)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        velocity = 0.9 * velocity + inputs.T @ (
            targets - exp_logits / exp_logits.sum(axis=1, keepdims=True)
        ) / len(points)
        weights += velocity
    return Router(centre, whitening @ weights[:-1], weights[-1].astype(np.float64))


def _bisect(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Recursively bisect the points on their first principal component into ``num_partitions`` equal partitions."""
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable"
        )
        lower, upper = np.split(
            order, [len(points) * (num_partitions // 2) // num_partitions]
        )
        labels[lower] = _bisect(points[lower], num_partitions // 2)
        labels[upper] = (
            _bisect(points[upper], num_partitions - num_partitions // 2)
            + num_partitions // 2
        )
    return labels
