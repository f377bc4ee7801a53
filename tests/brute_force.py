"""Brute-force NumPy reference implementations for validating the segmentation jobs."""

import numpy as np
import pandas as pd

from orderloom.tables import FEATURES


def standardize(customers: pd.DataFrame) -> np.ndarray:
    values = np.nan_to_num(
        customers[list(FEATURES)].to_numpy(float), nan=0, posinf=0, neginf=0
    )
    std = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(std > 0, std, 1)


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.column_stack([np.linalg.norm(points - other, axis=1) for other in others])


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    return ((points - cluster_means(points, labels)[labels]) ** 2).sum()


def run_lloyd(
    points: np.ndarray, centres: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the iteration count, final labels and final centres."""
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centres).argmin(axis=1)
        previous_centres = centres
        centres = cluster_means(points, labels)
        if ((centres - previous_centres) ** 2).sum() <= 1e-4:
            break
    return iteration, labels, centres


def best_error_of_ten_restarts(points: np.ndarray) -> float:
    rng = np.random.default_rng(0)
    initial_centres = (
        rng.choice(np.unique(points, axis=0), 3, replace=False) for _ in range(10)
    )
    return min(
        squared_error(points, run_lloyd(points, centres)[1])
        for centres in initial_centres
    )


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    sizes, scores = np.bincount(labels), []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        intra_dist = distance_sums[label] / max(sizes[label] - 1, 1)
        inter_dist = np.delete(distance_sums / sizes, label).min()
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[label] > 1
            else 0
        )
    return float(np.mean(scores))


def calinski_harabasz(points: np.ndarray, labels: np.ndarray) -> float:
    k = labels.max() + 1
    within_ss = squared_error(points, labels)
    between_ss = ((points - points.mean(axis=0)) ** 2).sum() - within_ss
    return (between_ss / (k - 1)) / (within_ss / (len(points) - k))


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    means = cluster_means(points, labels)
    intra_dists = [
        pairwise_distances(points[labels == i], [mean]).mean()
        for i, mean in enumerate(means)
    ]
    centre_dists = pairwise_distances(means, means) + np.diag([np.inf] * len(means))
    return (np.add.outer(intra_dists, intra_dists) / centre_dists).max(axis=1).mean()


def ward_clusters(centres: np.ndarray, sizes: np.ndarray, k: int) -> set[frozenset]:
    def compute_sse(cluster):
        indices = list(cluster)
        mean = np.average(centres[indices], axis=0, weights=sizes[indices])
        return sizes[indices] @ ((centres[indices] - mean) ** 2).sum(axis=1)

    clusters = {frozenset([i]) for i in range(len(sizes))}
    while len(clusters) > k:
        pairs = ((a, b) for a in clusters for b in clusters if min(a) < min(b))
        a, b = min(
            pairs,
            key=lambda pair: compute_sse(pair[0] | pair[1])
            - sum(map(compute_sse, pair)),
        )
        clusters = clusters - {a, b} | {a | b}
    return clusters
