"""Brute-force reference implementations of the statistics, used to verify the Spark results."""

from collections import Counter
from itertools import combinations

import numpy as np


def distances(points, others=None):
    others = points if others is None else others
    return np.sqrt(
        sum(
            np.subtract.outer(a, b) ** 2
            for a, b in zip(points.T, others.T, strict=True)
        )
    )


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_ss(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def nearest_centroid_accuracy(points, labels):
    return (
        np.unique(labels)[
            distances(points, cluster_means(points, labels)).argmin(axis=1)
        ]
        == labels
    ).mean()


def lloyd_kmeans(points, k, rng):
    centers = points[rng.choice(len(points), k, replace=False)]
    labels = None
    for _ in range(100):
        prev_labels = labels
        labels = distances(points, centers).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        centers = cluster_means(points, labels)
    return labels


def best_kmeans(points, k, starts=20, seed=0):
    rng = np.random.default_rng(seed)
    return min(
        (lloyd_kmeans(points, k, rng) for _ in range(starts)),
        key=lambda labels: within_ss(points, labels),
    )


def lowest_within_ss(points, k, starts=20):
    return within_ss(points, best_kmeans(points, k, starts))


def cluster_distance_sums(points, labels):
    """Return each point's total distance to the members of each cluster, and the cluster membership mask."""
    membership = (labels[:, None] == np.unique(labels)).astype(float)
    blocks = np.array_split(points, 1 + len(points) // 200)
    return np.vstack(
        [distances(block, points) @ membership for block in blocks]
    ), membership.astype(bool)


def silhouette(points, labels):
    """Return each point's mean intra-cluster distance, mean nearest-cluster distance and silhouette width."""
    distance_sums, membership = cluster_distance_sums(points, labels)
    sizes = membership.sum(axis=0)
    n_peers = membership @ sizes - 1
    intra = distance_sums[membership] / np.maximum(n_peers, 1)
    nearest = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return (
        intra,
        nearest,
        np.where(n_peers > 0, (nearest - intra) / np.maximum(intra, nearest), 0),
    )


def dispersion(points, labels):
    return sum(
        distances(points[labels == label]).sum() / (4 * (labels == label).sum())
        for label in np.unique(labels)
    )


def adjusted_rand(a, b):
    def count_pairs(*labellings):
        return sum(
            n * (n - 1) // 2 for n in Counter(zip(*labellings, strict=True)).values()
        )

    expected_index = count_pairs(a) * count_pairs(b) / (len(a) * (len(a) - 1) // 2)
    return (count_pairs(a, b) - expected_index) / (
        (count_pairs(a) + count_pairs(b)) / 2 - expected_index
    )


def agglomerate(points, linkage):
    """Return every merge as (smaller size, larger size, height), paired with the clusters remaining after it."""
    dist = distances(points)

    def sum_of_squares(members):
        return points[members].var(axis=0).sum() * len(members)

    def merge_height(pair):
        left, right = map(list, pair)
        if linkage == "ward":
            return np.sqrt(
                2
                * max(
                    sum_of_squares(left + right)
                    - sum_of_squares(left)
                    - sum_of_squares(right),
                    0,
                )
            )
        cross_dist = dist[np.ix_(left, right)]
        return cross_dist.max() if linkage == "complete" else cross_dist.mean()

    clusters, heights, steps = [(i,) for i in range(len(points))], {}, []
    while len(clusters) > 1:
        heights = {
            pair: heights[pair] if pair in heights else merge_height(pair)
            for pair in combinations(clusters, 2)
        }
        closest = min(heights, key=heights.get)
        clusters = [cluster for cluster in clusters if cluster not in closest] + [
            closest[0] + closest[1]
        ]
        steps.append(((*sorted(map(len, closest)), heights[closest]), clusters))
    return steps


def full_hierarchical_clustering(points, linkage):
    """Return the last nine merges as (smaller size, larger size, height), and the labels of a three-cluster cut.

    Clusters are numbered in order of their first member. Uses the nearest-neighbour chain algorithm on the full
    distance matrix, with Lance-Williams updates.
    """
    dist = np.empty((len(points), len(points)))
    for block in np.array_split(np.arange(len(points)), 1 + len(points) // 20):
        dist[block] = distances(points[block], points) ** (
            2 if linkage == "ward" else 1
        )
    np.fill_diagonal(dist, np.inf)
    sizes = np.ones(len(points))
    merged_mask = np.zeros(len(points))
    chain = []
    merges = []
    while len(merges) < len(points) - 1:
        chain = chain or [0]
        nearest = (dist[chain[-1]] + merged_mask).argmin()
        if len(chain) == 1 or dist[chain[-1], nearest] < dist[chain[-1], chain[-2]]:
            chain.append(nearest)
            continue
        i, j = sorted([chain.pop(), chain.pop()])
        n_i, n_j, d_ij = sizes[i], sizes[j], dist[i, j]
        merges.append(
            (np.sqrt(d_ij) if linkage == "ward" else d_ij, i, j, *sorted([n_i, n_j]))
        )
        if linkage == "ward":
            new_dist = (
                (n_i + sizes) * dist[i] + (n_j + sizes) * dist[j] - sizes * d_ij
            ) / (n_i + n_j + sizes)
        elif linkage == "average":
            new_dist = (n_i * dist[i] + n_j * dist[j]) / (n_i + n_j)
        else:
            new_dist = np.maximum(dist[i], dist[j])
        sizes[i], merged_mask[j], dist[i] = n_i + n_j, np.inf, new_dist
        dist[merged_mask == 0, i] = new_dist[merged_mask == 0]
    merges.sort(reverse=True)
    labels = np.arange(len(points))
    for _, i, j, _, _ in sorted(merges[2:], key=lambda merge: merge[2]):
        labels[j] = labels[i]
    return [(*counts, height) for height, _, _, *counts in merges[:9]], np.unique(
        labels, return_inverse=True
    )[1] + 1


def principal_components(matrix, center=True, scale=True):
    """Return the PCA standard deviations, rotation matrix and scores, computed by singular value decomposition."""
    centered = matrix - matrix.mean(axis=0) if center else matrix
    scaled = (
        centered / np.sqrt((centered**2).sum(axis=0) / (len(matrix) - 1))
        if scale
        else centered
    )
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    rotation = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    ).T
    return singular_values / np.sqrt(len(matrix) - 1), rotation, scaled @ rotation


def retained_pca_scores(matrix):
    std_devs, _, scores = principal_components(matrix)
    cumulative_variance_ratio = np.cumsum(std_devs**2) / (std_devs**2).sum()
    return scores[:, : max(3, (cumulative_variance_ratio < 0.8).sum() + 1)]


def local_quadratic_trend(days, revenue):
    trend = []
    for day, observed in zip(days, revenue, strict=True):
        dist = np.abs(days - day)
        bandwidth = np.sort(dist)[max(len(days) // 5, 1) - 1]
        in_window = dist < bandwidth
        if in_window.sum() <= 3:
            trend.append(observed)
        else:
            weights = (1 - (dist[in_window] / bandwidth) ** 3) ** 3
            trend.append(
                np.polyfit(
                    days[in_window] - day, revenue[in_window], 2, w=np.sqrt(weights)
                )[-1]
            )
    return np.array(trend)


def tree_accuracy(matrix, labels, depth=4, min_leaf=50, complexity=0.01):
    """Return the training accuracy of a pruned, greedy Gini decision tree that evaluates every split threshold."""
    one_hot = (labels[:, None] == np.unique(labels)).astype(float)

    def count_errors(rows):
        return len(rows) - one_hot[rows].sum(axis=0).max()

    def grow_tree(rows, depth):
        best_purity, best_split = -np.inf, None
        for feature in matrix.T if depth else []:
            sorted_rows = rows[np.argsort(feature[rows])]
            cumsum = one_hot[sorted_rows].cumsum(axis=0)
            for size in range(min_leaf, len(rows) - min_leaf + 1):
                purity = sum(
                    (side**2).sum() / side.sum()
                    for side in (cumsum[size - 1], cumsum[-1] - cumsum[size - 1])
                )
                if (
                    feature[sorted_rows[size - 1]] < feature[sorted_rows[size]]
                    and purity > best_purity
                ):
                    best_purity, best_split = purity, (
                        sorted_rows[:size],
                        sorted_rows[size:],
                    )
        if best_split is None:
            return count_errors(rows), 0
        errs, splits = np.sum(
            [grow_tree(side, depth - 1) for side in best_split], axis=0
        )
        return (
            (errs, splits + 1)
            if count_errors(rows) - errs >= min_gain * (splits + 1)
            else (count_errors(rows), 0)
        )

    all_rows = np.arange(len(labels))
    min_gain = complexity * count_errors(all_rows)
    return 1 - grow_tree(all_rows, depth)[0] / len(labels)
