"""Complete- and average-linkage merges that a single task can perform within one spatial partition (box).

Each cluster is summarized by a bounded set of representative points, called its outline.
The module is pickled by value, so executors need NumPy but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTLINE_POINTS = 512
DIRECTIONS = 2048
DISTANCES_PER_BLOCK = 2**16
# With at least this many point-to-point distances between two outlines, a dedicated matrix product is faster.
LARGE_PAIR_THRESHOLD = 512


def find_extreme_points(points: np.ndarray) -> np.ndarray:
    """Return the extreme points along many fixed directions. Maximum distances are attained at extreme points."""
    directions = np.random.default_rng(0).normal(size=(DIRECTIONS, points.shape[1]))
    coords = (points - points[0]).T.copy()
    n_blocks = 1 + DIRECTIONS * len(points) // DISTANCES_PER_BLOCK
    extreme_idx = np.concatenate(
        [
            (block @ coords).argmax(axis=1)
            for block in np.array_split(directions, n_blocks)
        ]
    )
    counts = np.bincount(extreme_idx, minlength=len(points))
    return points[
        np.argsort(-counts, kind="stable")[
            : min(np.count_nonzero(counts), OUTLINE_POINTS)
        ]
    ]


def build_moment_matched_points(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compress to at most OUTLINE_POINTS / 2 weighted points by splitting into groups and matching their moments.

    Each group is replaced by sigma points with the same mean and covariance.
    """
    n_dims = points.shape[1]

    def summarize_group(
        members: np.ndarray,
    ) -> tuple[float, np.ndarray, float, np.ndarray, np.ndarray]:
        group_points = points.take(members, axis=0)
        group_weights = weights[members]
        total_weight = group_weights.sum()
        mean = group_weights @ group_points / total_weight
        centered = group_points - mean
        scatter = (centered.T * group_weights) @ centered
        return scatter.trace(), members, total_weight, mean, scatter

    groups = [summarize_group(np.arange(len(points)))]
    while len(groups) < OUTLINE_POINTS // (4 * n_dims):
        groups.sort(key=lambda group: group[0])
        _, members, _, mean, scatter = groups[-1]
        split_axis = scatter.diagonal().argmax()
        below_mean = points[members, split_axis] < mean[split_axis]
        if np.count_nonzero(below_mean) in (0, len(members)):
            break
        groups[-1:] = summarize_group(members[below_mean]), summarize_group(
            members[~below_mean]
        )
    total_weights, means, scatters = map(
        np.array, zip(*(group[2:] for group in groups), strict=True)
    )
    variances, eigenvectors = np.linalg.eigh(scatters / total_weights[:, None, None])
    offsets = (
        eigenvectors.transpose(0, 2, 1)
        * np.sqrt(n_dims * variances.clip(min=0))[:, :, None]
    )
    sigma_points = means[:, None] + np.concatenate([offsets, -offsets], axis=1)
    return sigma_points.reshape(-1, n_dims), np.repeat(
        total_weights / (2 * n_dims), 2 * n_dims
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _squared_distance_factors(
    points: np.ndarray, sq_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is sq_norms[a] - 2 a.b + sq_norms[b] for each pair of points a and b."""
    left = np.ones((len(points), points.shape[1] + 2))
    right = np.ones((points.shape[1] + 2, len(points)))
    left[:, :-2], left[:, -2] = points, sq_norms
    right[:-2], right[-1] = -2 * points.T, sq_norms
    return left, right


class _BoxClusters:
    """The clusters in one box, ordered by id. ``pairs`` and ``distances`` cache linkage distances.

    With n clusters, the pair a < b has key a * n + b. Its cache entry is invalidated when either cluster is merged.
    """

    def __init__(self, rows: pa.Table, linkage: str) -> None:
        self.complete = linkage == "complete"
        self.count = len(rows)
        self.sizes, self.heights, self.spreads = (
            rows[x].to_numpy().copy() for x in ("size", "height", "spread")
        )
        self.means = (
            np.array(rows["mean"].combine_chunks().flatten())
            .reshape(self.count, -1)
            .copy()
        )
        self.outlines = [
            outline.reshape(-1, self.means.shape[1])
            for outline in rows["outline"].to_numpy()
        ]
        self.lengths = np.array([len(outline) for outline in self.outlines])
        self.weights, self.present = list(rows["weights"].to_numpy()), np.ones(
            self.count, dtype=bool
        )
        self.walls = np.array(
            [[bounds["low"], bounds["high"]] for bounds in rows["box"][0].as_py()]
        )
        self.pairs = np.zeros(0, np.int64)
        self.distances = np.zeros(0)

    def room(self, indices: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each given cluster to any cluster outside the box."""
        boundary_dist = np.abs(self.walls - self.means[indices, :, None]).min(
            axis=(1, 2)
        )
        return (
            np.sqrt(boundary_dist**2 + self.spreads[indices])
            if self.complete
            else boundary_dist
        )

    def large_distance(self, i: int, j: int) -> float:
        """Compute the linkage distance of a single pair using a matrix product."""
        points = (
            np.concatenate([self.outlines[i], self.outlines[j]]) - self.outlines[i][0]
        )
        left, right = _squared_distance_factors(
            points, np.einsum("ij,ij->i", points, points)
        )
        sq_dists = left[: self.lengths[i]] @ right[:, self.lengths[i] :]
        if self.complete:
            return np.sqrt(sq_dists.max())
        distances = np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists)
        return (
            self.weights[i]
            @ distances
            @ self.weights[j]
            / self.sizes[i]
            / self.sizes[j]
        )

    def small_distances(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Compute linkage distances for a batch of pairs from one flat array of point-to-point distances."""

        def gather(arrays: list[np.ndarray], indices: np.ndarray) -> np.ndarray:
            return np.concatenate([arrays[i] for i in indices.tolist()])

        n_rows = self.lengths[src]
        n_cols = self.lengths[dst]
        widths = np.repeat(n_cols, n_rows)
        offsets = np.cumsum(n_rows * n_cols) - n_rows * n_cols
        left = np.repeat(np.arange(len(widths)), widths)
        right = _concat_ranges(np.repeat(np.cumsum(n_cols) - n_cols, n_rows), widths)
        coords = zip(
            gather(self.outlines, src).T, gather(self.outlines, dst).T, strict=True
        )
        sq_dists = sum(
            (src_coord.take(left) - dst_coord.take(right)) ** 2
            for src_coord, dst_coord in coords
        )
        if self.complete:
            return np.sqrt(np.maximum.reduceat(sq_dists, offsets))
        weights = gather(self.weights, src).take(left) * gather(self.weights, dst).take(
            right
        )
        return (
            np.add.reduceat(np.sqrt(sq_dists) * weights, offsets)
            / self.sizes[src]
            / self.sizes[dst]
        )

    def spans(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return each pair's extent along the line through its centroids, a lower bound on its maximum distance."""
        deltas = self.means[src] - self.means[dst]
        centroid_dists = np.linalg.norm(deltas, axis=1)
        directions = deltas / np.where(centroid_dists > 0, centroid_dists, 1)[:, None]
        endpoints = np.concatenate([src, dst])
        outward_dirs = np.concatenate([directions, -directions])
        order = np.argsort(endpoints)
        extents = np.empty(len(endpoints))
        for group in np.split(order, np.flatnonzero(np.diff(endpoints[order])) + 1):
            i = endpoints[group[0]]
            extents[group] = (
                outward_dirs[group] @ (self.outlines[i] - self.means[i]).T
            ).max(axis=1)
        return centroid_dists + extents.reshape(2, -1).sum(axis=0)

    def measure(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Compute and cache linkage distances for the given pairs, skipping those already cached."""
        pairs = np.sort(np.minimum(src, dst) * self.count + np.maximum(src, dst))
        pairs = np.setdiff1d(
            pairs[np.diff(pairs, prepend=-1) > 0], self.pairs, assume_unique=True
        )
        src, dst = np.divmod(pairs, self.count)
        distances = np.empty(len(pairs))
        costs = self.lengths[src] * self.lengths[dst]
        small_idx = np.flatnonzero(costs < LARGE_PAIR_THRESHOLD)
        is_large = costs >= LARGE_PAIR_THRESHOLD
        distances[is_large] = list(
            map(self.large_distance, src[is_large].tolist(), dst[is_large].tolist())
        )
        for batch in (
            np.array_split(small_idx, 1 + costs[small_idx].sum() // DISTANCES_PER_BLOCK)
            if len(small_idx)
            else ()
        ):
            distances[batch] = self.small_distances(src[batch], dst[batch])
        self.pairs, self.distances = np.append(self.pairs, pairs), np.append(
            self.distances, distances
        )

    def nearest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each cluster's nearest neighbour and distance among cached pairs, breaking ties by smallest id."""
        endpoints = np.divmod(self.pairs, self.count)
        src = np.concatenate(endpoints)
        dst = np.concatenate(endpoints[::-1])
        distances = np.tile(self.distances, 2)
        nearest = np.full(self.count, self.count - 1)
        min_distances = np.full(self.count, np.inf)
        np.minimum.at(min_distances, src, distances)
        is_min = distances == min_distances[src]
        np.minimum.at(nearest, src[is_min], dst[is_min])
        return nearest, min_distances

    def search(self, indices: np.ndarray) -> None:
        """Cache distances from the given clusters to all nearest-neighbour candidates within the ``room`` bound.

        The candidate with the smallest lower bound is evaluated first. Its distance then prunes most of the others.
        """
        active = np.flatnonzero(self.present)
        means = self.means[active] - np.median(self.means[active], axis=0)
        # Shrink the squared norms and widen the search radius slightly so rounding error cannot prune a candidate.
        sq_norms = (means**2).sum(axis=1) * (1 - 1e-14) + (
            self.spreads[active] if self.complete else 0
        )
        left, right = _squared_distance_factors(means, sq_norms)
        positions = np.searchsorted(active, indices)
        block_size = max(DISTANCES_PER_BLOCK // len(active), 8)

        def iter_squared_bounds() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for block in np.split(
                positions, range(block_size, len(positions), block_size)
            ):
                bounds = left[block] @ right
                bounds[np.arange(len(block)), block] = np.inf
                yield active[block], bounds

        self.measure(
            indices,
            active[
                np.concatenate(
                    [bounds.argmin(axis=1) for _, bounds in iter_squared_bounds()]
                )
            ],
        )
        radius, candidates = self.nearest()[1], []
        radius[indices] = np.minimum(radius[indices], self.room(indices)) * (1 + 1e-9)
        for block, bounds in iter_squared_bounds():
            src, dst = np.divmod(
                np.flatnonzero(bounds <= radius[block, None] ** 2), len(active)
            )
            candidates.append([block[src], active[dst]])
        src, dst = np.concatenate(candidates, axis=1)
        is_near = np.ones(len(src), dtype=bool)
        is_large = self.lengths[src] * self.lengths[dst] >= LARGE_PAIR_THRESHOLD
        if self.complete and is_large.any():
            is_near[is_large] = (
                self.spans(src[is_large], dst[is_large]) <= radius[src[is_large]]
            )
        self.measure(src[is_near], dst[is_near])

    def merge(
        self, targets: np.ndarray, sources: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Merge each source cluster into its target and return a mask of the clusters involved.

        Pairs must be disjoint. Each source keeps its size and records the merge height.
        """
        sizes = self.sizes[targets] + self.sizes[sources]
        deltas = self.means[sources] - self.means[targets]
        w_target = self.sizes[targets] / sizes
        w_source = self.sizes[sources] / sizes
        self.spreads[targets] = (
            w_target * self.spreads[targets]
            + w_source * self.spreads[sources]
            + w_target * w_source * (deltas**2).sum(axis=1)
        )
        self.means[targets] += w_source[:, None] * deltas
        self.heights[targets] = self.heights[sources] = np.max(
            [distances, self.heights[targets], self.heights[sources]], axis=0
        )
        self.sizes[targets], self.present[sources] = sizes, False
        for target, source in zip(targets.tolist(), sources.tolist(), strict=True):
            outline = np.concatenate([self.outlines[target], self.outlines[source]])
            weights = np.concatenate([self.weights[target], self.weights[source]])
            if len(outline) > OUTLINE_POINTS and self.complete:
                outline = find_extreme_points(outline)
                weights = weights[:0]
            elif len(outline) > OUTLINE_POINTS:
                outline, weights = build_moment_matched_points(outline, weights)
            self.outlines[target], self.weights[target], self.lengths[target] = (
                outline,
                weights,
                len(outline),
            )
            self.outlines[source] = self.weights[source] = np.zeros(0)
        is_merged = np.zeros(self.count, dtype=bool)
        is_merged[targets] = is_merged[sources] = True
        is_valid = ~(
            is_merged[self.pairs // self.count] | is_merged[self.pairs % self.count]
        )
        self.pairs, self.distances = self.pairs[is_valid], self.distances[is_valid]
        return is_merged


def merge_within_box(rows: pa.Table, linkage: str) -> pa.Table:
    """Apply all safe merges within a box. Absorbed clusters record their merge target and its size before the merge.

    Each iteration merges all mutual nearest neighbours, unless either cluster could have a closer one outside the box.
    Merging never reduces distances, so only new clusters and those whose nearest neighbour merged are searched again.
    """
    rows = rows.sort_by("id")
    box = _BoxClusters(rows, linkage)
    pending = np.arange(len(rows))
    partners = np.zeros(len(rows), np.int64)
    partner_sizes = np.zeros(len(rows), np.int64)
    while len(pending) and np.count_nonzero(box.present) > 1:
        box.search(pending)
        nearest, distances = box.nearest()
        candidates = np.flatnonzero(np.isfinite(distances))
        targets = candidates[
            (candidates < nearest[candidates])
            & (nearest[nearest[candidates]] == candidates)
        ]
        targets = targets[
            distances[targets]
            <= np.minimum(box.room(targets), box.room(nearest[targets]))
        ]
        sources = nearest[targets]
        partners[sources], partner_sizes[sources] = targets, box.sizes[targets]
        is_merged = box.merge(targets, sources, distances[targets])
        pending = candidates[is_merged[nearest[candidates]] & box.present[candidates]]

    float_list_type = pa.list_(pa.float64())
    is_active = box.present
    return pa.table(
        {
            "id": rows["id"],
            "size": box.sizes,
            "height": box.heights,
            "mean": pa.array(box.means.tolist(), float_list_type),
            "spread": box.spreads,
            "outline": pa.array(
                [outline.ravel() for outline in box.outlines], float_list_type
            ),
            "weights": pa.array(box.weights, float_list_type),
            "merged_into": pa.array(rows["id"].to_numpy()[partners], mask=is_active),
            "partner_size": pa.array(partner_sizes, mask=is_active),
        }
    )
