"""NumPy kernels that Spark tasks apply to a single Arrow batch or a bounded-size summary.

The module is pickled by value, so executors need NumPy but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTANCES_PER_BLOCK = 2**17
DISTANCES_PER_STEP = 2**16
CENTER_CANDIDATES = 3
XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a matrix with one row per point."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def select_rows(points: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Select rows by mask, preserving the column-major layout that suits the other kernels' access pattern."""
    return points.T.take(np.flatnonzero(mask), axis=1).T


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre (zero-based) and squared distance. Bit-identical to the SQL version."""
    center_ids = np.arange(len(centers), dtype=np.min_scalar_type(len(centers)))
    labels = np.zeros(len(points), center_ids.dtype)
    min_sq_dist = np.full(len(points), np.inf)
    sq_dist = np.empty(len(points))
    term = np.empty(len(points))
    for label, center in zip(center_ids, centers, strict=True):
        np.square(np.subtract(points[:, 0], center[0], out=sq_dist), out=sq_dist)
        for axis in range(1, len(center)):
            sq_dist += np.square(
                np.subtract(points[:, axis], center[axis], out=term), out=term
            )
        np.maximum(labels, (sq_dist < min_sq_dist) * label, out=labels)
        np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
    return labels.astype(np.intp), min_sq_dist


def sum_by_label(
    labels: np.ndarray, k: int, columns: Iterable[np.ndarray]
) -> np.ndarray:
    """Sum each column grouped by label, returning a matrix with one row per label."""
    return np.array(
        [np.bincount(labels, column, k) for column in columns], dtype=float
    ).T


def is_drawn(ids: np.ndarray, resample: int, seed: int, chance: float) -> np.ndarray:
    """Return a mask of the ids in a resample. Membership comes from a SplitMix64 hash, so it need not be stored."""
    hashes = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes += np.random.SeedSequence([seed, resample]).generate_state(1, np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    return hashes < np.uint64(chance * 2**64)


def hash_to_unit_interval(ids: np.ndarray, seeds: Iterable[int]) -> np.ndarray:
    """Hash ids to [0, 1) using the top 53 bits of XXH64. Returns one row per id and one column per seed."""
    prime1, prime2, prime3, prime4, prime5 = XXH64_PRIMES

    def rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
        return words << bits | words >> 64 - bits

    lanes = rotate_left(ids.astype(np.uint64) * prime2, 31) * prime1
    uniforms = []
    for seed in seeds:
        hashes = rotate_left(lanes ^ (seed + prime5 + 8) % 2**64, 27) * prime1 + prime4
        for shift, factor in ((33, prime2), (29, prime3)):
            hashes ^= hashes >> shift
            hashes *= factor
        hashes ^= hashes >> 32
        uniforms.append((hashes >> 11).view(np.int64) * 2.0**-53)
    return np.array(uniforms).T


def weighted_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    max_iterations: int,
    rng: np.random.Generator,
    n_init: int = 1,
    tolerance: float = 0.0,
) -> np.ndarray:
    """Fit weighted k-means and return the centres of the best of ``n_init`` runs.

    Each run uses k-means++ initialization (Arthur and Vassilvitskii 2007) and converges once an iteration reassigns at
    most a ``tolerance`` fraction of the points. Costs are compared in single precision and centres are sorted, so
    floating-point error affects neither the selected run nor its cluster numbering.
    """
    # Expanded squared distances lose precision far from the origin, so centre the points on their median.
    origin = np.median(points, axis=0)
    coords = np.ascontiguousarray((points - origin).T)

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return sum(
            (coord - centers[..., axis, None]) ** 2 for axis, coord in enumerate(coords)
        )

    def init_centers(centers: np.ndarray) -> None:
        """Initialize in place with greedy k-means++: sample candidates for each centre and keep the lowest-cost one."""
        min_sq_dists = np.full((1, 1), np.inf)
        sampling_weights = weights[None]
        run_idx = np.arange(len(centers))
        for label in range(k):
            cum_weights = np.cumsum(sampling_weights, axis=1)[:, None]
            draws = 1 - rng.random((len(centers), CENTER_CANDIDATES if label else 1, 1))
            candidates = coords.T[
                (cum_weights < draws * cum_weights[..., -1:]).argmin(axis=2)
            ]
            candidate_sq_dists = np.minimum(
                min_sq_dists[:, None], squared_distances(candidates)
            )
            best = np.float32(candidate_sq_dists @ weights).argmin(axis=1)
            centers[:, label], min_sq_dists = (
                candidates[run_idx, best],
                candidate_sq_dists[run_idx, best],
            )
            sampling_weights = weights * min_sq_dists

    centers = np.empty((n_init, k, len(coords)))
    costs = []
    for batch in np.array_split(
        centers, min(1 + n_init * k * len(points) // DISTANCES_PER_STEP, n_init)
    ):
        init_centers(batch)
        _run_lloyd_iterations(
            coords, weights, batch, max_iterations, tolerance * len(points)
        )
        costs.extend(squared_distances(batch).min(axis=1) @ weights)
    return np.array(sorted((centers[np.float32(costs).argmin()] + origin).tolist()))


def _run_lloyd_iterations(
    coords: np.ndarray,
    weights: np.ndarray,
    center_sets: np.ndarray,
    max_iterations: int,
    max_reassigned: float,
) -> None:
    """Run Lloyd's algorithm in place on each set of centres until at most ``max_reassigned`` points change cluster."""
    augmented = np.vstack([coords, np.ones(len(weights))])
    weighted, active_runs, membership = (
        (augmented * weights).T,
        np.arange(len(center_sets)),
        False,
    )
    for _ in range(max_iterations):
        # A point's squared norm is the same for every centre, so it is omitted from the comparison. On an exact
        # tie the point contributes to both centres; the later full-table passes correct this.
        centers = center_sets[active_runs]
        partial_dists = (
            np.concatenate(
                [-2 * centers, (centers**2).sum(axis=2, keepdims=True)], axis=2
            )
            @ augmented
        )
        prev_membership, membership = membership, partial_dists == partial_dists.min(
            axis=1, keepdims=True
        )
        unconverged = np.array(
            [
                np.count_nonzero(moved) > max_reassigned
                for moved in membership > prev_membership
            ]
        )
        sums = membership.astype(float) @ weighted
        center_sets[active_runs] = np.divide(
            sums[..., :-1], sums[..., -1:], out=centers, where=sums[..., -1:] > 0
        )
        active_runs, membership = active_runs[unconverged], membership[unconverged]
        if not len(active_runs):
            break


def spread_correction(spreads: np.ndarray, n_dims: int) -> np.ndarray:
    """Return the term that a cell's mean squared radius adds to the square of its members' mean distance to a point.

    Only spread perpendicular to the direction of the point increases the mean distance; parallel spread averages out.
    """
    return spreads * (1 - 1 / n_dims)


def sum_distances(
    points: np.ndarray,
    point_spreads: np.ndarray,
    cells: np.ndarray,
    cell_spreads: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Estimate each point's total Euclidean distance to all cell members. Exact when the spreads are zero."""
    origin = np.median(cells, axis=0)
    n_dims = cells.shape[1]
    points, cells = points - origin, cells - origin
    # One matrix product computes every |point|^2 - 2 point.cell + |cell|^2, plus both spread corrections.
    left = np.column_stack(
        [
            points,
            (points**2).sum(axis=1) + spread_correction(point_spreads, n_dims),
            np.ones(len(points)),
        ]
    )
    right = np.vstack(
        [
            -2 * cells.T,
            np.ones(len(cells)),
            (cells**2).sum(axis=1) + spread_correction(cell_spreads, n_dims),
        ]
    )
    totals = np.empty(len(points))
    block_size = max(1, DISTANCES_PER_BLOCK // len(cells))
    for start in range(0, len(points), block_size):
        sq_dists = left[start : start + block_size] @ right
        totals[start : start + block_size] = (
            np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists) @ sizes
        )
    return totals


def compute_ward_merges(cells: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the Ward linkage of weighted cells with the nearest-neighbour chain algorithm.

    Returns one row per merge, sorted by ascending height: a cell index from each cluster, both sizes and the height.
    """
    sizes = sizes.astype(float)
    sq_dists = (
        2
        * sum(np.subtract.outer(coord, coord) ** 2 for coord in cells.T)
        / np.add.outer(1 / sizes, 1 / sizes)
    )
    np.fill_diagonal(sq_dists, np.inf)

    # Extend the chain until it reaches a pair of mutual nearest neighbours, which is always safe to merge.
    merges = []
    chain = []
    inactive_penalty = np.zeros(len(cells))
    while len(merges) < len(cells) - 1:
        chain = chain or [int(inactive_penalty.argmin())]
        i = chain[-1]
        j = int((sq_dists[i] + inactive_penalty).argmin())
        if len(chain) < 2 or sq_dists[i, j] < sq_dists[i, chain[-2]]:
            chain.append(j)
            continue
        i, j = chain.pop(), chain.pop()
        sq_dist = sq_dists[i, j]
        n_i = sizes[i]
        n_j = sizes[j]
        merges.append((i, j, n_i, n_j, np.sqrt(sq_dist)))
        # Lance-Williams update of the distances from the merged cluster to all other clusters.
        updated = (
            (n_i + sizes) * sq_dists[i] + (n_j + sizes) * sq_dists[j] - sizes * sq_dist
        ) / (n_i + n_j + sizes)
        sq_dists[i] = sq_dists[:, i] = updated
        sizes[i], inactive_penalty[j] = n_i + n_j, np.inf
    return np.array(sorted(merges, key=lambda merge: merge[-1])).reshape(-1, 5)


def cut_tree(merges: np.ndarray, k: int) -> np.ndarray:
    """Cut the dendrogram into ``k`` clusters and return each cell's zero-based label."""
    labels = np.arange(len(merges) + 1)
    for i, j in merges[: max(0, len(labels) - k), :2].astype(int):
        labels[labels == labels[j]] = labels[i]
    return np.unique(labels, return_inverse=True)[1]
