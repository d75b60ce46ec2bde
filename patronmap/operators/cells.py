"""Adaptive grid that summarises any number of points in a bounded number of weighted cells.

Ward linkage, silhouette scores and k-means restarts are too expensive to run on individual points, so they run
on cells instead: small bounding boxes, each with the count, mean and spread of the points inside it. There is no
sampling, so every customer contributes, even those in rare segments. If there are no more points than cells,
each distinct point gets its own cell and the results are exact.

The grid is refined iteratively. Each pass runs one Spark aggregation to compute statistics for the current cells.
Cells that are too coarse for their weight are then split by a finer grid, so neither outliers nor dense regions
degrade the resolution. The splits are independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.errors import DataError
from patronmap.functions.kernels import to_matrix
from patronmap.small_tables import create_small_table
from patronmap.sources.schemas import CUSTOMER_KEY

# Exponents for the objective to minimise: the sum over all points of their cell's radius raised to this power.
MEAN_DISTANCE_POWER = 1
SUM_OF_SQUARES_POWER = 2

MAX_GROUPS = 702
MAX_PASSES = 24
# A cell is too coarse if its optimal share of the budget is at least COARSE_BUDGET_DIVISOR cells.
# Each pass uses BUDGET_FRACTION_PER_PASS of the remaining cell budget.
COARSE_BUDGET_DIVISOR = 8
BUDGET_FRACTION_PER_PASS = 0.75


@dataclass(frozen=True, eq=False)
class CellSummary:
    """Per-cell statistics stored as parallel arrays. Spread is the mean squared distance from the cell's mean.

    Cells are sorted by their minimum customer id, so floating-point noise in the points cannot affect the order.
    """

    columns: tuple[str, ...]
    group_column: str | None
    grids: tuple[DataFrame, ...]
    ids: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    first_keys: np.ndarray
    means: np.ndarray
    spreads: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def points(self) -> int:
        return int(self.sizes.sum())

    @property
    def exact(self) -> bool:
        """Whether every cell contains only one distinct point."""
        return bool((self.lows == self.highs).all())

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the column ``cell`` to the points that were summarised."""
        return _assign_cells(points, self.columns, self.group_column, self.grids)


def summarise_points(
    points: DataFrame,
    columns: Sequence[str],
    max_cells: int,
    power: int = SUM_OF_SQUARES_POWER,
    group_column: str | None = None,
) -> CellSummary:
    """Summarise the points in at most ``max_cells`` cells, per value of ``group_column`` if one is given."""
    cells = _aggregate_cells(points, tuple(columns), group_column, (), MAX_GROUPS)
    limit = len(cells) * max_cells
    grid_fields = [
        f"_{prefix}_{name} double" for prefix in ("low", "width") for name in columns
    ]
    while True:
        splits = [
            split
            for group in dict.fromkeys(cells.groups)
            for split in _plan_cell_splits(
                cells, cells.groups == group, max_cells, power
            )
        ]
        if not splits:
            return cells
        if len(cells.grids) == MAX_PASSES:
            raise DataError(
                f"The points span too many scales to be summarised in {MAX_PASSES} passes"
            )
        grid = create_small_table(
            points.sparkSession, splits, f"cell bigint, {', '.join(grid_fields)}"
        )
        cells = _aggregate_cells(
            points, cells.columns, group_column, (*cells.grids, grid), limit
        )


def cell_statistics(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for a group's size, spread and per-column means, which keep the column names."""
    spread = sum((F.var_pop(name) for name in columns), F.lit(0.0))
    return [
        F.count("*").alias("size"),
        spread.alias("spread"),
        *(F.avg(name).alias(name) for name in columns),
    ]


def _assign_cells(
    points: DataFrame,
    columns: Sequence[str],
    group_column: str | None,
    grids: Sequence[DataFrame],
) -> DataFrame:
    # On an axis with bin width 0, each distinct value gets its own bin.
    bin_exprs = ", ".join(
        f"if(_width_{x} > 0, floor(({x} - _low_{x}) / _width_{x}), {x})"
        for x in columns
    )
    refined_cell = F.expr(
        f"if(_low_{columns[0]} IS NULL, cell, xxhash64(cell, {bin_exprs})) AS cell"
    )
    assigned_df = points.withColumn("cell", F.xxhash64(group_column or F.lit(0)))
    for grid in grids:
        assigned_df = assigned_df.join(F.broadcast(grid), "cell", "left").select(
            *points.columns, refined_cell
        )
    return assigned_df


def _aggregate_cells(
    points: DataFrame,
    columns: tuple[str, ...],
    group_column: str | None,
    grids: tuple[DataFrame, ...],
    limit: int,
) -> CellSummary:
    stats_df = (
        _assign_cells(points, columns, group_column, grids)
        .groupBy(
            "cell", (F.col(group_column) if group_column else F.lit(0)).alias("group")
        )
        .agg(
            F.min(CUSTOMER_KEY).alias("first_key"),
            *cell_statistics(columns),
            *(
                F.expr(f"{agg_func}(`{name}`) as `{agg_func}_{name}`")
                for agg_func in ("min", "max")
                for name in columns
            ),
        )
    )
    table = (
        stats_df.limit(limit + 1)
        .toArrow()
        .sort_by([("first_key", "ascending"), ("cell", "ascending")])
    )
    if table.num_rows > limit:
        raise DataError(f"The points fall into more than {limit:,} groups")
    means, lows, highs = (
        to_matrix(table[prefix + name] for name in columns)
        for prefix in ("", "min_", "max_")
    )
    if not np.isfinite(means).all():
        raise DataError(f"Points need finite values in {', '.join(columns)}")
    return CellSummary(
        columns=columns,
        group_column=group_column,
        grids=grids,
        ids=table["cell"].to_numpy(),
        groups=table["group"].to_numpy(),
        sizes=table["size"].to_numpy().astype(float),
        first_keys=table["first_key"].to_numpy(),
        means=means.clip(lows, highs),
        spreads=table["spread"].to_numpy(),
        lows=lows,
        highs=highs,
    )


def _plan_cell_splits(
    cells: CellSummary, group_mask: np.ndarray, max_cells: int, power: int
) -> list[tuple]:
    """Return the cell id, grid origin and per-axis bin widths for each cell in ``group_mask`` that should be split."""
    splittable = group_mask & (cells.highs > cells.lows).any(axis=1)
    sizes = cells.sizes[splittable]
    extents = (cells.highs - cells.lows)[splittable]
    remaining_budget = max_cells - group_mask.sum()
    if sizes.sum() - len(sizes) <= remaining_budget:
        bins_per_axis = np.full(extents.shape, np.inf)
    else:
        # Bin counts per axis in these proportions minimise the sum of size * radius ** power.
        diameters = np.linalg.norm(extents, axis=1)
        dimensions = extents.shape[1]
        radii = np.sqrt(cells.spreads[splittable])
        resolution = sizes ** (1 / (dimensions + power)) * radii ** (
            power / (dimensions + power)
        )
        resolution /= resolution.max()
        if (len(sizes) + remaining_budget) / (
            resolution**dimensions
        ).sum() < COARSE_BUDGET_DIVISOR:
            return []
        bins_per_axis = _finest_grid_within_budget(
            extents * (resolution / diameters)[:, None],
            sizes,
            len(sizes) + remaining_budget * BUDGET_FRACTION_PER_PASS,
        )
    subcell_counts = bins_per_axis.prod(axis=1)
    # A cell with at least as many subcells as points is split into its distinct points (width 0).
    # The small margin keeps maximum values inside the grid.
    widths = np.where(
        (subcell_counts >= sizes)[:, None], 0.0, extents / bins_per_axis * (1 + 1e-9)
    )
    ids = cells.ids[splittable][subcell_counts > 1]
    grids = np.hstack([cells.lows[splittable], widths])[subcell_counts > 1]
    return [
        (cell_id, *grid)
        for cell_id, grid in zip(ids.tolist(), grids.tolist(), strict=True)
    ]


def _finest_grid_within_budget(
    proportions: np.ndarray, sizes: np.ndarray, budget: float
) -> np.ndarray:
    """Binary search for bin counts per cell and axis, in the given proportions, that yield at most ``budget`` cells."""

    def get_bin_counts(factor: float) -> np.ndarray:
        return np.maximum(1, np.rint(factor * proportions))

    lower_bound, upper_bound = 1.0, float(budget)
    for _ in range(30):
        factor = np.sqrt(lower_bound * upper_bound)
        if np.minimum(get_bin_counts(factor).prod(axis=1), sizes).sum() <= budget:
            lower_bound = factor
        else:
            upper_bound = factor
    return get_bin_counts(lower_bound)
