"""Column expressions that apply a fitted model without a shuffle or a Python UDF."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def _centered_sql(column: str, center: float) -> str:
    return f"({_quote_identifier(column)} - {_double_literal(center)})"


def array_literal(values: Sequence[float]) -> Column:
    """Build a large array from a single literal. ``F.lit`` would add a JVM call and a plan node per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def sum_cross_products(columns: Sequence[str], center: Sequence[float]) -> Column:
    """Aggregate the centred columns into the lower triangle of their cross-product matrix, as nested arrays."""
    centered = [_centered_sql(name, c) for name, c in zip(columns, center, strict=True)]
    rows = (
        ", ".join(f"sum({left} * {right})" for right in centered[: i + 1])
        for i, left in enumerate(centered)
    )
    return F.expr(f"array({', '.join(f'array({row})' for row in rows)})")


def project_columns(
    columns: Sequence[str],
    center: Sequence[float],
    scale: Sequence[float],
    weights: Sequence[float],
) -> Column:
    """Return the sum of (value - center) / scale * weight across the columns."""
    terms = zip(columns, center, scale, weights, strict=True)
    return F.expr(
        " + ".join(
            f"{_centered_sql(name, c)} / {_double_literal(s)} * {_double_literal(w)}"
            for name, c, s, w in terms
        )
    )


def nearest_centroid(
    columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the nearest centroid by Euclidean distance. Ties go to the lowest index."""

    def squared_distance(centroid: Sequence[float]) -> str:
        diffs = [
            _centered_sql(name, c) for name, c in zip(columns, centroid, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = f"array({', '.join(map(squared_distance, centroids))})"
    return F.expr(f"int(array_position({distances}, array_min({distances})))")
