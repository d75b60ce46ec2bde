"""Feature correlations for detecting redundant features, computed on pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.functions.numeric import is_finite
from patronmap.operators.moments import compute_column_moments, compute_scatter_sums
from patronmap.operators.ranking import rank_with_ties
from patronmap.small_tables import collect_at_most, create_small_table
from patronmap.sources.schemas import CUSTOMER_KEY

MAX_PAIRS = 5000


def pearson_matrix(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair (feature_a < feature_b); null if either is constant."""
    return _correlate_pairwise_complete(table, sorted(columns), _pearson)


def spearman_matrix(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation of each column pair from exact ranks.

    Ties get their average rank. Customer ids must be unique.
    """
    return _correlate_pairwise_complete(table, sorted(columns), _spearman)


METHODS = {"pearson": pearson_matrix, "spearman": spearman_matrix}


def _correlate_pairwise_complete(
    table: DataFrame,
    columns: Sequence[str],
    correlate: Callable[[DataFrame, dict[str, float]], DataFrame],
) -> DataFrame:
    """Correlate all complete columns in one batch. Only pairs with null or non-finite values need separate scans."""
    moments = compute_column_moments(table, columns)
    means = {
        name: mean
        for name, mean, invalid_count in zip(
            columns, moments.mean, moments.unusable, strict=True
        )
        if not invalid_count
    }
    correlation_dfs = [correlate(table, means)] if len(means) > 1 else []
    for a, b in combinations(columns, 2):
        if a not in means or b not in means:
            correlation_dfs.append(
                _correlate_pairwise_complete(
                    table.filter(is_finite(a) & is_finite(b)), [a, b], correlate
                )
            )
    return reduce(DataFrame.unionByName, correlation_dfs)


def _pearson(table: DataFrame, means: dict[str, float]) -> DataFrame:
    def get_scatter(row: str, column: str) -> Column:
        return F.get(F.get("scatter", row), column)

    feature_names = F.lit(list(means))
    coefficient = F.try_divide(
        get_scatter("b", "a"),
        F.sqrt(get_scatter("a", "a")) * F.sqrt(get_scatter("b", "b")),
    )
    return (
        compute_scatter_sums(table, list(means), list(means.values()))
        .select("scatter", F.posexplode(feature_names).alias("a", "feature_a"))
        .select("*", F.posexplode(feature_names).alias("b", "feature_b"))
        .filter(F.col("a") < F.col("b"))
        .select("feature_a", "feature_b", coefficient.alias("correlation"))
    )


def _spearman(table: DataFrame, means: dict[str, float]) -> DataFrame:
    centred_rank = F.col("smaller") + (F.col("tied") - F.col("present")) / 2
    return _pearson(
        rank_with_ties(table, CUSTOMER_KEY, list(means), centred_rank),
        dict.fromkeys(means, 0.0),
    )


def correlation_blocks(matrix: DataFrame) -> DataFrame:
    """Order the features of a correlation matrix so that collinear features are adjacent.

    Uses complete-linkage hierarchical clustering on 1 - correlation, treating null correlations as 0. Returns each
    feature's position, the height of its first merge (join_height) and the cluster that merge forms (first_block).
    """
    distances = {}
    for a, b, correlation in collect_at_most(matrix, MAX_PAIRS, "pairs of features"):
        distances[a, b] = distances[b, a] = 1 - (correlation or 0.0)

    def linkage_distance(pair: tuple[tuple[str, ...], tuple[str, ...]]) -> float:
        return max(distances[feature_pair] for feature_pair in product(*pair))

    clusters, first_merge = sorted({(a,) for a, _ in distances}), {}
    while len(clusters) > 1:
        # Round so that distances differing only by floating-point noise tie, then break ties by sorted feature names.
        closest_pair = min(
            combinations(clusters, 2),
            key=lambda pair: (
                round(linkage_distance(pair), 12),
                sorted(pair[0] + pair[1]),
            ),
        )
        merged = closest_pair[0] + closest_pair[1]
        for feature in merged:
            first_merge.setdefault(
                feature, (linkage_distance(closest_pair), ",".join(sorted(merged)))
            )
        clusters = [cluster for cluster in clusters if cluster not in closest_pair] + [
            merged
        ]
    rows = [
        (name, position, *first_merge[name])
        for cluster in clusters
        for position, name in enumerate(cluster, start=1)
    ]
    schema = "feature string, position int, join_height double, first_block string"
    return create_small_table(matrix.sparkSession, rows, schema)
