"""A shallow decision tree that explains the segments in business units (pounds, days and counts).

Splits are chosen greedily by Gini impurity over every possible threshold, regardless of data size. Each pass grows
one level: customers are counted by node, feature, value and segment, and cumulative sums within range buckets give
the left and right counts of every candidate split. Cost-complexity pruning then removes subtrees with insufficient
gain (Breiman et al. 1984).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, TreeSettings
from patronmap.errors import DataError
from patronmap.operators.agreement import crosstab_clusters
from patronmap.operators.ranking import unpivot_range_buckets, with_range_buckets
from patronmap.session import materialize, run_concurrently
from patronmap.small_tables import collect_at_most, create_small_table

# Features available to the rules, all in business units.
RULE_FEATURES = (
    "recency",
    "frequency",
    "net_monetary",
    "avg_order_value",
    "unique_products",
    "avg_unit_price_winsor",
    "tenure_days",
)

MAX_SEGMENTS = 100
ROOT_NODE_ID = 1


class Split(NamedTuple):
    """A split at node n: rows with the feature below the threshold go to node 2n, and the rest to node 2n + 1."""

    feature: str
    threshold: float


@dataclass(frozen=True)
class RuleTree:
    """A decision tree, stored as the split at each internal node and the customer count per segment at each node."""

    splits: Mapping[int, Split]
    counts: Mapping[int, Counter]

    @property
    def segments(self) -> list[str]:
        return sorted(self.counts[ROOT_NODE_ID])

    def commonest(self, node: int) -> str:
        """Return the node's most frequent segment, breaking ties by code point order."""
        return max(self.segments, key=self.counts[node].__getitem__)

    def prediction(self, node: int = ROOT_NODE_ID) -> Column:
        """Return a column expression for each row's predicted segment."""
        if node not in self.splits:
            return F.lit(self.commonest(node))
        feature, threshold = self.splits[node]
        return F.when(F.col(feature) < threshold, self.prediction(2 * node)).otherwise(
            self.prediction(2 * node + 1)
        )


def fit_rules(
    labelled: DataFrame,
    columns: Sequence[str] = RULE_FEATURES,
    settings: TreeSettings = DEFAULTS.tree,
) -> RuleTree:
    """Fit a Gini decision tree that predicts ``segment`` from ``columns``, which must have no missing values."""
    training_df = materialize(labelled.select("segment", *columns))
    segment_counts, bucketed = run_concurrently(
        training_df.sparkSession,
        lambda: Counter(
            dict(
                collect_at_most(
                    training_df.groupBy("segment").count(), MAX_SEGMENTS, "segments"
                )
            )
        ),
        lambda: with_range_buckets(training_df, "segment", columns),
    )
    if not segment_counts:
        raise DataError("There are no labelled customers to learn rules from")
    min_gain = settings.complexity * _count_misclassified(segment_counts)
    unpruned_tree = _grow_tree(bucketed, columns, segment_counts, settings, min_gain)
    retained_splits, _ = _prune_tree(unpruned_tree, ROOT_NODE_ID, min_gain)
    retained_nodes = [
        ROOT_NODE_ID,
        *(child for node in retained_splits for child in (2 * node, 2 * node + 1)),
    ]
    return RuleTree(
        retained_splits, {node: unpruned_tree.counts[node] for node in retained_nodes}
    )


def _grow_tree(
    bucketed: DataFrame,
    columns: Sequence[str],
    segment_counts: Counter,
    settings: TreeSettings,
    min_gain: float,
) -> RuleTree:
    """Grow the tree level by level, skipping nodes with fewer than ``min_gain`` errors as they would be pruned."""
    splits = {}
    counts = {ROOT_NODE_ID: segment_counts}
    segments = sorted(segment_counts)

    def route_to_leaf(node: int) -> Column:
        if node not in splits:
            return F.lit(node)
        is_below = (
            F.col(f"value_{columns.index(splits[node].feature)}")
            < splits[node].threshold
        )
        return F.when(is_below, route_to_leaf(2 * node)).otherwise(
            route_to_leaf(2 * node + 1)
        )

    for depth in range(settings.max_depth):
        splittable_nodes = [
            node
            for node, node_counts in counts.items()
            if node >> depth == ROOT_NODE_ID
            and node_counts.total() >= 2 * settings.min_leaf
            and _count_misclassified(node_counts) >= max(min_gain, 1)
        ]
        if not splittable_nodes:
            break
        routed = bucketed.withColumn("node", route_to_leaf(ROOT_NODE_ID)).filter(
            F.col("node").isin(splittable_nodes)
        )
        feature_values = unpivot_range_buckets(
            routed, ["node", "segment"], len(columns)
        )
        for best in _find_best_splits(
            feature_values, segments, settings.min_leaf
        ).collect():
            midpoint = (best.value + best.next_value) / 2
            splits[best.node] = Split(
                columns[best.column_no],
                midpoint if midpoint > best.value else best.next_value,
            )
            counts[2 * best.node] = Counter(
                dict(zip(segments, best.lower, strict=True))
            )
            counts[2 * best.node + 1] = counts[best.node] - counts[2 * best.node]
    return RuleTree(splits, counts)


def _find_best_splits(
    feature_values: DataFrame, segments: Sequence[str], min_leaf: int
) -> DataFrame:
    """Return each node's purest split: its column_no, the value and next_value it lies between, and the left child's
    customer count per segment in ``lower``. Ties are broken by the first column, then the lowest value.
    """
    count_cols = [f"n_{index}" for index in range(len(segments))]
    bucket_keys = ["node", "column_no", "range_no"]
    value_counts = feature_values.groupBy(*bucket_keys, "value").agg(
        *(
            F.count_if(F.col("segment") == segment).alias(name)
            for segment, name in zip(segments, count_cols, strict=True)
        )
    )
    feature_window = Window.partitionBy("node", "column_no")
    bucket_window = feature_window.orderBy("range_no")
    value_window = Window.partitionBy(bucket_keys).orderBy("value")
    bucket_stats = (
        value_counts.groupBy(bucket_keys)
        .agg(
            F.min("value").alias("least"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .select(
            *bucket_keys,
            F.lead("least").over(bucket_window).alias("beyond"),
            *(
                (F.sum(name).over(bucket_window) - F.col(name)).alias(f"before_{name}")
                for name in count_cols
            ),
            *(
                F.sum(name).over(feature_window).alias(f"all_{name}")
                for name in count_cols
            ),
        )
    )
    left = [F.col(name) for name in count_cols]
    right = [F.col(f"all_{name}") - F.col(name) for name in count_cols]
    purity = sum(
        sum(count.cast("double") ** 2 for count in side) / sum(side)
        for side in (left, right)
    )
    split = F.struct(
        -purity, "column_no", "value", "next_value", F.array(*left).alias("lower")
    )
    # The broadcast size is bounded: each level has few nodes, and each column has a limited number of range buckets.
    return (
        value_counts.join(F.broadcast(bucket_stats), bucket_keys)
        .withColumn(
            "next_value", F.coalesce(F.lead("value").over(value_window), "beyond")
        )
        .withColumns(
            {
                name: F.col(f"before_{name}") + F.sum(name).over(value_window)
                for name in count_cols
            }
        )
        .filter(F.least(sum(left), sum(right)) >= max(min_leaf, 1))
        .groupBy("node")
        .agg(F.min(split).alias("best"))
        .select("node", "best.*")
    )


def _count_misclassified(counts: Counter) -> int:
    return counts.total() - max(counts.values())


def _prune_tree(
    tree: RuleTree, node: int, min_gain: float
) -> tuple[dict[int, Split], int]:
    """Prune the subtree rooted at ``node``, returning the retained splits and the number of misclassified customers."""
    leaf_errors = _count_misclassified(tree.counts[node])
    if node not in tree.splits:
        return {}, leaf_errors
    (left, left_errors), (right, right_errors) = (
        _prune_tree(tree, 2 * node + side, min_gain) for side in (0, 1)
    )
    splits = {node: tree.splits[node], **left, **right}
    errors = left_errors + right_errors
    return (
        (splits, errors)
        if errors < leaf_errors and leaf_errors - errors >= min_gain * len(splits)
        else ({}, leaf_errors)
    )


def build_tree_node_table(
    spark: SparkSession, tree: RuleTree, shown: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per node with its split, customer count, predicted_segment and each ``shown`` segment's share."""
    shown = tree.segments if shown is None else shown
    rows = [
        (
            node,
            *tree.splits.get(node, (None, None)),
            counts.total(),
            tree.commonest(node),
            *(counts[segment] / counts.total() for segment in shown),
        )
        for node, counts in sorted(tree.counts.items())
    ]
    ddl = "node_id int, split_feature string, threshold double, customers bigint, predicted_segment string"
    return create_small_table(
        spark,
        rows,
        ddl + "".join(f", `share_{segment.lower()}` double" for segment in shown),
    )


def build_rule_list(spark: SparkSession, tree: RuleTree) -> DataFrame:
    """Return one row per leaf with its decision path as a SQL predicate, its segment, customer count and purity."""

    def get_path_conditions(node: int) -> list[str]:
        if node == ROOT_NODE_ID:
            return []
        feature, threshold = tree.splits[node // 2]
        return [
            *get_path_conditions(node // 2),
            f"{feature} {'>=' if node % 2 else '<'} {threshold!r}",
        ]

    rows = []
    for leaf in sorted(tree.counts.keys() - tree.splits.keys()):
        segment = tree.commonest(leaf)
        customer_count = tree.counts[leaf].total()
        rule = " AND ".join(get_path_conditions(leaf)) or "true"
        rows.append(
            (
                leaf,
                rule,
                segment,
                customer_count,
                tree.counts[leaf][segment] / customer_count,
            )
        )
    ddl = "node_id int, rule string, predicted_segment string, customers bigint, purity double"
    return create_small_table(spark, rows, ddl)


def evaluate_rules(labelled: DataFrame, tree: RuleTree) -> DataFrame:
    """Return the rules' full confusion matrix on labelled customers, with the overall accuracy on every row."""
    predicted = labelled.select(
        F.col("segment").alias("actual_segment"),
        tree.prediction().alias("predicted_segment"),
    )
    confusion = crosstab_clusters(
        predicted, "actual_segment", "predicted_segment", tree.segments
    )
    correct_count = F.when(
        F.col("actual_segment") == F.col("predicted_segment"), F.col("customers")
    ).otherwise(0)
    global_window = Window.partitionBy()
    return confusion.select(
        "actual_segment",
        "predicted_segment",
        "customers",
        F.col("row_total").alias("actual_total"),
        (
            F.sum(correct_count).over(global_window)
            / F.sum("customers").over(global_window)
        ).alias("accuracy"),
    )
