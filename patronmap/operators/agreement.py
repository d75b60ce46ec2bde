"""Agreement metrics for two labellings of the same customers, computed from their small contingency table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.numeric import sum_or_zero
from patronmap.small_tables import create_small_table
from patronmap.sources.schemas import CUSTOMER_KEY

# A saved model must reproduce more than this fraction of its training labels.
REQUIRED_AGREEMENT = 0.99


def adjusted_rand(
    df: DataFrame, col_a: str, col_b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the customer count and adjusted Rand index (Hubert and Arabie 1985) per ``by`` group; null if undefined.

    Pair counts use doubles because their products overflow 64-bit integers long before the customer counts do.
    """
    contingency = df.groupBy(*by, col_a, col_b).agg(F.count("*").alias("customers"))
    marginals = contingency.groupingSets(
        [[*by, col_a, col_b], [*by, col_a], [*by, col_b]], *by, col_a, col_b
    ).agg(F.sum("customers").alias("customers"), F.grouping_id().alias("summed_over"))

    def count_pairs(n: Column) -> Column:
        return n.cast("double") * (n - 1) / 2

    def counts_for(grouping_id: int) -> Column:
        return F.when(F.col("summed_over") == grouping_id, F.col("customers"))

    n_customers = sum_or_zero(counts_for(0))
    pairs_both, pairs_a, pairs_b = (
        F.sum(count_pairs(counts_for(grouping_id))) for grouping_id in range(3)
    )
    expected_pairs = pairs_a * F.try_divide(pairs_b, count_pairs(n_customers))
    ari = F.try_divide(
        pairs_both - expected_pairs, (pairs_a + pairs_b) / 2 - expected_pairs
    )
    return marginals.groupBy(*by).agg(
        n_customers.alias("customers"), ari.alias("adjusted_rand")
    )


def compute_adjusted_rand(df: DataFrame, col_a: str, col_b: str) -> float | None:
    """Return the adjusted Rand index of two label columns as a scalar."""
    return adjusted_rand(df, col_a, col_b).first().adjusted_rand


def with_adjusted_rand(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Add the adjusted Rand index of two label columns to every row."""
    return df.withColumn(
        "adjusted_rand", F.lit(compute_adjusted_rand(df, col_a, col_b)).cast("double")
    )


def crosstab_clusters(
    df: DataFrame, row: str, column: str, column_labels: Sequence[int | str]
) -> DataFrame:
    """Cross-tabulate two labellings, returning customers, row_total, row_share and a best_match flag for each cell.

    Every observed row label gets a cell for each of ``column_labels``, even if its count is zero.
    """
    observed_label = F.col(column)
    exploded_labels = F.explode(
        F.array_union(F.lit(list(column_labels)), F.array(observed_label))
    )
    cells = (
        df.groupBy(row, column)
        .count()
        .repartition(row)
        .withColumn("cell", exploded_labels)
        .groupBy(row, "cell")
        .agg(
            sum_or_zero(
                F.when(observed_label.eqNullSafe(F.col("cell")), F.col("count"))
            ).alias("customers")
        )
        .withColumnRenamed("cell", column)
    )
    row_window = Window.partitionBy(row)
    return cells.withColumn(
        "row_total", F.sum("customers").over(row_window)
    ).withColumns(
        {
            "row_share": F.col("customers") / F.col("row_total"),
            "best_match": F.row_number().over(
                row_window.orderBy(F.desc("customers"), column)
            )
            == 1,
        }
    )


def label_agreement(
    df: DataFrame, col_a: str, col_b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the customer count, match count and agreement rate per ``by`` group, and whether the rate passes."""
    n_matches = F.count_if(F.col(col_a) == F.col(col_b))
    agreement_rate = F.try_divide(n_matches, F.count("*"))
    return df.groupBy(*by).agg(
        F.count("*").alias("customers"),
        n_matches.alias("agreeing"),
        agreement_rate.alias("agreement"),
        F.coalesce(agreement_rate > REQUIRED_AGREEMENT, F.lit(False)).alias("passed"),
    )


def fill_missing_versions(results: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Ensure each model_version has a row, filling in zero counts where there were no customers to compare."""
    versions_df = create_small_table(
        results.sparkSession,
        [(version,) for version in versions],
        "model_version string",
    )
    count_cols = [name for name, dtype in results.dtypes if dtype == "bigint"]
    return (
        versions_df.join(F.broadcast(results), "model_version", "left")
        .fillna(0, count_cols)
        .fillna(False)
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return customers, row_share and revenue_net for each (from_segment, to_segment) transition.

    ``after`` must include net_monetary. A customer missing from either table gets the segment 'none' on that side.
    """
    transitions = before.select(
        CUSTOMER_KEY, F.col("segment").alias("from_segment")
    ).join(
        after.select(
            CUSTOMER_KEY, F.col("segment").alias("to_segment"), "net_monetary"
        ),
        CUSTOMER_KEY,
        "full",
    )
    counts = (
        transitions.fillna("none", ["from_segment", "to_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            sum_or_zero("net_monetary").alias("revenue_net"),
        )
    )
    row_share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy("from_segment")
    )
    return counts.select(
        "from_segment",
        "to_segment",
        "customers",
        row_share.alias("row_share"),
        "revenue_net",
    )
