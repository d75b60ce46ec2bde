"""Format report tables for publishing by adding ``<column>_display`` strings alongside selected numeric columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.formatting import format_pounds, format_fixed, format_percent
from patronmap.functions.numeric import round_money

DISPLAY_SUFFIX = "_display"
MAX_AMOUNT_WITH_PENCE = 100_000
SHARE_COLUMNS = ("pct_customers", "pct_revenue")


def _with_display_columns(
    df: DataFrame, display_exprs: Mapping[str, Column]
) -> DataFrame:
    return df.withColumns(
        {name + DISPLAY_SUFFIX: expr for name, expr in display_exprs.items()}
    )


def headline_figures(kpis: DataFrame) -> DataFrame:
    """Format the return rate as a percentage and all other metrics to two decimal places."""
    value = F.col("value")
    display_expr = F.when(
        F.col("metric") == "return_value_rate", format_percent(value)
    ).otherwise(format_fixed(value, 2))
    return _with_display_columns(kpis, {"value": display_expr})


def segment_headline(headline: DataFrame) -> DataFrame:
    """Format shares as percentages and amounts as pounds.

    A column omits pence if all its amounts are whole pounds or any exceeds ``MAX_AMOUNT_WITH_PENCE`` in magnitude.
    """

    def format_currency_column(name: str) -> Column:
        amount = round_money(F.col(name))
        all_whole = F.bool_and(amount == F.rint(amount)).over(Window.partitionBy())
        any_large = (
            F.max(F.abs(amount)).over(Window.partitionBy()) > MAX_AMOUNT_WITH_PENCE
        )
        return F.when(all_whole | any_large, format_pounds(amount, 0)).otherwise(
            format_pounds(amount, 2)
        )

    currency_exprs = {
        name: format_currency_column(name)
        for name in ("revenue_net", "revenue_gross", "median_net_spend")
    }
    return _with_display_columns(
        headline,
        {name: format_percent(F.col(name)) for name in SHARE_COLUMNS} | currency_exprs,
    )


def executive_summary(summary: DataFrame) -> DataFrame:
    """Format shares as percentages and net revenue as whole pounds."""
    share_exprs = {name: format_percent(F.col(name)) for name in SHARE_COLUMNS}
    return _with_display_columns(
        summary, share_exprs | {"revenue_net": format_pounds(F.col("revenue_net"), 0)}
    )


def unpivot_display_cells(
    df: DataFrame, table_name: str, label_column: str
) -> DataFrame:
    """Unpivot the display columns to one row per cell: report_table, row_label, column_name and display."""
    display_columns = [
        column for column in df.columns if column.endswith(DISPLAY_SUFFIX)
    ]
    display_df = df.select(
        F.lit(table_name).alias("report_table"),
        F.col(label_column).alias("row_label"),
        *(
            F.col(column).alias(column.removesuffix(DISPLAY_SUFFIX))
            for column in display_columns
        ),
    )
    return display_df.unpivot(
        ["report_table", "row_label"], None, "column_name", "display"
    )
