"""Tests for invoice line cleaning and customer feature engineering."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from patronmap.config import CleaningRules
from patronmap.errors import DataError
from patronmap.operators.cleaning import clean_lines, build_cleaning_funnel
from patronmap.operators.features import (
    SaleTotals,
    build_customer_features,
    compute_line_averages,
    compute_rfm,
    winsorize,
)
from patronmap.operators.quality import (
    compute_approximate_kpis,
    quality_summary,
    compute_revenue_kpis,
)
from patronmap.queries.lines import SALE_LINES_SQL
from patronmap.queries.revenue import approx_distinct_counts
from tests.samples import (
    EDGE_CASE_LINES,
    EXAMPLE_LINES,
    invoice_lines,
    make_line,
    make_customer_table,
)
from tests.support import assert_same_table, to_sorted_pandas, rows, run_sql


@pytest.fixture
def worked(spark):
    return clean_lines(invoice_lines(spark, EXAMPLE_LINES))


@pytest.fixture
def summer_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_splits_lines_into_sales_and_cancellations(worked):
    sales, cancellations = worked
    assert rows(sales.select("invoice_no", "amount")) == [
        ("1001", 10.0),
        ("1002", 10.0),
        ("1004", 4.0),
    ]
    assert rows(cancellations.select("invoice_no", "amount")) == [
        ("C1003", -5.0),
        ("C1005", -10.0),
        ("C1010", -5.0),
    ]


def test_funnel_accounts_for_every_line(spark):
    assert rows(build_cleaning_funnel(invoice_lines(spark, EXAMPLE_LINES))) == [
        (1, "missing_customer", 12, 1, 11),
        (2, "repeated", 11, 2, 9),
        (3, "non_product", 9, 1, 8),
        (4, "cancellation", 8, 3, 5),
        (5, "not_positive", 5, 2, 3),
    ]


def test_features_match_hand_computed_values(worked):
    features = to_sorted_pandas(build_customer_features(*worked))
    expected = {
        "customer_id": [1, 2],
        "recency": [8, 1],
        "frequency": [2, 1],
        "gross_monetary": [20, 4],
        "tenure_days": [1, 0],
        "single_purchase": [0, 1],
        "avg_unit_price": [2, 4],
        "avg_unit_price_winsor": [2, 3.98],
        "avg_order_value": [10, 4],
        "country": ["France", "Italy"],
        "net_monetary": [15, -6],
        "return_rate": [1 / 3, 0.5],
        "return_value_rate": [0.25, 2.5],
        "log_net_monetary": [math.log(16), -math.log(7)],
    }
    for column, values in expected.items():
        assert features[column].tolist() == pytest.approx(values), column


def test_price_cap_and_snapshot_can_be_overridden(worked):
    features = to_sorted_pandas(
        build_customer_features(*worked, price_cap=3.0, snapshot=datetime(2011, 2, 1))
    )
    assert features.avg_unit_price_winsor.tolist() == [2, 3]
    assert features.recency.tolist() == [28, 21]


def test_net_revenue_includes_customers_who_only_cancelled(worked):
    assert dict(compute_revenue_kpis(*worked).collect())["net_revenue"] == 4


def test_full_return_nets_to_exactly_zero(spark):
    features = (
        build_customer_features(*clean_lines(invoice_lines(spark, EDGE_CASE_LINES)))
        .where("customer_id = 13")
        .first()
    )
    assert features.gross_monetary != features.return_value_abs
    assert features.net_monetary == features.log_net_monetary == 0


@pytest.mark.usefixtures("summer_time_zone")
def test_timestamps_ignore_session_time_zone(spark):
    sales, _ = clean_lines(
        invoice_lines(
            spark,
            [make_line(at="2024-03-30 02:00"), make_line(at="2024-03-31 01:30:05.5")],
        )
    )
    assert rows(sales.select("sale_time", "sale_hour", "weekday_name")) == [
        ("01:30:05", 1, "Sunday"),
        ("02:00:00", 2, "Saturday"),
    ]
    assert compute_line_averages(sales).first().tenure_seconds == 23.5 * 3600 + 5
    assert compute_rfm(sales).select("snapshot", "recency").toArrow().to_pylist() == [
        {"snapshot": datetime(2024, 4, 1, 1, 30, 5, 500_000), "recency": 1}
    ]


def test_rules_are_configurable(spark):
    raw_lines = [
        make_line("R1"),
        make_line("C2", text=None),
        make_line("3", "fee"),
        make_line("4", "POST"),
        make_line("5", "9x"),
        make_line("6", "#9"),
    ]
    sales, cancellations = clean_lines(
        invoice_lines(spark, raw_lines), CleaningRules(("Fee", "9X", "#9"), "R", "?")
    )
    assert rows(sales.select("invoice_no", "description")) == [
        ("4", "Mug"),
        ("C2", "?"),
    ]
    assert rows(cancellations.select("invoice_no")) == [("R1",)]


def test_empty_exclusion_list_keeps_all_stock_codes(spark):
    assert (
        clean_lines(
            invoice_lines(spark, [make_line(code="POST")]),
            CleaningRules(non_product_codes=()),
        )[0].count()
        == 1
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(DataError, match="quantity, country"):
        clean_lines(invoice_lines(spark, EXAMPLE_LINES).drop("country", "quantity"))


def test_winsorize_preserves_nulls(spark):
    capped_df = winsorize(
        make_customer_table(spark, price=[1.0, None, 3.0, 100.0]), "price", 0.5
    )
    assert rows(capped_df.select("customer_id", "price_winsor")) == [
        (1, 1.0),
        (2, None),
        (3, 3.0),
        (4, 3.0),
    ]


def test_summaries_handle_empty_input(spark):
    cleaned = clean_lines(invoice_lines(spark, [make_line(customer=None)]))
    summary = quality_summary(
        SaleTotals.of(cleaned[0]), cleaned[1], build_customer_features(*cleaned)
    )
    assert list(summary.first()) == [
        0 if dtype == "bigint" else None for _, dtype in summary.dtypes
    ]
    kpis = dict(compute_revenue_kpis(*cleaned).collect())
    assert kpis.pop("return_value_rate") is None
    assert list(kpis.values()) == [0] * 8
    assert rows(compute_approximate_kpis(cleaned[0])) == [("all", 0, 0.0, 0, 0, 0)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_distinct_counts_are_close_to_exact_counts(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT coalesce(month, 'all') AS period, count(*) AS line_items, sum(amount) AS gross_revenue,
            count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
            count(DISTINCT stock_code) AS products
        FROM (SELECT *, strftime(sale_date, '%Y-%m') AS month FROM ({SALE_LINES_SQL})) GROUP BY ROLLUP (month)"""
    actual = to_sorted_pandas(approx_distinct_counts(spark, data_dir), "period")
    expected = to_sorted_pandas(run_sql(sql, data_dir), "period")
    assert actual[["period", "line_items"]].equals(expected[["period", "line_items"]])
    assert actual.gross_revenue.tolist() == pytest.approx(
        expected.gross_revenue.tolist()
    )
    for column in ("customers", "invoices", "products"):
        assert actual[column].tolist() == pytest.approx(
            expected[column].tolist(), rel=0.03
        )


def test_features_are_invariant_to_row_order_and_duplicates(spark):
    raw_df = invoice_lines(spark, EDGE_CASE_LINES)
    shuffled_df = raw_df.union(raw_df).repartition(
        5, F.hash("description", "unit_price")
    )
    assert_same_table(
        build_customer_features(*clean_lines(shuffled_df)),
        build_customer_features(*clean_lines(raw_df)),
    )
