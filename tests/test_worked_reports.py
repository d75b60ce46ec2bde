"""Test report tables against hand-computed results: ties, outlier fences, zero totals and missing customers."""

import math
from datetime import date

import pytest

from patronmap.operators import (
    agreement,
    display,
    distributions,
    features,
    pca,
    profiles,
    revenue,
    validation,
)
from patronmap.operators.cleaning import derive_line_columns
from patronmap.queries import runs
from patronmap.small_tables import create_small_table
from tests.samples import invoice_lines, make_line, make_customer_table
from tests.support import rows, run_sql


def make_sales(spark, *lines):
    return derive_line_columns(invoice_lines(spark, lines))


def make_customers(spark, default_columns, **columns):
    """Build a customer table from ``columns``, filling the remaining ``default_columns`` with 1.0."""
    row_count = len(next(iter(columns.values())))
    return make_customer_table(
        spark, **(dict.fromkeys(default_columns, [1.0] * row_count) | columns)
    )


class TestSegments:
    def test_headline_revenue_share_is_null_when_total_net_revenue_is_zero(self, spark):
        labelled_df = make_customer_table(
            spark,
            segment=list("AAB"),
            net_monetary=[0.1, 0.2, -0.3],
            gross_monetary=[1.0, 2.0, 4.0],
            frequency=[1, 4, 2],
            recency=[10, 11, 3],
        )
        assert rows(profiles.segment_headline(labelled_df)) == [
            (
                "A",
                2,
                pytest.approx(0.3),
                3,
                pytest.approx(0.15),
                2.5,
                10.5,
                2 / 3,
                None,
            ),
            ("B", 1, -0.3, 4, -0.3, 2, 3, 1 / 3, None),
        ]

    def test_profile_reports_medians_means_and_winsorized_price(self, spark):
        default_columns = "frequency net_monetary avg_order_value unique_products tenure_days return_rate return_value_rate"
        labelled_df = make_customers(
            spark,
            default_columns.split(),
            segment=list("AAAA"),
            recency=[1, 2, 4, 101],
            single_purchase=[1, 0, 0, 0],
            avg_unit_price=[1.0, 50.0, 60.0, 70.0],
            avg_unit_price_winsor=[1.0, 5.0, 5.0, 5.0],
        )
        row = profiles.build_feature_profile(labelled_df).first()
        assert (row.recency_med, row.recency_mean) == (3, 27)
        assert (row.single_purchase_share, row.avg_unit_price_med) == (0.25, 5)

    def test_value_on_iqr_fence_is_not_an_outlier(self, spark):
        labelled_df = make_customer_table(
            spark, segment=list("AAAAAB"), x=[-1.01, 2, 3, 4, 7, 9]
        )
        assert rows(profiles.compute_segment_box_stats(labelled_df, ["x"])) == [
            ("A", "x", 5, 2, 3, 4, 2, 7, 1),
            ("B", "x", 1, 9, 9, 9, 9, 9, 0),
        ]

    def test_signature_uses_sample_stddev_and_is_null_for_constant_feature(self, spark):
        labelled_df = make_customer_table(
            spark, segment=list("AAB"), x=[0.0, 2.0, 4.0], flat=[0.1] * 3
        )
        assert rows(profiles.compute_segment_signature(labelled_df, ["flat", "x"])) == [
            ("A", "flat", None),
            ("A", "x", -0.5),
            ("B", "flat", None),
            ("B", "x", 1),
        ]

    def test_migration_counts_churned_and_new_customers(self, spark):
        ddl = "customer_id long, segment string, net_monetary double"
        after_df = create_small_table(
            spark, [(2, "B", 5.0), (3, "B", -1.0), (9, "A", 7.0)], ddl
        )
        assert rows(
            agreement.segment_migration(
                make_customer_table(spark, segment=list("AAB")), after_df
            )
        ) == [
            ("A", "B", 1, 0.5, 5),
            ("A", "none", 1, 0.5, 0),
            ("B", "B", 1, 1, -1),
            ("none", "A", 1, 1, 7),
        ]


class TestRevenue:
    def test_top_countries_include_ties_at_cutoff_and_report_share_of_total_revenue(
        self, spark
    ):
        prices_by_country = {"A": [0.9], None: [0.3], "C": [0.1, 0.2], "D": [0.1]}
        sales_df = make_sales(
            spark,
            *(
                make_line(country=country, price=price)
                for country, prices in prices_by_country.items()
                for price in prices
            ),
        )
        assert rows(revenue.get_top_countries(sales_df, 2).drop("revenue")) == [
            (None, pytest.approx(3 / 16), 2),
            ("A", pytest.approx(9 / 16), 1),
            ("C", pytest.approx(3 / 16), 2),
        ]

    def test_weekday_and_hour_buckets_roll_over_at_midnight(self, spark):
        quantity_by_timestamp = {
            "2024-01-07 23:59:59": 1,
            "2024-01-08 00:00": 2,
            "2024-01-15 00:59": 4,
        }
        sales_df = make_sales(
            spark,
            *(
                make_line(at=timestamp, quantity=quantity)
                for timestamp, quantity in quantity_by_timestamp.items()
            ),
        )
        assert rows(revenue.compute_revenue_by_weekday(sales_df)) == [
            (1, "Monday", 6),
            (7, "Sunday", 1),
        ]
        assert rows(revenue.compute_revenue_by_hour(sales_df)) == [(0, 6), (23, 1)]

    def test_anomaly_reports_exclude_next_day_and_break_ties_by_id(self, spark):
        anomaly_date = date(2024, 1, 1)
        sales_df = make_sales(
            spark,
            make_line("2", "B", quantity=3, at="2024-01-01 00:00"),
            make_line("2", "A", quantity=2, at="2024-01-01 23:59:59.999999"),
            make_line("2", "C", quantity=99, at="2024-01-02 00:00"),
            make_line("1", None, quantity=3),
            make_line("1", "D", quantity=2),
            make_line("3", "A", quantity=1),
        )
        assert rows(revenue.get_anomaly_invoices(sales_df, [anomaly_date], 2)) == [
            (1, anomaly_date, "1", 1, "Spain", 5, 2),
            (2, anomaly_date, "2", 1, "Spain", 5, 2),
        ]
        assert rows(
            revenue.get_anomaly_products(sales_df, [anomaly_date], 2).drop(
                "description", "short_description"
            )
        ) == [(1, "A", 3, 3, 2), (2, "B", 3, 3, 1)]
        assert revenue.get_anomaly_invoices(sales_df, []).isEmpty()

    def test_orders_are_grouped_by_customer_and_invoice_number(self, spark):
        sales_df = make_sales(
            spark,
            make_line(quantity=2),
            make_line(price=4.0),
            make_line("2", quantity=10),
            make_line(customer=2),
        )
        orders_df = features.aggregate_orders(sales_df)
        assert rows(orders_df) == [(1, "1", 6, 3), (1, "2", 10, 10), (2, "1", 1, 1)]
        assert rows(features.compute_order_averages(orders_df)) == [
            (1, 8, 6.5),
            (2, 1, 1),
        ]


class TestCustomers:
    def test_score_joins_keep_customers_without_features_or_segment(self, spark):
        scores_df = make_customer_table(spark, pc1=[1.0, 5.0, 5.0, 5.0], pc2=[0.0] * 4)
        features_df = make_customers(
            spark, [*pca.SPEND_COLUMNS, *pca.RETURN_COLUMNS], net_monetary=[-50.0, 99.0]
        )
        outliers_df = pca.get_component_outliers(scores_df, features_df, n=2)
        assert rows(
            outliers_df.select("outlier_rank", "customer_id", "net_monetary")
        ) == [(1, 2, 99), (2, 3, None)]
        enriched_df = pca.enrich_scores(
            scores_df, features_df, make_customer_table(spark, segment=["A"])
        )
        assert rows(enriched_df.select("customer_id", "segment", "spend_scale")) == [
            (1, "A", pytest.approx(math.log10(2))),
            (2, None, 2),
            (3, None, None),
            (4, None, None),
        ]

    def test_tied_values_share_a_quintile(self, spark):
        customers_df = make_customer_table(
            spark,
            recency=range(5),
            frequency=[1, 1, 1, 2, 2],
            net_monetary=[-1.0, 0.0, -0.0, 8, 9],
        )
        rfm_cells = [
            cell for *_, cell in rows(distributions.rfm_quintiles(customers_df))
        ]
        assert rfm_cells == ["511", "412", "312", "244", "145"]

    def test_null_profile_counts_nan_but_not_infinity_or_empty_strings(self, spark):
        df = make_customer_table(
            spark, price=[None, math.nan, math.inf], text=["", "NaN", None]
        )
        assert rows(validation.profile_nulls(df)) == [
            ("customer_id", 3, 0),
            ("price", 3, 2),
            ("text", 3, 1),
        ]

    def test_score_coverage_flags_non_finite_scores_and_duplicate_or_unmatched_keys(
        self, spark
    ):
        scores_df = make_customer_table(spark, pc1=[math.nan, 1.0])
        report_df = validation.validate_score_coverage(
            make_customer_table(spark, x=[1, 2, 3]),
            scores_df.union(scores_df.filter("pc1 = 1")),
            1,
        )
        assert rows(report_df.filter("NOT passed").select("rule", "violations")) == [
            ("not_finite", 1),
            ("repeated_key", 1),
            ("unshared_key", 1),
        ]


class TestDisplay:
    def test_formatting_rounds_half_to_even_normalizes_negative_zero_and_sets_precision_per_column(
        self, spark
    ):
        headline_df = make_customer_table(
            spark,
            segment=list("ABC"),
            pct_customers=[0.0125, -0.0004, 12.5],
            pct_revenue=[0.0135, None, 1.0],
            revenue_net=[100_000.5, -12.5, -0.4],
            revenue_gross=[100_000.0, 3.0000000001, -2.0],
            median_net_spend=[1743.5, -0.004, 2.675],
        )
        formatted_df = display.segment_headline(headline_df).drop(
            *headline_df.columns[1:]
        )
        assert rows(formatted_df) == [
            (1, "1.2%", "1.4%", "£100,000", "£100,000", "£1,743.50"),
            (2, "0.0%", None, "-£12", "£3", "£0.00"),
            (3, "1250.0%", "100.0%", "£0", "-£2", "£2.68"),
        ]

    def test_query_returns_every_cell_and_overwrites_tables_on_rerun(
        self, spark, tiny_dir, tmp_path
    ):
        for _ in range(2):
            result_rows = runs.report_display_tables(
                spark, tiny_dir, str(tmp_path)
            ).collect()
        cells = {row[:3]: row.display for row in result_rows}
        assert len(result_rows) == len(cells) == 9 + 3 * 5 + 3 * 3
        assert (
            spark.read.parquet(str(tmp_path / "headline_figures.parquet"))
            .select("value")
            .count()
            == 9
        )
        for metric, value in zip(
            *run_sql(runs.HEADLINE_FIGURES_SQL, tiny_dir).to_pydict().values(),
            strict=True,
        ):
            assert cells["headline_figures", metric, "value"] == format(
                value, ".1%" if "rate" in metric else ",.2f"
            )
        for row in run_sql(runs.EXECUTIVE_SUMMARY_SQL, tiny_dir).to_pylist():
            assert (
                cells["executive_summary", row["segment"], "revenue_net"]
                == f"£{row['revenue_net']:,.0f}"
            )
            assert (
                cells["segment_headline", row["stored_segment"], "pct_revenue"]
                == f"{row['pct_revenue']:.1%}"
            )
