"""Tests that per-task memory for deduplicating invoice lines stays bounded as the input grows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronmap.operators import cleaning, history, quality
from patronmap.operators.revenue import with_revenue_trend
from patronmap.queries import lines, revenue, scoring
from patronmap.sources.files import get_input_bytes
from tests.samples import invoice_lines, make_line
from tests.support import assert_matches_sql, physical_plan

LINE_AGGREGATE_PATTERN = (
    r"HashAggregate\(keys=\[(?=[^\]]*description)(?=[^\]]*unit_price)"
)
INPUT_SIZED_SHUFFLES = {("300", "REPARTITION_BY_NUM")}


def assert_repartition_precedes_aggregation(plan):
    assert re.search(LINE_AGGREGATE_PATTERN, plan)
    assert not re.search(rf"Exchange .*\n.*{LINE_AGGREGATE_PATTERN}", plan)


def find_customer_shuffles(plan):
    """Return (partition count, origin) of customer_id shuffles. AQE may coalesce all but REPARTITION_BY_NUM."""
    return set(
        re.findall(r"Exchange hashpartitioning\(customer_id#.*, (\d+)\), (\w+)", plan)
    )


def find_invoice_shuffles(plan):
    """Return (partition count, origin) of shuffles whose keys include invoice_no."""
    return set(
        re.findall(r"Exchange hashpartitioning\(.*invoice_no#.*, (\d+)\), (\w+)", plan)
    )


@pytest.fixture
def wide(spark, tiny_dir, monkeypatch):
    """Return a session with more shuffle partitions than the 300 derived from the input size."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "400")
    monkeypatch.setattr(
        cleaning,
        "INPUT_BYTES_PER_TASK",
        get_input_bytes(lines.read_sales(spark, tiny_dir)) / 299.5,
    )
    return session


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    """Return a directory with one 40 MB file holding 40 days of lines, padded with long synthetic descriptions."""
    data_dir = tmp_path_factory.mktemp("bulky")
    days = [
        f"2024-{month:02}-{day:02} 10:00" for month in (1, 2) for day in range(1, 21)
    ]
    sale_lines = [
        make_line(
            str(n % 300), f"A{n % 11}", "x" * 10_000, 1 + n * n % 97, days[n % 40]
        )
        for n in range(2000)
    ]
    duplicated_lines = invoice_lines(spark, sale_lines * 2).toArrow()
    pq.write_table(
        duplicated_lines,
        data_dir / "invoice_lines.parquet",
        100,
        compression="none",
        use_dictionary=False,
    )
    return str(data_dir)


@pytest.fixture
def busy(spark):
    """Return a session that uses the largest allowed input splits, as Spark does when every core has ample input."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def count_scan_tasks(df):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [scans.apply(i).inputRDD().getNumPartitions() for i in range(scans.size())]


def count_shuffled_rows(node):
    """Return the total shuffle records written by an executed plan node and its descendants."""
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "raw lines"
    invoice_lines(spark, [make_line(str(i % 400)) for i in range(800)]).write.parquet(
        str(input_dir)
    )
    raw_df = spark.read.parquet(str(input_dir))
    assert get_input_bytes(raw_df) == sum(
        file.stat().st_size for file in input_dir.glob("part-*")
    )
    monkeypatch.setattr(
        cleaning, "INPUT_BYTES_PER_TASK", get_input_bytes(raw_df) / 19.5
    )
    sales_df, _ = cleaning.clean_lines(raw_df)
    assert (sales_df.rdd.getNumPartitions(), sales_df.count()) == (20, 400)


@pytest.mark.parametrize(
    "query",
    [
        lines.read_sales,
        revenue.approx_distinct_counts,
        revenue.revenue_by_hour,
        revenue.revenue_by_weekday,
        lines.cleaning_funnel,
        revenue.anomaly_invoices,
        revenue.anomaly_products,
        revenue.revenue_trend,
    ],
)
def test_queries_repartition_before_deduplicating(at_scale, tiny_dir, query):
    assert_repartition_precedes_aggregation(physical_plan(query(at_scale, tiny_dir)))


def test_segment_history_repartitions_before_deduplicating(
    at_scale, tiny_dir, monkeypatch
):
    plans = []
    original_materialize = history.materialize

    def capture_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(history, "materialize", capture_plan_and_materialize)
    scoring.segment_history(at_scale, tiny_dir)
    assert_repartition_precedes_aggregation("\n".join(plans))


def test_revenue_kpis_repartition_before_deduplicating(at_scale, tiny_dir):
    assert_repartition_precedes_aggregation(
        physical_plan(
            quality.compute_revenue_kpis(*lines.read_clean_lines(at_scale, tiny_dir))
        )
    )


def test_hourly_revenue_partitions_are_not_coalesced(wide, tiny_dir):
    assert (
        find_customer_shuffles(physical_plan(revenue.revenue_by_hour(wide, tiny_dir)))
        == INPUT_SIZED_SHUFFLES
    )


def test_weekday_revenue_partitions_are_not_coalesced(wide, tiny_dir):
    assert (
        find_customer_shuffles(
            physical_plan(revenue.revenue_by_weekday(wide, tiny_dir))
        )
        == INPUT_SIZED_SHUFFLES
    )


def test_monthly_features_shuffles_scale_with_input_size(wide, tiny_dir, monkeypatch):
    monkeypatch.setattr(history, "materialize", lambda df: df)
    monthly_df = history.build_monthly_features(
        *lines.read_clean_lines(wide, tiny_dir), price_cap=10.0
    )
    assert find_customer_shuffles(physical_plan(monthly_df)) == INPUT_SIZED_SHUFFLES


def test_revenue_kpis_partitions_are_not_coalesced(wide, tiny_dir):
    kpis_df = quality.compute_revenue_kpis(*lines.read_clean_lines(wide, tiny_dir))
    order_level_nodes = [
        node for node in physical_plan(kpis_df).splitlines() if "invoice_date" in node
    ]
    assert find_customer_shuffles("\n".join(order_level_nodes)) == INPUT_SIZED_SHUFFLES


def test_anomaly_invoices_partitions_are_not_coalesced(wide, tiny_dir):
    assert (
        find_customer_shuffles(physical_plan(revenue.anomaly_invoices(wide, tiny_dir)))
        == INPUT_SIZED_SHUFFLES
    )


def test_anomaly_products_partitions_are_not_coalesced(wide, tiny_dir):
    assert (
        find_customer_shuffles(physical_plan(revenue.anomaly_products(wide, tiny_dir)))
        == INPUT_SIZED_SHUFFLES
    )


def test_revenue_trend_partitions_are_not_coalesced(wide, tiny_dir):
    assert (
        find_customer_shuffles(physical_plan(revenue.revenue_trend(wide, tiny_dir)))
        == INPUT_SIZED_SHUFFLES
    )


def test_weekday_revenue_scans_large_file_in_small_splits(busy, bulky_dir):
    original_conf = busy.conf.getAll
    weekday_df = revenue.revenue_by_weekday(busy, bulky_dir)
    assert count_scan_tasks(weekday_df) == [3]
    assert "GreaterThan(quantity,0)" in physical_plan(weekday_df)
    assert weekday_df._jdf.sparkSession().equals(busy._jsparkSession)
    assert busy.conf.getAll == original_conf
    assert_matches_sql(weekday_df, revenue.WEEKDAY_REVENUE_SQL, bulky_dir)


def test_respects_smaller_configured_split_size(busy, bulky_dir):
    busy.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    assert count_scan_tasks(lines.read_sales(busy, bulky_dir)) == [10]


def test_revenue_kpis_invoice_shuffles_scale_with_input_size(wide, tiny_dir):
    kpis_df = quality.compute_revenue_kpis(*lines.read_clean_lines(wide, tiny_dir))
    assert find_invoice_shuffles(physical_plan(kpis_df)) == INPUT_SIZED_SHUFFLES


def test_revenue_kpis_count_multi_order_invoice_once(spark):
    orders = [{}, {"customer": 2}, {"at": "2024-01-02 10:00"}]
    raw_df = invoice_lines(
        spark,
        [
            make_line(invoice, price=2.0, **order)
            for invoice in ("1", "C1")
            for order in orders
        ],
    )
    kpis = dict(quality.compute_revenue_kpis(*cleaning.clean_lines(raw_df)).collect())
    expected = {
        "invoices": 1,
        "cancelled_invoices": 1,
        "line_items": 3,
        "gross_revenue": 6,
        "return_value_abs": 6,
    }
    assert {name: kpis[name] for name in expected} == expected


def test_anomaly_invoices_invoice_shuffles_scale_with_input_size(wide, tiny_dir):
    assert (
        find_invoice_shuffles(physical_plan(revenue.anomaly_invoices(wide, tiny_dir)))
        == INPUT_SIZED_SHUFFLES
    )


def test_anomaly_invoices_scans_large_file_in_small_splits(busy, bulky_dir):
    invoices_df = revenue.anomaly_invoices(busy, bulky_dir)
    assert count_scan_tasks(invoices_df) == [3]
    assert physical_plan(invoices_df).count("GreaterThanOrEqual(invoice_date") == 6
    assert_matches_sql(invoices_df, revenue.ANOMALY_INVOICES_SQL, bulky_dir)


def test_anomaly_products_invoice_shuffles_scale_with_input_size(wide, tiny_dir):
    assert (
        find_invoice_shuffles(physical_plan(revenue.anomaly_products(wide, tiny_dir)))
        == INPUT_SIZED_SHUFFLES
    )


def test_anomaly_products_scans_large_file_in_small_splits(busy, bulky_dir):
    products_df = revenue.anomaly_products(busy, bulky_dir)
    assert count_scan_tasks(products_df) == [3]
    assert_matches_sql(products_df, revenue.ANOMALY_PRODUCTS_SQL, bulky_dir)


def test_revenue_trend_scans_large_file_in_small_splits(busy, bulky_dir):
    trend_df = revenue.revenue_trend(busy, bulky_dir)
    assert count_scan_tasks(trend_df) == [3]
    assert {origin for _, origin in find_invoice_shuffles(physical_plan(trend_df))} == {
        "REPARTITION_BY_NUM"
    }
    assert_matches_sql(trend_df, revenue.REVENUE_TREND_SQL, bulky_dir)


def test_revenue_trend_shuffle_volume_scales_linearly_with_days(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def count_trend_shuffle_rows(num_days):
        day = F.col("id").cast("int")
        daily_df = session.range(num_days).select(
            F.date_from_unix_date(day).alias("sale_date"), F.sqrt(day).alias("revenue")
        )
        trend_df = with_revenue_trend(daily_df)
        assert len(trend_df.collect()) == num_days
        return count_shuffled_rows(trend_df._jdf.queryExecution().executedPlan())

    assert 0 < count_trend_shuffle_rows(2000) < 4.5 * count_trend_shuffle_rows(500)
