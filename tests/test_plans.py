"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from patronmap.operators.scoring import score_customers
from patronmap.queries import (
    components,
    customers,
    distributions,
    lines,
    revenue,
    segments,
)
from patronmap.sources.exports import get_accepted_lines, parse_records
from patronmap.sources.model_store import load_model
from patronmap.sources.schemas import INVOICE_EXPORTS, NEW_CUSTOMERS
from patronmap.sources.store import TableStore
from tests.support import physical_plan


def find_shuffles(plan):
    return re.findall(r"- Exchange (\w+)", plan)


def test_cleaning_pushes_down_filters_and_shuffles_once(at_scale, tiny_dir):
    plan = physical_plan(lines.read_sales(at_scale, tiny_dir))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert "IsNotNull(customer_id)" in pushed_filters
    assert "GreaterThan(quantity,0)" in pushed_filters
    assert "GreaterThan(unit_price,0.0)" in pushed_filters
    assert find_shuffles(plan) == ["hashpartitioning"]


@pytest.mark.parametrize("query", [revenue.anomaly_invoices, revenue.anomaly_products])
def test_anomaly_date_filters_are_pushed_down(at_scale, tiny_dir, query):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", physical_plan(query(at_scale, tiny_dir))
    )[1]
    assert (
        pushed_filters.count("GreaterThanOrEqual(invoice_date")
        == pushed_filters.count("LessThan(invoice_date")
        == 6
    )


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (customers.prepare_customer_features, "sale_lines", 2),
        (customers.quality_summary, "invoice_lines", 4),
    ],
)
def test_features_and_summary_share_two_sales_scans(
    at_scale, small_dir, query, table, scans, monkeypatch
):
    """Reading from raw invoice lines takes two additional scans to extract the cancellations."""
    dataframe_cls = type(at_scale.range(0))
    plans = []
    checkpoint_row_counts = []
    original_checkpoint = dataframe_cls.checkpoint
    original_write = TableStore.write

    def spy_checkpoint(df):
        plans.append(physical_plan(df))
        checkpointed_df = original_checkpoint(df)
        checkpoint_row_counts.append(checkpointed_df.count())
        return checkpointed_df

    def spy_write(store, name, df):
        plans.append(physical_plan(df))
        return original_write(store, name, df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(TableStore, "write", spy_write)
    query(at_scale, small_dir)
    assert len(re.findall(rf"FileScan .*/{table}\.parquet", "\n".join(plans))) == scans
    assert (
        max(checkpoint_row_counts) < lines.read_sales(at_scale, small_dir).count() / 4
    )


def test_parsing_and_scoring_avoid_shuffles_and_python_udfs(at_scale, tiny_dir):
    input_store = TableStore(at_scale, tiny_dir)
    parsing_plan = physical_plan(
        get_accepted_lines(parse_records(input_store.read(INVOICE_EXPORTS)))
    )
    scoring_plan = physical_plan(
        score_customers(input_store.read(NEW_CUSTOMERS), load_model(input_store))
    )
    assert not re.search("Exchange|Python|Arrow", parsing_plan + scoring_plan)
    assert parsing_plan.count("regexp_extract_all") == 1
    assert "country" not in re.search("ReadSchema: (.*)", scoring_plan)[1]


def test_exact_quantiles_avoid_collecting_groups_in_a_single_task(at_scale, tiny_dir):
    plan = physical_plan(distributions.describe_features(at_scale, tiny_dir))
    assert not re.search("percentile|collect_list|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        revenue.top_countries,
        segments.top_products_by_segment,
        segments.segment_country_mix,
    ],
)
def test_rank_limits_apply_before_shuffle(at_scale, tiny_dir, query):
    assert re.search(
        "WindowGroupLimit .*Partial", physical_plan(query(at_scale, tiny_dir))
    )


def test_outlier_lookup_avoids_shuffle(at_scale, tiny_dir):
    assert (
        find_shuffles(physical_plan(components.component_outliers(at_scale, tiny_dir)))
        == []
    )


@pytest.mark.parametrize(
    "query",
    [
        customers.customer_returns,
        revenue.revenue_trend,
        distributions.feature_histograms,
        distributions.feature_densities,
        distributions.revenue_concentration,
        distributions.spearman_matrix,
        segments.label_sale_lines,
        segments.segment_signature,
    ],
)
def test_queries_avoid_cross_joins_and_python_udfs(at_scale, tiny_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", physical_plan(query(at_scale, tiny_dir))
    )
