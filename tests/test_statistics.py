"""Tests for quantiles, ranks, distributions, correlations and the revenue trend, checked against NumPy and pandas."""

import math
from datetime import date, timedelta
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronmap.config import LOGGED_MODEL_FEATURES
from patronmap.functions import formatting
from patronmap.functions.text import segment_letter
from patronmap.operators import correlation, distributions, quantiles, ranking, revenue
from patronmap.plans.reports import CORRELATION_FEATURES
from patronmap.queries import distributions as queries
from patronmap.small_tables import broadcast_if_small, create_small_table
from tests import brute_force
from tests.samples import make_partitioned_df, make_customer_table
from tests.support import to_sorted_pandas, read_pandas, rows

PROBABILITIES = [0, 0.001, 0.25, 1 / 3, 0.5, 0.99, 1]


@pytest.fixture(scope="module")
def shapes():
    rng = np.random.default_rng(1)
    return {
        "heavy tail": rng.lognormal(0, 4, 30_000),
        "a third tied": np.r_[np.zeros(10_000), rng.random(20_000)],
        "narrow": 1e12 + rng.random(5000),
        "two values": np.repeat([1.0, 2.0], 4000),
        "both signs": rng.standard_cauchy(9000) ** 5,
        "sorted": np.arange(7001.0),
        "signed zeros": np.array([-0.0, 0.0, -1.0, 0.0]),
        "single": np.array([5.0]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }


class TestQuantiles:
    @pytest.mark.parametrize("way", ["two scans", "more scans", "many groups"])
    def test_quantiles_are_exact_on_every_code_path(
        self, at_scale, shapes, way, monkeypatch
    ):
        if way != "two scans":
            monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 3)
        if way == "many groups":
            monkeypatch.setattr(
                quantiles, "broadcast_if_small", partial(broadcast_if_small, limit=20)
            )
        values = [
            (name, value)
            for name, group in shapes.items()
            for value in [*group.tolist(), None, math.nan]
        ]
        df = make_partitioned_df(
            at_scale, [*values, ("only gaps", None)], "shape string, value double"
        )
        summaries = {
            row.shape: row
            for row in quantiles.summarise_groups(
                df, ["shape"], PROBABILITIES
            ).collect()
        }
        assert summaries.keys() == shapes.keys()
        for name, group in shapes.items():
            assert summaries[name].quantiles == pytest.approx(
                np.quantile(group, PROBABILITIES), rel=1e-14
            ), name
            assert summaries[name].n == len(group)
            assert (summaries[name].min_value, summaries[name].max_value) == (
                group.min(),
                group.max(),
            )
            assert summaries[name].mean_value == pytest.approx(group.mean())
            expected_std = (
                pytest.approx(group.std(ddof=1), rel=1e-3) if len(group) > 1 else None
            )
            assert summaries[name].std_dev == expected_std

    def test_empty_input_returns_null_statistics_per_feature(self, spark):
        empty_df = make_customer_table(spark, x=[1.0]).limit(0)
        assert quantiles.compute_exact_quantile(empty_df, "x", 0.5) is None
        assert rows(distributions.describe_features(empty_df, ["x"])) == [
            ("x", 0, *[None] * 7)
        ]
        assert rows(distributions.tail_quantiles(empty_df, "x", [50, 99])) == [
            ("x", 50, None),
            ("x", 99, None),
        ]

    @pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
    def test_approx_quantiles_are_within_rank_error_bound(self, spark, folder, request):
        data_dir = request.getfixturevalue(folder)
        features = read_pandas(data_dir, "stored_features")
        quantile_rows = queries.approx_feature_quantiles(spark, data_dir).collect()
        assert len(quantile_rows) == 24
        for feature, pct, n, value in quantile_rows:
            assert n == len(features)
            assert (
                (features[feature] < value).mean() - 2e-4
                <= pct / 100
                <= (features[feature] <= value).mean() + 2e-4
            )


class TestRanks:
    def test_rank_with_ties_counts_smaller_and_equal_values(self, spark, shapes):
        columns = {
            f"c{i}": np.resize(values, 12_000)
            for i, values in enumerate(shapes.values())
        }
        columns["infinite"] = np.resize([-math.inf, 1.0, math.inf, math.inf], 12_000)
        counts = F.array("smaller", "tied", "present")
        actual = to_sorted_pandas(
            ranking.rank_with_ties(
                make_customer_table(spark, **columns),
                "customer_id",
                list(columns),
                counts,
            )
        )
        for name, values in columns.items():
            (smaller, tied, present), sorted_values = np.stack(actual[name]).T, np.sort(
                values
            )
            assert (smaller == np.searchsorted(sorted_values, values)).all()
            assert (
                smaller + tied == np.searchsorted(sorted_values, values, "right")
            ).all()
            assert (present == len(values)).all()

    def test_running_totals_span_range_partitions(self, spark):
        uncoalesced_session = spark.newSession()
        uncoalesced_session.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", "false"
        )
        spend = np.r_[np.zeros(400), np.random.default_rng(2).normal(5, 9, 800)]
        curve = to_sorted_pandas(
            distributions.revenue_concentration(
                make_customer_table(uncoalesced_session, net_monetary=spend)
            ),
            "spend_rank",
        )
        assert (
            curve.customer_id.tolist()
            == (np.argsort(-spend, kind="stable") + 1).tolist()
        )
        assert curve.spend_rank.tolist() == list(range(1, 1201))
        assert curve.cum_rev.to_numpy() == pytest.approx(
            np.sort(spend)[::-1].cumsum() / spend.sum()
        )

    def test_cumulative_share_is_null_when_total_is_zero(self, spark):
        curve_df = distributions.revenue_concentration(
            make_customer_table(spark, net_monetary=[0.1, 0.2, -0.3])
        )
        assert rows(curve_df.select("cum_rev")) == [(None,)] * 3


class TestDistributions:
    def test_histogram_bins_include_upper_edge(self, spark):
        df = make_customer_table(
            spark, x=[0.0, 0.5, 0.5 + 1e-9, 0.51, 4.0, None], same=[7.0] * 6
        )
        assert rows(distributions.histogram(df, ["x", "same"], 5)) == [
            ("same", 1, 7.0, 7.0, 6),
            ("x", 1, -0.5, 0.5, 3),
            ("x", 2, 0.5, 1.5, 1),
            ("x", 3, 1.5, 2.5, 0),
            ("x", 4, 2.5, 3.5, 0),
            ("x", 5, 3.5, 4.5, 1),
        ]

    def test_log_histogram_counts_out_of_domain_values_in_bin_zero(self, spark):
        assert rows(
            distributions.log_histogram(
                make_customer_table(spark, x=[-1.0, -8.0]), "x", 60
            )
        ) == [(0, None, None, 2)]
        assert rows(
            distributions.log_histogram(make_customer_table(spark, x=[0.0]), "x", 60)
        ) == [(0, None, None, 0), (1, 0.0, 0.0, 1)]

    @staticmethod
    def assert_density(curve, values):
        scaled_iqr = np.subtract(*np.quantile(values, [0.75, 0.25])) / 1.34
        bandwidth = (
            0.9
            * (min(values.std(ddof=1), scaled_iqr) or values.std(ddof=1))
            * len(values) ** -0.2
        )
        grid = np.linspace(values.min(), values.max(), 512)
        z = (grid[:, None] - values) / bandwidth
        exact_density = (
            np.exp(-z * z / 2).mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
        )
        assert curve.grid_point.tolist() == list(range(1, 513))
        assert curve.x.to_numpy() == pytest.approx(grid)
        assert curve.bandwidth.to_numpy() == pytest.approx(bandwidth)
        assert curve.density.to_numpy() == pytest.approx(
            exact_density, abs=0.001 * exact_density.max()
        )

    def test_densities_match_exact_kde_on_sample_data(self, spark, small_dir):
        curves = to_sorted_pandas(
            queries.feature_densities(spark, small_dir), "grid_point"
        )
        features = read_pandas(small_dir, "stored_features")
        for name in LOGGED_MODEL_FEATURES:
            self.assert_density(
                curves[curves.feature == name], features[name].to_numpy()
            )

    def test_densities_handle_outliers_ties_and_constant_columns(self, spark):
        rng = np.random.default_rng(3)
        columns = {
            "outlier": np.r_[rng.normal(size=999), 3000],
            "mostly_tied": np.r_[np.zeros(900), rng.random(100)],
        }
        df = make_customer_table(spark, constant=np.ones(1000), **columns)
        curves = to_sorted_pandas(
            distributions.feature_densities(df, ["constant", *columns]), "grid_point"
        )
        assert set(curves.feature) == set(columns)
        for name, values in columns.items():
            self.assert_density(curves[curves.feature == name], values)

    def test_sample_is_fixed_size_deterministic_and_representative(
        self, spark, large_dir, odd_dir
    ):
        features = read_pandas(large_dir, "stored_features")
        sample = to_sorted_pandas(queries.sample_customers(spark, large_dir))
        assert (
            len(sample)
            == sample.customer_id.nunique()
            == len(sample.merge(features))
            == 1000
        )
        for name in sample:
            sample_cdf = np.searchsorted(
                np.sort(sample[name]), features[name], "right"
            ) / len(sample)
            assert (
                sample_cdf - features[name].rank(method="max", pct=True)
            ).abs().max() < 0.06
        repartitioned_df = spark.read.parquet(
            f"{large_dir}/stored_features.parquet"
        ).repartition(5, "recency")
        assert to_sorted_pandas(
            distributions.sample_customers(repartitioned_df, 1000, seed=1)
        ).customer_id.equals(sample.customer_id)
        assert (
            len(
                to_sorted_pandas(
                    distributions.sample_customers(repartitioned_df, 1000, seed=2)
                ).merge(sample)
            )
            < 100
        )
        assert queries.sample_customers(spark, odd_dir).count() == len(
            read_pandas(odd_dir, "stored_features")
        )


class TestCorrelations:
    @pytest.mark.parametrize("method", correlation.METHODS)
    def test_uses_pairwise_complete_observations(self, spark, method):
        rng = np.random.default_rng(4)
        base = rng.normal(size=300)
        values_with_nans = np.where(
            base > 1, np.nan, (base + rng.normal(size=300)).round()
        )
        columns = {
            "far": 1e9 + base,
            "gaps": values_with_nans,
            "same": np.full(300, 0.1),
        }
        expected = pd.DataFrame(columns).assign(far=columns["far"] - 1e9).corr(method)
        actual_df = correlation.METHODS[method](
            make_customer_table(spark, **columns), list(columns)
        )
        assert rows(actual_df) == [
            ("far", "gaps", pytest.approx(expected.far.gaps)),
            ("far", "same", None),
            ("gaps", "same", None),
        ]

    def test_blocks_merge_by_complete_linkage_and_break_ties_by_name(self, spark):
        correlations = {
            ("a", "d"): 0.9,
            ("b", "d"): 0.9,
            ("a", "b"): 0.2,
            ("b", "c"): 0.5,
            ("a", "c"): -0.5,
        }
        pairs = [(a, b, correlations.get((a, b))) for a, b in combinations("abcde", 2)]
        blocks_df = correlation.correlation_blocks(
            create_small_table(
                spark, pairs, "feature_a string, feature_b string, correlation double"
            )
        )
        assert rows(
            blocks_df.select("feature", F.round("join_height", 9), "first_block")
        ) == [
            ("a", 0.1, "a,d"),
            ("b", 0.5, "b,c"),
            ("c", 0.5, "b,c"),
            ("d", 0.1, "a,d"),
            ("e", 1.0, "a,d,e"),
        ]

    @pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
    def test_blocks_are_contiguous_and_heights_match_linkage_distance(
        self, spark, folder, request
    ):
        data_dir = request.getfixturevalue(folder)
        features = read_pandas(data_dir, "stored_features")[list(CORRELATION_FEATURES)]
        for method, blocks in to_sorted_pandas(
            queries.correlation_blocks(spark, data_dir), "position"
        ).groupby("method"):
            distances = 1 - features.corr(method).fillna(0)
            positions = blocks.set_index("feature").position
            assert positions.tolist() == list(range(1, 14))
            for block in blocks.itertuples():
                members = block.first_block.split(",")
                assert np.ptp(positions[members]) == len(members) - 1
                assert block.join_height == pytest.approx(
                    distances.loc[members, block.feature].drop(block.feature).max()
                )


class TestTrend:
    @staticmethod
    def trend_of(spark, days, amounts):
        daily_rows = [
            (date(2024, 1, 1) + timedelta(int(day)), float(amount))
            for day, amount in zip(days, amounts, strict=True)
        ]
        return revenue.with_revenue_trend(
            create_small_table(spark, daily_rows, "sale_date date, revenue double")
        )

    @pytest.mark.parametrize("size", [1, 4, 19, 35, 120])
    def test_matches_weighted_least_squares_fit(self, spark, size):
        rng = np.random.default_rng(size)
        days = rng.choice([1, 1, 1, 2, 3, 40], size).cumsum()
        amounts = rng.lognormal(8, 1, size)
        actual = to_sorted_pandas(self.trend_of(spark, days, amounts), "sale_date")
        assert actual.trend.to_numpy() == pytest.approx(
            brute_force.local_quadratic_trend(days, amounts), rel=1e-6
        )

    def test_fits_quadratic_exactly_and_ranks_spike_as_top_anomaly(self, spark):
        days = np.array([day for day in range(140) if day % 7])
        amounts = 500 + 3 * days - 0.02 * days**2
        assert (
            to_sorted_pandas(self.trend_of(spark, days, amounts), "sale_date")
            .residual.abs()
            .max()
            < 1e-8
        )
        spiked_df = self.trend_of(spark, days, amounts + 900 * (days == 60))
        assert revenue.collect_anomaly_dates(spiked_df, 1) == [date(2024, 3, 1)]

    def test_fits_long_series_with_large_date_gaps(self, spark):
        rng = np.random.default_rng(7)
        days = rng.choice([1, 2, 900], 1000, p=[0.8, 0.19, 0.01]).cumsum()
        amounts = rng.lognormal(8, 1, 1000)
        actual = to_sorted_pandas(
            self.trend_of(spark, days[::-1], amounts[::-1]), "sale_date"
        )
        assert actual.revenue.tolist() == amounts.tolist()
        assert actual.trend.to_numpy() == pytest.approx(
            brute_force.local_quadratic_trend(days, amounts), rel=1e-6
        )

    @pytest.mark.parametrize("span", [0.2, 1.0, 1.5])
    def test_preserves_input_values_and_nulls(self, spark, span):
        daily_rows = [
            (
                date(2024, 1, 1) + timedelta(day),
                float(day * day),
                day if day % 3 else None,
            )
            for day in range(150)
        ]
        daily_df = create_small_table(
            spark,
            [*daily_rows, (None, 5.0, 1)],
            "sale_date date, revenue double, invoices long",
        )
        actual_df = revenue.with_revenue_trend(daily_df, span)
        assert rows(actual_df.select(*daily_df.columns)) == rows(daily_df)
        assert [row.residual for row in actual_df.collect()] == pytest.approx(
            [0] * 151, abs=1e-8
        )


@pytest.mark.parametrize(
    ("display", "shown"),
    [
        (
            formatting.pounds,
            {1742.5: "£1,742", 1743.5: "£1,744", -12.2: "-£12", -0.4: "£0", None: None},
        ),
        (
            formatting.percent,
            {0.26: "26.0%", 0.0125: "1.2%", 0.2875: "28.8%", 0.5445: "54.4%"},
        ),
        (formatting.percent, {-1e-5: "0.0%", -0.031: "-3.1%", None: None}),
        (formatting.thousands, {5190: "5,190", 12: "12"}),
        (formatting.day_count, {15.5: "15 d", 1200.0: "1200 d"}),
        (formatting.shortened, {"🎁" * 35: "🎁" * 35, "🎁" * 36: "🎁" * 32 + "..."}),
        (
            formatting.feature_label,
            {"log_recency": "recency", "avg_unit_price_winsor": "avg_unit_price"},
        ),
        (segment_letter, {1: "A", 26: "Z", 27: "AA", 53: "BA", 702: "ZZ"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_display_formats(spark, display, shown):
    assert (
        dict(
            make_customer_table(spark, value=list(shown))
            .select("value", display(F.col("value")))
            .collect()
        )
        == shown
    )
