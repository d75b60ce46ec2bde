"""Test cells, k-means, hierarchical clustering and diagnostics against brute force, with exact and approximate cells."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, MODEL_FEATURES
from patronmap.errors import DataError
from patronmap.operators import (
    agreement,
    gap,
    hierarchy,
    kmeans,
    segmentation,
    silhouette,
    stability,
)
from patronmap.operators.cells import (
    MEAN_DISTANCE_POWER,
    SUM_OF_SQUARES_POWER,
    summarise_points,
)
from patronmap.operators.labelling import get_segment_letters
from patronmap.operators.linkage import (
    HEIGHT_TOLERANCE,
    NON_WARD_LINKAGES,
    _in_boxes,
    build_linkage_tree,
)
from patronmap.queries import clustering as queries
from patronmap.small_tables import create_small_table
from tests import brute_force
from tests.samples import (
    COMPONENTS,
    make_blobs,
    make_skewed_points,
    make_score_table,
    make_customer_table,
)
from tests.support import (
    assert_good_kmeans,
    assert_labels_ordered_by_spend,
    assert_same_table,
    to_sorted_pandas,
    read_pandas,
    rows,
)

SETTINGS = DEFAULTS.clustering
CENTER_COLUMNS = [f"center_{name}" for name in COMPONENTS]


def read_stored_points(data_dir):
    return read_pandas(data_dir, "stored_scores")[COMPONENTS].to_numpy()


def make_collinear_points(*x_coords):
    return [[x, 0, 0] for x in x_coords]


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


class TestCells:
    def test_raises_when_max_passes_is_exceeded(self, spark, monkeypatch):
        monkeypatch.setattr("patronmap.operators.cells.MAX_PASSES", 1)
        with pytest.raises(DataError, match="too many scales"):
            summarise_points(
                make_score_table(spark, make_skewed_points(6000)), COMPONENTS, 300
            )

    @pytest.mark.parametrize("power", [MEAN_DISTANCE_POWER, SUM_OF_SQUARES_POWER])
    def test_cells_cover_each_point_once_and_respect_max_cells(self, spark, power):
        points = make_skewed_points(6000)
        df = make_score_table(spark, points)
        cells = summarise_points(df, COMPONENTS, 300, power)
        assert 300 / 8 <= len(cells) <= 300
        assert not cells.exact
        cell_indices, cell_ids = to_sorted_pandas(cells.locate(df)).cell.factorize()
        assert np.array_equal(
            [cell_ids, np.bincount(cell_indices)], [cells.ids, cells.sizes.astype(int)]
        )
        assert cells.means == pytest.approx(
            brute_force.cluster_means(points, cell_indices)
        )
        assert cells.sizes @ cells.spreads == pytest.approx(
            brute_force.within_ss(points, cell_indices)
        )

    def test_multiscale_outliers_do_not_degrade_resolution(self, spark):
        inliers = np.random.default_rng(1).normal(size=(5000, 3))
        cells = summarise_points(
            make_score_table(spark, [*inliers, *make_collinear_points(1e3, -1e6, 1e9)]),
            COMPONENTS,
            500,
        )
        assert cells.sizes @ cells.spreads < 0.1 * (inliers**2).sum()

    def test_cells_are_independent_of_partitioning(self, spark):
        df = make_score_table(spark, make_skewed_points(3000))
        original, repartitioned = (
            summarise_points(input_df, COMPONENTS, 200)
            for input_df in (df, df.repartition(5, "pc2"))
        )
        assert np.array_equal(original.ids, repartitioned.ids)
        assert np.array_equal(original.sizes, repartitioned.sizes)

    def test_summary_is_exact_when_point_count_equals_max_cells(self, spark):
        assert summarise_points(
            make_score_table(spark, make_blobs(200)[0]), COMPONENTS, 200
        ).exact

    @pytest.mark.parametrize("value", [np.nan, np.inf, None])
    def test_rejects_null_and_non_finite_coordinates(self, spark, value):
        with pytest.raises(DataError, match="finite"):
            summarise_points(
                make_customer_table(spark, pc1=[1.0, value, 2.0]), ["pc1"], 100
            )


class TestKMeans:
    def test_labels_centers_sizes_and_wcss_are_consistent(self, spark, data_dir):
        points = read_stored_points(data_dir)
        actual = to_sorted_pandas(queries.fit_kmeans(spark, data_dir))
        assert set(actual.k) == {2, 3}
        for k, fit in actual.groupby("k"):
            labels = fit.raw_cluster.to_numpy()
            assert_good_kmeans(points, labels, k)
            assert fit[CENTER_COLUMNS].to_numpy() == pytest.approx(
                brute_force.cluster_means(points, labels)[labels - 1]
            )
            assert (fit.cluster_size == np.bincount(labels)[labels]).all()
            assert fit.groupby("raw_cluster").within_ss.first().sum() == pytest.approx(
                brute_force.within_ss(points, labels)
            )

    def test_elbow_curve(self, spark, data_dir):
        points = read_stored_points(data_dir)
        curve = to_sorted_pandas(
            queries.elbow_curve(spark, data_dir), "k", "raw_cluster"
        )
        assert curve.groupby("k").size().to_dict() == {k: k for k in range(2, 11)}
        assert curve.wcss.is_monotonic_decreasing
        for k, fit in curve.groupby("k"):
            distances = brute_force.distances(points, fit[CENTER_COLUMNS].to_numpy())
            assert (
                fit.cluster_size.tolist()
                == np.bincount(distances.argmin(axis=1)).tolist()
            )
            assert fit.wcss.to_numpy() == pytest.approx(
                (distances.min(axis=1) ** 2).sum()
            )
            assert fit.wcss.iloc[0] <= 1.02 * brute_force.lowest_within_ss(
                points, k, starts=3 + 40_000 // len(points)
            )

    def test_fit_on_coarse_cells_is_refined_on_all_points(self, spark):
        points = make_skewed_points(6000)
        settings = replace(SETTINGS, k=6, max_cells=100)
        df = make_score_table(spark, points)
        fit = kmeans.fit_kmeans(df, COMPONENTS, settings)
        assert_good_kmeans(
            points,
            to_sorted_pandas(df.withColumn("label", fit.cluster)).label.to_numpy(),
            6,
        )
        refit = kmeans.fit_kmeans(df.repartition(3, "pc3"), COMPONENTS, settings)
        assert refit.centers == pytest.approx(fit.centers)

    def test_k_cannot_exceed_distinct_point_count(self, spark):
        df = make_score_table(spark, make_collinear_points(0.1, 0.7) * 1500)
        fits = kmeans.sweep_kmeans(
            df, summarise_points(df, COMPONENTS, 2000), range(2, 11)
        )
        assert [(k, fit.sizes.tolist(), fit.wcss) for k, fit in fits.items()] == [
            (2, [1500, 1500], pytest.approx(0))
        ]
        with pytest.raises(DataError, match="3 distinct points"):
            kmeans.fit_kmeans(df, COMPONENTS)

    def test_empty_cluster_is_reseeded_at_farthest_point(self, spark):
        df = make_score_table(spark, make_collinear_points(0, 1, 10, 11, 50))
        fit = kmeans.refine_kmeans(
            df,
            COMPONENTS,
            {(0, 3): np.array(make_collinear_points(0, 10, -999), dtype=float)},
        )[0, 3]
        assert fit.means[:, 0].tolist() == [0.5, 10.5, 50]

    def test_wcss_decreases_with_k_despite_poor_initialisation(
        self, spark, monkeypatch
    ):
        df = make_score_table(spark, make_collinear_points(0, 1, 2, 100, 101, 200, 201))
        initial_centers = {
            (0, 3): np.array(make_collinear_points(1.0, 100.5, 200.5)),
            (0, 4): np.array(make_collinear_points(0.0, 1.0, 2.0, 150.5)),
        }
        monkeypatch.setattr(kmeans, "_best_starts", lambda *_: initial_centers)
        fits = kmeans.sweep_kmeans(df, summarise_points(df, COMPONENTS, 100), [3, 4])
        assert fits[4].wcss < fits[3].wcss == 3
        assert fits[4].sizes.all()

    def test_ties_resolve_to_first_center_in_sql_and_batch_prediction(self, spark):
        fit = kmeans.KMeansFit(
            tuple(COMPONENTS),
            np.array(make_collinear_points(0, 2), dtype=float),
            None,
            None,
            None,
        )
        actual = make_score_table(spark, make_collinear_points(1, 1.5)).select(
            fit.cluster, kmeans.predict_clusters([fit, fit])
        )
        assert rows(actual) == [(1, [1, 1]), (2, [2, 2])]


class TestSilhouette:
    def test_distances_are_not_squared(self, spark):
        df = make_score_table(
            spark, make_collinear_points(0, 1, 4, 6), segment=list("AABB")
        )
        actual = to_sorted_pandas(silhouette.compute_silhouette_widths(df, COMPONENTS))
        assert actual.width.tolist() == pytest.approx([4 / 5, 3 / 4, 3 / 7, 7 / 11])
        assert actual.mean_width.to_numpy() == pytest.approx(0.653734, abs=1e-6)

    def test_handles_singletons_duplicate_points_and_single_segment(self, spark):
        duplicates_df = silhouette.compute_silhouette_widths(
            make_score_table(spark, [[0.1, 0.2, 0.3]] * 4, segment=list("AAAB")),
            COMPONENTS,
        )
        assert rows(duplicates_df.drop("customer_id").distinct()) == [
            ("A", 0.0, 0.0, 0.0, 0.0),
            ("B", None, 0.0, 0.0, 0.0),
        ]
        single_segment_df = silhouette.compute_silhouette_widths(
            make_score_table(spark, make_collinear_points(0, 2), segment=list("AA")),
            COMPONENTS,
        )
        assert rows(single_segment_df) == [
            (customer_id, "A", 2.0, None, None, None) for customer_id in (1, 2)
        ]

    @staticmethod
    def assert_close_widths(actual, points):
        intra_distances, inter_distances, widths = brute_force.silhouette(
            points, actual.segment.to_numpy()
        )
        assert np.allclose(
            actual.own_distance.fillna(0), intra_distances, rtol=0.005, atol=0
        )
        assert np.allclose(actual.other_distance, inter_distances, rtol=0.005, atol=0)
        assert np.allclose(actual.mean_width, widths.mean(), atol=0.002)

    def test_widths_of_stored_segments(self, spark, data_dir):
        customers = read_pandas(data_dir, "stored_scores").merge(
            read_pandas(data_dir, "stored_segments")
        )
        actual = to_sorted_pandas(queries.silhouette_widths(spark, data_dir))
        assert actual[["customer_id", "segment"]].equals(
            customers[["customer_id", "segment"]]
        )
        self.assert_close_widths(actual, customers[COMPONENTS].to_numpy())

    def test_widths_of_skewed_segments(self, spark):
        points = make_skewed_points(9000)
        df = make_score_table(
            spark, points, segment=np.where(points[:, 0] > 1, "A", "B")
        )
        self.assert_close_widths(
            to_sorted_pandas(silhouette.compute_silhouette_widths(df, COMPONENTS)),
            points,
        )

    def test_extreme_outlier_does_not_reduce_precision_for_other_points(self, spark):
        points = np.array([*make_collinear_points(1e9), *make_blobs(50)[0]])
        df = make_score_table(spark, points, segment=np.resize(["A", "B"], len(points)))
        actual = to_sorted_pandas(silhouette.compute_silhouette_widths(df, COMPONENTS))
        intra_distances, inter_distances, _ = brute_force.silhouette(
            points, actual.segment.to_numpy()
        )
        assert np.allclose(
            [actual.own_distance[1:], actual.other_distance[1:]],
            [intra_distances[1:], inter_distances[1:]],
            rtol=1e-8,
        )

    def test_cells_approximate_mean_silhouette_and_dispersion(self, spark):
        points, true_labels = make_blobs(4000, spread=4)
        labellings = [true_labels + 1, np.where(points[:, 0] > 3, 1, 2)]
        df = make_score_table(
            spark,
            points,
            first=labellings[0].astype("int32"),
            second=labellings[1].astype("int32"),
        )
        actual = rows(
            silhouette.compute_separation_metrics(
                df, summarise_points(df, COMPONENTS, 500), F.array("first", "second"), 2
            )
        )
        for (_, k, mean_silhouette, dispersion), labels in zip(
            actual, labellings, strict=True
        ):
            assert k == labels.max()
            assert mean_silhouette == pytest.approx(
                brute_force.silhouette(points, labels)[2].mean(), abs=0.005
            )
            assert dispersion == pytest.approx(
                brute_force.dispersion(points, labels), rel=0.005
            )

    @pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
    def test_curve_with_exact_cells(self, spark, folder, request):
        data_dir = request.getfixturevalue(folder)
        points = read_stored_points(data_dir)
        curve = to_sorted_pandas(
            queries.silhouette_curve(spark, data_dir), "k", "raw_cluster"
        )
        for _, fit in curve.groupby("k"):
            labels = brute_force.distances(
                points, fit[CENTER_COLUMNS].to_numpy()
            ).argmin(axis=1)
            assert fit.mean_silhouette.to_numpy() == pytest.approx(
                brute_force.silhouette(points, labels)[2].mean()
            )
        assert curve.best.equals(curve.k == curve.k[curve.mean_silhouette.idxmax()])

    def test_curve_with_approximate_cells(self, spark, large_dir):
        points = read_stored_points(large_dir)
        curve = to_sorted_pandas(
            queries.silhouette_curve(spark, large_dir), "k", "raw_cluster"
        )
        for fit in (curve[curve.k == k] for k in (3, 10)):
            labels = brute_force.distances(
                points, fit[CENTER_COLUMNS].to_numpy()
            ).argmin(axis=1)
            expected = brute_force.silhouette(points, labels)[2].mean()
            assert fit.mean_silhouette.to_numpy() == pytest.approx(expected, abs=0.01)


class TestGap:
    @staticmethod
    def uniform_log_dispersions(points, k, num_sets):
        centred = points - points.mean(axis=0)
        extents = np.ptp(
            centred @ np.linalg.svd(centred, full_matrices=False)[2].T, axis=0
        )
        reference_sets = (
            np.random.default_rng(5).random((num_sets, *points.shape)) * extents
        )
        return np.log(
            [
                brute_force.dispersion(
                    sample, brute_force.best_kmeans(sample, k, starts=8)
                )
                for sample in reference_sets
            ]
        )

    def test_matches_direct_simulation(self, spark, odd_dir):
        points = read_stored_points(odd_dir)
        actual = to_sorted_pandas(queries.gap_statistic(spark, odd_dir), "k").set_index(
            "k"
        )
        assert actual.index.tolist() == list(range(1, 11))
        assert actual.chosen.sum() == 1
        assert actual.gap.to_numpy() == pytest.approx(
            actual.expected_log_w - actual.log_w
        )
        for k in (1, 3, 10):
            simulated = self.uniform_log_dispersions(points, k, 50)
            observed_dispersion = brute_force.dispersion(
                points, brute_force.best_kmeans(points, k, starts=100)
            )
            assert actual.log_w[k] == pytest.approx(
                np.log(observed_dispersion), abs=0.03
            )
            assert actual.expected_log_w[k] == pytest.approx(
                simulated.mean(), abs=0.025
            )
            assert 0.6 < actual.standard_error[k] / simulated.std(ddof=1) < 1.6

    def test_reference_sets_larger_than_max_cells_match_full_size_simulation(
        self, spark
    ):
        points = make_blobs(3000)[0]
        df = make_score_table(spark, points)
        reference_df = gap.compute_reference_dispersion(
            df, summarise_points(df, COMPONENTS, SETTINGS.max_cells), [1, 4]
        )
        for k, expected_log_w, standard_error in reference_df.collect():
            simulated = self.uniform_log_dispersions(points, k, 20)
            assert expected_log_w == pytest.approx(simulated.mean(), abs=0.01)
            assert 0.5 < standard_error / simulated.std(ddof=1) < 2

    @pytest.mark.parametrize(
        ("gaps", "wanted"),
        [
            ([1.0, 1.5, 1.59, 2.0], 2),
            ([1.0, 2.0, 3.0, 4.0], 4),
            ([2.0, 1.0, 5.0, 1.0], 1),
        ],
    )
    def test_chooses_first_k_within_one_standard_error_of_next(
        self, spark, gaps, wanted
    ):
        df = create_small_table(
            spark,
            [(k, value, 0.1) for k, value in enumerate(gaps, 1)],
            "k int, gap double, standard_error double",
        )
        assert rows(gap.choose_k(df).where("chosen").select("k")) == [(wanted,)]


class TestHierarchy:
    @pytest.mark.parametrize(
        ("linkage", "top"), [("ward", 6.363961), ("complete", 6), ("average", 4.5)]
    )
    def test_merge_heights_match_hand_computed_values(self, spark, linkage, top):
        df = make_score_table(spark, make_collinear_points(0, 1, 4, 6))
        if linkage == "ward":
            tree = hierarchy.build_ward_tree(summarise_points(df, COMPONENTS, 100))
            merges = hierarchy.get_last_merges(spark, tree)
        else:
            merges = build_linkage_tree(df, COMPONENTS, linkage).last_merges()
        assert rows(merges) == [
            (1, 2, 2, pytest.approx(top)),
            (2, 1, 1, 2),
            (3, 1, 1, 1),
        ]

    @staticmethod
    def assert_is_the_exact_tree(spark, points, linkage, **tree_kwargs):
        df, (expected_merges, expected_labels) = make_score_table(
            spark, points
        ), brute_force.full_hierarchical_clustering(points, linkage)
        tree = build_linkage_tree(df, df.columns[1:], linkage, **tree_kwargs)
        actual = np.array(rows(tree.last_merges()))[:, 1:]
        assert actual[:, :2].tolist() == [list(merge[:2]) for merge in expected_merges]
        assert actual[:, 2] == pytest.approx(
            [merge[2] for merge in expected_merges], rel=HEIGHT_TOLERANCE
        )
        assert (
            to_sorted_pandas(tree.with_cluster(df, 3, "cluster")).cluster.tolist()
            == expected_labels.tolist()
        )

    @pytest.mark.parametrize("customers", [4334, 19_900])
    @pytest.mark.parametrize("linkage", NON_WARD_LINKAGES)
    def test_large_trees_of_stored_scores_are_exact(
        self, spark, large_dir, linkage, customers
    ):
        self.assert_is_the_exact_tree(
            spark, read_stored_points(large_dir)[:customers], linkage
        )

    @pytest.mark.parametrize("linkage", NON_WARD_LINKAGES)
    def test_tree_is_exact_with_skew_duplicates_outliers_and_small_boxes(
        self, spark, linkage
    ):
        self.assert_is_the_exact_tree(
            spark, make_skewed_points(1500), linkage, box_clusters=300
        )

    def test_box_size_limit_holds_with_extreme_outlier(self, spark):
        df = make_score_table(
            spark, [*make_collinear_points(-1e9), *make_blobs(900)[0]]
        )
        clusters = df.select(
            F.col("customer_id").alias("id"), F.array(*COMPONENTS).alias("mean")
        )
        sizes = [
            size
            for _, size in _in_boxes(clusters, 3, 400, shift=0.4)
            .groupBy("box")
            .count()
            .collect()
        ]
        assert sum(sizes) == 901 and max(sizes) <= 400

    def test_merges_and_cuts_match_brute_force(self, spark, store):
        points = np.random.default_rng(6).standard_t(3, size=(70, 3))
        points[:9] = points[9]
        store.write("stored_scores", make_score_table(spark, points))
        merges = to_sorted_pandas(
            queries.linkage_merges(spark, store.root), "clusters_left"
        )
        cuts = to_sorted_pandas(queries.complete_average_linkage(spark, store.root))
        ward_labels = cuts[cuts.linkage == "average"].ward_cluster
        for linkage in hierarchy.LINKAGES:
            steps = brute_force.agglomerate(points, linkage)[::-1]
            actual = merges[merges.linkage == linkage][
                ["smaller_size", "larger_size", "height"]
            ].to_numpy()
            assert actual == pytest.approx(np.array([merge for merge, _ in steps[:9]]))
            labels = (
                ward_labels
                if linkage == "ward"
                else cuts[cuts.linkage == linkage].raw_cluster
            )
            assert [
                np.flatnonzero(labels == cluster_id).tolist()
                for cluster_id in (1, 2, 3)
            ] == sorted(map(sorted, steps[2][1]))
        for _, cut in cuts.groupby("linkage"):
            assert (
                cut.cluster_size
                == cut.groupby("raw_cluster").raw_cluster.transform("size")
            ).all()
            assert cut.adjusted_rand.to_numpy() == pytest.approx(
                brute_force.adjusted_rand(cut.raw_cluster, cut.ward_cluster)
            )

    def test_duplicate_points_merge_at_height_zero(self, spark):
        ward_tree = hierarchy.build_ward_tree(
            summarise_points(
                make_score_table(spark, make_collinear_points(0, 0, 0, 2)),
                COMPONENTS,
                100,
            )
        )
        assert rows(hierarchy.get_last_merges(spark, ward_tree)) == [
            (1, 1, 3, pytest.approx(6**0.5)),
            (2, 1, 2, 0),
            (3, 1, 1, 0),
        ]
        average_tree = build_linkage_tree(
            make_score_table(spark, make_collinear_points(0, 0, 0, 2)),
            COMPONENTS,
            "average",
        )
        assert rows(average_tree.last_merges()) == [
            (1, 1, 3, 2),
            (2, 1, 2, 0),
            (3, 1, 1, 0),
        ]

    def test_all_linkages_recover_true_clusters_with_approximate_cells(self, spark):
        points, true_labels = make_blobs(5000, spread=0.7)
        actual = to_sorted_pandas(
            segmentation.compute_linkage_sensitivity(
                make_score_table(spark, points),
                COMPONENTS,
                replace(SETTINGS, max_cells=200),
            )
        )
        assert actual.adjusted_rand.to_numpy() == pytest.approx(1)
        assert brute_force.adjusted_rand(
            actual[actual.linkage == "complete"].raw_cluster, true_labels
        ) == pytest.approx(1)

    def test_top_ward_merges_have_near_optimal_wcss(self, spark, data_dir):
        points = read_stored_points(data_dir)
        merges = to_sorted_pandas(queries.ward_merges(spark, data_dir), "clusters_left")
        assert merges.clusters_left.tolist() == list(range(1, 10))
        assert merges.height.is_monotonic_decreasing
        assert merges.smaller_size[0] + merges.larger_size[0] == len(points)
        remaining_wcss = (
            points.var(axis=0).sum() * len(points) - (merges.height**2).cumsum() / 2
        )
        assert remaining_wcss[8] <= 1.25 * brute_force.lowest_within_ss(
            points, 10, starts=5
        )

        segments = to_sorted_pandas(queries.ward_segments(spark, data_dir))
        assert segments.raw_cluster.unique().tolist() == [1, 2, 3]
        assert set(zip(segments.cluster_source, segments.k, strict=True)) == {
            ("hclust", 3)
        }
        assert brute_force.within_ss(
            points, segments.raw_cluster.to_numpy()
        ) == pytest.approx(remaining_wcss[1])
        assert remaining_wcss[1] <= 1.2 * brute_force.lowest_within_ss(
            points, 3, starts=5
        )
        assert_labels_ordered_by_spend(
            segments.merge(read_pandas(data_dir, "stored_features")), "segment"
        )

    def test_segment_letters_break_ties_by_cluster_id_and_sort_null_spend_last(
        self, spark
    ):
        df = make_customer_table(
            spark, raw_cluster=[1, 2, 3, 3, 4], net_monetary=[None, -5.0, 1.0, 9.0, 5.0]
        )
        assert get_segment_letters(df, 5) == ("D", "C", "A", "B", "E")


class TestStability:
    def test_inclusion_rate_matches_sampling_with_replacement(self):
        resampler = stability.make_resampler(4000, seed=1)
        inclusion_masks = np.column_stack(
            [
                resampler(np.arange(-2000, 2000), resample_id)
                for resample_id in range(50)
            ]
        )
        assert inclusion_masks.mean(axis=0) == pytest.approx(1 - np.exp(-1), abs=0.03)
        assert np.abs(np.corrcoef(inclusion_masks.T) - np.eye(50)).max() < 0.08

    @pytest.mark.parametrize("data_dir", ["small_dir", "large_dir"], indirect=True)
    def test_kmeans_matches_direct_bootstrap(self, spark, data_dir):
        customers = read_pandas(data_dir, "stored_scores").merge(
            read_pandas(data_dir, "stored_segments")
        )
        rng, jaccard_scores = np.random.default_rng(7), []
        for _ in range(100):
            sample = customers.iloc[
                np.unique(rng.integers(len(customers), size=len(customers)))
            ]
            original_mask = (
                sample.segment.to_numpy()[:, None, None]
                == np.array(list("ABC"))[:, None]
            )
            refit_mask = brute_force.lloyd_kmeans(
                sample[COMPONENTS].to_numpy(), 3, rng
            )[:, None, None] == np.arange(3)
            jaccard_scores.append(
                (
                    (original_mask & refit_mask).sum(axis=0)
                    / (original_mask | refit_mask).sum(axis=0)
                ).max(axis=1)
            )
        actual = to_sorted_pandas(queries.bootstrap_kmeans(spark, data_dir), "segment")
        assert actual.customers.tolist() == customers.groupby("segment").size().tolist()
        assert actual.mean_jaccard.to_numpy() == pytest.approx(
            np.mean(jaccard_scores, axis=0), abs=0.04
        )
        assert actual.dissolved.to_numpy() == pytest.approx(
            50 * (np.array(jaccard_scores) <= 0.5).mean(axis=0), abs=8
        )
        assert actual.recovered.to_numpy() == pytest.approx(
            50 * (np.array(jaccard_scores) > 0.75).mean(axis=0), abs=10
        )

    def test_true_clusters_are_stable_and_arbitrary_segments_are_not(self, spark):
        points, true_labels = make_blobs(3000, spread=0.05)
        labels = np.where(
            true_labels == 0, "real", np.where(np.arange(3000) % 2, "odd", "even")
        )
        labels[-1] = "lone"
        df = make_score_table(spark, points, segment=labels)
        settings = replace(SETTINGS, resamples=20)

        def run_bootstrap(points_df):
            return stability.bootstrap_kmeans(
                points_df,
                summarise_points(points_df, COMPONENTS, 200),
                settings=settings,
            )

        actual = run_bootstrap(df)
        assert rows(actual.select("segment", "dissolved", "recovered", "band")) == [
            ("even", 20, 0, "unstable"),
            ("lone", 20, 0, "unstable"),
            ("odd", 20, 0, "unstable"),
            ("real", 0, 20, "highly stable"),
        ]
        assert_same_table(run_bootstrap(df.repartition(3, "pc1")), actual)

    def test_ward_matches_brute_force_on_same_resamples(self, spark):
        points = np.random.default_rng(8).normal(size=(40, 3))
        settings = replace(SETTINGS, resamples=6)
        points[:4] = points[4]
        df = make_score_table(spark, points)
        resampler = stability.make_resampler(40, settings.seed)

        def fit_ward_clusters(indices):
            _, clusters = brute_force.agglomerate(points[indices], "ward")[-3]
            return sorted(
                (set(indices[list(cluster)]) for cluster in clusters), key=min
            )

        jaccard_scores = []
        for indices in (
            np.flatnonzero(resampler(np.arange(1, 41), resample_id))
            for resample_id in range(6)
        ):
            original_clusters = [
                cluster & set(indices) for cluster in fit_ward_clusters(np.arange(40))
            ]
            jaccard_scores.append(
                [
                    max(
                        len(original & refit) / len(original | refit)
                        for refit in fit_ward_clusters(indices)
                    )
                    for original in original_clusters
                ]
            )
        tree = hierarchy.build_ward_tree(summarise_points(df, COMPONENTS, 100))
        actual = to_sorted_pandas(
            stability.bootstrap_ward(df, tree, settings), "raw_cluster"
        )
        assert actual.mean_jaccard.to_numpy() == pytest.approx(
            np.mean(jaccard_scores, axis=0)
        )
        assert (
            actual.dissolved.tolist()
            == (np.array(jaccard_scores) <= 0.5).sum(axis=0).tolist()
        )
        assert (
            actual.recovered.tolist()
            == (np.array(jaccard_scores) > 0.75).sum(axis=0).tolist()
        )

    @pytest.mark.parametrize("standardise", [False, True])
    def test_ward_stability_on_cells_matches_exact_ward_for_overlapping_clusters(
        self, spark, large_dir, standardise
    ):
        raw_points = read_stored_points(large_dir)[:4334]
        points = (
            (raw_points - raw_points.mean(axis=0)) / raw_points.std(axis=0, ddof=1)
            if standardise
            else raw_points
        )
        df = make_score_table(spark, points)
        resampler = stability.make_resampler(len(points), SETTINGS.seed)
        tree = hierarchy.build_ward_tree(
            summarise_points(df, COMPONENTS, SETTINGS.max_cells)
        )
        original_labels = to_sorted_pandas(
            hierarchy.assign_hierarchical_clusters(df, 3, cluster=tree)
        ).cluster.to_numpy()
        jaccard_scores = []
        for in_sample in (
            resampler(np.arange(1, len(points) + 1), resample_id)
            for resample_id in range(30)
        ):
            original_mask = (
                original_labels[in_sample, None, None] == np.arange(1, 4)[:, None]
            )
            refit_mask = brute_force.full_hierarchical_clustering(
                points[in_sample], "ward"
            )[1][:, None, None] == np.arange(1, 4)
            jaccard_scores.append(
                (
                    (original_mask & refit_mask).sum(axis=0)
                    / (original_mask | refit_mask).sum(axis=0)
                ).max(axis=1)
            )
        actual = stability.compute_ward_stability(
            make_score_table(spark, raw_points), COMPONENTS, standardise=standardise
        )
        actual = to_sorted_pandas(actual, "raw_cluster")
        standard_error = np.std(jaccard_scores, axis=0, ddof=1) * np.sqrt(
            1 / 30 + 1 / 50
        )
        assert actual.customers.tolist() == np.bincount(original_labels)[1:].tolist()
        assert (
            np.abs(actual.mean_jaccard - np.mean(jaccard_scores, axis=0))
            < 3 * standard_error
        ).all()

    def test_ward_recovers_true_clusters_with_approximate_cells(self, spark, store):
        store.write("stored_scores", make_score_table(spark, make_blobs(2500)[0]))
        actual = to_sorted_pandas(
            queries.bootstrap_ward(spark, store.root), "raw_cluster"
        )
        assert actual.customers.sum() == 2500
        assert actual.recovered.tolist() == [50] * 3


class TestAgreement:
    def test_known_contingency_table(self, spark):
        counts = np.array([[1152, 486, 1], [1484, 2, 1], [2, 1206, 0]])
        first, second = (
            np.repeat(labels.ravel(), counts.ravel())
            for labels in np.indices(counts.shape)
        )
        df = make_customer_table(
            spark, first=first, second=second, renamed=np.array(list("ZXY"))[second]
        )
        assert agreement.compute_adjusted_rand(df, "first", "second") == pytest.approx(
            0.397136, abs=1e-6
        )
        assert agreement.compute_adjusted_rand(df, "renamed", "first") == pytest.approx(
            0.397136, abs=1e-6
        )
        crosstab = to_sorted_pandas(
            agreement.crosstab_clusters(df, "first", "second", range(3)),
            "first",
            "second",
        )
        assert crosstab.customers.tolist() == counts.ravel().tolist()
        assert crosstab[crosstab.best_match].second.tolist() == [0, 0, 1]

    @pytest.mark.parametrize("labels", [[1], [1, 1, 1], [1, 2, 3]])
    def test_adjusted_rand_is_undefined_for_trivial_clusterings(self, spark, labels):
        assert (
            agreement.compute_adjusted_rand(
                make_customer_table(spark, first=labels, second=labels),
                "first",
                "second",
            )
            is None
        )


@pytest.mark.parametrize("data_dir", ["odd_dir", "small_dir"], indirect=True)
class TestSensitivity:
    def test_scaled_components(self, spark, data_dir):
        points = read_stored_points(data_dir)
        actual = to_sorted_pandas(queries.scale_sensitivity(spark, data_dir))
        assert_good_kmeans(points, actual.raw_cluster.to_numpy())
        assert_good_kmeans(
            points / points.std(axis=0), actual.scaled_cluster.to_numpy()
        )
        expected_ari = brute_force.adjusted_rand(
            actual.raw_cluster, actual.scaled_cluster
        )
        assert actual.adjusted_rand.to_numpy() == pytest.approx(expected_ari)
        assert (actual.robust == (expected_ari > 0.7)).all()

    def test_gross_spend(self, spark, data_dir):
        actual = to_sorted_pandas(
            queries.gross_spend_sensitivity(spark, data_dir)
        ).merge(read_pandas(data_dir, "stored_features"))
        for spend_type in ("net", "gross"):
            columns = [
                name.replace("log_net", f"log_{spend_type}") for name in MODEL_FEATURES
            ]
            assert_good_kmeans(
                brute_force.retained_pca_scores(actual[columns].to_numpy(float)),
                actual[f"{spend_type}_segment"].to_numpy(),
            )
            assert_labels_ordered_by_spend(actual, f"{spend_type}_segment")
        assert actual.moved.equals(actual.net_segment != actual.gross_segment)
        assert actual.adjusted_rand.to_numpy() == pytest.approx(
            brute_force.adjusted_rand(actual.net_segment, actual.gross_segment)
        )

    def test_top_spenders(self, spark, data_dir):
        actual = to_sorted_pandas(
            queries.top_spender_sensitivity(spark, data_dir)
        ).merge(read_pandas(data_dir, "stored_features"))
        assert actual.top_spender.equals(
            actual.net_monetary > actual.net_monetary.quantile(0.99)
        )
        for customers, segment_col in (
            (actual, "full_segment"),
            (actual[~actual.top_spender], "trimmed_segment"),
        ):
            assert_good_kmeans(
                brute_force.retained_pca_scores(
                    customers[list(MODEL_FEATURES)].to_numpy(float)
                ),
                customers[segment_col].to_numpy(),
            )
            assert_labels_ordered_by_spend(customers, segment_col)
        assert actual.trimmed_segment.notna().all()
        assert actual.adjusted_rand.to_numpy() == pytest.approx(
            brute_force.adjusted_rand(actual.full_segment, actual.trimmed_segment)
        )


def test_scale_sensitivity_rejects_constant_component(spark):
    with pytest.raises(DataError, match="Constant"):
        segmentation.compute_scale_sensitivity(
            make_score_table(spark, make_collinear_points(1, 2, 3, 4)), COMPONENTS
        )
