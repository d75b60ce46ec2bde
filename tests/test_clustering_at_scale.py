"""Tests for the optimisations that let the iterative clustering jobs scale to large tables."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronmap.config import ClusterSettings
from patronmap.functions import outlines
from patronmap.operators import gap, hierarchy, linkage
from patronmap.operators.cells import summarise_points
from tests import brute_force
from tests.samples import COMPONENTS, make_blobs, make_score_table


def estimated_bytes(df):
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def make_singleton_clusters(spark, points):
    return make_score_table(spark, points).select(
        F.col("customer_id").alias("id"), F.array(*COMPONENTS).alias("mean")
    )


def make_single_box_table(points):
    common_fields = {
        "size": 1,
        "height": 0.0,
        "spread": 0.0,
        "weights": [1.0],
        "box": [{"low": -np.inf, "high": np.inf}] * 3,
    }
    rows = [
        {"id": cluster_id, "mean": point, "outline": point, **common_fields}
        for cluster_id, point in enumerate(points.tolist())
    ]
    return pa.Table.from_pylist(rows)


def assert_last_heights_are_exact(points, linkage_name):
    heights = (
        outlines.merge_within_box(make_single_box_table(points), linkage_name)
        .drop_null()["height"]
        .to_pylist()
    )
    expected = [
        height
        for _, _, height in brute_force.full_hierarchical_clustering(
            points, linkage_name
        )[0]
    ]
    assert sorted(heights, reverse=True)[:9] == pytest.approx(expected, rel=1e-9)


def test_plan_size_estimates_do_not_compound_across_box_splits(spark):
    partitioned_df = linkage._in_boxes(
        make_singleton_clusters(spark, np.arange(64)[:, None] * [1, 0, 0]),
        3,
        2,
        shift=0.0,
    )
    assert estimated_bytes(partitioned_df).bit_length() < 200


def test_plan_size_estimates_do_not_compound_across_passes(spark):
    tree = linkage.build_linkage_tree(
        make_score_table(spark, make_blobs(120)[0]),
        COMPONENTS,
        "average",
        box_clusters=80,
    )
    assert estimated_bytes(tree.merges) < 2**20


def test_slightly_oversized_box_is_split_only_once(spark):
    clusters = make_singleton_clusters(spark, np.random.default_rng(0).random((300, 3)))
    assert (
        linkage._in_boxes(clusters, 3, 250, shift=0.0).select("box").distinct().count()
        == 2
    )


def test_box_size_limit_grows_while_many_clusters_remain(spark, monkeypatch):
    limits, original_in_boxes = [], linkage._in_boxes

    def spy_in_boxes(clusters, dimensions, limit, shift):
        limits.append(limit)
        return original_in_boxes(clusters, dimensions, limit, shift)

    monkeypatch.setattr(linkage, "_in_boxes", spy_in_boxes)
    points = np.random.default_rng(0).random((600, 3))
    tree = linkage.build_linkage_tree(
        make_score_table(spark, points), COMPONENTS, "complete", box_clusters=100
    )
    assert limits[:2] == [100, 200]
    assert tree.merges.count() == 599


@pytest.mark.parametrize("name", linkage.NON_WARD_LINKAGES)
def test_merge_within_box_is_exact_with_few_neighbour_searches(name, monkeypatch):
    calls = []
    original_nearest = outlines._BoxClusters.nearest
    monkeypatch.setattr(
        outlines._BoxClusters,
        "nearest",
        lambda *args: calls.append(1) or original_nearest(*args),
    )
    points = np.random.default_rng(0).normal(size=(500, 3))
    assert_last_heights_are_exact(points, name)
    assert len(calls) < 100


@pytest.mark.parametrize("name", linkage.NON_WARD_LINKAGES)
def test_neighbour_search_is_robust_to_rounding_in_distant_dense_cluster(name):
    points = np.random.default_rng(0).normal(size=(10, 3))
    points[:5] = points[:5] * 1e-3 + 1e6
    assert_last_heights_are_exact(points, name)


@pytest.mark.parametrize("name", linkage.NON_WARD_LINKAGES)
def test_merge_within_box_completes_with_tied_distances(name):
    lattice = np.indices((6, 6, 6), dtype=float).reshape(3, -1).T
    assert (
        outlines.merge_within_box(make_single_box_table(lattice), name)[
            "merged_into"
        ].null_count
        == 1
    )


def test_trees_share_initial_partitioning_and_do_not_split_final_box(
    spark, monkeypatch
):
    calls, original_in_boxes = [], linkage._in_boxes
    monkeypatch.setattr(
        linkage,
        "_in_boxes",
        lambda *args, shift: calls.append(1) or original_in_boxes(*args, shift),
    )
    trees = hierarchy.build_linkage_trees(
        make_score_table(spark, np.random.default_rng(0).random((2500, 3))), COMPONENTS
    )
    assert [tree.merges.count() for tree in trees] == [2499, 2499]
    assert len(calls) == 1


def test_uniform_scan_reproduces_points_of_requested_reference_sets(spark, monkeypatch):
    monkeypatch.setattr(gap, "POINTS_PER_BLOCK", 40)
    extents = {"pc1": 7.3, "pc2": 0.0, "pc3": 1e-3}
    expected = gap.generate_reference_sets(spark, extents, 101, 4, 5).toPandas()
    scan = gap.uniform_scan(spark, extents, 101, 5)
    blocks = [
        block
        for batch in scan.rows([1, 3]).toArrow().to_batches()
        for block in scan.unpack(batch, [1, 3])
    ]
    assert len(blocks) == 6
    for set_id in (1, 3):
        actual = np.vstack(
            [points for block_set_id, points in blocks if block_set_id == set_id]
        )
        assert (
            actual.tolist()
            == expected[expected.uniform_set == set_id][COMPONENTS].to_numpy().tolist()
        )


def test_converged_reference_sets_are_skipped_in_later_passes(spark, monkeypatch):
    sets_per_pass = []
    original_uniform_scan = gap.uniform_scan

    def spy_uniform_scan(*args):
        scan = original_uniform_scan(*args)
        return scan._replace(
            rows=lambda set_ids: sets_per_pass.append(len(set_ids))
            or scan.rows(set_ids)
        )

    monkeypatch.setattr(gap, "uniform_scan", spy_uniform_scan)
    df = make_score_table(spark, make_blobs(1500)[0])
    settings = ClusterSettings(max_cells=100, gap_sets=6)
    gap.compute_reference_dispersion(
        df, summarise_points(df, COMPONENTS, settings.max_cells), [4], settings
    )
    assert sets_per_pass[0] == 6 > sets_per_pass[-1]
