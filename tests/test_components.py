"""Test PCA against a reference singular value decomposition."""

import numpy as np
import pytest

from patronmap.config import MODEL_FEATURES, PcaSettings
from patronmap.errors import DataError
from patronmap.operators import pca
from patronmap.operators.moments import build_modelling_matrix, standardize
from patronmap.queries import components, runs
from tests import brute_force
from tests.samples import make_customer_table
from tests.support import to_sorted_pandas, read_pandas, rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def matrix(data_dir):
    return read_pandas(data_dir, "stored_features")[list(MODEL_FEATURES)].to_numpy(
        float
    )


def test_loadings(spark, data_dir, matrix):
    component_sds, rotation, _ = brute_force.principal_components(matrix)
    actual = to_sorted_pandas(components.pca_loadings(spark, data_dir), "component")
    for i, feature in enumerate(MODEL_FEATURES):
        feature_rows = actual[actual.feature == feature]
        assert feature_rows.loading.to_numpy() == pytest.approx(rotation[i], abs=1e-9)
        assert feature_rows.component_sd.to_numpy() == pytest.approx(component_sds)
        assert feature_rows.feature_mean.to_numpy() == pytest.approx(
            matrix[:, i].mean()
        )
        assert feature_rows.feature_sd.to_numpy() == pytest.approx(
            matrix[:, i].std(ddof=1)
        )


def test_scores(spark, data_dir, matrix):
    actual = to_sorted_pandas(
        components.pca_scores(spark, data_dir), "customer_id", "component"
    )
    assert actual.score.to_numpy() == pytest.approx(
        brute_force.retained_pca_scores(matrix).ravel(), abs=1e-9
    )


def test_biplot(spark, data_dir, matrix):
    _, rotation, scores = brute_force.principal_components(matrix)
    arrow_scale = (
        0.7 * (np.abs(scores).max(axis=0) / np.abs(rotation).max(axis=0))[:2].min()
    )
    actual = (
        to_sorted_pandas(components.biplot_vectors(spark, data_dir), "feature")
        .set_index("feature")
        .loc[list(MODEL_FEATURES)]
    )
    assert actual[["pc1", "pc2"]].to_numpy() == pytest.approx(
        arrow_scale * rotation[:, :2]
    )
    assert actual.arrow_scale.to_numpy() == pytest.approx(arrow_scale)


def test_variance_table(spark, data_dir, matrix):
    eigenvalues = brute_force.principal_components(matrix)[0] ** 2
    actual = to_sorted_pandas(runs.component_report(spark, data_dir), "component")
    assert actual.eigenvalue.to_numpy() == pytest.approx(eigenvalues)
    assert actual.variance_share.to_numpy() == pytest.approx(eigenvalues / 7)
    assert actual.cumulative_share.to_numpy() == pytest.approx(eigenvalues.cumsum() / 7)
    assert actual.keep_kaiser.tolist() == (eigenvalues > 1).tolist()
    assert actual.kept.tolist() == [
        i < brute_force.retained_pca_scores(matrix).shape[1] for i in range(7)
    ]


@pytest.mark.parametrize(
    ("center", "scale"), [(True, False), (False, True), (False, False)]
)
def test_centering_and_scaling_can_be_disabled(spark, center, scale):
    matrix = np.random.default_rng(1).gamma(2, [1, 3, 9], size=(50, 3))
    df = make_customer_table(spark, **dict(zip("abc", matrix.T, strict=True)))
    model = pca.fit_pca(df, ["a", "b", "c"], PcaSettings(center=center, scale=scale))
    actual = to_sorted_pandas(pca.compute_pca_scores(df, model))[
        model.score_columns
    ].to_numpy()
    assert actual == pytest.approx(
        brute_force.principal_components(matrix, center, scale)[2]
    )


def test_higher_variance_target_retains_more_components(spark, tiny_dir):
    features = spark.read.parquet(f"{tiny_dir}/stored_features.parquet")
    component_counts = [
        pca.fit_pca(features, settings=PcaSettings(variance_target=target)).n_components
        for target in (0.1, 1)
    ]
    assert component_counts == [3, 7]


def test_first_feature_determines_sign_when_loadings_tie(spark):
    model = pca.fit_pca(
        make_customer_table(spark, a=[1.0, 2.0, 4.0], b=[9.0, 3.0, 2.0]), ["a", "b"]
    )
    assert np.sign(model.rotation).tolist() == [[1, 1], [-1, 1]]


@pytest.mark.parametrize(
    ("values", "message"),
    [
        ([0.1] * 3, "Constant.*b"),
        ([1.0, None, 2.0], "b: 1"),
        ([1.0, np.inf, np.nan], "b: 2"),
    ],
)
def test_fit_rejects_constant_null_and_non_finite_features(spark, values, message):
    with pytest.raises(DataError, match=message):
        pca.fit_pca(make_customer_table(spark, a=[1.0, 2.0, 4.0], b=values), ["a", "b"])


def test_standardize(spark):
    df = make_customer_table(spark, a=[1, 3, 5], b=[0.1] * 3, c=[1.0, None, 2.0])
    assert rows(standardize(df, ["a"]).select("a")) == [(-1.0,), (0.0,), (1.0,)]
    assert rows(standardize(df, ["a"], scale=False).select("a")) == [
        (-2.0,),
        (0.0,),
        (2.0,),
    ]
    assert rows(build_modelling_matrix(df, ["b"])) == [
        (customer_id, "b", 0.1, None) for customer_id in (1, 2, 3)
    ]
    with pytest.raises(DataError, match="c: 1"):
        build_modelling_matrix(df, ["c"])
