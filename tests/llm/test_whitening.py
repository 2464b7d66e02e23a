"""Tests that whitening from distinct vectors and their counts matches an SVD of the full matrix."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from spendspark.llm import queries
from spendspark.llm.whitening import ExactMean, Whitening, whiten
from tests.llm.texts import make_embeddings_df


def make_correlated_points(seed, n_points, n_dims=6, offset=10**12):
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(n_points, n_dims)) @ rng.normal(0, 40, (n_dims, n_dims))
    ).astype(np.int64) + offset


def whiten_with_svd(points, train_points, n_components):
    """Return the whitened points and explained variance ratios, using an SVD of the centred training points."""
    mean = (train_points - train_points[0]).mean(axis=0)
    _, singular_values, axes = np.linalg.svd(
        train_points - train_points[0] - mean, full_matrices=False
    )
    whitening_matrix = (
        axes[:n_components].T
        / singular_values[:n_components]
        * math.sqrt(len(train_points))
    )
    return (points - train_points[0] - mean) @ whitening_matrix, singular_values[
        :n_components
    ] ** 2 / (singular_values**2).sum()


def exact_squared_deviations(points, train_points):
    return (
        (
            (
                len(train_points) * points.astype(object)
                - train_points.astype(object).sum(axis=0)
            )
            ** 2
        )
        .sum(axis=1)
        .tolist()
    )


def assert_same_up_to_sign(actual, expected):
    actual = np.array(actual)
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_svd_with_duplicate_vectors_and_large_offset(count_copies):
    points = make_correlated_points(1, 900)
    points[::3] = points[0]
    whitened_df, model, error = whiten(
        make_embeddings_df(list(enumerate(points.tolist()))), 4, count_copies
    )
    train_points = points if count_copies else np.unique(points, axis=0)
    actual = whitened_df.toArrow().sort_by("vec_id")
    expected, explained = whiten_with_svd(points, train_points, 4)
    assert_same_up_to_sign(actual["whitened"].to_pylist(), expected)
    np.testing.assert_allclose(model.explained, explained)
    assert actual["deviation"].to_pylist() == exact_squared_deviations(
        points, train_points
    )
    assert actual["copies"].to_pylist() == [300, 1, 1] * 300
    assert model.mean.n == len(train_points) and error < 1e-10


def test_join_spreads_duplicate_rows_across_partitions(spark, many_partitions):
    whitened_df = whiten(make_embeddings_df([(7, [1, 2])] * 4000 + [(8, [2, 1])])).rows
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        partition_sizes = [
            row["count"]
            for row in whitened_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(partition_sizes) == 4001 and max(partition_sizes) < 800


def test_fitted_model_whitens_unseen_vectors_and_reports_error():
    train_points = make_correlated_points(2, 300)
    test_points = make_correlated_points(3, 50)
    model = whiten(make_embeddings_df(list(enumerate(train_points.tolist()))), 3).model
    whitened_df, _, error = whiten(
        make_embeddings_df(list(enumerate(test_points.tolist()))), model=model
    )
    expected = whiten_with_svd(test_points, train_points, 3)[0]
    assert_same_up_to_sign(
        [row.whitened for row in whitened_df.orderBy("vec_id").collect()], expected
    )
    assert error == pytest.approx(
        np.abs(np.cov(expected.T, bias=True) - np.eye(3)).max()
    )


@pytest.mark.parametrize(
    "points", [make_correlated_points(4, 40, offset=2**62).tolist(), [[3, 4]], []]
)
def test_model_save_and_load_round_trips_exactly(spark, tmp_path, points):
    model = whiten(make_embeddings_df(list(enumerate(points))), 4).model
    model.save(spark, str(tmp_path / "model"))
    loaded = Whitening.load(spark, str(tmp_path / "model"))
    assert (loaded.mean, loaded.total_variance) == (model.mean, model.total_variance)
    assert np.array_equal(loaded.axes, model.axes) and np.array_equal(
        loaded.variances, model.variances
    )


def test_rejects_model_with_too_few_dimensions():
    with pytest.raises(ValueError, match="for 2 dimensions"):
        whiten(
            make_embeddings_df([(1, [1, 2, 3])]),
            model=Whitening(ExactMean(1, (0, 0)), np.eye(2), np.ones(2), 2.0),
        )


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [2**62, -5])] * 3])
def test_zero_variance_input_has_no_components(rows):
    whitened_df, model, error = whiten(make_embeddings_df(rows))
    assert [(row.deviation, row.whitened) for row in whitened_df.collect()] == [
        (0, [])
    ] * len(rows)
    assert (
        model.mean.sums
        == tuple(map(sum, zip(*(vector for _, vector in rows), strict=True)))
        and error == 0
    )


def test_deviation_is_exact_within_int64_and_null_on_overflow():
    limit = math.isqrt(2**63 - 1)
    vectors = np.array([[limit], [limit + 1], [2**32], [2**40]])
    assert ExactMean(1, (0,)).deviations(vectors).to_pylist() == [
        limit**2,
        None,
        None,
        None,
    ]


def test_whitened_embeddings_query_matches_svd(spark, sample_folder):
    embeddings = pq.read_table(f"{sample_folder}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(64 * np.array(embeddings["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    result = (
        queries.whitened_embeddings(spark, sample_folder)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(points), 32)
        for name in result.column_names
    }
    expected, explained = whiten_with_svd(points, points, 32)
    assert list(actual) == [
        "vec_id",
        "component",
        "n",
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    ]
    assert (actual["vec_id"].T == embeddings["vec_id"].to_numpy()).all() and (
        actual["component"] == range(1, 33)
    ).all()
    assert (actual["n"] == len(points)).all() and (
        actual["deviation"].T == exact_squared_deviations(points, points)
    ).all()
    assert_same_up_to_sign(actual["whitened"], expected)
    assert (
        np.allclose(actual["explained"], explained)
        and actual["identity_error"].max() < 1e-10
    )
