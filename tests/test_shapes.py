"""Tests for curve similarity search and clustering, compared with brute-force pairwise results."""

import numpy as np
import pytest

from casetally.models import shapes
from casetally.operators import clustering
from casetally.operators.neighbours import nearest_neighbours
from casetally.sources.tables import read_table, read_tables
from tests.support import rows, run_statement


def create_vectors_df(spark, matrix):
    return spark.createDataFrame(
        list(enumerate(np.array(matrix, float).tolist())),
        "id bigint, vector array<double>",
    )


def pairwise_cosine_similarity(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.where(np.eye(len(unit_vectors)), -np.inf, unit_vectors @ unit_vectors.T)


@pytest.mark.usefixtures("scattered")
def test_nearest_neighbours_meets_recall_with_small_blocks_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    peaks = rng.uniform(0, 30, (2, 2000, 1))
    widths = rng.uniform(1, 6, (2, 2000, 1))
    waves = np.exp(-(((np.arange(30) - peaks) / widths) ** 2)).sum(axis=0) * rng.gamma(
        9, size=(2000, 30)
    )
    matrix = np.vstack([waves, np.tile(waves[0], (1000, 1))])
    result = (
        nearest_neighbours(create_vectors_df(spark, matrix), 5, block_size=48)
        .toPandas()
        .sort_values(["id", "rank_no"])
    )
    exact_similarity = pairwise_cosine_similarity(matrix)
    assert result.rank_no.tolist() == [1, 2, 3, 4, 5] * len(matrix)
    assert not result.duplicated(["id", "neighbour"]).any()
    np.testing.assert_allclose(
        result.similarity, exact_similarity[result.id, result.neighbour]
    )
    assert (
        result.similarity >= -np.sort(-exact_similarity)[:, :5].ravel() - 0.01
    ).mean() >= 0.93


@pytest.mark.usefixtures("scattered")
def test_nearest_neighbours_returns_all_other_vectors_when_fewer_than_k(spark):
    neighbours_df = nearest_neighbours(
        create_vectors_df(spark, [[1, 0], [3, 1], [0, 2]]), 5
    )
    expected = [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)]
    assert rows(neighbours_df, "id", "rank_no", "neighbour") == expected
    assert nearest_neighbours(create_vectors_df(spark, [[1, 0]]), 5).isEmpty()


def test_similar_places_compares_weekly_totals_excluding_negatives(spark, awkward_dir):
    daily_cases = run_statement("place_days", awkward_dir).to_pandas(
        date_as_object=False
    )
    weekly_cases = daily_cases.groupby(
        ["place_id", daily_cases.report_date.dt.to_period("W")]
    ).new_confirmed.sum()
    curves = weekly_cases[weekly_cases > 0].unstack(fill_value=0)
    result = rows(
        shapes.find_similar_places(read_table(spark, awkward_dir, "global_reports"))
    )
    assert [row[0] for row in result] == curves.index.repeat(5).tolist()
    np.testing.assert_allclose(
        [row[3] for row in result],
        -np.sort(-pairwise_cosine_similarity(curves.to_numpy(float)))[:, :5].ravel(),
    )


def test_k_means_converges_to_same_clusters_regardless_of_partitioning(spark):
    matrix = np.random.default_rng(0).normal(size=(400, 3)) + np.repeat(
        np.eye(4, 3) * 4, 100, axis=0
    )
    clustered_df, centroids = clustering.k_means(create_vectors_df(spark, matrix), 4)
    _, labels, distances = map(
        np.array, zip(*rows(clustered_df, "id", "cluster_no", "distance"))
    )
    centroid_distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        centroids, [matrix[labels == label].mean(axis=0) for label in range(4)]
    )
    np.testing.assert_array_equal(labels, centroid_distances.argmin(axis=1))
    np.testing.assert_allclose(distances, centroid_distances.min(axis=1))
    reclustered_df, _ = clustering.k_means(
        create_vectors_df(spark, matrix).repartition(3), 4
    )
    assert rows(reclustered_df, "id", "cluster_no") == rows(
        clustered_df, "id", "cluster_no"
    )


def test_k_means_caps_cluster_count_at_distinct_vector_count(spark):
    clustered_df, centroids = clustering.k_means(
        create_vectors_df(spark, [[0, 1]] * 50 + [[1, 0], [1, 1]]), 5
    )
    assert len(centroids) == 3
    assert rows(clustered_df.groupBy("cluster_no").count(), "count") == [
        (1,),
        (1,),
        (50,),
    ]


def test_k_means_converges_from_poor_initial_centroids(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_fit_centres", lambda *_: np.array([[0.0], [1.0]]))
    _, centroids = clustering.k_means(
        create_vectors_df(spark, [[0], [1], [2], [9], [20], [22]]), 2
    )
    assert centroids.ravel().tolist() == [3, 21]


def test_k_means_reseeds_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "_fit_centres", lambda *_: np.array([[0.0], [100.0], [200.0]])
    )
    _, centroids = clustering.k_means(
        create_vectors_df(spark, [[0], [1], [10], [20]]), 3
    )
    assert sorted(centroids.ravel()) == [0.5, 10, 20]


def test_cluster_states_returns_normalized_mean_curves(spark, awkward_dir):
    reports_df, demographics_df = read_tables(
        spark, awkward_dir, "global_reports", "demographics"
    )
    states, mean_curves = (
        result.toPandas()
        for result in shapes.cluster_states(reports_df, demographics_df)
    )
    daily_cases = (
        run_statement("state_days", awkward_dir)
        .to_pandas(date_as_object=False)
        .merge(demographics_df.toPandas())
    )
    monthly_cases = daily_cases.groupby(
        ["country", "state", daily_cases.report_date.dt.to_period("M")]
    ).new_confirmed.sum()
    cases = monthly_cases[monthly_cases > 0].unstack(fill_value=0).sort_index(axis=1)
    curves = cases.div(cases.sum(axis=1), axis=0)
    states = states.set_index(["country", "state"])
    assert sorted(states.index) == sorted(curves.index)
    states = states.loc[curves.index]
    centroids = curves.groupby(states.cluster_no).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        mean_curves.pivot(index="cluster_no", columns="month_start"),
        centroids,
        atol=1e-12,
    )
    residuals = curves - centroids.loc[states.cluster_no].to_numpy()
    np.testing.assert_allclose(
        states.distance, np.linalg.norm(residuals, axis=1), atol=1e-9
    )


def test_nearest_neighbours_raises_when_recall_target_is_not_met(spark):
    vectors_df = create_vectors_df(spark, np.random.default_rng(0).random((200, 12)))
    with pytest.raises(RuntimeError, match="did not reach a recall"):
        nearest_neighbours(vectors_df, 5, tolerance=0, block_size=2, max_passes=1)
