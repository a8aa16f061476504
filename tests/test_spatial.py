"""Tests for distance-threshold spatial clustering, compared with brute-force great-circle distances."""

import numpy as np
import pandas as pd
import pytest

from casetally.operators.spatial import EARTH_RADIUS_KM, MAX_COMPARISONS, cluster_points


def reference_connected_components(points, max_distance_km):
    phi = np.radians(points.latitude.to_numpy())
    theta = np.radians(points.longitude.to_numpy())
    longitude_term = (
        np.outer(np.cos(phi), np.cos(phi)) * np.sin((theta - theta[:, None]) / 2) ** 2
    )
    adjacency = (
        np.sin((phi - phi[:, None]) / 2) ** 2 + longitude_term
        <= np.sin(max_distance_km / (2 * EARTH_RADIUS_KM)) ** 2
    )
    labels = points.key.to_numpy()
    while (
        (next_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return labels


@pytest.mark.parametrize(
    ("max_comparisons", "halvings"),
    [(MAX_COMPARISONS, 40), (2, 40), (0, 1)],
    ids=["compared", "halved", "at limit"],
)
def test_clusters_match_brute_force_at_poles_antimeridian_and_dense_regions(
    spark, monkeypatch, max_comparisons, halvings
):
    monkeypatch.setattr("casetally.operators.spatial._MAX_HALVINGS", halvings)
    rng = np.random.default_rng(0)
    coordinates = np.vstack(
        [
            rng.uniform((-1.5, -1.5), (1.5, 1.5), (300, 2)),
            rng.uniform((89, -180), (90, 180), (80, 2)),
            rng.uniform((20, 179.3), (21, 180.7), (60, 2)),
            # Dense clusters linked only by border points, and a chain spanning about a quarter of the globe.
            *[
                rng.uniform((40, west), (40.04, west + 0.04), (80, 2))
                for west in (10, 10.385, 10.79)
            ],
            np.tile((40.0, 10.0), (40, 1)),
            np.column_stack([np.full(800, -30.0), np.repeat(np.arange(400) * 0.3, 2)]),
        ]
    )
    points = pd.DataFrame(
        {
            "latitude": coordinates[:, 0],
            "longitude": (coordinates[:, 1] + 180) % 360 - 180,
        }
    )
    points = points.assign(key=points.index, month=points.index % 2)
    clustered = cluster_points(
        spark.createDataFrame(points), "month", "key", 30, max_comparisons
    ).toPandas()
    assert len(clustered) == len(points)
    for _, month_points in clustered.groupby("month"):
        np.testing.assert_array_equal(
            month_points.groupby("area").key.transform("min"),
            reference_connected_components(month_points, 30),
        )
