"""Brute-force reference implementations that share no code with the library."""

import math
from collections.abc import Iterable

import numpy as np


def to_lon_lat(x: float, y: float) -> tuple[float, float]:
    """Convert EPSG:5179 to longitude/latitude per Snyder's "Map Projections: A Working Manual"."""
    semi_major = 6378137.0
    flattening = 1 / 298.257222101
    scale = 0.9996
    e2 = flattening * (2 - flattening)
    ep2 = e2 / (1 - e2)
    nodes, weights = np.polynomial.legendre.leggauss(8)

    def meridian_radius(latitude):
        return semi_major * (1 - e2) / (1 - e2 * np.sin(latitude) ** 2) ** 1.5

    origin_lat = footpoint_lat = math.radians(38)
    for _ in range(4):
        half_span = (footpoint_lat - origin_lat) / 2
        arc = half_span * (
            weights @ meridian_radius(origin_lat + half_span * (1 + nodes))
        )
        footpoint_lat += ((y - 2_000_000) / scale - arc) / meridian_radius(
            footpoint_lat
        )
    normal_radius = semi_major / math.sqrt(1 - e2 * math.sin(footpoint_lat) ** 2)
    t = math.tan(footpoint_lat) ** 2
    c = ep2 * math.cos(footpoint_lat) ** 2
    d = (x - 1_000_000) / normal_radius / scale
    lat_series = (
        d**2 / 2
        - (5 + 3 * t + 10 * c - 4 * c**2 - 9 * ep2) * d**4 / 24
        + (61 + 90 * t + 298 * c + 45 * t**2 - 252 * ep2 - 3 * c**2) * d**6 / 720
    )
    lon_series = (
        d
        - (1 + 2 * t + c) * d**3 / 6
        + (5 - 2 * c + 28 * t - 3 * c**2 + 8 * ep2 + 24 * t**2) * d**5 / 120
    )
    latitude = (
        footpoint_lat
        - normal_radius
        * math.tan(footpoint_lat)
        / meridian_radius(footpoint_lat)
        * lat_series
    )
    return 127.5 + math.degrees(lon_series / math.cos(footpoint_lat)), math.degrees(
        latitude
    )


def haversine_metres(lon_a, lat_a, lon_b, lat_b, radius: float = 6371008.8):
    """Return the haversine distance in metres."""
    lon_a, lat_a, lon_b, lat_b = map(np.radians, (lon_a, lat_a, lon_b, lat_b))
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * radius
        * np.arcsin(np.sqrt(np.clip(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term, 0, 1)))
    )


def mean_silhouette(x, y, weight, cluster) -> float | None:
    """Return the mean silhouette score, repeating each point `weight` times."""
    x, y, cluster = (
        np.repeat(np.asarray(values), weight) for values in (x, y, cluster)
    )
    labels = np.unique(cluster)
    if len(labels) == 1:
        return None
    membership = cluster[:, None] == labels
    distance_sums = np.hypot(x[:, None] - x, y[:, None] - y) @ membership
    sizes = membership.sum(axis=0)
    scores = []
    for cluster_mask, distances in zip(membership, distance_sums):
        if sizes[cluster_mask][0] == 1:
            scores.append(0.0)
            continue
        a = distances[cluster_mask][0] / (sizes[cluster_mask][0] - 1)
        b = (distances[~cluster_mask] / sizes[~cluster_mask]).min()
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return float(np.mean(scores))


def centroid_distances(x, y, weight, cluster) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance to its assigned and to its nearest weighted centroid."""
    x, y, weight = (np.asarray(values, float) for values in (x, y, weight))
    cluster_idx = np.unique(np.asarray(cluster), return_inverse=True)[1]
    cluster_weights = np.bincount(cluster_idx, weight)
    centroid_x, centroid_y = (
        np.bincount(cluster_idx, weight * coords) / cluster_weights for coords in (x, y)
    )
    distances = np.hypot(x[:, None] - centroid_x, y[:, None] - centroid_y)
    return distances[np.arange(len(x)), cluster_idx], distances.min(axis=1)


def connected_components(cells: Iterable[tuple[int, int]]) -> set[frozenset]:
    """Find the 8-connected components of grid cells by flood fill."""
    unvisited, components = set(cells), set()
    while unvisited:
        component, stack = set(), [unvisited.pop()]
        while stack:
            row, column = stack.pop()
            component.add((row, column))
            neighbours = {
                (row + r, column + c) for r in (-1, 0, 1) for c in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbours
            stack.extend(neighbours)
        components.add(frozenset(component))
    return components


def min_max_scale(values, upper_bound: float):
    """Min-max scale a pandas Series to [0, upper_bound]. A constant Series yields all NaN."""
    return upper_bound * (values - values.min()) / (values.max() - values.min())


def predict_with_trees(trees, features: np.ndarray) -> np.ndarray:
    """Sum the leaf values of the stored trees, traversing one row and one node at a time."""
    totals = np.zeros(len(features))
    for tree in trees.itertuples():
        for row_idx, row in enumerate(features.astype(np.float32).astype(float)):
            node = 0
            while tree.left[node] != node:
                node = tree.left[node] + (
                    row[tree.feature[node]] > tree.threshold[node]
                )
            totals[row_idx] += tree.value[node]
    return totals
