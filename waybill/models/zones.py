"""Service zones: k-means clusters of delivery locations.

Distances are Euclidean, in degrees. Centroids are initialised on a coarse density grid, so only a
few passes over all deliveries are needed to converge.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, expr, lit

from waybill.functions.positions import grid_cell, has_valid_coordinates
from waybill.operators.shipments import get_last_arrived_events
from waybill.runtime.scratch import materialize

ZONES = 12

# A centroid has converged once it is within this many degrees of the mean of its deliveries.
TOLERANCE = 0.04

# The grid is refined only while it has fewer cells than this per zone. Its size is therefore
# bounded by the 65,341 cells of the first grid, or 64 times that of a grid below the threshold.
CELLS_PER_ZONE = 20
GRID_REFINEMENTS = (1, 8, 64, 512, 4096, 32768)

SEEDING_ATTEMPTS = 8
SEEDING_PASSES = 50


def delivery_zones(
    events: DataFrame, num_zones: int = ZONES, seed: int = 0
) -> DataFrame:
    """Return each delivered shipment's last valid position, with its zone and zone centroid."""
    deliveries = get_last_arrived_events(
        events.filter(has_valid_coordinates()).filter("status = 'delivered'")
    )
    locations = materialize(deliveries.select("shipment_id", "latitude", "longitude"))
    centroids = _refine_centroids(
        locations, _init_centroids(_density_grid(locations, num_zones), num_zones, seed)
    )
    return _with_nearest_centroid(locations, centroids).drop("squared_distance")


def _with_nearest_centroid(locations: DataFrame, centroids: np.ndarray) -> DataFrame:
    squared_distance_exprs = ", ".join(
        f"pow(latitude - ({latitude}D), 2) + pow(longitude - ({longitude}D), 2)"
        for latitude, longitude in centroids.tolist()
    )
    zone_id = col("zone_id")
    return (
        locations.selectExpr("*", f"array({squared_distance_exprs}) AS squares")
        .selectExpr(
            *locations.columns,
            "int(array_position(squares, array_min(squares)) - 1) AS zone_id",
            "array_min(squares) AS squared_distance",
        )
        .withColumn("centre_latitude", lit(centroids[:, 0])[zone_id])
        .withColumn("centre_longitude", lit(centroids[:, 1])[zone_id])
    )


def _refine_centroids(locations: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters at the farthest point."""
    while True:
        zones = (
            _with_nearest_centroid(locations, centroids)
            .groupBy("zone_id")
            .agg(expr("array(avg(latitude), avg(longitude)) AS mean"))
            .collect()
        )
        assigned_ids = [zone.zone_id for zone in zones]
        empty_ids = sorted(set(range(len(centroids))) - set(assigned_ids))
        farthest_point = (
            _find_farthest_point(locations, centroids) if empty_ids else None
        )
        if farthest_point:
            centroids[empty_ids[0]] = farthest_point
            continue
        means = np.array([zone.mean for zone in zones]).reshape(-1, 2)
        if (np.linalg.norm(means - centroids[assigned_ids], axis=1) <= TOLERANCE).all():
            return centroids
        centroids[assigned_ids] = means


def _find_farthest_point(
    locations: DataFrame, centroids: np.ndarray
) -> tuple[float, float] | None:
    candidates = _with_nearest_centroid(locations, centroids).filter(
        "squared_distance > 0"
    )
    farthest_first = candidates.orderBy(
        desc("squared_distance"), "latitude", "longitude"
    )
    return farthest_first.select("latitude", "longitude").first()


def _density_grid(locations: DataFrame, num_zones: int) -> np.ndarray:
    """Return the mean latitude, mean longitude and delivery count of each non-empty grid cell."""
    for cells_per_degree in GRID_REFINEMENTS:
        cell_keys = [
            grid_cell(name, cells_per_degree) for name in ("latitude", "longitude")
        ]
        cell_stats = locations.groupBy(*cell_keys).agg(
            avg("latitude"), avg("longitude"), count("*")
        )
        grid = np.array(sorted(cell_stats.collect())).reshape(-1, 5)[:, 2:]
        if len(grid) >= min(CELLS_PER_ZONE * num_zones, grid[:, 2].sum() / 2):
            break
    return grid


def _init_centroids(grid: np.ndarray, num_zones: int, seed: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several weighted k-means++ runs on the grid."""
    if not len(grid):
        return np.zeros((num_zones, 2))
    points, weights = grid[:, :2], grid[:, 2]
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centroids[:, 0]) ** 2 + (
            points[:, 1:] - centroids[:, 1]
        ) ** 2

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((num_zones, 2))
        sampling_weights = weights
        for zone_id in range(num_zones):
            centroids[zone_id] = rng.choice(
                points, p=sampling_weights / sampling_weights.sum()
            )
            point_costs = weights * squared_distances(centroids[: zone_id + 1]).min(
                axis=1
            )
            sampling_weights = point_costs if point_costs.any() else weights
        for _ in range(SEEDING_PASSES):
            member_weights = (
                squared_distances(centroids).argmin(axis=1) == np.c_[:num_zones]
            ) * weights
            zone_weights = member_weights.sum(axis=1, keepdims=True)
            new_centroids = np.divide(
                member_weights @ points,
                zone_weights,
                out=centroids.copy(),
                where=zone_weights > 0,
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        return centroids

    candidates = [run_kmeans() for _ in range(SEEDING_ATTEMPTS)]
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
