"""Tests comparing approximate and iterative jobs with exact brute-force results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from starmart.analytics.customers import resolve_customer_identities
from starmart.analytics.deliveries import approx_delivery_percentiles
from starmart.analytics.places import cluster_delivery_regions, robust_zip_centres
from starmart.olap.sketches import approx_distinct_cube
from starmart.operators import geometric_median
from tests.comparison import assert_same_rows, connect, run_sql_statement
from tests.exports import write_export


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, source_dir):
    exact = {
        row[:4]: row[4:] for row in run_sql_statement(source_dir, "exact_distinct_cube")
    }
    estimated = {
        row[:4]: row[4:] for row in approx_distinct_cube(spark, source_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for cell, (line_count, *counts) in exact.items():
        assert estimated[cell][0] == line_count
        assert estimated[cell][1:] == pytest.approx(counts, rel=0.05, abs=2)


def test_delivery_percentiles_are_within_rank_tolerance(spark, source_dir):
    exact = {
        (is_total, state): seconds
        for is_total, state, seconds in run_sql_statement(
            source_dir, "delivery_seconds"
        )
    }
    estimated = {
        row[:2]: row[2:]
        for row in approx_delivery_percentiles(spark, source_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (count, *quantiles) in estimated.items():
        seconds, rank_tolerance = exact[group], 0.005 * count + 1
        assert count == len(seconds)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in seconds
            assert (
                bisect_left(seconds, value) + 1 - rank_tolerance
                <= probability * count
                <= bisect_right(seconds, value) + rank_tolerance
            )


def grid_search_min_mean_distance(points: np.ndarray) -> float:
    """Find the minimum mean distance to ``points`` by coarse-to-fine grid search, seeded with input points."""
    steps = np.linspace(-1, 1, 9)
    grid = (steps[:, None] + 1j * steps).ravel()
    candidates, radius = points[:200], 200.0
    for _ in range(70):
        distances = np.abs(candidates[:, None] - points).mean(axis=1)
        candidates = candidates[distances.argmin()] + grid * radius
        radius = radius * 0.75
    return distances.min()


def assert_centroids_are_near_optimal(spark, source_dir, tolerance=0.01):
    query = """SELECT geolocation_zip_code_prefix AS zip, list([geolocation_lat, geolocation_lng]) FROM raw_geolocation
               WHERE zip IS NOT NULL AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 GROUP BY zip"""
    points_by_zip = {
        zip_code: np.array(points) @ [1, 1j]
        for zip_code, points in connect(source_dir).sql(query).fetchall()
    }
    centroids = robust_zip_centres(spark, source_dir, tolerance).collect()
    assert sorted(row[0] for row in centroids) == sorted(points_by_zip)
    for zip_code, count, lat, lng, mean_distance in centroids:
        assert count == len(points_by_zip[zip_code])
        assert mean_distance == pytest.approx(
            np.abs(points_by_zip[zip_code] - complex(lat, lng)).mean(), abs=1e-9
        )
        assert (
            mean_distance
            <= grid_search_min_mean_distance(points_by_zip[zip_code]) * (1 + tolerance)
            + 1e-5
        )


def test_zip_centroids_are_near_optimal(spark, source_dir):
    assert_centroids_are_near_optimal(spark, source_dir)


@pytest.mark.parametrize("tolerance", [0.01, 0.0001])
def test_zip_centroids_are_near_optimal_for_degenerate_clusters(
    spark, tmp_path, tolerance
):
    rng = random.Random(4)
    points = []
    for zip_code in range(150):
        for _ in range(rng.randint(1, 4)):
            lat, lng, stddev = (
                rng.choice([0, 1, -80]),
                rng.choice([0, 1, 2, 170]),
                rng.choice([0, 0, 1e-7, 0.01, 2]),
            )
            cluster_size = rng.choice([1, 20, 21])
            points += [
                (zip_code, rng.gauss(lat, stddev), rng.gauss(lng, stddev))
                for _ in range(cluster_size)
            ]
    assert_centroids_are_near_optimal(
        spark, write_export(tmp_path, raw_geolocation=points), tolerance
    )


def test_tolerance_caps_grid_resolution_for_non_converging_zip(spark, monkeypatch):
    original_condense = geometric_median._condense
    sector_counts = []

    def spy_condense(points, key, sectors):
        sector_counts.append(sectors)
        return original_condense(points, key, sectors)

    def solve_without_converging(groups, key, tolerance):
        return groups.selectExpr(
            key, "centre_x", "centre_y", "1D AS lower", "2D AS upper"
        )

    monkeypatch.setattr(geometric_median, "_condense", spy_condense)
    monkeypatch.setattr(geometric_median, "_solve_groups", solve_without_converging)
    monkeypatch.setattr(geometric_median, "MAX_REFINEMENTS", 4)
    points_df = spark.range(9).selectExpr(
        "id DIV 9 AS zip", "double(id) AS x", "double(id % 3) AS y"
    )
    with pytest.raises(ArithmeticError, match="could not be reached"):
        geometric_median.compute_geometric_medians(points_df, "zip", tolerance=0.001)
    assert sector_counts == [64, 128, 199, 199]


def assert_identities_match_reference(spark, source_dir):
    query = "SELECT customer_id, customer_unique_id FROM (FROM raw_customers UNION BY NAME FROM customer_updates)"
    components, customer_by_unique_id = {}, {}
    for customer_id, unique_id in connect(source_dir).sql(query).fetchall():
        component = components.setdefault(customer_id, {customer_id})
        if unique_id is not None:
            merged = (
                component
                | components[customer_by_unique_id.setdefault(unique_id, customer_id)]
            )
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (customer_id, min(members), len(members))
        for customer_id, members in components.items()
    ]
    assert_same_rows(resolve_customer_identities(spark, source_dir).collect(), expected)


def test_identity_resolution_matches_reference(spark, source_dir):
    assert_identities_match_reference(spark, source_dir)


def test_identity_resolution_handles_long_chain_and_hub(spark, tmp_path):
    chain = [(f"c{i:04}", f"u{i}") for i in range(3000)]
    hub = [(f"h{i}", "shared") for i in range(1000)]
    updates = [
        (i, customer_id, f"u{i + 1}") for i, (customer_id, _) in enumerate(chain)
    ]
    assert_identities_match_reference(
        spark,
        write_export(tmp_path, raw_customers=chain + hub, customer_updates=updates),
    )


def test_regions_match_reference_k_means(spark, source_dir):
    demand = """SELECT customer_zip_code_prefix, count(DISTINCT order_id)
                FROM raw_orders JOIN raw_customers USING (customer_id) GROUP BY 1 ORDER BY 2 DESC, 1"""
    zip_positions = {
        row[0]: complex(*row[1:])
        for row in run_sql_statement(source_dir, "zip_positions")
        if None not in row
    }
    order_counts = [
        row
        for row in connect(source_dir).sql(demand).fetchall()
        if np.isfinite(zip_positions.get(row[0], np.nan))
    ]
    points = np.array([zip_positions[zip_code] for zip_code, _ in order_counts])
    weights = np.array([count for _, count in order_counts])
    centroids, regions = points[:8].copy(), []
    for _ in range(20):
        regions = np.array([np.abs(centroids - point).argmin() for point in points])
        for region in set(regions):
            centroids[region] = np.average(
                points[regions == region], weights=weights[regions == region]
            )
    expected = [
        (*row, int(i) + 1, centroids[i].real, centroids[i].imag)
        for row, i in zip(order_counts, regions)
    ]
    assert_same_rows(cluster_delivery_regions(spark, source_dir).collect(), expected)
