"""Per-group geometric medians with a guaranteed error bound.

Iterating over all points would take dozens of passes, and solving a whole group in one task would
fail on skewed data. Instead, Spark aggregates each group into the cells of a log-polar grid, which
is fine near its origin and coarse far away. The number of cells is bounded regardless of the
number of points, so a single task can solve each aggregated group.

Distances to the cell centroids give a lower bound on the optimal mean distance and, combined with
the cell variances, an upper bound on the achieved mean distance. In the rare case that a group's
bounds are too far apart, it is re-aggregated on a finer grid around the current estimate. The finest
grid depends only on the tolerance; once it is reached, further passes only move the grid's origin.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    atan2,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    hypot,
    lit,
    log,
    pandas_udf,
    percentile_approx,
)

from starmart.operators.combining import (
    broadcast_if_small,
    join_for_grouping,
    prepare_lookup_table,
    union_all,
)
from starmart.runtime import checkpoint

# Serialize the solver with the tasks, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECTORS = 64
MAX_REFINEMENTS = 20
# Distances below this are negligible. Used as the radius of the innermost cells and as the absolute tolerance.
RESOLUTION = 1e-6
SOLVER_STEPS = 500


def compute_geometric_medians(
    points: DataFrame, key: str, tolerance: float
) -> DataFrame:
    """Compute the geometric median (``centre_x``, ``centre_y``) per ``key``. ``x`` and ``y`` must be finite.

    The mean distance from a centre to its points exceeds the optimum by at most the relative
    ``tolerance``, plus twice ``RESOLUTION``.
    """
    axis_medians = [
        percentile_approx(axis, 0.5, 100).alias(f"centre_{axis}") for axis in "xy"
    ]
    grid_origins = prepare_lookup_table(points.groupBy(key).agg(*axis_medians))
    has_converged = col("upper") <= col("lower") * (1 + tolerance) + 2 * RESOLUTION
    converged_dfs = []
    for refinement in range(MAX_REFINEMENTS):
        sectors = min(SECTORS << refinement, sectors_for_tolerance(tolerance))
        groups = _condense(join_for_grouping(points, grid_origins, key), key, sectors)
        solutions = checkpoint(_solve_groups(groups, key, tolerance / 4))
        converged_dfs.append(solutions.where(has_converged).drop("lower", "upper"))
        unconverged_df = solutions.where(~has_converged).drop("lower", "upper")
        if unconverged_df.isEmpty():
            return union_all(converged_dfs)
        grid_origins = broadcast_if_small(unconverged_df)
    raise ArithmeticError(
        f"A tolerance of {tolerance} could not be reached for every {key}."
    )


def sectors_for_tolerance(tolerance: float) -> int:
    """Return the sector count at which a grid centred on the median adds at most ``tolerance / 2`` relative error.

    A cell that spans the angle ``a`` at distance ``d`` has a variance below ``(a * d) ** 2``, and so
    adds a relative error of less than ``a ** 2 / 2`` to the upper bound.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive.")
    return max(SECTORS, math.ceil(2 * math.pi / math.sqrt(tolerance)))


def _condense(points: DataFrame, key: str, sectors: int) -> DataFrame:
    """Return one row per group with each cell's mean x and y offsets from the grid origin, point count and variance."""
    step = 2 * math.pi / sectors
    offsets = points.withColumns(
        {"dx": expr("x - centre_x"), "dy": expr("y - centre_y")}
    )
    ring = floor(log(greatest(hypot("dx", "dy"), lit(RESOLUTION))) / step)
    sector = floor(atan2("dy", "dx") / step)
    cells = offsets.groupBy(key, "centre_x", "centre_y", ring, sector).agg(
        expr("array(avg(dx), avg(dy), count(*), var_pop(dx) + var_pop(dy))").alias(
            "cell"
        )
    )
    return cells.groupBy(key, "centre_x", "centre_y").agg(
        flatten(collect_list("cell")).alias("cells")
    )


def _solve_groups(groups: DataFrame, key: str, tolerance: float) -> DataFrame:
    def solve_batch(batch: pd.Series) -> pd.DataFrame:
        solutions = [
            _solve_weiszfeld(cells.reshape(-1, 4), tolerance) for cells in batch
        ]
        return pd.DataFrame(solutions, columns=["dx", "dy", "lower", "upper"])

    solve_udf = pandas_udf(
        solve_batch, "dx double, dy double, lower double, upper double"
    )
    return groups.withColumn("found", solve_udf("cells")).selectExpr(
        key,
        "centre_x + found.dx AS centre_x",
        "centre_y + found.dy AS centre_y",
        "found.lower",
        "found.upper",
    )


def _solve_weiszfeld(
    cells: np.ndarray, tolerance: float
) -> tuple[float, float, float, float]:
    """Run Weiszfeld's algorithm on one group's cells, representing positions as complex numbers.

    The nearest cell is handled exactly instead of by inverse-distance weighting, so the estimate can
    reach and leave a centroid, where the standard algorithm stalls.
    """
    centroids = cells[:, 0] + 1j * cells[:, 1]
    weights = cells[:, 2] / cells[:, 2].sum()
    centre, lower_bound = 0j, 0.0
    for _ in range(SOLVER_STEPS):
        offsets = centroids - centre
        distances = np.abs(offsets)
        nearest_idx = distances.argmin()
        inv_dist_weights = weights / np.maximum(distances, RESOLUTION**2)
        inv_dist_weights[nearest_idx] = 0
        lower_bound = max(
            lower_bound,
            _dual_lower_bound(
                offsets, weights, inv_dist_weights * offsets, nearest_idx
            ),
        )
        if weights @ distances <= lower_bound * (1 + tolerance):
            break
        resultant = inv_dist_weights @ (centroids - centroids[nearest_idx])
        excess = abs(resultant) - weights[nearest_idx]
        centre = centroids[nearest_idx] + (
            resultant / abs(resultant) * excess / inv_dist_weights.sum()
            if excess > 0
            else 0
        )
    upper_bound = weights @ np.sqrt(np.abs(centroids - centre) ** 2 + cells[:, 3])
    return centre.real, centre.imag, lower_bound, upper_bound


def _dual_lower_bound(
    offsets: np.ndarray, weights: np.ndarray, dual_vectors: np.ndarray, nearest_idx: int
) -> float:
    """Return a lower bound: the dual objective, with the vectors adjusted to sum to zero and have norm <= weight."""
    resultant = dual_vectors.sum()
    dual_vectors[nearest_idx] = (
        -resultant * weights[nearest_idx] / max(abs(resultant), weights[nearest_idx])
    )
    residual = dual_vectors.sum()
    return np.vdot(dual_vectors - weights * residual, offsets).real / (
        1 + abs(residual)
    )
