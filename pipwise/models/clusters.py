"""K-means clustering of tail scenarios to find typical stress patterns.

A single k-means run can converge to a poor local optimum, and each restart would cost dozens of passes. Spark
therefore first aggregates the points onto a grid of bounded size. Multiple restarts on that summary give good initial
centres, which are refined in a few passes over the full data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pipwise.errors import ConvergenceError
from pipwise.functions.numbers import clamp
from pipwise.functions.regression import has_multiple_values
from pipwise.functions.sql import aggregate, extend, literal, alias_expressions
from pipwise.operators.risk import tail_scenarios
from pipwise.runtime import checkpoint, run_concurrently
from pipwise.schemas import PORTFOLIO, SHOCKS

MAX_PASSES = 100

_RESTARTS = 24
_CONVERGENCE_THRESHOLD = 0.005

# Cell width is a quarter of the points' spread near the mean and grows outwards, up to 16 cells in each direction.
_CELLS_PER_SPREAD = 4
_GRID_RADIUS = 16


def tail_scenario_clusters(
    scenarios: DataFrame,
    factors: Sequence[str] = SHOCKS,
    pnl: str = PORTFOLIO,
    level: float = 95,
    num_clusters: int = 4,
) -> DataFrame:
    """Return the tail scenarios with a `cluster_id`. Shocks are scaled by their standard deviation over all scenarios."""
    stddev_df = scenarios.selectExpr(
        *(
            f"IF({has_multiple_values(factor)}, stddev_samp({factor}), 0D)"
            for factor in factors
        )
    )
    results = run_concurrently(
        scenarios.sparkSession,
        tail=lambda: checkpoint(
            tail_scenarios(scenarios, pnl, level).select(*scenarios.columns)
        ),
        deviations=lambda: stddev_df.collect()[0],
    )
    features = [
        f"{factor} / {literal(stddev)}" if stddev else "0D"
        for factor, stddev in zip(factors, results["deviations"])
    ]
    return extend(
        results["tail"],
        {
            "cluster_id": nearest_centre(
                features, k_means(results["tail"], features, num_clusters)
            )
        },
    )


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> str:
    """Build a SQL expression for the zero-based index of the centre nearest to the point given by `features`."""
    deltas = (
        [f"({feature} - {literal(value)})" for feature, value in zip(features, centre)]
        for centre in centres
    )
    distances = f"array({', '.join(' + '.join(f'{delta} * {delta}' for delta in row) for row in deltas)})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"


class _ClusterStats(NamedTuple):
    """Feature means and bounds, one row per cluster, and the fraction of points that changed cluster."""

    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    moved_share: float


def k_means(
    df: DataFrame, features: Sequence[str], num_clusters: int, seed: int = 0
) -> np.ndarray:
    """Return the centres of `num_clusters` non-empty clusters, or fewer if there are too few distinct points."""
    points = df.selectExpr(
        *alias_expressions(
            {f"x{index}": feature for index, feature in enumerate(features)}
        )
    )
    variance = " + ".join(f"var_pop({name})" for name in points.columns)
    spread, *mean = points.selectExpr(
        f"sqrt({variance})", *(f"avg({name})" for name in points.columns)
    ).collect()[0]
    if not spread:
        return np.zeros((1, len(features)))

    previous = None
    centres = _fit_grid_centres(
        points, mean, spread, num_clusters, np.random.default_rng(seed)
    )
    for _ in range(MAX_PASSES):
        stats = _reassign_points(
            points, centres if previous is None else previous, centres
        )
        if len(stats.means) < num_clusters and (stats.lows < stats.highs).any():
            previous = None
            centres = _split_widest_cluster(stats)
        elif len(stats.means) < len(centres):
            previous, centres = None, stats.means
        elif previous is not None and stats.moved_share <= _CONVERGENCE_THRESHOLD:
            return previous
        else:
            previous, centres = centres, stats.means
    raise ConvergenceError(f"the clusters have not settled after {MAX_PASSES} passes")


def _reassign_points(
    points: DataFrame, old_centres: np.ndarray, new_centres: np.ndarray
) -> _ClusterStats:
    """Assign each point to the nearest of `new_centres` and compute cluster statistics in one pass."""
    columns = points.columns
    labelled_df = extend(
        points,
        {
            "old": nearest_centre(columns, old_centres),
            "new": nearest_centre(columns, new_centres),
        },
    )
    stat_exprs = {
        stat: f"array({', '.join(f'{stat}({name})' for name in columns)})"
        for stat in ("avg", "min", "max")
    }
    count_exprs = {"size": "count(*)", "moved": "count_if(old != new)"}
    clusters = sorted(
        aggregate(labelled_df, ["new"], stat_exprs | count_exprs).collect()
    )
    moved_share = sum(cluster.moved for cluster in clusters) / sum(
        cluster.size for cluster in clusters
    )
    return _ClusterStats(
        *(np.array([cluster[stat] for cluster in clusters]) for stat in stat_exprs),
        moved_share,
    )


def _split_widest_cluster(stats: _ClusterStats) -> np.ndarray:
    """Return the cluster means, replacing the widest cluster's mean with two centres at its extremes."""
    widest = np.unravel_index(np.argmax(stats.highs - stats.lows), stats.means.shape)
    centres = np.vstack([stats.means, stats.means[widest[0]]])
    centres[widest], centres[-1, widest[1]] = stats.lows[widest], stats.highs[widest]
    return centres


def _fit_grid_centres(
    points: DataFrame,
    mean: Sequence[float],
    spread: float,
    num_clusters: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the best centres from multiple k-means restarts on weighted grid cells."""
    columns, cell_keys = points.columns, {}
    for name, column_mean in zip(columns, mean):
        bin_index = f"floor({_CELLS_PER_SPREAD} * asinh(({name} - {literal(column_mean)}) / {literal(spread)}))"
        cell_keys[f"cell_{name}"] = clamp(bin_index, -_GRID_RADIUS, _GRID_RADIUS)
    agg_exprs = {"size": "count(*)"} | {name: f"avg({name})" for name in columns}
    cells = (
        aggregate(extend(points, cell_keys), list(cell_keys), agg_exprs)
        .toArrow()
        .to_pandas()
        .sort_values(list(cell_keys))
    )
    cell_means = cells[columns].to_numpy()
    weights = cells["size"].to_numpy(dtype=float)
    runs = (
        _run_weighted_k_means(cell_means, weights, min(num_clusters, len(cells)), rng)
        for _ in range(_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _run_weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the inertia and the centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (points[:, [axis]] - centres[:, axis]) ** 2
            for axis in range(points.shape[1])
        )

    centres, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centres) < num_clusters:
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    labels = None
    for _ in range(MAX_PASSES):
        previous_labels = labels
        labels = squared_distances(centres).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return float(weights @ squared_distances(centres).min(axis=1)), centres
