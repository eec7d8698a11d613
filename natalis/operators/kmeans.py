"""Deterministic k-means that is independent of partitioning and produces no empty clusters.

MLlib's k-means guarantees neither. Several trials of k-means++ and Lloyd's algorithm run together
over all points, with one aggregation per iteration. All randomness comes from hashing the points.
"""

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from natalis.operators.grouping import aggregate
from natalis.sources.scratch import materialize

Centres = list[list[float]]


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def stable(value: float) -> float:
    """Round to 10 significant digits to remove floating-point noise caused by summation order."""
    return float(f"{value:.10g}")


def with_cluster(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    trials: int = 8,
    tolerance: float = 0.005,
    max_steps: int = 200,
) -> DataFrame:
    """Add a ``cluster`` index in ``[0, k)``, using the best of ``trials`` runs.

    A trial converges once an iteration would reassign at most a ``tolerance`` fraction of the
    points. Raises ``ConvergenceError`` if any trial needs more than ``max_steps`` iterations.
    """
    point_expr = f"array({', '.join(feature_cols)})"
    point_counts = materialize(
        aggregate(points, [f"{point_expr} AS point"], "count(*) AS copies")
    )
    initial_centres = seed_centres(point_counts, k, trials)
    centres = (
        _run_lloyd(point_counts, initial_centres, tolerance, max_steps)
        if len(initial_centres[0]) == k
        else initial_centres[0]
    )
    return points.selectExpr(
        "*", f"{_nearest_centre(point_expr, _centres_literal(centres))}.n AS cluster"
    )


def seed_centres(point_counts: DataFrame, k: int, trials: int) -> list[Centres]:
    """Choose ``k`` initial centres per trial with k-means++, or all points if there are fewer.

    ``point_counts`` holds each distinct ``point`` and its count, ``copies``. Points are sampled in
    proportion to their count times their squared distance to the nearest chosen centre: each draws
    an exponential variate with that rate, and the smallest is selected.
    """
    initial_centres = [[] for _ in range(trials)]
    for step in range(k):
        uniform_expr = (
            f"(shiftrightunsigned(xxhash64(trial, {step}, point), 11) + 1) / pow(2, 53)"
        )
        rate_expr = (
            f"copies * coalesce({_nearest_centre('point', 'centres')}.distance, 1)"
        )
        candidates = _explode_trials(
            point_counts,
            {trial: (seeds, seeds) for trial, seeds in enumerate(initial_centres)},
        )
        candidates = candidates.selectExpr("*", f"{rate_expr} AS rate").filter(
            "rate > 0"
        )
        sampled = aggregate(
            candidates,
            ["trial"],
            f"min(struct(-ln({uniform_expr}) / rate, point)).point",
        )
        for trial, centre in sampled.collect():
            initial_centres[trial].append(centre)
    return initial_centres


def _run_lloyd(
    point_counts: DataFrame,
    initial_centres: list[Centres],
    tolerance: float,
    max_steps: int,
) -> Centres:
    """Run Lloyd's algorithm and return the centres of the lowest-cost trial. A trial stops early
    if it would produce an empty cluster, and is then chosen only if no other trial converged.
    """
    mean_exprs = (
        f"sum(copies * point[{axis}]) / sum(copies)"
        for axis in range(len(initial_centres[0][0]))
    )
    agg_exprs = (
        "sum(copies) AS size",
        f"sum(IF(nearest.n = {_nearest_centre('point', 'before')}.n, 0, copies)) AS moved",
        "sum(copies * nearest.distance) AS cost",
        f"array({', '.join(mean_exprs)}) AS mean",
    )
    active_trials = {
        trial: (seeds, seeds) for trial, seeds in enumerate(initial_centres)
    }
    results = []
    for step in range(max_steps + 1):
        trial_points = _explode_trials(point_counts, active_trials)
        trial_points = trial_points.selectExpr(
            "*", f"{_nearest_centre('point', 'centres')} AS nearest"
        )
        cluster_stats = sorted(
            aggregate(trial_points, ["trial", "nearest.n"], *agg_exprs).collect()
        )
        for trial, group in groupby(cluster_stats, attrgetter("trial")):
            clusters, (prev_centres, centres) = list(group), active_trials.pop(trial)
            size, reassigned, cost = map(
                sum, zip(*((c.size, c.moved, c.cost) for c in clusters))
            )
            has_empty_cluster = len(clusters) < len(centres)
            if has_empty_cluster or (step and reassigned <= tolerance * size):
                results.append((has_empty_cluster, stable(cost), prev_centres))
            else:
                active_trials[trial] = centres, [
                    list(map(stable, cluster.mean)) for cluster in clusters
                ]
        if not active_trials:
            return min(results)[-1]
    raise ConvergenceError(f"The clusters still change after {max_steps} steps")


def _explode_trials(
    point_counts: DataFrame, trials: dict[int, tuple[Centres, Centres]]
) -> DataFrame:
    """Replicate each point per ``trial``, with the previous (``before``) and current ``centres``."""
    structs = (
        f"struct({trial} AS trial, {_centres_literal(prev_centres)} AS before, {_centres_literal(centres)} AS centres)"
        for trial, (prev_centres, centres) in trials.items()
    )
    return point_counts.selectExpr("*", f"inline(array({', '.join(structs)}))")


def _centres_literal(centres: Centres) -> str:
    arrays = (
        f"array({', '.join(f'{value!r}D' for value in centre)})" for centre in centres
    )
    return f"CAST(array({', '.join(arrays)}) AS ARRAY<ARRAY<DOUBLE>>)"


def _nearest_centre(point: str, centres: str) -> str:
    """Build a SQL struct of the nearest centre's squared ``distance`` and its index ``n``."""
    squared_diffs = f"zip_with({point}, centre, (a, b) -> (a - b) * (a - b))"
    distance = f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
    return f"array_min(transform({centres}, (centre, n) -> struct({distance} AS distance, n AS n)))"
