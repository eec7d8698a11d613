"""An additive model of categorical factors, fitted by weighted backfitting.

The model is ``value = overall mean + one effect per factor``. All effects start at 0. Each sweep
updates the factors in order, setting the effect of each member (factor level) to the weighted mean
of its rows' partial residuals.

A naive implementation scans the rows on every update. However, the updates are linear, and usually
only one factor, the *wide* one, has high cardinality. Its effects can be expressed in terms of the
other, *narrow* factors, so all sweeps can be computed from two small matrices that Spark aggregates
once. The narrow factors' cardinality is checked first; if it is too high, the fit falls back to the
naive method.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from natalis.operators.grouping import aggregate, union_all
from natalis.operators.joins import skew_join
from natalis.sources.scratch import materialize

MAX_NARROW_MEMBERS = 1_000
MAX_NARROW_CELLS = 200_000

_SUMS = ("sum(weight) AS weight", "sum(weight * value) AS total")


def additive_effects(
    df: DataFrame,
    factors: Sequence[str],
    wide: str,
    sweeps: int,
    max_members: int = MAX_NARROW_MEMBERS,
) -> DataFrame:
    """Fit the additive model to ``df``.

    The input needs the factor columns, a double ``value`` and a positive integer ``weight``.
    Returns one row per ``factor`` and ``member`` (as a string), with the member's ``weight``, its
    ``mean``, its ``effect`` after the given number of sweeps, and the ``overall`` mean.
    """
    narrow = [factor for factor in factors if factor != wide]
    cells = aggregate(df, narrow, *_SUMS).selectExpr(
        *(f"CAST({factor} AS STRING) AS {factor}" for factor in narrow),
        "weight",
        "total",
    )
    cells = cells.limit(MAX_NARROW_CELLS + 1).toArrow().to_pandas()
    members = cells.melt(["weight", "total"], narrow, "factor", "member")
    members = members.groupby(["factor", "member"], as_index=False).sum()
    if not 0 < len(members) <= max_members or len(cells) > MAX_NARROW_CELLS:
        return _sweep_over_rows(df, factors, sweeps)

    overall_mean = float(cells["total"].sum() / cells["weight"].sum())
    members = members.assign(
        slot=members.index, mean=members["total"] / members["weight"]
    )
    profiles = _wide_member_profiles(df, narrow, wide, members, overall_mean)
    cooccurrence = _cooccurrence_weights(cells, narrow, members)
    coupling = _wide_coupling_matrix(profiles, len(members))
    update_order = list(factors) * sweeps
    members["effect"], effects_at_wide_update = _sweep_over_sums(
        members, cooccurrence, coupling, update_order, overall_mean
    )

    explained_expr = (
        "aggregate(shares, 0D, (sum, share) -> sum + share.weight * seen[share.slot])"
    )
    wide_effects = profiles.withColumn("seen", lit(effects_at_wide_update)).selectExpr(
        f"'{wide}' AS factor",
        "member",
        "weight",
        "mean",
        f"deviation - {explained_expr} / weight AS effect",
    )
    narrow_effects = _to_spark(df, members[wide_effects.columns])
    return wide_effects.union(narrow_effects).withColumn("overall", lit(overall_mean))


def _to_spark(df: DataFrame, pandas_df: pd.DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        pa.Table.from_pandas(pandas_df, preserve_index=False)
    )


def _wide_member_profiles(
    df: DataFrame,
    narrow: list[str],
    wide: str,
    members: pd.DataFrame,
    overall_mean: float,
) -> DataFrame:
    """Compute each wide member's weight, mean and ``deviation`` from the overall mean.

    ``shares`` holds its co-occurrence weight per narrow member: at most ``len(members)`` entries.
    """
    stack_args = ", ".join(f"'{factor}', CAST({factor} AS STRING)" for factor in narrow)
    pair_sums = (
        df.groupingSets([[wide, factor] for factor in narrow], wide, *narrow)
        .agg(*map(expr, _SUMS))
        .selectExpr(
            wide,
            "weight",
            "total",
            f"stack({len(narrow)}, {stack_args}) AS (factor, member)",
        )
        .join(
            _to_spark(df, members[["factor", "member", "slot"]]), ["factor", "member"]
        )
    )
    first_factor_filter = f"FILTER (WHERE factor = '{narrow[0]}')"
    profiles = aggregate(
        pair_sums,
        [f"CAST({wide} AS STRING) AS member"],
        f"sum(weight) {first_factor_filter} AS weight",
        f"sum(total) {first_factor_filter} / sum(weight) {first_factor_filter} AS mean",
        "collect_list(struct(CAST(slot AS INT) AS slot, weight)) AS shares",
    )
    return materialize(profiles.withColumn("deviation", col("mean") - overall_mean))


def _cooccurrence_weights(
    cells: pd.DataFrame, narrow: list[str], members: pd.DataFrame
) -> np.ndarray:
    """Return the total weight of the rows shared by each pair of narrow members."""
    slot_lookup = members.set_index(["factor", "member"])["slot"]
    slots = np.column_stack(
        [cells[factor].map(slot_lookup[factor]) for factor in narrow]
    )
    cooccurrence = np.zeros((len(members), len(members)))
    np.add.at(
        cooccurrence,
        (slots[:, :, None], slots[:, None, :]),
        cells["weight"].values[:, None, None],
    )
    return cooccurrence


def _wide_coupling_matrix(profiles: DataFrame, n_members: int) -> np.ndarray:
    """Compute the coupling between narrow members induced by the wide factor.

    Entry (i, j) sums ``share_i * share_j / weight`` over the wide members, and an extra last column
    sums ``share_i * deviation``. Each task computes a partial sum with one matrix product per batch.
    """

    # Nested so that it is pickled by value and the executors don't need this package.
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = np.zeros((n_members, n_members + 1))
        for batch in batches:
            entries = batch["shares"].flatten()
            row_indices = np.repeat(
                np.arange(len(batch)), batch["shares"].value_lengths()
            )
            shares = np.zeros((len(batch), n_members))
            shares[row_indices, entries.field("slot")] = entries.field("weight")
            normalised_shares = shares / batch["weight"].to_numpy()[:, None]
            result += shares.T @ np.column_stack(
                [normalised_shares, batch["deviation"]]
            )
        flat_indices = np.flatnonzero(result)
        yield pa.record_batch(
            {"place": flat_indices, "value": result.flat[flat_indices]}
        )

    partial_sums = profiles.drop("member", "mean").mapInArrow(
        sum_partition, "place bigint, value double"
    )
    sums = aggregate(partial_sums, ["place"], "sum(value) AS value").toArrow()
    result = np.zeros((n_members, n_members + 1))
    result.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return result


def _sweep_over_sums(
    members: pd.DataFrame,
    cooccurrence: np.ndarray,
    coupling: np.ndarray,
    update_order: list[str],
    overall_mean: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run backfitting on the driver using the aggregated matrices.

    Returns the final narrow effects and their values as of the wide factor's last update.
    """
    weights = members["weight"].to_numpy(float)
    centred_totals = members["total"].to_numpy() - overall_mean * weights
    effects, effects_at_wide_update, wide_contribution = np.zeros((3, len(members)))
    for factor in update_order:
        mask = (members["factor"] == factor).to_numpy()
        if mask.any():
            effects[mask] = 0
            effects[mask] = (
                (centred_totals - cooccurrence @ effects - wide_contribution) / weights
            )[mask]
        else:
            effects_at_wide_update = effects.copy()
            wide_contribution = coupling[:, -1] - coupling[:, :-1] @ effects
    return effects, effects_at_wide_update


def _sweep_over_rows(df: DataFrame, factors: Sequence[str], sweeps: int) -> DataFrame:
    """Run naive backfitting, scanning the rows on every update. Supports any factor cardinality."""
    overall_mean = df.selectExpr("sum(weight * value) / sum(weight)").first()[0]
    df = df.withColumn("overall", lit(overall_mean).cast("double"))
    effects, salt_expr = {}, ", ".join(factors)
    for factor in list(factors) * (1 if overall_mean is None else sweeps):
        residuals = df.selectExpr("*", "value - overall AS rest")
        for other_factor, effect_df in effects.items():
            if other_factor != factor:
                joined = skew_join(
                    residuals,
                    effect_df.select(other_factor, "effect"),
                    [other_factor],
                    spread_by=salt_expr,
                )
                residuals = joined.withColumn("rest", expr("rest - effect")).drop(
                    "effect"
                )
        effect_expr = "sum(weight * rest) / sum(weight) AS effect"
        effects[factor] = materialize(
            aggregate(residuals, [factor, "overall"], *_SUMS, effect_expr)
        )
    return union_all(
        effect_df.selectExpr(
            f"'{factor}' AS factor",
            f"CAST({factor} AS STRING) AS member",
            "weight",
            "total / weight AS mean",
            "effect",
            "overall",
        )
        for factor, effect_df in effects.items()
    )
