"""Test the models against pandas and NumPy reference implementations and on held-out data."""

import numpy as np
import pandas as pd
import pytest

from natalis.operators.backfitting import additive_effects
from natalis.plans.models import jobs
from natalis.plans.models.level_clusters import cluster_levels
from natalis.plans.models.regression import births_forecast, weight_regression
from natalis.plans.models.weight_effects import FACTORS, fit_predictor, predict_weights
from natalis.schema import FACT_KEY, FACTS
from natalis.sources.dataset import Dataset
from tests.support.tables import bag, frame, collect_tuples


def read_facts_with_births(data_dir: str) -> pd.DataFrame:
    facts = pd.read_parquet(f"{data_dir}/birth_facts.parquet").query("births > 0")
    return facts.assign(
        births=facts.births.astype(float),
        age=facts.mother_average_age.astype(float),
        weight=facts.average_birth_weight.astype(float),
    )


def weighted_means(facts: pd.DataFrame, values: pd.Series, column: str) -> pd.Series:
    return (values * facts.births).groupby(facts[column]).sum() / facts.groupby(
        column
    ).births.sum()


def test_adjusted_weights_match_ten_reference_backfitting_iterations(spark, data_dir):
    facts = read_facts_with_births(data_dir)
    expected = {}
    grand_mean = np.average(facts.weight, weights=facts.births) if len(facts) else 0
    effects = pd.DataFrame(0.0, facts.index, list(FACTORS))
    for factor, column in list(FACTORS.items()) * 10:
        residuals = facts.weight - grand_mean - effects.drop(columns=factor).sum(axis=1)
        effect, raw_mean = (
            weighted_means(facts, values, column)
            for values in (residuals, facts.weight)
        )
        effects[factor] = facts[column].map(effect)
        for member, births in facts.groupby(column).births.sum().items():
            expected[factor, str(member)] = [
                births,
                raw_mean[member],
                grand_mean + effect[member],
            ]
    actual = collect_tuples(jobs.adjusted_weight_effects(spark, data_dir))
    assert bag(row[:2] for row in actual) == bag(list(expected))
    for factor, member, *metrics in actual:
        assert metrics == pytest.approx(expected[factor, member], rel=1e-10)


def test_both_backfitting_methods_agree(spark, datasets):
    df = Dataset(spark, datasets["awkward"]).facts.where("births > 0")
    df = df.selectExpr(
        "*", "CAST(average_birth_weight AS DOUBLE) AS value", "births AS weight"
    )
    fast_path_rows, fallback_rows = (
        sorted(
            collect_tuples(
                additive_effects(df, FACT_KEY, "education_level_code", 2, max_members)
            )
        )
        for max_members in (1000, 0)
    )
    assert [value for row in fast_path_rows for value in row] == pytest.approx(
        [value for row in fallback_rows for value in row], abs=1e-7
    )


def test_regression_matches_weighted_least_squares(spark, data_dir):
    actual = {
        state: rest
        for state, *rest in collect_tuples(jobs.birth_weight_model(spark, data_dir))
    }
    for state, facts in read_facts_with_births(data_dir).groupby("state_abbreviation"):
        ones = np.ones(len(facts))
        sqrt_births = np.sqrt(facts.births.to_numpy())
        design = np.column_stack(
            [ones, facts.age - 28, facts.gender == "M", facts.year - 2000]
        )
        coefs, _, rank, _ = np.linalg.lstsq(
            design * sqrt_births[:, None], facts.weight * sqrt_births
        )
        rmse = (
            np.average((facts.weight - design @ coefs) ** 2, weights=facts.births)
            ** 0.5
        )
        if rank == 4 and len(facts) >= 30:
            assert actual.pop(state) == pytest.approx(
                [len(facts), *coefs, rmse], rel=1e-8, abs=1e-8
            )
        else:
            assert actual.pop(state) == [len(facts)] + [None] * 5
    assert not actual


def test_regression_is_null_only_for_collinear_or_insufficient_data(spark):
    def make_facts(
        state, gender=lambda n: "MF"[n % 2], age=lambda n: 20 + n % 7, count=40
    ):
        return [
            (state, 1990 + n, 1, gender(n), 2**31 - 1, age(n), 3000 + n)
            for n in range(count)
        ]

    rows = make_facts("OK") + make_facts("FEW", count=29)
    rows += make_facts("BOYS", gender=lambda n: "M") + make_facts(
        "AGING", age=lambda n: 20 + n
    )
    rows += make_facts("ONE GIRL", gender=lambda n: "M") + [
        ("ONE GIRL", 2000, 1, "F", 1, 28, 2900)
    ]
    fits = collect_tuples(weight_regression(frame(spark, FACTS, rows)))
    actual = {state: rest for state, _, *rest in fits}
    assert actual == {
        "OK": [3010, 0, 0, 1, 0],
        "ONE GIRL": [2900, 0, 110, 1, 0],
    } | dict.fromkeys(("FEW", "BOYS", "AGING"), [None] * 5)


def test_forecast_at_the_threshold_and_below_zero(spark):
    births = {"UP": [199_985, 199_988, 199_997], "DN": [50, 30, 0], "NO": [5, 5]}
    rows = [
        (state, year, 1, "F", count, 30, 3000)
        for state, counts in births.items()
        for year, count in zip((2017, 2018, 2021), counts)
    ]
    assert sorted(
        collect_tuples(births_forecast(frame(spark, FACTS, rows), horizon=2))
    ) == [
        ("DN", 2022, 3, 0.0, False),
        ("DN", 2023, 3, 0.0, False),
        ("UP", 2022, 3, 200_000.0, False),
        ("UP", 2023, 3, 200_003.0, True),
    ]


@pytest.mark.parametrize("size", ["typical", "larger"])
def test_predictions_outperform_median_baseline_on_held_out_facts(
    spark, datasets, size
):
    predictions = jobs.impute_missing_weights(spark, datasets[size]).toPandas()
    messages = pd.read_parquet(
        f"{datasets[size]}/direct_facts.parquet"
    ).drop_duplicates()
    messages = messages.dropna(subset=list(FACT_KEY)).query("gender in ('M', 'F')")
    assert sorted(predictions.message_id) == sorted(messages.message_id)
    assert np.isfinite(predictions.predicted_weight).all()
    scored = (
        predictions.merge(messages)
        .query("births >= 100")
        .dropna(subset="reported_weight")
    )
    reported = scored.reported_weight.astype(float)
    baseline = (
        (reported - read_facts_with_births(datasets[size]).weight.median())
        .abs()
        .median()
    )
    assert (reported - scored.predicted_weight).abs().median() <= 0.4 * baseline


def test_predictor_is_independent_of_partitioning(spark, datasets):
    facts_df = Dataset(spark, datasets["typical"]).facts
    assert bag(fit_predictor(facts_df)) == bag(fit_predictor(facts_df.repartition(7)))


@pytest.mark.parametrize(
    ("known", "weight"), [([], None), ([("TX", 1, 1, "F", -5, 30, 2.5)], 2.5)]
)
def test_prediction_is_null_only_for_empty_training_data(spark, known, weight):
    unseen_df = frame(spark, FACTS, [("??", 2400, 999, "M", None, None, None)])
    model = fit_predictor(frame(spark, FACTS, known))
    assert predict_weights(model, unseen_df).first().predicted_weight == weight


def assert_well_clustered(levels: pd.DataFrame) -> None:
    points = levels[["mean_age", "mean_weight"]]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(levels.cluster).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(levels)), levels.cluster - 1]
    assert list(levels.sort_values("education_level_code").cluster.unique()) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).to_numpy().sum()
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.99


@pytest.mark.parametrize("size", ["typical", "larger", "awkward"])
def test_education_levels_are_clustered_by_weighted_means(spark, datasets, size):
    levels = jobs.education_level_clusters(spark, datasets[size]).toPandas()
    levels = levels.sort_values("education_level_code")
    facts = read_facts_with_births(datasets[size]).query("education_level_code != -9")
    for feature in ("age", "weight"):
        expected = weighted_means(facts, facts[feature], "education_level_code")
        assert list(levels[f"mean_{feature}"]) == pytest.approx(
            list(expected), rel=1e-12
        )
    assert_well_clustered(levels)


def test_clustering_many_levels_is_independent_of_partitioning(spark, as_if_large):
    points = np.random.default_rng(0).normal([29, 3300], [3, 90], (8000, 2)).round(1)
    facts_df = frame(
        spark, FACTS, [("TX", 1, n, "F", 1, *point) for n, point in enumerate(points)]
    )
    levels_df = cluster_levels(facts_df, 5)
    assert_well_clustered(levels_df.toPandas())
    assert bag(levels_df) == bag(cluster_levels(facts_df.coalesce(1), 5))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    rows = [
        ("TX", 1, code, "F", 1 + code, 30.1, 3000.1 + code % distinct)
        for code in range(20)
    ]
    actual_df = cluster_levels(frame(spark, FACTS, rows), 5).select(
        "education_level_code", "cluster"
    )
    assert dict(collect_tuples(actual_df)) == {
        code: 1 + code % distinct for code in range(20)
    }
