"""Modelling jobs that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from natalis.functions.rules import HAS_FACT_KEY, KNOWN_GENDER
from natalis.plans.models import level_clusters, regression, weight_effects
from natalis.schema import FACT_KEY
from natalis.sources.dataset import Dataset
from natalis.sources.scratch import new_shared_path, write_table


def adjusted_weight_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean birth weight by state, gender, education and year, each adjusted for the rest."""
    return weight_effects.adjusted_weights(Dataset(spark, data_dir).facts)


def impute_missing_weights(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a birth weight model on the stored facts, save it to ``out``, and score the fact messages
    with the saved model. Return the predicted weight alongside the reported weight."""
    dataset = Dataset(spark, data_dir)
    model = write_table(
        weight_effects.fit_predictor(dataset.facts),
        out or new_shared_path(spark, "model"),
    )
    messages = dataset.messages.filter(f"{HAS_FACT_KEY} AND {KNOWN_GENDER}")
    reported_weight = "average_birth_weight AS reported_weight"
    messages = messages.selectExpr("message_id", *FACT_KEY, reported_weight)
    return weight_effects.predict_weights(model, messages.distinct()).drop(*FACT_KEY)


def birth_weight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress birth weight on mother's age, child's gender and year for each state."""
    return regression.weight_regression(Dataset(spark, data_dir).facts)


def state_births_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast each state's births from its trend and flag whether the report would list it."""
    return regression.births_forecast(Dataset(spark, data_dir).facts, horizon)


def education_level_clusters(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Cluster the education codes into ``k`` groups by mother's age and birth weight."""
    return level_clusters.cluster_levels(Dataset(spark, data_dir).facts, k)
