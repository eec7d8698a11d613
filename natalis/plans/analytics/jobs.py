"""Analytics jobs that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from natalis.plans.analytics import breakdowns, distributions, trends
from natalis.schema import LEVELS, YEARS
from natalis.sources.dataset import Dataset
from natalis.sources.scratch import new_shared_path, write_table


def metrics_cube(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the seven metrics for every cross-tabulation of state, year, education and gender."""
    cube = breakdowns.metrics_cube(Dataset(spark, data_dir).facts)
    return write_table(cube, out or new_shared_path(spark, "cube"))


def top_education_levels(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` education levels by births per state and year, with their shares."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.top_education_levels(dataset.facts, dataset.read(LEVELS), k)


def gender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sex ratio, weight gap and count of single-gender levels per state and year."""
    return breakdowns.gender_comparison(Dataset(spark, data_dir).facts)


def state_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year change in births per state, with a leap-year-adjusted daily rate."""
    dataset = Dataset(spark, data_dir)
    return trends.state_year_change(dataset.facts, dataset.read(YEARS))


def rolling_metrics(spark: SparkSession, data_dir: str, span: int = 5) -> DataFrame:
    """Compute the seven metrics over a rolling ``span``-year window to smooth small groups."""
    return trends.rolling_metrics(Dataset(spark, data_dir).facts, span)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years missing from each stored series and count those the feed could backfill."""
    dataset = Dataset(spark, data_dir)
    return trends.coverage_gaps(dataset.facts, dataset.feed)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute births-weighted means and the report's unweighted means per state and year."""
    return distributions.weighted_metrics(Dataset(spark, data_dir).facts)


def weighted_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact births-weighted quartiles of age and weight per year and gender."""
    return distributions.weighted_quartiles(Dataset(spark, data_dir).facts)


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored weights that passed load validation but are outliers for their year and gender."""
    return distributions.weight_outliers(Dataset(spark, data_dir).facts)
