"""Data quality jobs for a directory of tables. They report all findings and never modify inputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from natalis.operators.grouping import union_all
from natalis.plans.quality import audit, keys, profile, repair, resends, violations
from natalis.plans.quality.labels import DimensionMembers
from natalis.schema import DIMENSIONS, EDUCATION, STATE, Dimension
from natalis.session import run_in_parallel
from natalis.sources import csv_files
from natalis.sources.dataset import Dataset
from natalis.sources.scratch import new_shared_path, write_table


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed CSV lines and fields that can't be cast to their type."""
    return csv_files.find_type_errors(
        csv_files.split_records(Dataset(spark, data_dir).csv_lines)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values in the feed. A label is required only on the first row of a new key."""
    dataset = Dataset(spark, data_dir)
    missing = violations.find_missing_values(
        dataset.feed, DimensionMembers.of_both(dataset.feed, dataset.star)
    )
    return missing.select("ordinal", "column_name")


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with a gender other than M or F."""
    return violations.find_invalid_genders(Dataset(spark, data_dir).feed)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows whose fact key is already stored or appears earlier in the feed."""
    dataset = Dataset(spark, data_dir)
    return keys.duplicate_keys(dataset.feed, dataset.star).drop("batch_id")


def check_unique_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new states and education codes whose label already belongs to another key."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        members.taken().selectExpr(
            f"'{members.dimension.name}' AS dimension",
            f"CAST({members.dimension.key} AS STRING) AS member_key",
            "ordinal",
            f"{members.dimension.label} AS label",
            "CAST(owner_key AS STRING) AS owner_key",
        )
        for members in DimensionMembers.of_both(dataset.feed, dataset.star)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states, years and codes in fact messages that are missing from their dimension."""
    dataset = Dataset(spark, data_dir)
    return keys.find_foreign_key_violations(dataset.messages, dataset.star)


def check_state_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that map a known state abbreviation to a different name."""
    dataset = Dataset(spark, data_dir)
    return (
        DimensionMembers.of(dataset.feed, dataset.star, STATE)
        .conflicts(dataset.feed)
        .drop("batch_id")
    )


def check_education_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that map a known education code to a different label."""
    dataset = Dataset(spark, data_dir)
    return (
        DimensionMembers.of(dataset.feed, dataset.star, EDUCATION)
        .conflicts(dataset.feed)
        .drop("batch_id")
    )


def feed_violation_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all feed violations to one table and count each batch's invalid rows by rule."""
    dataset = Dataset(spark, data_dir)
    all_violations = violations.find_all_violations(dataset.feed, dataset.star)
    saved_violations = write_table(
        all_violations, out or new_shared_path(spark, "violations")
    )
    return violations.summarize(dataset.feed, saved_violations)


def feed_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact keys that the feed adds, resends unchanged or changes, per year and state."""
    dataset = Dataset(spark, data_dir)
    return resends.reconcile(dataset.feed, dataset.facts)


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose duplicate keys by finding batches that overlap or exactly duplicate earlier ones."""
    return resends.resent_batches(Dataset(spark, data_dir).feed)


def label_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest stored state name or education label for each unknown label."""
    return _run_per_dimension(Dataset(spark, data_dir), repair.suggest_labels)


def label_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conflicting keys and labels into connected components, each to be repaired as a unit."""
    return _run_per_dimension(Dataset(spark, data_dir), repair.conflict_groups)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for the feed's fields and fact key."""
    return profile.column_profile(Dataset(spark, data_dir).feed)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of the measures in the feed and in the stored facts, to detect
    drift and wrong units before loading."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        profile.measure_quantiles(df).selectExpr(f"'{source}' AS source", "*")
        for source, df in {"feed": dataset.feed, "stored": dataset.facts}.items()
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint of the stored tables."""
    return audit.audit(Dataset(spark, data_dir).star)


def _run_per_dimension(
    dataset: Dataset, analysis: Callable[[DataFrame, DataFrame, Dimension], DataFrame]
) -> DataFrame:
    def run_analysis(dimension: Dimension) -> DataFrame:
        result = analysis(dataset.feed, dataset.read(dimension.table), dimension)
        return result.selectExpr(f"'{dimension.name}' AS dimension", "*")

    return union_all(run_in_parallel(dataset.spark, run_analysis, DIMENSIONS))
