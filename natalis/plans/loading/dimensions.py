"""Insert-only dimension merges from a feed, independent of the fact load."""

from pyspark.sql import DataFrame

from natalis.functions.calendar import is_leap_year
from natalis.plans.quality.labels import DimensionMembers
from natalis.schema import Dimension
from natalis.star import StarSchema


def merge_members(feed: DataFrame, star: StarSchema, dimension: Dimension) -> DataFrame:
    """Return existing members plus each new key with its first label, if that label is unused."""
    return DimensionMembers.of(feed, star, dimension).merged()


def new_years(rows: DataFrame, years: DataFrame) -> DataFrame:
    """Return the years in ``rows`` that are missing from ``years``, with their leap year flag."""
    missing_years = (
        rows.select("year").dropna().distinct().join(years, "year", "left_anti")
    )
    return missing_years.selectExpr("year", f"{is_leap_year('year')} AS leap")


def merge_years(feed: DataFrame, years: DataFrame) -> DataFrame:
    """Return the existing years plus the feed's new years, flagged by ``is_new``."""
    added_years = new_years(feed, years).selectExpr("*", "true AS is_new")
    return years.selectExpr("*", "false AS is_new").unionByName(added_years)
