"""Report metadata: year coverage, categories and line positions."""

from pyspark.sql import DataFrame

from natalis.functions.layout import CATEGORIES
from natalis.operators.grouping import aggregate
from natalis.plans.reports.consolidated import section_sums, with_category, year_bounds
from natalis.plans.reports.sections import report_states
from natalis.schema import STATE
from natalis.star import StarSchema


def facts_per_year(star: StarSchema) -> DataFrame:
    """Return each stored year with its leap year flag and fact count."""
    counts = aggregate(star.linked_facts(), ["year"], "count(*) AS fact_count")
    return star.years.join(counts, "year", "left").fillna({"fact_count": 0})


def state_year_bounds(star: StarSchema) -> DataFrame:
    """Return the year range of each state with facts, alongside the year dimension's range."""
    bounds = year_bounds(star.years).selectExpr("struct(*)").scalar()
    agg_exprs = ("min(year) AS first_fact_year", "max(year) AS last_fact_year")
    states = aggregate(star.linked_facts(), [STATE.key], *agg_exprs).withColumn(
        "stored", bounds
    )
    return states.select(STATE.key, "stored.*", "first_fact_year", "last_fact_year")


def category_labels(star: StarSchema) -> DataFrame:
    """Return the report labels for each year's states, genders and known education levels."""
    categories = with_category(section_sums(star), star).filter("section <> 'total'")
    return categories.select("year", "section", "category", "fact_count")


def section_spans(report: DataFrame) -> DataFrame:
    """Return a consolidated report's first and last position and category per year and section."""
    return aggregate(
        report,
        ["year", "section"],
        "min(position) AS first_position",
        "max(position) AS last_position",
        "min_by(category, position) AS first_category",
        "max_by(category, position) AS last_category",
    )


def tagged_lines(star: StarSchema) -> DataFrame:
    """Return the category of the line that carries each stored year's tag, or null if none does."""
    first_lines = report_states(star).filter("position = 1")
    tagged = first_lines.selectExpr("year", f"{CATEGORIES['state']} AS tagged_category")
    return star.years.select("year").join(tagged, "year", "left")
