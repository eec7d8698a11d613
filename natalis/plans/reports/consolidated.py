"""Build the consolidated report for the first n years in a single scan of the fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from natalis.functions.layout import CATEGORIES
from natalis.functions.metrics import (
    FACT_SUMS,
    METRICS_FROM_SUMS,
    SUM_TYPES,
    merge_sum_exprs,
)
from natalis.operators.grouping import aggregate, union_all
from natalis.plans.reports.sections import ordered_levels, with_position
from natalis.schema import (
    DIMENSIONS,
    EDUCATION,
    FACT_KEY,
    STATE,
    STATE_THRESHOLD,
    UNKNOWN_EDUCATION,
)
from natalis.star import StarSchema

INVALID_YEAR_COUNT = "Invalid number of years"

# Section order within a year, and the grouping key of each section except the total.
SECTIONS = ("state", "gender", "education", "total")
SECTION_KEYS = {"state": STATE.key, "gender": "gender", "education": EDUCATION.key}


def check_year_count(n: int) -> None:
    if n < 0:
        raise ValueError(INVALID_YEAR_COUNT)


def year_bounds(years: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum year, both null if ``years`` is empty."""
    return years.selectExpr("min(year) AS first_year", "max(year) AS last_year")


def filter_first_years(star: StarSchema, n: int) -> StarSchema:
    """Filter to ``n`` calendar years from the earliest stored year; gaps count toward ``n``.

    The bounds are inlined as literals to enable partition pruning.
    """
    check_year_count(n)
    first_year, last_year = year_bounds(star.years).first()
    if first_year is None:
        return star.in_years("false")
    return star.in_years(
        f"year BETWEEN {first_year} AND {min(first_year + n - 1, last_year)}"
    )


def consolidated_report(
    star: StarSchema, n: int, threshold: int = STATE_THRESHOLD
) -> DataFrame:
    """Return state, gender, education and total metrics for each of the first ``n`` years.

    ``position`` orders the rows within a year. States at or below ``threshold`` and the unknown
    education code are not listed, but their facts still contribute to the other sections.
    """
    return report_lines(filter_first_years(star, n), threshold)


def report_lines(star: StarSchema, threshold: int = STATE_THRESHOLD) -> DataFrame:
    """Return the consolidated report for every year in ``star``."""
    state_filter = f"{STATE.key} IS NULL OR births > {threshold:d}"
    levels = ordered_levels(star, desc(EDUCATION.label))
    lines = with_category(
        section_sums(star).filter(state_filter), replace(star, levels=levels)
    )
    numbered = with_position(
        lines, "gender DESC, category DESC", ["section_no"], star.lazy
    )
    return numbered.selectExpr(
        "year", "position", "section", "category", *METRICS_FROM_SUMS
    )


def section_sums(star: StarSchema) -> DataFrame:
    """Aggregate by year, ``section_no`` and section key, omitting the unknown education group.

    Each fact is exploded into one row per section. This is equivalent to grouping sets, but lets a
    downstream year filter be pushed down to the scan. A row of nulls is also added to each stored
    year's total, so that years without facts get a total row without affecting any sum.
    """
    explode_sections = f"explode(sequence(0, {len(SECTIONS) - 1})) AS section_no"
    facts = (
        star.linked_facts()
        .selectExpr(*FACT_KEY, *FACT_SUMS)
        .selectExpr("*", explode_sections)
    )
    years = star.years.selectExpr("year", f"{SECTIONS.index('total')} AS section_no")
    key_exprs = (
        f"IF(section_no = {SECTIONS.index(section)}, {key}, NULL) AS {key}"
        for section, key in SECTION_KEYS.items()
    )
    rows = union_all(
        [facts.selectExpr("year", "section_no", *key_exprs, *SUM_TYPES), years]
    )
    sums = aggregate(rows, ["section_no", *FACT_KEY], *merge_sum_exprs())
    return sums.filter(f"NOT {EDUCATION.key} <=> {UNKNOWN_EDUCATION}")


def with_category(sums: DataFrame, star: StarSchema) -> DataFrame:
    """Replace the dimension keys in ``section_sums`` output with ``section`` and ``category``."""
    for dimension in DIMENSIONS:
        sums = star.with_label(sums, dimension, "left")
    category_exprs = ", ".join(CATEGORIES.get(section, "NULL") for section in SECTIONS)
    labelled = sums.selectExpr(
        "*",
        f"array{SECTIONS}[section_no] AS section",
        f"elt(section_no + 1, {category_exprs}) AS category",
    )
    return labelled.drop(STATE.key, STATE.label, EDUCATION.key, EDUCATION.label)
