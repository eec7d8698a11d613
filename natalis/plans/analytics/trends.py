"""Yearly trends in the fact table.

Each window here runs over rows that are already unique per year or per state, so its size is
bounded by the number of years or states rather than the number of facts. Windows are partitioned
by the education code first, because it has the highest cardinality and so sorts fastest.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from natalis.functions.metrics import METRICS_FROM_SUMS, merge_sum_exprs
from natalis.functions.rules import HAS_FACT_KEY
from natalis.operators.grouping import aggregate
from natalis.operators.ordering import over
from natalis.plans.reports.consolidated import year_bounds
from natalis.plans.reports.sections import aggregate_sums
from natalis.schema import FACT_KEY, STATE_YEAR

SERIES_KEY = ("state_abbreviation", "education_level_code", "gender")


def state_year_change(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Compute each state's yearly births, daily rate, year-over-year growth and yearly rank."""
    yearly_births = aggregate(facts, STATE_YEAR, "sum(births) AS births").join(
        years, "year"
    )
    window = over(["state_abbreviation"], "year")
    return yearly_births.selectExpr(
        "state_abbreviation",
        "year",
        "births",
        "births / IF(leap, 366, 365) AS births_per_day",
        f"IF(lag(year) {window} = year - 1, lag(births) {window}, NULL) AS previous_births",
        "IF(previous_births > 0, (births - previous_births) / previous_births, NULL) AS growth",
        f"CAST(rank() {over(['year'], 'births DESC')} AS BIGINT) AS year_rank",
    )


def rolling_metrics(facts: DataFrame, span: int) -> DataFrame:
    """Compute the seven metrics per state, level and year over the last ``span`` calendar years."""
    group_cols = ("state_abbreviation", "education_level_code")
    # Summing two genders barely reduces the data, so the sums and the window share one shuffle.
    yearly_sums = aggregate_sums(facts.repartition(*group_cols), *group_cols, "year")
    window = over(sorted(group_cols), "year", f"RANGE {span - 1:d} PRECEDING")
    rolling_sums = yearly_sums.selectExpr(
        *group_cols,
        "year",
        f"count(*) {window} AS years_present",
        *merge_sum_exprs(window),
    )
    return rolling_sums.selectExpr(
        *group_cols, "year", "years_present", *METRICS_FROM_SUMS
    )


def coverage_gaps(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Find ranges of missing years within each stored series and count the years the feed covers.

    Stored and feed years are numbered together per series. The row numbers skipped between two
    stored years give the count of feed years in that gap, which avoids a range join. Feed years
    outside the overall stored range cannot fill a gap and are not read.
    """
    stored_keys = facts.selectExpr(*FACT_KEY, "true AS stored")
    min_year, max_year = year_bounds(facts).first()
    feed_keys = feed.filter(HAS_FACT_KEY).filter(
        col("year").between(min_year, max_year)
    )
    feed_keys = feed_keys.selectExpr(*FACT_KEY, "false AS stored")
    window = over(sorted(SERIES_KEY), "year")
    return (
        aggregate(stored_keys.union(feed_keys), FACT_KEY, "bool_or(stored) AS stored")
        .selectExpr("*", f"row_number() {window} AS place")
        .filter("stored")
        .selectExpr(
            *SERIES_KEY,
            f"lag(year) {window} + 1 AS first_missing",
            "year - 1 AS last_missing",
            "year - first_missing AS years_missing",
            f"place - lag(place) {window} - 1L AS years_in_feed",
        )
        .filter("years_missing > 0")
    )
