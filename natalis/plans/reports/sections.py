"""Birth metrics for arbitrary groupings, and the individual report sections.

Means are unweighted averages of the per-fact averages, regardless of each fact's birth count.
Facts without a matching dimension row are excluded. Strings sort by code point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from natalis.functions.layout import CATEGORIES
from natalis.functions.metrics import FACT_SUMS, METRICS_FROM_SUMS, merge_sum_exprs
from natalis.operators.grouping import aggregate
from natalis.operators.joins import is_small
from natalis.operators.ordering import assign_range_blocks, over, running_sum
from natalis.schema import (
    DIMENSIONS,
    EDUCATION,
    STATE,
    STATE_THRESHOLD,
    UNKNOWN_EDUCATION,
)
from natalis.sources.scratch import materialize
from natalis.star import StarSchema


def aggregate_sums(facts: DataFrame, *keys: str) -> DataFrame:
    """Group ``facts`` by ``keys`` and compute mergeable partial aggregates."""
    return aggregate(facts.selectExpr(*keys, *FACT_SUMS), keys, *merge_sum_exprs())


def birth_metrics(star: StarSchema, *columns: str) -> DataFrame:
    """Compute the birth metrics grouped by ``columns``, any key or label columns of the view.

    Label columns are grouped by their dimension keys and joined back after aggregation.
    """
    label_dimensions = tuple(
        dimension for dimension in DIMENSIONS if dimension.label in columns
    )
    label_to_key = {dimension.label: dimension.key for dimension in label_dimensions}
    group_keys = dict.fromkeys(label_to_key.get(column, column) for column in columns)
    sums = aggregate_sums(star.linked_facts(joined_later=label_dimensions), *group_keys)
    for dimension in label_dimensions:
        sums = star.with_label(sums, dimension)
    return sums.selectExpr(*columns, *METRICS_FROM_SUMS)


def ordered_levels(star: StarSchema, order_by: Column) -> DataFrame:
    """Return the education levels, in range blocks by ``order_by`` if too large for one task."""
    return (
        star.levels
        if is_small(star.levels)
        else assign_range_blocks(star.levels, order_by)
    )


def with_position(
    lines: DataFrame,
    order_by: str,
    section_cols: Sequence[str] = (),
    lazy: bool = False,
) -> DataFrame:
    """Add a 1-based ``position`` within each year, ordered by ``section_cols``, then ``order_by``.

    A year has at most one row per dimension member, so a plain window is safe for small dimensions.
    Rows with a ``block`` from ``ordered_levels`` are numbered block by block. This reads the input
    twice, so it is materialized first unless ``lazy`` is set.
    """
    if "block" not in lines.columns:
        row_number_expr = (
            f"row_number() {over(['year'], ', '.join([*section_cols, order_by]))}"
        )
        return lines.selectExpr("*", f"CAST({row_number_expr} AS BIGINT) AS position")
    lines = lines.fillna({"block": 0})
    if not lazy:
        lines = materialize(lines)
    return running_sum(
        lines, "1", "position", ["year"], order_by, blocks=[*section_cols, "block"]
    )


def report_states(
    star: StarSchema, year: int | None = None, threshold: int = STATE_THRESHOLD
) -> DataFrame:
    """Return yearly metrics for states above ``threshold`` births, ranked by name descending."""
    sums = aggregate_sums(
        star.in_year(year).linked_facts(joined_later=(STATE,)), "year", STATE.key
    )
    listed_states = star.with_label(sums.filter(col("births") > threshold), STATE)
    return with_position(listed_states, "state DESC").selectExpr(
        "year", "position", "state", *METRICS_FROM_SUMS
    )


def report_gender(star: StarSchema, year: int | None = None) -> DataFrame:
    """Return yearly metrics by gender, male first, across all states and education levels."""
    sums = aggregate_sums(star.in_year(year).linked_facts(), "year", "gender")
    return with_position(sums, "gender DESC").selectExpr(
        "year",
        "position",
        "gender",
        f"{CATEGORIES['gender']} AS category",
        *METRICS_FROM_SUMS,
    )


def report_education(
    star: StarSchema, year: int | None = None, by_code: bool = False
) -> DataFrame:
    """Return yearly metrics per known education level, by label descending or code ascending."""
    sort_col, ascending = (EDUCATION.key, True) if by_code else (EDUCATION.label, False)
    levels = ordered_levels(star, asc(sort_col) if ascending else desc(sort_col))
    facts = star.in_year(year).linked_facts(joined_later=(EDUCATION,))
    known_level_facts = facts.filter(f"{EDUCATION.key} <> {UNKNOWN_EDUCATION}")
    lines = aggregate_sums(known_level_facts, "year", EDUCATION.key).join(
        levels, EDUCATION.key
    )
    order_by = sort_col if ascending else f"{sort_col} DESC"
    return with_position(lines, order_by, lazy=star.lazy).selectExpr(
        "year", "position", EDUCATION.key, EDUCATION.label, *METRICS_FROM_SUMS
    )


def report_year_totals(star: StarSchema, year: int | None = None) -> DataFrame:
    """Return overall metrics per year, with nulls for stored years that have no facts."""
    star = star.in_year(year)
    sums = aggregate_sums(star.linked_facts(), "year")
    return star.years.join(sums, "year", "left").selectExpr("year", *METRICS_FROM_SUMS)


def reconcile_section_births(
    star: StarSchema, threshold: int = STATE_THRESHOLD
) -> DataFrame:
    """Reconcile yearly totals with the births the state and education sections list and omit."""
    by_state = aggregate(
        star.linked_facts(),
        ["year", STATE.key],
        "sum(births) AS births",
        f"sum(IF({EDUCATION.key} = {UNKNOWN_EDUCATION}, births, 0)) AS unknown_births",
    ).withColumn("listed", col("births") > threshold)
    by_year = aggregate(
        by_state,
        ["year"],
        "sum(births) AS total_births",
        "count_if(listed) AS listed_states",
        "sum(IF(listed, births, 0)) AS listed_state_births",
        "count_if(NOT listed) AS hidden_states",
        "sum(IF(listed, 0, births)) AS hidden_state_births",
        "sum(births - unknown_births) AS listed_education_births",
        "sum(unknown_births) AS hidden_education_births",
    )
    return star.years.select("year").join(by_year, "year", "left").fillna(0)
