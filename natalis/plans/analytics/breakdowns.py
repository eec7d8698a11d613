"""Fact table breakdowns by groupings other than the report's sections."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from natalis.functions.metrics import METRICS_FROM_SUMS, WEIGHT_TENTHS, merge_sum_exprs
from natalis.operators.grouping import aggregate, union_all
from natalis.operators.ordering import over
from natalis.plans.reports.sections import aggregate_sums
from natalis.schema import EDUCATION, FACT_KEY, STATE_YEAR, UNKNOWN_EDUCATION

# The cube's 15 grouping sets in four (required, optional) families. Each combines its required
# columns with every subset of its optional ones, so all its sets roll up from one aggregate.
_CUBE_FAMILIES = (
    ((), ("state_abbreviation", "year", "gender")),
    (("education_level_code",), ("state_abbreviation", "gender")),
    (("education_level_code", "year"), ("gender",)),
    (("education_level_code", "year", "state_abbreviation"), ()),
)


def metrics_cube(facts: DataFrame) -> DataFrame:
    """Compute the seven metrics per proper subset of the fact key; rolled-up columns are null.

    A plain ``cube`` would aggregate each fact sixteen times. This aggregates it four times.
    """
    families = (
        _cube_family(facts, required, optional) for required, optional in _CUBE_FAMILIES
    )
    return union_all(families).selectExpr(*FACT_KEY, "fact_count", *METRICS_FROM_SUMS)


def _cube_family(
    facts: DataFrame, required: tuple[str, ...], optional: tuple[str, ...]
) -> DataFrame:
    base_sums = aggregate_sums(facts, *required, *optional)
    if not optional:
        return base_sums
    sizes = range(len(optional) + 1)
    grouping_sets = [
        [*required, *subset]
        for size in sizes
        for subset in combinations(optional, size)
    ]
    return base_sums.groupingSets(grouping_sets, *required, *optional).agg(
        *map(expr, merge_sum_exprs())
    )


def top_education_levels(facts: DataFrame, levels: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` known levels by births per year and state, with their share of births.

    Ties go to the lower code. Spark prunes each group to its top ``k`` per task before ranking.
    """
    by_level = aggregate(facts, [*STATE_YEAR, EDUCATION.key], "sum(births) AS births")
    rank_expr = f"row_number() {over(STATE_YEAR, f'births DESC, {EDUCATION.key}')}"
    top_levels = (
        by_level.filter(f"{EDUCATION.key} <> {UNKNOWN_EDUCATION}")
        .selectExpr("*", f"{rank_expr} AS rank")
        .filter(f"rank <= {k:d}")
    )
    totals = aggregate(facts, STATE_YEAR, "sum(births) AS total")
    return (
        top_levels.join(totals, list(STATE_YEAR))
        .join(levels, EDUCATION.key, "left")
        .selectExpr(
            *STATE_YEAR,
            "CAST(rank AS BIGINT) AS position",
            EDUCATION.key,
            EDUCATION.label,
            "births",
            "IF(total > 0, births / total, NULL) AS share",
        )
    )


def gender_comparison(facts: DataFrame) -> DataFrame:
    """Compute births by gender, boys per 100 girls and the weight gap in grams per year and state.

    To control for education, the gap is averaged over the levels that have both genders.
    """
    by_level = aggregate(
        facts,
        [*STATE_YEAR, EDUCATION.key],
        "sum(IF(gender = 'M', births, 0)) AS boys",
        "sum(IF(gender = 'F', births, 0)) AS girls",
        f"max(IF(gender = 'M', {WEIGHT_TENTHS}, NULL)) AS boy_tenths",
        f"max(IF(gender = 'F', {WEIGHT_TENTHS}, NULL)) AS girl_tenths",
    )
    return aggregate(
        by_level,
        STATE_YEAR,
        "sum(boys) AS male_births",
        "sum(girls) AS female_births",
        "IF(sum(girls) > 0, 100D * sum(boys) / sum(girls), NULL) AS sex_ratio",
        "count(boy_tenths - girl_tenths) AS paired_levels",
        "count_if(isnull(boy_tenths) <> isnull(girl_tenths)) AS unpaired_levels",
        "avg(boy_tenths - girl_tenths) / 10 AS weight_gap",
    )
