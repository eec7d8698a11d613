"""Report jobs that read from a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from natalis.functions.layout import CATEGORIES, caption, metric_line
from natalis.functions.metrics import METRICS
from natalis.operators.grouping import aggregate, union_all
from natalis.plans.loading.direct import insert_facts
from natalis.plans.reports import (
    consolidated,
    figures,
    outline,
    sections,
    sql_functions,
    text,
)
from natalis.schema import EDUCATION, STATE
from natalis.sources.dataset import Dataset
from natalis.sources.scratch import new_shared_path
from natalis.sources.store import Store
from natalis.sources.warehouse import Warehouse


def births_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``births_view``, a temporary view of the facts with their labels."""
    Dataset(spark, data_dir).star.view().createOrReplaceTempView(
        sql_functions.VIEW_NAME
    )
    return spark.table(sql_functions.VIEW_NAME)


def slice_view(
    spark: SparkSession,
    data_dir: str,
    year: int = 2020,
    state: str = "Velmorra",
    gender: str = "F",
    education_level_code: int = 3,
) -> DataFrame:
    """Return the underlying facts for a year's total and for one category in each section."""
    star = Dataset(spark, data_dir).star
    slices = {
        "year": star.slice(year),
        "state": star.slice(year, state=state),
        "gender": star.slice(year, gender=gender),
        "education": star.slice(year, education_level_code=education_level_code),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS slice", "*") for name, df in slices.items()
    )


def consolidated_report(spark: SparkSession, data_dir: str, n: int = 41) -> DataFrame:
    """Return the state, gender, education and total sections for the first ``n`` years."""
    return consolidated.consolidated_report(Dataset(spark, data_dir).star, n)


def report_text(
    spark: SparkSession, data_dir: str, n: int = 99, out: str | None = None
) -> DataFrame:
    """Write the consolidated report as fixed-width text, and return its numbered lines."""
    lines = text.report_text(Dataset(spark, data_dir).star, n)
    text.write_text(lines, out or new_shared_path(spark, "report-text"))
    return lines


def metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all formatted lines with their year tags, without the header or separators."""
    return text.metric_lines(consolidated.report_lines(Dataset(spark, data_dir).star))


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end position of each report section per year."""
    return outline.section_spans(
        consolidated.report_lines(Dataset(spark, data_dir).star)
    )


def year_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category that carries each year's tag; null if no state exceeds the threshold."""
    return outline.tagged_lines(Dataset(spark, data_dir).star)


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's drill-down categories, including states at or below the threshold."""
    return outline.category_labels(Dataset(spark, data_dir).star)


def first_n_years(spark: SparkSession, data_dir: str, n: int = 41) -> DataFrame:
    """Return the years covered by an ``n``-year report, with their fact counts."""
    return outline.facts_per_year(
        consolidated.filter_first_years(Dataset(spark, data_dir).star, n)
    )


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's year range alongside the overall range, to show partial coverage."""
    return outline.state_year_bounds(Dataset(spark, data_dir).star)


def lookup_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct direct fact messages by education level; unmatched codes get a null label."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.messages.filter(f"{EDUCATION.key} IS NOT NULL")
    counts = aggregate(
        messages, [EDUCATION.key], "count(DISTINCT message_id) AS messages"
    )
    return dataset.star.with_label(counts, EDUCATION, "left")


def report_states(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the state section (states with over 200,000 births) for one year or all years."""
    return sections.report_states(Dataset(spark, data_dir).star, year)


def report_gender(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the gender section for one year or all years."""
    return sections.report_gender(Dataset(spark, data_dir).star, year)


def report_education(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the education section for one year or all years, ranked by label descending."""
    return sections.report_education(Dataset(spark, data_dir).star, year)


def report_education_by_code(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the education section as formatted lines, ranked by education code."""
    section = sections.report_education(
        Dataset(spark, data_dir).star, year, by_code=True
    )
    line_expr = metric_line(caption(CATEGORIES["education"]))
    return section.selectExpr("year", "position", EDUCATION.key, f"{line_expr} AS line")


def report_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row for every stored year."""
    return sections.report_year_totals(Dataset(spark, data_dir).star)


def report_hidden_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly births included in and excluded from the state and education sections."""
    return sections.reconcile_section_births(Dataset(spark, data_dir).star)


def report_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Persist the state-year aggregates, insert new direct facts and refresh. Return the changed
    aggregates, with flags for whether the report lists the state before and after."""
    dataset = Dataset(spark, data_dir)
    root = out or new_shared_path(spark, "warehouse")
    warehouse = Warehouse.create(spark, root, dataset.star)
    store = Store(spark, f"{root}/figures")
    figures.refresh(store, warehouse)
    insert_facts(warehouse, dataset.messages)
    figures.refresh(store, warehouse)
    changed = figures.get_current_metrics(store).filter("added_facts > 0")
    return changed.withColumnsRenamed(
        {"added_facts": "late_facts", "stored_births": "old_births"}
    )


def birth_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the birth metrics per state and education level across all years."""
    star = Dataset(spark, data_dir).star
    return sections.birth_metrics(
        star, STATE.key, STATE.label, EDUCATION.key, EDUCATION.label
    )


def sql_entry_points(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Register the SQL functions and use them to query the three sections for ``year``."""
    sql_functions.register(Dataset(spark, data_dir).star)
    queries = (
        f"""SELECT '{section}' AS section, position, {CATEGORIES[section]} AS category,
                   is_leap_year(year) AS leap, {", ".join(METRICS)}
            FROM {function_name}({year:d})"""
        for section, function_name in sql_functions.SECTION_FUNCTIONS.items()
    )
    return spark.sql(" UNION ALL ".join(queries))


def sql_report_text(
    spark: SparkSession, data_dir: str, year_counts: Sequence[int] = (0, 8, 1000)
) -> DataFrame:
    """Register the SQL functions and return the text report for each ``n`` in ``year_counts``."""
    sql_functions.register(Dataset(spark, data_dir).star)
    queries = (
        f"SELECT {n:d} AS n, line_no, line FROM report_text({n:d})" for n in year_counts
    )
    return spark.sql(" UNION ALL ".join(queries))
