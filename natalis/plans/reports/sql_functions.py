"""Expose the births view and the reports through Spark SQL.

After ``register(star)``, the session supports::

    SELECT * FROM births_view
    SELECT * FROM report_states(2020)
    SELECT * FROM report_gender(2020)
    SELECT * FROM report_education(2020)
    SELECT * FROM consolidated_report(3)
    SELECT line FROM report_text(3) ORDER BY line_no
    SELECT category_line(category, births, avg_age, min_age, max_age, avg_kg, min_kg, max_kg)
    SELECT metric_line(caption, births, avg_age, min_age, max_age, avg_kg, min_kg, max_kg)
    SELECT is_leap_year(year) FROM births_view

``category_line`` prefixes the category with a tag and pads it, as in the report; ``metric_line``
uses its caption unchanged. The functions are SQL UDFs built on the DataFrame plans, so both APIs
return the same results and year filters are pushed down to the fact table scan.
"""

from dataclasses import replace

from pyspark.sql import SparkSession

from natalis.functions.calendar import is_leap_year
from natalis.functions.layout import NO_TAG, caption, metric_line
from natalis.functions.metrics import METRIC_TYPES
from natalis.plans.reports import sections, text
from natalis.plans.reports.consolidated import INVALID_YEAR_COUNT, report_lines
from natalis.star import StarSchema

VIEW_NAME = "births_view"
SECTION_FUNCTIONS = {
    "state": "report_states",
    "gender": "report_gender",
    "education": "report_education",
}


def register(star: StarSchema) -> None:
    """Register temporary views and SQL functions for ``star``, replacing any previous ones."""
    star = replace(star, lazy=True)
    star.view().createOrReplaceTempView(VIEW_NAME)
    _register_scalar_functions(star.facts.sparkSession)
    _register_sections(star)
    _register_whole_report(star)


def _create_sql_function(
    spark: SparkSession, signature: str, returns: str, body: str
) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {returns} RETURN {body}"
    )


def _register_scalar_functions(spark: SparkSession) -> None:
    _create_sql_function(
        spark, "is_leap_year(year BIGINT)", "BOOLEAN", is_leap_year("year")
    )
    metric_params = ", ".join(
        f"{name} {sql_type}" for name, sql_type in METRIC_TYPES.items()
    )
    _create_sql_function(
        spark,
        f"metric_line(caption STRING, {metric_params})",
        "STRING",
        metric_line("caption"),
    )
    signature = f"category_line(category STRING, {metric_params}, tag STRING DEFAULT '{NO_TAG}')"
    _create_sql_function(
        spark, signature, "STRING", metric_line(caption("category", "tag"))
    )


def _register_sections(star: StarSchema) -> None:
    section_reports = {
        "state": sections.report_states(star),
        "gender": sections.report_gender(star),
        "education": sections.report_education(star),
    }
    for section, lines in section_reports.items():
        name = SECTION_FUNCTIONS[section]
        lines.createOrReplaceTempView(f"{name}_lines")
        body = f"SELECT * FROM {name}_lines WHERE year = report_year"
        _create_sql_function(
            lines.sparkSession, f"{name}(report_year BIGINT)", "TABLE", body
        )


def _register_whole_report(star: StarSchema) -> None:
    report = report_lines(star)
    spark = star.facts.sparkSession
    report.createOrReplaceTempView("consolidated_report_lines")
    text.metric_lines(report).createOrReplaceTempView("report_text_lines")
    star.years.createOrReplaceTempView("consolidated_report_years")

    def first_years_query(view: str) -> str:
        first_year = "(SELECT min(year) FROM consolidated_report_years)"
        return f"SELECT * FROM {view} WHERE year - {first_year} < n"

    def create_table_function(name: str, query: str, num_columns: int) -> None:
        # This branch returns no rows. It raises an error for a negative n, even on empty input.
        guard_query = f"""SELECT {", ".join(["NULL"] * num_columns)}
            WHERE IF(n < 0, raise_error('{INVALID_YEAR_COUNT}'), false)"""
        _create_sql_function(
            spark, f"{name}(n BIGINT)", "TABLE", f"{query} UNION ALL {guard_query}"
        )

    create_table_function(
        "consolidated_report",
        first_years_query("consolidated_report_lines"),
        len(report.columns),
    )
    lines = f"({first_years_query('report_text_lines')})"
    create_table_function(
        "report_text",
        text.page_lines_query(lines, f"({text.year_offsets_query(lines)})"),
        2,
    )
