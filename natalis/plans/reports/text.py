"""Render the consolidated report as fixed-width text."""

from pyspark.sql import DataFrame

from natalis.functions.layout import (
    NO_TAG,
    PAGE_HEADER,
    SEPARATOR_LINE,
    TOTAL_CAPTION,
    caption,
    metric_line,
)
from natalis.functions.rules import explode_violations
from natalis.plans.reports.consolidated import consolidated_report
from natalis.sources.scratch import materialize
from natalis.star import StarSchema

# Only the first state line shows the year, so a year with no state above the threshold has no tag.
YEAR_TAG = f"IF(section = 'state' AND position = 1, CAST(year AS STRING), '{NO_TAG}')"


def metric_lines(report: DataFrame) -> DataFrame:
    """Return the year tag and formatted line for each row of a consolidated report."""
    line_caption = (
        f"IF(section = 'total', '{TOTAL_CAPTION}', {caption('category', YEAR_TAG)})"
    )
    return report.selectExpr(
        "year",
        "position",
        "section",
        f"{YEAR_TAG} AS tag",
        f"{metric_line(line_caption)} AS line",
    )


def report_text(star: StarSchema, n: int) -> DataFrame:
    """Return the text report for the first ``n`` years as ``line_no`` and ``line`` columns."""
    return render_page(consolidated_report(star, n))


def render_page(report: DataFrame) -> DataFrame:
    """Render a report with a header, a separator after each year and a closing separator.

    Each year ends with its total row, so year offsets are derived from the totals without sorting
    or counting the other rows. An empty report produces no lines, not even a header.
    """
    spark = report.sparkSession
    lines = materialize(metric_lines(report).drop("tag"))
    year_offsets = materialize(spark.sql(year_offsets_query("{lines}"), lines=lines))
    return spark.sql(
        page_lines_query("{lines}", "{years}"), lines=lines, years=year_offsets
    )


def year_offsets_query(lines: str) -> str:
    """Build a query for the ending line number of each year in the ``lines`` relation."""
    return f"""
        SELECT year, position AS size,
               {len(PAGE_HEADER)} + sum(position + 1) OVER (ORDER BY year) AS rule_no,
               lag(year) OVER (ORDER BY year) IS NULL AS is_first,
               lead(year) OVER (ORDER BY year) IS NULL AS is_last
        FROM {lines} WHERE section = 'total'
    """


def page_lines_query(lines: str, years: str) -> str:
    """Build the page query from the ``metric_lines`` and ``year_offsets_query`` relations."""
    static_lines = [
        ("is_first", f"{line_no}L", line) for line_no, line in enumerate(PAGE_HEADER, 1)
    ]
    static_lines += [
        ("true", "rule_no", SEPARATOR_LINE),
        ("is_last", "rule_no + 1", SEPARATOR_LINE),
    ]
    cases = (
        (condition, f"{line_no} AS line_no, '{line}' AS line")
        for condition, line_no, line in static_lines
    )
    return f"""
        SELECT rule_no - size - 1 + position AS line_no, line FROM {lines} JOIN {years} USING (year)
        UNION ALL
        SELECT {explode_violations(*cases)} FROM {years}
    """


def write_text(lines: DataFrame, path: str) -> None:
    """Write numbered lines to a new directory; part files in name order form the full text."""
    lines.orderBy("line_no").select("line").write.text(path)
