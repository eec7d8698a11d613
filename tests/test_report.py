"""Tests for the report against hand-calculated expected results."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from natalis.functions.metrics import METRICS, METRICS_FROM_SUMS
from natalis.plans.reports import jobs, sections, sql_functions
from natalis.plans.reports.consolidated import consolidated_report, year_bounds
from natalis.plans.reports.text import metric_lines, report_text, write_text
from natalis.schema import FACTS, LEVELS, YEARS
from natalis.session import settings
from tests.support import example
from tests.support.tables import bag, frame, build_star, collect_tuples

# In 2016, Ohio has exactly 200,000 births; Alabama only qualifies with its unknown-education row.
# 26.5, 24.5, 3250.5 and 3200.5 are ties that half-even rounding would incorrectly round down.
REPORT = """\
2016 2016|State: Texas|200001 28 27 30 3.300 3.251 3.349
2016 ----|State: Alabama|210000 30 28 31 3.201 3.001 3.400
2016 ----|Gender: Male|230001 31 30 31 3.375 3.349 3.400
2016 ----|Gender: Female|380000 26 25 28 3.117 3.001 3.251
2016 ----|Education: Master's degree (MA, MS)|280001 27 25 30 3.225 3.100 3.349
2016 ----|Education: Bachelor's degree|270000 29 27 31 3.325 3.251 3.400
2016 ----|None|610001 28 25 31 3.220 3.001 3.400
2017 ----|Gender: Male|10 30 30 30 3.200 3.200 3.200
2017 ----|Education: Bachelor's degree|10 30 30 30 3.200 3.200 3.200
2017 ----|None|10 30 30 30 3.200 3.200 3.200
2019 2019|State: Texas|250000 27 27 27 3.000 3.000 3.000
2019 ----|Gender: Female|250000 27 27 27 3.000 3.000 3.000
2019 ----|None|250000 27 27 27 3.000 3.000 3.000""".splitlines()


@pytest.fixture
def star(spark):
    return build_star(spark, example.TABLES)


def compute_metrics(facts):
    return collect_tuples(
        sections.aggregate_sums(facts).selectExpr(*METRICS_FROM_SUMS)
    )[0]


def test_report_has_expected_rows_order_and_tags(star):
    report = consolidated_report(star, 4)
    df = report.join(metric_lines(report), ["year", "position"]).orderBy(
        "year", "position"
    )
    assert [
        f"{row.year} {row.tag}|{row.category}|{' '.join(str(row[name]) for name in METRICS)}"
        for row in df.collect()
    ] == REPORT


@pytest.mark.parametrize(
    ("n", "rows"), [(0, 0), (1, 7), (2, 10), (3, 10), (99, 13), (10**30, 13)]
)
def test_n_counts_calendar_years(star, n, rows):
    assert consolidated_report(star, n).count() == rows


def test_empty_tables_produce_empty_report_and_reject_negative_n(spark):
    empty_star = build_star(spark, {})
    assert collect_tuples(year_bounds(empty_star.years)) == [(None, None)]
    assert report_text(empty_star, 3).isEmpty()
    for report in (consolidated_report, report_text):
        with pytest.raises(ValueError, match="^Invalid number of years$"):
            report(empty_star, -1)


def test_write_text_preserves_layout_across_part_files(
    spark, star, tmp_path, as_if_large
):
    star = replace(star, years=star.years.union(frame(spark, YEARS, [(2018, False)])))
    write_text(report_text(star, 4), str(tmp_path / "text"))
    part_files = sorted((tmp_path / "text").glob("part-*"))
    lines = "".join(path.read_text() for path in part_files).splitlines()
    separator = "-" * 164 + " "
    assert len(part_files) > 1
    assert [n for n, line in enumerate(lines) if line == separator] == [
        0,
        2,
        4,
        12,
        16,
        18,
        22,
        23,
    ]
    assert [len(line) for line in lines] == [165, 164, 165, 162] + [165] * 20
    assert lines[5] == "2016 State: Texas" + " " * 69 + (
        "200001        28         27         30         3.300      3.251      3.349     "
    )
    assert lines[17] == "-" * 85 + " " * 80


def test_means_are_rounded_only_once(spark):
    rows = [("TX", 2016, n, "F", 1, 26.5, 3250.5) for n in range(29_999)]
    facts = frame(spark, FACTS, [*rows, ("TX", 2016, -1, "F", 1, 26.4, 3250.4)])
    _, age, _, _, weight, _, _ = compute_metrics(facts)
    assert (age, weight) == (26, Decimal("3.250"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_weight_overflows_at_ten_kilograms(spark, ansi):
    def compute_metrics_for_weight(grams):
        return compute_metrics(
            frame(spark, FACTS, [("TX", 2016, 1, "F", 1, 30, grams)])
        )

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert compute_metrics_for_weight(9999.4)[-1] == Decimal("9.999")
        with pytest.raises(PySparkException, match="overflow"):
            compute_metrics_for_weight(9999.5)


def test_single_year_sections_list_expected_members_in_order(star):
    def collect_members(section, column):
        return [row[column] for row in section.orderBy("position").collect()]

    code_col = "education_level_code"
    assert collect_members(sections.report_states(star, 2016), "state") == [
        "Texas",
        "Alabama",
    ]
    assert collect_members(
        sections.report_states(star, 2017, threshold=9), "state"
    ) == ["Ohio"]
    assert collect_members(sections.report_gender(star, 2016), "gender") == ["M", "F"]
    assert collect_members(sections.report_education(star, 2016), code_col) == [7, 6]
    assert collect_members(
        sections.report_education(star, 2016, by_code=True), code_col
    ) == [6, 7]
    for section in (
        sections.report_states,
        sections.report_gender,
        sections.report_education,
    ):
        assert section(star, 1066).isEmpty()


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_labels_sort_by_code_point_unless_collated(spark, threshold):
    star = build_star(
        spark, example.TABLES | {LEVELS: [(6, "école"), (7, "Master"), (-9, "?")]}
    )

    def collect_levels(star):
        lines = (
            report_text(star, 1)
            .filter("line LIKE '---- Education%'")
            .orderBy("line_no")
        )
        return [line.split()[2] for _, line in collect_tuples(lines)]

    assert collect_levels(star) == ["école", "Master"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_levels(star.collated("UNICODE")) == ["Master", "école"]


def test_birth_metrics_support_arbitrary_grouping(star):
    by_state = sections.birth_metrics(star, "state").select("state", "births")
    assert dict(collect_tuples(by_state)) == {
        "Texas": 450_001,
        "Ohio": 200_010,
        "Alabama": 210_000,
    }
    assert sections.birth_metrics(star).first().births == 860_011


def test_slice_combines_dimension_filters(star):
    assert star.slice(2016).count() == 5
    assert star.slice(2016, state="Texas", gender="M").first().births == 80_001
    assert star.slice(2016, state="texas").isEmpty()


def test_sql_functions_match_dataframe_api(spark, star):
    sql_functions.register(star)
    expected_by_call = {
        "births_view": star.view(),
        "report_states(2016)": sections.report_states(star, 2016),
        "report_gender(2019)": sections.report_gender(star, 2019),
        "report_education(2016)": sections.report_education(star, 2016),
        **{
            f"consolidated_report({n})": consolidated_report(star, n)
            for n in (0, 3, 2**62)
        },
        **{f"report_text({n})": report_text(star, n) for n in (0, 1, 4)},
    }
    for call, expected in expected_by_call.items():
        assert bag(spark.sql(f"SELECT * FROM {call}")) == bag(expected), call

    line_expr = f"metric_line(repeat('-', 85), {', '.join(METRICS)})"
    query = f"SELECT {line_expr} FROM consolidated_report(4)"
    totals = (
        metric_lines(consolidated_report(star, 4))
        .filter("section = 'total'")
        .select("line")
    )
    assert bag(spark.sql(f"{query} WHERE section = 'total'")) == bag(totals)

    genders = (
        metric_lines(consolidated_report(star, 1))
        .filter("section = 'gender'")
        .select("line")
    )
    line_expr = f"category_line(category, {', '.join(METRICS)})"
    assert bag(spark.sql(f"SELECT {line_expr} FROM report_gender(2016)")) == bag(
        genders
    )

    years_query = (
        "SELECT y FROM VALUES (1900), (2000), (2020), (2021), (-4), (0) AS years (y)"
    )
    assert bag(spark.sql(f"{years_query} WHERE is_leap_year(y)")) == bag(
        zip([2000, 2020, -4, 0])
    )


@pytest.mark.parametrize("function", ["consolidated_report", "report_text"])
def test_sql_rejects_negative_n_on_empty_tables(spark, function):
    sql_functions.register(build_star(spark, {}))
    with pytest.raises(PySparkException, match="Invalid number of years"):
        spark.sql(f"SELECT * FROM {function}(-1)").collect()


def test_sql_report_text_matches_python(spark, datasets, as_if_large):
    reports = {
        n: collect_tuples(jobs.report_text(spark, datasets["awkward"], n))
        for n in (8, 1000)
    }
    expected = [(n, *line) for n, report in reports.items() for line in report]
    assert bag(jobs.sql_report_text(spark, datasets["awkward"])) == bag(expected)
