"""Test checks, monitors and analytics against hand-computed results on small synthetic tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from natalis.catalog import all_jobs
from natalis.schema import FACTS, FEED, LEVELS, MESSAGES, STATES, YEARS
from tests.support.tables import bag, collect_tuples, write_dataset

LATE = datetime(2026, 3, 1, 23, 59)
NEXT_DAY = datetime(2026, 3, 2)

TABLES = {
    STATES: [("TX", "Texas"), ("OH", "Ohio")],
    YEARS: [(2015, False), (2016, True), (2018, False), (2020, True)],
    LEVELS: [(-9, "Unknown"), (1, "One"), (2, "Two"), (3, "Three"), (4, "Four")],
    FACTS: [
        ("TX", 2015, 1, "F", 365, 20.0, 3000.0),
        ("TX", 2016, 1, "F", 100, 21.0, 3000.0),
        ("TX", 2016, 1, "M", 66, 30.0, 3100.5),
        ("TX", 2016, 2, "F", 100, 22.0, 3010.0),
        ("TX", 2016, 3, "F", 100, 23.0, 3020.0),
        ("TX", 2016, 4, "F", 100, 24.0, 3080.1),
        ("TX", 2016, -9, "F", -100, 42.0, 2940.0),
        ("TX", 2020, 1, "F", 200_001, 25.0, 3200.0),
        ("OH", 2015, 1, "M", 0, 26.0, 3300.0),
        ("OH", 2016, 1, "M", 366, 27.0, 3400.0),
        ("OH", 2020, -9, "M", 200_000, 28.0, 3500.0),
    ],
    FEED: [
        (1, 1, LATE, None, "TX", 2015, "F", None, 1, 365, 20.0, 3000.0),
        (2, 1, LATE, None, "UT", 2021, "F", "One", 1, 1, 30.0, 3000.0),
        (3, 1, LATE, "Utah", "UT", 2021, "F", "one", 1, None, 30.0, 3000.0),
        (4, 2, NEXT_DAY, "Texas", "tx", 2017, "f", "Five", 5, 2, 30.0, 3000.0),
        (5, 2, NEXT_DAY, "", "UT", 2021, "F", "One", 1, 1, 30.0, 3000.0),
        (6, 2, NEXT_DAY, "Utah", None, 2021, "", "Five", 6, 4, 30.0, 3000.0),
        (7, 3, LATE, "Texas", "TX", 2016, "M", "one", 1, 70, 30.0, 3100.5),
        (8, 3, LATE, "Texas", "TX", 2018, "F", "One", 1, 8, 30.0, 3000.0),
        (9, 4, None, "Utah", "UT", 2021, None, None, 7, None, 30.0, 3000.0),
    ],
    MESSAGES: [
        *[(1, None, "tx", 2017, 9, "F", 1, 30.0, 3000.0)] * 2,
        (2, NEXT_DAY, "TX", 2018, 1, "F", 2, 30.0, 3000.0),
        (3, NEXT_DAY, "TX", 2018, 1, "F", 3, 30.0, 3000.0),
        (4, LATE, "TX", 2018, 1, "F", 4, 30.0, 3000.0),
        (5, None, "TX", 2018, 1, "F", 5, 30.0, 3000.0),
        (6, NEXT_DAY, "TX", 2018, 1, "F", 6, 30.0, None),
        (7, NEXT_DAY, "", None, None, "U", 7, 30.0, 3000.0),
    ],
}

STATE_CONFLICT = (
    "State abbreviation UT does not match state name . Previous state name was Utah"
)
LEVEL_CONFLICT = "Education level code 1 does not match education level one. Previous education level was One"

# Expected rows, keyed by "<job name>" or "<job name>: <filter condition>".
EXPECTED = {
    "check_not_null": [
        (2, "state"),
        (3, "births"),
        (6, "state_abbreviation"),
        (9, "gender"),
        (9, "births"),
        (9, "mother_education_level"),
    ],
    "check_domain": [(4, 2, "f"), (6, 2, "")],
    "check_unique_label": [
        ("state", "tx", 4, "Texas", "TX"),
        ("education", "6", 6, "Five", "5"),
    ],
    "check_foreign_keys": [
        (1, "state_abbreviation", "tx"),
        (1, "year", "2017"),
        (1, "education_level_code", "9"),
        (7, "state_abbreviation", ""),
    ],
    "check_state_conflict": [(5, "UT", "", "Utah", STATE_CONFLICT)],
    "check_education_conflict": [(n, 1, "one", "One", LEVEL_CONFLICT) for n in (3, 7)],
    "feed_violation_summary": [
        (1, 3, 2, 0, 2, 1, 0, 3),
        (2, 3, 1, 2, 1, 1, 2, 3),
        (3, 2, 0, 0, 1, 1, 0, 1),
        (4, 1, 1, 0, 0, 0, 0, 1),
    ],
    "feed_store_reconciliation: state_abbreviation <> 'OH'": [
        (2015, "TX", 0, 0, 1, 0, 0),
        (2016, "TX", 5, 0, 0, 1, 4),
        (2017, "tx", 0, 1, 0, 0, 0),
        (2018, "TX", 0, 1, 0, 0, 0),
        (2020, "TX", 1, 0, 0, 0, 0),
        (2021, "UT", 0, 1, 0, 0, 0),
    ],
    "report_hidden_births": [
        (2015, 365, 0, 0, 2, 365, 365, 0),
        (2016, 732, 0, 0, 2, 732, 832, -100),
        (2018, 0, 0, 0, 0, 0, 0, 0),
        (2020, 400_001, 1, 200_001, 1, 200_000, 200_001, 200_000),
    ],
    "stream_daily_arrivals": [
        (date(2026, 3, 1), 5, 2, 444, 3, 1),
        (date(2026, 3, 2), 3, 1, 7, 0, 1),
        (None, 1, 1, 0, 0, 1),
    ],
    "stream_label_conflicts": [
        ("state", "UT", "", "Utah", 1, 5, 5),
        ("education", "1", "one", "One", 2, 3, 7),
    ],
    "stream_duplicate_keys": [("UT", 2021, 1, "F", 3, 2, 5, 1)],
    "stream_fact_corrections": [
        ("tx", 2017, 9, "F", 1, 1, 30.0, 3000.0, 1),
        ("TX", 2018, 1, "F", 3, 3, 30.0, 3000.0, 4),
    ],
    "stream_running_report: year > 2016": [
        (2018, "TX", 1, 8, 30, 30, 30, 3.0, 3.0, 3.0, False),
        (2020, "TX", 0, 200_001, 25, 25, 25, 3.2, 3.2, 3.2, True),
        (2020, "OH", 0, 200_000, 28, 28, 28, 3.5, 3.5, 3.5, False),
        (2021, "UT", 1, 1, 30, 30, 30, 3.0, 3.0, 3.0, False),
    ],
    "metrics_cube: year IS NULL AND state_abbreviation IS NULL AND education_level_code IS NULL": [
        (None, None, None, "F", 7, 200_666, 25, 20, 42, 3.036, 2.94, 3.2),
        (None, None, None, "M", 4, 200_432, 28, 26, 30, 3.325, 3.101, 3.5),
        (None, None, None, None, 11, 401_098, 26, 20, 42, 3.141, 2.94, 3.5),
    ],
    "top_education_levels: year < 2020": [
        (2015, "TX", 1, 1, "One", 365, 1.0),
        (2015, "OH", 1, 1, "One", 0, None),
        (2016, "TX", 1, 1, "One", 166, 166 / 366),
        (2016, "TX", 2, 2, "Two", 100, 100 / 366),
        (2016, "TX", 3, 3, "Three", 100, 100 / 366),
        (2016, "OH", 1, 1, "One", 366, 1.0),
    ],
    "gender_comparison: year = 2016": [
        (2016, "TX", 66, 300, 22.0, 1, 4, 100.5),
        (2016, "OH", 366, 0, None, 0, 1, None),
    ],
    "state_year_change": [
        ("TX", 2015, 365, 1.0, None, None, 1),
        ("OH", 2015, 0, 0.0, None, None, 2),
        ("TX", 2016, 366, 1.0, 365, 1 / 365, 1),
        ("OH", 2016, 366, 1.0, 0, None, 1),
        ("TX", 2020, 200_001, 200_001 / 366, None, None, 1),
        ("OH", 2020, 200_000, 200_000 / 366, None, None, 2),
    ],
    "rolling_metrics: state_abbreviation = 'TX' AND education_level_code = 1": [
        ("TX", 1, 2015, 1, 365, 20, 20, 20, 3.0, 3.0, 3.0),
        ("TX", 1, 2016, 2, 531, 24, 20, 30, 3.034, 3.0, 3.101),
        ("TX", 1, 2020, 2, 200_167, 25, 21, 30, 3.1, 3.0, 3.2),
    ],
    "coverage_gaps": [("TX", 1, "F", 2017, 2019, 3, 1)],
    "weighted_metrics: year < 2020": [
        (2015, "TX", 365, 20.0, 20.0, 3000.0, 3000.0),
        (2015, "OH", 0, 26.0, None, 3300.0, None),
        (2016, "TX", 466, 27.0, 10_980 / 466, 3025.1, 1_415_643 / 466),
        (2016, "OH", 366, 27.0, 27.0, 3400.0, 3400.0),
    ],
    "weighted_quartiles: year < 2020": [
        (2015, "F", 365, 20.0, 20.0, 20.0, 3000.0, 3000.0, 3000.0),
        (2016, "F", 400, 21.0, 22.0, 23.0, 3000.0, 3010.0, 3020.0),
        (2016, "M", 432, 27.0, 27.0, 27.0, 3400.0, 3400.0, 3400.0),
    ],
    "weight_outliers": [("TX", 2016, 4, "F", 100, 3080.1, 3000.0, 3020.0, "high")],
    "first_n_years": [
        (2015, False, 2),
        (2016, True, 7),
        (2018, False, 0),
        (2020, True, 2),
    ],
    "year_bounds": [(state, 2015, 2020, 2015, 2020) for state in ("TX", "OH")],
    "year_tag": [(2015, None), (2016, None), (2018, None), (2020, "State: Texas")],
    "lookup_label": [(1, 5, "One"), (9, 1, None)],
    "category_labels: year > 2016": [
        (2020, "state", "State: Texas", 1),
        (2020, "state", "State: Ohio", 1),
        (2020, "gender", "Gender: Female", 1),
        (2020, "gender", "Gender: Male", 1),
        (2020, "education", "Education: One", 1),
    ],
    "report_order: year IN (2016, 2018)": [
        (2016, "gender", 1, 2, "Gender: Male", "Gender: Female"),
        (2016, "education", 3, 6, "Education: Two", "Education: Four"),
        (2016, "total", 7, 7, None, None),
        (2018, "total", 1, 1, None, None),
    ],
}


def round_rows(rows: list[tuple]):
    def round_value(value):
        return round(float(value), 7) if isinstance(value, float | Decimal) else value

    return bag(tuple(map(round_value, row)) for row in rows)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_job_matches_hand_computed_rows(spark, folder, case):
    job_name, _, condition = case.partition(": ")
    actual_df = all_jobs()[job_name](spark, folder).filter(condition or "true")
    assert round_rows(collect_tuples(actual_df)) == round_rows(EXPECTED[case])


def test_alert_fires_once_on_first_row_exceeding_threshold(spark, tmp_path):
    events = [("OH", 1, 0), ("OH", 1, 9), ("OH", 2, -5), ("OH", 3, 6), ("TX", 2, 1)]
    events += [("OH", 4, -9), ("OH", 5, 99), ("UT", 1, 200_000), ("UT", 2, 1)]
    feed = [
        (ordinal, 1, None, None, state, 2020, "F", None, code, births, 30, 3000)
        for ordinal, (state, code, births) in enumerate(events, 1)
    ]
    data_dir = write_dataset(tmp_path, TABLES | {FEED: feed})
    assert sorted(
        collect_tuples(all_jobs()["stream_threshold_alerts"](spark, data_dir))
    ) == [
        (2020, "OH", 200_000, 4, 200_001),
        (2020, "UT", 0, 9, 200_001),
    ]
