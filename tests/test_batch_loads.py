"""Test the set-based batch load against the row-by-row reference loader."""

from collections import defaultdict
from decimal import Decimal
from functools import partial

import pytest
from pyspark import TaskContext

from natalis.operators.claims import failing_batches
from natalis.plans.loading import batches, jobs
from natalis.plans.loading.batches import (
    ADDED_COUNTS,
    LOAD_LOG,
    BatchRejected,
    dry_run,
    load_batch,
    load_batches,
)
from natalis.plans.reports.consolidated import consolidated_report
from natalis.schema import CSV_LINES, FACTS, FEED, FLAT_FIELDS, LEVELS, STATES, YEARS
from natalis.sources.warehouse import Warehouse
from natalis.streaming.jobs import incremental_load
from tests.support import awkward, example
from tests.support.row_by_row import Database, convert_line
from tests.support.tables import bag, frame, read_dataset, build_star, collect_tuples


def assert_warehouse_matches(warehouse: Warehouse, expected: Database) -> None:
    log_df = warehouse.snapshot().read(LOAD_LOG)
    log_df = log_df.select(
        "batch_id", "first_bad_ordinal", "failed_check", *ADDED_COUNTS
    )
    assert bag(log_df) == bag(
        (batch_id, *entry) for batch_id, entry in expected.log.items()
    )
    for table, df in warehouse.star().tables.items():
        assert bag(df) == bag(expected.tables()[table]), table.name


def build_feed(spark, *csv_batches: list[str]):
    rows = [
        (100 * batch_id + row_idx, batch_id, None, *convert_line(line))
        for batch_id, lines in enumerate(csv_batches)
        for row_idx, line in enumerate(lines)
    ]
    return frame(spark, FEED, rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(
        spark, str(tmp_path / "warehouse"), build_star(spark, example.TABLES)
    )


def test_feed_load_matches_reference(spark, data_dir, tmp_path):
    inputs = read_dataset(data_dir)
    expected = Database.holding(inputs).load_feed(inputs[FEED])
    added_df = jobs.normalize_load(spark, data_dir, out=str(tmp_path))
    assert_warehouse_matches(Warehouse.open(spark, str(tmp_path)), expected)
    assert bag(added_df) == bag(
        (ordinal, batch_id)
        + (expected.states[state], state, year, gender, expected.levels[code], code)
        + (*expected.facts[state, year, code, gender], expected.years[year])
        for (state, year, code, gender), (batch_id, ordinal) in expected.origins.items()
    )


def test_dry_run_errors_match_reference(spark, datasets):
    inputs = read_dataset(datasets["awkward"])
    log = Database.holding(inputs).load_feed(inputs[FEED]).log
    assert bag(jobs.load_errors(spark, datasets["awkward"]).drop("message")) == bag(
        (batch_id, ordinal, check)
        for batch_id, (ordinal, check, *_) in log.items()
        if check
    )


def test_csv_load_matches_reference(spark, data_dir, tmp_path):
    inputs = read_dataset(data_dir)
    expected = Database.holding(inputs).load_lines(inputs[CSV_LINES])
    result_df = jobs.csv_load(spark, data_dir, out=str(tmp_path))
    assert_warehouse_matches(Warehouse.open(spark, str(tmp_path)), expected)
    assert bag(result_df) == bag(
        (file_id, line is None, line, *added)
        for file_id, (line, _, *added) in expected.log.items()
    )


def test_incremental_load_matches_full_load(spark, data_dir, tmp_path):
    inputs = read_dataset(data_dir)
    expected = Database.holding(inputs).load_lines(inputs[CSV_LINES])
    added_df = incremental_load(spark, data_dir, out=str(tmp_path))
    assert_warehouse_matches(Warehouse.open(spark, str(tmp_path)), expected)
    assert bag(added_df) == bag(
        origin + key + expected.facts[key] for key, origin in expected.origins.items()
    )


def test_csv_to_report_matches_load_into_empty_tables(spark, data_dir):
    reference_db = Database.holding({}).load_lines(read_dataset(data_dir)[CSV_LINES])
    expected_df = consolidated_report(build_star(spark, reference_db.tables()), 150)
    assert bag(jobs.csv_to_report(spark, data_dir)) == bag(expected_df)


@pytest.mark.parametrize("seed", [2, 3])
def test_loads_interdependent_batches_into_empty_tables(spark, tmp_path, seed):
    feed_rows = awkward.tables(seed, batches=400)[FEED]
    warehouse = Warehouse.create(spark, str(tmp_path))
    load_batches(warehouse, frame(spark, FEED, feed_rows))
    assert_warehouse_matches(warehouse, Database.holding({}).load_feed(feed_rows))


def test_load_with_broadcast_disabled(spark, datasets, tmp_path, as_if_hot):
    inputs = read_dataset(datasets["awkward"])
    jobs.normalize_load(spark, datasets["awkward"], out=str(tmp_path))
    expected = Database.holding(inputs).load_feed(inputs[FEED])
    assert_warehouse_matches(Warehouse.open(spark, str(tmp_path)), expected)


def test_load_when_conflicts_exceed_in_memory_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        batches, "failing_batches", partial(failing_batches, max_in_memory=40)
    )
    feed_rows = awkward.tables(seed=5)[FEED]
    warehouse = Warehouse.create(spark, str(tmp_path))
    load_batches(warehouse, frame(spark, FEED, feed_rows))
    assert_warehouse_matches(warehouse, Database.holding({}).load_feed(feed_rows))


def test_load_recovers_when_first_task_attempts_fail(spark, tmp_path):
    if spark.sparkContext.master != "local[*, 2]":
        pytest.skip("a session that doesn't retry tasks was running already")

    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    feed_rows = awkward.tables(seed=4)[FEED]
    feed_df = frame(spark, FEED, feed_rows).coalesce(2)
    warehouse = Warehouse.create(spark, str(tmp_path))
    load_batches(warehouse, feed_df.mapInArrow(fail_first_attempt, feed_df.schema))
    assert_warehouse_matches(warehouse, Database.holding({}).load_feed(feed_rows))


def test_error_messages_include_key_and_labels(spark):
    messages = {
        "Tejas,TX,2020,F,Unknown,-9,1,30,3000": (
            "State abbreviation TX does not match state name Tejas. Previous state name was Texas"
        ),
        '"",TX,2020,F,Unknown,-9,1,30,3000': (
            "State abbreviation TX does not match state name . Previous state name was Texas"
        ),
        "Texas,TX,2020,F,Other,6,1,30,3000": (
            "Education level code 6 does not match education level Other. "
            "Previous education level was Bachelor's degree"
        ),
        "Texas,TS,2020,F,Unknown,-9,1,30,3000": (
            "The state Texas already belongs to state_abbreviation TX"
        ),
        ",UT,2020,F,Unknown,-9,1,30,3000": "The new state_abbreviation UT comes without state",
        "Texas,TX,2020,f,Unknown,-9,1,30,3000": "The gender f is neither M nor F",
        "Texas,TX,2020,F,Unknown,-9,,30,3000": "The row has no births",
        example.LINES[0]: "The fact key (TX, 2016, 6, F) already exists",
        ",TX,2020,F,,6,-5,30,3000": None,
    }
    feed_df = build_feed(spark, *([line] for line in messages))
    result_df = dry_run(feed_df, build_star(spark, example.TABLES)).orderBy("batch_id")
    assert [row.message for row in result_df.collect()] == list(messages.values())


def test_rejected_batch_raises_first_error_and_leaves_warehouse_unchanged(
    spark, warehouse
):
    initial_snapshot = warehouse.snapshot()
    batch = [
        "Utah,UT,2020,F,,6,1,30,3000",
        "Uta,UT,2020,M,,6,1,30,3000",
        "Utah,UT,,,,,,,",
    ]
    with pytest.raises(
        BatchRejected, match="name Uta. Previous state name was Utah"
    ) as excinfo:
        load_batch(warehouse, build_feed(spark, batch))
    assert (
        excinfo.value.error.first_bad_ordinal,
        excinfo.value.error.failed_check,
    ) == (1, "state")
    assert warehouse.snapshot() == initial_snapshot


def test_flat_rows_load_in_any_order_with_generated_batch_ids(spark, warehouse):
    def load(*lines: str):
        return load_batch(
            warehouse, build_feed(spark, lines).select(*FLAT_FIELDS)
        ).first()

    first = load(",UT,2020,F,Eighth,8,1,30,3000", "Utah,UT,2020,M,,8,1,30,3000")
    with pytest.raises(BatchRejected, match=r"fact key \(UT, 2021, 8, F\)"):
        load(",UT,2021,F,,8,1,30,3000", ",UT,2021,F,,8,1,30,3000")
    with pytest.raises(BatchRejected, match="Idaho already belongs"):
        load("Idaho,ID,2021,F,,8,1,30,3000", "Idaho,IO,2021,F,,8,1,30,3000")
    second = load(",UT,2021,F,,8,1,30,3000")
    assert [(row.batch_id, row.facts_added) for row in (first, second)] == [
        (1, 2),
        (2, 1),
    ]


def test_view_insert_loads_entire_view_and_rejects_invalid_feed(
    spark, data_dir, caplog
):
    inputs = read_dataset(data_dir)
    states, years, levels = (dict(inputs[table]) for table in (STATES, YEARS, LEVELS))
    facts_by_member = defaultdict(list)
    for state, year, code, _, *measures in inputs[FACTS]:
        if state in states and year in years and code in levels:
            facts_by_member["state", state, states[state], None].append(measures)
            facts_by_member["year", str(year), None, years[year]].append(measures)
            facts_by_member["education", str(code), levels[code], None].append(measures)
    assert bag(jobs.view_insert(spark, data_dir)) == bag(
        (*member, len(facts), *map(sum, zip(*facts)))
        for member, facts in facts_by_member.items()
    )
    assert ("The feed was not inserted" in caplog.text) == bool(inputs[FEED])


def test_null_labels_resolve_to_existing_dimension_labels(spark, warehouse):
    load_batch(warehouse, build_feed(spark, [",TX,2020,F,,6,-5,26.55,3000"]))
    assert collect_tuples(warehouse.star().slice(2020)) == [
        (
            "Texas",
            "TX",
            2020,
            "F",
            "Bachelor's degree",
            6,
            -5,
            Decimal("26.6"),
            Decimal("3000"),
        )
    ]


def test_labels_from_rejected_batches_are_ignored(spark, warehouse):
    feed_df = build_feed(
        spark,
        ["Yuta,UT,2020,F,,6,1,30,3000", example.LINES[0]],
        [",UT,2020,F,,6,1,30,3000"],
        ["Utah,UT,2020,F,,6,1,30,3000"],
        [
            ",UT,2021,F,,6,1,30,3000",
            "Utah,UT,2022,F,,6,1,30,3000",
            "Uta,UT,2023,F,,6,1,30,3000",
        ],
        [",UT,2021,F,,6,1,30,3000", "Yuta,YU,2020,F,,6,1,30,3000"],
    )
    log_df = load_batches(warehouse, feed_df).orderBy("batch_id")
    assert [row.first_bad_ordinal for row in log_df.collect()] == [
        1,
        100,
        None,
        302,
        None,
    ]


def test_long_chain_of_overlaps_loads_every_other_batch(spark, warehouse):
    chain = [
        [f",TX,{3000 + n + step},F,,6,1,30,3000" for step in (0, 1)] for n in range(500)
    ]
    log_df = load_batches(warehouse, build_feed(spark, *chain))
    assert sorted(row.batch_id for row in log_df.filter("loaded").collect()) == list(
        range(0, 500, 2)
    )
