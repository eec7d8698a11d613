"""Tests for commits, write failures, concurrent writers, and row- and message-level loads."""

from calendar import isleap
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from natalis.plans.loading import direct, history, jobs
from natalis.plans.loading.dimensions import merge_members, merge_years
from natalis.plans.loading.quarantine import QUARANTINE
from natalis.plans.loading.takeover import QUARANTINES
from natalis.plans.quality.audit import audit
from natalis.plans.reports import figures, sql_functions
from natalis.plans.reports.consolidated import consolidated_report
from natalis.plans.reports.sections import birth_metrics
from natalis.schema import (
    EDUCATION,
    FACTS,
    FEED,
    LEGACY_TABLES,
    LEVELS,
    MESSAGES,
    STAR_TABLES,
    STATE,
    STATE_YEAR,
    STATES,
    YEARS,
)
from natalis.session import run_in_parallel
from natalis.sources.dataset import Dataset
from natalis.sources.store import CommitConflict, Snapshot, Store
from natalis.sources.warehouse import Warehouse, read_star
from natalis.star import StarSchema
from natalis.streaming.feed_load import watch_batches
from natalis.streaming.inbox import arrivals
from natalis.streaming.jobs import concurrent_loads
from tests.support import example
from tests.support.row_by_row import Database
from tests.support.tables import bag, frame, read_dataset, build_star, collect_tuples

NEW_FACT = ("TX", 2017, 6, "F", 1, Decimal("30.0"), Decimal("3000.0"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path), build_star(spark, example.TABLES))


def get_constraint_violations(star: StarSchema) -> dict[str, int]:
    return dict(
        collect_tuples(
            audit(star).filter("violations > 0").select("rule", "violations")
        )
    )


def test_new_tables_are_empty_with_expected_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))
    Warehouse.create(spark, str(tmp_path))
    for table, df in Warehouse.open(spark, str(tmp_path)).star().tables.items():
        assert (df.dtypes, df.count()) == (list(table.columns.items()), 0)
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, str(tmp_path))


def test_append_preserves_existing_files_and_snapshot_isolation(
    spark, warehouse, tmp_path
):
    files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    reader = warehouse.star()
    warehouse.snapshot().append({FACTS: frame(spark, FACTS, [NEW_FACT])})
    assert all(path.read_bytes() == content for path, content in files.items())
    assert bag(reader.facts) == bag(example.TABLES[FACTS])
    assert bag(warehouse.star().facts) == bag([*example.TABLES[FACTS], NEW_FACT])


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
def test_year_filters_prune_partitions(spark, warehouse, tmp_path, request, size):
    request.getfixturevalue(size)
    # Corrupt the 2019 partition so that any query reading it fails.
    for path in tmp_path.glob("birth_facts/*/year=2019/*.parquet"):
        path.write_bytes(b"not parquet")
    sql_functions.register(warehouse.star())
    assert len(warehouse.star().slice(2017).collect()) == 1
    assert len(consolidated_report(warehouse.star(), 2).collect()) == 10
    assert len(spark.sql("SELECT * FROM consolidated_report(2)").collect()) == 10
    assert len(spark.sql("SELECT * FROM report_states(2016)").collect()) == 2
    assert len(spark.sql("SELECT * FROM report_text(2)").collect()) == 18


def test_compaction_preserves_all_rows(spark, warehouse):
    before = read_star(
        warehouse.snapshot().append({FACTS: frame(spark, FACTS, [NEW_FACT])})
    )
    warehouse.compact()
    assert warehouse.snapshot().segment_count(FACTS) == 1
    for table, df in warehouse.star().tables.items():
        assert bag(df) == bag(before.tables[table])


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    before = warehouse.snapshot()
    failing = spark.range(1).selectExpr(
        "id AS year", "boolean(raise_error('lost')) AS leap"
    )
    with pytest.raises(PySparkException):
        before.append({FACTS: frame(spark, FACTS, [NEW_FACT]), YEARS: failing})
    assert warehouse.snapshot() == before
    assert bag(warehouse.star().facts) == bag(example.TABLES[FACTS])


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def try_commit(attempt: tuple[Snapshot, int]) -> bool:
        base, writer = attempt
        try:
            return bool(base.commit(Snapshot(store), {"writer": writer}))
        except CommitConflict:
            return False

    for version in range(1, 6):
        base = store.snapshot()
        committed = run_in_parallel(
            spark, try_commit, [(base, writer) for writer in range(8)]
        )
        assert committed.count(True) == 1
        assert store.snapshot() == Snapshot(
            store, version, {}, {"writer": committed.index(True)}
        )


def test_conflicting_writer_fails_without_committing(spark, warehouse):
    def simulate_concurrent_write(star):
        warehouse.snapshot().append({STATES: frame(spark, STATES, [("ID", "Idaho")])})
        return {STATES: frame(spark, STATES, [("UT", "Utah")])}

    with pytest.raises(CommitConflict, match="one writer at a time"):
        warehouse.insert(simulate_concurrent_write)
    assert bag(warehouse.star().states) == bag(
        [*example.TABLES[STATES], ("ID", "Idaho")]
    )


def test_unrelated_files_in_commit_log_are_ignored(warehouse, tmp_path):
    before = warehouse.snapshot()
    for name in (".DS_Store", "2 copy", "99"):
        (tmp_path / "_commits" / name).touch()
    assert warehouse.snapshot() == before


def test_batches_from_concurrent_producers_load_atomically(spark, datasets, tmp_path):
    inputs = read_dataset(datasets["awkward"])
    folder = str(tmp_path / "inbox")
    warehouse = Warehouse.create(
        spark, str(tmp_path / "warehouse"), build_star(spark, inputs)
    )
    reader = warehouse.star()
    feed = frame(spark, FEED, inputs[FEED])

    def write_batches(producer_id: int) -> None:
        feed.filter(f"pmod(batch_id, 3) = {producer_id}").write.parquet(
            f"{folder}/{producer_id}"
        )

    run_in_parallel(spark, write_batches, range(3))
    watch_batches(warehouse, arrivals(spark, folder, FEED)).awaitTermination()
    expected = Database.holding(inputs).load_feed(inputs[FEED]).tables()
    for table, df in warehouse.star().tables.items():
        assert (bag(reader.tables[table]), bag(df)) == (
            bag(inputs[table]),
            bag(expected[table]),
        )


def test_concurrent_inbox_loads_match_sequential_loads(spark, datasets):
    inputs = read_dataset(datasets["typical"])
    expected = Database.holding(inputs).load_feed(inputs[FEED]).log
    log = concurrent_loads(spark, datasets["typical"], instalments=3)
    assert bag(
        log.select("batch_id", "first_bad_ordinal", "failed_check", "facts_added")
    ) == bag((batch_id, *entry[:3]) for batch_id, entry in expected.items())


def test_legacy_migration_stores_or_quarantines_every_row(spark, datasets, tmp_path):
    inputs = read_dataset(datasets["awkward"])
    results = collect_tuples(
        jobs.store_repair(spark, datasets["awkward"], str(tmp_path))
    )
    outcomes = {row[:2]: row[2] for row in results}
    snapshot = Store(spark, str(tmp_path)).snapshot()
    assert len(set(outcomes.values())) == 8
    for table, legacy_table in zip(STAR_TABLES, LEGACY_TABLES):
        rows = [(*row, outcomes[table.name, row[0]]) for row in inputs[legacy_table]]
        migrated = [row[1:-1] for row in rows if row[-1] == "kept"]
        migrated += [(row[1], isleap(row[1])) for row in rows if row[-1] == "corrected"]
        quarantined = [row for row in rows if row[-1] not in ("kept", "corrected")]
        assert bag(snapshot.read(table)) == bag(migrated)
        assert bag(snapshot.read(QUARANTINES[table])) == bag(quarantined)


def test_quarantine_load_satisfies_constraints_without_data_loss(
    spark, datasets, tmp_path
):
    inputs = read_dataset(datasets["typical"])
    outcomes = dict(
        collect_tuples(
            jobs.load_with_quarantine(spark, datasets["typical"], str(tmp_path))
        )
    )
    warehouse = Warehouse.open(spark, str(tmp_path))
    star = warehouse.star()
    assert get_constraint_violations(star) == {}
    assert bag(warehouse.snapshot().read(QUARANTINE)) == bag(
        (*row, outcomes[row[0]]) for row in inputs[FEED] if outcomes[row[0]] != "loaded"
    )
    facts = collect_tuples(star.facts)
    assert len(facts) == len(inputs[FACTS]) + list(outcomes.values()).count("loaded")
    for key_index, table in enumerate((STATES, YEARS, LEVELS)):
        expected_keys = {fact[key_index] for fact in facts} | dict(inputs[table]).keys()
        assert dict(collect_tuples(star.tables[table])).keys() == expected_keys


def test_audit_counts_violations_per_constraint(spark):
    extra_rows = {
        STATES: [("TS", "Texas")],
        YEARS: [(2016, True), (2016, True), (1900, True)],
        FACTS: [NEW_FACT, NEW_FACT, ("ZZ", 2017, 6, "U", None, 30, 3000)],
    }
    tables = {
        table: rows + extra_rows.get(table, [])
        for table, rows in example.TABLES.items()
    }
    assert get_constraint_violations(build_star(spark, tables)) == {
        "unique (state)": 1,
        "unique (year)": 2,
        "leap flag": 1,
        "unique (state_abbreviation, year, education_level_code, gender)": 1,
        "not null": 1,
        "gender": 1,
        "parent (state_abbreviation)": 1,
    }


def test_dimension_merge_is_idempotent(spark, datasets):
    data = Dataset(spark, datasets["awkward"])

    def merge_feed(star):
        return StarSchema(
            merge_members(data.feed, star, STATE).drop("first_ordinal"),
            merge_years(data.feed, star.years).drop("is_new"),
            merge_members(data.feed, star, EDUCATION).drop("first_ordinal"),
            star.facts,
        )

    merged = merge_feed(data.star)
    assert list(map(bag, merge_feed(merged).tables.values())) == list(
        map(bag, merged.tables.values())
    )


def test_direct_insert_deduplicates_and_rejects_invalid_facts(spark, warehouse):
    null_fact = (*NEW_FACT[:-1], None)
    orphan = ("ZZ", *NEW_FACT[1:])
    rows = [
        (1, null_fact),
        (2, NEW_FACT),
        (2, NEW_FACT),
        (3, NEW_FACT),
        (4, orphan),
        (5, orphan),
    ]
    messages = frame(
        spark, MESSAGES, [(message_id, None, *fact) for message_id, fact in rows]
    )
    assert sorted(collect_tuples(direct.insert_facts(warehouse, messages))) == list(
        enumerate(
            ["null_value", "inserted", "duplicate_key", "no_parent", "no_parent"], 1
        )
    )
    assert bag(warehouse.star().facts) == bag([*example.TABLES[FACTS], NEW_FACT])


def test_upsert_is_idempotent_and_rewrites_only_changed_partitions(
    spark, warehouse, tmp_path
):
    unchanged = [fact for fact in example.TABLES[FACTS] if fact[1] != 2019]
    corrected = ("TX", 2019, -9, "F", 5, Decimal("20.0"), Decimal("2000.0"))
    rows = [
        (1, datetime(2026, 1, 2), *corrected),
        (2, datetime(2026, 1, 1), *corrected[:4], 6, 21, 2100),
        (3, None, *corrected[:4], 7, 22, 2200),
        (4, None, *NEW_FACT),
        (5, None, "ZZ", *NEW_FACT[1:]),
    ]
    for expected_actions in (["inserted", "updated"], ["confirmed", "confirmed"]):
        latest_messages = direct.upsert_facts(warehouse, frame(spark, MESSAGES, rows))
        assert (
            sorted(row.action for row in latest_messages.collect()) == expected_actions
        )
        assert bag(warehouse.star().facts) == bag([*unchanged, corrected, NEW_FACT])
        invalid = warehouse.snapshot().read(direct.INVALID_MESSAGES)
        assert collect_tuples(invalid.select("message_id", "reason")) == [
            (5, "no_parent")
        ]
        partition_counts = bag(
            path.name for path in tmp_path.glob("birth_facts/*/year=*")
        )
        assert partition_counts == {"year=2016": 1, "year=2017": 2, "year=2019": 2}


def test_upsert_ignores_late_arriving_older_messages(spark, warehouse):
    def upsert_message(message_id: int, day: int, births: int) -> tuple:
        message = (
            message_id,
            datetime(2026, 1, day),
            *NEW_FACT[:4],
            births,
            *NEW_FACT[5:],
        )
        latest_message = direct.upsert_facts(
            warehouse, frame(spark, MESSAGES, [message])
        ).first()
        stored_fact = warehouse.star().slice(2017, state="Texas").first()
        return latest_message.message_id, latest_message.action, stored_fact.births

    assert upsert_message(1, day=9, births=90) == (1, "inserted", 90)
    assert upsert_message(2, day=1, births=10) == (1, "confirmed", 90)
    assert upsert_message(3, day=12, births=90) == (3, "confirmed", 90)
    assert upsert_message(4, day=11, births=110) == (3, "confirmed", 90)
    assert upsert_message(5, day=12, births=120) == (5, "updated", 120)


def test_fact_versions_support_point_in_time_reports(spark, warehouse):
    updates = [
        (1, 5, 30),
        (1, 5, 30),
        (2, 2, 20),
        (3, 3, 20),
        (4, None, 15),
        (5, 7, 10),
    ]
    messages = [
        (
            message_id,
            day and datetime(2026, 1, day),
            "OH",
            2017,
            6,
            "M",
            births,
            29.9,
            3200,
        )
        for message_id, day, births in updates
    ]
    star = warehouse.star()
    versions = history.fact_versions(star, frame(spark, MESSAGES, messages))
    versions_2017 = versions.filter("year = 2017").orderBy("version")
    assert collect_tuples(
        versions_2017.selectExpr(
            "births", "day(valid_from)", "day(valid_to)", "is_current"
        )
    ) == [
        (10, None, None, False),
        (15, None, 2, False),
        (20, 2, 5, False),
        (30, 5, 7, False),
        (10, 7, None, True),
    ]
    for day, births in ((1, 15), (5, 30), (9, 10)):
        report = history.report_as_of(star, versions, datetime(2026, 1, day), 2)
        totals = report.filter("section = 'total'").select("year", "births")
        assert sorted(collect_tuples(totals)) == [(2016, 610_001), (2017, births)]


def test_incremental_refresh_matches_full_recomputation(spark, warehouse, tmp_path):
    store = Store(spark, str(tmp_path / "figures"))

    def build_message(message_id: int, *fact):
        return frame(spark, MESSAGES, [(message_id, None, *fact)])

    def refresh_and_verify():
        figures.refresh(store, warehouse)
        current = figures.get_current_metrics(store)
        recomputed = birth_metrics(warehouse.star(), *STATE_YEAR)
        assert bag(current.select(*recomputed.columns)) == bag(recomputed)
        return collect_tuples(
            current.filter("added_facts > 0").select(
                "births", "was_listed", "is_listed"
            )
        )

    assert refresh_and_verify() == []
    direct.insert_facts(warehouse, build_message(1, "OH", 2016, 6, "M", 1, 45, 3000))
    assert refresh_and_verify() == refresh_and_verify() == [(200_001, False, True)]
    direct.upsert_facts(warehouse, build_message(2, "OH", 2016, 6, "M", 0, 30, 3000))
    assert refresh_and_verify() == [(200_000, False, False)]
    warehouse.compact()
    assert refresh_and_verify() == [(200_000, False, False)]


def test_direct_parquet_reads_expose_load_number(spark, warehouse):
    base_version = warehouse.snapshot().version
    message = frame(spark, MESSAGES, [(1, None, "OH", 2016, 6, "M", 1, 45, 3000)])
    direct.insert_facts(warehouse, message)
    new_facts = spark.read.parquet(f"{warehouse.root}/{FACTS.name}").filter(
        f"load_no > {base_version}"
    )
    assert collect_tuples(new_facts.select("load_no", "births")) == [
        (base_version + 1, 1)
    ]
    assert collect_tuples(
        warehouse.snapshot().read_after(FACTS, base_version).select("births")
    ) == [(1,)]
