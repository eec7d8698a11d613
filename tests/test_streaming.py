"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from natalis.plans.loading.batches import LOAD_LOG
from natalis.schema import FACTS, FEED, MESSAGES
from natalis.sources.store import Snapshot, Store
from natalis.sources.warehouse import Warehouse
from natalis.streaming import inbox, jobs, sink
from natalis.streaming.corrections import watch_corrections
from natalis.streaming.csv_load import watch_csv_folder
from natalis.streaming.feed_monitors import watch_duplicate_keys
from natalis.streaming.running_report import watch_state_figures
from tests.support import example
from tests.support.duck import compare_with_sql
from tests.support.tables import bag, frame, collect_tuples

MONITORS = [
    jobs.stream_running_report,
    jobs.stream_threshold_alerts,
    jobs.stream_label_conflicts,
    jobs.stream_duplicate_keys,
    jobs.stream_daily_arrivals,
    jobs.stream_fact_corrections,
]


def run_with_crash(start_query, after_commit: bool) -> None:
    """Run a streaming query, injecting a failure just before or after a micro-batch commit."""
    original_commit = Snapshot.commit

    def commit_with_crash(snapshot, staged, progress=None):
        if not progress:
            return original_commit(snapshot, staged)
        if after_commit:
            original_commit(snapshot, staged, progress)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Snapshot, "commit", commit_with_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query().awaitTermination()


@pytest.mark.parametrize("job", MONITORS)
def test_output_is_unchanged_by_extra_micro_batches_and_crashes(
    spark, datasets, monkeypatch, job
):
    original_backfill = inbox.backfill
    crash_modes = iter([True, False, True])

    def backfill_with_crashes(history, order, folder, start_query, instalments):
        def crash_and_resume():
            if (after_commit := next(crash_modes, None)) is not None:
                run_with_crash(start_query, after_commit)
            return start_query()

        original_backfill(history, order, folder, crash_and_resume, instalments)

    monkeypatch.setattr(inbox, "backfill", backfill_with_crashes)
    result = job(spark, datasets["awkward"], instalments=4).toArrow()
    assert compare_with_sql(result, job, datasets["awkward"]) is None


def test_incoming_csv_files_are_loaded_exactly_once(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))

    def start_query():
        return watch_csv_folder(warehouse, str(folder))

    (folder / "1.csv").write_text(example.csv_text(*example.LINES[:3]))
    run_with_crash(start_query, after_commit=True)
    (folder / "2.csv").write_text(
        example.csv_text(*example.LINES[3:5], example.LINES[0])
    )
    (folder / "3.csv").write_text(example.csv_text(*example.LINES[3:5]))
    run_with_crash(start_query, after_commit=False)
    start_query().awaitTermination()
    (folder / "4.csv").write_text(example.csv_text(*example.LINES[5:]))
    os.utime(folder / "4.csv", (1_000_000_000, 1_000_000_000))
    start_query().awaitTermination()
    final_snapshot = warehouse.snapshot()
    start_query().awaitTermination()

    assert warehouse.snapshot() == final_snapshot
    log = final_snapshot.read(LOAD_LOG).orderBy("batch_id")
    assert collect_tuples(
        log.selectExpr("batch_id", "right(source, 5)", "first_bad_ordinal")
    ) == [
        (1, "1.csv", None),
        (2, "2.csv", 4),
        (3, "3.csv", None),
        (4, "4.csv", None),
    ]
    for table, df in warehouse.star().tables.items():
        assert bag(df) == bag(example.TABLES[table])


@pytest.mark.parametrize("max_bytes", [None, 1])
def test_files_load_in_arrival_order_regardless_of_batch_size(
    spark, tmp_path, max_bytes
):
    folder = tmp_path / "in"
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    folder.mkdir()
    for number in (9, 10):
        line = f"Texas,TX,2020,F,Sixth,6,{number},30,3000"
        (folder / f"{number}.csv").write_text(example.csv_text(line))
        os.utime(folder / f"{number}.csv", (1_700_000_000 + number,) * 2)
    watch_csv_folder(warehouse, str(folder), max_bytes=max_bytes).awaitTermination()
    assert collect_tuples(warehouse.star().facts.select("births")) == [(9,)]
    assert warehouse.snapshot().version == (3 if max_bytes else 2)


def test_files_are_never_silently_skipped(spark, tmp_path):
    folder = tmp_path / "in"
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    folder.mkdir()
    (folder / "empty.csv").touch()
    for name in ("_2020.csv", "1.csv"):
        (folder / name).write_text(example.csv_text(*example.LINES))
        watch_csv_folder(warehouse, str(folder)).awaitTermination()
    log = warehouse.snapshot().read(LOAD_LOG)
    logged_files = log.selectExpr(
        "batch_id", "split(source, '/in/')[1]", "failed_check"
    )
    assert sorted(collect_tuples(logged_files)) == [
        (1, "_2020.csv", "skipped"),
        (2, "empty.csv", "skipped"),
        (3, "1.csv", None),
    ]

    shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(sink.CheckpointMismatch):
        watch_csv_folder(Warehouse.open(spark, str(tmp_path / "copy")), str(folder))


@pytest.mark.parametrize(
    "watch", [watch_duplicate_keys, watch_corrections, watch_state_figures]
)
def test_small_micro_batch_does_not_reprocess_history(spark, tmp_path, watch):
    table = MESSAGES if watch is watch_corrections else FEED
    watch_kwargs = (
        {"facts": frame(spark, FACTS, [])} if watch is watch_state_figures else {}
    )
    store = Store(spark, str(tmp_path / "store"))
    folder = str(tmp_path / "inbox")

    def ingest_batch(ids: range):
        defaults = {
            "state_abbreviation": "TX",
            "year": 2020,
            "gender": "F",
            "batch_id": 1,
        }
        defaults |= {
            "births": 1,
            "mother_average_age": 30,
            "average_birth_weight": 3000,
        }
        overrides = (
            {"ordinal": n, "message_id": n, "education_level_code": n % 5000}
            for n in ids
        )
        rows = [tuple(map((defaults | row).get, table.columns)) for row in overrides]
        frame(spark, table, rows).write.parquet(f"{folder}/{ids.start}")
        query = watch(store, inbox.arrivals(spark, folder, table), **watch_kwargs)
        query.awaitTermination()
        return query.lastProgress["stateOperators"]

    ingest_batch(range(10_000))
    existing_files = set(tmp_path.glob("store/*/*/*.parquet"))
    # Corrupt the files so that reading anything except the single metrics row fails.
    for path in existing_files:
        if "state_figures" not in path.parts:
            path.write_bytes(b"not parquet")
    for operator in ingest_batch(range(10_000, 10_005)):
        assert operator["numRowsUpdated"] <= 10 and operator["numRowsTotal"] >= 5000
    new_files = set(tmp_path.glob("store/*/*/*.parquet")) - existing_files
    assert 1 <= sum(pq.read_metadata(path).num_rows for path in new_files) <= 5
