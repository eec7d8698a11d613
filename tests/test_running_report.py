"""Tests that streaming metrics and alerts avoid unnecessary state and writes."""

from natalis.plans.reports.figures import get_current_metrics
from natalis.schema import FACTS, FEED
from natalis.sources.store import Store
from natalis.streaming import inbox, running_report
from tests.support.feeds import generate_feed
from tests.support.tables import bag, frame


def run_monitor(spark, tmp_path, **options):
    """Stream 400 keys (100 codes x 2 years x 2 genders); return the store and last progress."""
    store = Store(spark, str(tmp_path / "store"))
    folder = str(tmp_path / "inbox")
    keys = {"gender": "IF(id % 2 = 0, 'F', 'M')", "year": "2020 + id % 4 DIV 2"}
    generate_feed(spark, 400, education_level_code="id DIV 4", **keys).write.parquet(
        f"{folder}/1"
    )
    feed = inbox.arrivals(spark, folder, FEED)
    facts = frame(spark, FACTS, [])
    query = running_report.watch_state_figures(store, feed, facts, **options)
    query.awaitTermination()
    assert bag(get_current_metrics(store).select("year", "births")) == bag(
        [(2020, 200), (2021, 200)]
    )
    return store, query.lastProgress


def test_adjacent_keys_share_one_state_store_row(spark, tmp_path):
    store, progress = run_monitor(spark, tmp_path, alerts=True, threshold=3)
    alerts = store.snapshot().read(running_report.ALERTS)
    assert bag(alerts.select("year", "ordinal")) == bag([(2020, 5), (2021, 7)])
    assert [operator["numRowsTotal"] for operator in progress["stateOperators"]] == [
        100
    ]


def test_micro_batch_is_materialized_once_without_alerts(spark, tmp_path, monkeypatch):
    original_materialize = running_report.materialize
    materialized = []

    def materialize_spy(df):
        materialized.append(df)
        return original_materialize(df)

    monkeypatch.setattr(running_report, "materialize", materialize_spy)
    run_monitor(spark, tmp_path)
    assert len(materialized) == 1
