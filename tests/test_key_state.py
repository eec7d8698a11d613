"""Test that fact keys packed into shared streaming state rows are still counted individually."""

from collections import defaultdict
from itertools import product
from random import Random

from natalis.schema import FEED, MEASURES, build_column_types
from natalis.sources.store import Store
from natalis.streaming import inbox
from natalis.streaming.feed_monitors import get_duplicate_keys, watch_duplicate_keys
from natalis.streaming.key_state import PACKED_MEASURES, UNPACKED_MEASURES
from tests.support.feeds import generate_feed
from tests.support.tables import bag, frame


def test_measure_packing_preserves_boundary_values(spark):
    values = product(
        [None, -(2**31), 0, 2**31 - 1],
        [None, -99.9, 0, 99.9],
        [None, -9999.9, 0, 9999.9],
    )
    df = frame(spark, build_column_types(*MEASURES), values)
    assert bag(df.selectExpr(PACKED_MEASURES).selectExpr(*UNPACKED_MEASURES)) == bag(df)


def test_key_versions_do_not_add_state_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    inbox_dir = str(tmp_path / "inbox")
    generate_feed(
        spark, 1000, education_level_code="id % 10", births="id"
    ).write.parquet(f"{inbox_dir}/1")
    query = watch_duplicate_keys(store, inbox.arrivals(spark, inbox_dir, FEED))
    query.awaitTermination()
    assert [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ] == [10]
    assert bag(get_duplicate_keys(store.snapshot()).select("arrivals", "restated")) == {
        (100, 99): 10
    }


def test_duplicate_counts_handle_out_of_order_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    inbox_dir = str(tmp_path / "inbox")
    rng = Random(0)
    rows = []
    events_by_key = defaultdict(list)
    for ordinal in range(900):
        year = rng.choice([-(2**63), -1, 0, 1, 2**63 - 1])
        gender = rng.choice(["M", "F", "m", ""])
        code = rng.randrange(15)
        births = rng.choice([None, 0, 1])
        rows.append(
            (ordinal, 1, None, None, "VL", year, gender, None, code, births, 30, None)
        )
        events_by_key["VL", year, code, gender].append((ordinal, births))
    rng.shuffle(rows)
    for batch_index in range(3):
        frame(spark, FEED, rows[batch_index::3]).write.parquet(
            f"{inbox_dir}/{batch_index}"
        )
        watch_duplicate_keys(
            store, inbox.arrivals(spark, inbox_dir, FEED)
        ).awaitTermination()
    assert bag(get_duplicate_keys(store.snapshot())) == bag(
        (
            *key,
            len(events),
            events[0][0],
            events[-1][0],
            sum(births != events[0][1] for _, births in events),
        )
        for key, events in events_by_key.items()
        if len(events) > 1
    )
