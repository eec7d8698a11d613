"""Test that the duplicate key check scales task count, not task size, with the stored history."""

from natalis.operators import task_size
from natalis.plans.quality.keys import find_duplicate_key_rows
from tests.support.feeds import generate_feed
from tests.support.tasks import max_stage_task_count


def test_task_count_scales_with_stored_facts_across_sessions(spark, monkeypatch):
    monkeypatch.setattr(task_size, "TASK_BYTES", 16 << 10)
    feed_df = generate_feed(spark.newSession(), 10)
    small_df = generate_feed(spark, 20_000)
    large_df = generate_feed(spark, 100_000)
    baseline = max_stage_task_count(
        spark, lambda: find_duplicate_key_rows(feed_df, small_df).collect()
    )
    assert (
        max_stage_task_count(
            spark, lambda: find_duplicate_key_rows(feed_df, large_df).collect()
        )
        >= 3 * baseline
    )
