"""Test that resent batch detection scales task count, not task size, with the feed."""

from natalis.operators import task_size
from natalis.plans.quality.resends import resent_batches
from tests.support.feeds import generate_feed
from tests.support.tasks import max_stage_task_count


def test_batch_comparison_task_count_scales_with_feed_size(spark, monkeypatch):
    monkeypatch.setattr(task_size, "TASK_BYTES", 16 << 10)
    small_df = generate_feed(spark, 20_000)
    large_df = generate_feed(spark, 80_000)
    original_conf = spark.conf.getAll
    baseline = max_stage_task_count(spark, lambda: resent_batches(small_df).collect())
    assert (
        max_stage_task_count(spark, lambda: resent_batches(large_df).collect())
        >= 3 * baseline
    )
    assert spark.conf.getAll == original_conf
