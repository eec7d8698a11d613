"""Inspect the Spark stages and tasks that an action runs."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def max_stage_task_count(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the highest completed task count among its stages."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numCompletedTasks for stage in stages if stage)
