"""Test every job that has a plain SQL equivalent against its reference query."""

import pytest

from natalis.catalog import all_jobs
from tests.support.duck import compare_with_sql, has_sql

JOBS = {name: job for name, job in all_jobs().items() if has_sql(job)}

# Together, these jobs cover the code paths for skewed keys and tables too large to broadcast.
SIZE_SENSITIVE = (
    "report_text",
    "report_education_by_code",
    "sql_entry_points",
    "check_primary_key",
    "report_refresh",
    "resent_batches",
    "label_conflict_groups",
    "load_with_quarantine",
    "stream_threshold_alerts",
    "fact_history",
    "store_repair",
)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    result = JOBS[name](spark, data_dir).toArrow()
    assert compare_with_sql(result, JOBS[name], data_dir) is None


@pytest.mark.parametrize("name", SIZE_SENSITIVE)
def test_large_table_code_path_matches_reference_sql(spark, datasets, as_if_hot, name):
    result = JOBS[name](spark, datasets["awkward"]).toArrow()
    assert compare_with_sql(result, JOBS[name], datasets["awkward"]) is None
