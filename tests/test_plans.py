"""Tests for query plan properties that determine whether the jobs scale to large tables."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from natalis.plans.analytics.jobs import rolling_metrics, top_education_levels
from natalis.plans.loading.batches import load_batches
from natalis.plans.loading.faults import build_claims, summarise_batches
from natalis.plans.quality import labels
from natalis.plans.quality.jobs import check_domain
from natalis.plans.quality.keys import duplicate_keys
from natalis.plans.quality.resends import resent_batches
from natalis.plans.reports.jobs import (
    consolidated_report,
    report_education,
    sql_entry_points,
)
from natalis.schema import DIMENSIONS
from natalis.session import run_in_parallel, settings
from natalis.sources.csv_files import split_records, typed_rows
from natalis.sources.dataset import Dataset
from natalis.sources.scratch import materialize, scratch_scope, shared_folder
from natalis.sources.warehouse import Warehouse


@pytest.fixture
def data(spark, datasets):
    return Dataset(spark, datasets["typical"])


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_scan_nodes(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"{table}.parquet" in node]


def test_report_scans_facts_once_with_year_filter(data, plan_of):
    plan = plan_of(consolidated_report(data.spark, data.folder, n=3))
    (scan,) = find_scan_nodes(plan, "birth_facts")
    assert "LessThanOrEqual(year,1982)" in scan
    assert not re.search(
        "SortMergeJoin|NestedLoop|Cartesian|Python|SinglePartition", plan
    )


def test_sql_functions_push_down_year_filter(data, plan_of):
    scans = find_scan_nodes(
        plan_of(sql_entry_points(data.spark, data.folder, year=1999)), "birth_facts"
    )
    assert len(scans) == 3 and all("EqualTo(year,1999)" in scan for scan in scans)


def test_large_section_numbering_window_is_partitioned_by_block(
    data, plan_of, as_if_large
):
    plan = plan_of(report_education(data.spark, data.folder))
    (line_window,) = re.findall(
        r"windowspecdefinition\(([^()]*mother_education_level)", plan
    )
    assert "block" in line_window


def test_domain_check_prunes_unused_columns(data, plan_of):
    (scan,) = find_scan_nodes(
        plan_of(check_domain(data.spark, data.folder)), "birth_feed"
    )
    assert "ReadSchema: struct<ordinal:bigint,batch_id:bigint,gender:string>" in scan
    assert "Not(In(gender, [F,M]))" in scan


def test_rankings_apply_partial_limit_before_shuffle(data, plan_of):
    claims = build_claims(data.feed, summarise_batches(data.feed), data.star)
    for df in (top_education_levels(data.spark, data.folder), claims):
        assert "row_number(), 3, Partial" in plan_of(df)


def test_rolling_metrics_shuffle_once(data, plan_of):
    assert (
        len(
            re.findall(
                r"\) Exchange", plan_of(rolling_metrics(data.spark, data.folder))
            )
        )
        == 1
    )


def test_csv_conversion_codegen_stays_below_jit_method_size_limit(data, capsys):
    with settings(data.spark, {"spark.sql.adaptive.enabled": "false"}):
        typed_rows(split_records(data.csv_lines)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_duplicate_check_spreads_skewed_key_across_partitions(data, as_if_large):
    feed = data.spark.range(300_000).selectExpr(
        "id AS ordinal",
        "1L AS batch_id",
        "'VL' AS state_abbreviation",
        "3000L AS year",
        "3L AS education_level_code",
        "'F' AS gender",
    )
    partition_ids = duplicate_keys(feed, data.star).selectExpr(
        "spark_partition_id() AS task"
    )
    sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    assert sum(sizes) == 299_999 and max(sizes) < 100_000


@pytest.mark.parametrize("whole", [-1, 60_000])
def test_batch_overlapping_all_others_is_compared_across_partitions(
    spark, as_if_large, whole
):
    feed = spark.range(60_000).selectExpr(
        f"explode(array(id, {whole})) AS batch_id",
        "'Valia' AS state",
        "'VL' AS state_abbreviation",
        "3000L AS year",
        "'F' AS gender",
        "'Diploma' AS mother_education_level",
        "id AS education_level_code",
        "1 AS births",
        "30.0 AS mother_average_age",
        "3000.0 AS average_birth_weight",
    )
    partition_ids = resent_batches(feed).selectExpr("spark_partition_id() AS task")
    sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 40_000


@pytest.mark.parametrize("dimension", DIMENSIONS)
def test_labels_are_aggregated_before_anti_join(
    data, plan_of, as_if_large, monkeypatch, dimension
):
    monkeypatch.setattr(labels, "materialize", lambda df: df)
    plan = plan_of(labels.DimensionMembers.of(data.feed, data.star, dimension).new)
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
def test_load_scans_feed_four_times(data, tmp_path, request, size):
    request.getfixturevalue(size)
    rows_scanned = data.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    warehouse = Warehouse.create(data.spark, str(tmp_path), data.star)
    load_batches(warehouse, data.feed.mapInArrow(count_rows, data.feed.schema))
    assert rows_scanned.value == 4 * data.feed.count()


def test_scratch_tables_are_written_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_file(_) -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    outer_file = create_scratch_file(None)
    with scratch_scope():
        inner_files = run_in_parallel(spark, create_scratch_file, range(2))
        assert all(file.exists() for file in inner_files)
    assert outer_file.exists() and not any(file.parent.exists() for file in inner_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/work/"}
    )
    assert shared_folder(configured) == "hdfs:/work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
