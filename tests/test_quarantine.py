"""Tests that loading with quarantine limits shuffling and preserves rejected rows unchanged."""

import re

import pytest

from natalis.plans.loading.quarantine import QUARANTINE, load_with_quarantine
from natalis.schema import FACTS
from natalis.session import settings
from natalis.sources.dataset import Dataset
from natalis.sources.warehouse import Warehouse
from natalis.star import flag_first_new_rows
from tests.support.feeds import generate_feed
from tests.support.tables import bag, frame


def test_deduplication_does_not_shuffle_full_rows(spark, tmp_path, monkeypatch, capsys):
    original_stage = Warehouse.stage

    def explain_and_stage(warehouse, tables, load_no):
        tables[QUARANTINE].explain("formatted")
        return original_stage(warehouse, tables, load_no)

    monkeypatch.setattr(Warehouse, "stage", explain_and_stage)
    level = "id % 19990"
    feed = generate_feed(
        spark, 20_000, education_level_code=level, mother_education_level=level
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        outcomes = load_with_quarantine(Warehouse.create(spark, str(tmp_path)), feed)
    assert bag(outcomes.select("outcome")) == {
        ("loaded",): 19_990,
        ("duplicate_key",): 10,
    }
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    full_row_pattern = r"sent_at#.* mother_education_level#"
    assert exchanges and not any(
        re.search(full_row_pattern, exchange) for exchange in exchanges
    )


@pytest.mark.parametrize("size", ["spark", "as_if_hot"])
def test_rejected_rows_are_quarantined_unchanged(
    spark, datasets, tmp_path, request, size
):
    request.getfixturevalue(size)
    data = Dataset(spark, datasets["awkward"])
    warehouse = Warehouse.create(spark, str(tmp_path), data.star)
    rejected = load_with_quarantine(warehouse, data.feed).where("outcome <> 'loaded'")
    assert bag(warehouse.snapshot().read(QUARANTINE)) == bag(
        data.feed.join(rejected, "ordinal")
    )


def test_deduplication_spreads_skewed_key_across_partitions(spark, as_if_large):
    feed = generate_feed(spark, 100_000, education_level_code="1")
    flagged = flag_first_new_rows(feed, frame(spark, FACTS, []), "ordinal")
    pdf = flagged.selectExpr(
        "ordinal", "is_first", "spark_partition_id() AS task"
    ).toPandas()
    assert pdf.ordinal[pdf.is_first].tolist() == [0]
    assert len(pdf) == 100_000 and pdf.task.value_counts().max() < 40_000
