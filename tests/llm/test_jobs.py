"""Tests for the jobs on the sample datasets and for the pipeline on synthetic cases."""

from importlib.resources import files

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from natalis.llm import jobs
from natalis.llm.frames import checkpoint_and_cleanup
from natalis.plans.plain_sql import plain_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.duck import connect
from tests.support.tables import bag, collect_tuples

SQL = {
    jobs.quality_verdicts: plain_sql(jobs.quality_verdicts),
    jobs.archive_index: plain_sql(jobs.archive_index),
    jobs.url_verdicts: (files("natalis.llm") / "sql" / "url_rules.sql").read_text(
        "utf-8"
    ),
}


@pytest.mark.parametrize("job", SQL)
def test_job_matches_reference_sql(spark, datasets, job):
    with connect(datasets["typical"]) as connection:
        expected = connection.sql(SQL[job])
        actual_df = job(spark, datasets["typical"]).select(*expected.columns)
        assert bag(actual_df) == bag(expected.fetchall())


def test_toxicity_error_rates_on_held_out_documents(spark, datasets):
    scores_df = jobs.toxicity_scores(spark, datasets["larger"]).where("held_out")
    labeled_pdf = scores_df.join(
        jobs.read_table(spark, datasets["larger"], "labels"), "doc_id"
    ).toPandas()
    positive_rates = labeled_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6


def test_pipeline_stages_transform_rows_and_preserve_schema(spark):
    rows = [
        (n, f"{generate_text(n, 80)}\nAll rights reserved", "ab"[n % 2])
        for n in range(30)
    ]
    rows += [
        (30, "too short", "a"),
        (31, generate_text(31, 200), "a"),
        (32, f"{generate_text(31, 200)} more", "b"),
    ]
    rows += [(33, f"{generate_text(33, 30)} me@example.org", "a"), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "spans", "draw")
    outputs = [docs_df.withColumn("n_chars", length("text").cast("long"))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(checkpoint_and_cleanup(stage(spark, outputs[-1], "unused")))
    for output_df in outputs[1:-1]:
        assert output_df.dtypes == outputs[0].dtypes
        assert output_df.where(
            "n_chars != length(text) OR kept != 'mine' OR draw != 'mine'"
        ).isEmpty()

    input_ids, filtered_ids, deduplicated_ids, redacted_ids, mixed_ids = (
        bag(df.select("doc_id")) for df in outputs[:-1]
    )
    assert input_ids - filtered_ids == bag([(30,), (900,), (901,), (902,), (909,)])
    assert (
        filtered_ids - deduplicated_ids == bag([(32,), (904,)])
        and redacted_ids == deduplicated_ids
    )
    assert (
        set(mixed_ids) <= set(redacted_ids)
        and max(mixed_ids[n,] for n in range(34)) == 2
    )
    text_by_id = dict(collect_tuples(outputs[3].select("doc_id", "text")))
    assert (text_by_id[0], text_by_id[33]) == (
        generate_text(0, 80),
        f"{generate_text(33, 30)} [EMAIL]",
    )
    assert bag(outputs[-1].where("piece = 0").select("doc_id")) == mixed_ids


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
