"""Tests that task retries don't affect operators that sample, number rows or write files."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from natalis.llm.jobs import default_tokenizer, repeating_weights
from natalis.llm.mixing import MixSettings, mix_sources
from natalis.llm.packing import pack_documents
from natalis.llm.warc import read_records, write_archives
from tests.llm.corpus import PAGES, documents, generate_text
from tests.support.tables import bag, frame

ROWS = [(n, generate_text(n, 20 + 7 * n), "abc"[n % 3]) for n in range(60)]


def with_first_attempt_failures(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task reading it fails at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A loss made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_mixing_is_deterministic_across_task_retries(spark):
    docs_df = documents(spark, ROWS).coalesce(2)
    settings = MixSettings(shard_words=5000)
    baseline, retried = (
        bag(
            mix_sources(df, repeating_weights, settings).rows.select(
                "text", "draw.shard"
            )
        )
        for df in (docs_df, with_first_attempt_failures(docs_df))
    )
    assert baseline and retried == baseline


def test_packing_is_deterministic_across_task_retries(spark):
    docs_df = documents(spark, ROWS).coalesce(2)
    baseline, retried = (
        bag(pack_documents(df, default_tokenizer()))
        for df in (docs_df, with_first_attempt_failures(docs_df))
    )
    assert baseline and retried == baseline


def test_archives_contain_each_record_once_after_task_retries(spark, tmp_path):
    rows = [(n, f"https://example.org/{n}", text) for n, text, _ in ROWS]
    pages_df = with_first_attempt_failures(frame(spark, PAGES, rows).coalesce(2))
    archive_dir = f"{tmp_path}/archives"
    assert write_archives(pages_df, archive_dir) == len(rows)
    assert bag(read_records(spark, archive_dir).select("url", "type")) == bag(
        (url, record_type)
        for _, url, _ in rows
        for record_type in ("request", "response", "metadata")
    )
