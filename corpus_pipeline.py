"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema and keep ``n_chars`` up to date. See the operators
in ``natalis.llm`` for how each stage handles nulls, duplicate rows and other edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from natalis.llm.jobs import (
    PIECE_COLUMNS,
    default_tokenizer,
    read_table,
    repeating_weights,
)
from natalis.llm.mixing import MixSettings, mix_sources
from natalis.llm.near_duplicates import drop_near_duplicates
from natalis.llm.packing import pack_documents
from natalis.llm.pii import find_personal_data, redact_spans
from natalis.llm.quality import apply_quality_rules
from natalis.session import settings
from natalis.sources.scratch import new_scratch_path, scratch_scope, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip boilerplate lines from the rest."""
    passed_df = apply_quality_rules(_to_operator_input(docs)).filter("kept")
    return _restore_columns(passed_df, col("clean_text"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags."""
    pii_df = find_personal_data(_to_operator_input(docs))
    return _restore_columns(pii_df, redact_spans(col("text"), col("spans")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle them."""
    mix_settings = MixSettings(whole_documents=True)
    return _restore_columns(
        mix_sources(_to_operator_input(docs), repeating_weights, mix_settings).rows,
        col("text"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences. Return one row per piece with its token ids."""
    # Use zstd because the token ids of the mixed corpus are the largest intermediate table.
    with settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        return pack_documents(docs, default_tokenizer()).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. After each stage, materialise its output in the
    shared scratch directory and delete its intermediate tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, and save the original row (with its text blanked) in a
    ``row`` struct so that operator outputs can't overwrite its columns."""
    row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", "source", row.alias("row"))


def _restore_columns(df: DataFrame, text: Column) -> DataFrame:
    """Restore the original columns from ``row``, replacing ``text`` and recomputing ``n_chars``."""
    df = df.select("row", text.alias("text"))
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    column_names = df.schema["row"].dataType.names
    return df.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in column_names)
    )
