"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from natalis.session import settings
from natalis.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit words in a Bloom filter, which limits its broadcast size.
MAX_FILTER_WORDS = 1 << 23

_KEYS_PER_WORD = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key(*extra_cols: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text and ``extra_cols``.

    Only duplicate rows share a key, even when ids are null or not unique. The key is cast to the
    type it has when read back from a table; otherwise a join would need an extra shuffle.
    """
    key = struct(col("doc_id"), xxhash64(text_or_empty(), *extra_cols))
    return key.cast("struct<doc_id:bigint,content:bigint>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names.

    The struct is wrapped in a generator because Spark would otherwise inline the expression into
    every filter on one of its fields and recompute it there.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, explode(array(struct_col)))
    field_names = df.schema[temp_col].dataType.names
    return df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``, onto ``df``."""
    key_col = "_row_key"
    while key_col in map(str.lower, df.columns):
        key_col += "_"
    results = results.withColumnRenamed("key", key_col)
    result_cols = [column for column in results.columns if column != key_col]
    return (
        df.withColumn(key_col, key)
        .drop(*result_cols)
        .join(results, key_col, "left")
        .drop(key_col)
    )


def join_sparse_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Like ``join_results(prepare(df), ...)``, for materialized results that match few rows.

    Rows that the Bloom filter rules out skip the join and are not shuffled.
    """
    key_col = temp_column_name()
    keyed = df.withColumn(key_col, key)
    result_keys = results.select(col("key").alias(key_col))
    candidates, unmatched = (
        prepare(bloom_prefilter(keyed, result_keys, key_col, how).drop(key_col))
        for how in ("left_semi", "left_anti")
    )
    nulls = {
        field.name: lit(None).cast(field.dataType)
        for field in results.drop("key").schema
    }
    return join_results(candidates, key, results).union(
        unmatched.drop(*nulls).withColumns(nulls)
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str = "key", how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` may be in the materialized ``keys_df``, without shuffling ``df``.

    Uses a blocked Bloom filter, so some false positives pass, and more do once the filter reaches
    its maximum size. With ``how="left_anti"``, returns the rejected rows instead.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = expr(f"pmod(xxhash64({key}), {num_words})")
    mask = expr(" | ".join(f"shiftleft(1L, hash({key}, {n}) & 63)" for n in range(3)))
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bloom = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    might_contain = (word_index == col(index_col)) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom), might_contain, how)


def fetch_rows_by_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to one row of ``df`` with the same ``key``.

    ``df`` is prefiltered to avoid shuffling most of the wide rows that have no match.
    """
    return bloom_prefilter(df, keys_df).dropDuplicates(["key"]).join(keys_df, "key")


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately delete its upstream shuffle files.

    A multi-step job then only needs disk space for its largest step, not for all steps combined.
    """
    with settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(df)
