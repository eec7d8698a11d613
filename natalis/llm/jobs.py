"""Corpus operator jobs over a directory of tables: ``documents``, ``labels`` and ``pages``."""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
)

from natalis.llm import (
    mixing,
    packing,
    pii,
    quality,
    repeats,
    toxicity,
    url_filter,
    warc,
)
from natalis.llm.near_duplicates import near_duplicate_classes
from natalis.llm.url_filter import ALLOW, BLOCK, Rule
from natalis.sources.scratch import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
FOLDS = 5
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through ``SOURCE_WEIGHTS``."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: span counts by format, a digest of those spans, and all spans."""
    detected = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    return detected.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.FORMATS
        ),
        sha2(format_spans(filter_spans(*pii.FORMATS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix 1.5 times the size of the corpus."""
    mix = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), repeating_weights
    )
    return mix.per_document().withColumn("shards", array_join("shards", ","))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``, falling back to its host's links."""
    verdicts = url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and ``kept`` flag, treating its source as the host."""
    return quality.apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each piece's position in a 2,048-token sequence and its partition's lower bound."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file or default_tokenizer())
    return pieces.select(*PIECE_COLUMNS, "part", "bound", "gap")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, most indicative terms and nearest example.

    Labels for one in five ids are ``held_out`` of training so they can be used to measure accuracy.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("terms", " ").alias("terms"),
        get("evidence", 0)["doc_id"].alias("nearest_example"),
        get("evidence", 0)["cosine"].alias("nearest_cosine"),
    )


def archive_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in the new directory ``out`` and return a per-page index.

    Revisit records report the payload size and digest of the original capture. If ``out`` is
    omitted, the archives go to a scratch path that lasts until the application exits.
    """
    output_dir = out or new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    captures = warc.assemble_captures(
        warc.read_records(spark, output_dir, payloads=False)
    )

    def build_page_id_expr(metadata_col: str) -> str:
        id_fields = (
            f"filter(flatten({metadata_col}.fields), field -> field.name = 'page-id')"
        )
        return f"bigint(get({id_fields}, 0).value)"

    pages = warc.resolve_revisits(captures).selectExpr(
        f"{build_page_id_expr('metadata')} AS page_id",
        "coalesce(response.payload_bytes, original.response.payload_bytes) AS payload_bytes",
        "response.payload_digest",
        "response.type AS record_type",
        f"{build_page_id_expr('original.metadata')} AS refers_to",
        "get(requests, 0).url AS url",
        "explode(sequence(1, copies)) AS copy",
    )
    return pages.drop("copy")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's repeated passages and a digest of the remaining bytes."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum ``doc_id``."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "is_representative")
