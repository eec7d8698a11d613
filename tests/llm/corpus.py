"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import frame

DOCUMENTS = {"doc_id": "bigint", "text": "string", "source": "string"}
PAGES = {"page_id": "bigint", "url": "string", "html": "string"}

_SYLLABLES = "an be ci do el fu ga hi jo ka lé mu ñi op qua rö su te vi wu".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, source)`` tuples, or plain texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (n, row, "web") for n, row in enumerate(rows)
    ]
    return frame(spark, DOCUMENTS, rows)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, all set to ``mine``."""
    common_cols = (
        "key",
        "_row_key",
        "content",
        "row",
        "data",
        "size",
        "slices",
        "with.dot",
    )
    return df.withColumns({name: lit("mine") for name in (*common_cols, *extra_cols)})


# Null and duplicate IDs; duplicate rows; null, empty, blank and very long texts; multibyte Unicode.
EDGE_CASE_ROWS = [
    (900, None, None),
    (901, "", "web"),
    (902, " \t\r\n\x0b\x0c ", ""),
    (None, generate_text(903, 40), "web"),
    (904, generate_text(904, 60), None),
    (904, generate_text(904, 60), None),
    (905, generate_text(905, 30), "web"),
    (905, generate_text(906, 30), "web"),
    (-(2**62), "𝐀𝐁 é\u00a0x\u2028y \0 İß " + generate_text(907, 25), "𝐀"),
    (908, generate_text(908, 30_000), "web"),
    (909, "x" * 50_000, "web"),
]
