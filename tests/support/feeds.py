"""Generate a synthetic feed of any size."""

from pyspark.sql import DataFrame, SparkSession

from natalis.schema import FEED
from natalis.sources.scratch import materialize


def generate_feed(spark: SparkSession, size: int, **columns: str) -> DataFrame:
    """Materialize valid rows with unique keys; ``columns`` are SQL overrides that may use ``id``."""
    exprs = {
        "ordinal": "id",
        "batch_id": "id DIV 1000",
        "sent_at": "NULL",
        "state": "'Valia'",
        "state_abbreviation": "'VL'",
        "year": "2020",
        "gender": "'F'",
        "mother_education_level": "concat('Level ', id)",
        "education_level_code": "id",
        "births": "1",
        "mother_average_age": "30",
        "average_birth_weight": "3000",
    } | columns
    casts = (
        f"CAST({exprs[name]} AS {dtype}) AS {name}"
        for name, dtype in FEED.columns.items()
    )
    return materialize(spark.range(0, size, 1, 4).selectExpr(*casts))
