"""Read the star schema and staged inputs from a directory of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from natalis.schema import (
    CSV_LINES,
    FACTS,
    FEED,
    LEGACY_TABLES,
    MESSAGES,
    STAR_TABLES,
    Table,
)
from natalis.star import StarSchema


@dataclass(frozen=True)
class Dataset:
    """Reader for ``<folder>/<table name>.parquet``, using declared schemas instead of inference."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    @property
    def star(self) -> StarSchema:
        return StarSchema(*map(self.read, STAR_TABLES))

    @property
    def legacy(self) -> StarSchema:
        """The legacy star schema, whose rows have a ``row_id`` and may violate any constraint."""
        return StarSchema(*map(self.read, LEGACY_TABLES))

    @property
    def facts(self) -> DataFrame:
        return self.read(FACTS)

    @property
    def feed(self) -> DataFrame:
        """Typed but unvalidated flat rows, with their batch ID and arrival order."""
        return self.read(FEED)

    @property
    def csv_lines(self) -> DataFrame:
        """Raw text of the input CSV files, one row per line."""
        return self.read(CSV_LINES)

    @property
    def messages(self) -> DataFrame:
        """Single-fact messages without dimension labels; may contain duplicate deliveries."""
        return self.read(MESSAGES)
