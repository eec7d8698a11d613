"""Build small test tables from tuples and collect results as tuples."""

from collections import Counter
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from natalis.schema import CSV_LINES, FEED, LEGACY_TABLES, MESSAGES, STAR_TABLES, Table
from natalis.star import StarSchema

ALL_TABLES = (*STAR_TABLES, FEED, CSV_LINES, MESSAGES, *LEGACY_TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "decimal(3,1)": pa.decimal128(3, 1),
    "decimal(5,1)": pa.decimal128(5, 1),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(schema: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples. Decimal values may be strings or floats."""
    rows = list(rows)
    arrays = {}
    for col_idx, (name, sql_type) in enumerate(schema.items()):
        values = [row[col_idx] for row in rows]
        if sql_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        arrays[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(arrays)


def frame(
    spark: SparkSession, schema: Table | Mapping[str, str], rows: Iterable
) -> DataFrame:
    return spark.createDataFrame(arrow_table(getattr(schema, "columns", schema), rows))


def build_star(spark: SparkSession, tables: Mapping[Table, list[tuple]]) -> StarSchema:
    return StarSchema(
        *(frame(spark, table, tables.get(table, [])) for table in STAR_TABLES)
    )


def write_dataset(data_dir: Path, tables: Mapping[Table, list[tuple]]) -> str:
    """Write every table as Parquet; tables missing from ``tables`` are written empty."""
    for table in ALL_TABLES:
        arrow_data = arrow_table(table.columns, tables.get(table, []))
        pq.write_table(arrow_data, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def read_dataset(data_dir: str) -> dict[Table, list[tuple]]:
    def read_table(table: Table) -> list[tuple]:
        return _arrow_to_tuples(
            pq.read_table(
                f"{data_dir}/{table.name}.parquet", columns=list(table.columns)
            )
        )

    return {table: read_table(table) for table in ALL_TABLES}


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(rows.toArrow())


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
