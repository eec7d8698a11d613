"""Read CSV files as numbered lines, parse them into typed rows, and write rows back to CSV."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from natalis.functions.conversion import conversion_error_message, convert_field
from natalis.functions.csv_format import quote_count, split_line
from natalis.functions.rules import explode_violations
from natalis.operators.grouping import aggregate, repartition_across_cores
from natalis.operators.joins import is_small, skew_join
from natalis.operators.ordering import running_sum
from natalis.schema import FLAT_FIELDS
from natalis.sources.files import Location
from natalis.sources.scratch import materialize

LINES_PER_BLOCK = 250_000

# Sort orders for assigning file IDs.
ORDER_BY_NAME = "file_name"
ORDER_BY_ARRIVAL = "modified, file_name"

_LINE_COLUMNS = ["file_id", "file_name", "line_no", "line"]


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or directory into records of nine string fields; see ``split_records``."""
    return split_records(read_lines(spark, path, multi_line))


def read_lines(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or directory as ``file_id``, ``file_name``, ``line_no`` and ``line``.

    File IDs follow path order; ``find_skipped_files`` lists the files that aren't read. With
    ``multi_line``, quoted values may contain line breaks; see ``join_quoted_lines``. Large files
    are read in parallel in both modes.
    """
    lines = number_lines(scan_text(spark.read, path, multi_line)).select(*_LINE_COLUMNS)
    return join_quoted_lines(lines) if multi_line else lines


def find_skipped_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each hidden or empty file at ``path`` to the reason it is skipped. ``_SUCCESS`` markers
    aren't input files and are not reported."""
    skipped = {}
    for uri, name, size in Location(spark, path).file_sizes():
        parts = name.split("/")
        if parts[-1] == "_SUCCESS":
            continue
        if any(
            part.startswith(".") or part.startswith("_") and "=" not in part
            for part in parts
        ):
            skipped[uri] = "Names that start with _ or . are hidden"
        elif not size:
            skipped[uri] = "The file is empty"
    return dict(sorted(skipped.items()))


def scan_text(
    reader: DataFrameReader | DataStreamReader, path: str, multi_line: bool
) -> DataFrame:
    """Read text lines with their file and input split metadata, in batch or streaming mode."""
    # Splitting only on LF preserves carriage returns inside quoted values.
    text = reader.text(
        path, lineSep="\n" if multi_line else None, recursiveFileLookup=True
    )
    return text.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS modified",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def number_lines(
    text: DataFrame, first_file_id: int = 1, order_by: str = ORDER_BY_NAME
) -> DataFrame:
    """Materialize ``scan_text`` output and add ``file_id`` and ``line_no``, keeping extra columns.

    Lines get consecutive IDs within each input split, so a per-split offset gives their line
    numbers without sorting them. The window functions process only one row per split.
    """
    text = materialize(text.selectExpr("*", "monotonically_increasing_id() AS read_id"))
    split_key = ["file_name", "modified", "split"]
    offsets = aggregate(
        text, split_key, "count(*) AS size", "max(read_id) AS last_id"
    ).selectExpr(
        *split_key,
        f"dense_rank() OVER (ORDER BY {order_by}) + {first_file_id - 1}L AS file_id",
        "sum(size) OVER (PARTITION BY file_name ORDER BY split) - last_id AS shift",
    )
    lines = text.join(materialize(offsets), split_key).selectExpr(
        "*", "read_id + shift AS line_no"
    )
    return lines.drop("modified", "split", "read_id", "shift")


def join_quoted_lines(
    lines: DataFrame,
    add_columns: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> DataFrame:
    """Reassemble records with quoted line breaks, keeping each record's first line number.

    Only lines with an odd number of quotes start or end a multiline record, so only those are
    sorted. An unclosed quote turns the rest of the file into one malformed record, represented by
    its opening line. If ``lines`` has extra columns, ``add_columns`` must add them to the merged
    records.
    """
    boundaries = lines.filter(f"{quote_count('line')} % 2 = 1")
    boundaries = boundaries.selectExpr(
        "file_id", "line_no", f"line_no DIV {LINES_PER_BLOCK} AS block"
    )
    spans = aggregate(
        running_sum(materialize(boundaries), "1", "number", ["file_id"], "line_no"),
        ["file_id", "(number + 1) DIV 2 AS pair"],
        "min(line_no) AS opened",
        "max(line_no) AS closed",
    )
    spans = materialize(spans.drop("pair"))
    blocks = spans.filter("opened < closed").selectExpr(
        "*", f"explode(sequence(opened, closed, {LINES_PER_BLOCK})) AS start"
    )
    line_no_expr = f"explode(sequence(start, least(closed, start + {LINES_PER_BLOCK - 1}))) AS line_no"
    span_lines = materialize(blocks.selectExpr("file_id", "opened", line_no_expr))

    merged = aggregate(
        lines.join(span_lines, ["file_id", "line_no"]),
        ["file_id", "file_name", "opened"],
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') AS line",
    )
    unclosed = spans.filter("opened = closed")
    single_lines = skew_join(lines, unclosed, ["file_id"], "left", spread_by="line_no")
    single_lines = single_lines.filter("opened IS NULL OR line_no <= opened").select(
        *lines.columns
    )
    single_lines = single_lines.join(span_lines, ["file_id", "line_no"], "left_anti")
    records = single_lines.unionByName(
        materialize(add_columns(merged.toDF(*_LINE_COLUMNS)))
    )
    return records.withColumn("line", expr(strip_carriage_return("line")))


def strip_carriage_return(line: str) -> str:
    """Build a SQL expression that strips the trailing CR left by splitting CRLF text on LF."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def split_records(lines: DataFrame) -> DataFrame:
    """Skip each file's header and parse the remaining lines with ``split_fields``."""
    records = lines.filter("line_no <> 1")
    return split_fields(
        repartition_across_cores(records, "file_id", "line_no")
        if is_small(records)
        else records
    )


def split_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add a ``malformed`` flag and the nine ``FLAT_FIELDS`` as string columns.

    Fields are mapped by position. A line is malformed if it is null, has an unclosed quote or does
    not have exactly nine fields; all its fields are then null.
    """
    is_valid = f"size(fields) <=> {len(FLAT_FIELDS)}"
    fields = (
        f"IF({is_valid}, get(fields, {i}), NULL) AS {f}"
        for i, f in enumerate(FLAT_FIELDS)
    )
    return lines.selectExpr("*", f"{split_line(line)} AS fields").selectExpr(
        *lines.columns, f"NOT {is_valid} AS malformed", *fields
    )


def _with_typed_values(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "*", *(f"{convert_field(f, f)} AS {f}_value" for f in FLAT_FIELDS)
    )


def _conversion_failed(field: str) -> str:
    return f"{field} IS NOT NULL AND {field}_value IS NULL"


def find_type_errors(records: DataFrame) -> DataFrame:
    """Return one row per malformed record and one per field that fails type conversion."""
    cases = [("malformed", "'line' AS column_name, 'malformed' AS rule, line AS value")]
    cases += [
        (
            _conversion_failed(f),
            f"'{f}' AS column_name, {conversion_error_message(f, f)} AS rule, {f} AS value",
        )
        for f in FLAT_FIELDS
    ]
    return _with_typed_values(records).selectExpr(
        "file_id", "line_no", explode_violations(*cases)
    )


def convert_fields(records: DataFrame) -> DataFrame:
    """Cast the nine fields to their declared types. ``unreadable`` holds each record's first
    parsing or conversion error, or null if there is none."""
    error_clauses = " ".join(
        f"WHEN {_conversion_failed(f)} THEN concat('Invalid {f} (', {conversion_error_message(f, f)}, '): ', {f})"
        for f in FLAT_FIELDS
    )
    return _with_typed_values(records).selectExpr(
        *(name for name in records.columns if name not in (*FLAT_FIELDS, "malformed")),
        *(f"{field}_value AS {field}" for field in FLAT_FIELDS),
        f"""CASE WHEN NOT is_valid_utf8(line) THEN 'The line is not UTF-8'
                 WHEN malformed THEN 'The line is not nine CSV fields'
                 {error_clauses} END AS unreadable""",
    )


def as_batches(converted_records: DataFrame) -> DataFrame:
    """Map ``convert_fields`` output to the load schema, one batch per file, dropping headers."""
    return converted_records.filter("line_no <> 1").selectExpr(
        "file_id AS batch_id", "line_no AS ordinal", *FLAT_FIELDS, "unreadable"
    )


def typed_rows(records: DataFrame) -> DataFrame:
    """Convert ``split_records`` output to typed rows ready for loading."""
    return as_batches(convert_fields(records))


def write_csv(rows: DataFrame, path: str) -> None:
    """Write flat rows to a new location as UTF-8 CSV files with headers, partitioned by year."""
    (
        rows.selectExpr(*FLAT_FIELDS, "year AS birth_year")
        .hint("rebalance", "birth_year")
        .write.partitionBy("birth_year")
        .csv(
            path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            encoding="UTF-8",
            lineSep="\n",
        )
    )
