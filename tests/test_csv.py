"""Test CSV parsing, type conversion and export. The malformed lines are synthetic."""

import gzip
from decimal import Decimal
from random import Random

import pytest

from natalis.plans.loading import csv_import
from natalis.plans.loading.csv_import import REJECTED_LINES, ExportMismatch
from natalis.schema import CSV_LINES, FACTS, FLAT_FIELDS, LEVELS, STATES, YEARS
from natalis.session import settings
from natalis.sources import csv_files
from natalis.sources.warehouse import Warehouse
from tests.support import example, row_by_row
from tests.support.tables import bag, frame, build_star, collect_tuples

EDGE_CASE_VALUES = [
    *(
        "",
        " ",
        "0",
        "-0",
        "+000120",
        " 12 ",
        "1 2",
        "\t5",
        "5\n",
        "1.5",
        "1,0",
        "1_0",
        "٣",
        "0x1F",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "9" * 60,
        "0" * 60 + "7",
    ),
    *("+", "--1"),
    *(
        ".5",
        "5.",
        ".",
        "-.05",
        "0.049",
        "26.55",
        "-26.55",
        "99.94999999999999999999",
        "99.95",
    ),
    *(
        "-99.95",
        "9999.95",
        "9999.949",
        "3.2E3",
        "1e",
        "e1",
        "1e+1",
        "5.e-1",
        "0e99",
        "1e39",
        "1d",
    ),
    *(
        "1e-999999999",
        "1e999999999",
        "1e2147483647",
        "1e-99999999999",
        "NaN",
        "Infinity",
        "1f",
    ),
    *("0." + "0" * 50 + "1e52", "1" + "0" * 50 + "e-49", "2." + "4" * 500),
    *("M", "M  ", " M", "TX ", "TEX", "\U0001d400\U0001d401"),
    *("é" * 50 + "   ", "x" * 51, "x" * 256),
]


def parse_records(spark, lines):
    numbered_lines = [
        (1, line_no, line) for line_no, line in enumerate(["header", *lines], 1)
    ]
    return csv_files.split_records(frame(spark, CSV_LINES, numbered_lines))


def test_split_records_matches_reference_parser(spark):
    rng = Random(0)
    tokens = [",", ",", ",", ",", '"', '""', "a", " ", "\\", "NULL", "$1", "\n"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(15, 40))) for _ in range(5000)]
    lines += [None, "", "," * 8, "," * 9 + '"', '"' + 'a"",' * 50_000 + '"' + "," * 8]
    actual_df = (
        parse_records(spark, lines).orderBy("line_no").select("malformed", *FLAT_FIELDS)
    )
    expected = [row_by_row.split_line(line) for line in lines]
    assert sum(fields is not None for fields in expected) > 100
    assert collect_tuples(actual_df) == [
        (fields is None, *(fields or [None] * 9)) for fields in expected
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_conversion_matches_reference_for_every_field(spark, ansi):
    expected_rows, expected_errors = [], []
    for line_no, text in enumerate(EDGE_CASE_VALUES, 2):
        expected_rows.append([])
        for field, convert in zip(FLAT_FIELDS, row_by_row.CONVERTERS):
            try:
                expected_rows[-1].append(convert(text))
            except ValueError as error:
                expected_rows[-1].append(None)
                expected_errors.append((1, line_no, field, str(error), text))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        records_df = parse_records(
            spark, [",".join([f'"{text}"'] * 9) for text in EDGE_CASE_VALUES]
        )
        assert bag(csv_files.find_type_errors(records_df)) == bag(expected_errors)
        typed_df = (
            csv_files.typed_rows(records_df).orderBy("ordinal").select(*FLAT_FIELDS)
        )
        assert collect_tuples(typed_df) == list(map(tuple, expected_rows))


def test_read_lines_preserves_line_numbers_across_splits_and_files(spark, tmp_path):
    long_file = [f"line {n}" * (n % 7) for n in range(1, 3000)]
    (tmp_path / "b, with space.csv").write_bytes("\r\n".join(long_file).encode())
    (tmp_path / "a.csv").write_text("\ufeffhead\n\nlast", "utf-8")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = csv_files.read_lines(spark, str(tmp_path))
    expected_files = (["head", "", "last"], long_file, ["packed"])
    assert bag(lines_df.select("file_id", "line_no", "line")) == bag(
        (file_id, line_no, line)
        for file_id, file_lines in enumerate(expected_files, 1)
        for line_no, line in enumerate(file_lines, 1)
    )


def test_line_breaks_inside_quotes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LINES_PER_BLOCK", 2)
    malformed = '"stray' + "\nline" * 1000 + '"'
    records = [
        '"two\nline header"',
        '"A\r\n\n""B""",,,,,,,,1',
        malformed,
        "C,,,,,,,,2",
        '"open\nend',
    ]
    path = tmp_path / "file.csv"
    path.write_bytes("\r\n".join(records).encode())
    actual_df = csv_files.read_csv(spark, str(path), multi_line=True).orderBy("line_no")
    assert collect_tuples(
        actual_df.select("line_no", "malformed", "state", "average_birth_weight")
    ) == [
        (3, False, 'A\r\n\n"B"', "1"),
        (6, True, None, None),
        (1007, False, "C", "2"),
        (1008, True, None, None),
    ]


def test_multiline_record_has_no_line_limit(spark, tmp_path):
    state_name = "line\n" * 1500
    path = tmp_path / "file.csv"
    path.write_text(example.csv_text(f'"{state_name}",TX,2020,F,,6,1,30,3000'))
    errors_df = csv_files.find_type_errors(
        csv_files.read_csv(spark, str(path), multi_line=True)
    )
    assert collect_tuples(errors_df) == [(1, 2, "state", "too_long", state_name)]


def test_unclosed_quote_quarantines_entire_file(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    lines = [
        example.LINES[0],
        '"stray',
        *(f",TX,{n},F,,6,1,30,3000" for n in range(5000)),
    ]
    (input_dir / "1.csv").write_text(example.csv_text(*lines))
    valid_csv = example.csv_text(
        '"Tex\nas",TX,2020,F,Six,6,1,30,3000', ",TX,2021,F,,6,1,30,3000"
    )
    (input_dir / "2.csv").write_text(valid_csv, newline="\r\n")
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    outcomes_df = csv_import.import_csv(
        warehouse, str(input_dir), multi_line=True
    ).orderBy("file_id")
    assert collect_tuples(outcomes_df.select("first_bad_line", "facts_added")) == [
        (3, 0),
        (None, 2),
    ]
    rejected_df = warehouse.snapshot().read(REJECTED_LINES).orderBy("line_no")
    assert [row.line for row in rejected_df.collect()] == [example.HEADER, *lines]
    assert collect_tuples(warehouse.star().states) == [("TX", "Tex\r\nas")]


def test_import_reports_skipped_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    (input_dir / ".old").mkdir(parents=True)
    for name in ("_2020.csv", ".old/a.csv", "b.csv"):
        (input_dir / name).write_text(example.csv_text(*example.LINES))
    for name in ("empty.csv", "_SUCCESS"):
        (input_dir / name).touch()
    outcomes_df = csv_import.import_csv(
        Warehouse.create(spark, f"{tmp_path}/warehouse"), str(input_dir)
    )
    actual_df = outcomes_df.selectExpr(
        "file_id", "split(file_name, '/in/')[1]", "failed_check"
    )
    assert sorted(collect_tuples(actual_df)) == [
        (1, ".old/a.csv", "skipped"),
        (2, "_2020.csv", "skipped"),
        (3, "empty.csv", "skipped"),
        (4, "b.csv", None),
    ]


def test_import_is_atomic_per_file(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    utah_line = "Utah,UT,2020,F,,6,1,30,3000"
    (input_dir / "1.csv").write_text(example.csv_text(*example.LINES))
    (input_dir / "2.csv").write_text(
        example.csv_text(utah_line, "Utah,UT,2020,M,,6,many,30,3000")
    )
    (input_dir / "3.csv").write_text(example.csv_text())
    (input_dir / "4.csv").write_text(example.csv_text(utah_line))
    (input_dir / "5.csv").write_text(
        example.csv_text("Québec,QC,2020,F,,6,1,30,3000"), "latin-1"
    )
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))

    outcomes_df = csv_import.import_csv(warehouse, str(input_dir)).orderBy("file_id")
    assert collect_tuples(outcomes_df.drop("file_name", "failed_check")) == [
        (1, True, None, 7, 3, 3, 3, None),
        (2, False, 3, 0, 0, 0, 0, "Invalid births (not_a_number): many"),
        (3, True, None, 0, 0, 0, 0, None),
        (4, True, None, 1, 1, 1, 0, None),
        (5, False, 2, 0, 0, 0, 0, "The line is not UTF-8"),
    ]
    assert warehouse.snapshot().read(REJECTED_LINES).filter("file_id = 2").count() == 3

    rerun = csv_import.import_csv(warehouse, str(input_dir / "1.csv")).first()
    assert (rerun.file_id, rerun.first_bad_line, rerun.failed_check) == (
        6,
        2,
        "duplicate_key",
    )
    assert rerun.file_name.endswith("/in/1.csv")
    assert warehouse.star().facts.count() == 8


def test_csv_to_report_end_to_end(spark, tmp_path):
    input_dir = tmp_path / "in"
    run_dir = tmp_path / "run"
    input_dir.mkdir()
    for name in ("first.csv", "second copy.csv"):
        (input_dir / name).write_text(example.csv_text(*example.LINES))
    assert (
        csv_import.csv_to_report(spark, str(input_dir), str(run_dir), 4).count() == 13
    )
    assert spark.read.text(str(run_dir / "report_text")).count() == 22
    assert collect_tuples(
        spark.read.parquet(str(run_dir / "rejected_files")).select("file_id")
    ) == [(2,)]


@pytest.mark.parametrize("line_breaks", [[], ["a\nb", "a\rb", "a\r\n"]])
def test_export_round_trip_is_lossless(spark, tmp_path, line_breaks):
    labels = [
        "",
        " padded ",
        '"',
        '""',
        'a "b", c',
        "back\\",
        "#x",
        "NULL",
        "\U0001d400" * 255,
    ]
    labels += [
        "\0",
        "a\0,\0b",
        "\ttab\t",
        "\ufeff",
        "\u2028\x85\x1a",
        '\\"',
        *line_breaks,
    ]
    tables = {
        STATES: [("", "#1"), (" ,", ""), ("\0", "\ufeff\0")],
        YEARS: [(-4, True), (2021, False)],
        LEVELS: list(enumerate(labels)),
        FACTS: [
            (state, year, code, "F", -code, Decimal("0.5"), Decimal("-0.1"))
            for state, year in (("", -4), (" ,", 2021), ("\0", 2021))
            for code in range(len(labels))
        ],
    }
    star = build_star(spark, tables)
    path = tmp_path / "export"
    csv_import.export_csv(star, str(path))
    reloaded_df = csv_files.typed_rows(
        csv_files.read_csv(spark, str(path), bool(line_breaks))
    )
    assert bag(reloaded_df.select(*FLAT_FIELDS)) == bag(star.view())
    files = list(path.glob("*/*.csv"))
    assert {file.parent.name for file in files} == {"birth_year=-4", "birth_year=2021"}
    assert all(
        file.read_text("utf-8").startswith(",".join(FLAT_FIELDS) + "\n")
        for file in files
    )


def test_export_validation_does_not_materialize_a_copy(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(csv_files, "materialize")
    csv_import.export_csv(build_star(spark, example.TABLES), str(tmp_path / "export"))


def test_overlong_label_is_exported_untruncated_and_rejected_on_import(spark, tmp_path):
    too_long = [(key, name * 20) for key, name in example.TABLES[STATES]]
    csv_import.export_csv(
        build_star(spark, example.TABLES | {STATES: too_long}), f"{tmp_path}/x"
    )
    errors_df = csv_files.find_type_errors(csv_files.read_csv(spark, f"{tmp_path}/x"))
    assert set(collect_tuples(errors_df.select("rule", "value"))) == {
        ("too_long", n) for _, n in too_long
    }


@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(6), lambda df: df.replace("Ohio", "")]
)
def test_export_detects_missing_and_modified_rows(spark, tmp_path, monkeypatch, damage):
    write_csv = csv_files.write_csv
    monkeypatch.setattr(
        csv_files, "write_csv", lambda df, path: write_csv(damage(df), path)
    )
    with pytest.raises(ExportMismatch):
        csv_import.export_csv(
            build_star(spark, example.TABLES), str(tmp_path / "export")
        )
