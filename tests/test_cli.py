"""End-to-end CLI tests, from warehouse initialization to the printed report."""

import pytest

from natalis.cli import main
from tests.support import example

pytestmark = pytest.mark.usefixtures("spark")


def test_init_import_report_export(tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    csv_path = tmp_path / "births.csv"
    csv_path.write_text(example.csv_text(*example.LINES))
    assert main(["init", warehouse_dir]) == 0
    assert main(["import", warehouse_dir, str(csv_path)]) == 0
    assert capsys.readouterr().out.endswith("births.csv: 7 facts loaded\n")

    assert main(["report", warehouse_dir, "1"]) == 0
    report_lines = capsys.readouterr().out.splitlines()
    assert len(report_lines) == 14 and report_lines[5].startswith("2016 State: Texas ")

    assert main(["export", warehouse_dir, str(tmp_path / "export")]) == 0
    assert main(["import", warehouse_dir, str(tmp_path / "export")]) == 1
    assert capsys.readouterr().out.count("rejected at line 2: The fact key") == 3

    with pytest.raises(SystemExit):
        main(["report", warehouse_dir, "-1"])
    assert capsys.readouterr().err == "natalis: Invalid number of years\n"


def test_run_command_writes_job_output(spark, datasets, tmp_path):
    assert (
        main(
            [
                "run",
                "report_year_totals",
                datasets["typical"],
                "--out",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 40
