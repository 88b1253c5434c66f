import re
import uuid
from pathlib import Path

from ledgerdock.cli import main
from ledgerdock.plans.registry import get_all_jobs
from tests.awkward import make_edge_case_files
from tests.support import write_files


def test_load_report_and_publish(spark, tmp_path, capsys):
    database = f"cli_{uuid.uuid4().hex}"
    output_dir = tmp_path / "reports"
    landing_dir = (
        write_files(tmp_path / "landing", make_edge_case_files()) + "/2024-03-31"
    )
    sql_dir = write_files(
        tmp_path / "sql", {"loan_count.sql": "SELECT count(*) n FROM loans;"}
    )

    assert (
        main(
            ["load", landing_dir, database, "--location", str(tmp_path / "tables")],
            spark,
        )
        == 0
    )
    assert "6 loaded, 1 missing_columns, 2 unreadable" in capsys.readouterr().out

    assert (
        main(["report", database, str(output_dir), "--sql-folder", sql_dir], spark) == 0
    )
    text = "".join(
        part.read_text() for part in sorted(output_dir.glob("analysis/part-*"))
    )
    assert text.endswith("Overpaid Amount: 0.01\n\nTotal Assets:\n5.00\n")
    assert spark.read.parquet(str(output_dir / "loan_count")).first().n == 2

    jdbc_url = f"jdbc:derby:memory:{database};create=true"
    assert main(["publish", database, "--url", jdbc_url], spark) == 0
    assert "LOANS: 2 rows" in capsys.readouterr().out


def test_runs_job_by_name(spark, small_dir, capsys):
    assert main(["job", "total_assets", small_dir], spark) == 0
    assert "|total_assets" in capsys.readouterr().out


def test_failures_print_actionable_errors(spark, warehouse, tmp_path, capsys):
    assert main(["report", warehouse.database, str(tmp_path / "out")], spark) == 1
    assert "Run the load first" in capsys.readouterr().err
    assert main(["load", str(tmp_path / "nowhere"), warehouse.database], spark) == 1
    assert "nowhere does not exist" in capsys.readouterr().err


def test_every_job_is_documented():
    catalog = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### `(\w+)`", catalog, re.MULTILINE) == list(get_all_jobs())
