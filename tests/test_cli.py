"""End-to-end CLI tests, from warehouse generation to reporting."""

import pytest

from reelmart.catalog import JOBS
from reelmart.cli import main
from tests.tables import read_stored_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return capsys.readouterr().out

    return run_command


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(job.__name__.replace("_", "-") in help_words for job in JOBS)


def test_missing_source_exits_with_one_line_error(run, source):
    with pytest.raises(SystemExit, match="reelmart: .*does not exist"):
        run(f"peak-weeks --source {source}")


def test_generate_export_reload_and_report(run, tmp_path):
    generated_dir, reloaded_dir, export_dir, reports_dir = (
        tmp_path / name for name in ("a", "b", "files", "reports")
    )
    size_args = (
        "--rows 500 --customers 20 --showings 30 --start 2030-01-01 --end 2030-03-31"
    )
    assert "|500 " in run(f"generate-warehouse --target {generated_dir} {size_args}")

    run(f"export-fact-files --source {generated_dir} --target {export_dir}")
    facts_path = export_dir / "fact_ticket_sales.tsv"
    run(
        f"build-warehouse --source {generated_dir} --fact-files {facts_path} --target {reloaded_dir}"
    )
    read_args = (
        "fact_ticket_sales",
        "ticket_id",
        "date_key",
        "showing_key",
        "ticket_price",
    )
    assert read_stored_rows(reloaded_dir, *read_args) == read_stored_rows(
        generated_dir, *read_args
    )

    assert "max_ma_2wk" in run(
        f"city-peak-average --source {reloaded_dir} --years 2030 2030 --weeks 2"
    )
    (tmp_path / "days.sql").write_text("SELECT count(*) AS days FROM dw.dim_date;\n")
    output_args = f"--target {reports_dir} --csv {reports_dir}"
    run(f"run-sql-reports --source {reloaded_dir} --reports {tmp_path} {output_args}")
    assert [part.read_text() for part in reports_dir.glob("days.csv/part-*")] == [
        "days\n90\n"
    ]
    assert (reports_dir / "run_sql_reports.csv").is_dir()
