"""Test the command-line interface."""

from datetime import date

import pytest

from careloom import cli
from careloom.jobs import JOBS
from careloom.reports import csat_attributes
from careloom.sinks import Layout, Table


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_list_prints_all_jobs(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.startswith(" ")] == list(JOBS)


def test_report_respects_date_range(spark, awkward_dir, tmp_path):
    date_args = ["--first-day", "2024-07-08", "--last-day", "2024-07-08"]
    cli.main(
        ["csat_attributes", awkward_dir, "--output-dir", str(tmp_path), *date_args]
    )
    assert Table(spark, tmp_path, csat_attributes.LAYOUT).dates() == [date(2024, 7, 8)]


def test_analysis_writes_table_named_after_job(spark, awkward_dir, tmp_path):
    cli.main(
        ["worst_partners", awkward_dir, "--output-dir", str(tmp_path), "--top", "2"]
    )
    output_df = Table(spark, tmp_path, Layout("worst_partners")).read()
    assert {row.position for row in output_df.collect()} == {1, 2}


def test_prints_rows_when_output_dir_is_omitted(awkward_dir, capsys):
    cli.main(["join_fanout_audit", awkward_dir])
    assert "order_partner" in capsys.readouterr().out


def test_rejects_invalid_option_value(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["session_level", awkward_dir, "--first-day", "yesterday"])
    assert "--first-day" in capsys.readouterr().err
