"""Tests for the command-line interface."""

import pytest

from tallyfold.cli import get_all_jobs, main
from tests.support import read_output_rows


def test_lists_and_describes_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    main(["describe", "dip_by_coin_day"])
    assert "threshold = 10" in capsys.readouterr().out


def test_run_applies_settings_and_writes_report(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "parcel_lookup",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--set",
            "parcel_id=A",
        ]
    )
    assert sorted(
        row["unique_id"] for row in read_output_rows(spark, tmp_path, "result")
    ) == [1, 3, 4]


def test_run_writes_job_output_tables(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "price_alert_flow",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--set",
            "coins=['Z']",
        ]
    )
    assert [
        row["outcome"] for row in read_output_rows(spark, tmp_path, "outcomes")
    ] == ["calm"]


def test_run_rejects_unknown_setting(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "parcel_lookup", "--data", awkward_dir, "--set", "colour=red"])
    assert "no setting colour" in capsys.readouterr().err
