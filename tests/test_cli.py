"""Tests for the command-line interface."""

from datetime import date

import pytest

from metricwatch import cli
from tests.support import column


def test_job_runs_with_settings_from_flags(spark, awkward_dir, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "score_histogram",
            awkward_dir,
            "--model-name",
            "lite",
            "--bins",
            "3",
            "--save",
            output_path,
        ]
    )
    assert sorted(column(spark.read.parquet(output_path), "bin_no")) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    assert "actual_class" in capsys.readouterr().out


def test_options_without_a_default_are_required():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["promote_version", "data", "--registry", "somewhere"]
        )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)
