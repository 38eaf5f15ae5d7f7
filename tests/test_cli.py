"""Tests for the command-line interface."""

import pytest

from hearthmark import cli
from tests.samples import make_worklist_line
from tests.support import parse_utc, to_sorted_rows


def test_cli_options_match_job_parameters():
    parser = cli.build_parser()
    options = parser.parse_args(
        [
            "collect_sold_listings",
            "in",
            "--run-time",
            "2022-01-02",
            "--no-override-budget",
        ]
    )
    assert (options.data_dir, options.run_time, options.override_budget) == (
        "in",
        parse_utc("2022-01-02"),
        False,
    )
    assert parser.parse_args(["neighbour_regression", "in", "--k", "9"]).k == 9
    with pytest.raises(SystemExit):
        parser.parse_args(["user_activity", "in", "--k", "9"])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert len(cli.find_jobs()) > 80 and all(
        name in help_text for name in cli.find_jobs()
    )


def test_main_runs_job_and_writes_result(spark, tables, out_dir):
    tables.add(
        "city_log",
        [
            make_worklist_line(1, "Elm", "2021-01-01"),
            make_worklist_line(2, "Ash", "2021-06-01"),
        ],
    )
    cli.main(
        [
            "stale_cities",
            tables.path,
            "--run-time",
            "2022-02-01T00:00:00",
            "--result-dir",
            out_dir,
        ]
    )
    assert to_sorted_rows(spark.read.parquet(out_dir).select("line_no", "api")) == [
        (1, "sale"),
        (1, "sold"),
    ]
