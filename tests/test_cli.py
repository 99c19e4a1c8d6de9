"""Tests for the command-line interface."""

import json

import pytest

from tallyforge.cli import main
from tests.support.tables import read_exported_text, write_tree


def test_exposes_query_parameters_as_options(odd, tmp_path):
    main(
        [
            "daily_usage",
            odd.path,
            "--last-day",
            "2026-03-20",
            "--days",
            "2",
            "--export",
            str(tmp_path / "days.json"),
        ]
    )
    usage_dates = {
        json.loads(line)["usage_date"]
        for line in read_exported_text(tmp_path / "days.json").splitlines()
    }
    assert usage_dates == {"2026-03-19", "2026-03-20"}


def test_prints_results_by_default(odd, capsys):
    main(["stuck_runs", odd.path, "--now", "2030-01-01T00:00:00", "--show", "1"])
    assert "overdue_seconds" in capsys.readouterr().out


def test_reads_price_list_from_file(odd, tmp_path):
    write_tree(
        tmp_path, {"prices.json": '[{"names": ["other"], "input": 0, "output": 0}]'}
    )
    main(
        [
            "run_costs",
            odd.path,
            "--price-list",
            str(tmp_path / "prices.json"),
            "--export",
            str(tmp_path / "costs.json"),
        ]
    )
    assert {
        json.loads(line)["cost"]
        for line in read_exported_text(tmp_path / "costs.json").splitlines()
    } == {0, None}


def test_sql_command_queries_local_files(spark, tmp_path):
    write_tree(tmp_path, {"sales.csv": "amount\n1\n2\n"})
    main(
        [
            "sql",
            "SELECT sum(amount) AS total FROM sales",
            str(tmp_path / "sales.csv"),
            "--export",
            str(tmp_path / "sum.md"),
        ]
    )
    assert read_exported_text(tmp_path / "sum.md") == "| total |\n| --- |\n| 3 |\n"


@pytest.mark.parametrize(
    ("command", "shown"),
    [([], "enterprise_industry_rank"), (["daily_usage"], "default: 14")],
)
def test_help_lists_queries_and_defaults(capsys, command, shown):
    with pytest.raises(SystemExit):
        main([*command, "--help"])
    assert shown in capsys.readouterr().out
