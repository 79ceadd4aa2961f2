"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tests.comparing import assert_same_rows
from tests.rows import charge
from wardlake.cli import main
from wardlake.jobs import JOBS


def test_list_shows_all_jobs_and_help_shows_job_options(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    with pytest.raises(SystemExit):
        main(["run", "receivables_aging", "--help"])
    assert "--report-date" in capsys.readouterr().out


def test_report_accepts_options_and_writes_output(spark, inputs, tmp_path):
    inputs.add("emr_transactions", [charge("T1", servicedate="2024-01-10")])
    output_path = f"{tmp_path}/aging"
    main(
        [
            "run",
            "receivables_aging",
            "--input",
            inputs.path,
            "--report-date",
            "2024-02-20",
            "--output",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path).select("age_band", "open_balance"),
        [("31-60", 100.0)],
    )


def test_downstream_job_reads_upstream_table_from_lake(spark, inputs, tmp_path, capsys):
    lake_path = f"{tmp_path}/lake"
    main(
        [
            "run",
            "silver_transactions",
            "--input",
            inputs.add("emr_transactions", [charge("T1")]),
            "--lake",
            lake_path,
        ]
    )
    main(
        [
            "run",
            "gold_fact_transactions",
            "--lake",
            lake_path,
            "--run-time",
            "2024-04-01",
        ]
    )
    assert_same_rows(
        spark.sql("SELECT refreshed_at FROM gold.fact_transactions"),
        [(datetime(2024, 4, 1),)],
    )
    assert "T1-hos-a" in capsys.readouterr().out

    main(["tables", "--lake", lake_path])
    table_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert table_names == ["gold.fact_transactions", "silver.transactions"]


@pytest.mark.parametrize(
    "arguments",
    [
        ["receivables_aging"],
        ["receivables_aging", "--input", "here", "--lake", "there"],
        ["bronze_claims", "--input", "here"],
        ["encounters_load_rollback", "--lake", "there"],
    ],
)
def test_run_rejects_missing_or_ambiguous_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])
