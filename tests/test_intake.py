"""Tests for JDBC extraction, using Spark's embedded in-process Derby as mock hospital databases."""

import json
from datetime import date
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from tests.rows import Q1, Q2, Q3
from wardlake.cli import main
from wardlake.plans.intake import extract_to_landing
from wardlake.plans.silver import silver_transactions
from wardlake.sources.databases import JdbcDatabase
from wardlake.sources.inputs import read_input
from wardlake.sources.schemas import (
    EXTRACTS,
    HOSPITALS,
    PATIENTS_B,
    PROVIDERS,
    TRANSACTIONS,
    ColumnKind,
    to_ddl,
)

TYPES = {
    ColumnKind.DATE: "date",
    ColumnKind.AMOUNT: "double",
    ColumnKind.INTEGER: "bigint",
}


def insert(database, extract, *rows):
    schema = to_ddl(
        {
            name.upper(): TYPES.get(kind, "string")
            for name, kind in extract.columns.items()
        }
    )
    df = database.spark.createDataFrame(
        [[row.get(name) for name in extract.columns] for row in rows], schema
    )
    df.limit(len(rows)).write.jdbc(database.url, f"dbo.{extract.entity}", mode="append")


@pytest.fixture
def databases(spark):
    dbs = {
        name: JdbcDatabase(spark, f"jdbc:derby:memory:{uuid4().hex};create=true")
        for name in HOSPITALS
    }
    for extract in EXTRACTS:
        for name in extract.hospitals:
            insert(dbs[name], extract)
    return dbs


def test_first_extract_is_full_and_later_extracts_are_incremental(
    spark, databases, tmp_path
):
    def run_extract(load_ts, **options):
        readers = {name: database.read for name, database in databases.items()}
        report_df = extract_to_landing(
            spark, readers, str(tmp_path), str(load_ts), **options
        )
        return report_df.select("tablename", "load_type", "watermark", "rows_extracted")

    def make_row(transaction_id, modified_date, amount):
        return {
            "transactionid": transaction_id,
            "modifieddate": modified_date,
            "amount": amount,
        }

    insert(databases["hosb"], PROVIDERS, {"providerid": "H2-PR1", "npi": 9_876_543_210})
    insert(
        databases["hosa"], TRANSACTIONS, make_row("old", date(2024, 1, 5), 12_500_000.5)
    )
    assert_same_rows(
        run_extract(Q1),
        [("providers", "full", None, 1), ("transactions", "full", None, 1)],
    )

    new_rows = [
        make_row("same day", Q1.date(), 1.0),
        make_row("new", date(2024, 5, 1), 0.1 + 0.2),
        make_row("undated", None, None),
    ]
    insert(databases["hosa"], TRANSACTIONS, *new_rows)
    assert_same_rows(
        run_extract(Q2),
        [("providers", "full", None, 1), ("transactions", "incremental", Q1, 3)],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run_extract(Q2)
    assert_same_rows(
        run_extract(Q3, full=True),
        [("providers", "full", None, 1), ("transactions", "full", None, 4)],
    )

    versions_df = silver_transactions(spark, str(tmp_path)).select(
        "src_transactionid", "amount", "audit_insertdate"
    )
    expected = [
        ("old", 12_500_000.5, Q1),
        ("same day", 1.0, Q2),
        ("new", 0.3, Q2),
        ("undated", None, Q2),
    ]
    assert_same_rows(versions_df, expected)


def test_jdbc_read_is_range_partitioned_with_filter_pushdown(databases):
    insert(
        databases["hosa"],
        TRANSACTIONS,
        *[{"modifieddate": date(2024, month, 1)} for month in range(1, 13)],
    )
    with patch.object(
        DataFrameReader, "options", autospec=True, side_effect=DataFrameReader.options
    ) as options_spy:
        df = databases["hosa"].read(TRANSACTIONS, since=date(2024, 7, 1))
    assert (
        options_spy.call_args_list[0]
        .kwargs["query"]
        .startswith("SELECT MIN(ModifiedDate)")
    )
    assert df.count() == df.select(spark_partition_id()).distinct().count() == 6


def test_cli_extracts_from_databases_in_config_file(spark, databases, tmp_path):
    insert(
        databases["hosb"],
        PATIENTS_B,
        {"id": "P1", "f_name": 'Ada, "A"', "dob": date(1980, 5, 17)},
    )
    config_path = tmp_path / "databases.json"
    config_path.write_text(
        json.dumps(
            {name: {"url": database.url} for name, database in databases.items()}
        )
    )
    main(
        [
            "extract",
            "--databases",
            str(config_path),
            "--landing",
            f"{tmp_path}/landing",
            "--run-time",
            str(Q1),
        ]
    )
    landing_df = read_input(spark, f"{tmp_path}/landing", "emr_patients_b")
    assert_same_rows(
        landing_df.select("id", "f_name", "dob", "load_ts"),
        [("P1", 'Ada, "A"', "1980-05-17", Q1)],
    )
