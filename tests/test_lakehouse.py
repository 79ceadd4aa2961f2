"""End-to-end pipeline tests covering failure, resume, rerun and incremental loads."""

import pytest

from tests.comparing import assert_matches_sql
from tests.rows import Q1, Q2, Q3, Q4, InputFolder
from tests.stopping import stopped_before_publishing
from wardlake import Lake
from wardlake.jobs import JOBS
from wardlake.plans.lakehouse import lakehouse_full_run
from wardlake.sources.schemas import INPUT_TABLES


class LakehouseScenario:
    """A lake after four pipeline runs (failed, resumed, repeated, incremental), with table versions between runs."""

    def __init__(self, spark, tables, inputs):
        self.lake = Lake.scratch(spark)
        inputs.deliver(tables, INPUT_TABLES, [Q1, Q2])
        with stopped_before_publishing("silver.patients"):
            lakehouse_full_run(spark, inputs.path, self.lake, run_time="2025-01-01")
        self.stopped = self._versions()
        lakehouse_full_run(spark, inputs.path, self.lake, run_time="2025-01-01")
        self.resumed = self._versions()
        lakehouse_full_run(
            spark, inputs.path, self.lake, run_time="2025-01-01 00:00:00"
        )
        self.repeated = self._versions()
        self.earlier_bronze = {
            table.name: table.parts
            for table in self.lake.tables()
            if "bronze" in table.name
        }
        inputs.deliver(tables, INPUT_TABLES, [Q3, Q4])
        self.counts = lakehouse_full_run(
            spark, inputs.path, self.lake, run_time="2025-01-01"
        )

    def _versions(self):
        return {table.name: table.version for table in self.lake.tables()}


@pytest.fixture(scope="module")
def story(spark, tables, tmp_path_factory):
    return LakehouseScenario(
        spark, tables, InputFolder(tmp_path_factory.mktemp("input"))
    )


def test_failure_blocks_only_downstream_jobs(story):
    assert story.resumed.keys() - story.stopped.keys() == {
        "silver.patients",
        "gold.dim_patient",
    }


def test_resume_skips_completed_jobs(story):
    assert story.stopped.items() < story.resumed.items()


def test_rerun_of_completed_run_is_idempotent(story):
    assert story.repeated == story.resumed


def test_new_loads_are_ingested_even_when_run_time_is_reused(story, tables):
    assert_matches_sql(story.counts, "lakehouse_full_run", tables)


@pytest.mark.parametrize(
    "name",
    [
        "bronze.claims",
        "bronze.icd_codes",
        "bronze.npi_extract",
        "bronze.emr_transactions",
    ],
)
def test_incremental_run_does_not_reparse_earlier_loads(story, name):
    assert (
        story.earlier_bronze[name]
        and story.earlier_bronze[name].items() < story.lake.table(name).parts.items()
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit.load_logs",
        "gold.fact_transactions",
        "gold.dim_patient",
        "silver.encounters",
    ],
)
def test_catalog_tables_match_reference_sql(spark, story, tables, name):
    job_name = name.replace(".", "_").replace("logs", "log")
    assert_matches_sql(spark.table(story.lake.catalog_prefix + name), job_name, tables)


@pytest.mark.parametrize(
    "name",
    [
        "star_wide_transactions",
        "claims_ledger_reconciliation",
        "patients_as_of",
        "revenue_restatements",
    ],
)
def test_reports_give_same_results_from_lake_and_raw_input(spark, story, tables, name):
    assert_matches_sql(JOBS[name](spark, story.lake), name, tables)
