"""Entry points for full and incremental runs of the lakehouse pipeline."""

import hashlib
import logging
from collections.abc import Callable
from functools import partial
from threading import Event
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from wardlake.functions.parsing import moment
from wardlake.operators.loads import label_of, format_load_name, utc_now
from wardlake.operators.shaping import union_all
from wardlake.plans import audit, bronze, gold, silver
from wardlake.plans.loading import DEFAULT_RUN_TIME
from wardlake.quality.deliveries import merge_source_conflicts
from wardlake.session import run_concurrently
from wardlake.sources.schemas import EXTRACTS, INPUT_TABLES
from wardlake.storage.files import Folder
from wardlake.storage.lake import RUNS, Lake

logger = logging.getLogger(__name__)

_EXTRACT_TABLES = tuple(f"bronze.{extract.table}" for extract in EXTRACTS)
_LOAD_LOG = "audit.load_logs"


class Step(NamedTuple):
    """A pipeline job with its target table and upstream dependencies."""

    table: str
    job: Callable[..., DataFrame]
    needs: tuple[str, ...] = ()


def lakehouse_full_run(
    spark: SparkSession,
    input_dir: str,
    lake: Lake | None = None,
    *,
    run_time: str = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Run all bronze, silver and gold jobs, and return row counts for the stored tables.

    ``run_time`` is the gold refresh timestamp and identifies the run. Restarting a run on the same input skips
    completed jobs; any newly arrived data is ingested. A failure blocks only downstream jobs, and all failures
    are raised together at the end.

    With ``strict``, nothing is written if a load contains conflicting rows for the same ID.
    """
    if strict:
        merge_source_conflicts(spark, input_dir, strict=True)
    return lakehouse_incremental_run(spark, input_dir, lake, run_time=run_time).drop(
        "refreshed_at"
    )


def lakehouse_incremental_run(
    spark: SparkSession,
    input_dir: str,
    lake: Lake | None = None,
    *,
    run_time: str | None = None,
) -> DataFrame:
    """Update a persistent lake with new loads, late-arriving hospital data and new files, as of now or ``run_time``.

    The result matches a full rebuild. Unchanged inputs are not reread, and history partitions with no changed keys
    are not rewritten. Gold is refreshed, and its ``refreshed_at`` is returned with the row counts.
    """
    lake, run_time = lake or Lake.scratch(spark), run_time or utc_now()
    lake.register_tables()
    checkpoint_dir = Folder(
        spark,
        f"{lake.root}/{RUNS}/{label_of(format_load_name(run_time))}-{_input_fingerprint(spark, input_dir)}",
    )
    completed_tables = set(checkpoint_dir.names())
    failures: list[Exception] = []
    bronze_steps, silver_steps, gold_steps = _build_layer_steps(run_time)
    done_events = {
        step.table: Event() for step in (*bronze_steps, *silver_steps, *gold_steps)
    }

    def run_step(step: Step) -> None:
        if not completed_tables.issuperset(step.needs):
            logger.warning("%s is left as it is: its input was not written", step.table)
        elif step.table not in completed_tables:
            step.job(spark, lake if step.needs else input_dir, lake)
            checkpoint_dir.create(step.table, "")
            completed_tables.add(step.table)
            logger.info("%s is up to date", step.table)

    def run_when_ready(step: Step) -> None:
        try:
            for table in step.needs:
                done_events[table].wait()
            run_step(step)
        except Exception as exc:
            exc.add_note(f"while writing {step.table}")
            failures.append(exc)
        finally:
            done_events[step.table].set()

    # Silver jobs wait only for their own inputs. Gold waits for all of silver so the star schema refreshes together.
    for steps in ([*bronze_steps, *silver_steps], gold_steps):
        run_concurrently(spark, run_when_ready, steps, threads=len(steps))
    if failures:
        raise ExceptionGroup(
            f"the run of {run_time} is incomplete; start it again to resume", failures
        )
    return union_all(
        _count_table_rows(lake, table)
        for table in done_events
        if table not in (*_EXTRACT_TABLES, _LOAD_LOG)
    )


def _input_fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Return a short hash that changes when an input table gains a file or one of its files grows."""
    names = [
        name
        for name in Folder(spark, input_dir).names()
        if name.removesuffix(".parquet") in INPUT_TABLES
    ]
    contents = [
        (name, Folder(spark, f"{input_dir}/{name}").contents()) for name in names
    ]
    return hashlib.sha256(repr(contents).encode()).hexdigest()[:12]


def _build_layer_steps(run_time: str) -> list[list[Step]]:
    """Return the steps for each layer, longest-running first."""

    def with_run_time(job: Callable) -> Callable:
        return partial(job, run_time=run_time)

    return [
        [
            Step("bronze.icd_codes", bronze.bronze_icd_codes),
            Step("bronze.claims", bronze.bronze_claims),
            Step("bronze.npi_extract", bronze.bronze_npi_extract),
            *[
                Step(
                    f"bronze.{extract.table}",
                    partial(bronze.copy_new_sets, extract=extract),
                )
                for extract in EXTRACTS[::-1]
            ],
            Step("bronze.cpt_codes", bronze.bronze_cpt_codes),
        ],
        [
            Step(
                "silver.transactions",
                silver.silver_transactions,
                ("bronze.emr_transactions",),
            ),
            Step(
                "silver.encounters",
                silver.silver_encounters,
                ("bronze.emr_encounters",),
            ),
            Step(
                "silver.patients",
                silver.silver_patients,
                ("bronze.emr_patients_a", "bronze.emr_patients_b"),
            ),
            Step(_LOAD_LOG, audit.audit_load_log, _EXTRACT_TABLES),
            Step(
                "silver.npi_extract", silver.silver_npi_extract, ("bronze.npi_extract",)
            ),
            Step("silver.icd_codes", silver.silver_icd_codes, ("bronze.icd_codes",)),
            Step(
                "silver.providers", silver.silver_providers, ("bronze.emr_providers",)
            ),
            Step(
                "silver.departments",
                silver.silver_departments,
                ("bronze.emr_departments",),
            ),
            Step(
                "silver.cpt_codes",
                with_run_time(silver.silver_cpt_codes),
                ("bronze.cpt_codes",),
            ),
        ],
        [
            Step(
                "gold.fact_transactions",
                with_run_time(gold.gold_fact_transactions),
                ("silver.transactions",),
            ),
            Step("gold.dim_patient", gold.gold_dim_patient, ("silver.patients",)),
            Step(
                "gold.dim_npi",
                with_run_time(gold.gold_dim_npi),
                ("silver.npi_extract",),
            ),
            Step(
                "gold.dim_icd", with_run_time(gold.gold_dim_icd), ("silver.icd_codes",)
            ),
            Step("gold.dim_provider", gold.gold_dim_provider, ("silver.providers",)),
            Step(
                "gold.dim_department", gold.gold_dim_department, ("silver.departments",)
            ),
            Step(
                "gold.dim_cpt_code",
                with_run_time(gold.gold_dim_cpt_code),
                ("silver.cpt_codes",),
            ),
        ],
    ]


def _count_table_rows(lake: Lake, table: str) -> DataFrame:
    df = lake.read(table)
    has_refreshed_at = table.startswith("gold.") and "refreshed_at" in df.columns

    def count_flagged(*names: str) -> Column:
        flag_columns = [name for name in names if name in df.columns]
        return count_if(flag_columns[0]) if flag_columns else lit(None).cast("bigint")

    return df.select(
        lit(table.replace(".", "_")).alias("job"),
        count("*").alias("row_count"),
        count_flagged("is_current", "is_current_flag").alias("current_rows"),
        count_flagged("is_quarantined").alias("quarantined_rows"),
        (F.max("refreshed_at") if has_refreshed_at else moment(None)).alias(
            "refreshed_at"
        ),
    )
