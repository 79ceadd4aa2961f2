"""Conform each silver table to the common data model: global keys, types, quarantine rules and SCD2 settings.

These are pure transformations of source rows. Invalid rows are flagged with ``is_quarantined`` and retained;
the gold layer filters them out.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from wardlake.functions.keys import datasource, global_key
from wardlake.functions.logic import any_of
from wardlake.functions.parsing import moment, parse_integer
from wardlake.operators.history import History, trace_changes
from wardlake.operators.loads import filter_latest_load_per_hospital
from wardlake.operators.upserts import upsert_retiring
from wardlake.sources.drops import CPT_COLUMNS
from wardlake.sources.extracts import parse_typed_columns
from wardlake.sources.registries import NPI_COLUMNS
from wardlake.sources.schemas import (
    ENCOUNTERS,
    PATIENTS_A,
    PROVIDERS,
    TRANSACTIONS,
    Extract,
)

# Required columns per entity. A row is quarantined if any of them is null.
REQUIRED_COLUMNS = {
    "departments": ("deptid", "name"),
    "providers": ("providerid", "deptid"),
    "patients": ("patientid", "dob", "firstname"),
    "encounters": ("encounterid", "patientid"),
    "transactions": ("transactionid", "encounterid", "patientid", "visitdate"),
    "cpt_codes": ("cpt_codes", "procedure_code_descriptions"),
}

PATIENT_HISTORY = History(
    "patient_key",
    "inserted_date",
    "modified_date",
    trace=partial(trace_changes, raw_key="src_patientid"),
)
ENCOUNTER_HISTORY = History(
    "encounterid", trace=partial(trace_changes, raw_key="src_encounterid")
)
TRANSACTION_HISTORY = History(
    "transactionid", trace=partial(trace_changes, raw_key="src_transactionid")
)
NPI_HISTORY = History(
    "npi_id", "inserted_date", "updated_date", "is_current_flag", stamp_type="date"
)


def failed_checks(entity: str) -> dict[str, Column]:
    """Map each required column to its failure condition on typed rows. A first name of 'null' counts as missing."""
    checks = {name: col(name).isNull() for name in REQUIRED_COLUMNS[entity]}
    if "firstname" in checks:
        checks["firstname"] |= lower("firstname") == "null"
    return checks


def is_quarantined(entity: str) -> Column:
    """Return a non-null flag that is true when a typed row fails any check."""
    return any_of(failed_checks(entity).values()).alias("is_quarantined")


def conform_departments(extract: DataFrame) -> DataFrame:
    """Return the departments from each hospital's latest load. Duplicate rows are retained."""
    latest_df = filter_latest_load_per_hospital(extract).withColumn(
        "datasource", datasource()
    )
    return latest_df.select(
        global_key("deptid").alias("dept_id"),
        col("deptid").alias("src_dept_id"),
        "name",
        "datasource",
        is_quarantined("departments"),
    )


def conform_providers(extract: DataFrame) -> DataFrame:
    """Return the deduplicated providers from each hospital's latest load. NPIs require 64-bit integers."""
    latest_df = filter_latest_load_per_hospital(extract).withColumn(
        "npi", parse_integer("npi")
    )
    return latest_df.select(
        *PROVIDERS.columns,
        datasource().alias("datasource"),
        is_quarantined("providers"),
    ).distinct()


def conform_patients(extract: DataFrame) -> DataFrame:
    """Prepare records for ``PATIENT_HISTORY`` from both hospitals' rows, given with the common column names."""
    patients_df = _conform_records(
        extract, PATIENTS_A, PATIENT_HISTORY, source_stamps=["modifieddate"]
    )
    return patients_df.withColumn(
        "src_modifieddate", col("src_modifieddate").cast("timestamp_ntz")
    )


def conform_encounters(extract: DataFrame) -> DataFrame:
    """Prepare records for ``ENCOUNTER_HISTORY``."""
    return _conform_records(
        extract,
        ENCOUNTERS,
        ENCOUNTER_HISTORY,
        source_stamps=["inserteddate", "modifieddate"],
    )


def conform_transactions(extract: DataFrame) -> DataFrame:
    """Prepare records for ``TRANSACTION_HISTORY``."""
    return _conform_records(
        extract,
        TRANSACTIONS,
        TRANSACTION_HISTORY,
        source_stamps=["insertdate", "modifieddate"],
    )


def conform_npi_entries(bronze_df: DataFrame) -> DataFrame:
    """Prepare records for ``NPI_HISTORY``, treating all rows refreshed on the same day as one load."""
    return bronze_df.select(
        *NPI_COLUMNS, col("refreshed_at").cast("timestamp_ntz").alias("load_ts")
    )


def cpt_codes(bronze_df: DataFrame, run_time: str) -> DataFrame:
    """Return all CPT codes as current at ``run_time``, since the source is a full snapshot with no history."""
    return bronze_df.select(
        *CPT_COLUMNS,
        is_quarantined("cpt_codes"),
        moment(run_time).alias("audit_insertdate"),
        moment(run_time).alias("audit_modifieddate"),
        lit(True).alias("is_current"),
    )


def icd_codes(bronze_df: DataFrame, existing_df: DataFrame | None = None) -> DataFrame:
    """Upsert the crawled ICD codes: insert new codes and expire those whose description changed."""
    return upsert_retiring(
        existing_df,
        bronze_df.drop("load_ts"),
        key="icd_code",
        value="code_description",
        updated="updated_date",
        current="is_current_flag",
    )


def _conform_records(
    df: DataFrame, extract: Extract, history: History, source_stamps: list[str]
) -> DataFrame:
    """Parse types, add the global key and quarantine flag, and prefix the source ID and timestamps with ``src_``."""
    prefixed_names = {extract.key, *source_stamps}
    columns = [
        col(name).alias(f"src_{name}") if name in prefixed_names else name
        for name in extract.columns
    ]
    typed_df = parse_typed_columns(df, extract, amount_type="double").withColumn(
        "datasource", datasource()
    )
    key = global_key(extract.key).alias(history.key)
    return typed_df.select(
        key, *columns, "datasource", is_quarantined(extract.entity), "load_ts"
    )
