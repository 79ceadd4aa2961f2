"""Star schema: transformations from silver to gold tables, and the readers that reports use."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.functions.keys import global_key, provider_key
from wardlake.functions.parsing import moment
from wardlake.plans import conform
from wardlake.plans.loading import DEFAULT_RUN_TIME
from wardlake.session import run_concurrently
from wardlake.sources.drops import CPT_COLUMNS, read_cpt_drop
from wardlake.sources.extracts import read_entity
from wardlake.sources.inputs import read_input
from wardlake.sources.registries import NPI_COLUMNS, read_icd_crawl, read_npi_entries
from wardlake.storage.lake import Lake, Source

PATIENT_COLUMNS = (
    "patient_key",
    "src_patientid",
    "firstname",
    "lastname",
    "middlename",
    "ssn",
    "phonenumber",
    "gender",
    "dob",
    "address",
    "datasource",
)
# Maps each fact table foreign key to the dimension table and column it references.
FOREIGN_KEYS = {
    "fk_patientid": ("dim_patient", "patient_key"),
    "fk_providerid": ("dim_provider", "providerid"),
    "fk_deptid": ("dim_department", "dept_id"),
    "procedurecode": ("dim_cpt_code", "cpt_codes"),
    "icdcode": ("dim_icd", "icd_code"),
}


def dim_patient(silver: DataFrame) -> DataFrame:
    """Return the current, non-quarantined patient rows."""
    return (
        _exclude_quarantined(silver, "patient_key")
        .filter("is_current")
        .select(*PATIENT_COLUMNS)
    )


def dim_provider(silver: DataFrame) -> DataFrame:
    """Return the non-quarantined provider rows with their department's global key."""
    department_key = global_key("deptid").alias("deptid")
    return _exclude_quarantined(silver).select(
        "providerid", "firstname", "lastname", department_key, "npi", "datasource"
    )


def dim_department(silver: DataFrame) -> DataFrame:
    """Return the distinct, non-quarantined department rows."""
    return _exclude_quarantined(silver).drop("is_quarantined").distinct()


def dim_cpt_code(silver: DataFrame) -> DataFrame:
    """Return the current procedure codes that have both a code and a description."""
    return _exclude_quarantined(silver).filter("is_current").select(*CPT_COLUMNS)


def dim_icd(silver: DataFrame) -> DataFrame:
    """Return the distinct diagnosis codes that have not been expired by a description change."""
    return (
        silver.filter("is_current_flag")
        .select("icd_code", "icd_code_type", "code_description")
        .distinct()
    )


def dim_npi(silver: DataFrame) -> DataFrame:
    """Return the current NPI registry entries."""
    return silver.filter("is_current_flag").select(*NPI_COLUMNS)


def fact_transactions(silver: DataFrame) -> DataFrame:
    """Return the current, non-quarantined charge lines with their foreign keys."""
    return build_fact_rows(silver.filter("is_current"))


def build_fact_rows(versions_df: DataFrame) -> DataFrame:
    """Project non-quarantined transaction versions onto the fact table schema, whether current or not."""
    return _exclude_quarantined(versions_df, "transactionid").select(
        "transactionid",
        "src_transactionid",
        "encounterid",
        global_key("patientid").alias("fk_patientid"),
        provider_key("providerid").alias("fk_providerid"),
        global_key("deptid").alias("fk_deptid"),
        "icdcode",
        "procedurecode",
        "visittype",
        "servicedate",
        "paiddate",
        "amount",
        "paidamount",
        "amounttype",
        "claimid",
        "datasource",
    )


def with_refreshed_at(df: DataFrame, run_time: str) -> DataFrame:
    """Add a ``refreshed_at`` column with the timestamp of the publishing run."""
    return df.withColumn("refreshed_at", moment(run_time))


# Maps each gold table to its upstream silver table and transformation.
GOLD_TABLES = {
    "dim_patient": ("patients", dim_patient),
    "dim_provider": ("providers", dim_provider),
    "dim_department": ("departments", dim_department),
    "dim_cpt_code": ("cpt_codes", dim_cpt_code),
    "dim_icd": ("icd_codes", dim_icd),
    "dim_npi": ("npi_extract", dim_npi),
    "fact_transactions": ("transactions", fact_transactions),
}


def read_star_schema(
    spark: SparkSession, source: Source, foreign_keys: Iterable[str] = FOREIGN_KEYS
) -> dict[str, DataFrame]:
    """Read the fact table and the dimensions referenced by ``foreign_keys``, keyed by table name."""
    table_names = [
        "fact_transactions",
        *(FOREIGN_KEYS[column][0] for column in foreign_keys),
    ]
    return dict(
        zip(
            table_names,
            run_concurrently(
                spark, lambda name: read_gold(spark, source, name), table_names
            ),
        )
    )


def get_dimension_keys(
    star_tables: dict[str, DataFrame], foreign_key: str
) -> DataFrame:
    """Return the non-null key of each row in the referenced dimension, as ``fk_column`` and ``fk_value``."""
    dimension, key = FOREIGN_KEYS[foreign_key]
    return (
        star_tables[dimension]
        .select(lit(foreign_key).alias("fk_column"), col(key).alias("fk_value"))
        .dropna()
    )


def read_gold(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a published gold table from a lake, or derive it from raw input without persisting it."""
    if isinstance(source, Lake):
        return source.read(f"gold.{name}").drop("refreshed_at")
    silver_name, transform = GOLD_TABLES[name]
    return transform(read_silver(spark, source, silver_name))


def read_silver(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a published silver table from a lake, or derive it from raw input without persisting it."""
    if isinstance(source, Lake):
        return source.read(f"silver.{name}")
    match name:
        case "departments":
            return conform.conform_departments(read_entity(spark, source, name))
        case "providers":
            return conform.conform_providers(read_entity(spark, source, name))
        case "patients":
            return conform.PATIENT_HISTORY.build(
                conform.conform_patients(read_entity(spark, source, name))
            )
        case "encounters":
            return conform.ENCOUNTER_HISTORY.build(
                conform.conform_encounters(read_entity(spark, source, name))
            )
        case "transactions":
            return conform.TRANSACTION_HISTORY.build(
                conform.conform_transactions(read_entity(spark, source, name))
            )
        case "npi_extract":
            return conform.NPI_HISTORY.build(
                conform.conform_npi_entries(read_npi_entries(spark, source))
            )
        case "icd_codes":
            return conform.icd_codes(read_icd_crawl(spark, source).codes)
        case "cpt_codes":
            return conform.cpt_codes(
                read_cpt_drop(read_input(spark, source, "cpt_lines")).records,
                DEFAULT_RUN_TIME,
            )
    raise LookupError(f"there is no silver table {name!r}")


def _exclude_quarantined(silver: DataFrame, key: str | None = None) -> DataFrame:
    """Drop quarantined rows. The not-null filter on ``key`` is redundant, but avoids a scan for null-key rows."""
    valid_df = silver.filter(~col("is_quarantined"))
    return valid_df.filter(col(key).isNotNull()) if key else valid_df
