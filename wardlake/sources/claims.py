"""Read claim status records and aggregate them into one row per claim."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_or, col, lit, lower, when

from wardlake.functions.parsing import parse_amount, parse_date
from wardlake.sources.drops import read_claim_drop
from wardlake.sources.inputs import read_input
from wardlake.storage.lake import Lake, Source

# Claim statuses in lifecycle order.
FINAL_STATUSES = ("paid", "denied")
STATUSES = ("submitted", "pended", *FINAL_STATUSES)

_TEXT_COLUMNS = (
    "Original_Claim_ID",
    "Encounter_ID",
    "Patient_ID",
    "Payor_ID",
    "Procedure_Code",
    "Denial_Reason",
)
_DATE_COLUMNS = ("Service_Date", "Claim_Date")
_AMOUNT_COLUMNS = ("Claim_Amount", "Paid_Amount")


def status_rank(status: Column) -> Column:
    """Return the 1-based position of a lowercase status in ``STATUSES``, 0 if unknown, or null for a null status."""
    return array_position(lit(list(STATUSES)), status)


def read_claim_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read all claim status records as raw strings, with their ``file_path``, ``load_ts`` and ``datasource``."""
    if isinstance(source, Lake):
        return source.read("bronze.claims")
    return read_claim_drop(read_input(spark, source, "claim_lines")).records


def read_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per ``datasource`` and ``claim_id``, taking the maximum valid value of each attribute.

    The ``outcome`` is 'denied' if any record is denied, else 'paid' if any is paid, else 'open'.
    ``decided_on`` is the earliest status date with that outcome. Records without a claim id, or whose
    file path does not identify a hospital, are dropped.
    """

    def min_status_date(condition: Column) -> Column:
        return F.min(when(condition, parse_date("Status_Date")))

    is_denied, is_paid = (
        lower("Claim_Status") == status for status in ("denied", "paid")
    )
    records_df = read_claim_records(spark, source)
    claims_df = records_df.groupBy(col("Claim_ID").alias("claim_id"), "datasource").agg(
        *[F.max(name).alias(name.lower()) for name in _TEXT_COLUMNS],
        *[F.max(parse_date(name)).alias(name.lower()) for name in _DATE_COLUMNS],
        *[F.max(parse_amount(name)).alias(name.lower()) for name in _AMOUNT_COLUMNS],
        when(bool_or(is_denied), "denied")
        .when(bool_or(is_paid), "paid")
        .otherwise("open")
        .alias("outcome"),
        when(bool_or(is_denied), min_status_date(is_denied))
        .otherwise(min_status_date(is_paid))
        .alias("decided_on"),
    )
    return claims_df.dropna(subset=["claim_id", "datasource"])
