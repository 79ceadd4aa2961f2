"""Data quality checks for the history tables produced by the silver merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, when

from wardlake.functions.money import as_money, total
from wardlake.plans import conform
from wardlake.plans.star import read_silver
from wardlake.sources.extracts import read_entity
from wardlake.storage.lake import Source


def report_patient_key_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored versions per patient key, in descending order, to detect duplicates and churn."""
    versions_df = read_silver(spark, source, "patients")
    return _sort_by_count_desc(
        versions_df.groupBy("patient_key").agg(count("*").alias("version_count"))
    )


def report_encounter_patient_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored rows with a patient id per source encounter, in descending order, to detect fan-out."""
    versions_df = read_silver(spark, source, "encounters")
    counts_df = versions_df.groupBy("src_encounterid", "datasource").agg(
        count("patientid").alias("patient_count")
    )
    return _sort_by_count_desc(counts_df)


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile transaction row counts and amounts from bronze to gold.

    A row's ``fate`` is 'not_inserted', 'closed' by a later load, current but 'quarantined', or 'published'.
    """
    row_status = (
        when(~col("is_version"), "not_inserted")
        .when(col("closed_at").isNotNull(), "closed")
        .when(col("is_quarantined"), "quarantined")
        .otherwise("published")
    )
    return (
        _build_transaction_versions(spark, source)
        .groupBy("datasource", "load_ts", row_status.alias("fate"))
        .agg(
            count("*").alias("row_count"),
            total(as_money("amount")).alias("charged"),
            total(as_money("paidamount")).alias("paid"),
        )
    )


def silver_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find transactions whose history the merge has left in a potentially inconsistent state.

    A key is flagged if it has multiple current rows, if its current rows differ from its latest load because a
    value only changed to or from null (``missed_change``), or if a stale record reverted it (``fell_back``).
    """
    versions_df = _build_transaction_versions(spark, source).filter(
        col("transactionid").isNotNull()
    )
    is_closed = col("closed_at").isNotNull()
    distinct_rows_df = versions_df.groupBy(
        *versions_df.drop("load_ts", "is_version", "closed_at").columns
    ).agg(
        count_if(col("is_version") & ~is_closed).alias("current_rows"),
        bool_or(is_closed).alias("was_closed"),
        F.max("load_ts").alias("last_seen"),
    )

    is_current = col("current_rows") > 0
    last_seen = col("last_seen")
    modified_date = col("src_modifieddate")
    current_not_in_latest = F.min(when(is_current, last_seen)) < F.max(last_seen)
    latest_not_in_current = F.max(when(~is_current, last_seen)) == F.max(last_seen)
    is_reverted = F.max(when(col("was_closed"), modified_date)) > F.min(
        when(is_current, modified_date)
    )
    audit_df = distinct_rows_df.groupBy("transactionid").agg(
        F.sum("current_rows").alias("current_rows"),
        (current_not_in_latest | latest_not_in_current).alias("missed_change"),
        is_reverted.alias("fell_back"),
    )
    return audit_df.fillna(False).filter(
        (col("current_rows") > 1) | col("missed_change") | col("fell_back")
    )


def _sort_by_count_desc(counts_df: DataFrame) -> DataFrame:
    """Sort by the last column, descending. Most counts are equal, so the keys break ties to avoid partition skew."""
    *key_columns, count_column = counts_df.columns
    return counts_df.orderBy(desc(count_column), *key_columns)


def _build_transaction_versions(spark: SparkSession, source: Source) -> DataFrame:
    history = conform.TRANSACTION_HISTORY
    return history.trace(
        conform.conform_transactions(read_entity(spark, source, "transactions")),
        history.key,
    )
