"""Accounts receivable reports: balances, aging and collection speed. All use the latest version of each charge."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from wardlake.functions.money import exact_sum, safe_divide, total
from wardlake.functions.parsing import day
from wardlake.operators.running import with_running_total
from wardlake.sources.extracts import read_charges
from wardlake.storage.lake import Source

# Inclusive upper bound in days for each aging bucket, except the last, which is open-ended.
AGING_BUCKETS = {30: "0-30", 60: "31-60", 90: "61-90", 120: "91-120"}
_TRAILING_DAYS = 90
_BILLING_COLUMNS = ("servicedate", "paiddate", "amount", "paidamount")


def receivables_aging(
    spark: SparkSession, source: Source, *, report_date: str = "2024-12-31"
) -> DataFrame:
    """Bucket open balances by age per hospital and payor, with each bucket's share of the payor's total.

    Older balances are less likely to be collected. Age is measured from the service date.
    """
    charges = read_charges(
        spark, source, "payorid", "servicedate", "amount", "paidamount"
    )
    balances = charges.withColumn("balance", col("amount") - zeroifnull("paidamount"))
    age_days = datediff(day(report_date), "servicedate")
    bucket = when(age_days.isNull(), "undated")
    for max_age, label in AGING_BUCKETS.items():
        bucket = bucket.when(age_days <= max_age, label)

    bucket_totals = (
        balances.filter(col("balance") > 0)
        .groupBy("hospital", "payorid", bucket.otherwise("121+").alias("age_band"))
        .agg(count("*").alias("open_charges"), F.sum("balance").alias("open_balance"))
    )
    balance = col("open_balance")
    payor_total = F.sum("open_balance").over(Window.partitionBy("hospital", "payorid"))
    return bucket_totals.withColumns(
        {
            "open_balance": balance.cast("double"),
            "balance_share": safe_divide(balance, payor_total),
        }
    )


def credit_balances(
    spark: SparkSession, source: Source, *, report_date: str = "2024-12-31"
) -> DataFrame:
    """List accounts, by patient and payor, whose payments exceed an individual charge or their net charges.

    The aging report only covers amounts owed to the hospital. An overpayment is first offset against open
    balances on the same account, including adjustments; the remaining payments are ``refundable``. ``days_held``
    is measured from the oldest overpayment, or from the account's last entry if an adjustment created the credit.

    Charges and payments dated after ``report_date`` are excluded; undated ones are included. A charge without a
    patient is treated as a separate account, identified by its ``transactionid``.
    """

    def amount_as_of_report(amount_col: str, date_col: str) -> Column:
        return when(col(date_col) > day(report_date), 0).otherwise(
            zeroifnull(amount_col)
        )

    def nullify_future_date(date_col: str) -> Column:
        return when(col(date_col) <= day(report_date), col(date_col))

    charges = read_charges(
        spark, source, "patientid", "payorid", *_BILLING_COLUMNS
    ).dropna(subset="amount")
    paid = amount_as_of_report("paidamount", "paiddate")
    excess = paid - amount_as_of_report("amount", "servicedate")
    is_overpaid = (excess > 0) & (paid > 0)
    refundable = greatest(least(F.sum(excess), F.sum(paid)), lit(0))
    last_entry_date = F.max(
        greatest(nullify_future_date("servicedate"), nullify_future_date("paiddate"))
    )
    held_since = coalesce(F.min(when(is_overpaid, col("paiddate"))), last_entry_date)
    fallback_key = when(col("patientid").isNull(), col("transactionid")).alias(
        "transactionid"
    )
    accounts = charges.groupBy("hospital", "patientid", "payorid", fallback_key).agg(
        count_if(is_overpaid).alias("overpaid_charges"),
        greatest(F.sum(when(is_overpaid, excess)), F.sum(excess))
        .cast("double")
        .alias("overpaid"),
        refundable.cast("double").alias("refundable"),
        datediff(day(report_date), held_since).alias("days_held"),
    )
    return accounts.filter(col("overpaid") > 0)


def days_in_receivables(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each hospital's daily receivables balance and days in accounts receivable.

    The metric is based on the trailing 90 days of charges, and rises when collections fall behind billing.
    """
    entries = _read_billed_charges(spark, source).select(
        "hospital",
        expr(
            "stack(2, servicedate, amount, NULL, paiddate, NULL, paidamount) AS (day, debit, credit)"
        ),
    )
    daily_totals = (
        entries.filter(col("day").isNotNull())
        .groupBy("hospital", "day")
        .agg(
            exact_sum("debit").alias("charged"), exact_sum("credit").alias("collected")
        )
    )

    # The grain is now one row per hospital and day. Fill date gaps by expanding each row up to the next active day.
    day_before_next = (
        lead("day").over(Window.partitionBy("hospital").orderBy("day")) - 1
    )
    has_activity = col("calendar_date") == col("day")
    gap_filled = (
        daily_totals.withColumn("last_quiet_day", coalesce(day_before_next, "day"))
        .withColumn("calendar_date", explode(sequence("day", "last_quiet_day")))
        .withColumns(
            {
                name: when(has_activity, col(name)).otherwise(0)
                for name in ("charged", "collected")
            }
        )
    )
    hospital_window = Window.partitionBy("hospital").orderBy("calendar_date")
    receivable = F.sum(col("charged") - col("collected")).over(hospital_window)
    trailing_charges = F.sum("charged").over(
        hospital_window.rowsBetween(1 - _TRAILING_DAYS, 0)
    )
    return gap_filled.select(
        "hospital",
        "calendar_date",
        col("charged").cast("double"),
        col("collected").cast("double"),
        receivable.cast("double").alias("receivable"),
        trailing_charges.cast("double").alias("charged_90d"),
        safe_divide(_TRAILING_DAYS * receivable, trailing_charges).alias(
            "days_outstanding"
        ),
    )


def payor_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare payors by collection rate and days to payment.

    Percentiles are exact. They are computed from a histogram of days to avoid sorting each payor's charges.
    """
    payor_keys = ["payorid", "lineofbusiness"]
    days_to_pay = datediff("paiddate", "servicedate")
    histogram = (
        read_charges(spark, source, *payor_keys, *_BILLING_COLUMNS)
        .groupBy(*payor_keys, when(days_to_pay >= 0, days_to_pay).alias("lag"))
        .agg(
            count("*").alias("lines"),
            F.sum("amount").alias("amount"),
            F.sum("paidamount").alias("paidamount"),
        )
    )
    valid_lag_count = F.sum(when(col("lag").isNotNull(), col("lines")))
    payor_window = Window.partitionBy(*payor_keys)
    running_count = valid_lag_count.over(payor_window.orderBy("lag"))
    cumulative = histogram.withColumns(
        {"reached": running_count, "timed": valid_lag_count.over(payor_window)}
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("timed") * percent, col("lag")))

    return cumulative.groupBy(*payor_keys).agg(
        F.sum("lines").alias("charge_lines"),
        total("amount").alias("charged"),
        total("paidamount").alias("paid"),
        safe_divide(exact_sum("paidamount"), exact_sum("amount")).alias(
            "collection_rate"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def collection_curve(
    spark: SparkSession, source: Source, *, report_month: str = "2024-12-01"
) -> DataFrame:
    """Compute cumulative monthly collections for each service-month cohort.

    Recent cohorts have had less time to be paid, so cohorts are only comparable at the same ``months_after``.
    """
    cohort_keys = ["hospital", "service_month"]
    charges = _read_billed_charges(spark, source).withColumn(
        "service_month", trunc("servicedate", "month")
    )
    totals_by_delay = charges.groupBy(
        *cohort_keys, _months_after_service(col("paiddate")).alias("delay")
    ).agg(F.sum("amount").alias("amount"), F.sum("paidamount").alias("paidamount"))
    max_months_after = greatest(_months_after_service(day(report_month)), lit(0))
    collected = exact_sum(when(col("delay") <= col("months_after"), col("paidamount")))
    return (
        totals_by_delay.withColumn(
            "months_after", explode(sequence(lit(0), max_months_after))
        )
        .groupBy(*cohort_keys, "months_after")
        .agg(
            total("amount").alias("charged"),
            collected.cast("double").alias("collected"),
            safe_divide(collected, exact_sum("amount")).alias("collected_share"),
        )
    )


def patient_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Build each patient's account statement: charges and payments by date, with a running balance.

    Charges sort before payments on the same date. The house account for walk-ins is treated as a regular patient.
    """

    def build_entry(entry_type: str, date_col: str, amount: Column) -> Column:
        return struct(
            lit(entry_type).alias("entry_type"),
            col(date_col).alias("entry_date"),
            amount.alias("entry_amount"),
        )

    charge = build_entry("charge", "servicedate", col("amount"))
    payment = build_entry("payment", "paiddate", -col("paidamount"))
    is_paid = col("paiddate").isNotNull() & (col("paidamount") != 0)
    charges = _read_billed_charges(spark, source, "patientid").filter(
        col("patientid").isNotNull()
    )
    entry_array = when(is_paid, array(charge, payment)).otherwise(array(charge))
    entries = charges.select(
        "hospital", "patientid", "transactionid", inline(entry_array)
    )

    order_cols = ["entry_date", "entry_type", "transactionid"]
    statements = with_running_total(
        entries, ["patientid", "hospital"], order_cols, "entry_amount", "balance"
    )
    return statements.withColumns(
        {name: col(name).cast("double") for name in ("entry_amount", "balance")}
    )


def _read_billed_charges(
    spark: SparkSession, source: Source, *extra_cols: str
) -> DataFrame:
    return read_charges(spark, source, *_BILLING_COLUMNS, *extra_cols).dropna(
        subset=["servicedate", "amount"]
    )


def _months_after_service(date: Column) -> Column:
    return (
        (year(date) - year("service_month")) * 12 + month(date) - month("service_month")
    )
