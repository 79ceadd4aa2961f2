"""Revenue reports built on the star schema.

Dimensions may contain duplicate keys. Lookups take the minimum value of each attribute per key, so that a
join never fans out fact rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping_id,
    lit,
    struct,
    trunc,
    when,
    year,
)

from wardlake.analytics.codes import icd_hierarchy_closure
from wardlake.functions.keys import DATASOURCES, cpt_code
from wardlake.functions.money import as_money, exact_sum, safe_divide, total
from wardlake.functions.people import age_on, normalize_text, gender_code
from wardlake.operators.joins import lookup
from wardlake.operators.loads import count_rows_by_load
from wardlake.operators.ranking import top_n_per_group
from wardlake.plans.loading import get_applied_loads
from wardlake.plans.star import FOREIGN_KEYS, read_gold, read_silver, read_star_schema
from wardlake.sources.extracts import read_entity
from wardlake.storage.lake import Lake, Source

# Dimension attributes in the wide table, as {foreign key: {output column: dimension column}}.
_WIDE_ATTRIBUTES = {
    "fk_patientid": {"gender": "gender", "dob": "dob"},
    "fk_providerid": {"npi": "npi"},
    "fk_deptid": {"department_name": "name"},
    "procedurecode": {"procedure_code_category": "procedure_code_category"},
    "icdcode": {"code_description": "code_description"},
}


def with_dimension_attributes(
    df: DataFrame, foreign_key: str, dim_df: DataFrame, **attributes: str
) -> DataFrame:
    """Join dimension attributes on a foreign key; each keyword maps an output column to a dimension column."""
    _, dim_key = FOREIGN_KEYS[foreign_key]
    min_exprs = [F.min(column).alias(name) for name, column in attributes.items()]
    return lookup(
        df,
        dim_df.groupBy(col(dim_key).alias(foreign_key)).agg(*min_exprs),
        [foreign_key],
    )


def star_wide_transactions(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Denormalize the fact table and its five dimensions into a reporting table with one row per fact row."""
    star = read_star_schema(spark, source)
    wide_df = star["fact_transactions"].select(
        "transactionid", "servicedate", "amount", "paidamount", *FOREIGN_KEYS
    )
    for foreign_key, (dim_name, _) in FOREIGN_KEYS.items():
        wide_df = with_dimension_attributes(
            wide_df, foreign_key, star[dim_name], **_WIDE_ATTRIBUTES[foreign_key]
        )
    return (
        (lake or Lake.scratch(spark))
        .table("reporting.wide_transactions")
        .replace(wide_df.drop(*FOREIGN_KEYS))
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate charges, payments and patients by hospital, department and month, with subtotals and a grand total.

    ``rollup_level`` is the number of those three columns that a row is grouped by.
    """
    rollup_cols = ["datasource", "fk_deptid", "service_month"]
    fact_df = read_gold(spark, source, "fact_transactions").withColumn(
        "service_month", trunc("servicedate", "month")
    )
    grouped = _aggregate_per_patient(fact_df, *rollup_cols).rollup(*rollup_cols)
    rollup_level = (len(rollup_cols) - bit_count(grouping_id())).alias("rollup_level")
    rollup_df = grouped.agg(rollup_level, *_revenue_measures())
    enriched_df = with_dimension_attributes(
        rollup_df,
        "fk_deptid",
        read_gold(spark, source, "dim_department"),
        department_name="name",
    )
    return enriched_df.select(
        "rollup_level",
        *rollup_cols,
        "department_name",
        "charge_lines",
        "patients",
        "charged",
        "paid",
    )


def revenue_by_icd_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up charges and patients to every group, block and chapter of the ICD hierarchy.

    A charge is counted once per ancestor node, even if several paths connect the node to the charge's code.
    """
    closure_df = icd_hierarchy_closure(spark, input_dir).select(
        "descendant_code", "ancestor_url", "ancestor_code"
    )
    ancestors_df = closure_df.distinct().toDF("icdcode", "node_url", "node_code")
    by_code_df = _aggregate_per_patient(
        read_gold(spark, input_dir, "fact_transactions"), "icdcode"
    )
    return (
        lookup(by_code_df, ancestors_df, ["icdcode"], "inner")
        .groupBy("node_url", "node_code")
        .agg(*_revenue_measures())
    )


def revenue_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Report how each load restated the charges for every hospital and service month.

    ``closing = opening + added + corrected - withdrawn``, where ``added`` covers new transactions, ``corrected``
    covers changes to existing ones and ``withdrawn`` covers those removed from the fact table. A charge that moves
    to another month is a correction in both. All loads are derived from the history together, without rebuilding
    the fact table.
    """
    if isinstance(source, Lake):
        loads = get_applied_loads(source.table("silver.transactions"))
    else:
        loads = count_rows_by_load(read_entity(spark, source, "transactions"))
    versions_df = read_silver(spark, source, "transactions").filter(
        "transactionid IS NOT NULL AND NOT is_quarantined"
    )
    intervals_df = versions_df.groupBy(
        "transactionid",
        "datasource",
        trunc("servicedate", "month").alias("service_month"),
        col("audit_insertdate").alias("since"),
        when(~col("is_current"), col("audit_modifieddate")).alias("until"),
    ).agg(F.sum(as_money("amount")).alias("amount"))

    # The aggregation above bounds this window: a transaction has one row per month and validity interval.
    intervals = collect_set(struct("since", "until")).over(
        Window.partitionBy("transactionid")
    )
    is_new = expr("NOT exists(spans, other -> other.until <=> since)").alias("is_new")
    is_last = expr(
        "NOT exists(spans, other -> other.since <= until AND ifnull(other.until > until, true))"
    )
    by_load_df = (
        intervals_df.withColumn("spans", intervals)
        .groupBy(
            "datasource",
            "service_month",
            "since",
            "until",
            is_new,
            is_last.alias("is_last"),
        )
        .agg(F.sum("amount").alias("amount"))
        .withColumn("load_ts", explode(lit(list(loads)).cast("array<timestamp_ntz>")))
        .filter("load_ts BETWEEN since AND ifnull(until, load_ts)")
    )

    def sum_amount_if(condition: Column) -> Column:
        return exact_sum(when(condition, col("amount"))).cast("decimal(32,2)")

    is_inserted = col("since") == col("load_ts")
    is_expired = col("until").eqNullSafe(col("load_ts"))
    opening = sum_amount_if(~is_inserted)
    closing = sum_amount_if(~is_expired)
    added = sum_amount_if(is_inserted & col("is_new"))
    withdrawn = sum_amount_if(is_expired & col("is_last"))
    corrected = closing - opening - added + withdrawn
    measures = {
        "opening": opening,
        "added": added,
        "corrected": corrected,
        "withdrawn": withdrawn,
        "closing": closing,
    }
    grouped = by_load_df.groupBy("load_ts", "datasource", "service_month")
    return grouped.agg(
        *(measure.cast("double").alias(name) for name, measure in measures.items())
    )


def top_providers_by_department(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return the top providers by paid amount for each department and year.

    Ties are broken by provider id. Providers missing from the provider dimension are still ranked, with a null name.
    """
    group_cols = ["fk_deptid", "service_year"]
    fact_df = read_gold(spark, source, "fact_transactions").withColumn(
        "service_year", year("servicedate")
    )
    totals_df = (
        fact_df.dropna(subset=[*group_cols, "fk_providerid"])
        .groupBy(*group_cols, "fk_providerid")
        .agg(
            count_distinct("encounterid").alias("encounters"),
            total(as_money("paidamount")).alias("paid"),
        )
    )
    top_df = top_n_per_group(
        totals_df,
        group_cols,
        [desc("paid"), asc("fk_providerid")],
        top,
        "provider_rank",
    )
    enriched_df = with_dimension_attributes(
        top_df,
        "fk_providerid",
        read_gold(spark, source, "dim_provider"),
        lastname="lastname",
    )
    return enriched_df.select(
        *group_cols, "provider_rank", "fk_providerid", "lastname", "encounters", "paid"
    )


def patient_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate patients, encounters and charges by age band, gender and visit type.

    Age is calculated as of the service date, so a patient may be counted in more than one band.
    """
    fact_df = read_gold(spark, source, "fact_transactions")
    patients_df = read_gold(spark, source, "dim_patient")
    enriched_df = with_dimension_attributes(
        fact_df, "fk_patientid", patients_df, dob="dob", gender="gender"
    )
    age = col("age")
    age_band = (
        when(age < 18, "0-17")
        .when(age < 45, "18-44")
        .when(age < 65, "45-64")
        .when(age >= 65, "65+")
    )
    grouped = enriched_df.withColumn("age", age_on("dob", "servicedate")).groupBy(
        "datasource",
        age_band.otherwise("unknown").alias("age_band"),
        gender_code("gender").alias("gender_code"),
        normalize_text("visittype").alias("visit_type"),
    )
    return grouped.agg(
        count_distinct("fk_patientid").alias("patients"),
        count_distinct("encounterid").alias("encounters"),
        total(as_money("amount")).alias("charged"),
    )


def procedure_price_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the two hospitals' volume and mean price for each procedure.

    One hospital strips leading zeros from procedure codes, so codes are zero-padded before grouping.
    """
    fact_df = read_gold(spark, source, "fact_transactions")
    priced_df = fact_df.filter(col("procedurecode").isNotNull() & (col("amount") > 0))
    price_a, price_b = (
        when(col("datasource") == tag, as_money("amount"))
        for tag in DATASOURCES.values()
    )
    stats_df = priced_df.groupBy(cpt_code("procedurecode").alias("procedurecode")).agg(
        count(price_a).alias("lines_a"),
        count(price_b).alias("lines_b"),
        safe_divide(F.sum(price_a), count(price_a)).alias("mean_a"),
        safe_divide(F.sum(price_b), count(price_b)).alias("mean_b"),
    )
    cpt_df = read_gold(spark, source, "dim_cpt_code")
    return with_dimension_attributes(
        stats_df, "procedurecode", cpt_df, description="procedure_code_descriptions"
    ).select(
        col("procedurecode").alias("cpt_code"),
        "description",
        *stats_df.drop("procedurecode").columns,
        (col("mean_b") / col("mean_a")).alias("price_ratio"),
    )


def _aggregate_per_patient(fact_df: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate by group and patient, the coarsest grain from which ``_revenue_measures`` can be rolled up."""
    return fact_df.groupBy(*group_cols, "fk_patientid").agg(
        count("*").alias("lines"),
        F.sum(as_money("amount")).alias("amount"),
        F.sum(as_money("paidamount")).alias("paidamount"),
    )


def _revenue_measures() -> list[Column]:
    return [
        F.sum("lines").alias("charge_lines"),
        count_distinct("fk_patientid").alias("patients"),
        total("amount").alias("charged"),
        total("paidamount").alias("paid"),
    ]
