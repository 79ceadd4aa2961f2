"""Point-in-time queries and change detection between loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wardlake.functions.parsing import moment, parse_date
from wardlake.operators.joins import as_of_join, lookup
from wardlake.operators.ranking import max_row_per_group
from wardlake.plans.conform import PATIENT_HISTORY
from wardlake.plans.star import PATIENT_COLUMNS, read_silver
from wardlake.sources.extracts import read_charges, read_entity
from wardlake.sources.schemas import ENCOUNTERS, PATIENTS_A, PROVIDERS
from wardlake.storage.lake import Source
from wardlake.storage.scratch import materialize

_PATIENT_ATTRIBUTES = [
    name for name in PATIENTS_A.columns if name not in ("patientid", "modifieddate")
]
_ENCOUNTER_ATTRIBUTES = [
    "patientid",
    "encountertype",
    "providerid",
    "departmentid",
    "procedurecode",
]


def patients_as_of(
    spark: SparkSession, source: Source, *, at: str = "2024-08-15 00:00:00"
) -> DataFrame:
    """Reconstruct the patient dimension as of a given timestamp, using only the silver history."""
    versions_df = PATIENT_HISTORY.as_of(
        read_silver(spark, source, "patients"), moment(at)
    )
    return versions_df.filter(~col("is_quarantined")).select(
        *PATIENT_COLUMNS,
        col("inserted_date").alias("valid_from"),
        when(~col("is_current"), col("modified_date")).alias("valid_to"),
    )


def charges_with_patient_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Join each charge to the patient's last name and address as of the service date.

    The as-of join uses the source's modified dates, not load timestamps. No charge is dropped or duplicated.
    """
    key_cols = ["patientid", "hospital"]
    patients_df = read_entity(spark, source, "patients").withColumn(
        "patient_as_of", parse_date("modifieddate")
    )
    deduped_df = max_row_per_group(
        patients_df, [*key_cols, "patient_as_of"], ["load_ts", *_PATIENT_ATTRIBUTES]
    )
    versions_df = deduped_df.select(*key_cols, "patient_as_of", "lastname", "address")
    charges_df = materialize(read_charges(spark, source, "patientid", "servicedate"))
    return as_of_join(
        charges_df, versions_df, key_cols, on="servicedate", since="patient_as_of"
    )


def encounters_effective_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build effective-dated encounter history from the source's modified dates, reordering late-arriving records.

    Each version is valid from its modified date (inclusive) to the next version's (exclusive).
    """
    key_cols = ["encounterid", "hospital"]
    encounters_df = read_entity(spark, source, "encounters").filter(
        col("encounterid").isNotNull()
    )
    # Deduplicate to one row per encounter and day, which bounds the size of the window partitions below.
    daily_df = max_row_per_group(
        encounters_df, [*key_cols, "modifieddate"], ["load_ts", *ENCOUNTERS.columns]
    )
    dated_df = daily_df.withColumn("valid_from", parse_date("modifieddate")).filter(
        col("valid_from").isNotNull()
    )

    window = Window.partitionBy(*key_cols).orderBy("valid_from")
    attributes = struct(*_ENCOUNTER_ATTRIBUTES)
    versions_df = dated_df.withColumn(
        "is_new", ~attributes.eqNullSafe(lag(attributes).over(window))
    ).filter("is_new")
    return versions_df.select(
        "hospital",
        "encounterid",
        row_number().over(window).alias("version_no"),
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        *_ENCOUNTER_ATTRIBUTES,
    )


def patient_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the column-level changes to each patient record from one load to the next.

    Raw strings are compared, so unlike the silver history this also captures changes to and from null.
    """
    key_cols = ["patientid", "hospital"]
    patients_df = read_entity(spark, source, "patients").filter(
        col("patientid").isNotNull()
    )
    deduped_df = max_row_per_group(
        patients_df, [*key_cols, "load_ts"], _PATIENT_ATTRIBUTES
    )

    window = Window.partitionBy(*key_cols).orderBy("load_ts")
    previous = lag(struct("load_ts", *_PATIENT_ATTRIBUTES)).over(window)
    with_previous_df = deduped_df.withColumn("previous", previous).filter(
        col("previous").isNotNull()
    )
    diff_structs = [
        struct(
            lit(name).alias("column_name"),
            col("previous.load_ts").alias("previous_load_ts"),
            col(f"previous.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in _PATIENT_ATTRIBUTES
    ]
    unpivoted_df = with_previous_df.select(
        "hospital", "patientid", "load_ts", inline(array(*diff_structs))
    )
    return unpivoted_df.filter(~col("old_value").eqNullSafe(col("new_value")))


def providers_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Diff consecutive provider snapshots to find the additions, removals and changes that a full refresh hides."""
    providers_df = read_entity(spark, source, "providers")
    window = Window.partitionBy("hospital").orderBy("load_ts")
    # Each snapshot is the later side of its own load's diff, unless it is the first, and the earlier side
    # of the next load's diff. That gives at most two comparisons per hospital and load.
    has_previous = lag("load_ts").over(window).isNotNull()
    comparisons = array(
        when(has_previous, col("load_ts")), lead("load_ts").over(window)
    )
    snapshots_df = (
        providers_df.select("hospital", "load_ts")
        .distinct()
        .withColumn("comparisons", comparisons)
    )

    is_later = col("load_ts") == col("compared_at")
    row_presence_df = (
        lookup(
            providers_df.filter(col("providerid").isNotNull()),
            materialize(snapshots_df),
            ["hospital", "load_ts"],
            "inner",
        )
        .withColumn("compared_at", explode(array_compact("comparisons")))
        .groupBy("hospital", "compared_at", *PROVIDERS.columns)
        .agg(bool_or(~is_later).alias("earlier"), bool_or(is_later).alias("later"))
    )
    change_type = (
        when(~bool_or("earlier"), "added")
        .when(~bool_or("later"), "removed")
        .otherwise("changed")
    )
    diff_df = row_presence_df.groupBy(
        "hospital", col("compared_at").alias("load_ts"), "providerid"
    ).agg(
        change_type.alias("change_type"),
        count_if(~col("earlier")).alias("rows_added"),
        count_if(~col("later")).alias("rows_removed"),
    )
    return diff_df.filter(col("rows_added") + col("rows_removed") > 0)
