"""Patient entity resolution within and across hospitals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, count, explode, lit

from wardlake.functions.keys import datasource, global_key
from wardlake.functions.people import (
    full_name,
    known_birth_date,
    known_phone,
    known_ssn,
)
from wardlake.operators.graph import connected_components, build_star_edges
from wardlake.operators.joins import lookup, salted_join
from wardlake.operators.similarity import find_similar_texts
from wardlake.sources.extracts import read_entity, read_latest_records
from wardlake.sources.schemas import HOSPITALS
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize


def patient_match_candidates(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Find candidate patient matches across the two hospitals by blocking on birth date and fuzzy matching names.

    Returns every pair within an edit distance of ``max_edits``, regardless of where in the name the edits occur.
    """
    records = read_latest_records(
        spark, source, "patients", "firstname", "lastname", "dob"
    )
    match_fields = records.select(
        "hospital",
        "patientid",
        known_birth_date("dob").alias("block"),
        full_name().alias("text"),
    )
    patients = materialize(match_fields.dropna())
    patients_a, patients_b = (
        patients.filter(col("hospital") == hospital).drop("hospital")
        for hospital in HOSPITALS
    )

    name_matches = find_similar_texts(patients_a, patients_b, max_edits).toDF(
        "dob", "name_a", "name_b", "name_distance"
    )
    matched_a = materialize(
        lookup(
            patients_a.toDF("patientid_a", "dob", "name_a"),
            name_matches,
            ["name_a", "dob"],
            "inner",
        )
    )
    pairs = salted_join(
        matched_a, patients_b.toDF("patientid_b", "dob", "name_b"), ["name_b", "dob"]
    )
    return pairs.select("patientid_a", "patientid_b", "dob", "name_distance")


def patient_identity_clusters(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Build the master patient index, assigning one person key to all directly or transitively linked records.

    Two records are linked if they ever shared a social security number, or both a phone number and a birth
    date. Placeholder values are ignored. The person key is the smallest patient key in the cluster.
    """
    patients = read_entity(spark, source, "patients").filter(
        col("patientid").isNotNull()
    )
    records = patients.withColumn("datasource", datasource()).withColumn(
        "node", global_key("patientid")
    )
    phone_dob_key = concat(
        known_phone("phonenumber"), lit("/"), known_birth_date("dob").cast("string")
    )
    match_keys = records.select(
        "node", explode(array(known_ssn("ssn"), phone_dob_key)).alias("block")
    )
    components = connected_components(build_star_edges(match_keys))

    cluster_sizes = (
        components.groupBy("component")
        .agg((count("*") + 1))
        .toDF("person_key", "person_records")
    )
    patient_components = (
        records.select("node").distinct().join(components, "node", "left")
    )
    key_mapping = patient_components.select(
        col("node").alias("patient_key"),
        coalesce("component", "node").alias("person_key"),
    )
    patient_index = lookup(key_mapping, cluster_sizes, ["person_key"]).fillna(
        {"person_records": 1}
    )
    return (
        (lake or Lake.scratch(spark))
        .table("gold.master_patient_index")
        .replace(patient_index)
    )
