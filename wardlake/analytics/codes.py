"""Code set reports: the ICD hierarchy, co-occurring diagnoses and NPI registry searches."""

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    row_number,
    size,
    trim,
    upper,
)

from wardlake.operators.baskets import find_frequent_pairs
from wardlake.operators.hierarchy import transitive_closure
from wardlake.operators.joins import lookup
from wardlake.operators.loads import filter_latest_load
from wardlake.operators.ranking import max_row_per_group
from wardlake.sources.extracts import read_charges
from wardlake.sources.inputs import read_input
from wardlake.sources.registries import (
    NPI_COLUMNS,
    NPI_DETAIL_SCHEMA,
    parse_successful_responses,
    parse_icd_documents,
    filter_by_city,
    npi_fields,
    parse_npi_listings,
)
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize


def icd_hierarchy_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the latest ICD hierarchy into a closure table of ancestor-descendant pairs, for rollups at any level.

    Each node is also its own ancestor. Links to URLs without a document are ignored.
    """
    documents = parse_icd_documents(
        filter_latest_load(read_input(spark, input_dir, "icd_responses"))
    )
    nodes = materialize(documents.select(col("url").alias("node"), "code", "child"))
    codes = nodes.select("node", "code")
    edges = nodes.select(col("node").alias("parent"), explode("child").alias("child"))
    pairs = transitive_closure(
        nodes, lookup(edges, codes.toDF("child", "code"), ["child"], "left_semi")
    )
    for role in ("ancestor", "descendant"):
        pairs = lookup(
            pairs, codes.toDF(role, f"{role}_code"), [role]
        ).withColumnRenamed(role, f"{role}_url")
    return pairs


def diagnosis_pairs(
    spark: SparkSession, source: Source, *, min_visits: int = 3
) -> DataFrame:
    """Find diagnoses billed in the same visit, with their ``lift`` (observed over expected co-occurrence).

    Such pairs indicate comorbidities or coding habits. Each diagnosis counts once per visit.
    """
    encounter_keys = ["encounterid", "hospital"]
    charges = read_charges(spark, source, "encounterid", "icdcode").withColumn(
        "item", upper(trim("icdcode"))
    )
    coded_charges = charges.filter(col("encounterid").isNotNull() & (col("item") != ""))
    diagnoses = materialize(coded_charges.select(*encounter_keys, "item").distinct())
    total_visits = diagnoses.select(*encounter_keys).distinct().count()

    pairs = find_frequent_pairs(diagnoses, encounter_keys, min_visits).toDF(
        "code_a", "code_b", "visits_both", "visits_a", "visits_b"
    )
    lift_numerator = col("visits_both").cast("double") * total_visits
    return pairs.withColumn(
        "lift", lift_numerator / (col("visits_a").cast("double") * col("visits_b"))
    )


def npi_city_search(
    spark: SparkSession,
    input_dir: str,
    *,
    state: str = "CA",
    city: str = "Los Angeles",
    limit: int = 20,
) -> DataFrame:
    """Return the first ``limit`` NPIs, in ascending order, that the latest crawl lists for a state and city."""
    searches = filter_latest_load(read_input(spark, input_dir, "npi_search_responses"))
    first_npis = (
        parse_npi_listings(filter_by_city(searches, state, city))
        .groupBy("npi")
        .count()
        .orderBy("npi")
        .limit(limit)
    )
    return first_npis.select(
        col("npi").alias("npi_id"),
        row_number().over(Window.orderBy("npi")).alias("list_position"),
        col("count").alias("times_listed"),
    )


def npi_city_directory(
    spark: SparkSession,
    input_dir: str,
    lake: Lake | None = None,
    *,
    state: str = "CA",
    city: str = "Los Angeles",
) -> DataFrame:
    """Build a city's provider directory: every NPI listed by a search for that city, with its latest known details.

    Details can come from any crawl, so a failed request does not erase earlier values. An NPI that never had
    details keeps a row with ``result_no`` 0. Each city is a partition of ``reporting.city_directory``, which is
    overwritten unless no NPIs are listed.
    """
    searches = filter_by_city(
        read_input(spark, input_dir, "npi_search_responses"), state, city
    )
    crawl_date = col("load_ts").cast("date")
    listings_by_npi = parse_npi_listings(searches).groupBy("npi")
    listed_npis = materialize(
        listings_by_npi.agg(
            F.min(crawl_date).alias("first_listed"),
            F.max(crawl_date).alias("last_listed"),
        )
    )

    # Semi-join first so only the responses for listed NPIs are parsed.
    responses = lookup(
        read_input(spark, input_dir, "npi_detail_responses"),
        listed_npis,
        ["npi"],
        "left_semi",
    )
    latest_responses = max_row_per_group(
        parse_successful_responses(responses, NPI_DETAIL_SCHEMA).filter(
            size("results") > 0
        ),
        ["npi"],
        ["load_ts", "request_id"],
    )
    results = latest_responses.select(
        "*", posexplode("results").alias("index", "result")
    ).select("*", "result.*")
    details = results.select(
        "npi", "index", *npi_fields(), crawl_date.alias("detail_date")
    )
    directory = listed_npis.join(details, "npi", "left").select(
        upper(lit(state)).alias("state"),
        upper(lit(city)).alias("city"),
        col("npi").alias("listed_number"),
        coalesce(col("index") + 1, lit(0)).alias("result_no"),
        "first_listed",
        "last_listed",
        *NPI_COLUMNS,
        "detail_date",
    )
    if not listed_npis.isEmpty():
        table = (lake or Lake.scratch(spark)).table("reporting.city_directory")
        partition_id = hashlib.sha256(
            repr((state.lower(), city.lower())).encode()
        ).hexdigest()[:16]
        table.put(directory, partition_id)
        directory = table.read([partition_id])
    return directory.drop("state", "city")
