"""Flatten saved API responses from the diagnosis code service (ICD) and the provider registry (NPI).

Each load is a full crawl. Failed requests and truncated bodies are ignored, and repeated requests are
deduplicated to the latest response.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    when,
    xxhash64,
)

from wardlake.operators.hierarchy import find_path_ends
from wardlake.operators.joins import lookup
from wardlake.operators.ranking import max_row_per_group
from wardlake.sources.inputs import read_input
from wardlake.storage.scratch import materialize

ICD_ROOT_URL = "https://codes.example/icd/10/root"
ICD_CODE_TYPE = "ICD-10"
# The registry's enumeration type for a person; any other entry is an organisation.
NPI_PERSON = "NPI-1"
NPI_COLUMNS = (
    "npi_id",
    "first_name",
    "last_name",
    "position",
    "organisation_name",
    "last_updated",
)

# Partial schemas of the registries' JSON documents, covering only the fields that are used.
ICD_NODE_SCHEMA = "code string, title struct<`@value`: string>, child array<string>"
NPI_SEARCH_PAGE_SCHEMA = "results array<struct<number: string>>"
NPI_DETAIL_SCHEMA = """results array<struct<
    number: string,
    enumeration_type: string,
    basic: struct<
        first_name: string,
        last_name: string,
        organization_name: string,
        authorized_official_first_name: string,
        authorized_official_last_name: string,
        authorized_official_title_or_position: string,
        last_updated: string>>>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


@dataclass(frozen=True)
class IcdCrawl:
    """The result of traversing the ICD code tree: leaf codes, and dead links that resolve to no document."""

    codes: DataFrame
    dead_links: DataFrame


def parse_successful_responses(responses_df: DataFrame, schema: str) -> DataFrame:
    """Parse HTTP 200 responses whose body is a JSON object, returning the fields of ``schema`` as columns."""
    candidates_df = responses_df.filter(
        (col("http_status") == 200) & btrim("body", lit(" \t\r\n")).like("{%}")
    )
    # The parser ignores anything after the first JSON value. To detect trailing content, wrap the body in an array
    # followed by a sentinel it cannot contain (its own hash). The sentinel is second only if the body is one value.
    sentinel = xxhash64("body")
    wrapped_body = concat(
        lit('{"values":['),
        "body",
        lit(',{"seal":"'),
        sentinel.cast("string"),
        lit('"}]}'),
    )
    wrapper_schema = f"values array<struct<{schema}, seal string>>, unreadable string"
    # Use a generator rather than a projection so that the filter below does not parse every body a second time.
    parsed_df = candidates_df.select(
        "*",
        inline(array(from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS))),
    )
    valid_df = parsed_df.filter(
        col("unreadable").isNull()
        & (get("values", 1)["seal"] == sentinel.cast("string"))
    )
    request_cols = responses_df.drop("http_status", "body").columns
    return valid_df.select(*request_cols, get("values", 0).alias("document")).select(
        *request_cols, "document.*"
    )


def parse_icd_documents(responses_df: DataFrame) -> DataFrame:
    """Return the latest valid document for each load and URL: ``load_ts, url, code, title, child``."""
    return max_row_per_group(
        parse_successful_responses(responses_df, ICD_NODE_SCHEMA),
        ["url", "load_ts"],
        ["request_id"],
    ).drop("request_id")


def read_icd_crawl(
    spark: SparkSession,
    input_dir: str,
    root_url: str = ICD_ROOT_URL,
    loads: Iterable[str] | None = None,
) -> IcdCrawl:
    """Traverse child links from the root within each load, skipping cycles. Optionally filter to ``loads``.

    A leaf is a document with a code and a title but no child list. It produces one row per path that reaches it.
    """
    responses_df = read_input(spark, input_dir, "icd_responses", loads)
    documents_df = materialize(parse_icd_documents(responses_df)).withColumnRenamed(
        "url", "node"
    )
    roots_df = (
        responses_df.select("load_ts").distinct().withColumn("node", lit(root_url))
    )
    branches_df = documents_df.select(
        "load_ts", "node", col("child").alias("children")
    ).dropna()
    path_ends_df = find_path_ends(roots_df, branches_df, scope=["load_ts"])
    resolved_df = materialize(
        lookup(
            path_ends_df,
            documents_df.withColumn("found", lit(True)),
            ["node", "load_ts"],
        )
    )

    is_leaf = col("child").isNull() & col("code").isNotNull() & col("title").isNotNull()
    crawl_date = col("load_ts").cast("date")
    codes_df = resolved_df.filter(is_leaf).select(
        col("code").alias("icd_code"),
        lit(ICD_CODE_TYPE).alias("icd_code_type"),
        _null_to_empty(col("title")["@value"]).alias("code_description"),
        crawl_date.alias("inserted_date"),
        crawl_date.alias("updated_date"),
        lit(True).alias("is_current_flag"),
        "load_ts",
    )
    dead_links_df = (
        resolved_df.filter(col("found").isNull())
        .select("load_ts", "parent", "node")
        .distinct()
    )
    return IcdCrawl(codes_df, dead_links_df.toDF("load_ts", "parent_url", "url"))


def parse_npi_listings(searches_df: DataFrame) -> DataFrame:
    """Return one row per NPI listed on a search page, including duplicates: ``load_ts, npi``."""
    pages_df = parse_successful_responses(searches_df, NPI_SEARCH_PAGE_SCHEMA)
    return pages_df.select("load_ts", explode("results.number").alias("npi")).dropna()


def filter_by_city(searches_df: DataFrame, state: str, city: str) -> DataFrame:
    """Filter searches to one state and city, ignoring case."""
    matches_state = lower("search_state") == lower(lit(state))
    return searches_df.filter(
        matches_state & (lower("search_city") == lower(lit(city)))
    )


def read_npi_entries(
    spark: SparkSession, input_dir: str, loads: Iterable[str] | None = None
) -> DataFrame:
    """Join each NPI listing to its latest detail results from the same load, optionally filtered to ``loads``."""
    listings_df = parse_npi_listings(
        read_input(spark, input_dir, "npi_search_responses", loads)
    )
    details_df = parse_successful_responses(
        read_input(spark, input_dir, "npi_detail_responses", loads), NPI_DETAIL_SCHEMA
    )
    latest_details_df = max_row_per_group(
        details_df, ["npi", "load_ts"], ["request_id"]
    )
    entries_df = lookup(
        listings_df, latest_details_df, ["npi", "load_ts"], "inner"
    ).select("load_ts", inline("results"))
    return entries_df.select(
        *npi_fields(), col("load_ts").cast("date").alias("refreshed_at"), "load_ts"
    )


def npi_fields() -> list[Column]:
    """Return the expressions that select ``NPI_COLUMNS`` from a flattened detail result.

    Organisations use the name of their authorised official. Nulls become '' in every column except ``npi_id``.
    """

    def get_name_column(field: str) -> Column:
        person_name = when(col("enumeration_type") == NPI_PERSON, col(f"basic.{field}"))
        return _null_to_empty(
            person_name.otherwise(col(f"basic.authorized_official_{field}"))
        ).alias(field)

    return [
        col("number").alias("npi_id"),
        get_name_column("first_name"),
        get_name_column("last_name"),
        _null_to_empty(col("basic.authorized_official_title_or_position")).alias(
            "position"
        ),
        _null_to_empty(col("basic.organization_name")).alias("organisation_name"),
        _null_to_empty(col("basic.last_updated")).alias("last_updated"),
    ]


def _null_to_empty(column: Column) -> Column:
    return coalesce(column, lit(""))
