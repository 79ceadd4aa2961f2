"""Data source tags and the keys derived from them, needed because ids collide across the two hospitals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    when,
)

# Maps each hospital's landing name to its data source tag, used from the silver layer onwards.
DATASOURCES = {"hosa": "hos-a", "hosb": "hos-b"}
# The provider id prefix used in each hospital's provider table.
PROVIDER_PREFIXES = ("H1-", "H2-")
# Maps a substring of a claim file's path to the sending hospital; the first match wins.
CLAIM_SENDERS = {"hospital1": "hosa", "hospital2": "hosb"}


def datasource() -> Column:
    """Map the ``hospital`` column to its silver data source tag."""
    return when(col("hospital") == "hosa", DATASOURCES["hosa"]).otherwise(
        DATASOURCES["hosb"]
    )


def global_key(id_col: str) -> Column:
    """Append ``datasource`` to an id to make it unique across hospitals; null if the id is null."""
    return concat(id_col, lit("-"), "datasource")


def provider_key(id_col: str) -> Column:
    """Add the prefix for ``datasource`` to a provider id to match the provider tables; null if the id is null."""
    prefix_a, prefix_b = PROVIDER_PREFIXES
    return concat(
        when(col("datasource") == DATASOURCES["hosa"], prefix_a).otherwise(prefix_b),
        id_col,
    )


def cpt_code(name: str) -> Column:
    """Zero-pad a procedure code to five characters, since one hospital strips leading zeros."""
    return lpad(name, greatest(length(name), lit(5)), "0")


def claim_sender(path: str) -> Column:
    """Return the hospital named anywhere in a claim file's path, or null if none matches."""
    return coalesce(
        *[
            when(col(path).contains(substring), name)
            for substring, name in CLAIM_SENDERS.items()
        ]
    )
