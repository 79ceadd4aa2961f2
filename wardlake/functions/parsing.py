"""Strict parsing of raw strings. Malformed values become null instead of failing the job."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from wardlake.functions.money import MONEY_TYPE

# The only formats accepted from the sources. Spark's own casts are more lenient: they accept "2024-1-5" or "1e3".
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"
INTEGER_PATTERN = r"\A[0-9]{1,18}\z"


def parse_date(name: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _parse_if_matches(name, DATE_PATTERN, "date")


def parse_amount(name: str, as_type: str = MONEY_TYPE) -> Column:
    """Parse an amount with an optional minus sign, up to twelve integer digits and up to two decimal places."""
    return _parse_if_matches(name, AMOUNT_PATTERN, as_type)


def parse_integer(name: str) -> Column:
    """Parse up to eighteen digits as a 64-bit integer."""
    return _parse_if_matches(name, INTEGER_PATTERN, "bigint")


def moment(value: str | date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def day(value: str | date) -> Column:
    """Return a date literal."""
    return lit(str(value)).cast("date")


def _parse_if_matches(name: str, pattern: str, as_type: str) -> Column:
    return expr(
        f"if(`{name}` RLIKE r'{pattern}', try_cast(`{name}` AS {as_type}), NULL)"
    )
