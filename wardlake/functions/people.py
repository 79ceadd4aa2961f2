"""Normalization of names, SSNs, phone numbers, genders and ages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    floor,
    lit,
    lower,
    month,
    nullif,
    regexp_replace,
    trim,
    upper,
    when,
    year,
)

from wardlake.functions.parsing import parse_date

# Placeholders entered at registration when the real value is unknown.
UNKNOWN_BIRTH_DATE = "1900-01-01"
UNKNOWN_SSN = "000000000"


def normalize_text(name: str) -> Column:
    """Trim and lowercase a string column."""
    return lower(trim(name))


def full_name() -> Column:
    """Concatenate the normalized ``firstname`` and ``lastname`` with a space; null if either is null."""
    return concat(normalize_text("firstname"), lit(" "), normalize_text("lastname"))


def gender_code(name: str) -> Column:
    """Map a gender to F or M by its first letter, defaulting to U."""
    initial = upper(trim(name)).substr(1, 1)
    return when(initial.isin("F", "M"), initial).otherwise("U")


def known_birth_date(name: str) -> Column:
    """Parse a birth date from a raw string column; null if it is malformed or the placeholder."""
    return when(col(name) != UNKNOWN_BIRTH_DATE, parse_date(name))


def known_ssn(name: str) -> Column:
    """Extract the digits of a social security number; null if there are not exactly nine or it is the placeholder."""
    return nullif(_extract_digits(name, 9), lit(UNKNOWN_SSN))


def known_phone(name: str) -> Column:
    """Extract the digits of a phone number; null if there are not exactly ten."""
    return _extract_digits(name, 10)


def age_on(birth_date_col: str, as_of_col: str) -> Column:
    """Return the age in completed years as of a given date.

    The result is null if either date is null, or the birth date is after the as-of date or is the placeholder.
    Someone born on 29 February turns a year older on 1 March in non-leap years.
    """
    birth_date = col(birth_date_col)
    years = floor((_yyyymmdd(as_of_col) - _yyyymmdd(birth_date_col)) / 10_000)
    return when(
        (birth_date <= col(as_of_col)) & (birth_date != UNKNOWN_BIRTH_DATE), years
    )


def _yyyymmdd(name: str) -> Column:
    return year(name) * 10_000 + month(name) * 100 + dayofmonth(name)


def _extract_digits(name: str, length: int) -> Column:
    digits = regexp_replace(name, "[^0-9]", "")
    return when(F.length(digits) == length, digits)
