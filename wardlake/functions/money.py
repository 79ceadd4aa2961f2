"""Money arithmetic.

Amounts are summed as decimals before being cast to double, so totals are exact to the cent and do not
depend on how the rows were partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

MONEY_TYPE = "decimal(18,2)"


def as_money(col_name: str) -> Column:
    """Cast a double amount column from a silver or gold table to the decimal money type."""
    return col(col_name).cast(MONEY_TYPE)


def exact_sum(amount: Column | str) -> Column:
    """Sum decimal amounts, ignoring nulls; 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def total(amount: Column | str) -> Column:
    """Return ``exact_sum`` cast to double for reporting."""
    return exact_sum(amount).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless ``denominator`` is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
