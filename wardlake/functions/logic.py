"""Helpers for combining conditions and looking up values in small constant mappings."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small mapping and return the value as a string, or null if there is none."""
    mapping_json = json.dumps(
        {str(name): str(value) for name, value in mapping.items() if value is not None}
    )
    return try_element_at(
        from_json(lit(mapping_json), "map<string,string>"), key.cast("string")
    )
