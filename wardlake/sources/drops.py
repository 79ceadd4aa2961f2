"""Parse CSV file drops from raw lines, using each file's own header to handle schema drift.

Senders order their columns differently and add new ones over time. Spark's CSV reader applies one schema
by position to all files and would silently misalign the columns.
"""

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
)

from wardlake.functions.keys import claim_sender
from wardlake.operators.joins import lookup
from wardlake.storage.scratch import materialize

# Expected columns of the claim and procedure code files, using their bronze names.
CLAIM_COLUMNS = (
    "Claim_ID",
    "Original_Claim_ID",
    "Encounter_ID",
    "Patient_ID",
    "Payor_ID",
    "Procedure_Code",
    "Service_Date",
    "Claim_Date",
    "Claim_Amount",
    "Paid_Amount",
    "Claim_Status",
    "Status_Date",
    "Payor_Note",
    "Batch_Ref",
    "Denial_Reason",
)
CPT_COLUMNS = (
    "cpt_codes",
    "procedure_code_category",
    "procedure_code_descriptions",
    "code_status",
)

# Metadata columns added by the readers. A source column with the same name is kept under a suffixed name.
_PROVENANCE_COLUMNS = ("file_path", "load_ts", "datasource")
# Matches one field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'


@dataclass(frozen=True)
class FileDrop:
    """Records parsed from a set of files, with the file count and output column name for each header name."""

    records: DataFrame
    files_with_column: dict[str, int]
    stored_as: dict[str, str]


def read_claim_drop(
    lines_df: DataFrame,
    expected: Sequence[str] = CLAIM_COLUMNS,
    stored: Sequence[str] = (),
) -> FileDrop:
    """Parse claim records with their ``file_path``, deriving the hospital from the path as ``datasource``."""
    file_drop = read_drop(lines_df, expected, stored)
    return replace(
        file_drop,
        records=file_drop.records.withColumn("datasource", claim_sender("file_path")),
    )


def read_cpt_drop(lines_df: DataFrame) -> FileDrop:
    """Parse procedure code records with their ``file_path``, matching headers case-insensitively."""
    return read_drop(lines_df, CPT_COLUMNS, lower_case=True)


def read_drop(
    lines_df: DataFrame,
    expected: Sequence[str] = (),
    stored: Sequence[str] = (),
    lower_case: bool = False,
) -> FileDrop:
    """Parse each non-empty line after a file's header into a record of untrimmed strings.

    The schema is the union of ``expected`` and all header columns, with spaces replaced by underscores.
    A value is null if its file lacks the column, its record is too short or its field is empty. Fields beyond
    the header are dropped. Each record keeps its ``file_path`` and, if present in the input, its ``load_ts``.

    A header with duplicate columns raises ``ValueError``. Spark column names are case-insensitive, so a name that
    differs only by case from another file's column, an expected one or an already ``stored`` one gets a suffix.
    """
    header_text = lower("line_text") if lower_case else col("line_text")
    header_names = split_fields(translate(header_text, " ", "_")).alias("names")
    headers_df = materialize(
        lines_df.filter(col("line_no") == 1).select("file_path", header_names)
    )
    file_counts = _count_files_per_column(headers_df)
    columns = list(dict.fromkeys([*expected, *sorted(file_counts)]))
    column_mapping = _resolve_column_names(columns, stored)

    positions = transform(
        lit(columns).cast("array<string>"), lambda name: array_position("names", name)
    )
    positions_df = headers_df.select(
        "file_path", positions.cast("array<int>").alias("positions")
    )
    records_df = lines_df.filter((col("line_no") > 1) & (col("line_text") != ""))
    # Use a generator instead of a projection so pushed-down filters do not re-split the line for every predicate.
    fields = explode(array(split_fields(col("line_text"))))
    parsed_df = lookup(records_df, positions_df, ["file_path"], "inner").withColumn(
        "fields", fields
    )
    value_exprs = [
        f"nullif(get(fields, positions[{index}] - 1), '')"
        for index in range(len(columns))
    ]
    provenance_columns = [
        name for name in _PROVENANCE_COLUMNS if name in lines_df.columns
    ]
    records_df = parsed_df.selectExpr(*value_exprs, *provenance_columns).toDF(
        *column_mapping.values(), *provenance_columns
    )
    return FileDrop(records_df, file_counts, column_mapping)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of values at every comma outside double quotes."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _count_files_per_column(headers_df: DataFrame) -> dict[str, int]:
    """Count the files that contain each column, raising ``ValueError`` if a header has duplicate columns.

    Only one row per column name is collected to the driver, regardless of the number of files.
    """
    fields_df = headers_df.select(
        "file_path", "names", posexplode("names").alias("position", "name")
    ).filter("name != ''")
    is_duplicate = expr(
        "array_position(transform(names, other -> lower(other)), lower(name)) <= position"
    )
    column_stats = (
        fields_df.groupBy("name")
        .agg(count("*"), F.min(when(is_duplicate, col("file_path"))))
        .collect()
    )
    for name, _, invalid_file_path in column_stats:
        if invalid_file_path is not None:
            raise ValueError(f"header names collide as {name!r} in {invalid_file_path}")
    return {name: file_count for name, file_count, _ in column_stats}


def _resolve_column_names(
    names: Iterable[str], stored: Sequence[str]
) -> dict[str, str]:
    """Map each name to its output column. Collisions get a hash of the name as a suffix, so it is stable across loads."""
    canonical_names = {name.lower(): name for name in stored} | dict.fromkeys(
        _PROVENANCE_COLUMNS
    )
    return {
        name: (
            name
            if canonical_names.setdefault(name.lower(), name) == name
            else f"{name}_{zlib.crc32(name.encode()):08x}"
        )
        for name in names
    }
