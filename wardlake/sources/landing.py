"""Read and write raw files in the landing zone, which has one folder per input table::

    emr_<entity>/load_ts=<time>/hospital=<name>/*.csv    extracts, each with a header
    claim_lines/load_ts=<time>/*.csv                     claim files, named by their sender
    cpt_lines/*.csv                                      the procedure code list
    <registry>_responses/load_ts=<time>/*.json           saved API responses, one JSON object per line

Timestamps are escaped like Spark partition values, with ``%3A`` for each colon.
"""

from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    from_csv,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from wardlake.functions.quoting import literal
from wardlake.operators.running import with_running_total
from wardlake.operators.shaping import empty_dataframe
from wardlake.sources.schemas import EXTRACTS, INPUT_TABLES, to_ddl
from wardlake.storage.files import Folder
from wardlake.storage.scratch import materialize

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain line breaks, so Spark's CSV reader cannot split a file across tasks. Written files are capped to
# suit one task, and files over LARGE_FILE_BYTES are split into records here instead. Both paths give the same rows.
RECORDS_PER_FILE = 1_000_000
LARGE_FILE_BYTES = 512 * 1024 * 1024

_LOAD_FOLDER_PREFIX = "load_ts="
_LINES_PER_SLICE = 1_000_000
_EXTRACTS_BY_TABLE = {extract.table: extract for extract in EXTRACTS}


def get_load_folder(landing_dir: str, table: str, load: str) -> str:
    """Return the path of a load's partition folder."""
    return f"{landing_dir}/{table}/{_LOAD_FOLDER_PREFIX}{quote(load, safe=' ')}"


def list_landed_loads(spark: SparkSession, landing_dir: str, table: str) -> list[str]:
    """List the loads of a table that have files, oldest first."""
    folder_names = Folder(spark, f"{landing_dir}/{table}").names()
    loads = [unquote(name.removeprefix(_LOAD_FOLDER_PREFIX)) for name in folder_names]
    return [
        load
        for load in loads
        if Folder(spark, get_load_folder(landing_dir, table, load)).names()
    ]


def write_landed(df: DataFrame, folder: str) -> None:
    """Write an extract as CSV files to a new folder, partitioned by ``load_ts`` and ``hospital`` where present."""
    writer = df.write.partitionBy(
        [name for name in ("load_ts", "hospital") if name in df.columns]
    )
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        folder, lineSep="\n"
    )


def read_landed(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, table: str
) -> DataFrame:
    """Read a table's landed files with its declared schema, as a batch or a stream.

    For extracts, empty strings are read as null and a header that does not match the schema fails the job. Claim
    and procedure code files are returned as text lines that still need ``with_line_numbers``.
    """
    folder = f"{landing_dir}/{table}"
    columns = INPUT_TABLES[table]
    if table in _EXTRACTS_BY_TABLE:
        schema = dict.fromkeys(
            [*_EXTRACTS_BY_TABLE[table].columns, "hospital"], "string"
        ) | {"load_ts": "timestamp_ntz"}
        df = (
            reader.schema(to_ddl(schema))
            .options(**CSV_OPTIONS)
            .csv(folder, multiLine=True, enforceSchema=False)
        )
        return df.select(*schema)
    if "line_text" in columns:
        schema = {
            name: dtype
            for name, dtype in columns.items()
            if name in ("line_text", "load_ts")
        }
        return (
            reader.schema(to_ddl(schema))
            .text(folder)
            .select("_metadata.file_path", "_metadata.file_block_start", "*")
        )
    return reader.schema(to_ddl(columns)).json(folder, mode="FAILFAST")


def read_landed_loads(
    spark: SparkSession, landing_dir: str, table: str, wanted: Column
) -> DataFrame:
    """Batch-read the loads matching ``wanted``, numbering text lines and handling large and CRLF extract files."""
    if _has_no_files(spark, f"{landing_dir}/{table}"):
        return empty_dataframe(spark, to_ddl(INPUT_TABLES[table]))
    df = read_landed(spark.read, landing_dir, table).filter(wanted)
    if table not in _EXTRACTS_BY_TABLE:
        return with_line_numbers(df) if "line_text" in df.columns else df

    partition_cols = _partition_columns(table)
    is_large = col("_metadata.file_size") > LARGE_FILE_BYTES
    lines_df = spark.read.schema(to_ddl({"line_text": "string"} | partition_cols)).text(
        f"{landing_dir}/{table}", lineSep="\n"
    )
    lines_df = lines_df.filter(wanted).select(
        "_metadata.file_path", "_metadata.file_block_start", "*"
    )
    large_files, crlf_files = _find_large_and_crlf_files(
        lines_df.withColumn("is_large", is_large)
    )
    df = df.filter(~is_large)
    if crlf_files:
        # Without an explicit lineSep, the parser normalises CRLF inside values to LF.
        is_crlf = expr(
            f"_metadata.file_path IN ({', '.join(map(literal, crlf_files))})"
        )
        crlf_df = read_landed(spark.read.option("lineSep", "\r\n"), landing_dir, table)
        df = df.filter(~is_crlf).union(crlf_df.filter(is_crlf))
    if large_files:
        records = _assemble_multiline_records(
            with_line_numbers(lines_df.filter(is_large)), list(partition_cols)
        )
        parsed_df = _parse_records(
            records, list(_EXTRACTS_BY_TABLE[table].columns)
        ).select("values.*", *partition_cols)
        df = df.unionByName(parsed_df, allowMissingColumns=True)
    return df


def list_landed_files(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """List the ``path``, ``length`` and partition values of each landed file without opening it."""
    file_columns = {
        "path": "string",
        "modificationTime": "timestamp",
        "length": "bigint",
        "content": "binary",
    }
    folder = f"{landing_dir}/{table}"
    schema = to_ddl(file_columns | _partition_columns(table))
    df = (
        empty_dataframe(spark, schema)
        if _has_no_files(spark, folder)
        else spark.read.load(folder, "binaryFile", schema)
    )
    return df.drop("content")


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines read directly from files. Large files remain split across tasks."""
    if "line_no" in df.columns:
        return df
    indexed_df = df.withColumns(
        {"position": monotonically_increasing_id(), "line_no": lit(1)}
    )
    numbered_df = with_running_total(
        indexed_df,
        ["file_path"],
        ["position"],
        "line_no",
        "line_no",
        col("file_block_start"),
    )
    return materialize(numbered_df.drop("position", "file_block_start"))


def _has_no_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has no files, in which case Spark cannot discover the partition columns."""
    return spark.read.load(folder, "binaryFile").select("path").isEmpty()


def _partition_columns(table: str) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in INPUT_TABLES[table].items()
        if name in ("load_ts", "hospital")
    }


def _find_large_and_crlf_files(lines_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the paths of large files, and of the remaining files whose header ends in CRLF.

    Collecting them to the driver is safe because Spark's own file listing is larger.
    """
    first_blocks_df = lines_df.filter(col("file_block_start") == 0).withColumn(
        "position", monotonically_increasing_id()
    )
    is_crlf = min_by(col("line_text").endswith("\r"), "position").alias("is_windows")
    files = (
        first_blocks_df.groupBy("file_path", "is_large")
        .agg(is_crlf)
        .filter("is_large OR is_windows")
        .collect()
    )
    return [path for path, is_large, _ in files if is_large], [
        path for path, is_large, _ in files if not is_large
    ]


def _assemble_multiline_records(
    lines_df: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Merge numbered lines into CSV records.

    A line with an odd number of quotes opens a multiline value, and the next such line closes it.
    """
    has_odd_quotes = (
        octet_length("line_text") - octet_length(replace("line_text", lit('"')))
    ) % 2 == 1
    bounds_df = lines_df.filter(has_odd_quotes).select(
        "file_path", "line_no", lit(1).alias("seen")
    )
    bounds_df = with_running_total(
        bounds_df,
        ["file_path"],
        ["line_no"],
        "seen",
        "seen",
        floor(col("line_no") / _LINES_PER_SLICE),
    )
    unclosed_error = raise_error(
        concat(lit("a quote is never closed in "), "file_path")
    )
    line_range = when(
        count("*") == 2, sequence(F.min("line_no"), F.max("line_no"))
    ).otherwise(unclosed_error)
    spans_df = bounds_df.groupBy("file_path", ceil(col("seen") / 2)).agg(
        line_range.alias("lines")
    )
    multiline_df = materialize(
        spans_df.selectExpr(
            "file_path", "lines[0] AS first_line", "explode(lines) AS line_no"
        )
    )

    text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    join_keys = ["file_path", "line_no"]
    merged_df = (
        lines_df.join(multiline_df, join_keys)
        .groupBy("file_path", *partition_cols, "first_line")
        .agg(text.alias("line_text"))
    )
    return lines_df.join(multiline_df, join_keys, "left_anti").unionByName(
        merged_df.withColumnRenamed("first_line", "line_no")
    )


def _parse_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """Validate each file's header against ``columns`` and parse the data records into a ``values`` struct."""
    text = regexp_replace("line_text", r"\r\z", "")
    schema = to_ddl(dict.fromkeys(columns, "string"))
    options = CSV_OPTIONS | {"multiLine": True}
    header = from_csv(
        lower(ltrim(text, lit("\ufeff"))), f"{schema}, surplus string", options
    )
    is_valid_header = (
        array(*(header[name] for name in columns)).eqNullSafe(lit(columns))
        & header["surplus"].isNull()
    )
    if invalid_header := records.filter(
        (col("line_no") == 1) & ~is_valid_header
    ).first():
        raise ValueError(
            f"the CSV header of {invalid_header.file_path} is not {columns}"
        )
    return records.filter((col("line_no") > 1) & (text != "")).withColumn(
        "values", from_csv(text, schema, options)
    )
