"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Tab\tand\vvertical\ftab\r\nand  two spaces",
    "no break em\u0085next line\x1cseparator\x00null",
    "ÉCOLE école école İstanbul ΟΔΟΣ Straße",
    "日本語のテキスト 😀 👩‍👩‍👧",
    "x" * 3_000,
]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "text_key",
    "line",
    "lines",
    "words",
    "result",
    "fingerprint",
    "kept",
    "score",
    "spans",
    "label",
    "a.b c",
]


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of random words. Different seeds produce texts with no passages in common."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
        for _ in range(words)
    ]
    return " ".join(
        word + "." * (index % 12 == 11) for index, word in enumerate(tokens)
    ).capitalize()


def table(spark: SparkSession, rows, **columns: pa.DataType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column whose value is its own name."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def expected_passthrough_rows(rows) -> list[tuple]:
    """Return ``rows`` extended with the values that ``with_conflicting_columns`` adds."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
