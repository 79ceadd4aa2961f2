"""Declared schemas for all input tables."""

from dataclasses import dataclass
from enum import Enum


class ColumnKind(Enum):
    """The logical type of a source column that arrives as a string."""

    TEXT = "text"
    LONG_TEXT = "long text"
    DATE = "date"
    AMOUNT = "amount"
    INTEGER = "integer"


# Maximum text column lengths, in characters, in the hospitals' databases.
MAX_LENGTHS = {ColumnKind.TEXT: 50, ColumnKind.LONG_TEXT: 100}
HOSPITALS = ("hosa", "hosb")


@dataclass(frozen=True, eq=False)
class Extract:
    """One source schema for an entity. Every column arrives as a string and is declared required.

    ``hospital`` is set when the table covers a single hospital and therefore has no ``hospital`` column.
    ``watermark`` is the change date column as spelled in the source; entities without one are loaded in full.
    """

    table: str
    entity: str
    columns: dict[str, ColumnKind]
    hospital: str | None = None
    watermark: str | None = None

    @property
    def key(self) -> str:
        """The declared primary key, always the first column."""
        return next(iter(self.columns))

    @property
    def hospitals(self) -> tuple[str, ...]:
        return (self.hospital,) if self.hospital else HOSPITALS

    @property
    def input_columns(self) -> dict[str, str]:
        """The columns of the input table with their Spark types."""
        string_cols = [*self.columns] if self.hospital else [*self.columns, "hospital"]
        return dict.fromkeys(string_cols, "string") | {"load_ts": "timestamp_ntz"}

    def values_through(self, *names: str) -> list[str]:
        """Return the non-key columns up to and including whichever of ``names`` comes last in the schema.

        When deduplicating to the greatest row in column order, later columns cannot affect the values of ``names``.
        """
        _, *value_cols = self.columns
        return value_cols[: max(map(value_cols.index, names)) + 1]


# Schemas of the hospitals' EMR tables, with columns in source order.
DEPARTMENTS = Extract(
    "emr_departments",
    "departments",
    {"deptid": ColumnKind.TEXT, "name": ColumnKind.TEXT},
)
PROVIDERS = Extract(
    "emr_providers",
    "providers",
    {
        "providerid": ColumnKind.TEXT,
        "firstname": ColumnKind.TEXT,
        "lastname": ColumnKind.TEXT,
        "specialization": ColumnKind.TEXT,
        "deptid": ColumnKind.TEXT,
        "npi": ColumnKind.INTEGER,
    },
)
PATIENTS_A = Extract(
    "emr_patients_a",
    "patients",
    {
        "patientid": ColumnKind.TEXT,
        "firstname": ColumnKind.TEXT,
        "lastname": ColumnKind.TEXT,
        "middlename": ColumnKind.TEXT,
        "ssn": ColumnKind.TEXT,
        "phonenumber": ColumnKind.TEXT,
        "gender": ColumnKind.TEXT,
        "dob": ColumnKind.DATE,
        "address": ColumnKind.LONG_TEXT,
        "modifieddate": ColumnKind.DATE,
    },
    hospital="hosa",
    watermark="ModifiedDate",
)
PATIENTS_B = Extract(
    "emr_patients_b",
    "patients",
    {
        "id": ColumnKind.TEXT,
        "f_name": ColumnKind.TEXT,
        "l_name": ColumnKind.TEXT,
        "m_name": ColumnKind.TEXT,
        "ssn": ColumnKind.TEXT,
        "phonenumber": ColumnKind.TEXT,
        "gender": ColumnKind.TEXT,
        "dob": ColumnKind.DATE,
        "address": ColumnKind.LONG_TEXT,
        "updated_date": ColumnKind.DATE,
    },
    hospital="hosb",
    watermark="Updated_Date",
)
ENCOUNTERS = Extract(
    "emr_encounters",
    "encounters",
    {
        "encounterid": ColumnKind.TEXT,
        "patientid": ColumnKind.TEXT,
        "encounterdate": ColumnKind.DATE,
        "encountertype": ColumnKind.TEXT,
        "providerid": ColumnKind.TEXT,
        "departmentid": ColumnKind.TEXT,
        "procedurecode": ColumnKind.INTEGER,
        "inserteddate": ColumnKind.DATE,
        "modifieddate": ColumnKind.DATE,
    },
    watermark="ModifiedDate",
)
TRANSACTIONS = Extract(
    "emr_transactions",
    "transactions",
    {
        "transactionid": ColumnKind.TEXT,
        "encounterid": ColumnKind.TEXT,
        "patientid": ColumnKind.TEXT,
        "providerid": ColumnKind.TEXT,
        "deptid": ColumnKind.TEXT,
        "visitdate": ColumnKind.DATE,
        "servicedate": ColumnKind.DATE,
        "paiddate": ColumnKind.DATE,
        "visittype": ColumnKind.TEXT,
        "amount": ColumnKind.AMOUNT,
        "amounttype": ColumnKind.TEXT,
        "paidamount": ColumnKind.AMOUNT,
        "claimid": ColumnKind.TEXT,
        "payorid": ColumnKind.TEXT,
        "procedurecode": ColumnKind.INTEGER,
        "icdcode": ColumnKind.TEXT,
        "lineofbusiness": ColumnKind.TEXT,
        "medicaidid": ColumnKind.TEXT,
        "medicareid": ColumnKind.TEXT,
        "insertdate": ColumnKind.DATE,
        "modifieddate": ColumnKind.DATE,
    },
    watermark="ModifiedDate",
)

EXTRACTS = (DEPARTMENTS, PROVIDERS, PATIENTS_A, PATIENTS_B, ENCOUNTERS, TRANSACTIONS)
INCREMENTAL_EXTRACTS = tuple(extract for extract in EXTRACTS if extract.watermark)
ENTITIES = tuple(dict.fromkeys(extract.entity for extract in EXTRACTS))

_LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
_RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "http_status": "int",
    "body": "string",
    "load_ts": "timestamp_ntz",
}

INPUT_TABLES = {
    **{extract.table: extract.input_columns for extract in EXTRACTS},
    "claim_lines": _LINE_COLUMNS | {"load_ts": "timestamp_ntz"},
    "cpt_lines": _LINE_COLUMNS,
    "icd_responses": _RESPONSE_COLUMNS | {"url": "string"},
    "npi_search_responses": _RESPONSE_COLUMNS
    | {"search_state": "string", "search_city": "string"},
    "npi_detail_responses": _RESPONSE_COLUMNS | {"npi": "string"},
}


def get_entity_extracts(entity: str) -> list[Extract]:
    """Return the extracts for an entity. The first one defines the canonical column names."""
    if entity not in ENTITIES:
        raise ValueError(f"{entity!r} is none of {ENTITIES}")
    return [extract for extract in EXTRACTS if extract.entity == entity]


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {spark_type}" for name, spark_type in columns.items())
