"""Helpers for building small test input tables. All names, identifiers and addresses are synthetic."""

import json
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.sources.registries import ICD_ROOT_URL
from wardlake.sources.schemas import INPUT_TABLES, PATIENTS_B

Q1, Q2, Q3, Q4 = LOADS = [
    datetime(2024, month, day, 23, 30)
    for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_request_ids = count(10**12)


class InputFolder:
    """An input directory that tests populate one file at a time."""

    def __init__(self, folder: Path):
        self.folder, self.path = folder, str(folder)
        self._files = count()

    def add(self, table: str, rows: list[dict]) -> str:
        """Append a Parquet file to a table and return the input directory."""
        schema = pa.schema(
            (name, _ARROW_TYPES[type_name])
            for name, type_name in INPUT_TABLES[table].items()
        )
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"{next(self._files)}.parquet",
        )
        return self.path

    def add_file(self, relative_path: str, text: str) -> str:
        """Write a raw file as a source system would deliver it and return the input directory."""
        file_path = self.folder / relative_path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(text.encode())
        return self.path

    def deliver(self, source_dir: str, table_names, loads) -> str:
        """Copy the selected loads of the given tables from another input directory."""
        for table in table_names:
            self.add(
                table,
                [
                    row
                    for row in read_rows(source_dir, table)
                    if row.get("load_ts", Q1) in loads
                ],
            )
        return self.path


def read_rows(input_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def charge(transactionid, load_ts=Q1, **values) -> dict:
    defaults = {
        "encounterid": "E1",
        "patientid": "P1",
        "providerid": "PR1",
        "deptid": "D1",
        "visitdate": "2024-01-10",
        "servicedate": "2024-01-10",
        "amount": "100.00",
        "paidamount": "0.00",
        "payorid": "PAY1",
        "procedurecode": "00100",
        "modifieddate": "2024-01-10",
        "hospital": "hosa",
    }
    return {"transactionid": transactionid, "load_ts": load_ts} | defaults | values


def encounter(encounterid, load_ts=Q1, **values) -> dict:
    defaults = {
        "patientid": "P1",
        "encounterdate": "2024-01-10",
        "encountertype": "Inpatient",
        "providerid": "PR1",
        "departmentid": "D1",
        "modifieddate": "2024-01-10",
        "hospital": "hosa",
    }
    return {"encounterid": encounterid, "load_ts": load_ts} | defaults | values


def patient(patientid, load_ts=Q1, **values) -> dict:
    defaults = {
        "firstname": "Ada",
        "lastname": "Example",
        "middlename": None,
        "ssn": None,
        "phonenumber": None,
        "gender": "F",
        "dob": "1980-05-17",
        "address": None,
        "modifieddate": "2024-01-10",
    }
    return {"patientid": patientid} | defaults | values | {"load_ts": load_ts}


def in_second_layout(row: dict) -> dict:
    """Rename the columns of a ``patient`` row to match hospital B's schema."""
    return dict(zip(PATIENTS_B.input_columns, row.values(), strict=True))


def make_provider_row(providerid, load_ts=Q1, **values) -> dict:
    defaults = {
        "firstname": "Bo",
        "lastname": "Sample",
        "specialization": "Surgery",
        "deptid": "D1",
        "hospital": "hosa",
    }
    return {"providerid": providerid, "load_ts": load_ts} | defaults | values


def make_file_line_rows(path: str, *lines: str, load_ts=Q1) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text, "load_ts": load_ts}
        for line_no, text in enumerate(lines, start=1)
    ]


def make_api_response(body, load_ts=Q1, http_status=200, **request_params) -> dict:
    """Build an API response row with an increasing request ID. A non-null, non-string body is serialized as JSON."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "request_id": next(_request_ids),
        "http_status": http_status,
        "body": body_text,
        "load_ts": load_ts,
    } | request_params


def make_icd_leaf(code: str, title: str = "wording", load_ts=Q1) -> dict:
    return make_api_response(
        {"code": code, "title": {"@value": title}}, load_ts, url=code
    )


def make_icd_crawl(titles_by_code: dict[str, str], load_ts=Q1) -> list[dict]:
    """Build the API responses for an ICD tree with a root node and one leaf per code."""
    leaves = [
        make_icd_leaf(code, title, load_ts) for code, title in titles_by_code.items()
    ]
    return [
        make_api_response({"child": list(titles_by_code)}, load_ts, url=ICD_ROOT_URL),
        *leaves,
    ]
