"""Inject dirty data into the sample tables: edge-case values, conflicting duplicates and hot keys.

The malformed values and documents here are synthetic.
"""

import random
from pathlib import Path

from tests.rows import (
    LOADS,
    Q2,
    Q4,
    InputFolder,
    make_file_line_rows,
    read_rows,
    make_api_response,
)
from wardlake.operators.history import HOT_KEY_ROW_THRESHOLD
from wardlake.sources.schemas import EXTRACTS, INPUT_TABLES, Extract, ColumnKind

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "null",
    " padded ",
    "\ttab",
    "#hash",
    'a,"b"\\',
    '"',
    "line\nbreak",
    "return\r",
    "both\r\nends",
    "é",
    "é",
    "～",
    "\U0001f600",
    "x" * 5_000,
]
EDGE_CASE_VALUES = {
    ColumnKind.TEXT: EDGE_CASE_TEXTS,
    ColumnKind.LONG_TEXT: EDGE_CASE_TEXTS,
    ColumnKind.DATE: [
        "",
        "2024-02-30",
        "2024-1-5",
        "2024-01-05\n",
        "03/14/2024",
        "2000-02-29",
        "1900-01-01",
        "2026-07-04",
    ],
    ColumnKind.AMOUNT: [
        "",
        "-0.00",
        "0",
        "12.5",
        "12.50",
        "-7",
        "999999999999.99",
        "1e3",
        "$12.50",
        "12,50",
        ".5",
        "1.234",
    ],
    ColumnKind.INTEGER: ["", "007", "100", "00100", "9" * 19, "-1", "12a"],
}
_EDGE_CASE_ROWS = {
    "claim_lines": [
        *make_file_line_rows(
            "drop/hospital2/hospital10.csv",
            'Claim Status,"Claim ID",Original Claim ID,Claim Amount,Claim Date,Payor Note,Portal.Ref',
            'DENIED,X1,,10.5,2024-05-01,"a, ""b"" \\",7',
            "denied,X2,X1,n/a,2024-02-30",
            "Paid,X3,X2,1,2024-08-01,,,surplus,",
            ",LOOP1,LOOP2",
            ",LOOP2,LOOP1",
            ",TAIL,LOOP1",
            "",
            " ",
            '"",""',
            load_ts=Q2,
        ),
        *make_file_line_rows("drop/Hospital2.csv", "Claim ID", "X1", "X1", load_ts=Q4),
        *make_file_line_rows(
            "drop/hospital2 header only.csv", "Claim ID,Never Filled", load_ts=Q4
        ),
    ],
    "cpt_lines": make_file_line_rows(
        "more.csv",
        "PROCEDURE CODE DESCRIPTIONS,cpt codes",
        "one,00100",
        " ,0100",
        ",1",
        "x",
    ),
    "npi_search_responses": [
        make_api_response(body, Q4, search_state="ca", search_city="LOS ANGELES")
        for body in (
            {"results": [{"number": "1"}, None, {}, {"number": "1"}, {"number": "2"}]},
            {"results": None},
            [],
        )
    ],
    "npi_detail_responses": [
        make_api_response(
            {
                "results": [
                    {"number": "1", "basic": None},
                    {"enumeration_type": "NPI-1"},
                ]
            },
            Q4,
            npi="1",
        ),
        make_api_response([{"results": [{"number": "in an array"}]}], Q4, npi="1"),
        make_api_response({"results": [{"number": "2"}]}, Q4, npi="2"),
        make_api_response({}, Q4, npi="2"),
    ],
}


def write_dirty_tables(source: Path, target: Path, seed: int = 1) -> str:
    """Copy all input tables, append dirty rows, and return the new input directory."""
    rng = random.Random(seed)
    inputs = InputFolder(target)
    extracts = {extract.table: extract for extract in EXTRACTS}
    for table in INPUT_TABLES:
        rows = read_rows(source, table)
        inputs.add(table, rows)
        inputs.add(
            table,
            (
                _generate_dirty_rows(rows, extracts[table], rng)
                if table in extracts
                else _EDGE_CASE_ROWS.get(table, [])
            ),
        )
    return inputs.path


def _generate_dirty_rows(
    rows: list[dict], extract: Extract, rng: random.Random
) -> list[dict]:
    """Generate rows with each column's edge-case values, exact duplicates, and one key above the hot-key threshold."""

    def sample_row() -> dict:
        return rng.choice(rows) | {"load_ts": rng.choice(LOADS)}

    edge_case_rows = [
        sample_row() | {name: value}
        for name, kind in extract.columns.items()
        for value in (None, *EDGE_CASE_VALUES[kind])
    ]
    hot_key = {
        name: rows[1][name] for name in (extract.key, "hospital") if name in rows[1]
    }
    hot_key_rows = [sample_row() | hot_key for _ in range(HOT_KEY_ROW_THRESHOLD + 20)]
    return [
        *edge_case_rows,
        *rng.choices(edge_case_rows, k=20),
        *hot_key_rows,
        sample_row() | dict.fromkeys(extract.columns),
    ]
