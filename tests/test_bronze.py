"""Tests for bronze-layer ingestion. The malformed files and documents here are synthetic."""

import csv
import io
import json

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from tests.roughening import EDGE_CASE_TEXTS
from tests.rows import (
    Q1,
    Q2,
    Q3,
    charge,
    make_file_line_rows,
    make_icd_crawl,
    make_icd_leaf,
    make_api_response,
)
from wardlake.plans import bronze
from wardlake.quality.deliveries import emr_schema_violations
from wardlake.sources import landing
from wardlake.sources.drops import read_drop
from wardlake.sources.inputs import read_input
from wardlake.sources.landing import get_load_folder, write_landed
from wardlake.sources.registries import ICD_ROOT_URL, parse_npi_listings
from wardlake.sources.schemas import DEPARTMENTS, EXTRACTS, TRANSACTIONS


def landing_path(table, file_name, load_ts=Q1):
    return f"{get_load_folder('.', table, str(load_ts))}/{file_name}"


@pytest.fixture(params=["small files", "large files"])
def any_file_size(request, monkeypatch):
    if request.param == "large files":
        monkeypatch.setattr(landing, "LARGE_FILE_BYTES", 0)


def test_csv_extract_round_trips_edge_case_values(
    spark, inputs, tmp_path, any_file_size
):
    texts = [*EDGE_CASE_TEXTS, "\\", '""', "\\N", "007", "﻿mark", None]
    rows = [
        {
            "deptid": text,
            "name": text,
            "hospital": "hosa",
            "load_ts": Q1.replace(microsecond=5),
        }
        for text in texts
    ]
    source_df = read_input(
        spark, inputs.add("emr_departments", rows), "emr_departments"
    )
    write_landed(source_df, f"{tmp_path}/emr_departments")
    expected = [
        (row["deptid"] or None, row["name"] or None, "hosa", row["load_ts"])
        for row in rows
    ]
    assert_same_rows(read_input(spark, str(tmp_path), "emr_departments"), expected)


def test_csv_extract_accepts_crlf_and_mixed_case_header(spark, inputs, any_file_size):
    text = 'DeptID,Name\r\nD1,"Ear, Nose"\r\nD2,Eye\r\n\r\n"a\nb","a\r\nb"\r\n'
    inputs.add_file(landing_path("emr_departments", "hospital=hosb/a.csv"), text)
    expected = [
        ("D1", "Ear, Nose", "hosb", Q1),
        ("D2", "Eye", "hosb", Q1),
        ("a\nb", "a\r\nb", "hosb", Q1),
    ]
    assert_same_rows(read_input(spark, inputs.path, "emr_departments"), expected)


@pytest.mark.parametrize(
    "text", ["name,deptid\nEye,D1\n", "deptid\nD1\n", "deptid,name,floor\nD1,Eye,2\n"]
)
def test_csv_extract_rejects_mismatched_header(spark, inputs, text, any_file_size):
    inputs.add_file(landing_path("emr_departments", "hospital=hosa/a.csv"), text)
    with pytest.raises(Exception, match="CSV header"):
        read_input(spark, inputs.path, "emr_departments").collect()


def test_large_csv_extract_is_split_across_partitions(
    spark, configure, inputs, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(landing, "LARGE_FILE_BYTES", 1_000)
    records = [
        (f"D{number}", "one line" if number % 3 else 'a\n\n"b",\r\nc')
        for number in range(1_500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("deptid", "name"), *records])
    inputs.add_file(
        landing_path("emr_departments", "hospital=hosa/large.csv"), buffer.getvalue()
    )
    inputs.add_file(
        landing_path("emr_departments", "hospital=hosa/small.csv"),
        "deptid,name\nsmall,file\n",
    )
    rows = (
        read_input(spark, inputs.path, "emr_departments")
        .select("deptid", "name", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == sorted([*records, ("small", "file")])
    assert len({partition_id for *_, partition_id in rows}) > 4


def test_parquet_extract_rejects_schema_mismatch(spark, inputs, lake):
    for extract in EXTRACTS:
        inputs.add(extract.table, [])
    spark.range(1).toDF("surprise").write.mode("append").parquet(
        f"{inputs.path}/emr_transactions.parquet"
    )
    with pytest.raises(ValueError, match="surprise"):
        bronze.copy_new_sets(spark, inputs.path, lake, extract=TRANSACTIONS)
    with pytest.raises(ValueError, match="surprise"):
        emr_schema_violations(spark, inputs.path)


def test_only_new_hospital_loads_are_copied(spark, inputs, lake):
    bronze.copy_new_sets(
        spark,
        inputs.add("emr_transactions", [charge("T1")]),
        lake,
        extract=TRANSACTIONS,
    )
    initial_parts = lake.table("bronze.emr_transactions").parts
    inputs.add("emr_transactions", [charge("T2", hospital="hosb"), charge("T3", Q2)])
    bronze_df = bronze.copy_new_sets(spark, inputs.path, lake, extract=TRANSACTIONS)
    assert_same_rows(bronze_df.select("transactionid"), [("T1",), ("T2",), ("T3",)])
    assert initial_parts.items() < lake.table("bronze.emr_transactions").parts.items()


def test_additional_file_rewrites_only_its_own_partition(spark, inputs, lake):
    def ingest_file(file_name):
        inputs.add_file(
            landing_path("emr_departments", file_name),
            f"deptid,name\n{file_name},Eye\n",
        )
        bronze.copy_new_sets(spark, inputs.path, lake, extract=DEPARTMENTS)
        return lake.table("bronze.emr_departments")

    _, before, after = map(
        ingest_file,
        ["hospital=hosa/1.csv", "hospital=hosb/1.csv", "hospital=hosb/2.csv"],
    )
    assert after.read().distinct().count() == after.read().count() == 3
    assert [part[:4] for part, _ in before.parts.items() & after.parts.items()] == [
        "hosa"
    ]


def test_landing_folders_without_data_files_produce_empty_tables(spark, inputs, lake):
    for table in ("emr_departments", "claim_lines"):
        inputs.add_file(landing_path(table, "_SUCCESS"), "")
    assert bronze.copy_new_sets(spark, inputs.path, lake, extract=DEPARTMENTS).isEmpty()
    assert bronze.bronze_claims(spark, inputs.path, lake).isEmpty()


def test_field_parsing_round_trips_csv_writer_output(spark, inputs):
    texts = [
        text
        for text in (*EDGE_CASE_TEXTS, ",", '","', "\\", 'y"' * 50_000)
        if not {"\n", "\r"} & set(text)
    ]
    records = [(first, "middle", last) for first in texts for last in texts[:9]]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([("a", "b", "c"), *records])
    inputs.add(
        "claim_lines", make_file_line_rows("file", *buffer.getvalue().split("\n"))
    )
    parsed_df = read_drop(read_input(spark, inputs.path, "claim_lines")).records.select(
        "a", "b", "c"
    )
    assert_same_rows(
        parsed_df, [[value or None for value in record] for record in records]
    )


def test_each_claim_file_is_parsed_with_its_own_header(spark, inputs, lake):
    inputs.add_file(
        landing_path("claim_lines", "hospital1.csv"),
        "Claim ID,Claim Amount\r\nC1,10\r\n\r\nC2\r\nC3,30,x\r\n",
    )
    inputs.add_file(
        landing_path("claim_lines", "hospital2.csv", Q2),
        "﻿Portal Ref,Claim Amount,Claim ID\n7,40,C4",
    )
    bronze.bronze_claims(spark, inputs.path, lake)
    assert_same_rows(
        lake.read("bronze.claims").select(
            "Claim_ID", "Claim_Amount", "Portal_Ref", "datasource"
        ),
        [
            ("C1", "10", None, "hosa"),
            ("C2", None, None, "hosa"),
            ("C3", "30", None, "hosa"),
            ("C4", "40", "7", "hosb"),
        ],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, inputs):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    inputs.add_file(
        "cpt_lines/codes.csv", "".join(f"{number}\n" for number in range(1, 3_001))
    )
    lines_df = read_input(spark, inputs.path, "cpt_lines").select(
        "line_no", "line_text"
    )
    assert_same_rows(lines_df, [(number, str(number)) for number in range(1, 3_001)])


@pytest.mark.parametrize("header", ["Claim ID,Claim_ID", "Claim ID,claim id"])
def test_colliding_claim_headers_are_rejected_before_any_write(
    spark, inputs, lake, header
):
    with pytest.raises(ValueError, match="collide"):
        bronze.bronze_claims(
            spark,
            inputs.add("claim_lines", make_file_line_rows("file", header, "1,2")),
            lake,
        )
    assert lake.tables() == []


def test_header_resembling_existing_column_gets_separate_column(spark, inputs, lake):
    inputs.add(
        "claim_lines",
        make_file_line_rows(
            "hospital1", "Claim ID,Payor note,File Path,datasource", "C1,a,b,c"
        ),
    )
    claims_df = bronze.bronze_claims(spark, inputs.path, lake)
    assert_same_rows(
        claims_df.select("Claim_ID", "Payor_Note", "datasource"), [("C1", None, "hosa")]
    )
    assert {"a", "b", "c", "hospital1"} < set(lake.read("bronze.claims").first())
    codes_df = bronze.bronze_cpt_codes(
        spark,
        inputs.add(
            "cpt_lines", make_file_line_rows("file", "CPT Codes,DataSource", "1,x")
        ),
    )
    assert_same_rows(codes_df, [("1", None, None, None)])


def test_schema_evolution_keeps_both_columns_when_name_changes_case(spark, inputs):
    for load_ts, header in ((Q1, "Batch Ref"), (Q2, "BATCH REF"), (Q3, "BATCH REF")):
        inputs.add(
            "claim_lines",
            make_file_line_rows(f"file {load_ts}", header, "7", load_ts=load_ts),
        )
    report_df = bronze.claims_schema_evolution(spark, inputs.path)
    later_rows = [
        (load_ts, *column)
        for load_ts in (Q2, Q3)
        for column in (("Batch_Ref", Q1, 0), ("BATCH_REF", Q2, 1))
    ]
    assert_same_rows(
        report_df.drop("files_with_column", "row_count"),
        [(Q1, "Batch_Ref", Q1, 1), *later_rows],
    )


def test_response_body_must_be_a_single_valid_json_object(spark, inputs):
    page = '{"results":[{"number":"1"}]}'
    bodies = [
        page + suffix
        for suffix in (
            " junk }",
            "}",
            "{}",
            ",{}",
            ',{"seal":"0"}',
            "]}",
            ']}{"values":[{}',
        )
    ]
    bodies += [
        ' {"seal":5,"results":[{"number":"} whole"}]}\n',
        "{'results':[{'number':'2'}]}",
    ]
    inputs.add(
        "npi_search_responses",
        [
            make_api_response(body, search_state="CA", search_city="X")
            for body in bodies
        ],
    )
    assert_same_rows(
        parse_npi_listings(read_input(spark, inputs.path, "npi_search_responses")),
        [(Q1, "} whole")],
    )


def test_cpt_headers_that_collide_after_normalization_are_rejected(spark, inputs):
    with pytest.raises(ValueError, match="collide"):
        bronze.bronze_cpt_codes(
            spark,
            inputs.add("cpt_lines", make_file_line_rows("file", "CPT Codes,cpt_codes")),
        )


def test_icd_tree_traversal_uses_latest_valid_response_per_url(spark, inputs, lake):
    children = ["A", "group", "empty", "untitled", "blank", "gone"]
    responses = [
        make_api_response({"child": children}, url="start"),
        make_api_response(
            {"code": "G", "title": {}, "child": ["A", "start"]}, url="group"
        ),
        make_icd_leaf("A", "outdated"),
        make_icd_leaf("A", "last"),
        make_api_response('{"code": "A", "title": {"@value": "cut off"}', url="A"),
        make_api_response(
            {"code": "A", "title": {"@value": "refused"}}, http_status=429, url="A"
        ),
        make_api_response({"code": "E", "title": {}, "child": []}, url="empty"),
        make_api_response({"code": "U"}, url="untitled"),
        make_api_response({"code": "B", "title": {}, "child": None}, url="blank"),
        make_icd_leaf("unreachable"),
    ]
    codes_df = bronze.bronze_icd_codes(
        spark, inputs.add("icd_responses", responses), lake, root_url="start"
    )
    assert_same_rows(
        codes_df.select("icd_code", "code_description"),
        [("A", "last"), ("A", "last"), ("B", "")],
    )
    assert_same_rows(lake.read("audit.icd_dead_links"), [(Q1, "start", "gone")])


def test_icd_responses_are_read_from_json_and_rerun_overwrites_codes(
    spark, inputs, lake
):
    def write_responses(file_name, responses):
        json_lines = [
            json.dumps(
                {key: value for key, value in response.items() if key != "load_ts"}
            )
            for response in responses
        ]
        return inputs.add_file(
            landing_path("icd_responses", file_name), "\n".join(json_lines)
        )

    codes_df = bronze.bronze_icd_codes(
        spark, write_responses("calls.json", make_icd_crawl({"A": "first"})), lake
    )
    assert_same_rows(codes_df, [("A", "ICD-10", "first", Q1.date(), Q1.date(), True)])
    input_dir = write_responses(
        "retry.json", [make_api_response({"child": []}, url=ICD_ROOT_URL)]
    )
    assert bronze.bronze_icd_codes(spark, input_dir, lake).count() == 0


def test_npi_entries_are_flattened_and_empty_crawl_preserves_existing_rows(
    spark, inputs, lake
):
    def make_search_response(npis, load_ts):
        return make_api_response(
            {"results": [{"number": npi} for npi in npis]},
            load_ts,
            search_state="CA",
            search_city="X",
        )

    def make_detail_response(npi, enumeration_type, load_ts, **basic):
        return make_api_response(
            {
                "results": [
                    {
                        "number": npi,
                        "enumeration_type": enumeration_type,
                        "basic": basic,
                    }
                ]
            },
            load_ts,
            npi=npi,
        )

    inputs.add(
        "npi_search_responses",
        [
            make_search_response(["1", "1", "9"], Q1),
            make_search_response(["2"], Q2),
            make_search_response(["1"], Q3),
        ],
    )
    official = {
        "authorized_official_last_name": "SAMPLE",
        "authorized_official_title_or_position": "CEO",
    }
    details = [
        make_detail_response("1", "NPI-1", Q1, first_name="ADA", last_name=None),
        make_detail_response(
            "2",
            "NPI-2",
            Q2,
            first_name="UNUSED",
            organization_name="CLINIC",
            **official,
        ),
        make_detail_response("3", "NPI-1", Q2, first_name="UNLISTED"),
    ]
    entries_df = bronze.bronze_npi_extract(
        spark, inputs.add("npi_detail_responses", details), lake
    )
    person = ("1", "ADA", "", "", "", "", Q1.date())
    clinic = ("2", "", "SAMPLE", "CEO", "CLINIC", "", Q2.date())
    assert_same_rows(entries_df, [person, person, clinic])
    assert_same_rows(lake.read("bronze.npi_latest").drop("load_ts"), [clinic])
