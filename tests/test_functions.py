"""Tests for column expressions. The personal identifiers here are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from wardlake.functions.keys import claim_sender, cpt_code, global_key, provider_key
from wardlake.functions.money import as_money, total
from wardlake.functions.parsing import moment, parse_amount, parse_date, parse_integer
from wardlake.functions.people import (
    age_on,
    gender_code,
    known_birth_date,
    known_phone,
    known_ssn,
)
from wardlake.operators.loads import label_of, load_label, format_load_name

CASES = {
    parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-5",
                "2024-01-05\n",
                " 2024-01-05",
                "2024-01-05T",
                "03/14/2024",
                None,
            ]
        ),
    },
    parse_amount: {
        "-12.5": Decimal("-12.50"),
        "999999999999.99": Decimal("999999999999.99"),
        **dict.fromkeys(
            [
                "1234567890123",
                "1e3",
                "$12.50",
                "12,50",
                "1.234",
                ".5",
                "5.",
                "+5",
                "",
                None,
            ]
        ),
    },
    parse_integer: {
        "0009876543210": 9_876_543_210,
        **dict.fromkeys(["9" * 19, "-1", "1.0", " 1", None]),
    },
    cpt_code: {"100": "00100", "0001F": "0001F", "1234567": "1234567", None: None},
    claim_sender: {
        "a/hospital10.csv": "hosa",
        "hospital2/hospital1": "hosa",
        "hospital2": "hosb",
        "Hospital2": None,
    },
    gender_code: {" female": "F", "m": "M", "other": "U", "": "U", None: "U"},
    known_ssn: {"900-11-2222": "900112222", "000-00-0000": None, "9001122": None},
    known_phone: {"(555) 010-0199": "5550100199", "+1 555 010 0199": None},
    known_birth_date: {"1980-05-17": date(1980, 5, 17), "1900-01-01": None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_column_function_returns_expected_values(spark, function):
    df = spark.createDataFrame([(text,) for text in CASES[function]], "text string")
    assert dict(df.select("text", function("text")).collect()) == CASES[function]


def test_keys_include_hospital_and_are_null_for_null_id(spark):
    df = spark.createDataFrame(
        [("7", "hos-a"), ("7", "hos-b"), (None, "hos-a")],
        "id string, datasource string",
    )
    keys = df.select(global_key("id"), provider_key("id")).collect()
    assert keys == [("7-hos-a", "H1-7"), ("7-hos-b", "H2-7"), (None, None)]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    as_of_dates = [
        date(2018, 2, 28),
        date(2018, 3, 1),
        date(2020, 2, 29),
        date(1999, 1, 1),
        None,
    ]
    df = spark.createDataFrame(
        [(date(2000, 2, 29), day) for day in as_of_dates], "born date, day date"
    )
    assert [age for (age,) in df.select(age_on("born", "day")).collect()] == [
        17,
        18,
        20,
        None,
        None,
    ]


def test_totals_are_exact_to_the_cent_and_zero_when_empty(spark):
    amounts_df = spark.range(100_000).withColumn("amount", lit(0.1))
    assert amounts_df.agg(total(as_money("amount"))).first() == (10_000.0,)
    assert amounts_df.limit(0).agg(total(as_money("amount"))).first() == (0.0,)


@pytest.mark.parametrize(
    "time", ["2024-03-10", "2024-03-10T02:30", "2024-03-10 02:30:00.250"]
)
def test_python_and_spark_load_labels_match_even_in_dst_gap(spark, configure, time):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    df = spark.range(1).withColumn("load_ts", moment(format_load_name(time)))
    assert df.select(col("load_ts").cast("string"), load_label()).first() == (
        format_load_name(time),
        label_of(format_load_name(time)),
    )
