"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import run_sql
from wardlake.analytics import sketches


@pytest.fixture(params=["rough", "large"])
def input_dir(request, tables, samples):
    return tables if request.param == "rough" else str(samples / "sf0.1")


def index_by_key(rows, key_length):
    rows_by_key = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_matches_with_approx_last_column(actual, expected, min_close_fraction):
    assert {key: row[:-1] for key, row in actual.items()} == {
        key: row[:-1] for key, row in expected.items()
    }
    errors = [
        (abs(actual[key][-1] - row[-1]), row[-1]) for key, row in expected.items()
    ]
    assert all(error <= max(0.15 * exact_value, 3) for error, exact_value in errors)
    assert sum(
        error <= max(0.05 * exact_value, 2) for error, exact_value in errors
    ) >= min_close_fraction * len(errors)


def test_distinct_patients(spark, input_dir):
    exact_sql = """
        SELECT 3 - bit_count(grouping(hospital, deptid, month)), hospital, deptid, month, count(*),
               count(DISTINCT (hospital, patientid))
        FROM (SELECT *, date_trunc('month', servicedate)::DATE AS month FROM typed_transactions)
        WHERE patientid IS NOT NULL GROUP BY ROLLUP (hospital, deptid, month)"""
    actual = sketches.approx_distinct_patients(spark, input_dir).collect()
    assert_matches_with_approx_last_column(
        index_by_key(actual, 4),
        index_by_key(run_sql(input_dir, exact_sql, "typed_transactions"), 4),
        0.99,
    )


def test_load_profile(spark, input_dir):
    exact_sql = """
        SELECT table_name, load_ts, column_name, count(*), count(*) FILTER (value IS NULL) / count(*) AS null_share,
               lag(null_share) OVER (PARTITION BY table_name, column_name ORDER BY load_ts), max(length(value)),
               count(DISTINCT value)
        FROM extract_cells GROUP BY table_name, load_ts, column_name"""
    actual = sketches.approx_load_profile(spark, input_dir).collect()
    assert_matches_with_approx_last_column(
        index_by_key(actual, 3),
        index_by_key(run_sql(input_dir, exact_sql, "extract_cells"), 3),
        0.95,
    )


def test_charge_percentiles(spark, input_dir):
    amounts_sql = """
        SELECT hospital, procedurecode, list(amount::DOUBLE ORDER BY amount) FROM charges
        WHERE procedurecode IS NOT NULL AND amount > 0 GROUP BY hospital, ROLLUP (procedurecode)"""
    amounts_by_group = index_by_key(run_sql(input_dir, amounts_sql, "charges"), 2)
    actual = index_by_key(
        sketches.approx_charge_percentiles(spark, input_dir).collect(), 2
    )
    assert actual.keys() == amounts_by_group.keys()
    for key, (line_count, *estimates) in actual.items():
        (sorted_amounts,) = amounts_by_group[key]
        assert line_count == len(sorted_amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            tolerance = 0.005 * line_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * line_count
                <= max_rank + tolerance
            )


def test_frequent_values(spark, input_dir):
    counts_sql = f"""
        SELECT column_name, hospital, value, count(*) FROM extract_cells
        WHERE tablename = 'transactions' AND column_name IN {sketches.MONITORED_COLUMNS} AND value IS NOT NULL
        GROUP BY ALL"""
    exact_counts = {
        key: count
        for key, (count,) in index_by_key(
            run_sql(input_dir, counts_sql, "extract_cells"), 3
        ).items()
    }
    ((row_count,),) = run_sql(input_dir, "SELECT count(*) FROM emr_transactions")
    actual = index_by_key(
        sketches.approx_frequent_values(spark, input_dir).collect(), 3
    )
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * row_count
    }
    for key, (estimate, total_rows) in actual.items():
        assert (
            exact_counts[key] >= 0.005 * row_count
            and abs(estimate - exact_counts[key]) <= 0.0025 * row_count
            and total_rows == row_count
        )
