"""Tests for atomic table commits, catalog registration and scratch data in shared storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparing import assert_same_rows
from wardlake import Lake
from wardlake.session import run_concurrently
from wardlake.storage import catalog, scratch


def ids(df):
    return sorted(row.id for row in df.collect())


def read_catalog_table(lake, name):
    return lake.spark.table(lake.catalog_prefix + name)


def get_data_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, lake):
    snapshot_df = lake.table("gold.numbers").replace(spark.range(3))
    lake.table("gold.numbers").replace(snapshot_df.withColumn("id", col("id") + 10))
    assert ids(snapshot_df) == [0, 1, 2]
    assert (
        ids(lake.read("gold.numbers"))
        == ids(read_catalog_table(lake, "gold.numbers"))
        == [10, 11, 12]
    )


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("gold.numbers")
    table.replace(spark.range(3), source="first")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(8).selectExpr("1 div (7 - id) AS id"), source="second"
        )
    assert (
        ids(lake.read("gold.numbers"))
        == ids(read_catalog_table(lake, "gold.numbers"))
        == [0, 1, 2]
    )
    assert lake.table("gold.numbers").notes == {"source": "first"}


def test_staged_rows_are_not_visible_even_in_empty_table(spark, lake):
    table = lake.table("silver.numbers")
    table.create(spark.range(1).schema)
    staged = table.stage(spark.range(3), col("id").cast("string"))
    assert ids(table.preview(staged)) == [0, 1, 2]
    assert (
        ids(lake.read("silver.numbers"))
        == ids(read_catalog_table(lake, "silver.numbers"))
        == []
    )


def test_put_overwrites_existing_partition(spark, lake):
    table = lake.table("bronze.numbers")
    parity = expr("if(id % 2 = 0, 'even', 'odd')")
    table.put(spark.range(4), parity)
    table.put(spark.range(10, 14, 2), parity)
    assert (
        ids(table.read())
        == ids(read_catalog_table(lake, "bronze.numbers"))
        == [1, 3, 10, 12]
    )
    assert ids(table.read(["odd"])) == [1, 3]


def test_stale_writer_fails_with_commit_conflict(spark, lake):
    stale_writer = lake.table("gold.numbers")
    first_writer = lake.table("gold.numbers")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(5))
    assert ids(lake.read("gold.numbers")) == [0]


def test_schema_evolution_is_opt_in_and_rejects_type_changes(spark, lake):
    table = lake.table("bronze.numbers")
    extra_column_df = spark.range(1, 2).withColumn("note", lit("new"))
    table.put(spark.range(1), "first")
    with pytest.raises(ValueError, match="holds"):
        table.put(extra_column_df, "second")
    table.put(extra_column_df, "second", widen=True)
    assert_same_rows(
        read_catalog_table(lake, "bronze.numbers"), [(0, None), (1, "new")]
    )
    with pytest.raises(ValueError, match="clashes"):
        table.put(extra_column_df.withColumn("note", lit(1)), "third", widen=True)


def test_catalog_entry_is_stable_as_partition_count_grows(spark, lake):
    table = lake.table("bronze.numbers")
    partition_col = col("id").cast("string")
    with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        for start, end in ((0, 2), (2, 200), (1, 2)):
            table.put(spark.range(start, end), partition_col)
            assert (
                spark.catalog.getTable(lake.catalog_prefix + table.name).tableType
                == "EXTERNAL"
            )
            assert read_catalog_table(lake, table.name).dtypes == [("id", "bigint")]
            assert ids(read_catalog_table(lake, table.name)) == list(
                range(len(table.parts))
            )
    assert len(table.parts) == 200
    assert not any("DROP" in call.args[0] for call in sql_spy.call_args_list)


def test_location_glob_is_compact_and_exact_for_thousands_of_writes(spark):
    write_ids = {f"{number:08d}" for number in range(1, 3_000) if number % 97}
    pattern = catalog.build_folder_glob((write_id, "") for write_id in write_ids)
    matcher = getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")(pattern)
    assert {
        name for name in map("{:08d}".format, range(3_100)) if matcher.matches(name)
    } == write_ids
    assert len(pattern) < 1_500


def test_registration_restores_dropped_tables_but_never_overwrites_unrelated_ones(
    spark, lake
):
    name = f"{lake.catalog_prefix}gold.numbers"
    lake.table("gold.numbers").replace(spark.range(2))
    spark.sql(f"DROP TABLE {name}")
    lake.register_tables()
    assert ids(spark.table(name)) == [0, 1]

    spark.range(5, 6).write.saveAsTable(f"{lake.catalog_prefix}gold.their_table")
    spark.sql(f"CREATE VIEW {lake.catalog_prefix}gold.their_view AS SELECT 5 AS id")
    for unrelated_name in ("gold.their_table", "gold.their_view"):
        with pytest.raises(ValueError, match="not the lake's"):
            lake.table(unrelated_name).create(spark.range(1).schema)
        assert ids(read_catalog_table(lake, unrelated_name)) == [5]


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(LookupError, match="gold.nothing"):
        lake.read("gold.nothing")


def test_lake_lists_tables_and_unreferenced_directories(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "the team's lake"), catalog_prefix="listing_")
    old_df = lake.table("gold.numbers").replace(spark.range(1))
    lake.table("gold.numbers").replace(spark.range(2))
    lake.table("gold.unpublished").stage(spark.range(1), "all")
    (table,) = lake.tables()
    assert ids(read_catalog_table(lake, table.name)) == [0, 1]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        get_data_dir(old_df).name
    ]


def test_materialize_uses_shared_dir_and_scope_deletes_only_its_own_data(spark):
    unscoped_dir = get_data_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        scoped_df = scratch.materialize(spark.range(5))
        assert ids(scoped_df) == [0, 1, 2, 3, 4]
    assert unscoped_dir.is_relative_to(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    assert unscoped_dir.exists() and not get_data_dir(scoped_df).exists()


def test_scratch_scope_cleans_up_own_lakes_and_worker_data_but_not_other_threads(spark):
    def write_range(size):
        return get_data_dir(scratch.materialize(spark.range(size)))

    with scratch.scratch_scope(), ThreadPoolExecutor(1) as unscoped_pool:
        lake = Lake.scratch(spark)
        scoped_dirs = [
            get_data_dir(lake.table("gold.numbers").replace(spark.range(1))),
            *run_concurrently(spark, write_range, [1, 2]),
        ]
        unscoped_dir = unscoped_pool.submit(write_range, 3).result()
    assert unscoped_dir.exists() and not any(folder.exists() for folder in scoped_dirs)
    assert not spark.catalog.databaseExists(f"{lake.catalog_prefix}gold")


def test_scratch_path_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.wardlake.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.new_scratch_path(spark, "step")
