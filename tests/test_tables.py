from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error

from sitewatch import session
from sitewatch.sources import tables
from sitewatch.sources.tables import Table
from tests.support.tables import assert_rows

SCHEMA = {"batch": "string", "id": "bigint", "note": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "a [table]"),
        SCHEMA,
        ("batch", "id"),
        partition_by="batch",
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "batch string, id bigint, note string"
    )


def data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert dict(table.read().dtypes) == SCHEMA
    assert table.read().isEmpty()


def test_append_inserts_only_new_keys_without_rewriting_files(table, rows):
    table.append(rows(("007", 1, "first"), ("", 1, "")))
    files_before = data_files(table)
    table.append(rows(("007", 1, "again"), ("", 1, "again"), ("a/b", 1, None)))
    assert_rows(table.read(), [("007", 1, "first"), ("", 1, ""), ("a/b", 1, None)])
    assert files_before < data_files(table)


def test_partially_committed_append_is_not_visible_until_retried(table, rows):
    records = [("a", 1, None), ("b", 1, None)]
    table.append(rows(*records))
    for file in (min(data_files(table)), *Path(table.path).rglob("_SUCCESS")):
        file.unlink()
    assert table.read().isEmpty()
    table.append(rows(*records))
    assert_rows(table.read(), records)


def test_upserts_supersede_rows_without_rewriting_files_until_compaction(table, rows):
    table.upsert(rows(("a", 1, "first"), ("", 1, "untouched")))
    files_before = data_files(table)
    table.upsert(rows(("a", 1, "second"), ("a", 2, "new")))
    table.upsert(rows(("a", 1, None)))
    table.append(rows(("a", 2, "again"), ("b", 1, "appended")))
    expected = [
        ("a", 1, None),
        ("", 1, "untouched"),
        ("a", 2, "new"),
        ("b", 1, "appended"),
    ]
    assert_rows(table.read(), expected)
    assert files_before < data_files(table)
    assert table.compact() and not table.compact()
    assert_rows(table.read(), expected)


def test_uncommitted_upsert_is_ignored_and_changes_compact_at_threshold(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_FROM_CHANGES", 2)
    for note in ("stored", "unfinished"):
        table.upsert(rows(("a", 1, note)))
    next(Path(table.path).glob("*/change=1/_SUCCESS")).unlink()
    assert_rows(table.read(), [("a", 1, "stored")])
    table.upsert(rows(("a", 1, "repeated")))
    assert_rows(table.read(), [("a", 1, "repeated")])
    assert len(tables.list_versions(table.spark, table.path)) == 2


def test_scratch_scope_cleans_up_only_data_materialized_in_scope(spark):
    outer_df = session.materialize(spark.range(3))
    with session.scratch_scope(spark):
        (scoped_df,) = session.run_in_parallel(
            spark, lambda: session.materialize(spark.range(3))
        )
    assert not Path(scoped_df.inputFiles()[0].removeprefix("file:")).exists()
    assert outer_df.count() == 3


def test_supports_concurrent_appends(spark, table, rows):
    records = [(f"batch {index}", 1, None) for index in range(6)]
    session.run_in_parallel(
        spark, *(partial(table.append, rows(row)) for row in records)
    )
    assert_rows(table.read(), records)


def test_scoped_append_prunes_other_partitions(table, rows):
    table.append(rows(("old", 1, None)))
    for file in data_files(table):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not parquet")
    table.append(rows(("new", 1, None)), within=col("batch") == "new")
    assert table.read().filter("batch = 'new'").count() == 1


def test_failed_replace_preserves_existing_rows(table, rows):
    table.replace(rows(("a", 1, "kept")))
    with pytest.raises(Exception, match="stop here"):
        table.replace(
            table.read().withColumn("note", raise_error("stop here").cast("string"))
        )
    assert_rows(table.read(), [("a", 1, "kept")])
    table.replace(table.read().withColumn("id", col("id") + 1))
    assert_rows(table.read(), [("a", 2, "kept")])


def test_replacing_with_no_rows_empties_the_table(table, rows):
    table.replace(rows(("a", 1, None)))
    table.replace(rows())
    assert table.exists()
    assert table.read().isEmpty()


def test_added_column_reads_as_null_from_older_files(table, rows):
    replace(table, schema={"batch": "string", "id": "bigint"}).append(
        rows(("a", 1, "dropped"))
    )
    table.append(rows(("a", 2, "new")))
    assert_rows(table.read(), [("a", 1, None), ("a", 2, "new")])


def test_reads_and_deduplication_include_archived_rows_without_copying(table, rows):
    table_with_archive = replace(table, archive=rows(("a", 1, "archived")))
    table_with_archive.append(rows(("a", 1, "again"), ("a", 2, "new")))
    assert_rows(table_with_archive.read(), [("a", 1, "archived"), ("a", 2, "new")])
    assert_rows(table.read(), [("a", 2, "new")])


def test_compaction_merges_files_and_preserves_rows_without_copying_archive(
    table, rows
):
    table_with_archive = replace(table, archive=rows(("a", 0, "archived")))
    appended_rows = [("a", row_id, None) for row_id in (1, 2, 3)]
    for row in appended_rows:
        table_with_archive.append(rows(row))
    assert table_with_archive.compact()
    assert not table_with_archive.compact()
    assert len(table.read().inputFiles()) == 1
    table_with_archive.append(rows(("a", 3, "again"), ("a", 4, None)))
    assert_rows(table.read(), [*appended_rows, ("a", 4, None)])


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert session.new_shared_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)


def test_append_skips_anti_join_for_new_batch(spark, tmp_path, monkeypatch):
    table = Table(
        spark, f"{tmp_path}/rows", {"batch": "string", "id": "bigint"}, ("id",), "batch"
    )
    df = spark.range(6).selectExpr("if(id < 3, 'a', 'b') AS batch", "id")
    table.append(df.filter("batch = 'a'"))
    original_write, used_anti_join = table._write, []

    def spy_write(output_df, *args):
        used_anti_join.append(
            "LeftAnti" in output_df._jdf.queryExecution().analyzed().toString()
        )
        original_write(output_df, *args)

    monkeypatch.setattr(table, "_write", spy_write)
    table.append(df.filter("id IN (3, 4)"), "batch = 'b'")
    table.append(df.filter("batch = 'b'"), "batch = 'b'")
    assert used_anti_join == [False, True]
    assert_rows(table.read(), [("ab"[n // 3], n) for n in range(6)])
