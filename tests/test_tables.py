"""Tests for table storage: atomic writes, idempotent batches and latest-version reads by key."""

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import upper

from tests.support.compare import collect_sorted_tuples
from ticketlake.session import create_local_df
from ticketlake.sources.tables import SchemaMismatchError, Table, VersionedTable

ROW_SCHEMA = "id string, version int, note string"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, ROW_SCHEMA).coalesce(1)


def test_reading_unwritten_table_requires_schema(spark, path):
    assert collect_sorted_tuples(Table(spark, path, ROW_SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, path).read()


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_labelled_append_is_idempotent(spark, path, rows, file_format):
    for label, note in (("one", "a"), ("two", "b"), ("one", "again")):
        assert (
            Table(spark, path, ROW_SCHEMA, file_format).append(
                rows(("x", 1, note)), label
            )
            == 1
        )
    table = Table(spark, path, ROW_SCHEMA, file_format)
    assert (table.count(), collect_sorted_tuples(table.read())) == (
        2,
        [("x", 1, "a"), ("x", 1, "b")],
    )


def test_replace_can_read_from_same_table_and_preserves_earlier_snapshot(
    spark, path, rows
):
    table = Table(spark, path)
    table.append(rows(("x", 1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("note", upper("note")))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("x", 1, "a")], [("x", 1, "A")])


def test_failed_write_leaves_table_unchanged(spark, path, rows):
    table = Table(spark, path, ROW_SCHEMA)
    table.append(rows(("x", 1, "a")))
    failing_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "'y' AS id", "int(1 / (7 - id)) AS version", "'b' AS note"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.append(rows(("z", 1, "c")))
    assert collect_sorted_tuples(table.read()) == [("x", 1, "a"), ("z", 1, "c")]


@pytest.mark.parametrize(
    "columns",
    [["id", "version"], ["*", "1 AS extra"], ["id", "'1' AS version", "note"]],
)
def test_append_rejects_schema_mismatch(spark, path, rows, columns):
    Table(spark, path).append(rows(("x", 1, "a")))
    with pytest.raises(SchemaMismatchError):
        Table(spark, path).append(rows(("y", 1, "b")).selectExpr(*columns))
    assert Table(spark, path).count() == 1


def test_append_rejects_path_traversal_in_label(spark, path, rows):
    with pytest.raises(ValueError, match="label"):
        Table(spark, path).append(rows(), "../elsewhere")


def test_deleting_superseded_dirs_preserves_current_and_previous_versions(
    spark, path, rows
):
    table = Table(spark, path, ROW_SCHEMA)
    for version in range(4):
        table.replace(rows(("x", version, None)), f"load-{version}")
    assert len(table.superseded()) == 2
    for directory in table.superseded():
        shutil.rmtree(directory)
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(table.read(before="load-3")),
    ) == ([("x", 3, None)], [("x", 2, None)])


def test_deleting_superseded_dirs_preserves_incremental_read_position(
    spark, path, rows, tmp_path
):
    source = Table(spark, str(tmp_path / "source"), ROW_SCHEMA)
    target = Table(spark, path, ROW_SCHEMA)
    source.append(rows(("x", 1, "a")))
    unread_parts, label = source.unread_by(target, "source")
    target.replace(source.read_parts(unread_parts), label)
    target.replace(rows())
    for directory in target.superseded():
        shutil.rmtree(directory)
    source.append(rows(("y", 1, "b")))
    assert source.unread_by(target, "source") == (source.parts()[1:], "source-2")


def test_versioned_table_keeps_latest_version_regardless_of_batch_order(
    spark, path, rows
):
    table = VersionedTable(spark, path, ROW_SCHEMA, ["id"], "version")
    table.append(rows(("x", 5, "a"), ("y", None, "b"), ("z", 1, "c")), "first")
    table.append(rows(("x", 4, "d"), ("y", 3, "e")), "second")
    for _ in range(2):
        table.append(rows(("y", 2, "f"), ("z", 1, "c")), "third")
    assert collect_sorted_tuples(table.read()) == [
        ("x", 5, "a"),
        ("y", 3, "e"),
        ("z", 1, "c"),
    ]
    assert table.replace(table.read()) == table.count() == 3
