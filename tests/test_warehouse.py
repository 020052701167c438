"""Warehouse publishing: atomic commits, concurrent write detection, and preservation of existing data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, landing, sale, to_sorted_tuples
from tillstar.schema import (
    APPEND_ONLY,
    BRONZE,
    INT,
    SOURCE,
    PartitionLayout,
    Table,
    columns,
)
from tillstar.sources import layout
from tillstar.sources.bronze import Bronze
from tillstar.sources.files import ConcurrentLoadError, Folder
from tillstar.sources.warehouse import Warehouse

UNPARTITIONED_TABLE = Table("plain", columns(n=INT))
OTHER_TABLE = Table("other", columns(n=INT))
PARTITIONED_TABLE = Table(
    "by_tens", columns(n=INT), PartitionLayout({"tens": "n div 10"})
)
APPEND_ONLY_TABLE = Table("log", columns(n=INT), APPEND_ONLY)


@pytest.fixture
def numbers(spark):
    return lambda *values: create_df(
        spark, UNPARTITIONED_TABLE, [(value,) for value in values]
    )


def values(df) -> list:
    return [row[0] for row in to_sorted_tuples(df)]


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    missing_df = warehouse.release().read(UNPARTITIONED_TABLE)
    assert missing_df.isEmpty() and missing_df.schema == UNPARTITIONED_TABLE.schema
    with pytest.raises(LookupError):
        warehouse.table(UNPARTITIONED_TABLE)


def test_tables_are_published_atomically(warehouse, numbers):
    draft = warehouse.draft()
    draft.write(UNPARTITIONED_TABLE, numbers(1))
    draft.write(
        OTHER_TABLE, draft.read(UNPARTITIONED_TABLE).select((col("n") + 1).alias("n"))
    )
    assert not warehouse.release().has(UNPARTITIONED_TABLE)
    draft.publish()
    assert (
        values(warehouse.table(UNPARTITIONED_TABLE)),
        values(warehouse.table(OTHER_TABLE)),
    ) == ([1], [2])


@pytest.mark.parametrize(
    "table",
    [UNPARTITIONED_TABLE, PARTITIONED_TABLE, APPEND_ONLY_TABLE],
    ids=lambda table: table.name,
)
def test_failed_write_leaves_table_unchanged(spark, warehouse, numbers, table):
    warehouse.save(table, numbers(1, 25))
    with pytest.raises(Exception, match="disk full"):
        warehouse.save(
            table,
            spark.range(100).selectExpr(
                "int(if(id < 90, id, raise_error('disk full'))) AS n"
            ),
        )
    assert values(warehouse.table(table)) == [1, 25]


@pytest.mark.parametrize(
    "table",
    [UNPARTITIONED_TABLE, PARTITIONED_TABLE, APPEND_ONLY_TABLE],
    ids=lambda table: table.name,
)
def test_sql_reads_latest_release_while_existing_reader_keeps_snapshot(
    spark, tmp_path, numbers, table
):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"), f"gold_{table.name}")
    warehouse.save(table, numbers(1, None))
    snapshot_df = warehouse.release().read(table)
    warehouse.save(table, numbers(2, 30))
    assert values(spark.sql(f"SELECT n FROM gold_{table.name}.{table.name}")) == [2, 30]
    assert values(snapshot_df) == [None, 1]


def test_second_concurrent_draft_fails_to_publish(warehouse, numbers):
    first = warehouse.draft()
    second = warehouse.draft()
    first.write(UNPARTITIONED_TABLE, numbers(1))
    second.write(UNPARTITIONED_TABLE, numbers(2))
    first.publish()
    with pytest.raises(ConcurrentLoadError):
        second.publish()
    assert values(warehouse.table(UNPARTITIONED_TABLE)) == [1]


def test_detects_concurrent_commit_between_check_and_rename(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("taken/who.json", "rival")
    folder.write_json("_mine/who.json", "me")
    monkeypatch.setattr(
        folder, "has", lambda name: name != "taken" and Folder.has(folder, name)
    )
    with pytest.raises(ConcurrentLoadError):
        folder.reveal("_mine", "taken")
    assert folder.read_json("taken/who.json") == "rival"


def test_rewrite_changes_only_affected_partitions(warehouse, numbers):
    warehouse.save(PARTITIONED_TABLE, numbers(1, 11, 21, None))
    previous_release = warehouse.release()
    draft = warehouse.draft()
    draft.rewrite(
        PARTITIONED_TABLE,
        numbers(12, 35, None),
        lambda stored_df: stored_df.dropna().union(numbers(12, 35)),
    )
    draft.publish()
    assert values(warehouse.table(PARTITIONED_TABLE)) == [1, 11, 12, 21, 35]
    assert warehouse.release().partitions_changed_since(
        previous_release, PARTITIONED_TABLE
    ) == {(1,), (3,), (None,)}


def test_rewrite_appends_to_partitions_it_did_not_read(warehouse, numbers):
    existing_files = set(warehouse.save(PARTITIONED_TABLE, numbers(11)).inputFiles())
    draft = warehouse.draft()
    draft.rewrite(PARTITIONED_TABLE, numbers(2), lambda _: numbers(2, 12))
    draft.publish()
    assert values(warehouse.table(PARTITIONED_TABLE)) == [2, 11, 12]
    assert existing_files < set(warehouse.table(PARTITIONED_TABLE).inputFiles())


def test_release_cannot_append_to_same_partition_twice(warehouse, numbers):
    draft = warehouse.draft()
    draft.append(PARTITIONED_TABLE, numbers(11))
    with pytest.raises(ValueError, match="tens=1"):
        draft.append(PARTITIONED_TABLE, numbers(12))


def test_append_compacts_only_when_folder_limit_is_exceeded(
    warehouse, numbers, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_APPENDED_FOLDERS", 2)
    draft, written = warehouse.draft(), []
    for value in range(4):
        draft.append(APPEND_ONLY_TABLE, numbers(value))
        draft.publish()
        written.append(values(draft.read_last_write(APPEND_ONLY_TABLE)))
    assert written == [[0], [1], [0, 1, 2], [3]]
    assert values(warehouse.table(APPEND_ONLY_TABLE)) == [0, 1, 2, 3]


def test_append_leaves_adopted_files_unchanged(warehouse, numbers, tmp_path):
    numbers(1).write.parquet(str(tmp_path / "legacy"))
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "legacy").iterdir()
    }
    draft = warehouse.draft()
    draft.adopt(APPEND_ONLY_TABLE, str(tmp_path / "legacy"))
    draft.publish()
    draft.append(APPEND_ONLY_TABLE, numbers(2))
    draft.publish()
    assert values(warehouse.table(APPEND_ONLY_TABLE)) == [1, 2]
    assert {
        path: path.read_bytes() for path in (tmp_path / "legacy").iterdir()
    } == original_files


def test_catalog_views_are_restored_from_storage(spark, tmp_path, numbers):
    Warehouse(spark, str(tmp_path), "restored").save(PARTITIONED_TABLE, numbers(1, 11))
    spark.sql("DROP VIEW restored.by_tens")
    assert values(
        Warehouse(spark, str(tmp_path), "restored").table(PARTITIONED_TABLE)
    ) == [1, 11]
    spark.sql("DROP VIEW restored.by_tens")
    Warehouse(spark, str(tmp_path)).restore_names()
    assert values(spark.sql("SELECT n FROM restored.by_tens")) == [1, 11]


def test_warehouse_persists_database_name(spark, tmp_path, numbers):
    Warehouse(spark, str(tmp_path), "remembered").save(UNPARTITIONED_TABLE, numbers(1))
    Warehouse(spark, str(tmp_path)).save(UNPARTITIONED_TABLE, numbers(2))
    assert values(spark.table("remembered.plain")) == [2]


def test_forget_drops_table_from_catalog_but_keeps_files(spark, warehouse, numbers):
    warehouse.save(UNPARTITIONED_TABLE, numbers(1))
    previous_release = warehouse.release()
    draft = warehouse.draft()
    draft.forget(UNPARTITIONED_TABLE)
    draft.publish()
    assert not spark.catalog.tableExists(
        warehouse.database.qualified(UNPARTITIONED_TABLE.name)
    )
    assert values(previous_release.read(UNPARTITIONED_TABLE)) == [1]


def test_unused_folders_match_files_unreferenced_by_retained_releases(
    warehouse, numbers, tmp_path
):
    def list_files(*folders: str) -> set[Path]:
        return {
            file
            for folder in folders
            for file in Path(folder.removeprefix("file:")).rglob("*.parquet")
        }

    def list_release_files(*releases) -> set[Path]:
        return list_files(
            *(
                path
                for release in releases
                for files in release.files.values()
                for path in files.paths
            )
        )

    draft = warehouse.draft()
    for batch_df in (numbers(1, 11), numbers(12), numbers(13)):
        draft.write(UNPARTITIONED_TABLE, batch_df)
        draft.rewrite(PARTITIONED_TABLE, batch_df, batch_df.union)
        draft.publish()
    draft.write(OTHER_TABLE, numbers(5))

    for keep in (1, 2, 5):
        retained = [warehouse.release(number) for number in (3, 2, 1)][:keep]
        assert list_files(*warehouse.unused_folders(keep)) == list_files(
            str(tmp_path)
        ) - list_release_files(*retained, draft)


def test_does_not_replace_table_it_does_not_own(spark, tmp_path, numbers):
    spark.sql(f"CREATE DATABASE shared LOCATION '{tmp_path}/theirs'")
    numbers(7).write.saveAsTable("shared.plain")
    warehouse = Warehouse(spark, str(tmp_path / "ours"), "shared")
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.save(UNPARTITIONED_TABLE, numbers(1))
    assert values(spark.table("shared.plain")) == [7]
    assert warehouse.release().number == 0


def test_bronze_load_ids_continue_from_history(spark, tmp_path):
    bronze = Bronze(
        spark,
        str(tmp_path / "bronze"),
        history=create_df(spark, BRONZE, [landing(1, 8), landing(2, 9)]),
    )
    for number in (3, 4):
        bronze.land(
            create_df(spark, SOURCE, [sale(number)]),
            bronze.last_load_id() + 1,
            "test",
            number=number,
        )

    def read_ids(*bounds):
        return values(bronze.read(*bounds).select("load_id"))

    assert (read_ids(), read_ids(8, 10), read_ids(10), read_ids(11)) == (
        [8, 9, 10, 11],
        [9, 10],
        [11],
        [],
    )
    assert bronze.last_receipt("test")["number"] == 4
    assert spark.read.parquet(str(tmp_path / "bronze")).count() == 2


def test_bronze_rejects_duplicate_load_id(spark, tmp_path):
    bronze = Bronze(spark, str(tmp_path))
    bronze.land(create_df(spark, SOURCE, [sale(1)]), 1, "test")
    with pytest.raises(ConcurrentLoadError):
        bronze.land(create_df(spark, SOURCE, [sale(2)]), 1, "test")
    assert bronze.read().count() == 1
