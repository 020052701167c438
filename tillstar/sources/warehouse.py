"""Named Parquet tables with atomic multi-table commits.

Parquet tables do not support MERGE, and a failed in-place overwrite destroys the table. Instead, a job writes new
folders alongside the old ones and then publishes a *release*: a small numbered manifest listing every table's folders.

    draft = warehouse.draft()
    draft.write(FACT, repair(draft.read(FACT)))
    draft.publish()

No changes are visible until `publish`. Only one job can create the next release, so if two loads run concurrently, the
second fails with `ConcurrentLoadError` instead of overwriting the first.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tillstar.frames import create_literal_df
from tillstar.schema import Table
from tillstar.scratch import resolve_work_folder
from tillstar.sources.catalog import CatalogDatabase
from tillstar.sources.files import Folder
from tillstar.sources.inputs import Inputs, input_path, read_folders, read_input
from tillstar.sources.layout import (
    BLOCK_ROWS,
    Partition,
    TableFiles,
    block_width,
    partition_named,
    collect_partitions,
    with_block_width,
    write_partitioned,
)

log = logging.getLogger(__name__)

# Key in a release's `notes` that sets the target rows per block for subsequent full-table writes.
BLOCK_ROWS_KEY = "block_rows"

_RELEASE_FILE = "release.json"
# A query may resolve a view just before it is switched, so table versions stay in the catalog for this many releases.
_NAMED_RELEASES = 3


class Release:
    """A point-in-time snapshot of all tables. Its reads are unaffected by later releases."""

    def __init__(
        self,
        spark: SparkSession,
        number: int,
        files: dict[str, TableFiles],
        notes: dict,
    ):
        self.spark = spark
        self.number = number
        self.files = files
        self.notes = notes

    def has(self, table: Table) -> bool:
        return table.name in self.files

    def read(self, table: Table) -> DataFrame:
        """Read the full table, or return an empty DataFrame with the declared schema if it does not exist."""
        if not self.has(table):
            return create_literal_df(self.spark, [], table.schema)
        return self._read_paths(table, self.files[table.name].paths)

    def columns(self, table: Table) -> list[str]:
        """Return the table's column names, including any added through schema evolution."""
        return (self.files[table.name] if self.has(table) else table).schema.names

    def read_last_write(self, table: Table) -> DataFrame:
        """Read only the rows from the table's most recent write."""
        files = self.files[table.name]
        return self._read_paths(
            table, [path for path in files.paths if path.startswith(files.location)]
        )

    def partitions_changed_since(
        self, baseline: Release, table: Table
    ) -> set[Partition]:
        """Return the partitions that were created, appended to, replaced or emptied since the `baseline` release."""
        current, previous = (
            release.files[table.name].folders.items() for release in (self, baseline)
        )
        return {partition_named(name) for name, _ in current ^ previous}

    def _is_laid_out(self, table: Table) -> bool:
        if (
            not self.has(table)
            or not table.levels
            or self.files[table.name].levels != table.levels
        ):
            return False
        return (
            not table.layout.in_blocks or self.files[table.name].block_width is not None
        )

    def _read_partitions(
        self, table: Table, partitions: Collection[Partition]
    ) -> DataFrame:
        folders = self.files[table.name].folders
        return self._read_paths(
            table,
            [
                path
                for name, path in folders.items()
                if partition_named(name) in partitions
            ],
        )

    def _read_paths(self, table: Table, paths: list[str]) -> DataFrame:
        return read_folders(self.spark, self.files[table.name].schema, paths)


class Draft(Release):
    """An uncommitted release. It reads its own writes, and its `notes` are published with the tables."""

    def __init__(self, warehouse: Warehouse, base: Release):
        super().__init__(
            warehouse.spark, base.number, dict(base.files), dict(base.notes)
        )
        self._warehouse = warehouse
        self._changed: list[str] = []

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as the table's content. The data is read in place and never modified."""
        folder = Folder(self.spark, path)
        if not folder.exists():
            raise FileNotFoundError(
                f"there is nothing at {folder.path} to adopt as {table.name}"
            )
        self._stage(table, TableFiles(table.schema.jsonValue(), folder.path))

    def forget(self, *tables: Table) -> None:
        """Drop tables from the draft. The next release omits them unless they are written again."""
        for table in tables:
            if self.files.pop(table.name, None):
                self._changed.append(table.name)

    def write(self, table: Table, rows: DataFrame) -> None:
        """Replace the full table with `rows`, written to a new folder."""
        layout, width = table.layout, None
        if layout and layout.in_blocks:
            sizing_df = (
                self.read(Table(layout.measured_on))
                if layout.measured_on in self.files
                else rows
            )
            block_rows = self.notes.get(BLOCK_ROWS_KEY, BLOCK_ROWS)
            width = block_width(sizing_df, layout, block_rows) or block_width(
                rows, layout, block_rows
            )
        self._write(table, rows, {}, width)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, at most once per release."""
        self.rewrite(
            table,
            None,
            lambda existing_df: existing_df.unionByName(rows, allowMissingColumns=True),
        )

    def rewrite(
        self,
        table: Table,
        changes_df: DataFrame | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by `changes_df` by applying `transform` to their existing rows.

        Other partitions are not read; any rows that `transform` returns for them are appended. Data that is not yet in
        the table's layout, such as data registered with `adopt`, is rewritten in full.
        """
        if not self._is_laid_out(table):
            self.write(table, transform(self.read(table)))
            return
        files = self.files[table.name]
        affected = files.crowded_partitions()
        if changes_df is not None:
            affected |= collect_partitions(
                changes_df, with_block_width(table.layout, files.block_width)
            )
        retained_folders = {
            name: path
            for name, path in files.folders.items()
            if partition_named(name) not in affected
        }
        self._write(
            table,
            transform(self._read_partitions(table, affected)),
            retained_folders,
            files.block_width,
        )

    def publish(self) -> None:
        """Commit all staged changes atomically. The draft can then be reused for the following release."""
        release = Release(self.spark, self.number + 1, self.files, self.notes)
        self._warehouse.add_release(release, dict.fromkeys(self._changed))
        self.number += 1
        self._changed = []

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        retained_folders: dict[str, str],
        width: int | None,
    ) -> None:
        version = f"{_release_name(self.number + 1)}-{uuid.uuid4().hex[:12]}"
        folder = self._warehouse.root.subfolder(f"{table.name}/{version}")
        if table.layout:
            write_partitioned(
                rows,
                with_block_width(table.layout, width),
                folder.child(f"release={self.number + 1}"),
            )
            new_folders = folder.matching(
                "/".join(f"{column}=*" for column in table.levels)
            )
        else:
            rows.write.parquet(folder.path)
            new_folders = []

        if conflicts := sorted(retained_folders.keys() & new_folders):
            raise ValueError(
                f"one release cannot add to {table.name} twice: {conflicts}"
            )
        folders = {
            **retained_folders,
            **{name: folder.child(name) for name in new_folders},
        }
        self._stage(
            table,
            TableFiles(
                rows.schema.toNullable().jsonValue(),
                folder.path,
                table.levels,
                folders,
                width,
            ),
        )

    def _stage(self, table: Table, files: TableFiles) -> None:
        self.files[table.name] = files
        self._changed.append(table.name)


class Warehouse:
    """A set of tables stored under one folder and registered in one catalog database.

    `database` defaults to the database of the latest release or, if there is none, to a name derived from the path.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self.root = Folder(spark, path)
        self._releases = self.root.subfolder("_releases")
        self._newest = max(map(int, self._releases.matching("[0-9]*")), default=0)
        if database is None and self._newest:
            database = self._stored(self._newest)["database"]
        self.database = CatalogDatabase(spark, self.root.path, database)

    def release(self, number: int | None = None) -> Release:
        """Return a release, by default the latest. Reports that join tables should read them from the same release."""
        while self._releases.has(_release_name(self._newest + 1)):
            self._newest += 1
        number = self._newest if number is None else number
        if not 0 <= number <= self._newest:
            raise LookupError(
                f"the warehouse at {self.root.path} has no release {number}"
            )
        if number == 0:
            return Release(self.spark, 0, {}, {})
        manifest = self._stored(number)
        files = {
            name: TableFiles(**entry) for name, entry in manifest["tables"].items()
        }
        return Release(self.spark, number, files, manifest["notes"])

    def draft(self) -> Draft:
        """Start a draft based on the latest release."""
        return Draft(self, self.release())

    def table(self, table: Table) -> DataFrame:
        """Read a published table through the catalog, restoring its view if it is missing or stale."""
        files = self.release().files
        if table.name not in files:
            raise LookupError(
                f"the warehouse at {self.root.path} has no table {table.name}"
            )
        self.database.point(table.name, files)
        return self.database.read(table.name).drop(*files[table.name].levels)

    def restore_names(self) -> None:
        """Register every published table in the catalog. Required in each new session that has no metastore."""
        files = self.release().files
        self.database.show(files, files)

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Create or replace one table, then read it back through the catalog."""
        draft = self.draft()
        draft.write(table, rows)
        draft.publish()
        return self.table(table)

    def unused_folders(self, keep_releases: int) -> list[str]:
        """List the folders that the last `keep_releases` releases do not reference, so they can be cleaned up.

        Folders that an in-progress load may still publish are excluded.
        """
        if keep_releases < 1:
            raise ValueError("the newest release must be kept")
        latest = self.release().number
        retained = (
            self.release(number)
            for number in range(max(latest - keep_releases, 0) + 1, latest + 1)
        )
        paths = {
            path
            for rel in retained
            for files in rel.files.values()
            for path in (files.location, *files.paths)
        }
        referenced_folders = {
            folder for path in paths for folder in _path_prefixes(path)
        }

        def find_unused(name: str) -> list[str]:
            """Return the folder itself if nothing in it is referenced, otherwise its superseded partitions."""
            if self.root.child(name) not in referenced_folders:
                return [self.root.child(name)]
            return [
                path
                for partition in self.root.matching(f"{name}/*=*")
                for path in find_unused(partition)
            ]

        version_dirs = self.root.matching("[a-z]*/[0-9]*-*")
        past_version_dirs = (
            name
            for name in version_dirs
            if name.partition("/")[2] < _release_name(latest + 1)
        )
        return [path for name in past_version_dirs for path in find_unused(name)]

    def add_release(self, release: Release, changed_tables: Collection[str]) -> None:
        """Write the release manifest, which is the commit point, and then sync the catalog with it."""
        # Fail on catalog name conflicts before anything is committed.
        self.database.check_names(changed_tables)
        staging_dir = Folder.staging_name()
        tables = {name: asdict(files) for name, files in release.files.items()}
        manifest = {
            "database": self.database.name,
            "tables": tables,
            "notes": release.notes,
        }
        self._releases.write_json(f"{staging_dir}/{_RELEASE_FILE}", manifest)
        self._releases.reveal(staging_dir, _release_name(release.number))
        log.info(
            "published release %d of %s, changing %s",
            release.number,
            self.root.path,
            ", ".join(changed_tables),
        )
        self.database.show(changed_tables, release.files)
        # If a concurrent load has published a newer release, the sync above may have reverted its views.
        synced_release = release
        while self._releases.has(_release_name(synced_release.number + 1)):
            synced_release = self.release()
            self.database.show(changed_tables, synced_release.files)
        if (expired_number := release.number - _NAMED_RELEASES) > 0:
            self.database.retire(
                self.release(expired_number).files,
                self.release(expired_number + 1).files,
            )

    def _stored(self, number: int) -> dict:
        return self._releases.read_json(f"{_release_name(number)}/{_RELEASE_FILE}")


def open_warehouse(
    spark: SparkSession,
    work_dir: str | None,
    inputs: Inputs | None = None,
    adopting: Iterable[Table] = (),
) -> Warehouse:
    """Open the warehouse in a job's work folder, initializing any missing `adopting` tables from `inputs`."""
    warehouse = Warehouse(spark, f"{resolve_work_folder(spark, work_dir)}/warehouse")
    adopt_tables(warehouse, inputs, adopting)
    return warehouse


def adopt_tables(
    warehouse: Warehouse, inputs: Inputs | None, tables: Iterable[Table]
) -> None:
    """Publish the input tables missing from the warehouse. Files are registered in place; DataFrames are copied."""
    draft = warehouse.draft()
    missing = [table for table in tables if not draft.has(table)]
    for table in missing:
        if isinstance(inputs, Mapping):
            draft.write(table, read_input(warehouse.spark, inputs, table))
        else:
            draft.adopt(table, input_path(inputs, table))
    if missing:
        draft.publish()


def _release_name(number: int) -> str:
    return f"{number:08d}"


def _path_prefixes(path: str) -> Iterable[str]:
    return accumulate(path.split("/"), lambda parent, name: f"{parent}/{name}")
