"""Register warehouse tables in the Spark catalog so they can be queried with SQL.

Each table version is an immutable external table. The table name itself is a view over the current version, so it is
switched in a single statement and is never missing. Views are still updated one at a time, so a query that needs the
fact table and its dimensions from the same release should use the `star_sales` view, which switches them atomically.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import DIMENSIONS, FACT, STAR_TABLES, WATERMARK
from tillstar.sources.layout import NULL_PARTITION, TableFiles

STAR_VIEW = "star_sales"

FilesByTable = Mapping[str, TableFiles]

_OWNER_PROPERTY = "tillstar.warehouse"
_STAR_VIEW_TABLES = {table.name for table in (*STAR_TABLES, WATERMARK)}


class CatalogDatabase:
    """The catalog database of one warehouse. Its tables are external, so dropping one never deletes data files."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path
        self._owner = hashlib.sha256(path.encode()).hexdigest()[:16]
        self._properties = f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{self._owner}')"
        self.name = name or f"tillstar_{self._owner}"
        self._quoted_name = ".".join(f"`{part}`" for part in self.name.split("."))
        self._created: set[str] = set()

    def qualified(self, table: str) -> str:
        """Return the quoted, fully qualified table name."""
        return f"{self._quoted_name}.`{table}`"

    def read(self, table: str) -> DataFrame:
        """Read a table from the catalog, including its partition columns."""
        return self.spark.table(self.qualified(table))

    def check_names(self, tables: Iterable[str]) -> None:
        """Raise if a view name that `show` would update is used by anything other than a view of this warehouse."""
        for name in _with_star_view(tables):
            self._definition(name)

    def show(self, tables: Iterable[str], files: FilesByTable) -> None:
        """Sync the views of `tables`, and the star view if affected, with `files`. Views without files are dropped."""
        for name in _with_star_view(tables):
            self.point(name, files)

    def point(self, name: str, files: FilesByTable) -> None:
        """Create, alter or drop one view to match `files`. Does nothing if it is already up to date."""
        view = self.qualified(name)
        current_query = self._definition(name)
        if name == STAR_VIEW and all(table.name in files for table in STAR_TABLES):
            source_tables = _STAR_VIEW_TABLES & files.keys()
            query = self._star_query(files)
        elif name in files:
            source_tables = [name]
            query = f"SELECT * FROM {self._version(name, files)}"
        else:
            source_tables, query = [], None
        if query == current_query:
            return
        for source_table in source_tables:
            self._create_version(source_table, files)
        if query is None:
            self.spark.sql(f"DROP VIEW IF EXISTS {view}")
        elif current_query:
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {view} {self._properties} AS {query}"
            )

    def retire(self, old_files: FilesByTable, new_files: FilesByTable) -> None:
        """Drop the versioned tables of one release that the following release superseded."""
        for table in old_files:
            if old_files[table] != new_files.get(table):
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self._version(table, old_files)}"
                )

    def _definition(self, name: str) -> str | None:
        """Return the SQL definition of a view, or None if it does not exist."""
        view = self.qualified(name)
        if not self.spark.catalog.tableExists(view):
            return None
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {view} AS JSON").collect()[0][0]
        )
        if (
            metadata.get("table_properties", {}).get(_OWNER_PROPERTY) != self._owner
            or "view_text" not in metadata
        ):
            raise ValueError(
                f"{view} exists, but does not belong to the views of the warehouse at {self.path}"
            )
        return metadata["view_text"]

    def _version(self, table: str, files: FilesByTable) -> str:
        digest = hashlib.sha256(
            f"{self.path} {files[table].location}".encode()
        ).hexdigest()
        return self.qualified(f"{table}__{digest[:12]}")

    def _star_query(self, files: FilesByTable) -> str:
        """Build the query that joins the fact table to its dimensions, adding the watermark if there is one."""
        joins = (
            f"LEFT JOIN {self._version(dim.table.name, files)} USING ({dim.key})"
            for dim in DIMENSIONS
        )
        columns = list(
            dict.fromkeys(
                f"`{name}`"
                for table in STAR_TABLES
                for name in files[table.name].schema.names
            )
        )
        if WATERMARK.name in files:
            columns.append(
                f"(SELECT max(last_load) FROM {self._version(WATERMARK.name, files)}) AS last_load"
            )
        return f"SELECT {', '.join(columns)} FROM {self._version(FACT.name, files)} {' '.join(joins)}"

    def _create_version(self, table: str, all_files: FilesByTable) -> None:
        """Register a table version. The DDL is idempotent, so a retry completes an interrupted registration."""
        name = self._version(table, all_files)
        files = all_files[table]
        if name in self._created:
            return
        if not self.spark.catalog.databaseExists(self._quoted_name):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._quoted_name} LOCATION {_quote_sql_string(self.path)}"
            )
        partition_ddl = ", ".join(f"`{column}` BIGINT" for column in files.levels)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({files.schema.toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_ddl}) " if partition_ddl else "")
            + f"LOCATION {_quote_sql_string(files.location)} {self._properties}"
        )
        if files.folders:
            partition_specs = (
                f"PARTITION ({folder.replace('/', ', ').replace(NULL_PARTITION, 'NULL')}) LOCATION {_quote_sql_string(path)}"
                for folder, path in files.folders.items()
            )
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        self._created.add(name)


def _with_star_view(tables: Iterable[str]) -> list[str]:
    names = list(tables)
    return [*names, STAR_VIEW] if _STAR_VIEW_TABLES.intersection(names) else names


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
