"""Catalog tables backed by Parquet folders, written so that readers never see a failed load.

Every load is staged in a pending folder and committed with a single rename::

    <root>/<schema>/<table>/v00000002/00000001-load/part-*.parquet
                                      00000002-load/part-*.parquet

An append adds a folder to the table's current version. A replacement creates the next version and
points the catalog at it, so a table can be rebuilt from its own rows while others read it.

Each table supports one writer at a time. A load is as atomic as the file system's rename, and is
rolled back if the catalog update fails. A load that changes column types re-registers the table, so
it is briefly missing from the catalog; after a crash at that point, it is recovered from its folder.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.operators.schema import evolve_schema
from martwright.storage import Folder, OwnedFolder, StorageUsage, create_scratch_folder

log = logging.getLogger(__name__)

DEFAULT_LABEL = "load"

# Retain the current version, plus the previous one for reads still in progress.
RETAINED_VERSIONS = 2

# Rows that differ in this column are written to different files. The column is not stored.
FILE_GROUP = "file_group_"

# The versions written by this process, oldest first, keyed by table path.
_owned_versions: dict[str, list[OwnedFolder]] = defaultdict(list)


@dataclass(frozen=True)
class PendingLoad:
    """A staged load that is fully written but not yet committed to its table."""

    table: str
    label: str
    schema: StructType
    folder: OwnedFolder

    @property
    def files(self) -> OwnedFolder:
        """The folder containing the Parquet files."""
        return self.folder / _format_load_name(1, self.label)

    def discard(self) -> None:
        """Delete any uncommitted files of this load."""
        self.folder.remove()


class Warehouse:
    """Tables and views named ``schema.table``, with their files under one root folder.

    ``prefix`` is prepended to every schema name in the catalog to isolate warehouses, such as one
    per developer. Missing schemas are created on first use.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder.at(spark, root)
        self.prefix = prefix

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
        """Open a warehouse and register its tables in the catalog, even without a metastore."""
        warehouse = cls(spark, root, prefix)
        for schema in warehouse.root.children("[!_]*"):
            for table in (warehouse.root / schema).children():
                warehouse._recover(f"{schema}.{table}")
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared folder that lasts until the application ends."""
        return cls(
            spark, create_scratch_folder(spark).path, f"scratch{uuid.uuid4().hex[:12]}_"
        )

    def qualified(self, name: str) -> str:
        """Return the qualified name of a table or view, as used in the catalog and in SQL."""
        if not re.fullmatch(r"\w+\.\w+", self.prefix + name, re.ASCII):
            raise ValueError(
                f"{self.prefix + name!r} is not a plain name like schema.table"
            )
        return (self.prefix + name).lower()

    def exists(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def is_table(self, name: str) -> bool:
        """Return whether the name refers to an existing table rather than a view.

        A table missing from the catalog is re-registered first, so that no load treats it as new.
        """
        self._recover(name)
        return self._describe(name).get("Type", "VIEW") != "VIEW"

    def has_load(self, name: str, label: str) -> bool:
        """Return whether the table's current version contains a load with this label."""
        self._recover(name)
        version = self._current_version(name)
        return (
            version is not None and version.last_child(f"{'?' * 8}-{label}") is not None
        )

    def loads(self, name: str) -> list[Folder]:
        """Return the load folders of the table's current version, oldest first."""
        version = self._current_version(name)
        return [version / load for load in version.children()] if version else []

    def last_label(self, name: str) -> str:
        """Return the label of the table's latest load."""
        version = self._current_version(name)
        return version.last_child().partition("-")[2] if version else DEFAULT_LABEL

    def usage(self, name: str) -> StorageUsage:
        """Return the storage used by all versions of the table."""
        return self._folder(name).usage()

    def remove_superseded(self, name: str) -> list[str]:
        """Delete old table versions written by this process. Queries still reading them will fail.

        The library never deletes data written by another process. The paths of those superseded
        folders are returned for a retention job to remove.
        """
        current = self._current_version(name)
        folder = self._folder(name)
        if current is None:
            raise ValueError(f"{name} is not a table that is stored in this warehouse")
        owned_versions = _owned_versions[folder.path]
        for version in [
            version for version in owned_versions if version.path != current.path
        ]:
            version.remove()
            owned_versions.remove(version)
        paths = ((folder / child).path for child in folder.children())
        return [path for path in paths if path != current.path]

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table or view."""
        return self.spark.table(self.qualified(name))

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register Parquet files as an external table, without copying or ever modifying them."""
        location = Folder.at(self.spark, path).path
        table_schema = StructType.fromDDL(schema)
        with self._vacated(name):
            self.spark.catalog.createTable(
                self.qualified(name), location, "parquet", table_schema
            )

    def replace_view(self, name: str, query: str) -> None:
        """Create a view from a SQL query, replacing any table or view with the same name."""
        statement = f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}"
        if self._describe(name).get("Type") == "VIEW":
            self.spark.sql(statement)
            return
        with self._vacated(name):
            self.spark.sql(statement)

    def replace_table(
        self, name: str, df: DataFrame, label: str = DEFAULT_LABEL
    ) -> None:
        """Write the rows as a table, replacing any table or view with the same name."""
        self._start_version(self.prepare(name, df, label))

    def append(self, name: str, df: DataFrame, label: str = DEFAULT_LABEL) -> None:
        """Atomically append the rows to a table; see :meth:`commit`."""
        self.commit(self.prepare(name, df, label))

    def prepare(
        self, name: str, df: DataFrame, label: str = DEFAULT_LABEL
    ) -> PendingLoad:
        """Stage rows in the table's folder. Multiple loads may be prepared concurrently."""
        schema = StructType([field for field in df.schema if field.name != FILE_GROUP])
        partition_col = FILE_GROUP if FILE_GROUP in df.columns else None
        load = PendingLoad(name, label, schema, self._folder(name).new_child("pending"))
        try:
            df.write.parquet(load.files.path, partitionBy=partition_col)
        except Exception:
            load.discard()
            raise
        return load

    def commit(self, load: PendingLoad) -> None:
        """Append a prepared load to its table, creating the table if it does not exist.

        The table takes the load's schema, which must match its own or have evolved from it through
        :func:`martwright.operators.schema.evolve_schema`. Existing files are not rewritten:
        Spark widens their types and fills in their missing columns on read.
        """
        try:
            version = self._current_version(load.table) or self._adopt(load.table)
            if version is None:
                self._start_version(load)
            else:
                self._extend_version(version, load)
        finally:
            load.discard()

    def _adopt(self, name: str) -> Folder | None:
        """Recover or import a table and return its version, or None if there is no such table."""
        if not self.is_table(name):
            return None
        if self._current_version(name) is None:
            # Outside locations are never appended to, so copy the table into the warehouse first.
            self.replace_table(name, self.read(name))
        return self._current_version(name)

    def _extend_version(self, version: Folder, load: PendingLoad) -> None:
        if not self._has_schema(load.table, load.schema):
            self._evolve(load.table, version, load.schema)
        load_number = int(version.last_child().split("-")[0]) + 1
        load_folder = load.files.move_to(
            version / _format_load_name(load_number, load.label)
        )
        try:
            self.spark.catalog.refreshTable(self.qualified(load.table))
        except Exception:
            load_folder.move_to(load.files)
            raise

    def _evolve(self, name: str, version: Folder, schema: StructType) -> None:
        current_schema = self.read(name).schema
        evolved_schema = evolve_schema(current_schema, schema, "append_new_columns")
        if evolved_schema.simpleString() != schema.simpleString():
            raise ValueError(f"rows for {name} must be {evolved_schema.simpleString()}")
        if (
            evolved_schema[: len(current_schema)].simpleString()
            == current_schema.simpleString()
        ):
            new_columns_ddl = evolved_schema[len(current_schema) :].toDDL()
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({new_columns_ddl})"
            )
        else:
            self._declare(name, version, schema)

    def _start_version(self, load: PendingLoad) -> None:
        name = load.table
        folder = self._folder(load.table)
        version_number = int((folder.last_child("v*") or "v0")[1:]) + 1
        can_set_location = self._current_version(name) and self._has_schema(
            name, load.schema
        )
        version = load.folder.move_to(folder / f"v{version_number:08d}")
        try:
            if can_set_location:
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(name)} SET LOCATION ?", [version.path]
                )
            else:
                self._declare(name, version, load.schema)
        except Exception:
            # Remove the uncommitted version, or the next recovery would treat it as current.
            current = self._current_version(name)
            if current is None or current.path != version.path:
                version.move_to(load.folder).remove()
            raise
        owned_versions = _owned_versions[folder.path]
        owned_versions.append(version)
        if len(owned_versions) > RETAINED_VERSIONS:
            owned_versions.pop(0).remove()

    def _declare(self, name: str, version: Folder, schema: StructType) -> None:
        with self._vacated(name):
            self.spark.catalog.createTable(
                self.qualified(name),
                version.path,
                "parquet",
                schema,
                recursiveFileLookup="true",
            )

    @contextmanager
    def _vacated(self, name: str) -> Iterator[None]:
        """Rename any existing table or view to a backup name, and restore it if the block fails.

        No files are deleted, so a managed table is kept under its backup name instead of dropped.
        """
        qualified_name = self.qualified(name)
        table_type = self._describe(name).get("Type")
        if table_type is None:
            schema = qualified_name.split(".")[0]
            folder = self.root / "_managed" / schema
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION ?", [folder.path]
            )
            yield
            return
        object_type = "VIEW" if table_type == "VIEW" else "TABLE"
        backup_name = f"{qualified_name}_replaced_{uuid.uuid4().hex[:8]}"
        self.spark.sql(f"ALTER {object_type} {qualified_name} RENAME TO {backup_name}")
        try:
            yield
        except Exception:
            self.spark.sql(
                f"ALTER {object_type} {backup_name} RENAME TO {qualified_name}"
            )
            raise
        if table_type != "MANAGED":
            try:
                self.spark.sql(f"DROP {object_type} {backup_name}")
            except Exception:
                log.exception(
                    "%s was replaced, but its old declaration stays as %s",
                    name,
                    backup_name,
                )

    def _recover(self, name: str) -> None:
        latest_version = self._folder(name).last_child("v*")
        if latest_version and not self.exists(name):
            version = self._folder(name) / latest_version
            latest_load = version / version.last_child()
            latest_df = self.spark.read.parquet(
                latest_load.path, recursiveFileLookup=True
            )
            self._declare(name, version, latest_df.schema)

    def _current_version(self, name: str) -> Folder | None:
        """Return the table's catalog location if it is one of its version folders, else None."""
        details = self._describe(name)
        if details.get("Type") != "EXTERNAL":
            return None
        version = Folder.at(self.spark, details["Location"])
        return (
            version if version.path.startswith(f"{self._folder(name).path}/v") else None
        )

    def _has_schema(self, name: str, schema: StructType) -> bool:
        return self.read(name).schema.simpleString() == schema.simpleString()

    def _describe(self, name: str) -> dict[str, str]:
        if not self.exists(name):
            return {}
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return {row.col_name: row.data_type for row in details.collect()}

    def _folder(self, name: str) -> Folder:
        return self.root / self.qualified(name)[len(self.prefix) :].replace(".", "/")


def _format_load_name(load_number: int, label: str) -> str:
    return f"{load_number:08d}-{label}"
