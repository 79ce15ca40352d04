"""A Parquet table store with atomic multi-table commits.

Each transaction (step) writes new directories and never modifies existing ones. It commits by
publishing a versioned manifest that lists each table's directories. Readers use the latest
manifest, so a job that stops mid-transaction leaves every table unchanged. A store supports only
one writer at a time.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendcurve.sources.files import HadoopFileSystem, ManagedFolder, join_path

# Small appends are compacted once a table has this many directories.
MAX_APPENDS = 64
# Superseded directories are retained for this many commits so that in-flight reads can finish.
RETAINED_STEPS = 16

_PARTITION_COLUMN = "_part"


class TableStore:
    """The tables under one root directory, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self._files = HadoopFileSystem(spark)
        self._manifests = join_path(root, "manifests")
        self._own_folders: dict[ManagedFolder, int] = {}
        self._manifest = {"step": 0, "tables": {}, "notes": {}}
        if latest_manifest := self._files.last_name(self._manifests, "*.json"):
            self._manifest = json.loads(
                self._files.read_text(join_path(self._manifests, latest_manifest))
            )

    def has(self, table: str) -> bool:
        """Return whether a committed transaction has written the table."""
        return table in self._manifest["tables"]

    def note(self, name: str, default=None):
        """Return a small committed metadata value, such as a job's progress."""
        return self._manifest["notes"].get(name, default)

    def folders(self, table: str) -> dict[str, str]:
        """Map each of the table's partitions to its directory."""
        partitions = self._manifest["tables"][table]["parts"]
        return {
            part: join_path(self.root, relative_dir)
            for part, relative_dir in partitions.items()
        }

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions, ignoring any that do not exist."""
        partition_dirs = self.folders(table)
        selected_parts = (
            partition_dirs
            if parts is None
            else [part for part in parts if part in partition_dirs]
        )
        schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        return self.spark.read.schema(schema).parquet(
            *(partition_dirs[part] for part in selected_parts)
        )

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table)
            if self.has(table)
            else self.spark.read.schema(schema).parquet()
        )

    @contextmanager
    def step(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        pending_manifest = copy.deepcopy(self._manifest)
        pending_manifest["step"] += 1
        yield Transaction(self, pending_manifest)
        self._files.publish_text(
            self._manifests,
            f"{pending_manifest['step']:012d}.json",
            json.dumps(pending_manifest),
        )
        self._manifest = pending_manifest
        self._remove_own_replaced_folders()

    def new_folder(self, table: str) -> str:
        """Allocate an output directory and return its path relative to the root."""
        directory = self._files.new_folder(join_path(self.root, table))
        self._own_folders[directory] = self._manifest["step"]
        return join_path(table, directory.path.rsplit("/", 1)[1])

    def _remove_own_replaced_folders(self) -> None:
        current_version = self._manifest["step"]
        active_paths = [
            path
            for name in self._manifest["tables"]
            for path in self.folders(name).values()
        ]
        for directory, last_used_version in list(self._own_folders.items()):
            if any(path.startswith(directory.path) for path in active_paths):
                self._own_folders[directory] = current_version
            elif current_version - last_used_version > RETAINED_STEPS:
                directory.remove()
                del self._own_folders[directory]


class Transaction:
    """A set of pending writes. The store serves the previous snapshot until they are committed."""

    def __init__(self, store: TableStore, pending_manifest: dict) -> None:
        self.store = store
        self.number: int = pending_manifest["step"]
        self.notes: dict = pending_manifest["notes"]
        self._tables: dict = pending_manifest["tables"]

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return a DataFrame backed by the written files."""
        self._tables.pop(table, None)
        return self._add(table, str(self.number), rows)

    def append(
        self,
        table: str,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        layout: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append ``rows`` to a table and return a DataFrame backed by the appended files.

        At `MAX_APPENDS` directories, all but the first (usually a large initial load) are compacted
        into one. ``compact`` may reduce the compacted data to fewer, equivalent rows.
        ``layout`` sets the physical layout of every write.
        """
        if self.store.has(table) and len(self.store.folders(table)) >= MAX_APPENDS:
            parts_to_compact = list(self.store.folders(table))[1:]
            for part in parts_to_compact:
                del self._tables[table]["parts"][part]
            self._add(
                table,
                parts_to_compact[-1],
                layout(compact(self.store.read(table, parts_to_compact))),
            )
        return self._add(table, str(self.number), layout(rows))

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        partition_expr: Column,
        replaced: Iterable[str] = (),
    ) -> None:
        """Partition ``rows`` by ``partition_expr`` and overwrite the matching table partitions.

        Partitions in ``replaced`` that receive no rows are dropped; all others keep their files.
        Each task writes one file per partition it has rows for, so repartition scattered rows first.
        """
        relative_dir = self.store.new_folder(table)
        path = join_path(self.store.root, relative_dir)
        rows.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        partitions = self._parts(table, rows)
        for part in replaced:
            partitions.pop(part, None)
        for name in HadoopFileSystem(self.store.spark).names(
            path, f"{_PARTITION_COLUMN}=*"
        ):
            partitions[name.removeprefix(f"{_PARTITION_COLUMN}=")] = join_path(
                relative_dir, name
            )

    def _parts(self, table: str, rows: DataFrame) -> dict[str, str]:
        default_entry = {"schema": rows.schema.jsonValue(), "parts": {}}
        return self._tables.setdefault(table, default_entry)["parts"]

    def _add(self, table: str, part: str, rows: DataFrame) -> DataFrame:
        relative_dir = self.store.new_folder(table)
        path = join_path(self.store.root, relative_dir)
        rows.write.parquet(path)
        self._parts(table, rows)[part] = relative_dir
        return self.store.spark.read.schema(rows.schema).parquet(path)
