"""Atomic publishing of a job's Parquet tables, so an interruption never exposes partial results.

Spark's overwrite mode deletes the old table before it writes the new one. Here each write goes to
a new folder, and a *snapshot* is committed last with a JSON manifest of the current folders::

    <output>/_editions/7.json
    <output>/<table>/edition-7-<token>/part-....parquet

Readers use the latest snapshot, or get a plain Parquet copy from ``export``. An output folder
supports one writer at a time, which deletes its own folders once neither of the last two snapshots
references them.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators.merging import latest_per_key
from tablewright.sources.files import Location, OwnFolder, write_parquet
from tablewright.sources.scratch import shared_folder

log = logging.getLogger(__name__)


class Snapshot:
    """A consistent version of an output folder's tables and job metadata (``notes``)."""

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        version: int,
        tables: dict,
        notes: dict,
    ):
        self.spark = spark
        self.root = root
        self.number = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot, isolated from later writes."""
        if name not in self:
            raise KeyError(
                f"{self.root.path} has no table {name!r}, only {sorted(self.tables)}"
            )
        return self._combine(self.tables[name], self.tables[name]["parts"])

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return ``None`` if it is not in this snapshot."""
        return self.read(name) if name in self else None

    def folders(self) -> set[str]:
        """Return the folders that this snapshot references, relative to the root."""
        return {
            part["folder"] for table in self.tables.values() for part in table["parts"]
        }

    def export(self, name: str, path: str) -> None:
        """Export the table's current rows to a new folder that any Parquet reader can load."""
        self.read(name).write.mode("errorifexists").parquet(path)

    def _combine(self, table: dict, parts: Sequence[dict]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        paths = [f"{self.root.path}/{part['folder']}" for part in parts]
        if len(paths) == 1 or not table["key"]:
            return reader.parquet(*paths)
        if table["order_by"]:
            return latest_per_key(
                reader.parquet(*paths), table["key"], table["order_by"]
            )
        merged_df = reader.parquet(paths[-1])
        for position, path in enumerate(paths[:-1], start=1):
            newer_df = reader.parquet(*paths[position:])
            merged_df = merged_df.unionByName(
                reader.parquet(path).join(newer_df, table["key"], "left_anti")
            )
        return merged_df


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot, copied from the current one and not yet visible to readers."""

    def __init__(self, current: Snapshot):
        tables = deepcopy(current.tables)
        notes = deepcopy(current.notes)
        super().__init__(current.spark, current.root, current.number + 1, tables, notes)
        self.own_folders: list[OwnFolder] = []

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        part = self._write_part(name, df, partition_by)
        self.tables[name] = {**_table_entry(df), "parts": [part]}
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self.upsert(name, df, key=())

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
    ) -> None:
        """Upsert rows by key, at a cost that scales with ``df`` rather than the table.

        With ``order_by``, ``df`` must have one row per key, and the row that sorts highest is
        kept regardless of write order.

        The rows are written as a new part and merged with older parts on read. Parts are compacted
        once the newer ones total half the size of the preceding one, keeping the count logarithmic.
        """
        parts = []
        if name in self:
            parts = self.tables[name]["parts"]
            schema = StructType.fromJson(self.tables[name]["schema"])
            if {field.name: field.dataType.simpleString() for field in schema} != dict(
                df.dtypes
            ):
                raise ValueError(
                    f"Rows for {name} must have the columns {schema.simpleString()}"
                )
        recent_parts = [self._write_part(name, df)]
        while parts and parts[-1]["bytes"] <= 2 * sum(
            part["bytes"] for part in recent_parts
        ):
            recent_parts.insert(0, parts.pop())
        table = _table_entry(df, key, order_by)
        if len(recent_parts) > 1:
            recent_parts = [self._write_part(name, self._combine(table, recent_parts))]
        self.tables[name] = {**table, "parts": parts + recent_parts}

    def drop(self, *names: str) -> None:
        """Drop tables from this snapshot onward; their files remain for readers of older ones."""
        for name in names:
            self.tables.pop(name, None)

    def note(self, **metadata: Any) -> None:
        """Store small JSON values, such as job progress, in the snapshot metadata."""
        self.notes.update(metadata)

    def report(self, **metrics: Any) -> None:
        """Store metrics in the snapshot metadata and log them."""
        self.note(**metrics)
        for name, value in metrics.items():
            log.info("%s: %s", name, value)

    def discard(self) -> None:
        """Delete the folders created by this pending snapshot."""
        for folder in self.own_folders:
            folder.remove()

    def _write_part(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> dict:
        folder = (self.root / name).new_folder(f"edition-{self.number}")
        self.own_folders.append(folder)
        write_parquet(df, folder.path, partition_by)
        return {"folder": f"{name}/{folder.name}", "bytes": folder.size()}


class OutputFolder(Snapshot):
    """The latest snapshot of a job's output. Defaults to a new folder under ``shared_folder``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        root = (
            Location(spark, path) if path else shared_folder(spark).new_folder("output")
        )
        super().__init__(spark, root, 0, {}, {})
        self._own_folders: list[OwnFolder] = []
        self.number = self._newest_number()
        if self.number:
            manifest = json.loads(self._edition_file(self.number).read_text())
            self.tables = manifest["tables"]
            self.notes = manifest["notes"]

    @contextmanager
    def edition(self) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot and commit it atomically, or discard it if the block fails."""
        draft = PendingSnapshot(self)
        try:
            yield draft
            manifest_json = json.dumps({"notes": draft.notes, "tables": draft.tables})
        except BaseException:
            draft.discard()
            raise
        self._edition_file(draft.number).create(manifest_json)
        in_use = {
            f"{self.root.path}/{name}"
            for snapshot in (self, draft)
            for name in snapshot.folders()
        }
        created_folders = [*self._own_folders, *draft.own_folders]
        self._own_folders = [
            folder for folder in created_folders if folder.path in in_use
        ]
        manifest = json.loads(manifest_json)
        self.number, self.tables, self.notes = (
            draft.number,
            manifest["tables"],
            manifest["notes"],
        )
        for folder in created_folders:
            if folder.path not in in_use:
                folder.remove()

    def unused_folders(self) -> list[str]:
        """List the table folders that the latest snapshot does not reference.

        They belong to the previous snapshot, which may still have readers, or to earlier runs. A
        retention job can delete them while this output has no active writer.
        """
        in_use, names = self.folders(), self.root.names()
        all_folders = (
            f"{name}/{part}" for name in names for part in (self.root / name).names()
        )
        snapshot_folders = (folder for folder in all_folders if "/edition-" in folder)
        return [
            f"{self.root.path}/{folder}"
            for folder in snapshot_folders
            if folder not in in_use
        ]

    def _edition_file(self, version: int) -> Location:
        return self.root / f"_editions/{version}.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search, avoiding a directory listing.

        This relies on versions being consecutive from 1.
        """
        latest, stride = 0, 1
        while stride:
            if self._edition_file(latest + stride).exists():
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest


def _table_entry(
    df: DataFrame, key: Sequence[str] = (), order_by: Sequence[str] = ()
) -> dict:
    return {
        "schema": df.schema.jsonValue(),
        "key": list(key),
        "order_by": list(order_by),
    }
