"""Versioned warehouse tables, stored as immutable Parquet folders and committed atomically.

Overwriting Parquet in place is unsafe: a failed job leaves a partial table, and a query cannot read
the path it overwrites. Jobs therefore write new folders inside a ``Transaction``. Committing adds a
small JSON manifest that lists every table's folders and defines the next snapshot, or *edition*::

    <location>/editions/0000000007.json
    <location>/data/<transaction>/fact_shipments-<write>/period=2024-03-01/part-*.parquet

Readers see all of a job's changes or none. Unchanged files are referenced by the new manifest
rather than copied, and committed files are never modified or deleted.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, lit
from pyspark.sql.types import StructType

from humpyard.functions.calendar import period_start
from humpyard.model import CORE_TABLES, DIMENSIONS, Dimension, Table
from humpyard.session import compressed_writer, write_partitioned
from humpyard.sources.catalog import refresh_views
from humpyard.sources.filesystem import FileSystem

UNDATED = "undated"


class ConcurrentModificationError(RuntimeError):
    """Another job committed while this one was running. Nothing was committed; retry the job."""


class DataFolder(NamedTuple):
    """A manifest entry for one partition's data, or for unpartitioned data if ``period`` is None.

    Unless the entry is ``linked``, ``path`` is relative so the warehouse can be relocated. It
    points to a single file if other files in the same folder have been rewritten.
    """

    path: str
    edition: int
    period: str | None = None
    linked: bool = False

    def may_hold(self, periods: Collection[str] | None) -> bool:
        return periods is None or self.period is None or self.period in periods


class Edition:
    """A consistent snapshot of all tables. Jobs track their progress in ``marks``."""

    def __init__(
        self, spark: SparkSession, location: str, version: int, manifest: dict[str, Any]
    ):
        self.spark = spark
        self.location = location
        self.number = version
        self.record = manifest
        self.grain: str = manifest["grain"]
        self.marks: dict[str, Any] = manifest["marks"]

    @classmethod
    def empty(
        cls, spark: SparkSession, location: str, grain: str = "month"
    ) -> "Edition":
        return cls(spark, location, 0, {"grain": grain, "tables": {}, "marks": {}})

    def tables(self) -> list[Table]:
        """Return every table that has been created or written, with its declared schema."""
        return [
            Table(
                entry["layer"],
                name,
                StructType.fromJson(entry["schema"]),
                (),
                *entry.get("split", ()),
            )
            for name, entry in self.record["tables"].items()
        ]

    def folders(self, table: Table, since: int = 0) -> list[DataFolder]:
        """Return a table's data folders, optionally only those written after edition ``since``."""
        entries = self.record["tables"].get(table.name, {}).get("folders", [])
        return [
            folder
            for folder in map(DataFolder._make, entries)
            if folder.edition > since
        ]

    def notes(self, table: Table) -> dict[str, Any]:
        """Return the metadata recorded by the table's last writer. Any later write clears it."""
        return self.record["tables"].get(table.name, {}).get("notes", {})

    def read(
        self, table: Table, periods: Collection[str] | None = None, since: int = 0
    ) -> DataFrame:
        """Read a table, optionally pruning its folders by ``periods`` and edition ``since``."""
        return self.scan(
            table, [f for f in self.folders(table, since) if f.may_hold(periods)]
        )

    def scan(self, table: Table, folders: Collection[DataFolder]) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(*map(self.path, folders))
        return df if folders else df.filter("false")

    def read_files(self, table: Table, file_paths: Collection[str]) -> DataFrame:
        """The rows of some of a table's files, which are named as by ``_metadata.file_path``."""
        return self.spark.read.schema(table.schema).parquet(*map(unquote, file_paths))

    def path(self, folder: DataFolder) -> str:
        return folder.path if folder.linked else f"{self.location}/{folder.path}"

    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: self.read(dimension.table) for dimension in DIMENSIONS}

    def period(self, table: Table) -> Column:
        """Return the partition value of each row. Merges never move a row between partitions."""
        start = period_start(table.split_by, table.grain or self.grain)
        return coalesce(start.cast("string"), lit(UNDATED))

    def periods_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the distinct partitions of ``table`` that ``df`` would be written to."""
        return df.agg(collect_set(self.period(table))).first()[0]


class Transaction(Edition):
    """The next, uncommitted edition. It reads its own writes, which others see only on commit."""

    def __init__(self, base: Edition):
        super().__init__(
            base.spark, base.location, base.number + 1, deepcopy(base.record)
        )
        self.folder = f"data/{self.number:010d}-{uuid4().hex[:8]}"

    def declare(self, table: Table) -> None:
        """Create an empty table with its schema if it does not exist."""
        defaults = {"split": [table.split_by, table.grain], "folders": [], "notes": {}}
        entry = {"layer": table.layer, "schema": table.schema.jsonValue()} | defaults
        self.record["tables"].setdefault(table.name, entry)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows by column name. Missing columns become null; extra columns are dropped."""
        self._point(table, self.folders(table) + self._write(table, df))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._point(table, self._write(table, df))

    def copy_in(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table without a shuffle, for rows read directly from files."""
        self._point(table, self._write(table, df.filter("false"), carried=df))

    def revise(
        self,
        table: Table,
        file_paths: Collection[str],
        df: DataFrame,
        age: int = 0,
        carried: DataFrame | None = None,
    ) -> None:
        """Replace the data files in ``file_paths`` with ``df`` (copy-on-write).

        ``carried`` holds additional rows read directly from those files, copied without a shuffle.
        If ``age`` is set, the output is tagged with that edition number so that incremental reads
        do not treat it as new.
        """
        fs = FileSystem(self.spark, self.location)
        replaced_paths = {fs.normalize(unquote(file)) for file in file_paths}
        affected_dirs, entries = {
            file.rpartition("/")[0] for file in replaced_paths
        }, []
        for folder in self.folders(table):
            if (path := self.path(folder)) in affected_dirs:
                names = FileSystem(self.spark, path).names(f"{path}/[^_.]*")
                entries += [
                    folder._replace(path=f"{folder.path}/{name}") for name in names
                ]
            else:
                entries.append(folder)
        if unknown_paths := replaced_paths.difference(map(self.path, entries)):
            raise ValueError(
                f"{min(unknown_paths)} is not directly in a folder of {table.name}"
            )
        version = age or self.number
        new_entries = [
            entry._replace(edition=version) for entry in self._write(table, df, carried)
        ]
        self._point(
            table,
            [entry for entry in entries if self.path(entry) not in replaced_paths]
            + new_entries,
        )

    def link(self, table: Table, path: str) -> None:
        """Make a table a shallow clone of the Parquet data at ``path``, which is never modified."""
        source_path = FileSystem(self.spark, path).qualify(path)
        self._point(table, [DataFolder(source_path, self.number, linked=True)])

    def _point(self, table: Table, folders: list[DataFolder]) -> None:
        self.declare(table)
        self.record["tables"][table.name].update(
            folders=list(map(list, folders)), notes={}
        )

    def _write(
        self, table: Table, df: DataFrame, carried: DataFrame | None = None
    ) -> list[DataFolder]:
        relative_path = f"{self.folder}/{table.name}-{uuid4().hex[:8]}"
        output_path = f"{self.location}/{relative_path}"
        df = df.to(table.schema)
        if not table.split_by:
            df = df if carried is None else df.union(carried.to(table.schema))
            compressed_writer(df).parquet(output_path)
            return [DataFolder(relative_path, self.number)]
        # Rebalance to write one file per small partition and spread large ones across tasks.
        df = df.withColumn("period", self.period(table)).hint("rebalance", "period")
        if carried is None:
            compressed_writer(df).partitionBy("period").parquet(output_path)
        else:
            carried = carried.to(table.schema).withColumn("period", self.period(table))
            write_partitioned(df.union(carried), "period", output_path)
        return [
            DataFolder(
                f"{relative_path}/{name}", self.number, name.removeprefix("period=")
            )
            for name in FileSystem(self.spark, output_path).names(
                f"{output_path}/period=*"
            )
        ]


class Warehouse:
    """A versioned warehouse. Opening a new location initializes it with empty core tables.

    ``grain`` is the calendar period by which a new warehouse partitions its fact and mart tables.
    """

    def __init__(self, spark: SparkSession, location: str, grain: str = "month"):
        self.spark = spark
        self._files = FileSystem(spark, location)
        self.location = self._files.qualify(location)
        self._editions = f"{self.location}/editions"
        self._grain = grain
        if self.current().number == 0:
            with self.draft() as txn:
                for table in CORE_TABLES:
                    txn.declare(table)

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open a warehouse without creating one, so that a mistyped location is an error."""
        if not FileSystem(spark, location).exists(f"{location}/editions"):
            raise FileNotFoundError(f"there is no warehouse at {location}")
        return cls(spark, location)

    def current(self) -> Edition:
        """Return the latest committed edition."""
        manifest_name = self._files.last_name(f"{self._editions}/*.json")
        if manifest_name is None:
            return Edition.empty(self.spark, self.location, self._grain)
        return self.edition(int(manifest_name.removesuffix(".json")))

    def edition(self, version: int) -> Edition:
        """Load the edition with the given version number (time travel)."""
        manifest = json.loads(self._files.read_text(self._record(version)))
        return Edition(self.spark, self.location, version, manifest)

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest edition. Later commits do not affect the DataFrame."""
        return self.current().read(table)

    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        base = self.current()
        txn = Transaction(base)
        try:
            yield txn
        except Exception:
            self._files.remove(f"{self.location}/{txn.folder}")
            raise
        if txn.record == base.record:
            self._files.remove(f"{self.location}/{txn.folder}")
        else:
            self._publish(txn)
            refresh_views(txn, base)

    def _record(self, version: int) -> str:
        return f"{self._editions}/{version:010d}.json"

    def _publish(self, txn: Transaction) -> None:
        temp_path = f"{self.location}/{txn.folder}/edition.json"
        self._files.write_text(temp_path, json.dumps(txn.record, ensure_ascii=False))
        self._files.make_folder(self._editions)
        if not self._files.rename(temp_path, self._record(txn.number)):
            raise ConcurrentModificationError(
                f"edition {txn.number} of {self.location} exists already"
            )
