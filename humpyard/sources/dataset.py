"""Read-only datasets, such as snapshots: directories with one ``<table>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from humpyard.model import DIMENSIONS, Dimension, Table
from humpyard.scratch import Scratch
from humpyard.sources.warehouse import Transaction, Edition, Warehouse


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    @property
    def inbox(self) -> str:
        """The path of the Parquet pack that holds the dataset's delivered files."""
        return f"{self.folder}/inbox_files.parquet"

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: self.read(dimension.table) for dimension in DIMENSIONS}

    def edition(self, *tables: Table) -> Edition:
        """Expose ``tables`` as an uncommitted edition for code that reads from a warehouse."""
        txn = Transaction(Edition.empty(self.spark, self.folder))
        for table in tables:
            txn.link(table, self.path(table))
        return txn

    def working_copy(self, *tables: Table) -> Warehouse:
        """Create a temporary warehouse seeded only with shallow clones of ``tables``."""
        warehouse = Warehouse(self.spark, Scratch(self.spark).path("warehouse"))
        with warehouse.draft() as txn:
            for table in tables:
                txn.link(table, self.path(table))
        return warehouse
