"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from humpyard.session import compressed_writer, write_partitioned
from humpyard.sources.filesystem import FileSystem


class Scratch:
    """A new folder under ``spark.checkpoint.dir``.

    As a context manager it removes that folder when the block ends. Otherwise the folder lasts
    until the application ends, so that DataFrames which read from it stay valid.
    """

    def __init__(self, spark: SparkSession):
        self._folder = f"{_get_checkpoint_dir(spark)}/humpyard-{uuid4().hex}"
        self._files = FileSystem(spark, self._folder)
        self._files.make_folder(self._folder)
        self._files.remove_on_exit(self._folder)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._files.remove(self._folder)

    def path(self, prefix: str) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{prefix}-{uuid4().hex[:12]}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, truncating its lineage and giving Spark its size."""
        path = self.path("rows")
        compressed_writer(df).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep_apart(self, df: DataFrame, partition_col: str) -> dict[str, DataFrame]:
        """Materialize ``df`` and return one DataFrame per value of ``partition_col``.

        The values must be simple strings that need no escaping in a path.
        """
        path = self.path("rows")
        schema = df.drop(partition_col).schema
        write_partitioned(df, partition_col, path)
        return {
            name.partition("=")[2]: df.sparkSession.read.schema(schema).parquet(
                f"{path}/{name}"
            )
            for name in self._files.names(f"{path}/{partition_col}=*")
        }


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``df``. Cheaper than ``Scratch.keep`` if read in full."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_checkpoint_dir(spark))
    return df.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="humpyard-")
    FileSystem(spark, temp_dir).remove_on_exit(temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
