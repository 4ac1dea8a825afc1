"""Streaming sources for staged reports and file packs added to a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from humpyard.model import STAGING
from humpyard.sources.inbox import PACK_SCHEMA, get_packed_deliveries

BATCH_BYTES = 64 * 2**30


def read_report_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream staged reports from Parquet files added anywhere under ``input_dir``."""
    return (
        _file_stream_reader(spark, batch_bytes)
        .schema(STAGING.schema)
        .parquet(input_dir)
    )


def read_pack_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream source files from Parquet packs added anywhere under ``input_dir``."""
    return get_packed_deliveries(
        _file_stream_reader(spark, batch_bytes).schema(PACK_SCHEMA).parquet(input_dir)
    )


def read_tick_stream(spark: SparkSession) -> DataFrame:
    """Return a rate stream that fires on every trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate").option("numPartitions", 1).load()


def _file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # Raise maxFileAge: by default Spark ignores new files dated over a week before the newest one.
    return spark.readStream.options(
        maxFileAge="100000d", maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
    )
