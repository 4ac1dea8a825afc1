"""Row keys, temporary column names and deterministic sampling for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

_SAMPLING_BUCKETS = 2**40


def row_key() -> Column:
    """Build a non-null key from ``doc_id`` and ``text``, allowing for null or duplicate ids."""
    return expr("concat_ws(':', doc_id, xxhash64(text))")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_rows(df: DataFrame, size: int, *key: str) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``key``, independently of partitioning.

    The rows are first filtered to about twice the sample size, so that the input to the final
    sort and limit does not grow with the number of partitions.
    """
    bucket = pmod(xxhash64(*key), lit(_SAMPLING_BUCKETS))
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(bucket < fraction * _SAMPLING_BUCKETS)
        .orderBy(bucket, *df.columns)
        .limit(size)
    )
