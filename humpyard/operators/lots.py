"""Join a large DataFrame to several large lookup tables while shuffling it only once.

Chained joins shuffle increasingly wide rows once per table and send all rows of a skewed key to
one task. Here the rows are partitioned once into numbered buckets (the ``lot`` column), one per
task, independently of their join keys. Each bucket receives a copy of only the lookup rows it
needs. The bucket count scales with the row count, so memory per task stays bounded.
"""

from collections.abc import Iterable, Mapping
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, expr, floor, get, lit, pmod

MOST_ROWS, LEAST_ROWS = 100_000, 5_000


def estimate_bucket_count(spark: SparkSession, rows: int) -> int:
    """Return enough buckets to cap each at about ``MOST_ROWS`` rows, or more to use idle cores."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(ceil(rows / MOST_ROWS), min(rows // LEAST_ROWS, num_cores), 2)


def assign_buckets_by_period(
    rows: DataFrame, period: Column, spread_by: str
) -> tuple[DataFrame, int]:
    """Add the bucket column ``lot`` and return the DataFrame and the bucket count.

    Small periods share a bucket and large ones span several. ``period`` must not be null.
    ``spread_by`` is a SQL hash expression that distributes rows within a period.
    """
    period_counts = sorted(rows.groupBy(period).count().collect())
    if not period_counts:
        return rows.withColumn("lot", lit(0)), 1
    periods, row_counts = zip(*period_counts)

    def get_period_value(values: Iterable[int]) -> Column:
        return get(expr(f"array({', '.join(map(str, values))})"), "period_number")

    bucket_size = max(
        ceil(
            sum(row_counts) / estimate_bucket_count(rows.sparkSession, sum(row_counts))
        ),
        LEAST_ROWS,
    )
    position = get_period_value(accumulate(row_counts, initial=0)) + pmod(
        expr(spread_by), get_period_value(row_counts)
    )
    bucketed_df = (
        rows.withColumn("period_number", array_position(lit(list(periods)), period) - 1)
        .withColumn("lot", floor(position / bucket_size).cast("int"))
        .drop("period_number")
    )
    return bucketed_df, ceil(sum(row_counts) / bucket_size)


def left_join_by_bucket(
    rows: DataFrame, tables: Mapping[str, DataFrame], num_buckets: int
) -> DataFrame:
    """Left join each lookup table on its key and ``lot``, adding its remaining columns.

    ``tables`` maps each join key name to a lookup table with non-null keys and one row per key and
    bucket. ``lot`` is an integer bucket id less than ``num_buckets``.
    """
    combined_df = rows
    for key, lookup_df in tables.items():
        entries_df = lookup_df.selectExpr(
            "lot", key, f"struct(* EXCEPT (lot, {key})) AS {key}_entry"
        )
        combined_df = combined_df.unionByName(entries_df, allowMissingColumns=True)
    combined_df = combined_df.repartitionById(num_buckets, "lot")
    # Unlike a join, a window needs no reshuffle when the input is partitioned by one of its keys.
    for key in tables:
        match_expr = (
            f"first({key}_entry, true) OVER (PARTITION BY {key}, lot) AS {key}_found"
        )
        combined_df = combined_df.selectExpr("*", match_expr).filter(
            f"{key}_entry IS NULL"
        )
    return combined_df.select(*rows.columns, *(f"{key}_found.*" for key in tables))
