"""Row numbers and running totals without a single-partition window.

Rows are materialized with a ``slot`` column that encodes their partition id and position within
the partition. Adding a per-partition offset, the row count of all earlier partitions, gives global
row numbers. Because slots are materialized, retried tasks produce the same numbers.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from humpyard.scratch import checkpoint

# The upper bits hold the partition id and the lower 33 bits hold a per-partition call counter.
SLOT_ID_EXPR = "monotonically_increasing_id()"
SLOT_PARTITION_EXPR = "CAST(shiftright(slot, 33) AS INT)"
_SLOT_OFFSET_EXPR = f"(slot & {2**33 - 1})"


def slot_to_row_number_sql(rows_by_partition: Mapping[int, int]) -> str:
    """Return SQL that maps the materialized ``slot`` column to consecutive 1-based row numbers."""
    return f"{_partition_offset_sql(rows_by_partition)} + {_SLOT_OFFSET_EXPR} + 1"


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    running_total: str | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers as ``output_column``, ordered by ``order_by``.

    The order is arbitrary if ``order_by`` is empty. If ``running_total`` names a non-null column,
    also add ``cumulative_<column>``, its sum up to and including the current row, and
    ``total_<column>``, its sum over all rows.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    indexed_df = checkpoint(sorted_df.selectExpr("*", f"{SLOT_ID_EXPR} AS slot"))
    partition_stats = (
        indexed_df.groupBy(expr(SLOT_PARTITION_EXPR).alias("partition"))
        .agg(count("*").alias("rows"), F.sum(running_total or lit(0)).alias("total"))
        .collect()
    )
    output_exprs = [
        f"{slot_to_row_number_sql({row.partition: row.rows for row in partition_stats})} AS {output_column}"
    ]
    if running_total:
        offset_expr = _partition_offset_sql(
            {row.partition: row.total for row in partition_stats}
        )
        partition_cumsum_expr = f"sum({running_total}) OVER (PARTITION BY {SLOT_PARTITION_EXPR} ORDER BY slot)"
        output_exprs.append(
            f"{offset_expr} + {partition_cumsum_expr} AS cumulative_{running_total}"
        )
        output_exprs.append(
            f"{sum(row.total for row in partition_stats)} AS total_{running_total}"
        )
    return indexed_df.selectExpr("*", *output_exprs).drop("slot")


def _partition_offset_sql(totals_by_partition: Mapping[int, int | Decimal]) -> str:
    preceding_totals = (
        totals_by_partition.get(partition, 0)
        for partition in range(max(totals_by_partition, default=0))
    )
    return f"get(array({', '.join(map(str, accumulate(preceding_totals, initial=0)))}), {SLOT_PARTITION_EXPR})"
