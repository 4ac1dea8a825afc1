"""Putting frames together: one below the other, or side by side."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from humpyard.functions.keys import columns_equal

NUM_SALTS = 256
# How many consecutive rows of one file a join puts together.
ROWS_PER_BUCKET = 500_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of one or more frames, matched by column name. Repeats are kept."""
    return reduce(lambda stacked, frame: stacked.unionByName(frame), frames)


def join_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``columns`` of the row of ``other`` with the same key, null matching null.

    ``other`` must have one row per key. A null-safe join never reuses the partitioning of an
    aggregation below it, which leaves adaptive execution free to split a dominant key.
    """
    return (
        rows.alias("own")
        .join(other.alias("other"), expr(columns_equal("own", "other", key)), "left")
        .selectExpr("own.*", *(f"other.{name}" for name in columns))
    )


def join_salted(
    rows: DataFrame, other: DataFrame, key: Sequence[str], *columns: str, spread_by: str
) -> DataFrame:
    """Like ``attach``, but the rows of one key are dealt over many tasks, whatever the settings.

    ``spread_by`` is SQL that varies among those rows. A row of ``other`` is copied only to the
    salts that its key really has, so rare keys cost nothing extra. ``rows`` is read twice.
    """
    salted = rows.selectExpr("*", f"pmod(hash({spread_by}), {NUM_SALTS}) AS salt")
    copies = join_null_safe(
        salted.select(*key, "salt").distinct(), other, key, *columns
    )
    return join_null_safe(salted, copies, [*key, "salt"], *columns).drop("salt")
