"""Relational integrity constraints, implemented as queries that return violations."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from humpyard.functions.keys import all_not_null
from humpyard.model import (
    LOAD_LOG,
    PROCESSED_FILES,
    REGION_LIMITS,
    WAREHOUSE_LIMITS,
    Table,
)
from humpyard.operators.combine import union_all
from humpyard.operators.lookups import DimensionFrames

HAS_OVERLONG_REGION = " OR ".join(
    f"length({column}) > {limit}" for column, limit in REGION_LIMITS.items()
)

# Rules other than length limits: table -> (column, rule name, violation condition).
_VALUE_RULES = {
    LOAD_LOG: [("status", "allowed_values", "status NOT IN ('success', 'failed')")],
    PROCESSED_FILES: [
        (column, "not_null", f"{column} IS NULL")
        for column in ("message_id", "filename", "file_size")
    ],
}

log = logging.getLogger(__name__)


class LoadRefused(ValueError):
    """A load violated an integrity rule, so none of its changes were committed."""


@contextmanager
def refusal_logged() -> Iterator[None]:
    """Log and suppress ``LoadRefused``, for callers that report on the committed state."""
    try:
        yield
    except LoadRefused as error:
        log.error("load refused: %s", error)


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise ``LoadRefused`` with a few sample rows if ``violations`` is not empty."""
    if examples := violations.take(3):
        raise LoadRefused(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def repeated_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return the lowest id, highest id and row count of each duplicate business key.

    ``violation`` is false for keys that contain a null, which a unique constraint would allow.
    """
    return (
        df.groupBy(*table.key)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "first_id",
            "last_id",
            "copies",
            f"{all_not_null(table.key)} AS violation",
        )
    )


def dangling_keys(fact: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Return foreign key values with no matching dimension row, in one scan of the fact table."""
    foreign_keys = [dimension.foreign_key for dimension in dimensions]
    referenced_ids = (
        fact.unpivot("id", foreign_keys, "foreign_key", "missing_id")
        .filter("missing_id IS NOT NULL")
        .groupBy("foreign_key", "missing_id")
        .agg(count("*").alias("fact_rows"), F.min("id").alias("first_fact_id"))
    )
    existing_ids = union_all(
        df.selectExpr(f"'{dimension.foreign_key}' AS foreign_key", "id AS missing_id")
        for dimension, df in dimensions.items()
    )
    return referenced_ids.join(existing_ids, ["foreign_key", "missing_id"], "left_anti")


def find_overlong_regions(reports: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row, with ``id_columns``, per staged region value too long for the warehouse."""
    stack_args = ", ".join(
        f"'{name}', length({name}), {limit}" for name, limit in REGION_LIMITS.items()
    )
    return (
        reports.filter(HAS_OVERLONG_REGION)
        .selectExpr(
            *id_columns,
            f"stack({len(REGION_LIMITS)}, {stack_args}) AS (column_name, value_length, max_length)",
        )
        .filter("value_length > max_length")
        .drop("max_length")
    )


def count_domain_violations(table: Table, df: DataFrame) -> DataFrame:
    """Count violations of each length, not-null and allowed-value rule in one table scan."""
    length_rules = [
        (column, "max_length", f"length({column}) > {limit}")
        for column, limit in WAREHOUSE_LIMITS.items()
        if column in table.columns
    ]
    result_structs = ", ".join(f"""struct(
            '{column}' AS column_name,
            '{rule}' AS rule_name,
            count({column}) AS filled_values,
            count_if({condition}) AS violations,
            {f"max(length({column}))" if rule == "max_length" else "CAST(NULL AS INT)"} AS longest
        )""" for column, rule, condition in length_rules + _VALUE_RULES.get(table, []))
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        f"'{table.name}' AS table_name", "inline(results)"
    )
