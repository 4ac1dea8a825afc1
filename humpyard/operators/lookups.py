"""Resolve dimension foreign keys for staged reports.

Dimensions grow with the data, so no join has a broadcast hint; Spark broadcasts those it measures
as small. Otherwise the reports are shuffled once per dimension: rows that cannot match get a
salted join key, and AQE splits the partitions skewed by high-volume senders. The join keys are
digests, so a report's string columns are shuffled only if the caller uses them downstream.
Bucketed reports are shuffled only once for all dimensions.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set

from humpyard.functions.keys import all_not_null, ascending_order, digest
from humpyard.model import SHIPMENT_VERSION_KEY, Dimension, exclude_columns
from humpyard.operators.combine import join_null_safe
from humpyard.operators.dedup import first_per_key
from humpyard.operators.lots import left_join_by_bucket

DimensionFrames = Mapping[Dimension, DataFrame]


def look_up_foreign_keys(
    reports_df: DataFrame,
    dimensions: DimensionFrames,
    source_df: DataFrame | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add each dimension's foreign key, or null if unmatched. No row is dropped or duplicated.

    If ``reports_df`` is expensive to compute, pass the materialized reports it was selected from
    as ``source_df``; the lookup values are then read from there. With ``num_buckets``, both must
    have a ``lot`` column as described in ``left_join_by_bucket``, and the resolved keys are
    replicated to the buckets that need them.
    """
    source_df = reports_df if source_df is None else source_df
    if num_buckets:
        return _look_up_by_bucket(reports_df, dimensions, source_df, num_buckets)
    result_df = _with_lookup_keys(reports_df, dimensions)
    for dimension, dimension_df in dimensions.items():
        lookup_key = _lookup_key_name(dimension)
        foreign_key = dimension.foreign_key
        mapping_df = _resolve_foreign_keys(
            source_df, dimension, dimension_df, digest(_lookup_input_columns(dimension))
        )
        result_df = join_null_safe(
            result_df, mapping_df, [lookup_key], foreign_key
        ).drop(lookup_key)
    return result_df


def _with_lookup_keys(
    reports_df: DataFrame, dimensions: Iterable[Dimension]
) -> DataFrame:
    """Add all join keys up front so that earlier shuffles need not carry the string columns."""
    salt_expr = f"unhex(hex(hash({', '.join(SHIPMENT_VERSION_KEY)})))"
    lookup_key_exprs = (
        f"if({all_not_null(dimension.required)}, {digest(_lookup_input_columns(dimension))}, {salt_expr})"
        f" AS {_lookup_key_name(dimension)}"
        for dimension in dimensions
    )
    return reports_df.selectExpr("*", *lookup_key_exprs)


def _look_up_by_bucket(
    reports_df: DataFrame,
    dimensions: DimensionFrames,
    source_df: DataFrame,
    num_buckets: int,
) -> DataFrame:
    lookup_key_exprs, mapping_dfs = [], {}
    for dimension, dimension_df in dimensions.items():
        columns = _lookup_input_columns(dimension)
        # A single column is no wider than its digest, but it must be required: nulls never match.
        use_raw_column = len(columns) == 1 and dimension.required
        lookup_key = _lookup_key_name(dimension)
        key_expr = columns[0] if use_raw_column else digest(columns)
        lookup_key_exprs.append(f"{key_expr} AS {lookup_key}")
        mapping_dfs[lookup_key] = _resolve_foreign_keys(
            source_df, dimension, dimension_df, key_expr, by_lot=True
        ).selectExpr(lookup_key, dimension.foreign_key, "explode(lots) AS lot")
    return left_join_by_bucket(
        reports_df.selectExpr("*", *lookup_key_exprs), mapping_dfs, num_buckets
    ).drop(*mapping_dfs)


def _lookup_key_name(dimension: Dimension) -> str:
    return f"{dimension.name}_question"


def _lookup_input_columns(dimension: Dimension) -> tuple[str, ...]:
    return dimension.lookup + exclude_columns(dimension.key, *dimension.lookup)


def _resolve_foreign_keys(
    reports_df: DataFrame,
    dimension: Dimension,
    dimension_df: DataFrame,
    key_expr: str,
    by_lot: bool = False,
) -> DataFrame:
    """Map each value of ``key_expr``, SQL over the lookup and key columns, to a foreign key.

    The lookup columns can match several dimension rows, for example after a station is renamed.
    The row with the report's own business key is preferred, then the smallest business key, then
    the lowest id. ``by_lot`` adds ``lots``, the buckets in which each lookup key occurs. The
    reports' string columns are neither sorted nor shuffled.
    """
    reports_df, dimension_df = (
        df.filter(all_not_null(dimension.required)) for df in (reports_df, dimension_df)
    )
    extra_key_columns = exclude_columns(dimension.key, *dimension.lookup)
    foreign_key = dimension.foreign_key
    lookup_digest_expr = f"{digest(dimension.lookup)} AS lookup"
    select_exprs = [
        f"{key_expr} AS {_lookup_key_name(dimension)}",
        *([lookup_digest_expr] if extra_key_columns else []),
    ]
    mapping_df = dimension_df.selectExpr(*select_exprs, "id", "NULL AS lot")
    if extra_key_columns or by_lot:
        mapping_df = mapping_df.union(
            reports_df.selectExpr(*select_exprs, "NULL", "lot" if by_lot else "NULL")
        )
    aggregations = [F.min("id").alias(foreign_key)]
    if by_lot:
        aggregations.append(collect_set("lot").alias("lots"))
    mapping_df = mapping_df.groupBy(
        *exclude_columns(mapping_df.columns, "id", "lot")
    ).agg(*aggregations)
    if not extra_key_columns:
        return mapping_df
    candidates_df = dimension_df.selectExpr(
        lookup_digest_expr, *extra_key_columns, "id"
    )
    fallback_df = first_per_key(
        candidates_df, ["lookup"], ascending_order([*extra_key_columns, "id"])
    )
    mapping_df = join_null_safe(mapping_df, fallback_df, ["lookup"], "id")
    return mapping_df.withColumn(foreign_key, coalesce(foreign_key, "id"))
