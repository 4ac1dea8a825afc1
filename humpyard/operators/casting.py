"""Cast raw string cells to the staging types without raising on invalid values.

The input has the 40 business columns as strings, plus ``source_file_name``. Any other columns are
passed through ahead of the business columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode

from humpyard.functions.cells import (
    is_workbook,
    number_error_reason,
    parse_number,
    nullify_markers,
)
from humpyard.functions.dates import parse_date
from humpyard.model import (
    BUSINESS_COLUMNS,
    DATE,
    DATE_COLUMNS,
    FIELDS,
    STAGING_LIMITS,
    TEXT,
    Field,
    exclude_columns,
)
from humpyard.operators.combine import ROWS_PER_BUCKET, NUM_SALTS
from humpyard.scratch import Scratch


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with nulls. Matching is case-sensitive and does not trim."""
    # With 40 separate column expressions, the generated method would be too large to JIT-compile.
    normalized_expr = f"""transform(
        array({", ".join(BUSINESS_COLUMNS)}), cell -> {nullify_markers("cell", "in_workbook")}
    )"""
    passthrough_columns = exclude_columns(df.columns, *BUSINESS_COLUMNS)
    return (
        df.selectExpr("*", f"{is_workbook('source_file_name')} AS in_workbook")
        .selectExpr(*passthrough_columns, f"{normalized_expr} AS cells")
        .selectExpr(
            *passthrough_columns,
            *(f"cells[{i}] AS {name}" for i, name in enumerate(BUSINESS_COLUMNS)),
        )
    )


def parse_dates(df: DataFrame) -> DataFrame:
    """Parse whichever of the four date columns are present. Unparseable dates become null."""
    date_columns = [name for name in DATE_COLUMNS if name in df.columns]
    return df.withColumns({name: F.expr(parse_date(name)) for name in date_columns})


def cast_cells(df: DataFrame, limits: Mapping[str, int] = STAGING_LIMITS) -> DataFrame:
    """Cast the business columns and add ``faults``, an array of the row's validation errors.

    A cell is invalid if it is a malformed or overflowing number, or a string longer than its entry
    in ``limits``. It becomes null, and its error has ``column_name``, ``raw_value`` and ``reason``.
    """
    cast_exprs = {field: _cast_expr(field, limits) for field in FIELDS}
    error_conditions = {
        field: f"({field.name} IS NOT NULL AND {expr} IS NULL)"
        for field, expr in cast_exprs.items()
        if field.type not in (DATE, TEXT) or field.name in limits
    }
    errors_sql = ", ".join(
        f"if({condition}, {_cell_error_expr(field)}, NULL)"
        for field, condition in error_conditions.items()
    )
    return normalize_nulls(df).selectExpr(
        *exclude_columns(df.columns, *BUSINESS_COLUMNS),
        *(f"{expr} AS {field.name}" for field, expr in cast_exprs.items()),
        f"if({' OR '.join(error_conditions.values())}, array_compact(array({errors_sql})), array()) AS faults",
    )


def validate_files(typed_df: DataFrame) -> DataFrame:
    """Replace ``faults`` with a per-row ``bad_cells`` count and a per-file ``file_accepted`` flag.

    Rejected file names are materialized first, so a small set can be broadcast without shuffling
    the rows. Otherwise, the bucket in the join key spreads a very large file across tasks.
    """
    bucketed_df = typed_df.selectExpr(
        "*", f"pmod(row_id DIV {ROWS_PER_BUCKET}, {NUM_SALTS}) AS lot"
    )
    files_df = bucketed_df.groupBy("source_file_name").agg(
        F.expr("bool_or(size(faults) > 0) AS rejected"), collect_set("lot").alias("lot")
    )
    rejected_df = files_df.filter("rejected").withColumn("lot", explode("lot"))
    rejected_df = Scratch(typed_df.sparkSession).keep(rejected_df)
    return bucketed_df.join(
        rejected_df, ["source_file_name", "lot"], "left"
    ).selectExpr(
        *exclude_columns(typed_df.columns, "faults"),
        "size(faults) AS bad_cells",
        "rejected IS NULL AS file_accepted",
    )


def _cast_expr(field: Field, limits: Mapping[str, int]) -> str:
    if field.type == DATE:
        return parse_date(field.name)
    if field.type != TEXT:
        return parse_number(field.name, field.type)
    if field.name in limits:
        return f"if(length({field.name}) <= {limits[field.name]}, {field.name}, NULL)"
    return field.name


def _cell_error_expr(field: Field) -> str:
    reason = (
        "'too_long'"
        if field.type == TEXT
        else number_error_reason(field.name, field.type)
    )
    return f"struct('{field.name}' AS column_name, {field.name} AS raw_value, {reason} AS reason)"
