"""Expose warehouse tables as Spark catalog views for SQL users and BI tools."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql.types import StructField

from humpyard.model import Table

if TYPE_CHECKING:
    from humpyard.sources.warehouse import Edition, Warehouse

# Filters on this expression are evaluated on file paths, so files of other periods are pruned.
_FILE_PERIOD_EXPR = (
    "try_cast(regexp_extract(_metadata.file_path, '/period=([^/]+)/[^/]+$') AS DATE)"
)


def register_views(
    warehouse: Warehouse, prefix: str = "", temporary: bool = False
) -> list[str]:
    """Register a ``<prefix><layer>.<table>`` view for each table and return the view names.

    Later jobs refresh the views on commit. Source file headers become column comments. Views of
    partitioned tables also have a ``period`` column, the period's start date, for filtering.
    ``temporary`` views are session-scoped and named ``<prefix><table>``.
    """
    with warehouse.draft() as txn:
        txn.record["views"] = {
            "prefix": prefix,
            "temporary": temporary,
            "since": txn.number,
        }
    return [view_name(txn, table) for table in txn.tables()]


def view_name(edition: Edition, table: Table) -> str:
    config = edition.record["views"]
    return config["prefix"] + (
        table.name if config["temporary"] else f"{table.layer}.{table.name}"
    )


def refresh_views(edition: Edition, previous: Edition) -> None:
    """Recreate the registered views of changed tables. This is a metadata-only operation."""
    if (config := edition.record.get("views")) is None:
        return
    registered = (
        previous.record["tables"] if config == previous.record.get("views") else ()
    )
    for table in edition.tables():
        if table.name in registered and edition.folders(table) == previous.folders(
            table
        ):
            continue
        if not config["temporary"]:
            edition.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {config['prefix']}{table.layer}"
            )
        view_type = "TEMPORARY VIEW" if config["temporary"] else "VIEW"
        columns = ", ".join(
            [
                *map(_column_with_comment, table.schema),
                *["period"] * bool(table.split_by),
            ]
        )
        name = view_name(edition, table)
        query = _view_select_sql(edition, table)
        edition.spark.sql(
            f"CREATE OR REPLACE {view_type} {name} ({columns}) AS {query}"
        )


def _column_with_comment(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return f"{field.name} COMMENT {comment!r}" if comment else field.name


def _view_select_sql(edition: Edition, table: Table) -> str:
    folders = edition.folders(table)
    row_period_expr = (
        f"CAST(date_trunc('{table.grain or edition.grain}', {table.split_by}) AS DATE)"
    )
    scans = {folder.path: row_period_expr for folder in folders if folder.linked}
    if managed_paths := [folder.path for folder in folders if not folder.linked]:
        scans[f"{edition.location}/{{{','.join(managed_paths)}}}"] = _FILE_PERIOD_EXPR
    cast_exprs = [
        f"CAST({field.name if scans else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    ]

    def build_columns(period_expr: str) -> str:
        return ", ".join(
            [*cast_exprs, f"{period_expr} AS period"] if table.split_by else cast_exprs
        )

    selects = (
        f"SELECT {build_columns(expr)} FROM parquet.`{path}`"
        for path, expr in scans.items()
    )
    return (
        " UNION ALL ".join(selects)
        or f"SELECT {build_columns('CAST(NULL AS DATE)')} WHERE false"
    )
