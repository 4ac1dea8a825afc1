"""Table maintenance: compact the small files written by loads and find unreferenced data."""

from pyspark.sql.functions import col, collect_set, lit, size

from humpyard.model import STAGING, Table
from humpyard.plans.load import STAGING_LOADED
from humpyard.sources.filesystem import FileSystem
from humpyard.sources.warehouse import Transaction, Warehouse


def compact(
    warehouse: Warehouse, small_file_bytes: int = 2**25, least_files: int = 8
) -> None:
    """Compact files under ``small_file_bytes`` in tables or partitions with ``least_files`` or more.

    Rows are unchanged, and the next load does not treat them as new. Staged rows that have not
    been loaded yet are skipped.
    """
    with warehouse.draft() as draft:
        for table in draft.tables():
            _compact_table(draft, table, small_file_bytes, least_files)


def find_unused_folders(warehouse: Warehouse, keep: int) -> list[str]:
    """Return the data folders not used by the last ``keep`` editions or by a running job."""
    fs = FileSystem(warehouse.spark, warehouse.location)
    latest_number = warehouse.current().number
    retained = [
        warehouse.edition(number)
        for number in range(latest_number, 0, -1)[: max(keep, 1)]
    ]
    referenced = {
        edition.path(folder)
        for edition in retained
        for table in edition.tables()
        for folder in edition.folders(table)
    }
    referenced |= {
        path.rpartition("/")[0] for path in referenced if path.endswith(".parquet")
    }
    write_dirs = [
        path
        for path in fs.paths(f"{warehouse.location}/data/*/*-*")
        if int(path.split("/")[-2].partition("-")[0]) <= latest_number
    ]
    folders = (
        partition
        for path in write_dirs
        for partition in fs.paths(f"{path}/*=*") or [path]
    )
    return [path for path in folders if path not in referenced]


def _compact_table(
    draft: Transaction, table: Table, small_file_bytes: int, least_files: int
) -> None:
    max_edition = (
        draft.marks.get(STAGING_LOADED, 0)
        if table.name == STAGING.name
        else draft.number
    )
    folders = [
        folder
        for folder in draft.folders(table)
        if folder.edition <= max_edition and not folder.linked
    ]
    if not folders:
        return
    small_file_rows = draft.scan(table, folders).filter(
        col("_metadata.file_size") < small_file_bytes
    )
    period = draft.period(table) if table.split_by else lit(None)
    partitions_to_compact = (
        small_file_rows.groupBy(period.alias("period"))
        .agg(collect_set("_metadata.file_path").alias("files"))
        .filter(size("files") >= least_files)
    )
    if files := [file for row in partitions_to_compact.collect() for file in row.files]:
        table_metadata = draft.notes(table)
        rows = draft.read_files(table, files).hint("rebalance")
        draft.revise(table, files, rows, age=max(folder.edition for folder in folders))
        draft.notes(table).update(table_metadata)
