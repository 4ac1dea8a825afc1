"""The command line: ``humpyard <command> --help`` describes each job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from humpyard.functions.calendar import GRAINS, utc_now
from humpyard.model import FACT, STAGING, WAREHOUSE_TABLES
from humpyard.operators.combine import union_all
from humpyard.plans import dashboards, ingest, repair, snapshot
from humpyard.plans.backfill import backfill
from humpyard.plans.compact import compact, find_unused_folders
from humpyard.plans.export import export_deliveries
from humpyard.plans.load import load_new_staging, load_warehouse
from humpyard.plans.withdraw import withdraw_files
from humpyard.quality import integrity
from humpyard.session import start_session
from humpyard.sources.catalog import register_views
from humpyard.sources.database import Database
from humpyard.sources.warehouse import Warehouse
from humpyard.streaming.deliveries import stream_to_mart

Arguments = argparse.Namespace

log = logging.getLogger(__name__)


def main(words: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load was refused or a check found violations."""
    arguments = _build_parser().parse_args(words)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("humpyard").setLevel(logging.INFO)
    try:
        return (
            arguments.command(
                SparkSession.getActiveSession() or start_session(), arguments
            )
            or 0
        )
    except integrity.LoadRefused as refusal:
        log.error("load refused: %s", refusal)
        return 1


def _setup(spark: SparkSession, given: Arguments) -> None:
    """Create an empty warehouse, or restore a snapshot into one."""
    snapshot.set_up_warehouse(spark, given.warehouse, given.snapshot, given.grain)


def _run(spark: SparkSession, given: Arguments) -> None:
    """Stage the new files of an inbox and load them into the star and the mart."""
    ingest.deliver_to_mart(
        given.inbox, Warehouse(spark, given.warehouse), given.run_time
    )


def _ingest(spark: SparkSession, given: Arguments) -> None:
    """Stage files of an inbox without loading them."""
    given.job(given.inbox, Warehouse(spark, given.warehouse), given.run_time)


def _load(spark: SparkSession, given: Arguments) -> None:
    """Load what is staged but not yet loaded, or another staging table."""
    warehouse = Warehouse(spark, given.warehouse)
    if given.staging:
        load_warehouse(
            spark.read.schema(STAGING.schema).parquet(given.staging), warehouse
        )
    else:
        load_new_staging(warehouse, given.skip_misfits)


def _backfill(spark: SparkSession, given: Arguments) -> None:
    """Load a staging table one period of load times after the other."""
    history = spark.read.schema(STAGING.schema).parquet(given.staging)
    backfill(history, Warehouse(spark, given.warehouse), given.by)


def _watch(spark: SparkSession, given: Arguments) -> None:
    """Keep the warehouse current as files arrive in an inbox."""
    warehouse = Warehouse(spark, given.warehouse)
    stream_to_mart(
        given.inbox, warehouse, given.progress, given.every
    ).awaitTermination()


def _publish(spark: SparkSession, given: Arguments) -> None:
    """Rebuild the dashboard tables, and register catalog views that follow every later job."""
    warehouse = Warehouse.existing(spark, given.warehouse)
    dashboards.publish_dashboards(warehouse)
    dashboards.publish_filter_cube(warehouse)
    register_views(warehouse, given.prefix)


def _check(spark: SparkSession, given: Arguments) -> int:
    """Count repeated business keys and dangling foreign keys."""
    edition = Warehouse.existing(spark, given.warehouse).current()
    repeated = union_all(
        integrity.repeated_keys(t, edition.read(t)) for t in WAREHOUSE_TABLES
    )
    dangling = integrity.dangling_keys(edition.read(FACT), edition.dimensions())
    found = {"repeated_keys": repeated.count(), "dangling_keys": dangling.count()}
    print(json.dumps(found))
    return int(any(found.values()))


def _repair(spark: SparkSession, given: Arguments) -> None:
    """Collapse repeated keys in the star, then carry dimension changes into the mart."""
    warehouse = Warehouse.existing(spark, given.warehouse)
    repair.deduplicate_star(warehouse)
    repair.refresh_mart(warehouse)


def _snapshot(spark: SparkSession, given: Arguments) -> None:
    """Copy the dimensions, the fact and the mart to a new folder."""
    snapshot.take_snapshot(Warehouse.existing(spark, given.warehouse), given.folder)


def _export(spark: SparkSession, given: Arguments) -> None:
    """Send a table of a relational database the staged deliveries that it lacks."""
    properties = json.loads(given.properties.read_text()) if given.properties else {}
    staged = Warehouse.existing(spark, given.warehouse).read(STAGING)
    export_deliveries(staged, Database(spark, given.url, properties), given.table)


def _withdraw(spark: SparkSession, given: Arguments) -> None:
    """Undo the named files, as if they had never been delivered."""
    files = spark.createDataFrame(zip(given.files), "source_file_name string")
    withdraw_files(Warehouse.existing(spark, given.warehouse), files)


def _compact(spark: SparkSession, given: Arguments) -> None:
    """Merge the small files that frequent loads leave behind."""
    compact(Warehouse.existing(spark, given.warehouse))


def _unused(spark: SparkSession, given: Arguments) -> None:
    """Print the data folders that none of the latest editions needs. Nothing is removed."""
    for folder in find_unused_folders(
        Warehouse.existing(spark, given.warehouse), given.keep
    ):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="humpyard", description="A rail freight warehouse."
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("_")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(command=run)
        for argument in ("warehouse", *positional):
            added.add_argument(argument)
        return added

    setup = command(_setup)
    setup.add_argument("--snapshot", help="a folder with one <table>.parquet per table")
    setup.add_argument("--grain", choices=("month", "quarter", "year"), default="month")

    run = command(_run, "inbox")
    staging = command(_ingest, "inbox")
    for timed in (run, staging):
        timed.add_argument("--run-time", type=datetime.fromisoformat, default=utc_now())
    staging.set_defaults(job=ingest.ingest_folder)
    which = staging.add_mutually_exclusive_group()
    variants = {
        "--by-content": ingest.ingest_new_content,
        "--retry": ingest.retry_failed,
    }
    for flag, job in variants.items():
        summary = job.__doc__.partition("\n")[0]
        which.add_argument(
            flag, dest="job", action="store_const", const=job, help=summary
        )

    load = command(_load).add_mutually_exclusive_group()
    load.add_argument("--staging", help="a Parquet table of staged reports")
    load.add_argument(
        "--skip-misfits",
        action="store_true",
        help="leave out deliveries with too long a region",
    )
    command(_backfill, "staging").add_argument(
        "--by", choices=GRAINS, default="quarter"
    )
    command(_watch, "inbox", "progress").add_argument(
        "--every", help='such as "5 minutes"'
    )
    command(_publish).add_argument(
        "--prefix", default="", help="put before each database name"
    )
    command(_check)
    command(_repair)
    command(_withdraw).add_argument("files", nargs="+")
    command(_compact)
    command(_snapshot, "folder")
    command(_export, "url", "table").add_argument(
        "--properties", type=Path, help="a JSON file of JDBC connection properties"
    )
    command(_unused).add_argument(
        "--keep", type=int, default=10, help="editions to keep readable"
    )
    return parser
