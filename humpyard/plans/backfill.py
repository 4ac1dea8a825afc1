"""Backfill staging history as a series of loads, one per calendar period of load time."""

import logging
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from humpyard.functions.calendar import period_start
from humpyard.model import STAGING
from humpyard.plans.load import load_warehouse
from humpyard.quality.integrity import LoadRefused
from humpyard.scratch import Scratch
from humpyard.sources.warehouse import Warehouse

# Small enough for a task to keep one file open per period instead of sorting its rows.
PERIODS_PER_SCAN = 16

log = logging.getLogger(__name__)


def backfill(
    history: DataFrame, warehouse: Warehouse, grain: str = "quarter"
) -> dict[date, bool]:
    """Run ``load_periods`` to completion and return whether each processed period was accepted."""
    return dict(load_periods(history, warehouse, grain))


def load_periods(
    history: DataFrame, warehouse: Warehouse, grain: str
) -> Iterator[tuple[date, bool]]:
    """Load ``history`` by period of ``load_dttm``, oldest first, yielding each period's outcome.

    Unlike a single combined load, this gives mart rows point-in-time dimension values. A rejected
    period is logged and does not block later ones. The warehouse stores each period's outcome and
    a checksum of its rows, so a rerun processes only unfinished, new or changed periods.
    """
    progress_key = f"loaded_by_{grain}"
    processed = warehouse.current().marks.get(progress_key, {})
    row_hash = f"xxhash64(to_json(struct({', '.join(STAGING.columns)})))"
    checksum_expr = expr(f"concat(count(*), ':', sum(CAST({row_hash} AS DECIMAL(20))))")
    periods = sorted(
        history.groupBy(period_start("load_dttm", grain)).agg(checksum_expr).collect()
    )
    pending = {}
    for start, checksum in periods:
        previous_outcome = processed.get(start.isoformat(), {})
        if previous_outcome.get("rows") != checksum:
            pending[start] = checksum
        elif not previous_outcome["accepted"]:
            log.warning(
                "the %s from %s was refused before and has not changed", grain, start
            )
    partitions = (
        _materialize_periods(history, grain, pending)
        if len(periods) > 1
        else zip(pending, [history])
    )
    for start, reports in partitions:
        try:
            load_warehouse(reports, warehouse)
            accepted = True
        except LoadRefused as error:
            log.error("refused the %s from %s: %s", grain, start, error)
            accepted = False
        with warehouse.draft() as draft:
            outcome = {"rows": pending[start], "accepted": accepted}
            draft.marks.setdefault(progress_key, {})[str(start)] = outcome
        yield start, accepted


def _materialize_periods(
    history: DataFrame, grain: str, period_starts: Iterable[date]
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each period's reports from a temporary partition, valid until the next is requested.

    A load reads its reports several times, and filtering on load time would scan the full history
    on every read.
    """
    with_period = history.withColumn("load_period", period_start("load_dttm", grain))
    for batch in batched(period_starts, PERIODS_PER_SCAN):
        with Scratch(history.sparkSession) as scratch:
            partitions = scratch.keep_apart(
                with_period.filter(with_period.load_period.isin(*batch)), "load_period"
            )
            for start in batch:
                yield start, partitions[str(start)]
