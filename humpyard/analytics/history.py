"""Analytics on the record history in staging. The warehouse keeps only the latest versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, max_by, min_by

from humpyard.functions.calendar import period_start, shipment_month
from humpyard.functions.keys import ascending_order, latest_first_order
from humpyard.model import SHIPMENT_KEY, Dimension
from humpyard.operators.combine import join_null_safe
from humpyard.operators.dedup import first_per_key
from humpyard.operators.merge import classify_changes
from humpyard.operators.star import REPORT_TIEBREAK_COLUMNS


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each shipment's latest report row, with its report count and first load time."""
    latest = first_per_key(
        reports, SHIPMENT_KEY, latest_first_order(*REPORT_TIEBREAK_COLUMNS)
    )
    report_stats = reports.groupBy(*SHIPMENT_KEY).agg(
        count("*").alias("reports"), F.min("load_dttm").alias("first_load_dttm")
    )
    return join_null_safe(
        latest, report_stats, SHIPMENT_KEY, "reports", "first_load_dttm"
    )


def preview_pending_changes(reports: DataFrame, fact: DataFrame) -> DataFrame:
    """Classify staged shipments as new, updated or already loaded, comparing load times only."""
    latest_loads = reports.groupBy(*SHIPMENT_KEY).agg(
        F.max("load_dttm").alias("load_dttm")
    )
    changes = classify_changes(fact, latest_loads, SHIPMENT_KEY)
    return changes.withColumnRenamed("load_dttm", "staged_load")


def reporting_lag(reports: DataFrame) -> DataFrame:
    """Summarize the lag from dispatch to the first and last report, by shipment month."""
    shipment_lags = (
        reports.filter("shipment_date IS NOT NULL")
        .groupBy(*SHIPMENT_KEY)
        .agg(
            expr("datediff(CAST(min(load_dttm) AS DATE), shipment_date) AS first_lag"),
            expr("datediff(CAST(max(load_dttm) AS DATE), shipment_date) AS last_lag"),
            expr("min(load_dttm) < max(load_dttm) AS again"),
        )
    )
    return shipment_lags.groupBy(shipment_month()).agg(
        count("*").alias("shipments"),
        expr("count_if(first_lag <= 7) AS within_7_days"),
        expr("count_if(first_lag <= 30) AS within_30_days"),
        count_if("again").alias("reported_again"),
        avg("first_lag").alias("mean_first_lag"),
        F.max("last_lag").alias("max_last_lag"),
    )


def build_attribute_history(reports: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the SCD Type 2 history of a dimension's attributes, with validity intervals.

    Reports are deduplicated by key and load time, and a new version starts when an attribute
    changes. To avoid skew, runs of unchanged values are found within each load date and then merged
    using one summary per day, so a key that appears in every file is still spread over many tasks.
    """
    key = dimension.key
    intraday_window = f"OVER (PARTITION BY {', '.join(key)}, day ORDER BY valid_from)"
    runs = (
        first_per_key(
            reports, [*key, "load_dttm"], ascending_order(dimension.attributes)
        )
        .selectExpr(
            *key, f"struct({', '.join(dimension.attributes)}) AS held", "load_dttm"
        )
        .withColumn("day", period_start("load_dttm", "day"))
        .withColumnRenamed("load_dttm", "valid_from")
        .selectExpr("*", f"held <=> lag(held) {intraday_window} AS is_repeat")
        .filter("NOT is_repeat")
        .selectExpr(
            "*",
            f"row_number() {intraday_window} AS run",
            f"lead(valid_from) {intraday_window} AS run_end",
        )
    )
    joined = join_null_safe(
        runs,
        _compute_day_boundaries(runs, key),
        [*key, "day"],
        "carried",
        "before",
        "day_end",
    )
    return joined.filter("run > carried").selectExpr(
        *key,
        "CAST(before + run - carried AS INT) AS version_no",
        "held.*",
        "valid_from",
        "coalesce(run_end, day_end) AS valid_to",
    )


def _compute_day_boundaries(runs: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Summarize runs by key and day so they can be merged across days.

    ``carried`` is 1 if the day's first run continues the previous day's last run, otherwise 0.
    ``before`` counts the versions that started on earlier days. ``day_end`` is the end time of the
    day's last run.
    """
    day_window = f"PARTITION BY {', '.join(key)} ORDER BY day"
    first_change = "if(carried = 1, first_end, first_start)"
    return (
        runs.groupBy(*key, "day")
        .agg(
            count("*").alias("runs"),
            min_by("held", "run").alias("first_held"),
            max_by("held", "run").alias("last_held"),
            F.min("valid_from").alias("first_start"),
            F.min("run_end").alias("first_end"),
        )
        .selectExpr(
            "*",
            f"CAST(first_held <=> lag(last_held) OVER ({day_window}) AS INT) AS carried",
        )
        .selectExpr(
            "*",
            f"sum(runs - carried) OVER ({day_window}) - (runs - carried) AS before",
            f"lead({first_change}) IGNORE NULLS OVER ({day_window}) AS day_end",
        )
    )
