"""Traffic dashboard metrics: shipment time series.

The mart is first aggregated by day or month, so each window partition has at most one row per
period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_sub,
    expr,
    inline,
    lead,
    lit,
    struct,
)

from humpyard.functions.calendar import GRAINS, period_start, shipment_month
from humpyard.functions.measures import (
    measure_aggregates,
    safe_divide,
    rollup_aggregates,
    tonnes_or_zero,
)


def traffic_over_time(mart: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate the measures by period at each grain. Undated shipments form a null period."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("shipment_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        mart.groupBy("shipment_date")
        .agg(*measure_aggregates())
        .select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*rollup_aggregates())
    )


def monthly_growth(mart: DataFrame, group_col: str = "transport_type") -> DataFrame:
    """Compute month-over-month and year-over-year volume growth by calendar month."""
    month_window = Window.partitionBy(group_col).orderBy(
        expr("year(shipment_month) * 12 + month(shipment_month)")
    )
    monthly = (
        mart.filter("shipment_date IS NOT NULL")
        .groupBy(group_col, shipment_month())
        .agg(count("*").alias("shipments"), F.sum("volume").alias("volume"))
    )
    return monthly.select(
        "*",
        F.max("volume")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_volume"),
        F.max("volume")
        .over(month_window.rangeBetween(-12, -12))
        .alias("year_ago_volume"),
    ).select(
        "*",
        safe_divide("volume - previous_volume", "previous_volume").alias(
            "month_growth"
        ),
        safe_divide("volume - year_ago_volume", "year_ago_volume").alias("year_growth"),
    )


def daily_series(mart: DataFrame, group_col: str = "wagon_type_group") -> DataFrame:
    """Build a zero-filled daily series with a 7-day moving average and a year-to-date total.

    Each group's series runs from its first shipment date to its last.
    """
    day_window = Window.partitionBy(group_col).orderBy("shipment_date")
    active_days = (
        mart.filter("shipment_date IS NOT NULL")
        .groupBy(group_col, "shipment_date")
        .agg(count("*").alias("shipments"), F.sum("volume").alias("volume"))
        .withColumn("quiet_until", date_sub(lead("shipment_date").over(day_window), 1))
    )
    all_days = active_days.selectExpr(
        "*",
        "explode(sequence(shipment_date, coalesce(quiet_until, shipment_date))) AS day",
    ).select(
        group_col,
        expr("day AS shipment_date"),
        expr("if(day = shipment_date, shipments, 0) AS shipments"),
        tonnes_or_zero("if(day = shipment_date, volume, NULL)").alias("volume"),
    )
    ytd_window = f"PARTITION BY {group_col}, year(shipment_date) ORDER BY shipment_date"
    rolling_7d_window = day_window.rowsBetween(-6, 0)
    return all_days.select(
        "*",
        avg(col("volume").cast("double"))
        .over(rolling_7d_window)
        .alias("mean_volume_7d"),
        tonnes_or_zero(f"sum(volume) OVER ({ytd_window})").alias("volume_year_to_date"),
    )


def in_transit_daily(
    mart: DataFrame, group_col: str = "destination_railway"
) -> DataFrame:
    """Compute the shipments and tonnes in transit per day, from dispatch to the day before arrival.

    Each shipment emits a positive delta at dispatch and a negative one at arrival. Taking a running
    sum of the deltas keeps the cost independent of transit duration.
    """
    deltas = mart.filter("arrival_date > shipment_date").selectExpr(
        group_col,
        "stack(2, shipment_date, 1, volume, arrival_date, -1, -volume) AS (day, step, tonnes)",
    )
    running_window = f"OVER (PARTITION BY {group_col} ORDER BY day)"
    return (
        deltas.groupBy(group_col, "day")
        .agg(F.sum("step").alias("step"), F.sum("tonnes").alias("tonnes"))
        .select(
            group_col,
            "day",
            expr(f"lead(day) {running_window} AS next_change"),
            expr(f"sum(step) {running_window} AS shipments"),
            tonnes_or_zero(f"sum(tonnes) {running_window}").alias("volume"),
        )
        .filter("shipments > 0")
        .selectExpr(
            group_col,
            "explode(sequence(day, date_sub(next_change, 1))) AS transit_date",
            "shipments",
            "volume",
        )
    )
