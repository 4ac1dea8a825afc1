"""Railway and fleet performance: transit times, wagon utilization and operator market shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lead,
    year,
)

from humpyard.functions.measures import safe_divide, tonnes_or_zero
from humpyard.operators.combine import join_null_safe, join_salted
from humpyard.operators.numbering import add_row_numbers
from humpyard.scratch import checkpoint


def route_performance(mart: DataFrame) -> DataFrame:
    """Compute transit time, late arrival share and handover wait for each pair of railways.

    Exact percentiles come from a histogram of whole days, so busy routes do not cause skew.
    """
    route_cols = ("departure_railway", "destination_railway")
    histogram = (
        mart.filter("arrival_date >= shipment_date")
        .selectExpr(
            *route_cols,
            "datediff(arrival_date, shipment_date) AS days",
            "arrival_date > estimated_arrival_date AS is_late",
            "if(release_date >= arrival_date, datediff(release_date, arrival_date), NULL) AS wait",
        )
        .groupBy(*route_cols, "days")
        .agg(
            count("*").alias("trips"),
            count("is_late").alias("estimated"),
            count_if("is_late").alias("late"),
            count("wait").alias("released"),
            F.sum("wait").alias("waited"),
        )
    )
    route_window = Window.partitionBy(*route_cols)
    return (
        histogram.withColumn("route_trips", F.sum("trips").over(route_window))
        .withColumn("as_fast", F.sum("trips").over(route_window.orderBy("days")))
        .groupBy(*route_cols)
        .agg(
            F.sum("trips").alias("arrived"),
            safe_divide("sum(days * trips)", "sum(trips)").alias("mean_transit_days"),
            expr(
                "min(days) FILTER (WHERE 2 * as_fast >= route_trips) AS median_transit_days"
            ),
            expr(
                "min(days) FILTER (WHERE 10 * as_fast >= 9 * route_trips) AS p90_transit_days"
            ),
            safe_divide("sum(late)", "sum(estimated)").alias("late_share"),
            safe_divide("sum(waited)", "sum(released)").alias("mean_wait_days"),
        )
    )


def operator_shares(mart: DataFrame) -> DataFrame:
    """Compute each operator's active wagons, volume, share and rank by year and wagon type group.

    Ranks come from a distributed running count over the distinct volumes of all markets, so no
    single task has to hold them all.
    """
    market_cols = ("shipment_year", "wagon_type_group")
    operators = checkpoint(
        mart.filter("shipment_date IS NOT NULL AND operator IS NOT NULL")
        .groupBy(
            year("shipment_date").alias("shipment_year"), "wagon_type_group", "operator"
        )
        .agg(
            count("*").alias("shipments"),
            count_distinct("wagon_number").alias("wagons"),
            tonnes_or_zero().alias("volume"),
        )
    )
    volumes = operators.groupBy(*market_cols, "volume").agg(
        count("*").alias("operators"), F.sum("volume").alias("tonnes")
    )
    volumes = add_row_numbers(
        volumes, [*market_cols, desc("volume")], "step", running_total="operators"
    )
    volumes = volumes.selectExpr("*", "cumulative_operators - operators AS earlier")
    market_totals = volumes.groupBy(*market_cols).agg(
        F.min("earlier").alias("in_other_markets"),
        F.sum("tonnes").alias("market_volume"),
    )
    volumes = join_salted(
        volumes,
        market_totals,
        market_cols,
        "in_other_markets",
        "market_volume",
        spread_by="step",
    ).selectExpr("*", "earlier - in_other_markets AS ahead")
    return join_null_safe(
        operators, volumes, [*market_cols, "volume"], "ahead", "market_volume"
    ).select(
        *operators.columns,
        safe_divide("volume", "market_volume").alias("volume_share"),
        expr("CAST(ahead + 1 AS INT) AS place"),
    )


def wagon_turnaround(mart: DataFrame) -> DataFrame:
    """Compute the trip count, days between loadings and idle days for each physical wagon.

    A trip is a distinct wagon and dispatch date, regardless of the number of containers. This
    bounds skew: even a very common placeholder wagon number has at most one trip per day.
    """
    wagon_window = Window.partitionBy("wagon_number").orderBy("shipment_date")
    trips = (
        mart.filter("wagon_number IS NOT NULL AND shipment_date IS NOT NULL")
        .groupBy("wagon_number", "shipment_date")
        .agg(
            F.max("wagon_km").alias("distance"), F.max("arrival_date").alias("arrival")
        )
        .withColumn("next_trip", lead("shipment_date").over(wagon_window))
        .withColumn("turnaround", datediff("next_trip", "shipment_date"))
    )
    idle_days_expr = "if(arrival BETWEEN shipment_date AND next_trip, datediff(next_trip, arrival), 0)"
    return trips.groupBy("wagon_number").agg(
        count("*").alias("trips"),
        F.min("shipment_date").alias("first_trip"),
        F.max("shipment_date").alias("last_trip"),
        expr("coalesce(sum(distance), 0) AS distance_km"),
        avg("turnaround").alias("mean_turnaround_days"),
        F.max("turnaround").alias("max_turnaround_days"),
        expr(f"sum({idle_days_expr}) AS idle_days"),
        expr("count_if(arrival > next_trip) AS overlapping_trips"),
    )
