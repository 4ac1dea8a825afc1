"""Cargo dashboard metrics by cargo class, wagon type and tariff."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from humpyard.functions.calendar import period_start
from humpyard.functions.keys import latest_first_order
from humpyard.functions.measures import measure_aggregates, safe_divide, tonnes_or_zero
from humpyard.operators.dedup import first_per_key


def summarize_by_wagon_type(mart: DataFrame) -> DataFrame:
    """Aggregate the measures by wagon type group and wagon type. Nulls form their own group."""
    return mart.groupBy("wagon_type_group", "wagon_type").agg(*measure_aggregates())


def summarize_by_cargo_class(mart: DataFrame) -> DataFrame:
    """Aggregate the measures by cargo class and add each class's share of total volume."""
    class_totals = mart.groupBy("cargo_class").agg(*measure_aggregates())
    # cargo_class is a smallint, so this unpartitioned window holds at most 65,537 rows.
    # Using it avoids a second scan.
    return class_totals.withColumn(
        "volume_share", safe_divide("volume", "sum(volume) OVER ()")
    )


def tariff_per_tonne_km(mart: DataFrame) -> DataFrame:
    """Compute tonne-km, mean haul and unit price by quarter, cargo class and transport type."""
    quarter = period_start("shipment_date", "quarter").alias("shipment_quarter")
    return (
        mart.filter("volume > 0 AND wagon_km > 0 AND tariff IS NOT NULL")
        .groupBy(quarter, "cargo_class", "transport_type")
        .agg(
            *measure_aggregates(),
            expr("CAST(sum(volume * wagon_km) AS DECIMAL(38,2)) AS tonne_km")
        )
        .drop("wagon_km")
        .withColumn("mean_haul_km", safe_divide("tonne_km", "volume"))
        .withColumn("tariff_per_tonne_km", safe_divide("tariff", "tonne_km"))
    )


def top_cargo_per_country(
    fact: DataFrame, senders: DataFrame, cargo: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top cargo codes by volume for each departure country, with their current names.

    Reads the star schema because mart rows retain the names they had at write time.
    """
    countries = senders.selectExpr("id AS sender_id", "departure_country").dropna()
    cargo_codes = cargo.selectExpr("id AS cargo_id", "cargo_code").dropna()
    latest_names = first_per_key(cargo, ["cargo_code"], latest_first_order("id"))
    rank_window = Window.partitionBy("departure_country").orderBy(
        desc("volume"), "cargo_code"
    )
    return (
        fact.groupBy("sender_id", "cargo_id")
        .agg(count("*").alias("shipments"), F.sum("volume").alias("volume"))
        .join(countries, "sender_id")
        .join(cargo_codes, "cargo_id")
        .groupBy("departure_country", "cargo_code")
        .agg(F.sum("shipments").alias("shipments"), tonnes_or_zero().alias("volume"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(latest_names, "cargo_code")
        .select(
            "departure_country",
            "place",
            "cargo_code",
            "cargo_name",
            "shipments",
            "volume",
        )
    )
