"""Queries for analysts: operations, companies, estimates and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from humpyard.analytics import companies, estimates, geography, models, operations
from humpyard.model import CONSIGNEE, MART, SENDER, STAGING
from humpyard.sources.dataset import Dataset

# Models are trained on shipments before this date and score those on or after it.
CUTOFF = date(2024, 7, 1)


def route_transit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transit time, late arrival rate and waiting time for each pair of railways."""
    return operations.route_performance(Dataset(spark, data_dir).read(MART))


def operator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's active fleet, volume, share and rank by wagon type group and year."""
    return operations.operator_shares(Dataset(spark, data_dir).read(MART))


def wagon_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, turnaround times and idle days for each physical wagon."""
    return operations.wagon_turnaround(Dataset(spark, data_dir).read(MART))


def sender_volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank senders by volume, with their cumulative share as a measure of concentration."""
    return companies.sender_concentration(Dataset(spark, data_dir).read(MART))


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registration codes by company across name changes and re-registrations."""
    dataset = Dataset(spark, data_dir)
    return companies.cluster_companies(
        map(dataset.read, (STAGING, SENDER.table, CONSIGNEE.table))
    )


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by their centrality in the freight flow graph."""
    return geography.rank_stations(Dataset(spark, data_dir).read(MART))


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct wagons and containers per wagon type group by month, year and overall."""
    return estimates.estimate_active_fleet(Dataset(spark, data_dir).read(MART))


def approx_tariff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper tariff quantiles by cargo class and transport type."""
    return estimates.tariff_quantiles(Dataset(spark, data_dir).read(MART))


def predict_transit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual transit time of each shipment on or after the cutoff."""
    return models.predict_transit_days(Dataset(spark, data_dir).read(MART), CUTOFF)


def estimate_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and actual tariff of each shipment on or after the cutoff."""
    return models.estimate_tariffs(Dataset(spark, data_dir).read(MART), CUTOFF)


def forecast_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual volume per wagon type group for four months from the cutoff."""
    return models.forecast_volume(Dataset(spark, data_dir).read(MART), CUTOFF)


def segment_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five segments by size, load, distance and container use."""
    return models.segment_senders(Dataset(spark, data_dir).read(MART))
