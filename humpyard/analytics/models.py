"""Models trained on the mart: transit times, expected tariffs, monthly volume and sender segments.

The predictive models train on shipments dispatched before a cutoff date and score the remaining
ones, so that predictions can be evaluated against actuals.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, greatest, least, lit, ln, posexplode

from humpyard.functions.measures import safe_divide, tonnes_or_zero
from humpyard.scratch import checkpoint

# Categorical features are hashed into this many buckets, so model size is independent of the data.
_NUM_CATEGORY_FEATURES = 1024
_RIDGE_PENALTY = 1e-4

_TREND_HALF_LIFE_MONTHS = 36
_SHARE_HALF_LIFE_MONTHS = 9


def predict_transit_days(mart: DataFrame, cutoff: date) -> DataFrame:
    """Predict the days from dispatch to arrival using only features known at dispatch."""
    df = mart.selectExpr(
        "*",
        "if(arrival_date >= shipment_date, datediff(arrival_date, shipment_date), NULL)"
        " AS actual_days",
        "if(wagon_km >= 0, wagon_km / 1000, NULL) AS distance",
        "if(estimated_arrival_date >= shipment_date,"
        " log1p(datediff(estimated_arrival_date, shipment_date)), NULL) AS promised",
    )
    predictions = _fit_predict_ridge(
        df,
        cutoff,
        target="log1p(actual_days)",
        numbers=(
            "sqrt(distance)",
            "log1p(distance)",
            "log1p(10 * distance)",
            "distance IS NULL",
            "promised",
            "promised IS NULL",
            "if(distance IS NULL, promised, 0)",
        ),
        categories=(
            "shipment_category",
            "transport_type",
            "departure_railway",
            "destination_railway",
            "month(shipment_date)",
        ),
    )
    return predictions.selectExpr(
        "id", "actual_days", "expm1(fitted) AS predicted_days"
    )


def estimate_tariffs(mart: DataFrame, cutoff: date) -> DataFrame:
    """Predict tariffs from distance, volume and cargo, for imputation and outlier detection.

    Tariffs are products of rates, so the model is linear in log space.
    """
    predictions = _fit_predict_ridge(
        mart.filter("volume > 0 AND wagon_km > 0"),
        cutoff,
        target="if(tariff > 0, ln(tariff), NULL)",
        numbers=(
            "ln(wagon_km / 1000)",
            "pow(ln(wagon_km / 1000), 2)",
            "ln(volume / 50D)",
            "pow(ln(volume / 50D), 2)",
        ),
        categories=(
            "cargo_class",
            "transport_type",
            "shipment_category",
            "wagon_type_group",
        ),
    )
    return predictions.selectExpr("id", "tariff", "exp(fitted) AS expected_tariff")


def _fit_predict_ridge(
    df: DataFrame,
    cutoff: date,
    target: str,
    numbers: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Fit a ridge regression on rows before ``cutoff`` and score the rest into ``fitted``.

    Null and unseen feature values contribute nothing. Predictions are clipped to the range of the
    training labels.
    """
    numeric = {
        f"number_{i}": f"coalesce(CAST({x} AS DOUBLE), 0)"
        for i, x in enumerate(numbers)
    }
    categorical = {
        f"category_{i}": f"CAST({x} AS STRING)" for i, x in enumerate(categories)
    }
    feature_exprs = (
        f"{sql} AS {name}" for name, sql in (numeric | categorical).items()
    )
    df = df.selectExpr("*", f"{target} AS label", *feature_exprs)
    hasher = FeatureHasher(
        inputCols=[*categorical], outputCol="hashed", numFeatures=_NUM_CATEGORY_FEATURES
    )
    assembler = VectorAssembler(inputCols=[*numeric, "hashed"], outputCol="features")
    df = assembler.transform(hasher.transform(df))
    train_df = df.filter(f"shipment_date < DATE '{cutoff}' AND label IS NOT NULL")
    holdout_df = df.filter(f"shipment_date >= DATE '{cutoff}'")

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return holdout_df.withColumn("fitted", lit(min_label or 0.0))
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        train_df.select("features", "label")
    )
    return model.transform(holdout_df).withColumn(
        "fitted", greatest(least("prediction", lit(max_label)), lit(min_label))
    )


def forecast_volume(mart: DataFrame, first_month: date, months: int = 4) -> DataFrame:
    """Forecast monthly volume per wagon type group from ``first_month``, alongside the actuals.

    Individual groups are too noisy to estimate seasonality, so trend and seasonality are fitted to
    the whole network, and the forecast is allocated by each group's recent share of volume.
    """
    start_month = f"trunc(DATE '{first_month}', 'month')"
    offset_expr = f"CAST(months_between(trunc(shipment_date, 'month'), {start_month}) AS INT) AS ahead"
    monthly = checkpoint(
        mart.filter(f"shipment_date < add_months({start_month}, {months})")
        .groupBy("wagon_type_group", expr(offset_expr))
        .agg(count("*").alias("shipments"), F.sum("volume").alias("volume"))
    )
    history_filter = "ahead < 0 AND volume > 0"
    network_totals = (
        monthly.filter(history_filter)
        .groupBy("ahead")
        .sum("volume", "shipments")
        .collect()
    )
    factors = _forecast_network_factors(
        np.array(network_totals, dtype=float).reshape(-1, 3), months
    )
    latest_offset = max((row.ahead for row in network_totals), default=0)
    recency_weight = f"pow(2, (ahead - {latest_offset}) / {_SHARE_HALF_LIFE_MONTHS})"
    actuals = ", ".join(
        f"sum(volume) FILTER (WHERE ahead = {step})" for step in range(months)
    )
    return (
        monthly.groupBy("wagon_type_group")
        .agg(
            F.min("ahead").alias("first_seen"),
            expr(
                f"sum(if({history_filter}, volume * {recency_weight}, 0)) AS recent_volume"
            ),
            expr(f"array({actuals}) AS actuals"),
        )
        .filter("first_seen < 0")
        .select("*", posexplode(lit(factors)).alias("step", "factor"))
        .select(
            "wagon_type_group",
            expr(f"add_months({start_month}, step) AS shipment_month"),
            tonnes_or_zero("actuals[step]").alias("actual_volume"),
            expr("recent_volume * factor AS forecast_volume"),
        )
    )


def _forecast_network_factors(history: np.ndarray, months: int) -> list[float]:
    """Forecast monthly network volume as a ratio to its recency-weighted historical volume.

    ``history`` has one row of (month offset, volume, shipments) per past month. Log volume is
    modeled as an intercept, a trend and one annual harmonic, with older months down-weighted. The
    trend and seasonal terms are regularized, so a short history gives a flat forecast.
    """
    if not len(history):
        return [0.0] * months
    offset, volume, shipments = history.T

    def build_features(month: np.ndarray) -> np.ndarray:
        angle = 2 * np.pi * month / 12
        return np.column_stack(
            [np.ones(len(month)), month / 12, np.sin(angle), np.cos(angle)]
        )

    age = offset.max() - offset
    weights = shipments * 2 ** (-age / _TREND_HALF_LIFE_MONTHS)
    weighted_features = build_features(offset).T * weights / weights.max()
    penalty = np.diag([0.0, 1.0, 0.5, 0.5])
    coefs = np.linalg.solve(
        weighted_features @ build_features(offset) + penalty,
        weighted_features @ np.log(volume),
    )
    recent_volume = volume @ 2 ** (-age / _SHARE_HALF_LIFE_MONTHS)
    return (np.exp(build_features(np.arange(months)) @ coefs) / recent_volume).tolist()


def segment_senders(mart: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster senders with k-means on standardized size, volume, distance and container share."""
    senders = checkpoint(
        mart.filter("sender_okpo IS NOT NULL")
        .groupBy("sender_okpo")
        .agg(
            count("*").alias("shipments"),
            safe_divide("sum(volume)", "count(volume)").alias("mean_volume"),
            avg("wagon_km").alias("mean_km"),
            safe_divide("count(container_number)", "count(*)").alias("container_share"),
        )
        .filter("mean_volume IS NOT NULL AND mean_km IS NOT NULL")
    )
    if senders.isEmpty():
        return senders.withColumn("segment", lit(0))
    features_df = VectorAssembler(
        inputCols=["size", "mean_volume", "mean_km", "container_share"],
        outputCol="traits",
    ).transform(senders.withColumn("size", ln("shipments")))
    scaler = StandardScaler(withMean=True, inputCol="traits", outputCol="features").fit(
        features_df
    )
    scaled_df = scaler.transform(features_df)
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, solver="row", predictionCol="segment"
    )
    return (
        kmeans.fit(scaled_df).transform(scaled_df).select(*senders.columns, "segment")
    )
