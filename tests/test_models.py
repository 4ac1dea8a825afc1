"""Test approximations against exact results, and models against baselines on held-out shipments."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from humpyard.analytics import models
from humpyard.model import MART
from humpyard.queries import insights
from humpyard.sources.dataset import Dataset
from tests.helpers import assert_same_rows, make_df, query_duckdb, values

BEFORE_CUTOFF = f"shipment_date < DATE '{insights.CUTOFF}'"


@pytest.fixture
def found(spark, data_dir, duck):
    """Return a function that runs a query and registers the result in DuckDB as ``found``."""

    def run_query(query):
        result = query(spark, data_dir).toArrow()
        duck.register("found", result)
        return result

    return run_query


def fetch_first_row(duck, sql):
    return duck.sql(sql).fetchall()[0]


def test_fleet_estimates_are_within_three_percent(found, duck):
    estimates = found(insights.approx_active_fleet)
    exact = query_duckdb(
        duck,
        """SELECT grain, date_trunc(nullif(grain, 'all'), shipment_date)::DATE AS period_start,
                  wagon_type_group, count(*) AS shipments, count(DISTINCT wagon_number) AS wagons,
                  count(DISTINCT container_number) AS containers
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM shipment_mart)
           WHERE shipment_date IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(estimates.select(range(4)), exact.select(range(4)))
    sort_keys = [(name, "ascending") for name in exact.column_names[:3]]
    for name in ("wagons", "containers"):
        np.testing.assert_allclose(
            estimates.sort_by(sort_keys)[name], exact.sort_by(sort_keys)[name], 0.03
        )


def test_tariff_quantiles_are_observed_values_within_rank_tolerance(found, duck):
    groups = duck.sql("""
        SELECT (cargo_class, transport_type), list(tariff ORDER BY tariff) FROM shipment_mart
        WHERE tariff IS NOT NULL GROUP BY ALL
    """).fetchall()
    rows = found(insights.approx_tariff_quantiles).to_pylist()
    assert len(rows) == len(groups)
    for row in rows:
        tariffs = dict(groups)[row["cargo_class"], row["transport_type"]]
        count = len(tariffs)
        assert row["shipments"] == count
        assert (row["min_tariff"], row["max_tariff"]) == (tariffs[0], tariffs[-1])
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank, max_rank = (
                math.ceil((quantile + tolerance) * count)
                for tolerance in (-0.001, 0.001)
            )
            assert row[name] in tariffs[min_rank - 1 : max_rank]


def test_transit_predictions_outperform_median_and_carrier_baselines(found, duck):
    predictions = found(insights.predict_transit_days)
    days_expr = (
        "if(arrival_date >= shipment_date, arrival_date - shipment_date, NULL)::INT"
    )
    holdout_sql = f"SELECT id, {days_expr} AS actual_days FROM shipment_mart WHERE NOT {BEFORE_CUTOFF}"
    assert_same_rows(predictions.select(range(2)), query_duckdb(duck, holdout_sql))
    model_mae, median_mae, carrier_mae = fetch_first_row(
        duck,
        f"""SELECT avg(abs(predicted_days - actual_days)),
                   avg(abs((SELECT median({days_expr}) FROM shipment_mart WHERE {BEFORE_CUTOFF}) - actual_days)),
                   avg(abs(estimated_arrival_date - shipment_date - actual_days))
            FROM found JOIN shipment_mart USING (id)""",
    )
    assert model_mae <= 0.5 * median_mae and model_mae <= 0.8 * carrier_mae


def test_tariff_estimates_outperform_flat_rate_baseline(found, duck):
    estimates = found(insights.estimate_tariff)
    valid_rows_sql = "FROM shipment_mart WHERE volume > 0 AND wagon_km > 0"
    holdout = query_duckdb(
        duck, f"SELECT id, tariff {valid_rows_sql} AND NOT {BEFORE_CUTOFF}"
    )
    assert_same_rows(estimates.select(range(2)), holdout)
    rate_sql = f"(SELECT sum(tariff) / sum(volume * wagon_km) {valid_rows_sql} AND {BEFORE_CUTOFF} AND tariff > 0)"
    model_error, baseline_error = fetch_first_row(
        duck,
        f"""SELECT median(abs(expected_tariff / tariff - 1)),
                   median(abs({rate_sql} * volume * wagon_km / tariff - 1))
            FROM found JOIN shipment_mart USING (id, tariff) WHERE tariff > 0""",
    )
    assert model_error <= 0.3 * baseline_error


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        (models.predict_transit_days, ["arrival_date", "release_date", "load_dttm"]),
        (models.estimate_tariffs, ["tariff"]),
        (models.forecast_volume, ["volume"]),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_model(spark, data_dir, model, outcomes):
    mart_df = Dataset(spark, data_dir).read(MART)
    masked_df = mart_df.withColumns(
        {name: expr(f"if({BEFORE_CUTOFF}, {name}, NULL)") for name in outcomes}
    )
    label_columns = ("actual_days", "tariff", "actual_volume")
    assert_same_rows(
        *(
            model(df, insights.CUTOFF).drop(*label_columns)
            for df in (mart_df, masked_df)
        )
    )


@pytest.mark.parametrize("history", [0, 1, 3])
def test_predictions_are_finite_with_sparse_history_and_extreme_inputs(spark, history):
    train_row = {"shipment_date": date(2024, 1, 1), "volume": Decimal(60)}
    holdout_row = {
        "shipment_date": date(2024, 8, 1),
        "volume": Decimal("0.01"),
        "transport_type": "new",
    }
    rows = [
        train_row
        | {"id": n, "wagon_km": n, "tariff": n, "arrival_date": date(2024, 1, n)}
        for n in range(1, history + 1)
    ]
    mart_df = make_df(
        spark,
        [*rows, holdout_row | {"id": 8, "wagon_km": 2**62}, holdout_row | {"id": 9}],
        MART,
    )
    days = values(
        models.predict_transit_days(mart_df, insights.CUTOFF), "predicted_days"
    )
    tariffs = values(
        models.estimate_tariffs(mart_df, insights.CUTOFF), "expected_tariff"
    )
    assert len(days) == 2 and all(0 <= value < 3 for value in days)
    assert len(tariffs) == 1 and 0 < tariffs[0] < 4
    volumes = values(
        models.forecast_volume(mart_df, insights.CUTOFF), "forecast_volume"
    )
    assert volumes == pytest.approx([60 * history] * 4 if history else [])


def test_forecast_captures_seasonality(spark):
    def seasonal_volume(month):
        return round(
            1000 * 1.005**month * (1 + 0.2 * math.sin((month - 5) * math.pi / 6))
        )

    rows = (
        {
            "shipment_date": date(2023 + n // 12, n % 12 + 1, 9),
            "volume": Decimal(seasonal_volume(n)),
        }
        for n in range(22)
    )
    forecast = models.forecast_volume(
        make_df(spark, rows, MART), insights.CUTOFF
    ).collect()
    assert [row.actual_volume for row in forecast] == [
        seasonal_volume(month) for month in range(18, 22)
    ]
    for row in forecast:
        assert row.forecast_volume == pytest.approx(float(row.actual_volume), rel=0.04)


def test_forecast_outperforms_mean_baseline_on_long_noisy_seasonal_history(spark):
    # Synthetic data: five years of growth with annual seasonality, and a wagon group retired early.
    mart_df = spark.range(160_000, numPartitions=2).selectExpr(
        "int(rand(1) * 64) AS month", "string(id % 5) AS family", "randn(2) AS noise"
    )
    mart_df = mart_df.selectExpr(
        "add_months(DATE '2019-07-09', month) AS shipment_date",
        "if(month < 3, 'retired', family) AS wagon_type_group",
        "decimal(40 * exp(0.004 * month + 0.2 * sin(month * pi() / 6) + 0.5 * noise)) AS volume",
    )
    last_year_df = mart_df.filter(
        f"{BEFORE_CUTOFF} AND shipment_date >= DATE '2023-07-01'"
    )
    annual_totals = dict(
        last_year_df.groupBy("wagon_type_group").sum("volume").collect()
    )
    rows = models.forecast_volume(mart_df, insights.CUTOFF).collect()
    model_error = sum(
        abs(row.forecast_volume - float(row.actual_volume)) for row in rows
    )
    annualized_baseline_error = sum(
        abs(annual_totals.get(row.wagon_type_group, 0) - 12 * row.actual_volume)
        for row in rows
    )
    assert model_error <= 0.8 * float(annualized_baseline_error) / 12
    assert all(row.forecast_volume > 0 for row in rows)


def test_dataset_forecast_is_competitive_with_prior_year_mean(found, duck):
    found(insights.forecast_monthly_volume)
    model_error, baseline_error = fetch_first_row(
        duck,
        f"""SELECT sum(abs(forecast_volume - actual_volume)), sum(abs(actual_volume - (
                SELECT coalesce(sum(volume), 0) / 12 FROM shipment_mart m
                WHERE m.wagon_type_group IS NOT DISTINCT FROM found.wagon_type_group
                  AND {BEFORE_CUTOFF} AND shipment_date >= DATE '2023-07-01'
            ))) FROM found""",
    )
    assert model_error <= 1.1 * baseline_error


def test_sender_segments_are_compact_and_converged(found, duck):
    senders = found(insights.segment_senders)
    features_sql = """
        SELECT sender_okpo, count(*) AS shipments, avg(volume) AS mean_volume,
               avg(wagon_km) AS mean_km, count(container_number) / count(*) AS container_share
        FROM shipment_mart WHERE sender_okpo IS NOT NULL
        GROUP BY ALL HAVING mean_volume IS NOT NULL AND mean_km IS NOT NULL
    """
    assert_same_rows(senders.drop_columns("segment"), query_duckdb(duck, features_sql))
    points = np.column_stack([np.log(senders["shipments"]), *senders.columns[2:5]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = senders["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.99


def test_identical_senders_share_one_segment(spark):
    rows = [
        {"sender_okpo": code, "volume": Decimal(1), "wagon_km": 1}
        for code in ("1", "2", None)
    ]
    mart_df = make_df(spark, [*rows, {"sender_okpo": "3", "wagon_km": 1}], MART)
    assert values(models.segment_senders(mart_df), "sender_okpo", "segment") == [
        ("1", 0),
        ("2", 0),
    ]
