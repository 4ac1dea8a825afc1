"""DuckDB reference SQL for the dashboard queries, run against the dataset's tables."""

MEASURES = """
    count(*) AS shipments,
    sum(volume)::DECIMAL(20, 2) AS volume,
    sum(tariff)::BIGINT AS tariff,
    sum(wagon_km)::BIGINT AS wagon_km
"""

TRAFFIC_OVER_TIME = f"""
SELECT grain, date_trunc(grain, shipment_date)::DATE AS period_start, {MEASURES}
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM shipment_mart)
GROUP BY ALL
"""

MONTHLY_TRAFFIC_GROWTH = """
WITH monthly AS (
    SELECT transport_type, date_trunc('month', shipment_date)::DATE AS shipment_month,
           count(*) AS shipments, sum(volume)::DECIMAL(20, 2) AS volume
    FROM shipment_mart WHERE shipment_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.volume AS previous_volume, y.volume AS year_ago_volume,
       (m.volume - p.volume)::DOUBLE / nullif(p.volume, 0)::DOUBLE AS month_growth,
       (m.volume - y.volume)::DOUBLE / nullif(y.volume, 0)::DOUBLE AS year_growth
FROM monthly m
LEFT JOIN monthly p ON p.transport_type IS NOT DISTINCT FROM m.transport_type
                   AND p.shipment_month = m.shipment_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.transport_type IS NOT DISTINCT FROM m.transport_type
                   AND y.shipment_month = m.shipment_month - INTERVAL 12 MONTH
"""

DAILY_TRAFFIC_MOVING_AVERAGE = """
WITH calendar AS (
    SELECT wagon_type_group,
           unnest(generate_series(min(shipment_date), max(shipment_date), INTERVAL 1 DAY))::DATE
               AS shipment_date
    FROM shipment_mart GROUP BY wagon_type_group
), daily AS (
    SELECT c.wagon_type_group, c.shipment_date, count(m.id) AS shipments,
           coalesce(sum(m.volume), 0)::DECIMAL(20, 2) AS volume
    FROM calendar c
    LEFT JOIN shipment_mart m ON m.wagon_type_group IS NOT DISTINCT FROM c.wagon_type_group
                             AND m.shipment_date = c.shipment_date
    GROUP BY ALL
)
SELECT *,
       avg(volume::DOUBLE) OVER (
           PARTITION BY wagon_type_group ORDER BY shipment_date ROWS 6 PRECEDING
       ) AS mean_volume_7d,
       sum(volume) OVER (
           PARTITION BY wagon_type_group, year(shipment_date) ORDER BY shipment_date
       )::DECIMAL(20, 2) AS volume_year_to_date
FROM daily
"""

SHIPMENTS_IN_TRANSIT_DAILY = """
SELECT destination_railway, transit_date, count(*) AS shipments,
       coalesce(sum(volume), 0)::DECIMAL(20, 2) AS volume
FROM (
    SELECT *, unnest(range(shipment_date, arrival_date, INTERVAL 1 DAY))::DATE AS transit_date
    FROM shipment_mart WHERE arrival_date > shipment_date
)
GROUP BY ALL
"""

VOLUME_BY_WAGON_TYPE = f"""
SELECT wagon_type_group, wagon_type, {MEASURES} FROM shipment_mart GROUP BY ALL
"""

VOLUME_BY_CARGO_CLASS = f"""
SELECT *,
       volume::DOUBLE / (SELECT nullif(sum(volume), 0) FROM shipment_mart)::DOUBLE AS volume_share
FROM (SELECT cargo_class, {MEASURES} FROM shipment_mart GROUP BY ALL)
"""

TARIFF_PER_TONNE_KM = """
SELECT *, tonne_km::DOUBLE / volume::DOUBLE AS mean_haul_km,
       tariff::DOUBLE / tonne_km::DOUBLE AS tariff_per_tonne_km
FROM (
    SELECT date_trunc('quarter', shipment_date)::DATE AS shipment_quarter, cargo_class,
           transport_type, count(*) AS shipments, sum(volume)::DECIMAL(20, 2) AS volume,
           sum(tariff)::BIGINT AS tariff, sum(volume::DECIMAL(38, 2) * wagon_km) AS tonne_km
    FROM shipment_mart WHERE volume > 0 AND wagon_km > 0 AND tariff IS NOT NULL GROUP BY ALL
)
"""

TOP_CARGO_PER_COUNTRY = """
WITH totals AS (
    SELECT s.departure_country, c.cargo_code, count(*) AS shipments,
           coalesce(sum(f.volume), 0)::DECIMAL(20, 2) AS volume
    FROM fact_shipments f
    JOIN dim_sender s ON s.id = f.sender_id JOIN dim_cargo c ON c.id = f.cargo_id
    WHERE s.departure_country IS NOT NULL AND c.cargo_code IS NOT NULL GROUP BY ALL
), current_names AS (
    SELECT DISTINCT ON (cargo_code) cargo_code, cargo_name
    FROM dim_cargo ORDER BY load_dttm DESC, id
)
SELECT departure_country,
       row_number() OVER (PARTITION BY departure_country ORDER BY volume DESC, cargo_code)::INT
           AS place,
       cargo_code, cargo_name, shipments, volume
FROM totals JOIN current_names USING (cargo_code)
QUALIFY place <= 5
"""

_TOP_COUNTRIES = f"""
SELECT row_number() OVER (ORDER BY volume DESC NULLS LAST, {{country}})::INT AS place, *
FROM (SELECT {{country}}, {MEASURES} FROM shipment_mart WHERE {{country}} IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""
TOP_SENDING_COUNTRIES = _TOP_COUNTRIES.format(country="departure_country")
TOP_RECEIVING_COUNTRIES = _TOP_COUNTRIES.format(country="destination_country")

DRILL_DOWN_GEOGRAPHY = f"""
SELECT (3 - grouping(departure_country) - grouping(departure_region)
          - grouping(departure_station_sng))::INT AS depth,
       departure_country, departure_region, departure_station_sng, {MEASURES}
FROM shipment_mart GROUP BY ROLLUP (departure_country, departure_region, departure_station_sng)
HAVING count(*) > 0
"""

COUNTRY_FLOW_MATRIX = f"""
WITH flows AS (
    SELECT departure_country, destination_country, {MEASURES} FROM shipment_mart
    WHERE departure_country IS NOT NULL AND destination_country IS NOT NULL GROUP BY ALL
)
SELECT there.*, (coalesce(there.volume, 0) - coalesce(back.volume, 0))::DECIMAL(21, 2) AS net_volume
FROM flows there
LEFT JOIN flows back ON back.departure_country = there.destination_country
                    AND back.destination_country = there.departure_country
"""

FILTER_SHIPMENTS = """
SELECT * FROM shipment_mart
WHERE shipment_date BETWEEN DATE '2024-02-15' AND DATE '2024-11-14'
  AND cargo_class IN (1, 2)
  AND departure_country IN ('Велмория', 'Тарсения')
  AND destination_country IN ('Велмория', 'Ольдания', 'Кердастан')
"""


def dashboard_panels_sql(mart_sql: str, extra_measures: str = "") -> str:
    """Build the SQL for the five dashboard panels over the result of ``mart_sql``."""
    measures_sql = f"{MEASURES}{extra_measures} FROM mart"
    return f"""
    WITH mart AS MATERIALIZED ({mart_sql})
    SELECT 'month' AS panel, strftime(shipment_date, '%Y-%m') AS label, {measures_sql} GROUP BY ALL
    UNION ALL SELECT 'wagon_type', wagon_type, {measures_sql} GROUP BY ALL
    UNION ALL SELECT 'cargo_class', cargo_class::VARCHAR, {measures_sql} GROUP BY ALL
    UNION ALL (
        SELECT 'sending_country', departure_country, {measures_sql}
        WHERE departure_country IS NOT NULL GROUP BY ALL ORDER BY 4 DESC NULLS LAST, 2 LIMIT 10
    )
    UNION ALL (
        SELECT 'receiving_country', destination_country, {measures_sql}
        WHERE destination_country IS NOT NULL GROUP BY ALL ORDER BY 4 DESC NULLS LAST, 2 LIMIT 10
    )
    """


_SELECTION_SQL = {
    "dates": "FROM shipment_mart WHERE shipment_date BETWEEN '2024-10-01' AND '2024-10-31'",
    "class": "FROM shipment_mart WHERE cargo_class = 3",
    "corridor": FILTER_SHIPMENTS,
}
DASHBOARDS_UNDER_SELECTION = " UNION ALL ".join(
    f"""SELECT '{name}' AS selection, * FROM ({dashboard_panels_sql(query)})
    UNION ALL SELECT '{name}', 'total', NULL, {MEASURES} FROM ({query})"""
    for name, query in _SELECTION_SQL.items()
)

_HIERARCHY_LEVELS = {
    "time": ", ".join(
        f"strftime(shipment_date, '{fmt}')" for fmt in ("%Y", "%Y-%m", "%Y-%m-%d")
    ),
    "cargo": "cargo_class::VARCHAR, cargo_code::VARCHAR, wagon_type",
    "destination": "destination_country, destination_region, destination_station_sng",
}
DRILL_DOWN_DASHBOARDS = " UNION ALL ".join(
    f"""SELECT '{name}' AS hierarchy,
        (3 - grouping(level_1) - grouping(level_2) - grouping(level_3))::INT AS depth,
        level_1, level_2, level_3, {MEASURES}
    FROM (SELECT {levels}, volume, tariff, wagon_km FROM shipment_mart) m(level_1, level_2, level_3)
    GROUP BY ROLLUP (level_1, level_2, level_3)"""
    for name, levels in _HIERARCHY_LEVELS.items()
)

DASHBOARD_FILTER_CUBE = f"""
SELECT grouping(shipment_month, cargo_class, wagon_type_group, departure_country)::INT AS rolled_up,
       shipment_month, cargo_class, wagon_type_group, departure_country, {MEASURES}
FROM (SELECT *, date_trunc('month', shipment_date)::DATE AS shipment_month FROM shipment_mart)
GROUP BY CUBE (shipment_month, cargo_class, wagon_type_group, departure_country)
HAVING count(*) > 0
"""
