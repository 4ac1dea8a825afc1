"""DuckDB reference SQL for the final output of the streaming queries.

Streams not covered here produce the same rows as a batch job; see ``staging_sql`` and
``warehouse_sql``.
"""

from humpyard.queries.warehouse_sql import SHIPMENT_KEY_SQL

MONTHLY_TRAFFIC = f"""
WITH current_reports AS (
    SELECT * FROM staged_shipments QUALIFY load_dttm = max(load_dttm) OVER (PARTITION BY {SHIPMENT_KEY_SQL})
), shipments AS (
    SELECT {SHIPMENT_KEY_SQL}, count(arrival_date) > 0 AS has_arrived, max(wagon_km) AS wagon_km
    FROM current_reports GROUP BY ALL
)
SELECT date_trunc('month', shipment_date)::DATE AS shipment_month, count(*) AS shipments,
       count(*) FILTER (has_arrived) AS arrived, sum(volume)::DECIMAL(20, 2) AS volume,
       sum(tariff)::BIGINT AS tariff, sum(wagon_km)::BIGINT AS wagon_km
FROM shipments GROUP BY ALL
"""
