"""DuckDB reference SQL for the analyst queries with exact results, run against the dataset."""

ROUTE_TRANSIT_PERFORMANCE = """
SELECT departure_railway, destination_railway, count(*) AS arrived,
       avg(transit) AS mean_transit_days,
       list_sort(list(transit))[(count(*) + 1) // 2]::INT AS median_transit_days,
       list_sort(list(transit))[(9 * count(*) + 9) // 10]::INT AS p90_transit_days,
       avg((arrival_date > estimated_arrival_date)::INT) AS late_share,
       avg(release_date - arrival_date) FILTER (release_date >= arrival_date) AS mean_wait_days
FROM (SELECT *, arrival_date - shipment_date AS transit FROM shipment_mart)
WHERE transit >= 0 GROUP BY departure_railway, destination_railway
"""

OPERATOR_MARKET_SHARE = """
SELECT *, volume::DOUBLE / nullif(sum(volume) OVER market, 0)::DOUBLE AS volume_share,
       rank() OVER (market ORDER BY volume DESC)::INT AS place
FROM (
    SELECT year(shipment_date)::INT AS shipment_year, wagon_type_group, "operator",
           count(*) AS shipments, count(DISTINCT wagon_number) AS wagons,
           coalesce(sum(volume), 0)::DECIMAL(20, 2) AS volume
    FROM shipment_mart WHERE shipment_date IS NOT NULL AND "operator" IS NOT NULL GROUP BY ALL
)
WINDOW market AS (PARTITION BY shipment_year, wagon_type_group)
"""

WAGON_TURNAROUND = """
WITH trips AS (
    SELECT wagon_number, shipment_date, max(wagon_km) AS km, max(arrival_date) AS arrival
    FROM shipment_mart WHERE wagon_number IS NOT NULL AND shipment_date IS NOT NULL GROUP BY ALL
), chained AS (
    SELECT *, (
        SELECT min(later.shipment_date) FROM trips later
        WHERE later.wagon_number = trips.wagon_number AND later.shipment_date > trips.shipment_date
    ) AS next_date
    FROM trips
)
SELECT wagon_number, count(*) AS trips, min(shipment_date) AS first_trip,
       max(shipment_date) AS last_trip, coalesce(sum(km), 0)::BIGINT AS distance_km,
       avg(next_date - shipment_date) AS mean_turnaround_days,
       max(next_date - shipment_date)::INT AS max_turnaround_days,
       coalesce(
           sum(next_date - arrival) FILTER (arrival BETWEEN shipment_date AND next_date), 0
       )::BIGINT AS idle_days,
       count(*) FILTER (arrival > next_date) AS overlapping_trips
FROM chained GROUP BY wagon_number
"""

SENDER_VOLUME_CONCENTRATION = """
SELECT *, row_number() OVER ranking AS place,
       (sum(volume) OVER ranking)::DECIMAL(20, 2) AS cumulative_volume,
       (sum(volume) OVER ranking)::DOUBLE / nullif(sum(volume) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM (
    SELECT sender_okpo, count(*) AS shipments, coalesce(sum(volume), 0)::DECIMAL(20, 2) AS volume
    FROM shipment_mart WHERE sender_okpo IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY volume DESC, sender_okpo)
"""

COMPANY_IDENTITY_CLUSTERS = """
WITH RECURSIVE pairs AS (
    SELECT * FROM (
        SELECT sender_okpo AS okpo, sender AS company FROM staged_shipments
        UNION SELECT receiver_okpo, receiver FROM staged_shipments
        UNION SELECT sender_okpo, sender FROM dim_sender
        UNION SELECT receiver_okpo, receiver FROM dim_consignee
    ) WHERE trim(okpo, '0') <> ''
), reachable(okpo, other) AS (
    SELECT DISTINCT okpo, okpo FROM pairs
    UNION
    SELECT reachable.okpo, b.okpo
    FROM reachable JOIN pairs a ON a.okpo = reachable.other JOIN pairs b ON b.company = a.company
    WHERE a.company <> ''
)
SELECT okpo, min(other) AS company_okpo, count(*) AS company_codes FROM reachable GROUP BY okpo
"""
