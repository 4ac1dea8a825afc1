"""Mappings from each query to the DuckDB reference SQL it is compared against."""

from humpyard.queries import (
    dashboards,
    dashboards_sql,
    deliveries,
    deliveries_sql,
    insights,
    insights_sql,
    quality,
    quality_sql,
    routine,
    routine_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

EXACT_QUERIES = {
    deliveries.discover_files: deliveries_sql.DISCOVER_FILES,
    staging.normalize_null_markers: staging_sql.NORMALIZE_NULL_MARKERS,
    staging.parse_shipment_dates: staging_sql.PARSE_SHIPMENT_DATES,
    staging.cast_to_staging_types: staging_sql.CAST_TO_STAGING_TYPES,
    staging.quarantine_bad_cells: staging_sql.QUARANTINE_BAD_CELLS,
    staging.dedup_and_number_staging: staging_sql.DEDUP_AND_NUMBER_STAGING,
    staging.refresh_dimension_candidates: staging_sql.REFRESH_DIMENSION_CANDIDATES,
    staging.latest_shipment_versions: staging_sql.LATEST_SHIPMENT_VERSIONS,
    staging.classify_shipment_changes: staging_sql.CLASSIFY_SHIPMENT_CHANGES,
    staging.sender_attribute_history: staging_sql.SENDER_ATTRIBUTE_HISTORY,
    staging.late_report_lag: staging_sql.LATE_REPORT_LAG,
    staging.profile_staging_columns: staging_sql.PROFILE_STAGING_COLUMNS,
    staging.approx_heavy_hitters: staging_sql.FREQUENT_PARTIES,
    warehouse.load_warehouse_initial: warehouse_sql.LOAD_WAREHOUSE_INITIAL,
    warehouse.resume_stopped_load: warehouse_sql.RESUME_STOPPED_LOAD,
    warehouse.validate_load_before_publish: staging_sql.OVERLONG_REGIONS_OF_ACCEPTED_FILES,
    warehouse.staging_to_dashboards: warehouse_sql.STAGING_TO_DASHBOARDS,
    warehouse.restore_warehouse_snapshot: warehouse_sql.RESTORE_WAREHOUSE_SNAPSHOT,
    warehouse.export_staging_to_database: warehouse_sql.EXPORT_STAGING_TO_DATABASE,
    warehouse.lookup_dimension_keys: warehouse_sql.LOOKUP_DIMENSION_KEYS,
    warehouse.best_shipment_reports: warehouse_sql.BEST_SHIPMENT_REPORTS,
    warehouse.denormalize_star: warehouse_sql.DENORMALIZE_STAR,
    warehouse.refresh_stale_mart_rows: warehouse_sql.REFRESH_STALE_MART_ROWS,
    warehouse.collapse_repeated_keys: warehouse_sql.COLLAPSE_REPEATED_KEYS,
    quality.check_unique_keys: quality_sql.CHECK_UNIQUE_KEYS,
    quality.check_foreign_keys: quality_sql.CHECK_FOREIGN_KEYS,
    quality.check_domains: quality_sql.CHECK_DOMAINS,
    quality.reconcile_fact_and_mart: quality_sql.RECONCILE_FACT_AND_MART,
    quality.reconcile_load_log: quality_sql.RECONCILE_LOAD_LOG,
    quality.lookup_miss_report: quality_sql.LOOKUP_MISS_REPORT,
    quality.double_counted_corrections: quality_sql.DOUBLE_COUNTED_CORRECTIONS,
    dashboards.traffic_over_time: dashboards_sql.TRAFFIC_OVER_TIME,
    dashboards.monthly_traffic_growth: dashboards_sql.MONTHLY_TRAFFIC_GROWTH,
    dashboards.daily_traffic_moving_average: dashboards_sql.DAILY_TRAFFIC_MOVING_AVERAGE,
    dashboards.shipments_in_transit_daily: dashboards_sql.SHIPMENTS_IN_TRANSIT_DAILY,
    dashboards.volume_by_wagon_type: dashboards_sql.VOLUME_BY_WAGON_TYPE,
    dashboards.volume_by_cargo_class: dashboards_sql.VOLUME_BY_CARGO_CLASS,
    dashboards.tariff_per_tonne_km: dashboards_sql.TARIFF_PER_TONNE_KM,
    dashboards.top_cargo_per_country: dashboards_sql.TOP_CARGO_PER_COUNTRY,
    dashboards.top_sending_countries: dashboards_sql.TOP_SENDING_COUNTRIES,
    dashboards.top_receiving_countries: dashboards_sql.TOP_RECEIVING_COUNTRIES,
    dashboards.drill_down_geography: dashboards_sql.DRILL_DOWN_GEOGRAPHY,
    dashboards.country_flow_matrix: dashboards_sql.COUNTRY_FLOW_MATRIX,
    dashboards.filter_shipments: dashboards_sql.FILTER_SHIPMENTS,
    dashboards.dashboards_under_selection: dashboards_sql.DASHBOARDS_UNDER_SELECTION,
    dashboards.drill_down_dashboards: dashboards_sql.DRILL_DOWN_DASHBOARDS,
    routine.dashboards_follow_loads: routine_sql.DASHBOARDS_FOLLOW_LOADS,
    routine.withdraw_deliveries: routine_sql.WITHDRAW_DELIVERIES,
    dashboards.dashboard_filter_cube: dashboards_sql.DASHBOARD_FILTER_CUBE,
    insights.route_transit_performance: insights_sql.ROUTE_TRANSIT_PERFORMANCE,
    insights.operator_market_share: insights_sql.OPERATOR_MARKET_SHARE,
    insights.wagon_turnaround: insights_sql.WAGON_TURNAROUND,
    insights.sender_volume_concentration: insights_sql.SENDER_VOLUME_CONCENTRATION,
    insights.company_identity_clusters: insights_sql.COMPANY_IDENTITY_CLUSTERS,
    streams.stream_dedup_staging: staging_sql.DISTINCT_REPORTS,
    streams.stream_monthly_traffic: streams_sql.MONTHLY_TRAFFIC,
}

# These statements omit ``id`` because its values are unspecified for newly inserted rows.
MERGE_QUERIES = {
    warehouse.upsert_wagon_dimension: warehouse_sql.MERGED_WAGONS,
    warehouse.upsert_sender_dimension: warehouse_sql.MERGED_SENDERS,
    warehouse.upsert_consignee_dimension: warehouse_sql.MERGED_CONSIGNEES,
    warehouse.merge_cargo_dimension: warehouse_sql.MERGED_CARGO,
    warehouse.upsert_shipment_fact: warehouse_sql.MERGED_FACT,
    warehouse.upsert_fact_null_keys_distinct: warehouse_sql.MERGED_FACT_NULL_KEYS_DISTINCT,
    warehouse.merge_shipment_mart: warehouse_sql.MERGED_MART,
    warehouse.load_warehouse_incremental: warehouse_sql.MERGED_MART_AFTER_LOAD,
    streams.stream_upsert_sender_dimension: warehouse_sql.MERGED_SENDERS,
}
