"""DuckDB statements stating what each report returns, gathered from the report modules.

Keys are report names; each statement reads the input tables registered as views
under their table names.
"""

from netscope.plans import access, boundaries, demand, geography, population, quality, report, road, transit, trips
from netscope.streaming import live

ORACLE_SQL: dict[str, str] = {
    "vehicle_km": road.VEHICLE_KM_SQL,
    "vehicle_hours": road.VEHICLE_HOURS_SQL,
    "road_km": road.ROAD_KM_SQL,
    "lane_km": road.LANE_KM_SQL,
    "congested_km_share": road.CONGESTED_KM_SHARE_SQL,
    "congested_hours_share": road.CONGESTED_HOURS_SHARE_SQL,
    "congested_road_share": road.CONGESTED_ROAD_SHARE_SQL,
    "average_speed": road.AVERAGE_SPEED_SQL,
    "missing_regions": road.MISSING_REGIONS_SQL,
    "hourly_vkt_profile": road.HOURLY_VKT_PROFILE_SQL,
    "link_period_measures": road.LINK_PERIOD_MEASURES_SQL,
    "congested_links": road.CONGESTED_LINKS_SQL,
    "top_congested_links": road.TOP_CONGESTED_LINKS_SQL,
    "service_km": transit.SERVICE_KM_SQL,
    "service_hours": transit.SERVICE_HOURS_SQL,
    "passenger_km": transit.PASSENGER_KM_SQL,
    "passenger_hours": transit.PASSENGER_HOURS_SQL,
    "pt_occupancy": transit.PT_OCCUPANCY_SQL,
    "scan_trips": trips.SCAN_TRIPS_SQL,
    "prepare_trips": trips.PREPARE_TRIPS_SQL,
    "avg_trip_distance": trips.AVG_TRIP_DISTANCE_SQL,
    "avg_trip_time": trips.AVG_TRIP_TIME_SQL,
    "trip_counts": trips.TRIP_COUNTS_SQL,
    "trip_distance_bins": trips.TRIP_DISTANCE_BINS_SQL,
    "departure_profile": trips.DEPARTURE_PROFILE_SQL,
    "od_matrix": trips.OD_MATRIX_SQL,
    "mode_share": trips.MODE_SHARE_SQL,
    "freight_trip_summary": trips.FREIGHT_TRIP_SUMMARY_SQL,
    "unmapped_trip_modes": trips.UNMAPPED_TRIP_MODES_SQL,
    "top_od_pairs": trips.TOP_OD_PAIRS_SQL,
    "scan_persons": population.SCAN_PERSONS_SQL,
    "scan_households": population.SCAN_HOUSEHOLDS_SQL,
    "population": population.POPULATION_SQL,
    "school_enrolments": population.SCHOOL_ENROLMENTS_SQL,
    "university_enrolments": population.UNIVERSITY_ENROLMENTS_SQL,
    "employment": population.EMPLOYMENT_SQL,
    "households_count": population.HOUSEHOLDS_COUNT_SQL,
    "unmapped_population_codes": population.UNMAPPED_POPULATION_CODES_SQL,
    "household_size": population.HOUSEHOLD_SIZE_SQL,
    "trip_rate": population.TRIP_RATE_SQL,
    "scan_network": quality.SCAN_NETWORK_SQL,
    "scan_hourly": quality.SCAN_HOURLY_SQL,
    "scan_scenarios": quality.SCAN_SCENARIOS_SQL,
    "duplicate_input_rows": quality.DUPLICATE_INPUT_ROWS_SQL,
    "region_domains": quality.REGION_DOMAINS_SQL,
    "unmatched_links": quality.UNMATCHED_LINKS_SQL,
    "network_changes": quality.NETWORK_CHANGES_SQL,
    "link_volume_change": quality.LINK_VOLUME_CHANGE_SQL,
    "scan_boundaries": boundaries.SCAN_BOUNDARIES_SQL,
    "sa2_lookup": boundaries.SA2_LOOKUP_SQL,
    "vkt_stream": road.VEHICLE_KM_SQL,
    "live_trip_counts": live.LIVE_TRIP_COUNTS_SQL,
    "region_neighbours": geography.REGION_NEIGHBOURS_SQL,
    "commuting_zones": demand.COMMUTING_ZONES_SQL,
    "travellers_en_route": demand.TRAVELLERS_EN_ROUTE_SQL,
    "daytime_population": access.DAYTIME_POPULATION_SQL,
    "mode_shift": access.MODE_SHIFT_SQL,
    "pv_report": report.PV_REPORT_SQL,
    "pt_report": report.PT_REPORT_SQL,
    "assignment_report": report.ASSIGNMENT_REPORT_SQL,
    "trip_report": report.TRIP_REPORT_SQL,
    "demographics_report": report.DEMOGRAPHICS_REPORT_SQL,
    "metric_table": report.METRIC_TABLE_SQL,
    "scenario_report": report.SCENARIO_REPORT_SQL,
}
