import pytest

from odoframe.plans import fleet, fleet_sql
from tests.compare import assert_same_rows

CASES = [
    ("normalize_pings", fleet_sql.NORMALIZED_PINGS_SQL),
    ("stage_pings", fleet_sql.STAGED_PINGS_SQL),
    ("detect_trips", fleet_sql.DETECTED_TRIPS_SQL),
    ("daily_vehicle_stats", fleet_sql.DAILY_VEHICLE_STATS_SQL),
    ("fleet_daily_report", fleet_sql.FLEET_DAILY_REPORT_SQL),
    ("limit_recent_pings", fleet_sql.RECENT_PINGS_SQL),
    ("source_freshness", fleet_sql.SOURCE_FRESHNESS_SQL),
    ("ping_quality_audit", fleet_sql.PING_QUALITY_AUDIT_SQL),
    ("late_ping_report", fleet_sql.LATE_PING_REPORT_SQL),
    ("trip_hour_profile", fleet_sql.TRIP_HOUR_PROFILE_SQL),
    ("system_daily_utilization", fleet_sql.SYSTEM_DAILY_UTILIZATION_SQL),
    ("vehicle_idle_leaderboard", fleet_sql.VEHICLE_IDLE_LEADERBOARD_SQL),
    ("trip_distance_histogram", fleet_sql.TRIP_DISTANCE_HISTOGRAM_SQL),
    ("trip_speed_box_stats", fleet_sql.TRIP_SPEED_BOX_STATS_SQL),
    ("column_profile_pings", fleet_sql.COLUMN_PROFILE_PINGS_SQL),
    ("idle_hotspots", fleet_sql.IDLE_HOTSPOTS_SQL),
    ("trip_origin_destination_cells", fleet_sql.TRIP_ORIGIN_DESTINATION_CELLS_SQL),
    ("hourly_available_vehicles", fleet_sql.HOURLY_AVAILABLE_VEHICLES_SQL),
    ("trip_duration_by_system_hour", fleet_sql.TRIP_DURATION_BY_SYSTEM_HOUR_SQL),
    ("vehicle_dwell_sessions", fleet_sql.VEHICLE_DWELL_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, name, sql):
    assert_same_rows(getattr(fleet, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_matches_sql_statement_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(fleet, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_running_count_equals_ranked_starts_with_running_max(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same_rows(fleet.detect_trips(spark, d), d, fleet_sql.TRIPS_BY_RANKED_STARTS_SQL)
