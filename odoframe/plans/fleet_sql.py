"""SQL statements of the fleet jobs' results, in DuckDB's dialect, over views named after the tables.

These state each job's result a second, independent way (whole-track windows,
no chunking) and are what the tests compare the Spark jobs against.
"""

# Base layer: typed coordinates, UTC instant and Chicago wall-clock time per raw row.
NORMALIZED_PINGS_SQL = """
SELECT bike_id, vehicle_type_id,
       CAST(lon AS DECIMAL(38,9)) AS lon, CAST(lat AS DECIMAL(38,9)) AS lat,
       is_reserved, is_disabled, pricing_plan_id,
       CAST(last_updated || '+00' AS TIMESTAMPTZ) AS last_updated_utc,
       timezone('America/Chicago', CAST(last_updated || '+00' AS TIMESTAMPTZ)) AS last_updated_ct
FROM pings
"""

_HAVERSINE = """2 * 6371008.8 * asin(sqrt(CASE WHEN {h} > 1 THEN 1 ELSE {h} END))"""
_H = ("pow(sin(radians(CAST({la2} AS DOUBLE) - CAST({la1} AS DOUBLE)) / 2), 2) + "
      "cos(radians(CAST({la1} AS DOUBLE))) * cos(radians(CAST({la2} AS DOUBLE))) * "
      "pow(sin(radians(CAST({lo2} AS DOUBLE) - CAST({lo1} AS DOUBLE)) / 2), 2)")


def _dist(la1, lo1, la2, lo2):
    return _HAVERSINE.format(h="(" + _H.format(la1=la1, lo1=lo1, la2=la2, lo2=lo2) + ")")


_ORDER = ("last_updated_utc, lat NULLS FIRST, lon NULLS FIRST, is_reserved NULLS FIRST, "
          "is_disabled NULLS FIRST, vehicle_type_id NULLS FIRST, pricing_plan_id NULLS FIRST")

_SUPPRESS = ("CASE WHEN {g} IS NULL OR {s} IS NULL THEN NULL WHEN {g} > 300 THEN 0.0 "
             "WHEN {g} <> 0 AND {s} / {g} > 200000.0 / 3600.0 THEN 0.0 ELSE {s} END")

# Staged pings: clean, de-duplicated tracks with suppressed steps and movement/calendar flags.
STAGED_PINGS_CTE = f"""
base AS ({NORMALIZED_PINGS_SQL}),
clean AS (
  SELECT DISTINCT * FROM base
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
),
nb AS (
  SELECT *,
    lag(last_updated_utc) OVER w AS p_utc, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon,
    lag(last_updated_ct) OVER w AS p_ct,
    lead(last_updated_utc) OVER w AS n_utc, lead(lat) OVER w AS n_lat, lead(lon) OVER w AS n_lon
  FROM clean
  WINDOW w AS (PARTITION BY bike_id ORDER BY {_ORDER})
),
st AS (
  SELECT *,
    CAST(epoch(last_updated_utc) - epoch(p_utc) AS BIGINT) AS gap,
    {_dist('p_lat', 'p_lon', 'lat', 'lon')} AS step,
    CAST(epoch(n_utc) - epoch(last_updated_utc) AS BIGINT) AS n_gap,
    {_dist('lat', 'lon', 'n_lat', 'n_lon')} AS n_step
  FROM nb
),
sd AS (
  SELECT *, {_SUPPRESS.format(g='gap', s='step')} AS d, {_SUPPRESS.format(g='n_gap', s='n_step')} AS nd
  FROM st
),
staged AS (
  SELECT CAST(year(last_updated_ct) AS INTEGER) AS year_int, CAST(month(last_updated_ct) AS INTEGER) AS month_int,
         CAST(day(last_updated_ct) AS INTEGER) AS day_int, last_updated_ct, last_updated_utc, bike_id,
         vehicle_type_id, lat, lon, is_reserved, is_disabled, pricing_plan_id,
         struct_pack(lon := CAST(lon AS DOUBLE), lat := CAST(lat AS DOUBLE)) AS bike_geo_loc,
         gap AS time_diff_in_seconds, d AS distance_in_meter,
         coalesce(d = 0 AND nd > 0, false) AS is_start_movement,
         coalesce(d > 0 AND nd = 0, false) AS is_end_movement,
         coalesce(day(last_updated_ct) <> day(p_ct), false) AS is_new_day_ct,
         coalesce(month(last_updated_ct) <> month(p_ct), false) AS is_new_month_ct
  FROM sd
)"""

STAGED_PINGS_SQL = f"WITH {STAGED_PINGS_CTE}\nSELECT * FROM staged"

# Trip facts: running count of starts per vehicle labels the moving pings.
TRIPS_CTE = f"""{STAGED_PINGS_CTE},
labelled AS (
  SELECT *, sum(CASE WHEN is_start_movement THEN 1 ELSE 0 END) OVER (
      PARTITION BY bike_id ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM staged
),
trips_all AS (
  SELECT bike_id, CAST(run AS BIGINT) AS bike_trip_rank,
         arg_min(last_updated_ct, last_updated_utc) AS trip_begin_ct,
         arg_max(last_updated_ct, last_updated_utc) AS trip_end_ct,
         CAST(epoch(max(last_updated_utc)) - epoch(min(last_updated_utc)) AS BIGINT) AS trip_duration_second,
         coalesce(sum(distance_in_meter), 0.0) AS distance_meter
  FROM labelled
  WHERE run > 0 AND (is_start_movement OR distance_in_meter > 0 OR is_end_movement)
  GROUP BY 1, 2
),
trips AS (
  SELECT *, CASE WHEN trip_duration_second <> 0 THEN distance_meter / trip_duration_second END AS meters_per_second
  FROM trips_all WHERE distance_meter > 50 AND trip_duration_second > 70
)"""

DETECTED_TRIPS_SQL = f"WITH {TRIPS_CTE}\nSELECT * FROM trips"

DAILY_CTE = f"""{TRIPS_CTE},
presence AS (
  SELECT CAST(last_updated_ct AS DATE) AS trip_begin_day, bike_id, count(*) AS location_update_count,
         CAST(coalesce(sum(time_diff_in_seconds), 0) AS BIGINT) AS move_duration_second_total,
         coalesce(sum(distance_in_meter), 0.0) AS move_distance_meter_total
  FROM staged GROUP BY 1, 2
),
tt AS (
  SELECT CAST(trip_begin_ct AS DATE) AS trip_begin_day, bike_id, count(*) AS c,
         sum(trip_duration_second) AS s, sum(distance_meter) AS m
  FROM trips GROUP BY 1, 2
),
daily AS (
  SELECT p.trip_begin_day, p.bike_id, p.location_update_count,
         p.location_update_count / 1440.0 * 100 AS location_uptime_perc,
         p.move_duration_second_total, p.move_distance_meter_total,
         CAST(coalesce(tt.c, 0) AS BIGINT) AS trip_count_total,
         CAST(coalesce(tt.s, 0) AS BIGINT) AS trip_duration_second_total,
         coalesce(tt.m, 0.0) AS trip_distance_meter_total,
         coalesce(CASE WHEN coalesce(tt.c, 0) <> 0 THEN coalesce(tt.m, 0.0) / tt.c END, 0.0)
           AS trip_average_distance_meter_per_trip,
         coalesce(CASE WHEN coalesce(tt.s, 0) <> 0 THEN coalesce(tt.m, 0.0) / tt.s END, 0.0)
           AS trip_average_speed_meter_per_second
  FROM presence p LEFT JOIN tt USING (trip_begin_day, bike_id)
)"""

DAILY_VEHICLE_STATS_SQL = f"WITH {DAILY_CTE}\nSELECT * FROM daily"

FLEET_DAILY_REPORT_SQL = f"""WITH {DAILY_CTE}
SELECT trip_begin_day AS day, strftime(trip_begin_day, '%d (%a)') AS day_label,
       100 - avg(location_uptime_perc) AS active_time_perc,
       CAST(sum(trip_count_total) AS BIGINT) AS trip_count,
       CAST(sum(trip_duration_second_total) AS BIGINT) AS trip_duration_second,
       sum(trip_distance_meter_total) AS trip_distance_meter
FROM daily
WHERE trip_begin_day >= DATE '2022-10-30' AND trip_begin_day < DATE '2022-11-13'
GROUP BY 1, 2 ORDER BY 1
"""

RECENT_PINGS_SQL = f"""SELECT * FROM ({NORMALIZED_PINGS_SQL})
WHERE last_updated_ct >= TIMESTAMP '2022-11-13 12:00:00'"""

SOURCE_FRESHNESS_SQL = """
SELECT system_id, newest_at, age_seconds,
       CASE WHEN age_seconds > 7200 THEN 'error' WHEN age_seconds > 3600 THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT system_id, max(CAST(last_updated || '+00' AS TIMESTAMPTZ)) AS newest_at,
         CAST(epoch(TIMESTAMPTZ '2022-11-17 06:00:00+00') - epoch(max(CAST(last_updated || '+00' AS TIMESTAMPTZ))) AS BIGINT)
           AS age_seconds
  FROM pings GROUP BY 1
)
"""

PING_QUALITY_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT bike_id, system_id, vehicle_type_id, lat, lon, is_reserved, is_disabled,
                           pricing_plan_id, last_updated FROM pings),
rc AS (SELECT system_id, count(*) AS readings FROM r GROUP BY 1),
ci AS (SELECT system_id, count(*) FILTER (WHERE k >= 2) AS conflict_instants
       FROM (SELECT system_id, bike_id, last_updated, count(*) AS k FROM r GROUP BY 1, 2, 3) GROUP BY 1),
b AS (
  SELECT system_id, count(*) AS rows,
         count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_coord_rows,
         count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND (lat = 0 OR lon = 0)) AS zero_coord_rows,
         count(*) FILTER (WHERE epoch(ingested_at) - epoch(CAST(last_updated || '+00' AS TIMESTAMPTZ)) > 3600) AS late_rows
  FROM pings GROUP BY 1
)
SELECT b.system_id, b.rows, b.null_coord_rows, b.zero_coord_rows, b.rows - rc.readings AS repeat_rows,
       coalesce(ci.conflict_instants, 0) AS conflict_instants, b.late_rows
FROM b JOIN rc USING (system_id) LEFT JOIN ci USING (system_id)
"""

LATE_PING_REPORT_SQL = """
WITH r AS (
  SELECT CAST(last_updated || '+00' AS TIMESTAMPTZ) AS i, ingested_at,
         CAST(timezone('America/Chicago', CAST(last_updated || '+00' AS TIMESTAMPTZ)) AS DATE) AS local_day
  FROM pings
)
SELECT local_day, count(*) AS rows,
       count(*) FILTER (WHERE ingested_at >= timezone('America/Chicago', CAST(local_day + 2 AS TIMESTAMP))) AS late_rows,
       CAST(max(epoch(ingested_at) - epoch(i)) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY 1
"""

TRIP_HOUR_PROFILE_SQL = f"""WITH {TRIPS_CTE},
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
SELECT h.hour, count(t.bike_id) AS trips, avg(t.trip_duration_second) AS mean_duration_second,
       avg(t.distance_meter) AS mean_distance_meter
FROM h LEFT JOIN trips t ON hour(t.trip_begin_ct) = h.hour
GROUP BY 1 ORDER BY 1
"""

SYSTEM_DAILY_UTILIZATION_SQL = f"""WITH {DAILY_CTE},
bs AS (SELECT bike_id, min(system_id) AS system_id FROM pings GROUP BY 1),
pd AS (
  SELECT bs.system_id, d.trip_begin_day AS day, count(*) AS vehicles, avg(location_uptime_perc) AS mean_uptime_perc,
         CAST(sum(trip_count_total) AS BIGINT) AS trip_count, sum(trip_distance_meter_total) AS trip_distance_meter
  FROM daily d JOIN bs USING (bike_id) GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY trip_count DESC, day) = 1 AS busiest FROM pd
"""

VEHICLE_IDLE_LEADERBOARD_SQL = f"""WITH {STAGED_PINGS_CTE},
pb AS (
  SELECT bike_id,
         CAST(coalesce(sum(time_diff_in_seconds) FILTER (WHERE distance_in_meter = 0 AND time_diff_in_seconds <= 300), 0)
              AS BIGINT) AS idle_seconds,
         count(*) AS pings, count(DISTINCT CAST(last_updated_ct AS DATE)) AS days_seen
  FROM staged GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY idle_seconds DESC, bike_id) AS INTEGER) AS rank, bike_id, idle_seconds,
       pings, days_seen
FROM pb ORDER BY idle_seconds DESC, bike_id LIMIT 20
"""

TRIP_DISTANCE_HISTOGRAM_SQL = f"""WITH {TRIPS_CTE},
rg AS (SELECT min(distance_meter) AS lo, max(distance_meter) AS hi FROM trips),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10)),
tb AS (
  SELECT CASE WHEN rg.hi = rg.lo THEN 0
              ELSE least(CAST(floor((t.distance_meter - rg.lo) * (10 / (rg.hi - rg.lo))) AS INTEGER), 9) END AS bin
  FROM trips t, rg
)
SELECT b.bin,
       CASE WHEN rg.hi = rg.lo THEN rg.lo ELSE rg.lo + b.bin * (rg.hi - rg.lo) / 10 END AS lower,
       CASE WHEN rg.hi = rg.lo THEN rg.lo WHEN b.bin = 9 THEN rg.hi ELSE rg.lo + (b.bin + 1) * (rg.hi - rg.lo) / 10 END
         AS upper,
       (SELECT count(*) FROM tb WHERE tb.bin = b.bin) AS trips
FROM b, rg ORDER BY 1
"""

TRIP_SPEED_BOX_STATS_SQL = f"""WITH {TRIPS_CTE},
bt AS (SELECT bike_id, min(vehicle_type_id) AS vehicle_type_id FROM pings GROUP BY 1),
v AS (SELECT bt.vehicle_type_id, t.meters_per_second AS x FROM trips t JOIN bt USING (bike_id)
      WHERE t.meters_per_second IS NOT NULL),
q AS (
  SELECT vehicle_type_id, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY 1
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q)
SELECT f.vehicle_type_id, f.n, f.q1, f.median, f.q3, f.low_fence, f.high_fence,
       min(x) FILTER (WHERE x >= low_fence AND x <= high_fence) AS low_whisker,
       max(x) FILTER (WHERE x >= low_fence AND x <= high_fence) AS high_whisker,
       count(*) FILTER (WHERE x < low_fence OR x > high_fence) AS outliers
FROM f JOIN v USING (vehicle_type_id)
GROUP BY f.vehicle_type_id, f.n, f.q1, f.median, f.q3, f.low_fence, f.high_fence
"""

COLUMN_PROFILE_PINGS_SQL = """
SELECT m.position, m.column_name, m.data_type, c.row_count, c.nn[m.position + 1] AS non_null_count,
       c.row_count - c.nn[m.position + 1] AS null_count
FROM (VALUES
  (0, 'bike_id', 'string'), (1, 'system_id', 'string'), (2, 'vehicle_type_id', 'string'),
  (3, 'lat', 'double'), (4, 'lon', 'double'), (5, 'is_reserved', 'boolean'), (6, 'is_disabled', 'boolean'),
  (7, 'pricing_plan_id', 'string'), (8, 'last_updated', 'string'), (9, 'ingested_at', 'timestamp')
) AS m(position, column_name, data_type)
CROSS JOIN (
  SELECT count(*) AS row_count,
         [count(bike_id), count(system_id), count(vehicle_type_id), count(lat), count(lon), count(is_reserved),
          count(is_disabled), count(pricing_plan_id), count(last_updated), count(ingested_at)] AS nn
  FROM pings
) AS c
"""

IDLE_HOTSPOTS_SQL = f"""WITH {STAGED_PINGS_CTE}
SELECT CAST(last_updated_ct AS DATE) AS day,
       CAST(floor(lat / 0.01) * 0.01 AS DOUBLE) AS cell_lat, CAST(floor(lon / 0.01) * 0.01 AS DOUBLE) AS cell_lon,
       CAST(sum(time_diff_in_seconds) AS BIGINT) AS idle_seconds, count(DISTINCT bike_id) AS vehicles
FROM staged WHERE distance_in_meter = 0 AND time_diff_in_seconds <= 300
GROUP BY 1, 2, 3
"""

TRIP_ORIGIN_DESTINATION_CELLS_SQL = f"""WITH {STAGED_PINGS_CTE},
labelled AS (
  SELECT *, sum(CASE WHEN is_start_movement THEN 1 ELSE 0 END) OVER (
      PARTITION BY bike_id ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM staged
),
t AS (
  SELECT bike_id, run,
         arg_min(lat, struct_pack(u := last_updated_utc, a := lat, o := lon, r := is_reserved, d := is_disabled,
                                  v := vehicle_type_id, p := pricing_plan_id)) AS begin_lat,
         arg_min(lon, struct_pack(u := last_updated_utc, a := lat, o := lon, r := is_reserved, d := is_disabled,
                                  v := vehicle_type_id, p := pricing_plan_id)) AS begin_lon,
         arg_max(lat, struct_pack(u := last_updated_utc, a := lat, o := lon, r := is_reserved, d := is_disabled,
                                  v := vehicle_type_id, p := pricing_plan_id)) AS end_lat,
         arg_max(lon, struct_pack(u := last_updated_utc, a := lat, o := lon, r := is_reserved, d := is_disabled,
                                  v := vehicle_type_id, p := pricing_plan_id)) AS end_lon,
         CAST(epoch(max(last_updated_utc)) - epoch(min(last_updated_utc)) AS BIGINT) AS dur,
         coalesce(sum(distance_in_meter), 0.0) AS dist
  FROM labelled
  WHERE run > 0 AND (is_start_movement OR distance_in_meter > 0 OR is_end_movement)
  GROUP BY 1, 2
),
bs AS (SELECT bike_id, min(system_id) AS system_id FROM pings GROUP BY 1)
SELECT bs.system_id, CAST(floor(begin_lat / 0.01) * 0.01 AS DOUBLE) AS origin_lat,
       CAST(floor(begin_lon / 0.01) * 0.01 AS DOUBLE) AS origin_lon,
       CAST(floor(end_lat / 0.01) * 0.01 AS DOUBLE) AS destination_lat,
       CAST(floor(end_lon / 0.01) * 0.01 AS DOUBLE) AS destination_lon,
       count(*) AS trips, avg(dist) AS mean_distance_meter
FROM t JOIN bs USING (bike_id)
WHERE dist > 50 AND dur > 70
GROUP BY 1, 2, 3, 4, 5
"""

# The trip table again, numbered the long way: rank the start pings, join the ranks back to every
# ping, and carry the latest rank forward with a running maximum.
TRIPS_BY_RANKED_STARTS_SQL = f"""WITH {STAGED_PINGS_CTE},
ranked AS (
  SELECT bike_id, last_updated_utc, lat, lon, is_reserved, is_disabled, vehicle_type_id, pricing_plan_id,
         rank() OVER (PARTITION BY bike_id ORDER BY {_ORDER}) AS start_rank
  FROM staged WHERE is_start_movement
),
joined AS (
  SELECT s.*, r.start_rank
  FROM staged s LEFT JOIN ranked r
    ON s.bike_id = r.bike_id AND s.last_updated_utc = r.last_updated_utc AND s.lat = r.lat AND s.lon = r.lon
   AND s.is_reserved IS NOT DISTINCT FROM r.is_reserved AND s.is_disabled IS NOT DISTINCT FROM r.is_disabled
   AND s.vehicle_type_id IS NOT DISTINCT FROM r.vehicle_type_id
   AND s.pricing_plan_id IS NOT DISTINCT FROM r.pricing_plan_id
),
labelled AS (
  SELECT *, max(start_rank) OVER (PARTITION BY bike_id ORDER BY {_ORDER}
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM joined
),
t AS (
  SELECT bike_id, CAST(run AS BIGINT) AS bike_trip_rank,
         arg_min(last_updated_ct, last_updated_utc) AS trip_begin_ct,
         arg_max(last_updated_ct, last_updated_utc) AS trip_end_ct,
         CAST(epoch(max(last_updated_utc)) - epoch(min(last_updated_utc)) AS BIGINT) AS trip_duration_second,
         coalesce(sum(distance_in_meter), 0.0) AS distance_meter
  FROM labelled
  WHERE run IS NOT NULL AND (is_start_movement OR distance_in_meter > 0 OR is_end_movement)
  GROUP BY 1, 2
)
SELECT *, CASE WHEN trip_duration_second <> 0 THEN distance_meter / trip_duration_second END AS meters_per_second
FROM t WHERE distance_meter > 50 AND trip_duration_second > 70
"""

HOURLY_AVAILABLE_VEHICLES_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM ({NORMALIZED_PINGS_SQL})
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
),
bs AS (SELECT bike_id, min(system_id) AS system_id FROM pings GROUP BY 1)
SELECT bs.system_id, CAST(r.last_updated_ct AS DATE) AS day, CAST(hour(r.last_updated_ct) AS INTEGER) AS hour,
       count(DISTINCT r.bike_id) AS available_vehicles
FROM r JOIN bs USING (bike_id)
WHERE r.is_reserved = false AND r.is_disabled = false
GROUP BY 1, 2, 3
"""

TRIP_DURATION_BY_SYSTEM_HOUR_SQL = f"""WITH {TRIPS_CTE},
bs AS (SELECT bike_id, min(system_id) AS system_id FROM pings GROUP BY 1)
SELECT bs.system_id, CAST(hour(t.trip_begin_ct) AS INTEGER) AS hour, count(*) AS trips,
       quantile_cont(CAST(t.trip_duration_second AS DOUBLE), 0.5) AS median_duration_second,
       avg(t.distance_meter) AS mean_distance_meter
FROM trips t JOIN bs USING (bike_id)
GROUP BY 1, 2
"""

VEHICLE_DWELL_SESSIONS_SQL = f"""WITH {STAGED_PINGS_CTE},
labelled AS (
  SELECT *, sum(CASE WHEN is_start_movement THEN 1 ELSE 0 END) OVER (
      PARTITION BY bike_id ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM staged
),
idle AS (
  SELECT * FROM labelled
  WHERE NOT (run > 0 AND coalesce(is_start_movement OR distance_in_meter > 0 OR is_end_movement, false))
),
gaps AS (
  SELECT *, CASE WHEN floor(epoch(last_updated_utc)) - floor(epoch(lag(last_updated_utc) OVER (PARTITION BY bike_id, run ORDER BY {_ORDER}))) > 300
                 THEN 1 ELSE 0 END AS after_gap
  FROM idle
),
spells AS (
  SELECT *, sum(after_gap) OVER (PARTITION BY bike_id, run ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM gaps
),
o AS (SELECT *, row_number() OVER (PARTITION BY bike_id, run, spell ORDER BY {_ORDER}) AS k FROM spells)
SELECT bike_id, CAST(run AS BIGINT) AS after_trip,
       arg_min(last_updated_ct, last_updated_utc) AS dwell_begin_ct,
       arg_max(last_updated_ct, last_updated_utc) AS dwell_end_ct,
       CAST(epoch(max(last_updated_utc)) - epoch(min(last_updated_utc)) AS BIGINT) AS dwell_seconds,
       count(*) AS pings,
       max(CASE WHEN k = 1 THEN lat END) AS lat, max(CASE WHEN k = 1 THEN lon END) AS lon
FROM o GROUP BY bike_id, run, spell
"""
