"""Fleet telemetry jobs over the raw ping log.

Each public function takes a Spark session and the folder holding the tables
(``pings.parquet`` and friends) and returns a DataFrame.  Jobs that publish
layers write them below the session's shared checkpoint folder.

Chain: raw pings -> base view (typed, UTC instant, local time) -> staged
pings (clean tracks with steps and flags, partitioned by local date) -> trip
facts -> daily vehicle table -> fleet report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoframe.functions.time import local_date, local_midnight_instant, utc_instant
from odoframe.operators import trajectory as tr
from odoframe.operators.distributions import box_stats, histogram
from odoframe.operators.profiling import column_profile
from odoframe.operators.ranking import exact_quantiles
from odoframe.session import run_folder, use_utc
from odoframe.sources.tables import files_version, publish_once, publish_view, read_table, size_shuffles, write_partitioned, write_table

# Report window of the fleet report, local dates, end excluded.
REPORT_START = dt.date(2022, 10, 30)
REPORT_END = dt.date(2022, 11, 13)
# Freshness check time and limits (seconds): warn after 1 h, error after 2 h.
FRESHNESS_AS_OF = dt.datetime(2022, 11, 17, 6, 0, 0)
FRESHNESS_WARN_S = 3600
FRESHNESS_ERROR_S = 7200
# Development scan limit: the last three days before this local time.
DEV_LIMIT_AS_OF = dt.datetime(2022, 11, 16, 12, 0, 0)


def raw_pings(spark: SparkSession, tables: str) -> DataFrame:
    """The raw ping log of ``tables``, with the session pinned to UTC and its shuffles sized for the log."""
    use_utc(spark)
    size_shuffles(spark, tables, "pings")
    return read_table(spark, tables, "pings")


def base_pings(spark: SparkSession, tables: str) -> DataFrame:
    """The raw ping log normalised: typed coordinates, UTC instant, local wall clock."""
    return tr.normalize_pings(raw_pings(spark, tables))


def staged_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Clean vehicle tracks (lazy; see :func:`stage_pings` for the published table)."""
    return tr.stage_pings(base_pings(spark, tables)).select(*tr.STAGED_COLUMNS)


# ---- published layers -------------------------------------------------------
#
# Staged pings, trips, the daily table and the vehicle sketches are published once for
# each state of the ping log; every report reads them.  A changed log gets new layers.

def publish_staged(staged: DataFrame, path: str) -> DataFrame:
    """Writes staged pings partitioned by local date, sorted by vehicle; returns them read back."""
    out = staged.withColumn("local_date", F.to_date("last_updated_ct"))
    write_partitioned(out, path, "local_date", ["bike_id", "last_updated_utc"])
    return read_staged(out, path)


def read_staged(like: DataFrame, path: str) -> DataFrame:
    """Published staged pings, read with a known schema: a log without valid pings leaves no files to infer it from."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*tr.STAGED_COLUMNS)


def _layer(spark: SparkSession, tables: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    version = files_version(raw_pings(spark, tables))
    return spark.read.parquet(publish_once(spark, f"{name}-{version}", lambda path: write_table(build(), path)))


def stage_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Staged pings, published partitioned by local date."""
    staged = staged_pings(spark, tables)
    version = files_version(raw_pings(spark, tables))
    return read_staged(staged, publish_once(spark, f"staged_pings-{version}", lambda path: publish_staged(staged, path)))


def detect_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trip facts, published from the staged pings."""
    return _layer(spark, tables, "trips", lambda: tr.detect_trips(stage_pings(spark, tables)))


def daily_vehicle_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Daily vehicle table, published from staged pings and trips."""
    return _layer(spark, tables, "daily", lambda: tr.daily_vehicle_stats(stage_pings(spark, tables), detect_trips(spark, tables)))


def normalize_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Base layer over every raw row, published as the ``base_pings`` view."""
    return publish_view(base_pings(spark, tables), "base_pings")


def fleet_daily_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per local day of the report window: idle share and the day's trip totals."""
    return tr.fleet_report(daily_vehicle_stats(spark, tables), REPORT_START, REPORT_END)


def limit_recent_pings(spark: SparkSession, tables: str, days: int = 3) -> DataFrame:
    """Normalized pings from the last ``days`` local days before the development cut-off.

    The exact limit is on local wall-clock time; a looser bound on the raw UTC
    text (one extra day covers any zone offset) is added first because it can
    be pushed into the Parquet scan and skip row groups of older pings.
    """
    coarse = (DEV_LIMIT_AS_OF - dt.timedelta(days=days + 1)).strftime("%Y-%m-%d %H:%M:%S")
    raw = raw_pings(spark, tables).where(F.col("last_updated") >= F.lit(coarse))
    return tr.limit_recent(tr.normalize_pings(raw), "last_updated_ct", DEV_LIMIT_AS_OF, days, "day")


# ---- checks on the raw log --------------------------------------------------

def freshness(raw: DataFrame, as_of: dt.datetime, warn_s: int = FRESHNESS_WARN_S,
              error_s: int = FRESHNESS_ERROR_S) -> DataFrame:
    """Per system: newest ping instant, its age at ``as_of`` and pass/warn/error (strict limits)."""
    newest = raw.groupBy("system_id").agg(F.max(utc_instant("last_updated")).alias("newest_at"))
    as_of_ts = F.to_timestamp(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%SZ")), "yyyy-MM-dd HH:mm:ssX")
    age = (F.unix_seconds(as_of_ts) - F.unix_seconds("newest_at")).cast("bigint")
    return newest.select("system_id", "newest_at", age.alias("age_seconds")).withColumn(
        "status", F.when(F.col("newest_at").isNull() | (F.col("age_seconds") > error_s), "error")
        .when(F.col("age_seconds") > warn_s, "warn").otherwise("pass"))


def source_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Freshness grade of every feed system's raw log at the fixed check time."""
    return freshness(raw_pings(spark, tables), FRESHNESS_AS_OF)


def ping_quality_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per system: rows, NULL and zero coordinates, exact repeats, conflicting instants, late rows."""
    raw = raw_pings(spark, tables)
    reading_cols = [c for c in raw.columns if c != "ingested_at"]
    inst = utc_instant("last_updated")
    base = raw.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("null_coord_rows"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                   & ((F.col("lat") == 0) | (F.col("lon") == 0))).alias("zero_coord_rows"),
        F.count_if(F.unix_seconds("ingested_at") - F.unix_seconds(inst) > 3600).alias("late_rows"))
    readings = raw.select(*reading_cols).distinct()
    distinct_n = readings.groupBy("system_id").agg(F.count(F.lit(1)).alias("_readings"))
    per_instant = readings.groupBy("system_id", "bike_id", "last_updated").agg(F.count(F.lit(1)).alias("_k"))
    conflicts = per_instant.groupBy("system_id").agg(F.count_if(F.col("_k") >= 2).alias("conflict_instants"))
    return (base.join(distinct_n, "system_id", "left").join(conflicts, "system_id", "left")
            .select("system_id", F.col("rows").cast("bigint"), F.col("null_coord_rows").cast("bigint"),
                    F.col("zero_coord_rows").cast("bigint"),
                    (F.col("rows") - F.col("_readings")).cast("bigint").alias("repeat_rows"),
                    F.coalesce("conflict_instants", F.lit(0)).cast("bigint").alias("conflict_instants"),
                    F.col("late_rows").cast("bigint")))


def late_ping_report(spark: SparkSession, tables: str, tz: str = tr.LOCAL_TZ) -> DataFrame:
    """Per local day: rows, rows landing after the two-day refresh window closed, and the worst delay."""
    raw = raw_pings(spark, tables)
    inst = utc_instant("last_updated")
    rows = raw.select(inst.alias("_i"), "ingested_at").withColumn("local_day", local_date("_i", tz))
    cutoff = local_midnight_instant(F.date_add("local_day", 2), tz)
    return rows.groupBy("local_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("ingested_at") >= cutoff).cast("bigint").alias("late_rows"),
        F.max(F.unix_seconds("ingested_at") - F.unix_seconds("_i")).cast("bigint").alias("max_delay_seconds"))


def column_profile_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Type, rows, non-NULL and NULL counts of every raw ping column."""
    return column_profile(raw_pings(spark, tables))


def approx_daily_active_vehicles(spark: SparkSession, tables: str, tz: str = tr.LOCAL_TZ,
                                 lg_k: int = 14) -> DataFrame:
    """Distinct vehicles per (system, local day) from mergeable HLL sketches.

    A sketch of 2^14 buckets keeps the error near 1% on large days and stores
    small days exactly; the same per-day sketches serve longer rollups
    (see :func:`weekly_active_vehicles`).
    """
    sketches = vehicle_sketches(spark, tables, tz, lg_k)
    return sketches.select("system_id", "day", F.hll_sketch_estimate("sketch").cast("bigint").alias("vehicles"))


def daily_vehicle_sketches(raw: DataFrame, tz: str = tr.LOCAL_TZ, lg_k: int = 14) -> DataFrame:
    """Per (system, local day): a mergeable HLL sketch of the vehicles reporting valid positions.

    Stored once, the sketches answer distinct-vehicle questions over any set of
    days by union, without reading the ping log again.
    """
    valid = tr.drop_bad_coordinates(raw)
    day = local_date(utc_instant("last_updated"), tz)
    return valid.groupBy("system_id", day.alias("day")).agg(F.hll_sketch_agg("bike_id", lg_k).alias("sketch"))


def vehicle_sketches(spark: SparkSession, tables: str, tz: str = tr.LOCAL_TZ, lg_k: int = 14) -> DataFrame:
    """The published sketches of every (system, local day)."""
    name = f"vehicle_sketches-{tz.replace('/', '_')}-{lg_k}"
    return _layer(spark, tables, name, lambda: daily_vehicle_sketches(raw_pings(spark, tables), tz, lg_k))


def weekly_active_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct vehicles per system and week (weeks start on Monday), from unioned day sketches."""
    sketches = vehicle_sketches(spark, tables)
    week = F.date_trunc("week", F.col("day")).cast("date")
    return (sketches.groupBy("system_id", week.alias("week_start"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("vehicles"),
                 F.count(F.lit(1)).cast("bigint").alias("days")))


def vehicle_dwell_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Per vehicle, each idle spell between trips (detected movements): first and last time, length, pings, place.

    ``after_trip`` is the number of the movement the spell follows (0 before
    the first); spells are the unoccupied waits that rebalancing acts on.
    """
    return tr.dwell_sessions(tr.label_trips(stage_pings(spark, tables)))


def hourly_available_vehicles(spark: SparkSession, tables: str, tz: str = tr.LOCAL_TZ) -> DataFrame:
    """Per system, local day and hour: distinct vehicles reported free to rent (not reserved, not disabled).

    Counts come from the cleaned readings (valid coordinates, repeats removed);
    a reading with an unknown status is not counted as available.
    """
    raw = raw_pings(spark, tables)
    readings = tr.deduplicate_readings(tr.drop_bad_coordinates(tr.normalize_pings(raw, tz)))
    free = readings.where((F.col("is_reserved") == F.lit(False)) & (F.col("is_disabled") == F.lit(False)))
    systems = bike_attribute(raw, "system_id")
    # One row per vehicle and hour before the join, so long tracks weigh no more than others.
    hours = free.select("bike_id", F.to_date("last_updated_ct").alias("day"), F.hour("last_updated_ct").alias("hour")).distinct()
    return (hours.join(systems, "bike_id").groupBy("system_id", "day", "hour")
            .agg(F.count(F.lit(1)).cast("bigint").alias("available_vehicles")))


# ---- reports built on the marts ---------------------------------------------

def bike_attribute(raw: DataFrame, column: str) -> DataFrame:
    """One row per vehicle with the smallest value of ``column`` it reported."""
    return raw.groupBy("bike_id").agg(F.min(column).alias(column))


def system_daily_utilization(spark: SparkSession, tables: str) -> DataFrame:
    """Per (system, local day): vehicles seen, mean uptime, trips and distance, and the busiest day."""
    raw = raw_pings(spark, tables)
    d = daily_vehicle_stats(spark, tables).join(bike_attribute(raw, "system_id"), "bike_id")
    per_day = d.groupBy("system_id", F.col("trip_begin_day").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("vehicles"),
        F.avg("location_uptime_perc").alias("mean_uptime_perc"),
        F.sum("trip_count_total").cast("bigint").alias("trip_count"),
        F.sum("trip_distance_meter_total").alias("trip_distance_meter"))
    w = Window.partitionBy("system_id").orderBy(F.col("trip_count").desc(), F.col("day").asc())
    return per_day.withColumn("busiest", F.row_number().over(w) == 1)


def vehicle_idle_leaderboard(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` vehicles with the most unmoved staged time (gaps of at most 300 s)."""
    staged = stage_pings(spark, tables)
    idle = F.when((F.col("distance_in_meter") == 0) & (F.col("time_diff_in_seconds") <= tr.MAX_GAP_SECONDS),
                  F.col("time_diff_in_seconds"))
    per_bike = staged.groupBy("bike_id").agg(
        F.coalesce(F.sum(idle), F.lit(0)).cast("bigint").alias("idle_seconds"),
        F.count(F.lit(1)).cast("bigint").alias("pings"),
        F.count_distinct(F.to_date("last_updated_ct")).cast("bigint").alias("days_seen"))
    top = per_bike.orderBy(F.col("idle_seconds").desc(), F.col("bike_id").asc()).limit(k)
    w = Window.orderBy(F.col("idle_seconds").desc(), F.col("bike_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "bike_id", "idle_seconds", "pings", "days_seen")


def trip_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Trips by local start hour (all 24 hours), with mean duration and distance."""
    t = detect_trips(spark, tables)
    per_hour = t.groupBy(F.hour("trip_begin_ct").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration_second").alias("mean_duration_second"),
        F.avg("distance_meter").alias("mean_distance_meter"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(per_hour, "hour", "left")
            .select("hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                    "mean_duration_second", "mean_distance_meter").orderBy("hour"))


def trip_distance_histogram(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of trip distance with counts, empty bins included."""
    return histogram(detect_trips(spark, tables), "distance_meter", bins, count_name="trips").orderBy("bin")


def trip_speed_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Box-plot numbers of trip speed per vehicle type (the bike's smallest type id)."""
    raw = raw_pings(spark, tables)
    t = detect_trips(spark, tables).join(bike_attribute(raw, "vehicle_type_id"), "bike_id")
    return box_stats(t, "meters_per_second", ["vehicle_type_id"])


def trip_duration_by_system_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per system and local start hour: trips, median duration (interpolated) and mean distance.

    Compares cities' movement patterns through the day; the bike's system is
    its smallest system id in the raw log.
    """
    t = (detect_trips(spark, tables).join(bike_attribute(raw_pings(spark, tables), "system_id"), "bike_id")
         .select("system_id", F.hour("trip_begin_ct").alias("hour"), "trip_duration_second", "distance_meter"))
    # Several passes over the trips follow: the ping log is read for their systems once.
    t = write_table(t, run_folder(spark, "trips-by-hour"))
    med = exact_quantiles(t, ["system_id", "hour"], "trip_duration_second", [0.5], ["median_duration_second"])
    dist = t.groupBy("system_id", "hour").agg(F.avg("distance_meter").alias("mean_distance_meter"))
    return med.join(dist, ["system_id", "hour"]).select(
        "system_id", F.col("hour").cast("int").alias("hour"), F.col("n").alias("trips"), "median_duration_second",
        "mean_distance_meter")


def approx_trip_speed_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of trip speed per system (rank error at most n/accuracy)."""
    raw = raw_pings(spark, tables)
    t = detect_trips(spark, tables).join(bike_attribute(raw, "system_id"), "bike_id").where(
        F.col("meters_per_second").isNotNull())
    q = F.percentile_approx("meters_per_second", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("system_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("system_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def trip_origin_destination_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per system between 0.01-degree grid cells (south-west corners), for rebalancing flows.

    A trip's cells are those of its first (last stationary) and last moving
    ping; the bike's system is its smallest system id in the raw log.
    """
    trips = tr.filter_trips(tr.aggregate_trips(tr.label_trips(stage_pings(spark, tables))))
    t = trips.join(bike_attribute(raw_pings(spark, tables), "system_id"), "bike_id")
    return (t.groupBy("system_id", tr.grid_cell(F.col("begin_lat")).alias("origin_lat"),
                      tr.grid_cell(F.col("begin_lon")).alias("origin_lon"),
                      tr.grid_cell(F.col("end_lat")).alias("destination_lat"),
                      tr.grid_cell(F.col("end_lon")).alias("destination_lon"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.avg("distance_meter").alias("mean_distance_meter")))


def idle_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Idle seconds per 0.01-degree grid cell and local day: where unmoved vehicles wait.

    Idle time is a staged gap of at most 300 s with no movement, counted at the
    cell of the ping that closes the gap; ``vehicles`` counts distinct vehicles idling there.
    """
    staged = stage_pings(spark, tables)
    idle = staged.where((F.col("distance_in_meter") == 0) & (F.col("time_diff_in_seconds") <= tr.MAX_GAP_SECONDS))
    return (idle.groupBy(F.to_date("last_updated_ct").alias("day"), tr.grid_cell(F.col("lat")).alias("cell_lat"),
                         tr.grid_cell(F.col("lon")).alias("cell_lon"))
            .agg(F.sum("time_diff_in_seconds").cast("bigint").alias("idle_seconds"),
                 F.count_distinct("bike_id").cast("bigint").alias("vehicles")))


# ---- the scheduled rebuild --------------------------------------------------

def rebuild_marts(raw: DataFrame, out: str, tz: str = tr.LOCAL_TZ,
                  as_of: dt.datetime = FRESHNESS_AS_OF,
                  report_start: dt.date = REPORT_START, report_end: dt.date = REPORT_END) -> dict[str, DataFrame]:
    """Full rebuild of every layer below ``out``; returns each published layer.

    Order: freshness check, base view, staged pings (partitioned by local
    date), trips, daily table, report.  Each heavy layer is written and read
    back, so later layers start from files rather than recomputing the chain.
    Re-running on the same input rewrites identical tables.
    """
    fresh = write_table(freshness(raw, as_of), f"{out}/source_freshness")
    base = publish_view(tr.normalize_pings(raw, tz), "base_pings")
    staged = publish_staged(tr.stage_pings(base, tz).select(*tr.STAGED_COLUMNS), f"{out}/staged_pings")
    trip_table = write_table(tr.detect_trips(staged), f"{out}/trips")
    daily_table = write_table(tr.daily_vehicle_stats(staged, trip_table), f"{out}/daily_vehicle_stats")
    report = write_table(tr.fleet_report(daily_table, report_start, report_end), f"{out}/fleet_daily_report")
    return {"source_freshness": fresh, "base": base, "staged": staged, "trips": trip_table,
            "daily": daily_table, "report": report.orderBy("day")}


def rebuild_fleet_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Scheduled full rebuild of every fleet layer into a fresh folder; returns the report."""
    return rebuild_marts(raw_pings(spark, tables), run_folder(spark, "fleet_marts"))["report"]
