"""Vehicle tracks: normalising raw pings, staging clean tracks, trips and daily tables.

Scale design
------------
A track window (``lag``/``lead`` over a vehicle's pings) is computed per
*(vehicle, local day)* chunk instead of per vehicle.  Each chunk is joined with
a small context row holding the last ping of the vehicle's previous non-empty
day and the first ping of its next one, so boundary rows see the same
neighbours as in one long window.  A vehicle with an extreme track therefore
never lands in a single task: a chunk is bounded by the polling cadence
(one reading per minute), whatever the size of the log.

The trip numbering is a running count of start pings per vehicle; it is
computed inside the same chunks plus a per-chunk offset taken from a running
sum over the (small) per-day start counts, so no rank + self-join + running
maximum over the whole track is needed.

Ordering is by the UTC instant, then by the remaining reading columns (NULLs
first), so conflicting readings at one instant get a stable order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoframe.functions.geo import distance_m
from odoframe.functions.numeric import safe_ratio
from odoframe.functions.time import day_label, utc_instant, utc_text_to_local

LOCAL_TZ = "America/Chicago"
# Limits that make a step implausible: longer than 5 minutes, or faster than 200 km/h.
MAX_GAP_SECONDS = 300
MAX_SPEED_MPS = 200000.0 / 3600.0
# Pings a vehicle sends in a day when it reports every 60 s.
EXPECTED_DAILY_PINGS = 1440
# A detected movement is a trip only when strictly longer than both limits.
MIN_TRIP_METERS = 50
MIN_TRIP_SECONDS = 70

READING_COLUMNS = [
    "bike_id", "vehicle_type_id", "lon", "lat", "is_reserved", "is_disabled",
    "pricing_plan_id", "last_updated_utc",
]
BASE_COLUMNS = READING_COLUMNS + ["last_updated_ct"]
# Sort order of a vehicle's pings after the instant; NULLs sort first.
ORDER_TAIL = ["lat", "lon", "is_reserved", "is_disabled", "vehicle_type_id", "pricing_plan_id"]
STAGED_COLUMNS = [
    "year_int", "month_int", "day_int", "last_updated_ct", "last_updated_utc", "bike_id",
    "vehicle_type_id", "lat", "lon", "is_reserved", "is_disabled", "pricing_plan_id",
    "bike_geo_loc", "time_diff_in_seconds", "distance_in_meter", "is_start_movement",
    "is_end_movement", "is_new_day_ct", "is_new_month_ct",
]
TRIP_COLUMNS = [
    "bike_id", "bike_trip_rank", "trip_begin_ct", "trip_end_ct", "trip_duration_second",
    "distance_meter", "meters_per_second",
]


def normalize_pings(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Base layer: typed coordinates, the UTC instant and the local wall-clock time.

    One row per raw row; repeats and bad coordinates stay.  ``last_updated`` is
    UTC text; ``last_updated_ct`` is its wall clock in ``tz`` (both fall-back
    hours map onto the same local 01:xx, which is why ordering uses the instant).
    """
    return raw.select(
        "bike_id",
        "vehicle_type_id",
        F.col("lon").cast("decimal(38,9)").alias("lon"),
        F.col("lat").cast("decimal(38,9)").alias("lat"),
        "is_reserved",
        "is_disabled",
        "pricing_plan_id",
        utc_instant("last_updated").alias("last_updated_utc"),
        utc_text_to_local("last_updated", tz).alias("last_updated_ct"),
    )


def limit_recent(df: DataFrame, ts: str, as_of: dt.datetime, n: int = 3, unit: str = "day",
                 enabled: bool = True) -> DataFrame:
    """Development scan limit: keep rows with ``ts >= as_of - n units``.

    A no-op when disabled or when the unit is not day, month, quarter or year.
    """
    if not enabled or unit not in ("day", "month", "quarter", "year"):
        return df
    lit_ts = F.lit(as_of).cast(df.schema[ts].dataType.simpleString())
    if unit == "day":
        lower = F.timestamp_add("DAY", F.lit(-n), lit_ts)
    elif unit == "month":
        lower = F.timestamp_add("MONTH", F.lit(-n), lit_ts)
    elif unit == "quarter":
        lower = F.timestamp_add("QUARTER", F.lit(-n), lit_ts)
    else:
        lower = F.timestamp_add("YEAR", F.lit(-n), lit_ts)
    return df.where(F.col(ts) >= lower)


def drop_bad_coordinates(df: DataFrame) -> DataFrame:
    """Drops a ping when either coordinate is NULL or 0."""
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                    & (F.col("lat") != 0) & (F.col("lon") != 0))


def deduplicate_readings(df: DataFrame) -> DataFrame:
    """One row per distinct reading; conflicting readings at one instant all survive.

    ``distinct`` combines map-side before its shuffle, so even a reading copied
    into a third of all rows is collapsed before it moves.
    """
    return df.select(*BASE_COLUMNS).distinct()


def _reading() -> Column:
    """The ordering tuple of a ping, plus the values neighbours need."""
    return F.struct(
        F.col("last_updated_utc").alias("utc"),
        *[F.col(c).alias(c) for c in ORDER_TAIL],
        F.col("last_updated_ct").alias("ct"),
    )


def _place(ping: Column | None = None) -> Column:
    """What steps need of a ping (of the row itself, or of a reading): few narrow fields, as windows hold them for every row."""
    at = (lambda c: ping[c]) if ping is not None else F.col
    utc, ct = ("last_updated_utc", "last_updated_ct") if ping is None else ("utc", "ct")
    return F.struct(at(utc).alias("utc"), at(ct).alias("ct"), at("lon").cast("double").alias("lon"), at("lat").cast("double").alias("lat"))


def _suppressed_step(gap: Column, step: Column) -> Column:
    """Step metres with implausible steps set to 0; NULL stays NULL."""
    return (F.when(gap.isNull() | step.isNull(), F.lit(None).cast("double"))
            .when(gap > MAX_GAP_SECONDS, F.lit(0.0))
            .when(F.try_divide(step, F.when(gap != 0, gap)) > MAX_SPEED_MPS, F.lit(0.0))
            .otherwise(step))


def _step(a: Column, b: Column) -> tuple[Column, Column]:
    """(seconds, metres) from reading a to reading b."""
    gap = F.unix_seconds(b["utc"]) - F.unix_seconds(a["utc"])
    metres = distance_m(a["lon"].cast("double"), a["lat"].cast("double"),
                        b["lon"].cast("double"), b["lat"].cast("double"))
    return gap, metres


def stage_pings(base: DataFrame, tz: str = LOCAL_TZ, context: DataFrame | None = None,
                cleaned: bool = False) -> DataFrame:
    """Clean tracks with step measures, movement flags and calendar fields.

    ``base`` is the output of :func:`normalize_pings`.  Drops bad coordinates
    and repeated readings, then per vehicle in time order adds the seconds and
    great-circle metres since the previous ping (implausible steps set to 0),
    start/end-of-movement flags and new-day/new-month flags.

    ``context`` optionally supplies extra base rows that serve only as
    neighbours (used by incremental upkeep); they are not returned.  With
    ``cleaned=True`` the rows are taken as already filtered and de-duplicated.
    """
    def prepare(df: DataFrame) -> DataFrame:
        df = df.select(*BASE_COLUMNS) if cleaned else deduplicate_readings(drop_bad_coordinates(df))
        return df.withColumn("_day", F.to_date("last_updated_ct"))

    # Dealt once by vehicle and day: both the ends of days and the windows start from there, and the log is read once.
    rows = prepare(base).repartition("bike_id", "_day")
    neighbours = rows
    if context is not None:
        # First/last readings per day ignore repeats, so no de-duplication of the union is needed.
        neighbours = rows.unionByName(prepare(context))

    # First and last reading of every (vehicle, day), then each day's neighbours.  The join is on an
    # aggregated vehicle id: its filter of nulls would go down to the log otherwise, and the log be read twice.
    ends = neighbours.groupBy("bike_id", "_day").agg(
        F.max("bike_id").alias("_bike"), F.min(_reading()).alias("_first"), F.max(_reading()).alias("_last"))
    by_day = Window.partitionBy("bike_id").orderBy("_day")
    ends = ends.select(
        "_bike", "_day",
        F.lag("_last").over(by_day).alias("_prev_last"),
        F.lead("_first").over(by_day).alias("_next_first"),
    ).select(F.col("_bike").alias("bike_id"), "_day", _place(F.col("_prev_last")).alias("_prev_last"), _place(F.col("_next_first")).alias("_next_first"))

    w = Window.partitionBy("bike_id", "_day").orderBy("last_updated_utc", *ORDER_TAIL)
    cur = _place()
    staged = (
        rows.join(ends, ["bike_id", "_day"], "left")
        .withColumn("_cur", cur)
        .withColumn("_prev", F.coalesce(F.lag(cur).over(w), F.col("_prev_last")))
    )
    gap, metres = _step(F.col("_prev"), F.col("_cur"))
    staged = staged.withColumn("_gap", gap).withColumn("_metres", _suppressed_step(gap, metres))
    # Only a day's last reading has to measure its next step itself.
    into_next_day = _suppressed_step(*_step(F.col("_cur"), F.col("_next_first")))
    staged = staged.withColumn("_next_metres", F.coalesce(F.lead("_metres").over(w), into_next_day))
    dist, next_dist = F.col("_metres"), F.col("_next_metres")
    prev_ct = F.col("_prev")["ct"]
    staged = staged.select(
        F.year("last_updated_ct").alias("year_int"),
        F.month("last_updated_ct").alias("month_int"),
        F.dayofmonth("last_updated_ct").alias("day_int"),
        "last_updated_ct", "last_updated_utc", "bike_id", "vehicle_type_id", "lat", "lon",
        "is_reserved", "is_disabled", "pricing_plan_id",
        F.struct(F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat")).alias("bike_geo_loc"),
        F.col("_gap").cast("bigint").alias("time_diff_in_seconds"),
        dist.alias("distance_in_meter"),
        F.coalesce((dist == 0) & (next_dist > 0), F.lit(False)).alias("is_start_movement"),
        F.coalesce((dist > 0) & (next_dist == 0), F.lit(False)).alias("is_end_movement"),
        F.coalesce(F.dayofmonth("last_updated_ct") != F.dayofmonth(prev_ct), F.lit(False)).alias("is_new_day_ct"),
        F.coalesce(F.month("last_updated_ct") != F.month(prev_ct), F.lit(False)).alias("is_new_month_ct"),
    )
    return staged


def label_trips(staged: DataFrame) -> DataFrame:
    """Adds ``_trip``: the running count of start pings per vehicle.

    A start ping takes its own number; a moving ping (positive step or an end
    flag) takes the latest start's; any other ping gets NULL, as do pings before
    the first start.  A trip therefore begins at its last stationary ping.
    """
    day = F.to_date("last_updated_ct")
    rows = staged.withColumn("_day", day)
    starts = rows.groupBy("bike_id", "_day").agg(F.count_if("is_start_movement").alias("_n"))
    before = Window.partitionBy("bike_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select("bike_id", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    w = (Window.partitionBy("bike_id", "_day").orderBy("last_updated_utc", *ORDER_TAIL)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.col("_offset") + F.count_if("is_start_movement").over(w)
    return (rows.join(offsets, ["bike_id", "_day"], "left")
            .withColumn("_starts", running)
            .withColumn("_trip", _trip_number()))


def _trip_number() -> Column:
    """``_starts`` for a ping that belongs to a trip."""
    moving = F.col("is_start_movement") | (F.col("distance_in_meter") > 0) | F.col("is_end_movement")
    return F.when(F.coalesce(moving, F.lit(False)) & (F.col("_starts") > 0), F.col("_starts"))


def track_ends(labelled: DataFrame) -> DataFrame:
    """What later pings of each vehicle need of its track so far: its last ping, or its open trip up to there.

    ``tail`` has these pings in order, with their step metres and start flags, and
    ``starts`` counts the starts before them.  A trip is open while the last ping
    moved; the tail is as long as that trip, whatever the length of the track.
    """
    ping = F.struct(_reading().alias("at"), F.col("distance_in_meter").alias("metres"), F.col("is_start_movement").alias("start"))
    last = labelled.groupBy("bike_id").agg(F.max(F.struct(_reading().alias("at"), "_trip", "_starts")).alias("_last"))
    tail = labelled.join(last, "bike_id").where(_reading().eqNullSafe(F.col("_last.at")) | (F.col("_trip") == F.col("_last._trip")))
    return tail.groupBy("bike_id").agg(
        (F.first("_last._starts") - F.count_if("is_start_movement")).alias("starts"), F.sort_array(F.collect_list(ping)).alias("tail"))


def continue_tracks(ends: DataFrame, pings: DataFrame) -> DataFrame:
    """Labels pings that are all later than their vehicle's track, from the track's end alone.

    ``ends`` is the output of :func:`track_ends`, ``pings`` are cleaned base rows.
    Returns the columns of :func:`label_trips` that trips are made of, for the new
    pings and for those of the tail (``_held``), whose flags may have changed.
    """
    at = ["last_updated_utc", *ORDER_TAIL, "last_updated_ct"]
    held = ends.select("bike_id", "starts", F.explode("tail").alias("t")).select(
        "bike_id", "starts", F.col("t.at.utc").alias("last_updated_utc"), *(F.col(f"t.at.{c}").alias(c) for c in ORDER_TAIL),
        F.col("t.at.ct").alias("last_updated_ct"), F.col("t.metres").alias("_metres"), F.lit(True).alias("_held"), F.col("t.start").alias("_counted"))
    new = pings.join(ends.select("bike_id", "starts"), "bike_id").select(
        "bike_id", "starts", *at, F.lit(None).cast("double").alias("_metres"), F.lit(False).alias("_held"), F.lit(False).alias("_counted"))
    w = Window.partitionBy("bike_id").orderBy("last_updated_utc", *ORDER_TAIL)
    step = _suppressed_step(*_step(F.col("_prev"), F.col("_cur")))
    dist, following = F.col("distance_in_meter"), F.lead("distance_in_meter").over(w)
    return (
        held.unionByName(new).withColumn("_cur", _reading()).withColumn("_prev", F.lag("_cur").over(w))
        .withColumn("distance_in_meter", F.when(F.col("_held"), F.col("_metres")).otherwise(step))
        .withColumn("is_start_movement", F.coalesce((dist == 0) & (following > 0), F.lit(False)))
        .withColumn("is_end_movement", F.coalesce((dist > 0) & (following == 0), F.lit(False)))
        .withColumn("_starts", F.col("starts") + F.count_if("is_start_movement").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_trip", _trip_number())
        .select("bike_id", *at, "distance_in_meter", "is_start_movement", "is_end_movement", "_starts", "_trip", "_held", "_counted")
    )


def dwell_sessions(labelled: DataFrame) -> DataFrame:
    """Idle spells: per vehicle, each run of pings outside any trip without a gap over ``MAX_GAP_SECONDS``.

    Pings after trip k ends and before trip k + 1 starts share the running
    start count k and carry no trip label; k is 0 before the first trip.  A
    rented vehicle leaves the feed and may come back elsewhere, so a longer gap
    among these pings ends a spell and starts the next.  Reports the spell's first and last local time, its length in
    seconds, its pings and the position of its first ping.
    """
    reading = F.struct(F.col("last_updated_utc").alias("utc"), *[F.col(c) for c in ORDER_TAIL],
                       F.col("last_updated_ct").alias("ct"))
    track = Window.partitionBy("bike_id", "_starts").orderBy("last_updated_utc", *ORDER_TAIL)
    at = F.unix_seconds("last_updated_utc")
    after_gap = F.coalesce((at - F.lag(at).over(track) > MAX_GAP_SECONDS).cast("int"), F.lit(0))
    spells = (labelled.where(F.col("_trip").isNull()).withColumn("_after_gap", after_gap)
              .withColumn("_spell", F.sum("_after_gap").over(track.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("bike_id", F.col("_starts").cast("bigint").alias("after_trip"), "_spell")
              .agg(F.min(reading).alias("_a"), F.max(reading).alias("_b"), F.count(F.lit(1)).alias("pings")))
    return spells.select(
        "bike_id", "after_trip",
        F.col("_a")["ct"].alias("dwell_begin_ct"), F.col("_b")["ct"].alias("dwell_end_ct"),
        (F.unix_seconds(F.col("_b")["utc"]) - F.unix_seconds(F.col("_a")["utc"])).cast("bigint").alias("dwell_seconds"),
        F.col("pings").cast("bigint").alias("pings"),
        F.col("_a")["lat"].alias("lat"), F.col("_a")["lon"].alias("lon"))


def aggregate_trips(labelled: DataFrame) -> DataFrame:
    """One row per (vehicle, trip number): begin, end, seconds, metres, speed and the coordinates of the first and last ping.

    Metres are summed as decimals, so a trip has the same length however its pings are dealt to tasks and batches.
    """
    reading = F.struct(F.col("last_updated_utc").alias("utc"), *[F.col(c) for c in ORDER_TAIL],
                       F.col("last_updated_ct").alias("ct"))
    trips = (labelled.where(F.col("_trip").isNotNull())
             .groupBy("bike_id", F.col("_trip").cast("bigint").alias("bike_trip_rank"))
             .agg(F.min(reading).alias("_a"), F.max(reading).alias("_b"),
                  F.sum(F.col("distance_in_meter").cast("decimal(18,9)")).cast("double").alias("distance_meter")))
    duration = (F.unix_seconds(F.col("_b")["utc"]) - F.unix_seconds(F.col("_a")["utc"])).cast("bigint")
    return trips.select(
        "bike_id", "bike_trip_rank",
        F.col("_a")["ct"].alias("trip_begin_ct"),
        F.col("_b")["ct"].alias("trip_end_ct"),
        duration.alias("trip_duration_second"),
        F.coalesce(F.col("distance_meter"), F.lit(0.0)).alias("distance_meter"),
        F.col("_a.lat").alias("begin_lat"), F.col("_a.lon").alias("begin_lon"),
        F.col("_b.lat").alias("end_lat"), F.col("_b.lon").alias("end_lon"),
    ).withColumn("meters_per_second", safe_ratio(F.col("distance_meter"), F.col("trip_duration_second").cast("double")))


def grid_cell(coord: Column, cell_degrees: str = "0.01") -> Column:
    """South-west corner of the grid cell holding a decimal coordinate (exact decimal arithmetic)."""
    size = F.lit(cell_degrees).cast("decimal(10,6)")
    return (F.floor(coord / size) * size).cast("double")


def filter_trips(trips: DataFrame, min_m: float = MIN_TRIP_METERS, min_s: float = MIN_TRIP_SECONDS) -> DataFrame:
    """Keeps trips strictly above both limits; numbers are not renumbered."""
    return trips.where((F.col("distance_meter") > min_m) & (F.col("trip_duration_second") > min_s))


def detect_trips(staged: DataFrame) -> DataFrame:
    """The trip fact table from staged pings."""
    return filter_trips(aggregate_trips(label_trips(staged))).select(*TRIP_COLUMNS)


def daily_presence(staged: DataFrame, expected: int = EXPECTED_DAILY_PINGS) -> DataFrame:
    """Per (local day, vehicle): pings, uptime %, summed gaps and summed metres.

    ``move_duration_second_total`` sums every gap, moving or not.
    """
    return staged.groupBy(F.to_date("last_updated_ct").alias("trip_begin_day"), "bike_id").agg(
        F.count("bike_id").alias("location_update_count"),
        F.coalesce(F.sum("time_diff_in_seconds"), F.lit(0)).cast("bigint").alias("move_duration_second_total"),
        F.coalesce(F.sum("distance_in_meter"), F.lit(0.0)).alias("move_distance_meter_total"),
    ).withColumn("location_uptime_perc", F.col("location_update_count") / F.lit(float(expected)) * 100.0)


def daily_trip_totals(trips: DataFrame) -> DataFrame:
    """Trips per (start day, vehicle); a trip across midnight counts on its start day."""
    return trips.groupBy(F.to_date("trip_begin_ct").alias("trip_begin_day"), "bike_id").agg(
        F.count("bike_id").alias("trip_count_total"),
        F.sum("trip_duration_second").alias("trip_duration_second_total"),
        F.sum("distance_meter").alias("trip_distance_meter_total"),
    )


def daily_vehicle_stats(staged: DataFrame, trips: DataFrame, expected: int = EXPECTED_DAILY_PINGS) -> DataFrame:
    """The daily table: presence left-joined with that day's trip totals, gaps as 0.

    Both sides are aggregated before the join, so the join sees one row per
    (day, vehicle) on each side.
    """
    joined = daily_presence(staged, expected).join(daily_trip_totals(trips), ["trip_begin_day", "bike_id"], "left")
    cnt = F.coalesce(F.col("trip_count_total"), F.lit(0)).cast("bigint")
    secs = F.coalesce(F.col("trip_duration_second_total"), F.lit(0)).cast("bigint")
    metres = F.coalesce(F.col("trip_distance_meter_total"), F.lit(0.0))
    return joined.select(
        "trip_begin_day", "bike_id", "location_update_count", "location_uptime_perc",
        "move_duration_second_total", "move_distance_meter_total",
        cnt.alias("trip_count_total"), secs.alias("trip_duration_second_total"),
        metres.alias("trip_distance_meter_total"),
        safe_ratio(metres, cnt.cast("double"), 0.0).alias("trip_average_distance_meter_per_trip"),
        safe_ratio(metres, secs.cast("double"), 0.0).alias("trip_average_speed_meter_per_second"),
    )


def fleet_report(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per local day in [start, end): idle share and the day's trip totals.

    Groups on the date (not the label) so days of different months never merge.
    """
    return (daily.where((F.col("trip_begin_day") >= F.lit(start)) & (F.col("trip_begin_day") < F.lit(end)))
            .groupBy(F.col("trip_begin_day").alias("day"))
            .agg((F.lit(100.0) - F.avg("location_uptime_perc")).alias("active_time_perc"),
                 F.sum("trip_count_total").cast("bigint").alias("trip_count"),
                 F.sum("trip_duration_second_total").cast("bigint").alias("trip_duration_second"),
                 F.sum("trip_distance_meter_total").alias("trip_distance_meter"))
            .select("day", day_label("day").alias("day_label"), "active_time_perc", "trip_count",
                    "trip_duration_second", "trip_distance_meter")
            .orderBy("day"))
