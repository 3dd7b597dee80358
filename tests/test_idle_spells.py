"""Idle spells on hand-built tracks."""

from pyspark.sql import functions as F

from odoframe.operators import trajectory as tr


def test_a_rental_gap_ends_a_spell(spark):
    # pings every minute at one place, an absence of 20 minutes, then pings at another place
    seconds = [(t, 41.0) for t in range(0, 301, 60)] + [(t, 42.0) for t in range(1500, 1681, 60)] + [(1980, 42.0)]
    track = spark.createDataFrame(seconds, "t long, lat double").withColumns({
        "bike_id": F.lit("b"), "lon": F.lit(-87.0), "_starts": F.lit(0).cast("long"), "_trip": F.lit(None).cast("long"),
        "last_updated_utc": F.timestamp_seconds("t"), "last_updated_ct": F.timestamp_seconds("t")})
    for name in set(tr.ORDER_TAIL) - set(track.columns):
        track = track.withColumn(name, F.lit("x"))
    spells = sorted((r.lat, r.dwell_seconds, r.pings) for r in tr.dwell_sessions(track).collect())
    assert spells == [(41.0, 300, 6), (42.0, 480, 5)]
