"""Hand-built vehicle tracks that pin down each staging and trip rule (all pings are made up for the test)."""

import datetime as dt

import pytest

from odoframe.functions.time import utc_instant, utc_text_to_local
from odoframe.operators import trajectory as tr

T0 = dt.datetime(2022, 11, 1, 15, 0, 0)  # 10:00 local (UTC-5)
STEP_LAT = 0.001  # about 111 m north


def ping(bike, seconds, lat, lon=-88.0, when=T0, reserved=False, plan="p", vtype="scooter"):
    ts = (when + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")
    return (bike, "sys", vtype, lat, lon, reserved, False, plan, ts, dt.datetime(2022, 11, 20))


def by_time(df):
    return [r.asDict() for r in df.orderBy("bike_id", "last_updated_utc", "lat").collect()]


def test_staging_reads_the_log_once(spark, sf0001):
    staged = tr.stage_pings(tr.normalize_pings(spark.read.parquet(f"{sf0001}/pings.parquet")))
    assert staged.collect()
    final = staged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("FileScan parquet") == 1


def test_only_texts_of_the_usual_form_are_instants(spark):
    times = spark.createDataFrame([("2022-11-06 06:30:00",), (None,)], "t string").select(utc_instant("t").cast("long"), utc_text_to_local("t", tr.LOCAL_TZ))
    assert [tuple(r) for r in times.collect()] == [(1667716200, dt.datetime(2022, 11, 6, 1, 30)), (None, None)]
    with pytest.raises(Exception, match="2022-11-06T06:30:00"):  # made up: the form of another feed
        spark.createDataFrame([("2022-11-06T06:30:00",)], "t string").select(utc_instant("t")).collect()
