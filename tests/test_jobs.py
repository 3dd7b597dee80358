"""Whole jobs: repeated runs change nothing, and plans keep row-level work distributed."""

import datetime as dt
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from odoframe.operators import trajectory as tr
from odoframe.operators.refresh import refresh_staged
from odoframe.plans import fleet, listings, panel, rainfall
from odoframe.sources.tables import files_version, publish_once, read_if_present, scratch_folder


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def snapshot(spark, layers):
    return {k: [tuple(r) for r in v.collect()] for k, v in layers.items() if k != "base"}


def test_rebuild_twice_leaves_tables_unchanged(spark, sf0001):
    out = tempfile.mkdtemp(prefix="marts-")
    raw = fleet.raw_pings(spark, sf0001)
    first = snapshot(spark, fleet.rebuild_marts(raw, out))
    second = snapshot(spark, fleet.rebuild_marts(raw, out))
    for name in first:
        assert sorted(map(repr, first[name])) == sorted(map(repr, second[name])), name


def test_refresh_rerun_changes_nothing_and_keeps_other_dates(spark, sf0001):
    out = tempfile.mkdtemp(prefix="refresh-") + "/staged"
    base = fleet.base_pings(spark, sf0001)
    fleet.publish_staged(tr.stage_pings(base).select(*tr.STAGED_COLUMNS), out)
    full = spark.read.parquet(out).select(*tr.STAGED_COLUMNS)
    before = [tuple(r) for r in full.collect()]
    refresh_staged(base, out, dt.date(2022, 11, 10))
    once = [tuple(r) for r in spark.read.parquet(out).select(*tr.STAGED_COLUMNS).collect()]
    refresh_staged(base, out, dt.date(2022, 11, 10))
    twice = [tuple(r) for r in spark.read.parquet(out).select(*tr.STAGED_COLUMNS).collect()]
    # With the same input, refreshing two dates equals the full build, and a rerun is a no-op.
    assert sorted(map(repr, before)) == sorted(map(repr, once)) == sorted(map(repr, twice))


def test_seasonal_trend_publishes_the_same_tables_for_rows_in_any_order(spark, sf0001):
    cal = rainfall.calendar(spark, sf0001)
    published = []
    for rows, partitions in ((cal, "8"), (cal.orderBy(F.rand(3)).repartition(5), "3")):
        out = tempfile.mkdtemp(prefix="rain-")
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            rainfall.seasonal_trend_job(rows, out)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
        published.append({t: spark.read.parquet(f"{out}/{t}") for t in ("monthly_series", "season_long", "month_profile", "annual_trend")})
    for table in ("monthly_series", "season_long", "month_profile"):
        one, other = (sorted(map(repr, tables[table].collect())) for tables in published)
        assert one == other, table
    one, other = (tables["annual_trend"].orderBy("SUBDIVISION").toPandas() for tables in published)
    pd.testing.assert_frame_equal(one, other, rtol=1e-9)  # least squares add up in the order of the rows


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    lambda s, d: fleet.staged_pings(s, d),
    lambda s, d: tr.detect_trips(fleet.staged_pings(s, d)),
    lambda s, d: listings.describe_listings(s, d),
    lambda s, d: listings.listing_price_ecdf_normal(s, d),
    lambda s, d: panel.panel_box_stats(s, d),
    lambda s, d: rainfall.rain_month_profile(s, d),
    lambda s, d: rainfall.rain_correlations(s, d),
])
def test_plans_stay_distributed(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan  # no row-at-a-time Python UDF
    assert not re.search(r"Exchange SinglePartition", plan)


def test_layers_are_published_once_for_each_state_of_the_files(spark):
    folder = tempfile.mkdtemp(prefix="layers-")
    written = []
    for changed, layers in ((True, 1), (False, 1), (True, 2)):
        if changed:
            spark.range(3).write.mode("overwrite").parquet(f"{folder}/log")
        name = f"test-{files_version(spark.read.parquet(f'{folder}/log'))}"
        path = publish_once(spark, name, lambda path: written.append(path))
        assert path == written[-1] and len(written) == layers


def test_scratch_folder_is_deleted(spark):
    folder = tempfile.mkdtemp(prefix="scratch-")
    with scratch_folder(spark, folder) as path:
        spark.range(3).write.parquet(path)
        assert read_if_present(spark, path).count() == 3
    assert read_if_present(spark, path) is None


def test_a_refresh_leaves_an_unreadable_table_untouched(spark, tmp_path, sf0001):
    part = tmp_path / "part-0.parquet"
    part.write_text("deliberately not a Parquet file, made up for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        refresh_staged(fleet.base_pings(spark, sf0001), str(tmp_path), dt.date(2022, 11, 10))
    assert [f.name for f in tmp_path.iterdir()] == [part.name] and part.read_text().startswith("deliberately")


def test_trips_by_hour_read_the_log_once(spark, sf0001):
    files = fleet.trip_duration_by_system_hour(spark, sf0001).inputFiles()
    assert files and not any("pings.parquet" in f for f in files)


def test_trips_between_cells_label_pings_once(spark, sf0001):
    plan = fleet.trip_origin_destination_cells(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bWindow \[", plan)) == 2  # starts so far, within a day and before it
