"""Ranking, quantile, histogram, correlation and cleaning operators on small built inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from odoframe.operators.cleaning import exclude_rows, impute_where, row_total
from odoframe.operators.correlation import correlation_matrix
from odoframe.operators.distributions import assign_tier, histogram, quantile_edges
from odoframe.operators.ranking import ecdf_positions, exact_quantiles, rank_ascending
from odoframe.plans import fleet
from odoframe.sources import tables


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 37), (None, 500)]:
        vals = np.round(rng.normal(10, 3, n), 1)  # rounding makes ties
        rows += [(g, float(v)) for v in vals]
    rows += [("c", None), ("d", None)]
    return spark.createDataFrame(rows, "g string, v double"), rows


@pytest.mark.parametrize("accuracy", [10, 50, 10_000])
def test_exact_quantiles_match_numpy(spark, groups, accuracy):
    df, rows = groups
    probs = [0, 0.1, 0.25, 0.5, 0.75, 0.9, 1]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()}
    assert set(got) == {"a", "b", "c", None}
    for g in got:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q_{i}"] == pytest.approx(np.percentile(vals, p * 100), abs=1e-9)


def test_histogram_leaves_the_rows_of_a_group_in_place(spark, groups):
    plan = histogram(groups[0], "v", keys=["g"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan  # the other join is of bins with their counts


def test_shuffles_grow_with_the_table(spark, sf0001, monkeypatch):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(setting, None)
    monkeypatch.setattr(tables, "SHUFFLE_BYTES", 1000)
    try:
        fleet.raw_pings(spark, sf0001)
        assert int(spark.conf.get(setting)) > 8
        assert spark.range(100).groupBy("id").count().count() == 100
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def test_scans_are_split_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SCANNED_BYTES", 2000, raising=False)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting, None)
    spark.conf.unset(setting)
    spark.range(20_000).repartition(40).write.parquet(f"{tmp_path}/numbers.parquet")
    try:
        tables.size_shuffles(spark, str(tmp_path), "numbers")
        assert tables.read_table(spark, str(tmp_path), "numbers").rdd.getNumPartitions() >= 40
        spark.conf.set(setting, "1m")
        tables.size_shuffles(spark, str(tmp_path), "numbers")
        assert spark.conf.get(setting) == "1m"
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def test_quantiles_of_many_rows_by_coarse_sketches(spark):
    rows = spark.range(200_000, numPartitions=7).select((F.xxhash64("id") % 90_000).alias("v"), (F.col("id") % 10 == 0).alias("g"))
    probs = [0.0, 0.001, 0.3, 0.31, 0.5, 0.999]
    values = rows.toPandas()
    for row in exact_quantiles(rows, ["g"], "v", probs, accuracy=100).collect():
        assert list(row)[2:] == pytest.approx(np.quantile(values.v[values.g == row.g], probs), abs=1e-6)


def test_correlations_merge_tasks_and_skip_missing_values(spark):
    rng = np.random.default_rng(4)
    values = pd.DataFrame({"a": rng.normal(1e6, 1, 3000), "b": rng.normal(0, 1, 3000), "k": 0.1})
    values["b"] += values.a - 1e6
    values.loc[::3, "a"] = None
    values.loc[1::7, "b"] = None
    df = spark.createDataFrame(values).withColumn("empty", F.lit(None).cast("double")).repartition(9)
    got = {(r.x, r.y): (r.n, r.r) for r in correlation_matrix(df, ["a", "b", "k", "empty"]).collect()}
    both = values.dropna()
    assert len(got) == 16 and got["a", "b"] == got["b", "a"] == (len(both), pytest.approx(both.a.corr(both.b), abs=1e-9))
    assert got["k", "k"] == (3000, None) and got["a", "k"][1] is None and got["a", "empty"] == (0, None) and got["a", "a"][1] == 1.0


def test_ecdf_positions_give_ties_successive_positions(spark, groups):
    df, rows = groups
    got = ecdf_positions(df, ["g"], "v", buckets=8).where(F.col("g") == "c").orderBy("position").collect()
    vals = sorted(v for k, v in rows if k == "c" and v is not None)
    assert [r["position"] for r in got] == list(range(1, len(vals) + 1))
    assert [r["value"] for r in got] == vals


def test_rank_ties_share_lowest_and_null_stays_null(spark):
    df = spark.createDataFrame([("x", 1, 0.5), ("y", 1, 0.5), ("z", 1, 0.9), ("w", 1, None)], "m string, t int, r double")
    got = {r["m"]: r["rank"] for r in rank_ascending(df, ["t"], "r").collect()}
    assert got == {"x": 1, "y": 1, "z": 3, "w": None}


def test_histogram_constant_column_and_last_bin(spark):
    const = spark.createDataFrame([(5.0,)] * 4, "v double")
    rows = histogram(const, "v", 10).orderBy("bin").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["rows"]) for r in rows][:2] == [(0, 5.0, 5.0, 4), (1, 5.0, 5.0, 0)]
    df = spark.createDataFrame([(0.0,), (1.0,), (9.99,), (10.0,)], "v double")
    rows = histogram(df, "v", 10).orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 2]
    assert rows[-1]["upper"] == 10.0


def test_tiers_are_right_closed_and_equal_edges_fail(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 17)], "mileage double")
    edges = quantile_edges(df, "mileage", 8)
    tiers = df.select("mileage", assign_tier(F.col("mileage"), edges).alias("t")).orderBy("mileage").collect()
    assert tiers[0]["t"] == 0 and tiers[-1]["t"] == 7
    assert all(edges[r["t"]] <= r["mileage"] <= edges[r["t"] + 1] for r in tiers)
    flat = spark.createDataFrame([(1.0,)] * 10 + [(2.0,)], "mileage double")
    with pytest.raises(ValueError):
        quantile_edges(flat, "mileage", 8)


def test_correlation_pairwise_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, None, 3.0), (None, 8.0, 3.0)],
                               "a double, b double, c double")
    got = {(r["x"], r["y"]): (r["n"], r["r"]) for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] == (2, pytest.approx(1.0)) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")] == (3, None) and got[("c", "c")] == (4, None)
    assert got[("a", "a")] == (3, 1.0)


def test_cleaning_rules_keep_null_keys(spark):
    df = spark.createDataFrame([("r1", 2000, None), (None, 2000, None), ("r2", 1999, None)],
                               "region string, year int, brandy double")
    out = exclude_rows(df, [F.col("region") == "r2"])
    out = impute_where(out, "brandy", 0.8, F.col("region") == "r1")
    got = sorted((r["region"] or "", r["brandy"]) for r in out.collect())
    assert got == [("", None), ("r1", 0.8)]
    tot = spark.createDataFrame([(1.0, 2.0), (1.0, None)], "a double, b double").select(row_total(["a", "b"]).alias("t"))
    assert [r["t"] for r in tot.collect()] == [3.0, None]


def test_normal_quantile_expression(spark):
    import statistics

    ps = [1e-10, 0.001, 0.02425, 0.3, 0.5, 0.7, 0.975, 0.999999]
    from odoframe.functions.distributions import norm_ppf

    df = spark.createDataFrame([(p,) for p in ps], "p double").select("p", norm_ppf(F.col("p")).alias("z"))
    for r in df.collect():
        assert r["z"] == pytest.approx(statistics.NormalDist().inv_cdf(r["p"]), rel=1e-12, abs=1e-12)
    assert math.isclose(statistics.NormalDist().inv_cdf(0.975), 1.959963984540054)


def test_positions_of_a_repeated_value_do_not_depend_on_the_pieces(spark, monkeypatch):
    from odoframe.operators import ranking

    monkeypatch.setattr(ranking, "POSITIONS_PER_PIECE", 4)
    df = spark.createDataFrame([("a", 2.0)] * 11 + [("a", 1.0), ("a", 3.0), ("b", None), (None, 5.0), (None, 5.0)], "g string, v double")
    got = sorted((r.g or "", r.position, r.value, r.n) for r in ranking.ecdf_positions(df, ["g"], "v").collect())
    expected = [("", 1, 5.0, 2), ("", 2, 5.0, 2), ("a", 1, 1.0, 13)] + [("a", k, 2.0, 13) for k in range(2, 13)] + [("a", 13, 3.0, 13)]
    assert got == expected
