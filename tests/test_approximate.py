"""Approximate and statistical queries against brute-force versions on collected rows."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from odoframe.plans import fleet, listings, panel, rainfall
from tests.compare import duck


def test_active_vehicles_within_tolerance(spark, sf001):
    got = {(r["system_id"], r["day"]): r["vehicles"] for r in fleet.approx_daily_active_vehicles(spark, sf001).collect()}
    _, exact = duck(sf001, """
        SELECT system_id, CAST(timezone('America/Chicago', CAST(last_updated || '+00' AS TIMESTAMPTZ)) AS DATE) AS day,
               count(DISTINCT bike_id)
        FROM pings WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for system, day, n in exact:
        v = got[(system, day)]
        assert v == n if n < 100 else abs(v - n) <= 0.05 * n


def _rank_ok(values, p, got):
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    target = math.ceil(p * n)
    lo = np.searchsorted(values, got, side="left") + 1
    hi = np.searchsorted(values, got, side="right")
    assert lo <= hi, "value not in the data"
    assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n or lo <= target <= hi


def test_trip_speed_quantiles_rank_error(spark, sf001):
    trips = fleet.detect_trips(spark, sf001).join(fleet.bike_attribute(fleet.raw_pings(spark, sf001), "system_id"), "bike_id")
    speeds = {}
    for r in trips.where(F.col("meters_per_second").isNotNull()).collect():
        speeds.setdefault(r["system_id"], []).append(r["meters_per_second"])
    rows = fleet.approx_trip_speed_quantiles(spark, sf001).collect()
    assert {r["system_id"] for r in rows} == set(speeds)
    for r in rows:
        assert r["n"] == len(speeds[r["system_id"]])
        for p, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            _rank_ok(speeds[r["system_id"]], p, r[c])


def test_price_deciles_rank_error_and_monotone(spark, sf001):
    pdf = listings.cleaned(spark, sf001).select("model", "price").toPandas()
    rows = listings.approx_price_quantiles_by_model(spark, sf001).orderBy("model", "decile").collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    for model, rs in by_model.items():
        prices = pdf[pdf.model == model]["price"].to_numpy()
        assert [r["decile"] for r in rs] == list(range(1, 10))
        assert all(r["n"] == len(prices) for r in rs)
        assert [r["price"] for r in rs] == sorted(r["price"] for r in rs)
        for r in rs:
            _rank_ok(prices, r["decile"] / 10, r["price"])


def test_panel_ecdf_uses_population_sd(spark, sf001):
    rows = panel.panel_ecdf_normal(spark, sf001).where(F.col("series") == "log_brandy").orderBy("position").collect()
    c = panel.cleaned(spark, sf001).toPandas()
    v = np.sort(np.log(c["brandy"].dropna()[c["brandy"].dropna() > 0].to_numpy(float)))
    n = len(v)
    assert [r["value"] for r in rows] == pytest.approx(list(v))
    for r in rows[:: max(1, n // 40)]:
        z = statistics.NormalDist().inv_cdf(r["position"] / (n + 1))
        assert r["normal_value"] == pytest.approx(v.mean() + v.std(ddof=0) * z, rel=1e-9, abs=1e-9)
        assert r["ecdf"] == pytest.approx(r["position"] / n)


def test_rain_ecdf_per_subdivision(spark, sf001):
    rows = rainfall.rain_ecdf_normal(spark, sf001).where(F.col("series") == "OND^1.5").collect()
    cal = rainfall.calendar(spark, sf001).select("SUBDIVISION", "OND").toPandas()
    for sub, g in cal.groupby("SUBDIVISION"):
        v = np.sort(g["OND"].dropna().to_numpy(float) ** 1.5)
        got = sorted((r for r in rows if r["SUBDIVISION"] == sub), key=lambda r: r["position"])
        n = len(v)
        assert [r["value"] for r in got] == pytest.approx(list(v))
        r = got[n // 2]
        z = statistics.NormalDist().inv_cdf(r["position"] / (n + 1))
        assert r["ecdf"] == pytest.approx(r["position"] / (n + 1))
        assert r["normal_value"] == pytest.approx(v.mean() + v.std(ddof=1) * z, rel=1e-9)


def test_polynomial_residuals_match_polyfit(spark, sf001):
    got = panel.panel_polynomial_residuals(spark, sf001).toPandas()
    s = panel.scaled(panel.cleaned(spark, sf001)).toPandas()
    for t in ("beer", "vodka"):
        d = s.dropna(subset=[t])
        for order in (1, 2):
            coefs = np.polyfit(d["year"].to_numpy(float), d[t].to_numpy(float), order)
            g = got[(got.type == t) & (got.order == order)]
            assert len(g) == len(d)
            assert np.allclose(g["fitted"].to_numpy(), np.polyval(coefs, g["year"].to_numpy(float)), rtol=1e-8)
            assert np.allclose(g["residual"], g["value"] - g["fitted"])


def test_price_trend_lines(spark, sf001):
    k = listings.kept(spark, sf001).select("price", "mileage").toPandas()
    got = {r["regressor"]: r for r in listings.price_mileage_trend(spark, sf001).collect()}
    for name, x in (("mileage", k["mileage"].to_numpy(float)), ("ln_mileage", np.log(k["mileage"].to_numpy(float)))):
        y = k["price"].to_numpy(float)
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        n = len(x)
        s = math.sqrt(resid @ resid / (n - 2))
        r = got[name]
        assert r["n"] == n
        assert r["slope"] == pytest.approx(slope, rel=1e-8)
        assert r["r_squared"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel=1e-8)
        assert r["slope_std_error"] == pytest.approx(s / math.sqrt((x - x.mean()) @ (x - x.mean())), rel=1e-8)
        assert r["band_at_mean"] == pytest.approx(1.960 * s / math.sqrt(n), rel=2e-3)


def test_rain_trend_diagnostics(spark, sf001):
    cal = rainfall.calendar(spark, sf001).select("SUBDIVISION", "YEAR", "ANNUAL").toPandas()
    got = {r["SUBDIVISION"]: r for r in rainfall.rain_trend_diagnostics(spark, sf001).collect()}
    for sub, g in cal.groupby("SUBDIVISION"):
        g = g.sort_values(["YEAR", "ANNUAL"])
        x, y = g["YEAR"].to_numpy(float), g["ANNUAL"].to_numpy(float)
        slope, intercept = np.polyfit(x, y, 1)
        e = y - (intercept + slope * x)
        c = e - e.mean()
        m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
        r = got[sub]
        assert r["skew"] == pytest.approx(m3 / m2 ** 1.5, rel=1e-6, abs=1e-9)
        assert r["kurtosis"] == pytest.approx(m4 / m2 ** 2, rel=1e-6)
        jb = len(e) / 6 * ((m3 / m2 ** 1.5) ** 2 + (m4 / m2 ** 2 - 3) ** 2 / 4)
        assert r["jarque_bera"] == pytest.approx(jb, rel=1e-6)
        assert r["durbin_watson"] == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e ** 2), rel=1e-6)


def test_rain_histograms_follow_the_width_rule(spark, sf001):
    got = rainfall.rain_histograms(spark, sf001).toPandas()
    cal = rainfall.calendar(spark, sf001).toPandas()
    series = {"monthly": cal[rainfall.MONTHS].to_numpy(float).ravel()}
    series.update({t: cal[t].to_numpy(float) for t in rainfall.TOTALS})
    for name, v in series.items():
        v = v[~np.isnan(v)]
        r = v.max() - v.min()
        q75, q25 = np.percentile(v, [75, 25])
        fd = 2 * (q75 - q25) * len(v) ** (-1 / 3)
        sturges = r / (np.log2(len(v)) + 1)
        width = min(fd, sturges) if fd > 0 else sturges
        bins = max(int(np.ceil(r / width)), 1)
        counts, _ = np.histogram(v, bins=np.linspace(v.min(), v.max(), bins + 1))
        g = got[got.series == name].sort_values("bin")
        assert list(g["rows"]) == list(counts), name


def test_weekly_active_vehicles_from_sketches(spark, sf001):
    got = {(r["system_id"], r["week_start"]): r for r in fleet.weekly_active_vehicles(spark, sf001).collect()}
    _, exact = duck(sf001, """
        WITH v AS (SELECT system_id, bike_id,
                          CAST(timezone('America/Chicago', CAST(last_updated || '+00' AS TIMESTAMPTZ)) AS DATE) AS day
                   FROM pings WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0)
        SELECT system_id, CAST(date_trunc('week', day) AS DATE), count(DISTINCT bike_id), count(DISTINCT day)
        FROM v GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for system, week, n, days in exact:
        r = got[(system, week)]
        assert r["days"] == days
        assert r["vehicles"] == n if n < 100 else abs(r["vehicles"] - n) <= 0.05 * n
