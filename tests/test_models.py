"""Model and statistics jobs against brute-force NumPy versions on collected rows."""

import math
import statistics
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from odoframe.functions.distributions import f_sf, t_ppf, t_two_sided_p
from odoframe.plans import listings, panel, rainfall


def test_t_distribution_against_known_values():
    # Two-sided p of t = 2.228 with 10 df is 0.05; t(0.975, 30) = 2.0423.
    assert t_two_sided_p(2.2281388519649385, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_ppf(0.975, 30) == pytest.approx(2.0422724563012373, abs=1e-9)


def _dummy_fit(pdf, y, xs, group):
    pdf = pdf.dropna(subset=[y] + xs + [group])
    levels = sorted(pdf[group].unique(), key=lambda s: s.encode("utf-8"))
    cols = [np.ones(len(pdf))] + [pdf[x].to_numpy(float) for x in xs]
    cols += [(pdf[group] == lv).to_numpy(float) for lv in levels[1:]]
    X = np.column_stack(cols)
    yy = pdf[y].to_numpy(float)
    beta, *_ = np.linalg.lstsq(X, yy, rcond=None)
    resid = yy - X @ beta
    n, p = X.shape
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    names = ["Intercept"] + xs + [f"{group}[T.{lv}]" for lv in levels[1:]]
    return dict(zip(names, zip(beta, se))), resid, n, p, pdf


@pytest.fixture(scope="module")
def panel_frame(spark, sf001):
    return panel.model_frame(panel.cleaned(spark, sf001))


@pytest.mark.parametrize("model", ["vodka", "beer"])
def test_fixed_effects_match_dummy_regression(spark, sf001, panel_frame, model):
    y, xs = panel.MODELS[model]
    expected, resid, n, p, used = _dummy_fit(panel_frame.toPandas(), y, xs, "region")
    got = {r["term"]: r for r in panel.panel_fixed_effects_fit(spark, sf001).where(F.col("model") == model).collect()}
    assert set(got) == set(expected)
    for term, (b, se) in expected.items():
        assert got[term]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-8), term
        assert got[term]["std_error"] == pytest.approx(se, rel=1e-6, abs=1e-10), term
        t = b / se
        assert got[term]["p_value"] == pytest.approx(float(t_two_sided_p(t, n - p)), rel=1e-6, abs=1e-12)
    summary = panel.panel_fit_summary(spark, sf001).where(F.col("model") == model).first()
    yy = used[y].to_numpy(float)
    r2 = 1 - resid @ resid / ((yy - yy.mean()) @ (yy - yy.mean()))
    ll = -n / 2 * (math.log(2 * math.pi) + math.log(resid @ resid / n) + 1)
    assert (summary["n"], summary["p"]) == (n, p)
    assert summary["r_squared"] == pytest.approx(r2, rel=1e-9)
    assert summary["log_likelihood"] == pytest.approx(ll, rel=1e-9)
    assert summary["bic"] == pytest.approx(-2 * ll + p * math.log(n), rel=1e-9)
    diag = panel.panel_residual_diagnostics(spark, sf001).where(F.col("model") == model).first()
    e = resid - resid.mean()
    m2, m3, m4 = (e ** 2).mean(), (e ** 3).mean(), (e ** 4).mean()
    assert diag["skew"] == pytest.approx(m3 / m2 ** 1.5, rel=1e-6)
    assert diag["kurtosis"] == pytest.approx(m4 / m2 ** 2, rel=1e-6)
    order = used.assign(_e=resid).sort_values(["year", "region", y], key=None)
    dw_e = order["_e"].to_numpy()
    assert diag["durbin_watson"] == pytest.approx(np.sum(np.diff(dw_e) ** 2) / np.sum(dw_e ** 2), rel=1e-6)


def test_projection_and_crossover_agree(spark, sf001):
    proj = panel.panel_forecast(spark, sf001).collect()
    cross = panel.panel_first_crossover(spark, sf001).first()
    leads = [r["year_0"] for r in proj if r["beer_leads"]]
    assert [r["year_0"] for r in proj] == list(range(18, 30))
    assert cross["crossover_year_0"] == (leads[0] if leads else None)


def test_rain_trends_match_polyfit(spark, sf001):
    pdf = rainfall.calendar(spark, sf001).select("SUBDIVISION", "YEAR", "ANNUAL").toPandas()
    got = {r["SUBDIVISION"]: r for r in rainfall.rain_annual_trend_ols(spark, sf001).collect()}
    for sub, g in pdf.groupby("SUBDIVISION"):
        x, y = g["YEAR"].to_numpy(float), g["ANNUAL"].to_numpy(float)
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        n = len(x)
        se = math.sqrt(resid @ resid / (n - 2) / ((x - x.mean()) @ (x - x.mean())))
        r = got[sub]
        assert r["n"] == n
        assert r["slope"] == pytest.approx(slope, rel=1e-7)
        assert r["intercept"] == pytest.approx(intercept, rel=1e-7)
        assert r["slope_se"] == pytest.approx(se, rel=1e-7)
        tq = float(t_ppf(0.975, n - 2))
        assert r["slope_ci_high"] == pytest.approx(slope + tq * se, rel=1e-7)


def test_ecdf_normal_uses_exact_normal_quantiles(spark, sf001):
    rows = listings.listing_price_ecdf_normal(spark, sf001).where(F.col("series") == "price").orderBy("position")
    rows = rows.collect()
    prices = sorted(listings.cleaned(spark, sf001).select("price").toPandas()["price"].astype(float))
    n = len(prices)
    mean, sd = statistics.fmean(prices), statistics.stdev(prices)
    assert [r["value"] for r in rows] == prices
    for r in rows[:: max(1, n // 50)]:
        z = statistics.NormalDist().inv_cdf(r["position"] / (n + 1))
        assert r["ecdf"] == pytest.approx(r["position"] / n)
        assert r["normal_value"] == pytest.approx(mean + sd * z, rel=1e-9, abs=1e-6)


def test_auto_histograms_match_numpy(spark, sf001):
    pdf = listings.cleaned(spark, sf001).toPandas()
    got = listings.listing_histograms(spark, sf001).toPandas()
    for col in ["price", "mileage", "tax", "mpg", "engineSize"]:
        v = pdf[col].dropna().to_numpy(float)
        # Smaller of the Sturges and Freedman-Diaconis widths (the latter ignored when the IQR is 0).
        r = v.max() - v.min()
        sturges = r / (np.log2(len(v)) + 1)
        q75, q25 = np.percentile(v, [75, 25])
        fd = 2 * (q75 - q25) * len(v) ** (-1 / 3)
        width = min(fd, sturges) if fd > 0 else sturges
        bins = max(int(np.ceil(r / width)), 1) if r > 0 else 1
        counts, edges = np.histogram(v, bins=np.linspace(v.min(), v.max(), bins + 1))
        g = got[got.column_name == col].sort_values("bin")
        assert len(g) == len(counts), col
        assert list(g["rows"]) == list(counts), col
        assert np.allclose(g["lower"], edges[:-1]) and np.allclose(g["upper"], edges[1:])


def test_kernel_density_matches_direct_sum(spark, sf001):
    prices = listings.cleaned(spark, sf001).toPandas()["price"].to_numpy(float)
    n = len(prices)
    h = prices.std(ddof=1) * n ** (-0.2)
    got = listings.listing_price_density(spark, sf001).orderBy("k").toPandas()
    xs = np.linspace(prices.min(), prices.max(), 200)
    dens = np.exp(-0.5 * ((xs[:, None] - prices[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose(got["x"], xs) and np.allclose(got["density"], dens, rtol=1e-9)


def test_bootstrap_intervals_track_exact_bootstrap(spark, sf001):
    rows = panel.panel_yearly_mean_ci(spark, sf001).collect()
    long = panel.panel_long(spark, sf001).toPandas().dropna(subset=["value"])
    rng = np.random.default_rng(7)
    for r in rows:
        v = long[(long.type == r["type"]) & (long.year == r["year"])]["value"].to_numpy(float)
        se = v.std(ddof=1) / math.sqrt(len(v))
        assert r["n"] == len(v) and r["mean"] == pytest.approx(v.mean())
        assert r["ci_low"] <= r["mean"] <= r["ci_high"]
        # Brute force: many exact n-draw resamples; Poisson weights and 1000 replicates add Monte-Carlo noise.
        means = v[rng.integers(0, len(v), size=(20000, len(v)))].mean(axis=1)
        lo, hi = np.percentile(means, [2.5, 97.5])
        assert abs(r["ci_low"] - lo) <= 0.4 * se
        assert abs(r["ci_high"] - hi) <= 0.4 * se


def test_t_tail_probabilities_of_large_samples():
    t = np.linspace(-12, 12, 1000)
    normal = np.array([math.erfc(abs(x) / math.sqrt(2)) for x in t])
    first_order = (np.abs(t) ** 3 + np.abs(t)) / 2 * np.exp(-t * t / 2) / math.sqrt(2 * math.pi)
    start = time.perf_counter()
    far = t_two_sided_p(t, np.full(1000, 1e9))
    assert time.perf_counter() - start < 1
    np.testing.assert_allclose(far, normal + first_order / 1e9, rtol=1e-9)
    np.testing.assert_allclose(t_two_sided_p(t, 1e6), normal + first_order / 1e6, atol=1e-10)
    np.testing.assert_allclose(t_two_sided_p(t, 5999.999), t_two_sided_p(t, 6000.001), rtol=1e-5)  # on both sides of the change of method
    assert t_ppf(0.975, 1e9) == pytest.approx(1.959963987, abs=1e-8)
    assert f_sf(3.0, 2, 1e9) == pytest.approx(math.exp(-3), rel=1e-7)


def test_f_tail_probabilities_of_large_samples():
    # With equal degrees of freedom, F and 1/F have the same distribution; for many, log F is nearly normal.
    for n in (7e3, 1e7, 1e9, 1e11):
        assert f_sf(1.0, n, n) == pytest.approx(0.5, abs=1e-9)
        for z in (-3, 0.5, 2):
            assert f_sf(math.exp(z * math.sqrt(4 / n)), n, n) == pytest.approx(1 - statistics.NormalDist().cdf(z), rel=1e-3)
    assert f_sf(1.0, 1e9, 1e11) == pytest.approx(0.5, abs=1e-4)
    assert f_sf(1.05, 5999, 5999) == pytest.approx(f_sf(1.05, 6001, 6001), rel=2e-3)  # on both sides of the change of method


def test_bootstrap_difference_near_normal_approximation(spark, sf001):
    r = panel.panel_bootstrap_difference(spark, sf001).first()
    s = panel.scaled(panel.cleaned(spark, sf001)).where("year = 2016").toPandas()
    v, b = s["vodka"].dropna().to_numpy(float), s["beer"].dropna().to_numpy(float)
    d = v.mean() - b.mean()
    se = math.sqrt(v.var(ddof=0) / len(v) + b.var(ddof=0) / len(b))
    assert r["observed_difference"] == pytest.approx(d)
    assert abs(r["pct_vodka_ahead"] - 100 * statistics.NormalDist().cdf(d / se)) <= 1.5


def test_region_forecast_is_consistent_with_the_mean_forecast(spark, sf001):
    rows = panel.panel_region_forecast(spark, sf001).toPandas()
    frame = panel.model_frame(panel.cleaned(spark, sf001)).toPandas()
    base = frame[(frame.year_0 == 18) & frame.region.notna()].groupby("region")[["vodka", "beer"]].mean()
    proj = panel.panel_projection(spark, sf001).toPandas().set_index("year_0")
    bv = proj.loc[19, "vodka_prediction"] - proj.loc[18, "vodka_prediction"]
    for region, g in rows.groupby("region"):
        g = g.set_index("year_0")
        assert list(g.index) == list(range(18, 30))
        if not np.isnan(base.loc[region, "vodka"]):
            assert g.loc[18, "vodka_prediction"] == pytest.approx(base.loc[region, "vodka"])
            # Same squared-time slope as the regional-mean projection.
            assert g.loc[19, "vodka_prediction"] - g.loc[18, "vodka_prediction"] == pytest.approx(bv)
        known = g["beer_prediction"].notna() & g["vodka_prediction"].notna()
        assert (g.loc[known, "beer_leads"] == (g.loc[known, "beer_prediction"] > g.loc[known, "vodka_prediction"])).all()
        assert g.loc[~known, "beer_leads"].isna().all()  # unknown when a region has no 2016 value


def test_omnibus_statistic_behaves_like_chi_square(spark):
    from odoframe.operators.regression import moment_diagnostics

    rng = np.random.default_rng(11)
    normal = rng.normal(size=2000)
    skewed = rng.exponential(size=2000)
    df = spark.createDataFrame([("normal", float(v)) for v in normal] + [("skewed", float(v)) for v in skewed],
                               "g string, e double")
    got = {r["g"]: r for r in moment_diagnostics(df, "e", ["g"]).collect()}
    assert got["normal"]["omnibus"] < 13.8 and got["normal"]["omnibus_p_value"] > 0.001
    assert got["skewed"]["omnibus"] > 100 and got["skewed"]["omnibus_p_value"] < 1e-10
    c = skewed - skewed.mean()
    assert got["skewed"]["skew"] == pytest.approx((c ** 3).mean() / (c ** 2).mean() ** 1.5, rel=1e-9)
    assert got["skewed"]["kurtosis"] == pytest.approx((c ** 4).mean() / (c ** 2).mean() ** 2, rel=1e-9)


def test_residual_omnibus_rows(spark, sf001):
    from odoframe.plans import diagnostics

    rows = diagnostics.residual_omnibus_test(spark, sf001).collect()
    sources = {r["source"] for r in rows}
    assert sources == {"region_panel", "rain_calendar"}
    assert {r["model"] for r in rows if r["source"] == "region_panel"} == {"vodka", "beer"}
    for r in rows:
        assert r["omnibus"] is None or (r["omnibus"] >= 0 and 0 <= r["omnibus_p_value"] <= 1)


def test_trend_band_matches_textbook_formula(spark, sf0001):
    got = rainfall.rain_annual_trend_band(spark, sf0001).toPandas()
    assert len(got) == rainfall.calendar(spark, sf0001).where("YEAR is not null and ANNUAL is not null").count()
    for _, g in got.groupby("SUBDIVISION"):
        x, y = g["YEAR"].to_numpy(float), g["ANNUAL"].to_numpy(float)
        if len(x) < 3:
            continue
        slope, level = np.polyfit(x - x.mean(), y, 1)
        fitted = level + slope * (x - x.mean())
        s = math.sqrt(((y - fitted) ** 2).sum() / (len(x) - 2))
        half = t_ppf(0.975, len(x) - 2) * s * np.sqrt(1 / len(x) + (x - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
        assert np.allclose(g["fitted"], fitted) and np.allclose(g["band_low"], fitted - half) and np.allclose(g["band_high"], fitted + half)


def test_brandy_lines_and_product_histograms(spark, sf0001):
    wide = panel.cleaned(spark, sf0001).toPandas()
    for r in panel.panel_brandy_vs_wines(spark, sf0001).collect():
        both = wide[["brandy", r["type"]]].dropna().astype(float)
        slope, intercept = np.polyfit(both["brandy"], both[r["type"]], 1)
        assert (r["n"], r["slope"], r["intercept"]) == (len(both), pytest.approx(slope), pytest.approx(intercept))
        assert r["r_squared"] == pytest.approx(both.corr().iloc[0, 1] ** 2)
    for r in panel.panel_brandy_trends(spark, sf0001).collect():
        both = wide[["brandy", r["regressor"]]].dropna().astype(float)
        slope, intercept = np.polyfit(both[r["regressor"]], both["brandy"], 1)
        assert (r["n"], r["slope"], r["intercept"]) == (len(both), pytest.approx(slope), pytest.approx(intercept))
    bins, raw = panel.panel_histograms(spark, sf0001).toPandas(), panel.raw_panel(spark, sf0001).toPandas()
    for product, g in bins.groupby("type"):
        g, v = g.sort_values("bin"), raw[product].dropna().to_numpy(float)
        edges = np.linspace(v.min(), v.max(), 11)
        assert np.allclose(g["lower"], edges[:-1]) and np.allclose(g["upper"], edges[1:])
        assert list(g["rows"]) == list(np.histogram(np.minimum(v + 1e-9, v.max()), bins=edges)[0])
    assert set(bins["type"]) == set(panel.PRODUCTS)
    regions = panel.panel_regions(spark, sf0001).toPandas()["region"]
    assert regions.is_unique and set(regions) == set(panel.raw_panel(spark, sf0001).toPandas()["region"])


def test_mileage_interval_surrounds_the_mean(spark, sf0001):
    cars = listings.kept(spark, sf0001).toPandas().groupby(["model", "year"])["mileage"]
    rows = listings.model_year_mileage_ci(spark, sf0001).collect()
    assert len(rows) == len(cars)
    for r in rows:
        v = cars.get_group((r["model"], r["year"])).to_numpy(float)
        assert r["mean"] == pytest.approx(v.mean()) and r["ci_low"] <= r["mean"] <= r["ci_high"]
        if len(v) >= 30:
            assert r["ci_high"] - r["ci_low"] == pytest.approx(2 * 1.96 * v.std(ddof=1) / math.sqrt(len(v)), rel=0.2)
