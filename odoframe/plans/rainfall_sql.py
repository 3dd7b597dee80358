"""SQL statements of the rainfall jobs' results (DuckDB dialect, views named after the tables), used by the tests."""

from odoframe.plans.shared_sql import auto_histogram_sql, ecdf_normal_sql

_M = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
_T = ["ANNUAL", "JF", "MAM", "JJAS", "OND"]

RAIN_MONTHLY_SERIES_SQL = " UNION ALL ".join(
    f"SELECT SUBDIVISION, YEAR, '{m.title()}' AS MONTH, {m} AS VALUE, make_date(YEAR, {i + 1}, 1) AS YEAR_MONTH "
    f"FROM rain_calendar" for i, m in enumerate(_M))

RAIN_SEASON_LONG_SQL = " UNION ALL ".join(
    f"SELECT SUBDIVISION, YEAR, '{t}' AS METRICS, {t} AS VALUE FROM rain_calendar" for t in _T)

RAIN_SAMPLED_YEARS_PROFILE_SQL = f"""
SELECT YEAR, month(YEAR_MONTH) AS month, count(*) AS n, avg(VALUE) AS mean_value
FROM ({RAIN_MONTHLY_SERIES_SQL})
WHERE YEAR >= 1901 AND YEAR < 2017 AND (YEAR - 1901) % 20 = 0 AND VALUE IS NOT NULL
GROUP BY 1, 2
"""

_TM = {"ANNUAL": _M, "JF": ["JAN", "FEB"], "MAM": ["MAR", "APR", "MAY"], "JJAS": ["JUN", "JUL", "AUG", "SEP"],
       "OND": ["OCT", "NOV", "DEC"]}
RAIN_SEASON_CONSISTENCY_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT SUBDIVISION, YEAR, '{t}' AS metric, {t} AS stored, ({' + '.join(ms)}) AS month_sum, "
    f"round_even({t} - ({' + '.join(ms)}), 1) AS diff FROM rain_calendar" for t, ms in _TM.items()
) + ") WHERE diff IS NULL OR diff <> 0"


def _describe(col):
    return (f"SELECT '{col}' AS column_name, count({col}) AS count, avg({col}) AS mean, "
            f"CASE WHEN count({col}) >= 2 THEN stddev_samp({col}) END AS std, CAST(min({col}) AS DOUBLE) AS min, "
            f"quantile_cont({col}, 0.25) AS q25, quantile_cont({col}, 0.5) AS q50, "
            f"quantile_cont({col}, 0.75) AS q75, CAST(max({col}) AS DOUBLE) AS max FROM rain_calendar")


RAIN_SUMMARY_SQL = " UNION ALL ".join(_describe(c) for c in ["YEAR"] + _M + _T)

_COLS = ["YEAR"] + _M + _T
RAIN_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r FROM rain_calendar"
    for a in _COLS for b in _COLS)

# Residual checks of each subdivision's least-squares line of ANNUAL on YEAR.
RAIN_TREND_DIAGNOSTICS_SQL = """
WITH f AS (SELECT SUBDIVISION, regr_slope(ANNUAL, YEAR) AS b, regr_intercept(ANNUAL, YEAR) AS a,
                  regr_count(ANNUAL, YEAR) AS n, var_pop(CASE WHEN ANNUAL IS NOT NULL THEN YEAR END) AS vx
           FROM rain_calendar GROUP BY 1),
r AS (SELECT c.SUBDIVISION, c.YEAR, c.ANNUAL,
             CASE WHEN f.n >= 3 AND f.vx > 0 THEN c.ANNUAL - (f.a + f.b * c.YEAR) END AS e
      FROM rain_calendar c JOIN f USING (SUBDIVISION) WHERE c.YEAR IS NOT NULL AND c.ANNUAL IS NOT NULL),
m AS (SELECT SUBDIVISION, avg(e) AS me FROM r GROUP BY 1),
mm AS (SELECT r.SUBDIVISION, count(*) AS n, avg(pow(e - me, 2)) AS m2, avg(pow(e - me, 3)) AS m3,
              avg(pow(e - me, 4)) AS m4, sum(e * e) AS ss
       FROM r JOIN m USING (SUBDIVISION) GROUP BY 1),
d AS (SELECT SUBDIVISION, sum(pow(e - pe, 2)) AS num
      FROM (SELECT SUBDIVISION, e, lag(e) OVER (PARTITION BY SUBDIVISION ORDER BY YEAR, ANNUAL) AS pe FROM r)
      GROUP BY 1),
k AS (SELECT mm.*, d.num,
             CASE WHEN n >= 3 AND m2 > 0 THEN m3 / pow(m2, 1.5) END AS skew,
             CASE WHEN n >= 3 AND m2 > 0 THEN m4 / pow(m2, 2) END AS kurtosis
      FROM mm JOIN d USING (SUBDIVISION))
SELECT SUBDIVISION, n, skew, kurtosis,
       n / 6.0 * (pow(skew, 2) + pow(kurtosis - 3, 2) / 4) AS jarque_bera,
       exp(-(n / 6.0 * (pow(skew, 2) + pow(kurtosis - 3, 2) / 4)) / 2) AS jb_p_value,
       CASE WHEN ss > 0 THEN num / ss END AS durbin_watson
FROM k
"""

RAIN_HISTOGRAMS_SQL = auto_histogram_sql(
    " UNION ALL ".join([f"SELECT 'monthly' AS series, {m} AS v FROM rain_calendar" for m in _M]
                       + [f"SELECT '{t}' AS series, {t} AS v FROM rain_calendar" for t in _T]))

RAIN_ECDF_NORMAL_SQL = ecdf_normal_sql(
    " UNION ALL ".join([
        "SELECT SUBDIVISION, 'ANNUAL^0.5' AS series, CASE WHEN ANNUAL >= 0 THEN sqrt(ANNUAL) END AS v FROM rain_calendar",
        "SELECT SUBDIVISION, 'JF^0.5', CASE WHEN JF >= 0 THEN sqrt(JF) END FROM rain_calendar",
        "SELECT SUBDIVISION, 'ln MAM', CASE WHEN MAM > 0 THEN ln(MAM) END FROM rain_calendar",
        "SELECT SUBDIVISION, 'JJAS^0.75', CASE WHEN JJAS >= 0 THEN pow(JJAS, 0.75) END FROM rain_calendar",
        "SELECT SUBDIVISION, 'OND^1.5', pow(OND, 1.5) FROM rain_calendar"]),
    ["SUBDIVISION", "series"], 1, "n+1")
