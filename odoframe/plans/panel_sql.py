"""SQL statements of the panel jobs' results (DuckDB dialect, views named after the tables), used by the tests."""

from odoframe.plans.shared_sql import ecdf_normal_sql, quadratic_fit_sql

_P = ["wine", "beer", "vodka", "champagne", "brandy"]

_FIRST_RULES = """
SELECT year, region, wine, beer, vodka, champagne,
       CASE WHEN region = 'Republic of Ostreva' AND brandy IS NULL THEN 0.8 ELSE brandy END AS brandy
FROM region_panel
WHERE NOT coalesce(region = 'Koltrava Republic', false)
  AND NOT coalesce(region IN ('Mirensk', 'Republic of Tavrel') AND year < 2014, false)
  AND NOT coalesce(region = 'Republic of Ostreva' AND (year < 2001 OR year > 2007), false)
"""

# Cleaned panel: fixed removals, brandy imputation, wrong-years removal.
CLEAN_PANEL_SQL = f"""
SELECT * FROM ({_FIRST_RULES})
WHERE NOT coalesce(region = 'Zaltarsky Krai' AND year BETWEEN 2004 AND 2006, false)
"""
_CLEAN = f"({CLEAN_PANEL_SQL})"

PANEL_COVERAGE_SQL = ("SELECT region, count(*) AS rows, " + ", ".join(f"count({p}) AS {p}_n" for p in _P)
                      + ", min(year) AS first_year, max(year) AS last_year FROM region_panel GROUP BY region")

PANEL_MISSINGNESS_SQL = ("SELECT region, " + ", ".join(f"{p} IS NULL AS {p}_missing" for p in _P)
                         + ", count(*) AS rows, min(year) AS first_year, max(year) AS last_year "
                         "FROM region_panel GROUP BY ALL")

PANEL_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_non_null, "
    f"count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS distinct_with_null "
    f"FROM region_panel" for c in ["year", "region"] + _P)


def _describe(col):
    return (f"SELECT '{col}' AS column_name, count({col}) AS count, avg({col}) AS mean, "
            f"CASE WHEN count({col}) >= 2 THEN stddev_samp({col}) END AS std, CAST(min({col}) AS DOUBLE) AS min, "
            f"quantile_cont({col}, 0.25) AS q25, quantile_cont({col}, 0.5) AS q50, "
            f"quantile_cont({col}, 0.75) AS q75, CAST(max({col}) AS DOUBLE) AS max FROM region_panel")


PANEL_SUMMARY_SQL = " UNION ALL ".join(_describe(c) for c in ["year"] + _P)

PANEL_LONG_SQL = " UNION ALL ".join(f"SELECT year, region, '{p}' AS type, {p} AS value FROM {_CLEAN}" for p in _P)

_FACTORS = {"wine": 0.116, "beer": 0.05, "vodka": 0.4, "champagne": 0.12, "brandy": 0.475}
PANEL_SCALED_LONG_SQL = " UNION ALL ".join(
    f"SELECT year, region, '{p}' AS type, {p} * {_FACTORS[p]} AS value FROM {_CLEAN}" for p in _P)

PANEL_BOX_STATS_SQL = f"""
WITH v AS (SELECT type, value AS x FROM ({PANEL_LONG_SQL}) WHERE value IS NOT NULL),
q AS (SELECT type, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q)
SELECT f.type, f.n, f.q1, f.median, f.q3, f.low_fence, f.high_fence,
       min(x) FILTER (WHERE x >= low_fence AND x <= high_fence) AS low_whisker,
       max(x) FILTER (WHERE x >= low_fence AND x <= high_fence) AS high_whisker,
       count(*) FILTER (WHERE x < low_fence OR x > high_fence) AS outliers
FROM f JOIN v USING (type) GROUP BY f.type, f.n, f.q1, f.median, f.q3, f.low_fence, f.high_fence
"""

_K = {"wine": 5, "beer": 4, "vodka": 1, "champagne": 4, "brandy": 1}
PANEL_OUTLIER_CONTEXT_SQL = f"""
WITH t AS ({_FIRST_RULES}),
l AS ({" UNION ALL ".join(f"SELECT year, region, '{p}' AS type, {p} AS value FROM t" for p in _P)}),
r AS (SELECT type, region, year, value,
             row_number() OVER (PARTITION BY type ORDER BY value DESC, year, region) AS rk
      FROM l WHERE value IS NOT NULL AND region IS NOT NULL),
s AS (SELECT * FROM r WHERE {" OR ".join(f"(type = '{p}' AND rk <= {k})" for p, k in _K.items())})
SELECT s.type, CAST(s.rk AS INTEGER) AS suspect_rank, s.region, s.year AS suspect_year, s.value AS suspect_value,
       l.year, l.value
FROM s JOIN l ON l.type = s.type AND l.region = s.region
"""

_COLS = ["year"] + _P
PANEL_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r FROM {_CLEAN}"
    for a in _COLS for b in _COLS)

PANEL_VODKA_VS_REST_SQL = f"""
WITH d AS (SELECT vodka AS x, wine + beer + champagne + brandy AS y FROM {_CLEAN}),
s AS (SELECT regr_count(y, x) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM d)
SELECT n, CASE WHEN n >= 3 AND sxx > 0 THEN slope END AS slope, CASE WHEN n >= 3 AND sxx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN 1 - (syy - slope * sxy) / syy END AS r_squared,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt((syy - slope * sxy) / (n - 2) / sxx) END AS slope_std_error
FROM s
"""

_SCALED = f"(SELECT year, region, beer * 0.05 AS beer, vodka * 0.4 AS vodka FROM {_CLEAN})"
PANEL_POLYNOMIAL_RESIDUALS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS type, 1 AS "order", year, region, {t} AS value, a + b * year AS fitted,
               {t} - (a + b * year) AS residual
        FROM {_SCALED} s, (SELECT regr_intercept({t}, year) AS a, regr_slope({t}, year) AS b FROM {_SCALED}) f
        WHERE {t} IS NOT NULL
        UNION ALL
        SELECT '{t}', 2, year, region, {t}, b0 + b1 * year + b2 * year * year,
               {t} - (b0 + b1 * year + b2 * year * year)
        FROM {_SCALED} s, ({quadratic_fit_sql(f"SELECT * FROM {_SCALED}", "year", t)}) f
        WHERE {t} IS NOT NULL""" for t in ("beer", "vodka"))

PANEL_ECDF_NORMAL_SQL = ecdf_normal_sql(
    " UNION ALL ".join([f"SELECT '{p}' AS series, {p} AS v FROM {_CLEAN}" for p in _P]
                       + [f"SELECT 'sqrt_wine', CASE WHEN wine >= 0 THEN sqrt(wine) END FROM {_CLEAN}",
                          f"SELECT 'log_champagne', CASE WHEN champagne > 0 THEN ln(champagne) END FROM {_CLEAN}",
                          f"SELECT 'log_brandy', CASE WHEN brandy > 0 THEN ln(brandy) END FROM {_CLEAN}"]),
    ["series"], 0, "n")
