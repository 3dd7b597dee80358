"""SQL statements of the listing jobs' results (DuckDB dialect, views named after the tables), used by the tests."""

from odoframe.plans.shared_sql import auto_histogram_sql, ecdf_normal_sql, quadratic_fit_sql

_TRIM = r"regexp_replace(model, '^\s+|\s+$', '', 'g')"

# Cleaned listings: trimmed model names, false fuel-economy reading blanked.
CLEAN_LISTINGS_SQL = f"""
SELECT {_TRIM} AS model, year, price, transmission, mileage, fuelType, tax,
       CASE WHEN {_TRIM} = 'Volta e' THEN NULL ELSE mpg END AS mpg, engineSize
FROM car_listings
"""

_CLEAN = f"({CLEAN_LISTINGS_SQL})"


def _describe(col, i):
    return (f"SELECT '{col}' AS column_name, {i} AS o, count({col}) AS count, avg({col}) AS mean, "
            f"CASE WHEN count({col}) >= 2 THEN stddev_samp({col}) END AS std, CAST(min({col}) AS DOUBLE) AS min, "
            f"quantile_cont({col}, 0.25) AS q25, quantile_cont({col}, 0.5) AS q50, "
            f"quantile_cont({col}, 0.75) AS q75, CAST(max({col}) AS DOUBLE) AS max FROM {_CLEAN}")


LISTING_SUMMARY_SQL = ("SELECT column_name, count, mean, std, min, q25, q50, q75, max FROM ("
                       + " UNION ALL ".join(_describe(c, i) for i, c in enumerate(
                           ["year", "price", "mileage", "tax", "mpg", "engineSize"])) + ") ORDER BY o")

LISTING_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM {_CLEAN}"
    for c in ["model", "year", "transmission", "fuelType"])

_TRIMMED = f"(SELECT {_TRIM} AS model, year, transmission, fuelType, mpg FROM car_listings)"
LISTING_VALUE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'all' AS slice, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
     f"FROM {_TRIMMED} WHERE {c} IS NOT NULL GROUP BY 3" for c in ["model", "year", "transmission", "fuelType"]]
    + [f"SELECT 'mpg>100', 'fuelType', fuelType, count(*) FROM {_TRIMMED} WHERE mpg > 100 AND fuelType IS NOT NULL "
       "GROUP BY 3",
       f"SELECT 'mpg>400', 'model', model, count(*) FROM {_TRIMMED} WHERE mpg > 400 AND model IS NOT NULL GROUP BY 3"])

_NUM = ["year", "price", "mileage", "tax", "mpg", "engineSize"]
LISTING_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r FROM {_CLEAN}"
    for a in _NUM for b in _NUM)

FREQUENT_MODELS_SQL = f"SELECT model, count(*) AS rows FROM {_CLEAN} GROUP BY 1 HAVING count(*) > 500"

_KEPT = f"(SELECT * FROM {_CLEAN} WHERE model IN (SELECT model FROM ({FREQUENT_MODELS_SQL})))"
_EDGES = (f"(SELECT " + ", ".join(f"quantile_cont(mileage, {k}/8) AS e{k}" for k in range(9)) + f" FROM {_KEPT})")
_TIERED = (f"(SELECT k.*, (" + " + ".join(f"CASE WHEN mileage > e{k} THEN 1 ELSE 0 END" for k in range(1, 8))
           + f") AS tier FROM {_KEPT} k, {_EDGES} e)")

MILEAGE_TIERS_SQL = f"""
WITH e AS {_EDGES}, t AS (SELECT tier, count(*) AS rows FROM {_TIERED} GROUP BY 1),
b AS (SELECT CAST(range AS INTEGER) AS tier FROM range(8))
SELECT b.tier,
       CASE b.tier {' '.join(f'WHEN {k} THEN e{k}' for k in range(8))} END AS lower,
       CASE b.tier {' '.join(f'WHEN {k} THEN e{k + 1}' for k in range(8))} END AS upper,
       coalesce(t.rows, 0) AS rows
FROM b CROSS JOIN e LEFT JOIN t USING (tier) ORDER BY 1
"""

_GRID = f"""(
  SELECT m.model, CAST(g.range AS INTEGER) AS tier, coalesce(c.rows, 0) AS rows, c.median_price
  FROM (SELECT DISTINCT model FROM {_KEPT}) m CROSS JOIN range(8) g
  LEFT JOIN (SELECT model, tier, count(*) AS rows, quantile_cont(price, 0.5) AS median_price
             FROM {_TIERED} GROUP BY 1, 2) c ON c.model = m.model AND c.tier = g.range
)"""

MODEL_TIER_MEDIAN_GRID_SQL = f"SELECT * FROM {_GRID}"

_RATIOS = f"""(
  SELECT g.model, g.tier,
         CASE WHEN b.median_price <> 0 THEN g.median_price / b.median_price END AS ratio
  FROM {_GRID} g JOIN {_GRID} b ON b.model = g.model AND b.tier = 0
  WHERE g.tier >= 1
)"""

TIER_RETENTION_RANKS_SQL = f"""
SELECT model, tier, ratio,
       CASE WHEN ratio IS NOT NULL THEN CAST(rank() OVER (PARTITION BY tier ORDER BY ratio NULLS LAST) AS INTEGER) END
         AS rank
FROM {_RATIOS}
"""

VALUE_RETENTION_SQL = f"""
WITH a AS (SELECT model, avg(rank) AS average_rank, count(rank) AS tiers_ranked
           FROM ({TIER_RETENTION_RANKS_SQL}) GROUP BY 1)
SELECT model, average_rank, tiers_ranked,
       CASE WHEN average_rank IS NOT NULL THEN
         CAST(rank() OVER (ORDER BY average_rank DESC NULLS LAST) AS INTEGER) END AS position
FROM a
"""

LISTING_COLUMN_PROFILE_SQL = """
SELECT m.position, m.column_name, m.data_type, c.row_count, c.nn[m.position + 1] AS non_null_count,
       c.row_count - c.nn[m.position + 1] AS null_count
FROM (VALUES (0, 'model', 'string'), (1, 'year', 'int'), (2, 'price', 'int'), (3, 'transmission', 'string'),
             (4, 'mileage', 'int'), (5, 'fuelType', 'string'), (6, 'tax', 'int'), (7, 'mpg', 'double'),
             (8, 'engineSize', 'double')) AS m(position, column_name, data_type)
CROSS JOIN (
  SELECT count(*) AS row_count,
         [count(model), count(year), count(price), count(transmission), count(mileage), count(fuelType),
          count(tax), count(mpg), count(engineSize)] AS nn
  FROM car_listings
) AS c
"""

PRICE_MILEAGE_RESIDUALS_ORDER1_SQL = f"""
WITH k AS (SELECT model, mileage, price, ln(mileage) AS x FROM {_KEPT}),
f AS (SELECT regr_slope(price, x) AS b, regr_intercept(price, x) AS a FROM k)
SELECT 1 AS "order", model, mileage, price, a + b * x AS fitted, price - (a + b * x) AS residual FROM k, f
"""

# Gaussian kernel density of price on 200 even points, bandwidth s * n^(-1/5).
PRICE_DENSITY_SQL = f"""
WITH p AS (SELECT CAST(price AS DOUBLE) AS v FROM {_CLEAN}),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM p),
x AS (SELECT CAST(range AS INTEGER) AS k, lo + range * (hi - lo) / 199.0 AS x, n, h FROM range(200), s)
SELECT k, x, sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM x, p GROUP BY k, x, n, h
"""

LISTING_HISTOGRAMS_SQL = auto_histogram_sql(
    " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM {_CLEAN}"
                       for c in ["price", "mileage", "tax", "mpg", "engineSize"]), series="column_name")

_LOG_KEPT = f"(SELECT model, mileage, price, ln(mileage) AS x FROM {_KEPT})"
PRICE_MILEAGE_RESIDUALS_SQL = f"""
WITH k AS {_LOG_KEPT},
f1 AS (SELECT regr_intercept(price, x) AS a, regr_slope(price, x) AS b FROM k),
f2 AS ({quadratic_fit_sql("SELECT * FROM k", "x", "price")})
SELECT 1 AS "order", model, mileage, price, a + b * x AS fitted, price - (a + b * x) AS residual FROM k, f1
UNION ALL
SELECT 2, model, mileage, price, b0 + b1 * x + b2 * x * x, price - (b0 + b1 * x + b2 * x * x) FROM k, f2
"""

PRICE_ECDF_NORMAL_SQL = ecdf_normal_sql(
    f"SELECT 'price' AS series, price AS v FROM {_CLEAN} "
    f"UNION ALL SELECT 'ln_price', CASE WHEN price > 0 THEN ln(price) END FROM {_CLEAN}", ["series"], 1, "n")
