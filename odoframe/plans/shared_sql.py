"""SQL building blocks shared by the jobs' SQL statements (DuckDB dialect)."""

from odoframe.functions.distributions import _A, _B, _C, _D, _E, _F


def _horner(coefs, r: str) -> str:
    acc = repr(coefs[0])
    for c in coefs[1:]:
        acc = f"({acc}) * ({r}) + {c!r}"
    return acc


def norm_ppf_sql(p: str) -> str:
    """Standard normal quantile of the SQL expression ``p`` (Wichura's AS 241), NULL outside (0, 1)."""
    q = f"(({p}) - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    rt = f"sqrt(-ln(least({p}, 1 - ({p}))))"
    central = f"{q} * ({_horner(_A, rc)}) / ({_horner(_B, rc)})"
    near = f"({_horner(_C, rt + ' - 1.6')}) / ({_horner(_D, rt + ' - 1.6')})"
    far = f"({_horner(_E, rt + ' - 5.0')}) / ({_horner(_F, rt + ' - 5.0')})"
    tail = f"(CASE WHEN {rt} <= 5.0 THEN {near} ELSE {far} END)"
    return (f"(CASE WHEN ({p}) <= 0 OR ({p}) >= 1 THEN NULL WHEN abs({q}) <= 0.425 THEN {central} "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END)")


def ecdf_normal_sql(values: str, keys: list[str], ddof: int, ecdf_denominator: str) -> str:
    """Sorted values per group with their ECDF and the value a fitted normal expects at i/(n+1).

    ``values`` is a query with the ``keys`` columns and a value column ``v``.
    """
    k = ", ".join(keys)
    sd = "stddev_samp(v)" if ddof == 1 else "stddev_pop(v)"
    den = "m.n" if ecdf_denominator == "n" else "(m.n + 1)"
    return f"""
WITH s AS (SELECT {k}, CAST(v AS DOUBLE) AS v FROM ({values}) WHERE v IS NOT NULL),
m AS (SELECT {k}, count(*) AS n, avg(v) AS mean, {sd} AS sd FROM s GROUP BY {k}),
r AS (SELECT {k}, v, row_number() OVER (PARTITION BY {k} ORDER BY v) AS position FROM s)
SELECT {", ".join("r." + c for c in keys)}, r.position, r.v AS value, r.position / {den} AS ecdf,
       m.mean + m.sd * {norm_ppf_sql("r.position / (m.n + 1.0)")} AS normal_value
FROM r JOIN m USING ({k})
"""


def auto_histogram_sql(values: str, series: str = "series", value: str = "v", count_name: str = "rows") -> str:
    """Automatic-width histogram of ``values`` (a query with ``series`` and ``value`` columns).

    Width: the smaller of the Sturges and Freedman-Diaconis widths (the latter ignored when the IQR
    is 0); bins = ceil(range / width), at least 1; equal-width edges from min to max; bins are
    left-closed and the last one holds the maximum.
    """
    return f"""
WITH v AS (SELECT {series} AS s, CAST({value} AS DOUBLE) AS x FROM ({values}) WHERE {value} IS NOT NULL),
st AS (SELECT s, count(*) AS n, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
       FROM v GROUP BY 1),
w AS (SELECT *, (hi - lo) / (log2(n) + 1) AS sturges, 2 * (q3 - q1) * pow(n, -1.0 / 3) AS fd FROM st),
b AS (SELECT s, lo, hi,
             CASE WHEN hi > lo THEN greatest(CAST(ceil((hi - lo) / CASE WHEN fd > 0 THEN least(fd, sturges) ELSE sturges END)
                                                  AS INTEGER), 1) ELSE 1 END AS bins
      FROM w),
i0 AS (SELECT v.s, v.x, b.lo, b.hi, b.bins, (b.hi - b.lo) / b.bins AS width,
              least(greatest(CAST(floor((v.x - b.lo) * (b.bins / (b.hi - b.lo))) AS INTEGER), 0), b.bins - 1) AS i
       FROM v JOIN b USING (s) WHERE b.hi > b.lo),
i1 AS (SELECT *, CASE WHEN x < lo + i * width THEN i - 1 ELSE i END AS j FROM i0),
i2 AS (SELECT s, CASE WHEN j < bins - 1 AND x >= lo + (j + 1) * width THEN j + 1 ELSE j END AS bin FROM i1
       UNION ALL SELECT v.s, 0 FROM v JOIN b USING (s) WHERE b.hi = b.lo),
c AS (SELECT s, bin, count(*) AS k FROM i2 GROUP BY 1, 2),
g AS (SELECT b.*, CAST(unnest(range(b.bins)) AS INTEGER) AS bin FROM b)
SELECT g.s AS {series}, g.bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * (g.hi - g.lo) / g.bins END AS lower,
       CASE WHEN g.hi = g.lo THEN g.lo WHEN g.bin = g.bins - 1 THEN g.hi
            ELSE g.lo + (g.bin + 1) * (g.hi - g.lo) / g.bins END AS upper,
       coalesce(c.k, 0) AS {count_name}
FROM g LEFT JOIN c ON c.s = g.s AND c.bin = g.bin
"""


def quadratic_fit_sql(rows: str, x: str, y: str) -> str:
    """Columns b0, b1, b2 of the least-squares parabola y = b0 + b1 x + b2 x^2 over ``rows``."""
    return f"""
SELECT my - b1 * mx - b2 * mz AS b0, b1, b2 FROM (
  SELECT *, (sxy * szz - szy * sxz) / (sxx * szz - sxz * sxz) AS b1,
            (szy * sxx - sxy * sxz) / (sxx * szz - sxz * sxz) AS b2
  FROM (
    SELECT avg(x) AS mx, avg(z) AS mz, avg(yv) AS my,
           regr_sxx(yv, x) AS sxx, covar_pop(x, z) * count(*) AS sxz, regr_sxx(yv, z) AS szz,
           regr_sxy(yv, x) AS sxy, regr_sxy(yv, z) AS szy
    FROM (SELECT CAST({x} AS DOUBLE) AS x, pow(CAST({x} AS DOUBLE), 2) AS z, CAST({y} AS DOUBLE) AS yv
          FROM ({rows}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL)
  )
)
"""
