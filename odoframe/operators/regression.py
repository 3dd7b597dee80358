"""Least squares, fixed effects and residual diagnostics on Spark.

Every pass over the rows is a Spark aggregate; only p x p cross-product sums
(p = number of slope terms, fixed by the model, never by the data) reach the
driver, where NumPy solves them.  Group effects are handled by demeaning
within groups (Frisch-Waugh-Lovell), so any number of groups costs one join
against the per-group means instead of one dummy column per group; the group
effects and their standard errors are then computed per group in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from odoframe.functions.distributions import f_sf, t_p_value, t_ppf, t_quantile, t_two_sided_p
from odoframe.operators.ranking import join_null_safe

LOG_2PI = math.log(2 * math.pi)


# ---- simple line per group --------------------------------------------------

def line_fit(df: DataFrame, x: str, y: str, keys: Sequence[str] = (), level: float = 0.95) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group with full inference.

    Columns: n, slope, intercept, their standard errors (residual variance
    with n - 2 degrees of freedom), slope_t, slope_p, slope_ci_low/high,
    r_squared, adj_r_squared, f_value, log_likelihood, aic, bic, s (residual
    standard deviation), mean_x.  Undefined values (n < 3, constant x) are NULL.
    """
    keys = list(keys)
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    g = df.groupBy(*keys).agg(
        F.regr_count(yc, xc).alias("n"), F.regr_sxx(yc, xc).alias("sxx"), F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"), F.regr_avgx(yc, xc).alias("mx"), F.regr_avgy(yc, xc).alias("my"))
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    g = g.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    ssr = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    g = g.withColumn("ssr", F.when(ok, ssr)).withColumn("s2", F.col("ssr") / (n - 2))
    g = (g.withColumn("slope_se", F.sqrt(F.col("s2") / F.col("sxx")))
         .withColumn("intercept_se", F.sqrt(F.col("s2") * (1.0 / n + F.col("mx") * F.col("mx") / F.col("sxx"))))
         .withColumn("slope_t", F.try_divide(F.col("slope"), F.when(F.col("slope_se") > 0, F.col("slope_se"))))
         .withColumn("_tq", F.when(ok, t_quantile(F.lit(1 - (1 - level) / 2), n - 2))))
    r2 = F.when(ok & (F.col("syy") > 0), 1.0 - F.col("ssr") / F.col("syy"))
    ll = F.when(ok & (F.col("ssr") > 0), -n / 2.0 * (F.lit(LOG_2PI) + F.log(F.col("ssr") / n) + 1.0))
    return g.select(
        *keys, F.col("n").cast("bigint").alias("n"), "intercept", "intercept_se", "slope", "slope_se", "slope_t",
        F.when(ok, t_p_value(F.col("slope_t"), n - 2)).alias("slope_p"),
        (F.col("slope") - F.col("_tq") * F.col("slope_se")).alias("slope_ci_low"),
        (F.col("slope") + F.col("_tq") * F.col("slope_se")).alias("slope_ci_high"),
        r2.alias("r_squared"),
        (1.0 - (1.0 - r2) * (n - 1) / (n - 2)).alias("adj_r_squared"),
        F.try_divide(F.col("syy") - F.col("ssr"), F.when(F.col("s2") > 0, F.col("s2"))).alias("f_value"),
        ll.alias("log_likelihood"), (-2.0 * ll + 4.0).alias("aic"), (-2.0 * ll + 2.0 * F.log(n)).alias("bic"),
        F.sqrt(F.col("s2")).alias("s"), F.col("mx").alias("mean_x"), "_tq")


def line_with_band(df: DataFrame, x: str, y: str, keys: Sequence[str] = (), level: float = 0.95) -> DataFrame:
    """Each row with its fitted value and the half-width of the confidence band of the fitted mean.

    half_width = t(level, n - 2) * s * sqrt(1/n + (x - mean_x)^2 / sxx), computed
    from the per-group fit joined back to the rows.
    """
    keys = list(keys)
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    fit = line_fit(df, x, y, keys, level)
    sxx = df.groupBy(*keys).agg(F.regr_sxx(yc, xc).alias("_sxx"))
    params = join_null_safe(fit.select(*keys, "n", "slope", "intercept", "s", "mean_x", "_tq"), sxx, keys)
    rows = join_null_safe(df, params, keys)
    fitted = F.col("intercept") + F.col("slope") * xc
    half = F.col("_tq") * F.col("s") * F.sqrt(1.0 / F.col("n") + F.pow(xc - F.col("mean_x"), 2) / F.col("_sxx"))
    return rows.select(*df.columns, fitted.alias("fitted"), half.alias("band_half_width"))


# ---- polynomial in one variable --------------------------------------------

def polynomial_fit(df: DataFrame, x: str, y: str, order: int) -> tuple[float, list[float]] | None:
    """Least-squares polynomial of ``y`` in ``x`` over complete rows.

    Returns (centre, coefficients) for powers 0..order of (x - centre); the
    centring keeps the normal equations well conditioned.  Two aggregate
    passes.  None when there are no complete rows.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    centre = rows.agg(F.avg(F.col(x).cast("double"))).first()[0]
    if centre is None:
        return None
    xc = F.col(x).cast("double") - F.lit(centre)
    yc = F.col(y).cast("double")
    sums = rows.agg(*[F.sum(F.pow(xc, k)).alias(f"p{k}") for k in range(2 * order + 1)],
                    *[F.sum(F.pow(xc, k) * yc).alias(f"q{k}") for k in range(order + 1)]).first()
    a = np.array([[sums[f"p{i + j}"] for j in range(order + 1)] for i in range(order + 1)], dtype=float)
    b = np.array([sums[f"q{i}"] for i in range(order + 1)], dtype=float)
    if np.linalg.matrix_rank(a) < order + 1:
        raise ValueError("singular design: too few distinct x values for this order")
    return centre, [float(v) for v in np.linalg.solve(a, b)]


def polynomial_value(x: Column, centre: float | None, coefs: Sequence[float]) -> Column:
    """The fitted polynomial at ``x``; NULL when there was nothing to fit (``centre`` None)."""
    if centre is None:
        return F.lit(None).cast("double")
    xc = x.cast("double") - F.lit(centre)
    acc = F.lit(0.0)
    for c in reversed(coefs):
        acc = acc * xc + F.lit(c)
    return acc


# ---- multiple regression with optional group effects -----------------------

@dataclass
class OlsFit:
    """A fitted model: coefficient table, one-row fit summary and residual rows."""

    coefficients: DataFrame
    summary: DataFrame
    residuals: DataFrame
    beta: dict[str, float]


def ols(df: DataFrame, y: str, xs: Sequence[str], group: str | None = None, level: float = 0.95,
        keep: Sequence[str] = ()) -> OlsFit:
    """Ordinary least squares with intercept on complete rows, optionally with group effects.

    With ``group``, one effect per group is estimated relative to the first
    group in byte order (treatment coding); p counts the intercept, the slopes
    and the non-baseline groups.  ``keep`` names extra columns carried into the
    residual rows.  A singular design raises ``ValueError``.
    """
    spark = df.sparkSession
    xs = list(xs)
    k = len(xs)
    cols = [y] + xs + ([group] if group else [])
    extra = [c for c in keep if c not in cols]
    d = df.select(*[F.col(c) for c in extra], *[F.col(c) for c in cols]).dropna(subset=cols)
    d = d.select(*extra, *[F.col(c).cast("double").alias(c) if c != group else F.col(c) for c in cols])
    gkey = group if group else "_all"
    if not group:
        d = d.withColumn("_all", F.lit("all"))
    gs = d.groupBy(gkey).agg(F.count(F.lit(1)).alias("_ng"), F.avg(y).alias("_my"),
                             *[F.avg(c).alias(f"_mx_{i}") for i, c in enumerate(xs)])
    dm = d.join(gs, gkey)
    yt = F.col(y) - F.col("_my")
    xt = [F.col(c) - F.col(f"_mx_{i}") for i, c in enumerate(xs)]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(yt * yt).alias("yy"), F.var_pop(F.col(y)).alias("vy"),
            F.count_distinct(gkey).alias("G")]
    aggs += [F.sum(xt[i] * xt[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xt[i] * yt).alias(f"xy_{i}") for i in range(k)]
    s = dm.agg(*aggs).first()
    n, groups = int(s["n"]), int(s["G"])
    if n == 0:
        raise ValueError(f"no complete rows to fit {y} on {xs}")
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = s[f"xx_{i}_{j}"]
    xty = np.array([s[f"xy_{i}"] for i in range(k)], dtype=float)
    if k and np.linalg.matrix_rank(xtx) < k:
        raise ValueError("singular design matrix")
    beta = np.linalg.solve(xtx, xty) if k else np.zeros(0)
    ssr = max(float(s["yy"] - beta @ xty), 0.0)
    p = k + groups
    dfr = n - p
    if dfr <= 0:
        raise ValueError("no residual degrees of freedom")
    sigma2 = ssr / dfr
    cov = sigma2 * np.linalg.inv(xtx) if k else np.zeros((0, 0))
    tss = float(s["vy"]) * n
    r2 = 1.0 - ssr / tss if tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / dfr
    fval = ((tss - ssr) / (p - 1)) / sigma2 if p > 1 and sigma2 > 0 else float("nan")
    fp = float(f_sf(fval, p - 1, dfr)) if p > 1 else float("nan")
    ll = -n / 2.0 * (LOG_2PI + math.log(ssr / n) + 1.0) if ssr > 0 else float("nan")
    tq = float(t_ppf(1 - (1 - level) / 2, dfr))

    se = np.sqrt(np.diag(cov)) if k else np.zeros(0)
    tv = beta / se if k else np.zeros(0)
    pv = t_two_sided_p(tv, dfr) if k else np.zeros(0)
    slope_rows = [(xs[i], float(beta[i]), float(se[i]), float(tv[i]), float(pv[i]),
                   float(beta[i] - tq * se[i]), float(beta[i] + tq * se[i]), i + 1) for i in range(k)]
    coef_schema = ("term string, estimate double, std_error double, t_value double, p_value double, "
                   "ci_low double, ci_high double, _o int")
    slopes = spark.createDataFrame(slope_rows, coef_schema)

    # Group effects: alpha_g = mean_y_g - mean_x_g . beta, contrasted with the baseline group.
    alpha = F.col("_my") - sum((F.col(f"_mx_{i}") * F.lit(float(beta[i])) for i in range(k)), F.lit(0.0))
    ga = gs.select(F.col(gkey).alias("_g"), "_ng", alpha.alias("_alpha"), *[f"_mx_{i}" for i in range(k)])
    base = ga.orderBy(F.col("_g").cast("binary") if group else F.col("_g")).limit(1).select(
        F.col("_g").alias("_bg"), F.col("_ng").alias("_bn"), F.col("_alpha").alias("_balpha"),
        *[F.col(f"_mx_{i}").alias(f"_bmx_{i}") for i in range(k)])
    paired = join_null_safe(ga, base, [])

    def quad(diff_cols: list[Column]) -> Column:
        acc = F.lit(0.0)
        for i in range(k):
            for j in range(k):
                acc = acc + diff_cols[i] * diff_cols[j] * F.lit(float(cov[i, j]))
        return acc

    is_base = F.col("_g") == F.col("_bg")
    d_vec = [F.col(f"_mx_{i}") - F.col(f"_bmx_{i}") for i in range(k)]
    b_vec = [F.col(f"_bmx_{i}") for i in range(k)]
    est = F.when(is_base, F.col("_balpha")).otherwise(F.col("_alpha") - F.col("_balpha"))
    var = F.when(is_base, F.lit(sigma2) / F.col("_bn") + quad(b_vec)).otherwise(
        F.lit(sigma2) * (1.0 / F.col("_ng") + 1.0 / F.col("_bn")) + quad(d_vec))
    term = F.when(is_base, F.lit("Intercept")).otherwise(F.concat(F.lit(f"{group}[T."), F.col("_g"), F.lit("]")))
    effects = paired.select(term.alias("term"), est.alias("estimate"), F.sqrt(var).alias("std_error"),
                            F.when(is_base, F.lit(0)).otherwise(F.lit(k + 1)).alias("_o"), F.col("_g").alias("_gname"))
    effects = effects.withColumn("t_value", F.col("estimate") / F.col("std_error"))
    effects = effects.select(
        "term", "estimate", "std_error", "t_value", t_p_value(F.col("t_value"), F.lit(float(dfr))).alias("p_value"),
        (F.col("estimate") - tq * F.col("std_error")).alias("ci_low"),
        (F.col("estimate") + tq * F.col("std_error")).alias("ci_high"), "_o", "_gname")
    coefficients = (slopes.withColumn("_gname", F.lit(None).cast("string")).unionByName(effects)
                    .orderBy("_o", F.col("_gname").cast("binary")).drop("_o", "_gname"))

    summary = spark.createDataFrame(
        [(n, p, r2, adj, fval, fp, ll, -2 * ll + 2 * p, -2 * ll + p * math.log(n))],
        "n bigint, p bigint, r_squared double, adj_r_squared double, f_value double, f_p_value double, "
        "log_likelihood double, aic double, bic double")
    fitted_within = sum((xt[i] * F.lit(float(beta[i])) for i in range(k)), F.lit(0.0))
    residuals = dm.select(*extra, *cols, (yt - fitted_within).alias("residual"))
    return OlsFit(coefficients, summary, residuals, {xs[i]: float(beta[i]) for i in range(k)})


# ---- residual checks ---------------------------------------------------------

def omnibus_k2(n, skew, kurt):
    """D'Agostino-Pearson K^2 from sample skewness and non-excess kurtosis (NumPy; needs n >= 8)."""
    n = np.asarray(n, dtype=float)
    skew = np.asarray(skew, dtype=float)
    kurt = np.asarray(kurt, dtype=float)
    with np.errstate(all="ignore"):
        y = skew * np.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
        beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
        w2 = -1.0 + np.sqrt(2.0 * (beta2 - 1))
        delta = 1.0 / np.sqrt(0.5 * np.log(w2))
        alpha = np.sqrt(2.0 / (w2 - 1))
        y = np.where(y == 0, 1.0, y)
        zs = delta * np.log(y / alpha + np.sqrt((y / alpha) ** 2 + 1))
        e = 3.0 * (n - 1) / (n + 1)
        varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
        xk = (kurt - e) / np.sqrt(varb2)
        sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * np.sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3)))
        a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + np.sqrt(1 + 4.0 / (sb1 * sb1)))
        term1 = 1 - 2 / (9.0 * a)
        denom = 1 + xk * np.sqrt(2 / (a - 4.0))
        term2 = np.sign(denom) * np.cbrt((1 - 2.0 / a) / np.abs(denom))
        zk = (term1 - term2) / np.sqrt(2 / (9.0 * a))
        k2 = zs * zs + zk * zk
    return np.where(n >= 8, k2, np.nan)


@F.pandas_udf(DoubleType())
def _omnibus_udf(n: pd.Series, skew: pd.Series, kurt: pd.Series) -> pd.Series:
    k2 = omnibus_k2(n.to_numpy(dtype=float, na_value=np.nan), skew.to_numpy(dtype=float, na_value=np.nan),
                    kurt.to_numpy(dtype=float, na_value=np.nan))
    out = pd.Series(k2, dtype="float64")
    return out.where(np.isfinite(out), None)


def moment_diagnostics(residuals: DataFrame, e: str, keys: Sequence[str] = ()) -> DataFrame:
    """n, skew, kurtosis (3 for a normal), Jarque-Bera and its p-value, omnibus K^2 and p-value."""
    keys = list(keys)
    g = residuals.groupBy(*keys).agg(F.count(e).alias("n"), F.skewness(e).alias("skew"),
                                     (F.kurtosis(e) + 3.0).alias("kurtosis"))
    n = F.col("n").cast("double")
    ok = F.col("n") >= 3
    jb = n / 6.0 * (F.pow(F.col("skew"), 2) + F.pow(F.col("kurtosis") - 3.0, 2) / 4.0)
    k2 = _omnibus_udf(n, F.col("skew"), F.col("kurtosis"))
    return g.select(*keys, F.col("n").cast("bigint").alias("n"), F.when(ok, F.col("skew")).alias("skew"),
                    F.when(ok, F.col("kurtosis")).alias("kurtosis"), F.when(ok, jb).alias("jarque_bera"),
                    F.when(ok, F.exp(-jb / 2.0)).alias("jb_p_value"),
                    F.when(F.col("n") >= 8, k2).alias("omnibus")).withColumn(
        "omnibus_p_value", F.exp(-F.col("omnibus") / 2.0))


def durbin_watson(residuals: DataFrame, e: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per group: sum of squared successive differences over the sum of squares.

    Each group's residuals are ordered by ``order``; the window is partitioned
    by the group, whose size is bounded by the series length.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    diff = F.col(e) - F.lag(e).over(w)
    return (residuals.select(*keys, F.col(e), diff.alias("_d"))
            .groupBy(*keys).agg(F.sum(F.col("_d") * F.col("_d")).alias("_num"),
                                F.sum(F.col(e) * F.col(e)).alias("_den"))
            .select(*keys, F.try_divide(F.col("_num"), F.when(F.col("_den") > 0, F.col("_den"))).alias("durbin_watson")))


def durbin_watson_global(residuals: DataFrame, e: str, order: Sequence[str]) -> float | None:
    """Durbin-Watson over one series ordered globally, without a single-task window.

    Rows are range-partitioned on the sort key and sorted inside partitions;
    each partition reports its first and last residual and its own sum of
    squared differences, and the partition seams are added from those few rows.
    """
    spark = residuals.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (residuals.select(*order, F.col(e).alias("_e")).repartitionByRange(parts, *order)
              .sortWithinPartitions(*order))

    def per_partition(batches):
        import pandas as pd
        from pyspark import TaskContext

        vals = [b["_e"].to_numpy(dtype=float) for b in batches]
        vals = [v for v in vals if len(v)]
        if not vals:
            return
        v = np.concatenate(vals)
        yield pd.DataFrame({"pid": [TaskContext.get().partitionId()], "first": [v[0]], "last": [v[-1]],
                            "ssd": [float(np.sum(np.diff(v) ** 2))], "ss": [float(np.sum(v * v))]})

    edges = ranged.mapInPandas(per_partition, "pid int, first double, last double, ssd double, ss double")
    w = Window.orderBy("pid")
    seam = F.col("first") - F.lag("last").over(w)
    row = edges.select(F.col("ssd"), F.col("ss"), F.coalesce(seam * seam, F.lit(0.0)).alias("_s")).agg(
        (F.sum("ssd") + F.sum("_s")).alias("num"), F.sum("ss").alias("den")).first()
    if row is None or not row["den"]:
        return None
    return float(row["num"] / row["den"])
