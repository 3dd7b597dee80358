"""Distributions: histograms, box-plot numbers, kernel density, ECDF against a normal.

Every operator follows the same scalable shape: one aggregate pass computes a
few statistics per group (ranges, quartiles, moments), that small table is
joined back, and a second pass over the rows does the per-row work with JVM
expressions.  No group's values are ever collected in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoframe.functions.distributions import norm_ppf
from odoframe.operators.ranking import ecdf_positions, exact_quantiles, join_null_safe
from odoframe.session import run_folder
from odoframe.sources.tables import write_table


def _bin_index(x: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """Equal-width bin of ``x`` on edges lo + i*width; left-closed, last bin closed."""
    width = (hi - lo) / bins
    raw = F.floor((x - lo) * (bins / (hi - lo)))
    idx = F.least(F.greatest(raw, F.lit(0)), bins - 1)
    # Guard floating error against the explicit edges, as the edges are what is reported.
    idx = F.when(x < lo + idx * width, idx - 1).otherwise(idx)
    idx = F.when((idx < bins - 1) & (x >= lo + (idx + 1) * width), idx + 1).otherwise(idx)
    return F.when(hi == lo, F.lit(0)).otherwise(idx).cast("int")


def histogram_with_edges(df: DataFrame, keys: Sequence[str], value: str, ranges: DataFrame,
                         count_name: str = "rows") -> DataFrame:
    """Counts per (group, bin) for groups described by ``ranges`` (keys, lo, hi, bins).

    Every bin 0..bins-1 is reported, empty ones with 0.  Bin i covers
    [lo + i*w, lo + (i+1)*w); the last also holds ``hi``.  When lo == hi all
    values fall in bin 0 and every edge equals lo.
    """
    keys = list(keys)
    if keys:  # as a table of known size the few ranges go to the rows, instead of all rows of a group to one task
        ranges = write_table(ranges, run_folder(df.sparkSession, "histogram-ranges"))
    rows = join_null_safe(df.where(F.col(value).isNotNull()).select(*keys, value), ranges, keys)
    counts = rows.groupBy(*keys, _bin_index(F.col(value).cast("double"), F.col("lo"), F.col("hi"),
                                            F.col("bins")).alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    grid = ranges.select(*keys, "lo", "hi", "bins",
                         F.explode(F.sequence(F.lit(0), F.col("bins").cast("int") - 1)).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width)
    upper = (F.when(F.col("hi") == F.col("lo"), F.col("lo"))
             .when(F.col("bin") == F.col("bins") - 1, F.col("hi"))
             .otherwise(F.col("lo") + (F.col("bin") + 1) * width))
    out = join_null_safe(grid, counts, keys + ["bin"], "left")
    return out.select(*keys, F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
                      F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))


def histogram(df: DataFrame, value: str, bins: int = 10, keys: Sequence[str] = (),
              count_name: str = "rows") -> DataFrame:
    """``bins`` equal-width bins between each group's minimum and maximum."""
    keys = list(keys)
    ranges = (df.where(F.col(value).isNotNull()).groupBy(*keys)
              .agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi"))
              .withColumn("bins", F.lit(bins)))
    return histogram_with_edges(df, keys, value, ranges, count_name)


def auto_histogram(df: DataFrame, value: str, keys: Sequence[str] = (), count_name: str = "rows") -> DataFrame:
    """Automatic bin width: the smaller of the Sturges and Freedman-Diaconis widths.

    Sturges width is range / (log2(n) + 1); Freedman-Diaconis is
    2 * IQR * n^(-1/3) and is ignored when the IQR is 0.  A constant series
    gets one bin.
    """
    keys = list(keys)
    q = exact_quantiles(df, keys, value, [0.25, 0.75], ["q1", "q3"])
    mm = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi"))
    stats = join_null_safe(mm, q, keys)
    r = F.col("hi") - F.col("lo")
    n = F.col("n").cast("double")
    sturges = r / (F.log2(n) + 1.0)
    fd = 2.0 * (F.col("q3") - F.col("q1")) * F.pow(n, -1.0 / 3.0)
    width = F.when(fd > 0, F.least(fd, sturges)).otherwise(sturges)
    bins = F.when(r > 0, F.greatest(F.ceil(r / width), F.lit(1))).otherwise(F.lit(1)).cast("int")
    ranges = stats.select(*keys, "lo", "hi", bins.alias("bins"))
    return histogram_with_edges(df, keys, value, ranges, count_name)


def box_stats(df: DataFrame, value: str, keys: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """Quartiles, fences at ``whisker`` IQRs, whiskers at the furthest values inside, outlier count."""
    keys = list(keys)
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = (q.withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("low_fence", F.col("q1") - whisker * F.col("iqr"))
         .withColumn("high_fence", F.col("q3") + whisker * F.col("iqr")))
    rows = join_null_safe(df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v")),
                          q.select(*keys, "low_fence", "high_fence"), keys)
    inside = (F.col("_v") >= F.col("low_fence")) & (F.col("_v") <= F.col("high_fence"))
    w = rows.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("_v"))).alias("low_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("high_whisker"),
        F.count_if(~inside).alias("outliers"))
    out = join_null_safe(q, w, keys)
    return out.select(*keys, "n", "q1", "median", "q3", "low_fence", "high_fence", "low_whisker",
                      "high_whisker", F.col("outliers").cast("bigint").alias("outliers"))


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation.  Rows are
    first collapsed to (distinct value, count) map-side, then each distinct
    value adds its weighted kernel to every grid point; the per-point sums
    combine map-side again, so the work is distinct values x points.
    """
    v = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    stats = v.agg(F.count("_v").alias("n"), F.stddev_samp("_v").alias("s"),
                  F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    distinct = v.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    spread = join_null_safe(distinct, stats, []).select(
        "_v", "_c", "n", "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"),
        "lo", "hi")
    x = F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    spread = spread.withColumn("x", x)
    z = (F.col("x") - F.col("_v")) / F.col("h")
    kern = F.col("_c") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    sums = spread.groupBy("k", "x", "h", "n").agg(F.sum(kern).alias("_s"))
    return sums.select(F.col("k").cast("int").alias("k"), "x",
                       (F.col("_s") / (F.col("n") * F.col("h"))).alias("density"))


def normal_comparison(df: DataFrame, value: str, keys: Sequence[str] = (), ddof: int = 1,
                      ecdf_denominator: str = "n") -> DataFrame:
    """Each sorted value's ECDF next to the value a fitted normal expects there.

    ``ecdf`` is i/n (or i/(n+1) with ``ecdf_denominator="n+1"``) and
    ``normal_value`` = mean + sd * z(i/(n+1)), with sd the sample (ddof=1) or
    population (ddof=0) standard deviation.
    """
    keys = list(keys)
    pos = ecdf_positions(df, keys, value)
    mom = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.avg(F.col(value).cast("double")).alias("_mean"),
        (F.stddev_samp(F.col(value).cast("double")) if ddof == 1 else F.stddev_pop(F.col(value).cast("double"))).alias("_sd"))
    out = join_null_safe(pos, mom, keys)
    n = F.col("n").cast("double")
    denom = n if ecdf_denominator == "n" else n + 1
    return out.select(*keys, "position", "value", (F.col("position") / denom).alias("ecdf"),
                      (F.col("_mean") + F.col("_sd") * norm_ppf(F.col("position") / (n + 1))).alias("normal_value"))


def quantile_edges(df: DataFrame, value: str, q: int) -> list[float]:
    """The q+1 interpolated quantile edges of a column; empty when the column has no values.

    Repeated edges raise ``ValueError``, as the tiers would not be well defined.
    """
    probs = [k / q for k in range(q + 1)]
    row = exact_quantiles(df, [], value, probs, [f"e{k}" for k in range(q + 1)]).first()
    if row is None or not row["n"]:
        return []
    edges = [row[f"e{k}"] for k in range(q + 1)]
    if len(set(edges)) != len(edges):
        raise ValueError(f"bin edges must be unique: {edges}")
    return edges


def assign_tier(value: Column, edges: Sequence[float]) -> Column:
    """Tier 0 holds values <= e1; tier t holds e_t < v <= e_(t+1) (right-closed bins)."""
    if not edges:
        return F.lit(None).cast("int")
    inner = edges[1:-1]
    tier = F.lit(0)
    for e in inner:
        tier = tier + F.when(value > F.lit(float(e)), 1).otherwise(0)
    return tier.cast("int")
