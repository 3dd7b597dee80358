"""Monthly rainfall calendar jobs: reshaping, profiles, distributions and annual trends.

The calendar holds one row per (subdivision, year) with twelve monthly values
and five stored totals.  The headline question: does each subdivision's annual
rainfall trend over the century, and how strongly?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoframe.functions.numeric import log_positive, rescale
from odoframe.operators.cleaning import every_nth_period
from odoframe.operators.correlation import correlation_matrix
from odoframe.operators.distributions import auto_histogram, normal_comparison
from odoframe.operators.profiling import describe
from odoframe.operators.regression import durbin_watson, line_fit, line_with_band, moment_diagnostics
from odoframe.operators.reshape import melt
from odoframe.operators.resampling import bootstrap_mean_ci
from odoframe.session import run_folder
from odoframe.sources.csv import read_csv
from odoframe.sources.tables import read_table, write_table

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
TOTALS = ["ANNUAL", "JF", "MAM", "JJAS", "OND"]
# Months summed by each stored total.
TOTAL_MONTHS = {
    "ANNUAL": MONTHS,
    "JF": ["JAN", "FEB"],
    "MAM": ["MAR", "APR", "MAY"],
    "JJAS": ["JUN", "JUL", "AUG", "SEP"],
    "OND": ["OCT", "NOV", "DEC"],
}
SAMPLE_START, SAMPLE_STOP, SAMPLE_STEP = 1901, 2017, 20


def calendar(spark: SparkSession, tables: str) -> DataFrame:
    """The rainfall calendar as stored."""
    return read_table(spark, tables, "rain_calendar")


def typed_calendar(df: DataFrame) -> DataFrame:
    """Pins the calendar's types: text subdivision, integer year, double measures."""
    return df.select(F.col("SUBDIVISION").cast("string"), F.col("YEAR").cast("int"),
                     *[F.col(c).cast("double") for c in MONTHS + TOTALS])


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed calendar CSV with inferred types, then pins the declared types."""
    return typed_calendar(read_csv(spark, path))


def monthly_series(df: DataFrame) -> DataFrame:
    """One row per (subdivision, year, month): title-case month, value, and the month's first day."""
    long = melt(df.select("SUBDIVISION", "YEAR", *MONTHS), ["SUBDIVISION", "YEAR"], MONTHS, "_m", "VALUE")
    month_no = F.month(F.to_date(F.concat(F.lit("2000-"), F.initcap("_m")), "yyyy-MMM"))
    return long.select("SUBDIVISION", "YEAR", F.initcap("_m").alias("MONTH"), "VALUE",
                       F.make_date(F.col("YEAR"), month_no, F.lit(1)).alias("YEAR_MONTH"))


def with_month_number(series: DataFrame) -> DataFrame:
    """Adds the calendar month number (1-12) of each monthly row."""
    return series.withColumn("month", F.month("YEAR_MONTH"))


def rain_monthly_series(spark: SparkSession, tables: str) -> DataFrame:
    """The calendar as a dated monthly series."""
    return monthly_series(calendar(spark, tables))


def season_long(df: DataFrame) -> DataFrame:
    """The stored annual and seasonal totals in long form."""
    return melt(df.select("SUBDIVISION", "YEAR", *TOTALS), ["SUBDIVISION", "YEAR"], TOTALS, "METRICS", "VALUE")


def rain_season_long(spark: SparkSession, tables: str) -> DataFrame:
    """The stored annual and seasonal totals in long form."""
    return season_long(calendar(spark, tables))


def month_profile(df: DataFrame, replicates: int = 1000) -> DataFrame:
    """Mean rainfall per subdivision and calendar month with a bootstrap interval."""
    series = with_month_number(monthly_series(df))
    return bootstrap_mean_ci(series, ["SUBDIVISION", "month"], "VALUE", replicates=replicates)


def rain_month_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rainfall per subdivision and calendar month with a 95% bootstrap interval."""
    return month_profile(calendar(spark, tables))


def rain_sampled_years_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly profile (count and mean across subdivisions) of every twentieth year."""
    series = with_month_number(monthly_series(calendar(spark, tables)))
    return (series.where(every_nth_period("YEAR", SAMPLE_START, SAMPLE_STOP, SAMPLE_STEP) & F.col("VALUE").isNotNull())
            .groupBy("YEAR", "month").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                          F.avg("VALUE").alias("mean_value")))


def season_consistency(df: DataFrame) -> DataFrame:
    """Every stored total that differs from the sum of its months after rounding to 0.1."""
    parts = []
    for metric, months in TOTAL_MONTHS.items():
        total = F.col(months[0])
        for m in months[1:]:
            total = total + F.col(m)
        diff = F.bround(F.col(metric) - total, 1)
        parts.append(F.struct(F.lit(metric).alias("metric"), F.col(metric).alias("stored"),
                              total.alias("month_sum"), diff.alias("diff")))
    long = df.select("SUBDIVISION", "YEAR", F.explode(F.array(*parts)).alias("_s")).select(
        "SUBDIVISION", "YEAR", "_s.*")
    return long.where(F.col("diff").isNull() | (F.col("diff") != 0))


def rain_season_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored total that differs from the sum of its months."""
    return season_consistency(calendar(spark, tables))


def describe_rainfall(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, spread, quartiles and extremes of every numeric calendar column."""
    return describe(calendar(spark, tables), ["YEAR"] + MONTHS + TOTALS)


def rain_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pairwise Pearson correlations of year, the months and the stored totals."""
    return correlation_matrix(calendar(spark, tables), ["YEAR"] + MONTHS + TOTALS)


def rain_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Automatic-width histograms of monthly values and of each stored total."""
    c = calendar(spark, tables)
    parts = [F.struct(F.lit("monthly").alias("series"), F.col(m).cast("double").alias("v")) for m in MONTHS]
    parts += [F.struct(F.lit(t).alias("series"), F.col(t).cast("double").alias("v")) for t in TOTALS]
    long = c.select(F.explode(F.array(*parts)).alias("_s")).select("_s.*")
    return auto_histogram(long, "v", ["series"])


# Transformed totals compared with a normal distribution per subdivision.
TRANSFORMED_TOTALS = [("ANNUAL^0.5", "ANNUAL", 0.5), ("JF^0.5", "JF", 0.5), ("ln MAM", "MAM", None),
                      ("JJAS^0.75", "JJAS", 0.75), ("OND^1.5", "OND", 1.5)]


def rain_ecdf_normal(spark: SparkSession, tables: str) -> DataFrame:
    """Per subdivision, ECDFs of transformed totals next to a fitted normal."""
    c = calendar(spark, tables)
    parts = []
    for name, col, power in TRANSFORMED_TOTALS:
        expr = log_positive(F.col(col)) if power is None else rescale(F.col(col), power)
        parts.append(F.struct(F.lit(name).alias("series"), expr.cast("double").alias("v")))
    long = c.select("SUBDIVISION", F.explode(F.array(*parts)).alias("_s")).select("SUBDIVISION", "_s.*")
    return normal_comparison(long, "v", ["SUBDIVISION", "series"], ddof=1, ecdf_denominator="n+1")


TREND_COLUMNS = ["SUBDIVISION", "n", "intercept", "intercept_se", "slope", "slope_se", "slope_t", "slope_p",
                 "slope_ci_low", "slope_ci_high", "r_squared", "adj_r_squared", "f_value", "log_likelihood",
                 "aic", "bic"]


def annual_trend(df: DataFrame) -> DataFrame:
    """Per subdivision, ordinary least squares of ANNUAL on YEAR with inference and fit statistics."""
    return line_fit(df, "YEAR", "ANNUAL", ["SUBDIVISION"]).select(*TREND_COLUMNS)


def rain_annual_trend_ols(spark: SparkSession, tables: str) -> DataFrame:
    """Per subdivision, least squares of annual rainfall on year with inference."""
    return annual_trend(calendar(spark, tables))


def rain_annual_trend_band(spark: SparkSession, tables: str) -> DataFrame:
    """Each year's annual rainfall with its subdivision's trend line and the line's 95% confidence band."""
    rows = calendar(spark, tables).select("SUBDIVISION", "YEAR", "ANNUAL").dropna(subset=["YEAR", "ANNUAL"])
    band = line_with_band(rows, "YEAR", "ANNUAL", ["SUBDIVISION"])
    return band.select("SUBDIVISION", "YEAR", "ANNUAL", "fitted", (F.col("fitted") - F.col("band_half_width")).alias("band_low"),
                       (F.col("fitted") + F.col("band_half_width")).alias("band_high"))


def trend_residuals(df: DataFrame) -> DataFrame:
    """Each calendar row's residual from its subdivision's annual trend line."""
    fit = line_fit(df, "YEAR", "ANNUAL", ["SUBDIVISION"]).select("SUBDIVISION", "slope", "intercept")
    rows = df.where(F.col("YEAR").isNotNull() & F.col("ANNUAL").isNotNull()).join(fit, "SUBDIVISION")
    return rows.select("SUBDIVISION", "YEAR", "ANNUAL",
                       (F.col("ANNUAL") - (F.col("intercept") + F.col("slope") * F.col("YEAR"))).alias("residual"))


def trend_diagnostics(df: DataFrame) -> DataFrame:
    """Per subdivision, residual checks of the annual trend (with the omnibus test)."""
    res = trend_residuals(df)
    mom = moment_diagnostics(res, "residual", ["SUBDIVISION"])
    dw = durbin_watson(res, "residual", ["SUBDIVISION"], ["YEAR", "ANNUAL"])
    return mom.join(dw, "SUBDIVISION").select("SUBDIVISION", "n", "skew", "kurtosis", "jarque_bera", "jb_p_value",
                                              "durbin_watson", "omnibus", "omnibus_p_value")


def rain_trend_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Per subdivision, skew, kurtosis, Jarque-Bera and Durbin-Watson of the trend residuals."""
    return trend_diagnostics(calendar(spark, tables)).drop("omnibus", "omnibus_p_value")


def seasonal_trend_job(df: DataFrame, out: str) -> DataFrame:
    """Whole job: publishes the monthly series, seasonal long table, month profile and trend table."""
    write_table(monthly_series(df), f"{out}/monthly_series")
    write_table(season_long(df), f"{out}/season_long")
    write_table(month_profile(df), f"{out}/month_profile")
    trend = write_table(annual_trend(df), f"{out}/annual_trend")
    return trend.select("SUBDIVISION", "n", "slope", "slope_p", "r_squared")


def seasonal_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Whole rainfall job into a fresh folder; returns each subdivision's trend summary."""
    return seasonal_trend_job(calendar(spark, tables), run_folder(spark, "seasonal_trend"))
