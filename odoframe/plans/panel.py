"""Regional panel jobs: cleaning, profiles, distributions and the rival-trend forecast.

The headline question: once every product is scaled to pure alcohol, does
beer overtake vodka, and when?  Two fixed-effects models (each product on
squared time, the other products and region effects) give squared-time
coefficients that project each product's regional mean forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoframe.functions.numeric import log_positive, rescale
from odoframe.operators.cleaning import exclude_rows, impute_where, row_total
from odoframe.operators.correlation import correlation_matrix
from odoframe.operators.distributions import box_stats, histogram_with_edges, normal_comparison
from odoframe.operators.profiling import cardinality, coverage_by_group, describe, distinct_values, missingness
from odoframe.operators.regression import (
    durbin_watson_global,
    line_fit,
    moment_diagnostics,
    ols,
    polynomial_fit,
    polynomial_value,
)
from odoframe.operators.reshape import melt, scale_columns
from odoframe.operators.resampling import bootstrap_mean_ci, bootstrap_means
from odoframe.session import run_folder
from odoframe.sources.tables import read_table, write_table

PRODUCTS = ["wine", "beer", "vodka", "champagne", "brandy"]
EDGE_TOLERANCE = 1e-9
# Litres of pure alcohol per litre of each product.
ALCOHOL_FACTORS = {"wine": 0.116, "beer": 0.05, "vodka": 0.4, "champagne": 0.12, "brandy": 0.475}
# Outlier suspects inspected per product.
SUSPECTS_PER_PRODUCT = {"wine": 5, "beer": 4, "vodka": 1, "champagne": 4, "brandy": 1}
FIRST_YEAR = 1998
ANCHOR_YEAR_0 = 18
PROJECTION_STEPS = 12
BOOTSTRAP_YEAR = 2016


def removal_rules() -> list:
    """The fixed exclusions, matched on region exactly as stored."""
    region, year = F.col("region"), F.col("year")
    return [
        region == "Koltrava Republic",
        region.isin("Mirensk", "Republic of Tavrel") & (year < 2014),
        (region == "Republic of Ostreva") & ((year < 2001) | (year > 2007)),
    ]


def late_rule():
    """The removal of one region's wrong years, applied after the imputation."""
    return (F.col("region") == "Zaltarsky Krai") & (F.col("year") >= 2004) & (F.col("year") <= 2006)


def clean_first_rules(df: DataFrame) -> DataFrame:
    """Removals and the brandy imputation, before the wrong-years removal."""
    out = exclude_rows(df, removal_rules())
    return impute_where(out, "brandy", 0.8, F.col("region") == "Republic of Ostreva")


def clean(df: DataFrame) -> DataFrame:
    """All cleaning rules: removals, the brandy imputation and the wrong-years removal."""
    return exclude_rows(clean_first_rules(df), [late_rule()])


def raw_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The regional panel as stored."""
    return read_table(spark, tables, "region_panel")


def cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """The panel of ``tables`` after :func:`clean`."""
    return clean(raw_panel(spark, tables))


def scaled(df: DataFrame) -> DataFrame:
    """Every product converted to litres of pure alcohol."""
    return scale_columns(df, ALCOHOL_FACTORS)


# ---- cleaning and profiles --------------------------------------------------

def clean_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned panel, written as a table and read back."""
    return write_table(cleaned(spark, tables), run_folder(spark, "clean_panel"))


def panel_coverage_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and non-NULL counts of each product per region, with the year span."""
    return coverage_by_group(raw_panel(spark, tables), ["region"], PRODUCTS,
                             F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def panel_regions(spark: SparkSession, tables: str) -> DataFrame:
    """The region names as stored, to spot spellings that need cleaning."""
    return distinct_values(raw_panel(spark, tables), "region")


def panel_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Ten equal-width bins of each product's sales before cleaning, to see their distributions and outliers.

    Edges are computed, so a value that lies below one by rounding alone counts as lying on it.
    """
    rows = long_form(raw_panel(spark, tables)).where("value is not null").select("type", F.col("value").cast("double"))
    ranges = rows.groupBy("type").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).withColumn("bins", F.lit(10))
    return histogram_with_edges(rows.withColumn("value", F.col("value") + EDGE_TOLERANCE), ["type"], "value", ranges)


def panel_missingness_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Which products are missing together per region, with rows and year span."""
    return missingness(raw_panel(spark, tables), ["region"], PRODUCTS, "year")


def panel_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct values per panel column, with and without the missing value."""
    return cardinality(raw_panel(spark, tables), ["year", "region"] + PRODUCTS)


def describe_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, spread, quartiles and extremes of every numeric panel column."""
    return describe(raw_panel(spark, tables), ["year"] + PRODUCTS)


def long_form(df: DataFrame) -> DataFrame:
    """One row per panel row and product (NULL values kept)."""
    return melt(df.select("year", "region", *PRODUCTS), ["year", "region"], PRODUCTS, "type", "value")


def panel_long(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned panel in long form."""
    return long_form(cleaned(spark, tables))


def panel_scaled_long(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned panel scaled to pure alcohol, in long form."""
    return long_form(scaled(cleaned(spark, tables)))


def panel_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Box-plot numbers per product over the cleaned panel."""
    return box_stats(panel_long(spark, tables), "value", ["type"])


def outlier_context(df: DataFrame, suspects_per_product: dict[str, int]) -> DataFrame:
    """Each product's top suspects joined with their region's whole series.

    Suspects come from ``orderBy(...).limit(k)`` per product, which Spark runs
    as a per-partition top-k merged at the end; the suspects (a few rows) are
    then broadcast against the table by region.
    """
    parts = []
    for p, k in suspects_per_product.items():
        top = (df.where(F.col(p).isNotNull() & F.col("region").isNotNull())
               .orderBy(F.col(p).desc(), F.col("year").asc(), F.col("region").cast("binary").asc()).limit(k)
               .select(F.lit(p).alias("type"), "region", F.col("year").alias("suspect_year"),
                       F.col(p).alias("suspect_value"), F.col("year").alias("_y"), F.col(p).alias("_v")))
        parts.append(top)
    suspects = parts[0]
    for t in parts[1:]:
        suspects = suspects.unionByName(t)
    w = Window.partitionBy("type").orderBy(F.col("_v").desc(), F.col("_y").asc(), F.col("region").cast("binary"))
    suspects = suspects.withColumn("suspect_rank", F.row_number().over(w).cast("int")).drop("_y", "_v")
    series = long_form(df).where(F.col("region").isNotNull())
    return (F.broadcast(suspects).join(series, ["type", "region"])
            .select("type", "suspect_rank", "region", "suspect_year", "suspect_value", "year", "value"))


def panel_outlier_context(spark: SparkSession, tables: str) -> DataFrame:
    """Each product's top suspects with their region's whole series."""
    return outlier_context(clean_first_rules(raw_panel(spark, tables)), SUSPECTS_PER_PRODUCT)


def panel_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pairwise Pearson correlations of year and the five products."""
    return correlation_matrix(cleaned(spark, tables), ["year"] + PRODUCTS)


def panel_ecdf_normal(spark: SparkSession, tables: str) -> DataFrame:
    """ECDF of each product, raw and transformed, next to a fitted normal (population sd)."""
    c = cleaned(spark, tables)
    series = [(p, F.col(p)) for p in PRODUCTS] + [
        ("sqrt_wine", rescale(F.col("wine"), 0.5)),
        ("log_champagne", log_positive(F.col("champagne"))),
        ("log_brandy", log_positive(F.col("brandy")))]
    long = c.select(F.explode(F.array(*[F.struct(F.lit(n).alias("series"), e.cast("double").alias("v"))
                                        for n, e in series])).alias("_s")).select("_s.*")
    return normal_comparison(long, "v", ["series"], ddof=0)


def panel_yearly_mean_ci(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly mean of each product with a 95% bootstrap interval."""
    return bootstrap_mean_ci(panel_long(spark, tables), ["type", "year"], "value", replicates=1000)


def panel_vodka_vs_rest(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares line of the non-vodka total on vodka."""
    c = cleaned(spark, tables).withColumn("no_vodka", row_total(["wine", "beer", "champagne", "brandy"]))
    fit = line_fit(c, "vodka", "no_vodka")
    return fit.select("n", "slope", "intercept", "r_squared", F.col("slope_se").alias("slope_std_error"))


def panel_brandy_vs_wines(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares lines of champagne and of wine on brandy: do regions that buy one buy the other?"""
    pairs = melt(cleaned(spark, tables), ["brandy"], ["champagne", "wine"], "type", "value")
    return line_fit(pairs, "brandy", "value", ["type"]).select(
        "type", "n", "slope", "intercept", "r_squared", F.col("slope_se").alias("slope_std_error"))


def panel_brandy_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares lines of brandy on champagne and on wine: which of them can a regression do without?"""
    pairs = melt(cleaned(spark, tables), ["brandy"], ["champagne", "wine"], "regressor", "value")
    return line_fit(pairs, "value", "brandy", ["regressor"]).select(
        "regressor", "n", "slope", "intercept", "r_squared", F.col("slope_se").alias("slope_std_error"))


def panel_polynomial_residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Residuals of scaled beer and vodka from degree-1 and degree-2 year trends."""
    s = scaled(cleaned(spark, tables))
    parts = []
    for t in ("beer", "vodka"):
        rows = s.where(F.col(t).isNotNull())
        for order in (1, 2):
            centre, coefs = polynomial_fit(rows, "year", t, order) or (None, [])
            fitted = polynomial_value(F.col("year"), centre, coefs)
            parts.append(rows.select(F.lit(t).alias("type"), F.lit(order).alias("order"), "year", "region",
                                     F.col(t).alias("value"), fitted.alias("fitted"),
                                     (F.col(t) - fitted).alias("residual")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bootstrap_difference(df: DataFrame, a: str, b: str, replicates: int = 10000, seed: int = 15) -> DataFrame:
    """Share of replicates in which mean(a) - mean(b) > 0, resampling the columns independently."""
    long = df.select(F.explode(F.array(F.struct(F.lit(a).alias("col"), F.col(a).cast("double").alias("v")),
                                       F.struct(F.lit(b).alias("col"), F.col(b).cast("double").alias("v"))))
                     .alias("_s")).select("_s.*")
    means = bootstrap_means(long, ["col"], "v", replicates, seed).agg(
        *(F.max(F.when(F.col("col") == name, F.col("means"))).alias(side) for name, side in ((a, "_a"), (b, "_b"))))
    ahead = F.filter(F.zip_with("_a", "_b", lambda x, y: x > y), lambda won: won)
    share = means.select(F.coalesce(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), F.size(ahead)), F.lit(0)).alias("_ahead"))
    observed = df.agg((F.avg(a) - F.avg(b)).alias("observed_difference"))
    return observed.withColumn("_k", F.lit(0)).join(share.withColumn("_k", F.lit(0)), "_k").select(
        F.lit(replicates).cast("bigint").alias("replicates"), "observed_difference",
        F.bround(F.col("_ahead") * 100.0 / replicates, 2).alias("pct_vodka_ahead"))


def panel_bootstrap_difference(spark: SparkSession, tables: str) -> DataFrame:
    """How often scaled vodka's 2016 mean beats beer's over 10,000 bootstrap replicates."""
    s = scaled(cleaned(spark, tables)).where(F.col("year") == BOOTSTRAP_YEAR)
    return bootstrap_difference(s, "vodka", "beer")


# ---- the rival fixed-effects models -----------------------------------------

def model_frame(df: DataFrame) -> DataFrame:
    """Scaled cleaned panel with squared time since 1998 and log champagne."""
    s = scaled(df)
    return (s.withColumn("year_0", F.col("year") - FIRST_YEAR)
            .withColumn("year_0_sq", (F.col("year_0") * F.col("year_0")).cast("double"))
            .withColumn("champagne_log", log_positive(F.col("champagne"))))


MODELS = {
    "vodka": ("vodka", ["year_0_sq", "beer", "wine", "champagne_log"]),
    "beer": ("beer", ["year_0_sq", "vodka", "wine", "champagne_log"]),
}


def fit_models(frame: DataFrame) -> dict:
    """Both rival fixed-effects models (vodka and beer) over a model frame."""
    return {name: ols(frame, y, xs, group="region", keep=["year"]) for name, (y, xs) in MODELS.items()}


def _with_model(fits: dict, attr: str) -> DataFrame:
    out = None
    for name, fit in fits.items():
        part = getattr(fit, attr).select(F.lit(name).alias("model"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def panel_fixed_effects_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Every coefficient of both fixed-effects models with its inference."""
    return _with_model(fit_models(model_frame(cleaned(spark, tables))), "coefficients")


def panel_fit_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Size, explained variance, F test and information criteria of both models."""
    return _with_model(fit_models(model_frame(cleaned(spark, tables))), "summary")


def residual_checks(fits: dict) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera, Durbin-Watson and omnibus of each model's residuals."""
    spark = next(iter(fits.values())).summary.sparkSession
    rows = []
    for name, fit in fits.items():
        y = MODELS[name][0]
        mom = moment_diagnostics(fit.residuals, "residual").first()
        dw = durbin_watson_global(fit.residuals, "residual", ["year", F.col("region").cast("binary"), y])
        rows.append((name, mom["n"], mom["skew"], mom["kurtosis"], mom["jarque_bera"], mom["jb_p_value"], dw,
                     mom["omnibus"], mom["omnibus_p_value"]))
    return spark.createDataFrame(rows, "model string, n bigint, skew double, kurtosis double, jarque_bera double, "
                                       "jb_p_value double, durbin_watson double, omnibus double, "
                                       "omnibus_p_value double")


def panel_residual_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Residual checks of both fixed-effects models."""
    return residual_checks(fit_models(model_frame(cleaned(spark, tables)))).drop("omnibus", "omnibus_p_value")


def projection(frame: DataFrame, fits: dict, anchor: int = ANCHOR_YEAR_0, steps: int = PROJECTION_STEPS,
               form: str = "shifted") -> DataFrame:
    """Anchor-year regional means plus each model's squared-time coefficient times a time term.

    ``form="shifted"`` uses h^2 with h = year_0 - anchor (the study's projection);
    ``form="model"`` uses year_0^2 - anchor^2, the change the fitted t^2 term implies.
    """
    spark = frame.sparkSession
    base = frame.where(F.col("year_0") == anchor).agg(F.avg("vodka").alias("bv"), F.avg("beer").alias("bb"))
    bv_beta, bb_beta = fits["vodka"].beta["year_0_sq"], fits["beer"].beta["year_0_sq"]
    years = spark.range(anchor, anchor + steps).select(F.col("id").cast("int").alias("year_0"))
    if form == "model":
        h2 = (F.pow(F.col("year_0"), 2) - anchor * anchor).cast("double")
    else:
        h2 = F.pow(F.col("year_0") - anchor, 2).cast("double")
    return (years.withColumn("_k", F.lit(0)).join(base.withColumn("_k", F.lit(0)), "_k")
            .select("year_0", (F.col("year_0") + FIRST_YEAR).cast("int").alias("year"),
                    (F.col("bv") + F.lit(bv_beta) * h2).alias("vodka_prediction"),
                    (F.col("bb") + F.lit(bb_beta) * h2).alias("beer_prediction"))
            .orderBy("year_0"))


def panel_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Twelve-year projections of scaled vodka and beer regional means."""
    frame = model_frame(cleaned(spark, tables))
    return projection(frame, fit_models(frame))


def region_projection(frame: DataFrame, fits: dict, anchor: int = ANCHOR_YEAR_0,
                      steps: int = PROJECTION_STEPS) -> DataFrame:
    """Per region: its anchor-year scaled vodka and beer plus each model's squared-time term.

    The region's anchor-year value is the mean of its non-NULL rows that year
    (repeats counted); years follow the shifted form h = year_0 - anchor.
    """
    base = (frame.where((F.col("year_0") == anchor) & F.col("region").isNotNull())
            .groupBy("region").agg(F.avg("vodka").alias("bv"), F.avg("beer").alias("bb")))
    bv_beta, bb_beta = fits["vodka"].beta["year_0_sq"], fits["beer"].beta["year_0_sq"]
    rows = base.withColumn("year_0", F.explode(F.sequence(F.lit(anchor), F.lit(anchor + steps - 1))))
    h2 = F.pow(F.col("year_0") - anchor, 2).cast("double")
    out = rows.select("region", "year_0", (F.col("year_0") + FIRST_YEAR).cast("int").alias("year"),
                      (F.col("bv") + F.lit(bv_beta) * h2).alias("vodka_prediction"),
                      (F.col("bb") + F.lit(bb_beta) * h2).alias("beer_prediction"))
    return out.withColumn("beer_leads", F.col("beer_prediction") > F.col("vodka_prediction"))


def panel_region_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Per region and projected year: scaled vodka and beer from the region's 2016 level, and which leads."""
    frame = model_frame(cleaned(spark, tables))
    return region_projection(frame, fit_models(frame))


def first_crossover(proj: DataFrame) -> DataFrame:
    """First projected year in which beer exceeds vodka (NULL if never)."""
    first = proj.agg(F.min(F.when(F.col("beer_prediction") > F.col("vodka_prediction"), F.col("year_0")))
                     .alias("crossover_year_0"))
    return first.select(F.col("crossover_year_0").cast("int"),
                        (F.col("crossover_year_0") + FIRST_YEAR).cast("int").alias("crossover_year"))


def panel_first_crossover(spark: SparkSession, tables: str) -> DataFrame:
    """First projected year in which beer's regional mean exceeds vodka's."""
    return first_crossover(panel_projection(spark, tables))


def forecast(raw: DataFrame, out: str) -> DataFrame:
    """Whole job: clean, scale, fit both models, project; publishes every intermediate table."""
    cleaned_table = write_table(clean(raw), f"{out}/clean_panel")
    frame = model_frame(cleaned_table)
    fits = fit_models(frame)
    for name, fit in fits.items():
        write_table(fit.coefficients, f"{out}/coefficients_{name}")
    proj = write_table(projection(frame, fits), f"{out}/projection")
    return proj.withColumn("beer_leads", F.col("beer_prediction") > F.col("vodka_prediction")).orderBy("year_0")


def panel_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Whole panel job into a fresh folder; returns the projection and which product leads."""
    return forecast(raw_panel(spark, tables), run_folder(spark, "panel_forecast"))
