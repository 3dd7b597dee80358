"""Used-car listing jobs: cleaning, profiling, distributions and value retention.

The headline question is which models keep their price best as mileage
grows: listings are cleaned, rare models removed, mileage cut into eight
quantile tiers over the remaining rows, and each model's median price per tier
compared with its own lowest tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoframe.functions.numeric import log_positive
from odoframe.functions.text import strip_ws
from odoframe.operators.cleaning import nullify_where
from odoframe.operators.correlation import correlation_matrix
from odoframe.operators.distributions import (
    assign_tier,
    auto_histogram,
    kernel_density,
    normal_comparison,
    quantile_edges,
)
from odoframe.operators.profiling import cardinality, column_profile, describe, value_counts
from odoframe.operators.ranking import exact_quantiles, rank_ascending
from odoframe.operators.regression import line_fit, polynomial_fit, polynomial_value
from odoframe.operators.reshape import melt
from odoframe.operators.resampling import bootstrap_mean_ci
from odoframe.session import run_folder
from odoframe.sources.tables import read_table, write_table

NUMERIC = ["year", "price", "mileage", "tax", "mpg", "engineSize"]
CATEGORICAL = ["model", "year", "transmission", "fuelType"]
# The model whose fuel-economy figure is a known false reading.
FALSE_MPG_MODEL = "Volta e"
# A model needs strictly more listings than this to be compared.
MIN_MODEL_ROWS = 500
TIERS = 8


def raw_listings(spark: SparkSession, tables: str) -> DataFrame:
    """The listings table as stored."""
    return read_table(spark, tables, "car_listings")


def trim_models(df: DataFrame) -> DataFrame:
    """Model names without leading or trailing white space of any kind."""
    return df.withColumn("model", strip_ws("model"))


def clean(df: DataFrame) -> DataFrame:
    """Trims model names and blanks the false fuel-economy reading of one model."""
    return nullify_where(trim_models(df), "mpg", F.col("model") == FALSE_MPG_MODEL)


def cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """Listings of ``tables`` after :func:`clean`."""
    return clean(raw_listings(spark, tables))


def frequent(df: DataFrame, more_than: int = MIN_MODEL_ROWS) -> DataFrame:
    """Models with strictly more than ``more_than`` rows."""
    return (df.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .where(F.col("rows") > more_than))


def keep_frequent(df: DataFrame, more_than: int = MIN_MODEL_ROWS) -> DataFrame:
    """Rows of frequent models (a semi-join against the small per-model counts)."""
    return df.join(frequent(df, more_than).select("model"), "model", "left_semi")


def kept(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned listings of the models with enough rows to compare."""
    return keep_frequent(cleaned(spark, tables))


# ---- cleaning and profiles --------------------------------------------------

def clean_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned listings, written as a table and read back."""
    return write_table(cleaned(spark, tables), run_folder(spark, "clean_listings"))


def describe_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, spread, quartiles and extremes of every numeric listing column."""
    return describe(cleaned(spark, tables), NUMERIC)


def listing_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Type, rows, non-NULL and NULL counts of every raw listing column."""
    return column_profile(raw_listings(spark, tables))


def listing_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct values of each categorical column after trimming model names."""
    return cardinality(cleaned(spark, tables), CATEGORICAL).select(
        "column_name", F.col("distinct_non_null").alias("distinct_values"))


def listing_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Value frequencies overall and within the high fuel-economy slices."""
    t = trim_models(raw_listings(spark, tables))
    return (value_counts(t, CATEGORICAL, "all")
            .unionByName(value_counts(t.where(F.col("mpg") > 100), ["fuelType"], "mpg>100"))
            .unionByName(value_counts(t.where(F.col("mpg") > 400), ["model"], "mpg>400")))


def listing_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Automatic-width histograms of price, mileage, tax, fuel economy and engine size."""
    long = melt(cleaned(spark, tables), [], ["price", "mileage", "tax", "mpg", "engineSize"], "column_name", "value")
    return auto_histogram(long, "value", ["column_name"])


def listing_price_density(spark: SparkSession, tables: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of price on an even 200-point grid."""
    return kernel_density(cleaned(spark, tables), "price", points)


def listing_price_ecdf_normal(spark: SparkSession, tables: str) -> DataFrame:
    """ECDF of price and log price next to the values a fitted normal expects."""
    c = cleaned(spark, tables)
    long = c.select(F.explode(F.array(
        F.struct(F.lit("price").alias("series"), F.col("price").cast("double").alias("v")),
        F.struct(F.lit("ln_price").alias("series"), log_positive(F.col("price").cast("double")).alias("v")),
    )).alias("_s")).select("_s.*")
    return normal_comparison(long, "v", ["series"], ddof=1)


def listing_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric listing columns."""
    return correlation_matrix(cleaned(spark, tables), NUMERIC)


def frequent_models(spark: SparkSession, tables: str) -> DataFrame:
    """Models with strictly more than 500 listings."""
    return frequent(cleaned(spark, tables))


# ---- value retention ----------------------------------------------------------

def tiered(df: DataFrame, q: int = TIERS) -> tuple[DataFrame, list[float]]:
    """Adds ``tier`` from the q-quantile edges of mileage over ``df`` (edges must differ)."""
    edges = quantile_edges(df, "mileage", q)
    return df.withColumn("tier", assign_tier(F.col("mileage"), edges)), edges


def tier_table(spark: SparkSession, edges: list[float]) -> DataFrame:
    """One row per tier with its edges; no rows when there were no values to cut."""
    return spark.createDataFrame([(t, float(edges[t]), float(edges[t + 1])) for t in range(len(edges) - 1)],
                                 "tier int, lower double, upper double")


def mileage_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Eight quantile tiers of mileage over the frequent models: edges and row counts."""
    rows, edges = tiered(kept(spark, tables))
    counts = rows.groupBy("tier").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return (tier_table(spark, edges).join(counts, "tier", "left")
            .select("tier", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .orderBy("tier"))


def median_grid(rows: DataFrame, q: int = TIERS) -> DataFrame:
    """Median price per (model, tier) over the full model x tier grid; empty cells NULL."""
    med = exact_quantiles(rows, ["model", "tier"], "price", [0.5], ["median_price"])
    grid = rows.select("model").distinct().withColumn("tier", F.explode(F.sequence(F.lit(0), F.lit(q - 1))))
    return (grid.join(med, ["model", "tier"], "left")
            .select("model", "tier", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"), "median_price"))


def model_tier_median_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Median price per frequent model and mileage tier, empty cells included."""
    rows, _ = tiered(kept(spark, tables))
    return median_grid(rows)


def retention_ranks(grid: DataFrame) -> DataFrame:
    """Ratio of each tier's median to the model's tier-0 median, and its rank within the tier."""
    w = Window.partitionBy("model")
    base = F.max(F.when(F.col("tier") == 0, F.col("median_price"))).over(w)
    ratios = grid.withColumn("ratio", F.try_divide(F.col("median_price"), F.when(base != 0, base))).where(
        F.col("tier") >= 1)
    return rank_ascending(ratios, ["tier"], "ratio").select("model", "tier", "ratio", F.col("rank").cast("int"))


def tier_retention_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Each model's price kept in every higher tier, relative to its lowest tier, and its rank."""
    rows, _ = tiered(kept(spark, tables))
    return retention_ranks(median_grid(rows))


def average_rank(ranks: DataFrame) -> DataFrame:
    """Mean non-NULL rank per model and its position (1 = keeps value best)."""
    per_model = ranks.groupBy("model").agg(F.avg("rank").alias("average_rank"),
                                           F.count("rank").cast("bigint").alias("tiers_ranked"))
    w = Window.orderBy(F.col("average_rank").desc_nulls_last())
    return per_model.withColumn("position", F.when(F.col("average_rank").isNotNull(), F.rank().over(w)).cast("int"))


def value_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Whole job: clean, keep frequent models, tier mileage, rank retention per tier, average."""
    rows, _ = tiered(kept(spark, tables))
    return average_rank(retention_ranks(median_grid(rows))).orderBy(F.col("position").asc_nulls_last(), "model")


# ---- price against mileage --------------------------------------------------

def price_mileage_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares lines of price on mileage and on log mileage, with their band at the mean."""
    k = kept(spark, tables).select(F.col("price").cast("double").alias("price"),
                                   F.col("mileage").cast("double").alias("mileage"),
                                   log_positive(F.col("mileage").cast("double")).alias("ln_mileage"))
    long = k.select("price", F.explode(F.array(
        F.struct(F.lit("mileage").alias("regressor"), F.col("mileage").alias("x")),
        F.struct(F.lit("ln_mileage").alias("regressor"), F.col("ln_mileage").alias("x")))).alias("_s")).select(
        "price", "_s.*")
    fit = line_fit(long, "x", "price", ["regressor"])
    return fit.select("regressor", "n", "slope", "intercept", "r_squared", F.col("slope_se").alias("slope_std_error"),
                      (F.col("_tq") * F.col("s") / F.sqrt(F.col("n").cast("double"))).alias("band_at_mean"))


def price_mileage_residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Each listing's residual from degree-1 and degree-2 fits of price on log mileage."""
    k = kept(spark, tables).withColumn("_x", log_positive(F.col("mileage").cast("double")))
    parts = []
    for order in (1, 2):
        centre, coefs = polynomial_fit(k, "_x", "price", order) or (None, [])
        fitted = polynomial_value(F.col("_x"), centre, coefs)
        parts.append(k.where(F.col("_x").isNotNull()).select(
            F.lit(order).alias("order"), "model", "mileage", "price", fitted.alias("fitted"),
            (F.col("price") - fitted).alias("residual")))
    return parts[0].unionByName(parts[1])


def model_year_price_ci(spark: SparkSession, tables: str) -> DataFrame:
    """Mean price and mileage per frequent model and year, with a bootstrap interval of the price."""
    k = kept(spark, tables)
    ci = bootstrap_mean_ci(k, ["model", "year"], "price", replicates=1000)
    mil = k.groupBy("model", "year").agg(F.avg("mileage").alias("mean_mileage"))
    return ci.join(mil, ["model", "year"]).select(
        "model", "year", "n", F.col("mean").alias("mean_price"), "mean_mileage",
        F.col("ci_low").alias("price_ci_low"), F.col("ci_high").alias("price_ci_high"))


def model_year_mileage_ci(spark: SparkSession, tables: str) -> DataFrame:
    """Mean mileage per frequent model and year, with a bootstrap interval."""
    return bootstrap_mean_ci(kept(spark, tables), ["model", "year"], "mileage", replicates=1000)


def approx_price_quantiles_by_model(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Price deciles per model from ``percentile_approx`` (rank error at most n/accuracy)."""
    c = cleaned(spark, tables)
    probs = [d / 10 for d in range(1, 10)]
    g = c.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                               F.percentile_approx("price", probs, accuracy).alias("_q"))
    return g.select("model", "n", F.posexplode("_q")).select(
        "model", (F.col("pos") + 1).cast("int").alias("decile"), "n", F.col("col").cast("int").alias("price"))
