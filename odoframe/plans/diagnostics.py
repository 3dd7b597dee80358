"""Residual normality across the library's regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoframe.plans import panel, rainfall


def residual_omnibus_test(spark: SparkSession, tables: str) -> DataFrame:
    """D'Agostino-Pearson omnibus test of the residuals of the panel fits and the rainfall trends.

    One row per fitted model: the two panel models (source ``region_panel``)
    and every subdivision's annual trend (source ``rain_calendar``), with the
    residual count, skew, kurtosis, the K^2 statistic and its chi-square(2)
    p-value, as printed in a regression summary.
    """
    fits = panel.fit_models(panel.model_frame(panel.cleaned(spark, tables)))
    panel_rows = panel.residual_checks(fits).select(
        F.lit("region_panel").alias("source"), "model", "n", "skew", "kurtosis", "omnibus", "omnibus_p_value")
    rain_rows = rainfall.trend_diagnostics(rainfall.calendar(spark, tables)).select(
        F.lit("rain_calendar").alias("source"), F.col("SUBDIVISION").alias("model"), "n", "skew", "kurtosis",
        "omnibus", "omnibus_p_value")
    return panel_rows.unionByName(rain_rows)
