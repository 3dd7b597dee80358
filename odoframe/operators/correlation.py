"""Pairwise Pearson correlation over the rows where both columns are present."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOMENTS = "i int, j int, n long, mean_i double, mean_j double, sii double, sjj double, sij double, low_i double, high_i double, low_j double, high_j double"


def co_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts, means, squared deviations and ranges of every two columns over all batches of a task."""
    total = shift = low = high = None
    for batch in batches:
        values = batch.to_numpy(np.float64, na_value=np.nan)
        present = ~np.isnan(values)
        if shift is None:
            shift = np.where(present, values, 0).sum(0) / np.maximum(present.sum(0), 1)
        near = np.where(present, values - shift, 0)
        held = present.astype(np.float64)
        # entry (i, j) of each matrix is about column i where column j is present too
        sums = np.stack([held.T @ held, near.T @ held, near.T ** 2 @ held, near.T @ near])
        least, most = (np.stack([pick.reduce(values[rows], axis=0, initial=np.nan) for rows in present.T], axis=1) for pick in (np.fmin, np.fmax))
        total = sums if total is None else total + sums
        low, high = (least, most) if low is None else (np.fmin(low, least), np.fmax(high, most))
    if total is None:
        return
    i, j = np.triu_indices(len(shift))
    i, j = i[total[0][i, j] > 0], j[total[0][i, j] > 0]
    n, one, square, product = (m[i, j] for m in total)
    other, other_square = total[1][j, i], total[2][j, i]
    yield pd.DataFrame({
        "i": i, "j": j, "n": n.astype(np.int64), "mean_i": shift[i] + one / n, "mean_j": shift[j] + other / n,
        "sii": square - one ** 2 / n, "sjj": other_square - other ** 2 / n, "sij": product - one * other / n,
        "low_i": low[i, j], "high_i": high[i, j], "low_j": low[j, i], "high_j": high[j, i]})


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ordered pair (x, y), diagonal included: ``n`` and ``r``.

    Each task folds its rows into one matrix of co-moments; one small row per task
    and pair is shuffled, and the parts are merged around their common mean.
    r is NULL when n < 2 or either column is constant over the pair's rows.
    NULL and NaN count as missing, which ``DataFrame.stat.corr`` does not skip.
    """
    cols = list(cols)
    parts = df.select(*(F.col(f"`{c}`").cast("double").alias(f"c{k}") for k, c in enumerate(cols))).mapInPandas(co_moments, MOMENTS)
    pair = Window.partitionBy("i", "j")
    away_i, away_j = (F.col(m) - F.sum(F.col(m) * F.col("n")).over(pair) / F.sum("n").over(pair) for m in ("mean_i", "mean_j"))
    merged = parts.withColumns({"away_i": away_i, "away_j": away_j}).groupBy("i", "j").agg(
        F.sum("n").alias("n"), *(F.sum(F.col(f"s{a}{b}") + F.col("n") * F.col(f"away_{a}") * F.col(f"away_{b}")).alias(f"s{a}{b}") for a, b in ("ii", "jj", "ij")),
        ((F.min("low_i") < F.max("high_i")) & (F.min("low_j") < F.max("high_j"))).alias("vary"))
    r = F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sij") / F.sqrt(F.col("sii") * F.col("sjj")))))
    names = df.sparkSession.createDataFrame([(i, j, cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))], "i int, j int, x string, y string")
    one = names.join(merged, ["i", "j"], "left").select("x", "y", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.when(F.col("vary"), r).alias("r"))
    other = one.where(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "n", "r")
    return one.unionByName(other)
