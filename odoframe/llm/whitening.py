"""Whitening of embeddings: projections on the principal directions, scaled to variance one.

Entries are rounded down to whole steps, so sums are exact and don't depend on the order of
rows.  Each distinct vector counts once.  Tasks reduce their centred rows to a triangular
factor each, factors are stacked and reduced again, and the last one, as wide as a vector,
is taken apart on the driver (``bidiagonal``).  The covariance is never formed, which would
lose half of the digits of small variances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odoframe.llm.bidiagonal import leading_directions
from odoframe.llm.scratch import Scratch

STEPS = 256
#: Rows reduced at once; bounds what a task holds.
BLOCK_ROWS = 8192


def in_steps(vector: Column, steps: int = STEPS) -> Column:
    """The vector's entries in whole steps, rounded down; null if it is null, empty, or has a null or non-finite entry."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when((F.size(vector) > 0) & ~broken, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _reduce(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def _triangular_factor(distinct: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the centred rows, up to signs; what reaches the driver grows with the root of the partitions."""
    width = len(mean)
    groups = int(distinct.rdd.getNumPartitions() ** 0.5) + 1

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.zeros((0, width))
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = np.vstack(batch.steps.iloc[at:at + BLOCK_ROWS].to_list()) - mean
                factor = _reduce(np.vstack([factor, rows]))
        yield pd.DataFrame({"factor": [factor.tobytes()]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        factor = np.zeros((0, width))
        for part in group.factor:
            factor = _reduce(np.vstack([factor, np.frombuffer(part).reshape(-1, width)]))
        return pd.DataFrame({"factor": [factor.tobytes()]})

    parts = distinct.select("steps").mapInPandas(reduce_rows, "factor binary").withColumn("part", F.spark_partition_id() % groups)
    factor = np.zeros((0, width))
    for row in parts.groupBy("part").applyInPandas(merge, "factor binary").toLocalIterator():
        factor = _reduce(np.vstack([factor, np.frombuffer(row.factor).reshape(-1, width)]))
    return np.vstack([factor, np.zeros((max(0, width - len(factor)), width))])


def whiten(rows: DataFrame, components: int = 4, *, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = STEPS) -> DataFrame:
    """One row per row of ``rows`` and component: ``id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``n`` distinct vectors were learned from; ``deviation`` is the exact sum over dimensions
    of (n * entry - sum)^2, entries in whole steps; ``explained`` is the component's share of
    the variance; ``identity_error`` is the largest difference between the covariance of the
    whitened distinct vectors and the identity.  Components are numbered by falling variance;
    those without variance are left out, so equal vectors alone give no rows.  Left out are
    also vectors that are null, empty, shorter than the longest, or have a null or non-finite
    entry.  Rows that repeat an id are whitened each.
    """
    scratch = Scratch(rows.sparkSession, "whitening")
    usable = rows.select(F.col(id_col).alias("id"), in_steps(F.col(vector_col), steps).alias("steps")).where("steps is not null")
    width = usable.agg(F.max(F.size("steps"))).first()[0] or 0
    usable = usable.where(F.size("steps") == width)
    distinct = scratch.write(usable.select("steps").distinct(), "distinct")
    sums = distinct.agg(F.count("*"), *(F.sum(F.col("steps")[i]) for i in range(width)), F.max(F.array_max("steps")), F.min(F.array_min("steps"))).first()
    n, total = sums[0], list(sums[1:width + 1])
    mean = np.array([s / n for s in total])
    found = leading_directions(_triangular_factor(distinct, mean), components) if n else None
    scale = found.vectors * np.sqrt(n / found.squares) if n else np.zeros((0, 0))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.vstack(vectors.to_list()) - mean) @ scale) if len(vectors) else [])

    count = scale.shape[1]
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    value = [F.col("whitened")[i] for i in range(count)]
    error = 0.0
    if pairs:
        projected = scratch.write(distinct.select(project("steps").alias("whitened")), "projected")
        means = projected.agg(*(F.avg(v) for v in value)).first()
        products = projected.agg(*(F.avg((value[i] - means[i]) * (value[j] - means[j])) for i, j in pairs)).first()
        error = max(abs(p - (i == j)) for p, (i, j) in zip(products, pairs, strict=True))
        scratch.drop("projected")
    scratch.drop("distinct")

    # squares outgrow 64 bits where n times the range of the entries does
    number = "long" if n and width * (n * (sums[-2] - sums[-1])) ** 2 < 2 ** 63 else "decimal(38,0)"
    off = F.zip_with("steps", F.array(*(F.lit(s) for s in total)).cast(f"array<{number}>"), lambda x, s: x * F.lit(n).cast(number) - s)
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)" if number != "long" else "long"), lambda a, x: (a + x * x).cast(number))
    shares = F.array(*(F.lit(float(s / found.total)) for s in found.squares)) if count else F.array().cast("array<double>")
    each = usable.select("id", deviation.cast("decimal(38,0)").alias("deviation"), project("steps").alias("whitened") if count else F.array().cast("array<double>").alias("whitened"))
    return each.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
