"""A quality score for documents, learned from labels.

Random Fourier features of simple text statistics approximate a Gaussian kernel.
Every task sums its part of the ridge regression's normal equations, so all labelled
rows take part and only sums travel.  Isotonic regression on scores from models that
haven't seen the row turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATISTICS = ("log words", "word length", "longest word", "distinct words", "commonest word", "repeated neighbours", "upper case", "digits", "spaces",
              "sentence marks", "symbols", "beyond ASCII", "capitalised words", "distinct lines", "log line length")
FOLDS = 4
#: Out-of-fold scores are counted in steps of 1 / STEPS between -1 and 2.
STEPS = 500

_CLASSES = np.full(256, 5, np.uint8)
for _k, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\x0b\x0c\r", b".,;:?'\"()-")):
    _CLASSES[list(_chars)] = _k
_CLASSES[128:] = 6
_CAPITALISED = re.compile(rb"(?:^|[\x09-\x0d\x20])[A-Z][a-z]")


def text_statistics(text: str | None) -> list[float]:
    """``STATISTICS`` of a whole text; zeros for null, empty and blank ones."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    _, upper, digits, spaces, marks, symbols, beyond = np.bincount(_CLASSES[np.frombuffer(data, np.uint8)], minlength=7) / len(data)
    counts, lines = Counter(words), data.split(b"\n")
    letters = len(data) * (1 - spaces)
    return [float(x) for x in (
        np.log1p(len(words)), min(letters / len(words), 50), np.log1p(max(map(len, counts))), len(counts) / len(words), max(counts.values()) / len(words),
        sum(map(eq, words, words[1:])) / len(words), upper, digits, spaces, marks, symbols, beyond,
        len(_CAPITALISED.findall(data)) / len(words), len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)))]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


@dataclass
class Kernel:
    """Maps statistics to random Fourier features after scaling them to mean 0 and deviation 1."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, mean: np.ndarray, deviation: np.ndarray, features: int, width: float, seed: int) -> Kernel:
        random = np.random.default_rng(seed)
        return cls(mean, np.where(deviation > 1e-9, deviation, 1.0), random.normal(0, 1 / width, (len(mean), features)), random.uniform(0, 2 * np.pi, features))

    def __call__(self, statistics: pd.Series) -> np.ndarray:
        scaled = np.clip((np.vstack(statistics.to_list()) - self.mean) / self.deviation, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])


@dataclass
class QualityModel:
    """Scores between 0 and 1: the likelihood of label 1."""

    kernel: Kernel | None
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, statistics: Column) -> Column:
        model = self

        @F.pandas_udf("double")
        def scores(values: pd.Series) -> pd.Series:
            if model.kernel is None or not len(values):
                return pd.Series(np.full(len(values), 0.5))
            return pd.Series(np.interp(model.kernel(values) @ model.weights, model.raw, model.calibrated))

        return scores(statistics)


def _sum_equations(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """Per fold, the products of features and label with each other, summed over all rows.

    Tasks emit one matrix per fold; about as many groups as a group has matrices add
    them up before the driver does, so neither gets more than the root of their number.
    """
    side = len(kernel.phases) + 2
    groups = int(rows.rdd.getNumPartitions() ** 0.5) + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, side, side))
        for batch in batches:
            if len(batch):
                full = np.hstack([kernel(batch.statistics), batch.label.to_numpy(float)[:, None]])
                for fold in range(FOLDS):
                    part = full[batch.fold.to_numpy() == fold]
                    sums[fold] += part.T @ part
        for fold in range(FOLDS):
            yield pd.DataFrame({"fold": [fold], "sums": [sums[fold].tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(side * side)
        for part in group.sums:
            total += np.frombuffer(part)
        return pd.DataFrame({"fold": group.fold[:1], "sums": [total.tobytes()]})

    parts = rows.mapInPandas(products, "fold int, sums binary").withColumn("part", F.spark_partition_id() % groups)
    sums = np.zeros((FOLDS, side * side))
    for row in parts.groupBy("fold", "part").applyInPandas(add, "fold int, sums binary").toLocalIterator():
        sums[row.fold] += np.frombuffer(row.sums)
    return sums.reshape(FOLDS, side, side)


def _solve(sums: np.ndarray, ridge: float) -> np.ndarray:
    features = len(sums) - 1
    penalty = np.eye(features) * ridge
    penalty[-1, -1] = 1e-6
    return np.linalg.solve(sums[:-1, :-1] + penalty, sums[:-1, -1])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def label_rows(statistics: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """The rows that ``fit_quality`` learns from: those of ``statistics`` whose id has a label.

    A document that is labelled more than once counts once, with its highest label.
    """
    once = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    return statistics.select(F.col(id_col).alias("id"), "statistics").join(once, "id")


def fit_quality(rows: DataFrame, *, features: int = 256, width: float = 4.0, ridge: float = 0.3, seed: int = 7) -> QualityModel:
    """Learns from rows of ``id``, ``statistics`` and ``label`` (0 or 1); rows with a null label are left out.

    Without any labelled row the model scores everything 0.5.
    """
    rows = rows.where("label is not null").select("statistics", "label", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"))
    each = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = rows.agg(F.count("*"), *(F.avg(x) for x in each), *(F.stddev_pop(x) for x in each)).first()
    if not moments[0]:
        return QualityModel(None, np.zeros(0), np.zeros(0), np.zeros(0))
    kernel = Kernel.draw(np.array(moments[1:len(each) + 1]), np.array(moments[len(each) + 1:]), features, width, seed)
    sums = _sum_equations(rows, kernel)
    unseen = np.array([_solve(sums.sum(0) - part, ridge) for part in sums])

    @F.pandas_udf("double")
    def unseen_score(statistics: pd.Series, fold: pd.Series) -> pd.Series:
        return pd.Series((kernel(statistics) * unseen[fold]).sum(1) if len(fold) else np.zeros(0))

    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), unseen_score("statistics", "fold"))) * STEPS)
    steps = rows.select(step.alias("step"), "label").groupBy("step").agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("step").toPandas()
    calibrated = isotonic(steps.label.to_numpy(float), steps.n.to_numpy(float))
    return QualityModel(kernel, _solve(sums.sum(0), ridge), steps.step.to_numpy() / STEPS, calibrated)
