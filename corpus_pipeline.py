"""Prepares a corpus for training: each stage keeps the documents that the next one works on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoframe.llm import decontaminate, exact_dedup, jaccard_join, mixing, quality
from odoframe.llm.bloom import split_by_list, without_listed
from odoframe.llm.queries import QUALITY_THRESHOLD
from odoframe.llm.scratch import Scratch
from odoframe.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model, learned from all labelled documents, scores below the threshold."""
    labels = read_table(spark, folder, "labels")
    # texts stay where they are: what moves to meet the labels is a few numbers per document
    _, known = split_by_list(docs, F.col("doc_id"), labels, "doc_id")
    known = known.select("doc_id", quality.statistics_of("text").alias("statistics"))
    rows = Scratch(spark, "quality-stage").write(quality.label_rows(known, labels, "quality"), "labelled")
    model = quality.fit_quality(rows)
    return docs.where(model.score(quality.statistics_of("text")) >= QUALITY_THRESHOLD)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    joined = jaccard_join.join_similar(docs)
    others = joined.where("id != component_id").select(F.col("id").alias("other"))
    return without_listed(docs, "doc_id", others, "other")


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = decontaminate.find_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias("leaking")).distinct()
    return without_listed(docs, "doc_id", Scratch(spark, "benchmark-stage").write(found, "leaking"), "leaking")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents until every source has its share; ``copy`` numbers the repeats from 1."""
    mixed = mixing.mix(docs, weights=(3, 1, 2), share=1.5).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_distinct_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``, each stage written before the next one reads it."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for position, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, folder), f"stage-{position}")
        scratch.drop(f"stage-{position - 1}")
    return docs
