"""The operators applied to a folder of tables, over whole tables and whole texts."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoframe.llm import decontaminate, exact_dedup, jaccard_join, katz, mixing, private_data, quality, site_lines, token_files, whitening
from odoframe.llm.scratch import Scratch
from odoframe.session import run_folder
from odoframe.sources.tables import read_table

QUALITY_THRESHOLD = 0.3


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document freed of the lines that over 5% of its source's documents hold."""
    return site_lines.drop_site_boilerplate(read_table(spark, folder, "documents")).select("doc_id", "source", "n_lines", "n_dropped", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document, sources weighing 3, 1, 2 in turn."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the basic kinds' spans."""
    found = private_data.find_private_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s.kind.isin(*private_data.BASE_KINDS))
    return found.select(
        "doc_id", *(private_data.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in private_data.BASE_KINDS),
        F.sha2(private_data.list_spans(base), 256).alias("base_sha256"), private_data.list_spans(F.col("spans")).alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have identical texts, and which of each group stays."""
    copies = exact_dedup.find_copies(read_table(spark, folder, "documents"))
    return copies.select(F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def held_out(folds: int) -> Column:
    """Whether a document is kept from learning: one in ``folds``, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document from a model that learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", quality.statistics_of("text").alias("statistics"))
    stats = Scratch(spark, "quality").write(docs, "statistics")
    model = quality.fit_quality(quality.label_rows(stats.where(~held_out(5)), read_table(spark, folder, "labels"), "quality"))
    scored = stats.select("doc_id", held_out(5).alias("held_out"), model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, whole or nearly so."""
    return decontaminate.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return jaccard_join.join_similar(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a model of nine tenths of the corpus, beside a plain count of words."""
    scores = katz.score_texts(read_table(spark, folder, "documents").withColumn("learn", ~held_out(10)), "learn")
    return scores.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four directions in which embeddings vary most, scaled to variance one."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"), 4)
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def token_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in the whole corpus, and a checksum of them, read back from token files.

    The tokenizer lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    target = run_folder(spark, "corpus-ids")
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    token_files.write_token_files(read_table(spark, folder, "documents"), target, tokenizer, end_id=0)
    return token_files.read_token_files(spark, target).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
