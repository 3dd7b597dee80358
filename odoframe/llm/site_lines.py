"""Dropping the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoframe.llm.scratch import Scratch


def drop_site_boilerplate(pages: DataFrame, most: float = 0.05, least_pages: int = 2, *, site_col: str = "source",
                          text_col: str = "text") -> DataFrame:
    """Returns ``pages`` with their text freed of boilerplate, plus ``n_lines`` and ``n_dropped``.

    A line (split at line feeds, outer spaces ignored) is boilerplate on a site if
    more than ``most`` of the site's pages hold it, and at least ``least_pages`` do;
    the latter spares lines that don't repeat, which are a large share on small sites.
    Pages with the same text count as one, so copies of an article keep their lines.
    Blank lines stay.  Null texts count as pages without lines and stay null; pages
    of a null site form one site.  Input columns named ``n_lines`` or ``n_dropped``
    are replaced.

    Lines and texts are counted by 64-bit hash with partial sums before the shuffle, so a line
    on every page costs one row per task.  A site has at most (lines per page / most)
    such lines: they travel as one short array per site.
    """
    scratch, pages = Scratch(pages.sparkSession, "site-lines"), pages.drop("n_lines", "n_dropped")
    lines = F.split(F.col(text_col), "\n")
    held = F.filter(F.array_distinct(F.transform(lines, lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))), lambda x: x.isNotNull())
    site = F.col(site_col).alias("_site")
    distinct = pages.groupBy(site, F.xxhash64(text_col).alias("_text")).agg(F.first(held).alias("_held"))
    distinct = scratch.write(distinct, "distinct")
    counts = distinct.select("_site", F.explode("_held").alias("_line")).groupBy("_site", "_line").agg(F.count("*").alias("_n"))
    totals = distinct.groupBy("_site").agg(F.count("*").alias("_pages"))
    repeated = (
        counts.where(F.col("_n") >= least_pages).alias("c").join(totals.alias("t"), F.expr("c._site <=> t._site"))
        .where(F.col("_n") > most * F.col("_pages"))
        .groupBy("c._site").agg(F.collect_list("_line").alias("_repeated"))
    )
    repeated = scratch.write(repeated, "repeated")
    scratch.drop("distinct")
    kept = F.filter("_lines", lambda x: (F.trim(x) == "") | ~F.array_contains("_repeated", F.xxhash64(F.trim(x))))
    return (
        pages.join(repeated, F.col(site_col).eqNullSafe(F.col("_site")), "left")
        .withColumn("_lines", lines)
        .withColumn("_kept", F.when(F.col("_repeated").isNull(), F.col("_lines")).otherwise(kept))
        .withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).cast("long"))
        .withColumn(text_col, F.array_join("_kept", "\n"))
        .select(*pages.columns, "n_lines", "n_dropped")
    )
