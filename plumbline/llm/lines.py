"""Remove boilerplate lines: those that stand on many different sites.

One pass builds a HyperLogLog sketch of the sites of every distinct line.  Where the
estimate is near the threshold, the sites are counted exactly.  A line over the
threshold stays only where it occurs first (smallest document id, then position),
so its content is not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.corpus import read_table

#: Single words shorter than this ("Yes.") also repeat by chance, so they must stand on WORD_SITES times as many sites.
MIN_CHARS = 20
WORD_SITES = 3


def _lines(docs: DataFrame, site: str, min_sites: int, min_chars: int) -> DataFrame:
    """Every line that is not blank, with the number of sites (``_least``) that makes it boilerplate."""
    text = F.trim(F.lower("_line"))
    word = (F.length(text) < min_chars) & ~text.rlike(r"\S\s+\S")
    return (docs.select("doc_id", F.xxhash64("text").alias("_text"), F.coalesce(site, F.lit("")).alias("_site"),
                        F.posexplode(F.split("text", "\n")).alias("_pos", "_line"))
            .where(F.col("_line").rlike(r"(?U)\S"))
            .select("doc_id", "_text", "_site", "_pos", F.xxhash64(text).alias("_hash"),
                    F.when(word, WORD_SITES * min_sites).otherwise(min_sites).alias("_least")))


def boilerplate(lines: DataFrame, lg_k: int = 10, margin: float = 0.5) -> DataFrame:
    """The hashes of lines on at least ``_least`` sites, with the place where each occurs first.

    Estimates within ``margin`` of the threshold, as a share of it, are replaced by exact counts.
    """
    spread = (lines.groupBy("_hash")
              .agg(F.hll_sketch_agg("_site", F.lit(lg_k)).alias("_sketch"),
                   F.min(F.struct("doc_id", "_pos")).alias("_first"), F.min("_least").alias("_least"))
              .select("_hash", "_first", "_least", F.hll_sketch_estimate("_sketch").alias("_sites"))
              .where(F.col("_sites") >= F.col("_least") * (1 - margin)))
    near = spread.where(F.col("_sites") <= F.col("_least") * (1 + margin))
    exact = (lines.join(near.select("_hash"), "_hash", "left_semi")
             .groupBy("_hash", "_site").agg(F.lit(1).alias("_one"))
             .groupBy("_hash").agg(F.count("*").alias("_exact")))
    return (spread.join(exact, "_hash", "left")
            .where(F.coalesce("_exact", "_sites") >= F.col("_least"))
            .select("_hash", "_first"))


def drop_boilerplate(docs: DataFrame, min_sites: int = 3, site: str = "source",
                     min_chars: int = MIN_CHARS, removed: str = "removed_lines") -> DataFrame:
    """``docs`` without repeats of lines that stand on ``min_sites`` or more sites.

    A single word of under ``min_chars`` characters must stand on WORD_SITES times as many.
    Lines are compared without case and outer spaces.  A null site counts as one site.
    Adds their number as column ``removed``; other columns pass through.  Null and empty texts stay as they are.
    A document whose every line goes has an empty text.  Rows repeated whole are treated alike.
    """
    lines = _lines(docs, site, min_sites, min_chars)
    gone = (lines.join(boilerplate(lines), "_hash")
            .where(F.struct("doc_id", "_pos") != F.col("_first"))
            .groupBy("doc_id", "_text").agg(F.collect_set("_pos").alias("_gone"))
            .withColumnRenamed("doc_id", "_doc"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    return (docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text")), "left")
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .withColumn(removed, F.coalesce(F.size("_gone"), F.lit(0)))
            .drop("_doc", "_text", "_gone"))


def clean_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate that it shares with other sites."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc_id", "text", "removed_lines")
