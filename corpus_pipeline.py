"""Prepare a corpus for training: filter, clean, deduplicate, decontaminate and pack it.

``run`` takes the documents through all STAGES.  Each stage reads what the one before
wrote, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import decontamination, lines, packing, simhash, toxicity
from plumbline.llm.corpus import read_table
from plumbline.session import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones among them, does not find toxic."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    scored = toxicity.with_evidence(docs, model, "_evidence")
    return scored.where(toxicity.score(F.col("_evidence"), model) < 0.7).drop("_evidence")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many sites repeat; those that held nothing else are gone."""
    removed = "removed_lines"
    while removed in docs.columns:
        removed = f"_{removed}"
    cleaned = lines.drop_boilerplate(docs, removed=removed)
    changed = F.col(removed) > 0
    return (cleaned.where(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def _row_key() -> Column:
    """What tells rows apart that share an id or have none: the id, if any, then the text."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                    F.xxhash64("text").alias("hash"), F.coalesce(F.octet_length("text"), F.lit(-1)).alias("size"))


def _written(df: DataFrame) -> DataFrame:
    """``df`` read back from shared storage, so that Spark knows its size and sends a short list to the texts, not the texts to it."""
    path = f"{checkpoint_dir(df.sparkSession)}/list-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; one without an id only if none has one."""
    keyed = docs.withColumn("_key", _row_key())
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    # Rows to look at again: all but the first of each group, and a first one that stands there more than once.
    listed = _written(groups.groupBy(F.col("doc_id").alias("_key")).agg(
        F.first(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("copies")).where("NOT stays OR copies > 1"))
    once = keyed.join(listed.select("_key"), "_key", "left_anti")
    again = keyed.join(listed.where("stays").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return once.unionByName(again).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark passage.  What leaks is the text, so texts are named by their hash."""
    text = F.xxhash64("text")
    leaks = decontamination.find_leaks(docs.select(text.alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    listed = _written(leaks.select(F.col("doc_id").alias("_text")).distinct())
    return docs.join(listed, text == F.col("_text"), "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return packing.packed_places(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written to shared storage and read again."""
    docs = read_table(spark, folder, "documents")
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
