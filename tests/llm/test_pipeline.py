"""The corpus pipeline on made-up documents whose ids are missing, shared or repeated."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed_lines long"


def prose(rng: random.Random, words: int = 60) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(words))


@pytest.fixture
def tables(spark, tmp_path):
    rng = random.Random(8)
    item = prose(rng, 40)
    clean = [prose(rng) for _ in range(12)]
    ids = [None, None, None, 5, 5, 5, 7, 8, 9, 10, 11, 12]
    rows = list(zip(ids, clean, strict=True))
    copies = [rows[0], rows[3], rows[6], (None, clean[7]), (20, clean[8])]
    leaks = [(None, f"{prose(rng, 9)} {item} {prose(rng, 9)}"), (5, f"{item} {prose(rng, 20)}")]
    every = [(i, text, "en", f"site{n % 4}", len(text or ""), 77) for n, (i, text) in enumerate([*rows, *copies, *leaks, (13, None), (14, "")])]
    spark.createDataFrame(every, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), clean, item


def test_clean_texts_stay_once_and_leaks_go(spark, tables):
    folder, clean, item = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == before.columns, name
    kept = docs.where(F.length("text") > 0).collect()
    assert sorted(r.text for r in kept) == sorted(clean)
    assert {r.removed_lines for r in kept} == {77}
    assert {r.text: r.doc_id for r in kept}[clean[7]] == 8 and {r.text: r.doc_id for r in kept}[clean[8]] == 9


def test_the_whole_pipeline_packs_what_is_left(spark, tables):
    folder, clean, _ = tables
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() >= len(clean)
