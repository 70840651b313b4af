"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from plumbline.llm import phrases

SCHEMA = "text string, lang string"


def plain_counts(rows: list[tuple], min_count: int) -> dict[tuple[str, str], tuple[int, int]]:
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts[lang or "und", " ".join(words[i:i + k])] += 1
    return {key: (f, total[key[0]]) for key, f in counts.items() if f >= min_count}


def plain_collocations(counts: dict[tuple[str, str], tuple[int, int]]) -> set[tuple]:
    out = set()
    for (lang, phrase), (a, n) in counts.items():
        words = phrase.split(" ")
        if len(words) > 1 and not any(of == lang and phrase != other and f >= a and f" {phrase} " in f" {other} "
                                      for (of, other), (f, _) in counts.items()):
            cuts = [(1000 * a * n // (left * right), k, left, right) for k in range(1, len(words))
                    for left, right in [(counts[lang, " ".join(words[:k])][0], counts[lang, " ".join(words[k:])][0])]]
            score, _, left, right = min(cuts)
            out.add((lang, phrase, a, left, right, n, score))
    return out


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 300)
    rng = random.Random(3)
    parts = ["ab", "a", "b", "AB", "É", "日本", "ab c", "  ", "\t", ". ", ", ", "\n", " \r", "c d e f", "\x00x", "\xa0", "of the"]
    rows = [(" ".join(rng.choices(parts, k=rng.randrange(60))), rng.choice(["en", "de", None, "und"])) for _ in range(80)]
    rows += [(None, "en"), ("", "fr"), (" . ", None), rows[0], rows[0], ("ab ab " * 500, "en")]
    counts = plain_counts(rows, 4)
    got = phrases.frequent_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count=4).cache()
    assert {(r.lang, r.phrase): (r.f, r.n) for r in got.collect()} == counts
    assert {tuple(r) for r in phrases.collocations(got).collect()} == plain_collocations(counts)


def test_no_texts_have_no_phrases(spark):
    for rows in ([], [(None, None)], [("one two", "en")]):
        assert phrases.collocations(phrases.frequent_phrases(spark.createDataFrame(rows, SCHEMA))).isEmpty()


def test_a_trie_holds_what_it_was_built_from():
    rng = random.Random(4)
    words = sorted({(rng.randrange(3), bytes(rng.choices(range(33, 256), k=rng.randrange(1, 9)))) for _ in range(3000)})
    trie = phrases.build_trie(words, 3)
    for i, (state, word) in enumerate(words):
        for byte in word:
            assert trie.parent[trie.base[state] + byte] == state
            state = trie.base[state] + byte
        assert trie.phrase[state] == i
