"""Mine collocations: phrases whose words stand together far more often than chance would have it.

Frequent phrases are found length by length.  A phrase can only be frequent if both the
phrase without its last word and the one without its first word are, so each round sends
the frequent phrases of one length to all tasks as a double-array trie, and looks for
places where two of them overlap.  Every word of the texts is the start of a walk through the
trie; all walks take one byte at a time together, and the accepting states that they reach
are counted in each task and added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm.corpus import read_table

LONGEST = 5
#: Text walked through at once, and words counted before a task passes them on.
CHUNK, VOCABULARY = 2 << 20, 500_000
SPACE, BREAK = 32, 10
#: Every byte that ends a piece becomes a line break, and a tab becomes a space.
MARKS = bytes(BREAK if b in b".,;:!?\n\x0b\x0c\r" else SPACE if b == 9 else b for b in range(256))


@dataclass(frozen=True)
class Trie:
    """The child of a state for byte c is ``base[state] + c``, if ``parent`` names the state there.

    States 0, 1, ... are the roots of the languages; ``phrase`` numbers the phrase that ends in a state, or is -1.
    """

    base: np.ndarray
    parent: np.ndarray
    phrase: np.ndarray


def build_trie(phrases: list[tuple[int, bytes]], languages: int) -> Trie:
    """The trie of sorted, distinct (language, phrase) pairs.

    States with several children are placed first, one after the other behind what is taken;
    those with one child then fill the gaps.
    """
    text = np.frombuffer(b"".join(p for _, p in phrases), np.uint8)
    length = np.array([len(p) for _, p in phrases], np.int64)
    start = np.cumsum(length) - length
    state = np.array([language for language, _ in phrases], np.int64)
    base, parent, phrase = (np.full(2 * len(text) + languages + 1024, fill, np.int32) for fill in (0, -1, -1))
    parent[:languages] = -2
    tries = np.arange(257)
    live, depth, end = np.arange(len(phrases)), 0, languages
    while len(live):
        code, of = text[start[live] + depth].astype(np.int64), state[live]
        new = np.ones(len(live), bool)
        new[1:] = (of[1:] != of[:-1]) | (code[1:] != code[:-1])
        child, owner = code[new], of[new]
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        children = np.diff(np.append(first, len(owner)))
        slot = np.empty(len(owner), np.int64)
        for i, n in zip(first[children > 1].tolist(), children[children > 1].tolist(), strict=True):
            own = child[i:i + n]
            near = max(end - 256, 0) - int(own[0]) + tries
            at = int(near[(parent[near[:, None] + own] == -1).all(1).argmax()])
            slot[i:i + n] = at + own
            parent[at + own], base[owner[i]] = owner[i], at
            end = max(end, at + int(own[-1]) + 1)
        alone = first[children == 1]
        slot[alone] = np.flatnonzero(parent[:end + len(alone)] == -1)[:len(alone)]
        parent[slot[alone]], base[owner[alone]] = owner[alone], slot[alone] - child[alone]
        end = max(end, int(slot.max()) + 1)
        state[live] = slot[np.cumsum(new) - 1]
        depth += 1
        done = length[live] == depth
        phrase[state[live[done]]] = live[done]
        live = live[~done]
    # Room for every step from the last state; a step before the start wraps to the end, where no child of it lies.
    return Trie(base[:end + 512], parent[:end + 512], phrase[:end + 512])


def _chunks(batches: Iterator[pd.DataFrame], languages: dict[str, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as bytes with one space between words; where their words start; and each word's language."""
    def ready(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
        owner = np.repeat(np.array([0, *owners], np.int32), [1, *(len(p) + 1 for p in parts)])
        gap = (text == SPACE) | (text == BREAK)
        keep = np.append(True, ~gap[:-1] | (text[1:] != SPACE))
        text, owner, gap = text[keep], owner[keep], gap[keep]
        start = np.flatnonzero(~gap[1:] & gap[:-1]) + 1
        return text, start, owner[start]

    parts, owners, size = [], [], 0
    for batch in batches:
        for whole, lang in zip(batch.text, batch.lang, strict=True):
            text = whole.encode("utf-8", "replace").lower().translate(MARKS)
            at = 0
            while at < len(text):
                cut = text.find(b"\n", at + CHUNK)
                parts.append(text[at:cut if cut >= 0 else len(text)])
                owners.append(languages[lang])
                at, size = at + len(parts[-1]) + 1, size + len(parts[-1])
                if size >= CHUNK:
                    yield ready(parts, owners)
                    parts, owners, size = [], [], 0
    if parts:
        yield ready(parts, owners)


def walk(trie: Trie, text: np.ndarray, start: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of the trie in the text: the word that each starts at, and its number."""
    word, at, state = np.arange(len(start)), start, language
    words, phrases = [word[:0]], [word[:0]]
    while len(word):
        byte = text[at]
        found = trie.phrase[state]
        hit = ((byte == SPACE) | (byte == BREAK)) & (found >= 0)
        words.append(word[hit])
        phrases.append(found[hit])
        after = trie.base[state] + byte
        on = trie.parent[after] == state
        word, at, state = word[on], at[on] + 1, after[on]
    return np.concatenate(words), np.concatenate(phrases)


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language; the empty word stands for all of them."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[tuple[str, bytes]] = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"lang": [lang for lang, _ in counts], "phrase": [w for _, w in counts], "n": list(counts.values())})

        for batch in batches:
            for text, lang in zip(batch.text, batch.lang, strict=True):
                words = text.encode("utf-8", "replace").lower().translate(MARKS).split()
                counts[lang, b""] += len(words)
                for word, n in Counter(words).items():
                    counts[lang, word] += n
                if len(counts) > VOCABULARY:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    return docs.mapInPandas(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _longer(docs: DataFrame, phrases: list[tuple[int, bytes]], languages: dict[str, int],
            min_count: int) -> dict[tuple[int, bytes], int]:
    """How often the phrases occur that are frequent and one word longer than ``phrases``.

    Such a phrase stands where two of ``phrases`` overlap, so pairs of accepting states are counted.
    """
    trie = docs.sparkSession.sparkContext.broadcast(build_trie(phrases, len(languages)))

    def overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for text, start, language in _chunks(batches, languages):
            word, phrase = walk(trie.value, text, start, language)
            held = np.full(len(start) + 1, -1, np.int64)
            held[word] = phrase
            joined = np.flatnonzero((held[:-2] >= 0) & (held[1:-1] >= 0) & (text[start[1:] - 1] == SPACE))
            pairs, n = np.unique(held[joined] << 32 | held[joined + 1], return_counts=True)
            yield pd.DataFrame({"left": pairs >> 32, "right": pairs & 0xFFFFFFFF, "n": n})

    often = docs.mapInPandas(overlaps, "left long, right long, n long").groupBy("left", "right").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count).toPandas()
    trie.destroy()
    return {(phrases[a][0], phrases[a][1] + b" " + phrases[b][1].rpartition(b" ")[2]): n
            for a, b, n in zip(often.left.tolist(), often.right.tolist(), often.n.tolist(), strict=True)}


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, words, f, n) for every phrase of up to ``longest`` words that occurs ``min_count`` times in its language.

    ``docs`` has text and lang; a null text has no words and a null lang is ``und``.  Phrases end at
    punctuation and line breaks.  ``f`` counts all occurrences, overlapping ones too, and ``n`` all words
    of the language.  An empty table has no phrases.  A language has at most n / min_count frequent
    phrases of each length, and these are what every task holds.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = _word_counts(docs).where((F.col("n") >= min_count) | (F.length("phrase") == 0)).toPandas()
    whole = words.phrase.map(len) == 0
    languages = {lang: i for i, lang in enumerate(sorted(words.lang[whole]))}
    total = {languages[lang]: n for lang, n in zip(words.lang[whole], words.n[whole], strict=True)}
    newest = {(languages[lang], bytes(w)): n for lang, w, n in zip(words.lang[~whole], words.phrase[~whole], words.n[~whole], strict=True)}
    found = dict(newest)
    for _ in range(1, longest):
        if newest:
            newest = _longer(docs, sorted(newest), languages, min_count)
            found |= newest
    names = list(languages)
    rows = pd.DataFrame([(names[i], p.decode("utf-8", "replace"), p.count(b" ") + 1, f, total[i]) for (i, p), f in found.items()],
                        columns=["lang", "phrase", "words", "f", "n"])
    schema = "lang string, phrase string, words int, f long, n long"
    return spark.createDataFrame(rows, schema) if found else spark.createDataFrame([], schema)


def _part(first: str | int, words: str) -> str:
    return f"array_join(slice(word, {first}, {words}), ' ')"


def collocations(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for the phrases of two or more words that no longer one explains.

    A phrase is cut in two at the place where its parts predict it best; ``score`` is a thousand times
    how much more often it occurs (a) than such parts (l and r) would meet by chance among n words.
    A phrase that stands inside a longer one as often as anywhere is left out.  The arithmetic is exact.
    """
    longer = phrases.where("words > 1").withColumn("word", F.split("phrase", " "))
    counts = phrases.select("lang", "phrase", "f")
    cuts = longer.select("lang", "phrase", "words", F.col("f").alias("a"), "n", "word", F.expr("explode(sequence(1, words - 1)) AS cut"))
    cuts = cuts.withColumn("left", F.expr(_part(1, "cut"))).withColumn("right", F.expr(_part("cut + 1", "words - cut")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    exact = "CAST(1000 AS decimal(4,0)) * CAST(a AS decimal(16,0)) * CAST(n AS decimal(16,0)) div (CAST(l AS decimal(16,0)) * CAST(r AS decimal(16,0)))"
    best = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    inner = longer.where("words > 2").select("lang", "f", "word", "words", F.expr("explode(sequence(2, words - 1)) AS size"))
    inner = inner.select("lang", "f", "word", "size", F.expr("explode(sequence(1, words - size + 1)) AS first")).select(
        "lang", F.expr(_part("first", "size")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    return best.join(inner, ["lang", "phrase"], "left").where("around IS NULL OR around < a").select(
        "lang", "phrase", "a", "l", "r", "n", "score")


def rank_collocations(spark: SparkSession, folder: str, top: int = 2000) -> DataFrame:
    """The strongest collocations of each language among all documents."""
    found = collocations(frequent_phrases(read_table(spark, folder, "documents")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
