"""Score texts with two language models learned from the whole corpus.

The main model is context-tree weighting over bytes.  Each byte is coded as eight binary
decisions.  A decision has a Krichevsky-Trofimov estimate in the context of the last 0 to
6 bytes, which run over spaces into the words before, and the estimates of all depths are
mixed by how well each explains the corpus.  No context is too rare to count, so the tree
grows with the corpus.  It is never in one place: contexts that share their last TOP bytes
are weighed together in a task, and only shorter ones on the driver.
The plain model gives every word its add-one share of all words.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.corpus import fold, read_table, stored

DEPTH = 6
#: Contexts shorter than this are weighed on the driver; there are at most 256^2 of the longest of them.
TOP = 3
#: Words looked up in memory, at most this many of at most MAX_WORD bytes; the others are joined.
HEAD_WORDS, MAX_WORD = 100_000, 64
WORDS_IN_TASK = 400_000
#: Grams looked up in memory, about this many, in a table of 2^SLOT_BITS places; the others are joined.
HEAD_GRAMS, SLOT_BITS = 2_000_000, 22
#: Characters of text that a task counts and looks up at once, and rows of grams that it weighs.
COUNTED, LOOKED_UP, GRAM_ROWS = 1 << 22, 1 << 19, 1 << 17
#: Contexts are dealt over 2^BLOCK_BITS blocks, and a task adds up this many counts before it hands them on.
BLOCK_BITS, SUMMED = 12, 1 << 21


def _tokens(text: str | None) -> list[bytes]:
    """Words in lower case; they hold no ASCII white space."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def _grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text: the bytes before it with itself as one number; and where each text starts.

    One space stands between words, and a line end closes a text.  Before a text stand line ends.
    """
    start = b"\n" * DEPTH
    coded = [start + b" ".join(words) + b"\n" for words in texts]
    size = np.array([len(c) for c in coded], np.int64)
    b = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
    gram = b.copy()
    for back in range(1, DEPTH + 1):
        gram[back:] |= b[:-back] << 8 * back
    first = np.cumsum(size) - size
    inside = np.ones(len(b), bool)
    inside[(first[:, None] + np.arange(DEPTH)).ravel()] = False
    return gram[inside], first - DEPTH * np.arange(len(coded))


def _pieces(texts: pd.Series, size: int) -> Iterator[tuple[slice, list[list[bytes]]]]:
    """Runs of texts of about ``size`` characters together, and their words.  Only one run is in memory at a time."""
    first = held = 0
    for i, length in enumerate(texts.str.len().fillna(0).tolist(), 1):
        held += length
        if held >= size or i == len(texts):
            yield slice(first, i), list(map(_tokens, texts.iloc[first:i]))
            first, held = i, 0


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps above ``x``."""
    z = x + 8
    series = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z ** 3)
    product = np.ones_like(x)
    for i in range(8):
        product = product * (x + i)
    return series - np.log(product)


@dataclass(frozen=True)
class Level:
    """What the contexts of one depth say on each of the eight decisions (rows) of each gram (columns)."""

    parent: np.ndarray
    known: np.ndarray
    estimate: np.ndarray
    weight: np.ndarray


def _weigh(gram: np.ndarray, n: np.ndarray, deeper: np.ndarray, depth: int, end: int) -> tuple[list[Level], np.ndarray, np.ndarray, np.ndarray]:
    """Weigh contexts of ``depth`` down to ``end`` bytes against their longer ones, from distinct grams in order.

    ``deeper`` has the log probability of the longer contexts, each at the first gram of its decision.
    Returns the levels, and the grams one byte shorter than the last with their counts and ``deeper``.
    """
    levels = []
    for d in range(depth, end - 1, -1):
        known, estimate, weight, mixed = np.zeros((8, len(gram)), bool), *np.zeros((3, 8, len(gram)))
        for decision in range(8):
            prefix = gram >> 8 - decision
            first = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
            size = np.diff(np.append(first, len(gram)))
            both = np.add.reduceat(n, first).astype(float)
            ones = np.add.reduceat(n * (gram >> 7 - decision & 1), first).astype(float)
            own = _log_gamma(both - ones + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(both + 1) - math.log(math.pi)
            share, total = np.ones(len(first)), own
            if d < DEPTH:
                total = np.logaddexp(own, np.add.reduceat(deeper[decision], first)) - math.log(2)
                share = np.exp(own - math.log(2) - total)
            mixed[decision, first] = total
            known[decision] = np.repeat(both > 0, size)
            estimate[decision] = np.repeat((ones + 0.5) / (both + 1), size)
            weight[decision] = np.repeat(share, size)
        gram, parent = np.unique(gram & (1 << 8 * d) - 1, return_inverse=True)
        n = np.bincount(parent, n, len(gram)).astype(np.int64)
        deeper = np.stack([np.bincount(parent, m, len(gram)) for m in mixed])
        levels.append(Level(parent, known, estimate, weight))
    return levels, gram, n, deeper


def _mix(levels: list[Level], state: np.ndarray) -> np.ndarray:
    """Carry ``state`` from short to long contexts: the probability of a 1, its settled part, and the share left.

    A context that the corpus lacks keeps the probability of the longest one that it has.
    """
    for level in reversed(levels):
        p, settled, left = state[:, :, level.parent]
        p = np.where(level.known, settled + left * level.estimate, p)
        state = np.stack([p, settled + left * level.weight * level.estimate, left * (1 - level.weight)])
    return state


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, the first byte of each before the second of any: alike bytes compress well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _add_up(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order with their whole counts."""
    order = np.argsort(gram)
    gram = gram[order]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    return gram[first], np.add.reduceat(n[order], first)


def _context(gram: np.ndarray) -> np.ndarray:
    """The last TOP bytes before the last one."""
    return gram >> 8 & (1 << 8 * TOP) - 1


def _deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counted grams in blocks; those that share a context are in blocks of one number."""
    def blocks(held: list[pd.DataFrame]) -> pd.DataFrame:
        gram, n = _add_up(*(np.concatenate([b[c].to_numpy(np.int64) for b in held]) for c in ("gram", "n")))
        block = _slot(_context(gram)) >> SLOT_BITS - BLOCK_BITS
        order = np.argsort(block, kind="stable")
        numbers, first = np.unique(block[order], return_index=True)
        parts = [[_planes(part) for part in np.split(values[order], first[1:])] for values in (gram, n)]
        return pd.DataFrame({"block": numbers, "gram": parts[0], "n": parts[1]})

    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += len(batch)
        if size >= SUMMED:
            yield blocks(held)
            held, size = [], 0
    if size:
        yield blocks(held)


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct grams of each block with their whole counts, context by context; equal block numbers come together."""
    def whole(held: list[tuple[bytes, bytes]]) -> pd.DataFrame:
        gram, n = _add_up(*(np.concatenate([_numbers(planes) for planes in column]) for column in zip(*held, strict=True)))
        order = np.argsort(_context(gram), kind="stable")
        return pd.DataFrame({"gram": gram[order], "n": n[order]})

    held, number = [], None
    for batch in batches:
        for block, gram, n in zip(batch.block, batch.gram, batch.n, strict=True):
            if held and block != number:
                yield whole(held)
                held = []
            held.append((gram, n))
            number = block
    if held:
        yield whole(held)


def _whole_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct grams in order and their counts; those that share their last TOP bytes of context come together."""
    def ordered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(rows.gram.to_numpy())
        return rows.gram.to_numpy()[order], rows.n.to_numpy()[order]

    held, size, full = [], 0, GRAM_ROWS
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= full:
            rows = pd.concat(held)
            context = _context(rows.gram.to_numpy())
            cut = int(np.flatnonzero(np.append(True, context != context[-1]))[-1])
            if cut:
                yield ordered(rows[:cut])
            held, size = [rows[cut:]], len(rows) - cut
            full = max(GRAM_ROWS, 2 * size)
    if size:
        yield ordered(pd.concat(held))


def _pack(**columns: np.ndarray) -> pd.DataFrame:
    """One row that holds whole columns as bytes, much smaller than a row for each value.

    Whole numbers are compressed: grams come in order, and nearly all counts are small.
    """
    return pd.DataFrame({name: [values.tobytes() if name == "score" else zlib.compress(_planes(values), 1)]
                         for name, values in columns.items()})


def _unpack(name: str, packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.float32) if name == "score" else _numbers(zlib.decompress(packed))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for row in batch.to_dict("records"):
            yield tuple(_unpack(name, packed) for name, packed in row.items())


def code_grams(rows: DataFrame, count: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]] = iter) -> DataFrame:
    """Blocks of distinct grams with their counts and the log10 probability of their last byte after the others.

    ``count`` turns batches of ``rows`` into counted grams (gram, n); by default the rows are such grams.
    A gram may be counted in several places.  Its counts are added up where its context is weighed,
    so grams move once.
    """
    def bottom(gram: np.ndarray, n: np.ndarray):
        return _weigh(gram, n, np.zeros((8, len(gram))), DEPTH, TOP)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for gram, n in _whole_contexts(_whole_blocks(batches)):
            yield _pack(gram=gram, n=n)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for gram, n in _blocks(batches):
            _, gram, n, deeper = bottom(gram, n)
            yield pd.DataFrame({"gram": gram, "n": n} | {f"d{i}": d for i, d in enumerate(deeper)})

    dealt = rows.mapInPandas(lambda batches: _deal(count(batches)), "block int, gram binary, n binary")
    together = stored(dealt.repartition("block").sortWithinPartitions("block").mapInPandas(gather, "gram binary, n binary"))
    sums = [f"d{i}" for i in range(8)]
    top = (together.mapInPandas(summarise, "gram long, n long, " + ", ".join(f"{d} double" for d in sums))
           .groupBy("gram").agg(F.sum("n").alias("n"), *(F.sum(d).alias(d) for d in sums)).toPandas().sort_values("gram"))
    short, state = top.gram.to_numpy(np.int64), np.zeros((3, 8, 0))
    if len(short):
        levels = _weigh(short, top.n.to_numpy(np.int64), top[sums].to_numpy(float).T, TOP - 1, 0)[0]
        state = _mix(levels, np.array([0.5, 0, 1])[:, None, None] * np.ones((1, 8, 1)))
    shared = rows.sparkSession.sparkContext.broadcast((short, state))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        short, state = shared.value
        for gram, n in _blocks(batches):
            levels, ends, _, _ = bottom(gram, n)
            p = np.clip(_mix(levels, state[:, :, np.searchsorted(short, ends)])[0], 1e-9, 1 - 1e-9)
            bits = gram >> np.arange(7, -1, -1)[:, None] & 1
            yield _pack(gram=gram, n=n, score=np.log10(np.where(bits, p, 1 - p)).sum(0).astype(np.float32))

    return together.mapInPandas(code, "gram binary, n binary, score binary")


def _slot(gram: np.ndarray) -> np.ndarray:
    return (gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _frequent_grams(coded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams and their scores, rising in frequency."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (n,) in _blocks(batches):
            yield pd.DataFrame({"n": n})

    size, least = coded.agg(F.coalesce(F.sum(F.octet_length("score")), F.lit(0))).first()[0] // 4, -1
    if size > HEAD_GRAMS:
        least = coded.select("n").mapInPandas(counts, "n long").agg(F.percentile_approx("n", 1 - HEAD_GRAMS / size, 10_000)).first()[0]

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for gram, n, score in _blocks(batches):
            yield _pack(gram=gram[n > least], n=n[n > least], score=score[n > least])

    rows = coded.mapInPandas(frequent, "gram binary, n binary, score binary").collect()
    gram, n, score = (np.concatenate([np.empty(0, t), *(_unpack(c, r[c]) for r in rows)]) for c, t in (("gram", np.int64), ("n", np.int64), ("score", np.float32)))
    order = np.argsort(n, kind="stable")
    return gram[order], score[order]


def _gram_table(gram: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grams and scores by slot; the last of those that share one stays, and -1 is no gram."""
    names, scores, at = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS, np.float32), _slot(gram)
    # Assignment with repeated places has no promised order, so the last of each is named.
    last = np.zeros(1 << SLOT_BITS, np.int32)
    np.maximum.at(last, at, np.arange(len(gram), dtype=np.int32))
    names[at], scores[at] = gram[last[at]], score[last[at]]
    return names, scores


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for learn, rows in batch.groupby("learn"):
            for _, texts in _pieces(rows.text, COUNTED):
                gram, n = np.unique(_grams(texts)[0], return_counts=True)
                yield pd.DataFrame({"gram": gram, "n": n * int(learn)})


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def table(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    seen: Counter = Counter()
    for batch in batches:
        for text, learn in zip(batch.text, batch.learn, strict=True):
            words = _tokens(text)
            words.append(b"")  # the end of the text
            if learn:
                seen.update(words)
            else:
                for word in words:
                    seen.setdefault(word, 0)
            if len(seen) > WORDS_IN_TASK:
                yield table(seen)
                seen = Counter()
    yield table(seen)


def score_texts(docs: DataFrame, learn) -> DataFrame:
    """Learn both models from the rows of ``docs`` (doc_id, text) that ``learn`` selects, and score all rows.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, the last two
    as log10 probabilities of the text.  A text's end counts as a token; a null text is
    empty.  Words and grams too rare for the tables in memory are joined to their scores.
    """
    spark = docs.sparkSession
    marked = docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))
    words = stored(marked.mapInPandas(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    head = words.where(F.octet_length("word") <= MAX_WORD).orderBy(F.desc("n"), "word").limit(HEAD_WORDS)
    word_table = spark.sparkContext.broadcast({bytes(r.word): (r.n > 0, math.log10(r.n + 1)) for r in head.collect()})
    coded = stored(code_grams(marked, _count_grams))
    frequent = spark.sparkContext.broadcast(_frequent_grams(coded))

    def others_coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = _gram_table(*frequent.value)[0]
        for gram, _, score in _blocks(batches):
            other = names[_slot(gram)] != gram
            yield pd.DataFrame({"gram": gram[other], "more": score[other]})

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, row = word_table.value.get, TaskContext.get().partitionId() << 40
        names, scores = _gram_table(*frequent.value)
        for batch in batches:
            ids = batch.doc_id.to_list()
            for piece, texts in _pieces(batch.text, LOOKED_UP):
                gram, first = _grams(texts)
                at = _slot(gram)
                hit = names[at] == gram
                sums = np.add.reduceat(np.where(hit, scores[at], 0.0), first)
                missed = np.flatnonzero(~hit)
                others = np.split(gram[missed], np.searchsorted(missed, first[1:]))
                out = []
                for doc, tokens, score, rest_grams in zip(ids[piece], texts, sums.tolist(), others, strict=True):
                    tokens.append(b"")
                    found = list(map(find, tokens))
                    rest = [t for t, f in zip(tokens, found, strict=True) if f is None]
                    known, base = map(sum, zip(*(f for f in found if f), strict=True)) if len(rest) < len(tokens) else (0, 0.0)
                    out.append((row, doc, len(tokens), known, base, score, rest, rest_grams))
                    row += 1
                yield pd.DataFrame(out, columns=["row", "doc_id", "n_tokens", "known", "base", "score", "words", "grams"])

    looked_up = stored(docs.select("doc_id", "text").mapInPandas(
        look_up, "row long, doc_id long, n_tokens long, known long, base double, score double, words array<binary>, grams array<long>"))
    more_words = (looked_up.select("row", F.explode("words").alias("word")).join(words, "word").groupBy("row")
                  .agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_base")))
    more_grams = (looked_up.select("row", F.explode("grams").alias("gram")).join(coded.mapInPandas(others_coded, "gram long, more double"), "gram")
                  .groupBy("row").agg(F.sum("more").alias("more_score")))
    joined = looked_up.drop("words", "grams").join(more_words, "row", "left").join(more_grams, "row", "left")

    def both(name: str):
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0))

    return joined.select(
        "doc_id", "n_tokens", both("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), both("score").alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document; a seventh of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
