"""Each text operator against a plain version of it, on small rows made up for the test."""

import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbline.llm import (
    decontamination, inner_products, language, lines, packing, personal_data, scoring, sharding, simhash, toxicity,
)

TEXT = "doc_id long, text string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, with an extra column."""
    texts = [None, "", " \n ", "one", "one", prose(1, 20_000), prose(2, 60), prose(2, 60) + " more", "x" * 5_000]
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], TEXT + ", print string")


def test_shards_keep_rows_when_one_is_added(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = sharding.even_tree(16)
    placed = ids.select("doc_id", sharding.shard_of(F.col("doc_id"), tree).alias("shard"),
                        sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree, 16)).alias("grown"))
    rows = sharding.with_slots(placed).toPandas()
    assert set(rows.shard) == set(range(16))
    assert rows.groupby("shard").size().between(1_000, 1_500).all()
    assert set(rows.grown[rows.grown != rows.shard]) == {16}
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_lines_on_many_sites_stay_once(spark):
    shared, own = "this line stands on many sites", "this line stands on one site"
    docs = spark.createDataFrame(
        [(i, f"{own} {i}\n{shared}\nshort", f"site{i % 4}") for i in range(8)] + [(8, None, None), (9, "", "site1"), (10, shared, "site2")],
        "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(docs).collect()}
    assert got[0] == f"{own} 0\n{shared}\nshort"
    assert all(got[i] == f"{own} {i}\nshort" for i in range(1, 8))
    assert (got[8], got[9], got[10]) == (None, "", "")


def test_short_lines_on_many_sites_stay_once(spark):
    docs = spark.createDataFrame([(i, f"Read more\nMenu\n\r\nown {i}" + "\nYes." * (i < 5), f"site{i}") for i in range(12)],
                                 "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(docs).collect()}
    assert got[0] == "Read more\nMenu\n\r\nown 0\nYes."
    assert all(got[i] == f"\r\nown {i}" + "\nYes." * (i < 5) for i in range(1, 12))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab@.+-_ ()0123456789\né", max_size=60))
def test_personal_data_equals_plain_search(text):
    def spans(pattern, keep):
        return [m.span() for m in re.finditer(pattern, text) if keep(m[0])]

    def digits(s):
        return re.sub("[^0-9]", "", s)

    want = {"email": spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
            "ip": spans(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
            "card": spans(r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
            "phone": spans(r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    got = personal_data.find_spans(text, personal_data._automaton())
    assert {k: [s[1:] for s in got if s[0] == k] for k in want} == want


@pytest.mark.parametrize(("text", "found"), [
    # Published sample numbers, not real accounts; the last but one has a wrong check digit.
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC", "DE89 3704 0044 0532 0130 00"), ("iban GB29 NWBK 6016 1331 9268 19.", "GB29 NWBK 6016 1331 9268 19"),
    ("IBAN=AT611904300234573201 PAID", "AT611904300234573201"), ("Iban: AT61 1904 3002 3457 3201 PAID", "AT61 1904 3002 3457 3201"),
    ("IBAN: DE88 3704 0044 0532 0130 00", None), ("iban" + " " * 200_000, None)])
def test_bank_account_numbers_may_hold_spaces(text, found):
    assert [text[a:b] for kind, a, b in personal_data.find_spans(text, personal_data._automaton()) if kind == "account"] == [found] * bool(found)


def test_each_piece_leaves_the_smallest_sum_of_squares():
    rng, length = random.Random(3), 12
    levels = packing.LevelArray(length)
    for i in range(3_000):
        size, before = rng.randint(1, length - 1), levels.counts.copy()
        options = []
        for level in range(length - size + 1):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < length
                options.append((after ** 2).sum())
        levels.add((i,), size)
        assert (levels.counts ** 2).sum() == min(options)


def test_pieces_hold_every_token_once(spark, odd):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack(odd, f"{folder}/byte_bpe_50k.tiktoken", length=256).toPandas()
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for doc in odd.collect():
        own = rows[rows.doc_id == doc.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == plain.encode(doc.text or "", add_special_tokens=False).ids + [1]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        size = sequence.ids.map(len) // 4
        assert sequence.offset.tolist() == (size.cumsum() - size).tolist() and size.sum() <= 256


def test_groups_equal_all_pairs(spark, odd):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for row in odd.collect():
        assert simhash.fingerprint(row.text) == plain(row.text)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    f = np.array(sorted(set(prints)), np.uint64)
    near = np.bitwise_count(f[:, None] ^ f[None]) <= 4

    def groups(adjacent):
        label = np.arange(len(adjacent))
        while True:
            least = np.array([label[a].min() for a in adjacent])
            if (least == label).all():
                return label
            label = least

    links = simhash.linked_fingerprints(spark.createDataFrame([(int(x),) for x in f.view(np.int64)], "print long")).toPandas()
    at = {int(x): i for i, x in enumerate(f.view(np.int64))}
    found = np.eye(len(f), dtype=bool)
    for a, b in zip(links.src, links.dst):
        assert near[at[a], at[b]] or groups(near)[at[a]] == groups(near)[at[b]]
        found[at[a], at[b]] = found[at[b], at[a]] = True
    assert (groups(found) == groups(near)).all()


def test_inner_products_equal_full_search(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-5, 6, (600, 8)) * rng.integers(1, 9, (600, 1))
    x[100:110] = x[0]
    got = inner_products.top_inner_products(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0).toPandas()
    for q in range(0, 600, 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(600) if i != q)[:5]
        own = got[got.query_id == q].sort_values("rank")
        assert list(zip((-own.score).tolist(), own.vec_id.tolist())) == best


def test_leaks_are_found_and_clean_texts_are_not(spark):
    items = [(i, prose(100 + i, 30)) for i in range(20)]
    reworded = items[3][1].split()
    reworded[5] = "another"
    docs = [(0, prose(1, 300)), (1, prose(2, 200) + " " + items[7][1] + " " + prose(3, 200)), (2, " ".join(reworded)), (3, None), (4, "")]
    got = decontamination.find_leaks(spark.createDataFrame(docs, TEXT), spark.createDataFrame([*items, (99, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 7), (2, 3)}


def test_leaks_from_any_part_of_a_long_item_are_found(spark):
    item = prose(50, 200).split()
    copies = [item[i:i + 64] for i in (0, 32, 39, 101, 136)]
    docs = [(i, " ".join([prose(60 + i, 150), *copy, prose(70 + i, 150)])) for i, copy in enumerate(copies)] + [(9, prose(80, 400))]
    items = [(1, " ".join(item)), *((i, prose(100 + i, 30)) for i in range(2, 20))]
    got = decontamination.find_leaks(spark.createDataFrame(docs, TEXT), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, 1) for i in range(len(copies))}


def test_language_mixture():
    model = language.Model(["x", "y"], np.log(np.stack([np.bincount(language._slots(t), minlength=language.SLOTS) + 0.5 for t in (
        "abba baab abab " * 200, "cddc dccd cdcd " * 200)], 1) / 3_000))
    assert language.infer("abab baab", model)[0] == "x"
    assert language.infer("12 34", model)[0] == language.infer(None, model)[0] == "und"
    names = language.infer("abba baab " * 60 + "cddc dccd " * 30, model)
    assert names[3] == ["x", "y"] and 0.6 < names[4][0] < 0.73


def test_toxic_words_are_learned(spark):
    # The insult is made up for the test.
    docs = [(i, prose(i, 60) + (" zorbag grumlit " + prose(i + 500, 9) + " zorbag" if i % 4 == 0 else "")) for i in range(200)]
    frame = spark.createDataFrame([*docs, (999, None), (1000, "")], TEXT)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    model = toxicity.fit(frame, labels)
    scores = {r.doc_id: r.s for r in toxicity.with_evidence(frame, model).select("doc_id", toxicity.score(F.col("evidence"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(150, 200))
    assert scores[999] < 0.7 and scores[1000] < 0.7


def test_every_dictionary_word_is_found():
    words = sorted({w for w in prose(8, 9_000).split() if len(w) == 8})[:1_000]
    toxic, ordinary = words[:300], words[300:]
    gain = toxicity._Gain(toxicity.Model(toxic, ordinary))
    assert min(gain[w] for w in toxic) > 0 > max(gain[w] for w in ordinary)


def test_word_shares_and_byte_probabilities(spark, odd):
    got = {r.doc_id: r for r in scoring.score_texts(odd, F.col("doc_id") != 6).collect()}
    learned = [w for r in odd.collect() if r.doc_id != 6 for w in [*(r.text or "").lower().split(), ""]]
    total, distinct = len(learned), len(set(learned))
    for row in odd.collect():
        tokens = [*(row.text or "").lower().split(), ""]
        if len(tokens) < 100:
            want = sum(np.log10((learned.count(t) + 1) / (total + distinct + 1)) for t in tokens)
            assert got[row.doc_id].base_score == pytest.approx(want)
        assert got[row.doc_id].n_tokens == len(tokens) and got[row.doc_id].score < 0


def test_byte_contexts_of_all_depths(spark):
    def code(counts: dict[bytes, int]) -> dict[bytes, float]:
        rows = [(int.from_bytes(g, "big"), n) for g, n in counts.items()]
        coded = scoring.code_grams(spark.createDataFrame(rows, "gram long, n long")).toPandas()
        return {int(g).to_bytes(7, "big"): 10 ** float(s) for gram, _, score in scoring._blocks([coded]) for g, s in zip(gram, score, strict=True)}

    seen = {b"the cat": 9, b"the car": 4, b"his cat": 2, b"one dog": 1}
    for context in (b"the ca", b"not ca", b"zzzzzz"):
        every = {context + bytes([b]): 0 for b in range(256)}
        p = code(every | seen)
        assert sum(p[g] for g in every) == pytest.approx(1)
    assert code(seen)[b"the cat"] > 0.5
    rare = code(seen | {b"aaaaaaa": 10 ** 9, b"old owl": 5})
    assert rare[b"old owl"] > 0.3


def test_grams_of_one_context_stay_together(monkeypatch):
    monkeypatch.setattr(scoring, "GRAM_ROWS", 10)
    context = np.sort(np.random.default_rng(1).integers(0, 9, 200))
    rows = pd.DataFrame({"gram": context << 8 | np.arange(200) % 256, "n": 1})
    pieces = [gram for gram, _ in scoring._whole_contexts(rows[i:i + 7] for i in range(0, 200, 7))]
    assert sorted(np.concatenate(pieces)) == sorted(rows.gram) and len(pieces) > 2
    assert sum(len(set(gram >> 8)) for gram in pieces) == len(set(context))


def test_counts_of_a_gram_are_added_up_where_it_is_coded(spark):
    rng = random.Random(3)
    counted = [(rng.randrange(9) << 40 | rng.randrange(4) << 8 | rng.randrange(5), rng.randrange(1 << 33)) for _ in range(400)]
    whole = Counter()
    for gram, n in counted:
        whole[gram] += n

    def code(rows):
        blocks = scoring._blocks([scoring.code_grams(spark.createDataFrame(rows, "gram long, n long").repartition(7)).toPandas()])
        return {(g, n): s for block in blocks for g, n, s in zip(*(column.tolist() for column in block), strict=True)}

    got = code(counted)
    assert got.keys() == set(whole.items()) and got == pytest.approx(code(list(whole.items())))


def test_scores_depend_on_the_words_before(spark):
    pairs = [("salt", "pepper"), ("bread", "butter"), ("cup", "saucer"), ("lock", "key")]
    rng = random.Random(5)
    texts = [" ".join(w for _ in range(30) for w in rng.choice(pairs)) for _ in range(40)]
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    docs = spark.createDataFrame([*enumerate(texts), (100, " ".join(shuffled))], "doc_id long, text string")
    got = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id").between(1, 99)).collect()}
    assert got[100].base_score == pytest.approx(got[0].base_score)
    assert got[100].score < got[0].score - 10
