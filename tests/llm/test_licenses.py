"""License scans against a search of every place in plain Python."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from plumbline.llm import licenses
from plumbline.llm.licenses import NAMES, TEMPLATES, Automaton, find_licenses, scan


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_runs_are_the_longest_that_stand_in_a_template():
    rng = random.Random(6)
    for _ in range(150):
        templates = tuple((str(i), " ".join(rng.choices("abc", k=rng.randrange(1, 9)))) for i in range(4))
        automaton = Automaton(templates, {"a b": "ab"})
        text = rng.choices("abcx", k=25)
        known = [t.split() for _, t in templates] + [["a", "b"]]
        got = {end: (length, state) for end, length, state in automaton.runs(" ".join(text)) if length}
        for end in range(1, len(text) + 1):
            longest = max(n for n in range(end + 1) if n == 0 or any(
                text[end - n:end] == k[i:i + n] for k in known for i in range(len(k))))
            assert got.get(end, (0, 0))[0] == longest
            if longest:
                run = text[end - longest:end]
                places = {t: min(i + longest for i in range(len(k)) if k[i:i + longest] == run)
                          for t, k in enumerate(known[:4]) if any(k[i:i + longest] == run for i in range(len(k)))}
                assert automaton.states[got[end][1]].places == places


def test_every_name_is_found_where_it_stands(spark, monkeypatch):
    monkeypatch.setattr(licenses, "CHUNK", 40)
    rng = random.Random(7)
    parts = ["GNU General Public License", "gnu", "general", "public license", "Apache", "License", "cc", "BY", "mit-license", "É", "x_y", "\n", "4.0"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(60)] + [None, "", "...", "cc by " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for r in rows.select("text", find_licenses(F.col("text")).alias("l")).collect():
        words = plain_words(r.text)
        want = sorted((i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split())
        assert (r.l.n_words, [tuple(n) for n in r.l.names]) == (len(words), want)


def test_changed_license_texts_are_spans_and_prose_is_not():
    automaton = Automaton(TEMPLATES, NAMES)
    mit = TEMPLATES[0][1].split()
    text = "Some words before. " + " ".join([*mit[:20], "(quite)", *mit[20:35], *mit[37:]]) + " and after"
    _, _, spans = scan(text, automaton, 4, 12, 0.7)
    assert [(label, first, after) for label, first, after, _ in spans] == [("mit", 3, 3 + len(mit) - 1)] and spans[0][3] > 0.9
    assert scan("You may use the software and the rights to copy it for any purpose", automaton, 4, 12, 0.7)[1:] == ([], [])
    assert scan(" ".join(mit[:25]), automaton, 4, 12, 0.7)[2] == []
