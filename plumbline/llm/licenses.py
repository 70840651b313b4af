"""Find license texts and notices in files, whole or in part.

The words of all license templates form one suffix automaton.  A file is streamed through it
word by word, which gives at every word the longest run of words that also stands in some
template.  Long runs that follow each other in the file as they do in a template are chained,
and a chain that covers enough of its template is a span of that license.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.corpus import read_table

#: Phrases that name a license wherever they stand.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The words by which widespread licenses and their notices are known.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
)

#: Bytes of a text that are cut into words at once.
CHUNK = 1 << 20
#: Capital letters in lower case; every other ASCII character but letters and digits parts words.
MARKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text of any length, a chunk at a time."""
    data = (text or "").encode("utf-8", "replace").translate(MARKS)
    at = 0
    while at < len(data):
        cut = data.find(b" ", at + CHUNK)
        end = cut if cut >= 0 else len(data)
        yield data[at:end].split()
        at = end + 1


@dataclass
class State:
    """The runs of words that end at the same places of the templates; ``longest`` is the length of the longest."""

    longest: int
    shorter: int = -1
    after: dict[int, int] = field(default_factory=dict)
    #: For each template, the place after the first such run in it.
    places: dict[int, int] = field(default_factory=dict)
    #: The names that end here, with their lengths.
    names: list[tuple[int, str]] = field(default_factory=list)


class Automaton:
    """A suffix automaton of several word sequences."""

    def __init__(self, templates: tuple[tuple[str, str], ...], names: dict[str, str]):
        self.labels = [label for label, _ in templates]
        sequences = [[w for part in words_of(text) for w in part] for _, text in templates]
        phrases = [([w for part in words_of(text) for w in part], label) for text, label in names.items()]
        self.sizes = [len(s) for s in sequences]
        self.codes: dict[bytes, int] = {}
        self.states = [State(0)]
        for t, words in enumerate([*sequences, *(p for p, _ in phrases)]):
            last = 0
            for place, word in enumerate(words, 1):
                last = self._extend(last, self.codes.setdefault(word, len(self.codes) + 1))
                if t < len(sequences):
                    self.states[last].places.setdefault(t, place)
        by_length = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].longest)
        for s in by_length:
            for t, place in self.states[s].places.items():
                known = self.states[self.states[s].shorter].places
                known[t] = min(place, known.get(t, place))
        for words, label in phrases:
            state = 0
            for word in words:
                state = self.states[state].after[self.codes[word]]
            self.states[state].names.append((len(words), label))
        for s in reversed(by_length):
            self.states[s].names += self.states[self.states[s].shorter].names

    def _extend(self, last: int, code: int) -> int:
        """The state of the sequence at ``last`` with one more word."""
        states = self.states
        if code in states[last].after:
            return self._own_state(last, code)
        new = len(states)
        states.append(State(states[last].longest + 1))
        while last >= 0 and code not in states[last].after:
            states[last].after[code] = new
            last = states[last].shorter
        states[new].shorter = 0 if last < 0 else self._own_state(last, code)
        return new

    def _own_state(self, before: int, code: int) -> int:
        """The state whose longest run is that of ``before`` and the word, split off where it shares one with longer runs."""
        states = self.states
        old = states[before].after[code]
        if states[old].longest == states[before].longest + 1:
            return old
        part = len(states)
        states.append(State(states[before].longest + 1, states[old].shorter, dict(states[old].after), dict(states[old].places)))
        states[old].shorter = part
        while before >= 0 and states[before].after.get(code) == old:
            states[before].after[code] = part
            before = states[before].shorter
        return part

    def runs(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) for every word that ends a run of a template's words; last comes (words of the text, 0, 0)."""
        states, state, length, at, end = self.states, 0, 0, 0, -1
        for words in words_of(text):
            for i, code in enumerate(map(self.codes.get, words), at + 1):
                if code is None:
                    continue
                if end != i - 1:
                    state = length = 0
                while state and code not in states[state].after:
                    state = states[state].shorter
                    length = states[state].longest
                state, length, end = states[state].after[code], length + 1, i
                yield i, length, state
            at += len(words)
        yield at, 0, 0


@dataclass
class Chain:
    """Runs of one template that follow each other in the file and in the template."""

    start: int
    end: int
    place: int
    covered: int


def scan(text: str | None, automaton: Automaton, min_run: int, max_gap: int, min_cover: float) -> tuple:
    """(words, names with their first words, spans) of one file; a span is (label, first word, word after it, cover)."""
    names: list[tuple[int, str]] = []
    spans: list[tuple[str, int, int, float]] = []
    chains: dict[int, Chain] = {}

    def close(template: int) -> None:
        chain = chains.pop(template)
        cover = chain.covered / automaton.sizes[template]
        if cover >= min_cover:
            spans.append((automaton.labels[template], chain.start, chain.end, cover))

    before = (0, 0, 0)
    for run in automaton.runs(text):
        end, length, state = before
        if length >= min_run and run[:2] != (end + 1, length + 1):
            for template, place in automaton.states[state].places.items():
                chain = chains.get(template)
                if chain and (end - length > chain.end + max_gap or place <= chain.place):
                    close(template)
                    chain = None
                if chain is None:
                    chains[template] = Chain(end - length, end, place, length)
                else:
                    chain.covered += min(length, place - chain.place)
                    chain.end, chain.place = end, place
        end, length, state = before = run
        names += [(end - size, label) for size, label in automaton.states[state].names if size <= length]
    for template in list(chains):
        close(template)
    return before[0], sorted(names), sorted(spans, key=lambda s: s[1:])


FOUND = ("n_words long, names array<struct<first: long, label: string>>, "
         "spans array<struct<label: string, first: long, after: long, cover: double>>")


def find_licenses(text: Column, templates: tuple[tuple[str, str], ...] = TEMPLATES, names: dict[str, str] | None = None,
                  min_run: int = 4, max_gap: int = 12, min_cover: float = 0.7) -> Column:
    """What a text holds of each license: ``n_words``, every place of a name, and the spans of the templates.

    Words are runs of letters and digits, without case.  A run of ``min_run`` words counts; runs at most
    ``max_gap`` words apart are chained, and a chain must cover ``min_cover`` of its template.  A null or
    empty text has no words.  A text of any length is read to its end in bounded memory.
    """
    automaton = Automaton(templates, NAMES if names is None else names)

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [scan(t, automaton, min_run, max_gap, min_cover) for t in texts]
        return pd.DataFrame({"n_words": [n for n, _, _ in rows],
                             "names": [[{"first": at, "label": label} for at, label in names] for _, names, _ in rows],
                             "spans": [[dict(zip(("label", "first", "after", "cover"), s, strict=True)) for s in spans] for _, _, spans in rows]})

    return found(text)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes, and the largest part of a license text that it holds."""
    found = read_table(spark, folder, "documents").select("doc_id", find_licenses(F.col("text")).alias("l")).select("doc_id", "l.*")
    named = F.transform("names", lambda n: n.label)
    first = F.transform("names", lambda n: n["first"])
    covers = F.concat(F.transform("spans", lambda s: s.cover), F.when(F.size("names") > 0, F.array(F.lit(1.0))).otherwise(F.array(F.lit(0.0))))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select("doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
                        F.array_max(first).alias("last_word"), joined(named).alias("base_labels"),
                        joined(F.concat(named, F.transform("spans", lambda s: s.label))).alias("labels"),
                        F.array_max(covers).alias("score"), "spans")
