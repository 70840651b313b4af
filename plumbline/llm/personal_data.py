"""Find personal data by anchors: one automaton scan, then local parsing.

An Aho-Corasick automaton finds at-signs, plus signs, digits, URL schemes and words that
announce a credential.  From each anchor a parser walks to the boundaries of the value
and validates it, so the rest of the text is read only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.llm.corpus import read_table

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_RUN, IP = re.compile(r"[0-9.]+"), re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"[^\s<>\"'|]+")
#: What may stand between a cue and the value that it announces.
ACCOUNT = re.compile(r"[\"']?\s*[:=]\s*[\"']?([A-Za-z0-9_./+=-]{8,})")
IBAN = re.compile(r"[\"']?\s*(?:[:=]\s*)?[\"']?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
KEY_ID = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("token", "password", "secret", "api_key", "apikey", "account", "login", "user_id")
KEY_PREFIXES = ("AKIA", "ASIA")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("value", T.StringType())]))


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("email", "@"), ("phone", "+"), ("number", "0123456789"), ("url", SCHEMES), ("key", KEY_PREFIXES),
                        ("iban", ("iban", "IBAN", "Iban")), ("account", {c for cue in CUES for c in (cue, cue.upper(), cue.capitalize())})):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def iban_end(text: str, start: int, end: int) -> int | None:
    """Where the bank account number from ``start`` ends: the last word before ``end`` that leaves valid check digits."""
    while end > start:
        number = text[start:end].replace(" ", "")
        if len(number) >= 15 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return end
        end = text.rfind(" ", start, end)
    return None


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of ``text``, by start and kind; spans of one kind never overlap."""
    spans = []
    done = dict.fromkeys((*KINDS, "number"), 0)
    for last, (anchor, length) in anchors.iter(text):
        if anchor == "email":
            start = last
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                spans.append(("email", start, m.end()))
                done["email"] = m.end()
        elif anchor == "number":
            if last >= done["ip"]:
                run = IP_RUN.match(text, last).end()
                done["ip"] = run
                if text.count(".", last, run) >= 3:
                    spans += [("ip", *m.span()) for m in IP.finditer(text, last, run)
                              if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))]
            if last >= done["card"] and (m := CARD.match(text, last)):
                done["card"] = m.end()
                if 12 <= len(digits := _only_digits(m[0])) <= 19 and luhn(digits):
                    spans.append(("card", *m.span()))
        elif anchor == "phone":
            if last >= done["phone"] and (m := PHONE.match(text, last)):
                done["phone"] = m.end()
                if 9 <= len(_only_digits(m[0])) <= 15:
                    spans.append(("phone", *m.span()))
        elif anchor == "url":
            start = last + 1 - length
            if start >= done["url"] and (m := URL.match(text, last + 1)) and (end := last + 1 + len(m[0].rstrip(".,;:!?)]"))) > last + 1:
                spans.append(("url", start, end))
                done["url"] = end
        elif anchor == "key":
            if last >= done["account"] and (m := KEY_ID.match(text, last + 1)):
                spans.append(("account", last + 1 - length, m.end()))
                done["account"] = m.end()
        elif anchor == "iban" and last >= done["account"] and (m := IBAN.match(text, last + 1)) and (end := iban_end(text, *m.span(1))):
            spans.append(("account", m.start(1), end))
            done["account"] = end
        elif last >= done["account"] and (m := ACCOUNT.match(text, last + 1)) and _only_digits(m[1]):
            spans.append(("account", *m.span(1)))
            done["account"] = m.end()
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(SPANS)
def personal_data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The spans of personal data in every whole text, with their values; a null text has none.

    Positions count code points; ``end`` is exclusive.
    """
    anchors = _automaton()
    for texts in batches:
        yield pd.Series([[{"kind": k, "start": a, "end": b, "value": t[a:b]} for k, a, b in find_spans(t, anchors)] if t else []
                         for t in texts], dtype=object)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and the places of the personal data in it."""
    found = read_table(spark, folder, "documents").select("doc_id", personal_data("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count(k) for k in BASE_KINDS),
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
