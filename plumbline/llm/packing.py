"""Pack tokenised documents into sequences of fixed length by the sum-of-squares rule.

A level array counts the partly filled sequences at every fill level.  Each document
joins the level that leaves the sum of the squared counts smallest, which keeps levels
of every height at hand and so fills sequences exactly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.corpus import read_table

#: How the vocabulary's merges expect a text to be split.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE encoding from a file of base64 tokens and their ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class LevelArray:
    """Places pieces of at most ``length`` tokens; gives back a sequence as soon as it is full."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def add(self, piece: tuple, size: int) -> list | None:
        """Append ``piece`` to the best open or new sequence; return the sequence if that fills it."""
        top = self.length - size
        change = 2 * (self.counts[size:] - self.counts[:top + 1])  # what the sum of squares grows by, less two
        change[0] = 2 * self.counts[size] - 1  # a new sequence
        change[-1] = -2 * self.counts[top] - 1  # a full sequence is no longer counted
        change[1:][self.counts[1:top + 1] == 0] = self.length * self.counts.sum() + 1
        level = int(change.argmin())
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.counts[level] -= 1
        sequence.append(piece)
        if level + size == self.length:
            return sequence
        self.counts[level + size] += 1
        self.open.setdefault(level + size, []).append(sequence)
        return None

    def close(self) -> Iterator[list]:
        """Take all open sequences and cut their pieces so that all but the last are full."""
        pieces = [p for level in sorted(self.open) for sequence in self.open[level] for p in sequence]
        self.open, room, sequence = {}, self.length, []
        self.counts[:] = 0
        for doc, start, ids, total in pieces:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                sequence.append((doc, start, part, total))
                start, room = start + len(part), room - len(part)
                if not room:
                    yield sequence
                    room, sequence = self.length, []
        if sequence:
            yield sequence


def pack(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1, max_open: int = 2_000) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and return the pieces of which sequences of ``length`` consist.

    Every document ends with ``end_id``; a null text counts as empty.  A document's full
    lengths become sequences of their own, and its rest is placed by the level array.
    Every partition is packed by itself.  At its end, and whenever ``max_open`` sequences
    are open, the open ones are filled up by cutting pieces, so that each such round
    leaves one sequence short at most.  ``ids`` holds little-endian unsigned 32-bit ids.
    ``ranks_file`` must exist on every executor.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_file)
        levels = LevelArray(length)
        number = TaskContext.get().partitionId() << 40

        def rows(sequences) -> Iterator[tuple]:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for doc, start, ids, total in sequence:
                    yield doc, start, ids.tobytes(), total, number, offset
                    offset += len(ids)
                number += 1

        def table(out: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(out, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch.doc_id, batch.text, strict=True):
                ids = encoding.encode(text, allowed_special="all") if text and END_OF_TEXT in text else encoding.encode_ordinary(text or "")
                ids.append(end_id)
                ids = np.array(ids, "<u4")
                whole = len(ids) - len(ids) % length
                full = [[(doc, i, ids[i:i + length], len(ids))] for i in range(0, whole, length)]
                if whole < len(ids) and (done := levels.add((doc, whole, ids[whole:], len(ids)), len(ids) - whole)):
                    full.append(done)
                if levels.counts.sum() >= max_open:
                    full += levels.close()
                out += rows(full)
                if len(out) >= 2_000:
                    yield table(out)
                    out = []
            yield table(out)
        yield table(list(rows(levels.close())))

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2048 tokens."""
    return packed_places(read_table(spark, folder, "documents"))


def packed_places(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the vocabulary in the folder that TOKENIZER_DIR names; pieces with a checksum of their ids."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
