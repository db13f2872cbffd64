"""Token sequences of fixed length, packed online by the sum-of-squares rule.

Each task keeps the number of partly filled windows at every fill level. A document goes to the level that
leaves the smallest sum of squared counts, which keeps many different gaps open for what comes.
Documents longer than a window first fill whole windows. What is still open at a task's end is joined
up and cut into full windows and a rest in powers of two, lengths that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text_batches import id_text, ids_from, runs
from fraudlens.llm.tokenizing import ENCODED_CHARS, encoder

#: ``doc_id``, ids of the document before the piece, its ids, all ids of the document, sequence and place in it.
PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class SumOfSquares:
    """Places pieces of 1 to ``size - 1`` tokens into windows of ``size``."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: list[list[list]] = [[] for _ in range(size)]

    def place(self, length: int, piece) -> list | None:
        """Add a piece; returns the pieces of its window if that is now full.

        Of equally good levels the fullest is taken, a new window last.
        """
        before, after = self.counts[:self.size - length + 1], self.counts[length:]
        change = 2 * (after - before) + 2  # one window fewer at the old level, one more at the new
        change[0] = 2 * after[0] + 1  # a new window leaves no level
        change[-1] = 1 - 2 * before[-1]  # a full one enters none
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())
        window = self.windows[level].pop() if level else []
        window.append(piece)
        if level:
            self.counts[level] -= 1
        if level + length == self.size:
            return window
        self.counts[level + length] += 1
        self.windows[level + length].append(window)
        return None

    def rest(self) -> list:
        """The pieces of all windows still open, fullest first."""
        return [piece for level in reversed(self.windows) for window in level for piece in window]


def _pack(docs: Iterator[tuple[int, bytes]], size: int) -> Iterator[list[tuple[int | None, int, bytes, int]]]:
    """Sequences of pieces ``(doc_id, start, ids, doc_tokens)`` from documents' ids."""
    packer = SumOfSquares(size)
    for doc, ids in docs:
        n = len(ids) // 4
        whole = n - n % size
        for at in range(0, whole, size):
            yield [(doc, at, ids[4 * at:4 * (at + size)], n)]
        if n > whole and (full := packer.place(n - whole, (doc, whole, ids[4 * whole:], n))):
            yield full
    rest = packer.rest()
    left = sum(len(ids) for _, _, ids, _ in rest) // 4
    sequence, room = [], 0
    for doc, at, ids, n in rest:
        while ids:
            if not room:
                room = min(size, 1 << (left.bit_length() - 1)) if left < size else size
            part = ids[:4 * room]
            sequence.append((doc, at, part, n))
            ids, at = ids[len(part):], at + len(part) // 4
            left, room = left - len(part) // 4, room - len(part) // 4
            if not room:
                yield sequence
                sequence = []


def pack_documents(docs: DataFrame, definition: str, end_id: int, blanks: bool, size: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Whole texts as token sequences of at most ``size`` ids, one row for each piece (see ``PIECE``).

    ``definition`` is the JSON text of a tokenizer, ``end_id`` follows the ids of each text, NULL is read as empty.
    Every task packs the rows that it reads, so nothing is shuffled. ``sequence_id`` is unique over all tasks.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = encoder(definition, blanks), np.array([end_id], "<u4").tobytes()

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                keys = iter(ids_from(batch["doc_id"]))
                for run in runs(batch["text"], ENCODED_CHARS):
                    for ids in words.encode(run):
                        yield next(keys), ids + end

        rows, number = [], TaskContext.get().partitionId() << 40
        for sequence in _pack(encoded(), size):
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, ids, total, number, offset))
                offset += len(ids) // 4
            number += 1
            if len(rows) >= 2000:
                yield pd.DataFrame(rows, columns=names, dtype=object)
                rows = []
        yield pd.DataFrame(rows, columns=names, dtype=object)

    names = [c.split()[0] for c in PIECE.split(", ")]
    return docs.select(id_text(key), F.col(text).alias("text")).mapInPandas(pack, PIECE)
