"""Groups the spelling variants of a corpus: rare words one edit away from a far more frequent word.

If two words differ by one edit, they agree in the first or the second half of either. So a word is looked up twice
in a full-text index of the vocabulary: one half must match exactly, the other may hold one error. Words are delimited in
the index, and a pattern's matches are an interval of suffix ranks. The halves reach the ends of the word, so one search runs
from the last letter to the first and the other from the first to the last, the same search in the index of the mirrored words.

The index is built in blocks. Words that share their last three letters are in one block of the first kind, those
that share their first three in one block of the second; as halves have at least three letters, no other block can match.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.blockwise import meet_in_blocks
from fraudlens.session import materialize

#: Letters that both halves of a word have at least, and words in a block of the index.
HALF, BLOCK_WORDS = 3, 1 << 13
RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SuffixRanks:
    """Full-text index of distinct words, searched from their last letters towards the first."""

    def __init__(self, words: list[str]) -> None:
        self.order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
        text = np.frombuffer("".join("\0" + words[i] for i in self.order).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)  # code 0 is the delimiter
        # A word's suffixes end at the delimiter behind it. Delimiters sort before letters, in the order of their words.
        rank = codes + len(words)
        rank[codes == 0] = np.roll(np.arange(len(words)), 1)
        step = 1
        while True:  # sort by twice as many characters each time
            distinct, rank = np.unique(rank, return_inverse=True)
            if len(distinct) == len(text):
                break
            rank, step = rank * len(text) + np.roll(rank, -step), 2 * step
        before = codes[np.argsort(rank) - 1]
        counts = np.zeros((len(text) + 1, len(self.letters)), np.int32)
        counts[np.arange(1, len(text) + 1), before] = 1
        np.cumsum(counts, axis=0, out=counts)
        #: ``step[rank, letter]``: the new bound of an interval of suffix ranks with the letter put in front.
        self.step = counts + (np.cumsum(counts[-1]) - counts[-1]).astype(np.int32)

    def one_edit_away(self, words: list[str], longer: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place of a word, place of an indexed word) that agree in the word's second half and differ by one edit.

        Of an odd number of letters, the second half has the middle one if ``longer``.
        All words advance together, one letter at a time. States are the word and the interval of suffix ranks that match.
        """
        size = np.array([len(w) for w in words], np.int64)
        exact, ends = (size + longer) // 2, np.cumsum(size)
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        letters[self.letters[letters] != text] = -1  # in no indexed word
        right = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(self.order))
        wrong = tuple(x[:0] for x in right)
        pairs = [np.zeros(0, np.int64)]
        for at in range(int(size.max(initial=0)) + 1):
            free = _where(right, at >= exact[right[0]])  # these may have their error here
            low, high = self.step[free[1], 1:], self.step[free[2], 1:]
            source, letter = np.nonzero(low < high)
            branches = free[0][source], low[source, letter].astype(np.int64), high[source, letter].astype(np.int64)
            wrong = _joined(wrong, branches)  # the indexed word has one letter more
            ended = size[wrong[0]] == at
            pairs.append(self._whole_words(*_where(wrong, ended)))
            fewer = _where(free, at < size[free[0]])
            another = _where(branches, (at < size[branches[0]]) & (letter + 1 != letters[ends[branches[0]] - 1 - at]))
            advanced = self._with_letter(_where(wrong, ~ended), letters, ends, at)
            wrong = _joined(advanced, fewer, another)
            right = self._with_letter(_where(right, at < size[right[0]]), letters, ends, at)
        found = np.unique(np.concatenate(pairs))
        return found // len(self.order), self.order[found % len(self.order)]

    def _with_letter(self, states: tuple, letters: np.ndarray, ends: np.ndarray, at: int) -> tuple:
        """The states that still match with the next letter of their word."""
        word, low, high = states
        letter = letters[ends[word] - 1 - at]
        low, high = self.step[low, letter].astype(np.int64), self.step[high, letter].astype(np.int64)
        return _where((word, low, high), (letter >= 0) & (low < high))

    def _whole_words(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Pairs, as one number, of each state's word and the indexed words that consist of no more than its match."""
        low, high = self.step[low, 0].astype(np.int64), self.step[high, 0].astype(np.int64)
        n = high - low
        return np.repeat(word * len(self.order) + low - np.cumsum(n) + n, n) + np.arange(n.sum())


def _where(states: tuple, keep: np.ndarray) -> tuple:
    return tuple(x[keep] for x in states)


def _joined(*states: tuple) -> tuple:
    return tuple(map(np.concatenate, zip(*states)))


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 2 * HALF, least_count: int = 5) -> DataFrame:
    """``(word, n)``: runs of Latin letters in all texts with A to Z in lower case, if long and frequent enough."""
    runs = F.regexp_extract_all(F.col(text), F.lit(RUN), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).where(F.length("run") >= least_letters)
    words = words.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.count("*").alias("n"))
    return words.where(F.col("n") >= least_count)


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, n, near, near_n)`` for each ordered pair of words that differ by one inserted, deleted or replaced letter.

    ``words`` holds distinct words of six or more letters with their counts. Where very many words share three
    letters, they are divided into several blocks, and the words looked up go to each.
    """
    blocks = max(1, -(-2 * words.count() // block_words))
    sides = F.explode(F.array(
        F.struct(F.lit(False).alias("mirrored"), F.right("word", F.lit(HALF)).alias("shared")),
        F.struct(F.lit(True).alias("mirrored"), F.left("word", F.lit(HALF)).alias("shared")))).alias("side")
    keyed = words.select("word", "n", sides).select("word", "n", "side.*")
    parts = keyed.groupBy("mirrored", "shared").agg(F.ceil(F.count("*") / block_words).cast("int").alias("parts"))
    keyed = keyed.join(parts, ["mirrored", "shared"])

    def block(part: Column) -> Column:
        return F.pmod(F.xxhash64("mirrored", "shared", part), F.lit(blocks)).cast("int").alias("block")

    rows = ["word", "n", "mirrored"]
    held = keyed.select(*rows, block(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")))
    asked = keyed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(*rows, block(F.col("part")))

    def visit(indexed: pd.DataFrame):
        sides = {side: (SuffixRanks(_read(part["word"], side)), part) for side, part in indexed.groupby("mirrored")}

        def answer(batch: pd.DataFrame) -> pd.DataFrame:
            out = [pd.DataFrame(columns=names)]
            for side, part in batch.groupby("mirrored"):
                if side not in sides:
                    continue
                index, known = sides[side]
                asked_at, known_at = index.one_edit_away(_read(part["word"], side), longer=not side)
                found = part[["word", "n"]].iloc[asked_at].reset_index(drop=True)
                found[["near", "near_n"]] = known[["word", "n"]].iloc[known_at].to_numpy()
                if side:  # pairs that also agree in the second half are found from there
                    new = [not near.endswith(word[len(word) // 2:]) for word, near in zip(found["word"], found["near"])]
                    found = found[np.array(new, bool)]
                out.append(found)
            return pd.concat(out[1:] or out)

        return answer

    names = ["word", "n", "near", "near_n"]
    return meet_in_blocks(held, asked, blocks, visit, "word string, n long, near string, near_n long")


def _read(words: pd.Series, mirrored: bool) -> list[str]:
    return [w[::-1] for w in words] if mirrored else list(words)


def spelling_variants(docs: DataFrame, text: str = "text", times: int = 5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The words of all texts with the usual form of each: ``(word, form, root, n, n_near, form_n)``.

    Words are those of :func:`count_words`. A word's ``form`` is the most frequent of the ``n_near`` words one edit away
    (of equally frequent ones the first in code-point order), if that is at least ``times`` as frequent as the word; else
    NULL. ``root`` is where following the forms ends, the word itself if it has none. NULL and empty texts have no
    words. Repeated documents count each time.
    """
    words = materialize(count_words(docs, text))
    best = near_words(words, block_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    forms = materialize(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")))
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:  # each step doubles the links followed; frequencies grow along them, so there are few
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = materialize(roots.join(beyond, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
