"""Language identification for whole texts, mixed-language ones included.

Every word gets a score for each language from its letter pairs and triples. The
script of a word narrows the languages that come into question. A Viterbi pass over
the words then finds the best sequence of languages, where each change of language
costs a fixed penalty, so a text falls into spans of one language each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text_batches import bounded_sample, runs, text_function

UNDETERMINED = "und"

#: First and last code point of the letters of each script; letters elsewhere are "other".
SCRIPTS = {
    "latin": (0x41, 0x24F), "greek": (0x370, 0x3FF), "cyrillic": (0x400, 0x52F),
    "hebrew": (0x590, 0x5FF), "arabic": (0x600, 0x77F), "devanagari": (0x900, 0x97F),
    "thai": (0xE00, 0xE7F), "kana": (0x3040, 0x30FF), "han": (0x4E00, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}
GRAM_BUCKETS = 1 << 15
#: A language is a candidate for a script that holds at least this share of its words.
SCRIPT_SHARE = 0.01
#: Cost of changing the language between two words, in nats.
SWITCH_PENALTY = 12.0
#: A word speaks against a language by at most so many nats, and by so many against one that its script rules out. The latter
#: is more than changing the language for this word alone, so such a language never gets it.
WORD_LIMIT = 6.0
RULED_OUT = 2 * SWITCH_PENALTY + 1
#: Scripts without blanks between words are scored in pieces of so many letters.
PIECE_LETTERS = 4
UNSPACED = ("thai", "kana", "han")
#: Words whose scores a task keeps at hand.
CACHED_WORDS = 400_000


_OTHER_SCRIPTS = {name: f"{chr(a)}-{chr(b)}" for name, (a, b) in SCRIPTS.items() if name != "latin"}
_OTHER_SCRIPT = re.compile(f"[{''.join(_OTHER_SCRIPTS.values())}]")
_WORDS = re.compile(r"\S+")
#: Words, cut where the script changes and, in scripts without blanks, after a few letters.
_PIECES = re.compile("|".join([
    *(f"[{r}]{{1,{PIECE_LETTERS}}}" if name in UNSPACED else f"[{r}]+" for name, r in _OTHER_SCRIPTS.items()),
    rf"[^\s{''.join(_OTHER_SCRIPTS.values())}]+"]))


def _piece_pattern(text: str) -> re.Pattern:
    return _PIECES if not text.isascii() and _OTHER_SCRIPT.search(text) else _WORDS


def _pieces(text: str) -> list[str]:
    """The words of a text, cut at changes of script."""
    pattern = _piece_pattern(text)
    return text.split() if pattern is _WORDS else pattern.findall(text)


@dataclass(frozen=True)
class LanguageModel:
    """Letter-group scores (one row for each bucket) and candidate languages by script."""

    languages: tuple[str, ...]
    grams: np.ndarray
    candidates: np.ndarray


def _letters(word: str) -> str:
    return "".join(c for c in word.lower() if c.isalpha())


def _script(word: str) -> int:
    code = ord(word[0])
    for i, (first, last) in enumerate(SCRIPTS.values()):
        if first <= code <= last:
            return i
    return len(SCRIPTS)


def _gram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter pairs and triples of the words, each word with a blank on
    either side, and the index at which each word's buckets begin."""
    codes = np.frombuffer((" " + " ".join(words) + "  ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    pairs = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77)
    triples = pairs * np.uint64(0xC2B2AE3D) + codes[2:] * np.uint64(0x27D4EB2F)
    both = np.stack([pairs, triples], axis=1).ravel()
    both ^= both >> np.uint64(29)
    both *= np.uint64(0xBF58476D1CE4E5B9)
    starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]]) * 2
    return (both >> np.uint64(49)).astype(np.int64), starts


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = 1500) -> LanguageModel:
    """Learn letter-group frequencies from about ``per_language`` texts of each language.

    Rows without a text or language are ignored. Counting runs on the executors; the
    result has at most one count for each language and bucket.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = bounded_sample(rows.dropna(subset=["text", "lang"]), "lang", "key", per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, group in batch.groupby("lang"):
                seen = totals.setdefault(name, np.zeros(GRAM_BUCKETS + len(SCRIPTS) + 1, np.int64))
                for run in runs(group["text"]):
                    words = [w for t in run for w in map(_letters, _pieces(t)) if w]
                    if words:
                        seen += np.bincount(_gram_buckets(words)[0], minlength=len(seen))
                        seen += np.bincount([GRAM_BUCKETS + _script(w) for w in words], minlength=len(seen))
        for name, seen in totals.items():
            at = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": seen[at]})

    counts = (sample.select("text", "lang").mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(set(counts["lang"])))
    table = np.zeros((GRAM_BUCKETS + len(SCRIPTS) + 1, len(languages)))
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    grams, scripts = table[:GRAM_BUCKETS] + 0.5, table[GRAM_BUCKETS:]
    logs = np.log(grams / grams.sum(axis=0)) if languages else grams
    return LanguageModel(languages, logs.astype(np.float32),
                         scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the path of the highest total score, where each change costs
    ``penalty``. Ties go to the lower index and to not changing."""
    n, k = scores.shape
    total = scores[0].tolist()
    back = []
    for row in scores[1:].tolist():
        top = total.index(max(total))
        change = total[top] - penalty
        back.append([i if total[i] >= change else top for i in range(k)])
        total = [(x if x >= change else change) + s for x, s in zip(total, row)]
    at = total.index(max(total))
    path = [at]
    for row in reversed(back):
        at = row[at]
        path.append(at)
    return np.array(path[::-1])


class _WordScores:
    """Scores of the words seen so far, forgotten when there are too many."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.rows: dict[str, int] = {}
        self._room(CACHED_WORDS)

    def _room(self, size: int) -> None:
        self.rows.clear()
        self.scores = np.zeros((size, len(self.model.languages)), np.float32)
        self.letters = np.zeros(size, np.int64)
        self.used = 1  # row 0 is for words without a letter

    def add(self, words: set[str]) -> None:
        """Make sure that all ``words`` have a row."""
        new = [w for w in words if w not in self.rows]
        if len(self.rows) + len(new) >= len(self.letters):
            self._room(max(CACHED_WORDS, len(words) + 1))
            new = list(words)
        known = [(w, x) for w in new if (x := _letters(w))]
        self.rows.update(dict.fromkeys(new, 0))
        if not known:
            return
        buckets, starts = _gram_buckets([x for _, x in known])
        found = np.add.reduceat(self.model.grams[buckets], starts, axis=0)
        ruled_out = ~self.model.candidates[[_script(x) for _, x in known]]
        found[ruled_out] = -np.inf
        top = found.max(axis=1, keepdims=True, initial=-np.inf)
        at = slice(self.used, self.used + len(known))
        with np.errstate(invalid="ignore"):  # no language has this script: the word says nothing
            self.scores[at] = np.where(
                np.isfinite(top), np.where(ruled_out, -RULED_OUT, np.maximum(found - top, -WORD_LIMIT)), 0)
        self.letters[at] = [len(x) for _, x in known]
        self.rows.update(zip((w for w, _ in known), range(at.start, at.stop)))
        self.used = at.stop


def _labeller(model: LanguageModel, penalty: float):
    """The function that labels a list of texts."""
    names, k, cache = model.languages, len(model.languages), _WordScores(model)

    def one(text: str, words: list[str]) -> tuple[str, float, str]:
        at = np.fromiter(map(cache.rows.__getitem__, words), np.int64, len(words))
        letters = cache.letters[at]
        if not k or not letters.any():
            return UNDETERMINED, 0.0, ""
        scores = cache.scores[at]
        totals = scores.sum(axis=0, dtype=np.float64)
        best = int(totals.argmax())
        # Where no two adjoining stretches of words together gain as much in other languages as one
        # change costs, the whole text is in one language.
        ahead = np.zeros((len(scores) + 1, k), scores.dtype)
        np.cumsum(scores - scores[:, best:best + 1], axis=0, out=ahead[1:])
        ending = ahead - np.minimum.accumulate(ahead, axis=0)
        most = ending.max()
        if penalty / 2 <= most < penalty:
            following = np.maximum.accumulate(ahead[::-1], axis=0)[::-1] - ahead
            most = (ending.max(axis=1) + following.max(axis=1)).max() / 2
        if most < penalty / 2:
            second = np.partition(totals, -2)[-2] if k > 1 else -np.inf
            return names[best], float(1 / (1 + np.exp(second - totals[best]))), f"0:{len(text)}:{names[best]}"
        path = best_path(scores, penalty)
        share = np.bincount(path, letters, minlength=k) / letters.sum()
        best = int(share.argmax())
        starts = [m.start() for m in _piece_pattern(text).finditer(text)]
        changes = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist()]
        edges = [0, *(starts[c] for c in changes[1:]), len(text)]
        spans = (f"{a}:{b}:{names[path[c]]}" for a, b, c in zip(edges, edges[1:], changes))
        return names[best], float(share[best]), ",".join(spans)

    def label(texts: list[str]) -> list[tuple[str, float, str]]:
        split = [_pieces(t) for t in texts]
        cache.add({w for words in split for w in words})
        return [one(t, words) for t, words in zip(texts, split)]

    return label


def language_of(model: LanguageModel, penalty: float = SWITCH_PENALTY):
    """A column function: text to struct (lang string, score double, spans string).

    ``lang`` is the language of most letters, or ``und`` for NULL and for texts without
    a letter, which get score 0. ``score`` lies in 0 to 1: for a text in one language how
    clearly it leads over the next, for a mixed text its share of the letters.
    ``spans`` lists ``start:end:language`` in code points, comma-joined.
    """
    return text_function(lambda: _labeller(model, penalty), "lang string, score double, spans string")
