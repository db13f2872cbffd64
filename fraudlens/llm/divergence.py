"""Rules for the quality of texts: counts with fixed limits, and divergence from the usual text of a language.

A reference describes each language by two histograms: the shares of character classes (letters, digits, blanks,
marks, ...) and those of its commonest words. A text is compared with both by the Jensen-Shannon distance. Lists without
sentences, capitals throughout or marks between all letters lie far from every reference. Histograms of short
texts stray by chance, so the limits are wider for them, and below a minimum length nothing is compared.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.text_batches import runs, text_function

WORD = re.compile("[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: Classes of characters by the first letters of their Unicode category; the last is for all others.
CLASSES = ("Lu", "Ll", "L", "N", "Z", "P", "")
PLAIN_MARKS = ".,;:?!'\"-()"
COMMON_WORDS = 20
#: Distances from a reference are at most ``a + b / sqrt(length)``; shorter texts are not compared.
CHARACTER_LIMIT, LEAST_CHARACTERS = (0.06, 4.5), 200
WORD_LIMIT, LEAST_WORDS = (0.16, 1.3), 100
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 200_000
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class References:
    """Shares of the character classes and of the common words (then of all others) for each language."""

    classes: dict[str, np.ndarray]
    words: dict[str, tuple[list[str], np.ndarray]]


@cache
def _class_of_character() -> np.ndarray:
    """The class of each character up to U+FFFF, and one more for those beyond."""
    def number(character: str) -> int:
        kind = unicodedata.category(character)
        if kind == "Ll" and not character.isascii():
            return 2
        if kind[0] == "P" and character not in PLAIN_MARKS:
            return len(CLASSES) - 1
        return 4 if character.isspace() else next(i for i, c in enumerate(CLASSES) if kind.startswith(c))

    return np.array([number(chr(c)) for c in range(1 << 16)] + [len(CLASSES) - 1], np.uint8)


def class_counts(text: str) -> np.ndarray:
    """Characters of each class."""
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount(_class_of_character()[np.minimum(characters, 1 << 16)], minlength=len(CLASSES))


def repeated_words(words: list[str], size: int = 5) -> int:
    """Words in windows of ``size`` words that occur twice or more, the first time included."""
    windows = list(zip(*(words[i:] for i in range(size))))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = end = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + size - max(at, end)
            end = at + size
    return covered


def plain_counts(text: str, words: list[str]) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words (see ``COUNTS``)."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, from 0 to 1, of each row's shares from the reference's; 0 for empty rows."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (shares + reference) / 2

    def excess(p: np.ndarray) -> np.ndarray:
        return (p * np.log2(np.where(p > 0, p, 1) / np.where(p > 0, middle, 1))).sum(axis=1)

    found = np.sqrt(np.clip((excess(shares) + excess(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))
    return np.where(counts.sum(axis=1) > 0, found, 0)


def fit_references(docs: DataFrame, lang: str = "lang", text: str = "text") -> References:
    """The references of all languages in ``lang``, from all texts that have one.

    The share of a character class is its median over the texts, and common words are those in the most texts, so a minority
    of odd or very long texts has little weight. Only a few numbers for each language reach the driver.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()  # (language, what, item): texts and occurrences

        def passed_on() -> pd.DataFrame:
            rows = [(*key, n, times[key]) for key, n in held.items()]
            held.clear()
            times.clear()
            return pd.DataFrame(rows, columns=["lang", "what", "item", "texts", "times"])

        times: Counter = Counter()
        for batch in batches:
            languages = iter(batch["lang"])
            for run in runs(batch["text"]):
                for body in run:
                    language = next(languages)
                    if not body:
                        continue
                    counts = class_counts(body)
                    found = {(language, i, str(round(1000 * n / len(body)))): 1 for i, n in enumerate(counts.tolist())}
                    words = Counter(WORD.findall(body))
                    found |= {(language, -1, word): n for word, n in words.items()}
                    found[language, -2, ""] = words.total()
                    held.update(found.keys())
                    times.update(found)
                if len(held) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    rows = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    tallies = rows.mapInPandas(tally, "lang string, what int, item string, texts long, times long")
    tallies = tallies.groupBy("lang", "what", "item").agg(F.sum("texts").alias("texts"), F.sum("times").alias("times"))
    first = Window.partitionBy("lang", "what").orderBy(F.col("texts").desc(), "item")
    # A class has at most 1001 shares in thousandths. One limit for all lets Spark drop most words before they are shuffled.
    few = tallies.withColumn("place", F.row_number().over(first)).where(F.col("place") <= 1001).toPandas()
    classes, common = {}, {}
    for language, found in few.groupby("lang"):
        shares = [_median(found[found["what"] == i]) for i in range(len(CLASSES))]
        classes[language] = np.array(shares) / max(sum(shares), 1)
        words = found[(found["what"] == -1) & (found["place"] <= COMMON_WORDS)].sort_values("item")
        total = max(int(found.loc[found["what"] == -2, "times"].sum()), 1)
        common[language] = list(words["item"]), np.array([*words["times"], total - words["times"].sum()]) / total
    return References(classes, common)


def _median(shares: pd.DataFrame) -> int:
    """The lower median of numbers given as text with how often each occurs."""
    values = pd.Series(shares["texts"].to_numpy(), shares["item"].astype(int)).sort_index().cumsum()
    return int(values.index[np.searchsorted(values, values.iloc[-1] / 2)])


def divergence_of(references: References):
    """A column function: text to a struct of the plain counts (see ``COUNTS``) and ``divergence``.

    The divergence is the larger of a text's two distances, each over its limit, for the language that it fits best; above
    1 it is unlike all languages. It is 0 for texts too short to compare, for NULL, and without references.
    """

    def make():
        places = {word: i for i, word in enumerate(sorted({w for words, _ in references.words.values() for w in words}))}

        def each(texts: list[str]) -> list[tuple]:
            split = [WORD.findall(text) for text in texts]
            sizes = np.array([(len(text), len(words)) for text, words in zip(texts, split)])
            classes = np.array([class_counts(text) for text in texts])
            common = np.zeros((len(texts), len(places) + 1))
            for row, words in zip(common, split):
                for word, n in Counter(filter(places.__contains__, words)).items():
                    row[places[word]] = n
            common[:, -1] = sizes[:, 1]
            limits = [np.where(n < least, np.inf, a + b / np.sqrt(np.maximum(n, 1))) for n, least, (a, b) in (
                (sizes[:, 0], LEAST_CHARACTERS, CHARACTER_LIMIT), (sizes[:, 1], LEAST_WORDS, WORD_LIMIT))]
            fits = [np.zeros(len(texts))] if not references.words else []
            for language, (words, shares) in references.words.items():
                own = common[:, [places[w] for w in words]]
                own = np.column_stack([own, common[:, -1] - own.sum(axis=1)])
                fits.append(np.maximum(distances(classes, references.classes[language]) / limits[0],
                                       distances(own, shares) / limits[1]))
            return [(*plain_counts(text, words), float(x)) for text, words, x in zip(texts, split, np.min(fits, axis=0))]

        return each

    return text_function(make, f"{COUNTS}, divergence double")
