"""Text quality from graded ratings, by an ordinal regression.

One set of weights over hashed text features places each text on a scale; ordered
thresholds cut the scale into grades (a cumulative-link model with a logistic link).
The result is the expected grade and the probability of at least a wanted grade.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text_batches import bounded_sample, runs, text_function

BUCKETS = 1 << 14
#: The first buckets hold features of the whole text: shares of repeated words and of distinct words in tenths.
TEXT_BUCKETS = 22
CACHED_WORDS = 400_000


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket, ascending thresholds, and the grades that they separate."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: tuple[int, ...]


def _word_buckets(word: str) -> tuple[int, int]:
    """Buckets of the word itself and of its shape, in which runs of letters, capitals and digits are one sign each."""
    shape = []
    for c in word:
        sign = "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c
        if not shape or shape[-1] != sign:
            shape.append(sign)
    room = BUCKETS - TEXT_BUCKETS
    return (TEXT_BUCKETS + zlib.crc32(word.lower().encode()) % room,
            TEXT_BUCKETS + zlib.crc32(("shape " + "".join(shape)).encode()) % room)


def _text_buckets(words: list[str]) -> tuple[int, int]:
    """Buckets for how many words repeat the one before, and how many are distinct."""
    n = len(words)
    repeated = sum(map(str.__eq__, words, words[1:])) / max(n - 1, 1)
    return int(repeated * 10), 11 + int(len(set(words)) / max(n, 1) * 10)


def _features(text: str, cache: dict[str, tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    words = text.split()
    for w in words:
        if w not in cache:
            cache[w] = _word_buckets(w)
    at, n = np.unique(np.array([cache[w] for w in words], np.int64).ravel(), return_counts=True)
    return np.append(_text_buckets(words), at), np.append([1.0, 1.0], n / max(len(words), 1))


def _grade_above(scale: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of a grade above each threshold, one row for each text."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - scale[:, None], -30, 30)))


def fit_quality(rated: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade",
                per_grade: int = 1500, steps: int = 150) -> QualityModel:
    """Fit weights and thresholds to about ``per_grade`` texts of each grade by gradient steps.

    Rows without a text or grade are ignored. Features are counted on the executors.
    """
    rows = rated.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(grade).cast("int").alias("grade"))
    sample = bounded_sample(rows.dropna(subset=["text", "grade"]), "grade", "key", per_grade)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, tuple[int, int]] = {}
        for batch in batches:
            found = [_features(t, cache) for run in runs(batch["text"]) for t in run]
            yield pd.DataFrame({"key": batch["key"], "grade": batch["grade"], "at": [f[0] for f in found],
                                "n": [f[1] for f in found]})

    data = sample.mapInPandas(count, "key long, grade int, at array<long>, n array<double>").toPandas().sort_values("key")
    grades = tuple(sorted(set(data["grade"])))
    if len(grades) < 2:
        return QualityModel(np.zeros(BUCKETS), np.zeros(0), grades or (0,))
    rank = np.searchsorted(grades, data["grade"])
    at, value = np.concatenate(data["at"].tolist()), np.concatenate(data["n"].tolist())
    doc = np.repeat(np.arange(len(data)), data["at"].map(len))
    each, edge = np.arange(len(data)), np.ones((len(data), 1))
    balance = (1 / np.bincount(rank, minlength=len(grades)))[rank]
    balance /= balance.sum()
    weights, cuts = np.zeros(BUCKETS), np.linspace(-1.0, 1.0, len(grades) - 1)
    square_w, square_c = np.full(BUCKETS, 1e-8), np.full(len(cuts), 1e-8)
    for _ in range(steps):  # towards the highest likelihood of the observed grades
        scale = np.bincount(doc, weights[at] * value, minlength=len(data))
        above = np.hstack([edge, _grade_above(scale, cuts), 0 * edge])
        # A grade's probability is the difference of the two neighbouring tails.
        low, high = above[each, rank], above[each, rank + 1]
        slope = np.bincount(at, ((low + high - 1) * balance)[doc] * value, minlength=BUCKETS) + 1e-6 * weights
        square_w += slope**2
        weights -= 0.5 * slope / np.sqrt(square_w)
        share = balance / np.maximum(low - high, 1e-9)
        slope = (np.bincount(rank, low * (1 - low) * share, len(grades))[1:]
                 - np.bincount(rank, high * (1 - high) * share, len(grades))[:-1])
        square_c += slope**2
        cuts = np.sort(cuts - 0.5 * slope / np.sqrt(square_c))
    return QualityModel(weights, cuts, grades)


def quality_of(model: QualityModel, wanted: int):
    """A column function: text to struct (expected_grade double, tail double).

    ``tail`` is the probability of grade ``wanted`` or better. NULL is read as an empty text,
    which is scored by the features of the whole text alone.
    """

    def make():
        cache: dict[str, float] = {}
        grades = np.array(model.grades, float)
        steps = np.diff(grades)
        wanted_cut = int(np.searchsorted(grades, wanted))

        def scale(text: str) -> float:
            words = text.split()
            if len(cache) > CACHED_WORDS:
                cache.clear()
            found = list(map(cache.get, words))
            if None in found:
                for w in {w for w, x in zip(words, found) if x is None}:
                    cache[w] = float(model.weights[list(_word_buckets(w))].sum())
                found = list(map(cache.__getitem__, words))
            return sum(found) / max(len(words), 1) + float(model.weights[list(_text_buckets(words))].sum())

        def score(texts: list[str]) -> list[tuple[float, float]]:
            above = _grade_above(np.array([scale(t) for t in texts]), model.thresholds)
            expected = grades[0] + above @ steps
            if wanted_cut == 0 or wanted_cut == len(grades):
                tail = np.full(len(texts), float(wanted_cut == 0))
            else:
                tail = above[:, wanted_cut - 1]
            return list(zip(expected.tolist(), tail.tolist()))

        return score

    return text_function(make, "expected_grade double, tail double")
