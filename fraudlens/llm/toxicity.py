"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters, accents and digits written for
letters do not hide a term. An Aho-Corasick automaton then finds all terms in one
pass. Exception phrases take back the weight of terms that they contain. The weight
found and the length of the text give the score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text_batches import bounded_sample, runs, text_function
from fraudlens.session import materialize

#: Digits read as letters, and Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans("0134578" + "авекмнорстухіј" + "αβεικνορτυχ", "oieastb" + "abekmhopctyxij" + "abeikvoptux")
#: Terms begin at the start of a word and have so many letters.
TERM_LETTERS = (3, 12)
#: A term occurs in at least so many toxic texts of the sample, and its odds of being in a
#: toxic text are at least e to this power.
MIN_TOXIC, MIN_WEIGHT = 4, 2.0


class _Folding(dict):
    """Code point to folded text, worked out when first met: a blank for anything but letters and what is invisible."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code)).lower().translate(LOOKALIKES)
        unseen = unicodedata.category(chr(code)) in ("Cf", "Mn", "Me")  # joiners, soft hyphens, accents
        self[code] = "".join(c for c in plain if c.isalpha()) or ("" if unseen else " ")
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Words of lower-case letters with one blank between them; look-alikes and digits are read as plain letters."""
    return " ".join(text.translate(_FOLDING).split())


@dataclass(frozen=True)
class ToxicLexicon:
    """Weights of folded terms and phrases, and what turns the weight found into a score.

    A term starts with a blank, which stands for the start of a word; a whole word or
    phrase also ends with one. Exceptions have negative weights.
    """

    weights: Mapping[str, float]
    intercept: float
    total_slope: float
    density_slope: float


def _finder(weights: Mapping[str, float]):
    """Function from a list of texts to (total weight, words) of each."""
    automaton = ahocorasick.Automaton()
    for term, weight in weights.items():
        automaton.add_word(term, weight)
    if weights:
        automaton.make_automaton()

    def find(texts: list[str]) -> list[tuple[float, int]]:
        out = []
        for text in texts:
            plain = f" {fold(text)} "
            found = sum(w for _, w in automaton.iter(plain)) if weights else 0.0
            out.append((max(found, 0.0), text.count(" ") + text.count("\n") + 1))
        return out

    return find


def _inputs(found: np.ndarray) -> np.ndarray:
    """Intercept, total weight and weight for each hundred words, the latter two in logs."""
    total, words = found[:, 0], found[:, 1]
    return np.stack([np.ones(len(found)), np.log1p(total), np.log1p(100 * total / words)], axis=1)


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Newton steps for a logistic regression with a small ridge penalty."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (y - p) - penalty * beta)
    return beta


def _drop_longer(weights: dict[str, float]) -> dict[str, float]:
    """Without the terms that a shorter term already covers about as strongly."""
    kept: dict[str, float] = {}
    for term in sorted(weights, key=len):
        if not any(kept.get(term[:n], -1.0) > 0 for n in range(2, len(term))):
            kept[term] = weights[term]
    return kept


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 per_class: int = 3000, exceptions: tuple[str, ...] = ()) -> ToxicLexicon:
    """Learn a lexicon from about ``per_class`` texts with each label, 0 and 1.

    What the lexicon may hold is bounded by the words of that sample. Terms are word beginnings that occur far more often in toxic texts. Words that begin
    like a term but occur only in clean texts become exceptions, beside the phrases
    in ``exceptions``. Rows without a text or label are ignored; with only one label
    every text gets the share of that label as its score.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    sample = materialize(bounded_sample(rows.where("text is not null and toxic in (0, 1)"), "toxic", "key", per_class))
    size = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [set(fold(t).split()) for run in runs(batch["text"]) for t in run]
            yield pd.DataFrame({"toxic": np.repeat(batch["toxic"].to_numpy(), [len(s) for s in sets]),
                                "word": [w for s in sets for w in s]})

    seen = (sample.select("toxic", "text").mapInPandas(words, "toxic int, word string").groupBy("word")
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    low, high = TERM_LETTERS
    letters = F.sequence(F.lit(low), F.least(F.length("word"), F.lit(high)))
    starts = F.concat(F.transform(letters, lambda n: F.concat(F.lit(" "), F.substring("word", F.lit(1), n))),
                      F.array(F.concat(F.lit(" "), F.col("word"), F.lit(" "))))
    weight = (F.log((F.col("bad") + 0.5) / (size.get(1, 0) + 1))
              - F.log((F.col("good") + 0.5) / (size.get(0, 0) + 1)))
    terms = (seen.where(F.length("word") >= low).select("bad", "good", F.explode(starts).alias("term"))
             .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where(F.col("bad") >= MIN_TOXIC).select("term", "bad", weight.alias("weight"))
             .where(F.col("weight") >= MIN_WEIGHT))
    weights = _drop_longer({r["term"]: r["weight"] for r in terms.collect()})
    if weights:
        found = _finder(weights)
        known = labelled.sparkSession.createDataFrame([(t.strip(),) for t in weights if not t.endswith(" ")], "start string")
        clean = (seen.where((F.col("bad") == 0) & (F.col("good") >= 2) & (F.length("word") >= low))
                 .select("word", F.explode(F.transform(letters, lambda n: F.substring("word", F.lit(1), n))).alias("start"))
                 .join(known, "start", "left_semi").select("word").distinct())
        phrases = sorted({fold(p) for p in [*(r["word"] for r in clean.collect()), *exceptions]})
        weights |= {f" {p} ": -weight for p, (weight, _) in zip(phrases, found(phrases))}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = _finder(weights)
        for batch in batches:
            found = [x for run in runs(batch["text"]) for x in find(run)]
            yield pd.DataFrame(found, columns=["weight", "words"]).assign(toxic=batch["toxic"].to_numpy())

    fit = sample.select("toxic", "text").mapInPandas(measure, "weight double, words long, toxic int").toPandas()
    if fit.empty:
        return ToxicLexicon(weights, 0.0, 0.0, 0.0)
    beta = _fit_logistic(_inputs(fit[["weight", "words"]].to_numpy(float)), fit["toxic"].to_numpy(float))
    return ToxicLexicon(weights, *map(float, beta))


def toxicity_of(lexicon: ToxicLexicon):
    """A column function: text to struct (score double, weight double).

    ``score`` lies in 0 to 1 and is higher the likelier a text is toxic; NULL and empty
    texts get the score of a text without any term. ``weight`` is the sum over the
    terms found.
    """

    def make():
        find = _finder(lexicon.weights)
        beta = np.array([lexicon.intercept, lexicon.total_slope, lexicon.density_slope])

        def score(texts: list[str]) -> list[tuple[float, float]]:
            found = np.array(find(texts), float)
            p = 1 / (1 + np.exp(-np.clip(_inputs(found) @ beta, -30, 30)))
            return list(zip(p.tolist(), found[:, 0].tolist()))

        return score

    return text_function(make, "score double, weight double")
