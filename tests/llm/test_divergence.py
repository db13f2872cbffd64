"""Quality rules against plain counting and planted junk; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fraudlens.llm import divergence
from fraudlens.llm.divergence import distances, divergence_of, fit_references
from fraudlens.llm.text_batches import share_code

COMMON = {"en": "the of and to in is that it for was".split(), "de": "der die und in den von zu das mit sich".split()}


def sentence(rng, lang, n):
    rare = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(4, 9))) for _ in range(n)]
    return " ".join(rng.choice(COMMON[lang]) if rng.random() < 0.4 else w for w in rare)


@pytest.fixture(scope="module")
def docs(spark):
    share_code(spark)
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang, rng.randint(120, 400)), lang) for i in range(150) for lang in ("en", "de")]
    rows += [(1000 + i, " | ".join(sentence(rng, "en", 1).upper() for _ in range(200)), "en") for i in range(9)]
    rows += [(2000 + i, re.sub(" ", "### ", sentence(rng, "de", 300)), None) for i in range(9)]
    rows += [(3000, None, "en"), (3001, "", None), (3002, "Kurz.", "fr"), (3003, "a b c d e f a b c d e\n\n x\n x\n", "en"),
             (3004, sentence(rng, "en", 60_000), None), (None, "x\u0085y z \x1c", "en"), (3004, "漢字" * 50, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_junk_diverges_and_prose_does_not(docs):
    found = docs.select("doc_id", divergence_of(fit_references(docs))("text").alias("f")).collect()
    assert len(found) == docs.count()
    far = {r.doc_id for r in found if r.f.divergence > 1}
    assert far == {*range(1000, 1009), *range(2000, 2009)}


def test_counts_equal_plain_ones(docs):
    found = docs.select("text", divergence_of(fit_references(docs.limit(0)))("text").alias("f")).collect()
    for text, f in found:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text) if len(text) < 10 ** 5 else None
        if words is None:
            continue
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
        inside = {i + j for i, w in enumerate(windows) if w in twice for j in range(5)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        again = sum(x in lines[:i] for i, x in enumerate(lines))
        assert tuple(f) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(inside), 0.0)


def test_references_do_not_depend_on_partitions(docs, monkeypatch):
    one = fit_references(docs.coalesce(1))
    monkeypatch.setattr(divergence, "HELD_WORDS", 50)
    many = fit_references(docs.repartition(7))
    assert one.words.keys() == many.words.keys() == {"en", "de", "fr"}
    for lang in one.words:
        assert one.words[lang][0] == many.words[lang][0] and np.array_equal(one.words[lang][1], many.words[lang][1])
        assert np.array_equal(one.classes[lang], many.classes[lang])


def test_distances():
    counts = np.array([[3, 1, 0], [0, 0, 9], [0, 0, 0]])
    near, far, none = distances(counts, np.array([0.75, 0.25, 0]))
    assert near == 0 and far == pytest.approx(1) and none == 0
