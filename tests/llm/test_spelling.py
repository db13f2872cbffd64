"""Spelling variants against a comparison of all pairs; the words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fraudlens.llm.spelling import SuffixRanks, spelling_variants
from fraudlens.llm.text_batches import share_code


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if k >= 5 and len(w) >= 6}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("block_words", [50, 1 << 13])
def test_equals_all_pairs(spark, block_words):
    share_code(spark)
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abéÿ") for _ in range(rng.randint(5, 9))) for _ in range(250)]
    vocabulary += ["abcdef" + c for c in "ghijklmnopqrstu"] + ["x" * k for k in (6, 7, 8, 3000, 3001)]
    words = [w for w in vocabulary for _ in range(rng.choice([1, 5, 6, 30, 180]))] + ["Straße", "STRAßE", "straÀe"] * 9
    words += ["banana"] * 200 + ["bananna"] * 30 + ["banannas"] * 5  # a variant of a variant
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "1 2 3", words[0] + "-Ωmega_" + words[1]]
    docs = spark.createDataFrame([(t, 1, "x", "y") for t in texts], "text string, n int, word string, root string")
    found = spelling_variants(docs, block_words=block_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    want = by_all_pairs(texts)
    assert len(rows) == len(want) and set(rows) == want
    assert any(r[1] and r[1] != r[2] for r in rows)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("short one",)], "text string")).count() == 0


def test_index_finds_every_edit_in_the_first_half():
    index = SuffixRanks(["banana", "bananas", "anana", "bandana", "benana", "cbanana", "bananb"])
    asked, found = index.one_edit_away(["banana", "zzz"])
    assert set(asked) == {0} and sorted(found) == [2, 3, 4, 5]
