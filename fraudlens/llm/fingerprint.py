"""Similarity digests of texts from their improbable parts.

Each window of bytes is ranked by how unusual its entropy is. A window that wins among
its neighbours often enough is a feature. Features go into a chain of Bloom filters of
fixed size, a new one whenever the last is full. Two digests are compared by the bits
that their filters share beyond what chance gives. Equal texts have equal digests.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text_batches import id_text, ids_from, ordered_slice, text_function

#: Bytes in a window, windows in a neighbourhood, and how often a feature must win in those that hold it.
WINDOW, NEIGHBOURS, WINS = 16, 16, 6
#: Windows of prose have about this entropy in bits; the further from it, the rarer.
USUAL_ENTROPY = 3.25
#: Bits and features of a filter; each feature sets five bits.
FILTER_BITS, FILTER_FEATURES = 2048, 128
_SHIFTS = np.arange(5, dtype=np.uint64) * np.uint64(11) + np.uint64(9)

_rng = np.random.default_rng(20240601)
_BYTE_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: c * log2(c) in millionths, as whole numbers so that sums do not depend on their order.
_TERMS = np.array([0] + [round(c * np.log2(c) * 1e6) for c in range(1, WINDOW + 1)], np.int64)
_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the hash factor and of its inverse, computed once for the longest text so far."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 1 << 16)
        with np.errstate(over="ignore"):
            steps = np.full((2, size), np.uint64(1))
            steps[0, 1:], steps[1, 1:] = _FACTOR, _INVERSE
            _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def windows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Commonness (low: rare) and hash of each window of ``data``, which has at least one."""
    x = np.frombuffer(data, np.uint8)
    n = len(x)
    order = np.argsort(x, kind="stable")
    key = x[order].astype(np.int64) * (2 * n + 2 * WINDOW) + order + WINDOW
    at = np.arange(n)
    entering, leaving = np.empty(n, np.int64), np.empty(n, np.int64)
    entering[order] = at - np.searchsorted(key, key - WINDOW + 1) + 1  # equal bytes in the window that ends here
    leaving[order] = np.searchsorted(key, key + WINDOW) - at  # and in the one that begins here
    steps = np.diff(_TERMS)
    total = np.empty(n - WINDOW + 1, np.int64)
    total[0] = _TERMS[np.bincount(x[:WINDOW])].sum()
    total[1:] = steps[entering[WINDOW:] - 1] - steps[leaving[:n - WINDOW] - 1]
    entropy = np.log2(WINDOW) * 1e6 - np.cumsum(total) / WINDOW
    common = (4_000_000 - np.abs(entropy - USUAL_ENTROPY * 1e6)).astype(np.int64)
    power, inverse = _powers_up_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[x] * power[:n], out=sums[1:])
    hashes = (sums[WINDOW:] - sums[:-WINDOW]) * inverse[:n - WINDOW + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return common, hashes ^ (hashes >> np.uint64(32))


def digest(common: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Filters (rows of 0 and 1) of the features among the windows."""
    span = min(NEIGHBOURS, len(common))
    low, width = common * (1 << 32) + np.arange(len(common)), 1
    while width < span:  # minimum over neighbourhoods by doubling
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    wins = np.bincount(low & 0xFFFFFFFF, minlength=len(common))
    features = hashes[wins >= min(WINS, wins.max())]
    filters = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    row = np.arange(len(features)) // FILTER_FEATURES
    filters[row[:, None], ((features[:, None] >> _SHIFTS) % np.uint64(FILTER_BITS)).astype(np.int64)] = 1
    return filters


def _padded(text: str) -> bytes:
    return text.encode("utf-8", "replace").ljust(WINDOW, b"\0")


def filters_of(text: str | None) -> np.ndarray:
    """The filters of a text; none for NULL and the empty text."""
    return digest(*windows(_padded(text))) if text else np.zeros((0, FILTER_BITS), np.uint8)


def as_string(filters: np.ndarray) -> str:
    """The filters as base64 text, empty if there are none."""
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def from_string(text: str) -> np.ndarray:
    packed = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, FILTER_BITS // 8)
    return np.unpackbits(packed, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller digest's bits that the other has too, from 0 (as by chance) to 1.

    Two digests without filters are alike (1); one without is unlike any other (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    a, b = a.astype(np.float32), b.astype(np.float32)
    set_a, set_b = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    chance = set_a * set_b / FILTER_BITS
    shared = (a @ b.T - chance) / np.maximum(np.minimum(set_a, set_b) - chance, 1)
    return float(np.clip(np.average(shared.max(axis=1), weights=set_a[:, 0]), 0, 1))


def fingerprint_of():
    """A column function: text to struct (fingerprint string)."""
    return text_function(lambda: lambda texts: [(as_string(filters_of(t)),) for t in texts], "fingerprint string")


def edit_robustness(docs: DataFrame, key: str = "doc_id", text: str = "text", slices: int | None = None) -> DataFrame:
    """How the fingerprint of each text withstands an edit, and how it tells apart the next text.

    The edited text has its last half replaced by the beginning of the next text in
    ascending order of ``key``, a unique whole number (after the last text comes the
    first). Texts are shuffled once, into ordered slices; the first text of a slice also
    goes to the slice before it. NULL is read as empty. A text without a key has no place in
    the order: it is compared with the empty text.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    slices = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ordered_slice(rows, "doc_id", slices)
    firsts = sorted(rows.where("doc_id is not null").groupBy(place.alias("slice")).agg(F.min("doc_id")).collect())
    guests = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    here = F.struct(place.alias("slice"), F.lit(False).alias("guest"))
    if guests:
        before = F.create_map(*[F.lit(x) for pair in guests.items() for x in pair])
        there = F.struct(F.element_at(before, F.col("doc_id")).alias("slice"), F.lit(True).alias("guest"))
        placed = F.when(F.array_contains(F.map_keys(before), F.col("doc_id")), F.array(here, there)).otherwise(F.array(here))
    else:
        placed = F.array(here)
    dealt = (rows.select("doc_id", "text", F.inline(placed)).repartitionById(slices, "slice")
             .sortWithinPartitions("slice", "guest", "doc_id").select(id_text("doc_id"), "text", "slice", "guest"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, data = None, _padded("")
        nothing = None, "", None, data, windows(data), filters_of(None)
        for batch in batches:
            out = []
            for doc, body, slice_, guest in zip(ids_from(batch["doc_id"]), batch["text"], batch["slice"], batch["guest"]):
                data = _padded(body)
                parts = windows(data)
                now = (doc, body, slice_, data, parts, digest(*parts) if body else filters_of(None))
                if last and last[2] == slice_:
                    out.append(_compared(last, now))
                if doc is None:
                    out.append(_compared(now, nothing))
                last = None if guest or doc is None else now
            yield pd.DataFrame(out, columns=names, dtype=object)

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [c.split()[0] for c in schema.split(", ")]
    return dealt.mapInPandas(compare, schema)


def _compared(this: tuple, after: tuple) -> tuple:
    """One row of the result for a text and the next."""
    doc, body, _, data, (common, hashes), own = this
    half = len(body) // 2
    kept, added = body[:len(body) - half], after[1][:half]
    edited = kept + added
    head, tail = len(kept.encode("utf-8", "replace")), len(added.encode("utf-8", "replace"))
    if min(head, tail) < WINDOW:
        found = filters_of(edited)
    else:  # only windows across the seam are new
        seam = windows(data[head - WINDOW + 1:head] + after[3][:WINDOW - 1])
        found = digest(*(np.concatenate([a[:head - WINDOW + 1], b, c[:tail - WINDOW + 1]])
                         for a, b, c in zip((common, hashes), seam, after[4])))
    return (doc, len(body), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), as_string(own),
            as_string(found), likeness(own, found), likeness(own, after[5]))
