"""Near-duplicate groups by SimHash fingerprints and covering hash tables.

A fingerprint bit is the majority of that bit over the hashes of all word shingles.
Texts are linked if their fingerprints differ in at most ``radius`` bits. Candidates come
from a covering family of bit masks: each fingerprint bit gets a non-zero vector of
``radius + 1`` bits, and each such vector also names a mask, which keeps the bits whose
own vector has an odd number of ones in common with it. Any ``radius`` bits leave a mask
that keeps none of them, so every pair within the radius agrees under some mask: the
search misses nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from fraudlens.llm.text_batches import text_function
from fraudlens.operators.components import connected_components
from fraudlens.session import materialize

BITS = 64
HASH_SEED = 42
#: Fingerprints that agree under a mask are compared one by one up to this number, beyond it by common neighbours.
COMPARED = 512


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def simhash(text: str, shingle_words: int) -> int:
    """Fingerprint of a text as a signed 64-bit number, 0 if it has no word.

    ``A-Z`` are lower-cased, words are split at blanks and the control characters 9 to 13,
    and a text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = b"".join([xxh64_digest(b" ".join(s), HASH_SEED) for s in zip(*shifted)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big", signed=True)


def simhash_of(shingle_words: int):
    """A column function: text to struct (fingerprint long); NULL is read as an empty text."""
    return text_function(lambda: lambda texts: [(simhash(t, shingle_words),) for t in texts], "fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` masks of the covering family, as unsigned numbers."""
    vectors = (1 << (radius + 1)) - 1
    own = [1 + bit % vectors for bit in range(BITS)]
    return [sum(1 << bit for bit in range(BITS) if (own[bit] & mask).bit_count() % 2) for mask in range(1, vectors + 1)]


def _links_by_neighbours(crowd: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links that join the same fingerprints as all pairs within the radius would, without all pairs.

    Each fingerprint names every value that it can reach by ``radius - radius // 2`` changes of bits
    outside the mask. All that reach a value by ``radius // 2`` changes are within the radius of each other
    and of all others that reach it, so one link each to the smallest of them is enough. No value is
    reached by more fingerprints than there are ways to change the bits.
    """
    near, far = radius // 2, radius - radius // 2
    cases = []
    for mask in masks:
        free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        flips = [(sum(c), n) for n in range(far + 1) for c in combinations(free, n)]
        cases.append((_signed(mask), [_signed(f) for f, _ in flips], [n for _, n in flips]))
    table = crowd.sparkSession.createDataFrame(cases, "mask long, flips array<long>, changes array<int>")
    reach = (crowd.join(F.broadcast(table), "mask")  # one row for each mask
             .select("mask", "fingerprint", F.inline(F.arrays_zip("flips", "changes")))
             .select("mask", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("value"), "changes"))
    hub = (reach.where(F.col("changes") <= near).groupBy("mask", "value").agg(F.min("fingerprint").alias("a")))
    return reach.join(hub, ["mask", "value"]).where("a != fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def near_links(fingerprints: DataFrame, radius: int, compared: int = COMPARED) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints at most ``radius`` bits apart.

    Where no more than ``compared`` fingerprints agree under a mask, every close pair is a link. In larger
    crowds only as many links are made as connect the same fingerprints.
    """
    masks = covering_masks(radius)
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(_signed(m)).alias("mask"), value.bitwiseAND(F.lit(_signed(m))).alias("kept")) for m in masks])
    placed = fingerprints.select("fingerprint").distinct().select("fingerprint", F.inline(keys))
    sizes = placed.groupBy("mask", "kept").agg(F.count("*").alias("n")).where("n > 1")
    placed = materialize(placed.join(sizes, ["mask", "kept"]))
    few = placed.where(F.col("n") <= compared)
    a, b = few.alias("a"), few.alias("b")
    apart = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    close = a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.kept") == F.col("b.kept"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (apart <= radius))
    links = close.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()
    crowd = placed.where(F.col("n") > compared)
    return links if crowd.isEmpty() else links.unionByName(_links_by_neighbours(crowd, masks, radius)).distinct()


def near_duplicate_groups(docs: DataFrame, radius: int = 3, shingle_words: int = 3, key: str = "doc_id",
                          text: str = "text", compared: int = COMPARED) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included. Equal fingerprints
    are linked, those of texts without words too. NULL texts are read as empty. ``text_hash`` tells
    apart rows that share an id. Rows without an id belong to groups too, but don't name them.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       simhash_of(shingle_words)(F.col(text)).alias("found"))
    rows = materialize(rows.select("doc_id", "text_hash", "found.fingerprint"))
    groups = connected_components(near_links(rows, radius, compared)).withColumnRenamed("node", "fingerprint")
    # One row for each distinct fingerprint from here on, however many copies it has.
    names = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    names = names.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = names.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(names.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, radius: int = 3, shingle_words: int = 3, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Of rows that share this id, the one whose text has the smallest hash stays; of rows equal in
    both, any one. In groups without any id one row stays as well.
    """
    found = near_duplicate_groups(docs, radius, shingle_words, key, text)
    rows = materialize(found.groupBy("doc_id", "text_hash", "fingerprint", "component_id").agg(F.count("*").alias("n")))
    group = F.coalesce(F.col("component_id"), F.col("fingerprint"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))
    stays = rows.groupBy(F.col("component_id").isNull().alias("unnamed"), group.alias("group")).agg(
        F.min_by(F.struct("doc_id", "text_hash", "n"), order).alias("row")).select("row.*")
    this = docs.withColumns({"__id": F.col(key), "__hash": F.xxhash64(text)}) if key in docs.columns else docs
    kept = this.join(stays.select(F.col("doc_id").alias("__i"), F.col("text_hash").alias("__h")),
                     F.col("__id").eqNullSafe(F.col("__i")) & (F.col("__hash") == F.col("__h")), "left_semi")
    if not stays.where("n > 1").isEmpty():
        kept = kept.dropDuplicates(["__id", "__hash"])
    return kept.drop("__id", "__hash")
