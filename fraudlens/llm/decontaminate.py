"""Test items inside documents, by containment search with MinHash.

Items and documents are sets of hashed word shingles. Items are parted by size, as a long
document holds a short item whole while the two sets have little in common. The signature
of an item is its smallest shingle hashes, in each part as many as make sure that a
document with enough of the item has one of them. Documents that share a signature hash
are candidates; for these the exact share of the item's shingles is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.session import materialize

#: Longest signature. An item of which a document holds 80% escapes it by a chance of 0.2 ** 64.
MAX_SIGNATURE = 64
#: A side of a join is broadcast if it has at most so many rows of two numbers each.
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """The words of a text in lower case, punctuation left out."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, *lengths: int | Column) -> Column:
    """Hashes of all runs of each of the given numbers of words; none where there are fewer words."""
    def runs(state: Column) -> Column:
        return F.concat(*[F.when(F.size(state) >= n, F.transform(
            F.sequence(F.lit(1), F.size(state) - n + 1), lambda i: F.xxhash64(F.slice(state, i, n)))).otherwise(
                F.array().cast("array<long>")) for n in lengths])

    # The words are bound to a name, so that they are split once and not for each shingle.
    return F.flatten(F.transform(F.array(words), runs))


def _joined(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join that broadcasts ``small`` only if it has few rows."""
    few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return big.join(F.broadcast(small) if few else small, on, how)


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, words: int = 5, key: str = "doc_id",
               text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(text_hash, item_id, containment)``: which texts hold at least ``threshold`` of an item's shingles.

    ``text_hash`` is ``xxhash64`` of a document's text, so copies are searched as one. So are items with the same words, each of
    which is reported. An item with fewer than ``words`` words is one shingle of that length, and is found wherever its
    words stand together. Items without a word are never found.
    """
    named = items.select(F.col(item_key).alias("item_id"), words_of(F.col(item_text)).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(words))
    named = materialize(named.select("item_id", length.alias("k"), F.array_sort(F.array_distinct(shingles(F.col("w"), length))).alias("s")))
    lengths = sorted(r.k for r in named.select("k").distinct().collect()) or [words]
    hashed = materialize(named.groupBy("s").agg(F.count("*").alias("copies")).select(
        F.monotonically_increasing_id().alias("item"), "s", F.size("s").alias("n")))
    # Parts double in size. Whoever lacks at most a share of 1 - threshold lacks fewer than this many of the largest.
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    length = F.least(F.floor(largest * F.lit(1 - threshold) + 1e-9) + 1, F.lit(MAX_SIGNATURE)).cast("int")
    signatures = hashed.select("item", F.explode(F.slice("s", F.lit(1), length)).alias("shingle"))
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    spread = texts.select("text_hash", F.explode(shingles(words_of(F.col("text")), *lengths)).alias("shingle"))
    may = materialize(_joined(spread, signatures, "shingle").select("text_hash", "item").distinct())

    chosen = _joined(texts, may.select("text_hash").distinct(), "text_hash", "left_semi")
    spread = chosen.select("text_hash", F.explode(F.array_distinct(shingles(words_of(F.col("text")), *lengths))).alias("shingle"))
    parts = _joined(spread, hashed.select("item", F.explode("s").alias("shingle")), "shingle").distinct()
    shared = parts.join(may, ["text_hash", "item"], "left_semi").groupBy("text_hash", "item").agg(F.count("*").alias("shared"))
    found = _joined(shared, hashed.select("item", "n"), "item").withColumn("containment", F.col("shared") / F.col("n"))
    members = named.join(hashed, "s").select("item", "item_id")
    return _joined(found.where(F.col("containment") >= threshold), members, "item").select("text_hash", "item_id", "containment")


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, words: int = 5, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(doc_id, item_id, containment)`` for each document that holds a test item."""
    found = materialize(find_items(docs, items, threshold, words, key, text))
    ids = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    return _joined(ids, found, "text_hash").select("doc_id", "item_id", "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, words: int = 5, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``docs`` without those that hold a test item. Texts that are NULL or without words stay."""
    found = materialize(find_items(docs, items, threshold, words, key, text).select("text_hash").distinct())
    marked = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.xxhash64(text).alias("text_hash"))
    return _joined(marked, found, "text_hash", "left_anti").select(*[F.col(f"row.`{c}`") for c in docs.columns])
