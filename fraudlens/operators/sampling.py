"""Seeded, exact-size sampling and splitting that does not depend on partitioning.

Rows are put in a pseudo-random total order by ``xxhash64(seed, salt, id)`` with
the id as tie-break, so a row's place depends only on its id and the seed. Exact
sizes ("round(0.3 x n) rows of each class") need global ranks inside each class,
and a window partitioned by the class would put nearly the whole table into one
task. Instead:

1. the top ``bits`` bits of the hash split each class into ordered buckets, and a
   partial aggregate counts rows per (class, bucket);
2. a window over that small count table gives each bucket its offset, and the
   cut ranks show which buckets lie wholly inside one segment;
3. only rows of the few buckets that contain a cut are ranked, each such bucket
   in its own task.

The count table has at most ``2**bits`` rows per class, which bounds what is
broadcast back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.schema import ID, LABEL

DEFAULT_BITS = 16


def hash_order(seed: int, salt: str, id_col: str = ID) -> Column:
    """A deterministic pseudo-random 64-bit key per row."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(id_col))


def uniform01(seed: int, salt: str, id_col: str = ID) -> Column:
    """A deterministic value in [0, 1) per row, uniform over ids."""
    top53 = F.shiftrightunsigned(hash_order(seed, salt, id_col), 11).cast("double")
    return top53 / F.lit(float(1 << 53))


def rank_segments(df: DataFrame, strata: Sequence[str],
                  cuts: Callable[[Column], Column], seed: int, salt: str,
                  id_col: str = ID, bits: int = DEFAULT_BITS) -> DataFrame:
    """Add ``_segment``: for a row of 0-based rank r in its stratum's hash order,
    the number of cut ranks that are <= r.

    ``cuts`` maps the stratum's row count (a column) to an array of ascending cut
    ranks, e.g. ``lambda n: F.array(F.bround(n * 0.3))`` splits off the first 30%.
    """
    keys = list(strata) or ["_all"]
    base = df if strata else df.withColumn("_all", F.lit(0))
    keyed = base.withColumns({"_h": hash_order(seed, salt, id_col)}).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = keyed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_b")
    counts = counts.select(
        *keys, "_b", "_cnt",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"))
    counts = counts.withColumn("_cuts", cuts(F.col("_n")).cast("array<long>"))
    first, last = F.col("_before"), F.col("_before") + F.col("_cnt") - 1
    counts = counts.select(
        *keys, "_b", "_before", "_cuts",
        F.size(F.filter("_cuts", lambda c: c <= first)).alias("_seg_first"),
        F.exists("_cuts", lambda c: (c > first) & (c <= last)).alias("_mixed"))
    tagged = keyed.join(F.broadcast(counts), [*keys, "_b"], "inner")

    plain = tagged.filter(~F.col("_mixed")).withColumn("_segment", F.col("_seg_first"))
    wr = Window.partitionBy(*keys, "_b").orderBy("_h", id_col)
    rank = F.col("_before") + F.row_number().over(wr) - 1
    mixed = tagged.filter(F.col("_mixed")).withColumn("_r", rank).withColumn(
        "_segment", F.size(F.filter("_cuts", lambda c: c <= F.col("_r")))).drop("_r")
    out = plain.unionByName(mixed)
    drop = ["_h", "_b", "_before", "_cuts", "_seg_first", "_mixed"]
    if not strata:
        drop.append("_all")
    return out.drop(*drop)


def _check_fraction(frac: float, name: str = "frac") -> None:
    if not 0 < frac <= 1:
        raise ValueError(f"{name} is {frac!r}; give a share of the rows, above 0 and up to 1")


def _round_half_even(n: Column, frac: float) -> Column:
    return F.bround(n.cast("double") * F.lit(float(frac)), 0).cast("long")


def stratified_subsample(df: DataFrame, frac: float, target_col: str = LABEL,
                         seed: int = 42, id_col: str = ID) -> DataFrame:
    """Every positive row plus exactly ``round(frac * n0)`` negative rows (halves to
    even), chosen by seed. Rows with other labels are left out."""
    _check_fraction(frac)
    if target_col not in df.columns:
        raise ValueError(f"sampling by class needs the label {target_col!r}; the table has {df.columns}")
    if df.filter(F.col(target_col) == 1).limit(1).count() == 0:
        raise ValueError(f"no row has {target_col} = 1, so there is no class to keep whole; check the label or the filter before")
    negatives = df.filter(F.col(target_col) == 0)
    picked = rank_segments(negatives, [], lambda n: F.array(_round_half_even(n, frac)),
                           seed, "subsample", id_col)
    kept = picked.filter(F.col("_segment") == 0).drop("_segment")
    return df.filter(F.col(target_col) == 1).unionByName(kept)


def stratified_subsample_approx(df: DataFrame, frac: float, target_col: str = LABEL,
                                seed: int = 42, id_col: str = ID) -> DataFrame:
    """Every positive row, and each negative row independently with probability
    ``frac``; the draw is a hash of the id, so it is repeatable and needs no shuffle."""
    _check_fraction(frac)
    if target_col not in df.columns:
        raise ValueError(f"sampling by class needs the label {target_col!r}; the table has {df.columns}")
    keep = (F.col(target_col) == 1) | (
        (F.col(target_col) == 0) & (uniform01(seed, "subsample", id_col) < F.lit(float(frac))))
    return df.filter(keep)


def stratified_split(df: DataFrame, test_size: float = 0.3, target_col: str = LABEL,
                     seed: int = 42, id_col: str = ID, salt: str = "split") -> DataFrame:
    """Add ``is_test``: exactly ``round(test_size * n)`` rows of each class (halves
    to even) are test rows, the rest training rows."""
    _check_fraction(test_size, "test_size")
    out = rank_segments(df, [target_col], lambda n: F.array(_round_half_even(n, test_size)),
                        seed, salt, id_col)
    return out.withColumn("is_test", F.col("_segment") == 0).drop("_segment")


def stratified_fraction(df: DataFrame, frac: float, target_col: str = LABEL,
                        seed: int = 42, id_col: str = ID, salt: str = "subset") -> DataFrame:
    """Exactly ``round(frac * n)`` rows of each class (halves to even), by seed."""
    _check_fraction(frac)
    out = rank_segments(df, [target_col], lambda n: F.array(_round_half_even(n, frac)),
                        seed, salt, id_col)
    return out.filter(F.col("_segment") == 0).drop("_segment")


def kfold_assign(df: DataFrame, k: int = 3, seed: int = 42, id_col: str = ID) -> DataFrame:
    """Add ``fold`` in 0..k-1: shuffled, unstratified folds of sizes floor(n / k),
    one more for the first ``n mod k`` folds."""
    if k < 2:
        raise ValueError("k must be at least 2")

    def cuts(n: Column) -> Column:
        n = n.cast("long")
        size = lambda f: F.floor(n / F.lit(k)).cast("long") + F.when(F.pmod(n, F.lit(k)) > f, 1).otherwise(0)
        bounds, total = [], F.lit(0).cast("long")
        for f in range(k - 1):
            total = total + size(f)
            bounds.append(total)
        return F.array(*bounds)

    out = rank_segments(df, [], cuts, seed, "kfold", id_col)
    return out.withColumnRenamed("_segment", "fold").withColumn("fold", F.col("fold").cast("int"))
