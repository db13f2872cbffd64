"""Exact quantiles of columns of any size, without sorting them.

The value at a rank is found by narrowing the range that holds it. Each round divides the range of every
wanted rank into equal parts, counts the rows in each part (a partial aggregate, so little is shuffled), and keeps the part
that the rank falls into. It ends when all ranges are single values. A round makes a range thousands of times narrower,
so amounts in cents take three or four rounds, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import materialize

#: Parts into which a range is divided.
PARTS = 4096
#: Ranges are sent to every task if there are at most so many; with more, rows are shuffled by key to meet them.
FEW_RANGES = 10_000


def _part(v: Column, low: Column, high: Column) -> Column:
    """Which part of the range a value lies in; never falls as values rise. Halves keep the widest range finite."""
    share = F.try_divide(v / 2 - low / 2, high / 2 - low / 2)
    return F.when(v == high, PARTS - 1).otherwise(F.least(F.coalesce(F.floor(share * PARTS), F.lit(0)), F.lit(PARTS - 1))).cast("int")


def exact_quantiles(long: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """``(keys..., q, quantile)`` for every key with non-NULL values and every q.

    The quantile is interpolated between the values at ranks floor and ceil of ``q * (n - 1)``, counted from 0 in
    ascending order. Values are finite numbers; ``long`` is read once for each round.
    """
    keys = list(keys)
    rows = long.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    place = F.col("q") * (F.col("_n") - 1)
    ranges = rows.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    ranges = ranges.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs]))).select(
        *keys, "_low", "_high", "q", place.alias("_place"),
        F.explode(F.array_distinct(F.array(F.floor(place), F.ceil(place))).cast("array<long>")).alias("_rank"))
    # ``_left`` is the rank within the range. Ranks that share a range are searched together.
    ranges = materialize(ranges.withColumn("_left", F.col("_rank")))
    send = F.broadcast if ranges.count() <= FEW_RANGES else lambda df: df
    key = [*keys, "_low", "_high"]
    while not ranges.where("_low < _high").isEmpty():
        open_ = ranges.where("_low < _high").select(*key).distinct()
        here = [F.col(f"v.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
        inside = rows.alias("v").join(send(open_).alias("o"), [*here, F.col("_v").between(F.col("_low"), F.col("_high"))]).select(
            *[f"o.{c}" for c in key], "_v")
        parts = inside.groupBy(*key, _part(F.col("_v"), F.col("_low"), F.col("_high")).alias("_part")).agg(
            F.count("*").alias("_count"), F.min("_v").alias("_from"), F.max("_v").alias("_to"))
        upto = F.sum("_count").over(Window.partitionBy(*key).orderBy("_part"))
        parts = parts.withColumn("_before", upto - F.col("_count")).alias("p")
        r = ranges.where("_low < _high").alias("r")
        falls = [F.col(f"r.{k}").eqNullSafe(F.col(f"p.{k}")) for k in key]
        falls += [F.col("_left") >= F.col("_before"), F.col("_left") < F.col("_before") + F.col("_count")]
        narrower = send(r).join(parts, falls).select(
            *[f"r.{k}" for k in keys], F.col("_from").alias("_low"), F.col("_to").alias("_high"), "q", "_place", "_rank",
            (F.col("_left") - F.col("_before")).alias("_left"))
        ranges = materialize(ranges.where("_low = _high").unionByName(narrower))
    share = F.col("_place") - F.floor("_place")
    found = ranges.groupBy(*keys, "q").agg(F.first("_place").alias("_place"), F.min("_low").alias("_a"), F.max("_low").alias("_b"))
    return found.select(*keys, "q", (F.col("_a") + share * (F.col("_b") - F.col("_a"))).alias("quantile"))
