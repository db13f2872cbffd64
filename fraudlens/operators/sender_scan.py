"""Running statistics over each group's ordered rows, safe under key skew.

Per-sender features are prefix statistics over a sender's rows in time order: the
row number, a running sum, the mean and spread of earlier values and the previous
step. The plain way to get them is one window partitioned by the sender. That puts
every row of a sender into one task, and in this data one cash agent sends a large
share of all transactions, so one task would hold a large share of the table.

Senders with up to ``chunk_width`` rows fit that plain window, so ``ordered_scan`` uses it for
them: one shuffle and one sort of their rows. Larger ones, of which a table has at most its
number of rows divided by ``chunk_width``, are split into chunks that follow the sort order: rows
with the same group key, the same order value and the same block of
``chunk_width`` tie-break values. The tie-break is unique, so no chunk holds more
than ``chunk_width`` rows however hot its key is. The plan then

1. computes chunk totals (count, sum, mean, central moment), in the order of the rows;
2. turns the chunk totals into offsets with a window over the chunk table, which
   holds few entries for a hot key (one per order value and block);
3. joins the offsets back to the rows by chunk and finishes each row with a window
   inside its chunk, so every task is bounded by the chunk width.

Spread merges the count, mean and squared deviations of earlier chunks with those of the
earlier rows in the same chunk. A running minimum and maximum tell when all earlier values are
equal; the spread is then exactly zero, whatever rounding does to the sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 16

# Names of the columns the scan adds.
SCAN_COLUMNS = ["_rn", "_prev_order", "_cum_sum", "_prior_n", "_prior_mean", "_prior_std"]


def _or_zero(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0))


def ordered_scan(df: DataFrame, keys: Sequence[str], order: str, tie: str, value: str,
                 chunk_width: int = DEFAULT_CHUNK_WIDTH,
                 per_group: DataFrame | None = None) -> DataFrame:
    """Add running statistics of ``value`` over each group's rows.

    Rows of a group (``keys``) are ordered by ``order`` ascending with NULLs last,
    then by ``tie``, which must be unique within a group and non-NULL. Added columns:

    * ``_rn``          1-based row number
    * ``_prev_order``  ``order`` of the previous row, NULL for the first
    * ``_cum_sum``     sum of non-NULL values up to and including the row
    * ``_prior_n``     number of non-NULL values in earlier rows
    * ``_prior_mean``  their mean, NULL when there are none
    * ``_prior_std``   their sample standard deviation, NULL below two values

    ``per_group`` (one row per group key) adds its other columns to every row of
    the group; it is joined to the chunk table rather than the rows, so all groups are split into chunks.
    """
    keys = list(keys)
    if per_group is not None:
        return _chunked_scan(df, keys, order, tie, value, chunk_width, per_group)
    names = [f"_large_{i}" for i in range(len(keys))]
    large = df.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(F.count("*").alias("_rows")).filter(
        F.col("_rows") > chunk_width).select(*names)
    is_large = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    few, many = (df.join(F.broadcast(large), is_large, how) for how in ("left_anti", "left_semi"))
    return _plain_scan(few, keys, order, tie, value).unionByName(_chunked_scan(many, keys, order, tie, value, chunk_width))


def _plain_scan(df: DataFrame, keys: Sequence[str], order: str, tie: str, value: str) -> DataFrame:
    """:func:`ordered_scan` with all rows of a group in one task."""
    v = F.col(value)
    ordered = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last(), F.col(tie).asc())
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumns({
        "_rn": F.row_number().over(ordered).cast("long"), "_prev_order": F.lag(order).over(ordered),
        "_cum_sum": F.sum(v).over(ordered.rowsBetween(Window.unboundedPreceding, 0)), "_prior_n": F.count(v).over(earlier),
        "_mean": F.avg(v).over(earlier), "_std": F.stddev_samp(v).over(earlier),
        "_low": F.min(v).over(earlier), "_high": F.max(v).over(earlier),
    })
    equal = F.col("_low") == F.col("_high")
    return out.withColumns({
        "_prior_mean": F.when(equal, F.col("_low")).otherwise(F.col("_mean")),
        "_prior_std": F.when(F.col("_prior_n") > 1, F.when(equal, F.lit(0.0)).otherwise(F.col("_std"))),
    }).drop("_mean", "_std", "_low", "_high")


def _chunked_scan(df: DataFrame, keys: Sequence[str], order: str, tie: str, value: str, chunk_width: int,
                  per_group: DataFrame | None = None) -> DataFrame:
    """:func:`ordered_scan` with at most ``chunk_width`` rows of a group in one task."""
    v = F.col(value)
    rows = df.withColumn("_chunk", F.floor(F.col(tie) / F.lit(chunk_width)).cast("long"))
    chunk_key = [*keys, order, "_chunk"]

    # Totals come from ordered windows rather than partial sums, so that the same rows give
    # the same bits however they are partitioned.
    ordered = Window.partitionBy(*chunk_key).orderBy(F.col(tie).asc())
    all_ = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chunks = rows.select(
        *chunk_key, F.row_number().over(ordered).alias("_first"), F.count(F.lit(1)).over(all_).alias("_c_rows"),
        F.count(v).over(all_).alias("_c_n"), F.sum(v).over(all_).alias("_c_sum"),
        F.avg(v).over(all_).alias("_c_mean"), (F.var_pop(v).over(all_) * F.count(v).over(all_)).alias("_c_m2"),
        F.min(v).over(all_).alias("_c_min"), F.max(v).over(all_).alias("_c_max")).filter("_first = 1")
    wc = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last(), F.col("_chunk").asc())
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    # Deviations are taken from the group's first mean, which keeps the summands small.
    dev = F.col("_c_mean") - F.first("_c_mean", ignorenulls=True).over(before)
    chunks = chunks.withColumn("_dev", _or_zero(dev))
    n, sd = F.sum("_c_n").over(before), F.sum(F.col("_c_n") * F.col("_dev")).over(before)
    sdd = F.sum(_or_zero("_c_m2") + F.col("_c_n") * F.col("_dev") * F.col("_dev")).over(before)
    chunks = chunks.select(
        *chunk_key, F.sum("_c_rows").over(before).alias("_b_rows"), n.alias("_b_n"),
        F.sum("_c_sum").over(before).alias("_b_sum"),
        F.try_divide(F.sum(F.col("_c_n") * F.col("_c_mean")).over(before), n).alias("_b_mean"),
        F.greatest(sdd - F.try_divide(sd * sd, n), F.lit(0.0)).alias("_b_m2"),
        F.min("_c_min").over(before).alias("_b_min"), F.max("_c_max").over(before).alias("_b_max"),
        F.lag(order).over(wc).alias("_b_prev_order"))
    carried: list[str] = []
    if per_group is None:
        # Rows without an earlier chunk need no offsets, which spares most one-time senders the join.
        chunks = chunks.filter(F.col("_b_rows").isNotNull())
    else:
        carried = [c for c in per_group.columns if c not in keys]
        chunks = chunks.join(per_group, keys, "left")

    # Null-safe on the order column: rows with a NULL order value form their own chunks.
    cond = [rows[k].eqNullSafe(chunks[k]) for k in chunk_key]
    offsets = ["_b_rows", "_b_n", "_b_sum", "_b_mean", "_b_m2", "_b_min", "_b_max", "_b_prev_order"]
    joined = rows.join(chunks, cond, "left").select(rows["*"], *[chunks[c] for c in (*offsets, *carried)])

    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumns({
        "_rn_in": F.row_number().over(ordered), "_i_n": F.count(v).over(earlier), "_i_mean": F.avg(v).over(earlier),
        "_i_m2": F.var_pop(v).over(earlier) * F.count(v).over(earlier),
        "_i_min": F.min(v).over(earlier), "_i_max": F.max(v).over(earlier),
        "_i_sum": F.sum(v).over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
    })
    a, b = F.coalesce(F.col("_b_n"), F.lit(0)), F.col("_i_n")
    low, high = F.least("_b_min", "_i_min"), F.greatest("_b_max", "_i_max")
    gap = _or_zero(F.col("_b_mean") - F.col("_i_mean"))
    m2 = _or_zero("_b_m2") + _or_zero("_i_m2") + F.try_divide(gap * gap * a * b, a + b)
    mean = F.try_divide(a * _or_zero("_b_mean") + b * _or_zero("_i_mean"), a + b)
    out = out.withColumns({
        "_rn": (F.coalesce(F.col("_b_rows"), F.lit(0)) + F.col("_rn_in")).cast("long"),
        "_prev_order": F.when(F.col("_rn_in") > 1, F.col(order)).otherwise(F.col("_b_prev_order")),
        "_cum_sum": F.when(F.col("_b_sum").isNotNull() | F.col("_i_sum").isNotNull(),
                           _or_zero("_b_sum") + _or_zero("_i_sum")),
        "_prior_n": a + b,
        "_prior_mean": F.when(low == high, low).otherwise(mean),
        "_prior_std": F.when(a + b > 1, F.when(low == high, F.lit(0.0)).otherwise(F.sqrt(m2 / (a + b - 1)))),
    })
    return out.drop("_chunk", *offsets, "_rn_in", "_i_n", "_i_mean", "_i_m2", "_i_min", "_i_max", "_i_sum")
