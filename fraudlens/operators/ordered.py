"""Operations over one global order without a single-partition window.

A window with an ``orderBy`` and no ``partitionBy`` moves the whole table into one
task. These helpers range-partition the rows into ``buckets`` ordered slices
(Spark samples the keys to balance them), compute the result inside each slice
and then fix up slice boundaries from a table with one row per slice, which is
the only thing broadcast. Inputs are small derived tables (one row per distinct
score, per sender or per step), which are checkpointed once with their slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import materialize


def _default_buckets(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def _order(c: str, descending: bool) -> Column:
    return F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()


def _sliced(df: DataFrame, order_cols: Sequence[str], descending: bool,
            buckets: int | None) -> DataFrame:
    """Range-partition into ordered slices and store each row's slice.

    Range bounds come from a sample whose outcome depends on the order rows arrive
    in, so the slice of every row is written once to the checkpoint folder; the
    per-slice pass and the boundary table then agree on the same slices.
    """
    n = buckets or _default_buckets(df)
    ranged = df.repartitionByRange(n, *[_order(c, descending) for c in order_cols]).withColumn(
        "_slice", F.spark_partition_id())
    return materialize(ranged)


def global_lag(df: DataFrame, order_col: str, value_cols: Sequence[str],
               descending: bool = False, buckets: int | None = None) -> DataFrame:
    """Add ``_lag_<c>``: the value of ``c`` on the previous row in ``order_col`` order.

    ``order_col`` must be unique and non-NULL. The first row overall gets NULL.
    """
    sliced = _sliced(df, [order_col], descending, buckets)
    w = Window.partitionBy("_slice").orderBy(_order(order_col, descending))
    inner = sliced.withColumns({f"_lag_{c}": F.lag(c).over(w) for c in value_cols}).withColumn(
        "_pos", F.row_number().over(w))
    pick = F.min_by if descending else F.max_by
    last = sliced.groupBy("_slice").agg(
        pick(F.struct(*value_cols), F.col(order_col)).alias("_last"))
    wb = Window.orderBy("_slice")
    edges = last.select(
        "_slice", *[F.lag(F.col("_last")[c]).over(wb).alias(f"_edge_{c}") for c in value_cols])
    joined = inner.join(F.broadcast(edges), "_slice", "left")
    fixed = joined.withColumns({
        f"_lag_{c}": F.when(F.col("_pos") == 1, F.col(f"_edge_{c}")).otherwise(F.col(f"_lag_{c}"))
        for c in value_cols
    })
    return fixed.drop("_slice", "_pos", *[f"_edge_{c}" for c in value_cols])


def global_running_sum(df: DataFrame, order_col: str | Sequence[str], sum_cols: Sequence[str],
                       descending: bool = False, buckets: int | None = None,
                       partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``_cum_<c>``: the sum of ``c`` over all rows up to and including this one
    in the order of ``order_col`` (one or more columns), restarting for each value of
    ``partition_cols``. The order must be unique within a partition and non-NULL.

    Slices are ranges of (partition, order); per-slice totals give each slice its
    offset within its partition, so a partition may span many slices.
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    parts = list(partition_cols)
    sliced = _sliced(df, [*parts, *order], descending, buckets)
    w = (Window.partitionBy("_slice", *parts).orderBy(*[_order(c, descending) for c in order])
         .rowsBetween(Window.unboundedPreceding, 0))
    inner = sliced.withColumns({f"_in_{c}": F.sum(c).over(w) for c in sum_cols})
    totals = sliced.groupBy("_slice", *parts).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    wb = Window.partitionBy(*parts).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *parts, *[F.coalesce(F.sum(f"_t_{c}").over(wb), F.lit(0)).alias(f"_off_{c}")
                            for c in sum_cols])
    # With no partition columns the offset table has one row per slice.
    offsets = F.broadcast(offsets) if not parts else offsets
    joined = inner.join(offsets, ["_slice", *parts], "left")
    out = joined.withColumns({
        f"_cum_{c}": F.col(f"_off_{c}") + F.col(f"_in_{c}") for c in sum_cols})
    return out.drop("_slice", *[f"_in_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])


def global_latest(df: DataFrame, order_cols: Sequence[str], flag: str, buckets: int | None = None) -> DataFrame:
    """Add ``_latest``: the ``order_cols`` of the last row for which ``flag`` is true, up to this row in their order.

    A struct, or NULL if there is no such row. The order must be non-NULL; rows may share a place in it.
    """
    sliced = _sliced(df, order_cols, False, buckets)
    place = F.when(F.col(flag), F.struct(*order_cols))
    w = Window.partitionBy("_slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    inner = sliced.withColumn("_latest", F.last(place, ignorenulls=True).over(w))
    wb = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = sliced.groupBy("_slice").agg(F.max(place).alias("_last")).select("_slice", F.max("_last").over(wb).alias("_edge"))
    joined = inner.join(F.broadcast(edges), "_slice", "left")
    return joined.withColumn("_latest", F.coalesce("_latest", "_edge")).drop("_slice", "_edge")
