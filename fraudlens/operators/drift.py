"""How far a new batch has moved from the history, input by input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.ordered import global_running_sum
from fraudlens.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from fraudlens.session import materialize


def _value_counts(old: DataFrame, new: DataFrame, inputs: Sequence[str], value) -> DataFrame:
    """``(input, value, old, new)``: rows of both sets with each value of each input."""
    def long(df: DataFrame, is_new: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("input"), value(F.col(c)).alias("value")) for c in inputs])
        return df.select(F.inline(pairs), F.lit(is_new).alias("is_new"))

    return long(old, 0).unionByName(long(new, 1)).groupBy("input", "value").agg(
        F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new"))


def input_drift(old: DataFrame, new: DataFrame, numeric: Sequence[str] = NUMERIC_INPUTS,
                categorical: Sequence[str] = CATEGORICAL_INPUTS, places: int = 6) -> DataFrame:
    """``(input, history_rows, new_rows, drift)``, one row for each input.

    For numbers, rounded to ``places`` decimals, the drift is the largest difference between the shares of rows up to any value. For
    text it is half the sum of the differences between the shares of each level. Both lie between 0 (same shares) and 1, and are
    NULL if a set is empty. NULLs in an input count as one value, the smallest. Rows are first counted for each
    value; one ordered pass over these counts then gives both cumulative shares at once.
    """
    sizes = [df.agg(F.count("*")).first()[0] for df in (old, new)]
    if not all(sizes):
        found = old.sparkSession.createDataFrame([], "input string, drift double")
    else:
        def apart(a: str, b: str) -> Column:
            return F.abs(F.col(a) / sizes[0] - F.col(b) / sizes[1])

        def number(c: Column) -> Column:  # NULL has no place in an order; no input is minus infinity
            return F.coalesce(F.round(c.cast("double"), places) + F.lit(0.0), F.lit(float("-inf")))

        counts = _value_counts(old, new, numeric, number)
        running = global_running_sum(counts, "value", ["old", "new"], partition_cols=["input"])
        levels = _value_counts(old, new, categorical, lambda c: c.cast("string"))
        found = running.groupBy("input").agg(F.max(apart("_cum_old", "_cum_new")).alias("drift")).unionByName(
            levels.groupBy("input").agg((F.sum(apart("old", "new")) / 2).alias("drift")))
    names = old.sparkSession.createDataFrame([(c,) for c in (*numeric, *categorical)], "input string")
    return names.join(found, "input", "left").select(
        "input", F.lit(sizes[0]).cast("long").alias("history_rows"), F.lit(sizes[1]).cast("long").alias("new_rows"), "drift")


def batch_drift(old: DataFrame, new: DataFrame, **inputs) -> DataFrame:
    """:func:`input_drift` of rows that are expensive to compute: both sets are stored first."""
    columns = [*inputs.get("numeric", NUMERIC_INPUTS), *inputs.get("categorical", CATEGORICAL_INPUTS)]
    return input_drift(materialize(old.select(*columns)), materialize(new.select(*columns)), **inputs)
