"""Profiling of a transaction table: counts, summaries, correlations, class
splits and histograms, each as a small result table.

Every profile is one or two aggregations over the table. Aggregations combine
partial results map-side before the shuffle, so a hot key (a sender, a merchant,
a group of re-sent copies) is reduced to one partial row per task. Wide results
are built as one aggregate row and then exploded, so each profile scans the
input once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.columns import (
    balance_drained_flag,
    first_char_pair,
    hour_of_day,
    log10_plus_one,
    max_amount_flag,
)
from fraudlens.operators.quantiles import exact_quantiles
from fraudlens.schema import FRAUD_TYPES, LABEL, MAX_TRANSACTION_AMOUNT, MONEY_COLUMNS

# Relative rank error allowed for approximate quantiles; percentile_approx's
# accuracy is its inverse.
APPROX_ACCURACY = 10_000


def _is_missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL or NaN) per column, one row per column in input order."""
    counts = df.agg(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.count_if(_is_missing(df, c)).cast("long").alias("null_count"))
        for c in df.columns]).alias("_s"))
    return counts.select(F.inline("_s"))


def table_profile(df: DataFrame) -> DataFrame:
    """Row count, column count and the SQL type of each column, in input order."""
    spark = df.sparkSession
    fields = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    shape = spark.createDataFrame(
        fields, "column_name string, position int, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    return shape.select("column_name", "position", "data_type",
                        rows.cast("long").alias("row_count"),
                        F.lit(len(fields)).cast("int").alias("column_count"))


def _long_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                       for c in columns])
    return df.select(*keys, F.inline(values))


def numeric_summary(df: DataFrame, columns: Sequence[str], approx: bool = False,
                    accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column's non-NULL values.

    Exact quartiles interpolate linearly between the two nearest ranks and come from
    ``exact_quantiles`` (no single-task merge). With ``approx`` they come from
    percentile_approx: a value of the column whose rank is within
    ``count / accuracy`` of the exact rank.
    """
    stats = []
    for name in columns:
        c = F.col(name).cast("double")
        fields = [F.lit(name).alias("column_name"), F.count(c).alias("count"), F.avg(c).alias("mean"),
                  F.stddev_samp(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max")]
        if approx:
            qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
            fields.append(F.percentile_approx(c, qs, accuracy).alias("_q"))
        stats.append(F.struct(*fields))
    wide = df.agg(F.array(*stats).alias("_s")).select(F.inline("_s"))
    if approx:
        quartiles = wide.select("column_name", *[F.col("_q")[i].cast("double").alias(n)
                                                 for i, n in enumerate(("p25", "p50", "p75"))])
        wide = wide.drop("_q")
    else:
        q = exact_quantiles(_long_values(df, columns), ["column_name"], "v", [0.25, 0.5, 0.75])
        quartiles = q.groupBy("column_name").agg(*[
            F.max(F.when(F.col("q") == p, F.col("quantile"))).alias(n)
            for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return wide.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def _pair_long(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (input row, pair) with both values present."""
    entries = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                        for a, b in pairs])
    return df.select(F.inline(entries)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def _pearson(long: DataFrame) -> DataFrame:
    """Pearson correlation per (col_a, col_b) over its pairwise-complete rows; NULL
    when either side is constant there or fewer than two pairs exist.

    Rows are unpivoted into one record per pair, so the aggregation has three
    stable moment functions whatever the number of pairs, and partial aggregation
    leaves one row per pair and task before the shuffle.
    """
    stats = long.groupBy("col_a", "col_b").agg(
        F.covar_samp("x", "y").alias("_cov"), F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"))
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    diag = F.col("col_a") == F.col("col_b")
    value = F.when(diag, F.when(F.col("_sx") > 0, F.lit(1.0))).otherwise(
        F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))))
    return stats.select("col_a", "col_b", value.alias("corr"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of columns, diagonal included.

    Each unordered pair is computed once and emitted in both orders, so the matrix
    is exactly symmetric.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    half = _pearson(_pair_long(df, pairs))
    mirrored = half.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    full = half.unionByName(mirrored)
    # Pairs without a single complete row still get a (NULL) entry.
    grid = df.sparkSession.createDataFrame([(a, b) for a in columns for b in columns],
                                           "col_a string, col_b string")
    return grid.join(full, ["col_a", "col_b"], "left")


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label, "count", (F.col("count") / total).alias("share"))


def duplicate_row_count(df: DataFrame, id_col: str = "txn_id") -> DataFrame:
    """Rows that repeat another row in every column but the id.

    Grouping treats NULL as equal to NULL; each group is pre-aggregated map-side,
    so even a very large group of copies costs one partial row per task.
    """
    groups = df.groupBy(*[c for c in df.columns if c != id_col]).agg(
        F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(F.col("_n") >= 2).cast("long").alias("duplicate_groups"))


def counts_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Row count per key combination that occurs; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def counts_by_party_type(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per sender-destination kind (``C-C``, ``C-M``, ...) and label."""
    return counts_by(df.withColumn("tx_type", first_char_pair()), ["tx_type", label])


def hourly_class_share(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per hour of day and label, with each label's share of its hour."""
    rows = df.filter(F.col("step").isNotNull()).withColumn("hour", hour_of_day("step").cast("long"))
    counts = counts_by(rows, ["hour", label])
    share = F.col("count") / F.sum("count").over(Window.partitionBy("hour"))
    return counts.select("hour", label, "count", share.alias("proportion"))


def class_mean_median(df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS,
                      label: str = LABEL, approx: bool = False,
                      accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Mean and median of each column per label, in long form
    ``(label, column_name, statistic, value)``; the exact median averages the two
    middle values and comes from ``exact_quantiles``."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        fields = [F.lit(c).alias("column_name"), F.avg(x).alias("mean")]
        if approx:
            fields.append(F.percentile_approx(x, 0.5, accuracy).cast("double").alias("median"))
        aggs.append(F.struct(*fields))
    wide = df.groupBy(label).agg(F.array(*aggs).alias("_s")).select(label, F.inline("_s"))
    if not approx:
        med = exact_quantiles(_long_values(df, columns, [label]), [label, "column_name"], "v", [0.5])
        wide = wide.join(med.select(label, "column_name", F.col("quantile").alias("median")),
                         [label, "column_name"], "left")
    rows = F.array(F.struct(F.lit("mean").alias("statistic"), F.col("mean").alias("value")),
                   F.struct(F.lit("median").alias("statistic"), F.col("median").alias("value")))
    return wide.select(label, "column_name", F.inline(rows))


def repeat_accounts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Among frauds: destinations and senders with two or more fraud rows, and the
    most fraud rows at one destination."""
    frauds = df.filter(F.col(label) == 1)
    dest = (frauds.filter(F.col("nameDest").isNotNull()).groupBy("nameDest")
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") >= 2).cast("long").alias("repeat_destinations"),
                 F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("max_destination_frauds")))
    senders = (frauds.filter(F.col("nameOrig").isNotNull()).groupBy("nameOrig")
               .agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.count_if(F.col("_n") >= 2).cast("long").alias("n")))
    return dest.select("repeat_destinations", "max_destination_frauds",
                       senders.scalar().alias("repeat_senders"))


def top_accounts(df: DataFrame, account: str, k: int = 10, label: str = LABEL) -> DataFrame:
    """The ``k`` accounts with the most fraud rows, ties to the smaller name."""
    counts = (df.filter((F.col(label) == 1) & F.col(account).isNotNull())
              .groupBy(account).agg(F.count(F.lit(1)).alias("fraud_count")))
    top = counts.orderBy(F.col("fraud_count").desc(), F.col(account).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("fraud_count").desc(), F.col(account).asc()))
    return top.select(rank.cast("int").alias("rank"), account, "fraud_count")


def account_concentration(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders and the ``k`` destinations with the most rows, with their
    share of all rows: how concentrated the traffic is on a few accounts."""
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    parts = []
    for role, account in (("sender", "nameOrig"), ("destination", "nameDest")):
        counts = (df.filter(F.col(account).isNotNull()).groupBy(account)
                  .agg(F.count(F.lit(1)).alias("rows")))
        top = counts.orderBy(F.col("rows").desc(), F.col(account).asc()).limit(k)
        rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(account).asc()))
        parts.append(top.select(F.lit(role).alias("role"), rank.cast("int").alias("rank"),
                                F.col(account).alias("account"), "rows"))
    both = parts[0].unionByName(parts[1])
    return both.withColumn("share", F.col("rows") / total)


def _money_long(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per (row, money column) with ``v = log10(value + 1)``; NULL v skipped."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                log10_plus_one(c).alias("v")) for c in columns])
    return (df.select(*keys, F.inline(values))
            .filter(F.col("v").isNotNull()))


def class_distribution(df: DataFrame, width: float = 0.1, types: Sequence[str] = FRAUD_TYPES,
                       columns: Sequence[str] = MONEY_COLUMNS, label: str = LABEL) -> DataFrame:
    """Histogram of log10(value + 1) per type, column and label, bins of ``width``."""
    rows = df.filter(F.col("type").isin(list(types)))
    long = _money_long(rows, columns, ["type", label])
    binned = long.withColumn("bin", F.floor(F.col("v") / F.lit(width)).cast("long"))
    return binned.groupBy("type", "column_name", label, "bin").agg(
        F.count(F.lit(1)).alias("count"))


def pair_density(df: DataFrame, width: float = 0.5, columns: Sequence[str] = MONEY_COLUMNS,
                 label: str = LABEL) -> DataFrame:
    """Joint histogram of log10(value + 1) for each pair of columns (earlier column
    first) per label, square bins of ``width``."""
    bins = {c: F.floor(log10_plus_one(c) / F.lit(width)).cast("long") for c in columns}
    pairs = F.array(*[
        F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                 bins[a].alias("bin_x"), bins[b].alias("bin_y"))
        for i, a in enumerate(columns) for b in columns[i + 1:]])
    long = df.select(label, F.inline(pairs)).filter(
        F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
    return long.groupBy("col_x", "col_y", label, "bin_x", "bin_y").agg(
        F.count(F.lit(1)).alias("count"))


def fraud_rate_profile(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Fraud rate per type, and the share of frauds that leave the sender at zero."""
    is_fraud = F.col(label) == 1
    out = df.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_fraud).cast("long").alias("frauds"),
        F.count_if(is_fraud & (F.col("newbalanceOrig") == 0)).alias("_drained"))
    return out.select(
        "type", "rows", "frauds",
        (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
        F.try_divide(F.col("_drained"), F.col("frauds")).cast("double").alias("drained_share"))


def flag_columns(df: DataFrame, limit: float = MAX_TRANSACTION_AMOUNT) -> DataFrame:
    """Add the two leaky indicator columns ``is_balance_drained`` and ``max_tx_amount``."""
    return df.withColumns({"is_balance_drained": balance_drained_flag(),
                           "max_tx_amount": max_amount_flag(limit=limit)})


def leakage_screen(df: DataFrame, candidates: Sequence[str], min_abs_corr: float = 0.5,
                   label: str = LABEL) -> DataFrame:
    """Correlation of each candidate with the label over rows where the candidate
    is present; ``leaky`` when its magnitude reaches ``min_abs_corr``."""
    corr = _pearson(_pair_long(df, [(c, label) for c in candidates]))
    names = df.sparkSession.createDataFrame([(c,) for c in candidates], "feature string")
    out = names.join(corr.select(F.col("col_a").alias("feature"), "corr"), "feature", "left")
    return out.withColumn("leaky", F.coalesce(F.abs("corr") >= F.lit(min_abs_corr), F.lit(False)))


def log10_columns(df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Add ``log10_<c>`` = log10(c + 1) for each column; NULL when c is NULL or <= -1."""
    return df.withColumns({f"log10_{c}": log10_plus_one(c) for c in columns})
