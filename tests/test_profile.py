"""Profiling jobs against reference SQL on the clean and the odd tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from fraudlens.plans import profiling
from fraudlens.plans.sql import reference_sql
from fraudlens.plans.tables import history

CASES = [
    ("null_counts", ["column_name"]),
    ("table_profile", ["column_name"]),
    ("numeric_summary", ["column_name"]),
    ("correlation_matrix", ["col_a", "col_b"]),
    ("class_counts", ["isFraud"]),
    ("duplicate_row_count", None),
    ("counts_by_type", ["type", "isFraud"]),
    ("counts_by_party_type", ["tx_type", "isFraud"]),
    ("hourly_fraud_share", ["hour", "isFraud"]),
    ("class_mean_median", ["isFraud", "column_name", "statistic"]),
    ("repeat_accounts", None),
    ("top_fraud_destinations", ["rank"]),
    ("top_fraud_senders", ["rank"]),
    ("class_distribution", ["type", "column_name", "isFraud", "bin"]),
    ("pair_density", ["col_x", "col_y", "isFraud", "bin_x", "bin_y"]),
    ("fraud_rate_profile", ["type"]),
    ("leakage_screen", ["feature"]),
    ("log10_columns", ["txn_id"]),
    ("balance_drained_flag", ["txn_id"]),
    ("max_amount_flag", ["txn_id"]),
    ("account_concentration", ["role", "rank"]),
    ("counts_by_hour", ["hour", "isFraud"]),
    ("distinct_steps", ["step"]),
]


@pytest.mark.parametrize("name, key", [c for c in CASES if c[0] in (
    "null_counts", "numeric_summary", "correlation_matrix", "duplicate_row_count",
    "class_mean_median", "counts_by_party_type", "repeat_accounts")])
def test_profile_odd_tables(spark, odd_dir, name, key):
    assert_same_rows(getattr(profiling, name)(spark, odd_dir), reference_sql(name), odd_dir, key)


def _ranks(values, x):
    below = sum(1 for v in values if v < x)
    upto = sum(1 for v in values if v <= x)
    return below, upto - 1


def test_approx_quartiles_within_rank_error(spark, sf_small):
    from table_checks import duck
    got = {r.column_name: r for r in profiling.numeric_summary_approx(spark, sf_small).collect()}
    con = duck(sf_small)
    for col in ("amount", "step", "oldbalanceDest"):
        values = sorted(v for (v,) in con.execute(
            f"SELECT {col}::DOUBLE FROM txns WHERE {col} IS NOT NULL AND NOT isnan({col}::DOUBLE + 0)").fetchall()
            if v == v)
        n = len(values)
        for q, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo, hi = _ranks(values, getattr(got[col], field))
            target = q * (n - 1)
            assert lo - 0.001 * n <= target <= hi + 0.001 * n, (col, field)


def test_approx_median_within_rank_error(spark, sf_small):
    exact = {(r.isFraud, r.column_name, r.statistic): r.value
             for r in profiling.class_mean_median(spark, sf_small).collect()}
    approx = {(r.isFraud, r.column_name, r.statistic): r.value
              for r in profiling.class_mean_median_approx(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    rows = history(spark, sf_small).toPandas()
    for key, value in exact.items():
        if key[2] == "mean":
            assert approx[key] == pytest.approx(value, rel=1e-12)
        elif key[0] is not None:
            values = rows.loc[rows.isFraud == key[0], key[1]].dropna().tolist()
            lo, hi = _ranks(values, approx[key])
            assert lo - 0.001 * len(values) - 1 <= 0.5 * (len(values) - 1) <= hi + 0.001 * len(values) + 1, key


def test_profile_report_writes_tables(spark, sf_tiny):
    index = {r.table_name: r for r in profiling.profile_report(spark, sf_tiny).collect()}
    assert {"numeric_summary", "correlation_matrix", "class_distribution"} <= index.keys()
    assert index["correlation_matrix"].row_count == 49
    assert spark.read.parquet(index["null_counts"].path).count() == 11
