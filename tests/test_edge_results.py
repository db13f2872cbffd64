"""Results at the edges: constant columns, no rows, huge counts, numbers with a point."""

from __future__ import annotations

import pytest

from fraudlens.operators import metrics
from fraudlens.operators.profile import correlation_matrix
from fraudlens.sources.transactions import read_table


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(float(i), 1.0) for i in range(5)], "a double, b double")
    got = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got == {("a", "a"): 1.0, ("a", "b"): None, ("b", "a"): None, ("b", "b"): None}


def test_roc_area_of_billions_of_rows(spark):
    counts = spark.createDataFrame([(4_000_000_000, 1_000_000_000, 0), (1_000_000_000, 9_000_000_000, 4_000_000_000)],
                                   "_pos long, _neg long, _above long")
    assert metrics._area(counts).first()[0] == pytest.approx((1 * 2 + 9 * 4.5) / 50)


def test_roc_area_without_rows_is_null(spark):
    empty = spark.createDataFrame([], "label int, score double")
    assert metrics.roc_auc(empty).first()[0] is None
    assert metrics.roc_auc_approx(empty).first()[0] is None


def test_csv_whole_numbers_with_a_point(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("step,amount,isFraud\n5.0,1.5,1.0\n,2,0\n6.5,3,x\n")
    rows = [tuple(r) for r in read_table(spark, str(path)).select("step", "amount", "isFraud").collect()]
    assert rows == [(5, 1.5, 1), (None, 2.0, 0), (None, 3.0, None)]
