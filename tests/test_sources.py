"""Loading transaction tables: formats, binding by header name and error cases."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from fraudlens.sources.transactions import load_transactions, unreadable_values

HEADER = ("txn_id,step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,"
          "oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud")


def _csv(name: str, text: str) -> str:
    folder = tempfile.mkdtemp(prefix="load-test-")
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_binds_by_header_name(spark):
    # Made-up rows for the test; the second file lists the columns in another order.
    a = _csv("a.csv", HEADER + "\n1,5,TRANSFER,10.5,C1,10.5,0,C2,0,10.5,1,0\n")
    b = _csv("b.CSV", "isFraud,amount,step,txn_id,type,nameOrig,nameDest\n1,10.5,5,1,TRANSFER,C1,C2\n")
    ra = load_transactions(spark, a).first()
    rb = load_transactions(spark, b).first()
    for field in ("txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud"):
        assert ra[field] == rb[field], field
    assert "isFlaggedFraud" not in load_transactions(spark, a).columns
    assert dict(load_transactions(spark, b).dtypes)["amount"] == "double"


def test_nan_becomes_null(spark):
    path = _csv("n.csv", HEADER + "\n1,5,TRANSFER,NaN,C1,1,NaN,C2,0,0,0,0\n")
    row = load_transactions(spark, path).first()
    assert row.amount is None and row.newbalanceOrig is None


def test_unreadable_values_are_reported(spark, sf_small):
    # Made-up rows; 5.0 is a whole number, an empty field is a missing one.
    path = _csv("u.csv", 'step,amount,isFraud\n5.0,"1,250.00",1\n6.5,--,0\n7,,0\n')
    found = {tuple(r) for r in unreadable_values(spark, path).collect()}
    assert found == {("step", 1, "6.5"), ("amount", 2, "--")}
    assert unreadable_values(spark, os.path.join(sf_small, "txns.parquet")).count() == 0


def test_parquet_keeps_every_row(spark, sf_small):
    df = load_transactions(spark, os.path.join(sf_small, "txns.parquet"))
    assert df.count() == 18000 and "isFlaggedFraud" not in df.columns
    assert all(not (isinstance(r.newbalanceOrig, float) and math.isnan(r.newbalanceOrig))
               for r in df.select("newbalanceOrig").collect())


def test_errors(spark, sf_small):
    with pytest.raises(FileNotFoundError):
        load_transactions(spark, "/nonexistent/place/txns.parquet")
    with pytest.raises(ValueError):
        load_transactions(spark, _csv("t.json", "{}"))
    with pytest.raises(ValueError, match="isFraud"):
        load_transactions(spark, os.path.join(sf_small, "new_txns.parquet"))
    unlabelled = load_transactions(spark, os.path.join(sf_small, "new_txns.parquet"), require_label=False)
    assert unlabelled.count() == 2200
