"""Scalar column expressions. All are built-in Spark expressions, so they stay in
whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.schema import MAX_TRANSACTION_AMOUNT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_amount(c: str | Column = "amount") -> Column:
    """Natural log of ``1 + amount``; NULL when the amount is NULL or at most -1."""
    return F.log1p(_col(c))


def log10_plus_one(c: str | Column) -> Column:
    """Base-10 log of ``c + 1``; NULL when ``c`` is NULL or at most -1."""
    x = _col(c)
    return F.when(x > -1, F.log10(x + F.lit(1.0)))


def hour_of_day(c: str | Column = "step") -> Column:
    """Hour of day of an hourly step, always in 0..23."""
    return F.pmod(_col(c), F.lit(24))


def first_char_pair(a: str | Column = "nameOrig", b: str | Column = "nameDest") -> Column:
    """Sender and destination kinds such as ``C-M``: the first character of each
    name joined by a dash, case kept. NULL when either name is NULL or empty."""
    x, y = _col(a), _col(b)
    return F.when(
        (F.length(x) > 0) & (F.length(y) > 0),
        F.concat(F.substring(x, 1, 1), F.lit("-"), F.substring(y, 1, 1)),
    )


def safe_divisor(c: str | Column) -> Column:
    """A divisor that is never NULL or zero: both become 1."""
    return F.coalesce(F.nullif(_col(c), F.lit(0.0)), F.lit(1.0))


def _equal_flag(x: Column, y: Column) -> Column:
    return F.when(x.isNotNull() & y.isNotNull(), (x == y).cast("int"))


def balance_drained_flag(amount: str | Column = "amount",
                         balance: str | Column = "oldbalanceOrg") -> Column:
    """1 when the amount equals the whole opening balance, 0 when they differ,
    NULL when either is NULL. Leaks the label, so it is not a default model input."""
    return _equal_flag(_col(balance), _col(amount))


def max_amount_flag(amount: str | Column = "amount",
                    limit: float = MAX_TRANSACTION_AMOUNT) -> Column:
    """1 when the amount equals the per-transaction limit exactly, else 0; NULL amount gives NULL."""
    return _equal_flag(_col(amount), F.lit(float(limit)))
