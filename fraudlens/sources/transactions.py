"""Loading the labelled or unlabelled transaction table.

The reader is chosen by the file extension (``.parquet`` or ``.csv``, any case).
CSV columns are bound by their header names and then cast by name to the declared
types, so a file with reordered columns loads the same as one in table order.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.schema import LABEL, LEGACY_FLAG, TRANSACTION_TYPES


def _extension(path: str) -> str:
    return posixpath.splitext(path.rstrip("/"))[1].lower()


def _casts(df: DataFrame) -> dict[str, Column]:
    """The known columns that have another type than declared, each cast to it; NULL where that fails."""
    casts = {}
    for name in df.columns:
        want = TRANSACTION_TYPES.get(name)
        if want is not None and df.schema[name].dataType != want:
            value = F.col(name).try_cast(want)
            if isinstance(want, T.IntegralType):  # tools write 5.0 once a column has gaps
                whole = F.col(name).try_cast("double")
                value = F.coalesce(value, F.when(whole == F.floor(whole), whole.try_cast(want)))
            casts[name] = value
    return casts


def unreadable_values(spark: SparkSession, path: str) -> DataFrame:
    """``(column_name, rows, example)``: the columns of a table with values that their type cannot hold.

    :func:`read_table` turns such values, like ``1,250.00`` in a CSV file, into NULL.
    """
    df = _read_raw(spark, path)
    found = []
    for name, value in _casts(df).items():
        lost = F.when(value.isNull(), F.col(name).cast("string"))
        found.append(F.struct(F.lit(name).alias("column_name"), F.count(lost).alias("rows"), F.min(lost).alias("example")))
    if not found:
        return spark.createDataFrame([], "column_name string, rows long, example string")
    return df.agg(F.array(*found).alias("found")).select(F.inline("found")).where("rows > 0")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    fixes: dict[str, Column] = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            fixes[field.name] = F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
    return df.withColumns(fixes) if fixes else df


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV table chosen by extension; known columns get their declared types.

    Raises FileNotFoundError for a missing path and ValueError for any other extension.
    """
    df = _read_raw(spark, path)
    casts = _casts(df)
    return df.withColumns(casts) if casts else df


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    ext = _extension(path)
    if ext not in (".parquet", ".csv"):
        raise ValueError(f"{path} ends in {ext or 'no extension'}; tables are .parquet or .csv")
    try:
        if ext == ".parquet":
            df = spark.read.parquet(path)
        else:
            # Header names bind the columns; all fields arrive as text and are cast by name.
            df = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"there is no table at {path}") from exc
        raise
    return df


def load_transactions(spark: SparkSession, path: str, require_label: bool = True) -> DataFrame:
    """Load a transaction table, drop the legacy rule flag and turn NaN into NULL.

    Every row is kept, re-sent copies included. With ``require_label`` (the default,
    for training) a table without ``isFraud`` is a ValueError; scoring passes False.
    """
    df = read_table(spark, path)
    if LEGACY_FLAG in df.columns:
        df = df.drop(LEGACY_FLAG)
    if require_label and LABEL not in df.columns:
        raise ValueError(f"{path} has no label column {LABEL!r}, which training needs")
    return nan_to_null(df)


def with_row_ids(df: DataFrame, id_col: str = "txn_id") -> DataFrame:
    """Give a table without ids a unique ``id_col`` and checkpoint it, so the ids stay
    the same however often later steps read the rows."""
    from fraudlens.session import materialize

    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
