"""Model input encoding fitted with Spark aggregates.

* Numeric inputs are centred and divided by their population standard deviation;
  a constant column scales to 0.
* Categorical inputs are one-hot encoded with the alphabetically first level
  dropped; that level, NULL and levels unseen in the fit are all zeros.

The fit is two small aggregations (means and deviations; distinct levels). The
fitted encoding is a ``PipelineModel`` of ``SQLTransformer`` stages with the
fitted values written into their statements, followed by a ``VectorAssembler``,
so it saves and loads with the classifier as one pipeline and runs as built-in
expressions inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.schema import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column, in one aggregation."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def fit_levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-NULL values of a column in ascending binary order.

    They are as many as the slots that the column takes in one row of model input.
    """
    rows = (df.select(F.col(column).cast("string").alias("v")).filter(F.col("v").isNotNull())
            .distinct().orderBy("v").collect())
    return [r.v for r in rows]


def fit_edges(df: DataFrame, columns: Sequence[str], label: str, max_bins: int) -> dict[str, list[float]]:
    """Ascending boundaries that cut each column into at most ``max_bins`` bins.

    A column with no more values than that gets a bin for each. In others each class sets as many boundaries, at its own
    quantiles, so that rare frauds are told apart as finely as all other rows.
    """
    seen = df.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    few = {c for c in columns if seen[c] <= 2 * max_bins}
    known = df.filter(F.col(label).isNotNull())

    def parts(classes: int) -> list[float]:
        n = (max_bins - 1) // classes
        return [i / (n + 1) for i in range(1, n + 1)]

    rows = known.groupBy(label).agg(*[
        F.collect_set(c).alias(c) if c in few else F.struct(*[
            F.percentile_approx(F.nanvl(c, F.lit(None)), parts(k)).alias(f"by_{k}") for k in (1, 2)]).alias(c)
        for c in columns]).collect()
    edges = {}
    for c in columns:
        if c in few:
            values = sorted({v for r in rows for v in r[c] if v == v})
            edges[c] = values[1:] if len(values) <= max_bins else [values[len(values) * i // max_bins] for i in range(1, max_bins)]
        else:
            edges[c] = sorted({v for r in rows for v in r[c][f"by_{min(len(rows), 2)}"] or []})
    return edges


def scaled_expr(column: str, mean: float | None, std: float | None) -> Column:
    if mean is None or not std:
        return F.lit(0.0)
    return (F.col(column).cast("double") - F.lit(mean)) / F.lit(std)


def onehot_slots(column: str, levels: Sequence[str]) -> list[Column]:
    c = F.col(column).cast("string")
    return [F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)) for v in levels[1:]]


def scaling_sql(stats: dict[str, tuple[float | None, float | None]], suffix: str) -> str:
    parts = []
    for c, (mean, std) in stats.items():
        if mean is None or not std:
            expr = "CAST(0.0 AS DOUBLE)"
        else:
            expr = f"(CAST({_ident(c)} AS DOUBLE) - ({mean!r})) / ({std!r})"
        parts.append(f"{expr} AS {_ident(c + suffix)}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def onehot_sql(levels: dict[str, list[str]]) -> tuple[str, list[str]]:
    parts, names = [], []
    for c, lv in levels.items():
        for i, v in enumerate(lv[1:], start=1):
            name = f"{c}__oh{i}"
            parts.append(f"CAST(coalesce(CAST({_ident(c)} AS STRING) = {_quote(v)}, false) AS DOUBLE) "
                         f"AS {_ident(name)}")
            names.append(name)
    if not parts:
        return "SELECT * FROM __THIS__", names
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__", names


class FraudFeatureEncoder(Estimator):
    """Estimator for the model input vector: scaled numeric inputs, then the
    one-hot blocks of the categorical inputs, in the given column order.

    With ``maxBins``, each scaled input is replaced by the number of its bin (see :func:`fit_edges`).
    Trees that cut inputs into as many bins learn the same from it, and many rows become equal."""

    numericCols = Param(Params._dummy(), "numericCols", "numeric inputs",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical inputs",
                            typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column",
                      typeConverter=TypeConverters.toString)
    maxBins = Param(Params._dummy(), "maxBins", "most bins of a numeric input; 0 keeps its values",
                    typeConverter=TypeConverters.toInt)
    labelCol = Param(Params._dummy(), "labelCol", "label, read only to place bins", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, numericCols: list[str] | None = None,
                 categoricalCols: list[str] | None = None, outputCol: str = "features",
                 maxBins: int = 0, labelCol: str = LABEL):
        super().__init__()
        self._setDefault(numericCols=list(NUMERIC_INPUTS), categoricalCols=list(CATEGORICAL_INPUTS),
                         outputCol="features", maxBins=0, labelCol=LABEL)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        stats = fit_scaling(dataset, numeric)
        levels = {c: fit_levels(dataset, c) for c in categorical}
        scale = SQLTransformer(statement=scaling_sql(stats, "__scaled"))
        oh_statement, oh_names = onehot_sql(levels)
        onehot = SQLTransformer(statement=oh_statement)
        inputs, stages = [c + "__scaled" for c in numeric], [scale, onehot]
        if max_bins := self.getOrDefault(self.maxBins):
            edges = fit_edges(scale.transform(dataset), inputs, self.getOrDefault(self.labelCol), max_bins)
            cuts, bins = ([c + end for c in numeric] for end in ("__cut", "__bin"))
            stages.append(Bucketizer(inputCols=inputs, outputCols=cuts, handleInvalid="keep",
                                     splitsArray=[[-math.inf, *(edges[c] or [0.0]), math.inf] for c in inputs]))
            # Trees take a Bucketizer's own columns for unordered categories; computed ones are numbers.
            stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(
                f"{_ident(a)} + 0D AS {_ident(b)}" for a, b in zip(cuts, bins)) + " FROM __THIS__"))
            inputs = bins
        assembler = VectorAssembler(inputCols=inputs + oh_names,
                                    outputCol=self.getOrDefault(self.outputCol),
                                    handleInvalid="keep")
        return PipelineModel([*stages, assembler])


class ClassWeigher(Estimator):
    """Estimator adding a ``weight`` column: positives get negatives over positives
    of the fitted rows (``balance="positive"``), or each class gets
    ``n / (2 * n_class)`` (``balance="both"``)."""

    labelCol = Param(Params._dummy(), "labelCol", "label", typeConverter=TypeConverters.toString)
    balance = Param(Params._dummy(), "balance", "positive or both",
                    typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, labelCol: str = LABEL, balance: str = "positive"):
        super().__init__()
        self._setDefault(labelCol=LABEL, balance="positive")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        label = self.getOrDefault(self.labelCol)
        w = class_weights(dataset, label, self.getOrDefault(self.balance))
        lbl = _ident(label)
        statement = (f"SELECT *, CASE WHEN {lbl} = 1 THEN {w[1]!r} ELSE {w[0]!r} END AS weight "
                     "FROM __THIS__")
        return SQLTransformer(statement=statement)


def class_counts(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(label) == 0).alias("n0"),
                 F.count_if(F.col(label) == 1).alias("n1")).first()
    return int(row.n0), int(row.n1)


def class_weights(df: DataFrame, label: str = LABEL, balance: str = "positive") -> dict[int, float]:
    n0, n1 = class_counts(df, label)
    if balance == "positive":
        return {0: 1.0, 1: (n0 / n1) if n1 else 1.0}
    if balance == "both":
        n = n0 + n1
        return {0: n / (2 * n0) if n0 else 1.0, 1: n / (2 * n1) if n1 else 1.0}
    raise ValueError(f"unknown balance {balance!r}")
