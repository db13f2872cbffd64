"""The random forest on binned rows: its splits, its draws and what it learns."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Row
from fraudlens.model.forest import draw_rows


def _table(spark, x, y, rows):
    data = [Row(label=int(b), weight=float(n), v=[float(e) for e in a]) for a, b, n in zip(x, y, rows)]
    return spark.createDataFrame(data).repartition(3).withColumn("features", array_to_vector("v"))


def test_a_merged_row_is_drawn_like_all_its_rows():
    count = np.array([1.0, -1.0, 400.0, -400.0] * 5000, np.float32)
    bins = np.arange(len(count)).reshape(1, -1) % 4
    (kept, weight, margin), = draw_rows(iter([(bins.astype(np.uint8), count, np.zeros(len(count), np.float32))]), [1, 2, 3], [0.5, 8.0])
    assert len(margin) == len(weight) == kept.shape[1]
    for kind, (rows, unit) in enumerate(((1, 8.0), (1, -0.5), (400, 8.0), (400, -0.5))):
        drawn = np.zeros(5000)
        found = weight[kept[0] == kind] / unit
        drawn[:len(found)] = found
        # Drawing n rows with replacement gives n on average, with variance n.
        assert abs(drawn.mean() / rows - 1) < 0.06 and abs(drawn.var() / rows - 1) < 0.15
