"""Hard negatives for contrastive training, by exact scores from tables of subset sums.

The dimensions of a vector are taken in groups of eight. For each anchor and group, a table holds the
sums of the anchor's components over all 256 subsets of the group. The other vectors are stored as bit planes:
one byte has bit ``b`` of eight neighbouring components. It is the index of a subset, so the inner product is a
sum of looked-up numbers, shifted by one bit from plane to plane. No score is estimated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.blockwise import meet_in_blocks

#: Vectors that a task holds in memory, those scored at a time, and anchors whose tables exist at once.
BLOCK_ROWS, RUN_ROWS, TABLES = 1 << 14, 1 << 10, 64
PAIR = "anchor_id long, row_id long, score long, positive_id long, positive_score long"


class BitPlanes:
    """Whole-number vectors (rows of an array) as one byte for each bit and group of eight dimensions."""

    def __init__(self, vectors: np.ndarray) -> None:
        largest = int(np.maximum(vectors, ~vectors).max(initial=0))
        self.bits = largest.bit_length() + 1  # the last is the sign
        self.planes = [np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(self.bits)]

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products, one row for each anchor."""
        n, groups = self.planes[0].shape
        anchors = _widened(anchors, groups * 8)
        largest = np.abs(anchors).astype(float).sum(axis=1).max(initial=0) * 2.0 ** self.bits
        kind = np.int32 if largest < 2 ** 31 else np.int64
        parts = np.ascontiguousarray(anchors.astype(kind).T).reshape(groups, 8, -1)
        sums = np.zeros((groups, 256, len(anchors)), kind)
        for i in range(8):
            sums[:, 1 << i:2 << i] = sums[:, :1 << i] + parts[:, i, None]
        out = np.empty((len(anchors), n), kind)
        for at in range(0, n, RUN_ROWS):
            total = np.zeros((min(RUN_ROWS, n - at), len(anchors)), kind)
            for bit in range(self.bits - 1, -1, -1):
                for group, index in enumerate(self.planes[bit][at:at + RUN_ROWS].T):
                    total += sums[group].take(index, axis=0)
                if bit == self.bits - 1:
                    np.negative(total, out=total)
                if bit:
                    total <<= 1
            out[:, at:at + RUN_ROWS] = total.T
        return out


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    """The vectors with exactly ``width`` components: zeros are added, or components that others lack dropped."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _stacked(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of an array; shorter ones end in zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def first_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, of equal ones the earliest, in no order."""
    places = np.flatnonzero(allowed)
    if len(places) <= k:
        return places
    found = scores[places]
    last = np.partition(found, -k)[-k]
    above = places[found > last]
    return np.concatenate([above, places[found == last][:k - len(above)]])


def whole_vectors(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; NULL if the vector or a component is NULL or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale)))


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "vector", label: str = "label",
                   positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of another label that score highest with an anchor, but clearly below a row of its own label.

    ``vector`` holds whole numbers. Every row that meets ``is_anchor`` is an anchor; its positives are the
    ``positives`` other rows of its label with the highest inner product. For each anchor and positive this returns the
    ``negatives`` best rows of other labels whose score is ``least`` to ``most`` percent of the positive's:
    ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``. Ties go to the smaller key.

    Rows with a NULL key, label or vector take no part. Missing components of a shorter vector count as 0. Scores must
    fit a long. Anchors without a positive, and positives without a negative in range, give no row.

    Each anchor has to meet all rows. Rows are divided into blocks of about ``block_rows``, and only the
    anchors are repeated for each block; of a block, only its best rows go on.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull())
    known = known.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                         F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    blocks = max(1, -(-known.count() // block_rows))
    held = known.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "label", "vector")
    anchors = known.where("is_anchor").select("id", "label", "vector")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def best(passing: DataFrame, choose) -> DataFrame:
        def visit(block: pd.DataFrame):
            block = block.sort_values("id", ignore_index=True)
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            vectors = _stacked(block["vector"])
            planes = BitPlanes(vectors)

            def answer(batch: pd.DataFrame) -> pd.DataFrame:
                out = [pd.DataFrame(columns=names)]
                for at in range(0, len(batch), TABLES):
                    part = batch.iloc[at:at + TABLES]
                    for anchor, scores in zip(part.itertuples(), planes.scores(_stacked(part["vector"]))):
                        for places, *positive in choose(anchor, scores, ids, labels):
                            out.append(pd.DataFrame(dict(zip(names, (anchor.id, ids[places], scores[places], *positive)))))
                return pd.concat(out[1:] or out)

            return answer

        names = [c.split()[0] for c in PAIR.split(", ")]
        return meet_in_blocks(held, passing.select("*", everywhere), blocks, visit, PAIR)

    def of_its_label(anchor, scores, ids, labels):
        yield first_rows(scores, (labels == anchor.label) & (ids != anchor.id), positives), 0, 0

    def in_range(anchor, scores, ids, labels):
        others = labels != anchor.label
        for positive in anchor.positives:
            score = int(positive["score"])
            fits = others & (scores >= -(-least * score // 100)) & (scores <= most * score // 100)
            yield first_rows(scores, fits, negatives), positive["row_id"], score

    order = [F.col("score").desc(), F.col("row_id")]
    by_anchor = Window.partitionBy("anchor_id").orderBy(*order)
    chosen = best(anchors, of_its_label).withColumn("place", F.row_number().over(by_anchor)).where(F.col("place") <= positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("row_id", "score")).alias("positives"))
    by_positive = Window.partitionBy("anchor_id", "positive_id").orderBy(*order)
    found = best(anchors.join(chosen, "id"), in_range).withColumn("rank", F.row_number().over(by_positive))
    return found.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
