"""Shared pieces of the operators that work on whole texts inside Python tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Texts are handled in runs of about so many characters, which bounds a task's memory
#: whatever the number of rows in an Arrow batch.
RUN_CHARS = 1 << 18


def share_code(spark: SparkSession) -> None:
    """Let Python workers import this library from where the session's program has it.

    Enough on one machine and where all machines see that folder; on other clusters
    pass the library with ``--py-files``.
    """
    here = os.path.abspath(__file__)
    for _ in __name__.split("."):
        here = os.path.dirname(here)
    env = spark.sparkContext.environment
    paths = env.get("PYTHONPATH", "").split(os.pathsep)
    if here not in paths:
        env["PYTHONPATH"] = os.pathsep.join([here, *filter(None, paths)])


def runs(texts: Iterable[str | None], max_chars: int = RUN_CHARS) -> Iterator[list[str]]:
    """Split texts into consecutive lists of about ``max_chars`` characters; NULL becomes empty.

    A longer text forms a list of its own, so no text is ever cut.
    """
    run: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > max_chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def id_text(key: str) -> Column:
    """A whole-number key as text: in pandas, one NULL would turn the numbers of its batch into inexact floats."""
    return F.col(key).cast("long").cast("string").alias("doc_id")


def ids_from(texts: Iterable[str | None]) -> list[int | None]:
    """The keys that :func:`id_text` wrote."""
    return [None if t is None else int(t) for t in texts]


def text_function(make: Callable[[], Callable[[list[str]], Sequence[tuple]]], schema: str):
    """A column function from a text column to a struct of ``schema``.

    ``make`` runs once in each task and returns the function that turns a list of texts
    into one tuple each. The function is marked as non-deterministic only so that
    Spark evaluates it once where a filter and a projection both read its result.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    @pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        each = make()
        for batch in batches:
            rows = [row for run in runs(batch) for row in each(run)]
            yield pd.DataFrame(rows, columns=names)

    return apply.asNondeterministic()


def share_by_hash(key: Column, share: Column | float, draw: str = "") -> Column:
    """True for about ``share`` of the keys, always the same ones for one ``draw``; those of another are independent."""
    return F.pmod(F.xxhash64(F.lit(draw), key), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share


def bounded_sample(df: DataFrame, by: str, key: str, per_value: int) -> DataFrame:
    """About ``per_value`` rows for each value of ``by``, picked by a hash of ``key``.

    Only for fitting a classifier on labelled rows: what a fit reads stays bounded
    however large the table is. Rows with a NULL in ``by`` are left out.
    """
    counts = {r[0]: r[1] for r in df.groupBy(by).count().collect() if r[0] is not None}
    if not counts:
        return df.limit(0)
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_value / n))])
    return df.where(share_by_hash(F.col(key), F.element_at(shares, F.col(by)), f"{by} {per_value}"))


def ordered_slice(df: DataFrame, key: str, n: int) -> Column:
    """Number of the slice, 0 to ``n - 1``, that a row belongs to in ascending order of a whole-number key.

    Slices hold about equally many rows. Unlike a range partitioning this reads only the key,
    not what the rows were computed from, and gives the same slice whenever it is evaluated.
    """
    cuts = sorted(set(df.approxQuantile(key, [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    ranks = F.array(*[F.lit(int(c)) for c in cuts]).cast("array<long>")
    return F.size(F.filter(ranks, lambda c: c <= F.col(key)))
