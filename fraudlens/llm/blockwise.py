"""Lets every row of one table meet all rows of another, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet_in_blocks(held: DataFrame, passing: DataFrame, blocks: int,
                   visit: Callable[[pd.DataFrame], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """Show all ``passing`` rows of a block to its ``held`` rows; both have an int column ``block`` below ``blocks``.

    A task keeps only the held rows of one block in memory, so callers bound those. ``visit`` gets them
    once and returns the function that answers each batch of passing rows. Blocks without held rows give no row.
    """
    rows = held.withColumn("passing", F.lit(False)).unionByName(passing.withColumn("passing", F.lit(True)), True)

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, kept, answer = None, [], None
        for batch in batches:
            for (where, passes), part in batch.groupby(["block", "passing"]):
                if where != block:
                    block, kept, answer = where, [], None
                if not passes:
                    kept.append(part)
                elif kept or answer:
                    if answer is None:
                        answer, kept = visit(pd.concat(kept, ignore_index=True)), []
                    yield answer(part)

    dealt = rows.repartitionById(blocks, "block").sortWithinPartitions("block", "passing")
    return dealt.mapInPandas(answers, schema)
