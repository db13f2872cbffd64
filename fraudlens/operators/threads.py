"""Conversations among messages that quote earlier ones line by line.

A message answers the latest earlier one that has its first quoted passage as whole, neighbouring lines. Each passage is looked for
where its rarest line occurs, so greetings and other common lines cost little. Passages are compared by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.ordered import global_latest, global_running_sum
from fraudlens.operators.skew import join_lookup
from fraudlens.session import materialize

_BLANKS = " \t\r"


def text_lines(text: Column) -> Column:
    """The lines of a text without blanks at their ends; empty ones are left out."""
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(_BLANKS))), lambda x: x != "")


def first_quote(lines: Column) -> Column:
    """The first unbroken run of quoted lines, each without its first mark; empty without a quote."""
    def run(lines: Column) -> Column:
        marked = F.transform(lines, lambda x: x.startswith(">"))
        start = F.array_position(marked, True).cast("int")
        after = F.slice(marked, F.greatest(start, F.lit(1)), F.size(marked))
        end = F.array_position(after, False).cast("int")
        length = F.when(start == 0, 0).when(end == 0, F.size(after)).otherwise(end - 1)
        return F.slice(lines, F.greatest(start, F.lit(1)), length)

    bare = F.transform(run(lines), lambda x: F.ltrim(F.substr(x, F.lit(2)), F.lit(_BLANKS)))
    return F.filter(bare, lambda x: x != "")


def _passage(lines: Column) -> Column:
    return F.md5(F.array_join(lines, "\n"))


def quoted_parents(messages: DataFrame) -> DataFrame:
    """``(message_id, sent_at, parent_id)`` for each message; the parent is NULL without a quote or an earlier message that has it.

    ``messages`` has ``message_id`` (unique), ``sent_at`` and ``text``; the order is that of ``sent_at``, then ``message_id``.
    """
    parted = messages.select("message_id", "sent_at", text_lines(F.col("text")).alias("lines"))
    parted = materialize(parted.withColumn("quote", first_quote(F.col("lines"))))
    asked = materialize(parted.where(F.size("quote") > 0).select("message_id", "sent_at", "quote", _passage(F.col("quote")).alias("passage")))
    lines = materialize(parted.select("message_id", F.size("lines").alias("of"), F.posexplode("lines").alias("at", "line"))
                        .select("message_id", "of", "at", F.xxhash64("line").alias("line")))

    # The rarest line of each distinct passage, with its place there and the passage's length.
    passages = asked.groupBy("passage").agg(F.first("quote").alias("quote"))
    within = materialize(passages.select("passage", F.size("quote").alias("length"), F.posexplode("quote").alias("offset", "line"))
                         .withColumn("line", F.xxhash64("line")))
    rarity = lines.groupBy("line").agg(F.count("*").alias("n"))
    rarest = join_lookup(within, rarity, "line").groupBy("passage").agg(
        F.min(F.struct("n", "offset", "length", "line")).alias("rarest"))
    spots = rarest.groupBy("rarest.line").agg(F.collect_set(F.struct("rarest.offset", "rarest.length")).alias("spots"))

    # Where that line occurs, the lines around it are a passage that may be the one quoted.
    around = join_lookup(lines, spots, "line").select("message_id", "of", "at", F.inline("spots"))
    around = around.select("message_id", "of", (F.col("at") - F.col("offset") + 1).alias("start"), "length")
    around = around.where((F.col("start") > 0) & (F.col("start") + F.col("length") - 1 <= F.col("of")))
    around = around.groupBy("message_id").agg(F.collect_set(F.struct("start", "length")).alias("around"))
    held = parted.join(around, "message_id").select("message_id", "sent_at", F.explode(F.array_distinct(F.transform(
        "around", lambda p: _passage(F.slice("lines", p["start"], p["length"]))))).alias("passage"))

    # In one message the question comes before what it holds, so no message answers itself.
    both = asked.select("passage", "sent_at", "message_id", F.lit(False).alias("holds")).unionByName(held.withColumn("holds", F.lit(True)))
    latest = global_latest(both, ["passage", "sent_at", "message_id", "holds"], "holds")
    parents = latest.where(~F.col("holds") & (F.col("_latest.passage") == F.col("passage"))).select(
        "message_id", F.col("_latest.message_id").alias("parent_id"))
    return parted.select("message_id", "sent_at").join(parents, "message_id", "left")


def follow_parents(linked: DataFrame) -> DataFrame:
    """``(message_id, thread_id, depth)``: where the parents of each message lead in the end, and in how many steps.

    Each round doubles the steps that a link spans, so their number grows with the logarithm of the longest thread.
    """
    ways = materialize(linked.select(
        "message_id", F.coalesce("parent_id", "message_id").alias("up"), F.col("parent_id").isNotNull().cast("long").alias("depth"),
        F.col("parent_id").isNotNull().alias("open")))
    while not ways.where("open").isEmpty():
        above = ways.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        further = join_lookup(ways.where("open"), above, "up").select(
            "message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("open"))
        ways = materialize(ways.where("not open").unionByName(further))
    return ways.select("message_id", F.col("up").alias("thread_id"), "depth")


def message_threads(messages: DataFrame) -> DataFrame:
    """``(message_id, thread_id, parent_id, depth, position)`` for each message.

    The thread is named after the message that began it; ``position`` counts its messages in the order of sending. Later messages
    change nothing about earlier ones.
    """
    linked = materialize(quoted_parents(messages))
    placed = linked.join(follow_parents(linked), "message_id").withColumn("one", F.lit(1).cast("long"))
    counted = global_running_sum(placed, ["sent_at", "message_id"], ["one"], partition_cols=["thread_id"])
    return counted.select("message_id", "thread_id", "parent_id", "depth", F.col("_cum_one").alias("position"))
