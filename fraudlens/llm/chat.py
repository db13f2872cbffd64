"""Conversations rebuilt from messages that quote each other.

Each message is parted into its own words and the passages that it quotes, level by level.
A quoted passage and the words that it was taken from are equal but for case and white
space, so their hashes link a reply to its original, also if it quotes only some lines or
answers between them. Following the links gives conversations in reply order, from which
the quotes are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.ordered import global_latest
from fraudlens.session import materialize

_QUOTED_LINE = r"(?md)^[\s&&[^\n]]*>[^\n]*(?:\n|\z)"
#: Lines with the same marks and no blank one between them. Nothing is given back, so long ones need no deep stack.
_PARAGRAPH = r"(?md)^([\s>&&[^\n]]*)(?=[^\s>])[^\n]*(?:\n\1(?=[^\s>])[^\n]*)*+"


def own_words(text: Column) -> Column:
    """The text without the lines that are quotes."""
    return F.btrim(F.regexp_replace(text, _QUOTED_LINE, ""), F.lit(" \t\r\n"))


def paragraphs(text: Column) -> Column:
    """Array of structs of quote level (0 is a message's own text) and lines, without regard to case and white space."""
    found = F.regexp_extract_all(F.lower(text), F.lit(_PARAGRAPH), F.lit(0))
    level = lambda p: F.length(F.regexp_replace(F.regexp_extract(p, r"^[\s>]*", 0), r"\s+", ""))
    plain = lambda line: F.trim(F.regexp_replace(line, r"^[\s>]+|\s+", " "))
    return F.transform(found, lambda p: F.struct(level(p).alias("level"), F.transform(F.split(p, "\n"), plain).alias("lines")))


def passage_keys(text: Column) -> Column:
    """Array of structs of level, pair and key: the hashes by which a text's passages are found in another.

    Passages are single lines, paragraphs and all text of a level. A pair is two neighbouring paragraphs with the step
    between their levels, and tells apart messages of the same words that answer different ones.
    """
    def key(level: Column, pair: bool, *of: Column) -> Column:
        return F.struct(level.alias("level"), F.lit(pair).alias("pair"), F.xxhash64(*of).alias("key"))

    def keys(parts: Column) -> Column:
        words = lambda p: F.array_join(p["lines"], " ")
        lines = F.flatten(F.transform(parts, lambda p: F.transform(p["lines"], lambda line: key(p["level"], False, line))))
        single = F.transform(parts, lambda p: key(p["level"], False, words(p)))
        whole = F.transform(F.array_distinct(parts["level"]), lambda level: key(
            level, False, F.array_join(F.transform(F.filter(parts, lambda p: p["level"] == level), words), " ")))
        n = F.greatest(F.size(parts) - 1, F.lit(0))
        pairs = F.zip_with(F.slice(parts, 1, n), F.slice(parts, 2, n), lambda p, q: key(
            F.least(p["level"], q["level"]), True, words(p), words(q), q["level"] - p["level"]))
        return F.array_distinct(F.concat(lines, single, whole, pairs))

    # The paragraphs are bound to a name, so that they are found once and not for each use.
    return F.flatten(F.transform(F.array(paragraphs(text)), keys))


def link_replies(messages: DataFrame, key: str = "message_id", role: str = "role", text: str = "text") -> DataFrame:
    """``(message_id, role, text, parent_id)`` for each message, ``text`` being its own words.

    A parent has a smaller id than the reply. Each quoted passage is looked up in the latest earlier message with these
    words of its own. Of the messages found for the shallowest level with any, the parent is the one that has
    most of the passages, then most of the pairs, then the latest. So a reply whose original is missing follows what that quoted.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    parts = materialize(messages.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("message_id"), F.col(role).alias("role"),
        own_words(whole).alias("text"), passage_keys(whole).alias("keys")))
    known = parts.where("message_id is not null")
    passages = known.select("row", "message_id", F.inline("keys")).withColumn("own", F.col("level") == 0)
    # At the same id quotes come before own words, so no message answers itself.
    latest = global_latest(passages, ["key", "message_id", "own"], "own")
    found = latest.where(~F.col("own") & (F.col("_latest.key") == F.col("key"))).select(
        "row", F.struct("level", "pair", "key", F.col("_latest.message_id").alias("parent")).alias("hit"))
    hits = found.groupBy("row").agg(F.min("hit.level").alias("level"), F.collect_set("hit").alias("hits"))
    hits = hits.select("row", F.filter("hits", lambda h: h["level"] == F.col("level")).alias("hits"))
    hits = materialize(hits.select("row", "hits", F.array_distinct("hits.parent").alias("parents")))
    clear = hits.where(F.size("parents") == 1).select("row", F.col("parents")[0].alias("parent_id"))

    # Where passages lead to several messages, all of them are compared with each.
    own = known.select("message_id", F.filter("keys", lambda k: k["level"] == 0).alias("own"))
    several = hits.where(F.size("parents") > 1).select("row", "hits", F.explode("parents").alias("parent"))
    shared = lambda pair: F.size(F.array_intersect(*[
        F.transform(F.filter(c, lambda k: k["pair"] == pair), lambda k: k["key"]) for c in ("hits", "own")]))
    best = (several.join(own, F.col("parent") == F.col("message_id"))
            .groupBy("row").agg(F.max(F.struct(shared(False).alias("passages"), shared(True).alias("pairs"), "parent")).alias("best")))
    parents = clear.unionByName(best.select("row", F.col("best.parent").alias("parent_id")))
    return parts.join(parents, "row", "left").select("message_id", "role", "text", "parent_id")


def build_conversations(messages: DataFrame, key: str = "message_id", role: str = "role", text: str = "text") -> DataFrame:
    """``(conversation_id, depth, parent_id, message_id, role, text)`` for each message.

    ``conversation_id`` is the message that began the conversation and ``depth`` the number of replies from there;
    ordered by depth and id, every message follows what it answers. Messages without an id, or that quote
    nothing known, begin conversations of their own. Rows that share an id share its place.
    """
    linked = materialize(link_replies(messages, key, role, text))
    ways = linked.where("message_id is not null").groupBy("message_id").agg(F.min("parent_id").alias("up"))
    ways = materialize(ways.select("message_id", F.coalesce("up", "message_id").alias("up"),
                                   F.when(F.col("up").isNull(), 0).otherwise(1).alias("depth"),
                                   F.col("up").isNotNull().alias("moved")))
    # Each round doubles the number of replies that a link spans; what has reached its beginning rests.
    while not ways.where("moved").isEmpty():
        above = ways.where("depth > 0").select(F.col("message_id").alias("at"), F.col("up").alias("next"), F.col("depth").alias("more"))
        further = ways.where("moved").join(above, F.col("up") == F.col("at"), "left").select(
            "message_id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"))
        ways = materialize(ways.where("not moved").unionByName(further))
    places = ways.select(F.col("message_id").alias("at"), F.col("up").alias("conversation_id"), "depth")
    return linked.join(places, F.col("message_id") == F.col("at"), "left").select(
        "conversation_id", F.coalesce("depth", F.lit(0)).alias("depth"), "parent_id", "message_id", "role", "text")
