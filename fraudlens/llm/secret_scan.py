"""Secrets in texts, found by regular expressions behind a trigram index.

Every rule's expression is turned into a Boolean query over trigrams that a match must
contain. An inverted index holds, for each trigram in use, the texts that contain it;
intersecting its postings gives the candidates of each rule, and only on those the
expression runs. A rule without a mandatory trigram scans all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` is valid for Java and Python alike; ``group`` must have ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Assigned credentials, access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Published formats of other credentials.
MORE_RULES = (
    # The key up to its end line; of a key that is cut off, the long runs of key characters after the first line.
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
                              r"|(?:[\s\\]*[A-Za-z0-9+/=]{16,})*+)"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
ALL_RULES = BASE_RULES + MORE_RULES

#: A trigram query: any of these sets of trigrams must be contained in full.
TrigramQuery = frozenset[frozenset[str]]
_MOST_ALTERNATIVES = 64
#: Trigrams whose presence one number holds.
_BITS = 62
#: Matches that are handled together, so that the time for texts with very many stays near to proportional.
_BLOCK = 256


def _literals(parsed) -> list[set[str]]:
    """The stretches of a parsed expression that stand for a few fixed strings, each as the set of these.

    An empty string at the end of a stretch marks nothing; what is not fixed separates stretches.
    """
    out: list[set[str]] = [{""}]
    for op, arg in parsed:
        name = str(op)
        if name == "LITERAL":
            options = {chr(arg).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            options = {chr(a).lower() for _, a in arg}
        elif name == "SUBPATTERN" or (name == "MAX_REPEAT" and arg[:2] == (1, 1)):
            inner = _literals(arg[-1])
            if len(inner) > 1:
                out += [*inner, {""}]
                continue
            options = inner[0]
        elif name == "BRANCH":
            parts = [_literals(branch) for branch in arg[1]]
            options = set().union(*(p[0] for p in parts)) if all(len(p) == 1 for p in parts) else None
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1) and len(_literals(arg[2])) == 1:
            options = {"", *_literals(arg[2])[0]}
        else:
            options = None
        if options is None or len(options) * len(out[-1]) > _MOST_ALTERNATIVES:
            out.append({""})
        else:
            out[-1] = {a + b for a, b in product(out[-1], options)}
    return out


def trigram_query(pattern: str) -> TrigramQuery:
    """Lower-case trigrams that any match of ``pattern`` contains; empty if there are none for certain."""
    sets: TrigramQuery = frozenset([frozenset()])
    for stretch in _literals(re._parser.parse(pattern)):
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in stretch}
        options = {o for o in options if not any(other < o for other in options)}
        if frozenset() not in options:
            sets = frozenset(a | b for a, b in product(sets, options))
    return frozenset() if frozenset() in sets else sets


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...], key: str, text: str) -> DataFrame:
    """``(id, kinds)``: the rules with trigram queries that the texts of each id may match.

    The index holds postings for the trigrams that the rules ask for and no others.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    grams = sorted(set().union(*(s for q in queries.values() for s in q)))
    folded = docs.select(F.col(key).alias("id"), F.lower(text).alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(g)), F.struct(
        F.lit(i // _BITS).alias("part"), F.lit(1 << i % _BITS).cast("long").alias("bit"))) for i, g in enumerate(grams)]))
    postings = folded.select("id", F.inline(held))
    # Ids are brought together trigram by trigram; the set of those found is one bit each, in as many numbers as it takes.
    parts = [grams[i:i + _BITS] for i in range(0, len(grams), _BITS)]
    found = postings.groupBy("id").agg(F.count("*").alias("n"), *[
        F.coalesce(F.bit_or(F.when(F.col("part") == i, F.col("bit"))), F.lit(0)).alias(f"grams{i}") for i in range(len(parts))])

    def contains(needed: frozenset[str]) -> Column:
        masks = [(f"grams{i}", sum(1 << part.index(g) for g in needed & set(part))) for i, part in enumerate(parts)]
        return reduce(Column.__and__, [F.col(c).bitwiseAND(F.lit(m)) == F.lit(m) for c, m in masks if m])

    def holds(query: TrigramQuery) -> Column:
        return reduce(Column.__or__, [contains(s) for s in sorted(query, key=sorted)])

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return found.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def running(values: Column, combine, block: int = _BLOCK) -> Column:
    """Array of the results of ``combine`` over all whole numbers up to each place.

    An array that grows by one element is copied each time. So blocks are done by themselves and then brought together, which
    keeps the time for long arrays near to proportional.
    """
    def plain(part: Column) -> Column:
        def add(state: Column, x: Column) -> Column:
            last = F.get(state, F.size(state) - 1)
            return F.concat(state, F.array(F.when(last.isNull(), x).otherwise(combine(last, x))))

        return F.aggregate(part, F.array().cast("array<int>"), add)

    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(block))).otherwise(F.array().cast("array<int>"))
    # Each result is bound to a name, so that it is computed once.
    blocks = F.transform(F.array(values), lambda v: F.transform(starts, lambda i: plain(F.slice(v, i, block))))

    def joined(parts: Column) -> Column:
        before = F.transform(F.array(plain(F.transform(parts, lambda p: F.element_at(p, -1)))), lambda ends: F.transform(
            parts, lambda p, i: F.when(i == 0, p).otherwise(F.transform(p, lambda x: combine(F.get(ends, i - 1), x)))))
        return F.flatten(F.flatten(before))

    return F.flatten(F.transform(blocks, joined))


def _matches(rule: SecretRule, order: int, text: Column) -> Column:
    """Spans of the rule's matches, leftmost first; ends are exclusive and in code points."""
    pattern, none = F.lit(rule.pattern), F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    sizes = F.zip_with(whole, F.split(text, rule.pattern, -1), lambda m, before: F.struct(
        F.length(m).alias("whole"), (F.length(before) + F.length(m)).alias("step")))
    sizes = F.filter(sizes, lambda s: s["whole"].isNotNull())  # what follows the last match has none

    def spans(found: Column) -> Column:
        return F.zip_with(F.zip_with(found, running(found["step"], Column.__add__), lambda s, end: F.struct(
            (end - s["whole"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))),
            checked, lambda span, group: F.when(F.length(group) >= rule.min_length, span))

    found = F.array_compact(F.flatten(F.transform(F.array(sizes), spans)))
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(row, spans)`` for each row of ``docs``: the row itself and its secrets.

    ``spans`` are structs of start, order (of the rule), kind and end, sorted in this order. NULL is read
    as an empty text. Rows with the same id, or none, share candidates, but each is verified by itself.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(key).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    may = candidates(docs, rules, key, text).select(F.col("id").alias("candidate"), "kinds")
    rows = rows.join(may, F.col("id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        spans = _matches(rule, order, F.col("text"))
        found.append(F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none)
                     if trigram_query(rule.pattern) else spans)
    return rows.select("row", F.array_sort(F.concat(*found)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES, key: str = "doc_id", text: str = "text",
                   mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in ``text``; overlapping secrets become one mark.

    ``n_chars``, if there is such a column, is brought up to date. NULL texts stay NULL.
    """
    found = find_secrets(docs, rules, key, text)
    old = F.col(f"row.`{text}`")

    def cleaned(ends: Column) -> Column:
        """The text between the secrets; ``ends`` are the furthest ends up to each secret."""
        end = lambda i: F.coalesce(F.get(ends, i), F.lit(0))

        def block(i: Column) -> Column:
            """Finding a place in a text takes longer the later it is, so the stretch of some secrets is cut out first."""
            at = end(i - 1)
            stretch = F.substring(old, at + 1, end(F.least(i + _BLOCK, F.size("spans")) - 1) - at)
            pieces = lambda text: F.array_join(F.transform(F.slice("spans", i + 1, _BLOCK), lambda s, j: F.when(
                s["start"] >= end(i + j - 1), F.concat(F.substring(text, end(i + j - 1) - at + 1, s["start"] - end(i + j - 1)), F.lit(mark))
            ).otherwise("")), "")
            return F.transform(F.array(stretch), pieces)[0]

        blocks = F.transform(F.sequence(F.lit(0), F.size("spans") - 1, F.lit(_BLOCK)), block)
        return F.concat(F.array_join(blocks, ""), F.substring(old, F.element_at(ends, -1) + 1, F.length(old)))

    clean = F.transform(F.array(running(F.col("spans.end"), F.greatest)), cleaned)[0]
    new = found.select("row", F.when(F.size("spans") > 0, clean).otherwise(old).alias("new"))
    columns = {text: F.col("new"), "n_chars": F.length("new").cast("long")}
    return new.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
