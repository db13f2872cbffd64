"""Message threads against a search of all earlier messages."""

from __future__ import annotations

import datetime
import os

import pytest

from fraudlens.operators.threads import message_threads


def by_search(rows):
    """The same for (message_id, sent_at, text) rows, one message after the other."""
    seen, out, members = [], {}, {}
    for sent_at, key, text in sorted((r[1], r[0], r[2]) for r in rows):
        lines = [x for x in (line.strip(" \t\r") for line in (text or "").split("\n")) if x]
        quote = []
        for line in lines:
            if line.startswith(">"):
                quote.append(line[1:].lstrip(" \t\r"))
            elif quote:
                break
        quote = "\n".join(x for x in quote if x)
        parent = next((k for k, t in reversed(seen) if f"\n{quote}\n" in t), None) if quote else None
        thread, depth = (out[parent][0], out[parent][2] + 1) if parent is not None else (key, 0)
        members[thread] = members.get(thread, 0) + 1
        out[key] = thread, parent, depth, members[thread]
        seen.append((key, "\n" + "\n".join(lines) + "\n"))
    return out


def check(df):
    found = message_threads(df)
    assert found.columns == ["message_id", "thread_id", "parent_id", "depth", "position"]
    rows = found.collect()
    want = by_search([tuple(r) for r in df.select("message_id", "sent_at", "text").collect()])
    assert len(rows) == len(want) and {r[0]: tuple(r)[1:] for r in rows} == want
    return want


def test_made_up_messages(spark):
    texts = [  # made up for the test
        "Hello\nthe money is gone\nBye", "Hello\nBye", "> the money is gone\nWhich account?", ">Hello\n>Bye\n\nok",
        "> > the money is gone\n> Which account?\nMine", "own\n> Hello \r\n>\n>  the money is gone\t\n> Bye", None, "", ">", "> never written",
        "> Hello\nand\n> the money is gone", "Hello\n> Hello", "> the money\nis cut", ">> Hello", "the money is gone\n> the money is gone",
        "> hello", "a\nb\na\nb\nc", "> a\n> b\n> c", "> b\n> a", "> Bye"]
    start = datetime.datetime(2026, 1, 1)
    rows = [(i, start + datetime.timedelta(seconds=i // 3), "x", t) for i, t in enumerate(texts)]
    rows += [(100 + i, start + datetime.timedelta(minutes=1 + i), "x", f"> note {i - 1}\nnote {i}") for i in range(40)]
    df = spark.createDataFrame(rows, "message_id long, sent_at timestamp_ntz, author string, text string")
    want = check(df)
    assert want[139][2] == 39 and want[17][1] == 16
    assert message_threads(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_tables(spark, sf_small, folder):
    want = check(spark.read.parquet(os.path.join(os.path.dirname(sf_small), folder, "messages.parquet")))
    assert any(depth > 1 for _, _, depth, _ in want.values())
