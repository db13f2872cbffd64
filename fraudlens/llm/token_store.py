"""Compressed token ids on disk, written and read in parallel.

Documents are stored in segments, one table row each, in ascending order of their id. All blocks
of a segment share one frequency table. A block encodes its ids with many interleaved
coders of a range asymmetric numeral system: id ``i`` belongs to coder ``i % lanes``, and all coders
write to one stream of words. At each block's start a checkpoint holds the place in the stream and
the states of the coders, so blocks can be decoded independently; a checksum guards each.
Segments are rows of a Parquet table, which any store that Spark writes to can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fraudlens.llm.text_batches import id_text, ids_from, ordered_slice, runs
from fraudlens.llm.tokenizing import ENCODED_CHARS, encoder

#: Frequencies add up to this power of two.
SCALE = 18
#: A coder's state stays at or above this, and moves 32 bits at a time to and from the stream.
LOW = np.uint64(1 << 31)
#: Ids in a block, and coders in a full one.
BLOCK_IDS, LANES = 1 << 18, 1024
#: A segment is closed when it has at least so many ids; documents are never divided between segments.
SEGMENT_IDS = 1 << 21
SEGMENT = ("slice int, first long, doc_ids array<long>, lengths array<long>, symbols binary, words binary, "
           "checkpoints array<long>, states binary, checksums array<long>")
_32, _SCALE, _MASK = np.uint64(32), np.uint64(SCALE), np.uint64((1 << SCALE) - 1)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, at least 1 each and 2 ** SCALE together."""
    symbols, n = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << SCALE:
        raise ValueError(f"{len(symbols)} distinct ids are more than {1 << SCALE}")
    share = np.maximum(n * (1 << SCALE) // max(n.sum(), 1), 1)
    excess = int(share.sum()) - (1 << SCALE)
    for i in np.argsort(-share, kind="stable"):  # the most frequent ids bear the rounding
        if excess == 0 or not len(share):
            break
        change = min(excess, int(share[i]) - 1)
        share[i] -= change
        excess -= change
    return symbols, share


def encode_block(rank: np.ndarray, share: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stream words and final states for the ranks of ids in the frequency table."""
    lanes = min(LANES, max(1, len(rank) // 64))
    states = np.full(lanes, LOW, np.uint64)
    out = []
    for at in range((len(rank) - 1) // lanes * lanes, -1, -lanes):
        now = rank[at:at + lanes]
        x, f = states[:len(now)], share[now]
        full = x >= f << np.uint64(63 - SCALE)
        out.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _32, x)
        high = x // f
        states[:len(now)] = (high << _SCALE) + (x - high * f) + start[now]
    return np.concatenate(out[::-1]), states


def decode_block(n: int, words: np.ndarray, states: np.ndarray, share: np.ndarray, start: np.ndarray,
                 rank_at: np.ndarray) -> np.ndarray:
    """The ranks that :func:`encode_block` was given; ``words`` may go on beyond the block."""
    states, lanes, place = states.copy(), len(states), 0
    out = np.empty(n, np.int64)
    for at in range(0, n, lanes):
        x = states[:min(lanes, n - at)]
        slot = x & _MASK
        now = rank_at[slot.astype(np.int64)]
        out[at:at + lanes] = now
        x = share[now] * (x >> _SCALE) + slot - start[now]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << _32 | words[place:place + len(low)]
        place += len(low)
        states[:len(x)] = x
    return out


def encode_segment(ids: np.ndarray) -> tuple[bytes, bytes, list[int], bytes, list[int]]:
    """Frequency table, stream, checkpoints, states and checksums of an array of ids."""
    symbols, share = frequency_table(ids)
    start = (np.cumsum(share) - share).astype(np.uint64)
    words, states, checkpoints, checksums, place = [], [], [], [], 0
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS]
        stream, final = encode_block(np.searchsorted(symbols, block), share.astype(np.uint64), start)
        words.append(stream)
        states.append(final)
        checkpoints.append(place)
        checksums.append(zlib.crc32(block.astype("<u4").tobytes()))
        place += len(stream)
    table = zlib.compress(np.stack([np.diff(symbols, prepend=0), share]).astype("<u4").tobytes(), 1)
    join = lambda parts, kind: np.concatenate(parts).astype(kind).tobytes() if parts else b""
    return table, join(words, "<u4"), checkpoints, join(states, "<u8"), checksums


def decode_segment(n: int, table: bytes, words: bytes, checkpoints, states: bytes, checksums) -> np.ndarray:
    """The ``n`` ids of a segment; raises ValueError where a block's checksum is wrong."""
    gaps, share = np.frombuffer(zlib.decompress(table), "<u4").reshape(2, -1).astype(np.int64)
    symbols, rank_at = np.cumsum(gaps), np.repeat(np.arange(len(share)), share)
    start = (np.cumsum(share) - share).astype(np.uint64)
    stream, final = np.frombuffer(words, "<u4"), np.frombuffer(states, "<u8")
    out, used = [np.empty(0, np.uint32)], 0
    for block, (place, checksum) in enumerate(zip(checkpoints, checksums)):
        size = min(BLOCK_IDS, n - block * BLOCK_IDS)
        lanes = min(LANES, max(1, size // 64))
        ranks = decode_block(size, stream[place:], final[used:used + lanes], share.astype(np.uint64), start, rank_at)
        used += lanes
        ids = symbols[ranks].astype("<u4")
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError(f"block {block} of a segment is damaged")
        out.append(ids)
    return np.concatenate(out)


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, blanks: bool, key: str = "doc_id",
                 text: str = "text", slices: int | None = None) -> None:
    """Encode whole texts and write their ids to the new folder ``path``, in ascending order of ``key``.

    ``definition`` is the JSON text of a tokenizer. ``end_id`` follows the ids of each text; NULL is read as empty.
    Documents without a key come first, in any order. Only ids are shuffled, into ordered slices; each slice is then written as a run of segments.
    """
    slices = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = encoder(definition, blanks)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            # Two bytes for each id halve the shuffle; larger ids take four, marked by an odd length.
            yield pd.Series([_packed(ids + end) for run in runs(batch, ENCODED_CHARS) for ids in words.encode(run)], dtype=object)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, where, first = [], 0, None, 0

        def close() -> pd.DataFrame:
            lengths = [len(ids) for _, ids in held]
            return pd.DataFrame([(where, first, [d for d, _ in held], lengths,
                                  *encode_segment(np.concatenate([ids for _, ids in held])))], columns=names)

        for batch in batches:
            for slice_, doc, packed in zip(batch["slice"], ids_from(batch["doc_id"]), batch["ids"]):
                # Documents without an id have segments of their own, as a NULL would make the ids beside it inexact.
                if held and (slice_ != where or size >= SEGMENT_IDS or (doc is None) != (held[-1][0] is None)):
                    yield close()
                    first += size
                    held, size = [], 0
                if slice_ != where:
                    where, first = slice_, 0
                held.append((doc, _unpacked(packed)))
                size += len(held[-1][1])
        if held:
            yield close()

    names = [c.split()[0] for c in SEGMENT.split(", ")]
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.select(ordered_slice(rows, "doc_id", slices).alias("slice"), "doc_id", ids_of("text").alias("ids"))
    dealt = rows.repartitionById(slices, "slice").sortWithinPartitions("slice", "doc_id")
    dealt.select("slice", id_text("doc_id"), "ids").mapInPandas(segments, SEGMENT).write.parquet(path)


def _packed(ids: bytes) -> bytes:
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else ids + b"\0"


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed[:-1], "<u4") if len(packed) % 2 else np.frombuffer(packed, "<u2").astype(np.uint32)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` for each document that :func:`write_tokens` wrote.

    ``start`` is the number of ids of all documents before it, ``ids`` are little-endian unsigned 32-bit numbers.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    # One number for each slice, of which there are as many as partitions were written.
    sizes = segments.select("slice", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before, total = {}, 0
    for slice_, n in sorted(sizes.groupBy("slice").agg(F.sum("n")).collect()):
        before[slice_], total = total, total + n

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.cumsum(row.lengths)
                ids = decode_segment(int(ends[-1]), row.symbols, row.words, row.checkpoints, row.states, row.checksums)
                starts = ends - row.lengths
                docs = row.doc_ids if row.doc_ids.dtype == np.int64 else [None] * len(row.doc_ids)
                yield pd.DataFrame({"doc_id": docs, "start": before[row.slice] + row.first + starts,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    return segments.mapInPandas(decode, "doc_id long, start long, ids binary")
