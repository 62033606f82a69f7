"""Packing of tokenised documents into training windows of one fixed length.

Karmarkar-Karp multiway differencing spreads the pieces of a group over its
windows: it starts with one partial partition for each piece and merges the two most
uneven ones again and again, the fullest window of one with the emptiest of the other.
The windows come out nearly equal.  While the fullest exceeds the capacity, the
group gets more windows.

Groups are filled from the documents of one task as they come, so no data is shuffled and
memory holds one group at a time.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from venuegeo.llm.byte_bpe import SPLIT_PATTERN


@dataclass(frozen=True)
class PackingOptions:
    """Windows take ``capacity`` tokens.  What is left of a document after its full
    windows is cut into pieces of up to ``piece`` tokens; smaller pieces make more even
    windows.  A group is packed once it has tokens for ``group`` windows.  ``end`` closes each document."""

    capacity: int = 1024
    piece: int = 256
    group: int = 64
    end: int = 0


def spread_evenly(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` in ``windows`` lists with nearly equal sums, fullest first."""
    order = count()
    partial_sums = [(-size, next(order), [size] + [0] * (windows - 1), [[i]] + [[] for _ in range(windows - 1)])
                    for i, size in enumerate(sizes)]
    heapq.heapify(partial_sums)
    while len(partial_sums) > 1:
        _, _, a, in_a = heapq.heappop(partial_sums)
        _, _, b, in_b = heapq.heappop(partial_sums)
        merged = sorted(((x + y, i) for i, (x, y) in enumerate(zip(a, reversed(b)))), reverse=True)
        sums = [s for s, _ in merged]
        members = [in_a[i] + in_b[windows - 1 - i] for _, i in merged]
        heapq.heappush(partial_sums, (sums[-1] - sums[0], next(order), sums, members))
    return partial_sums[0][3] if sizes else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """As few near-equal windows as differencing finds that hold at most ``capacity`` each."""
    windows = -(-sum(sizes) // capacity)
    while True:
        found = spread_evenly(sizes, windows)
        excess = sum(sizes[i] for i in found[0]) - capacity if found else 0
        if excess <= 0:
            return found
        windows += max(1, excess * windows // (2 * capacity))


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Tokens as bytes with their ids, from a tokenizer file whose byte-level BPE merges
    are in the order of ids.  The file writes bytes as printable characters."""
    with open(path, encoding="utf-8") as f:
        settings = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"] for x in settings.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in settings["model"]["vocab"].items()
            if token not in special}


def _pack(batches: Iterator[pa.RecordBatch], vocabulary, o: PackingOptions) -> Iterator[pa.RecordBatch]:
    encoder = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
    sequence = count(TaskContext.get().partitionId() << 32)
    rows: list[tuple] = []
    waiting: list[tuple] = []

    def place(pieces) -> None:
        number, offset = next(sequence), 0
        for key, start, ids, total in pieces:
            rows.append((key, start, len(ids), total, number, offset, ids.tobytes()))
            offset += len(ids)

    def pack_waiting() -> None:
        for window in fill_windows([len(p[2]) for p in waiting], o.capacity):
            if window:
                place([waiting[i] for i in window])
        waiting.clear()

    def packed() -> pa.RecordBatch:
        columns = [list(c) for c in zip(*rows)] or [[] for _ in range(7)]
        rows.clear()
        return pa.record_batch([pa.array(columns[0], key_type), *[pa.array(c, pa.int64()) for c in columns[1:6]],
                                pa.array(columns[6], pa.binary())],
                               ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    held, key_type = 0, pa.int64()
    for batch in batches:
        key_type = batch.column("key").type
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            ids = np.append(encoder.encode_to_numpy(text.as_py() or "", disallowed_special=()), o.end).astype("<u4")
            whole = len(ids) - len(ids) % o.capacity
            for start in range(0, whole, o.capacity):
                place([(key, start, ids[start:start + o.capacity], len(ids))])
            for start in range(whole, len(ids), o.piece):
                waiting.append((key, start, ids[start:start + o.piece], len(ids)))
            held += len(ids) - whole
            if held >= o.group * o.capacity:
                pack_waiting()
                held = 0
            if len(rows) >= 4096:
                yield packed()
    pack_waiting()
    if rows:
        yield packed()


def pack_documents(documents: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   options: PackingOptions = PackingOptions()) -> DataFrame:
    """One row for each piece of a document: ``key``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that window, and its ``ids`` as
    little-endian unsigned 32-bit integers.

    Every id lies in exactly one piece, and offsets leave no gap.  A null or empty text
    is the closing id alone; repeated rows are packed one by one; an empty table gives no rows.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    rows = documents.selectExpr(f"`{key}` as key", f"`{text}` as text")
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, start long, length long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")
    return rows.mapInArrow(partial(_pack, vocabulary=vocabulary, o=options), schema).withColumnRenamed("key", key)
