"""Byte-level BPE without merge loops: longest matches, corrected by backtracking.

A vocabulary's merges decide which two tokens may stand side by side.  An encoding
is right if and only if each adjacent pair is compatible, so a text piece is encoded by
taking the longest token at each place and falling back to a shorter one where the
pair is not compatible.  Bytes are mapped to Latin-1 characters, so that one
Aho-Corasick pass over a piece finds all tokens in it.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Splits a text before encoding; no token crosses a split.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class BytePairEncoder:
    """Encodes and decodes by a table of ranks: one base64 token and its id a line."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, cache_size: int = 1 << 19):
        pairs = (line.split() for line in ranks.splitlines() if line)
        by_id = sorted((int(i), base64.b64decode(t).decode("latin-1")) for t, i in pairs)
        self.ids = {t: i for i, t in by_id}
        self.tokens = dict(by_id)
        self.find = regex.compile(pattern).findall
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.shorter: dict[int, int | None] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.cache_size = cache_size
        self.matches = ahocorasick.Automaton()
        for i, token in by_id:
            self.matches.add_word(token, (i, len(token)))
            self.shorter[i] = next((self.ids[token[:k]] for k in range(len(token) - 1, 0, -1)
                                    if token[:k] in self.ids), None)
            self._learn_merge(i, token)
        self.matches.make_automaton()
        self.compatible.clear()

    def _learn_merge(self, i: int, token: str) -> None:
        """Find the two tokens whose merge gives ``token``.  Ids come in the order of
        merges, so the pairs known so far are those merged earlier."""
        for k in range(1, len(token)):
            left, right = self.ids.get(token[:k], i), self.ids.get(token[k:], i)
            if left < i and right < i and self._may_adjoin(left, right):
                self.merged[left, right] = i
                self.parts[i] = left, right
                return

    def _may_adjoin(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Undo their merges from the latest on.  A pair that touches the border at some
        time would have been merged if its own merge came before the next one undone."""
        until = len(self.tokens)
        while True:
            if self.merged.get((left, right), until) < until:
                return False
            undo_left = left in self.parts and (left > right or right not in self.parts)
            if undo_left:
                until, left = left, self.parts[left][1]
            elif right in self.parts:
                until, right = right + 1, self.parts[right][0]
            else:
                return True

    def _adjoin(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= self.cache_size:
                self.compatible.clear()
            known = self.compatible[left, right] = self._may_adjoin(left, right)
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of text that no split divides."""
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if text in self.ids:
            return [self.ids[text]]
        longest = [0] * len(text)
        for end, (token, size) in self.matches.iter(text):
            longest[end - size + 1] = token
        found: list[int] = []
        dead = set()
        at, token = 0, longest[0]
        while at < len(text):
            end = at + len(self.tokens[token])
            if end not in dead and (not found or self._adjoin(found[-1], token)):
                found.append(token)
                at = end
                token = longest[at] if at < len(text) else 0
                continue
            token = self.shorter[token]
            while token is None:  # nothing fits here: give up this place and shorten the token before it
                dead.add(at)
                token = found.pop()
                at -= len(self.tokens[token])
                token = self.shorter[token]
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        known = self.pieces
        pieces = self.find(text)
        try:
            return b"".join([known[p] for p in pieces])
        except KeyError:
            if len(known) >= self.cache_size:
                known.clear()
            for p in pieces:
                if p not in known:
                    known[p] = np.array(self.encode_piece(p), "<u4").tobytes()
            return b"".join([known[p] for p in pieces])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a sequence of packed ids stands for."""
        numbers = array("I", ids)
        return "".join(map(self.tokens.__getitem__, numbers)).encode("latin-1")


_ENCODERS: dict[int, BytePairEncoder] = {}


def _encoder(ranks) -> BytePairEncoder:
    """One encoder for each vocabulary in a Python worker."""
    data = ranks.value
    if hash(data) not in _ENCODERS:
        _ENCODERS[hash(data)] = BytePairEncoder(data)
    return _ENCODERS[hash(data)]


def _apply(batches: Iterator[pa.RecordBatch], ranks, decode: bool) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(ranks)
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            rows = batch.slice(start, 512)
            if decode:
                made = [None if x is None else encoder.decode(x) for x in rows.column("ids").to_pylist()]
            else:
                made = [encoder.encode(x or "") for x in rows.column("text").to_pylist()]
            names = [*rows.schema.names, "decoded"] if decode else ["key", "ids"]
            kept = rows.columns if decode else [rows.column("key")]
            yield pa.record_batch([*kept, pa.array(made, pa.binary())], names)


def encode_texts(documents: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``: the token ids of each whole text, packed as little-endian
    unsigned 32-bit integers.  Null and empty texts have no ids; repeated rows stay."""
    with open(ranks_path, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())
    rows = documents.selectExpr(f"`{key}` as key", f"`{text}` as text")
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids binary"
    return rows.mapInArrow(partial(_apply, ranks=ranks, decode=False), schema).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``ids`` stand for (null for null)."""
    with open(ranks_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())
    schema = ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes) + ", decoded binary"
    return encoded.mapInArrow(partial(_apply, ranks=ranks, decode=True), schema)
