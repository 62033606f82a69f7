"""Removal of long passages that occur more than once in the corpus, by bytes.

A sorted array of all suffixes would show each repeated passage as a common start of two
neighbours.  To sort only suffixes that can have a twin, texts are first cut into runs of
starting positions: every window of ``length`` bytes contains one least ``anchor``-byte string
by hash, equal windows contain the same one, and neighbouring windows mostly share it.  A
run whose whole content occurs twice, by two 64-bit hashes, needs no sorting.  Runs that only share the anchor are
gathered by it, and their suffixes are sorted.  Where too many runs share an anchor for one task to
sort, each of their strings is counted by its digest.

The sort compares two suffixes by prefix polynomial hashes: a binary search finds how far
they agree, and the next byte decides.  Neighbours that agree over the whole length
are compared byte by byte before they are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegeo.llm.storage import join_ids, join_lists, numbered, settled, stored
from venuegeo.llm.text_arrays import PrefixHashes, mix, slices, text_buffers


@dataclass(frozen=True)
class PassageOptions:
    """Strings of ``length`` bytes are judged.  An ``anchor`` shared by more than ``crowd`` different runs
    is split by position, ``part`` starting positions at a time, so that many tasks share it.  If more than
    ``sortable`` runs share it, their strings are counted by digest, so that no task holds them all."""

    length: int = 400
    anchor: int = 128
    crowd: int = 256
    part: int = 32
    sortable: int = 1 << 14


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n], up[width - 1:width - 1 + n])


def _runs(batches: Iterator[pa.RecordBatch], o: PassageOptions) -> Iterator[pa.RecordBatch]:
    """Runs of starting positions whose windows share their anchor."""
    # Small slices, as about ten numbers are held for each byte.
    for batch in slices(batches, "text", 1 << 18):
        data, offsets = text_buffers(batch.column("text"))
        if len(data) < o.length:
            continue
        hashes = PrefixHashes(data)
        grams = hashes.of(np.arange(len(data) - o.anchor + 1), o.anchor)
        bits = np.uint64(max(1, len(data).bit_length()))
        keys = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_least_in_windows(keys, o.length - o.anchor + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[:len(anchors)]
        starts = np.flatnonzero(np.arange(len(anchors)) + o.length <= offsets[1:][text])
        anchors, text = anchors[starts], text[starts]
        fresh = np.ones(len(starts), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(fresh)
        count = np.diff(np.append(first, len(starts)))
        start, anchor, text = starts[first], anchors[first], text[first]
        content = hashes.of(start, count + o.length - 1)
        content = mix(content ^ mix(((anchor - start) * 4096 + count).astype(np.uint64)))
        yield pa.record_batch([
            batch.column("id").take(pa.array(text)), pa.array(start - offsets[text]), pa.array(count.astype(np.int32)),
            pa.array((anchor - start).astype(np.int32)), pa.array(grams[anchor].view(np.int64)),
            pa.array(content.view(np.int64))], ["id", "start", "count", "lead", "anchor", "content"])


def _contexts(batches: Iterator[pa.RecordBatch], o: PassageOptions) -> Iterator[pa.RecordBatch]:
    """The bytes around each listed run; those of a crowded anchor in parts."""
    names = ["id", "anchor", "part", "start", "lead", "single", "bytes"]
    for batch in batches:
        for row in range(batch.num_rows):
            text = (batch.column("text")[row].as_py() or "").encode("utf-8", "surrogatepass")
            rows = []
            for run in batch.column("runs")[row].as_py():
                at, end, lead = run["start"], run["start"] + run["count"], run["lead"]
                while at < end:
                    # Equal windows lie equally far before their anchor, so parts are cut by that distance.
                    part = lead // o.part if run["crowded"] else -1
                    taken = min(end - at, lead - part * o.part + 1) if run["crowded"] else end - at
                    rows.append((run["anchor"], part, at, lead, run["single"], text[at:at + taken + o.length - 1]))
                    at, lead = at + taken, lead - taken
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
            ids = batch.column("id").take(pa.array([row] * len(rows), pa.int32()))
            yield pa.record_batch([ids, *[pa.array(c, t) for c, t in zip(columns, types)]], names)


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.data, self.depth = np.append(data, np.zeros(depth + 1, np.uint8)), depth
        self.hashes = PrefixHashes(self.data)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``depth``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.depth)
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.of(a, middle) == self.hashes.of(b, middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def precedes(self, a: np.ndarray, b: np.ndarray, or_equal: bool) -> np.ndarray:
        """Whether the suffix at ``a`` comes before that at ``b``."""
        n = self.agreement(a, b)
        return np.where(n == self.depth, or_equal, self.data[a + n] < self.data[b + n])

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of ``starts`` within each ``group`` (groups lie together): a mergesort that merges all
        pairs of sorted runs of one width at once, by binary search of each suffix in the other run."""
        order = np.arange(len(starts))
        heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        sizes = np.diff(np.append(heads, len(group)))
        head, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
        width = 1
        while (busy := np.flatnonzero(size > width)).size:
            place = busy - head[busy]
            left = place // width % 2 == 0
            pair = head[busy] + place // (2 * width) * (2 * width)
            end = head[busy] + size[busy]
            low = np.where(left, np.minimum(pair + width, end), pair)
            high = np.where(left, np.minimum(pair + 2 * width, end), pair + width)
            base, own = low.copy(), starts[order[busy]]
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                other = starts[order[middle]]
                # Equal suffixes keep their order: those of the left run come first.
                first = np.where(left[open_], self.precedes(other, own[open_], False), self.precedes(other, own[open_], True))
                low[open_] = np.where(first, middle + 1, low[open_])
                high[open_] = np.where(first, high[open_], middle)
            target = busy + (low - base) - np.where(left, 0, np.minimum(width, busy - pair))
            moved = order.copy()
            moved[target] = order[busy]
            order = moved
            width *= 2
        return order

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether ``depth`` bytes are the same at both, by the bytes themselves."""
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.depth)
        return np.concatenate([(windows[a[i:i + 8192]] == windows[b[i:i + 8192]]).all(1)
                               for i in range(0, len(a), 8192)] or [np.zeros(0, bool)])


def _twins(batches: Iterator[pa.RecordBatch], o: PassageOptions) -> Iterator[pa.RecordBatch]:
    """Ranges of starting positions whose string occurs in another run.  The rows come sorted by
    anchor and part; whole groups are sorted together, some megabytes at a time."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        data, offsets = text_buffers(rows["bytes"].combine_chunks())
        count = np.diff(offsets) - o.length + 1
        row = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        # Equal strings lie equally far before their anchor.
        distance = rows["lead"].to_numpy()[row] - step
        key = mix(rows["anchor"].to_numpy().view(np.uint64))[row] + distance.astype(np.uint64)
        together = np.argsort(key, kind="stable")
        near = key[together]
        many = np.zeros(len(key), bool)
        many[1:] = near[1:] == near[:-1]
        many[:-1] |= many[1:]
        together = together[many]
        starts, group = (offsets[:-1][row] + step)[together], key[together]
        sorter = SuffixSorter(data, o.length)
        order = sorter.sort(starts, group) if len(starts) else np.zeros(0, np.int64)
        a, b = order[:-1], order[1:]
        alike = np.flatnonzero(group[a] == group[b])
        alike = alike[sorter.agreement(starts[a[alike]], starts[b[alike]]) == o.length]
        alike = alike[sorter.equal(starts[a[alike]], starts[b[alike]])]
        hit = np.zeros(len(row), bool)
        hit[together[a[alike]]] = hit[together[b[alike]]] = True
        hit &= rows["single"].to_numpy()[row]
        at = np.flatnonzero(hit)
        fresh = np.ones(len(at), bool)
        fresh[1:] = (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]])
        first = at[fresh]
        last = at[np.append(np.flatnonzero(fresh)[1:] - 1, len(at) - 1)] if len(at) else at
        begin = rows["start"].to_numpy()[row[first]] + step[first]
        return pa.record_batch([rows["id"].take(pa.array(row[first])).combine_chunks(), pa.array(begin),
                                pa.array(begin + (last - first) + o.length)], ["id", "start", "end"])

    held = None
    for batch in batches:
        held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        if held["bytes"].nbytes > 1 << 21:
            anchor, part = held["anchor"].to_numpy(), held["part"].to_numpy()
            cut = int(np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))[-1:].sum()) + 1
            if (anchor[0], part[0]) != (anchor[-1], part[-1]):
                yield found(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None and held.num_rows:
        yield found(held)


def _counted_twins(contexts: DataFrame, length: int) -> DataFrame:
    """Like :func:`_twins`, by the first 128 bits of each string's SHA-256."""
    contexts = stored(contexts, "crowded-contexts")
    digests = F.expr(f"transform(sequence(0, length(bytes) - {length}), i ->"
                     f" unhex(left(sha2(substring(bytes, i + 1, {length}), 256), 32)))")
    strings = contexts.select("id", "start", "single", F.posexplode(digests).alias("step", "digest"))
    again = stored(strings.groupBy("digest").agg(F.count("*").alias("c")).where("c > 1").select("digest"), "repeated-strings")
    # All strings of a run contain its anchor, so they overlap, and the first and last cover what the others do.
    return join_ids(strings.where("single"), again, "digest", "left_semi").groupBy("id", "start").agg(
        F.min("step").alias("low"), F.max("step").alias("high")).select(
            "id", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        others = [c for c in batch.schema.names if c not in ("text", "spans")]
        sizes, removed, merged, kept = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            parts, done, n, gone = [], 0, 0, 0
            for a, b in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                b = min(b, len(data))
                if a > done or n == 0:
                    parts.append(data[done:a])
                    n, done = n + 1, a
                if b > done:
                    gone += b - done
                    done = b
            parts.append(data[done:])
            sizes.append(len(data))
            removed.append(gone)
            merged.append(n)
            kept.append(b"".join(parts))
        yield pa.record_batch([*[batch.column(c) for c in others], *[pa.array(x, pa.int64()) for x in (sizes, removed, merged)],
                               pa.array(kept, pa.binary())], [*others, "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   options: PassageOptions = PassageOptions()) -> DataFrame:
    """``id`` and ``spans``: an array of (start, end) in bytes of what occurs elsewhere too.

    Keys must be unique.  Spans may overlap.  Documents without any are left out, and so are rows without a key."""
    o = options
    rows = documents.selectExpr(f"`{key}` as id", f"`{text}` as text").where("id is not null")
    id_type = rows.schema["id"].dataType.simpleString()
    runs = stored(rows.mapInArrow(partial(_runs, o=o), f"id {id_type}, start long, count int, lead int, anchor long,"
                                  " content long"), "runs")
    shared = runs.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor")
    runs = stored(runs.join(shared, "anchor", "left_semi"), "shared-runs")

    classes = stored(runs.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "count", "lead")).alias("first")), "run-classes")
    whole = runs.join(classes.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "id", "start", (F.col("start") + F.col("count") + (o.length - 1)).alias("end"))

    rivals = stored(classes.groupBy("anchor").agg(F.count("*").alias("classes")).where("classes > 1"), "shared-anchors")

    def contexts(rivals: DataFrame) -> DataFrame:
        tested = classes.join(rivals, "anchor").select("first.*", "anchor", (F.col("copies") == 1).alias("single"),
                                                       (F.col("classes") > o.crowd).alias("crowded"))
        tested = stored(tested.groupBy("id").agg(F.collect_list(F.struct(
            "start", "count", "lead", "anchor", "single", "crowded")).alias("runs")), "tested-runs")
        return join_lists(rows, tested, "id", "inner").mapInArrow(
            partial(_contexts, o=o), f"id {id_type}, anchor long, part int, start long, lead int, single boolean, bytes binary")

    twins = contexts(rivals.where(F.col("classes") <= o.sortable)).repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part").mapInArrow(partial(_twins, o=o), f"id {id_type}, start long, end long")
    unsortable = rivals.where(F.col("classes") > o.sortable)
    if not unsortable.isEmpty():
        twins = twins.unionByName(_counted_twins(contexts(unsortable), o.length))
    return whole.unionByName(twins).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def drop_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text",
                           options: PassageOptions = PassageOptions(), carry: list[str] | None = None) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left of each text.
    Columns to ``carry`` along come as one more, the struct ``carried``.

    Each byte goes that is covered by a string of ``length`` bytes which also starts anywhere else, in
    the same text or another; all copies go.  Strings are judged on the input and never reach over the end of a
    text.  Null texts count as empty; shorter texts, and rows without a key, lose nothing; rows with
    equal keys each count as a copy of the other."""
    carried = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried")] if carry else []
    # Keys may repeat with other texts, so spans belong to rows.
    rows = numbered(documents.select(F.col(key).alias("id"), F.col(text).alias("text"), *carried), "numbered-texts")
    spans = settled("spans", lambda: repeated_spans(rows.where("id is not null").select("_row", "text"), "_row", "text", options))
    spans = spans.withColumnRenamed("id", "_row")
    joined = join_lists(rows, spans, "_row", "left")
    schema = ", ".join(f"{c} {t}" for c, t in rows.drop("text").dtypes)
    return joined.mapInArrow(_cut, schema + ", n_bytes long, n_removed long, n_spans long, kept binary"
                             ).drop("_row").withColumnRenamed("id", key)
