"""A prefix tree over conversations: which first turns do they share, and what would sharing save?

Conversations are sorted by their turns and dealt out in ranges.  Each range builds a ternary
search tree over turn numbers of its own, balanced by inserting the median conversation of every
interval first, and adds up members, leaves and savings from the newest node to the oldest.

Only nodes on the first and the last conversation of a range can also occur in another.  Those
are merged by key: their sums add up, less what several ranges have counted each for itself.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegeo.llm.storage import join_ids, stored

_NODES = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("size", pa.int64()), ("first_end", pa.int64()), ("ends", pa.string()),
    ("line", pa.string()), ("keys", pa.list_(pa.binary()))])
_NODE_COLUMNS = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
                 " n_leaves long, saved_tokens long, size long, first_end long, ends string, line string, keys array<binary>")


class TernaryTree:
    """A ternary search tree.  Node 0 is the root; a parent always has a lesser number than its children."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [0], [0]
        self.child, self.less, self.more = [0], [0], [0]

    def _node(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.child, 0), (self.less, 0), (self.more, 0)):
            column.append(value)
        return len(self.turn) - 1

    def add(self, path: list[int]) -> int:
        """The node at the end of ``path``; missing ones are made."""
        at = 0
        for turn in path:
            parent, side, above = at, self.child, at
            at = side[above]
            while at and self.turn[at] != turn:
                side, above = (self.less if turn < self.turn[at] else self.more), at
                at = side[above]
            if not at:
                at = self._node(turn, parent)
                side[above] = at
        return at


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each interval before its halves."""
    open_ = deque([(0, n)])
    while open_:
        low, high = open_.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            open_.extend([(low, middle), (middle + 1, high)])


def _turn_numbers(turns: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each different turn, in the order of its digests; for each number, its digest and size."""
    a, b, size = (turns.field(name).to_numpy() for name in ("a", "b", "size"))
    order = np.lexsort((b, a))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(fresh) - 1
    first = order[fresh]
    return numbers, np.stack([a[first], b[first]], 1).astype("<i8"), size[first]


def _tree_of(paths: pa.Table, name: str) -> pa.Table:
    """All nodes of the conversations of one range.  Those that other ranges may have too carry a key."""
    column = paths["path"].combine_chunks()
    offsets = column.offsets.to_numpy().astype(np.int64)
    numbers, digests, sizes = _turn_numbers(column.flatten())
    numbers, bounds, ids = numbers.tolist(), (offsets - offsets[0]).tolist(), paths["conv_id"].to_pylist()
    different: list[tuple[list[int], list[int]]] = []
    for row, conv_id in enumerate(ids):
        path = numbers[bounds[row]:bounds[row + 1]]
        if not different or different[-1][0] != path:
            different.append((path, []))
        different[-1][1].append(conv_id)

    tree = TernaryTree()
    ends = {tree.add(different[i][0]): different[i][1] for i in medians(len(different))}
    n = len(tree.turn)
    members, least, children, leaves, saved = ([0] * n for _ in range(5))
    size = [0, *sizes[tree.turn[1:]].tolist()] if n > 1 else [0]
    for node, found in ends.items():
        members[node], least[node] = len(found), found[0]
    for node in range(n - 1, -1, -1):
        if not children[node]:
            leaves[node] = 1
        saved[node] += (members[node] - 1) * size[node]
        if node:
            parent = tree.parent[node]
            least[parent] = min(least[parent], least[node]) if members[parent] else least[node]
            members[parent] += members[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    keys, lines, in_line, root = {}, {}, {}, hashlib.blake2b(digest_size=16).digest()
    for path in (different[0][0], different[-1][0]):
        line, key, node = f"{name}-{len(lines)}", root, 0
        lines[line] = [root]
        for depth in range(len(path) + 1):
            if depth:
                node = _step(tree, node, path[depth - 1])
                key = hashlib.blake2b(key + digests[path[depth - 1]].tobytes(), digest_size=16).digest()
                lines[line].append(key)
            keys[node] = key
            in_line.setdefault(node, line)

    joined = {node: ",".join(map(str, found)) for node, found in ends.items()}
    nothing = hashlib.sha256(b"").hexdigest()
    columns = [
        [keys.get(i) for i in range(n)], [None, *[keys.get(p) for p in tree.parent[1:]]], tree.depth, least,
        [None, *[None if p in keys else least[p] for p in tree.parent[1:]]], members, children, leaves, saved, size,
        [ends[i][0] if i in keys and i in ends else None for i in range(n)],
        [joined.get(i) if i in keys else hashlib.sha256(joined[i].encode()).hexdigest() if i in ends else nothing for i in range(n)],
        [in_line.get(i) for i in range(n)], [None] * n]
    nodes = pa.table([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)
    found = {f.name: [None] * len(lines) for f in _NODES} | {"line": list(lines), "keys": list(lines.values())}
    return pa.concat_tables([nodes, pa.table(found, schema=_NODES)])


def _step(tree: TernaryTree, parent: int, turn: int) -> int:
    """The child of ``parent`` for ``turn``."""
    at = tree.child[parent]
    while tree.turn[at] != turn:
        at = (tree.less if turn < tree.turn[at] else tree.more)[at]
    return at


def _trees(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of ranges of about ``turns`` turns each."""
    held, weight, number = [], 0, 0
    task = TaskContext.get().partitionId()
    for batch in batches:
        held.append(batch)
        weight += batch.num_rows + len(batch.column("path").flatten())
        if weight >= turns:
            yield from _tree_of(pa.Table.from_batches(held), f"{task}-{number}").to_batches()
            held, weight, number = [], 0, number + 1
    if weight:
        yield from _tree_of(pa.Table.from_batches(held), f"{task}-{number}").to_batches()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ``ends`` of each key, which come in order, block by block."""
    key, digest = None, None
    for batch in batches:
        for row_key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if row_key == key:
                digest.update(b",")
            else:
                if digest:
                    yield pa.record_batch([[key], [digest.hexdigest()]], ["key", "ends_sha256"])
                key, digest = row_key, hashlib.sha256()
            digest.update(ends.encode())
    if digest:
        yield pa.record_batch([[key], [digest.hexdigest()]], ["key", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: two hashes and the length of every turn, in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    path = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size")))
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(path.alias("path"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = 1 << 18) -> DataFrame:
    """One row for each different sequence of first turns, from the empty one on.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored.  Turns go by number, null
    first; those with the same number by role, then by a hash of the text.  Null roles and texts count as empty.  Rows without a
    ``conv_id`` are left out.  The ids of ``conversations``, if given, are members too, even without turns.

    Returns ``conv_id`` (the least member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters of the subtree that need not be read again for each further member) and
    ``ends_sha256`` (of the ids of members that end here).  Without conversations there are no nodes.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    nodes = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        partial(_trees, turns=range_turns), _NODE_COLUMNS), "trie-nodes")
    edge = nodes.where("key is not null")
    merged = stored(edge.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.max("size").alias("size"), F.count("*").alias("copies"),
        F.count_if(F.col("n_children") == 0).alias("childless"), F.min("line").alias("line")), "edge-nodes")

    # A node that several ranges have counted each for itself is corrected in all nodes above it.
    more = F.col("copies") - 1
    leaf = F.when(F.col("childless") == F.col("copies"), 1).otherwise(0) - F.col("childless")
    lines = nodes.where("keys is not null").select("line", "keys")
    above = merged.where("copies > 1").join(lines, "line").select(
        "depth", more.alias("more"), leaf.alias("leaf"), (more * F.col("size")).alias("size"),
        F.posexplode(F.slice("keys", F.lit(1), F.col("depth").cast("int") + 1)).alias("place", "key"))
    fixes = above.groupBy("key").agg(F.sum("leaf").alias("more_leaves"), F.sum("size").alias("more_saved"),
                                     F.sum(F.when(F.col("place") == F.col("depth") - 1, F.col("more")).otherwise(0)).alias("known"))
    ends = edge.where("first_end is not null").select("key", "first_end", "ends").repartition("key").sortWithinPartitions(
        "key", "first_end").mapInArrow(_digests, "key binary, ends_sha256 string")
    merged = merged.join(fixes, "key", "left").join(ends, "key", "left").select(
        "parent_key", "depth", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        (F.col("n_children") - F.coalesce("known", F.lit(0))).alias("n_children"),
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), "key")
    merged = stored(merged, "merged-nodes")
    inner = nodes.where("key is null and keys is null").withColumnRenamed("ends", "ends_sha256")
    columns = [c for c in merged.columns if c != "key"]
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    found = join_ids(inner.select(columns).unionByName(merged.select(columns)), parents, "parent_key", "left")
    return found.select("conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs",
                        "n_children", "n_leaves", "saved_tokens", "ends_sha256")
