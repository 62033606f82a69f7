"""All close pairs of two lists of strings, by character counts and then by longest common subsequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from venuegeo.functions.text import lcs_length

# Pairs looked at together, so that their arrays stay in a processor's cache.
_PAIRS = 1 << 20
# Longer strings are compared one pair at a time.
_LONGEST_SOURCE, _LONGEST_TARGET = 64, 256


def _code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All code points, the string that each stands in, and the lengths."""
    lengths = np.array([len(s) for s in strings], np.int64)
    points = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.repeat(np.arange(len(strings)), lengths), lengths


def _signatures(row: np.ndarray, code: np.ndarray, n: int, width: int) -> np.ndarray:
    """128 bits for each string: one for the first, second, third ... occurrence of each character.

    Characters may share bits; then fewer differences show, never more."""
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    at = np.arange(len(row))
    bit = ((at - np.maximum.accumulate(np.where(first, at, 0))) * width + code) % 128
    found = np.zeros((n, 2), np.uint64)
    np.bitwise_or.at(found, (row, bit >> 6), np.left_shift(np.uint64(1), (bit & 63).astype(np.uint64)))
    return found


def close_pairs(sources: list[str], targets: list[str], max_cost: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions and cost of all pairs with ``len(source) - LCS(source, target) <= max_cost``, in parts.

    A source can only match where at most ``max_cost`` of its characters are missing in the target, repeats counted.
    That takes a few operations on whole arrays of bits and leaves few pairs for the subsequence."""
    if not sources or not targets:
        return
    points, s_row, s_len = _code_points(sources)
    t_points, t_row, t_len = _code_points(targets)
    alphabet, counts = np.unique(points, return_counts=True)
    rank = np.empty(len(alphabet), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(alphabet))
    width = len(alphabet)
    s_code = rank[np.searchsorted(alphabet, points)]
    spot = np.minimum(np.searchsorted(alphabet, t_points), max(width - 1, 0))
    known = alphabet[spot] == t_points if width else np.zeros(len(t_points), bool)
    t_code = np.full(len(t_points), width)
    t_code[known] = rank[spot[known]]
    s_bits = _signatures(s_row, s_code, len(sources), max(width, 1))
    t_lacks = ~_signatures(t_row[known], t_code[known], len(targets), max(width, 1))

    # Where each character stands in a source, and the targets' characters by position.
    s_at = np.arange(len(points)) - np.repeat(np.cumsum(s_len) - s_len, s_len)
    t_at = np.arange(len(t_points)) - np.repeat(np.cumsum(t_len) - t_len, t_len)
    masks = np.zeros((len(sources), width + 1), np.uint64)
    fits = s_at < _LONGEST_SOURCE
    np.bitwise_or.at(masks, (s_row[fits], s_code[fits]), np.left_shift(np.uint64(1), s_at[fits].astype(np.uint64)))
    masks = masks.ravel()
    fits = t_at < _LONGEST_TARGET
    by_position = np.full((min(int(t_len.max()), _LONGEST_TARGET), len(targets)), width, np.int32)
    by_position[t_at[fits], t_row[fits]] = t_code[fits]
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    whole = np.where(s_len >= 64, every, np.left_shift(np.uint64(1), np.minimum(s_len, 63).astype(np.uint64)) - np.uint64(1))

    step = max(1, _PAIRS // len(targets))
    for start in range(0, len(sources), step):
        bits = s_bits[start:start + step, None]
        missing = np.bitwise_count(bits[..., 0] & t_lacks[:, 0]) + np.bitwise_count(bits[..., 1] & t_lacks[:, 1])
        i, j = np.nonzero(missing <= max_cost)
        i += start
        left = np.full(len(i), every)
        base = i * (width + 1)
        for codes in by_position[:int(t_len[j].max()) if len(j) else 0]:
            met = left & masks[base + codes[j]]
            left = (left + met) | (left - met)
        cost = np.bitwise_count(left & whole[i]).astype(np.int64)
        for p in np.flatnonzero((s_len[i] > _LONGEST_SOURCE) | (t_len[j] > _LONGEST_TARGET)):
            cost[p] = s_len[i[p]] - lcs_length(sources[i[p]], targets[j[p]])
        close = cost <= max_cost
        yield i[close], j[close], cost[close]
