"""Text predicates, number parsing and weighted edit costs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

INT_LITERAL = r"^\s*([+-]?[0-9]+)\s*$"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def keyword_match(col, include, exclude, keep_null: bool = True) -> Column:
    """Lower-cased text holds an include term and no exclude term, both as
    plain substrings; NULL text passes when ``keep_null``."""
    low = F.lower(_c(col))
    has_inc = F.lit(False)
    for term in include:
        has_inc = has_inc | F.contains(low, F.lit(term))
    has_exc = F.lit(False)
    for term in exclude:
        has_exc = has_exc | F.contains(low, F.lit(term))
    passes = has_inc & ~has_exc
    if keep_null:
        return low.isNull() | passes
    return F.coalesce(passes, F.lit(False))


def clean_int(col, sentinels=()) -> Column:
    """Integer value of a text, or NULL for sentinels and non-integers.

    An integer literal is an optional sign and digits with surrounding white
    space; values outside 32 bits become NULL."""
    c = _c(col)
    digits = F.regexp_extract(c, INT_LITERAL, 1)
    value = F.when(digits != "", digits).try_cast("int")
    if sentinels:
        value = F.when(c.isin(*sentinels), F.lit(None).cast("int")).otherwise(value)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(value)


def parse_decimal(col, allow_exponent: bool = True) -> Column:
    """Double value of a trimmed decimal text, NULL when it is not one."""
    t = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    pattern = DECIMAL_NUMBER if allow_exponent else PLAIN_DECIMAL
    return F.when(t.rlike(pattern), t).try_cast("double")


def first_field(col, sep: str = ",") -> Column:
    """Text before the first separator, untrimmed; NULL stays NULL."""
    return F.split_part(_c(col), F.lit(sep), F.lit(1))


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings, by the
    bit-parallel recurrence (one machine word step per character of ``b``)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def lcs_lengths(a: list, b: list) -> np.ndarray:
    """LCS lengths of many string pairs at once.

    Pairs whose first string has at most 64 characters run the
    bit-parallel recurrence on ``uint64`` words for the whole batch, one
    vector step per position of the second strings; longer ones fall back
    to :func:`lcs_length`."""
    n = len(a)
    out = np.zeros(n, dtype=np.int64)
    short = [i for i in range(n) if len(a[i]) <= 64]
    for i in range(n):
        if len(a[i]) > 64:
            out[i] = lcs_length(a[i], b[i])
    if not short:
        return out
    sa = [a[i] for i in short]
    sb = [b[i] for i in short]

    def packed(strings):
        """Code points of all strings in one array, with per-string offsets."""
        lens = np.array([len(x) for x in strings], dtype=np.int64)
        flat = np.frombuffer("".join(strings).encode("utf-32-le"), dtype=np.uint32)
        starts = np.concatenate([[0], np.cumsum(lens)[:-1]]) if len(lens) else lens
        return flat, lens, starts

    # Distinct first strings get one row of match masks each, indexed by a
    # compact alphabet; column K (past the alphabet) never matches.
    a_idx, uniq = pd.factorize(pd.Series(sa, dtype=object), sort=False)
    ua = list(uniq)
    fa, lens_a, starts_a = packed(ua)
    alphabet = np.unique(fa)
    k = len(alphabet)
    masks = np.zeros((len(ua), k + 1), dtype=np.uint64)
    rows_a = np.repeat(np.arange(len(ua)), lens_a)
    pos_in_a = np.arange(len(fa)) - np.repeat(starts_a, lens_a)
    np.bitwise_or.at(masks, (rows_a, np.searchsorted(alphabet, fa)),
                     np.left_shift(np.uint64(1), pos_in_a.astype(np.uint64)))
    la = lens_a[a_idx]
    full = np.where(la >= 64, np.uint64(0xFFFFFFFFFFFFFFFF),
                    (np.uint64(1) << la.astype(np.uint64)) - np.uint64(1)).astype(np.uint64)
    fb, lens_b, starts_b = packed(sb)
    wb = int(lens_b.max()) if len(lens_b) else 0
    cb = np.full((len(sb), max(wb, 1)), k, dtype=np.int64)
    if len(fb) and k:
        pos = np.searchsorted(alphabet, fb)
        hit = (pos < k) & (alphabet[np.minimum(pos, k - 1)] == fb)
        rows_b = np.repeat(np.arange(len(sb)), lens_b)
        cols_b = np.arange(len(fb)) - np.repeat(starts_b, lens_b)
        cb[rows_b, cols_b] = np.where(hit, pos, k)
    v = full.copy()
    with np.errstate(over="ignore"):
        for j in range(wb):
            u = v & masks[a_idx, cb[:, j]]
            v = ((v + u) | (v - u)) & full
    out[short] = la - np.bitwise_count(v & full).astype(np.int64)
    return out


def _cost_series(a: pd.Series, b: pd.Series, source_side: bool) -> pd.Series:
    valid = a.notna() & b.notna()
    res = pd.Series([None] * len(a), dtype="Int32")
    if valid.any():
        av = a[valid].tolist()
        bv = b[valid].tolist()
        common = lcs_lengths(av, bv)
        lens = np.array([len(x) for x in (av if source_side else bv)])
        res[valid.to_numpy()] = (lens - common).astype("int32")
    return res


@pandas_udf(IntegerType())
def _cost_free_insert(a: pd.Series, b: pd.Series) -> pd.Series:
    return _cost_series(a, b, True)


@pandas_udf(IntegerType())
def _cost_free_delete(a: pd.Series, b: pd.Series) -> pd.Series:
    return _cost_series(a, b, False)


def edit_cost_free_insert(source, target) -> Column:
    """Edit cost from source to target with insert 0, delete 1, substitute 1,
    which equals ``len(source) - LCS``.  NULL in gives NULL out."""
    return _cost_free_insert(_c(source), _c(target))


def edit_cost_free_delete(source, target) -> Column:
    """Edit cost with insert 1, delete 0, substitute 1: ``len(target) - LCS``."""
    return _cost_free_delete(_c(source), _c(target))


def free_insert_cost_bound(source, target, max_cost: int) -> Column:
    """Lossless pre-check: a cost within ``max_cost`` needs the source to be
    at most ``max_cost`` characters longer than the target."""
    return F.length(_c(source)) - F.length(_c(target)) <= max_cost
