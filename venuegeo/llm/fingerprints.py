"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector; a document's fingerprint is the sum
of its paragraphs' vectors, lane by lane, modulo a power of two.  The order of
paragraphs does not matter, and a paragraph is inserted or deleted by adding or
subtracting its vector, without reading the rest of the text.

Lane 0 counts paragraphs, and the other wide lanes add 32 bits of a hash
each; together they settle equality.  Each of the ``NARROW`` lanes adds one bit of a
hash as +1 or -1, so that the squared difference of two documents in such a lane is,
on average, the number of paragraphs in which they differ.  All of it runs as
column expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDE, WIDE_BITS = 5, 32
NARROW, NARROW_BITS = 64, 16


def _wrapped(lanes: Column) -> Column:
    return F.transform(lanes, lambda x, i: F.when(i < WIDE, x.bitwiseAND(2**WIDE_BITS - 1))
                       .otherwise(x.bitwiseAND(2**NARROW_BITS - 1)))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``: the fingerprint lanes of ``text``, an array of longs.

    Paragraphs are what line breaks separate, so a text without one is a single
    paragraph, the empty text too.  A null text counts as empty, and rows with
    equal texts get equal lanes."""
    # Three hashes of each paragraph: the wide lanes read 32 bits each of the first two,
    # the narrow lanes one bit each of the third.
    low = f"{2**WIDE_BITS - 1}L"
    longest = max(map(len, df.columns))
    hashes = ["_" * longest + f"h{seed}" for seed in range(3)]  # no other column has so long a name
    for seed, name in enumerate(hashes):
        df = df.withColumn(name, F.expr(f"transform(split(coalesce({text}, ''), '\\n'), p -> xxhash64(p, {seed}))"))
    lanes = [F.size(hashes[0]).cast("long")] + [
        F.expr(f"aggregate({name}, 0L, (s, h) -> (s + (shiftrightunsigned(h, {shift}) & {low})) & {low})")
        for name in hashes[:2] for shift in (0, 32)]
    ones = F.expr(f"transform(sequence(0, {NARROW - 1}), i ->"
                  f" 2 * aggregate({hashes[2]}, 0L, (s, h) -> s + getbit(h, i)) - size({hashes[2]}))")
    return df.withColumn(out, _wrapped(F.concat(F.array(*lanes), ones))).drop(*hashes)


def add_fingerprints(a: Column, b: Column) -> Column:
    """Lanes of the paragraphs of ``a`` and ``b`` taken together."""
    return _wrapped(F.zip_with(a, b, lambda x, y: x + y))


def subtract_fingerprints(a: Column, b: Column) -> Column:
    """Lanes of ``a`` after the paragraphs of ``b`` are deleted from it."""
    return _wrapped(F.zip_with(a, b, lambda x, y: x - y))


def fingerprint_text(lanes: Column) -> Column:
    """Lanes as one string of hex digits of fixed length."""
    digits = F.transform(lanes, lambda x, i: F.lower(F.lpad(
        F.hex(x), F.when(i < WIDE, WIDE_BITS // 4).otherwise(NARROW_BITS // 4), F.lit("0"))))
    return F.array_join(digits, "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two documents have in common, of all that
    either has: 1 for equal fingerprints, about 0 for unrelated ones."""
    half = 2 ** (NARROW_BITS - 1)
    gaps = F.zip_with(F.slice(a, WIDE + 1, NARROW), F.slice(b, WIDE + 1, NARROW),
                      lambda x, y: (x - y + half).bitwiseAND(2 * half - 1) - half)
    apart = F.aggregate(gaps, F.lit(0.0), lambda s, d: s + d * d) / NARROW
    both = F.get(a, F.lit(0)) + F.get(b, F.lit(0))
    shared = F.greatest(F.lit(0.0), (both - apart) / 2)
    return F.when(a == b, 1.0).otherwise(F.least(F.lit(1.0), shared / (both - shared)))
