"""Personal data in texts: strict patterns, and spans that boosted trees add to them.

Strict patterns accept e-mail addresses, IP addresses, card and phone numbers that are written in full and
stand alone.  They miss others: a card number with more digits after it, a phone number without its
plus sign, an address with ``(at)``.  Wider patterns propose such spans, often several for one place.

No one has labelled them, so the strict patterns teach: a proposed span that is also a strict one is an example, one
that no writer of such a number would produce (a wrong check digit, letters on both sides) is a
counterexample.  Boosted trees learn from the format and the context of both and judge the rest.  All features have few
values, so counts by features, summed over all texts, are all that the trees need.  The trees
become column expressions; thresholds come from texts that they have not learned from.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from math import exp

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegeo.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]

# A match begins where a run of its characters does, or where the last match ended; without that, each
# character of a long run would be tried.  Possessive repeats keep long runs from filling the stack.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]++)++"
             r"| at [A-Za-z0-9-]++(?: dot [A-Za-z0-9-]++)++)",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
          r"|(?<![0-9A-Fa-f:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:.])",
    "card": r"(?<![0-9])(?:[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ .-]?)[0-9]{6}\2[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
}
#: Words that announce personal data, in the languages of the corpus.
CUES = r"(?i)(?:mail|phone|tel[eé]?f|t[eé]l\b|call|fax|mobile|card|visa|account|server|host|address|adresse|karte|carte|tarjeta)[^0-9]{0,16}$"
FEATURES = ["sort", "sound", "glued", "digits", "marks", "cue"]


@dataclass(frozen=True)
class PersonalDataOptions:
    """``trees`` of up to four leaves are fitted at the ``rate``.  A span is added where at least ``precision`` of the
    held-out examples with its score or a better one are right."""

    trees: int = 20
    rate: float = 0.3
    precision: float = 0.95


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _passes(kind: Column, hit: Column) -> Column:
    """The checks on what a strict pattern finds."""
    digits = _digits(hit)
    n = F.length(digits)
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "ip", hit.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", n.between(16, 19) & F.call_function("luhn_check", F.when(n.between(16, 19), digits).otherwise("0")))
            .when(kind == "phone", n.between(8, 15)).otherwise(True))


def _sound(kind: Column, hit: Column) -> Column:
    """Whether a number can be of its kind in any format."""
    digits = _digits(hit)
    octet = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "ip", hit.contains(":") | hit.rlike(rf"^{octet}(?:\[?\.\]?{octet}){{3}}$"))
            .when(kind == "card", F.call_function("luhn_check", F.when(F.length(digits).between(13, 19), digits).otherwise("1")))
            .otherwise(True))


def _candidates(documents: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each match of each pattern, and one without a kind for each text.

    A text is split at the matches, so the lengths of what lies between give their places."""
    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))
    has_digit = F.col("text").rlike("[0-9]")
    spoken = F.col("text").contains("(at)") | F.col("text").contains("[at]") | F.col("text").contains(" dot ")
    none = F.lit(None).cast("string")
    patterns = [F.struct(none.alias("kind"), F.lit(False).alias("strict"), none.alias("pattern"), F.array(none).alias("hits"))]
    for strict, table in ((True, STRICT), (False, WIDE)):
        for kind, pattern in table.items():
            possible = has_digit if kind != "email" else F.col("text").contains("@") if strict else spoken
            hits = F.when(possible, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
            patterns.append(F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.lit(pattern).alias("pattern"),
                                     hits.alias("hits")))
    found = docs.select("row", "id", "text", F.explode(F.array(*patterns)).alias("f")).where(F.size("f.hits") > 0)
    found = found.select("row", "id", "f.kind", "f.strict", "f.hits", F.when(F.col("f.pattern").isNotNull(), F.expr(
        "split(text, f.pattern, -1)")).alias("gaps"))
    pieces = found.select("row", "id", "kind", "strict", F.posexplode_outer(F.arrays_zip("gaps", "hits")).alias("at", "piece"))
    gap, hit = F.col("piece.gaps"), F.col("piece.hits")
    pieces = pieces.select("row", "id", "kind", "strict", "at", hit.alias("hit"), F.length(gap).alias("gap"),
                           F.right(gap, F.lit(32)).alias("before"), F.left(gap, F.lit(1)).alias("start"))
    order = Window.partitionBy("row", "kind", "strict").orderBy("at")
    size = F.coalesce(F.length("hit"), F.lit(0))
    placed = pieces.select("*", F.sum(F.col("gap") + size).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
                           F.lead("start").over(order).alias("after"))
    return placed.where("hit is not null or kind is null").withColumn("begin", F.col("end") - size)


def _described(found: DataFrame) -> DataFrame:
    """``found`` with the features of each span.  Marks that only strict patterns ask for are none of them."""
    hit, before = F.col("hit"), F.col("before")
    marks = sum((F.when(hit.rlike(mark), 2**i).otherwise(0) for i, mark in enumerate(["[0-9] [0-9]", "-", r"\.", r"[(\[]"])), F.lit(0))
    sort = sum((F.when(F.col("kind") == kind, i).otherwise(0) for i, kind in enumerate(KINDS)), F.lit(0))
    return found.select(
        "row", "id", "kind", "strict", "begin", "end", sort.alias("sort"), _sound(F.col("kind"), hit).cast("int").alias("sound"),
        (before.rlike(r"[\p{L}0-9]$").cast("int") + F.col("after").rlike(r"^[\p{L}0-9]").cast("int")).alias("glued"),
        F.least(F.length(_digits(hit)), F.lit(20)).alias("digits"), marks.alias("marks"), before.rlike(CUES).cast("int").alias("cue"))


@dataclass
class Node:
    """A leaf with a ``value``, or a test ``feature <= bound`` with two further nodes."""

    value: float = 0.0
    feature: int = -1
    bound: int = 0
    below: Node | None = None
    above: Node | None = None

    def score(self, x: tuple) -> float:
        return self.value if self.feature < 0 else (self.below if x[self.feature] <= self.bound else self.above).score(x)

    def column(self) -> Column:
        if self.feature < 0:
            return F.lit(self.value)
        return F.when(F.col(FEATURES[self.feature]) <= self.bound, self.below.column()).otherwise(self.above.column())


def _grown(rows: list[tuple], rate: float, depth: int = 2) -> Node:
    """The tree that best follows the slopes of ``rows``, each (features, slope, curvature)."""
    def gain(part: Iterable[tuple]) -> tuple[float, float]:
        slope, bend = (sum(c) for c in zip((0.0, 0.0), *[r[1:] for r in part]))
        return slope * slope / (bend + 1), slope / (bend + 1)

    whole, value = gain(rows)
    best = (whole + 1e-6, None)
    for feature in range(len(FEATURES)) if depth else ():
        for bound in sorted({r[0][feature] for r in rows})[:-1]:
            sides = [[r for r in rows if (r[0][feature] <= bound) == low] for low in (True, False)]
            found = gain(sides[0])[0] + gain(sides[1])[0]
            if found > best[0]:
                best = (found, (feature, bound, sides))
    if best[1] is None:
        return Node(rate * value)
    feature, bound, (low, high) = best[1]
    return Node(0.0, feature, bound, _grown(low, rate, depth - 1), _grown(high, rate, depth - 1))


def boosted_trees(counts: list[tuple[tuple, int, int]], options: PersonalDataOptions = PersonalDataOptions()) -> list[Node]:
    """Trees whose summed scores are the log odds of a span, from (features, examples, counterexamples)."""
    trees: list[Node] = []
    odds = [0.0] * len(counts)
    for _ in range(options.trees):
        chance = [1 / (1 + exp(-s)) for s in odds]
        trees.append(_grown([(x, right - (right + wrong) * p, (right + wrong) * p * (1 - p))
                             for (x, right, wrong), p in zip(counts, chance)], options.rate))
        odds = [s + trees[-1].score(x) for s, (x, _, _) in zip(odds, counts)]
    return trees


def thresholds(trees: list[Node], counts: list[tuple[tuple, int, int]], precision: float) -> dict[int, float]:
    """For each kind of which held-out examples are known, the least score from which on enough are right."""
    found: dict[int, float] = {}
    for sort in range(len(KINDS)):
        scored = sorted(((sum(t.score(x) for t in trees), right, wrong) for x, right, wrong in counts if x[0] == sort), reverse=True)
        rights = total = 0
        for score, right, wrong in scored:
            rights, total = rights + right, total + right + wrong
            if right and score > 0 and rights >= precision * total:
                found[sort] = score - 1e-9
    return found


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text",
                       options: PersonalDataOptions = PersonalDataOptions()) -> DataFrame:
    """``key`` and ``spans`` of every row: an array of (sort, begin, end, strict), ordered by these.

    ``sort`` is the place of the kind in ``KINDS``; ``begin`` and ``end`` count code points, the end exclusive.  Strict spans of one
    kind never overlap; a span that the trees add overlaps no other of its kind.  Null and empty texts have an empty array, repeated rows each
    their own; other columns are ignored.  Without examples of a kind, nothing is added to it.
    """
    found = _candidates(documents, key, text)
    kept = F.col("kind").isNull() | ~F.col("strict") | _passes(F.col("kind"), F.col("hit"))
    found = stored(_described(found.where(kept)), "personal-data-candidates")
    place = ["row", "sort", "begin", "end"]
    order = Window.partitionBy("row", "sort").orderBy("begin", F.desc("strict"), "end")
    taken_end, next_begin = (F.when(F.col("strict"), F.col(c)) for c in ("end", "begin"))
    same = F.max(F.when(F.col("strict"), 1)).over(Window.partitionBy(*place)).isNotNull()
    wide = found.where("kind is not null").select("*", same.alias("same")).select(
        "*", (F.coalesce(F.max(taken_end).over(order.rowsBetween(Window.unboundedPreceding, -1)) > F.col("begin"), F.lit(False))
              | F.coalesce(F.min(next_begin).over(order.rowsBetween(1, Window.unboundedFollowing)) < F.col("end"), F.lit(False))
              ).alias("covered")).where("not strict")
    wide = stored(wide, "proposed-spans")

    wrong = (F.col("sound") == 0) | (F.col("glued") > 0)
    known = wide.where(F.col("same") | wrong).groupBy(F.abs(F.xxhash64("row") % 4).cast("int").alias("fold"), *FEATURES).agg(
        F.count_if("same").alias("right"), F.count_if(~F.col("same")).alias("wrong"))
    # A few thousand rows at most: one for each combination of features.
    rows = [(r["fold"], (tuple(r[f] for f in FEATURES), r["right"], r["wrong"])) for r in known.collect()]
    trees = boosted_trees([c for fold, c in rows if fold], options)
    least = thresholds(trees, [c for fold, c in rows if not fold], options.precision)
    score = reduce(lambda a, b: a + b, [t.column() for t in trees], F.lit(0.0))
    enough = reduce(lambda a, b: a | b, [(F.col("sort") == sort) & (F.col("score") >= s) for sort, s in least.items()], F.lit(False))
    added = wide.where("not covered and not same").withColumn("score", score).where(enough)

    # Of proposals that overlap one another, the best one stays.
    fresh = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("begin"), F.lit(True))
    added = added.withColumn("fresh", fresh.cast("int")).withColumn("heap", F.sum("fresh").over(order)).groupBy("row", "sort", "heap").agg(
        F.max_by(F.struct("id", "begin", "end"), F.struct("score", F.col("end") - F.col("begin"), -F.col("begin"))).alias("s"))
    span = F.struct("sort", "begin", "end", "strict")
    spans = found.where("kind is null or strict").select("row", "id", F.when(F.col("kind").isNotNull(), span).alias("span"))
    spans = spans.unionByName(added.select("row", "s.id", "sort", "s.begin", "s.end", F.lit(False).alias("strict")).select(
        "row", "id", span.alias("span")))
    return spans.groupBy("row").agg(F.first("id").alias(key), F.array_sort(F.collect_list("span")).alias("spans")).drop("row")
