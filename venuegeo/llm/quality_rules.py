"""Quality rules: how far a text's character classes and common words stray
from what is usual in its language.

Everything here is a Spark column expression; no text leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegeo.llm.storage import stored

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for was on are as with by this be at from "
    "de la le les et des du une un en que qui dans pour par sur est au "
    "der die das und den von zu mit sich auf für ist nicht ein eine dem "
    "el los las y del se por con una su para es al lo como más"
).split()
COMMON_WORDS = tuple(dict.fromkeys(COMMON_WORDS))

SPACE = r" \t\n\x0B\f\r"


@dataclass(frozen=True)
class QualityLimits:
    """Texts under ``min_words`` fail; so do texts of which more than
    ``max_repeat_pct`` per cent of the words lie in repeated three-word windows.
    A histogram counts as evidence only from ``min_chars`` characters or
    ``min_histogram_words`` words on.  The text is rejected if its character
    distance plus ``word_weight`` times its word distance passes
    ``max_divergence``."""

    min_words: int = 50
    max_repeat_pct: int = 50
    min_chars: int = 200
    min_histogram_words: int = 50
    word_weight: float = 0.5
    max_divergence: float = 0.29


def split_words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def count_chars(text: Column, char_class: str) -> Column:
    """Number of characters of ``text`` in a regular expression's class."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", F.lit(""))).cast("long")


def with_repeated_window_words(df: DataFrame, words: str, out: str, width: int = 3) -> DataFrame:
    """Add ``out``: how many words lie in windows of ``width`` words that occur
    twice or more in the same text.

    Each window becomes its whole hash and its position.  After sorting, equal
    windows are neighbours.
    """
    windows = F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(width)]))).otherwise(
            F.array().cast("array<bigint>"))
    df = df.withColumn("_h", windows)
    df = df.withColumn("_sorted", F.expr("sort_array(transform(_h, (h, i) -> struct(h as h, i as i)))"))
    df = df.withColumn("_at", F.expr(
        "sort_array(transform(filter(_sorted, (x, i) ->"
        " x.h <=> get(_sorted, i - 1).h or x.h <=> get(_sorted, i + 1).h), x -> x.i))"))
    covered = F.expr(f"aggregate(transform(_at, (p, i) -> "
                     f"least({width}, coalesce(get(_at, i + 1), p + {width}) - p)), 0L, (s, x) -> s + x)")
    return df.withColumn(out, covered).drop("_h", "_sorted", "_at")


def _jensen_shannon(p: str, q: str) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""
    half = ("aggregate(zip_with({a}, {b}, (x, y) -> if(x > 0, x * log2(2 * x / (x + y)), 0D)),"
            " 0D, (s, x) -> s + x)")
    return F.expr(f"sqrt(greatest(0D, ({half.format(a=p, b=q)} + {half.format(a=q, b=p)}) / 2))")


def _shares(counts: list[Column]) -> Column:
    total = sum(counts[1:], counts[0])
    return F.array(*[F.when(total > 0, c / total).otherwise(0.0) for c in counts])


def text_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    language: str = "lang") -> DataFrame:
    """Counts and the two histograms of every text, one row for each document."""
    df = documents.select(F.col(key).alias("key"), F.col(language).alias("language"),
                          F.coalesce(text, F.lit("")).alias("body"))
    df = df.withColumn("words", split_words(F.col("body")))
    df = with_repeated_window_words(df, "words", "n_repeat_words")
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    common = ", ".join(f"'{w}'" for w in COMMON_WORDS)
    df = df.select(
        "key", "language", "n_repeat_words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("body").cast("long").alias("n_chars"),
        count_chars(F.col("body"), r"#*$%&|<>").alias("n_symbols"),
        count_chars(F.col("body"), r"\p{Lu}").alias("n_upper"),
        count_chars(F.col("body"), r"0-9").alias("n_digits"),
        count_chars(F.col("body"), r".,;:!?'\"()\-").alias("n_marks"),
        lines.alias("lines"),
        F.concat(F.lit(" "), F.array_join(F.expr(f"filter(words, w -> w in ({common}))"), "  "),
                 F.lit(" ")).alias("common"))
    df = df.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    found = [((F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit(""))))
              / (len(w) + 2)) for w in COMMON_WORDS]
    df = df.withColumn("found", F.array(*found))
    rest = F.col("n_words") - F.aggregate("found", F.lit(0.0), lambda s, x: s + x)
    chars = [F.col("n_upper"), F.col("n_digits"), F.col("n_marks"), F.col("n_symbols"),
             F.col("n_chars") - F.col("word_chars"),
             F.col("word_chars") - F.col("n_upper") - F.col("n_digits") - F.col("n_marks") - F.col("n_symbols")]
    return df.select(
        "key", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars",
        _shares(chars).alias("char_shares"),
        F.transform(F.concat("found", F.array(rest)),
                    lambda x: F.when(F.col("n_words") > 0, x / F.col("n_words")).otherwise(0.0)).alias("word_shares"))


def judge_by_divergence(documents: DataFrame, key: str = "doc_id", text: str = "text",
                        language: str = "lang", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Counts, distances and a verdict for every document.

    The reference of a language is the mean histogram of all its texts that
    pass the base rules, so it always covers the whole input.  Returns ``key``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``char_distance`` and
    ``word_distance``.  Null and empty texts have no words and fail; documents
    without a language form a group of their own; distances are null where a text
    is too short for a histogram or its language has no reference; rows with
    equal keys are judged one by one.
    """
    stats = text_statistics(documents, key, text, language)
    stats = stored(stats.withColumn("base_failed", (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_pct * F.col("n_words"))), "text-statistics")
    n_char, n_word = 6, len(COMMON_WORDS) + 1
    means = [F.avg(F.get("char_shares", F.lit(i))) for i in range(n_char)]
    means += [F.avg(F.get("word_shares", F.lit(i))) for i in range(n_word)]
    usual = stats.where("not base_failed").groupBy("language").agg(F.array(*means).alias("usual")).select(
        F.col("language").alias("of"), F.slice("usual", 1, n_char).alias("usual_chars"),
        F.slice("usual", n_char + 1, n_word).alias("usual_words"))
    judged = stats.join(usual, F.col("language").eqNullSafe(F.col("of")), "left")
    judged = judged.withColumn("char_distance", F.when(
        F.col("n_chars") >= limits.min_chars, _jensen_shannon("char_shares", "usual_chars")))
    judged = judged.withColumn("word_distance", F.when(
        F.col("n_words") >= limits.min_histogram_words, _jensen_shannon("word_shares", "usual_words")))
    strays = (F.coalesce("char_distance", F.lit(0.0)) + limits.word_weight
              * F.coalesce("word_distance", F.lit(0.0))) > limits.max_divergence
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~strays).alias("kept"), "char_distance", "word_distance")
