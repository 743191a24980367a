"""Spelling variants: words one edit apart, found by rotations as in a permuterm index.

A terminator is put behind each word and the word is turned so that every character comes last
once. Without that character, a rotation is a prefix that words share if they differ in nothing
else: replacing the character leads to another rotation with this prefix, deleting it to the
rotation that is this prefix. Rotations are shuffled by prefix, and one look at a group names the
neighbours of all its words. A group holds at most one word per letter and one that is a letter
shorter, however often the words occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 5
MIN_COUNT = 3
RATIO = 2  # how many times as common as a word its form is
END = "$"


def text_runs(text: Column) -> Column:
    """All maximal runs of Latin letters in a text, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(RUN), F.lit(0))


def count_words(words: DataFrame, word: str = "word", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_chars`` characters with their number of rows ``n``, if that is ``min_count`` or more."""
    long = words.where(F.char_length(word) >= min_chars).select(F.col(word).alias("word"))
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Every prefix that a word leads to: with the character left out, or an empty one where the rotation is whole."""
    def turned(i, skip):
        return F.concat(F.substr("word", i + 1 + skip), F.lit(END), F.substr("word", F.lit(1), i))

    size = F.char_length("word")
    edited = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(turned(i, 1).alias("prefix"), F.substr("word", i + 1, F.lit(1)).alias("letter")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(turned(i, 0).alias("prefix"), F.lit("").alias("letter")))
    return words.select("n", F.inline(F.concat(edited, whole)))


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with a neighbour one edit away: ``n_near`` of them, and the most common one as ``best`` (n, word).

    ``words`` has distinct words of letters and their counts ``n``. Among equally common neighbours the
    first in code-point order is the best.
    """
    before, after = F.substring_index("prefix", END, -1), F.substring_index("prefix", END, 1)
    groups = _rotations(words).groupBy("prefix").agg(F.collect_list(F.struct("letter", "n")).alias("held")).where(F.size("held") > 1)
    # A letter next to its like can be deleted in several places with one result; only the first place counts.
    first = lambda m: ~F.endswith(before, m.letter)
    held = F.transform("held", lambda m: F.struct((-m.n).alias("order"), F.concat(before, m.letter, after).alias("word"), m.letter.alias("letter"), first(m).alias("first")))
    groups = groups.select(F.array_sort(held).alias("held"))
    groups = groups.select("held", F.exists("held", lambda m: m.letter == "").alias("shorter"), F.size(F.filter("held", lambda m: (m.letter != "") & m["first"])).alias("longer"))
    near = F.when(F.col("m.letter") == "", F.col("longer")).otherwise(F.size("held") - 1 - (F.col("shorter") & ~F.col("m.first")).cast("int"))
    other = F.when(F.col("m.word") == F.col("held")[0].word, F.col("held")[1]).otherwise(F.col("held")[0])
    found = groups.select("held", "shorter", "longer", F.explode("held").alias("m")).select(F.col("m.word").alias("word"), near.alias("near"), F.struct(other.order.alias("order"), other.word.alias("word")).alias("other"))
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("other").alias("other"))
    return best.select("word", "n_near", F.struct((-F.col("other.order")).alias("n"), F.col("other.word").alias("word")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Last form of each word in ``forms`` (word, form); every round doubles the steps taken."""
    at = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = at.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        at = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return at


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row per word with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are near if one inserted, deleted or replaced character leads from one to the other. A
    word's form is its most common near word, if that is at least ``ratio`` times as common; ties go
    to the first in code-point order. The root is where following the forms ends: a word without a
    form is its own root. ``ratio`` must exceed 1, so that forms never lead in a circle.

    ``words`` holds distinct words of letters with their counts ``n``; an empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("a form must be more common than its word")
    words = words.select("word", "n").checkpoint()
    common = F.col("best.n") >= ratio * F.col("n")
    found = words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(common, F.col("best.word")).alias("form"), F.when(common, F.col("best.n")).alias("form_n")
    ).checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
