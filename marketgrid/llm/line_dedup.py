"""Line deduplication: remove boilerplate lines that many sites share, and long passages that two do.

Short sentences recur by chance, so they must be on many sites to count as boilerplate. A long
passage found on a second site is a copy.

How many sites a line is spread over is estimated by a HyperLogLog sketch per line hash; the
sketches of all tasks merge in an ordinary aggregation. Lines whose estimate is too close
to the threshold to tell are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10
LONG_MIN_SITES = 2
LONG_WORDS = 50  # a line of more words is long
LONG_CHARS = 400  # so is one of more characters, as some scripts put no spaces between words
SKETCH_BITS = 10
ERRORS = 4  # standard errors around the threshold within which lines are counted exactly
MAX_BROADCAST_LINES = 500_000
TO_SHARE = 1.04 / 2 ** (SKETCH_BITS / 2)


def _bare(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, r"[\t\r\f\x0b]", " "))


def line_hash(line: Column) -> Column:
    """Hash of a line without white space at its ends; null for a blank line."""
    bare = _bare(line)
    return F.when(bare != "", F.xxhash64(bare))


def is_long(line: Column) -> Column:
    """Whether a line has more than ``LONG_WORDS`` words or ``LONG_CHARS`` characters, without white space at its ends."""
    bare = _bare(line)
    return (F.length(bare) > LONG_CHARS) | ((F.length(bare) > 2 * LONG_WORDS) & (F.size(F.split(bare, " +")) > LONG_WORDS))


def _sized(lines: DataFrame) -> DataFrame:
    """A table of few lines is broadcast, so that the documents with a very common line stay where they are."""
    return F.broadcast(lines) if lines.count() <= MAX_BROADCAST_LINES else lines


def spread_lines(docs: DataFrame, site: str = "source", text: str = "text", doc: str = "doc_id", min_sites: int = MIN_SITES, long_min_sites: int = LONG_MIN_SITES) -> DataFrame:
    """Lines found on at least ``min_sites`` sites, or ``long_min_sites`` for long ones: ``line``, ``n_sites`` (estimated, or exact near the threshold) and ``first_doc``.

    Rows without a text or a site count for no line.
    """
    sited = docs.where(F.col(site).isNotNull()).select(F.col(doc).alias("doc"), F.col(site).cast("string").alias("site"), F.explode(F.split(text, "\n")).alias("text"))
    lines = sited.select("doc", "site", line_hash(F.col("text")).alias("line"), is_long(F.col("text")).alias("long")).where("line IS NOT NULL")
    margin = ERRORS * TO_SHARE
    estimated = (
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("n_sites"),
            F.min("doc").alias("first_doc"),
            F.when(F.max("long"), long_min_sites).otherwise(min_sites).alias("needed"),
        )
        .where(F.col("n_sites") >= F.col("needed") * (1 - margin))
        .checkpoint()
    )
    near = estimated.where(F.col("n_sites") < F.col("needed") * (1 + margin))
    exact = lines.join(_sized(near.select("line")), "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one")).groupBy("line").agg(F.count("*").alias("exact"))
    return (
        estimated.join(exact, "line", "left")
        .withColumn("n_sites", F.coalesce("exact", "n_sites"))
        .where("n_sites >= needed")
        .select("line", "n_sites", "first_doc")
    )


def remove_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", doc: str = "doc_id", min_sites: int = MIN_SITES, long_min_sites: int = LONG_MIN_SITES) -> DataFrame:
    """Remove lines shared by at least ``min_sites`` sites from every document but the first that has them.

    For long lines (see ``is_long``), ``long_min_sites`` sites are enough.

    The document with the smallest ``doc`` keeps each line, so nothing vanishes from the corpus, and
    of a page copied to many sites one copy stays whole. Other documents keep their remaining
    lines in order; a document of boilerplate alone keeps an empty text. Documents that hold no such
    line are unchanged, as are rows with a null text or ``doc``. Repeated lines within a
    document go together. All columns and rows stay.
    """
    spread = spread_lines(docs, site, text, doc, min_sites, long_min_sites).checkpoint()
    hashes = F.array_distinct(F.transform(F.split(docs[text], "\n"), line_hash))
    held = docs.select(F.col(doc).alias("_doc"), F.explode(hashes).alias("line")).where("line IS NOT NULL AND _doc IS NOT NULL")
    gone = held.join(_sized(spread), "line").where("_doc != first_doc").groupBy("_doc").agg(F.collect_set("line").alias("_gone"))
    left = F.filter(F.split(docs[text], "\n"), lambda line: ~F.coalesce(F.array_contains(gone["_gone"], line_hash(line)), F.lit(False)))
    names = [docs[c] for c in docs.columns]
    return docs.join(gone, docs[doc] == gone["_doc"], "left").select(
        *(F.when(gone["_gone"].isNull(), c).otherwise(F.array_join(left, "\n")).alias(text) if name == text else c for name, c in zip(docs.columns, names))
    )
