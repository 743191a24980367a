"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of all labelled documents per language and bucket. The matrix of
log-probabilities has a fixed number of buckets, so it is small enough for every task;
texts are scored against it in numpy, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm import text_blocks as tb

BITS = 14
SIZES = (2, 3)  # characters in an n-gram
MAX_LANGUAGES = 500
UNDETERMINED = "und"

# ASCII letters in lower case, everything beyond ASCII as it is, and one value for all that is no letter.
_LETTER = np.arange(256) >= 128
_LETTER[97:123] = _LETTER[65:91] = True
_VALUES = np.where(_LETTER, tb.LOWER_VALUES, tb.BYTE_VALUES[32])


def buckets(block: tb.Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket at every character, and where each text's buckets start."""
    hashed = tb.SpanHash(_VALUES[block.data])
    for n in SIZES:
        starts, ends, first = block.char_grams(n)
        yield (hashed(starts, ends) >> np.uint64(64 - BITS)).astype(np.int64), first


@dataclass
class LanguageModel:
    languages: list[str]
    log_odds: np.ndarray  # buckets x languages
    prior: np.ndarray


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of every document that has a text and a language.

    The counts that reach the driver have at most ``MAX_LANGUAGES`` times 2**``BITS`` cells;
    more languages raise a ``ValueError``. Without labelled documents the model knows no
    language and calls every text ``und``.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            at = 0
            for block in tb.blocks(batch.column(0)):
                own, code = np.unique(names[at : at + len(block)], return_inverse=True)
                at += len(block)
                for ids, first in buckets(block):
                    cells = np.repeat(code, np.diff(first)) << BITS | ids
                    found = np.bincount(cells, minlength=len(own) << BITS).reshape(len(own), -1)
                    for name, row in zip(own, found, strict=True):
                        counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(at)), pa.array(at, pa.int32()), pa.array(row[at], pa.int64())], ["lang", "bucket", "n"])

    known = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    names = [r.lang for r in known.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()]
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column {lang}")
    cells = known.mapInArrow(counted, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << BITS, len(names)))
    counts[cells.bucket, np.searchsorted(names, cells.lang)] = cells.n
    odds = np.log((counts + smoothing) / (counts.sum(axis=0) + smoothing * len(counts)))
    return LanguageModel(names, odds.astype(np.float32), np.zeros(len(names)))


def _has_letter(texts: pa.Array, block: tb.Block, at: int) -> np.ndarray:
    ascii_letter = _LETTER.copy()
    ascii_letter[128:] = False
    found = block.count(ascii_letter[block.data]) > 0
    for i in np.flatnonzero(~found & (block.count(block.data >= 128) > 0)):
        found[i] = any(map(str.isalpha, texts[at + int(i)].cast(pa.binary()).as_py().decode("utf-8", "replace")))
    return found


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct column ``into`` with the likeliest language and its probability.

    A null text or one without a letter is ``und`` with score 0. Equal odds go to the
    language first in the alphabet. Every row stays; a column already called ``into`` is replaced.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    @F.arrow_udf("struct<lang:string,score:double>")
    def likeliest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            best, score, at = [], [], 0
            for block in tb.blocks(column):
                odds = np.tile(model.prior, (len(block), 1))
                if model.languages:
                    for ids, first in buckets(block):
                        odds += tb.row_sums(model.log_odds[ids], first)
                    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
                    odds /= odds.sum(axis=1, keepdims=True)
                known = _has_letter(column, block, at) & bool(model.languages)
                at += len(block)
                top = odds.argmax(axis=1) if model.languages else np.zeros(len(block), int)
                best.append(np.where(known, names[top], UNDETERMINED))
                score.append(np.where(known, odds[np.arange(len(block)), top] if model.languages else 0.0, 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(best) if best else [], pa.string()), pa.array(np.concatenate(score) if score else [], pa.float64())], ["lang", "score"]
            )

    return docs.withColumn(into, likeliest(F.col(text)))
