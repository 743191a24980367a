"""Hashed word and character n-gram features, and bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketgrid.llm import text_blocks as tb

BITS = 16  # words take the lower half of 2**17 buckets, character n-grams the upper half
BUCKETS = 2 << BITS
AGAIN = 0  # bucket of every word that only repeats the one before it
CHARS = 4
DEFAULT_SAMPLE = 4000


def feature_ids(block: tb.Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, then for character n-grams: the buckets, and where each text's buckets start."""
    hashed = tb.SpanHash(tb.BYTE_VALUES[block.data])
    words = block.words(tb.SPACED_WORDS)
    shift = np.uint64(64 - BITS)
    names = hashed(words.starts, words.ends)
    word_ids = (names >> shift).astype(np.int64)
    word_ids[1:][(names[1:] == names[:-1]) & (words.row[1:] == words.row[:-1])] = AGAIN
    starts, ends, first = block.char_grams(CHARS)
    return [
        (word_ids, words.first),
        ((hashed(starts, ends) >> shift).astype(np.int64) + (1 << BITS), first),
    ]


def mean_weights(block: tb.Block, weights: np.ndarray) -> np.ndarray:
    """Per text: mean weight of its words plus mean weight of its character n-grams."""
    return sum(tb.row_sums(weights[ids], first) / np.maximum(np.diff(first), 1) for ids, first in feature_ids(block))


@F.arrow_udf(T.BinaryType())
def packed_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's distinct buckets with their shares, as 4-byte integers then 4-byte floats."""
    for column in texts:
        out = []
        for block in tb.blocks(column):
            kinds = feature_ids(block)
            for i in range(len(block)):
                ids, share = [], []
                for every, first in kinds:
                    own, n = np.unique(every[first[i] : first[i + 1]], return_counts=True)
                    ids.append(own)
                    share.append(n / max(1, n.sum()))
                out.append(np.concatenate(ids).astype("<i4").tobytes() + np.concatenate(share).astype("<f4").tobytes())
        yield pa.array(out, pa.binary())


class Sample:
    """Feature rows of labelled documents in flat arrays, ready for numpy training."""

    def __init__(self, rows: list[tuple[bytes, int]]):
        self.labels = np.array([label for _, label in rows], np.int64)
        self.ids = [np.frombuffer(raw, "<i4", len(raw) // 8) for raw, _ in rows]
        self.shares = [np.frombuffer(raw, "<f4", len(raw) // 8, len(raw) // 2) for raw, _ in rows]

    def __len__(self) -> int:
        return len(self.labels)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, where: Column | None = None, limit: int = DEFAULT_SAMPLE) -> Sample:
    """Features of at most ``limit`` labelled documents, chosen by a hash of ``doc_id``.

    A document labelled more than once takes its lowest label. At most ``limit`` rows of
    bounded size reach the driver.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if where is not None:
        known = known.where(where)
    chosen = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = found.select("doc_id", "label", packed_features("text").alias("features")).groupBy("doc_id", "label").agg(F.min("features").alias("features"))
    return Sample([(bytes(r.features), r.label) for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").collect()])
