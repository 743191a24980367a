"""Quality rules: repetition and length rules, and a calibrated logistic regression.

The regression works on hashed words and character n-grams. It is fitted on a bounded
sample of labelled documents, its output is calibrated to probabilities on labelled
documents that the fit did not see, and documents are scored in Arrow batches against
fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm import hashed_features as hf
from marketgrid.llm import text_blocks as tb

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
SYMBOLS = ~tb.byte_set(outside=b"#*$%&|<>")

MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,quality:double>"


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    scale: float  # calibration: probability = 1 / (1 + exp(-(scale * logit + shift)))
    shift: float

    def probability(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -40, 40)))


def fit(sample: hf.Sample, epochs: int = 8, rate: float = 0.5, calibration_share: float = 0.25) -> QualityModel:
    """Fit by stochastic gradient steps scaled per weight, then calibrate on the rest of the sample.

    An empty sample gives a model that calls every text good with probability one half.
    """
    weights, slopes = np.zeros(hf.BUCKETS), np.full(hf.BUCKETS, 1e-8)
    bias = 0.0
    rng = np.random.default_rng(7)
    held, train = np.split(rng.permutation(len(sample)), [int(len(sample) * calibration_share)])
    for _ in range(epochs):
        for i in rng.permutation(train):
            ids, share = sample.ids[i], sample.shares[i]
            error = 1 / (1 + np.exp(-np.clip(bias + weights[ids] @ share, -40, 40))) - sample.labels[i]
            slope = error * share
            slopes[ids] += slope**2
            weights[ids] -= rate * slope / np.sqrt(slopes[ids])
            bias -= 0.01 * error
    logits = np.array([bias + weights[sample.ids[i]] @ sample.shares[i] for i in held])
    return QualityModel(weights.astype(np.float32), bias, *_calibrate(logits, sample.labels[held]))


def _calibrate(logits: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Scale and shift of the logits that fit the labels best, by Newton steps; targets are smoothed by one row of each label."""
    if not len(labels):
        return 1.0, 0.0
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x = np.stack([logits, np.ones(len(logits))], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * (at - [1, 0])
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(max(at[0], 1e-3)), float(at[1])


def measures(block: tb.Block) -> dict[str, np.ndarray]:
    """Counts per text that the rules use."""
    n = len(block)
    words = block.words(tb.SPACED_WORDS)
    hashed = tb.SpanHash(tb.BYTE_VALUES[block.data])
    text_salt = tb.mix(np.arange(1, n + 1, dtype=np.uint64))

    line_ends = np.flatnonzero(block.data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    filled = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_row = np.searchsorted(block.starts, line_starts, "right") - 1
    _, later = tb.repeated(tb.mix(hashed(line_starts, line_ends)) ^ text_salt[line_row])

    windows = np.flatnonzero(words.row[2:] == words.row[:-2])
    in_order = tb.SpanHash(tb.mix(hashed(words.starts, words.ends)))
    again, _ = tb.repeated(tb.mix(in_order(windows, windows + 3)) ^ text_salt[words.row[windows]])
    hit = np.zeros(len(words.row), bool)
    for k in range(3):
        hit[windows[again] + k] = True

    return {
        "n_words": np.diff(words.first),
        "word_chars": block.count(tb.SPACED_WORDS[block.data] & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.count(SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(line_row[later], minlength=n),
        "n_repeat_words": np.bincount(words.row[hit], minlength=n),
    }


def measure(model: QualityModel):
    """Column function: the rule counts of a text and its probability of good quality."""

    @F.arrow_udf(MEASURES)
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = []
            for block in tb.blocks(column):
                logits = model.bias + hf.mean_weights(block, model.weights)
                parts.append(measures(block) | {"quality": model.probability(logits)})
            names = parts[0] if parts else ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality"]
            arrays = [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.float64() if k == "quality" else pa.int64()) for k in names]
            yield pa.StructArray.from_arrays(arrays, list(names))

    return measured


def apply_rules(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "rules", min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add a struct column ``into`` with the counts, ``base_failed``, ``quality`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words, or if more than
    ``max_repeated_percent`` percent of them lie in three-word windows that occur again.
    Others are kept from probability ``keep_from`` on. A null text counts as empty. Every row
    stays, repeated ones too; a column already called ``into`` is replaced.
    """
    m = F.col(into)
    failed = (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeated_percent * m.n_words)
    scored = docs.withColumn(into, measure(model)(F.col(text)))
    return scored.withColumn(into, m.withField("base_failed", failed).withField("kept", ~failed & (m.quality >= keep_from)))
