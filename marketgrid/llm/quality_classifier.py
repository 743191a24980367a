"""Quality classifier: learned subword embeddings, averaged per document.

Every hashed word and character n-gram has a vector. A document is the mean of its vectors
under a softmax layer; vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled documents.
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

DIMENSIONS = 8


@dataclass
class EmbeddingClassifier:
    vectors: np.ndarray  # buckets x dimensions
    layer: np.ndarray  # dimensions x 2
    bias: np.ndarray

    def bucket_logits(self) -> np.ndarray:
        """What each bucket adds to the logit of label 1 over label 0: the mean and the layer are both linear."""
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)


def fit(sample: hf.Sample, dimensions: int = DIMENSIONS, epochs: int = 3, rate: float = 4.0) -> EmbeddingClassifier:
    """Train by stochastic gradient descent with a falling rate; an empty sample gives even odds."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.1, (hf.BUCKETS, dimensions))
    layer, bias = rng.normal(0, 0.3, (dimensions, 2)) * bool(len(sample)), np.zeros(2)
    rates = np.linspace(rate, 0, epochs * len(sample), endpoint=False)
    order = np.concatenate([rng.permutation(len(sample)) for _ in range(epochs)])
    for i, step in zip(order, rates, strict=True):
        ids, share = sample.ids[i], sample.shares[i]
        mean = share @ vectors[ids]
        logits = mean @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[sample.labels[i]] -= 1
        back = layer @ error
        layer -= 0.05 * step * np.outer(mean, error)
        bias -= 0.05 * step * error
        vectors[ids] -= step * np.outer(share, back)
    return EmbeddingClassifier(vectors, layer, bias)


def score(docs: DataFrame, model: EmbeddingClassifier, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability of label 1 for every whole text.

    An empty or null text gets the model's bias alone. Every row stays; a column already
    called ``into`` is replaced.
    """
    weights, bias = model.bucket_logits(), float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def probability(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            logits = [bias + hf.mean_weights(block, weights) for block in tb.blocks(column)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(logits), -40, 40))) if logits else [], pa.float64())

    return docs.withColumn(into, probability(F.col(text)))
