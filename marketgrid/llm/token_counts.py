"""Token counts by a shortcut for whole tokens.

Before the job starts, every string of the vocabulary is run through the merges. Those that
come out as one token are counted by looking a piece of text up; only other pieces are merged.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.byte_bpe import splitter
from marketgrid.llm.text_blocks import plain_texts, worker_model

MAX_PIECES = 400_000
NEVER = 1 << 40


def byte_alphabet() -> dict[int, str]:
    """The printable character by which tokenizer files write each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    merges: dict[tuple[str, str], int]
    special: list[str]  # strings that are one token wherever they stand
    alone: set[str]  # texts proven to be one token
    name: str


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file and prove which of its strings are one token alone.

    Tokenizers that change the text first, or cut it in another way, raise a ``ValueError``.
    """
    with open(path, encoding="utf-8") as file:
        raw = file.read()
    spec = json.loads(raw)
    cut = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or spec["model"]["type"] != "BPE":
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    merges = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(spec["model"]["merges"])}
    byte_of = {c: b for b, c in byte_alphabet().items()}
    special = [t["content"] for t in spec["added_tokens"]]
    alone = set()
    for token in spec["model"]["vocab"].keys() - special:
        text = bytes(byte_of[c] for c in token).decode("utf-8", "ignore")
        if "".join(map(byte_alphabet_of, text.encode())) == token and merged(token, merges) == 1:
            alone.add(text)
    return Vocabulary(merges, special, alone, hashlib.sha256(raw.encode()).hexdigest())


byte_alphabet_of = byte_alphabet().__getitem__


def merged(symbols: str, merges: dict[tuple[str, str], int]) -> int:
    """Number of tokens left after all merges, the earliest merge first and leftmost among equals."""
    parts: list[str] = list(symbols)
    if len(parts) < 100:
        ranks = [merges.get(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < NEVER:
            i = ranks.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            for k in (i - 1, i):
                if 0 <= k < len(ranks):
                    ranks[k] = merges.get((parts[k], parts[k + 1]), NEVER)
        return len(parts)
    after = [*range(1, len(parts)), -1]
    before = [*range(-1, len(parts) - 1)]
    queue = [(merges[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
    heapq.heapify(queue)
    n = len(parts)
    while queue:
        _, i, a, b = heapq.heappop(queue)
        j = after[i]
        if j < 0 or parts[i] != a or parts[j] != b:
            continue
        parts[i], parts[j] = a + b, ""
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        n -= 1
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right >= 0 and (pair := (parts[left], parts[right])) in merges:
                heapq.heappush(queue, (merges[pair], left, *pair))
    return n


class PieceSizes(dict):
    """Tokens per piece of text: one for those proven alone, merged when first met for others."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(dict.fromkeys(vocabulary.alone, 1))
        self.vocabulary, self.most = vocabulary, len(self) + MAX_PIECES

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
            self.update(dict.fromkeys(self.vocabulary.alone, 1))
        size = merged("".join(map(byte_alphabet_of, piece.encode())), self.vocabulary.merges)
        if len(piece) < 100:
            self[piece] = size
        return size


class Counter:
    def __init__(self, vocabulary: Vocabulary):
        self.size_of = PieceSizes(vocabulary).__getitem__
        self.pieces = splitter()
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None

    def count(self, text: str) -> int:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(sum(map(self.size_of, self.pieces(part))) for part in parts)
        return sum(map(self.size_of, self.pieces(text)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text; a null or empty text has none.

    Special strings inside a text count as one token each. Every row stays; a column already
    called ``into`` is replaced.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.name

    @F.arrow_udf("bigint")
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = worker_model(f"counter {name}", lambda: Counter(shared.value))
        for column in texts:
            yield pa.array([counter.count(x) for x in plain_texts(column)], pa.int64())

    return docs.withColumn(into, counted(F.col(text).cast("binary")))
