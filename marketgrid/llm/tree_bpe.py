"""Byte pair encoding by tree concatenation.

Text that is not split further, such as a long run of letters, is cut into halves until they are
short. All short parts of a block of texts are encoded at the same time, as arrays. Neighbours are
then joined, level by level: a window around each join is encoded anew and grows until it begins
with the token that the left half has there and ends with the one that the right half has. Tokens
stand side by side in an encoding exactly if the merges keep each two neighbours apart, so the
halves and the window then make the encoding of the whole.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.byte_bpe import splitter
from marketgrid.llm.text_blocks import text_groups, worker_model
from marketgrid.llm.token_counts import byte_alphabet

PART_BYTES = 64  # parts up to this length are encoded without further halves
WINDOW = 2  # tokens on each side of a join that are encoded anew at first
MAX_PIECES = 300_000
NEVER = np.int64(1 << 40)
SLOT_BITS = 18


@dataclass
class Vocabulary:
    tokens: list[bytes]  # bytes of each id
    merges: np.ndarray  # ids of both parts and of their union, by rank
    special: dict[str, int]  # strings that are one token wherever they stand
    name: str


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file; one that works in another way raises a ``ValueError``."""
    with open(path, encoding="utf-8") as file:
        raw = file.read()
    spec = json.loads(raw)
    model, cut, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space") and model["type"] == "BPE"
    if not plain or spec["normalizer"] or model.get("ignore_merges") or model.get("dropout") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    ids, byte_of = model["vocab"], {c: b for b, c in byte_alphabet().items()}
    special = {t["content"]: t["id"] for t in added}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        tokens[i] = token.encode() if token in special else bytes(map(byte_of.__getitem__, token))
    for token, i in special.items():
        tokens[i] = token.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
    made_at = np.full(len(tokens), -1)
    made_at[merges[:, 2]] = np.arange(len(merges))
    if len(np.unique(merges[:, 2])) < len(merges) or (made_at[merges[:, :2]].max(axis=1, initial=-1) >= np.arange(len(merges))).any():
        raise ValueError(f"{path} has merges that come before their parts")
    return Vocabulary(tokens, merges, special, hashlib.sha256(raw.encode()).hexdigest())


class Merges:
    """Applies merges to many sequences at the same time."""

    def __init__(self, merges: np.ndarray):
        self.union = np.append(merges[:, 2], 0)
        self.keys = np.full(1 << SLOT_BITS, -1)
        self.ranks = np.full(1 << SLOT_BITS, NEVER)
        left, rank = merges[:, 0] << 32 | merges[:, 1], np.arange(len(merges))
        at = self._slot(left)
        while len(left):
            free = self.keys[at] < 0
            self.keys[at[free]] = left[free]
            placed = self.keys[at] == left
            self.ranks[at[placed]] = rank[placed]
            left, rank, at = left[~placed], rank[~placed], self._next(at[~placed])

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    @staticmethod
    def _next(slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << SLOT_BITS) - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, ``NEVER`` if there is none."""
        keys = left << 32 | right
        at = self._slot(keys)
        found, other = self.ranks[at], np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        found[self.keys[at] < 0] = NEVER
        while len(other):
            at = self._next(at[other]) if len(at) == len(keys) else self._next(at)
            held = self.keys[at]
            found[other] = np.where(held == keys[other], self.ranks[at], NEVER)
            more = (held != keys[other]) & (held >= 0)
            other, at = other[more], at[more]
        return found

    def apply(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode sequences that lie one behind the other in ``tokens``, none of them empty.

        They come out as they get ready: which one each is, its number of tokens, and the tokens.
        """
        ready = []
        which, ends = np.arange(len(sizes)), np.cumsum(sizes)
        rank = np.append(self.rank(tokens[:-1], tokens[1:]), NEVER)
        rank[ends - 1] = NEVER
        while len(which):
            lowest = np.minimum.reduceat(rank, ends - sizes)
            done = lowest == NEVER
            if done.any():
                out = np.repeat(done, sizes)
                ready.append((which[done], sizes[done], tokens[out]))
                tokens, rank, which, sizes, lowest = tokens[~out], rank[~out], which[~done], sizes[~done], lowest[~done]
                ends = np.cumsum(sizes)
                if not len(which):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run of one token, every second pair is merged, from the left.
            run = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            tokens[at] = self.union[rank[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            sizes = sizes - np.bincount(np.searchsorted(ends, at, "right"), minlength=len(sizes))
            tokens, rank, ends = tokens[keep], rank[keep], np.cumsum(sizes)
            at -= np.arange(len(at))
            near = np.concatenate((at[at < len(tokens) - 1], at[at > 0] - 1))
            rank[near] = self.rank(tokens[near], tokens[near + 1])
            rank[ends - 1] = NEVER
        return tuple(map(np.concatenate, zip(*ready))) if ready else (which, sizes, tokens)


class Encoder(dict):
    """Ids of pieces of text, packed as 32-bit little-endian integers; keeps those seen lately."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens, self.merges = vocabulary.tokens, Merges(vocabulary.merges)
        self.of_byte = np.zeros(256, np.int64)
        for i, token in enumerate(vocabulary.tokens):
            if len(token) == 1:
                self.of_byte[token[0]] = i
        self.pieces = splitter()
        self.fixed = {s: np.int32(i).tobytes() for s, i in vocabulary.special.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.fixed, key=len, reverse=True))) + ")") if self.fixed else None
        self.update(self.fixed)

    def _merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(parts), np.uint8)
        return self.merges.apply(self.of_byte[data], np.fromiter(map(len, parts), np.int64, len(parts)))

    def _merged(self, parts: list[bytes]) -> list[np.ndarray]:
        """Encodings of byte strings, in order."""
        which, sizes, tokens = self._merge(parts)
        found = np.split(tokens, np.cumsum(sizes)[:-1])
        return [found[i] for i in np.argsort(which).tolist()]

    def _join(self, halves: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """Encodings of texts whose halves are encoded."""
        out: list = [None] * len(halves)
        left = list(range(len(halves)))
        size = WINDOW
        while left:
            windows = [b"".join(self.tokens[t] for t in np.concatenate((halves[i][0][-size:], halves[i][1][:size]))) for i in left]
            wider = []
            for i, window in zip(left, self._merged(windows)):
                a, b = halves[i]
                if (size < len(a) and window[0] != a[-size]) or (size < len(b) and window[-1] != b[size - 1]):
                    wider.append(i)
                else:
                    out[i] = np.concatenate((a[:-size], window, b[size:]))
            left, size = wider, size * 2
        return out

    def _long(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encodings of texts of several parts each, joined level by level."""
        counts = [1 << (-(-len(text) // PART_BYTES) - 1).bit_length() for text in texts]
        parts = iter(self._merged([text[len(text) * i // n : len(text) * (i + 1) // n] for text, n in zip(texts, counts) for i in range(n)]))
        trees = [[next(parts) for _ in range(n)] for n in counts]
        while tall := [i for i, tree in enumerate(trees) if len(tree) > 1]:
            joined = iter(self._join([pair for i in tall for pair in zip(trees[i][::2], trees[i][1::2])]))
            for i in tall:
                trees[i] = [next(joined) for _ in range(len(trees[i]) // 2)]
        return [tree[0] for tree in trees]

    def learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode pieces of text, all at the same time."""
        raw = [piece.encode() for piece in pieces]
        new = {}
        if long := [i for i, text in enumerate(raw) if len(text) > PART_BYTES]:
            new = {pieces[i]: ids.astype("<i4").tobytes() for i, ids in zip(long, self._long([raw[i] for i in long]))}
            pieces = [piece for piece, text in zip(pieces, raw) if len(text) <= PART_BYTES]
            raw = [text for text in raw if len(text) <= PART_BYTES]
        which, sizes, tokens = self._merge(raw)
        packed, ends = tokens.astype("<i4").tobytes(), np.cumsum(sizes) * 4
        new.update((pieces[i], packed[a:b]) for i, a, b in zip(which.tolist(), (ends - sizes * 4).tolist(), ends.tolist()))
        return new

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts."""
        split, new = [], set()
        for text in texts:
            if self.special and self.special.search(text):
                split.append([p for part in self.special.split(text) for p in ([part] if part in self.fixed else self.pieces(part))])
            else:
                split.append(self.pieces(text))
            new.update(filterfalse(self.__contains__, split[-1]))
        if len(self) + len(new) > MAX_PIECES:
            self.clear()
            self.update(self.fixed)
            new = set().union(*split).difference(self)
        self.update(self.learn(list(new)))
        out = [b"".join(map(self.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) >= 100:
                del self[piece]
        return out


def encode(vocabulary: Vocabulary, docs: DataFrame, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array; a null or empty text has none.

    Special strings inside a text are one token each. Bytes that are no UTF-8 count as replacement characters.
    Every row stays; a column already called ``into`` is replaced. The vocabulary is broadcast.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.name

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_model(f"tree {name}", lambda: Encoder(shared.value))
        for column in texts:
            packed = [ids for block in text_groups(column) for ids in encoder.encode(block)]
            ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return docs.withColumn(into, ids(F.col(text).cast("binary")))


def decode(vocabulary: Vocabulary, tokens: DataFrame, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """Add the text that an array of ids stands for, special strings included; bytes that are no UTF-8 become replacement characters."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(shared.value, pa.binary())
        for column in columns:
            found = []
            for x in column:
                raw = table.take(x.values).buffers()[2] if x.is_valid and len(x) else b""
                found.append(bytes(raw).decode("utf-8", "replace"))
            yield pa.array(found, pa.string())

    return tokens.withColumn(into, texts(F.col(ids)))
