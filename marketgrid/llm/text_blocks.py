"""Whole texts as numpy arrays: words, characters and hashes of any span, a block at a time.

An Arrow column of texts is cut into blocks of about ``BLOCK_BYTES`` (a longer text is a
block of its own), so working memory follows the longest text and not the batch. Within a
block, a line end follows each text; it separates words in every word definition here.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

# Odd multiplier of the span hash and its inverse modulo 2**64.
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
LOWER = np.arange(256)
LOWER[65:91] += 32
LOWER_VALUES = BYTE_VALUES[LOWER]

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) <= n:
        def series(base):
            steps = np.full(max(n + 1, BLOCK_BYTES * 2), base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps)
        _powers = series(_STEP), series(_STEP_BACK)
    return _powers


class SpanHash:
    """Hashes of any spans of a sequence of 64-bit values, from one running sum.

    Equal spans have equal hashes wherever they stand; different ones differ but for
    chance of about 2**-64.
    """

    def __init__(self, values: np.ndarray):
        up, self._down = _powers_to(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]


_libc = ctypes.CDLL(None)
_model: dict[str, object] = {}


def return_memory() -> None:
    """Give freed memory back to the system. Worker processes wait beside the next step, which needs it."""
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):
        _libc.malloc_trim(0)


def worker_model(name: str, make: Callable[[], object]):
    """The model called ``name``, made once and kept for the later tasks of a worker process; the one used before it goes."""
    if name not in _model:
        release_model()
        _model[name] = make()
    return _model[name]


def release_model() -> None:
    """Free the memory of the model kept, whose step is over once the worker turns to another one."""
    if _model:
        _model.clear()
        gc.collect()
        return_memory()


def plain_texts(column: pa.Array) -> Iterator[str]:
    """The texts of a column of bytes; a null one is empty, and bytes that are no UTF-8 become replacement characters."""
    for text in column:
        yield (text.as_py() or b"").decode("utf-8", "replace")


def text_groups(column: pa.Array, chars: int = 500_000) -> Iterator[list[str]]:
    """The same texts in lists of about ``chars`` characters."""
    held, size = [], 0
    for text in plain_texts(column):
        held.append(text)
        size += len(text)
        if size > chars:
            yield held
            held, size = [], 0
    if held:
        yield held
    return_memory()


def byte_set(*, outside: bytes) -> np.ndarray:
    """Table of 256 flags that are true for every byte but those given."""
    table = np.ones(256, bool)
    table[list(outside)] = False
    return table


# Words between white space, and words of letters and digits (all characters beyond ASCII count as letters).
SPACED_WORDS = byte_set(outside=bytes([0x20, *range(0x09, 0x0E)]))
ALNUM_WORDS = byte_set(outside=bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


@dataclass
class Words:
    starts: np.ndarray  # byte offsets in the block
    ends: np.ndarray
    row: np.ndarray  # text that each word belongs to
    first: np.ndarray  # index of each text's first word, and the number of words at the end


@dataclass
class Block:
    data: np.ndarray  # bytes of all texts, a line end after each
    starts: np.ndarray  # byte offset of each text
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def words(self, inside: np.ndarray) -> Words:
        """Maximal runs of the bytes flagged in ``inside``."""
        flags = np.zeros(len(self.data) + 2, bool)
        flags[1:-1] = inside[self.data]
        edges = np.flatnonzero(flags[1:] != flags[:-1])
        starts, ends = edges[::2], edges[1::2]
        first = np.append(np.searchsorted(starts, self.starts), len(starts))
        return Words(starts, ends, np.repeat(np.arange(len(self)), np.diff(first)), first)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.ends] - sums[self.starts]

    def char_grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of ``n`` characters from every character on, shorter at a text's end, and where each text's spans start.

        The line end that closes each text counts as its last character.
        """
        edges = np.flatnonzero((self.data & 0xC0) != 0x80)
        first = np.append(np.searchsorted(edges, self.starts), len(edges))
        edges = np.append(edges, len(self.data))
        until = np.arange(n, len(edges) - 1 + n)
        for k in range(1, n):
            last = np.maximum(first[1:] - k, first[:-1])
            until[last] = np.minimum(until[last], first[1:])
        return edges[:-1], edges[until], first


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks over a column of texts, in order; a null text is empty."""
    release_model()
    held: list[bytes] = []
    size = 0
    for text in texts.cast(pa.large_binary()):
        raw = text.as_py() or b""
        if held and size + len(raw) > block_bytes:
            yield _block(held)
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield _block(held)
    del held
    return_memory()


def _block(texts: list[bytes]) -> Block:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    return Block(np.frombuffer(b"\n".join([*texts, b""]), np.uint8), ends - sizes, ends)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys that occur more than once, and of all but one occurrence of each."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    every = later.copy()
    every[order[:-1][same]] = True
    return every, later


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of each text's values, which lie together from ``first[i]`` on."""
    out = np.zeros((len(first) - 1, *values.shape[1:]))
    filled = np.diff(first) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, first[:-1][filled], axis=0, dtype=np.float64)
    return out
