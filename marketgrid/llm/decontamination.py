"""Benchmark decontamination: find windows of test items in training texts.

The hashes of all normalised test windows are broadcast as sorted arrays. Every word window
of a text is looked up by hash, and each hit is confirmed word for word. A benchmark too large to
broadcast at once is taken in blocks, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrid.llm import text_blocks as tb

WINDOW = 13
HIT_PERCENT = 5
BLOCK_CHARS = 16_000_000  # characters of test items broadcast at once
FOUND = "struct<n_words:bigint,starts:array<int>,ends:array<int>,items:array<string>>"
_ints, _strings = pa.list_(pa.int32()), pa.list_(pa.string())


class Windows:
    """Windows of test items by length: sorted hashes, and the item and word where each window starts."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.names = [name for name, _ in items]
        self.words: list[list[bytes]] = []
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        at = 0
        for block in tb.blocks(pa.array([text for _, text in items], pa.string())):
            words, hashes = _hashed_words(block)
            for i in range(len(block)):
                first, last = words.first[i], words.first[i + 1]
                self.words.append(_plain(block, words, range(first, last)))
                if size := min(window, last - first):
                    starts = np.arange(first, last - size + 1)
                    found.setdefault(int(size), []).append((hashes(starts, starts + size), np.full(len(starts), at), starts - first))
                at += 1
        self.by_size = {}
        for size, parts in found.items():
            keys, item, start = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << 20, bool)  # rules most windows out before the search
            seen[(keys >> np.uint64(44)).astype(np.int64)] = True
            self.by_size[size] = keys[order], item[order], start[order], seen


def _hashed_words(block: tb.Block) -> tuple[tb.Words, tb.SpanHash]:
    words = block.words(tb.ALNUM_WORDS)
    return words, tb.SpanHash(tb.mix(tb.SpanHash(tb.LOWER_VALUES[block.data])(words.starts, words.ends)))


def _plain(block: tb.Block, words: tb.Words, which: range) -> list[bytes]:
    return [block.data[words.starts[i] : words.ends[i]].tobytes().lower() for i in which]


def scan_block(block: tb.Block, windows: Windows) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
    """Per text: number of words, hit windows as word ranges, and the items they come from."""
    words, hashes = _hashed_words(block)
    ranges: list[list[tuple[int, int]]] = [[] for _ in range(len(block))]
    items: list[set[str]] = [set() for _ in range(len(block))]
    for size, (keys, item, start, seen) in windows.by_size.items():
        at = np.arange(len(words.row) - size + 1)
        at = at[words.row[at] == words.row[at + size - 1]] if len(at) else at
        own = hashes(at, at + size)
        maybe = seen[(own >> np.uint64(44)).astype(np.int64)]
        at, own = at[maybe], own[maybe]
        low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
        for i in np.flatnonzero(high > low):
            text, first = words.row[at[i]], int(at[i])
            plain = _plain(block, words, range(first, first + size))
            same = {windows.names[item[k]] for k in range(low[i], high[i]) if windows.words[item[k]][start[k] : start[k] + size] == plain}
            if same:
                items[text] |= same
                ranges[text].append((first - int(words.first[text]), first - int(words.first[text]) + size))
    return np.diff(words.first), ranges, items


def merged_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _scanned(windows, text: Column, earlier: Column | None) -> Column:
    """Column with what a block of items hits in a text, together with what earlier blocks hit."""

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, before = batch if isinstance(batch, tuple) else (batch, None)
            sizes, starts, ends, names, at = [], [], [], [], 0
            for block in tb.blocks(texts):
                n, ranges, items = scan_block(block, windows.value)
                sizes.append(n)
                for own, item in zip(ranges, items, strict=True):
                    if before is not None and (old := before[at].as_py()):
                        own, item = own + list(zip(old["starts"], old["ends"])), item | set(old["items"])
                    at += 1
                    own = merged_ranges(own)
                    starts.append([a for a, _ in own])
                    ends.append([b for _, b in own])
                    names.append(sorted(item))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(starts, _ints), pa.array(ends, _ints), pa.array(names, _strings)],
                ["n_words", "starts", "ends", "items"],
            )

    return found(text) if earlier is None else found(text, earlier)


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "found", item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add a struct column with a text's number of words, hit word ranges [start, end) and hit items.

    Words are runs of letters and digits, ASCII letters in lower case. An item of fewer words than
    ``window`` is one window; one without words hits nothing. A null text has no words, an empty
    benchmark hits nothing, repeated items count once. Every row stays; a column already called
    ``into`` is replaced.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("item IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // BLOCK_CHARS))
    sc = docs.sparkSession.sparkContext
    for i in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == i).orderBy("item", "text").collect()
        windows = sc.broadcast(Windows([(r.item, r.text) for r in rows], window))
        docs = docs.withColumn(into, _scanned(windows, F.col(text), F.col(into) if i else None))
        if i + 1 < n_blocks:
            docs = docs.checkpoint()
    return docs


def n_hit(found: Column) -> Column:
    """Number of words in hit ranges."""
    return F.aggregate(F.zip_with(found.starts, found.ends, lambda a, b: b - a), F.lit(0).cast("bigint"), lambda total, n: total + n)


def is_contaminated(found: Column, percent: int = HIT_PERCENT) -> Column:
    """Whether hit words make up at least ``percent`` percent of a text."""
    return (n_hit(found) > 0) & (100 * n_hit(found) >= percent * found.n_words)


def remove_spans(docs: DataFrame, text: str = "text", found: str = "found") -> DataFrame:
    """Cut the hit ranges out of every text, from the first hit word to the last, and keep the rest as it is."""

    @F.arrow_udf("string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, hits in batches:
            out, at = [], 0
            for block in tb.blocks(texts):
                words = block.words(tb.ALNUM_WORDS)
                for i in range(len(block)):
                    hit, start, kept = hits[at].as_py(), block.starts[i], []
                    for a, b in zip(hit["starts"], hit["ends"]):
                        kept.append(block.data[start : words.starts[words.first[i] + a]].tobytes())
                        start = words.ends[words.first[i] + b - 1]
                    kept.append(block.data[start : block.ends[i]].tobytes())
                    out.append(b"".join(kept).decode() if texts[at].is_valid else None)
                    at += 1
            yield pa.array(out, pa.string())

    return docs.withColumn(text, cut(F.col(text), F.col(found)))
