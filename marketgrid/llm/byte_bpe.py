"""Byte-level BPE: encoding by a finite-state transducer, and streaming decoding.

Byte pair encoding is a regular function: a sequence of tokens encodes its text exactly if
every two neighbours stay apart under the merges. After each byte, one token ends there in the
encoding of the text so far. Which one depends only on the places from which a token may still
reach further, and on the tokens that end at those places: this is the transducer's state.
States and transitions are built when a text first needs them. A token leaves once the
encodings of all open places agree on it, so lookahead is bounded by the longest tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import filterfalse, takewhile
from struct import pack, unpack_from

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.text_blocks import text_groups, worker_model

# How texts are cut into pieces before encoding: English contractions, words, numbers,
# other signs, white space. \s is written out, since libraries differ on control characters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
# The same pieces, found faster, in texts that hold nothing but ASCII and Latin letters.
LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_TEXT = re.compile(r"[\t\n\r -~" + LATIN[6:] + "]*").fullmatch
LATIN_SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+"
MAX_STEPS = 600_000  # transitions kept
SLOT_BITS = 20
SHORT = 64  # bytes of pieces that are read together
MAX_PIECES = 150_000
LOOKAHEAD = 512  # bytes of one piece after which settled tokens leave
NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def splitter() -> Callable[[str], list[str]]:
    """Function that cuts a text into pieces."""
    latin, any_text = re.compile(LATIN_SPLIT).findall, regex.compile(SPLIT).findall
    return lambda text: latin(text) if LATIN_TEXT(text) else any_text(text)


class Steps:
    """Transitions as arrays: the next state by state and byte, -1 where none is known yet."""

    def __init__(self):
        self.keys, self.states, self.filled = np.full(1 << SLOT_BITS, -1), np.full(1 << SLOT_BITS, -1, np.int32), 0

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self._slots(keys)
        found, held = self.states[at], self.keys[at]
        other = np.flatnonzero(held != keys)
        at, held = at[other], held[other]
        while len(other):
            found[other[held < 0]] = -1
            on = held >= 0
            other, at = other[on], (at[on] + 1) & (len(self.keys) - 1)
            held = self.keys[at]
            same = held == keys[other]
            found[other[same]] = self.states[at[same]]
            other, at, held = other[~same], at[~same], held[~same]
        return found

    def add(self, keys: np.ndarray, states: np.ndarray) -> None:
        """Add transitions with distinct keys that are not known yet."""
        self.filled += len(keys)
        at = self._slots(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.states[at[placed]] = states[placed]
            keys, states, at = keys[~placed], states[~placed], (at[~placed] + 1) & (len(self.keys) - 1)


class Transducer:
    """Encodes pieces of text; tokens come out as packed 32-bit little-endian ids.

    A state is the token that ends here and the open places, oldest first. Each place is (token that ends at it,
    bytes read since); more bytes can make these a token. There are many states, so each is kept as one bytes object: for
    every place the token's number and the count of bytes read since, then the bytes read since the oldest place.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, [None, *token_table(ranks)]
        self.open = {token[:n] for token in ranks for n in range(1, len(token))}
        self.edges = cache(self._edges)
        self._forget()

    def _forget(self) -> None:
        self.states: list[bytes] = []
        self.numbers: dict[bytes, int] = {}
        self.steps, self.slow_steps = Steps(), {}
        self.ids, self.sizes = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        self._number([(None, b"")])

    def _places(self, state: int) -> list[tuple[bytes | None, bytes]]:
        kept = self.states[state]
        longest = unpack_from("<i", kept, 4)[0]
        end = len(kept) - longest
        flat = unpack_from(f"<{end // 4}i", kept)
        return [(self.tokens[token], kept[len(kept) - size :]) for token, size in zip(flat[::2], flat[1::2])]

    def _number(self, places: list[tuple[bytes | None, bytes]]) -> int:
        """Number of a state, and with it the token that ends there."""
        flat = [n for token, part in places for n in (self.ranks[token] + 1 if token else 0, len(part))]
        kept = pack(f"<{len(flat)}i", *flat) + places[0][1]
        if (state := self.numbers.get(kept)) is None:
            state = self.numbers[kept] = len(self.states)
            if state == len(self.ids):
                self.ids, self.sizes = np.append(self.ids, np.zeros_like(self.ids)), np.append(self.sizes, np.zeros_like(self.sizes))
            self.states.append(kept)
            if token := places[-1][0]:
                self.ids[state], self.sizes[state] = self.ranks[token], len(token)
        return state

    def _edges(self, token: bytes, right: bool) -> list[tuple[bytes, int, int]]:
        """Tokens that stand at one edge of ``token`` while merges build it, each with the ranks at which it comes and goes.

        Empty if the merges build something else from these bytes.
        """
        parts = halves = [bytes([b]) for b in token]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            if (low := min(ranks)) == NEVER:
                return []
            halves, i = parts, ranks.index(low)
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
        whole = (token, self.ranks[token] if len(token) > 1 else -1, NEVER)
        if len(token) == 1:
            return [whole]
        return [whole, *((t, comes, min(goes, whole[1])) for t, comes, goes in self.edges(halves[-1 if right else 0], right))]

    def _apart(self, left: bytes | None, token: bytes) -> bool:
        """Whether the merges build ``left`` and ``token`` side by side and never join their edges."""
        starts = self.edges(token, False)
        if left is None or not starts:
            return bool(starts)
        for a, a_comes, a_goes in self.edges(left, True):
            for b, b_comes, b_goes in starts:
                if self.ranks.get(a + b, NEVER) < a_goes and self.ranks[a + b] <= b_goes and a_comes <= b_goes and b_comes < a_goes:
                    return False
        return True

    def _step(self, state: int, byte: int) -> int:
        read = [(token, part + bytes([byte])) for token, part in self._places(state)]
        ending = next(part for token, part in read if part in self.ranks and self._apart(token, part))
        return self._number([*(place for place in read if place[1] in self.open), (ending, b"")])

    def _tokens(self, ends: list[int], at: int) -> list[int]:
        """States in which the tokens up to a place end, read back from it."""
        out = []
        while at:
            out.append(ends[at - 1])
            at -= int(self.sizes[ends[at - 1]])
        return out[::-1]

    def encode_long(self, piece: bytes) -> bytes:
        """Ids of one long piece, read byte by byte; settled tokens leave every ``LOOKAHEAD`` bytes."""
        state, ends, out = 0, [], []
        for at in range(0, len(piece), LOOKAHEAD):
            if at:
                open_now = [self._tokens(ends, len(ends) - len(part)) for _, part in self._places(state)]
                agreed = [same[0] for same in takewhile(lambda same: len(set(same)) == 1, zip(*open_now))]
                out += agreed
                del ends[: int(self.sizes[agreed].sum()) if agreed else 0]
            for byte in piece[at : at + LOOKAHEAD]:
                key = state << 8 | byte
                if (state := self.slow_steps.get(key, -1)) < 0:
                    state = self.slow_steps[key] = self._step(key >> 8, byte)
                ends.append(state)
        return self.ids[out + self._tokens(ends, len(ends))].astype("<i4").tobytes()

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many short pieces. All are read at the same time, a byte of each in every round."""
        if max(self.steps.filled, len(self.slow_steps)) > MAX_STEPS:
            self._forget()
        order = sorted(range(len(pieces)), key=lambda i: -len(pieces[i]))
        data = np.frombuffer(b"".join(pieces[i] for i in order), np.uint8)
        size = np.fromiter((len(pieces[i]) for i in order), np.int64, len(order))
        start = np.cumsum(size) - size
        ends, state = np.zeros(len(data), np.int64), np.zeros(len(order), np.int64)
        for k in range(int(size[0]) if len(size) else 0):
            n = int(np.searchsorted(-size, -k, "left"))  # pieces that have more than k bytes
            keys = state[:n] << 8 | data[start[:n] + k]
            after = self.steps.find(keys).astype(np.int64)
            if len(unknown := np.flatnonzero(after < 0)):
                new, which = np.unique(keys[unknown], return_inverse=True)
                built = np.array([self._step(key >> 8, key & 255) for key in new.tolist()])
                self.steps.add(new, built)
                after[unknown] = built[which]
            state[:n] = ends[start[:n] + k] = after
        # Tokens are read back from the ends of the pieces.
        at, rounds = start + size, []
        left = np.flatnonzero(size)
        while len(left):
            last = ends[at[left] - 1]
            rounds.append((left, self.ids[last]))
            at[left] -= self.sizes[last]
            left = left[at[left] > start[left]]
        count = np.zeros(len(order), np.int64)
        for left, _ in rounds:
            count[left] += 1
        until = np.cumsum(count)
        ids = np.zeros(int(count.sum()), "<i4")
        for k, (left, own) in enumerate(rounds):
            ids[until[left] - 1 - k] = own
        packed, out = ids.tobytes(), [b""] * len(order)
        for i, a, b in zip(order, (4 * (until - count)).tolist(), (4 * until).tolist()):
            out[i] = packed[a:b]
        return out


class Encoder(dict):
    """Encodes whole texts; keeps the ids of pieces seen lately."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.pieces = splitter()

    def _learn(self, pieces: list[str]) -> None:
        raw, ranks = [piece.encode() for piece in pieces], self.transducer.ranks
        short = [i for i, text in enumerate(raw) if text not in ranks and len(text) <= SHORT]
        self.update(zip((pieces[i] for i in short), self.transducer.encode([raw[i] for i in short])))
        for piece, text in zip(pieces, raw):
            if text in ranks:  # also those few tokens that their own merges can't build
                self[piece] = pack("<I", ranks[text])
            elif len(text) > SHORT:
                self[piece] = self.transducer.encode_long(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit little-endian ids of each text."""
        split, new = [self.pieces(text) for text in texts], set()
        for pieces in split:
            new.update(filterfalse(self.__contains__, pieces))
        if len(self) + len(new) > MAX_PIECES:
            self.clear()
            new = set().union(*split)
        self._learn(list(new))
        out = [b"".join(map(self.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > SHORT:
                del self[piece]
        return out


def _utf8_states() -> np.ndarray:
    """Next state by state and byte. In state 0 no character is open.

    In states 1 to 3 so many bytes of one are to come. After some first bytes not every second one is allowed; these have
    states of their own. A byte that doesn't fit starts anew.
    """
    table = np.zeros((8, 256), np.int8)
    table[:, 0xC2:0xE0], table[:, 0xE0:0xF0], table[:, 0xF0:0xF5] = 1, 2, 3
    for first, state, start, end, then in ((0xE0, 4, 0xA0, 0xC0, 1), (0xED, 5, 0x80, 0xA0, 1), (0xF0, 6, 0x90, 0xC0, 2), (0xF4, 7, 0x80, 0x90, 2)):
        table[:, first] = state
        table[state, start:end] = then
    table[2, 0x80:0xC0], table[3, 0x80:0xC0] = 1, 2
    return table


UTF8_STATES = _utf8_states().tolist()


class StreamDecoder:
    """Turns ids into text as they come; the bytes of an unfinished character wait for the next ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.state, self.waiting = tokens, 0, b""

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        new = b"".join(map(self.tokens.__getitem__, ids))
        data = self.waiting + new
        # An unfinished character has three bytes at most, so only these can still matter to the state.
        if len(new) > 3:
            self.state = 0
        for byte in new[-3:]:
            self.state = UTF8_STATES[self.state][byte]
        done = len(data)
        if self.state and not last:
            done = max(i for i in range(max(0, done - 3), done) if data[i] >= 0xC0)
        self.waiting = data[done:]
        return data[:done].decode("utf-8", "replace")


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _ready(name: str, shared: Broadcast) -> tuple[Encoder, list[bytes]]:
    """The encoder of a broadcast vocabulary, kept for the later tasks of a worker process, which then don't read it again."""
    return worker_model(f"transducer {name}", lambda: (Encoder(shared.value), token_table(shared.value)))


def _shared(docs: DataFrame, ranks: dict[bytes, int]):
    """The vocabulary as a broadcast variable, with a name made of its content. Its size is that of the rank file."""
    name = hashlib.sha256(b"".join(b"%d %d " % (len(t), r) + t for t, r in ranks.items())).hexdigest()
    return name, docs.sparkSession.sparkContext.broadcast(ranks)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array; a null or empty text has none.

    Every row stays; a column already called ``into`` is replaced.
    """
    name, shared = _shared(docs, ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, _ = _ready(name, shared)
        for column in texts:
            packed = [ids for texts in text_groups(column) for ids in encoder.encode(texts)]
            ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return docs.withColumn(into, ids(F.col(text).cast("binary")))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "text") -> DataFrame:
    """Add the text that an array of ids stands for; bytes that are no UTF-8 become replacement characters."""
    name, shared = _shared(tokens, ranks)

    @F.arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, table = _ready(name, shared)
        for column in columns:
            yield pa.array([StreamDecoder(table).feed(x.as_py() or (), last=True) for x in column], pa.string())

    return tokens.withColumn(into, texts(F.col(ids)))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "tokens", chunk: int = 50_000) -> DataFrame:
    """Encode every text, decode the ids again, and add a struct with the number of tokens and both digests.

    ``ids_sha256`` is over the ids as 32-bit little-endian integers, ``decoded_sha256`` over the
    decoded bytes. The ids are decoded as a stream of chunks. A null text counts as empty.
    """
    name, shared = _shared(docs, ranks)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, table = _ready(name, shared)
        for column in texts:
            counts, of_ids, of_text = [], [], []
            for packed in (ids for texts in text_groups(column) for ids in encoder.encode(texts)):
                ids = np.frombuffer(packed, "<u4")
                decoder, decoded = StreamDecoder(table), hashlib.sha256()
                for at in range(0, len(ids), chunk):
                    decoded.update(decoder.feed(ids[at : at + chunk].tolist(), last=at + chunk >= len(ids)).encode())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(packed).hexdigest())
                of_text.append(decoded.hexdigest())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(into, digests(F.col(text).cast("binary")))
