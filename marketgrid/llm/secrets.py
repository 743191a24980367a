"""Secret scans: pattern matches, and encoded keys and tokens confirmed by their structure.

A run of base64 or hex characters proves nothing. Runs long enough are decoded, and only
reported if what they hold is built like a key: ASN.1 values whose nested lengths fill the
data exactly, SSH key fields with matching lengths, or a signed token whose header names its algorithm.

A base64 key may go on over several lines, indented or not, or over line breaks written as ``\\n`` in
a string. It ends where its own lengths say, whatever text follows.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.text_blocks import plain_texts

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "token", "key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED_TOKEN = re.compile(r"ey(?<![A-Za-z0-9_-]ey)[A-Za-z0-9_-]{14,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
# Base64 of a sequence starts with M, of a public SSH key with A, of a private one with b. The n of a written \n is not part of it.
KEY_START = re.compile(r"[MAb](?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))[A-Za-z0-9+/]{39,}")
KEY_LINE = re.compile(r"(?:[\x20\t]*(?:(?:\\+r)?\\+n|\r?\n)[\x20\t]*)?([A-Za-z0-9+/]+)")
PADDING = re.compile("={0,2}")
MIN_KEY_CHARS = 40
HEX_KEY = re.compile(r"[0-9a-fA-F]{64,}")

# ASN.1 tags that keys and certificates are made of; 0x20 marks values made of other values.
INTEGER, SEQUENCE = 0x02, 0x30
PLAIN_TAGS = {0x01, 0x02, 0x03, 0x04, 0x05, 0x06, 0x0C, 0x13, 0x16, 0x17, 0x18}

SSH_PRIVATE = b"openssh-key-v1\0"
SSH_NAMES = (b"ssh-", b"ecdsa-", b"sk-")


def _value(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag and extent of the ASN.1 value at a position, if its length fits."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > end:
            return None
        size, at = int.from_bytes(data[at : at + n]), at + n
    return (tag, at, at + size) if at + size <= end else None


def is_asn1_key(data: bytes) -> bool:
    """A sequence over all the data, whose nested values fill it exactly and hold an integer or a named algorithm."""
    outer = _value(data, 0, len(data))
    if not outer or outer[0] != SEQUENCE or outer[2] != len(data):
        return False
    open_values, tags = [outer[1:]], []
    while open_values:
        at, end = open_values.pop()
        while at < end:
            inner = _value(data, at, end)
            if not inner or not (inner[0] in PLAIN_TAGS or inner[0] & 0x20):
                return False
            tags.append(inner[0])
            if inner[0] & 0x20:
                open_values.append(inner[1:])
            at = inner[2]
    return len(tags) >= 2 and bool({INTEGER, 0x06} & set(tags))


def _field_ends(data: bytes, at: int = 0) -> list[int]:
    """Where the SSH fields from a position on end, as far as they fit."""
    ends = []
    while at + 4 <= len(data) and (at := at + 4 + int.from_bytes(data[at : at + 4])) <= len(data):
        ends.append(at)
    return ends


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key, or public key fields whose lengths fill the data."""
    return data.startswith(SSH_PRIVATE) or (data[4:].startswith(SSH_NAMES) and len(data) in _field_ends(data)[1:])


def _private_key_size(data: bytes) -> int:
    """Length of an OpenSSH private key: three fields, the number of keys, a field for each and one for the secret parts."""
    head = _field_ends(data, len(SSH_PRIVATE))[:3]
    if len(head) == 3:
        n = int.from_bytes(data[head[2] : head[2] + 4])
        ends = _field_ends(data, head[2] + 4)
        if n < len(ends):
            return ends[n]
    return len(data)


def is_signed_token(text: str) -> bool:
    """A JSON Web Token: its header decodes to an object that names an algorithm, its payload to an object."""
    parts = []
    for part in text.split(".")[:2]:
        try:
            parts.append(json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))))
        except (ValueError, RecursionError):
            return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def _decoded(plain: str) -> bytes:
    """Bytes of base64 text without padding; a last character that makes no byte is left out."""
    plain = plain[: len(plain) - (len(plain) % 4 == 1)]
    return base64.b64decode(plain + "=" * (-len(plain) % 4))


def _n_chars(size: int) -> int:
    return -(-size * 4 // 3)


def _key_lines(text: str, at: int, n: int) -> list[tuple[int, int]]:
    """Spans of the next ``n`` base64 characters, or of as many as there are, line by line."""
    lines = []
    while n > 0 and (line := KEY_LINE.match(text, at)):
        start, at = line.span(1)
        lines.append((start, min(at, start + n)))
        n -= at - start
    return lines


def _key_end(text: str, start: int) -> int | None:
    """Where the base64 key that starts at a position ends, without padding; None if there is none."""
    head = _decoded(text[start : start + 16])
    if head[0] == SEQUENCE:
        outer = _value(head, 0, len(text))
        if not outer or _n_chars(outer[2]) < MIN_KEY_CHARS:
            return None
        lines = _key_lines(text, start, _n_chars(outer[2]))
        return lines[-1][1] if is_asn1_key(_decoded("".join(text[a:b] for a, b in lines))) else None
    if not (SSH_PRIVATE.startswith(head) or head[4:].startswith(SSH_NAMES)):
        return None
    lines = _key_lines(text, start, len(text))
    data = _decoded("".join(text[a:b] for a, b in lines))
    if data.startswith(SSH_PRIVATE):
        return _key_lines(text, start, _n_chars(_private_key_size(data)))[-1][1]
    # Types of public keys differ in their number of fields, but the last field ends with a line.
    fields, n, end = set(_field_ends(data)[1:]), 0, None
    for a, b in lines:
        n += b - a
        if n * 3 // 4 in fields:
            end = b
    return end


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while m := KEY_START.search(text, at):
        at = m.end()
        if end := _key_end(text, m.start()):
            at = PADDING.match(text, end).end()
            yield m.start(), at


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in characters, ordered by start and then by kind as in ``KINDS``."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    found += [(*m.span(), "token") for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    found += [(*span, "key") for span in _encoded_keys(text)]
    for m in HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and (is_asn1_key(data := bytes.fromhex(m[0])) or is_ssh_key(data)):
            found.append((*m.span(), "key"))
    return sorted(set(found), key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def scan(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text as an array of (start, end, kind), in characters, end exclusive.

    A null or empty text has none; bytes that are no UTF-8 count as replacement characters. Every row stays; a column already called ``into`` is replaced.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    @F.arrow_udf("array<struct<start:int,end:int,kind:string>>")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([[dict(zip(("start", "end", "kind"), span)) for span in find_secrets(x)] for x in plain_texts(column)], kind)

    return docs.withColumn(into, found(F.col(text).cast("binary")))
