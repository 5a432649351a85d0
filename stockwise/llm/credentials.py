"""Secrets in text, the encoded ones confirmed by decoding and parsing them.

Assignments, access key ids and long hexadecimal strings are reported by
pattern.  Encoded keys and signed tokens are reported only when their
base64 or hexadecimal content decodes to what it claims to be: a key
structure whose nested lengths add up, or a token header that names its
signature algorithm.
"""

from __future__ import annotations

import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwise.llm.spans import Span, in_order

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token")

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
_ENCODED = re.compile(
    r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nr]))"
    r"(?:30[0-9A-Fa-f]{62,}+|M[A-Za-z0-9+/]{43,}+={0,2}|b3BlbnNz[A-Za-z0-9+/]{40,}+={0,2})"
)
_ARMOURED = re.compile(r"-----BEGIN ([A-Z ]{0,40}+)-----([A-Za-z0-9+/=\s\\]++)-----END \1-----")
#: Line breaks and slashes as JSON and .env files write them.
_ESCAPE = re.compile(r"\\++[nr]?")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")

_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30


def _decoded(text: str) -> bytes | None:
    text = "".join(text.split())
    try:
        if re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", text):
            return bytes.fromhex(text)
        text = text.rstrip("=").replace("-", "+").replace("_", "/")
        return binascii.a2b_base64(text + "=" * (-len(text) % 4), strict_mode=True)
    except ValueError:
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged elements that fill ``data`` exactly, or None when a length does not add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes | None) -> bool:
    """Whether bytes are a private key: a version and then key parts, all lengths nested correctly."""
    if not data:
        return False
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while fields < 3 and at + 4 <= len(data):
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            fields += 1
        return fields == 3 and at <= len(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    parts = _elements(outer[0][1])
    if not parts or len(parts) < 2 or parts[0][0] != _INTEGER or parts[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in parts]
    wrapped = tags[1:3] == [_SEQUENCE, _OCTETS] and _elements(parts[1][1]) is not None
    numbers = len(tags) >= 6 and set(tags) == {_INTEGER}
    return wrapped or numbers or tags[1] == _OCTETS


def is_signed_token(text: str) -> bool:
    """Whether dotted base64 parts begin with a header that names a signature algorithm."""
    try:
        header = json.loads(_decoded(text.split(".")[0]) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[Span]:
    text = text or ""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [
        ("private_key", *m.span()) for m in _ARMOURED.finditer(text) if is_private_key(_decoded(_ESCAPE.sub("", m[2])))
    ]
    armoured = [(start, end) for kind, start, end in found if kind == "private_key"]
    found += [
        ("private_key", *m.span()) for m in _ENCODED.finditer(text)
        if not any(start <= m.start() < end for start, end in armoured) and is_private_key(_decoded(m[0]))
    ]
    found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    return in_order(found, KINDS)


def secret_spans(text: Column) -> Column:
    """Every secret in a whole text, by start; none for null."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_secrets(t.as_py())] for t in texts],
            pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})),
        )

    return find(text)
