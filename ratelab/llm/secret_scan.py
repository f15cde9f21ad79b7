"""Secrets in texts: fixed patterns, then encoded keys confirmed by structure.

A pattern alone says little about a long run of base64 or hex.  Such a run is
decoded and reported only if it parses as what it claims to be: a private key
whose nested lengths add up to its size, or a signed token with a readable
header.  Keys are also found where a text block is written on one line with
``\\n`` for its line ends, or is itself encoded in base64.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratelab.llm.spans import Span, digest, joined
from ratelab.sources.tables import read_table

KINDS = ("assign", "access", "hex")
# Kinds that structure confirms.
CONFIRMED = ("private_key", "ssh_key", "signed_token")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
# Line ends in a block may be written as \n and \r, as in JSON.
_LINE_END = re.compile(r"\s|\\+[nr]")
_BLOCK = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+[nr])++)-----END [A-Z ]*PRIVATE KEY-----")
# Keys, and blocks that start with "-----BEGIN".
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNz|LS0tLS1CRUdJTi)[A-Za-z0-9+/]{30,}+={0,2}")
_ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")
_SSH_MAGIC = b"openssh-key-v1\0"


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three patterns, by start, then kind as in ``KINDS``."""
    found: list[Span] = []
    small = text.lower()
    if any(name in small for name in _NAMES):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and bodies of DER items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at:at + width], "big")
            at += width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def _is_private_key(data: bytes) -> bool:
    """PKCS#8, PKCS#1 or SEC1 private key in DER."""
    outer = _items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = _items(outer[0][1])
    if not parts or len(parts) < 2 or parts[0][0] != 0x02 or len(parts[0][1]) != 1:
        return False
    tags = [tag for tag, _ in parts]
    if tags[1] == 0x30 and len(tags) > 2 and tags[2] == 0x04:
        algorithm = _items(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if tags[1] == 0x04:
        return parts[0][1] == b"\x01" and len(parts[1][1]) >= 16
    return len(tags) >= 9 and set(tags[:9]) == {0x02}


def _is_ssh_key(data: bytes) -> bool:
    """OpenSSH private key: named cipher and KDF, then whole length-marked keys."""
    if not data.startswith(_SSH_MAGIC):
        return False
    at, fields = len(_SSH_MAGIC), 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        if fields == 3:
            size = 0
        if at + 4 + size > len(data):
            return False
        at, fields = at + 4 + size, fields + 1
    return fields >= 6 and at == len(data)


def _decoded(text: str) -> bytes:
    """The bytes of one base64 text, none if it cannot be one."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    if len(text) % 4 == 1 or "=" in text:
        return b""
    return base64.b64decode(text + "=" * (-len(text) % 4))


def _is_signed_token(text: str) -> bool:
    header, payload, _ = text.split(".")
    try:
        head, body = json.loads(_decoded(header)), json.loads(_decoded(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def _key_kind(data: bytes) -> str | None:
    return "private_key" if _is_private_key(data) else "ssh_key" if _is_ssh_key(data) else None


def _blocks(text: str) -> list[Span]:
    """Text blocks that hold a whole private key, or several, each ending with "="."""
    found = []
    for m in _BLOCK.finditer(text):
        kinds = (_key_kind(_decoded(part)) for part in _LINE_END.sub("", m[1]).split("="))
        if kind := next(filter(None, kinds), None):
            found.append((kind, m.start(), m.end()))
    return found


def _encoded_kind(data: bytes) -> str | None:
    """Kind of a key, or of the first one in a text block."""
    if data.startswith(b"-----BEGIN "):
        return next((kind for kind, _, _ in _blocks(data.decode("latin-1"))), None)
    return _key_kind(data)


def confirmed_spans(text: str) -> list[Span]:
    """Encoded keys and signed tokens whose decoded structure is whole."""
    found: list[Span] = []
    if "-----BEGIN " in text:
        found += _blocks(text)
    for m in _BASE64.finditer(text):
        inside = any(a <= m.start() < b for _, a, b in found)
        if not inside and (kind := _encoded_kind(_decoded(m[0]))):
            found.append((kind, m.start(), m.end()))
    in_hex: dict[int, Span] = {}
    for m in (*_HEX.finditer(text), *_ANY_HEX.finditer(text)):
        whole = m[0] if len(m[0]) % 2 == 0 else m[0][:-1]
        if m[0].lower().startswith(("30", binascii.hexlify(_SSH_MAGIC).decode())) and (kind := _key_kind(bytes.fromhex(whole))):
            in_hex.setdefault(m.start(), (kind, m.start(), m.end()))
    found += in_hex.values()
    if "eyJ" in text:
        found += [("signed_token", m.start(), m.end()) for m in _TOKEN.finditer(text) if _is_signed_token(m[0])]
    return found


RESULT_SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
                 "spans string, n_confirmed long")


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = {kind: k for k, kind in enumerate(KINDS + CONFIRMED)}
    for whole in batches:
        for low in range(0, whole.num_rows, 1000):
            batch = whole.slice(low, 1000)
            texts = [x or "" for x in batch.column("text").to_pylist()]
            base = [pattern_spans(x) for x in texts]
            more = [confirmed_spans(x) for x in texts]
            every = [sorted(a + b, key=lambda s: (s[1], order[s[0]])) for a, b in zip(base, more)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *(pa.array([sum(s[0] == kind for s in x) for x in base], pa.int64()) for kind in KINDS),
                 pa.array([digest(x) for x in base], pa.string()),
                 pa.array([joined(x) for x in every], pa.string()),
                 pa.array([len(x) for x in more], pa.int64())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_confirmed"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document.

    Returns ``doc_id``, the number of pattern matches per kind, ``base_sha256``
    over the pattern matches, ``spans`` with all findings and ``n_confirmed``,
    the number of keys and tokens confirmed by their structure.  A null or
    empty text has none.  Each input row gives one row; columns besides
    ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_find, RESULT_SCHEMA)


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every stored document."""
    return find_secrets(read_table(spark, base_dir, "documents"))
