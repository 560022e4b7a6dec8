"""Secret scanning with structural confirmation.

Assignments, cloud access keys and long hex strings are reported by their
pattern. Other long base64 or hex strings are reported only when they decode
to something that holds a secret: a private key whose nested lengths fit
exactly, or a signed token whose header and claims parse. A key may stand
anywhere in such a string, since other characters can be joined to it.
Random-looking text that merely resembles base64 is left alone.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{16,})\.([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{16,})")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
ANY_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
# Line ends and slashes are escaped in quoted strings, such as those of JSON files.
BLANK = re.compile(r"\\+[nrt]?|\s+")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----([^-]*)-----END [A-Z ]{0,40}PRIVATE KEY-----")

# The order in which kinds are listed when spans start together.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")
BASE_KINDS = KINDS[:3]

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
OPENSSH = b"openssh-key-v1\0"
# How a sequence tag or the OpenSSH magic starts in either encoding.
BASE64_START = re.compile(r"M[A-P]|b3BlbnNz")
HEX_START = re.compile(r"30|6f70656e", re.IGNORECASE)
HEAD_CHARS = 32


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tag-length-value elements that fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            octets = length & 0x7F
            if not 1 <= octets <= 4 or at + octets > len(data):
                return None
            length, at = int.from_bytes(data[at:at + octets], "big"), at + octets
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are an RSA, EC, PKCS#8 or OpenSSH private key."""
    if data.startswith(OPENSSH):
        return True
    outer = _elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    parts = _elements(outer[0][1])
    if not parts or len(parts) < 2 or parts[0][0] != INTEGER or parts[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in parts]
    rsa = len(parts) >= 9 and set(tags[:9]) == {INTEGER}
    wrapped = len(parts) >= 3 and tags[1:3] == [SEQUENCE, OCTETS] and _elements(parts[1][1]) is not None
    return rsa or wrapped or (tags[1] == OCTETS and parts[0][1] == b"\1")


def _decoded(text: str) -> bytes | None:
    """Base64 in either alphabet, padded or not."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _from_hex(text: str) -> bytes | None:
    return bytes.fromhex(text[:len(text) // 2 * 2])


def _sequence_size(head: bytes) -> int:
    """Bytes of the sequence that starts here, by its own length; 0 unless an integer comes first in it."""
    if len(head) < 2 or head[0] != SEQUENCE:
        return 0
    octets = head[1] & 0x7F if head[1] & 0x80 else 0
    if octets > 4 or head[2 + octets:3 + octets] != bytes([INTEGER]):
        return 0
    return 2 + octets + (int.from_bytes(head[2:2 + octets], "big") if octets else head[1])


def _encoded_keys(text: str, runs: re.Pattern, starts: re.Pattern, decode: Callable[[str], bytes | None], bits: int) -> Iterator[tuple[int, int]]:
    """Bounds of private keys anywhere in runs of characters that hold ``bits`` bits each."""
    for run in runs.finditer(text):
        at, last = run.span()
        while m := starts.search(text, at, last):
            start, at = m.start(), m.start() + 1
            head = decode(text[start:min(start + HEAD_CHARS, last)]) or b""
            if head.startswith(OPENSSH):
                yield start, last
                break
            size = _sequence_size(head)
            end = start - (-8 * size // bits)
            if size and end <= last and is_private_key(decode(text[start:end]) or b""):
                while end < last and text[end] == "=":
                    end += 1
                yield start, end
                at = end


def _json_object(text: str) -> dict | None:
    try:
        value = json.loads(_decoded(text) or b"")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in one text, by start, then kind as listed."""
    spans = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    for m in HEX.finditer(text):
        spans.append((*m.span(), "hex"))
    if "." in text:
        for m in SIGNED_TOKEN.finditer(text):
            if "alg" in (_json_object(m[1]) or ()) and _json_object(m[2]) is not None:
                spans.append((*m.span(), "signed_token"))
    blocks = []
    if "PRIVATE KEY-----" in text:
        for m in KEY_BLOCK.finditer(text):
            if is_private_key(_decoded(BLANK.sub("", m[1])) or b""):
                blocks.append(m.span())
    spans += [(start, end, "private_key") for start, end in blocks]
    keys = [*_encoded_keys(text, ENCODED, BASE64_START, _decoded, 6), *_encoded_keys(text, ANY_HEX, HEX_START, _from_hex, 4)]
    spans += [(start, end, "private_key") for start, end in keys if not any(a <= start < b for a, b in blocks)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [find_spans(text or "") for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"],
                            "spans": [[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in found]})


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and its secrets as an array of (kind, start, end) in characters, end exclusive.

    Reads only ``doc_id`` and ``text``; one row per input row, with an empty
    array for null, empty and clean texts.
    """
    return docs.select("doc_id", "text").mapInPandas(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long>>")
