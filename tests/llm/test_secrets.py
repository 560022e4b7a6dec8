"""Private keys in the forms in which texts hold them. All keys are made up for the test and open nothing."""

from __future__ import annotations

import base64
import json
import re

import pytest

from playerpulse.llm.secrets import find_spans


def element(tag: int, data: bytes) -> bytes:
    size = len(data)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + data


RSA = element(0x30, element(2, b"\0") + b"".join(element(2, bytes(range(i, i + 60))) for i in range(1, 9)))
WRAPPED = element(0x30, element(2, b"\0") + element(0x30, element(6, b"\x2a\x86\x48")) + element(4, RSA))
SHORT = element(0x30, element(2, b"\1") + element(4, bytes(range(32))))
OPENSSH = b"openssh-key-v1\0" + bytes(range(60))


def found(text: str) -> list[str]:
    return [text[a:b] for a, b, kind in find_spans(text) if kind == "private_key"]


def test_key_block_with_escaped_line_ends():
    lines = base64.encodebytes(WRAPPED).decode()
    block = f"-----BEGIN PRIVATE KEY-----\n{lines}-----END PRIVATE KEY-----"
    assert found(block) == [block]
    for text in (json.dumps({"key": block + "\n"}), json.dumps(json.dumps({"key": block})), json.dumps(block).replace("/", "\\/")):
        assert len(found(text)) == 1 and found(text)[0].startswith("-----BEGIN") and found(text)[0].endswith("KEY-----")


@pytest.mark.parametrize("key", [RSA, WRAPPED, SHORT, OPENSSH])
@pytest.mark.parametrize("before", ["", "/", "_", "-", "\\n", "path/Name_MIIMA-"])
def test_key_joined_to_other_characters(key, before):
    for encoded in (base64.b64encode(key).decode(), base64.urlsafe_b64encode(key).decode().rstrip("=")):
        assert found(f"key: {before}{encoded} end") == [encoded]


@pytest.mark.parametrize("key", [RSA, WRAPPED, SHORT, OPENSSH])
def test_key_in_hex_of_either_case(key):
    for encoded in (key.hex(), key.hex().upper()):
        assert found(f"key: {encoded} end") == [encoded]
        assert found(f"key: 0x00{encoded} end") == [encoded]
        plain = [encoded[a:b] for a, b, kind in find_spans(encoded) if kind == "hex"]
        assert plain == re.findall("[0-9a-f]{24,}", encoded)


def test_other_strings_are_left_alone():
    assert found(base64.b64encode(RSA[:-1]).decode()) == found(base64.b64encode(bytes(range(256)) * 20).decode()) == []
    assert found(RSA[:-1].hex().upper()) == []
