import base64
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pactum.llm import secret_scan as S
from pactum.llm.spans import digest

# All keys and tokens below are made up for the tests and open nothing.


def _der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


PRIVATE = _der(0x30, _der(2, b"\0"), *[_der(2, b"\x11" * 90) for _ in range(3)])
PUBLIC = _der(0x30, _der(0x30, _der(6, b"\x2a\x86\x48"), b"\x05\0"), _der(3, b"\0" + b"\x22" * 64))


def _b64(value):
    return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


TOKEN = f"{_b64({'alg': 'none', 'typ': 'JWT'})}.{_b64({'sub': 'made up'})}.c2lnbmF0dXJl"


def _field(data):
    return len(data).to_bytes(4) + data


# An SSH key file made up for the test: no cipher, one public key, and bytes in place of the private one.
SSH_FILE = b"openssh-key-v1\0" + _field(b"none") * 2 + _field(b"") + (1).to_bytes(4) + \
    _field(_field(b"ssh-ed25519") + _field(b"p" * 32)) + _field(b"s" * 136)


def _plain(text):
    """The base patterns as they are stated, with no shortcuts."""
    out = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         text, re.I | re.A):
        out += [(m.start(), 0, m.end(), "assign")] * (len(m[2]) >= 12)
    for m in re.finditer(r"AKIA[A-Z0-9]+", text):
        out += [(m.start(), 1, m.end(), "access")] * (len(m[0]) >= 18)
    for m in re.finditer(r"[0-9a-f]+", text):
        out += [(m.start(), 2, m.end(), "hex")] * (len(m[0]) >= 16)
    return [(s, e, k) for s, _, e, k in sorted(out)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["token", "TOKEN", "secret", "api_key", "=", ":", " ", '"', "AKIA", "ABCDEFGH12345678",
                                 "0123456789abcdef", "ff", "x", "é", "\n", "K", "password"]), max_size=14).map("".join))
def test_base_spans_equal_the_stated_patterns(text):
    assert S.base_spans(text) == _plain(text)


@pytest.mark.parametrize("text,kind", [
    (base64.b64encode(PRIVATE).decode(), "key"),
    ("\n".join(re.findall(".{1,64}", base64.b64encode(PRIVATE).decode())), "key"),
    (base64.b64encode(PUBLIC).decode(), "key"),
    (PUBLIC.hex(), "key"),
    (base64.b64encode(b"\0\0\0\x07ssh-rsa\0\0\0\x03\1\0\1\0\0\0\x10" + b"k" * 16).decode(), "key"),
    (base64.b64encode(SSH_FILE).decode(), "key"),
    (TOKEN, "signed"),
])
def test_encoded_secrets_are_confirmed_by_structure(text, kind):
    assert list(S.confirmed_spans(f"see {text} here")) == [(4, 4 + len(text), kind)]


@pytest.mark.parametrize("text", [
    base64.b64encode(PRIVATE[:-3]).decode(), base64.b64encode(b"0" * 60).decode(), base64.b64encode(b"openssh-key-v1\0" + b"garbage" * 9).decode(),
    base64.b64encode(SSH_FILE[:-9]).decode(), "M" + "A" * 60,
    "eyJabc.eyJabc.abc", f"{_b64({'typ': 'x'})}.{_b64({'a': 1})}.abc", "30" * 20, ""])
def test_lookalikes_are_not_reported(text):
    assert list(S.confirmed_spans(text)) == []


def test_every_row_gets_a_result(spark):
    rows = [(1, 'token = "0123456789abcdef0123"', "x"), (2, None, "x"), (3, "", None), (None, "plain", "x"),
            (1, 'token = "0123456789abcdef0123"', "x"), (4, "é " * 200_000 + TOKEN, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((tuple(r) for r in S.scan_secrets(df).collect()), key=repr)
    hit = "assign:0:29,hex:9:29"
    assert got == sorted([
        (1, 1, 0, 1, digest(hit), hit), (1, 1, 0, 1, digest(hit), hit), (2, 0, 0, 0, digest(""), ""),
        (3, 0, 0, 0, digest(""), ""), (None, 0, 0, 0, digest(""), ""),
        (4, 0, 0, 0, digest(""), f"signed:400000:{400000 + len(TOKEN)}")], key=repr)
    assert S.scan_secrets(df.limit(0)).collect() == []
