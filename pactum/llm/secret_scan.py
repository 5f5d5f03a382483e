"""Secret scanning with structural confirmation of encoded keys and tokens.

Three plain patterns report assignments (``token = "..."``), access key ids
and long hexadecimal strings. Encoded secrets look like any other base64 or
hexadecimal run, so those candidates are decoded and reported only when
their bytes parse as what they claim to be:

* ``key``: a DER structure whose nested lengths fill it exactly and that
  starts as a public or private key does, or an SSH key blob of
  length-prefixed fields;
* ``signed``: a three-part signed token whose header is a JSON object that
  names its algorithm and whose payload is a JSON object.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pactum.llm.spans import Span, digest, in_order, written

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "signed")

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Base64 of a DER sequence starts with "M", of an SSH key field with "AAAA" and of an SSH key file
# with "b3Bl". Lines of a wrapped key belong to one candidate.
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|AAAA|b3Bl)[A-Za-z0-9+/]{20,}(?:\r?\n[A-Za-z0-9+/]{16,})*"
                      r"(?:\r?\n[A-Za-z0-9+/]+)?={0,2}")
_HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{30,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_SSH_MAGIC = b"openssh-key-v1\0"
_SSH_TYPES = (b"ssh-", b"ecdsa-", b"sk-")

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()),
                    ("n_hex", pa.int64()), ("base_sha256", pa.string()), ("spans", pa.string())])


def base_spans(text: str) -> list[Span]:
    """Assignments of 12 or more characters, access key ids of 18 or more, hexadecimal runs of 16 or more."""
    found = []
    lowered = text.lower()
    if any(k in lowered for k in KEYWORDS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return in_order(found, KINDS)


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at ``at``; None if its length doesn't fit."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > end:
            return None
        size, at = int.from_bytes(data[at:at + n]), at + n
        if size < 0x80:
            return None
    return (tag, at, at + size) if at + size <= end else None


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``data[at:end]`` exactly, with sequences checked all the way down."""
    out, todo = [], [(at, end, True)]
    while todo:
        at, end, top = todo.pop()
        while at < end:
            if (e := _element(data, at, end)) is None:
                return None
            if top:
                out.append(e)
            if e[0] in (0x30, 0x31):
                todo.append((e[1], e[2], False))
            at = e[2]
    return out


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence laid out as a key.

    Accepted are ``SEQUENCE { INTEGER version, ... }`` (private keys),
    ``SEQUENCE { SEQUENCE { OID, ... }, BIT STRING }`` (public keys) and
    ``SEQUENCE { SEQUENCE, OCTET STRING }`` (encrypted private keys).
    """
    whole = _element(data, 0, len(data))
    if whole is None or whole[0] != 0x30 or whole[2] != len(data):
        return False
    parts = _elements(data, whole[1], whole[2])
    if not parts or len(parts) < 2:
        return False
    tags = [t for t, _, _ in parts]
    if tags[0] == 0x02:
        return tags[1] in (0x02, 0x04, 0x30)
    return tags[0] == 0x30 and data[parts[0][1]:parts[0][1] + 1] == b"\x06" and tags[1:] in ([0x03], [0x04])


def _fields(data: bytes, at: int, most: int | None = None) -> tuple[list[bytes], int] | None:
    """Length-prefixed fields from ``at`` on, up to ``most`` or the end, and where they end; None if one doesn't fit."""
    fields = []
    while at < len(data) and len(fields) != most:
        size = int.from_bytes(data[at:at + 4])
        if at + 4 + size > len(data):
            return None
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return fields, at


def _is_public_blob(data: bytes) -> bool:
    found = _fields(data, 0)
    return found is not None and len(found[0]) >= 2 and found[0][0].startswith(_SSH_TYPES)


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an SSH key file or a blob of length-prefixed fields that fill it.

    A file names its cipher and key derivation with its options, then holds
    the number of keys, a blob for each and one field of private keys.
    """
    if not data.startswith(_SSH_MAGIC):
        return _is_public_blob(data)
    head = _fields(data, len(_SSH_MAGIC), 3)
    if head is None or len(head[0]) < 3 or not head[0][0] or not head[0][1]:
        return False
    n, keys = int.from_bytes(data[head[1]:head[1] + 4]), _fields(data, head[1] + 4)
    return keys is not None and n > 0 and len(keys[0]) == n + 1 and all(map(_is_public_blob, keys[0][:n])) and len(keys[0][n]) > 0


def _unbase64(text: str, url_safe: bool = False) -> bytes:
    text = re.sub(r"[\r\n=]", "", text)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if url_safe else None, validate=True)
    except (binascii.Error, ValueError):
        return b""


def _json_object(text: str) -> dict:
    try:
        value = json.loads(_unbase64(text, url_safe=True))
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def _key_end(text: str) -> int:
    """How much of a candidate is a key: all of it or, as prose may follow, its first lines. 0 if none is."""
    ends = [m.start() for m in re.finditer(r"\r?\n", text)]
    for end in (len(text), *reversed(ends[-2:])):
        data = _unbase64(text[:end])
        if data and (is_der_key(data) or is_ssh_key(data)):
            return end
    return 0


def confirmed_spans(text: str) -> Iterable[Span]:
    """Encoded candidates whose decoded bytes have the structure of a key or a signed token."""
    for m in _ENCODED.finditer(text):
        if end := _key_end(m[0]):
            yield m.start(), m.start() + end, "key"
    for m in _HEX_DER.finditer(text):
        if len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            yield m.start(), m.end(), "key"
    if "eyJ" in text:
        for m in _SIGNED.finditer(text):
            header, payload, _ = m[0].split(".")
            if isinstance(_json_object(header).get("alg"), str) and _json_object(payload):
                yield m.start(), m.end(), "signed"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or ""
            base = base_spans(text)
            kinds = [k for _, _, k in base]
            spans = in_order([*base, *confirmed_spans(text)], KINDS)
            rows.append((doc_id, *map(kinds.count, BASE_KINDS), digest(written(base)), written(spans)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ARROW.types, strict=True)]
            if rows else [pa.array([], t) for t in _ARROW.types], schema=_ARROW)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in every text of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    One row per input row, also for repeated rows: the number of assignments,
    access key ids and hexadecimal strings, a digest of those base spans, and
    all spans with the confirmed keys and signed tokens. A null text counts
    as empty; a null ``doc_id`` stays null. Texts never leave their task, so
    there is no shuffle.
    """
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(_scan, SCHEMA)
