"""Credentials inside texts: patterns, and encoded keys and tokens confirmed by their structure.

Long base64 and hex runs are common in harmless text. A run is reported as a
private key only if it decodes to one: a DER sequence whose parts have the types
and lengths of a key encoding, or the length-prefixed fields of an OpenSSH key.
A dotted triple is reported as a signed token only if its header decodes to a
JSON object that names an algorithm.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode, urlsafe_b64decode
from binascii import Error as DecodeError
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
MIN_ASSIGNED = 8
ROWS_AT_ONCE = 500

# The value is matched at any length first: a short one still uses up its text.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_NAMES = ("passw", "secret", "token", "apikey", "api_key")  # one is in every such match
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_LINE_BREAK = r"(?:\r?\n|\\n)"
_RUN_START = r"(?:(?<=\\n)|(?<![A-Za-z0-9+/])(?!(?<=\\)n))"  # the n of an escaped line break is no part of the run
_BASE64_RUN = re.compile(rf"{_RUN_START}[A-Za-z0-9+/]{{32,}}(?:{_LINE_BREAK}[A-Za-z0-9+/]+)*")
_BASE64_CHARACTER = re.compile(rf"{_LINE_BREAK}|([A-Za-z0-9+/])")
_HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}")
# A header begins with a brace, whose encoding begins so.
_DOTTED = re.compile(r"(?<![A-Za-z0-9_-])(e[w-z0-9_-][A-Za-z0-9_-]{10,})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]{16,}")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH_MAGIC = b"openssh-key-v1\0"


def der_element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the contents of the DER element at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4 or start + width > end:
            return None
        length, start = int.from_bytes(data[start:start + width]), start + width
    return (tag, start, start + length) if start + length <= end else None


def der_parts(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill ``data[start:end]`` exactly; none if the lengths don't add up."""
    parts = []
    while start < end:
        part = der_element(data, start, end)
        if part is None:
            return []
        parts.append(part)
        start = part[2]
    return parts


def _der_key_length(data: bytes) -> int:
    """Bytes of the DER private key that ``data`` begins with, 0 if there is none."""
    whole = der_element(data, 0, len(data))
    if whole is None or whole[0] != SEQUENCE:
        return 0
    parts = der_parts(data, *whole[1:])
    tags = [tag for tag, _, _ in parts]
    named = [i for i in (0, 1) if tags[i:i + 2] == [SEQUENCE, OCTETS]
             and [t for t, _, _ in der_parts(data, *parts[i][1:])][:1] == [OBJECT_ID]]
    rsa = len(tags) >= 9 and set(tags[:9]) == {INTEGER}
    curve = tags[:2] == [INTEGER, OCTETS] and data[parts[0][1]:parts[0][2]] == b"\1" and parts[1][2] - parts[1][1] >= 16
    algorithm = (named == [1] and tags[0] == INTEGER) or (named == [0] and len(tags) == 2)  # plain, encrypted
    return whole[2] if rsa or curve or algorithm else 0


def _openssh_key_length(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` begins with, 0 if there is none."""
    if not data.startswith(OPENSSH_MAGIC):
        return 0
    at = len(OPENSSH_MAGIC)
    for field in ("cipher", "key derivation", "its options", "number of keys", "public key", "private keys"):
        if at + 4 > len(data):
            return 0
        at += 4 if field == "number of keys" else 4 + int.from_bytes(data[at:at + 4])
    return at if at <= len(data) else 0


def private_key_length(data: bytes) -> int:
    """Bytes of the private key that ``data`` begins with, 0 if its structure is not that of one."""
    return _der_key_length(data) or _openssh_key_length(data)


def _encoded_key(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The private key that a base64 run begins with."""
    if text[start] not in "Mb":  # how a sequence and the OpenSSH mark begin
        return
    characters = [m for m in _BASE64_CHARACTER.finditer(text, start, end) if m[1]]
    usable = len(characters) - (len(characters) % 4 == 1)
    length = private_key_length(b64decode("".join(m[1] for m in characters[:usable]) + "=" * (-usable % 4)))
    if length:
        end = characters[-(-4 * length // 3) - 1].end()
        padding = 0
        while padding < -length % 3 and text[end + padding:end + padding + 1] == "=":
            padding += 1
        yield start, end + padding


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    for triple in _DOTTED.finditer(text):
        try:
            header = json.loads(urlsafe_b64decode(triple[1] + "=" * (-len(triple[1]) % 4)))
        except (DecodeError, ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str) and header["alg"].lower() != "none":
            yield triple.span()


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then by kind as listed in ``KINDS``."""
    found = [("access", *m.span()) for m in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    for run in _BASE64_RUN.finditer(text):  # long hex runs are base64 runs too
        found += [("hex", *m.span()) for m in _HEX.finditer(text, *run.span())]
        found += [("private_key", *span) for span in _encoded_key(text, *run.span())]
        for digits in _HEX_RUN.finditer(text, *run.span()):
            if length := private_key_length(bytes.fromhex(digits[0])):
                found.append(("private_key", digits.start(), digits.start() + 2 * length))
    found += [("signed_token", *span) for span in _signed_tokens(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row.

    Places are counted in characters, the end excluded. Kinds: ``assign``, a
    value of 8 and more characters given to a word such as password; ``access``,
    a cloud access key id; ``hex``, 32 and more lower-case hex digits;
    ``private_key`` and ``signed_token``, whose encoding was parsed. Spans of
    different kinds may overlap. Null and empty texts have none. Rows are judged one by one, whatever
    their keys.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    places = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                piece = batch.slice(start, ROWS_AT_ONCE)
                found = [[dict(zip(("kind", "start", "end"), s)) for s in secrets_in(t)] if t else [] for t in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found, places)], ["doc_id", "secrets"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
