"""Search for credentials in text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

# Where each kind may start (in lower case), and the pattern that must match at that place.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "github", "npm")
BASE = KINDS[:3]
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {c: c + 32 for c in range(65, 91)}


def checksum(body: str) -> str:
    """CRC-32 of a token's body as six base-62 digits, the way such tokens end."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum(match[1]) == match[2]


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def spans(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in order.

    A pattern is tried only where one of its keywords begins, and never inside its own previous match.
    Hexadecimal runs have no keyword, so they are looked for directly.
    """
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow when lower-cased, which would move positions
        lower = text.translate(_LOWER)
    starts = sorted((end - size + 1, kind) for end, (kind, size) in keywords.iter(lower))
    found, free = [], dict.fromkeys(PATTERNS, 0)
    for at, kind in starts:
        if at >= free[kind] and (match := PATTERNS[kind].match(text, at)):
            free[kind] = match.end()
            if _valid(kind, match):
                found.append((at, KINDS.index(kind), match.end()))
    found += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) in code points, end exclusive, ordered by start and kind.

    Kinds: values assigned to names such as password or token, cloud access keys, long hexadecimal runs, and
    service tokens whose last six characters are the right checksum.  Null and empty texts have an empty array.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keywords = automaton()
        for batch in texts:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(text or "", keywords)] for text in batch], dtype=object)

    return docs.withColumn("secrets", scan("text"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    def joined(kinds):
        wanted = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    return found.select("doc_id", *map(count, BASE), F.sha2(joined(BASE), 256).alias("base_sha256"), joined(KINDS).alias("spans"))
