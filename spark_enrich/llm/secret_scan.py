"""Search for credentials in document texts.

One Aho-Corasick pass over a text finds the keywords that credentials carry; a pattern is
then tried only where its keyword stands. Tokens that embed a checksum of themselves are
reported only if the checksum is right. Long hexadecimal strings have no keyword, so their
pattern reads the whole text.

The scan works row by row: no shuffle, and memory bounded by one Arrow batch.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def base62_crc32(body: str) -> str:
    """The six-character checksum that tokens of these kinds end with."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _checksum_holds(match: re.Match) -> bool:
    return base62_crc32(match[1]) == match[2]


# Keyword (lower case) -> kind; kind -> pattern and the test that a match must pass.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "api_key": "assign", "apikey": "assign",
    "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
    "npm_": "npm",
}
RULES: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 6),
    "access": (ACCESS, lambda m: len(m[0]) >= 20),
    "github": (GITHUB, _checksum_holds),
    "npm": (NPM, _checksum_holds),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for keyword, kind in KEYWORDS.items():
        automaton.add_word(keyword, (len(keyword), kind))
    automaton.make_automaton()
    return automaton


_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every credential, ordered by start and then kind; null counts as empty.

    Matches of one kind do not overlap: the leftmost wins, also over one it ends up
    failing its test. Positions are code points, ends exclusive.
    """
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # some letters grow when lower-cased, which would shift positions
        lowered = text.translate(_UPPER_TO_LOWER)
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    searched_to = dict.fromkeys(RULES, 0)
    for last, (length, kind) in _automaton().iter(lowered):
        start = last - length + 1
        if start < searched_to[kind]:
            continue
        pattern, valid = RULES[kind]
        if match := pattern.match(text, start):
            searched_to[kind] = match.end()
            if valid(match):
                found.append((start, match.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_spans(text: Column) -> Column:
    """Struct of ``spans`` (``kind:start:end``, comma-joined), counts per kind and a digest of the keyword-and-hex kinds."""

    @F.pandas_udf("spans string, n_assign long, n_access long, n_hex long, n_checked_tokens long, base_sha256 string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for one in texts:
            spans = find_secrets(one)
            kinds = [s[2] for s in spans]
            base = _listed([s for s in spans if s[2] in ("assign", "access", "hex")])
            rows.append((_listed(spans), kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                         kinds.count("github") + kinds.count("npm"), hashlib.sha256(base.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["spans", "n_assign", "n_access", "n_hex", "n_checked_tokens", "base_sha256"])

    return scan(text)
