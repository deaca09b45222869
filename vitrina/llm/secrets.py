"""Secret scans: a keyword automaton finds where a secret may begin, anchored patterns decide.

One pass of an Aho-Corasick automaton over a text gives every place where a telling keyword stands
(``password``, ``AKIA``, ``ghp_`` and so on). Only there does an anchored regular expression look for
the secret itself, so the cost of the many patterns doesn't depend on the length of the text. Tokens
that carry a checksum of their own (the CRC-32 at the end of GitHub and npm tokens) count only if it
is right. Bare hexadecimal keys have no keyword; a plain scan for long runs finds them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame

from vitrina.llm.rows import map_texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

#: Per kind, the keywords in lower case, the pattern anchored at them, and the least length of its last group.
ANCHORED = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (("akia",), r"(AKIA[A-Z0-9]+)", 18),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])", 36),
    "npm": (("npm_",), r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])", 36),
}
LONG_HEX = re.compile(r"[0-9a-f]{16,}")
DIGITS_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
FOLD_ASCII = {i: i + 32 for i in range(65, 91)}


def checksum_fits(body: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of those before."""
    value = 0
    for c in body[-6:]:
        value = value * 62 + DIGITS_62.index(c)
    return value == zlib.crc32(body[:-6].encode())


def find_secrets_in(text: str, automaton: ahocorasick.Automaton, patterns: dict[str, tuple[re.Pattern, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then in the order of KINDS."""
    found = [("hex", m.start(), m.end()) for m in LONG_HEX.finditer(text)]
    folded = text.lower()
    if len(folded) != len(text):  # a letter whose lower case is longer would shift what follows
        folded = text.translate(FOLD_ASCII)
    ends: dict[str, int] = {}
    for start, kind in sorted((end - size + 1, kind) for end, (kind, size) in automaton.iter(folded)):
        if start < ends.get(kind, 0):
            continue
        pattern, least = patterns[kind]
        if m := pattern.match(text, start):
            ends[kind] = m.end()
            if len(m[1]) >= least and (kind in BASE_KINDS or checksum_fits(m[1])):
                found.append((kind, start, m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, secrets) for every row of ``docs``; secrets: array of (kind, start, end), code points, end exclusive.

    Matches of a kind don't overlap, the leftmost wins, and one that proves too short still uses up its
    place. Null and empty texts have no secrets. Repeated rows and null keys are kept as they are.
    """
    def results(_: list, texts: list[str]) -> Iterator[tuple]:
        automaton = ahocorasick.Automaton()
        for kind, (words, _, _) in ANCHORED.items():
            for word in words:
                automaton.add_word(word, (kind, len(word)))
        automaton.make_automaton()
        patterns = {kind: (re.compile(p), least) for kind, (_, p, least) in ANCHORED.items()}
        for t in texts:
            yield ([dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets_in(t, automaton, patterns)],)

    key_type = docs.schema[key].dataType.simpleString()
    return map_texts(docs, key, text, f"key {key_type}, secrets array<struct<kind string, start bigint, end bigint>>", results).withColumnRenamed("key", key)
