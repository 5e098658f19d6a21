"""Secrets in texts, with multipart credentials linked from their parts.

Three kinds are secrets by their form alone: assignments to a password-like
name, access key ids, and long hexadecimal strings. Other parts of a
credential are too common to report on their own: account names, long random
strings, web addresses. Such a weak candidate is reported only where the
parts that complete it stand in the same scope, the run of text between two
blank lines: a name needs a secret, a random string needs a name or key id,
and an address needs both. Parts that overlap don't complete each other.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAME = re.compile(
    r"""(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+_.-]{3,}""",
    re.IGNORECASE | re.ASCII,
)
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: Strings of this form need less proof of being random: most access keys have secrets of 40 characters.
KEY_SECRET = re.compile(r"(?=[a-z+/]*[A-Z0-9])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}")
#: Places inside a word where small letters, capitals and digits take turns; a capital may start a word.
TURN = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])")
#: Characters of a random string for each such place, at most; words, paths and names have more.
PER_TURN = 6
ADDRESS = re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{4,}""")
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "name", "random", "address")
BASE_KINDS = KINDS[:3]

Span = tuple[int, int, int]


class _Parts:
    """Spans of one role by scope; tells whether a scope holds one apart from a given span."""

    def __init__(self, spans: list[Span], breaks: list[int]):
        self.breaks = breaks
        self.ends: dict[int, tuple[int, int]] = {}  # the first end and the last start in each scope
        for start, _, end in spans:
            scope = bisect_left(breaks, start)
            first, last = self.ends.get(scope, (end, start))
            self.ends[scope] = min(first, end), max(last, start)

    def complete(self, span: Span) -> bool:
        start, _, end = span
        found = self.ends.get(bisect_left(self.breaks, start))
        return found is not None and (found[0] <= start or end <= found[1])


def _is_random(word: str) -> bool:
    return bool(KEY_SECRET.fullmatch(word)) or len(TURN.findall(word)) * PER_TURN >= len(word)


def _randoms(text: str, base: list[Span]) -> list[Span]:
    """Random strings in the text between the spans already found."""
    found, done = [], 0
    for start, _, end in [*sorted(base), (len(text), 0, len(text))]:
        if start > done:
            found += [(m.start(), 4, m.end()) for m in RANDOM.finditer(text, done, start) if _is_random(m[0])]
        done = max(done, end)
    return found


def _linked(text: str, base: list[Span]) -> list[Span]:
    """Weak candidates whose complementary parts stand in the same scope."""
    assigned = ":" in text or "=" in text
    names = [(m.start(), 3, m.end()) for m in NAME.finditer(text)] if assigned else []
    owning = [s for s in base if s[1] == 1] + names
    if not owning:
        return []
    randoms = _randoms(text, base)
    secret = [s for s in base if s[1] != 1] + randoms
    if not secret:
        return []
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]
    owners, secrets = _Parts(owning, breaks), _Parts(secret, breaks)
    found = [s for s in names if secrets.complete(s)] + [s for s in randoms if owners.complete(s)]
    addresses = [(m.start(), 5, m.end()) for m in ADDRESS.finditer(text)]
    return found + [s for s in addresses if owners.complete(s) and secrets.complete(s)]


def find_spans(text: str | None) -> list[Span]:
    """All secrets of a text as (start, index in ``KINDS``, end), sorted."""
    if not text:
        return []
    base = []
    if ":" in text or "=" in text:
        base += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    base += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(base + _linked(text, base))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(text: Column) -> Column:
    """``array<struct<kind, start, end>>`` of the secrets in a text, by start, then kind as in ``KINDS``.

    Positions count code points, the end is exclusive. Spans of one kind do
    not overlap, those of different kinds may. Null and empty texts give an
    empty array.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t.as_py())] for t in texts], SPANS
            )

    return spans(text)


def masked(text: Column) -> Column:
    """The text with each secret replaced by its kind in brackets; overlapping secrets become one.

    Texts without secrets, and null, come back as they are.
    """

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_masked(t.as_py()) for t in texts], pa.string())

    return mask(text)


def _masked(text: str | None) -> str | None:
    spans = find_spans(text)
    if not spans:
        return text
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
