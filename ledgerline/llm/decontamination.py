"""Benchmark passages in documents, also with small changes, by counting shared q-grams.

If a passage of a document can be turned into a benchmark text of ``n``
characters by at most ``e`` edits, the two share at least ``n - q + 1 - q * e``
substrings of ``q`` characters, and these lie on neighbouring diagonals
(position in the document less position in the benchmark text). So shared
q-grams are counted in overlapping bands of diagonals, only bands that reach
the bound are kept, and a banded alignment decides on them. A q-gram of the
benchmark text counts once in a band, however often it is repeated there, and
repetitive texts are counted in portions of bounded size.

A document may quote only a part of a benchmark text. So overlapping windows
of half its length are looked for as well, each with its own number of edits.

Case, white space and ASCII punctuation don't count. Most documents share no
q-gram with any benchmark text; a small table of hashes tells this at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 8
#: Edits allowed in a passage, as a share of the benchmark text's length.
EDITS = 0.1
#: The least and most bytes in a window, which is half of its benchmark text, and how many windows overlap.
WINDOW = (60, 200)
OVERLAP = 8
#: Shared q-grams counted at once.
HITS = 1 << 17
FILTER_BITS = 20
#: Benchmark text dealt with at once, in bytes; a larger benchmark takes more passes.
BYTES_PER_PASS = 16 << 20
PIECE = 1 << 20

KEPT = np.ones(256, dtype=bool)
KEPT[:128] = [chr(b).isalnum() for b in range(128)]
DROPPED = bytes(np.flatnonzero(~KEPT).tolist())


def _lower(text: str) -> bytes:
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters have longer lower-case forms; positions must not shift
        lowered = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    return lowered.encode()


def _grams(data: bytes) -> np.ndarray:
    """All substrings of Q bytes, as numbers."""
    return np.ndarray(max(0, len(data) - Q + 1), dtype="<u8", buffer=data, strides=(1,)) if len(data) >= Q else np.zeros(0, "<u8")


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def _ranges(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, ``many`` of them."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


def _distinct(rows: np.ndarray) -> np.ndarray:
    """The distinct columns of a matrix with three rows."""
    low = rows.min(axis=1, initial=0)
    _, b, c = (rows.max(axis=1, initial=0) - low + 1).tolist()
    keys = np.unique(((rows[0] - low[0]) * b + rows[1] - low[1]) * c + rows[2] - low[2])
    return np.stack([keys // (b * c) + low[0], keys // c % b + low[1], keys % c + low[2]])


class PassageIndex:
    """The q-grams of some benchmark texts, and the alignment with a document."""

    def __init__(self, items: list[tuple[int, str]]):
        texts: dict[bytes, list[int]] = {}
        for item, text in items:
            data = _lower(text or "").translate(None, DROPPED)
            if len(data) >= Q:
                texts.setdefault(data, []).append(item)
        self.texts, self.items = list(texts), [sorted(x) for x in texts.values()]
        # What is looked for: first the whole texts, then the windows of each, the last one up to the text's end.
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.window = np.clip(sizes // 2, *WINDOW)
        self.step = self.window // OVERLAP
        self.windows = np.where(sizes > self.window, -(-(sizes - self.window) // self.step) + 1, 0)
        self.first_window = len(sizes) + np.cumsum(self.windows) - self.windows
        text_of = np.repeat(np.arange(len(sizes)), self.windows)
        number = np.arange(len(text_of)) + len(sizes) - self.first_window[text_of]
        self.text_of = np.concatenate([np.arange(len(sizes)), text_of])
        last = (sizes - self.window)[text_of]
        self.starts = np.concatenate([np.zeros_like(sizes), np.minimum(number * self.step[text_of], last)])
        self.sizes = np.concatenate([sizes, self.window[text_of]])
        # A window is allowed its share of its q-grams' number, so that a fifth of them must be shared.
        counted = self.sizes - np.where(np.arange(len(self.sizes)) < len(sizes), 0, Q - 1)
        self.edits = np.minimum((EDITS * counted).astype(np.int64), (self.sizes - Q) // Q)
        self.bounds = self.sizes - Q + 1 - Q * self.edits
        # The fewest shared q-grams with which a text or one of its windows can be found.
        self.least = self.bounds[: len(sizes)].copy()
        np.minimum.at(self.least, text_of, self.bounds[len(sizes) :])
        grams = np.concatenate([_grams(t) for t in self.texts] or [np.zeros(0, "<u8")])
        owner = np.repeat(np.arange(len(self.texts)), [len(t) - Q + 1 for t in self.texts])
        place = np.concatenate([np.arange(len(t) - Q + 1) for t in self.texts] or [np.zeros(0, np.int64)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[_slot(self.grams)] = True

    def _matches(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of ``data`` whose q-gram is in the index, the first of its entries there, and their number."""
        found = [], [], []
        for at in range(0, len(data), PIECE):
            grams = _grams(data[at : at + PIECE + Q - 1])
            some = np.flatnonzero(self.filter[_slot(grams)])
            first = np.searchsorted(self.grams, grams[some])
            many = np.searchsorted(self.grams, grams[some], side="right") - first
            for columns, values in zip(found, (some + at, first, many)):
                columns.append(values[many > 0])
        return tuple(np.concatenate(columns) for columns in found)

    def _parts(self, owner: np.ndarray, place: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Part (whole text or window), band and place in the text of shared q-grams, one row each."""
        parts, places, moved = [owner], [place], [diagonal]
        for back in range(-1, OVERLAP + 2):  # the last window may start earlier than a full step
            number = place // self.step[owner] - back
            inside = np.flatnonzero((number >= 0) & (number < self.windows[owner]))
            part = self.first_window[owner[inside]] + number[inside]
            start = self.starts[part]
            held = (start <= place[inside]) & (place[inside] <= start + self.sizes[part] - Q)
            parts.append(part[held])
            places.append(place[inside][held])
            moved.append((diagonal[inside] + start)[held])
        part = np.concatenate(parts)
        return np.stack([part, np.concatenate(moved) // (self.edits[part] + 1), np.concatenate(places)])

    def _bands(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(part, band) of shared q-grams, and how many different ones of the part each band holds.

        Only texts that share enough q-grams are looked at. A band is counted as soon as the document has passed it.
        """
        places, first, many = self._matches(data)
        distinct, at = np.unique(first, return_index=True)
        shared = np.bincount(self.owner[_ranges(distinct, many[at])], minlength=len(self.texts))
        enough = shared >= self.least
        if not enough.any():
            return np.zeros((0, 2), dtype=np.int64), np.zeros(0, dtype=np.int64)
        entries = np.flatnonzero(enough[self.owner])
        many = np.searchsorted(entries, first + many)
        first = np.searchsorted(entries, first)
        many -= first
        portions = np.flatnonzero(np.diff(np.cumsum(many) // HITS, prepend=0))
        open_, counted = np.zeros((3, 0), dtype=np.int64), []
        for begin, end in zip([0, *portions], [*portions, len(places)]):
            hits = entries[_ranges(first[begin:end], many[begin:end])]
            owner, place = self.owner[hits], self.place[hits]
            new = self._parts(owner, place, np.repeat(places[begin:end], many[begin:end]) - place)
            rows = _distinct(np.concatenate([open_, new], axis=1))
            part, band, _ = rows
            passed = (band + 1) * (self.edits[part] + 1) + self.sizes[part] < (places[end] if end < len(places) else np.inf)
            open_ = rows[:, ~passed]
            counted.append(np.unique(rows[:2, passed], axis=1, return_counts=True))
        bands = np.concatenate([b for b, _ in counted], axis=1).T
        order = np.lexsort((bands[:, 1], bands[:, 0]))
        return bands[order], np.concatenate([n for _, n in counted])[order]

    def _aligned(self, text: bytes, data: bytes, low: int, high: int, most: int) -> tuple[int, int, int] | None:
        """The best passage of ``data`` on the diagonals from low to high: (edits, start, end), within ``most`` edits."""
        low, width = low - most, high - low + 2 * most + 1
        padded = np.zeros(len(text) + width, dtype=np.int16) - 1
        begin, end = max(0, low), min(len(data), low + len(padded))
        padded[begin - low : end - low] = np.frombuffer(data, np.uint8, end - begin, begin)
        steps = np.arange(width)
        # Row i, cell j: edits for the first i characters against a passage that ends before place low + i + j.
        cost, start = np.zeros(width, dtype=np.int64), low + steps
        for i, c in enumerate(text):
            here = cost + (padded[i : i + width] != c)
            above = np.append(cost[1:] + 1, most + len(text))
            take = above < here
            start = np.where(take, np.append(start[1:], 0), start)
            here = np.where(take, above, here)
            best = np.minimum.accumulate((here - steps) * width + steps)  # leave out characters of the document
            source = best % width
            cost, start = here[source] + steps - source, start[source]
            if cost.min() > most:
                return None
        j = int(cost.argmin())
        return int(cost[j]), int(max(0, start[j])), int(min(len(data), low + len(text) + j))

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of a passage for every benchmark text found; places in code points.

        It is the best passage for the whole text, or else one for the window that shares most with the document.
        """
        if not text or not self.texts:
            return []
        lowered = _lower(text)
        data = lowered.translate(None, DROPPED)
        bands, counts = self._bands(data)
        if not len(bands):
            return []
        best: dict[int, tuple[int, int, int]] = {}
        failed: dict[int, bytes] = {}
        counts = counts + np.concatenate([np.where((bands[1:] == bands[:-1] + [0, 1]).all(axis=1), counts[1:], 0), [0]])
        likely = np.flatnonzero(counts >= self.bounds[bands[:, 0]])
        whole = bands[likely, 0] < len(self.texts)
        windows = likely[~whole]
        for n in [*likely[whole].tolist(), *windows[np.argsort(-counts[windows], kind="stable")].tolist()]:
            part, band = bands[n].tolist()
            owner, most, start = int(self.text_of[part]), int(self.edits[part]), int(self.starts[part])
            if owner in best and (part >= len(self.texts) or not best[owner][0]):
                continue  # no later passage is better
            sought = self.texts[owner][start : start + int(self.sizes[part])]
            low, high = band * (most + 1), (band + 2) * (most + 1) - 1
            passage = data[max(0, low - most) : high + most + len(sought)]
            if failed.get(part) == passage:
                continue  # as in the many equal passages of a repetitive document
            found = self._aligned(sought, data, low, high, most)
            if not found:
                failed[part] = passage
            if found and (owner not in best or found < best[owner]):
                best[owner] = found
        if not best:
            return []
        raw = np.frombuffer(lowered, np.uint8)
        places = (np.cumsum((raw & 0xC0) != 0x80) - 1)[KEPT[raw]]  # code point of each byte kept
        return sorted(
            (item, int(places[start]), int(places[end - 1]) + 1, edits)
            for owner, (edits, start, end) in best.items()
            for item in self.items[owner]
        )


FOUND = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def _passages(text: Column, index) -> Column:
    """The benchmark texts of one broadcast index that a document holds."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in ("start", "end", "edits"))]))

    @F.arrow_udf(FOUND)
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [index.value.find(t.as_py()) for t in texts]
            yield pa.array([[dict(zip(("item_id", "start", "end", "edits"), f)) for f in x] for x in found], kind)

    return passages(text)


def benchmark_passages(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark texts that a document holds or quotes at length, with the place of each and its number of edits.

    Half of a text is enough, or 200 letters and digits of a long one and 60 of
    a short one; place and edits are then those of that part.

    ``benchmark`` has ``item_id`` and ``text``. Equal texts are all reported.
    Texts that are null or have fewer than 8 letters and digits are never
    found. Null and empty documents hold none. The benchmark is brought to
    every task in slices of bounded size.
    """
    spark = benchmark.sparkSession
    known = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // BYTES_PER_PASS)
    parts = []
    for part in range(slices):
        own = known.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == part).collect()
        shared = spark.sparkContext.broadcast(PassageIndex([(r.item_id, r.text) for r in own]))
        parts.append(_passages(text, shared))
    return F.concat(*parts) if parts else F.array().cast(FOUND)
