"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's 64-bit fingerprint sums up its word shingles; documents with few
differing words differ in few bits. To link all fingerprints within ``d``
bits, the search meets in the middle: two fingerprints are within ``d`` bits
exactly when some 64-bit value lies within ``d / 2`` bits of both. So every
distinct fingerprint emits all variants within half the radius, variants are
shuffled together, and fingerprints that meet at a variant are linked.

For ``d = 4`` a fingerprint has 2,081 variants. They are shuffled packed: one
row for each distinct beginning of a variant (211 rows for 20 leading bits),
and the task that receives a beginning unfolds the rest of the variants.

Any two fingerprints that meet at one variant are within ``d`` bits of each
other, so linking each to the smallest one there keeps the components and
grows linearly, however many copies crowd around a document.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components, join_apart
from ledgerline.workspace import cut_lineage

HASH_SEED = 42
#: Variants unfolded at once; 8 bytes each, with a few copies while sorting.
BLOCK = 1 << 20


def _fingerprint(text: str | None, words_per_shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - words_per_shingle + 1)
    line = b" ".join(words)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    ends = (starts[min(words_per_shingle, len(words)) :][:count] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), ends)), np.uint64, count
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, BLOCK // 64):
        bits = np.unpackbits(hashes[at : at + BLOCK // 64].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words_per_shingle: int = 4) -> Column:
    """The SimHash of a text as a signed 64-bit number.

    A-Z count as lower case; words are runs of characters other than ASCII
    white space. Each shingle, repeats included, is hashed with XXH64, and a
    bit is set when more than half of the hashes have it. A text with fewer
    words than a shingle is one shingle; a null or blank text gives 0.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    return simhash(text)


def _flips(bits: int, most: int) -> list[np.ndarray]:
    """For each number of flips up to ``most``, all masks with so many of ``bits`` bits set."""
    return [
        np.array([sum(1 << b for b in chosen) for chosen in combinations(range(bits), n)], dtype=np.uint64)
        for n in range(most + 1)
    ]


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links reduced to one per node: the node and the smallest one it reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            linked = root != np.arange(len(nodes))
            return nodes[linked], nodes[root[linked]]
        root = new


class _Meetings:
    """Finds fingerprints that share a variant, among rows of (beginning, fingerprint)."""

    def __init__(self, radius: int, lead_bits: int):
        self.rest = np.uint64(64 - lead_bits)
        by_flips = _flips(64 - lead_bits, radius)
        # With k flips spent on the beginning, at most radius - k remain for the rest.
        self.masks = [np.concatenate(by_flips[: radius - k + 1]) for k in range(radius + 1)]

    def variants(self, lead: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All variants with these beginnings, and their fingerprints, in blocks."""
        used = np.bitwise_count(lead ^ (prints >> self.rest))
        tail = prints & ((np.uint64(1) << self.rest) - np.uint64(1))
        base = (lead << self.rest) | tail
        for flips, masks in enumerate(self.masks):
            rows = np.flatnonzero(used == flips)
            step = max(1, BLOCK // len(masks))
            for at in range(0, len(rows), step):
                some = rows[at : at + step]
                yield (base[some][:, None] ^ masks).ravel(), np.repeat(prints[some], len(masks))

    def links(self, lead: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links among rows that hold every row of their beginnings.

        More variants than fit a few blocks are dealt with in slices of the
        variants' values, so a crowded beginning needs no more memory.
        """
        used = np.bitwise_count(lead ^ (prints >> self.rest))
        total = sum(int((used == k).sum()) * len(m) for k, m in enumerate(self.masks))
        slices = 1 << max(0, (total // (2 * BLOCK)).bit_length())
        for part in range(slices):
            found = []
            for values, owners in self.variants(lead, prints):
                if slices > 1:
                    mixed = (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
                    keep = mixed % np.uint64(slices) == part
                    values, owners = values[keep], owners[keep]
                found.append((values, owners))
            values, owners = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            new = np.concatenate([[True], values[1:] != values[:-1]])
            if new.all():
                continue
            first = np.minimum.reduceat(owners, np.flatnonzero(new))[np.cumsum(new) - 1]
            apart = np.bitwise_count(first ^ owners)
            linked = (apart > 0) & (apart <= 2 * (len(self.masks) - 1))
            if linked.any():
                yield _roots(owners[linked], first[linked])


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 4, lead_bits: int = 20) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has a column ``fingerprint`` of distinct values. The
    links are real ones, and leave the same components as all pairs would.
    ``max_distance`` is even. More ``lead_bits`` make smaller groups and more
    shuffled rows.
    """
    if max_distance % 2 or not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be an even number up to 8")
    radius = max_distance // 2
    flips = [int(m) for masks in _flips(lead_bits, radius) for m in masks]
    lead = F.shiftrightunsigned("fingerprint", 64 - lead_bits)
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = fingerprints.repartition(tasks, "fingerprint").select(
        "fingerprint", F.explode(F.transform(F.lit(flips).cast("array<bigint>"), lambda m: lead.bitwiseXOR(m))).alias("lead")
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meetings = _Meetings(radius, lead_bits)
        held, rows = [], 0

        def links(lead: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a, b in meetings.links(lead, prints):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

        for batch in batches:
            held.append((batch["lead"].to_numpy().view(np.uint64), batch["fingerprint"].to_numpy().view(np.uint64)))
            rows += len(batch)
            if rows * 10 < BLOCK:
                continue
            lead, prints = (np.concatenate(x) for x in zip(*held))
            whole = int(np.searchsorted(lead, lead[-1]))  # the last beginning may go on in the next batch
            if whole:
                yield from links(lead[:whole], prints[:whole])
            held = [(lead[whole:], prints[whole:])]
            rows = len(lead) - whole
        if rows:
            yield from links(*(np.concatenate(x) for x in zip(*held)))

    return (
        packed.repartition("lead").sortWithinPartitions("lead").mapInArrow(meet, "src long, dst long").distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_shingle: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, one row
    per input row: the smallest id of the component. Rows with a null id are
    kept and never name a component, unless it has no other id. Null, blank
    and empty texts share the fingerprint 0. Other columns are not read.
    """
    prints = cut_lineage(
        docs.select(
            F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), words_per_shingle).alias("fingerprint")
        )
    )
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = join_apart(
        grouped.select("fingerprint", "component"),
        grouped.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    ).select("fingerprint", "component_id")
    return join_apart(prints, named, "fingerprint").select("doc_id", "fingerprint", "component_id")
