"""Packing documents into training sequences of bounded length, by a grouping genetic algorithm.

A solution is a grouping of pieces into sequences. Crossover injects whole
well-filled sequences of one solution into another, takes out the sequences
that then hold a piece twice, and puts the displaced pieces back by best fit,
longest first.

Pieces are dealt into blocks of bounded size. Several islands, each a task of
its own, evolve solutions for a block and send their best one to the next
island. A block that needs no more sequences than its summed lengths demand is
done at once. Each block then leaves its emptiest sequence open; the pieces of
these are packed together in the same way, until one block holds them all. So
hardly any room is lost to the division into blocks.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.recent import Recent
from ledgerline.workspace import cut_lineage

#: Pieces per block; with many short pieces there are more, so that a block fills at least about this many sequences.
BLOCK = 4000
SEQUENCES = 20
#: Islands per block, and solutions per island.
ISLANDS = 3
SOLUTIONS = 6
#: How often the islands exchange their best solutions, and the children each has between.
MIGRATIONS = 2
CHILDREN = 30

#: Words whose tokens a worker remembers.
WORDS = 600_000
#: Texts encoded together.
TOGETHER = 1000


#: Marks that are tokens of their own when they follow a word of letters.
MARKS = ".,;:!?"
ENDINGS = frozenset(MARKS)


class Encoder:
    """A tokenizer that drops white space and lets no token reach across it, so that each distinct word is encoded once."""

    def __init__(self, file: bytes):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer, self.plain = Tokenizer.from_buffer(file), Tokenizer.from_buffer(file)
        for tokenizer in (self.tokenizer, self.plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # Words of the letters a to z need no normalizing and no splitting, which take almost half of the time.
        self.plain.normalizer, self.plain.pre_tokenizer = None, WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: Recent[str, bytes] = Recent(WORDS)

    def _each(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known.new[word] = np.array(found.ids, dtype="<u4").tobytes()

    def _together(self, words: list[str]) -> None:
        """Words of the letters a to z, encoded as one text, which is faster; the tokens that end a word tell them apart."""
        for at in range(0, len(words), 500):
            some = words[at : at + 500]
            found = self.plain.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(found[0].ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            whole = ids.tobytes()
            self.known.new.update(zip(some, [whole[a:b] for a, b in zip([0, *ends], ends)]))

    def _learn(self, words: list[str]) -> None:
        """Have the tokens of all these words in ``known.new``."""
        self.known.forget()
        ids = self.known.new
        plain, marked, others = set(), [], []
        for word in self.known.missing(words):
            if word.isascii() and word.isalpha() and word.islower():
                plain.add(word)
            elif word[-1:] in ENDINGS and normalize("NFC", word.rstrip(MARKS)).lower().isalpha():
                marked.append(word)
            else:
                others.append(word)
        new = self.known.missing({part for word in marked for part in (word.rstrip(MARKS), word[len(word.rstrip(MARKS)) :])})
        for word in new.difference(plain, others):
            plain.add(word) if word.isascii() and word.isalpha() and word.islower() else others.append(word)
        self._together(list(plain))
        self._each(others)
        for word in marked:
            letters = word.rstrip(MARKS)
            ids[word] = ids[letters] + ids[word[len(letters) :]]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; null counts as empty."""
        texts = pc.replace_substring(texts.fill_null(""), "\n", " ")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are not found in other letters' case
            texts = pc.ascii_lower(texts)
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        # One string is far faster to hand over to Python than many.
        together = pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), " ")
        distinct = together[0].as_py().split(" ")
        self._learn(distinct)
        found = [self.known.new[word] for word in distinct]
        ids = np.frombuffer(b"".join(found), dtype="<u4")
        counts = np.array([len(i) // 4 for i in found], dtype=np.int64)
        starts = np.cumsum(counts) - counts
        place = words.indices.to_numpy()
        sizes = counts[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        whole = ids[np.repeat(starts[place] - ends[:-1], sizes) + np.arange(ends[-1])]
        borders = ends[np.cumsum(np.concatenate([[0], split.value_lengths().to_numpy()]))]
        return (whole[a:b] for a, b in zip(borders[:-1], borders[1:]))


@functools.lru_cache(maxsize=1)
def _encoder(file: bytes) -> Encoder:
    return Encoder(file)


def token_pieces(text: Column, tokenizer_file: str, end: int, capacity: int) -> Column:
    """A text's tokens in pieces, ``array<struct<piece, start, length, ids>>``.

    ``tokenizer_file`` names a file of the tokenizers library, of a kind that
    drops white space and marks the ends of words. The token ``end`` follows the text. A text with more
    than ``capacity`` tokens is cut into pieces of that many; the last may be
    shorter. ``ids`` are unsigned 32-bit numbers, least byte first. A null
    text counts as empty and has one piece, with the end token alone.
    """
    with open(tokenizer_file, "rb") as f:
        file = f.read()
    last = np.array([end], dtype="<u4")
    kind = "array<struct<piece:int,start:long,length:int,ids:binary>>"

    @F.arrow_udf(kind)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(file)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                counts, starts, ids = [0], [], []
                for found in encoder.encode(batch[at : at + TOGETHER]):
                    own = range(0, len(found) + 1, capacity)
                    found = np.concatenate([found, last]).tobytes()
                    counts.append(len(own))
                    starts += own
                    ids += [found[4 * start : 4 * (start + capacity)] for start in own]
                place = np.array(starts, dtype=np.int64)
                columns = [
                    pa.array((place // capacity).astype(np.int32)),
                    pa.array(place),
                    pa.array(np.array([len(i) // 4 for i in ids], dtype=np.int32)),
                    pa.array(ids, pa.binary()),
                ]
                made = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
                yield pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), made)

    return pieces(text)


def best_fit(sizes: np.ndarray, items: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Put ``items`` into bins, in the order given: each into the fullest with room for it, else into a new one.

    ``bins`` holds the bin of each item, -1 for those that have none yet.
    """
    placed = bins >= 0
    fill = np.bincount(bins[placed], weights=sizes[placed]).astype(np.int64)
    by_room = defaultdict(list)
    for b, room in enumerate((capacity - fill).tolist()):
        by_room[room].append(b)
    rooms = sum(1 << room for room in by_room)  # bit r is set if a bin with room r is there
    bins, count = bins.copy(), len(fill)
    for item, size in zip(items.tolist(), sizes[items].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b, count = capacity, count, count + 1
        bins[item] = b
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def cost(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """The number of bins, less the mean square of how full they are: full bins beside an empty one beat even ones."""
    fill = np.bincount(bins, weights=sizes) / capacity
    return len(fill) - float(fill @ fill) / len(fill)


def crossed(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``one`` with some whole, well-filled bins of ``other`` in it."""
    fullest = np.argsort(-np.bincount(other, weights=sizes), kind="stable")
    fullest = fullest[: max(1, len(fullest) // 2)]
    taken = np.zeros(other.max() + 1, dtype=bool)
    taken[rng.choice(fullest, rng.integers(1, 2 + len(fullest) // 10), replace=False)] = True
    injected = taken[other]
    broken = np.zeros(one.max() + 1, dtype=bool)
    broken[one[injected]] = True
    homeless = broken[one] & ~injected
    bins = np.where(injected, other + len(broken), one)
    bins[~homeless] = np.unique(bins[~homeless], return_inverse=True)[1]
    bins[homeless] = -1
    return best_fit(sizes, np.flatnonzero(homeless), bins, capacity)


def founders(sizes: np.ndarray, capacity: int, rng: np.random.Generator, count: int) -> list[np.ndarray]:
    """First solutions: best fit with the longest first, then with lengths a little off in the order."""
    none = np.full(len(sizes), -1)
    orders = [np.arange(len(sizes)), *(np.argsort(-sizes * rng.uniform(0.8, 1.2, len(sizes))) for _ in range(count - 1))]
    return [best_fit(sizes, order, none, capacity) for order in orders]


def evolved(sizes: np.ndarray, solutions: list[np.ndarray], capacity: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The best solutions after ``CHILDREN`` crossings, the best first. It ends early when no bin can be saved."""
    least = -(-int(sizes.sum()) // capacity)
    ranked = sorted(((cost(sizes, s, capacity), n, s) for n, s in enumerate(solutions)), key=lambda r: r[:2])
    for n in range(len(solutions), len(solutions) + CHILDREN):
        if math.ceil(ranked[0][0]) <= least or len(ranked) < 2:
            break
        one, other = rng.choice(len(ranked), 2, replace=False)
        child = crossed(sizes, ranked[one][2], ranked[other][2], capacity, rng)
        ranked.append((cost(sizes, child, capacity), n, child))
        ranked.sort(key=lambda r: r[:2])
        ranked = ranked[:SOLUTIONS]
    return [s for *_, s in ranked]


_STATE = "block long, island int, sizes binary, bins binary, cost double"


def _in_order(items: pa.Table) -> pa.Table:
    """A block's pieces, the longest first: the order in which solutions list them."""
    return items.take(pc.sort_indices(items, [("size", "descending"), ("number", "ascending")]))


def _state(block: int, island: int, sizes: np.ndarray, solutions: list[np.ndarray], capacity: int) -> dict[str, list]:
    return {
        "block": [block] * len(solutions),
        "island": [island] * len(solutions),
        "sizes": [sizes.astype(np.int32).tobytes()] * len(solutions),
        "bins": [s.astype(np.int32).tobytes() for s in solutions],
        "cost": [cost(sizes, s, capacity) for s in solutions],
    }


def _table(parts: list[dict[str, list]]) -> pa.Table:
    kinds = pa.schema(
        [("block", pa.int64()), ("island", pa.int32()), ("sizes", pa.binary()), ("bins", pa.binary()), ("cost", pa.float64())]
    )
    return pa.concat_tables([pa.table(part, schema=kinds) for part in parts])


def _solved(blocks: DataFrame, capacity: int) -> DataFrame:
    """The best solution found for each block: ``block`` and ``bins``."""

    def found(key: tuple[pa.Scalar, ...], items: pa.Table) -> pa.Table:
        block = key[0].as_py()
        sizes = _in_order(items.select(["size", "number"]))["size"].to_numpy().astype(np.int64)
        first = founders(sizes, capacity, np.random.default_rng(block), 1)
        if len(np.unique(first[0])) == -(-int(sizes.sum()) // capacity):
            return _table([_state(block, 0, sizes, first, capacity)])
        return _table([
            _state(block, i, sizes, founders(sizes, capacity, np.random.default_rng([block, i]), SOLUTIONS), capacity)
            for i in range(ISLANDS)
        ])

    def evolve(turn: int):
        def on_island(key: tuple[pa.Scalar, ...], state: pa.Table) -> pa.Table:
            block, island = key[0].as_py(), key[1].as_py()
            sizes = np.frombuffer(state["sizes"][0].as_py(), dtype=np.int32).astype(np.int64)
            ranked = sorted(zip(state["cost"].to_pylist(), state["bins"].to_pylist()))
            solutions = [np.frombuffer(b, dtype=np.int32).astype(np.int64) for _, b in ranked]
            best = evolved(sizes, solutions, capacity, np.random.default_rng([block, island, turn]))
            stay = _state(block, island, sizes, best, capacity)
            if len(best) == 1:
                return _table([stay])
            return _table([stay, _state(block, (island + 1) % ISLANDS, sizes, best[:1], capacity)])

        return on_island

    state = blocks.select("block", "size", "number").groupBy("block").applyInArrow(found, _STATE)
    for turn in range(MIGRATIONS + 1):
        state = state.groupBy("block", "island").applyInArrow(evolve(turn), _STATE)
    return state.groupBy("block").agg(F.min(F.struct("cost", "bins")).getField("bins").alias("bins"))


def _laid_out(blocks: DataFrame, capacity: int) -> DataFrame:
    """Each piece of the blocks with its ``bin``, its ``offset`` there, and whether the bin is its block's emptiest."""

    def lay_out(key: tuple[pa.Scalar, ...], items: pa.Table, solution: pa.Table) -> pa.Table:
        items = _in_order(items)
        sizes = items["size"].to_numpy().astype(np.int64)
        bins = np.frombuffer(solution["bins"][0].as_py(), dtype=np.int32)
        fill = np.bincount(bins, weights=sizes).astype(np.int64)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        offset = np.empty(len(sizes), dtype=np.int64)
        offset[order] = before - (np.cumsum(fill) - fill)[bins[order]]
        emptiest = fill.argmin()
        open_ = (bins == emptiest) & (fill[emptiest] < capacity)
        columns = {"bin": pa.array(bins.astype(np.int64)), "offset": pa.array(offset), "open": pa.array(open_)}
        for name, values in columns.items():
            items = items.append_column(name, values)
        return items

    schema = StructType(list(blocks.schema)).add("bin", "long").add("offset", "long").add("open", "boolean")
    return blocks.groupBy("block").cogroup(_solved(blocks, capacity).groupBy("block")).applyInArrow(lay_out, schema)


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Place items in as few sequences of at most ``capacity`` as can be found.

    Returns ``item`` (the whole row as a struct, so no column name can
    clash), ``sequence_id`` and ``offset`` (its start there; sequences have no
    gaps). Every row is an item of its own, repeated ones too. Rows whose
    length is null, below 1 or above the capacity have no place: both columns
    are null. An empty table gives an empty one.
    """
    size = F.col(length).cast("long")
    rows = cut_lineage(
        items.select(F.struct("*").alias("item"), size.alias("size"), F.monotonically_increasing_id().alias("number"))
    )
    fits = F.col("size").between(1, capacity)
    result = rows.where(~F.coalesce(fits, F.lit(False))).select(
        "item", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset")
    )
    left, level = rows.where(fits), 0
    while True:
        count, total = left.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not count:
            break
        blocks = max(1, min(-(-count // BLOCK), total // (SEQUENCES * capacity)))
        dealt = left.withColumn("block", F.pmod(F.xxhash64("number", F.lit(level)), F.lit(blocks)))
        laid_out = cut_lineage(_laid_out(dealt, capacity))
        # A block has far fewer than 2^20 sequences. Each level has a small part of the one before, so 16 are plenty.
        sequence = (F.col("block") * F.lit(1 << 20) + F.col("bin")) * 16 + level
        done = laid_out if blocks == 1 else laid_out.where(~F.col("open"))
        result = result.unionByName(done.select("item", sequence.alias("sequence_id"), "offset"))
        if blocks == 1:
            break
        left, level = laid_out.where("open").select("item", "size", "number"), level + 1
    return result


def sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """``sequence_id`` and its token ids in order, from packed pieces that carry theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.col("item").getField(ids).alias("ids"))))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.where(F.col("sequence_id").isNotNull()).groupBy("sequence_id").agg(joined.alias("ids"))
