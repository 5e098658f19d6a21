"""Byte-level BPE encoding and decoding, by walking a trie of distinct words.

The encoding of a word's beginning has one last token, and the rest of it is
the encoding of the beginning before that token. So it is enough to know, for
each beginning, its last token. A token may end a beginning exactly when BPE,
applied to the previous last token and this one together, leaves the two
apart.

The distinct words of a batch form a trie. A depth-first walk hands these
last-token states down, so a beginning that many words share is encoded once,
and a very long word takes time in proportion to its length. Words in byte
order are such a walk; the states on the path from the root are kept in a
stack.
"""

import functools
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.recent import Recent

#: How a text is split into words before merging, in the byte-level scheme.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Where a space may not start a word of its own.
SPACED_OUT = re.compile(r" \s")
#: Pieces, and token pairs, that a worker remembers.
MEMORY = 600_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Tokenizer:
    """The tables of one byte-level BPE vocabulary file, and what was encoded with them so far."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("the file must hold a byte-level BPE tokenizer without a normalizer")
        letters = _byte_letters()
        self.ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        self.bytes = {i: token for token, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[model["vocab"][a], model["vocab"][b]] = (rank, model["vocab"][a + b])
        self.halves = {new: (pair, rank) for pair, (rank, new) in self.merges.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.special else None
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: Recent[str, bytes] = Recent(MEMORY)

    def _merged(self, word: bytes) -> list[int]:
        """Plain BPE: merge the pair of lowest rank, leftmost first, until none is left."""
        tokens = [self.ids[bytes([b])] for b in word]
        while len(tokens) > 1:
            (rank, new), at = min(
                (self.merges.get(pair, (len(self.merges), -1)), i) for i, pair in enumerate(zip(tokens, tokens[1:]))
            )
            if new < 0:
                break
            tokens[at : at + 2] = [new]
        return tokens

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The tokens that stand at a token's first (side 0) or last (side 1) byte in turn, and the rank of the merge that ends each."""
        until = len(self.merges)
        while True:
            yield token, until
            if token not in self.halves:
                return
            pair, until = self.halves[token]
            token = pair[side]

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` stays a token of its own after ``before`` (-1: at the start of a word).

        It does not if somewhere on the way a merge across the border has its
        turn before those that lead on to the two tokens. Of equal merges,
        the one further left comes first.
        """
        if before < 0 or (-1, token) not in self.pairs:
            self.pairs[-1, token] = self._merged(self.bytes[token]) == [token]
        if before >= 0:
            right = list(self._edge(token, 0))
            self.pairs[before, token] = self.pairs[-1, token] and not any(
                (merge := self.merges.get((x, y))) and merge[0] < x_until and merge[0] <= y_until
                for x, x_until in self._edge(before, 1)
                for y, y_until in right
            )
        return self.pairs[before, token]

    def walk(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its tokens, in a depth-first walk of the words' trie."""
        tokens, begins = [-1], [0]  # for each node on the path: its last token, and the depth where that begins
        path = b""
        ids, pairs = self.ids, self.pairs
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del tokens[shared + 1 :], begins[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # Only one token is right, and most are short: the shortest are tried first.
                for begin in range(end - 1, max(0, end - self.longest) - 1, -1):
                    token = ids.get(word[begin:end])
                    if token is None:
                        continue
                    fits = pairs.get((tokens[begin], token))
                    if fits if fits is not None else self._follows(tokens[begin], token):
                        tokens.append(token)
                        begins.append(begin)
                        break
            found, end = [], len(word)
            while end:
                found.append(tokens[end])
                end = begins[end]
            yield word, found[::-1]
            path = word

    def _split(self, text: str) -> list[str]:
        """Pieces of a text that can be encoded one by one: usually a word with its space and punctuation."""
        if SPACED_OUT.search(text):
            return WORDS.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + piece for piece in rest]]

    def split(self, text: str) -> list[str]:
        if self.specials is None or not self.specials.search(text):
            return self._split(text)
        return [
            piece for part in self.specials.split(text) for piece in ([part] if part in self.special else self._split(part))
        ]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """For each text its token ids, as 32-bit numbers in a row."""
        if len(self.pairs) > MEMORY:
            self.pairs.clear()
        self.pieces.forget()
        known = self.pieces.new
        known |= {name: array("i", [i]).tobytes() for name, i in self.special.items()}
        split = [self.split(text or "") for text in texts]
        words = {piece: WORDS.findall(piece) for piece in self.pieces.missing(set().union(*split))}
        unseen = {w.encode(): w for w in self.pieces.missing({w for found in words.values() for w in found})}
        for word, tokens in self.walk(unseen):
            known[unseen[word]] = array("i", tokens).tobytes()
        for piece, found in words.items():
            if len(found) != 1:
                known[piece] = b"".join([known[w] for w in found])
        for pieces in split:
            yield b"".join(map(known.__getitem__, pieces))

    @functools.cached_property
    def table(self) -> list[bytes]:
        """The bytes of each token id; the last entry stands for ids without a token."""
        return [self.bytes.get(i, b"") for i in range(max(self.bytes) + 1)] + [b""]


def _text(ids: np.ndarray, table: list[bytes]) -> str:
    known = np.where((ids < 0) | (ids >= len(table)), len(table) - 1, ids)
    return b"".join(map(table.__getitem__, known.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _tokenizer(file: bytes) -> Tokenizer:
    return Tokenizer(file)


#: Texts encoded together, so that their pieces and tokens stay a small part of a worker's memory.
TOGETHER = 250


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (batch[at : at + TOGETHER] for batch in batches for at in range(0, len(batch), TOGETHER))


def _id_lists(found: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def encode(text: Column, tokenizer_file: str) -> Column:
    """The token ids of a text, ``array<int>``, without added start or end tokens.

    ``tokenizer_file`` names a byte-level BPE file in the tokenizers
    library's JSON format; it is read once, here. The strings of special
    tokens in a text become those tokens. A null text counts as empty and
    gives an empty array.
    """
    with open(tokenizer_file, "rb") as f:
        file = f.read()

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(file)
        for texts in _slices(batches):
            yield _id_lists(list(tokenizer.encode(texts.to_pylist())))

    return token_ids(text)


def round_trip(text: Column, tokenizer_file: str) -> Column:
    """``struct<ids, decoded>``: the token ids of a text, as ``encode`` gives them, and what they decode to.

    One worker does both, so a task needs one Python process instead of two,
    and the ids do not travel between them.
    """
    with open(tokenizer_file, "rb") as f:
        file = f.read()

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(file)
        for texts in _slices(batches):
            found = list(tokenizer.encode(texts.to_pylist()))
            decoded = [_text(np.frombuffer(ids, dtype=np.int32), tokenizer.table) for ids in found]
            yield pa.StructArray.from_arrays([_id_lists(found), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return both(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of token ids, special tokens included.

    Bytes that are not UTF-8 become U+FFFD; ids that the vocabulary lacks and
    null ids are skipped. Null for a null array.
    """
    with open(tokenizer_file, "rb") as f:
        table = _tokenizer(f.read()).table

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in _slices(batches):
            ids = [found.values for found in lists]
            texts = [None if i is None else _text(i.fill_null(-1).to_numpy(zero_copy_only=False), table) for i in ids]
            yield pa.array(texts, pa.string())

    return decoded(ids)
