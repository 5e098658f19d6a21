"""Toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all words of
the labelled examples. Words, and beginnings of words, that labelled toxic texts
hold far more often than other texts weigh much more than the rest. So two texts
are near first of all when they are rude in the same way, and only otherwise
when they share a topic. A copy of an example has a cosine of 1 with it.

The examples form an inverted index. Words that many examples hold are kept out
of its lists, in a table with the largest weight of each word in each block of
examples. The lists give every example a first sum, and these maxima bound what
the table can add to it; only examples whose bound reaches the k-th best cosine
are looked up in the table.

Neighbours vote, each weighted by its nearness. The votes are calibrated to
probabilities on the examples themselves, each left out of its own vote. The
neighbours are given as evidence.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.quality import _descend, _sigmoid
from ledgerline.llm.samples import bounded_sample
from ledgerline.workspace import cut_lineage

#: Letters in the beginnings of words that count as terms, so that inflected and compound forms are recognised.
BEGINNINGS = range(4, 8)
EDGES = ".,;:!?\"'()[]{}<>«»„“”‘’*#|-_/\\%&$"
NEIGHBOURS = 15
BLOCK = 64
#: A word is kept in the table, not in the lists, if more than one in this many examples hold it.
FREQUENT = 4
#: Weight of a word that says nothing about toxicity, against one that does.
PLAIN = 0.05
#: Weight of the assumption that a text is clean, in units of a neighbour's vote.
DOUBT = 0.2
#: Distance added to each neighbour's, so that an equal text does not outvote all others alone.
BLUR = 0.1
#: Distinct words that a task remembers.
MEMORY = 500_000


def terms(text: str | None) -> Counter:
    """Words in lower case without punctuation at their edges, and the beginnings of longer words, with a star."""
    found: Counter = Counter()
    for word, n in Counter((text or "").lower().split()).items():
        word = word.strip(EDGES)
        if not word:
            continue
        found[word] += n
        for length in BEGINNINGS:
            if len(word) > length:
                found[word[:length] + "*"] += n
    return found


class TermReader(dict):
    """Numbers of the known terms of texts; as a dictionary, it remembers the code of each word as written.

    A code is the number of the word's only known term, -1 if it has none, and
    beyond the vocabulary the place of several terms in ``groups``.
    """

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary
        self.groups: list[list[int]] = []
        self.heads = {term[: BEGINNINGS[0]] for term in vocabulary if term.endswith("*")}

    def __missing__(self, word: str) -> int:
        plain = word.strip(EDGES)
        if plain[: BEGINNINGS[0]] not in self.heads:
            # No beginning of this word is a term.
            code = self[word] = self.vocabulary.get(plain, -1)
            return code
        found = [self.vocabulary[t] for t in terms(word) if t in self.vocabulary]
        code = found[0] if found else -1
        if len(found) > 1:
            code = len(self.vocabulary) + len(self.groups)
            self.groups.append(found)
        self[word] = code
        return code

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text in ascending order, and how often each occurs."""
        if len(self) > MEMORY:
            self.clear()
            self.groups.clear()
        words = (text or "").lower().split()
        codes, counts = np.unique(np.fromiter(map(self.__getitem__, words), np.int64, len(words)), return_counts=True)
        if len(codes) and codes[-1] >= len(self.vocabulary):
            grouped = np.searchsorted(codes, len(self.vocabulary))
            groups = [self.groups[c - len(self.vocabulary)] for c in codes[grouped:].tolist()]
            each = np.repeat(counts[grouped:], [len(g) for g in groups])
            codes, places = np.unique(np.concatenate([codes[:grouped], *groups]), return_inverse=True)
            counts = np.bincount(places, np.concatenate([counts[:grouped], each])).astype(np.int64)
        known = np.searchsorted(codes, 0)
        return codes[known:], counts[known:]


class ExampleIndex:
    """Inverted index of example vectors, with the largest weights of frequent terms in each block of examples.

    It takes one entry for each term of each example: the example's number, the
    term's number (below ``n_terms``) and its positive weight.
    """

    def __init__(self, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int, n_terms: int):
        blocks = -(-size // BLOCK)
        frequent = np.bincount(terms, minlength=n_terms) > size / FREQUENT
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.table = np.zeros((blocks * BLOCK, int(frequent.sum())))
        tabled = frequent[terms]
        self.table[examples[tabled], self.column[terms[tabled]]] = weights[tabled]
        self.largest = self.table.reshape(blocks, BLOCK, self.table.shape[1]).max(axis=1)
        examples, terms, weights = examples[~tabled], terms[~tabled], weights[~tabled]
        order = np.argsort(terms, kind="stable")
        self.examples, self.weights = examples[order], weights[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> list[tuple[float, int]]:
        """The k examples of highest positive cosine, as (cosine, example); ties go to the earlier example."""
        if not len(terms) or not len(self.table):
            return []
        columns = self.column[terms]
        listed = columns < 0
        first = self.starts[terms[listed]]
        lengths = self.starts[terms[listed] + 1] - first
        places = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        sums = np.bincount(
            self.examples[places], np.repeat(weights[listed], lengths) * self.weights[places], minlength=len(self.table)
        ).astype(float)
        if without >= 0:
            sums[without] = -np.inf
        tabled = np.zeros(self.table.shape[1])
        tabled[columns[~listed]] = weights[~listed]
        # Small products, one after the other: einsum starts no threads, which would get in the way of other tasks.
        added = lambda rows: np.einsum("ij,j->i", rows, tabled)
        # The k-th best of the examples with the highest first sums is a lower bound for the k-th best of all.
        reached = 0.0
        if len(sums) > 4 * k:
            likely = np.argpartition(-sums, 4 * k)[: 4 * k]
            reached = max(0.0, np.sort(sums[likely] + added(self.table[likely]))[-k] - 1e-9)
        bounds = sums.reshape(-1, BLOCK) + added(self.largest)[:, None]
        rows = np.flatnonzero(bounds.ravel() >= reached)
        cosines = sums[rows] + added(self.table[rows])
        best = np.lexsort((rows, -cosines))[:k]
        return [(float(cosines[i]), int(rows[i])) for i in best if cosines[i] > 0]


@dataclass
class ToxicityModel:
    vocabulary: dict[str, int]
    weights: np.ndarray  # of the terms
    ids: list[int]
    toxic: np.ndarray
    index: ExampleIndex | None = None
    scale: float = 8.0
    shift: float = -4.0

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF of a text's terms, of length 1."""
        raw = (1 + np.log(counts)) * self.weights[found]
        return raw / np.sqrt(raw @ raw) if len(raw) else raw

    def vote(self, near: list[tuple[float, int]]) -> float:
        votes = [(c / (1 - min(c, 1.0) + BLUR), self.toxic[i]) for c, i in near]
        return float(sum(v * t for v, t in votes) / (sum(v for v, _ in votes) + DOUBT))

    def predict(self, found: np.ndarray, counts: np.ndarray) -> tuple[float, list[tuple[float, int]]]:
        near = self.index.nearest(found, self.vector(found, counts), NEIGHBOURS)
        return float(_sigmoid(np.float64(self.scale * self.vote(near) + self.shift))), near


def _telling_terms(examples: DataFrame, most: int, lift: float = 5.0, surprise: float = 6.0) -> set[str]:
    """Terms at least ``lift`` times as frequent in toxic examples as in others: the ``most`` significant ones.

    ``surprise`` is the least log-likelihood gained by knowing the class; it
    keeps out terms that toxic examples hold by chance. In toxic examples a
    term counts at most once for each word that it follows, so a passage that many of
    them copy doesn't make its words telling.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few examples at a time: their terms in context take far more room than the texts.
        for batch in (b.slice(at, 100) for b in batches for at in range(0, b.num_rows, 100)):
            clean, toxic, contexts = Counter(), Counter(), set()
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = terms(text).keys()
                if label <= 0:
                    clean.update(found)
                    continue
                toxic.update(found)
                words = (text or "").lower().split()
                pairs = set(zip(["", *words], words))
                terms_of = {w: list(terms(w)) for _, w in pairs}
                contexts.update((t, crc32(before.encode())) for before, w in pairs for t in terms_of[w])
            counted = [(t, None, clean[t], toxic[t]) for t in clean.keys() | toxic.keys()]
            counted += [(t, context, 0, 0) for t, context in contexts]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("term", "context", "clean", "toxic"), row)) for row in counted],
                pa.schema([("term", pa.string()), ("context", pa.int64()), ("clean", pa.int64()), ("toxic", pa.int64())]),
            )

    sizes = {r["toxic"] > 0: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return set()
    rate = F.col("toxic") / sizes[True]
    gain = F.col("toxic") * F.log(rate / ((F.col("toxic") + F.col("clean")) / sum(sizes.values())))
    other = (F.col("clean") + 0.5) / (sizes.get(False, 0) + 1)
    found = (
        examples.mapInArrow(count, "term string, context long, clean long, toxic long")
        .groupBy("term", "context")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.least(F.sum("toxic"), F.count("context")).alias("toxic"))
        .where((gain >= surprise) & (rate >= lift * other))
        .orderBy(gain.desc(), "term")
        .limit(most)
        .collect()
    )
    return {r["term"] for r in found}


def _words(examples: DataFrame) -> set[str]:
    """All words of the examples."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {w.strip(EDGES) for text in batch["text"] for w in (text.as_py() or "").lower().split()}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(words - {""}), pa.string())], ["word"])

    return set(examples.select("text").mapInArrow(distinct, "word string").distinct().toArrow()["word"].to_pylist())


def _rarity(docs: DataFrame, vocabulary: dict[str, int]) -> np.ndarray:
    """Inverse document frequencies of the known terms over all documents; always positive."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader(shared.value)
        totals = np.zeros(len(reader.vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals[reader.read(text.as_py())[0]] += 1
                totals[-1] += 1
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(totals[held])], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(vocabulary) + 1)
    totals[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return np.log((totals[-1] + 1) / (totals[:-1] + 0.5))


def fit(docs: DataFrame, labels: DataFrame, most: int = 5_000, telling_terms: int = 2_000) -> ToxicityModel:
    """Take about ``most`` labelled examples of each class, and index them.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (1 or 0). Document frequencies are counted over all of ``docs``.
    Null ids and labels are left out; of contradicting labels the higher one
    counts; texts that repeat count once. Without toxic examples, all texts get
    the same low score.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    # The sample is bounded by ``most``, so it can be sent to every task.
    sample = F.broadcast(bounded_sample(known, "toxic", F.col("doc_id"), most))
    examples = cut_lineage(
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    telling = _telling_terms(examples, telling_terms)
    vocabulary = {term: i for i, term in enumerate(sorted(_words(examples) | telling))}
    importance = np.array([1.0 if term in telling else PLAIN for term in vocabulary])
    model = ToxicityModel(vocabulary, _rarity(docs, vocabulary) * importance, [], np.zeros(0))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader(shared.value)
        for batch in batches:
            found = [reader.read(text.as_py()) for text in batch["text"]]
            lists = [pa.array([f[part] for f in found], pa.list_(pa.int64())) for part in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], *lists], ["doc_id", "toxic", "terms", "counts"])

    rows = examples.mapInArrow(numbered, "doc_id long, toxic int, terms array<long>, counts array<long>").toArrow()
    vectors = []
    for doc_id, toxic, found, counts in zip(*(rows[name] for name in rows.column_names)):
        found = found.values.to_numpy()
        vectors.append((found, model.vector(found, counts.values.to_numpy()), doc_id.as_py(), int(toxic.as_py() > 0)))
    # Examples with the same leading term stand together, which keeps the blocks' bounds tight.
    vectors.sort(key=lambda x: (x[0][x[1].argmax()] if len(x[0]) else -1, x[2]))
    model.ids, model.toxic = [i for *_, i, _ in vectors], np.array([t for *_, t in vectors])
    held = [np.concatenate([np.zeros(0, kind), *(v[part] for v in vectors)]) for part, kind in ((0, np.int64), (1, np.float64))]
    numbers = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
    model.index = ExampleIndex(numbers, *held, len(vectors), len(vocabulary))
    votes = np.array([model.vote(model.index.nearest(v[0], v[1], NEIGHBOURS, without=n)) for n, v in enumerate(vectors)])
    truth = model.toxic.astype(float)
    if len(truth) and 0 < truth.mean() < 1:
        # Examples weigh as much as the class they stand for has in all labelled rows.
        of_class = lambda toxic: sum(n for t, n in shares.items() if (t > 0) == toxic)
        weight = np.where(truth == 1, of_class(True) / truth.sum(), of_class(False) / (1 - truth).sum())
        weight /= weight.sum()
        columns = np.stack([votes, np.ones_like(votes)], axis=1)
        model.scale, model.shift = _descend(
            lambda w: columns.T @ (weight * (_sigmoid(columns @ w) - truth)) + 1e-4 * w, 2, steps=1500
        ).tolist()
    return model


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """``struct<score, evidence>`` of a whole text: the probability that it is toxic, and its nearest examples.

    Evidence lists ``doc_id``, ``toxic`` and ``similarity``, nearest first.
    Null and empty texts, and those without any word of the examples, have no neighbours.
    """
    shared = spark.sparkContext.broadcast(model)
    near_type = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))

    @F.arrow_udf("struct<score:double,evidence:array<struct<doc_id:long,toxic:int,similarity:double>>>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        reader = TermReader(known.vocabulary)
        for texts in batches:
            found = [known.predict(*reader.read(t.as_py())) for t in texts]
            near = [[{"doc_id": known.ids[i], "toxic": int(known.toxic[i]), "similarity": float(c)} for c, i in n] for _, n in found]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in found], pa.float64()), pa.array(near, near_type)], ["score", "evidence"]
            )

    return predicted(text)
