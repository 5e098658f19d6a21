"""Licence statements in documents, by a trained paragraph classifier.

A multinomial logistic regression over sparse word n-grams assigns each
paragraph to a licence family or to ``unknown``. A line can be a paragraph, and
so can neighbouring lines without a blank one between them, as a notice may be
wrapped. It learns from known
notices, whole, shortened and inside other words, and from other texts,
among them a sample of the corpus. Its probabilities are calibrated by a
temperature on examples it did not learn from. A prediction counts only if a
notice of that family confirms it: enough of the notice's words must stand in
the paragraph in order.
"""

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.licence_notices import NOTICES, OTHER_TEXTS
from ledgerline.llm.quality import _descend
from ledgerline.llm.samples import bounded_sample

WORD = re.compile(r"[a-z0-9]+")
UNKNOWN = "unknown"
#: Share of a notice's words that a paragraph must hold in order.
CONFIRMED = 0.7
#: Least probability of a reported family.
SURE = 0.5


def ngrams(words: list[str]) -> set[str]:
    """Single words, pairs and triples."""
    return {*words, *map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


@dataclass
class LicenceModel:
    families: list[str]  # the last is ``unknown``
    vocabulary: dict[str, int]
    weights: np.ndarray  # n-grams, then a constant, by families
    notices: dict[str, list[list[str]]]
    telling: frozenset[str]  # words without which no family can be the likeliest
    temperature: float = 1.0

    def probabilities(self, words: list[str]) -> np.ndarray:
        rows = [i for g in ngrams(words) if (i := self.vocabulary.get(g)) is not None]
        z = (self.weights[rows].sum(axis=0) + self.weights[-1]) / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()

    def confirmation(self, family: str, words: list[str]) -> float:
        """The largest share of a notice of the family whose words stand in the paragraph in order."""
        best = 0.0
        for notice in self.notices[family]:
            if len(set(notice) & set(words)) >= CONFIRMED * len(set(notice)):
                blocks = SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks()
                best = max(best, sum(b.size for b in blocks) / len(notice))
        return best

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family, its probability, and how well a notice confirms it; ``unknown`` where either is too low."""
        return self.classify_words(WORD.findall(paragraph.lower()))

    def classify_words(self, words: list[str]) -> tuple[str, float, float]:
        if self.telling.isdisjoint(words):
            return UNKNOWN, 1.0, 0.0
        chances = self.probabilities(words)
        best = int(chances.argmax())
        family, chance = self.families[best], float(chances[best])
        if family == UNKNOWN or chance < SURE:
            return UNKNOWN, float(chances[-1]), 0.0
        confirmed = self.confirmation(family, words)
        return (family, chance, confirmed) if confirmed >= CONFIRMED else (UNKNOWN, float(chances[-1]), confirmed)

    def statements(self, text: str) -> list[tuple[int, int, str, float, float]]:
        """First and last line of each statement in a text, with its family, probability and confirmation."""
        lines = text.split("\n")
        words = [WORD.findall(line.lower()) for line in lines]
        found = [(n, n, *c) for n, w in enumerate(words) if (c := self.classify_words(w))[0] != UNKNOWN]
        # Wrapped notices stand between statements already found and lines without words, such as blank ones.
        taken = {n for n, *_ in found}
        telling = [not self.telling.isdisjoint(w) for w in words]
        first = 0
        for n in range(len(lines) + 1):
            if n == len(lines) or n in taken or not words[n]:
                if any(telling[first:n]):
                    found += self._wrapped(words, telling, first, n)
                first = n + 1
        return sorted(found)

    def _wrapped(self, words: list[list[str]], telling: list[bool], first: int, end: int) -> Iterator[tuple[int, int, str, float, float]]:
        """Statements that take several of the lines from ``first`` to before ``end``."""
        longest = max(len(n) for notices in self.notices.values() for n in notices)
        while first < end:
            best, inner, between = None, [], telling[first]
            for last in range(first + 1, end):
                between = between or telling[last]
                # A notice reaches at most its own length into the outer lines.
                if between:
                    here = self.classify_words([*words[first][-longest:], *inner, *words[last][:longest]])
                    if here[0] != UNKNOWN and (best is None or here[2] > best[3]):
                        best = last, *here
                inner += words[last]
                if len(inner) > longest:
                    break
            if best is None:
                first += 1
                continue
            # Lines before the notice don't belong to it.
            last, family, _, confirmed = best
            while first + 1 < last:
                later = self.classify_words([w for line in words[first + 1 : last + 1] for w in line[:longest]])
                if later[0] != family or later[2] < confirmed:
                    break
                first, best = first + 1, (last, *later)
            yield first, *best
            first = last + 1


def _examples(others: list[str], rng: random.Random) -> list[tuple[list[str], str]]:
    """Word lists with their families: notices with words before and after or a few left out, and other texts."""
    plain = [WORD.findall(t.lower()) for t in [*OTHER_TEXTS, *others]]
    plain = [p for p in plain if p]
    found = [(p[:60], UNKNOWN) for p in plain]
    for family, notices in NOTICES.items():
        for notice in notices:
            words = WORD.findall(notice.lower())
            for n in range(12):
                before, after = (rng.choice(plain)[: rng.choice([0, 0, 3, 12])] for _ in range(2))
                kept = [w for w in words if n < 4 or rng.random() > 0.08]
                found.append(([*before, *kept, *after], family))
            # Parts of notices that name no licence are no statements.
            found.append((words[: max(1, len(words) // 4)], UNKNOWN))
    return found


def _rarest(notice: list[str], others: list[str]) -> list[str]:
    """The words of a notice that other texts use least: so many that a confirmed paragraph holds at least one."""
    common = {w for t in others for w in WORD.findall(t.lower())}
    distinct = sorted(set(notice), key=lambda w: (w in common, w))
    return distinct[: int(len(distinct) * (1 - CONFIRMED)) + 1]


def fit(docs: DataFrame, most: int = 2_000) -> LicenceModel:
    """Fit on the known notices and on the first words of about ``most`` documents as other texts."""
    texts = docs.where(F.col("text").isNotNull()).select(F.substring("text", 1, 400).alias("text")).withColumn("all", F.lit(1))
    sample = bounded_sample(texts, "all", F.col("text"), most)
    known = re.compile(r"licen[cs]|copyright|public domain", re.IGNORECASE)
    others = sorted(line for r in sample.select("text").collect() for line in r.text.split("\n")[:2] if not known.search(line))
    rng = random.Random(7)
    examples = _examples(others, rng)
    rng.shuffle(examples)
    families = [*NOTICES, UNKNOWN]
    grams = sorted({g for words, family in examples if family != UNKNOWN for g in ngrams(words)})
    notice_grams = {g for notices in NOTICES.values() for n in notices for g in ngrams(WORD.findall(n.lower()))}
    other_grams = {g for t in OTHER_TEXTS for g in ngrams(WORD.findall(t.lower()))}
    vocabulary = {g: i for i, g in enumerate(g for g in grams if g in notice_grams | other_grams)}
    inputs = np.zeros((len(examples), len(vocabulary) + 1), dtype=np.float32)
    inputs[:, -1] = 1
    target = np.zeros((len(examples), len(families)), dtype=np.float32)
    for row, (words, family) in enumerate(examples):
        inputs[row, [vocabulary[g] for g in ngrams(words) if g in vocabulary]] = 1
        target[row, families.index(family)] = 1
    learnt = np.arange(len(examples)) % 5 > 0

    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    shape = (inputs.shape[1], len(families))
    x, y = inputs[learnt], target[learnt]
    weights = _descend(
        lambda w: (x.T @ (softmax(x @ w.reshape(shape)) - y) / len(x)).ravel() + 1e-4 * w, shape[0] * shape[1], steps=150
    ).reshape(shape)
    z, truth = inputs[~learnt] @ weights, target[~learnt].argmax(axis=1)
    loss = lambda t: -np.log(softmax(z / t)[np.arange(len(z)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.3, 5, 40), key=loss)
    notices = {f: [WORD.findall(n.lower()) for n in ns] for f, ns in NOTICES.items()}
    # A notice can only be confirmed by a paragraph that holds most of its words, so also one of its rarest.
    telling = frozenset(w for ns in notices.values() for n in ns for w in _rarest(n, others))
    return LicenceModel(families, vocabulary, weights, notices, telling, float(temperature))


FOUND = "array<struct<start:int,end:int,family:string,probability:double,confirmation:double>>"


def licence_statements(text: Column, model: LicenceModel) -> Column:
    """The paragraphs of a text that state a licence: place in code points, family, probability, confirmation.

    Null and empty texts have none.
    """
    kind = pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("confirmation", pa.float64())])
    )

    def statements(document: str | None) -> list[dict]:
        text = document or ""
        found = model.statements(text)
        if not found:
            return []
        starts = [0, *(m.end() for m in re.finditer("\n", text)), len(text) + 1]
        return [
            {"start": starts[first], "end": starts[last + 1] - 1, "family": family, "probability": chance, "confirmation": confirmed}
            for first, last, family, chance, confirmed in found
        ]

    @F.arrow_udf(FOUND)
    def licences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statements(t.as_py()) for t in texts], kind)

    return licences(text)
