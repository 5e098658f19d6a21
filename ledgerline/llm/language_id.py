"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters with single gaps between words; runs
of one to three characters are hashed into ``BUCKETS`` buckets. Fitting counts
buckets per language over a bounded sample of labelled texts. Scoring adds up
the log-probabilities of a whole text's n-grams, looked up in a broadcast
matrix of languages by buckets.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.samples import bounded_sample

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Characters handled at once, so that a very long text needs no more memory.
PIECE = 1 << 18
UNDETERMINED = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            lower = c.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a text's n-grams, piece by piece; nothing for a text without letters."""
    for at in range(0, len(text or ""), PIECE):
        piece = text[max(0, at - 2) : at + PIECE]
        codes = _letters()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        letter = codes > 0
        if not letter.any():
            continue
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # the first of each run of other characters stands for the gap
        codes = np.concatenate([[0], codes[keep]]).astype(np.uint32)
        for order in ORDERS:
            mixed = np.full(len(codes) - order + 1, order, dtype=np.uint32)
            for n in range(order):
                mixed = (mixed ^ codes[n : len(codes) - order + 1 + n]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            yield mixed & np.uint32(BUCKETS - 1)


@dataclass
class LanguageModel:
    languages: list[str]
    priors: np.ndarray  # log-probability of each language
    matrix: np.ndarray  # buckets by languages: log-probability of a bucket in a language

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        total = None
        for found in ngrams(text):
            total = (0 if total is None else total) + self.matrix[found].sum(axis=0, dtype=np.float64)
        if total is None or not self.languages:
            return UNDETERMINED, 0.0
        total = total + self.priors
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(labelled: DataFrame, most: int = 4_000) -> LanguageModel:
    """Fit on a sample of about ``most`` texts per language.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are
    left out. Without any labelled row, every prediction is ``und``.
    """
    rows = labelled.where(F.col("text").isNotNull()).select("text", "lang")
    sample = bounded_sample(rows, "lang", F.col("text"), most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                own = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for found in ngrams(text.as_py()):
                    np.add.at(own, found, 1)
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(own[some])],
                ["lang", "bucket", "n"],
            )

    counted = (
        sample.mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[counted["bucket"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    smoothed = counts + 0.5
    # Each language is as likely as the others beforehand: the sample takes as many texts of each.
    return LanguageModel(
        languages, np.zeros(len(languages)), np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
    )


def language(text: Column, model: LanguageModel, spark) -> Column:
    """``struct<lang, score>``: the predicted language of a whole text and its probability."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang", "score"],
            )

    return predicted(text)
