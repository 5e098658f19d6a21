"""Text quality by positive-unlabelled learning.

Trusted texts are known to be good; web text is a mixture of good and bad that
nobody labelled. A linear classifier over the shape of texts is fitted by
minimising the non-negative unbiased risk (Kiryo et al., 2017): the risk of
bad texts is what unlabelled texts would cost as bad ones, less the share that
good texts have in it, and is kept from falling below zero.

The share of good texts in web text, the class prior, is estimated first, from
how a plain classifier ranks the two samples: among the texts most like the
trusted ones, hardly any are bad, so the ratio of the two samples' shares there
shows how many good texts there are. Finally scores are calibrated to
probabilities on the labelled sample.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.samples import bounded_sample

#: Characters by shape; all others, also letters beyond ASCII, are the last shape.
SHAPES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:", "!?", "|", "'\"()-"]
SYMBOLS = "#$%&*+/<=>@[\\]^_`{}~"
KINDS = len(SHAPES) + 2
#: Shape pairs, and six figures on words and lines.
FEATURES = KINDS * KINDS + 6


def _shape_table() -> np.ndarray:
    table = np.full(256, KINDS - 1, dtype=np.int64)
    for kind, characters in enumerate([*SHAPES, SYMBOLS]):
        table[list(characters.encode())] = kind
    return table


SHAPE_OF = _shape_table()
PIECE = 1 << 20


def features(text: str | None) -> np.ndarray:
    """How often each pair of character shapes occurs, and how much words and lines repeat, over a whole text."""
    found = np.zeros(FEATURES, dtype=np.float32)
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    pairs = np.zeros(KINDS * KINDS)
    for at in range(0, len(data) - 1, PIECE):
        shapes = SHAPE_OF[data[at : at + PIECE + 1]]
        pairs += np.bincount(shapes[:-1] * KINDS + shapes[1:], minlength=KINDS * KINDS)
    found[: KINDS * KINDS] = np.log1p(1000 * pairs / max(1, len(data)))
    words = (text or "").split()
    if words:
        counts = Counter(words)
        lines = text.split("\n")
        found[KINDS * KINDS :] = (
            np.log1p(len(words)),
            sum(map(str.__eq__, words, words[1:])) / len(words) * 5,
            len(counts) / len(words) ** 0.9,
            max(counts.values()) / len(words) * 5,
            np.log(len(data) / len(words)),
            1 - len(set(lines)) / len(lines),
        )
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _descend(gradient, size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Adam from zero."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(weights)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def class_prior(good: np.ndarray, web: np.ndarray) -> float:
    """The share of good texts in web text, from both samples' scores by a classifier that tells them apart."""
    levels = np.quantile(good, np.linspace(0.05, 0.95, 91))
    share = lambda scores: 1 - np.searchsorted(np.sort(scores), levels) / len(scores)
    slack = np.sqrt(np.log(20) / (2 * len(web))) + np.sqrt(np.log(20) / (2 * len(good)))
    best = np.argmin((share(web) + slack) / share(good))
    return float(np.clip((share(web) / share(good))[best], 0.01, 0.99))


def _non_negative_risk(good: np.ndarray, web: np.ndarray, prior: float, decay: float = 1e-3) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk with the logistic loss."""

    def gradient(w: np.ndarray) -> np.ndarray:
        on_good, on_web = good @ w, web @ w
        as_good = -good.T @ _sigmoid(-on_good) / len(good)
        as_bad = web.T @ _sigmoid(on_web) / len(web) - prior * good.T @ _sigmoid(on_good) / len(good)
        bad_risk = np.logaddexp(0, on_web).mean() - prior * np.logaddexp(0, on_good).mean()
        return (prior * as_good + as_bad if bad_risk >= 0 else -as_bad) + decay * w

    return _descend(gradient, good.shape[1])


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scale: float
    shift: float
    prior: float

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.spread, -6, 6)
        return np.concatenate([scaled, np.ones((len(rows), 1))], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * (self.inputs(rows) @ self.weights) + self.shift)


def fit(docs: DataFrame, labels: DataFrame, most: int = 15_000) -> QualityModel:
    """Fit on about ``most`` labelled and ``most`` unlabelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 or 0). Rows labelled 1 are the trusted positives; rows
    labelled 0 serve only to calibrate the scores. Null ids and labels are
    left out; of labels that contradict each other the lower one counts.
    Without positives every text gets the score 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("role"))
    labelled = bounded_sample(known.withColumn("all", F.lit(1)), "all", F.col("doc_id"), most).select("doc_id", "role")
    # The sample is bounded by ``most``, so it can be sent to every task.
    trusted = docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id").select("text", "role")
    web = bounded_sample(docs.select("doc_id", "text").withColumn("role", F.lit(-1)), "role", F.col("doc_id"), most)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["role"], pa.array(found, pa.binary())], ["role", "found"])

    sample = trusted.unionByName(web.select("text", "role")).mapInArrow(measure, "role int, found binary").toArrow()
    role = sample["role"].to_numpy()
    rows = np.frombuffer(b"".join(sample["found"].to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
    if not (role == 1).any() or not (role == -1).any():
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1), 1.0, 0.0, 0.5)
    model = QualityModel(rows.mean(axis=0), rows.std(axis=0) + 0.05, np.zeros(FEATURES + 1), 1.0, 0.0, 0.5)
    inputs = model.inputs(rows)
    good, web_rows = inputs[role == 1], inputs[role == -1]
    # Prior first: a plain classifier of trusted against web texts, fitted and read off on different halves.
    both = np.concatenate([good[::2], web_rows[::2]])
    target = np.repeat([1.0, 0.0], [len(good[::2]), len(web_rows[::2])])
    weight = np.where(target == 1, 0.5 / target.sum(), 0.5 / max(1, (1 - target).sum()))
    ranking = _descend(lambda w: both.T @ (weight * (_sigmoid(both @ w) - target)) + 1e-3 * w, FEATURES + 1)
    model.prior = class_prior(good[-1::-2] @ ranking, web_rows[-1::-2] @ ranking)
    model.weights = _non_negative_risk(good, web_rows, model.prior)
    margin, truth = inputs[role >= 0] @ model.weights, (role[role >= 0] == 1).astype(float)
    if 0 < truth.mean() < 1:
        columns = np.stack([margin, np.ones_like(margin)], axis=1)
        model.scale, model.shift = _descend(
            lambda w: columns.T @ (_sigmoid(columns @ w) - truth) / len(truth) + 1e-4 * w, 2, steps=800
        ).tolist()
        model.scale = max(model.scale, 1e-3)
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a whole text is a good one; null and empty texts are scored as texts without words."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.stack([features(t.as_py()) for t in texts]) if len(texts) else np.zeros((0, FEATURES))
            yield pa.array(model.scores(rows), pa.float64())

    return score(text)
