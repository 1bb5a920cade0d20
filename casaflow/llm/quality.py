"""Score documents by quality with two classifiers that teach each other.

One classifier sees only the text's content, the other only the metadata. Both
start from the labelled documents. In each round, each names the unlabelled
documents that it is sure of, and the other learns from them. What each view is
worth is then measured on labelled documents that neither has seen: a third
classifier turns both scores into one calibrated probability.

All unlabelled documents take part in every round. Spark adds up what a step of
Newton's method needs from them, so only sums reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.llm.tables import stored

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
POINTS = b".,;:'\"-()?"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in POINTS)
#: Buckets for the hashed values of each metadata column, and for hashed words.
BUCKETS, WORD_BUCKETS = 32, 128
#: Newton steps in each round, and how much all unlabelled documents may count against the labelled ones.
STEPS, MOST_WEIGHT = 2, 10


def text_features(text: bytes | None) -> list[float]:
    """What the text view sees: shares of kinds of characters, word lengths, repetition and hashed words."""
    text = text or b""
    size, words, lines = max(len(text), 1), text.split(), text.split(b"\n")
    share = [1 - len(text.translate(None, kind)) / size if text else 0.0 for kind in (UPPER, DIGITS, POINTS, SYMBOLS)]
    n_words = max(len(words), 1)
    mean = sum(map(len, words)) / n_words
    distinct = set(text.lower().split())
    hashed = np.bincount([zlib.crc32(word) % WORD_BUCKETS for word in distinct] or [0], minlength=WORD_BUCKETS) / max(len(distinct), 1)
    return [
        *share,
        *(value**0.5 for value in share),
        np.log1p(n_words),
        mean / 10,
        len(set(words)) / n_words,
        len(set(lines)) / len(lines),
        1 - len(text.decode("utf-8", "replace")) / size if text else 0.0,
        *(hashed if distinct else np.zeros(WORD_BUCKETS)) ** 0.5,
    ]


def metadata_features(values: Sequence[str | None], n_chars: int | None) -> np.ndarray:
    """What the metadata view sees: hashed values of each column and the stated length."""
    found = np.zeros(BUCKETS * len(values) + 1)
    for place, value in enumerate(values):
        found[place * BUCKETS + (zlib.crc32(value.encode()) % (BUCKETS - 1) + 1 if value is not None else 0)] = 1
    found[-1] = np.log1p(max(n_chars or 0, 0)) / 5
    return found


@dataclass
class Logistic:
    """A logistic regression on standardized features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        """Fit rows ``x`` with labels ``y``; for one class only, the penalty keeps the weights finite."""
        spread = x.std(axis=0)
        model = cls(x.mean(axis=0), np.where(spread > 1e-6, spread, 1.0), np.zeros(x.shape[1] + 1))
        for _ in range(25):
            if model.improve(model.sums(x, y)) < 1e-6:
                break
        return model

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """What a step needs of some rows: their number, slope and curvature, which may be added up over parts."""
        design = np.c_[(x - self.mean) / self.scale, np.ones(len(x))]
        p = 1 / (1 + np.exp(-np.clip(design @ self.weights, -30, 30)))
        curvature = (design * (p * (1 - p))[:, None]).T @ design
        return np.concatenate([[len(x)], design.T @ (y - p), curvature.ravel()])

    def improve(self, sums: np.ndarray, ridge: float = 1.0) -> float:
        """Take a step of Newton's method with a ridge penalty; returns how far it went."""
        size = len(self.weights)
        penalty = np.diag([*[ridge] * (size - 1), 1e-3])
        slope, curvature = sums[1 : size + 1] - penalty @ self.weights, sums[size + 1 :].reshape(size, size)
        step = np.linalg.solve(curvature + penalty, slope)
        self.weights = self.weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        return np.abs(step).max()

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class."""
        return np.clip(((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class QualityModel:
    """Both views and their calibrated combination; without labels of both classes it keeps every document."""

    text: Logistic | None = None
    metadata: Logistic | None = None
    combined: Logistic | None = None

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability that a document is good."""
        if not self.combined:
            return np.ones(len(text))
        scores = self.combined.score(np.c_[self.text.score(text), self.metadata.score(metadata)])
        return 1 / (1 + np.exp(-scores))


def lessons(views: Sequence[np.ndarray], students: Sequence[Logistic], teachers: Sequence[Logistic], sure: float) -> np.ndarray:
    """The sums for both students over the rows that the other view's teacher is sure of."""
    limit, sums = np.log(sure / (1 - sure)), []
    for own, other in ((0, 1), (1, 0)):
        scores = teachers[other].score(views[other])
        certain = np.abs(scores) > limit
        sums.append(students[own].sums(views[own][certain], scores[certain] > 0))
    return np.concatenate(sums)


def co_train(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = 3, sure: float = 0.98,
             taught: Callable[[Sequence[Logistic], Sequence[Logistic], float], np.ndarray] | None = None) -> QualityModel:
    """Fit both views on rows with label 1 or 0 and, by their confident guesses, on unlabelled rows.

    Unlabelled are the rows with label NaN, or those over which ``taught`` adds up the :func:`lessons`.
    """
    known = np.flatnonzero(~np.isnan(labels))
    if len(np.unique(labels[known])) < 2:
        return QualityModel()
    held_out, own = known[::4], np.setdiff1d(known, known[::4])
    if len(np.unique(labels[held_out])) < 2 or len(np.unique(labels[own])) < 2:
        held_out = own = known
    if taught is None:
        pool = np.isnan(labels)

        def taught(students: Sequence[Logistic], teachers: Sequence[Logistic], sure: float) -> np.ndarray:
            return lessons((text[pool], metadata[pool]), students, teachers, sure)

    views = text[own], metadata[own]
    models = [Logistic.fit(view, labels[own]) for view in views]
    for _ in range(rounds):
        teachers = [replace(model) for model in models]
        for _ in range(STEPS):
            sums = taught(models, teachers, sure)
            for model, view in zip(models, views):
                size = len(model.weights)
                learned, sums = np.split(sums, [1 + size + size * size])
                share = min(1.0, MOST_WEIGHT * len(own) / max(learned[0], 1))
                model.improve(model.sums(view, labels[own]) + share * learned)
    scores = np.c_[models[0].score(text[held_out]), models[1].score(metadata[held_out])]
    return QualityModel(*models, Logistic.fit(scores, labels[held_out]))


def _features(text: pa.Array, columns: Sequence[pa.Array], n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = list(zip(*(column.to_pylist() for column in columns)))
    return (
        np.array([text_features(own) for own in text.to_pylist()]).reshape(len(text), -1),
        np.array([metadata_features(own, n) for own, n in zip(values, n_chars.to_pylist())]).reshape(len(text), -1),
    )


def _inputs(docs: DataFrame) -> list[Column]:
    """The columns that the views see; those that ``docs`` lacks count as null."""
    kinds = {"text": "binary", "lang": "string", "source": "string", "n_chars": "long"}
    return [(F.col(name) if name in docs.columns else F.lit(None)).cast(kind) for name, kind in kinds.items()]


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> QualityModel:
    """Fit the model on all documents, with the labels of at most so many, chosen by a hash of their id.

    ``docs`` has doc_id and text, and may have lang, source and n_chars.
    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in
    either are ignored, and of repeated ids the lowest label counts. All other
    documents, and labelled ones beyond the limit, are learned from without a
    label. Only the features of chosen documents and sums over all others reach
    the driver.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double")).dropna()
    known = known.groupBy(F.col("doc_id").alias("of")).agg(F.min("quality").alias("quality"))
    chosen = stored(known.orderBy(F.xxhash64("of")).limit(most_labelled), "labelled-documents")

    @F.arrow_udf("binary")
    def features(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in np.hstack(_features(text, (lang, source), n_chars)).astype("float32")], "binary")

    seen = stored(docs.select(F.col("doc_id").cast("long"), features(*_inputs(docs)).alias("features")), "document-features")
    is_chosen = F.col("doc_id") == F.col("of")
    rows = seen.join(F.broadcast(chosen), is_chosen).orderBy("doc_id").select("features", "quality").collect()  # as many as the limit
    if not rows:
        return QualityModel()
    cut = len(text_features(b""))
    sample = np.array([np.frombuffer(row.features, "float32") for row in rows], "float64")
    others = seen.join(F.broadcast(chosen), is_chosen, "left_anti").select("features")

    def taught(students: Sequence[Logistic], teachers: Sequence[Logistic], sure: float) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                x = np.frombuffer(b"".join(batch.column(0).to_pylist()), "float32").reshape(batch.num_rows, -1).astype("float64")
                total = total + lessons((x[:, :cut], x[:, cut:]), students, teachers, sure)
            yield _one_row(total)

        parts = others.mapInArrow(add_up, "sums binary").repartition(4).mapInArrow(_add, "sums binary").collect()
        none = lessons((sample[:0, :cut], sample[:0, cut:]), students, teachers, sure)
        return sum((np.frombuffer(part.sums) for part in parts), none)

    return co_train(sample[:, :cut], sample[:, cut:], np.array([row.quality for row in rows]), taught=taught)


def _one_row(total: np.ndarray | int) -> pa.RecordBatch:
    return pa.record_batch([pa.array([total.tobytes()] if isinstance(total, np.ndarray) else [], "binary")], ["sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for part in batch.column(0):
            total = total + np.frombuffer(part.as_py())
    yield _one_row(total)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the column ``_quality``: the probability that a document is good.

    Reads text, lang, source and n_chars; nulls there, and columns that are missing, are values of their own.
    A text without words has quality 0.
    """

    @F.arrow_udf("double")
    def quality(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        found = model.probability(*_features(text, (lang, source), n_chars))
        blank = np.array([not (own or b"").strip() for own in text.to_pylist()], bool)
        return pa.array(np.where(blank, 0.0, found), "float64")

    return docs.withColumn("_quality", quality(*_inputs(docs)))
