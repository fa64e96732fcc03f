"""Score text quality with naive Bayes features and a linear support vector machine.

A text is described by which character n-grams occur in it and by how its words
repeat. Each indicator is scaled by the log ratio of its frequencies in good and
bad training texts; a linear model with hinge loss is then fitted by dual
coordinate descent, and its margins are turned into probabilities on training
texts kept aside.

Fitting uses at most ``max_rows`` labelled documents, chosen by a hash of their
id. Their indicators are found on the executors; the driver fits on these, at
most 128 KB a text however long it is. Scoring runs over all documents in place,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from slotwatch.llm.words import hash_words, text_buffer, text_slices, word_bounds

BITS = 16
MAX_ROWS = 6000
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[65:91] = ord("A")
_LETTER[97:123] = ord("a")
_LETTER[48:58] = ord("0")
_LETTER[128:] = ord("a")


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Numbers of the indicators that hold for each text, below 2**BITS.

    N-grams of two and four bytes are taken from the text as written, and runs
    of five from its outline (capitals, small letters, digits, other signs), so
    that texts in any language share some. Three words in a row compared with
    each other tell repeated words.
    """
    data, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(data, offsets)
    words = hash_words(data, starts, ends)
    wide, shape = data.astype(np.uint32), _LETTER[data]
    for a, b, i, j in zip(offsets[:-1], offsets[1:], first[:-1], first[1:], strict=True):
        found = np.zeros(1 << BITS, bool)
        for part, sizes, seed in ((wide[a:b], (2, 4), 17), (shape[a:b], (5,), 91)):
            for n in sizes:
                key = np.full(max(0, len(part) - n + 1), seed * n, np.uint32)
                for k in range(n):
                    key = (key ^ part[k : k + len(key)]) * np.uint32(0x9E3779B1)
                found[key >> np.uint32(32 - BITS)] = True
        same = words[i + 1 : j] == words[i : j - 1] if j > i else np.zeros(0, bool)
        found[1] = same.any()
        found[2] = (same[1:] & same[:-1]).any()
        found[3] = j - i < 10
        yield np.flatnonzero(found).astype(np.uint16)


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(len(found) + 1))

    def score(self, texts: pa.Array) -> np.ndarray:
        margins = np.array([self.margin(f) for f in features(texts)])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << BITS))
    for found, y in zip(rows, good, strict=True):
        counts[int(y), found] += 1
    share = counts / (np.array([np.sum(~good), np.sum(good)])[:, None] + 2)
    return np.log(share[1] / share[0])


def _dual_coordinate_descent(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, c: float, passes: int) -> np.ndarray:
    """Weights of the scaled indicators, classes weighing alike."""
    random = np.random.default_rng(0)
    sign = np.where(good, 1.0, -1.0)
    limit = c * len(good) / (2 * np.where(good, max(good.sum(), 1), max((~good).sum(), 1)))

    def values(k: int) -> np.ndarray:
        return scale[rows[k]] / np.sqrt(len(rows[k]) + 1)

    square = np.array([v @ v for v in map(values, range(len(rows)))]) + 1e-9
    alpha, w = np.zeros(len(rows)), np.zeros(len(scale))
    for _ in range(passes):
        moved = 0.0
        for k in random.permutation(len(rows)):
            v = values(k)
            gradient = sign[k] * (w[rows[k]] @ v) - 1
            new = min(max(alpha[k] - gradient / square[k], 0.0), limit[k])
            if new != alpha[k]:
                w[rows[k]] += (new - alpha[k]) * sign[k] * v
                moved = max(moved, abs(new - alpha[k]))
                alpha[k] = new
        if moved < 1e-3:
            break
    return w * scale


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of a good text, with softened targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (target - p) - 1e-4 * b)
        b += np.clip(step, -5, 5)
    return float(b[0]), float(b[1])


def fit_quality(rows: list[np.ndarray], good: list[bool], c: float = 1.0, passes: int = 30) -> QualityModel:
    """Fit on the ``features`` of texts and whether each is good.

    Every fifth text only serves to turn margins into probabilities. With texts
    of one class alone, or none, every score is that class's share.
    """
    y = np.array(good, bool)
    if len(set(good)) < 2:
        p = (y.sum() + 1) / (len(y) + 2)
        return QualityModel(np.zeros(1 << BITS), 1.0, float(np.log(p / (1 - p))))
    aside = np.arange(len(y)) % 5 == 4
    if len({*y[aside]}) < 2 or len({*y[~aside]}) < 2:
        aside[:] = False
    train = [r for r, out in zip(rows, aside, strict=True) if not out]
    weights = _dual_coordinate_descent(train, y[~aside], _log_ratios(train, y[~aside]), c, passes)
    model = QualityModel(weights, 1.0, 0.0)
    judged = aside if aside.any() else ~aside
    margins = np.array([model.margin(r) for r, use in zip(rows, judged, strict=True) if use])
    model.slope, model.offset = _logistic(margins, y[judged])
    return model


def held_out(doc_id: str = "doc_id"):
    """True for the third of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit on labelled documents that are not held out, ``max_rows`` at most.

    Each class gives up to half of them. Labels other than 0 and 1, and ids
    that are null, are left out; of an id labelled both ways the 0 counts.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out())
    by_id = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [by_id.where(F.col("quality") == q).orderBy(*order).limit(max_rows // 2) for q in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # two longs a row, max_rows rows

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = pa.array([f.tobytes() for f in features(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()), found], ["doc_id", "quality", "found"])

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "quality").mapInArrow(describe, "doc_id long, quality int, found binary")
    found = sorted((r["doc_id"] * 0x9E3779B1 % (1 << 32), r["doc_id"], bytes(r["found"]), r["quality"]) for r in rows.toLocalIterator())
    return fit_quality([np.frombuffer(r[2], np.uint16) for r in found], [r[3] == 1 for r in found])


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the score added, 0 to 1.

    A null text is scored like an empty one. A column of that name that
    ``docs`` may have is replaced.
    """
    docs = docs.drop(score)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = pa.array(sent.value.score(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(score, DoubleType())]))
