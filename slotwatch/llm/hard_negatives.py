"""Hard negatives: rows of another label that an anchor scores nearly as high as its own kind.

Vectors are rounded to whole numbers, so inner products are exact and runs agree.
Anchors are taken a block at a time and scored against all rows where these lie.
A first pass keeps each anchor's best rows of its own label, its positives. With
their scores known, a second pass keeps for each positive the best rows of other
labels within its window of scores. Only these leave a task.

They are shuffled by anchor and sorted by (anchor, falling score, id). One pass
over each sorted partition then opens a window at every positive and gives it the
negatives that follow, so no anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.llm.best import Best
from slotwatch.plans.workspace import new_work_dir

#: Numbers in the vectors of one block of anchors, eight bytes each.
BLOCK_NUMBERS = 4 << 20
#: Scores computed at once in a task.
SCORES = 1 << 20

ROW = "vec_id long, label long, vec array<long>"
CANDIDATE = "anchor_id long, score long, negative boolean, vec_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
MINED_NAMES = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


@dataclass(frozen=True)
class Mining:
    """``positives`` best rows of an anchor's label, ``negatives`` rows of other labels for each.

    A negative's score lies between ``low`` and ``high`` percent of the positive's.
    """

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vec): components of ``embedding`` times ``scale``, rounded down.

    Rows with a null id, label or vector, or with any null, infinite or undefined
    component, are left out. Other columns do not matter.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("vec"))


@dataclass(frozen=True)
class _Anchors:
    """One block of anchors; ``windows`` has, for each rank of a positive, the lowest and highest negative score."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    windows: tuple[tuple[np.ndarray, np.ndarray], ...] = ()


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, zeros at the end of shorter ones."""
    flat, sizes = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    if (sizes == width).all():
        return flat.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices, by way of floats where these are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64) if most < 2**53 else a @ b.T


def _scored(batches: Iterator[pa.RecordBatch], anchors: _Anchors) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scores (anchor, row) of some rows at a time."""
    some = max(1, SCORES // len(anchors.ids))
    for batch in batches:
        for at in range(0, batch.num_rows, some):
            part = batch.slice(at, some)
            yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _products(anchors.vectors, _matrix(part.column("vec"), anchors.vectors.shape[1]))


def _candidates(anchors: _Anchors, best: Best, negative: bool) -> pa.RecordBatch:
    groups, scores, ids = best.rows()
    return pa.RecordBatch.from_arrays([pa.array(anchors.ids[groups]), pa.array(scores), pa.array(np.full(len(ids), negative)), pa.array(ids)], ["anchor_id", "score", "negative", "vec_id"])


def _positives(rows: DataFrame, sent: Broadcast, how: Mining) -> DataFrame:
    """The best other rows of each anchor's label, with their ``rank``."""

    def best_of_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent.value
        best = Best(len(anchors.ids), how.positives, np.int64)
        for ids, labels, scores in _scored(batches, anchors):
            alike = (anchors.labels[:, None] == labels) & (anchors.ids[:, None] != ids)
            a, r = np.nonzero(alike & (scores >= best.floor[:, None]))
            best.add(a, scores[a, r], ids[r])
            best.rows()
        yield _candidates(anchors, best, negative=False)

    order = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "vec_id")
    return rows.mapInArrow(best_of_label, CANDIDATE).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= how.positives)


def _negatives(rows: DataFrame, sent: Broadcast, how: Mining) -> DataFrame:
    """Each task's best rows of other labels within the windows of each anchor."""

    def best_in_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent.value
        best = [Best(len(anchors.ids), how.negatives, np.int64) for _ in anchors.windows]
        for ids, labels, scores in _scored(batches, anchors):
            foreign = anchors.labels[:, None] != labels
            for (low, high), window in zip(anchors.windows, best, strict=True):
                a, r = np.nonzero(foreign & (scores <= high[:, None]) & (scores >= np.maximum(low, window.floor)[:, None]))
                window.add(a, scores[a, r], ids[r])
                window.rows()
        for window in best:
            yield _candidates(anchors, window, negative=True)

    return rows.mapInArrow(best_in_windows, CANDIDATE).distinct()


def _with_windows(anchors: _Anchors, positives: pa.Table, how: Mining) -> _Anchors:
    """The anchors with the score windows of their positives; a missing positive has an empty one."""
    order = np.argsort(anchors.ids)
    at = order[np.searchsorted(anchors.ids, positives["anchor_id"].to_numpy(), sorter=order)]
    rank, score = positives["rank"].to_numpy(), positives["score"].to_numpy()
    windows = []
    for k in range(how.positives):
        low, high = np.ones(len(order), np.int64), np.zeros(len(order), np.int64)
        of, p = at[rank == k + 1], score[rank == k + 1]
        low[of], high[of] = -(-p * how.low // 100), p * how.high // 100
        windows.append((low, high))
    return replace(anchors, windows=tuple(windows))


def _given(batches: Iterator[pa.RecordBatch], how: Mining) -> Iterator[pa.RecordBatch]:
    """Negatives of every positive, from rows sorted by anchor, falling score, kind and id."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        for at, score, negative, vec_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != anchor:
                anchor, windows = at, []
            if not negative:
                windows.append((vec_id, score, count(1)))
                continue
            # Scores fall, so a window that has closed stays closed.
            windows = [w for w in windows if how.low * w[1] <= 100 * score]
            for positive_id, positive, ranks in windows:
                if 100 * score <= how.high * positive and (rank := next(ranks)) <= how.negatives:
                    found.append((anchor, positive_id, rank, vec_id, positive, score))
        columns = zip(*found, strict=True) if found else [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], MINED_NAMES)


def _anchor_blocks(anchors: DataFrame, width: int) -> Iterator[_Anchors]:
    """Anchors, a block at a time, dealt by a hash of their ids."""
    blocks = -(-anchors.count() * width // BLOCK_NUMBERS)
    for k in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        if block.num_rows:
            yield _Anchors(block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(pa.concat_arrays(block["vec"].chunks), width))


def mine_hard_negatives(rows: DataFrame, anchors: Column, how: Mining = Mining()) -> DataFrame:
    """For each anchor and positive the best negatives, with the columns of MINED.

    ``rows`` are as ``whole_vectors`` gives them; ``anchors`` tells which of them
    are anchors. A row's score is its inner product with the anchor, a shorter
    vector counting as filled up with zeros; higher scores come first, then smaller
    ids. An anchor is not its own positive. Rows that repeat an id and score
    count once, and of anchors that share an id one serves. An anchor without
    positives, or a positive without negatives, gives no row. Scores must stay
    below 2**56.
    """
    spark = rows.sparkSession
    where = new_work_dir(spark, "hard-negatives")
    rows.write.parquet(f"{where}/rows")
    rows = spark.read.schema(ROW).parquet(f"{where}/rows")
    spark.createDataFrame([], MINED).write.parquet(f"{where}/mined")
    width = rows.agg(F.max(F.size("vec"))).first()[0] or 1
    for k, block in enumerate(_anchor_blocks(rows.where(anchors), width)):
        sent = spark.sparkContext.broadcast(block)
        _positives(rows, sent, how).write.parquet(f"{where}/positives-{k}")
        positives = spark.read.parquet(f"{where}/positives-{k}")
        aimed = spark.sparkContext.broadcast(_with_windows(block, positives.select("anchor_id", "rank", "score").toArrow(), how))
        met = positives.drop("rank").unionByName(_negatives(rows, aimed, how))
        ordered = met.repartition("anchor_id").sortWithinPartitions("anchor_id", F.col("score").desc(), "negative", "vec_id")
        ordered.mapInArrow(lambda batches: _given(batches, how), MINED).write.mode("append").parquet(f"{where}/mined")
        sent.unpersist()
        aimed.unpersist()
    return spark.read.schema(MINED).parquet(f"{where}/mined")
