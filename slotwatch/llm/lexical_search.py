"""Ranked search for the terms of short items in all documents.

A document's length enters its score through one small integer, its normaliser.
The index groups documents by it: a stratum holds documents of one normaliser,
and their postings by how often the term occurs, so that the impact of a term is
computed once for all documents it occurs in equally often. The highest impacts
of a stratum bound what any of its documents can score. Strata are visited from
the highest bound down, and an item skips those that cannot reach its best
documents so far.

Every task indexes the documents it reads, so building the index shuffles
nothing, and a frequent term spreads over all tasks. A search moves at most the
best documents of each item from each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from slotwatch.llm.best import Best
from slotwatch.llm.words import PUNCTUATION, hash_words, text_buffer, text_slices, word_bounds
from slotwatch.plans.workspace import new_work_dir

#: Postings that a task gathers before it writes their strata.
BLOCK_POSTINGS = 1 << 21
#: Documents of one stratum; a normaliser shared by more has several strata.
STRATUM_DOCS = 1024
#: Bytes of one row group of the index, so that readers hold few strata at once.
ROW_GROUP_BYTES = 8 << 20
#: Cells of the term weights that one search sends to all tasks, eight bytes each.
BLOCK_CELLS = 4 << 20
#: Parts in which the best documents of an item are ranked first.
PARTS = 64

STRATUM = "m long, docs array<long>, tfs array<long>, ends array<int>, terms array<long>, holders array<int>"
FOUND = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Index:
    """A stored index: its strata, the documents with a term, and their terms with repeats."""

    strata: DataFrame
    documents: int
    words: int


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms and the index of the first one of each text."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(data, offsets, PUNCTUATION)
    return hash_words(data, starts, ends).view(np.int64), first


def _sizes(docs: DataFrame) -> tuple[int, int]:
    """Documents with a term, and terms with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            n = np.diff(word_bounds(data, offsets, PUNCTUATION)[2])
            yield pa.RecordBatch.from_arrays([pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])], ["documents", "words"])

    found = docs.select("text").mapInArrow(count, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    return found[0] or 0, found[1] or 0


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def _strata(m: list[int], docs: list[int], terms: list[np.ndarray], tfs: list[np.ndarray]) -> pa.RecordBatch:
    """Strata of some documents, given the normaliser, terms and term counts of each.

    A stratum's postings lie in order of falling term count. ``tfs`` has each
    count once and ``ends`` where its postings end; ``holders`` number ``docs``.
    """
    norm = np.array(m)
    order = np.lexsort((np.array(docs), norm))
    at = np.arange(len(order))
    place = at - np.searchsorted(norm[order], norm[order])  # of a document among those of its normaliser
    first = (place % STRATUM_DOCS) == 0
    stratum = np.cumsum(first) - 1
    sizes = np.array([len(terms[k]) for k in order])
    term, tf = np.concatenate([terms[k] for k in order]), np.concatenate([tfs[k] for k in order])
    of, holder = np.repeat(stratum, sizes), np.repeat(place % STRATUM_DOCS, sizes).astype(np.int32)
    by_tf = np.lexsort((term, -tf, of))
    term, tf, of, holder = term[by_tf], tf[by_tf], of[by_tf], holder[by_tf]
    turn = np.flatnonzero(np.concatenate([(of[1:] != of[:-1]) | (tf[1:] != tf[:-1]), [True]]))  # last posting of each count
    n = int(stratum[-1]) + 1
    posting_ends = np.searchsorted(of, np.arange(n), side="right")
    begins = np.concatenate([[0], posting_ends[:-1]])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(norm[order][first]), _lists(np.array(docs)[order], np.searchsorted(stratum, np.arange(n), side="right")),
            _lists(tf[turn], np.searchsorted(of[turn], np.arange(n), side="right")),
            _lists((turn + 1 - begins[of[turn]]).astype(np.int32), np.searchsorted(of[turn], np.arange(n), side="right")),
            _lists(term, posting_ends), _lists(holder, posting_ends),
        ],
        ["m", "docs", "tfs", "ends", "terms", "holders"],
    )


def build_index(docs: DataFrame) -> Index:
    """Index every term of every whole text (``doc_id``, ``text``) and store the strata.

    Terms are runs of characters other than ASCII signs, blanks and controls;
    only A to Z are lower-cased. They are kept as 64-bit hashes. A text without a
    term, or null, is not indexed and counts for nothing; rows with a null id are
    left out. Rows that share an id count as documents of their own. With N documents
    and L terms in all, a document of n terms has the normaliser
    50 + 50 * n * N div L. Other columns do not matter.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    documents, words = _sizes(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, ids, terms, tfs, held = [], [], [], [], 0
        for batch in text_slices(batches, "text"):
            found, first = _terms(batch.column("text"))
            for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                if a < b:
                    term, tf = np.unique(found[a:b], return_counts=True)
                    m.append(50 + 50 * int(b - a) * documents // words)
                    ids.append(batch.column("doc_id")[k].as_py())
                    terms.append(term)
                    tfs.append(tf)
                    held += len(term)
            if held > BLOCK_POSTINGS:
                yield _strata(m, ids, terms, tfs)
                m, ids, terms, tfs, held = [], [], [], [], 0
        if held:
            yield _strata(m, ids, terms, tfs)

    where = new_work_dir(spark, "search-index")
    docs.mapInArrow(index, STRATUM).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(where)
    return Index(spark.read.schema(STRATUM).parquet(where), documents, words)


def _item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Items with their distinct terms, as many at a time as BLOCK_CELLS allow, one at least."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, first = _terms(batch.column("text"))
            lists = [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), _lists(np.concatenate([*lists, found[:0]]), np.cumsum([len(x) for x in lists]))], ["item_id", "terms"])

    texts = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    each = texts.mapInArrow(scan, "item_id long, terms array<long>").groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    block, seen = [], set()
    for item in each.where(F.size("terms") > 0).toLocalIterator():
        if block and len(seen.union(item["terms"])) * (len(block) + 1) > BLOCK_CELLS:
            yield block
            block, seen = [], set()
        block.append(item)
        seen.update(item["terms"])
    if block:
        yield block


def _holders(index: Index, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            column, known = _known(batch.column("terms").flatten().to_numpy(), terms)
            total += np.bincount(column[known], minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    out = np.zeros(len(terms), np.int64)
    found = index.strata.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


def _known(found: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each found term stands among the sorted ``terms``, and whether it is there."""
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    return at, terms[at] == found


@dataclass
class _Stratum:
    """What the terms searched for give in one stratum: postings with their impacts."""

    docs: np.ndarray
    holders: np.ndarray
    columns: np.ndarray
    impacts: np.ndarray

    @classmethod
    def read(cls, row: dict[str, pa.Scalar], terms: np.ndarray) -> _Stratum:
        docs, tfs, ends, found, holders = (row[c].values.to_numpy() for c in ("docs", "tfs", "ends", "terms", "holders"))
        column, known = _known(found, terms)
        impact = 1_000_000_000 * tfs // (1000 * tfs + 20 * row["m"].as_py())  # once for each term count
        return cls(docs, holders[known], column[known], np.repeat(impact, np.diff(ends, prepend=0))[known].astype(np.float64))

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """The most that a document of the stratum may score for each item."""
        most = np.zeros(len(weights))
        most[self.columns[::-1]] = self.impacts[::-1]  # the highest impact of a term comes first, so it is written last
        return most @ weights

    def scores(self, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents and their scores for all items, some documents at a time."""
        used, column = np.unique(self.columns, return_inverse=True)
        some = max(1, BLOCK_CELLS // max(1, len(used)))
        for at in range(0, len(self.docs), some):
            here = (self.holders >= at) & (self.holders < at + some)
            impacts = np.zeros((min(some, len(self.docs) - at), len(used)))
            impacts[self.holders[here] - at, column[here]] = self.impacts[here]
            yield self.docs[at : at + some], impacts @ weights[used]


def _search_block(index: Index, block: list[Row], k: int) -> DataFrame:
    spark = index.strata.sparkSession
    terms = np.unique(np.concatenate([np.array(item["terms"], np.int64) for item in block]))
    weight = np.floor(1000 * np.log((2 * index.documents + 2) / (2 * _holders(index, terms) + 1)))
    weights = np.zeros((len(terms), len(block)))
    for n, item in enumerate(block):
        held = np.searchsorted(terms, np.array(item["terms"], np.int64))
        weights[held, n] = weight[held]
    sent = spark.sparkContext.broadcast((terms, weights))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = sent.value
        best = Best(len(block), k)
        for batch in batches:
            strata = [_Stratum.read({c: batch.column(c)[row] for c in batch.schema.names}, terms) for row in range(batch.num_rows)]
            bounds = [s.bounds(weights) for s in strata]
            for n in sorted(range(len(strata)), key=lambda n: -bounds[n].sum()):
                items = np.flatnonzero((bounds[n] > 0) & (bounds[n] >= best.floor))
                if not len(items):
                    continue
                for docs, scores in strata[n].scores(weights[:, items]):
                    doc, item = np.nonzero((scores > 0) & (scores >= best.floor[items]))
                    best.add(items[item], scores[doc, item], docs[doc])
            best.rows()
        item, scores, docs = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(docs), pa.array(scores.astype(np.int64))], ["item", "doc_id", "score"])

    found = index.strata.mapInArrow(visit, "item long, doc_id long, score long")
    ids = spark.createDataFrame([(n, item["item_id"]) for n, item in enumerate(block)], "item long, item_id long")
    return found.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score")


def search(index: Index, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each item (``item_id``, ``text``).

    A term that df of N documents hold weighs floor(1000 * ln((2N + 2) / (2df + 1))).
    Occurring tf times in a document of normaliser m, it adds its weight times
    10**9 * tf div (1000 * tf + 20 * m). Each term of an item counts once; equal
    scores go by ascending doc_id. Documents that score nothing are not returned.

    Documents that repeat an id and score are returned once. Rows that share an item id are one item. An item without a term, or with a
    null text, finds nothing. Items are searched for some at a time.
    """
    spark = items.sparkSession
    where = new_work_dir(spark, "search")
    spark.createDataFrame([], FOUND).write.parquet(where)
    for block in _item_blocks(items):
        _search_block(index, block, k).write.mode("append").parquet(where)
    order = F.col("score").desc(), F.col("doc_id")
    # Ranked in parts first: an item has up to k rows from every task of the search.
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
    ahead = spark.read.schema(FOUND).parquet(where).distinct().withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
