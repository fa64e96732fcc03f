"""Documents whose sets of word n-grams are nearly equal.

The n-grams of each document are ordered from rare to frequent over all
documents. Two sets with a Jaccard similarity of at least ``t`` must then share
an n-gram within the first ``(1 - t) * size + 1`` of each, so only those
prefixes are joined. Set sizes and the positions of the shared n-gram rule out
most of what meets; what is left is checked once per pair against the whole
sets, after a cheap bound from how both split at a middle n-gram.

Equal sets are joined as one. Of the documents that share a prefix n-gram each
is first compared with one of them alone, then with the one nearest the middle
of the group. Pairs that these links already connect need no check, so a large
group of near copies costs a few comparisons a document, not one a pair. Of the
other pairs, parity bits of both sets rule out most before they leave the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.llm.components import connected_components
from slotwatch.llm.words import hash_words, mix, shingles, text_buffer, text_slices, word_bounds
from slotwatch.plans.workspace import new_work_dir

SLOT_BITS = 18
#: Ids sent to all tasks at once, eight bytes each; more are joined by a shuffle.
MAX_SENT_IDS = 2_000_000
#: Counters that sum up a set for a first comparison, one byte each.
CELLS = 128
#: Bits that tell whether a set holds an odd number of the n-grams hashed to each.
#: They rule out pairs of sets of up to about twice as many n-grams.
PARITY_BITS = 1024


@dataclass(frozen=True)
class Similarity:
    """Link documents when 100 * shared n-grams >= ``percent`` * n-grams of either."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        return size - -(-size * self.percent // 100) + 1


def _documents(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Word hashes of each text of a batch."""
    data, offsets = text_buffer(batch.column("text"))
    starts, ends, first = word_bounds(data, offsets)
    hashes = hash_words(data, starts, ends)
    return (hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def ngram_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often n-grams occur over all documents, summed in 262,144 slots by hash.

    Any order of n-grams gives the same links; slots tell frequent from rare
    well enough to keep frequent ones out of the prefixes, at a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in text_slices(batches, "text"):
            if grams := [shingles(w, words) for w in _documents(batch)]:
                total += np.bincount(_slot(np.concatenate(grams)), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    out = np.zeros(1 << SLOT_BITS, np.int64)
    sums = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return out


def _rare_first(grams: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Distinct n-grams, rare ones first."""
    grams = np.unique(grams)
    return grams[np.argsort(frequency[_slot(grams)], kind="stable")]


def document_prefixes(docs: DataFrame, like: Similarity) -> DataFrame:
    """(doc_id, n_shingles, low, high, cells, parity, prefix); low and high identify the whole set.

    ``cells`` counts the set's n-grams by hash in CELLS bytes, 255 meaning more.
    ``parity`` holds PARITY_BITS bits in longs.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(docs, like.words))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sizes, low, high, cells, parity, heads = [], [], [], [], [], []
            for w in _documents(batch):
                grams = _rare_first(shingles(w, like.words), frequency.value)
                sizes.append(len(grams))
                cells.append(np.minimum(np.bincount((grams % np.uint64(CELLS)).astype(np.int64), minlength=CELLS), 255).astype(np.uint8).tobytes())
                odd = np.bincount(((grams >> np.uint64(8)) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
                parity.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                low.append(int(np.add.reduce(mix(grams)).view(np.int64)) if len(grams) else 0)
                high.append(int(np.add.reduce(mix(grams ^ np.uint64(0x5555))).view(np.int64)) if len(grams) else 0)
                heads.append(grams[: like.prefix(len(grams))].view(np.int64) if len(grams) else grams.view(np.int64))
            at = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(heads), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(cells, pa.binary()), pa.array(parity, pa.list_(pa.int64())), lists],
                ["doc_id", "n_shingles", "low", "high", "cells", "parity", "prefix"],
            )

    return docs.select("doc_id", "text").mapInArrow(prefixes, "doc_id long, n_shingles long, low long, high long, cells binary, parity array<long>, prefix array<long>")


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough."""
    total = len(x) + len(y)
    need = -(-percent * total // (100 + percent))  # shared n-grams that suffice
    middle = x[len(x) // 2]
    a, b = len(x) // 2, int(np.searchsorted(y, middle))
    if min(a, b) + min(len(x) - a, len(y) - b) < need:
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (total - shared)


def plausible(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) that the counters of their sets do not rule out.

    Sets cannot share more than the smaller count of each cell; a full counter
    rules nothing out.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.stack([np.frombuffer(v.as_buffer(), np.uint8) for v in batch.column(c)]) for c in "xy")
            shared = np.minimum(x, y).sum(1, dtype=np.int64)
            total = batch.column("n").to_numpy()
            keep = ((100 + like.percent) * shared >= like.percent * total) | ((x == 255) | (y == 255)).any(1)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda name, cells, n: sets.select(F.col("doc_id").alias(name), F.col("cells").alias(cells), F.col("n_shingles").alias(n))
    both = pairs.join(side("a", "x", "m"), "a").join(side("b", "y", "n"), "b")
    return both.select("a", "b", "x", "y", (F.col("m") + F.col("n")).alias("n")).mapInArrow(check, "a long, b long")


def verify(pairs: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough; ``pairs`` is a stored table."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            grams = [np.unique(shingles(w, like.words)).tobytes() for w in _documents(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(grams, pa.binary())], ["id", "grams"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            keep = [_linked(np.frombuffer(x[i].as_buffer(), np.uint64), np.frombuffer(y[i].as_buffer(), np.uint64), like.percent) for i in range(len(x))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if asked.count() <= MAX_SENT_IDS:
        asked = F.broadcast(asked)  # so texts need no shuffle
    whole = docs.select("doc_id", "text").join(asked, "doc_id", "leftsemi").mapInArrow(sets, "id long, grams binary")
    both = (
        pairs.join(whole.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
        .join(whole.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b")
        .select("a", "b", "x", "y")
    )
    return both.mapInArrow(check, "a long, b long")


_ROW = ("doc_id", "size", "at", "met", "component", "parity")


def _edges(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Edges that join known groups (node, component) by new links (a, b)."""
    known = groups.select(F.col("node").alias("u"), F.col("component").alias("v"))
    return known.unionByName(links.select(F.col("a").alias("u"), F.col("b").alias("v")))


def _across(shared: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose n-gram may link two groups, with _ROW's columns."""
    grouped = shared.drop("lead").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = grouped.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("gram")
    return grouped.join(mixed, "gram", "leftsemi").join(sets.select("doc_id", "parity"), "doc_id")


def _pairs(rows: DataFrame, others: DataFrame, like: Similarity, once: bool = False) -> DataFrame:
    """Pairs (a, b) of different groups that share an n-gram and may link.

    ``once`` leaves out the mirror image of each pair when a table meets itself.
    """
    right = others.select("gram", *(F.col(c).alias(f"other_{c}") for c in _ROW))
    may = _may_link("", "other_", like.percent) & _near_in_parity("", "other_", like.percent)
    met = rows.join(right, "gram").where((F.col("component") != F.col("other_component")) & may)
    return (met.where("doc_id < other_doc_id") if once else met).select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))


def link_similar(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id reachable over links, the document
    itself included. Words ignore the case of A to Z. A text of fewer words
    than an n-gram is one n-gram; a null or blank text has none and links with
    nothing. Rows that share an id are one document, linked with whatever one
    of its texts is linked with. Rows with a null id are returned with a null
    component. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    where = new_work_dir(spark, "similar-documents")
    document_prefixes(docs, like).write.parquet(f"{where}/sets")
    sets = spark.read.parquet(f"{where}/sets")
    known = sets.where("doc_id is not null and n_shingles > 0")
    same = known.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first"))
    copies = known.select("doc_id", "n_shingles", "low", "high").join(same, ["n_shingles", "low", "high"]).select("doc_id", "first")
    copies.write.parquet(f"{where}/copies")
    copies = spark.read.parquet(f"{where}/copies")

    single = known.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "leftsemi")
    entries = single.select("doc_id", F.col("n_shingles").cast("int").alias("size"), F.posexplode("prefix").alias("at", "gram"))
    # Rows that share an n-gram stream past in order of size; the first of them leads.
    # A set too far in size from both its neighbours is too far from all others.
    meeting = Window.partitionBy("gram").orderBy("size", "doc_id")
    near = lambda small, large: 100 * F.col(small).cast("long") >= like.percent * F.col(large).cast("long")
    shared = (
        entries.withColumns({"lead": F.first("doc_id").over(meeting), "last": F.lag("size").over(meeting), "next": F.lead("size").over(meeting)})
        .where(near("last", "size") | near("size", "next"))
        .drop("last", "next")
    )
    shared.write.parquet(f"{where}/shared")
    shared = spark.read.parquet(f"{where}/shared")
    # How many n-grams of its prefix each set shares with the prefix of any set near in size.
    met = shared.groupBy("doc_id").agg(F.count("*").cast("int").alias("met"))
    shared = shared.join(met, "doc_id")

    text = docs.where("doc_id is not null")
    led = shared.join(
        shared.where("lead = doc_id").select("gram", F.col("size").alias("lead_size"), F.col("at").alias("lead_at"), F.col("met").alias("lead_met")), "gram"
    ).where(_may_link("lead_", "", like.percent))
    tried = led.where("lead != doc_id").select(F.least("lead", "doc_id").alias("a"), F.greatest("lead", "doc_id").alias("b")).distinct()
    plausible(tried, single, like).write.parquet(f"{where}/tried")
    tried = spark.read.parquet(f"{where}/tried")
    verify(tried, text, like).write.parquet(f"{where}/links")
    links = spark.read.parquet(f"{where}/links")
    groups = connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))

    # Near copies lie around a middle: next all are compared with the one that has fewest n-grams of its own.
    near = _across(shared, groups, single)
    middle = F.max_by(F.struct(*_ROW), F.struct(F.col("met") / F.col("size"), -F.col("doc_id"))).alias("m")
    middles = near.groupBy("gram").agg(middle).select("gram", "m.*")
    _pairs(near, middles, like).distinct().write.parquet(f"{where}/middle")
    more = verify(spark.read.parquet(f"{where}/middle"), text, like)
    groups = connected_components(_edges(groups, more))

    # What still meets across two groups is compared pair by pair.
    far = _across(shared, groups, single)
    plausible(_pairs(far, far, like, once=True).distinct(), single, like).write.parquet(f"{where}/crossing")
    more = verify(spark.read.parquet(f"{where}/crossing"), text, like)
    # An id with several texts ties together what each of them equals.
    named = copies.groupBy("doc_id").agg(F.min("first").alias("first"), F.max("first").alias("last"))
    several = copies.join(named.where("first != last").select("doc_id", F.col("first").alias("u")), "doc_id").select("u", F.col("first").alias("v"))
    final = connected_components(_edges(groups, more).unionByName(several))

    of_copy = named.join(final.withColumnRenamed("node", "first"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("component_id"))
    # The smallest id of a group leads its equal sets too, so it names the group.
    return sets.select("doc_id", "n_shingles").join(of_copy, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether two sets that share an n-gram can be similar enough.

    Goes by their sizes, by the 0-based positions of the n-gram, and by how many
    n-grams of each prefix lie in those of sets near in size. Up to the end of the prefix that
    ends first, whatever both sets hold lies in both prefixes; past it, that set
    has no more n-grams than its size leaves outside its prefix.
    """
    x, y = (F.col(f"{side}size").cast("long") for side in (one, other))
    i, j = F.col(f"{one}at"), F.col(f"{other}at")
    beyond = F.ceil(F.greatest(x, y) * percent / 100) - 1
    most = F.least(F.least(x - i, y - j) + F.least(i, j), F.least(f"{one}met", f"{other}met") + beyond)
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * most >= percent * (x + y))


def _near_in_parity(one: str, other: str, percent: int) -> Column:
    """Whether the parity bits of two sets leave room for enough similarity.

    Every bit that differs stands for at least one n-gram that only one set holds.
    """
    x, y = F.col(f"{one}parity"), F.col(f"{other}parity")
    differ = sum((F.bit_count(F.get(x, F.lit(k)).bitwiseXOR(F.get(y, F.lit(k)))) for k in range(PARITY_BITS // 64)), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{one}size").cast("long") + F.col(f"{other}size"))
