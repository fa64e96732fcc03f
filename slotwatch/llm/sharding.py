"""Shards of near-equal bytes that keep similar documents together.

A k-d tree over numbers derived from each text (its bytes, its bytes per
character and its characters per line) is split level by level: every node is
cut at the weighted median of its widest dimension, found from a histogram
that Spark sums over all rows. Leaves are small against a shard, and are then
dealt to the shards so that the byte counts come out even.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwatch.llm.prefix_sums import running_totals, unit_hash
from slotwatch.plans.workspace import checkpoint_root

BINS = 512
LEAVES_PER_SHARD = 16
MAX_LEVELS = 24
DIMENSIONS = ("x0", "x1", "x2")


def _dimensions(text: Column, spread: Column) -> dict[str, Column]:
    """Coordinates of a text, each roughly 0 to 1; ``spread`` separates equal ones."""
    size, chars = F.octet_length(text), F.char_length(text)
    lines = chars - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return {
        "x0": F.log2(size + 1 + spread) / 31,
        "x1": F.coalesce(size / F.nullif(chars, F.lit(0)), F.lit(1.0)) / 4 + spread / 1000,
        "x2": F.log2(chars / lines + 1 + spread) / 31,
    }


@dataclass
class Tree:
    """Cut nodes by number: node n sends a row to ``child[n]``, or one further at or above its cut.

    Leaves have no child (-1). Node 0 is the root.
    """

    dim: list[int] = field(default_factory=lambda: [0])
    cut: list[float] = field(default_factory=lambda: [0.0])
    child: list[int] = field(default_factory=lambda: [-1])

    def split(self, node: int, dim: int, cut: float) -> tuple[int, int]:
        first = len(self.child)
        self.dim[node], self.cut[node], self.child[node] = dim, cut, first
        for column, value in ((self.dim, 0), (self.cut, 0.0), (self.child, -1)):
            column += [value, value]
        return first, first + 1

    def leaf(self, levels: int) -> Column:
        """The node that a row reaches after at most ``levels`` cuts."""
        dim, cut, child = F.lit(self.dim), F.lit(self.cut), F.lit(self.child)
        x = F.array(*DIMENSIONS)

        def step(node: Column, _: Column) -> Column:
            above = (F.get(x, F.get(dim, node)) >= F.get(cut, node)).cast("int")
            return F.when(F.get(child, node) < 0, node).otherwise(F.get(child, node) + above)

        return F.aggregate(F.sequence(F.lit(0), F.lit(levels)), F.lit(0), step)


def _by_node(values: dict[int, object]) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in values.items() for x in pair)), F.col("node"))


def grow_tree(rows: DataFrame, leaf_bytes: float) -> Tree:
    """Cut nodes at weighted medians until none has more than ``leaf_bytes``.

    All nodes of a level are cut together. The driver sees only bounds and
    histograms of the open nodes, whose number the leaf size bounds.
    """
    tree, waiting = Tree(), [0]
    for level in range(MAX_LEVELS):
        placed = rows.withColumn("node", tree.leaf(level)).where(F.col("node").isin(waiting))
        bounds = placed.groupBy("node").agg(
            F.sum("size").alias("size"), *(f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("lo", F.min), ("hi", F.max)))
        )
        widest = {}
        for b in bounds.collect():
            width, k = max((b[f"hi_{d}"] - b[f"lo_{d}"], k) for k, d in enumerate(DIMENSIONS))
            if b["size"] > leaf_bytes and width > 1e-12:
                widest[b["node"]] = (k, b[f"lo_{DIMENSIONS[k]}"], width, b["size"])
        if not widest:
            break
        dim, low, width = (_by_node({n: w[i] for n, w in widest.items()}) for i in range(3))
        binned = placed.where(F.col("node").isin(list(widest))).select(
            "node", F.least(F.lit(BINS - 1), F.floor((F.get(F.array(*DIMENSIONS), dim) - low) / width * BINS)).alias("bin"), "size"
        )
        bins: dict[int, list[int]] = {n: [0] * BINS for n in widest}
        for r in binned.groupBy("node", "bin").agg(F.sum("size").alias("size")).collect():
            bins[r["node"]][r["bin"]] = r["size"]
        waiting = []
        for n, (k, lo, wide, size) in sorted(widest.items()):
            sums = list(accumulate(bins[n][:-1]))
            best = min(range(BINS - 1), key=lambda b: abs(sums[b] - size / 2))
            waiting += tree.split(n, k, lo + (best + 1) * wide / BINS)
    return tree


def deal_leaves(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Largest leaf first, each to the shard with the fewest bytes so far."""
    filled = [(0, s) for s in range(shards)]
    out = {}
    for leaf, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        total, shard = heapq.heappop(filled)
        out[leaf] = shard
        heapq.heappush(filled, (total + size, shard))
    return out


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every document.

    ``size`` is the text's UTF-8 bytes plus one; the shards' sums of it are near
    equal (law ``bytes``). Documents with equal texts share a shard, unless their
    copies together outweigh a shard: those are dealt out by id. ``slot`` numbers
    a shard's documents from 0 without gaps. A null text counts as empty.
    ``grown_shard`` is null: with another number of shards all is dealt anew.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        *(c.alias(n) for n, c in _dimensions(text, unit_hash(text)).items()),
    )
    checkpoint_root(docs.sparkSession)
    rows = rows.checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    tree = grow_tree(rows, total / (shards * LEAVES_PER_SHARD))
    placed = rows.withColumn("node", tree.leaf(MAX_LEVELS))
    sizes = {r["node"]: r["size"] for r in placed.groupBy("node").agg(F.sum("size").alias("size")).collect()}
    heavy = {n: shards * LEAVES_PER_SHARD for n, size in sizes.items() if size > total / shards}
    pieces = F.coalesce(_by_node(heavy), F.lit(1)) if heavy else F.lit(1)
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("doc_id"), pieces).cast("int"))
    leaf = F.concat_ws("/", "node", "piece")
    sizes = {r["leaf"]: r["size"] for r in placed.groupBy(leaf.alias("leaf")).agg(F.sum("size").alias("size")).collect()}
    shard_of = placed.sparkSession.createDataFrame(list(deal_leaves(sizes, shards).items()), "leaf string, shard int")
    dealt = placed.withColumn("leaf", leaf).join(F.broadcast(shard_of), "leaf").select(
        "doc_id", "size", "text_crc32", "shard", unit_hash(F.coalesce("doc_id", F.lit(-1))).alias("key"), F.struct("doc_id", "text_crc32").alias("tie")
    )
    return running_totals(dealt, "shard", "key", "tie", {"_one": "slot"}, {}).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
