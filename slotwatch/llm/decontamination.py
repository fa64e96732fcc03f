"""Find benchmark items inside documents, also when a few words were changed.

Text is compared as words without case or punctuation. Every window as long as
an item is embedded by a random walk: at each step the current word is written
out, and a random bit of that word decides whether the walk moves on. Walks over
texts a few edits apart fall into step again after an edit, and then write the
same words at the same steps. Comparing a few sampled steps therefore brings an
item and its copies together, and new walks repeat that until the wanted recall
is reached. What comes together is checked by exact edit distance.

Benchmark items are looked for in blocks of bounded size, each sent to all
tasks. Documents are read in place and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.llm.words import PUNCTUATION, hash_words, mix, text_buffer, text_slices, word_bounds

BLOCK_BYTES = 16 << 20
SEARCH_BYTES = 16 << 20
#: Steps of a walk that are compared, and the most steps from one to the next.
SAMPLED = 3
APART = 2
#: Copies made up for each length to learn how many walks it needs.
TRIALS = 600
#: Where learning stops; at 0.2 edits a word, 10 to 30 walks suffice.
MAX_WALKS = 400


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(data, offsets, PUNCTUATION)
    return hash_words(data, starts, ends), first


def closest(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into any stretch of ``text``.

    Columns of the edit table are kept as the bits of two integers.
    """
    masks: dict[int, int] = defaultdict(int)
    for k, w in enumerate(item.tolist()):
        masks[w] |= 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for w in text.tolist():
        same = masks.get(w, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(across | up)), up & across
        score += bool(more & top) - bool(less & top)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (full & ~((same | down) | more)), more & (same | down)
        best = min(best, score)
    return best


class ItemIndex:
    """A block of benchmark items, ready to be looked for in documents.

    Words are numbered; one number more stands for all words of no item and for
    the gaps between texts, and another for steps past the end of a window.
    """

    def __init__(self, ids: list, texts: list[str], edits: float, recall: float):
        hashes, first = _words(pa.array(texts, pa.string()))
        self.edits = edits
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        self.other, self.end = len(self.vocabulary), len(self.vocabulary) + 1
        self.seeds = np.concatenate([self.vocabulary, np.arange(2, dtype=np.uint64)])
        self.items = [(item, hashes[a:b]) for item, a, b in zip(ids, first[:-1], first[1:], strict=True)]
        sizes = np.diff(first)
        #: By length: the items of that length, and what each walk writes for them.
        self.own = {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes[sizes > 0])}
        self.gap = max([1, *map(self.allowed, self.own)])
        self.written = {}
        for n, own in self.own.items():
            rows = codes[first[own][:, None] + np.arange(n)]
            self.written[n] = self._learn_walks(rows, recall)

    def allowed(self, words: int) -> int:
        """Edits that a copy of an item may have; one word at least must stay."""
        return min(int(self.edits * words), words - 1)

    def _walk(self, codes: np.ndarray, at: np.ndarray, n: int, walk: int, items: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """What a walk over each window codes[at:at+n] writes at the sampled steps.

        Returns the windows' places in ``at`` and their words. With ``items``, the
        words written for items, windows are dropped as soon as they differ from all.
        """
        random = np.random.default_rng([n, walk])
        sampled = random.integers(0, n) + np.cumsum([0, *random.integers(1, APART + 1, SAMPLED - 1)])
        now, row, out = at.copy(), np.arange(len(at)), []
        for step in range(sampled[-1] + 1):
            if step % 64 == 0:
                bits = mix(self.seeds + random.integers(1, 1 << 63, dtype=np.uint64))
            word = codes[now]
            if step in sampled:
                wrote = np.where(now >= at[row] + n, self.end, word)
                if items is not None:
                    known = np.zeros(self.end + 1, bool)
                    known[items[:, len(out)]] = True
                    keep = known[wrote]
                    now, row, word, wrote, out = now[keep], row[keep], word[keep], wrote[keep], [o[keep] for o in out]
                out.append(wrote)
            now += ((bits >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)[word]
        return row, np.stack(out, 1)

    def _key(self, wrote: np.ndarray) -> np.ndarray:
        """One number for the words that a walk wrote."""
        return wrote @ np.int64(self.end + 1) ** np.arange(SAMPLED)

    def _learn_walks(self, rows: np.ndarray, recall: float) -> list[np.ndarray]:
        """What each walk writes for the items ``rows`` of one length.

        Walks are added until they find the wanted share of made-up copies that
        have all the edits allowed.
        """
        n = rows.shape[1]
        most, random = self.allowed(n), np.random.default_rng(n)
        which = np.arange(TRIALS if most else 1) % len(rows)
        pad = [self.other] * (3 * n + SAMPLED * APART)
        copies = []
        for k in which:
            copy = rows[k].tolist()
            for place in sorted(random.choice(n, most, replace=False).tolist(), reverse=True):
                gone, new = ((1, 1), (0, 1), (1, 0))[random.integers(3)]
                copy[place : place + gone] = [self.other] * new
            copies.append((copy + pad)[: len(pad)])
        copies, begin = np.concatenate(copies), np.arange(len(which)) * len(pad)
        items = np.concatenate([rows, np.full((len(rows), len(pad)), self.other)], 1)
        out, left = [], np.ones(len(which), bool)
        while len(out) < MAX_WALKS and left.sum() > (1 - recall) * len(which):
            written = self._walk(items.ravel(), np.arange(len(rows)) * items.shape[1], n, len(out))[1]
            left &= (self._walk(copies, begin, n, len(out))[1] != written[which]).any(1)
            out.append(written)
        return out

    def _meetings(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (item, row, start) where a walk brings a window and an item together, in order."""
        texts = np.arange(len(first) - 1)
        near = np.minimum(np.searchsorted(self.vocabulary, words), self.other - 1)
        codes = np.full(len(words) + self.gap * (len(texts) + 1) + 3 * max(self.own) + SAMPLED * APART, self.other)
        codes[np.arange(len(words)) + self.gap * (np.repeat(texts, np.diff(first)) + 1)] = np.where(self.vocabulary[near] == words, near, self.other)
        begins = first[:-1] + self.gap * (texts + 1)
        known, met = np.zeros(len(codes) + 1, np.int32), [np.zeros((0, 3), np.int64)]
        for n, own in self.own.items():
            # A window with more foreign words than edits allowed is too far from each item.
            member = np.zeros(self.end + 1, bool)
            member[np.searchsorted(self.vocabulary, np.concatenate([self.items[k][1] for k in own]))] = True
            np.cumsum(member[codes], dtype=np.int32, out=known[1:])
            last = len(codes) - 2 * max(self.own) - SAMPLED * APART
            at = np.flatnonzero(known[n : n + last] - known[:last] >= n - self.allowed(n))
            for walk, written in enumerate(self.written[n] if len(at) else ()):
                row, wrote = self._walk(codes, at, n, walk, written)
                keys, asked = self._key(written), self._key(wrote)
                order = np.argsort(keys, kind="stable")
                low, high = (np.searchsorted(keys[order], asked, side=side) for side in ("left", "right"))
                many = high - low
                item = own[order[np.repeat(high - np.cumsum(many), many) + np.arange(many.sum())]]
                start = np.repeat(at[row], many)
                text = np.maximum(np.searchsorted(begins, start + n // 2, side="right") - 1, 0)
                met.append(np.stack([item, text, start - self.gap * (text + 1)], 1))
        return np.unique(np.concatenate(met), axis=0)

    def search(self, texts: pa.Array) -> list[tuple[int, object, int]]:
        """(row, item, edits) of every item found in each text."""
        words, first = _words(texts)
        if not self.own or not len(words):
            return []
        met = self._meetings(words, first)
        if not len(met):
            return []
        # Starts close to each other are checked as one stretch.
        size = np.array([len(w) for _, w in self.items])[met[:, 0]]
        apart = (np.diff(met[:, :2], axis=0) != 0).any(1) | (np.diff(met[:, 2]) > size[1:])
        begins = np.concatenate([[0], np.flatnonzero(apart) + 1])
        ends = np.append(begins[1:], len(met)) - 1
        best: dict[tuple[int, object], int] = {}
        for (k, row, lo), hi in zip(met[begins].tolist(), met[ends, 2].tolist(), strict=True):
            item, own = self.items[k]
            most = self.allowed(len(own))
            if best.get((row, item), most + 1) == 0:
                continue
            stretch = words[max(lo - most, int(first[row])) : min(hi + len(own) + most, int(first[row + 1]))]
            if (edits := closest(own, stretch)) <= most:
                best[row, item] = min(edits, best.get((row, item), edits))
        return [(r, item, e) for (r, item), e in best.items()]


def _blocks(benchmark: DataFrame, edits: float, recall: float) -> Iterator[ItemIndex]:
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], edits, recall)


def find_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.995) -> DataFrame:
    """(doc_id, item_id, edits): every benchmark item found in a document.

    An item counts as found when at most ``edits`` times its number of words
    must be changed, added or removed; ``edits`` in the result is the fewest
    seen. Exact copies are always found; of copies with all edits allowed, about
    the share ``recall`` of each item length. Null or wordless texts and items match nothing; repeated
    rows are reported as often as they occur.
    """

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text", SEARCH_BYTES):
                found = index.value.search(batch.column("text"))
                ids = batch.column("doc_id").take(pa.array([r for r, _, _ in found], pa.int64())).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array([i for _, i, _ in found], pa.int64()), pa.array([e for _, _, e in found], pa.int32())], ["doc_id", "item_id", "edits"])

        return run

    send = docs.sparkSession.sparkContext.broadcast
    parts = [docs.select("doc_id", "text").mapInArrow(search(send(b)), "doc_id long, item_id long, edits int") for b in _blocks(benchmark, edits, recall)]
    return reduce(DataFrame.unionByName, parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.995) -> DataFrame:
    """The documents, all columns kept, in which ``find_items`` finds nothing."""

    def clean(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text", SEARCH_BYTES):
                keep = np.ones(batch.num_rows, bool)
                keep[[r for r, _, _ in index.value.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        return run

    for block in _blocks(benchmark, edits, recall):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs
