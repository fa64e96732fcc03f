"""Tell the language of texts from their words, and from parts of words it has not seen.

Every known word scores by the log of its frequency in each language. A word that
no language knows is scored by its character n-grams instead: the longest ones
that any language knows, averaged. N-grams include the edges of the word. The
language with the highest sum over all words of a text is its language.

Words and n-grams are counted over all texts of known language by Spark. The
model keeps those whose share of a language's words or n-grams reaches a
threshold, so its size is bounded however large the corpus: shares add up to one.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.llm.words import mix, text_slices
from slotwatch.plans.workspace import new_work_dir

#: Longest character n-grams.
LONGEST = 5
#: Entries (a word or an n-gram in one language) of the largest model, 20 bytes each.
MAX_ENTRIES = 3_000_000
#: Text handled at once, in bytes. Longer texts are handled in pieces.
PIECE = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)), bool)


@dataclass
class Words:
    """The distinct words of some texts: their characters, and which text has which word how often.

    Characters of all words lie in a row, a 0 before and after each; ``of`` numbers
    the word that a character or 0 belongs to.
    """

    hashes: np.ndarray
    chars: np.ndarray
    of: np.ndarray
    text: np.ndarray
    word: np.ndarray

    @classmethod
    def read(cls, texts: list[str]) -> Words:
        codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        text_ends = np.cumsum([1 + len(t) for t in texts])
        letter = _letters()[codes]
        starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        sizes = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1 - starts
        if not len(starts):
            none = np.zeros(0, np.int64)
            return cls(none.view(np.uint64), none.view(np.uint64), none, none, none)
        inside = codes[letter].astype(np.uint64)
        begins = np.cumsum(sizes) - sizes
        place = np.arange(len(inside)) - np.repeat(begins, sizes)
        hashes = mix(np.add.reduceat(mix((inside << np.uint64(32)) + place.astype(np.uint64)), begins))
        hashes, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        sizes, begins = sizes[first] + 2, starts[first] - 1
        of = np.repeat(np.arange(len(first)), sizes)
        at = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(begins, sizes)
        return cls(hashes, np.where(letter[at], codes[at], 0).astype(np.uint64), of, np.searchsorted(text_ends, starts), word)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams and the word of each; single characters leave out the edges."""
        size = max(0, len(self.chars) - n + 1)
        out = np.full(size, n, np.uint64)
        for k in range(n):
            out = mix(out + self.chars[k : k + size])
        whole = self.of[:size] == self.of[n - 1 :][:size] if size else np.zeros(0, bool)
        if n == 1:
            whole = self.chars > 0
        return out[whole], self.of[:size][whole]


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """Lower-cased texts, with the row of the first one; a very long text comes in pieces, cut at a blank where it can be."""
    texts = pc.fill_null(pc.utf8_lower(batch.column("text").cast(pa.large_string())), "").to_pylist()
    if len(texts) > 1 or len(texts[0]) <= PIECE:
        yield 0, texts
        return
    text, at = texts[0], 0
    while at < len(text):
        to = at + PIECE
        cut = text.rfind(" ", at + 1, to) if to < len(text) else -1
        to = cut if cut > 0 else to
        yield 0, [text[at:to]]
        at = to


@dataclass(frozen=True)
class LanguageModel:
    """Sorted hashes of known words and n-grams by order (0: words), each with its gain in some languages.

    The gain is the log of how far its share lies above the threshold, plus one;
    a language that lacks the entry gains nothing.
    """

    languages: list[str]
    known: list[np.ndarray]
    ends: list[np.ndarray]
    language: list[np.ndarray]
    gain: list[np.ndarray]

    def gains(self, order: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the gains of those in every language."""
        known, ends = self.known[order], self.ends[order]
        at = np.searchsorted(known, hashes)
        found = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == hashes) if len(known) else np.zeros(0, np.int64)
        at = at[found]
        sizes = ends[at + 1] - ends[at]
        row = np.repeat(np.arange(len(found)), sizes)
        entry = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(ends[at], sizes)
        out = np.zeros((len(found), len(self.languages)))
        out[row, self.language[order][entry]] = self.gain[order][entry]
        return found, out

    def word_gains(self, words: Words) -> np.ndarray:
        """Gains of each distinct word in every language, by the word itself or its longest known n-grams."""
        out = np.zeros((len(words.hashes), len(self.languages)))
        found, gains = self.gains(0, words.hashes)
        out[found] = gains
        open_ = np.ones(len(out), bool)
        open_[found] = False
        for n in range(LONGEST, 0, -1):
            if not open_.any():
                break
            grams, of = words.grams(n)
            grams, of = grams[open_[of]], of[open_[of]]
            found, gains = self.gains(n, grams)
            of = of[found]
            count = np.bincount(of, minlength=len(out))
            for k in range(len(self.languages)):
                out[:, k] += np.bincount(of, gains[:, k], len(out)) / np.maximum(count, 1)
            open_ &= count == 0
        return out


def _count(docs: DataFrame) -> DataFrame:
    """(lang, part, hash, n): how often each word (part 0) and n-gram (part n) occurs in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for lang in pc.unique(batch.column("lang")):
                for _, texts in _pieces(batch.filter(pc.equal(batch.column("lang"), lang))):
                    words = Words.read(texts)
                    times = np.bincount(words.word, minlength=len(words.hashes))
                    for n in range(LONGEST + 1):
                        grams, of = words.grams(n) if n else (words.hashes, np.arange(len(times)))
                        grams, at = np.unique(grams, return_inverse=True)
                        total = np.bincount(at, times[of], len(grams)).astype(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(np.full(len(grams), n, np.int32)), pa.array(grams.view(np.int64)), pa.array(total)],
                            ["lang", "part", "hash", "n"],
                        )

    return docs.mapInArrow(count, "lang string, part int, hash long, n long").groupBy("lang", "part", "hash").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, max_entries: int = MAX_ENTRIES) -> LanguageModel:
    """Learn from every text (``text``) whose language (``lang``) is not null.

    A word or n-gram is kept when it makes up at least one in (``max_entries`` /
    languages / 6) of its language's words or n-grams of that length, so no more
    than ``max_entries`` can be kept. Null texts teach nothing.
    """
    spark = docs.sparkSession
    usable = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    where = new_work_dir(spark, "languages")
    _count(usable).write.parquet(where)
    counts = spark.read.schema("lang string, part int, hash long, n long").parquet(where)
    totals = counts.groupBy("lang", "part").agg(F.sum("n").alias("total"))
    languages = sorted(r["lang"] for r in totals.select("lang").distinct().collect())
    least = max(len(languages), 1) * (LONGEST + 1) / max_entries
    kept = counts.join(F.broadcast(totals), ["lang", "part"]).where(F.col("n") >= least * F.col("total"))
    table = kept.select("part", "hash", "lang", (F.log(F.col("n") / F.col("total") / least) + 1).cast("float").alias("gain")).toArrow()
    number = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    part, hashes, gain = table["part"].to_numpy(), table["hash"].to_numpy().view(np.uint64), table["gain"].to_numpy()
    known, ends, language, gains = [], [], [], []
    for n in range(LONGEST + 1):
        rows = np.flatnonzero(part == n)
        rows = rows[np.lexsort((number[rows], hashes[rows]))]
        distinct, first = np.unique(hashes[rows], return_index=True)
        known.append(distinct)
        ends.append(np.append(first, len(rows)))
        language.append(number[rows].astype(np.int32))
        gains.append(gain[rows])
    return LanguageModel(languages, known, ends, language, gains)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the share of the language's likelihood among all languages, if
    each is equally likely beforehand. Texts without a letter, null ones, and all
    texts when no language was learned, give ``und`` with score 0. Of languages
    that score alike the first by name is returned, as for a text in letters
    that no language uses. Rows with a null or repeated id are kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        width = len(model.languages)
        for batch in text_slices(batches, "text", PIECE):
            total, lettered = np.zeros((batch.num_rows, width)), np.zeros(batch.num_rows, bool)
            for first, texts in _pieces(batch):
                words = Words.read(texts)
                gains = model.word_gains(words)
                lettered[first + words.text] = True
                for k in range(width):
                    total[first : first + len(texts), k] += np.bincount(words.text, gains[words.word, k], len(texts))
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if width:
                best = total.argmax(1)
                scores = np.where(lettered, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1), 0)
                names = [model.languages[b] if known else UNKNOWN for b, known in zip(best, lettered, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double")
