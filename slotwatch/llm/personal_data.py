"""Find e-mail addresses, IP addresses, payment cards and phone numbers in text.

Patterns find the usual forms. A character tagger adds what they miss, such as
"name at host dot org" or phone numbers without a plus. It is trained on texts
with the usual forms marked and with made-up values in unusual forms put in. Its
overlapping windows are decoded one by one, and the spans that fit together best
over the whole text are kept if they hold a valid value once spelled as usual.

All of these hold a digit, an @, the word "dot" or an "at" in brackets. Windows
without any of them cannot hold a span and are not decoded.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.llm.char_tagger import CharTagger
from slotwatch.llm.words import text_buffer, text_slices

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
MAX_TRAINING_TEXTS = 1500
MAX_TRAINING_WINDOWS = 4000
_AT_A_TIME = 2048

Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit before would have belonged to the match, so it may be ruled out.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CLASSES = np.full(128, 15, np.int64)
for _n, _chars in enumerate(("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "@", ".", "-", "+", "(", ")", " ", "\n", "_", "%", "\"'")):
    _CLASSES[[ord(_c) for _c in _chars]] = _n + 1
# Letters of "at" and "dot", and brackets, as they stand around spelled-out signs.
_A, _T, _D, _O, _BRACKET = range(17, 22)
for _n, _chars in zip(range(17, 22), ("aA", "tT", "dD", "oO", "[]{}<>"), strict=True):
    _CLASSES[[ord(_c) for _c in _chars]] = _n
N_CLASSES, _PAD, _FOREIGN = 22, 0, 16
_LETTERS = np.isin(np.arange(N_CLASSES), [2, 3, _FOREIGN, _A, _T, _D, _O])
_OPENS = np.isin(np.arange(N_CLASSES), [_CLASSES[ord("(")], _BRACKET])
_SPELLED = [(re.compile(rf"\s*[\[({{<]\s*(?:{word}|{re.escape(sign)})\s*[\])}}>]\s*|\s+(?:{word}|{re.escape(sign)})\s+", re.IGNORECASE), sign) for word, sign in (("at", "@"), ("dot", "."))]


def is_valid(kind: str, value: str) -> bool:
    """Whether a matched text can be a value of its kind."""
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "email":
        local, _, domain = value.partition("@")
        return bool(local) and _DOMAIN.fullmatch(domain) is not None and set(local) <= _LOCAL
    if kind == "ip":
        parts = value.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = [d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))]
    return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def is_valid_unusual(kind: str, value: str) -> bool:
    """Whether a text in an unusual form stands for a value of its kind.

    Signs may be spelled out or in brackets. Phone numbers begin with a zero or a
    bracket and are cut into groups, as other long numbers seldom are.
    """
    for spelled, sign in _SPELLED:
        value = spelled.sub(sign, value)
    if kind == "phone":
        return is_valid(kind, value) and re.fullmatch(r"\(?0[0-9]*[ )./-][0-9 ()./-]*[0-9]", value) is not None
    if kind == "card":
        return is_valid(kind, value) and re.fullmatch(r"[0-9]+([./_ -]+[0-9]+)*", value) is not None
    return is_valid(kind, value)


def unusual_value(draw: random.Random) -> tuple[str, str | None]:
    """A made-up value in a form that the patterns miss, and its kind; or a number that is none of these (None)."""
    name = lambda: "".join(draw.choice("abcdefghijklmnoprstuvwz") for _ in range(draw.randrange(3, 10)))
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    kind = draw.choice([*KINDS, "email", "phone", None, None, None])
    if kind == "email":
        at, dot = draw.choice([(" at ", " dot "), (" AT ", " DOT "), ("[at]", "[dot]"), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" (at) ", "."), ("[at]", "."), (" at ", ".")])
        if at == " at " and dot == ".":
            at = draw.choice([" @ ", "(@)"])
        local = name() + draw.choice(["", digits(2), dot + name()])
        return f"{local}{at}{name()}{dot}{draw.choice(['org', 'com', 'net', 'example', 'co' + dot + 'uk'])}", kind
    if kind == "ip":
        return draw.choice(["[.]", "(.)", "[dot]", " dot "]).join(str(draw.randrange(256)) for _ in range(4)), kind
    if kind == "card":
        body = [int(c) for c in draw.choice("3456") + digits(14)]
        total = sum(d if k % 2 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(body))
        text = "".join(map(str, [*body, -total % 10]))
        return draw.choice([".", "/", "_", "  ", " - "]).join(text[k : k + 4] for k in range(0, 16, 4)), kind
    if kind == "phone":
        sep = draw.choice([" ", "-", ".", "/"])
        area = "0" + digits(draw.randrange(2, 5))
        return draw.choice([area + sep, f"({area}) "]) + draw.choice([digits(6), digits(3) + sep + digits(4), digits(3) + sep + digits(3)]), kind
    return draw.choice([
        f"{draw.randrange(1900, 2100)}-{draw.randrange(10, 13)}-{draw.randrange(10, 29)} {draw.randrange(10, 24)}:{digits(2)}", digits(draw.randrange(1, 16)),
        f"{draw.randrange(1, 999)},{digits(3)},{digits(3)}", f"{digits(1)}.{digits(2)}.{digits(1)}", f"0.{digits(8)}", f"{digits(3)}-{digits(2)}", f"at {digits(2)} dot {name()}",
        f"{name()} at the dot", f"{name()} dot {name()}", f"{draw.randrange(1, 9)}{digits(3)} {digits(4)} {digits(3)}",
    ]), None


def with_unusual_values(texts: list[str], seed: int = 0, around: int = 120) -> tuple[list[str], list[list[Span]]]:
    """A piece of each text with an ``unusual_value`` put in between two words, and its spans."""
    draw = random.Random(seed)
    pieces, spans = [], []
    for text in texts:
        at = text.find(" ", draw.randrange(len(text) + 1)) + 1 or len(text)
        before, after = text[max(0, at - around) : at], text[at : at + around]
        value, kind = unusual_value(draw)
        before = before if not before or before[-1].isspace() else before + " "
        after = draw.choice([" ", ", ", ". ", "\n"]) + after
        own = [] if kind is None else [(len(before), len(before) + len(value), kind)]
        shifted = [(a + len(before) + len(value), b + len(before) + len(value), k) for a, b, k in pattern_spans(after)]
        pieces.append(before + value + after)
        spans.append(pattern_spans(before) + own + shifted)
    return pieces, spans


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the usual forms, by start and then kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free, "email"))
        at = text.find("@", max(at + 1, free))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, _CLASSES[np.minimum(codes, 127)], _FOREIGN)


def _windows(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and classes of the overlapping windows that hold a digit, an @, "dot" or an "at" in brackets."""
    count = max(1, -(-(len(classes) - WINDOW) // STRIDE) + 1)
    padded = np.full((count - 1) * STRIDE + WINDOW, _PAD)
    padded[: len(classes)] = classes
    sign = np.zeros(len(padded), bool)
    dot = (padded[1:-3] == _D) & (padded[2:-2] == _O) & (padded[3:-1] == _T) & ~_LETTERS[padded[:-4]] & ~_LETTERS[padded[4:]]
    sign[1:-3] = dot | _OPENS[padded[:-4]] & (padded[1:-3] == _A) & (padded[2:-2] == _T) & ~_LETTERS[padded[3:-1]]
    asked = np.flatnonzero((padded == 1) | (padded == 4) | sign) // STRIDE
    near = np.unique(np.concatenate([asked, asked - 1]))
    near = near[(near >= 0) & (near < count)]
    return near * STRIDE, padded[near[:, None] * STRIDE + np.arange(WINDOW)]


def _labels(spans: list[Span], length: int) -> np.ndarray:
    """0 outside; kind k begins with 2k + 1 and goes on with 2k + 2."""
    out = np.zeros(length, np.int64)
    for start, end, kind in spans:
        k = 2 * KINDS.index(kind) + 1
        out[start:end], out[start] = k + 1, k
    return out


def learn_tagger(texts: list[str], spans: list[list[Span]], hidden: int = 10) -> CharTagger | None:
    """Train on texts with labelled spans; None if no text has any."""
    inputs, labels = [], []
    for text, own in zip(texts, spans, strict=True):
        starts, windows = _windows(_classes(text))
        marked = np.append(_labels(own, len(text)), np.zeros(WINDOW, np.int64))
        for start, window in zip(starts.tolist(), windows, strict=True):
            inputs.append(window)
            labels.append(marked[start : start + WINDOW])
    if not any(map(len, spans)):
        return None
    x, y = np.array(inputs), np.array(labels)
    # Half of the windows, as far as there are so many, hold a span.
    order = np.random.default_rng(0).permutation(len(x))
    some = y[order].any(1)
    chosen = np.concatenate([order[some][: MAX_TRAINING_WINDOWS // 2], order[~some][: MAX_TRAINING_WINDOWS // 2]])
    tagger = CharTagger.fresh(N_CLASSES, 2 * len(KINDS) + 1, hidden)
    tagger.fit(x[chosen], y[chosen])
    tagger.weights = {k: v.astype(np.float32) for k, v in tagger.weights.items()}
    return tagger


def _decoded(labels: np.ndarray, start: int, length: int) -> Iterator[Span]:
    """Spans of one window, but for those that its edges may have cut."""
    at = 0
    while at < WINDOW:
        if not labels[at]:
            at += 1
            continue
        kind, end = (labels[at] - 1) // 2, at + 1
        while end < WINDOW and labels[end] == 2 * kind + 2:
            end += 1
        if (at > 0 or start == 0) and (end < WINDOW or start + end >= length):
            yield start + at, min(start + end, length), KINDS[kind]
        at = end


def reconcile(votes: Counter[Span]) -> list[Span]:
    """The set of spans without overlap that most windows agree on."""
    spans = sorted(votes, key=lambda s: (s[1], s[0], s[2]))
    ends = [s[1] for s in spans]
    best: list[tuple[int, int]] = [(0, 0)]
    for k, span in enumerate(spans):
        before = bisect_right(ends, span[0], 0, k)
        best.append(max(best[k], (best[before][0] + votes[span], best[before][1] + span[1] - span[0])))
    out, k = [], len(spans)
    while k:
        if best[k] == best[k - 1]:
            k -= 1
        else:
            out.append(spans[k - 1])
            k = bisect_right(ends, spans[k - 1][0], 0, k - 1)
    return out[::-1]


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """What the tagger finds in each text, reconciled over its windows."""
    starts, windows = zip(*(_windows(_classes(t)) for t in texts), strict=True) if texts else ((), ())
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    votes: list[Counter[Span]] = [Counter() for _ in texts]
    if len(owner):
        at, x = np.concatenate(starts), np.concatenate(windows)
        for a in range(0, len(x), _AT_A_TIME):
            labels = tagger.tag(x[a : a + _AT_A_TIME])
            for k in np.flatnonzero(labels.any(1)):
                votes[owner[a + k]].update(_decoded(labels[k], int(at[a + k]), len(texts[owner[a + k]])))
    return [reconcile(v) for v in votes]


def _whole_words(text: str, span: Span) -> Span:
    """The span, drawn out to the ends of the words that it cuts."""
    start, end, kind = span
    while start and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return start, end, kind


def all_spans(texts: list[str], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans of each text, and those together with valid new ones."""
    out = []
    tagged = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    for text, more in zip(texts, tagged, strict=True):
        base = pattern_spans(text)
        covered = _labels(base, len(text)) > 0
        more = sorted({_whole_words(text, s) for s in more})
        more = [s for k, s in enumerate(more) if not k or more[k - 1][1] <= s[0]]
        new = [s for s in more if not covered[s[0] : s[1]].any() and is_valid_unusual(s[2], text[s[0] : s[1]])]
        out.append((base, sorted([*base, *new], key=lambda s: (s[0], KINDS.index(s[2]), s[1]))))
    return out


def training_texts(docs: DataFrame, most: int = MAX_TRAINING_TEXTS) -> list[str]:
    """Distinct texts that may hold personal data, ``most`` at most, chosen by hash.

    Texts of 20,000 characters or more do not serve for training.
    """
    likely = docs.where(F.col("text").rlike(r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9]{9}")).where(F.char_length("text") < 20000)
    rows = likely.select(F.xxhash64("text").alias("h"), "text").orderBy("h", "text").limit(most)
    return sorted({r["text"] for r in rows.toLocalIterator()})


def find_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """Counts and places of personal data for every document.

    Returns doc_id, n_email, n_ip, n_card and n_phone (what the patterns find),
    base_sha256 (of those spans) and spans (with what the tagger adds). Spans
    are written kind:start:end in characters, end exclusive, joined by commas.
    A null text counts as empty. Repeated rows are each reported.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    listed = lambda spans: ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(256, bool)
        marks[[*b"0123456789@"]] = True
        for batch in text_slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            seen = np.searchsorted(np.flatnonzero(marks[data]), offsets)
            spelled = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"dot[^a-z]|[\[({<]at[^a-z]", ignore_case=True), False)
            rows = np.flatnonzero((np.diff(seen) > 0) | spelled.to_numpy(zero_copy_only=False))
            spans: list[tuple[list[Span], list[Span]]] = [([], [])] * batch.num_rows
            for row, own in zip(rows, all_spans(batch.column("text").take(pa.array(rows)).to_pylist(), sent.value), strict=True):
                spans[row] = own
            counts = [Counter(kind for _, _, kind in base) for base, _ in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array([c[k] for c in counts], pa.int64()) for k in KINDS),
                 pa.array([hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in spans], pa.string()),
                 pa.array([listed(every) for _, every in spans], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    columns = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {columns}, base_sha256 string, spans string")
