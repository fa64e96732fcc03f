"""Language identification against plain scoring and on texts not learned from; all texts are made up."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter

import pytest

from slotwatch.llm import language_id
from slotwatch.llm.language_id import LONGEST, identify_languages, learn_languages

SOUNDS = {"aa": ["ka", "lo", "mi", "the"], "bb": ["ka", "üx", "zor", "das"], "cc": ["жи", "то", "lo"]}


def _text(draw, lang, words):
    return " ".join("".join(draw.choice(SOUNDS[lang]) for _ in range(draw.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    rows = [(k, _text(draw, lang, draw.choice([1, 5, 60])), lang) for k, lang in enumerate(draw.choices(list(SOUNDS), k=240))]
    return rows + [(500, None, "aa"), (501, "", "bb"), (502, "123 !?", "cc"), (503, _text(draw, "bb", 3000), "bb"), (504, "KALO Mithe", None), (None, "das üx", "bb"), (505, "漢字", None)]


def _words(text):
    out, word = [], ""
    for c in (text or "").lower() + " ":
        if unicodedata.category(c)[0] == "L":
            word += c
        elif word:
            out, word = [*out, word], ""
    return out


def _grams(word, n):
    edged = f" {word} "
    return list(word) if n == 1 else [edged[i : i + n] for i in range(len(edged) - n + 1)]


def _plain(train, rows, max_entries):
    counts = {(lang, n): Counter() for _, _, lang in train if lang for n in range(LONGEST + 1)}
    for _, text, lang in train:
        for w in _words(text) if lang else []:
            counts[lang, 0][w] += 1
            for n in range(1, LONGEST + 1):
                counts[lang, n].update(_grams(w, n))
    langs = sorted({lang for lang, _ in counts})
    least = len(langs) * (LONGEST + 1) / max_entries
    gain = {}
    for (lang, n), c in counts.items():
        for g, times in c.items():
            if times >= least * c.total():
                gain.setdefault((n, g), dict.fromkeys(langs, 0.0))[lang] = math.log(times / c.total() / least) + 1
    out = {}
    for doc_id, text, _ in rows:
        total = dict.fromkeys(langs, 0.0)
        for w in _words(text):
            found = [gain[0, w]] if (0, w) in gain else next((f for n in range(LONGEST, 0, -1) if (f := [gain[n, g] for g in _grams(w, n) if (n, g) in gain])), [])
            for lang in langs:
                total[lang] += sum(f[lang] for f in found) / max(len(found), 1)
        best = max(langs, key=lambda x: total[x])
        out[doc_id] = (best, 1 / sum(math.exp(t - total[best]) for t in total.values())) if _words(text) else ("und", 0.0)
    return out


@pytest.mark.parametrize(("max_entries", "piece"), [(3_000_000, 1 << 20), (900, 100)])
def test_equals_plain_scoring(spark, rows, monkeypatch, max_entries, piece):
    monkeypatch.setattr(language_id, "PIECE", piece)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    model = learn_languages(docs.where("doc_id % 2 = 0"), max_entries)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, model).collect()}
    expected = _plain([r for r in rows if r[0] is not None and r[0] % 2 == 0], rows, max_entries)
    assert found.keys() == expected.keys()
    for k, (lang, score) in expected.items():
        assert found[k][1] == pytest.approx(score, abs=1e-3), k
        if score > 0.51 or not score:
            assert found[k][0] == lang, k
    assert sum(map(len, model.gain)) <= max_entries


def test_tells_languages_of_other_texts(spark, rows):
    draw = random.Random(80)
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(k, _text(draw, lang, 20), lang) for k, lang in enumerate(draw.choices(list(SOUNDS), k=100))]
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), model).collect()}
    assert sum(found[k] == lang for k, _, lang in fresh) >= 98


def test_nothing_learned_and_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_languages(none)
    assert identify_languages(none, model).count() == 0
    some = spark.createDataFrame([(1, "words"), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in identify_languages(some, model).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
