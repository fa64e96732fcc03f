"""Text operators on small made-up rows against plain versions, with odd rows among them.

All names, numbers, addresses and texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from slotwatch.llm import (
    decontamination, license_scan, mixing, ngram_join, personal_data, quality_classifier, quality_rules, sharding, site_lines, token_files,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"w{k % 977}" for k in range(30000))


def _text(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice("ka lo mi").strip() + str(draw.randrange(300)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    base = [_text(draw, 40) for _ in range(30)]
    texts = [None, "", "  \n", "One", "one", LONG, LONG + " end", *base, *base[:5]]
    for text in base[:15]:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    for added in range(4, 22, 2):
        text = _text(draw, 84)
        texts += [text, f"{text} {_text(draw, added)}"]
    return [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", None) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(docs, rows, size, percent):
    sets = {}
    for k, text, *_ in rows:
        w = [x.lower() for x in _words(text)]
        sets[k] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {k: x if g == y else g for k, g in group.items()}
    found = ngram_join.link_similar(docs, ngram_join.Similarity(size, percent)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(found) == len(rows)


def test_rows_that_share_an_id_are_one_document(spark):
    one, two, three = ("alpha beta gamma delta epsilon zeta", "one two three four five six", "red green blue black white grey")
    texts = [(3, two), (7, one), (7, one), (7, two), (7, three), (8, one), (9, three), (10, "none of these words"), (None, one)]
    found = ngram_join.link_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == {(3, 3): 1, (7, 3): 4, (8, 3): 1, (9, 3): 1, (10, 10): 1, (None, None): 1}


def test_statistics_equal_plain_counts(docs, rows, spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r for r in quality_rules.apply_rules(docs, labels).collect()}
    for k, text, *_ in rows:
        w = _words(text)
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (found[k]["n_words"], found[k]["word_chars"], found[k]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert found[k]["kept"] == (len(w) >= 10 and len(repeated) * 5 <= len(w))


def test_cutoffs_keep_the_risk(spark):
    good = spark.range(4000).selectExpr("'en' AS stratum", *(f"(id % 1000) / 1000D AS {r}" for r in quality_rules.RULES))
    cuts = quality_rules.choose_cutoffs(good, good.select("stratum").distinct(), 0.1, 0.95).collect()
    assert len(cuts) == len(quality_rules.RULES)
    assert all(0.9 < c["cutoff"] < 1 for c in cuts)


def test_mix_meets_each_target(docs, rows):
    found = mixing.mix_sources(docs).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    assert abs(found["taken"].sum() - 1.5 * found["size"].sum()) <= 4
    again = mixing.mix_sources(docs).toPandas()
    assert dict(zip(again["doc_id"], again["taken"], strict=True)) == dict(zip(found["doc_id"], found["taken"], strict=True))


def test_shards_number_their_rows_without_gaps(docs, rows):
    found = sharding.shard_documents(docs, 4).toPandas()
    assert len(found) == len(rows)
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert (found[found["size"] < 1000].groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()


def test_benchmark_items_are_found_with_changed_words(spark, docs):
    item = "what colour is the seventh lantern on the old harbour wall at night when ships return"
    changed = item.replace("seventh", "eighth").replace("old ", "")
    texts = [(1, f"{LONG} {item.upper()}!"), (2, f"so {changed} then"), (3, "what colour is the sea"), (4, None), (5, item)]
    bench = spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.find_items(table, bench).collect()}
    assert found == {(1, 9, 0), (2, 9, 2), (5, 9, 0)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(table, bench).collect()} == {3, 4}


def test_benchmark_copies_with_all_edits_allowed_are_found(spark):
    draw = random.Random(11)
    items = [_text(draw, 1 + k % 60).split() for k in range(400)]
    texts = []
    for k, item in enumerate(items):
        copy = list(item)
        for place in sorted(draw.sample(range(len(item)), len(item) // 5), reverse=True):
            gone, new = draw.choice([(1, ["new"]), (0, ["new"]), (1, [])])
            copy[place : place + gone] = new
        texts.append((k, " ".join(["before", *copy, "after"])))
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()}
    assert {(k, k) for k in range(len(items))} <= found


def _fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        above, row = row, [k]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
    return min(row)


def test_fewest_edits_equal_the_plain_table():
    draw = random.Random(2)
    for _ in range(300):
        item, text = ([draw.randrange(6) for _ in range(draw.randrange(low, 70))] for low in (1, 0))
        assert decontamination.closest(np.array(item), np.array(text)) == _fewest_edits(item, text)


def test_walks_find_copies_of_each_length():
    draw = random.Random(23)
    for size in (5, 9, 15, 30, 59):
        items = [_text(draw, size).split() for _ in range(20)]
        index = decontamination.ItemIndex(list(range(20)), [" ".join(i) for i in items], 0.2, 0.995)
        texts = []
        for k in range(1000):
            copy = list(items[k % 20])
            for place in sorted(draw.sample(range(size), size // 5), reverse=True):
                gone, new = draw.choice([(1, ["new"]), (0, ["new"]), (1, [])])
                copy[place : place + gone] = new
            texts.append(" ".join([*draw.choice(items)[:3], *copy, *draw.choice(items)[:3]]))
        found = {(row, item) for row, item, _ in index.search(pa.array(texts))}
        assert sum((k, k % 20) in found for k in range(1000)) >= 990


def test_search_equals_edit_tables_on_close_texts():
    draw = random.Random(31)
    items = [_text(draw, 20).split() for _ in range(8)]
    texts = []
    for k in range(240):
        copy = list(items[k % 8])
        for _ in range(draw.randrange(9)):
            copy[draw.randrange(20)] = "new"
        texts.append(copy)
    index = decontamination.ItemIndex(list(range(8)), [" ".join(i) for i in items], 0.2, 0.995)
    found = {(row, item) for row, item, _ in index.search(pa.array([" ".join(t) for t in texts]))}
    right = {(row, k) for row, t in enumerate(texts) for k, i in enumerate(items) if _fewest_edits(i, t) <= 4}
    assert found <= right and len(found) >= 0.99 * len(right)


def test_patterns_and_valid_values():
    text = "a.b@mail.example.org 10.0.0.256 10.0.0.255 4111 1111 1111 1111 4111111111111112 +44 (20) 7946-0000"
    assert [text[a:b] for a, b, _ in personal_data.pattern_spans(text)] == ["a.b@mail.example.org", "10.0.0.255", "+44 (20) 7946-0000"]
    assert personal_data.is_valid("card", "4111 1111 1111 1111") and not personal_data.is_valid("card", "4111111111111112")


def test_tagger_adds_unusual_forms():
    """Values and texts are made up; those scored are not among those learned from."""
    draw = random.Random(8)
    texts = [_text(draw, draw.randrange(5, 60)) for _ in range(2600)]
    learned, spans = personal_data.with_unusual_values(texts[:2000])
    tagger = personal_data.learn_tagger(learned, spans)
    fresh, right = personal_data.with_unusual_values(texts[2000:], seed=1)
    found = right_ones = wanted = 0
    for text, own, (base, every) in zip(fresh, right, personal_data.all_spans(fresh, tagger), strict=True):
        assert set(base) <= set(every) and base == personal_data.pattern_spans(text)
        added = set(every) - set(base)
        found, right_ones, wanted = found + len(added), right_ones + len(added & set(own)), wanted + len(set(own) - set(base))
    assert right_ones >= 0.95 * found and right_ones >= 0.6 * wanted


def test_tagger_learns_spans(spark):
    draw = random.Random(3)
    mail = lambda: f"{draw.choice('abc')}{draw.randrange(99)}@mail{draw.randrange(9)}.example.com"
    texts = [f"{_text(draw, draw.randrange(12))} {mail()} {_text(draw, 5)}" for _ in range(300)]
    spans = [personal_data.pattern_spans(t) for t in texts]
    tagger = personal_data.learn_tagger(texts[:250], spans[:250])
    found = personal_data.tagged_spans(texts[250:], tagger)
    assert sum(set(a) == set(b) for a, b in zip(found, spans[250:], strict=True)) >= 45
    table = spark.createDataFrame([(1, texts[0]), (2, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_email"] for r in personal_data.find_personal_data(table, tagger).collect()} == {1: 1, 2: 0}


def test_classifier_on_held_out_texts():
    draw = random.Random(8)
    texts = [_text(draw, 60) if k % 2 else "!! ".join(_text(draw, 60).upper().split()) for k in range(300)]
    model = quality_classifier.fit_quality(list(quality_classifier.features(pa.array(texts[:200]))), [k % 2 == 1 for k in range(200)])
    scores = model.score(pa.array([*texts[200:], None, ""]))
    assert ((scores[:100] >= 0.5) == (np.arange(100) % 2 == 1)).mean() > 0.97
    assert scores[100] == scores[101]


def test_held_out_labels_do_not_matter(spark):
    """Labels of held-out documents may say anything: the scores stay the same."""
    draw = random.Random(9)
    texts = [(k, _text(draw, 30) if k % 2 else "!! ".join(_text(draw, 30).upper().split())) for k in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    aside = {k for k, _ in texts if zlib.crc32(str(k).encode()) % 3 == 1}
    scores = []
    for wrong in (False, True):
        labels = spark.createDataFrame([(k, (k % 2) ^ int(wrong and k in aside), 0) for k, _ in texts], "doc_id long, quality int, toxic int")
        model = quality_classifier.learn_quality(docs, labels)
        scores.append({r["doc_id"]: r["score"] for r in quality_classifier.score_quality(docs, model).collect()})
    assert scores[0] == scores[1]
    assert sum((scores[0][k] >= 0.5) == (k % 2 == 1) for k in aside) >= 0.97 * len(aside)


def test_license_notices(spark):
    texts = [(1, f"{LONG}\nReleased under the MIT License."), (2, "a licensed work under way"), (3, None), (4, "licensed under CC BY-NC 4.0")]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "MIT"), (4, "CC-BY-NC-4.0")}


def test_license_texts_are_told_from_notices(spark):
    mit = "Copyright 2020 A. Nobody\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    found = license_scan.scan_licenses(spark.createDataFrame([(1, mit), (2, bsd), (3, "a copy free of charge")], "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "MIT text"), (2, "BSD text")}


def test_planted_notices_are_found(spark):
    """Every notice at random places of random texts; at most one in a thousand may be missed."""
    draw = random.Random(12)
    planted = [(name, f"{_text(draw, draw.randrange(40))} {notice} {_text(draw, draw.randrange(40))}") for name, notice in license_scan.NOTICES.items() for _ in range(250)]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(planted)], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(docs).collect()}
    missed = [name for k, (name, _) in enumerate(planted) if (k, name) not in found]
    assert len(missed) <= len(planted) / 1000, Counter(missed)


def test_site_lines(spark):
    pages = [(k, f"http://a.example/{k}", f"<p>Menu</p><p>page {k}</p>") for k in range(8)] + [(90, None, None), (91, "http://b.example", "<p>Menu</p>")]
    found = {r["page_id"]: r["text"] for r in site_lines.drop_site_lines(spark.createDataFrame(pages, "page_id long, url string, html string"), 0.5).collect()}
    assert found == {**{k: f"page {k}" for k in range(8)}, 90: "", 91: "Menu"}


def test_small_sites_keep_lines_of_their_own(spark):
    pages = [
        (100 * n + k, f"http://site{n}.example/{k}", f"<p>Menu</p><p>page {k}</p><p>{'on two pages' if k < 2 else f'more on {k}'}</p>")
        for n in range(5, 20) for k in range(n)
    ]
    found = {r["page_id"]: r["text"] for r in site_lines.drop_site_lines(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {100 * n + k: f"page {k}\n{'on two pages' if k < 2 else f'more on {k}'}" for n in range(5, 20) for k in range(n)}


@pytest.mark.parametrize("block", [2, 10, 1000])
def test_token_counts_across_blocks(spark, scratch_dir, block):
    np.array([0, 5, 5, 0, 0, 7, 7, 7], "<u2").tofile(f"{scratch_dir}/a.bin")
    found = token_files.count_document_tokens(spark, scratch_dir, 0, 2, block).collect()
    assert sorted(r[1:] for r in found) == [(0, 0, 0), (1, 1, 2), (2, 4, 0), (3, 5, 3)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert mixing.mix_sources(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert ngram_join.link_similar(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
