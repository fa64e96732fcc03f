"""Find license notices in documents.

Word pairs of a text are hashed and cut into overlapping windows. A window that
shares its smallest hash with a notice, under any of several orders, is a
candidate; the number of orders makes a true match a candidate with probability
``recall``. A candidate counts when it holds enough of the notice's word pairs.

A window can only share a smallest hash with a notice when it holds a word pair
of one, so windows without any are passed over before their minima are taken.
Each text is handled in its own row by DataFrame expressions alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices by which works state their license, by license identifier; names
#: that end in "text" stand for a license itself, known by a sentence at its start.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0",
    "Apache-2.0 text": "Terms and conditions for use, reproduction, and distribution",
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "GPL-3.0 text": "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy",
}
#: Word pairs from one window start to the next; a window has twice as many.
STEP = 8


def _word_pairs(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _paired(words: str) -> Column:
    later = F.slice(words, F.lit(2), F.size(words) + 1)
    return F.slice(F.zip_with(words, later, lambda a, b: F.xxhash64(a, b)), F.lit(1), F.greatest(F.lit(0), F.size(words) - 1))


def _minima(pairs: Column, orders: list[int]) -> Column:
    """The smallest hash of a window under each order; each order hashes all pairs anew."""
    reordered = lambda order: F.transform(pairs, lambda h: F.xxhash64(h, order))
    return F.array(*(F.array_min(reordered(F.lit(o))) for o in orders))


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = 0.9, recall: float = 0.999) -> DataFrame:
    """(doc_id, license, containment): the notices found in each document.

    ``containment`` is the share of the notice's distinct word pairs found close
    together, ignoring case and punctuation. Null and empty texts hold none;
    repeated rows give one row together. Notices need two words at least. They
    are sent to all tasks as part of the query, so they should be short texts
    by the hundred, not a corpus.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame(list(notices.items()), "license string, text string")
    known = [(r[0], sorted(set(r[1])), r[1]) for r in listed.withColumn("w", _word_pairs(F.col("text"))).select("license", _paired("w")).collect() if r[1]]
    if not known:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment")).limit(0)
    shortest = min(len(s) for _, s, _ in known)
    alike = containment * min(shortest, STEP) / (2 * STEP)
    orders = list(range(math.ceil(math.log(1 - recall) / math.log(1 - alike))))
    # Long notices are looked for by overlapping pieces that fit into a window.
    pieces = [(name, ordered[a : a + STEP]) for name, _, ordered in known for a in range(0, max(1, len(ordered) - STEP // 2), STEP // 2)]
    minima = _minima(F.col("piece"), orders)
    signatures = spark.createDataFrame(pieces, "license string, piece array<long>").select("license", F.posexplode(minima).alias("band", "least")).distinct()
    shingles = spark.createDataFrame([(n, s) for n, s, _ in known], "license string, notice array<long>")
    every = F.lit(sorted({h for _, s, _ in known for h in s}))
    reach = max(len(o) for _, _, o in known)

    pairs = docs.select("doc_id", _word_pairs(F.coalesce("text", F.lit(""))).alias("_words")).select("doc_id", _paired("_words").alias("_pairs"))
    near = pairs.where(F.arrays_overlap("_pairs", every))
    held = F.filter(F.transform("_pairs", lambda h, i: F.when(F.array_contains(every, h), F.floor(i / STEP).cast("int"))), lambda k: k.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(F.array_distinct(held), lambda k: F.array(k, F.greatest(k - 1, F.lit(0))))))
    # Each window leaves with its surroundings, so the whole text is not copied.
    cut = F.transform(starts, lambda k: F.struct(
        F.slice("_pairs", k * STEP + 1, F.lit(2 * STEP)).alias("window"),
        F.slice("_pairs", F.greatest(k * STEP + 1 - reach, F.lit(1)), F.lit(2 * STEP + 2 * reach)).alias("around"),
    ))
    windows = near.select("doc_id", F.explode(cut).alias("w")).select("doc_id", "w.around", _minima(F.col("w.window"), orders).alias("minima"))
    bands = windows.select("doc_id", "around", F.posexplode("minima").alias("band", "least"))
    met = bands.join(F.broadcast(signatures), ["band", "least"]).join(F.broadcast(shingles), "license")
    share = F.size(F.array_intersect("notice", "around")) / F.size("notice")
    return met.select("doc_id", "license", share.alias("containment")).where(F.col("containment") >= containment).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment")
    )
