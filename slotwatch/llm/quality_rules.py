"""Drop documents by simple text statistics whose cutoffs have a guaranteed error.

Each rule rejects texts whose statistic lies above a cutoff. Cutoffs are chosen
per language on documents labelled as good: from loose to strict, as long as an
exact binomial test shows that the rule rejects at most a share ``risk`` of good
documents, all rules and languages holding together with probability
``confidence``. A language with too few labels keeps everything.

Only DataFrame expressions run on the executors, each text in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.llm.mixing import words_of
from slotwatch.plans.workspace import new_work_dir

#: Share of the text's words or characters above which each rule may cut.
STEPS = 40
RULES = ("symbols", "marks", "capitals", "repeated_lines", "repeated_words")


def _count(text: Column, chars: str) -> Column:
    """How many characters of the regular-expression class ``chars`` a text has."""
    return F.char_length(F.regexp_replace(text, f"[^{chars}]+", "")).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use; a null text counts as empty.

    n_repeat_words counts the words that lie in a run of five words found at
    least twice in the text. Runs are compared by 64-bit hash after a sort, so
    the cost of a text grows with n log n of its words.
    """
    text = F.coalesce("text", F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(
        *(c for c in docs.columns if c != "text"),
        words_of(text).alias("_words"),
        _count(text, "#*$%&|<>").alias("n_symbols"),
        _count(text, "!?").alias("n_marks"),
        _count(text, "A-Z").alias("n_capitals"),
        worded.alias("_lines"),
    )
    counted = read.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "_one": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    # Hashes of runs of two, four and five words, each made from the shorter ones.
    two = counted.withColumn("_two", _joined("_one", "_one", 1))
    four = two.withColumn("_four", _joined("_two", "_two", 2)).drop("_two")
    five = four.withColumn("_five", F.slice(_joined("_four", "_one", 4), F.lit(1), F.greatest(F.lit(0), F.size("_one") - 4))).drop("_one", "_four")
    runs = F.expr("sort_array(transform(_five, (h, i) -> struct(h AS h, i AS i)))")
    sorted_runs = five.withColumn("_runs", F.when(F.size(F.array_distinct("_five")) < F.size("_five"), runs)).drop("_five")
    again = F.expr("sort_array(transform(filter(_runs, (r, k) -> r.h = get(_runs, k - 1).h OR r.h = get(_runs, k + 1).h), r -> r.i))")
    covered = F.expr("aggregate(_again, struct(0L AS n, -5 AS last), (a, i) -> struct(a.n + least(5, i - a.last) AS n, i AS last)).n")
    return (
        sorted_runs.withColumn("_again", again).drop("_runs")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_again")
    )


def _joined(runs: str, more: str, after: int) -> Column:
    """Hash each run together with the one that starts ``after`` words later."""
    later = F.slice(more, F.lit(after + 1), F.size(more) + 1)
    return F.zip_with(runs, later, lambda a, b: F.xxhash64(a, b))


def shares() -> dict[str, Column]:
    """Each rule's statistic, 0 to 1."""
    part = lambda n, of: F.least(F.lit(1.0), F.coalesce(F.col(n) / F.nullif(F.col(of), F.lit(0)), F.lit(0.0)))
    return dict(zip(RULES, (
        part("n_symbols", "word_chars"), part("n_marks", "word_chars"), part("n_capitals", "word_chars"),
        part("n_dup_lines", "n_lines"), part("n_repeat_words", "n_words"),
    ), strict=True))


def choose_cutoffs(good: DataFrame, strata: DataFrame, risk: float, confidence: float) -> DataFrame:
    """(stratum, rule, cutoff) from the statistics of good documents.

    ``good`` has a stratum and one column per rule. Candidate cutoffs are the
    fixed steps from 1 down; testing stops at the first that fails, so steps need no
    correction among themselves. Rules and strata share the error equally.
    """
    tall = good.select("stratum", F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("share")) for r in RULES))).alias("x")).select("stratum", "x.*")
    # step s stands for the cutoff s / STEPS; a share is rejected when above it.
    by_step = tall.groupBy("stratum", "rule", F.ceil(F.col("share") * STEPS).alias("above")).agg(F.count("*").alias("n"))
    grid = by_step.select("stratum", "rule").distinct().withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(STEPS - 1))))
    counts = grid.join(by_step, ["stratum", "rule"]).groupBy("stratum", "rule", "step").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("above") > F.col("step"), F.col("n")).otherwise(0)).alias("rejected")
    )
    tests = strata.select(F.count("*").alias("strata"))
    error = (1 - confidence) / (len(RULES) * F.col("strata"))
    # P(at most ``rejected`` of n) when the true share is ``risk``, summed as logarithms.
    tail = F.expr(
        f"aggregate(sequence(0L, rejected), struct(CAST(n * ln(1 - {risk!r}D) AS double) AS term, 0D AS total), "
        f"(a, k) -> struct(a.term + ln(greatest(n - k, 1L) / (k + 1D)) + ln({risk!r}D / (1 - {risk!r}D)) AS term, a.total + exp(a.term) AS total)).total"
    )
    tested = counts.crossJoin(F.broadcast(tests)).withColumn(
        "safe", F.when(F.col("rejected") >= F.col("n") * risk, False).otherwise(tail <= error)
    )
    stricter = Window.partitionBy("stratum", "rule").orderBy(F.col("step").desc())
    passed = tested.withColumn("held", F.min("safe").over(stricter)).where("held")
    return passed.groupBy("stratum", "rule").agg((F.min("step") / STEPS).alias("cutoff"))


def apply_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.005, confidence: float = 0.95) -> DataFrame:
    """Statistics and verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and failed_rules. base_failed is true for fewer than ten
    words or more than a fifth of them repeated; such documents go whatever the
    cutoffs. Documents without a language form a stratum of their own. Labels
    are quality 0 or 1; others, and ids that are null, are ignored, and an id
    labelled both ways counts as bad. Without labels only base_failed decides.

    ``risk`` bounds the share of good documents that each rule rejects in each
    stratum; all rules together may reject as many times that share as there are
    rules.
    """
    spark = docs.sparkSession
    where = new_work_dir(spark, "text-statistics")
    text_statistics(docs.select("doc_id", "lang", "text")).write.parquet(where)
    known = spark.read.parquet(where)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = known.withColumns({**shares(), "stratum": F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")), "base_failed": base})
    good_ids = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    good = measured.where(~F.col("base_failed")).join(good_ids, "doc_id", "leftsemi")
    cutoffs = choose_cutoffs(good, measured.select("stratum").distinct(), risk, confidence)
    # One row per language, found through the statistics of labelled documents only.
    wide = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = F.filter(F.array(*(F.when(F.col(r) > F.col("cutoffs")[r], r) for r in RULES)), lambda r: r.isNotNull())
    judged = measured.join(wide, "stratum", "left").withColumn("failed_rules", failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )
