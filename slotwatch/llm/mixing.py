"""Mix sources to target weights, counted in words.

Every document gets a random key made from its id; within its source the keys
put the documents in a fixed random order. Running totals of words along that
order say where each source's budget ends. A budget beyond the source's words
starts the order again, one epoch after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.llm.prefix_sums import running_totals, unit_hash
from slotwatch.plans.workspace import checkpoint_root


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but space and the controls 9 to 13."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def word_count(text: Column) -> Column:
    """Number of words; a null or blank text has none."""
    return F.coalesce(F.size(words_of(F.coalesce(text, F.lit("")))), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """(source, source_size, target) for a table of (source, size) rows.

    Sources in code-point order, null last, take ``weights`` in turn. All
    targets add up to ``share`` times all sizes, but none goes above
    ``max_epochs`` times its source's size: what is over is shared again among
    the others by weight. That ends with the sources of the smallest size per
    weight at their limit, so they are found by one ordered pass.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = by_source.withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ).withColumn("limit", F.col("source_size") * F.lit(max_epochs))
    everything = Window.partitionBy()
    fullest = Window.orderBy((F.col("limit") / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    stepped = weighted.withColumns({"step": F.row_number().over(fullest), "level": left / open_weight})
    # The first source that stays below its limit sets the level for the rest.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("step", "level"))).over(everything)
    return stepped.withColumn("final", level["level"]).select(
        "source", "source_size", F.least(F.col("limit"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: its size once for every full epoch, and in the last epoch what
    the budget leaves, so a source's taken words miss its target by less than
    one word. Texts that are null or blank have size 0 and nothing taken. A
    null source is a source of its own. Repeated ids stay separate rows. The
    result depends only on the rows, not on how they are dealt out.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    checkpoint_root(docs.sparkSession)
    sized = sized.checkpoint()  # texts are read once; what follows uses these three columns
    targets = source_targets(sized, weights, share, max_epochs)
    keyed = sized.select(
        "doc_id",
        "size",
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("group"),
        unit_hash(F.coalesce(F.col("doc_id"), F.lit(-1)), F.lit("mix")).alias("key"),
        F.struct("doc_id", "size").alias("tie"),
    )
    placed = running_totals(keyed, "group", "key", "tie", {"size": "words_before"}, {})
    named = targets.select(
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("group"), "source_size", "target"
    )
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("words_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.join(named, "group").select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
