"""Turn raw documents into shards of training text.

Low-quality documents go, one document of each group of near copies stays,
documents that hold benchmark items go, sources are mixed to target weights,
and the result is dealt into shards. Every stage reads what the one before it
wrote, so a lost executor or a stopped job costs one stage at most.

Null texts count as empty, and an empty table passes through. Rows may lack an id
or a source, and the documents may have further columns, which all stages but the
last keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm import decontamination, mixing, ngram_join, quality_classifier, sharding
from slotwatch.plans.workspace import new_work_dir


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _free_name(docs, "score")
    return quality_classifier.score_quality(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    Of rows that repeat an id and text one stays. Rows without an id are kept.
    """
    groups = ngram_join.link_similar(docs, ngram_join.Similarity(words=5, percent=80))
    copies = groups.where("component_id != doc_id").select("doc_id")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(copies, "doc_id", "leftanti")
    once = kept.join(repeated, "doc_id", "leftanti")
    return once.unionByName(kept.join(repeated, "doc_id", "leftsemi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's budget takes it, rounded to whole texts.

    Rows without an id are told apart by their number of words.
    """
    times, size, copy = (_free_name(docs, name) for name in ("times", "size", "copy"))
    taken = mixing.mix_sources(docs).where("taken > 0").withColumn(times, F.round(F.col("taken") / F.col("size")).cast("int"))
    named = taken.groupBy("doc_id").agg(F.max(times).alias(times))
    nameless = taken.where("doc_id is null").groupBy(F.col("size").alias(size)).agg(F.max(times).alias(times))
    without = docs.where("doc_id is null").withColumn(size, mixing.word_count(F.col("text"))).join(nameless, size)
    both = docs.join(named, "doc_id").select(*docs.columns, times).unionByName(without.select(*docs.columns, times))
    return both.where(F.col(times) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and place of every document of the mix."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    where = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{where}/{k}")
        docs = spark.read.parquet(f"{where}/{k}")
    return docs
