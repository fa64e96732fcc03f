"""Ready-made runs of the text operators over a folder of Parquet tables.

Each function takes a session and a folder with ``documents.parquet`` and, where
it needs them, ``labels.parquet``, ``benchmark.parquet`` or ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm import decontamination, language_id, lexical_search, license_scan, mixing, ngram_join, personal_data, quality_classifier, quality_rules, sharding, site_lines


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document; the tagger learns from what the patterns mark and from made-up values."""
    docs = _table(spark, data_dir, "documents")
    texts = personal_data.training_texts(docs)
    made, spans = personal_data.with_unusual_values(texts * 2)
    tagger = personal_data.learn_tagger(texts + made, [personal_data.pattern_spans(t) for t in texts] + spans)
    return personal_data.find_personal_data(docs, tagger)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, changed words allowed."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.learn_quality(docs, _table(spark, data_dir, "labels"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", quality_classifier.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def pages_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every web page without the lines its site repeats."""
    return site_lines.drop_site_lines(_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes over all documents."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return ngram_join.link_similar(_table(spark, data_dir, "documents"), ngram_join.Similarity(words=3, percent=90))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices that documents contain."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document from a model that never saw the held-out ones."""
    docs = _table(spark, data_dir, "documents")
    aside = quality_classifier.held_out()
    found = language_id.identify_languages(docs, language_id.learn_languages(docs.where(~aside)))
    return found.select("doc_id", aside.alias("held_out"), "lang_pred", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return lexical_search.search(lexical_search.build_index(_table(spark, data_dir, "documents")), _table(spark, data_dir, "benchmark"))
