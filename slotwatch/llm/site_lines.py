"""Remove lines that a web site repeats on many of its pages.

For each host the share of its pages that contain a line is counted over all
pages; lines above a given share are boilerplate (menus, notices, footers) and
are dropped from every page of that host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwatch.plans.workspace import new_work_dir

_HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>"


def host_of(url: Column) -> Column:
    """Lower-case host name; empty where the address has none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))


def text_lines(html: Column) -> Column:
    """Visible lines of a page, trimmed, without empty ones."""
    broken = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, "\n"), _BREAKS, "\n")
    plain = F.regexp_replace(F.regexp_replace(broken, r"<[^>]*>", ""), r"[ \t\r\f\x0b]+", " ")
    return F.array_remove(F.split(plain, r" ?\n\s*"), "")


def drop_site_lines(pages: DataFrame, ratio: float = 0.1, min_pages: int = 5, min_repeats: int = 3) -> DataFrame:
    """(page_id, host, text, n_lines, n_dropped) for every page.

    A line goes when more than ``ratio`` of its host's pages, and ``min_repeats``
    pages at least, contain it; so small hosts keep what is not repeated. Hosts
    with fewer than ``min_pages`` pages keep all lines, as do pages without a
    host name. A line counts once a page however often it occurs there. Null
    pages give an empty text. Repeated rows count as pages of their own.
    """
    spark = pages.sparkSession
    where = new_work_dir(spark, "site-lines")
    pages.select("page_id", host_of(F.col("url")).alias("host"), text_lines(F.col("html")).alias("lines")).write.parquet(where)
    read = spark.read.parquet(where)
    sites = read.where("host != ''").groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    hashed = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    counted = read.where("host != ''").select("host", F.explode(hashed).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    frequent = counted.join(sites, "host").where((F.col("n") > ratio * F.col("pages")) & (F.col("n") >= min_repeats))
    # A host has at most its mean number of lines a page, divided by ratio, of these.
    listed = frequent.groupBy("host").agg(F.collect_list("line").alias("frequent"))
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("frequent", F.xxhash64(line)), F.lit(False)))
    cleaned = read.join(listed, "host", "left").withColumn("kept", kept)
    return cleaned.select(
        "page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"),
    )
