"""Count tokens per document in flat token files that have no index.

A token file is a sequence of fixed-width unsigned integers in which one value
ends a document. Files are cut into blocks that are scanned apart; the document
that a block starts in the middle of is completed from running totals over the
blocks before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.plans.workspace import new_work_dir
from slotwatch.sources.store import filesystem

BLOCK_BYTES = 8 << 20


def count_document_tokens(
    spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(file, document, start, n_tokens) for every document of the files in ``folder``.

    Documents are numbered from 0 in each file; ``start`` is the position of the
    first token, and separators are not counted. Two separators in a row enclose
    an empty document. Tokens after the last separator are a document too. Bytes
    after the last whole token are ignored. An empty file has no documents.
    """
    step = max(width, block_bytes // width * width)
    # Only names and lengths are asked for here, so no file is read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", F.floor(F.col("length") / width).alias("tokens"))
    blocks = files.where("tokens > 0").select("path", "tokens", F.explode(F.expr(f"sequence(0L, tokens - 1, {step // width}L)")).alias("at"))
    kind = np.dtype(f"<u{width}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, at in zip(*(batch.column(c).to_pylist() for c in ("path", "tokens", "at")), strict=True):
                store, name = filesystem(path)
                with store.open_input_file(name) as source:
                    source.seek(at * width)
                    data = np.frombuffer(source.read(min(step, (tokens - at) * width)), kind)
                ends = np.flatnonzero(data == separator) + at
                if at + len(data) == tokens and data[-1] != separator:
                    ends = np.append(ends, tokens)
                starts = pa.array(np.concatenate([[0], ends[:-1] + 1])[: len(ends)], pa.int64(), mask=np.arange(len(ends)) == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(ends), pa.string()), pa.array(np.full(len(ends), at)), pa.array(np.arange(len(ends))), starts, pa.array(ends)],
                    ["file", "block", "k", "start", "end"],
                )

    where = new_work_dir(spark, "token-files")
    dealt = blocks.repartition(F.xxhash64("path", "at"))
    dealt.mapInArrow(scan, "file string, block long, k long, start long, end long").write.parquet(where)
    found = spark.read.parquet(where)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("file", "block").agg(F.count("*").alias("n"), F.max("end").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open")
    )
    start = F.coalesce("start", "open")
    return found.join(carried, ["file", "block"]).select(
        "file", (F.col("documents") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )
