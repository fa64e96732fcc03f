"""Extraction of centers, test types and free times from stored portal pages.

Input is a table of stored fetches (``page_id, grab, kind, age_group, url,
status, html``). Only pages fetched with status 200 are parsed. Parsing is
per page and runs on the executors (``mapInPandas`` with the standard
library's HTML tokenizer); all clean-up after it (trimming, coordinates, ids,
URLs) is done with Spark expressions. A page that lacks the expected block
gives one error row (``error`` set) instead of data rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.functions.time import minute_text
from slotwatch.sources.html_tree import parse

BASE_URL = "https://booking.example.net/"
# Pages whose parsed rows a task holds at once.
PAGES_AT_ONCE = 64

_LISTING_RAW = (
    "page_id long, position int, grab timestamp_ntz, age_group string, name string, web string, "
    "onclick string, button_text string, href string, error string"
)
_TILES_RAW = "page_id long, position int, grab timestamp_ntz, url string, test string, href string, error string"
_SLOTS_RAW = (
    "page_id long, position int, grab timestamp_ntz, url string, data_date string, data_time string, error string"
)


def strip(col: str):
    """Remove leading and trailing white space of any kind (line breaks,
    tabs, no-break spaces), as text trimming on the page means."""
    return F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")


def ok_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Fetched pages of one kind, spread over the cluster for parsing.

    Parsing is the costly part, so when the stored pages arrive in fewer
    partitions than there are task slots (a few large files), they are
    hash-partitioned by page id first; many input files need no shuffle.
    """
    ok = pages.filter((F.col("kind") == kind) & (F.col("status") == 200))
    slots = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < slots:
        ok = ok.repartition(2 * slots, "page_id")
    return ok


def _listing_rows(pdf: pd.DataFrame) -> list[dict]:
    out = []
    for page_id, grab, age, html in zip(pdf["page_id"], pdf["grab"], pdf["age_group"], pdf["html"]):
        base = {"page_id": page_id, "grab": grab, "age_group": age}
        doc = parse(html or "")
        blocks = doc.find_all("div", "search-result row")
        if not any(block.closed for block in blocks):
            out.append({**base, "position": None, "error": "no complete result block" if blocks else "no result blocks"})
            continue
        for pos, block in enumerate(blocks, start=1):
            if not block.closed:
                continue
            row = {**base, "position": pos, "error": None}
            info = block.find("div", "search-result-content col-md-3 col-xs-6")
            if info is not None:
                h3 = info.find("h3")
                row["name"] = h3.text() if h3 is not None else None
                a = info.find("a")
                row["web"] = a.get("href") if a is not None else None
                button = info.find("button")
                if button is not None:
                    row["onclick"] = button.get("onclick")
                    row["button_text"] = button.text()
            book = block.find("div", "search-result-content col-md-3 col-xs-12 col-lg-4")
            link = book.find("a") if book is not None else None
            row["href"] = link.get("href") if link is not None else None
            out.append(row)
    return out


def _tile_rows(pdf: pd.DataFrame) -> list[dict]:
    out = []
    for page_id, grab, url, html in zip(pdf["page_id"], pdf["grab"], pdf["url"], pdf["html"]):
        base = {"page_id": page_id, "grab": grab, "url": url}
        box = parse(html or "").find("div", "container text-center")
        if box is None:
            out.append({**base, "position": None, "error": "no test container"})
            continue
        for pos, tile in enumerate(box.find_all("div", "col-sm-8"), start=1):
            h4 = tile.find("h4")
            a = tile.find("a")
            out.append({
                **base, "position": pos, "error": None,
                "test": h4.text() if h4 is not None else None,
                "href": a.get("href") if a is not None else None,
            })
    return out


def _slot_rows(pdf: pd.DataFrame) -> list[dict]:
    out = []
    for page_id, grab, url, html in zip(pdf["page_id"], pdf["grab"], pdf["url"], pdf["html"]):
        base = {"page_id": page_id, "grab": grab, "url": url}
        screen = parse(html or "").find("div", id="timescreen")
        if screen is None:
            out.append({**base, "position": None, "error": "no timescreen block"})
            continue
        pos = 0
        for day in screen.find_all("div", "timescreen-day"):
            date = day.get("data-date")
            for li in day.find_all("li"):
                pos += 1
                out.append({**base, "position": pos, "error": None,
                            "data_date": date, "data_time": li.get("data-time")})
    return out


def _frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    """Parsed rows as a frame with one fixed dtype per column, so Arrow
    conversion never has to guess (empty batches, all-null columns)."""
    data = {}
    for c in columns:
        values = [r.get(c) for r in rows]
        if c == "page_id":
            data[c] = pd.array(values, dtype="Int64")
        elif c == "position":
            data[c] = pd.array(values, dtype="Int32")
        elif c == "grab":
            data[c] = pd.to_datetime(pd.Series(values, dtype="object"))
        else:
            data[c] = pd.Series(values, dtype="object")
    return pd.DataFrame(data, columns=columns)


def _mapper(row_fn, columns: list[str]):
    """Parses a few pages at a time: a page may list thousands of times, so only
    the rows of those pages are held at once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), PAGES_AT_ONCE):
                yield _frame(row_fn(pdf.iloc[start:start + PAGES_AT_ONCE]), columns)
    return run


def _columns(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def parse_listings(pages: DataFrame) -> DataFrame:
    """Raw fields of each center block of the listing pages (plus error rows)."""
    src = ok_pages(pages, "listing").select("page_id", "grab", "age_group", "html")
    return src.mapInPandas(_mapper(_listing_rows, _columns(_LISTING_RAW)), _LISTING_RAW)


def extract_centers(pages: DataFrame, base_url: str = BASE_URL, with_errors: bool = False) -> DataFrame:
    """One row per listed center: name (untrimmed), web link, coordinates
    from the map button, address (trimmed, line breaks removed), id (after
    the last ``=`` of the booking link) and absolute booking URL."""
    raw = parse_listings(pages)
    coords = r"goToAddress\('([^']*)','([^']*)'\)"
    out = raw.select(
        "page_id", "position", "grab", "age_group",
        F.substring_index("href", "=", -1).try_cast("bigint").alias("id"),
        "name", "web",
        F.regexp_extract("onclick", coords, 1).try_cast("double").alias("latitude"),
        F.regexp_extract("onclick", coords, 2).try_cast("double").alias("longitude"),
        F.regexp_replace(strip("button_text"), "\n", "").alias("address"),
        F.when(F.col("href").isNotNull(), F.concat(F.lit(base_url), F.col("href"))).alias("appointments_url"),
        "error",
    )
    return out if with_errors else out.filter(F.col("error").isNull()).drop("error")


def extract_test_types(pages: DataFrame, with_errors: bool = False) -> DataFrame:
    """One row per test tile of the center pages, except the cancel tile."""
    src = ok_pages(pages, "center").select("page_id", "grab", "url", "html")
    raw = src.mapInPandas(_mapper(_tile_rows, _columns(_TILES_RAW)), _TILES_RAW)
    out = raw.withColumn("test", strip("test")).filter(
        F.col("error").isNotNull() | ~F.coalesce(F.col("test") == "Cancel Appointment", F.lit(False))
    )
    return out if with_errors else out.filter(F.col("error").isNull()).drop("error")


def extract_slots(pages: DataFrame, with_errors: bool = False) -> DataFrame:
    """One row per listed free time of the slot pages:
    ``data-date`` and ``data-time``, trimmed, joined by one space."""
    src = ok_pages(pages, "slots").select("page_id", "grab", "url", "html")
    raw = src.mapInPandas(_mapper(_slot_rows, _columns(_SLOTS_RAW)), _SLOTS_RAW)
    out = raw.select(
        "page_id", "position", "grab", "url",
        F.concat(strip("data_date"), F.lit(" "), strip("data_time")).alias("appointment_time"),
        "error",
    )
    return out if with_errors else out.filter(F.col("error").isNull()).drop("error")


def page_errors(pages: DataFrame) -> DataFrame:
    """One row per parsed page that lacks its expected block."""
    parts = [
        extract_centers(pages, with_errors=True).select("page_id", "grab", "error"),
        extract_test_types(pages, with_errors=True).select("page_id", "grab", "error"),
        extract_slots(pages, with_errors=True).select("page_id", "grab", "error"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("error").isNotNull()).join(pages.select("page_id", "kind", "url"), "page_id")


def assemble_parsed(centers: DataFrame, tiles: DataFrame, slots: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Raw snapshot rows from parsed pages: each listed center's page (its
    booking URL at the same grab), each tile's slot page (base URL plus the
    tile link at the same grab), and the times listed there. A missing or
    failed page drops what lies beneath it; pages stored twice add nothing.

    The times of a page stay together until its links are known, and those of a
    center's test at a run are made distinct as one array, so listed times are
    never shuffled one by one. Parsed tables repeat few values, so their files are
    tiny for their rows. The joins shuffle by choice: judged by file size, Spark
    would collect the listed times on the driver to broadcast them."""
    c = centers.select("grab", "age_group", F.col("id").alias("center_id"), F.col("appointments_url").alias("url"))
    t = tiles.select(
        "grab", "url", F.col("test").alias("test_type"), F.concat(F.lit(base_url), F.col("href")).alias("slots_url")
    )
    # Collected as structs, since a missing time would be left out of a plain set.
    times = F.collect_set(F.struct("appointment_time")).getField("appointment_time")
    s = slots.groupBy("grab", F.col("url").alias("slots_url")).agg(times.alias("times"))
    joined = c.join(t.hint("merge"), ["grab", "url"]).join(s.hint("merge"), ["grab", "slots_url"])
    listings = joined.groupBy("age_group", "center_id", "test_type", minute_text("grab").alias("grab_time")).agg(
        F.array_distinct(F.flatten(F.collect_list("times"))).alias("times")
    )
    return listings.select(F.explode("times").alias("appointment_time"), "age_group", "center_id", "test_type", "grab_time")


def assemble_snapshot(pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Raw snapshot rows rebuilt from stored pages (see ``assemble_parsed``)."""
    return assemble_parsed(
        extract_centers(pages, base_url), extract_test_types(pages), extract_slots(pages), base_url
    )
