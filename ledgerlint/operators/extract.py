"""Extraction of records from tables of landed pages.

Pages are rows ``(page_id, source, run_id, kind, key, fetched_at, content)``; each job maps
pages to rows with native regular expressions and JSON functions, so extraction is a
narrow, map-side stage that scales with the number of pages. Python runs only to decode
HTML entities and to read nested detail fields (see ``ledgerlint.functions.html``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.html import DETAIL_FIELDS, detail_fields, embedded_json, html_unescape_rows, unescape_basic
from ledgerlint.functions.text import WHITESPACE_CLASS, strip_whitespace, utf8_text

DATA_VARIABLE = r'(?s)var data\s*=\s*"(.*?)"'
DECLARED_COUNT = r"<strong>\s*([0-9]+)\s*Records</strong>"
FILTER_BLOCK = r"(?s)filter criteria:<br>(.*?)</p>"
ANCHOR_ONCLICK = r'(?is)<a\b[^>]*?\bonclick\s*=\s*"([^"]*)"'
ACCOUNT_CALL = r"ShowAccountDetails\(\s*'([^']*)'\s*\)"

TEMPLATE_MISS = "template-miss"
MALFORMED_DATA = "malformed-data"


def page_text(pages: DataFrame) -> DataFrame:
    """Pages with their content decoded as UTF-8 text (bad bytes become U+FFFD)."""
    return pages.withColumn("text", utf8_text(F.col("content"))).drop("content")


def decoded_data(results: DataFrame) -> DataFrame:
    """Per results page: whether it holds the data variable, and its records array.

    ``records`` is ``array<map<string,string>>``; null when the page misses its template or
    the data is not a JSON array of objects.
    """
    has_var = F.col("text").rlike(DATA_VARIABLE)
    raw = F.regexp_extract(F.col("text"), DATA_VARIABLE, 1)
    return results.withColumn("has_data", has_var).withColumn("records", F.when(has_var, embedded_json(raw)))


def embedded_records(results_text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects): one row per record of each results page, and pages without data."""
    decoded = decoded_data(results_text)
    records = decoded.filter("has_data").select("page_id", "run_id", F.posexplode("records").alias("record_pos", "record")).withColumn("record_pos", F.col("record_pos").cast("long"))
    rejects = decoded.filter(~F.col("has_data") | F.col("records").isNull()).select(
        "page_id", "run_id", F.when(F.col("has_data"), F.lit(MALFORMED_DATA)).otherwise(F.lit(TEMPLATE_MISS)).alias("reason")
    )
    return records, rejects


def page_summary(results_text: DataFrame) -> DataFrame:
    """Declared record count (-1 if absent) and the filter clauses of each results page."""
    declared = F.when(
        F.col("text").rlike(DECLARED_COUNT), F.regexp_extract("text", DECLARED_COUNT, 1).try_cast("long")
    ).otherwise(F.lit(-1).cast("long"))
    block = F.when(F.col("text").rlike(FILTER_BLOCK), F.regexp_extract("text", FILTER_BLOCK, 1))
    clauses = F.filter(F.transform(F.split(F.coalesce(block, F.lit("")), "<br>", -1), strip_whitespace), lambda x: x != "")
    return results_text.select("page_id", "run_id", declared.alias("declared_count"), F.when(block.isNull(), F.array().cast("array<string>")).otherwise(clauses).alias("clauses"))


def link_keys(search_text: DataFrame) -> DataFrame:
    """Distinct account keys linked from each search page's anchors, in first-seen order."""
    onclicks = F.regexp_extract_all(F.col("text"), F.lit(ANCHOR_ONCLICK), 1)
    keys = F.array_distinct(F.flatten(F.transform(onclicks, lambda o: F.regexp_extract_all(unescape_basic(o), F.lit(ACCOUNT_CALL), 1))))
    return search_text.select("page_id", "run_id", F.col("key").alias("lookup"), F.posexplode(keys).alias("pos", "account_key")).withColumn("pos", F.col("pos").cast("int"))


def label_fields(detail_text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fields, rejects): the nine named fields of each detail page, and template misses."""
    parsed = detail_text.select("page_id", "run_id", "key", "fetched_at", detail_fields(F.col("text")).alias("d"))
    fields = parsed.filter("d.has_field").select("page_id", "run_id", "key", "fetched_at", *[F.col(f"d.{f}").alias(f) for f in DETAIL_FIELDS])
    rejects = parsed.filter(~F.col("d.has_field")).select("page_id", "run_id", F.lit(TEMPLATE_MISS).alias("reason"))
    return fields, rejects


TBODY = r"(?is)<tbody\b[^>]*>(.*?)</tbody>"
THEAD = r"(?is)<thead\b[^>]*>(.*?)</thead>"
TABLE_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
TABLE_CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"


def _rows_text(rows: Column) -> Column:
    """Full text of the cells of table rows: markup dropped, entities decoded, then folded and trimmed."""
    cells = F.transform(rows, lambda r: F.transform(F.regexp_extract_all(r, F.lit(TABLE_CELL), 1), lambda c: F.regexp_replace(c, "(?s)<[^>]*>", "")))
    return F.transform(html_unescape_rows(cells), lambda r: F.transform(r, lambda c: F.trim(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))))


def qualifier_rows_array(qualifiers_text: DataFrame) -> DataFrame:
    """Per qualifiers page: kept body rows as three aligned arrays (names, numbers, statuses).

    A row is kept when it has three or more cells and its first three cells differ from
    the first header row's. Element i of each array comes from the same table row.
    """
    def rows_in(section: str) -> Column:
        return F.flatten(F.transform(F.regexp_extract_all("text", F.lit(section), 1), lambda b: F.regexp_extract_all(b, F.lit(TABLE_ROW), 1)))

    staged = qualifiers_text.select(
        "page_id", "run_id", "key", "fetched_at", _rows_text(rows_in(TBODY)).alias("_cells"), F.get(_rows_text(F.slice(rows_in(THEAD), 1, 1)), 0).alias("_head")
    )
    kept = F.filter(
        "_cells",
        lambda cells: (F.size(cells) >= 3) & ~F.coalesce((F.size("_head") >= 3) & (F.slice(cells, 1, 3) == F.slice("_head", 1, 3)), F.lit(False)),
    )
    return staged.select(
        "page_id", "run_id", "key", "fetched_at",
        F.transform(kept, lambda c: c[0]).alias("names"),
        F.transform(kept, lambda c: c[1]).alias("numbers"),
        F.transform(kept, lambda c: c[2]).alias("statuses"),
    )


def table_rows(qualifiers_text: DataFrame) -> DataFrame:
    """One row per kept qualifier table row, numbered from 0 in page order."""
    arr = qualifier_rows_array(qualifiers_text)
    zipped = F.arrays_zip(F.col("names").alias("name"), F.col("numbers").alias("number"), F.col("statuses").alias("status"))
    return arr.select("page_id", "key", F.posexplode(zipped).alias("row_pos", "r")).select(
        "page_id", "key", F.col("row_pos").cast("int"), "r.name", "r.number", "r.status"
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """Keep one page per (run_id, kind, key): the latest fetched_at, then the highest page_id.

    The winner is chosen with a grouped max over (fetched_at, page_id), which combines on
    the map side, and kept with a semi-join on page_id.
    """
    winners = pages.groupBy("run_id", "kind", "key").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    return pages.join(winners.select("page_id"), "page_id", "left_semi")


def pack_children(detail: DataFrame, qualifier_arrays: DataFrame) -> DataFrame:
    """Attach each detail record's qualifier rows as three aligned '; '-packed cells."""
    q = qualifier_arrays.select(
        "run_id", "key",
        F.array_join("numbers", "; ").alias("qualifier_number"),
        F.array_join("names", "; ").alias("qualifier_name"),
        F.array_join("statuses", "; ").alias("qualifier_status"),
    )
    joined = detail.join(q, ["run_id", "key"], "left")
    return joined.select(
        *detail.columns,
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("qualifier_number", "qualifier_name", "qualifier_status")],
    )
