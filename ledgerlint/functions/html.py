"""Small HTML helpers that run on executors in Arrow batches.

Spark has no HTML entity decoder and no notion of element nesting, so two narrow helpers
use Python's standard library: full entity decoding, and reading the label/field blocks
of a registry detail fragment (whose values may hold nested elements whose text must be
ignored). Everything else about pages is extracted with native regular expressions.
"""

from __future__ import annotations

import html
import json
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field labels of a registry detail page and the record field each one fills.
DETAIL_LABELS = {
    "License #": "license_number",
    "Name": "company_name",
    "Address": "address",
    "Phone": "phone",
    "First Issued Date": "issue_date",
    "Expiration Date": "expiration_date",
    "Status": "status",
    "License Limitation": "license_limitation",
}
CLASSIFICATIONS_LEGEND = "Active Classifications"
DETAIL_FIELDS = [*DETAIL_LABELS.values(), "classifications"]

DETAIL_TYPE = T.StructType(
    [T.StructField("has_field", T.BooleanType())] + [T.StructField(f, T.StringType()) for f in DETAIL_FIELDS]
)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def html_unescape_rows(tables: pd.Series) -> pd.Series:
    """Decode every character reference in the cells of a table column."""
    return tables.map(lambda rows: None if rows is None else [[html.unescape(cell) for cell in row] for row in rows])


def record_text(value: object) -> str:
    """A decoded JSON value as register text: True/False, '' for null, others as written."""
    if value is None:
        return ""
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False) if isinstance(value, (list, dict)) else str(value)


def read_records(data: str | None) -> list[dict[str, str]] | None:
    """The records of an entity-encoded JSON array of objects; None when it is not one."""
    try:
        records = json.loads(html.unescape(data or ""), parse_int=str, parse_float=str, parse_constant=str)
    except ValueError:
        return None
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        return None
    return [{key: record_text(value) for key, value in record.items()} for record in records]


@F.pandas_udf(T.ArrayType(T.MapType(T.StringType(), T.StringType())))
def embedded_json(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """read_records over a column of encoded arrays.

    An array holds thousands of records, so each is handed back by itself and only one is kept.
    """
    for data in batches:
        for encoded in data:
            yield pd.Series([read_records(encoded)], dtype=object)


# Elements that never have content.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})


class _Document(HTMLParser):
    """Builds an element tree from markup as found, closing what the page left open."""

    def __init__(self, markup: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("fragment")
        self._path = [self.root]
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(self._path[-1], tag, {name: value or "" for name, value in attrs})
        if tag not in VOID_TAGS:
            self._path.append(element)

    def handle_endtag(self, tag):
        depth = max((i for i, element in enumerate(self._path) if element.tag == tag), default=0)
        if depth:
            del self._path[depth:]

    def handle_data(self, data):
        here = self._path[-1]
        if len(here):
            here[-1].tail = (here[-1].tail or "") + data
        else:
            here.text = (here.text or "") + data


def direct_lines(element: Element) -> list[str]:
    """The element's own text without that of nested elements, in trimmed lines split at <br>."""
    own = (element.text or "") + "".join(("\0" if child.tag == "br" else "") + (child.tail or "") for child in element)
    return [line for line in map(str.strip, own.split("\0")) if line]


def read_detail(fragment: str | None) -> dict:
    """The nine record fields of a detail fragment; has_field is False on a template miss.

    A value belongs to the label block right before it. Values under the legend of the
    classifications need no label and form a list.
    """
    root = _Document((fragment or "").replace("\0", "")).root
    marks = [e for e in root.iter() if e.tag == "legend" or (e.tag == "div" and e.get("class") in ("display-label", "display-field"))]
    legend = ""
    found = {}
    label = None
    for mark in marks:
        if mark.tag == "legend":
            legend = "".join(mark.itertext()).strip()
        elif mark.get("class") == "display-label":
            label = mark
        else:
            lines = direct_lines(mark)
            listed = legend == CLASSIFICATIONS_LEGEND
            name = CLASSIFICATIONS_LEGEND if listed else "" if label is None else " ".join(direct_lines(label))
            found[name] = ("; " if listed else " ").join(lines)
            label = None
    fields = {field: found.get(name, "") for name, field in DETAIL_LABELS.items()}
    return {"has_field": bool(found), **fields, "classifications": found.get(CLASSIFICATIONS_LEGEND, "")}


@F.pandas_udf(DETAIL_TYPE)
def detail_fields(fragments: pd.Series) -> pd.DataFrame:
    """Arrow-batched wrapper of read_detail over a column of page texts."""
    return pd.DataFrame([read_detail(f) for f in fragments], columns=["has_field", *DETAIL_FIELDS])


def unescape_basic(c: Column) -> Column:
    """Decode the five markup-significant entities natively (for short attribute values)."""
    out = c
    for ent, ch in (("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out
