"""Whitespace and shape helpers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invisible characters deleted before folding: zero-width space, zero-width non-joiner,
# zero-width joiner, byte-order mark and soft hyphen.
INVISIBLE_CHARS = "​‌‍﻿­"

# Whitespace as the register's tooling understands it: Unicode separators, the C0 controls
# U+0009..U+000D and U+001C..U+001F, and U+0085 (next line).
WHITESPACE_CLASS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"


# What a cell may need cleaning for: a character that is not printable ASCII, or a space that is
# not between two words.
UNSETTLED = r"[^ -~]| (?: |$)|^ "


def clean_whitespace(c: Column) -> Column:
    """Delete invisible characters, fold every whitespace run to one space and trim.

    Most cells are clean already; a single search tells, and they are kept as they are.
    """
    folded = F.regexp_replace(F.translate(c, INVISIBLE_CHARS, ""), WHITESPACE_CLASS + "+", " ")
    return F.when(c.rlike(UNSETTLED), F.trim(folded)).otherwise(c)


def strip_whitespace(c: Column) -> Column:
    """Trim leading and trailing whitespace of every kind, leaving inner text alone."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def fold_whitespace(c: Column) -> Column:
    """Fold whitespace runs to one space and trim, without deleting invisible characters."""
    return F.trim(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))


def value_shape(c: Column) -> Column:
    """Letters become ``A`` and digits ``9``; every other character is kept."""
    return F.regexp_replace(F.regexp_replace(c, r"\p{L}", "A"), r"\p{Nd}", "9")


def utf8_text(content: Column) -> Column:
    """Binary page content as UTF-8 text, undecodable bytes replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))
