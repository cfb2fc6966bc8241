"""Cell standardisation roles as native Column expressions.

Every role maps an already whitespace-cleaned cell to a ``RoleResult``: the standardised
value and a nullable error code. A blank cell is valid in every role. A cell with an error
keeps its whitespace-cleaned value; the value computed by the role is then discarded.
All expressions are JVM-side (regex, string and higher-order functions), so they stay in
whole-stage code generation where Spark allows and never leave the executor's JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint.contract import ColumnRule

# Legal-form tokens kept upper case by business-name casing (whole token, any case in).
LEGAL_SUFFIXES = ("LLC", "INC", "LLP", "PLLC", "PA", "PC", "LTD", "CO", "CORP", "LP")

# A well-formed address: local part, '@', domain, a dot and a two-letter-or-longer label.
EMAIL_BODY = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
EMAIL_FULL = f"^{EMAIL_BODY}$"

INVALID_EMAIL = "invalid-email"
INVALID_PHONE = "invalid-phone"
INVALID_DATE = "invalid-date"
NON_STANDARD_LICENSE = "non-standard-license"
OUT_OF_VOCABULARY = "out-of-vocabulary"

PACK_SEPARATOR = "; "


@dataclass(frozen=True)
class RoleResult:
    value: Column
    error: Column


def _no_error() -> Column:
    return F.lit(None).cast("string")


def _error_if(cond: Column, code: str) -> Column:
    return F.when(cond, F.lit(code))


# What plain capitalisation would get wrong: a token that is digit-led or a legal suffix, and
# letters whose upper case is longer than they are.
SPECIAL_TOKEN = r"(?i)(^| )([0-9]|(" + "|".join(LEGAL_SUFFIXES) + r")( |$))|[^\x00-\x7F]"


def name_case(ws: Column) -> RoleResult:
    """Business-name casing per space-separated token.

    Digit-led tokens are kept, legal suffixes go upper case, and other tokens get an upper
    first character and lower rest. ASCII names without a digit-led or suffix token take the
    native ``initcap`` path; only the others are cased token by token.
    """

    def token(t: Column) -> Column:
        return (
            F.when(t.rlike("^[0-9]"), t)
            .when(F.upper(t).isin(*LEGAL_SUFFIXES), F.upper(t))
            .otherwise(F.concat(F.upper(t.substr(F.lit(1), F.lit(1))), F.lower(t.substr(F.lit(2), F.length(t)))))
        )

    per_token = F.array_join(F.transform(F.split(ws, " ", -1), token), " ")
    return RoleResult(F.when(ws.rlike(SPECIAL_TOKEN), per_token).otherwise(F.initcap(ws)), _no_error())


def email(ws: Column) -> RoleResult:
    ok = ws.rlike(EMAIL_FULL)
    return RoleResult(F.when(ok, F.lower(ws)).otherwise(ws), _error_if((ws != "") & ~ok, INVALID_EMAIL))


def phone(ws: Column) -> RoleResult:
    """Ten digits (after dropping a leading country 1 of eleven) become ###-###-####."""
    digits = F.regexp_replace(ws, "[^0-9]", "")
    ten = F.when((F.length(digits) == 11) & digits.startswith("1"), digits.substr(F.lit(2), F.lit(10))).otherwise(digits)
    ok = F.length(ten) == 10
    formatted = F.concat_ws("-", ten.substr(F.lit(1), F.lit(3)), ten.substr(F.lit(4), F.lit(3)), ten.substr(F.lit(7), F.lit(4)))
    return RoleResult(F.when(ok, formatted).otherwise(ws), _error_if((ws != "") & ~ok, INVALID_PHONE))


# M/D/YYYY in parts: months of 31 and of 30 days, February, and 29 February of leap years.
_DAY = "0?[1-9]|[12][0-9]"
_FOURTHS = "0[48]|[2468][048]|[13579][26]"
REAL_DATE = (
    rf"^(?:(?:(?:0?[13578]|1[02])/(?:{_DAY}|3[01])|(?:0?[469]|11)/(?:{_DAY}|30)|0?2/(?:0?[1-9]|1[0-9]|2[0-8]))/(?!0000)[0-9]{{4}}"
    rf"|0?2/29/(?:[0-9]{{2}}(?:{_FOURTHS})|(?:{_FOURTHS})00))$"
)


def is_real_date(ws: Column) -> Column:
    """True when the text is M/D/YYYY naming a real Gregorian date with a year after 0000."""
    return ws.rlike(REAL_DATE)


def date(ws: Column) -> RoleResult:
    return RoleResult(ws, _error_if((ws != "") & ~is_real_date(ws), INVALID_DATE))


def license_number(ws: Column) -> RoleResult:
    """Identifiers are checked for digits only and never edited."""
    return RoleResult(ws, _error_if((ws != "") & ~ws.rlike("^[0-9]+$"), NON_STANDARD_LICENSE))


def list_items(ws: Column) -> RoleResult:
    """Split on ';', ',' or '|', trim, drop empties and join with '; ' (order and repeats kept)."""
    pieces = F.filter(F.transform(F.split(ws, "[;,|]", -1), lambda x: F.trim(x)), lambda x: x != "")
    return RoleResult(F.array_join(pieces, PACK_SEPARATOR), _no_error())


SIGIL = r"^[A-Z]\.(?=[\s\S])"


def strip_sigil(ws: Column) -> RoleResult:
    """Remove one leading capital letter and dot when something follows it."""
    return RoleResult(F.regexp_replace(ws, SIGIL, ""), _no_error())


def vocabulary(ws: Column, allowed: tuple[str, ...], synonyms: tuple[tuple[str, str], ...] = ()) -> RoleResult:
    """Case-folded synonyms first, then exact, case-sensitive membership."""
    value = ws
    if synonyms:
        folded = F.lower(ws)
        mapped = None
        for raw, target in synonyms:
            cond = folded == raw.lower()
            mapped = F.when(cond, F.lit(target)) if mapped is None else mapped.when(cond, F.lit(target))
        value = mapped.otherwise(ws)
    bad = (value != "") & ~value.isin(*allowed) if allowed else value != ""
    return RoleResult(value, _error_if(bad, OUT_OF_VOCABULARY))


def whitespace_only(ws: Column) -> RoleResult:
    return RoleResult(ws, _no_error())


def apply_scalar_role(rule: ColumnRule, ws: Column) -> RoleResult:
    role = rule.role
    if role == "whitespace":
        return whitespace_only(ws)
    if role == "name":
        return name_case(ws)
    if role == "email":
        return email(ws)
    if role == "phone":
        return phone(ws)
    if role == "date":
        return date(ws)
    if role == "license":
        return license_number(ws)
    if role == "list":
        return list_items(ws)
    if role == "sigil":
        return strip_sigil(ws)
    if role in ("vocab", "flag"):
        return vocabulary(ws, rule.allowed, rule.synonyms)
    raise ValueError(f"unknown role {role!r}")


def packed(rule: ColumnRule, ws: Column) -> RoleResult:
    """Apply the role to each '; '-separated element; one bad element voids all edits."""
    elements = F.split(ws, PACK_SEPARATOR, -1)
    results = F.transform(
        elements,
        lambda e: F.struct(apply_scalar_role(rule, e).value.alias("v"), apply_scalar_role(rule, e).error.alias("e")),
    )
    first_error = F.get(F.filter(F.transform(results, lambda r: r["e"]), lambda e: e.isNotNull()), 0)
    joined = F.array_join(F.transform(results, lambda r: r["v"]), PACK_SEPARATOR)
    return RoleResult(F.when(ws == "", ws).otherwise(joined), F.when(ws != "", first_error))


def apply_role(rule: ColumnRule, ws: Column) -> RoleResult:
    """The role of a contract column, element-wise for packed cells."""
    if rule.packed and rule.role != "whitespace":
        return packed(rule, ws)
    return apply_scalar_role(rule, ws)


def settled(ws: Column, result: RoleResult) -> Column:
    """The value a table keeps: the role's value, or the whitespace-cleaned cell on error."""
    return F.when(result.error.isNull(), result.value).otherwise(ws)
