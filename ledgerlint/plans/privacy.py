"""Finding, redacting and pseudonymising personal data across whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.functions.roles import EMAIL_BODY
from ledgerlint.functions.text import utf8_text
from ledgerlint.operators.keys import keyed
from ledgerlint.session import output_dir
from ledgerlint.sources.tables import data_columns, distinct_records, read_table

# Contact patterns searched in free text: an address shaped like a well-formed email, and
# a North American number (optional +1, optional separators, area code optionally in
# parentheses). Neither has word boundaries, so any ten digits in a row match.
EMAIL_PATTERN = EMAIL_BODY
PHONE_PATTERN = r"(?:\+1)?[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
#: An email with all that follows it like another one's domain, which would make the mask an email.
EMAIL_CHAIN = EMAIL_PATTERN + r"(?:@[A-Za-z0-9.-]*)*"
EMAIL_MASK = "redacted-email"
PHONE_MASK = "redacted-phone"
ACCOUNT_KEY = r"(ShowAccountDetails\(\s*')([^']*)('\s*\))"
KEY_MASK = "redacted-key"


def redact(c: Column) -> Column:
    """Emails first, then phone numbers, replaced by fixed placeholders.

    A masked phone number can complete an email (``a@(555)010-0199.com``), so emails are
    replaced once more.
    """
    phones = F.regexp_replace(F.regexp_replace(c, EMAIL_CHAIN, EMAIL_MASK), PHONE_PATTERN, PHONE_MASK)
    return F.regexp_replace(phones, EMAIL_CHAIN, EMAIL_MASK)


def mask_account_keys(text: Column) -> Column:
    """Replace the single-quoted account keys of detail links with a fixed token."""
    return F.regexp_replace(text, ACCOUNT_KEY, f"$1{KEY_MASK}$3")


def scan_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table, column, kind, matches, rows), from one pass over all cells.

    Patterns are only looked for in cells that can hold them: an email has an ``@``, a phone
    number ten digits.
    """
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in columns])))
    has_at = F.col("cell").contains("@")
    has_digits = F.length("cell") - F.length(F.translate("cell", "0123456789", "")) >= 10
    emails = F.when(has_at, F.regexp_count("cell", F.lit(EMAIL_PATTERN))).otherwise(0)
    without = F.when(has_at, F.regexp_replace("cell", EMAIL_PATTERN, EMAIL_MASK)).otherwise(F.col("cell"))
    phones = F.when(has_digits, F.regexp_count(without, F.lit(PHONE_PATTERN))).otherwise(0)
    counted = cells.filter(has_at | has_digits).select("column", emails.alias("email"), phones.alias("phone"))
    counts = counted.groupBy("column").agg(*[f(k).cast("long").alias(f"{k}_{n}") for k in ("email", "phone") for n, f in (("matches", F.sum), ("rows", lambda k: F.count_if(F.col(k) > 0)))])
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_matches").alias("matches"), F.col(f"{k}_rows").alias("rows")) for k in ("email", "phone")])
    return counts.select(F.lit(table).alias("table"), "column", F.inline(kinds)).filter(F.col("matches") > 0)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def pii_scan(spark: SparkSession, base: str) -> DataFrame:
    """Where email and phone patterns occur in the record tables and page contents (counts only)."""
    parts = []
    for table in ("vendor_records", "license_records"):
        df = read_table(spark, base, table)
        parts.append(scan_counts(df, table, _string_columns(df)))
    pages = read_table(spark, base, "landed_pages").select(utf8_text(F.col("content")).alias("content"))
    parts.append(scan_counts(pages, "landed_pages", ["content"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pii_redact(spark: SparkSession, base: str) -> DataFrame:
    """Registry cells whose value changes when emails and phone numbers are redacted.

    Copies of the landed pages are written with the same patterns and all account keys masked.
    """
    pages = read_table(spark, base, "landed_pages")
    masked_pages(pages).write.mode("overwrite").parquet(f"{output_dir('masked-pages', pages)}/pages")
    df = distinct_records(read_table(spark, base, "license_records"))
    cols = data_columns(df)
    long = df.select("run_id", "record_pos", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in cols])))
    return long.withColumn("value", redact(F.col("raw"))).filter(F.col("value") != F.col("raw")).select("run_id", "record_pos", "column", "value")


def masked_pages(pages: DataFrame) -> DataFrame:
    """Landed page copies with account keys masked and contact patterns redacted."""
    return pages.withColumn("content", F.encode(redact(mask_account_keys(utf8_text(F.col("content")))), "UTF-8"))


def pseudonymize(spark: SparkSession, base: str) -> DataFrame:
    """Vendor contacts replaced by ordinal placeholders; names redacted."""
    rows = keyed(read_table(spark, base, "vendor_records"))

    def filled(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("")) != ""

    num = F.format_string("%03d", F.col("ordinal"))
    return rows.select(
        "run_id", "record_pos",
        redact(F.coalesce(F.col("Name"), F.lit(""))).alias("name"),
        F.when(filled("MainContactName"), F.concat(F.lit("Contact "), num)).otherwise(F.lit("")).alias("contact_name"),
        F.when(filled("MainContactEmail"), F.concat(F.lit("contact-"), num, F.lit("@example.invalid"))).otherwise(F.lit("")).alias("contact_email"),
        F.when(filled("MainContactPhone"), F.lit("000-000-0000")).otherwise(F.lit("")).alias("contact_phone"),
    )
