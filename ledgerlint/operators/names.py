"""Company-name correspondence without comparing all pairs.

Names correspond when they differ only in case, punctuation, spacing, legal suffix or a
trading-as marker: either a squashed form (all tokens run together, with or without
suffix tokens) is equal, or the Jaccard score of their core token sets (suffixes, markers
and single characters removed) reaches a threshold.

Pairs are found with equi-joins only. Squashed forms join directly. For the Jaccard part
names with the same core tokens are one set, and sets are indexed by what two of them must
share. Two sets of given sizes need a certain overlap to reach the threshold, so the first
tokens that they have in common, counted from the rarest, stand near the start of both. Each
set is stored under the pairs of tokens at its start, once for each size of a possible partner.
Names made of common words thus meet only where two such words coincide at the right place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.session import store_table

# Legal-form tokens and trading-as markers ignored when comparing names.
SUFFIX_TOKENS = ("llc", "inc", "llp", "pllc", "pa", "pc", "ltd", "co", "corp", "lp", "company")
MARKER_TOKENS = ("dba", "aka")

TOKEN = r"[\p{L}\p{N}]+"
NAME_MATCH_THRESHOLD = 0.6
#: Sets are indexed by pairs of tokens if both together have at most so many.
PAIRED_TOKENS = 24
#: Sets that together have at most so many tokens are also found without pairs, by ``part_keys``.
PARTED_TOKENS = 16


def tokens(name: Column) -> Column:
    return F.regexp_extract_all(F.lower(name), F.lit(TOKEN), 0)


def core_tokens(name: Column) -> Column:
    """Distinct tokens without suffixes, markers or single characters."""
    drop = F.array(*[F.lit(t) for t in (*SUFFIX_TOKENS, *MARKER_TOKENS)])
    return F.array_distinct(F.filter(tokens(name), lambda t: (F.length(t) > 1) & ~F.array_contains(drop, t)))


def squashed_forms(name: Column) -> Column:
    """The name's tokens run together, with and without suffix tokens (non-empty only)."""
    toks = tokens(name)
    drop = F.array(*[F.lit(t) for t in SUFFIX_TOKENS])
    forms = F.array(F.array_join(toks, ""), F.array_join(F.filter(toks, lambda t: ~F.array_contains(drop, t)), ""))
    return F.array_distinct(F.filter(forms, lambda f: f != ""))


def features(name: Column) -> Column:
    return F.struct(core_tokens(name).alias("core"), squashed_forms(name).alias("squash"))


def jaccard(a: Column, b: Column) -> Column:
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def score(fa: Column, fb: Column) -> Column:
    """1.0 when squashed forms meet, else the core-token Jaccard score."""
    return F.when(F.arrays_overlap(fa["squash"], fb["squash"]), F.lit(1.0)).otherwise(jaccard(fa["core"], fb["core"]))


def corresponds(fa: Column, fb: Column, threshold: float = NAME_MATCH_THRESHOLD) -> Column:
    return F.coalesce(score(fa, fb) >= threshold, F.lit(False))


def _need(total: Column, threshold: float) -> Column:
    """How many tokens two sets must share to be alike, given their sizes' sum."""
    return F.ceil(total * F.lit(threshold / (1 + threshold)) - 1e-9)


def _partner_sizes(size: Column, threshold: float) -> Column:
    """The sizes of the sets that a set of this size can be alike with."""
    return F.sequence(F.ceil(size * threshold - 1e-9), F.floor(size / threshold + 1e-9)).cast("array<int>")


def _parts(core: Column) -> Column:
    """Every subset of a sorted array of tokens: how many it has, and their text."""
    nothing = F.array(F.struct(F.lit(0).alias("taken"), F.lit("").alias("text")))

    def extended(found: Column, token: Column) -> Column:
        more = F.transform(found, lambda part: F.struct((part["taken"] + 1).alias("taken"), F.concat(part["text"], F.lit(" "), token).alias("text")))
        return F.concat(found, more)

    return F.aggregate(core, nothing, extended)


def part_keys(core: Column, squash: Column, threshold: float, side: str) -> Column:
    """Keys of which a left and a right name share one exactly if they correspond.

    Two sets of known sizes are alike if they have a subset of the needed size in common. So a
    name can look up what it corresponds to, and no pairs are listed. Keys start with the size of
    the right set; squashed forms are keys too. Two sets with more than ``PARTED_TOKENS`` tokens
    have too many subsets and are not covered: see ``least_unparted``.
    """
    size = F.size(core)
    parts = _parts(F.when(size + F.ceil(size * threshold - 1e-9) <= PARTED_TOKENS, core).otherwise(F.array().cast("array<string>")))
    partners = F.filter(_partner_sizes(size, threshold), lambda other: size + other <= PARTED_TOKENS)

    def texts(right: Column, wanted) -> Column:
        return F.transform(F.filter(parts, lambda part: (part["taken"] > 0) & wanted(part["taken"])), lambda part: F.concat(right.cast("string"), part["text"]))

    if side == "left":
        keys = F.flatten(F.transform(partners, lambda other: texts(other, lambda taken: taken == _need(size + other, threshold))))
    else:
        keys = texts(size, lambda taken: taken.between(_need(size + F.array_min(partners), threshold), _need(size + F.array_max(partners), threshold)))
    return F.concat(keys, F.transform(squash, lambda form: F.concat(F.lit("="), form)))


def least_unparted(threshold: float) -> int:
    """The least size of a set in those pairs that ``part_keys`` does not cover."""
    return math.ceil((PARTED_TOKENS + 1) * threshold / (1 + threshold) - 1e-9)


def _keys(size: Column, other: Column, tokens: Column, threshold: float) -> Column:
    """What a set of rarest-first tokens shares with any set of another size that is alike.

    If two sets have ``need`` tokens in common, the first two of these are among the first
    ``size - need + 2`` of either. Large sets have too many pairs and use single tokens.
    """
    need = _need(size + other, threshold)
    paired = (need > 1) & (size + other <= PAIRED_TOKENS)
    start = F.slice(tokens, 1, (size - need + F.when(paired, 2).otherwise(1)).cast("int"))
    pairs = F.flatten(F.transform(start, lambda t, i: F.transform(F.slice(start, i + 2, F.size(start)), lambda u: F.concat(t, F.lit(" "), u))))
    return F.when(paired, pairs).otherwise(start)


def _indexed(sets: DataFrame, threshold: float, side: str) -> DataFrame:
    """Each set under all its keys; ``left`` and ``right`` are the sizes of the two partners."""
    carried = [c for c in sets.columns if c != "size"]
    rows = sets.select(*carried, "size", F.explode(_partner_sizes(F.col("size"), threshold)).alias("other"))
    left, right = ("size", "other") if side == "left" else ("other", "size")
    keyed = F.explode(_keys(F.col("size"), F.col("other"), F.col("tokens"), threshold)).alias("key")
    return rows.select(*[F.col(c).alias(f"{side}_{c}") for c in carried], F.col(left).alias("left"), F.col(right).alias("right"), keyed)


def token_sets(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """The distinct token sets of a column ``core`` of sorted arrays, stored with a number each.

    ``in_left`` and ``in_right`` tell which input has the set. Empty sets are left out.
    """
    sides = left.select("core", F.lit(True).alias("in_left"), F.lit(right is None).alias("in_right"))
    if right is not None:
        sides = sides.unionAll(right.select("core", F.lit(False), F.lit(True)))
    sets = sides.filter(F.size("core") > 0).groupBy("core").agg(F.bool_or("in_left").alias("in_left"), F.bool_or("in_right").alias("in_right"))
    return store_table(sets.withColumn("id", F.monotonically_increasing_id()), "token-sets")


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``left_id``, ``right_id``, ``score``) of ``token_sets`` that are alike, each once.

    Two sets may share several keys. The pair counts only under the first one: the rarest tokens
    that both have. So pairs need not be gathered again to drop repeats.
    """
    tokens = sets.select("id", F.explode("core").alias("token"))
    frequency = tokens.groupBy("token").agg(F.count("*").alias("uses"))
    ordered = tokens.join(frequency, "token").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("uses", "token")))["token"].alias("tokens"))
    ordered = ordered.join(sets.select("id", "in_left", "in_right"), "id").withColumn("size", F.size("tokens"))
    left = _indexed(ordered.filter("in_left").drop("in_left", "in_right"), threshold, "left")
    right = _indexed(ordered.filter("in_right").drop("in_left", "in_right"), threshold, "right")
    met = left.join(right, ["left", "right", "key"]).withColumn("common", F.array_intersect("left_tokens", "right_tokens"))
    shared = F.size("common")
    first = F.when(F.contains("key", F.lit(" ")), F.concat_ws(" ", F.slice("common", 1, 2))).otherwise(F.get("common", 0))
    scored = met.filter(F.col("key") == first).select("left_id", "right_id", (shared / (F.col("left") + F.col("right") - shared)).alias("score"))
    return scored.filter(F.col("score") >= threshold)


def with_features(named: DataFrame, column: str = "name") -> DataFrame:
    """Add a name's sorted core tokens as ``core`` and its squashed forms as ``squash``."""
    found = features(F.col(column))
    return named.select("*", F.array_sort(found["core"]).alias("core"), found["squash"].alias("squash"))


def similar_pairs(left: DataFrame, right: DataFrame | None, threshold: float, with_squash: bool = True) -> DataFrame:
    """Pairs (left_name, right_name, score) with score at least ``threshold``.

    ``left`` and ``right`` hold one column ``name`` of distinct names. With ``right`` None
    the left names are paired with each other (unordered, left_name < right_name).

    Many names share a token set, so sets are paired first and names are put in last. Names
    that meet only in a squashed form are found apart, so no pair comes twice.
    """
    mine = with_features(left.select("name").distinct())
    theirs = mine if right is None else with_features(right.select("name").distinct())
    sets = token_sets(mine, None if right is None else theirs)
    alike = similar_sets(sets, threshold)
    if right is None:
        alike = alike.filter(F.col("left_id") <= F.col("right_id"))

    def members(named: DataFrame, side: str) -> DataFrame:
        forms = F.transform("squash", lambda form: F.hash(form)) if with_squash else F.array().cast("array<int>")
        return named.join(sets.select("core", F.col("id").alias(f"{side}_id")), "core").select(f"{side}_id", F.col("name").alias(f"{side}_name"), forms.alias(f"{side}_forms"))

    pairs = alike.join(members(mine, "left"), "left_id").join(members(theirs, "right"), "right_id")
    if with_squash:
        # Hashes of the squashed forms are short; the forms themselves are compared where these agree.
        meet = F.arrays_overlap("left_forms", "right_forms") & F.arrays_overlap(squashed_forms(F.col("left_name")), squashed_forms(F.col("right_name")))
        pairs = pairs.withColumn("score", F.when((F.col("score") < 1) & meet, 1.0).otherwise(F.col("score")))
    if right is None:
        pairs = pairs.filter((F.col("left_id") < F.col("right_id")) | (F.col("left_name") < F.col("right_name")))
        pairs = pairs.select(F.least("left_name", "right_name").alias("left_name"), F.greatest("left_name", "right_name").alias("right_name"), "score")
    pairs = pairs.select("left_name", "right_name", "score")
    if with_squash:
        squashed = _squashed_pairs(mine, theirs, threshold)
        pairs = pairs.unionAll(squashed.filter(F.col("left_name") < F.col("right_name")) if right is None else squashed)
    return pairs


def _squashed_pairs(mine: DataFrame, theirs: DataFrame, threshold: float) -> DataFrame:
    """Pairs of names with a common squashed form whose token sets are not alike."""

    def by_form(named: DataFrame, side: str) -> DataFrame:
        return named.select(*[F.col(c).alias(f"{side}_{c}") for c in ("name", "core", "squash")], F.explode("squash").alias("form"))

    met = by_form(mine, "left").join(by_form(theirs, "right"), "form")
    first = F.get(F.array_intersect("left_squash", "right_squash"), 0) == F.col("form")
    apart = jaccard(F.col("left_core"), F.col("right_core")) < threshold
    return met.filter(((F.col("left_core") != F.col("right_core")) | (F.size("left_core") == 0)) & first & apart).select("left_name", "right_name", F.lit(1.0).alias("score"))
