"""A Merkle manifest of a dataset, with proofs that a record is in it unchanged.

Each source is a tree over its records, and a tree over the sources gives one root. Three
neighbours share a parent. Only every third level is stored; a proof recomputes the levels
between from the at most 27 stored digests below one stored node, takes the siblings it needs
and drops the rest. All digests are computed by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.session import store_table

ARITY = 3
#: Levels from one stored level to the next.
STRIDE = 3
_BLOCK = ARITY**STRIDE
_NO_STEPS = "array<struct<before:string,after:string>>"


def field(value: Column | str) -> Column:
    """A value so that it cannot be mixed up with its neighbours: its size in bytes, then itself."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def record_digest(*values: Column | str) -> Column:
    """The leaf of a record: the SHA-256 of its fields in the order given; null differs from ''."""
    return F.sha2(F.concat(*map(field, values)), 256)


def fold(leaf: Column | str, steps: Column | str) -> Column:
    """The root that a leaf leads to by the ``steps`` of its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(steps: Column | str) -> Column:
    """One digest over all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda step: F.concat(step["before"], step["after"]))), 256)


@dataclass(frozen=True)
class Forest:
    """Trees side by side: their leaves with the records, and the stored levels above."""

    leaves: DataFrame
    levels: list[DataFrame]


@dataclass(frozen=True)
class Manifest:
    """The trees of all sources, the tree over these, and its root; None if there is no record."""

    sources: Forest
    top: Forest
    root: str | None


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Rows of each ``tree`` with their ``index`` in it and its ``count``, stored.

    Rows are dealt out by ranges, so that a tree with most of the rows is spread over all tasks.
    Their borders come from a sample; storing the ranges keeps them the same from here on.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = store_table(rows.repartitionByRange(ranges, "tree", *order).withColumn("part", F.spark_partition_id()), "manifest-ranges")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("tree", "part").agg(F.count("*").alias("size"))
    offsets = sizes.select("tree", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), F.sum("size").over(Window.partitionBy("tree")).alias("count"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    placed = dealt.withColumn("within", within).join(offsets, ["tree", "part"])
    return store_table(placed.select("tree", (F.col("offset") + F.col("within")).alias("index"), "count", "digest", "row"), "manifest-leaves")


def _parents(nodes: str) -> Column:
    """The next level of neighbours: each three become one, also a last one or two."""
    runs = F.sequence(F.lit(1), F.size(nodes), F.lit(ARITY))
    return F.when(F.col("count") > 1, F.transform(runs, lambda i: F.sha2(F.concat_ws("", F.slice(nodes, i, ARITY)), 256))).otherwise(F.col(nodes))


def _blocks(nodes: DataFrame, *carried: str) -> DataFrame:
    """The at most 27 nodes below each node of the next stored level, and the levels between.

    Level k is in column ``level<k>``; a tree that has shrunk to one node stays as it is.
    """
    gathered = F.sort_array(F.collect_list(F.struct("index", "digest", *carried)))
    blocks = nodes.groupBy("tree", F.floor(F.col("index") / _BLOCK).alias("block"), "count").agg(gathered.alias("nodes"))
    blocks = blocks.withColumn("level0", F.col("nodes.digest")).withColumn("size0", F.col("count"))
    for k in range(STRIDE):
        blocks = blocks.withColumn(f"level{k + 1}", _parents(f"level{k}")).withColumn("count", F.ceil(F.col("count") / ARITY)).withColumn(f"size{k + 1}", F.col("count"))
    return blocks


def _grown(leaves: DataFrame) -> Forest:
    """Store every third level until each tree is down to one node."""
    most = leaves.agg(F.max("count")).first()[0] or 0
    levels, nodes = [], leaves
    while most > 1 or not levels:
        top = _blocks(nodes).select("tree", F.col("block").alias("index"), "count", F.get(f"level{STRIDE}", F.lit(0)).alias("digest"))
        nodes = store_table(top, "manifest-level")
        levels.append(nodes)
        most = -(-most // _BLOCK)
    return Forest(leaves, levels)


def build_manifest(records: DataFrame, source: str = "source", key: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """Build the manifest of records that have a source, a key and a leaf digest.

    Records of a source are ordered by key, nulls first, repeated keys by leaf; each row is a
    record of its own. Sources are ordered by their bytes, a missing source first. All columns
    come back with the proofs, so leave out texts.
    """
    tree = F.when(F.col(source).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    rows = records.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct(*records.columns).alias("row"))
    rows = store_table(rows, "manifest-records")  # dealing out by ranges reads its input twice
    sources = _grown(_numbered(rows, [F.asc_nulls_first(F.col("row")[key]), F.col("digest").asc()]))
    subroots = sources.levels[-1].select(F.lit("top").alias("tree"), "digest", F.struct(F.col("tree").alias("source")).alias("row"))
    top = _grown(_numbered(subroots, [F.col("row.source").asc()]))
    root = top.levels[-1].first()
    return Manifest(sources, top, root and root["digest"])


def _steps(place: Column) -> Column:
    """The siblings of one node of a block on each level up to the next stored one."""
    steps = []
    for k in range(STRIDE):
        inner = place % ARITY
        before, after = F.slice(f"level{k}", place - inner + 1, inner), F.slice(f"level{k}", place + 2, F.lit(ARITY - 1) - inner)
        steps.append(F.when(F.col(f"size{k}") > 1, F.struct(F.concat_ws("", before).alias("before"), F.concat_ws("", after).alias("after"))))
        place = ((place - inner) / ARITY).cast("int")
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _proven(forest: Forest, above: DataFrame) -> DataFrame:
    """Follow all trees down from their single nodes: ``row``, ``digest``, ``steps``, ``subroot``.

    ``above`` has the steps from each tree's own root upwards.
    """
    for nodes in [*forest.levels[-2::-1], forest.leaves]:
        carried = ["row"] if nodes is forest.leaves else []
        blocks = _blocks(nodes, *carried).join(above.withColumnRenamed("index", "block"), ["tree", "block"])
        each = F.transform("nodes", lambda node, place: F.struct(node.alias("node"), F.concat(_steps(place), F.col("steps")).alias("steps")))
        above = blocks.select("tree", "subroot", F.explode(each).alias("each")).select("tree", "subroot", "each.node.*", "each.steps")
    return above


def proofs(manifest: Manifest) -> DataFrame:
    """Each record with ``subroot``, ``root`` and the ``steps`` of its proof.

    A step holds the digests before and after the node on its level. Columns of the records that
    have one of these three names are left out. No record, no row.
    """
    nothing = F.array().cast(_NO_STEPS).alias("steps")
    top = _proven(manifest.top, manifest.top.levels[-1].select("tree", "index", nothing, F.lit("").alias("subroot")))
    above = top.select(F.col("row.source").alias("tree"), F.lit(0).cast("long").alias("index"), "steps", F.col("digest").alias("subroot"))
    found = _proven(manifest.sources, above)
    kept = [F.col("row")[c].alias(c) for c in manifest.sources.leaves.schema["row"].dataType.names if c not in ("subroot", "root", "steps")]
    return found.select(*kept, "subroot", F.lit(manifest.root).cast("string").alias("root"), "steps")
