"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

SuperMinHash lets every set element visit the signature's slots in a random order of its
own, at ranks 0, 1, 2, ...; a slot keeps the smallest rank and random part it has seen. The
ranks of one element never collide, which lowers the variance of the estimate, and once all
slots are filled no later rank can win, so work stops early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.shingles import mix, overlap, shingle_set
from ledgerlint.operators.components import connected_components
from ledgerlint.session import store_table
from ledgerlint.sources.tables import read_table

#: Links need 100 * shared shingles >= SIMILARITY * all shingles of both documents.
SIMILARITY = 75
#: A pair at the threshold shares no band with probability (1 - 0.75**ROWS)**BANDS = 2e-5.
BANDS, ROWS = 40, 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_GROUP = 60_000
#: Equal slots, of BANDS * ROWS, below which a pair is no link: at the threshold 150 are expected,
#: and fewer than this come up once in two million pairs.
LIKELY_SLOTS = 120
BLOCK = 256
FILTER_BITS = 1 << 25
_LIKELY = pa.schema({"task": pa.int64(), "rep": pa.int64(), "set_low": pa.int64(), "partners": pa.list_(pa.int64())})


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets, one row of ``slots`` values for each."""
    size = len(sets)
    out = np.full(size * slots, _EMPTY)
    element = np.concatenate(sets)
    base = np.repeat(np.arange(size) * slots, [len(s) for s in sets])
    order = None
    for rank in range(slots):
        draw = mix(element + np.uint64((rank * 0xA0761D6478BD642F + 1) % 2**64))
        pick = rank + (((draw >> np.uint64(32)) * np.uint64(slots - rank)) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(element))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        np.minimum.at(out, base + slot, (np.uint64(rank) << np.uint64(32)) | (draw & _LOW))
        unfilled = (out.reshape(size, slots) == _EMPTY).any(axis=1)
        if not unfilled.any():
            break
        active = unfilled[base // slots]
        if order is None:
            element, base, pick = element[active], base[active], pick[active]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(element), 1))
            order[np.arange(len(element)), pick] = 0
        elif 2 * np.count_nonzero(active) < len(active):
            element, base, order = element[active], base[active], order[active]
    return out.reshape(size, slots)


def _bands(signed: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; equal hashes mean equal bands."""
    rows = signed.reshape(-1, BANDS, ROWS)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
    for i in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return key.view(np.int64)


def _groups(texts: Iterator[str | None]) -> Iterator[list[np.ndarray]]:
    """Shingle sets in runs of a bounded number of shingles, so that memory stays flat."""
    run, size = [], 0
    for text in texts:
        shingles = shingle_set(text)
        run.append(shingles)
        size += len(shingles)
        if size >= _GROUP:
            yield run
            run, size = [], 0
    if run:
        yield run


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        done = 0
        for run in _groups(batch["text"]):
            ids = batch["doc_id"].iloc[done : done + len(run)]
            done += len(run)
            filled = [s for s in run if len(s)]
            signed = signatures(filled, BANDS * ROWS) if filled else np.empty((0, BANDS * ROWS), np.uint64)
            bands, marks = iter(_bands(signed)), iter(signed.astype(np.uint8))
            digests = [xxhash.xxh3_128_intdigest(s.tobytes()) if len(s) else 0 for s in run]
            yield pd.DataFrame({
                "doc_id": ids.astype("Int64"),
                "n_shingles": [len(s) for s in run],
                "set_high": np.array([d >> 64 for d in digests], np.uint64).view(np.int64),
                "set_low": np.array([d & 0xFFFFFFFFFFFFFFFF for d in digests], np.uint64).view(np.int64),
                "bands": [next(bands) if len(s) else None for s in run],
                "marks": [next(marks).tobytes() if len(s) else None for s in run],
            })


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep pairs whose full shingle sets are similar enough."""
    seen, hub = None, None
    for batch in batches:
        keep = []
        for text, set_low, hub_text, hub_low in zip(batch["text"], batch["set_low"], batch["hub_text"], batch["hub_low"]):
            if seen is None or hub_text != seen:
                seen, hub = hub_text, shingle_set(hub_text)
            mine = shingle_set(text)
            keep.append(_alike(mine, hub) and _low(mine) == set_low and _low(hub) == hub_low)
        yield batch.loc[keep, ["src", "dst"]]


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    shared = overlap(a, b)
    return 100 * shared >= SIMILARITY * (len(a) + len(b) - shared)


def _low(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_128_intdigest(shingles.tobytes()) & 0xFFFFFFFFFFFFFFFF).astype(np.int64))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) among candidate pairs (``src``, ``src_low``, ``dst``, ``dst_low``)."""
    mine = texts.select(F.col("doc_id").alias("dst"), "text")
    hubs = texts.select(F.col("doc_id").alias("src"), F.col("text").alias("hub_text"))
    joined = pairs.join(mine, "dst").join(hubs, "src")
    rows = joined.select("src", "dst", "text", F.col("dst_low").alias("set_low"), "hub_text", F.col("src_low").alias("hub_low"))
    return rows.mapInPandas(_confirm, "src long, dst long")


def _pairs(members: DataFrame, hub: str) -> DataFrame:
    """Candidate pairs of a member and a hub (a struct of ``rep`` and ``set_low``) each."""
    ends = [F.col(f"{hub}.rep").alias("src"), F.col(f"{hub}.set_low").alias("src_low"), F.col("rep").alias("dst"), F.col("set_low").alias("dst_low")]
    return members.select(*ends).distinct()


def _open_members(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Members, with their components, of buckets that hold more than one component."""
    labels = connected_components(links).withColumnRenamed("node", "rep")
    labelled = shared.join(labels, "rep", "left").select("band", "rep", "set_low", F.coalesce("component", "rep").alias("component"))
    split = labelled.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b").select("band")
    return store_table(labelled.join(split, "band"), "open")


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of two blocks, each with the partners that its signature allows a link with.

    Only pairs across components count, and each only in the first band that both share.
    Blocks are unpacked one pair at a time, so memory does not grow with the batch.
    """
    for batch in batches:
        found = []
        for task, band, left, right in zip(*map(batch.column, ("task", "band", "left", "right"))):
            reps, set_lows, components, marks, keys = _columns(right.values)
            rows = []
            for rep, set_low, component, own_marks, own_keys in zip(*_columns(left.values)):
                shared = keys == own_keys
                fits = (shared.argmax(axis=1) == np.flatnonzero(own_keys == _key(band.as_py()))[0]) & (components != component)
                fits[fits] = (marks[fits] == own_marks).sum(axis=1) >= LIKELY_SLOTS
                if fits.any():
                    rows.append((task.as_py(), rep, set_low, reps[fits]))
                    rows += [(task.as_py(), r, low, []) for r, low in zip(reps[fits], set_lows[fits])]
            out = pd.DataFrame(rows, columns=_LIKELY.names)
            found.append(out[(out["partners"].str.len() > 0) | ~out.duplicated(["task", "rep"])])
        if found:
            yield pa.RecordBatch.from_pandas(pd.concat(found), _LIKELY, preserve_index=False)


def _key(band: int) -> int:
    return band & 0x7FFFFFFF


def _columns(members: pa.StructArray) -> tuple[np.ndarray, ...]:
    """Ids, set hashes, components, signature marks and band keys, one row for each member."""
    numbers = [members.field(name).to_numpy() for name in ("rep", "set_low", "component")]
    marks = np.frombuffer(b"".join(members.field("marks").to_pylist()), np.uint8).reshape(len(members), BANDS * ROWS)
    return *numbers, marks, members.field("keys").flatten().to_numpy().reshape(len(members), BANDS)


def _confirm_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among the members of each row that are named as each other's partners."""
    for batch in batches:
        rows = []
        for members in batch["members"]:
            sets = {}
            for m in members:
                if m["rep"] not in sets:
                    shingles = shingle_set(m["text"])
                    if _low(shingles) == m["set_low"]:
                        sets[m["rep"]] = shingles
            for m in members:
                rows += [(m["rep"], p) for p in m["partners"] if m["rep"] in sets and p in sets and _alike(sets[m["rep"]], sets[p])]
        yield pd.DataFrame(rows, columns=["src", "dst"])


def _across(apart: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links within a bucket but across components.

    Buckets are compared in pairs of blocks of about ``BLOCK`` members: by signature first, and
    on full texts where that allows a link. Pairs never become rows, and no bucket is one
    task's work.
    """
    sizes = apart.groupBy("band").count().filter(F.col("count") > 2)  # of two, one has met the other as its hub
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    members = apart.join(sizes.select("band", blocks.alias("blocks")), "band").join(signed, "rep")
    member = F.struct("rep", "set_low", "component", "marks", "keys").alias("member")
    members = members.select("band", "blocks", F.pmod(F.xxhash64("rep"), "blocks").cast("int").alias("block"), member)
    both = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first, second = F.least("block", "other"), F.greatest("block", "other")
    side = both.withColumn("task", F.xxhash64("band", first, second)).groupBy("task", "band")
    left, right = (F.collect_list(F.when(place, F.col("member"))) for place in (F.col("block") <= F.col("other"), F.col("block") >= F.col("other")))
    likely = side.agg(left.alias("left"), right.alias("right")).mapInArrow(_likely, "task long, rep long, set_low long, partners array<long>")
    likely = store_table(likely, "likely")
    told = likely.join(texts.withColumnRenamed("doc_id", "rep"), "rep")
    grouped = told.groupBy("task").agg(F.collect_list(F.struct("rep", "set_low", "partners", "text")).alias("members"))
    return grouped.select("members").mapInPandas(_confirm_blocks, "src long, dst long")


def _texts_of(reps: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents that may be among ``reps``, sorted out before their texts are moved.

    A bitmap of fixed size marks the hashes of the wanted ids. It lets some other documents
    through, more of them the fuller it is; the joins that follow drop those.
    """

    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))

    word, bit = F.floor(place("rep") / 64).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place("rep") % 64).cast("int"))
    words = reps.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    # The bitmap has at most FILTER_BITS / 64 rows, whatever the size of the tables.
    marked = docs.withColumn("_word", F.floor(place("doc_id") / 64)).join(F.broadcast(words), "_word")
    return marked.filter(F.getbit("_bits", (place("doc_id") % 64).cast("int")) == 1).select(*docs.columns)


def _links(members: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links that connect all distinct sets which share a band and are alike.

    ``members`` has ``band``, ``rep``, ``set_low``. A bucket first compares everyone with one
    hub only, so a large group of near copies costs as many comparisons as it has members.
    Only where that leaves several components in a bucket are its other pairs looked at.
    """
    hubs = members.groupBy("band").agg(F.min(F.struct("rep", "set_low")).alias("hub"), F.max("rep").alias("last"))
    hubs = hubs.filter(F.col("hub.rep") < F.col("last")).select("band", "hub")
    shared = store_table(members.join(hubs, "band"), "buckets")
    ends = [F.col("hub.rep").alias("src"), F.col("hub.set_low").alias("src_low"), F.col("rep").alias("dst"), F.col("set_low").alias("dst_low")]
    texts = _texts_of(shared.select("rep"), texts)
    tested = shared.filter(F.col("rep") != F.col("hub.rep")).select(*ends).distinct()
    links = store_table(_verified(tested, texts), "links")
    return links.unionByName(_across(_open_members(shared.drop("hub"), links), signed, texts))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose 5-word shingles are at least 75 % alike.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the group) and
    ``kept`` (true for that document), one row for each input row. Other columns are not
    read. Documents without text or words form groups of their own, as do rows without an
    id, which stay with a null group. Equal texts are one node of the graph, however many
    there are. Rows that repeat an id count as one document. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>, marks binary"
    sketches = store_table(docs.mapInPandas(_sketch, schema), "sketches")
    usable = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    key = ["set_high", "set_low"]
    sets = store_table(usable.groupBy(*key).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("marks").alias("marks")), "sets")
    members = sets.select("rep", "set_low", F.explode("bands").alias("band"))
    signed = sets.select("rep", "marks", F.transform("bands", lambda b: b.bitwiseAND(0x7FFFFFFF).cast("int")).alias("keys"))
    links = store_table(_links(members, signed, docs), "links")
    labels = connected_components(links).withColumnRenamed("node", "rep")
    grouped = sets.select(*key, "rep", "copies").join(labels, "rep", "left").filter((F.col("copies") > 1) | F.col("component").isNotNull())
    groups = grouped.select(*key, F.coalesce("component", "rep").alias("component"))
    out = sketches.drop("bands", "marks").join(groups, key, "left")
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", found.alias("component_id"), F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near copies; the one with the smallest id stays."""
    dropped = near_duplicate_groups(docs).filter(~F.col("kept"))
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
