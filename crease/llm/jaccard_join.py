"""Near duplicates by an exact join on the Jaccard similarity of word shingles.

Two sets of similarity 0.75 or more share at least three quarters of each, so
they meet within a prefix of a quarter of their shingles under any common order.
Rare shingles come first and are indexed one by one. Where a text has too few of
them, its prefix is extended and frequent shingles are indexed in pairs from
small classes; a pair of texts that link shares such a pair of shingles. What
meets in the index is then verified on the whole sets.

Copies of a set are one vertex. In an index entry of frequent shingles, which can
hold any number of texts, all are first compared with one of them, and only texts
that end up in another component are compared further. So large groups of near
copies take work in proportion to their size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import batch_sets, mix, set_id
from .tables import broadcast_if_small, drop_rows, free_shuffles, join_facts, materialize

#: Shingles in at least this many rows count as frequent.
FREQUENT = 8
#: Keys of a set that every entry remembers, so that two sets that share many keys are paired at few of them.
EARLIER = 8
#: Most frequent shingles that are broadcast, 8 bytes each.
MOST_FREQUENT = 4_000_000
#: Shingles that one task counts.
COUNTED = 4_000_000


def links(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members have a similarity of 0.75 or more."""
    return 100 * shared >= 75 * (a + b - shared)


def least_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fewest common members with which sets of these sizes link."""
    return -((-3 * (a + b)) // 7)


def set_table(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in batch_sets(batch):
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), sizes, pa.array([set_id(s) for s in sets], pa.int64())],
                    names=["doc_id", "n_shingles", "set_id"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n_shingles long, set_id long")


def _codes(shingles: np.ndarray, bits: int) -> np.ndarray:
    """The first 32 + ``bits`` bits of every shingle."""
    return shingles >> np.uint64(32 - bits)


def frequent_shingles(docs: DataFrame, total: int) -> tuple[np.ndarray, int]:
    """Codes of the shingles in ``FREQUENT`` rows or more, and the bits they have.

    All ``total`` shingles of all rows are counted: every task sends them, four
    bytes each, in ranges of about ``COUNTED``, and each range is counted by
    itself. Codes grow with the table, so that few shingles share one; where two
    do, both may count as frequent, which costs time but no link. If more than
    ``MOST_FREQUENT`` are frequent, the limit is doubled until they are not.
    """
    bits = max(4, math.ceil(math.log2(max(total, 1) / COUNTED + 1)) + 1)
    least = FREQUENT

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(held: list[np.ndarray]) -> pa.RecordBatch:
            codes = np.sort(_codes(np.concatenate(held), bits))
            part = (codes >> np.uint64(32)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(codes)]
            low = codes.astype("<u4")
            blocks = [low[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]
            keys = part[cuts[:-1]] if len(codes) else []
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(blocks if len(codes) else [], pa.binary())], names=["part", "codes"]
            )

        held, size = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for _, sets in batch_sets(batch):
                held += sets
                size += sum(map(len, sets))
                if size > COUNTED:
                    yield ranges(held)
                    held, size = [np.empty(0, np.uint64)], 0
        yield ranges(held)

    def count(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        codes = np.sort(np.concatenate([np.frombuffer(b.as_py(), "<u4") for b in blocks.column("codes")]))
        starts = np.flatnonzero(np.r_[True, np.diff(codes) != 0])
        times = np.diff(np.r_[starts, len(codes)])
        often = times >= least
        return pa.table({"code": codes[starts[often]].astype(np.int64) + (key[0].as_py() << 32), "times": times[often]})

    sent = docs.select("text").mapInArrow(send, "part long, codes binary")
    found = materialize(sent.groupBy("part").applyInArrow(count, "code long, times long"), "frequent")
    limit = least
    while found.where(F.col("times") >= limit).count() > MOST_FREQUENT:
        limit *= 2
    codes = found.where(F.col("times") >= limit).select("code").toArrow().column("code")
    return np.sort(codes.to_numpy().astype(np.uint64)), bits


def _classes(size: int) -> list[tuple[int, int]]:
    """Levels at which a set of this size is indexed, each with its number of classes.

    Sizes of sets that link differ by a third at most, so they share a level.
    """
    level = int(math.log(size) / math.log(4 / 3))
    return [(k, max(1, int((4 / 3) ** k / 8))) for k in (level, level + 1)]


def _entries(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Rare shingles of the prefix, the number of all rare ones, and keys of pairs of frequent ones."""
    missed = len(shingles) // 4  # so many members may be missing from a set that links
    rare = shingles[~frequent]
    if len(rare) > missed:
        return rare[: missed + 1], len(rare), np.empty(0, np.uint64)
    common, pairs = shingles[frequent], []
    for level, classes in _classes(len(shingles)):
        kinds = (mix(common ^ np.uint64(level)) % np.uint64(classes)).astype(np.int64)
        order = np.argsort(kinds, kind="stable")
        first = np.r_[True, np.diff(kinds[order]) != 0]
        new = np.empty(len(common), bool)
        new[order] = first  # the first of its class adds nothing to a prefix
        enough = np.searchsorted(np.cumsum(~new), missed - len(rare) + 1) + 1
        for kind in np.unique(kinds[:enough]):
            members = common[:enough][kinds[:enough] == kind]
            i, j = np.triu_indices(len(members), 1)
            pairs.append(mix(mix(members[i] + np.uint64(level)) + members[j]))
    return rare, len(rare), np.concatenate(pairs)


def index_entries(docs: DataFrame, frequent: np.ndarray, bits: int) -> DataFrame:
    """The index: ``key``, the set's ``id`` and ``size``, its members ``before`` the key, whether the key is a pair."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    names = ["key", "id", "size", "before", "paired"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in batch_sets(batch):
                sets = [s for s in sets if len(s)]
                if not sets:
                    continue
                codes = _codes(np.concatenate(sets), bits)
                if len(shared.value):
                    at = np.minimum(np.searchsorted(shared.value, codes), len(shared.value) - 1)
                    common = shared.value[at] == codes
                else:
                    common = np.zeros(len(codes), bool)
                keys, facts = [], []
                at = 0
                for s in sets:
                    rare, n_rare, pairs = _entries(s, common[at : at + len(s)])
                    at += len(s)
                    keys += [rare, pairs]
                    facts.append((set_id(s), len(s), len(rare), n_rare, len(pairs)))
                ids, sizes, rares, before, paired = (np.array(x, np.int64) for x in zip(*facts))
                counts = np.stack([rares, paired], axis=1).ravel()
                places = [x for r, b, p in zip(rares, before, paired) for x in (np.arange(r), np.full(p, b))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys).view(np.int64)),
                        pa.array(np.repeat(np.repeat(ids, 2), counts)),
                        pa.array(np.repeat(np.repeat(sizes, 2), counts).astype(np.int32)),
                        pa.array(np.concatenate(places).astype(np.int32)),
                        pa.array(np.repeat(np.tile([False, True], len(sets)), counts)),
                    ],
                    names=names,
                )

    return docs.select("text").mapInArrow(read, "key long, id long, size int, before int, paired boolean")


def _can_link(a: str, b: str) -> Column:
    """Whether the members that come before a common key leave enough to link."""
    need = F.ceil(3 * (F.col(f"{a}size") + F.col(f"{b}size")) / 7 - 1e-9)
    return (F.col(f"{a}size") - F.col(f"{a}before") >= need) & (F.col(f"{b}size") - F.col(f"{b}before") >= need)


def _rare_pairs(entries: DataFrame) -> DataFrame:
    """Pairs of sets that meet at a rare shingle and can link, each once.

    Fewer than ``FREQUENT`` rows have such a shingle. Entries are sorted by key,
    so partners are compared by shifting the columns 1, 2, ... rows.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((4, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(4)])
            rows = np.concatenate([rest, new], axis=1)
            key, ids, size, before = rows
            last = np.searchsorted(key, key[-1]) if len(key) else 0
            rest, found = rows[:, last:], []
            for shift in range(1, len(key)):
                i = np.flatnonzero((key[shift:] == key[:-shift]))
                if not len(i):
                    break
                j = i + shift
                need = least_shared(size[i], size[j])
                good = (size[i] - before[i] >= need) & (size[j] - before[j] >= need) & (ids[i] != ids[j])
                found.append(np.stack([np.minimum(ids[i], ids[j])[good], np.maximum(ids[i], ids[j])[good]]))
            if found:
                pairs = np.unique(np.concatenate(found, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    keyed = entries.select("key", "id", "size", "before").repartition("key").sortWithinPartitions("key")
    return keyed.mapInArrow(meet, "a long, b long").distinct()


def distinct_sets(sets: DataFrame) -> DataFrame:
    """Every ``set_id`` of a materialised :func:`set_table` with its least ``doc_id`` and how many ``copies`` it has."""
    found = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    return materialize(found, "distinct-sets")


def verify(pairs: DataFrame, docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The ``pairs`` of set ids that link, judged on the whole sets; ``copies`` are the :func:`distinct_sets`."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select(F.col("b").alias("set_id"))).distinct()
    ids = materialize(copies.join(wanted, "set_id", "left_semi").select(F.col("doc_id").alias("id")), "ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in batch_sets(batch, 200):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([set_id(s) for s in found], pa.int64()),
                        pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                    ],
                    names=["id", "members"],
                )

    held = F.col("doc_id").eqNullSafe(F.col("id"))
    texts = docs.select("doc_id", "text").join(broadcast_if_small(ids), held, "left_semi").select("text")
    members = materialize(texts.mapInArrow(read, "id long, members array<long>").dropDuplicates(["id"]), "members")
    left = members.select(F.col("id").alias("a"), F.col("members").alias("of_a"))
    right = members.select(F.col("id").alias("b"), F.col("members").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(links(shared, F.size("of_a"), F.size("of_b"))).select("a", "b")


def near_links(docs: DataFrame, sets: DataFrame, copies: DataFrame) -> DataFrame:
    """Enough linked pairs of set ids to connect all sets that links connect.

    ``sets`` is the materialised :func:`set_table` of ``docs`` and ``copies`` its
    :func:`distinct_sets`. Only documents are indexed whose id stands for a set.
    """
    extra = materialize(sets.select("doc_id").subtract(copies.select("doc_id")), "extra")
    single = docs.select("doc_id", "text").join(broadcast_if_small(extra), "doc_id", "left_anti")
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    frequent, bits = frequent_shingles(single, total)
    free_shuffles(docs.sparkSession)
    entries = index_entries(single, frequent, bits)
    rare_pairs = materialize(_rare_pairs(entries.where("not paired")), "pairs")
    free_shuffles(docs.sparkSession)
    found = materialize(verify(rare_pairs, docs, copies), "links")
    free_shuffles(docs.sparkSession)
    if not len(frequent):
        return found
    copied = copies.select(F.col("set_id").alias("id"), "copies")
    earlier = Window.partitionBy("id").orderBy("key").rowsBetween(-EARLIER, -1)
    paired = entries.where("paired").drop("paired").join(copied, "id")
    paired = materialize(paired.withColumn("earlier", F.collect_list("key").over(earlier)), "entries")
    free_shuffles(docs.sparkSession)
    # Near copies are closest to the text they were made from, which tends to have the most exact copies.
    rank = F.struct((-F.col("copies")).alias("copies"), (F.col("before") / F.col("size")).alias("own"), "id", "size", "before")
    hubs = paired.groupBy("key").agg(F.min(rank).alias("hub"), F.count("*").alias("met")).where("met > 1")
    hubs = hubs.select("key", "met", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("id", "size", "before")])
    hubs = materialize(hubs, "hubs")
    met = join_facts(paired, hubs, "key", "met", paired.count()).where("id != hub_id")
    to_hub = met.where(_can_link("", "hub_")).select(
        F.least("id", "hub_id").alias("a"), F.greatest("id", "hub_id").alias("b")
    )
    found = materialize(found.union(verify(materialize(to_hub.distinct(), "pairs"), docs, copies)), "links")
    parts = connected_components(found)

    def labelled(rows: DataFrame, key: str, name: str) -> DataFrame:
        joined = rows.join(parts.select(F.col("vertex").alias(key), F.col("component").alias(name)), key, "left")
        return joined.withColumn(name, F.coalesce(name, key))

    apart = labelled(labelled(met, "id", "part"), "hub_id", "hub_part").where("part != hub_part")
    apart = apart.select("key", *[F.col(c).alias(f"x_{c}") for c in ("id", "size", "before", "part", "earlier")])
    others = labelled(paired, "id", "part")
    # At the first key that two sets share, none of their earlier keys is the same.
    first = ~F.arrays_overlap("earlier", "x_earlier")
    more = apart.join(others, "key").where((F.col("part") != F.col("x_part")) & _can_link("", "x_") & first)
    more = more.select(F.least("id", "x_id").alias("a"), F.greatest("id", "x_id").alias("b")).distinct()
    return found.union(verify(materialize(more, "pairs"), docs, copies))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a similarity of 0.75 or more.

    Returns for every row ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest ``doc_id`` that links reach, its own included.
    Texts without words, null ones included, link with nothing. Rows of one id
    link by their own texts; other columns are not read. Sets are told apart by
    64-bit hashes.
    """
    sets = materialize(set_table(docs), "sets")
    rows = sets.where("n_shingles > 0")
    copies = distinct_sets(rows)
    parts = connected_components(near_links(docs, rows, copies))
    parts = copies.join(parts, copies["set_id"] == parts["vertex"], "left")
    parts = materialize(parts.select("set_id", "doc_id", "copies", F.coalesce("component", "set_id").alias("part")), "parts")
    firsts = materialize(parts.groupBy("part").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")), "firsts")
    groups = join_facts(parts.drop("doc_id"), firsts, "part", "n", parts.count())
    groups = materialize(groups.select("set_id", "copies", "component_id"), "groups")
    linked = join_facts(rows, groups, "set_id", "copies", rows.count()).select("doc_id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the least ``doc_id`` of each group of near duplicates, its columns unchanged.

    ``docs`` are read several times: pass a stored table.
    """
    rows = docs.withColumn("__from", F.xxhash64("doc_id", "text"))
    found = near_duplicates(rows.select(F.col("__from").alias("doc_id"), "text"))
    found = found.where("n_shingles > 0").groupBy(F.col("doc_id").alias("__from"))
    found = found.agg(F.min("component_id").alias("part"), F.count("*").alias("n"))
    ids = rows.select("__from", "doc_id").distinct()
    found = materialize(found.join(ids, "__from"), "members")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__from")
    first = materialize(found.groupBy("part").agg(F.min(order).alias("first")).select("first.__from"), "firsts")
    gone = materialize(found.join(first, "__from", "left_anti").select("__from"), "near-copies")
    repeated = materialize(found.where("n > 1").join(first, "__from", "left_semi").select("__from"), "repeated")
    return drop_rows(rows, gone, repeated, "__from")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates in the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
