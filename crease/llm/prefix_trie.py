"""The prefix trie of a set of conversations.

Conversations that start with the same turns share a path of nodes from the root.
Turns are given ids and laid out in columns, ``BLOCK`` of them to a row; a longer
conversation goes on in further rows, keyed by the node at which the row before
ends. One ROLLUP over the key and the columns then aggregates all prefixes of all
conversations together, and GROUPING_ID tells how many turns a group has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import join_facts, materialize

#: Turns in a row.
BLOCK = 4
#: Ids of conversations that are joined to one string at a time.
RANGE = 1024

TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]


def _node(key: Column, ids: list[Column]) -> Column:
    """The name of the node that some turns after the node ``key`` lead to."""
    return F.md5(F.concat(key, *ids)) if ids else key


def lay_out(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows of ``BLOCK`` turns for every conversation, at least one.

    Returns ``conv_id``, ``key`` (the node before the row's first turn; the root is
    an empty string), ``before`` (turns up to there), ``size`` (turns of the whole
    conversation) and the columns ``TURNS``, each a struct of ``id`` and ``chars``,
    null after the last turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    said = turns.select("conv_id", F.struct("turn", digest.alias("id"), F.length(text).alias("chars")).alias("said"))
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    if conversations is not None:
        whole = conversations.select("conv_id").distinct().join(whole, "conv_id", "left")
    whole = whole.select(
        "conv_id",
        F.coalesce(F.size("said"), F.lit(0)).alias("size"),
        F.transform("said", lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars"))).alias("said"),
    )
    rows = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / BLOCK).cast("int") - 1, F.lit(0)))

    def following(keys: Column, row: Column) -> Column:
        ids = F.transform(F.slice("said", row * BLOCK + 1, F.lit(BLOCK)), lambda t: t["id"])
        return F.concat(keys, F.array(_node(F.element_at(keys, -1), [F.coalesce(F.array_join(ids, ""), F.lit(""))])))

    keys = F.aggregate(rows, F.array(F.lit("")), following)
    placed = whole.withColumn("keys", keys).select("*", F.explode(rows).alias("row"))
    first = F.col("row") * BLOCK
    columns = [F.get("said", first + i).alias(t) for i, t in enumerate(TURNS)]
    return placed.select("conv_id", F.get("keys", "row").alias("key"), first.alias("before"), "size", *columns)


def roll_up(rows: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate all prefixes of laid-out rows: one row per node, with its ``depth``, ``node``, ``parent`` and ``chars``.

    ``parent`` and ``chars``, the length of the node's last text, are null for the root.
    """
    level = (F.lit(BLOCK) - F.bit_count(F.grouping_id())).alias("level")
    groups = rows.rollup("key", *TURNS).agg(level, F.max("before").alias("before"), *measures)
    ids = [F.col(t)["id"] for t in TURNS]

    def at_level(choice) -> Column:
        return F.coalesce(*[F.when(F.col("level") == i, choice(i)) for i in range(1, BLOCK + 1)])

    root = (F.col("level") == 0) & (F.col("before") == 0)
    return groups.where(root | at_level(lambda i: ids[i - 1]).isNotNull()).select(
        (F.col("before") + F.col("level")).cast("long").alias("depth"),
        F.when(root, F.lit("")).otherwise(at_level(lambda i: _node(F.col("key"), ids[:i]))).alias("node"),
        at_level(lambda i: _node(F.col("key"), ids[: i - 1])).alias("parent"),
        at_level(lambda i: F.col(TURNS[i - 1])["chars"]).alias("chars"),
        "level",
        *[c for c in groups.columns if c not in {"level", "before", "key", *TURNS}],
    )


def _ends(rows: DataFrame) -> DataFrame:
    """For every node at which a conversation ends, the digest of the ids of all that do.

    The ids of a node are joined in ranges of ``RANGE`` and hashed one range after
    the other, so a node at which most conversations end needs no more memory.
    """
    ids = [F.col(t)["id"] for t in TURNS]
    left = F.col("size") - F.col("before")
    node = F.coalesce(*[F.when(left == i, _node(F.col("key"), ids[:i])) for i in range(BLOCK + 1)])
    ended = rows.where(left <= BLOCK).select(node.alias("node"), "conv_id", F.floor(F.col("conv_id") / RANGE).alias("range"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = ended.groupBy("node", "range").agg(joined.alias("ids"))
    schema = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for at, ids_ in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if at == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256()
                digest.update(ids_.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema=schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (node, digest.hexdigest())))], schema=schema)

    placed = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return placed.mapInArrow(hashed, "node string, ends_sha256 string")


def _shared(rows: DataFrame, nodes: DataFrame) -> tuple[DataFrame, list[Column]]:
    """What every conversation adds to the totals of the nodes on its path.

    From some turn on, a conversation is the smallest member of its nodes; these are
    its own, and all texts before them are saved, since a smaller conversation has
    them too. ``leaf`` is 1 if its own nodes end in one without children. ``s1`` and
    so on are the characters saved from each turn of a row to the end.
    """
    own = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf")
    )
    joined = rows.join(own, "conv_id", "left")
    chars = [
        F.when(F.coalesce(F.col("before") + i < F.col("own"), F.lit(True)), F.coalesce(F.col(t)["chars"], F.lit(0))).otherwise(0)
        for i, t in enumerate(TURNS, 1)
    ]
    later = Window.partitionBy("conv_id").orderBy(F.desc("before")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.coalesce(F.sum(sum(chars[1:], chars[0])).over(later), F.lit(0))
    saved = [sum(chars[i:], rest).cast("long").alias(f"s{i + 1}") for i in range(BLOCK)]
    given = joined.select("key", "before", *TURNS, F.coalesce("leaf", F.lit(0)).alias("leaf"), *saved)
    return given, [F.sum("leaf").alias("n_leaves"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(1, BLOCK + 1)]]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``.
    ``conversations`` may add a ``conv_id`` that has no turns. Turns are put in the
    order of their number, null first, and ties in a fixed order; repeated rows all
    stay. A null role or text counts as empty; rows with a null ``conv_id`` are left
    out. Other columns are not read.

    A node stands for the conversations that start with the same turns, its members.
    Returned are ``conv_id``, the smallest member, which with ``depth`` tells nodes
    apart; ``parent_conv_id``; ``n_convs``, members; ``n_children``; ``n_leaves``,
    nodes without children from here on, this one included; ``saved_tokens``, the
    characters from here on that need not be read again because members share them;
    and ``ends_sha256``, the digest of the members that end here. An empty table
    gives no rows.
    """
    known = conversations.where(F.col("conv_id").isNotNull()) if conversations is not None else None
    rows = materialize(lay_out(turns.where(F.col("conv_id").isNotNull()), known), "turns")
    found = materialize(roll_up(rows, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "nodes")
    children = found.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(found.drop("level").join(children, "node", "left").fillna(0, ["n_children"]), "nodes")

    given, measures = _shared(rows, nodes)
    saved = F.coalesce(*[F.when(F.greatest("level", F.lit(1)) == i, F.col(f"s{i}")) for i in range(1, BLOCK + 1)])
    totals = roll_up(given, *measures).select("node", "n_leaves", saved.alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("copies"))
    below = join_facts(nodes.where(F.col("parent").isNotNull()), parents, "parent", "copies", nodes.count()).drop("copies")
    root = nodes.where(F.col("parent").isNull()).withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (
        below.unionByName(root)
        .join(totals, "node")
        .join(_ends(rows), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
