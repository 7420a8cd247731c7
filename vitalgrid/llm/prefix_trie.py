"""A trie of the turns that conversations begin with.

Conversations are first grouped by blocks of several turns: the digest of a block
and of all turns before it tells which conversations share it. A block that follows
its predecessor alone is a plain chain of turns. Only where blocks diverge are their
different versions, not the conversations, taken apart turn by turn.

The digest of a run of turns is a sum of hashes of each turn and its place. So the
digests of all prefixes are running sums, and a conversation of any length is spread
over many tasks.

What a subtree holds is added up without walking the trie. Every node belongs to the
smallest conversation through it, and the nodes below belong to conversations that
pass through as well, so sums per conversation give sums per subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.storage import stored
from vitalgrid.operators.sequence import ordered_positions

#: Turns in a block.
BLOCK_TURNS = 4
#: Conversation ids joined into one text before they are hashed in order.
IDS_AT_ONCE = 2048


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Digests of the turns (conv_id, turn, role, text) in the order of each conversation.

    Returns ``conv_id``, ``place`` from 0 on, the 64-bit hashes ``high`` and ``low`` of
    role and text, ``size``, the UTF-8 bytes of the text, and ``n_turns``, the turns of
    the conversation. Turns without a number come first; turns of one number are
    ordered by their hashes. A NULL role or text counts as empty."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("high"),
        F.xxhash64(F.lit(2), role, text).alias("low"),
        F.octet_length(text).cast("long").alias("size"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("high").asc(), F.col("low").asc()]
    placed = ordered_positions(hashed, ["conv_id"], order, group_size="n_turns")
    return placed.select("conv_id", (F.col("position") - 1).alias("place"), "high", "low", "size", "n_turns")


def node(high: Column, low: Column) -> Column:
    """Key of the node that a prefix with these sums leads to."""
    return F.unhex(F.md5(F.concat_ws(",", high.cast("string"), low.cast("string"))))


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Blocks of each conversation with the sums of all turns before them."""
    place = F.col("place")
    hashes = [F.xxhash64(place, name).cast("decimal(20,0)").alias(name) for name in ("high", "low")]
    blocks = (
        turns.select("conv_id", F.expr(f"place div {BLOCK_TURNS}").alias("block"), place, *hashes, "size")
        .groupBy("conv_id", "block")
        .agg(
            F.sum("high").alias("high"),
            F.sum("low").alias("low"),
            F.sum("size").alias("size"),
            F.array_sort(F.collect_list(F.struct("place", "high", "low", "size"))).alias("turns"),
        )
    )
    sums = [(name, f"{name}_after") for name in ("high", "low", "size")]
    blocks = ordered_positions(blocks, ["conv_id"], [F.col("block").asc()], running=sums)
    before = [(F.col(after) - F.col(name)).alias(f"{name}_before") for name, after in sums]
    return blocks.select(
        "conv_id", "block", "turns", *before, node(F.col("high_after"), F.col("low_after")).alias("last_node")
    )


def grouped_nodes(blocks: DataFrame, sums: list[str]) -> DataFrame:
    """Nodes below the root: ``node``, ``parent``, ``depth``, ``size`` of the last turn and
    ``before`` of those above, ``n_convs``, ``first``, the smallest conversation with its
    own values, and the ``sums`` of these over all conversations of the node."""
    totals = [F.sum(name).alias(name) for name in sums]
    versions = blocks.groupBy("block", "high_before", "low_before", "last_node").agg(
        F.count(F.lit(1)).alias("n_convs"),
        F.min(F.struct("conv_id", *sums)).alias("first"),
        F.first("turns").alias("turns"),
        F.first("size_before").alias("size_before"),
        *totals,
    )
    versions = versions.withColumn("from_node", node(F.col("high_before"), F.col("low_before")))
    alone = versions.groupBy("from_node").agg(F.count(F.lit(1)).alias("versions")).where("versions = 1")

    def step(state: Column, turn: Column) -> Column:
        high, low = ((state[name] + turn[name]).cast("decimal(38,0)") for name in ("high", "low"))
        reached = F.struct(
            node(high, low).alias("node"),
            state["node"].alias("parent"),
            (turn["place"] + 1).alias("depth"),
            turn["size"].alias("size"),
            state["before"].alias("before"),
        )
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            reached["node"].alias("node"),
            (state["before"] + turn["size"]).alias("before"),
            F.concat(state["nodes"], F.array(reached)).alias("nodes"),
        )

    nothing = "array<struct<node:binary,parent:binary,depth:bigint,size:bigint,before:bigint>>"
    start = F.struct(
        F.col("high_before").cast("decimal(38,0)").alias("high"),
        F.col("low_before").cast("decimal(38,0)").alias("low"),
        F.col("from_node").alias("node"),
        F.col("size_before").cast("bigint").alias("before"),
        F.array().cast(nothing).alias("nodes"),
    )

    def by_turn(rows: DataFrame) -> DataFrame:
        nodes = rows.select(
            F.explode(F.aggregate("turns", start, step, lambda state: state["nodes"])).alias("at"),
            "n_convs", "first", *sums,
        )
        return nodes.select("at.*", "n_convs", "first", *sums)

    diverging = by_turn(versions.join(alone, "from_node", "left_anti"))
    merged = diverging.groupBy("node", "parent", "depth", "size", "before").agg(
        F.sum("n_convs").alias("n_convs"), F.min("first").alias("first"), *totals
    )
    return by_turn(versions.join(alone, "from_node", "left_semi")).unionByName(merged)


def trie_of(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and ends of the trie of ``turns``, as ``ordered_turns`` returns them.

    ``conversations`` holds every ``conv_id``, also of those without a turn.

    The nodes have ``node``, a key; ``conv_id``, the smallest conversation through it;
    ``depth``, its number of turns; ``parent_conv_id``, NULL for the root; ``n_convs``;
    ``n_children``; ``n_leaves``, the nodes of its subtree without children; and
    ``saved_bytes``, what its subtree saves by storing each shared text once. The ends
    have the ``node`` that each ``conv_id`` ends at. No conversation, no node."""
    root = node(F.lit(0), F.lit(0))
    blocks = stored(turn_blocks(turns))
    found = stored(grouped_nodes(blocks, []).select("node", "parent", F.col("first.conv_id").alias("conv_id"), "size"))
    children = found.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))

    # What each conversation has in all, and what the nodes that belong to it have.
    owned = found.join(children, "node", "left").groupBy("conv_id").agg(
        F.sum("size").alias("owned_bytes"), F.count(F.when(F.col("n_children").isNull(), 1)).alias("leaves")
    )
    whole = turns.groupBy("conv_id").agg(F.sum("size").alias("all_bytes"))
    values = ["all_bytes", "owned_bytes", "leaves"]
    of_conversation = stored(
        conversations.select("conv_id").distinct().join(whole, "conv_id", "left").join(owned, "conv_id", "left").fillna(0, values)
    )
    nodes = grouped_nodes(blocks.join(of_conversation, "conv_id"), values)

    top = of_conversation.agg(
        F.count(F.lit(1)).alias("n_convs"),
        F.min(F.struct("conv_id", *values)).alias("first"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in values],
    ).where("n_convs > 0")
    top = top.select(
        root.alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("before"), "*",
    )
    parents = found.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parents = parents.unionByName(top.select(F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id")))
    nodes = nodes.unionByName(top).join(children, "node", "left").join(parents, "parent", "left")

    # The smallest conversation also has turns above the node, which its subtree lacks.
    shared = F.col("all_bytes") - F.col("n_convs") * F.col("before")
    once = F.col("owned_bytes") - F.col("first.owned_bytes") + F.col("first.all_bytes") - F.col("before")
    nodes = nodes.select(
        "node",
        F.col("first.conv_id").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.greatest("leaves", F.lit(1)).alias("n_leaves"),
        (shared - once).cast("long").alias("saved_bytes"),
    )
    last = turns.where("place = n_turns - 1").select("conv_id", F.expr(f"place div {BLOCK_TURNS}").alias("block"))
    ends = blocks.join(last, ["conv_id", "block"]).select("conv_id", F.col("last_node").alias("node"))
    ends = of_conversation.select("conv_id").join(ends, "conv_id", "left")
    return nodes, ends.select(F.coalesce("node", root).alias("node"), "conv_id")


def prefix_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and ends of the trie of a table of turns (conv_id, turn, role, text).

    See ``trie_of`` for the results and ``ordered_turns`` for NULLs and ties. Rows
    without a ``conv_id`` belong to no conversation; repeated rows are turns of their
    own; other columns are ignored. An empty table gives no rows."""
    placed = ordered_turns(turns)
    return trie_of(placed, placed.select("conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at a node, rising and joined by commas.

    Ids are joined in stretches first, and each digest reads these in order, one after
    the other, so a node at which very many conversations end needs no more memory."""
    stretches = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("stretch")).agg(
        F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))).alias("ids")
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for rows in batches:
            done = []
            for key, ids in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                if key != at:
                    done += [(at, digest.hexdigest())] if digest else []
                    at, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ids_sha256": d} for n, d in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"node": at, "ids_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("node", pa.binary()), ("ids_sha256", pa.string())])
    ordered = stretches.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
    return ordered.mapInArrow(digests, "node binary, ids_sha256 string")
