"""Prefix trie of conversations: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns, known by a hash that every further turn extends.
Totals over subtrees are rolled up in bands of depth. Nodes send their values only to ancestors
within their band. The roots of all bands form a tree themselves, as many times less deep as a
band is high, whose totals are found in the same way; they then go to the ancestors in the band
above. A trie of any depth takes few rounds, and no node sends more rows than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAND = 8  # depths in a band
BLOCK_BITS = 10  # 2**10 turns of one conversation are put in order together, about
ID_BITS = 12  # ids that differ in their last 12 bits only are written out together
KEY = ["k1", "k2"]


def order_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns as (``conv``, ``at`` from 1 without gaps, ``k1``, ``k2``, ``chars``), where the keys stand for role and text.

    Null turns come first; equal ones go by role, then text. A null role or text counts as empty.
    Rows without a conversation are left out.
    """
    first = F.lit(-(1 << 62))
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("bigint").alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(F.shiftright(F.col(turn).cast("bigint"), BLOCK_BITS), first).alias("block"),
    )
    in_block = F.row_number().over(Window.partitionBy("conv", "block").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    before = rows.groupBy("conv", "block").agg(F.count("*").alias("n"))
    before = before.withColumn("before", F.sum("n").over(Window.partitionBy("conv").orderBy("block")) - F.col("n")).where("before > 0").drop("n")
    keys = F.xxhash64("role", "text").alias("k1"), F.xxhash64(F.lit(1), "text", "role").alias("k2")
    placed = rows.select("conv", "block", in_block.alias("in_block"), *keys, F.char_length("text").cast("bigint").alias("chars"))
    return placed.join(before, ["conv", "block"], "left").select("conv", (F.col("in_block") + F.coalesce("before", F.lit(0))).alias("at"), *KEY, "chars")


def replace_openings(turns: DataFrame, opening_of: Column, length: Column, longest: int) -> DataFrame:
    """Give every conversation the first turns of another one in place of its own.

    ``opening_of`` and ``length`` say, from ``conv``, whose opening it gets and how many turns that has, ``longest`` at
    most. Fewer are taken if the other conversation is shorter, and none if it is absent. Returns turns as
    ``order_turns`` does, and a row at 0 without keys for every conversation, also for those left without turns.
    """
    openings = turns.where(F.col("at") <= longest).groupBy(F.col("conv").alias("_from")).agg(F.collect_list(F.struct("at", *KEY, "chars")).alias("_turns"))
    taken = F.filter(F.coalesce("_turns", F.array().cast("array<struct<at:bigint,k1:bigint,k2:bigint,chars:bigint>>")), lambda t: t["at"] <= length)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("k1"), F.lit(0).cast("bigint").alias("k2"), F.lit(0).cast("bigint").alias("chars"))
    # Each conversation's first turn stands for it.
    firsts = turns.where("at = 1").select("conv", opening_of.alias("_from")).join(openings, "_from", "left")
    opened = firsts.select("conv", F.inline(F.concat(F.array(start), taken)))
    sizes = openings.select("_from", F.size("_turns").alias("_size"))
    rest = turns.where(F.col("at") > length).withColumn("_from", opening_of).join(sizes, "_from", "left")
    rest = rest.select("conv", (F.col("at") - length + F.least(length, F.coalesce("_size", F.lit(0)))).alias("at"), *KEY, "chars")
    return opened.unionByName(rest)


def _prefix_keys(turns: DataFrame) -> DataFrame:
    """Replace the keys of turns by those of the sequences that end with them, and add the keys ``p1``, ``p2`` one turn before."""
    own = {"k1": F.xxhash64("at", *KEY), "k2": F.xxhash64("k2", "k1", "at")}
    rows = turns.select("conv", "at", F.shiftright("at", BLOCK_BITS).alias("block"), "chars", *(F.when(F.col("at") > 0, h).otherwise(F.lit(0)).alias(k) for k, h in own.items()))
    earlier = rows.groupBy("conv", "block").agg(*(F.bit_xor(k).alias(k) for k in KEY))
    until = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = earlier.select("conv", "block", *(F.bit_xor(k).over(until).alias(f"before_{k}") for k in KEY)).where("block > 0")
    within = Window.partitionBy("conv", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("conv", "block", "at", "chars", *KEY, *(F.bit_xor(k).over(within).alias(f"run_{k}") for k in KEY)).join(earlier, ["conv", "block"], "left")
    whole = {k: F.col(f"run_{k}").bitwiseXOR(F.coalesce(f"before_{k}", F.lit(0))) for k in KEY}
    return rows.select("conv", "at", "chars", *(whole[k].alias(k) for k in KEY), *(F.when(F.col("at") > 0, whole[k].bitwiseXOR(F.col(k))).alias(p) for k, p in zip(KEY, ("p1", "p2"))))


def roll_up(steps: DataFrame, nodes: DataFrame, values: list[str], band: int = BAND) -> DataFrame:
    """Sums of ``values`` over the subtree of every node.

    ``steps`` lists the nodes on the way of each conversation (``conv``, ``depth``, ``k1``, ``k2``), ``nodes`` each
    node once with its parent's keys ``p1``, ``p2`` (null at the root) and the values.
    """
    def summed(rows):
        return rows.groupBy("up").agg(*(F.sum(v).alias(v) for v in values)).select("up.*", *values)

    in_band = Window.partitionBy("conv", F.floor(F.col("depth") / band)).orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ways = steps.select("depth", *KEY, F.collect_list(F.struct(*KEY)).over(in_band).alias("way")).groupBy(*KEY).agg(F.max("depth").alias("depth"), F.any_value("way").alias("way"))
    placed = nodes.join(ways, KEY).checkpoint()
    totals = summed(placed.select(F.explode("way").alias("up"), *values))
    if placed.where(F.col("depth") >= band).isEmpty():
        return totals
    totals = totals.checkpoint()
    tops = placed.where(F.col("depth") % band == 0).select(*KEY, "p1", "p2")
    above = placed.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("way").alias("above"))
    tops = tops.join(above, ["p1", "p2"], "left").select(*KEY, "above").checkpoint()
    parents = tops.select(*KEY, F.col("above")[0].k1.alias("p1"), F.col("above")[0].k2.alias("p2"))
    lower = roll_up(steps.where(F.col("depth") % band == 0).withColumn("depth", (F.col("depth") / band).cast("bigint")), parents.join(totals, KEY), values, band)
    below = lower.join(tops, KEY).select(F.explode("above").alias("up"), *values)
    return summed(totals.select(F.struct(*KEY).alias("up"), *values).unionByName(below))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's ids; the rows of a node follow each other in order."""
    node, digest = None, None
    schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "ids"))):
            if (k1, k2) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (k1, k2), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*node, digest.hexdigest()), schema)], schema=schema)


def _ends(steps: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order with commas between them."""
    last = steps.groupBy("conv").agg(F.max(F.struct("depth", *KEY)).alias("last")).select("conv", "last.k1", "last.k2")
    ids = last.groupBy(*KEY, F.shiftright("conv", ID_BITS).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    return ids.repartition(*KEY).sortWithinPartitions(*KEY, "part").mapInArrow(_digests, "k1 bigint, k2 bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, band: int = BAND) -> DataFrame:
    """All nodes of the trie of conversations, the empty opening included, one row each.

    ``turns`` is as ``replace_openings`` returns it. Conversations that start with a node's turns are its members.
    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id`` the parent's ``conv_id``
    (null at the root), ``n_convs`` and ``n_children`` count members and children, ``n_leaves`` the childless nodes below or
    at the node. ``saved_tokens`` sums, over the same nodes, the characters of a node's last text times its members but one:
    what is saved by keeping shared turns once. ``ends_sha256`` digests the ids of the members without further turns.
    An empty table gives an empty result.
    """
    rows = _prefix_keys(turns).withColumnRenamed("at", "depth").checkpoint()
    nodes = rows.groupBy(*KEY).agg(
        F.min("conv").alias("conv_id"), F.max("depth").alias("depth"), F.max("p1").alias("p1"), F.max("p2").alias("p2"), F.count("*").alias("n_convs"), F.max("chars").alias("chars")
    ).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, KEY, "left").fillna(0, ["n_children"]).withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")).checkpoint()
    steps = rows.select("conv", "depth", *KEY)
    totals = roll_up(steps, nodes.select(*KEY, "p1", "p2", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"], band)
    parents = nodes.where("n_children > 0").select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_leaves", "saved_tokens").join(totals, KEY).join(_ends(steps), KEY, "left").join(parents, ["p1", "p2"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
