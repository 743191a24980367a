"""Similarity join of documents on word n-grams, by prefix trees.

Two documents link if the Jaccard similarity of their n-gram sets reaches a threshold. The join
is exact. Of documents with equal sets only the first is compared; the others link with it. It works
in three steps:

1. *Candidates.* N-grams are ordered by hash, and the order is cut into slices. Similar sets of
   about the same size differ in few n-grams, so with enough slices they agree on some two that lie
   close together. Documents that share two such slices are candidates; connected ones form a group.
   Each level of set sizes has its own groups, and every set belongs to two levels.
2. *Prefix trees.* A group's sets, with the n-grams most common there first, share long prefixes in
   a tree. One walk carries the overlaps of all documents down the tree, so a shared prefix is
   counted once, and leaves a subtree when the lengths that remain can't reach the threshold.
3. *Large groups* are dealt to many trees, each with a few documents common to all of them.
   Documents that stay apart from the bulk of their group are then compared with all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm import text_blocks as tb
from marketgrid.llm.components import connected_components, local_roots

WORDS = 5
PERCENT = 80
TREE_DOCS = 1000  # documents in one prefix tree
COMMON_DOCS = 8  # documents of a large group that all its trees hold, about
PART_GRAMS = 3_000_000  # n-grams of a level whose keys one task compares, about
MAX_BROADCAST_GROUPS = 500_000
MAX_BROADCAST_DOCS = 500_000
SLICE_DOCS = 2000  # documents whose keys are held at once
_INDEX_BITS = 24  # low bits of a packed key: which document of its row it belongs to


def gram_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct word n-grams; a text of fewer words is one n-gram, one without words none."""
    for block in tb.blocks(texts):
        found = block.words(tb.SPACED_WORDS)
        hashes = tb.SpanHash(tb.mix(tb.SpanHash(tb.LOWER_VALUES[block.data])(found.starts, found.ends)))
        for first, last in zip(found.first[:-1], found.first[1:]):
            starts = np.arange(first, max(last - words + 1, min(first + 1, last)))
            yield np.unique(tb.mix(hashes(starts, np.minimum(starts + words, last))))


def _levels(percent: int, largest: int) -> list[int]:
    """Set sizes at which levels start; similar sets lie at most one level apart."""
    sizes = [1]
    while sizes[-1] <= largest:
        sizes.append(max(sizes[-1] + 1, -(-sizes[-1] * 100 // percent)))
    return [*sizes, max(sizes[-1] + 1, -(-sizes[-1] * 100 // percent))]


def slice_keys(grams: np.ndarray, percent: int = PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """Keys of a set at each of its two levels; it shares one at least with every similar set.

    Slices come in blocks of three. So many agree in similar sets that some block has two that do;
    every two slices of a block therefore make a key.
    """
    levels = _levels(percent, len(grams))
    own = int(np.searchsorted(levels, len(grams), "right")) - 1
    mixed = tb.mix(grams)
    for level in (own, own + 1):
        # Similar sets, the smaller one below this level's start, differ in no more n-grams than this.
        differ = int(Fraction(100 - percent, percent) * (levels[level] - 1))
        if not differ:
            yield level, tb.mix(mixed.sum(keepdims=True) ^ np.uint64(level))
            continue
        blocks = (differ + 4) // 2 + differ // 60
        slices = 3 * blocks
        at = (((grams >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        sums = np.zeros(slices, np.uint64)
        sums[at[starts]] = np.add.reduceat(mixed, starts)
        empty = (sums == 0).reshape(-1, 3)
        sums = tb.mix(sums ^ tb.mix(np.uint64(level << 32) + np.arange(slices, dtype=np.uint64))).reshape(-1, 3)
        # Two empty slices say nothing, unless similar sets may agree on nothing else.
        needed = np.maximum(1, empty.sum(axis=1)).sum() >= slices - differ
        yield level, np.concatenate([tb.mix(sums[:, i] + sums[:, j])[needed | ~(empty[:, i] & empty[:, j])] for i, j in ((0, 1), (0, 2), (1, 2))])


def _planes(values: np.ndarray) -> bytes:
    """The values' bytes, all first ones before all second ones: so those that hardly differ compress to little."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _spread_keys(parts: int, words: int, percent: int):
    """For each slice of documents, level and part of the key space, one row of packed keys and the documents they belong to."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE_DOCS) for b in batches for at in range(0, len(b), SLICE_DOCS)):
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            keys, owner, levels = [], [], []
            for i, grams in enumerate(gram_sets(batch.column(1), words)):
                if not len(grams):
                    continue
                for level, own in slice_keys(grams, percent):
                    keys.append(own)
                    owner.append(np.full(len(own), i))
                    levels.append(np.full(len(own), level))
            if not keys:
                continue
            key, who, level = np.concatenate(keys), np.concatenate(owner), np.concatenate(levels)
            part = (key % np.uint64(parts)).astype(np.int64) + level * parts
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(part.max() + 2))
            out = []
            for p in np.flatnonzero(np.diff(ends)):
                at = order[ends[p] : ends[p + 1]]
                used, index = np.unique(who[at], return_inverse=True)
                packed = tb.mix(key[at]) >> np.uint64(_INDEX_BITS) << np.uint64(_INDEX_BITS) | index.astype(np.uint64)
                out.append((int(p) // parts, int(p) % parts, _planes(docs[used]), _planes(packed)))
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["level", "part", "docs", "keys"])

    return rows


def _shared_keys(table: pa.Table) -> pa.Table:
    """Links of a level's part: each document with the smallest one that its keys lead to."""
    docs, keys = [], []
    for own, packed in zip(*(table.column(c).to_pylist() for c in ("docs", "keys"))):
        packed = _from_planes(packed)
        docs.append(_from_planes(own).view("<i8")[(packed & np.uint64((1 << _INDEX_BITS) - 1)).astype(np.int32)])
        keys.append(packed >> np.uint64(_INDEX_BITS))
    key, doc = np.concatenate(keys), np.concatenate(docs)
    often, _ = tb.repeated(key)
    key, doc = key[often], doc[often]
    known, at = np.unique(doc, return_inverse=True)
    order = np.lexsort((at, key))
    key, at = key[order], at[order]
    same = key[1:] == key[:-1]
    root = local_roots(len(known), at[:-1][same], at[1:][same])
    linked = np.flatnonzero(root != np.arange(len(known)))
    return pa.table({"a": known[linked], "b": known[root[linked]], "level": pa.repeat(table["level"][0], len(linked))})


def tree_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links (i, j) that connect all similar sets, found in one walk down their prefix tree."""
    sizes = np.array([len(s) for s in sets])
    grams, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = count[gram] > 1  # others never overlap; they only count in the sizes
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(grams))
    gram, owner = rank[gram[shared]], owner[shared]
    holders = owner[np.argsort(gram, kind="stable")]  # documents by n-gram
    holders_at = np.concatenate(([0], np.cumsum(np.bincount(gram, minlength=len(grams)))))
    order = np.lexsort((gram, owner))
    paths = np.split(gram[order], np.searchsorted(owner[order], np.arange(1, len(sets))))
    docs = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    common = [0]
    for a, b in zip(docs, docs[1:]):
        n = min(len(paths[a]), len(paths[b]))
        differ = np.flatnonzero(paths[a][:n] != paths[b][:n])
        common.append(int(differ[0]) if len(differ) else n)
    common = np.array(common)

    links = []
    nodes = [(0, len(docs), 0, np.zeros(len(sets), np.int64))]
    while nodes:
        low, high, depth, overlap = nodes.pop()
        path = paths[docs[low]]
        until = int(common[low + 1 : high].min()) if high - low > 1 else len(path)
        step = path[depth:until]
        n = holders_at[step + 1] - holders_at[step]
        at = np.repeat(holders_at[step] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum()) if len(step) else np.zeros(0, int)
        overlap = overlap + np.bincount(holders[at], minlength=len(sets))
        below = docs[low:high]
        rest = max(len(paths[i]) for i in below) - until
        reach = np.minimum(overlap + rest, sizes)
        if not (100 * reach >= percent * (sizes + sizes[below].min() - reach)).any():
            continue
        while low < high and len(paths[docs[low]]) == until:
            i = docs[low]
            similar = np.flatnonzero(100 * overlap >= percent * (sizes + sizes[i] - overlap))
            links += [(i, int(j)) for j in similar if j < i]
            low += 1
        if low < high:
            cuts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] == until)), high]
            nodes += [(int(a), int(b), until, overlap) for a, b in zip(cuts, cuts[1:])]
    return links


def _tree(words: int, percent: int):
    def joined(table: pa.Table) -> pa.Table:
        docs = table.column("doc").to_numpy()
        docs, once = np.unique(docs, return_index=True)
        sets = list(gram_sets(table.column("text").combine_chunks().take(pa.array(once)), words))
        links = np.array(tree_links(sets, percent), np.int64).reshape(-1, 2)
        root = local_roots(len(docs), links[:, 0], links[:, 1])
        linked = np.flatnonzero(root != np.arange(len(docs)))
        return pa.table({"a": docs[linked], "b": docs[root[linked]]})

    return joined


def similar_components(docs: DataFrame, doc: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document with ``doc``, ``n_shingles`` and ``component_id``, its smallest linked document.

    Documents link from ``percent`` percent similarity on, and belong together through any chain
    of links. A null text or one without words links with nothing. ``doc`` must be an integer that
    identifies a row; rows without one are left out. An empty table gives an empty result.
    """
    docs = docs.where(F.col(doc).isNotNull()).select(F.col(doc).cast("bigint").alias("doc"), F.col(text).alias("text"))

    @F.arrow_udf("n_shingles bigint, total bigint, least bigint")
    def facts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            rows = [(len(g), *np.array([tb.mix(g).sum(), g[0]]).view(np.int64).tolist()) if len(g) else (0, 0, 0) for g in gram_sets(column, words)]
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_shingles", "total", "least"])

    sizes = docs.select("doc", facts("text").alias("set")).select("doc", "set.*").checkpoint()
    equal = ["n_shingles", "total", "least"]
    firsts = sizes.where("n_shingles > 0").groupBy(equal).agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = sizes.join(firsts, equal).where("doc != first").select(F.col("doc").alias("a"), F.col("first").alias("b")).checkpoint()
    later = copies.select(F.col("a").alias("doc"))
    different = docs.join(F.broadcast(later) if later.count() <= MAX_BROADCAST_DOCS else later, "doc", "left_anti")
    level = F.floor(F.log(F.col("n_shingles")) / math.log(100 / percent))
    largest = sizes.where("n_shingles > 0").groupBy(level).agg(F.sum("n_shingles").alias("n")).agg(F.max("n")).first()[0] or 0
    parts = 1 + largest // PART_GRAMS
    keys = different.mapInArrow(_spread_keys(parts, words, percent), "level bigint, part int, docs binary, keys binary")
    found = keys.groupBy("level", "part").applyInArrow(_shared_keys, "a bigint, b bigint, level bigint").distinct().checkpoint()

    nodes = found.select(F.struct("level", "a").alias("a"), F.struct("level", F.col("b").alias("a")).alias("b"))
    groups = connected_components(nodes).select(F.col("node.a").alias("doc"), F.col("component").alias("group")).checkpoint()
    links = copies.unionByName(_group_links(docs, groups, words, percent))
    linked = connected_components(links).select(F.col("node").alias("doc"), "component")
    return sizes.select("doc", "n_shingles").join(linked, "doc", "left").select(F.col("doc").alias(doc), "n_shingles", F.coalesce("component", "doc").alias("component_id"))


def _group_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all similar documents of each group."""
    # Only large groups need their sizes. There are few of them, so their members stay where they are.
    sizes = groups.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > TREE_DOCS).checkpoint()
    members = groups.join(F.broadcast(sizes) if sizes.count() <= MAX_BROADCAST_GROUPS else sizes, "group", "left").fillna(1, ["size"])
    trees = F.ceil(F.col("size") / TREE_DOCS).cast("int")
    dealt = F.pmod(F.xxhash64("doc"), trees)
    in_all = F.pmod(F.xxhash64("doc", F.lit(1)), F.col("size")) < COMMON_DOCS
    small = 1 + members.where(F.col("size") <= TREE_DOCS).count() // TREE_DOCS
    tree = F.when(trees == 1, F.array(F.struct(F.lit(None).cast("struct<level:bigint,a:bigint>").alias("group"), F.pmod(F.xxhash64("group"), F.lit(small)).alias("tree")))).otherwise(
        F.transform(F.when(in_all, F.sequence(F.lit(0), trees - 1)).otherwise(F.array(dealt.cast("int"))), lambda t: F.struct(F.col("group").alias("group"), t.cast("bigint").alias("tree")))
    )
    schema = "a bigint, b bigint"
    # A document's text is joined once, whatever the number of its trees, and stored nowhere.
    places = members.select("doc", tree.alias("trees")).groupBy("doc").agg(F.flatten(F.collect_list("trees")).alias("trees")).checkpoint()
    grouped = docs.join(F.broadcast(places.select("doc")), "doc", "left_semi") if places.count() <= MAX_BROADCAST_DOCS else docs
    links = grouped.join(places, "doc").select("doc", "text", F.explode("trees").alias("t")).groupBy("t").applyInArrow(_tree(words, percent), schema).checkpoint()

    large = members.where(F.col("size") > TREE_DOCS)
    if large.isEmpty():
        return links
    # Whoever is not in the largest component of a large group yet is compared with the whole group.
    known = connected_components(links).withColumnRenamed("node", "doc")
    placed = large.select("doc", "group").join(known, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    bulk = placed.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("bulk"))
    apart = placed.join(bulk, "group").where("component != bulk").select("doc", "group").checkpoint()
    if apart.isEmpty():
        return links
    rounds = apart.groupBy("group").agg(F.ceil(F.count("*") / TREE_DOCS).cast("int").alias("rounds"))
    every = large.join(rounds, "group").select("doc", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("round"), "group", dealt.cast("int").alias("tree"))
    few = large.join(apart.select("doc", "group"), ["doc", "group"]).join(rounds, "group").select(
        "doc", F.pmod(F.xxhash64("doc", F.lit(2)), F.col("rounds")).cast("int").alias("round"), "group", F.explode(F.sequence(F.lit(0), trees - 1)).alias("tree")
    )
    compared = grouped.join(every.unionByName(few), "doc").select("doc", "text", "group", "round", "tree")
    return links.unionByName(compared.groupBy("group", "round", "tree").applyInArrow(_tree(words, percent), schema))
