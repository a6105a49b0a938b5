"""The trie of conversation beginnings: which first turns conversations share,
and what sharing them saves.

Each distinct sequence of first turns is a node. Nodes are found by hashes of
positions and turns that are combined along a conversation. Totals over subtrees come from
a centroid decomposition of the forest of parent edges: a component is split at the node that leaves
no part with more than half of it, the split-off total is added along the
path from that node to the component's top, and the parts are split in turn.

So that no task gets the whole trie, it is first cut by the number of conversations:
a component holds nodes whose counts lie between two powers of
:data:`WIDTH`, so at any depth it has fewer than that many nodes. Small counts come first, and each component
passes its total to the node it hangs from.

Defined results: turns are ordered by ``turn`` (null first), then role and text; a null
role or text is empty; repeated rows are turns of their own; rows with a null ``conv_id`` belong to no conversation and are left
out; no conversations give no nodes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from genowatch.functions.joins import join_dimension
from genowatch.functions.keys import dense_keys
from genowatch.llm.common import stage

WIDTH = 4096
TURNS_TOGETHER = 10_000  # turns of one conversation whose hashes one task combines
NODES_TOGETHER = 50_000  # nodes of whole components that one task splits, about


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1 in each conversation), ``role`` and ``text``."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = dense_keys(turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *texts), ["conv_id", "turn", "role"], "_row", ties=["text"])
    first = ordered.groupBy("conv_id").agg(F.min("_row").alias("_first"))
    return ordered.join(first, "conv_id").select("conv_id", (F.col("_row") - F.col("_first") + 1).alias("place"), "role", "text")


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and beginning of it, the empty one included: ``conv_id``, ``depth``, ``node`` (equal for equal
    beginnings), ``parent`` (the node one turn shorter) and ``size`` (characters of the last text).
    ``conversations`` may name more ``conv_id`` values, which have no turns."""
    # Two hashes of 64 bits; combined by exclusive or, they can be summed up in any grouping.
    own = [F.xxhash64(F.lit(1), "place", "role", "text"), F.xxhash64("text", "role", "place", F.lit(2))]
    hashed = numbered_turns(turns).select(
        "conv_id", "place", F.length("text").cast("long").alias("size"), *[h.alias(f"h{i}") for i, h in enumerate(own)],
        F.floor((F.col("place") - 1) / TURNS_TOGETHER).alias("block"))
    hashed = stage(hashed, "turn-hashes")
    blocks = hashed.groupBy("conv_id", "block").agg(*[F.bit_xor(f"h{i}").alias(f"b{i}") for i in (0, 1)])
    earlier = W.partitionBy("conv_id").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *[F.bit_xor(f"b{i}").over(earlier).alias(f"b{i}") for i in (0, 1)]).filter("block > 0")
    within = W.partitionBy("conv_id", "block").orderBy("place")
    upto = join_dimension(hashed.select("*", *[F.bit_xor(f"h{i}").over(within).alias(f"x{i}") for i in (0, 1)]), before, ["conv_id", "block"], "left")
    full = [F.col(f"x{i}").bitwiseXOR(F.coalesce(f"b{i}", F.lit(0))) for i in (0, 1)]

    def name(parts: list) -> F.Column:
        return F.concat(*[F.lpad(F.hex(p), 16, "0") for p in parts])
    shorter = F.when(F.col("place") == 1, F.lit("")).otherwise(name([x.bitwiseXOR(F.col(f"h{i}")) for i, x in enumerate(full)]))
    begun = upto.select("conv_id", F.col("place").alias("depth"), name(full).alias("node"), shorter.alias("parent"), "size")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    return begun.unionAll(ids.filter("conv_id IS NOT NULL").distinct().selectExpr(
        "conv_id", "0L AS depth", "'' AS node", "CAST(NULL AS string) AS parent", "0L AS size"))


def subtree_totals(parents: list[int], *weights: list[int]) -> list[list[int]]:
    """For each node of a forest the sum of every weight over its subtree. A node's
    parent comes before it; the parent of a top is -1."""
    totals = [list(w) for w in weights]
    part_of, parts = [0] * len(parents), {}
    for node, parent in enumerate(parents):
        part_of[node] = node if parent < 0 else part_of[parent]
        parts.setdefault(part_of[node], []).append(node)
    size, waiting = [0] * len(parents), list(parts.values())
    while waiting:
        component = waiting.pop()
        if len(component) == 1:
            continue
        for node in component:
            size[node] = 1
        for node in reversed(component[1:]):
            size[parents[node]] += size[node]
        centroid = next(node for node in reversed(component) if 2 * size[node] >= len(component))
        # Above the centroid, or in the subtree of one of its children.
        parts = {}
        for node in component:
            if node == centroid:
                part_of[node] = -1
            elif node == component[0]:
                part_of[node] = node
            else:
                above = part_of[parents[node]]
                part_of[node] = node if above == -1 else above
            parts.setdefault(part_of[node], []).append(node)
        del parts[-1]
        upper = parts.get(component[0], []) if centroid != component[0] else []
        for total, weight in zip(totals, weights):
            below = sum(weight[node] for part in parts.values() if part is not upper for node in part)
            total[centroid] += below
            node = centroid
            while node != component[0]:
                node = parents[node]
                total[node] += below + weight[centroid]
        waiting.extend(parts.values())
    return totals


def _split(nodes: pd.DataFrame) -> pd.DataFrame:
    """Totals over the subtrees of whole components."""
    nodes = nodes.sort_values("depth", ignore_index=True)
    place = {node: i for i, node in enumerate(nodes["node"])}
    parents = [place.get(parent, -1) for parent in nodes["parent"]]
    conv_ids = nodes["conv_id"].tolist()
    leaves, saved = subtree_totals(parents, nodes["n_leaves"].tolist(), nodes["saved"].tolist())
    return nodes[["node", "parent", "conv_id", "depth", "n_convs", "n_children"]].assign(
        parent_conv_id=pd.array([None if p < 0 else conv_ids[p] for p in parents], "Int64"),
        is_top=[p < 0 for p in parents], n_leaves=leaves, saved=saved)


SPLIT = ("node string, parent string, conv_id long, depth long, n_convs long, n_children long, "
         "parent_conv_id long, is_top boolean, n_leaves long, saved long")


def prefix_trie(begun: DataFrame) -> DataFrame:
    """The trie of :func:`prefixes` (staged, or cheap to compute): per node ``conv_id`` (the smallest of its conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree) and
    ``saved`` (characters that needn't be processed again, since all but the first conversation share them, over its subtree)."""
    level = sum((F.when(F.col("n_convs") >= WIDTH**k, 1).otherwise(0) for k in range(1, 5)), F.lit(0))
    nodes = stage(begun.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("size").alias("size"),
        F.min("conv_id").cast("long").alias("conv_id"), F.count("*").alias("n_convs")).withColumn("level", level), "trie-nodes")
    shared = nodes.filter("level > 0")
    # A node's component is named by its top, the first node of that level in any of the node's conversations.
    levels = join_dimension(begun.select("conv_id", "depth", "node"), shared.select("node", "level"), "node", "left")
    tops = levels.groupBy("conv_id", F.coalesce("level", F.lit(0)).alias("level")).agg(F.min_by("node", "depth").alias("top"))
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    placed = stage(nodes.join(tops, ["conv_id", "level"]).join(children, "node", "left").fillna(0, ["n_children"]), "trie-components")

    done: list[DataFrame] = []
    for row in sorted(placed.groupBy("level").count().collect()):  # five rows at most
        own = placed.filter(F.col("level") == row["level"]).select(
            "*", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
        for lower in done:
            hanging = lower.filter("is_top").groupBy(F.col("parent").alias("node")).agg(F.sum("n_leaves").alias("_leaves"), F.sum("saved").alias("_saved"))
            own = (own.join(hanging, "node", "left").withColumn("n_leaves", F.col("n_leaves") + F.coalesce("_leaves", F.lit(0)))
                   .withColumn("saved", F.col("saved") + F.coalesce("_saved", F.lit(0))).drop("_leaves", "_saved"))
        n_tasks = 1 + row["count"] // NODES_TOGETHER
        done.append(stage(own.groupBy(F.pmod(F.xxhash64("top"), F.lit(n_tasks)).alias("task")).applyInPandas(_split, SPLIT), "trie-totals"))
    if not done:
        return nodes.sparkSession.createDataFrame([], SPLIT).drop("is_top", "parent")
    found = done[0]
    for more in done[1:]:
        found = found.unionAll(more)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    linked = join_dimension(found.filter("is_top"), above, "parent", "left").withColumn("parent_conv_id", F.col("_above"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    return found.filter("NOT is_top").select(columns).unionAll(linked.select(columns))


def ending_conversations(begun: DataFrame) -> DataFrame:
    """The node at which each conversation ends: ``conv_id``, ``node``."""
    return begun.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))


def id_digests(groups: DataFrame, group: str, ids: str) -> DataFrame:
    """Per value of ``group``, in ``sha256``, the SHA-256 of its ``ids`` in ascending order, joined by commas. A
    group's ids are joined in ranges and the digest is fed range by range, so a group may have any size."""
    ranges = groups.groupBy(group, F.floor(F.col(ids) / 10_000).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list(ids)), ",").alias("joined"))

    def feed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, digest = None, None
        for batch in batches:
            ended = []
            for own, joined in zip(batch[group], batch["joined"]):
                if digest is None or own != name:
                    if digest:
                        ended.append((name, digest.hexdigest()))
                    name, digest = own, hashlib.sha256(joined.encode())
                else:
                    digest.update(f",{joined}".encode())
            yield pd.DataFrame(ended, columns=[group, "sha256"])
        if digest:
            yield pd.DataFrame([(name, digest.hexdigest())], columns=[group, "sha256"])
    return ranges.repartition(group).sortWithinPartitions(group, "range").mapInPandas(feed, f"{group} string, sha256 string")
