"""The trie of conversation openings: what conversations share, turn by turn.

A node is a distinct sequence of first turns; the root is the empty one. A prefix
is known by two 64-bit lanes, each the exclusive-or of hashes of its turns with
their places, so that its parent's digest follows from the last turn alone.

Node counts are plain aggregations. What a node sums over its subtree goes
through node tables: conversations are read in blocks of bounded size; a minimal
perfect hash gives every distinct prefix of a block a slot, checked against the
digest stored there; the values of the block's turns are scattered into flat arrays
and added up through an array of parent slots, deepest turns first. A node's
value stands on the turn of the smallest conversation with that prefix, so every
node counts once, and the blocks' arrays add up to the totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradejot.llm.digests import joined_sha256
from tradejot.llm.tables import stored
from tradejot.llm.text_hash import mix

BLOCK = 1 << 19
_IDS = 1 << 16  # ids that may end in one piece of a node's list
_LANES = ["a", "b"]
_SUMS = ["n_children", "n_leaves", "saved_tokens"]


class NodeTable:
    """Slots 0 to n-1 for distinct digests of two lanes, by a minimal perfect hash.

    Each level hashes the digests left over into twice as many bits. A digest
    alone on its bit gets the next slot; the others go to the next level.
    """

    def __init__(self, lanes: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        left, slots = lanes, []
        while len(left):
            bit = self._bit(left, len(self.levels), 2 * len(left))
            alone = np.bincount(bit, minlength=2 * len(left)) == 1
            self.levels.append((alone, sum(map(len, slots))))
            settled = alone[bit]
            slots.append(left[settled][np.argsort(bit[settled])])
            left = left[~settled]
        self.digests = np.concatenate(slots) if slots else lanes
        self.ranks = [np.cumsum(alone) - 1 + first for alone, first in self.levels]

    @staticmethod
    def _bit(lanes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(lanes[:, 0] + np.uint64(level)) ^ lanes[:, 1]) % np.uint64(size)).astype(np.int64)

    def slots(self, lanes: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for those that the table lacks."""
        found = np.full(len(lanes), -1)
        left = np.arange(len(lanes))
        for level, ((alone, _), ranks) in enumerate(zip(self.levels, self.ranks)):
            bit = self._bit(lanes[left], level, len(alone))
            here = alone[bit]
            found[left[here]] = ranks[bit[here]]
            left = left[~here]
        wrong = (self.digests[found] != lanes).any(1) if len(self.digests) else True
        return np.where(wrong, -1, found)


def _add_up(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """One row per distinct prefix of the block: its subtree's sums and its parent's smallest member."""
    lanes = np.stack([rows[x].view(np.uint64) for x in _LANES], 1)
    _, first = np.unique(lanes, axis=0, return_index=True)
    table = NodeTable(lanes[first])
    slot = table.slots(lanes)
    depth, parent, owner = (np.zeros(len(first), np.int64) for _ in range(3))
    depth[slot], owner[slot] = rows["depth"], rows["owner"]
    parent[slot] = table.slots(np.stack([rows[f"parent_{x}"].view(np.uint64) for x in _LANES], 1))
    parent[depth == 0] = -1
    sums = {x: np.zeros(len(first), np.int64) for x in _SUMS}
    for x in _SUMS:
        np.add.at(sums[x], slot, rows[x])
    owned = slot[(rows["owner"] == rows["conv_id"]) & (parent[slot] >= 0)]
    np.add.at(sums["n_children"], parent[owned], 1)
    by_depth = np.argsort(-depth, kind="stable")
    for nodes in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        for x in _SUMS[1:]:
            np.add.at(sums[x], parent[nodes], sums[x][nodes])
    return {
        "owner": owner, "depth": depth, "parent_conv_id": np.where(parent >= 0, owner[parent], -1), "has_parent": parent >= 0,
        **sums, "slot": slot,
    }


def _node_tables(block: int):
    """Reads turns by conversation, deepest first, and yields the nodes of one block after another."""

    def output(nodes: dict[str, np.ndarray], keep: np.ndarray) -> pa.RecordBatch:
        parents = pa.array(nodes["parent_conv_id"][keep], mask=~nodes["has_parent"][keep])
        names = ["conv_id", "depth", "parent_conv_id", *_SUMS]
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes["owner"][keep]), pa.array(nodes["depth"][keep]), parents, *(pa.array(nodes[x][keep]) for x in _SUMS)], names
        )

    def whole(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        nodes = _add_up(rows)
        return output(nodes, np.ones(len(nodes["depth"]), bool))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None
        for batch in batches:
            new = {k: v.to_numpy() for k, v in zip(batch.schema.names, batch.columns)}
            held = {k: np.concatenate((held[k], new[k])) for k in new} if held else {k: v.copy() for k, v in new.items()}
            if len(held["depth"]) < block:
                continue
            cut = np.searchsorted(held["conv_id"], held["conv_id"][-1])
            if cut:
                yield whole({k: v[:cut] for k, v in held.items()})
            else:  # One long conversation: its last turn here takes what is below it to the next block.
                nodes = _add_up(held)
                last = nodes["slot"][-1]
                yield output(nodes, np.arange(len(nodes["depth"])) != last)
                cut = len(held["depth"]) - 1
                for x in _SUMS:
                    held[x][-1] = nodes[x][last]
            held = {k: v[cut:] for k, v in held.items()}
        if held and len(held["depth"]):
            yield whole(held)

    return read


def _spoken_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the digests of the turns up to it and up to the one before."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    short = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.length(text).cast("bigint").alias("size"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit("b")).alias("b"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    placed = short.withColumns({
        "depth": F.row_number().over(order).cast("bigint"),
        "ends": F.lead("conv_id").over(order).isNull(),
    }).withColumns({f"own_{x}": F.xxhash64("depth", x) for x in _LANES})
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    lanes = placed.withColumns({x: F.bit_xor(f"own_{x}").over(upto) for x in _LANES})
    before = {f"parent_{x}": F.col(x).bitwiseXOR(F.col(f"own_{x}")) for x in _LANES}
    return lanes.withColumns(before).select("conv_id", "depth", "size", "ends", *_LANES, *before)


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefixes of every conversation, the empty one included."""
    spoken = stored(_spoken_prefixes(turns), "spoken-prefixes")
    speaks = spoken.filter("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id is not null").distinct().join(speaks, "conv_id", "left_anti")
        speaks = speaks.union(silent.select("conv_id", F.lit(True)))
    return spoken.unionByName(speaks.withColumns({x: F.lit(0).cast("bigint") for x in spoken.columns if x not in speaks.columns}))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """The nodes of the trie over ``turns(conv_id, turn, role, text)``.

    Turns are taken by ``turn``, null first, ties by role and then by a hash of
    the text; null roles and texts count as empty. ``conversations(conv_id)`` adds
    those without turns, which are members of the root. Rows without a conv_id
    belong to no conversation. Without conversations there is no node.

    Returns for each node ``conv_id``, its smallest member, and ``depth``, which
    together name it; ``parent_conv_id``; ``n_convs``, its members; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, what its
    subtree holds of texts beyond their first occurrence, in code points; and
    ``ends_sha256`` over the sorted ids of members that end there.
    """
    rows = prefixes(turns, conversations)
    nodes = stored(
        rows.groupBy(*_LANES, F.col("depth")).agg(
            F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.bool_and("ends").alias("is_leaf")
        ),
        "prefix-nodes",
    )
    owns = F.col("owner") == F.col("conv_id")
    valued = rows.join(nodes, [*_LANES, "depth"]).select(
        "conv_id", "depth", "owner", *_LANES, *(f"parent_{x}" for x in _LANES),
        F.lit(0).cast("bigint").alias("n_children"),
        (owns & F.col("is_leaf")).cast("bigint").alias("n_leaves"),
        F.when(owns, (F.col("n_convs") - 1) * F.col("size")).otherwise(0).alias("saved_tokens"),
    )
    blocks = valued.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    sums = blocks.mapInArrow(
        _node_tables(block), "conv_id bigint, depth bigint, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
    ).groupBy("conv_id", "depth").agg(F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(x).alias(x) for x in _SUMS))

    pieces = rows.filter("ends").join(nodes, [*_LANES, "depth"]).groupBy(
        "owner", "depth", F.floor(F.col("conv_id") / _IDS).alias("piece")
    ).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = joined_sha256(pieces, ["owner", "depth"], [F.col("piece")], F.col("ids"), ",")
    members = nodes.select(F.col("owner").alias("conv_id"), "depth", "n_convs")
    return (
        members.join(sums, ["conv_id", "depth"])
        .join(ends.withColumnRenamed("owner", "conv_id"), ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", *_SUMS,
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
