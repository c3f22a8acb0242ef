"""Sharding by k-d tree partitioning.

Documents are points in a space of metadata dimensions, weighted by their
bytes.  Nodes are split along their widest dimension at the weighted median,
found by distributed counting, until the leaves have the target bytes.  Leaves
are shards, so a shard holds documents alike in metadata, and all shards weigh
nearly the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.common import Cut, refine_cuts, running_total, store

# A position along a dimension: its value, then the text's hash, then the row's.
VALUE_BITS, TEXT_BITS, ROW_BITS = 12, 24, 16
DIGIT = 12
# A cut moves to the border of a group of equal texts if that shifts the
# halves by no more than this part of a shard.
SLACK = 0.01


@dataclass
class Node:
    """A box of the tree: its range along each dimension, its bytes, and its leaves, numbered from ``first``."""

    box: list[tuple[int, int]]
    size: float
    leaves: int
    first: int = 0
    cut: int = 0
    low: Node | None = None
    high: Node | None = None

    @property
    def dim(self) -> int:
        """The widest dimension."""
        return max(range(len(self.box)), key=lambda i: self.box[i][1] - self.box[i][0])

    def split(self, cut: int, below: float) -> list[Node]:
        """Cuts the box where ``below`` bytes lie under ``cut``; the halves with more than one leaf."""
        half = self.leaves // 2
        (start, end), dim = self.box[self.dim], self.dim
        boxes = [[*self.box[:dim], part, *self.box[dim + 1:]] for part in ((start, cut), (cut, end))]
        self.cut, self.low, self.high = cut, Node(boxes[0], below, half, self.first), Node(
            boxes[1], self.size - below, self.leaves - half, self.first + half)
        return [child for child in (self.low, self.high) if child.leaves > 1]

    def place(self) -> Column:
        """The number of the leaf, or of the first leaf below an open node."""
        if self.low is None:
            return F.lit(self.first)
        return F.when(F.col(f"at{self.dim}") < self.cut, self.low.place()).otherwise(self.high.place())

    def position(self) -> Column:
        """The position along the widest dimension of the open node."""
        if self.low is None:
            return F.col(f"at{self.dim}")
        return F.when(F.col(f"at{self.dim}") < self.cut, self.low.position()).otherwise(self.high.position())


def _positions(dims: list[Column], text: str, row: Column) -> list[Column]:
    """Each dimension as one long, so that ties have an order."""
    kept = F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(1 << TEXT_BITS))
    own = F.pmod(row, F.lit(1 << ROW_BITS))
    top = (1 << VALUE_BITS) - 1
    return [(F.greatest(F.lit(0), F.least(F.lit(top), F.coalesce(F.floor(d), F.lit(0)))).cast("long")
             * (1 << (TEXT_BITS + ROW_BITS)) + kept * (1 << ROW_BITS) + own).alias(f"at{i}")
            for i, d in enumerate(dims)]


def _cuts(rows: DataFrame, wanted: dict[int, float], slack: float) -> dict[int, tuple[int, float]]:
    """For each node a key, and the weight below it, which is nearly what is wanted."""
    cuts = {node: Cut(weight) for node, weight in wanted.items()}
    for shift in (2 * DIGIT, DIGIT, 0):
        cuts = refine_cuts(rows, cuts, shift + ROW_BITS, DIGIT)
    # Each cut now lies within one group of equal texts.
    bits = dict.fromkeys(cuts, ROW_BITS)
    if split := {n: c for n, c in cuts.items() if min(c.wanted - c.below, c.weight - c.wanted + c.below) > slack}:
        cuts |= refine_cuts(rows, split, 0, ROW_BITS)
        bits |= dict.fromkeys(split, 0)
    past = {n: c.wanted - c.below > c.weight / 2 for n, c in cuts.items()}
    return {n: ((c.prefix + past[n]) << bits[n], c.below + past[n] * c.weight) for n, c in cuts.items()}


def kd_shards(docs: DataFrame, dims: dict[str, Column], shards: int | None = None, target_bytes: int | None = None,
              key: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """Each document's shard and its slot in the shard.

    Give either the number of ``shards`` or their ``target_bytes``.  ``dims``
    names metadata columns scaled to 0..4095; nulls count as 0.  A document
    weighs the UTF-8 bytes of its text plus ``overhead``; null texts have none.
    Equal texts share a shard when their metadata agree, unless their group is
    too large for equal shards.  Columns: ``key``, size, text_crc32, shard, slot
    (from 0 without gaps, in hash order).  An empty table gives no rows.
    """
    row = F.xxhash64(key, text)
    points = store(docs.select(
        F.col(key), (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"), row.alias("turn"),
        *_positions(list(dims.values()), text, row)), "shard-points")
    ends = [f(f"at{i}") for i in range(len(dims)) for f in (F.min, F.max)]
    total, *ends = points.agg(F.sum("size"), *ends).first()
    shards = shards or max(1, round((total or 0) / target_bytes))
    root = Node(list(zip(ends[::2], ends[1::2])), total, shards)
    level = [root] if total and shards > 1 else []
    while level:
        keyed = points.select(root.place().alias("node"), root.position().alias("key"), F.col("size").alias("weight"))
        cuts = _cuts(keyed, {n.first: n.size * (n.leaves // 2) / n.leaves for n in level}, SLACK * total / shards)
        level = [child for n in level for child in n.split(*cuts[n.first])]
    placed = points.select(key, "size", "text_crc32", "turn", root.place().alias("shard"), F.lit(1).alias("one"))
    return (running_total(placed, ["shard"], "turn", [key, "size"], "one", "slot")
            .select(key, "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot")))
