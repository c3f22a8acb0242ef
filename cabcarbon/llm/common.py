"""Helpers that several training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.session import fresh_folder

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Rows of a few fixed-width columns; about 10 MB once broadcast, of which Spark's driver holds up to three copies.
BROADCAST_ROWS = 100_000

# Parts into which each group's hash order is cut for running totals.
CELLS = 1024

# Bytes of text that a task turns into arrays at a time; one longer text is a block alone.
BLOCK_BYTES = 2_000_000


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written as Parquet to the shared checkpoint folder and read back.

    That cuts the lineage: a lost executor costs one task, not the steps before.
    """
    path = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """``stored`` with a broadcast hint if it has at most ``BROADCAST_ROWS`` rows.

    Beyond that the join shuffles, with the same result.  The hint keeps Spark from
    broadcasting it after all because its compressed files are small.
    """
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored.hint("merge")


def same(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Join condition: each column of ``left`` equals its partner, nulls included."""
    return reduce(and_, (left[a].eqNullSafe(right[b]) for a, b in columns.items()))


def keep_rows(docs: DataFrame, decided: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` that ``decided`` (key, text_key, kept) keeps.

    ``text_key`` is ``xxhash64`` of the text.  Of rows equal in key and text,
    as many stay as are kept, that is one or none.
    """
    fates = store(decided.groupBy(F.col(key).alias("__key"), F.col("text_key").alias("__text_key"))
                  .agg(F.count("*").alias("__rows"), F.max("kept").alias("__kept"))
                  .filter("NOT __kept OR __rows > 1"), "row-fates")
    marked = docs.withColumn("__hash", F.xxhash64(text))
    repeated = fates.filter("__kept")
    kept = marked.join(broadcast_if_small(fates), same(marked, fates, {key: "__key", "__hash": "__text_key"}),
                       "left_anti")
    if not repeated.isEmpty():
        once = marked.join(broadcast_if_small(repeated),
                           same(marked, repeated, {key: "__key", "__hash": "__text_key"}), "left_semi")
        kept = kept.unionByName(once.dropDuplicates([key, "__hash"]))
    return kept.drop("__hash")


def running_total(rows: DataFrame, group: list[str], spread: str, ties: list[str], value: str,
                  into: str) -> DataFrame:
    """``rows`` with ``into``: the sum of ``value`` over the group's rows up to this one.

    Rows are ordered by ``spread``, a 64-bit hash, then by ``ties``.  Each
    group's hash range is cut into cells; cells are summed first, so that a
    group with a third of all rows is still ordered in many tasks.
    """
    cell = F.floor((F.col(spread) / F.lit(2.0 ** 63) + 1) * (CELLS // 2)).cast("int")
    rows = rows.withColumn("__cell", cell)
    names = {name: f"__of_{i}" for i, name in enumerate([*group, "__cell"])}
    before = Window.partitionBy(*[names[g] for g in group]).orderBy(names["__cell"]).rowsBetween(
        Window.unboundedPreceding, -1)
    cells = (rows.groupBy(*[F.col(a).alias(b) for a, b in names.items()]).agg(F.sum(value).alias("__sum"))
             .select(*names.values(), F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before")))
    inside = Window.partitionBy(*names).orderBy(spread, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(cells, same(rows, cells, names)).withColumn(into, F.col("__before") + F.sum(value).over(inside))
            .drop("__cell", "__before", *names.values()))


class Cut(NamedTuple):
    """Where a node's rows, ordered by an integer key, reach a wanted weight."""

    wanted: float
    prefix: int = 0    # leading digits of the key at which the weight is reached
    below: float = 0   # weight of the rows with smaller leading digits
    weight: float = 0  # weight of the rows with these leading digits


def refine_cuts(rows: DataFrame, cuts: dict[int, Cut], shift: int, digit: int) -> dict[int, Cut]:
    """Each cut one digit of ``digit`` bits finer; ``shift`` bits remain below it.

    ``rows`` has ``node``, ``key`` (a non-negative long) and ``weight``.  One
    aggregation serves all nodes; at most 2 ** digit sums for each come back.
    Where a node weighs no more than wanted, the cut is past its last row.
    """
    prefixes = F.create_map(*[F.lit(x) for node, cut in cuts.items() for x in (node, cut.prefix)])
    here = F.shiftright("key", shift + digit) == F.element_at(prefixes, F.col("node"))
    sums = (rows.filter(here).groupBy("node", F.shiftright("key", shift).alias("prefix"))
            .agg(F.sum("weight").alias("weight")).collect())
    finer = {node: cut._replace(prefix=(cut.prefix + 1) << digit, below=cut.below + cut.weight, weight=0)
             for node, cut in cuts.items()}
    below = {node: cut.below for node, cut in cuts.items()}
    for r in sorted(sums):
        if r.node in below:
            if below[r.node] + r.weight > cuts[r.node].wanted:
                finer[r.node] = cuts[r.node]._replace(prefix=r.prefix, below=below.pop(r.node), weight=r.weight)
            else:
                below[r.node] += r.weight
    return finer


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and offsets of the texts, about ``BLOCK_BYTES`` at a time; null as empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1)
        yield data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end
