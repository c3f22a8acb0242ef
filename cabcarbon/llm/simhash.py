"""Near-duplicate detection by SimHash fingerprints and their shared segments.

Two 64-bit fingerprints with at most 4 differing bits agree in at least 3 of 7
segments.  Each fingerprint is indexed under every 3 of its segments, so such
pairs share a key; they are found by equality joins and verified by their
distance.  A key covers 27 or 28 bits, so that few fingerprints share one by
chance, up to about 10^8 of them.

A group of many near copies shares keys in every combination.  It is first
joined through one hub of each key, the fingerprint with the most documents,
which takes one comparison a row.  Where a key has three or more fingerprints,
those in another component than the hub's are then compared with all others of
the key.  So the work does not grow with the square of the group, and no link
between different components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.common import broadcast_if_small, keep_rows, store
from cabcarbon.llm.components import connected_components

SEED = 42
BITS = 64
# First bit of each segment, and the end.
SEGMENTS = (0, 9, 18, 27, 36, 45, 54, BITS)
MOST_BITS = 4
# Segments that agree between two fingerprints with that many differing bits.
AGREEING = len(SEGMENTS) - 1 - MOST_BITS
_BLOCK = 65_536


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    A bit is 1 if it is set in over half the shingles' hashes, repeats included.
    """
    tokens = text.lower().split()  # of bytes: only A-Z, and only ASCII white space
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    starts, ends = starts[:n].tolist(), ends[min(words, len(tokens)) - 1:].tolist()
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, _BLOCK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED)
                              for a, b in zip(starts[i:i + _BLOCK], ends[i:i + _BLOCK])), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, words: int, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, a signed long; null texts count as empty."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in texts],
                           pa.int64())

    return docs.withColumn("fingerprint", fingerprints(F.col(text)))


def segment_keys() -> F.Column:
    """One integer for every choice of ``AGREEING`` segments of ``print``."""
    segments = [(1 << high) - (1 << low) for low, high in zip(SEGMENTS, SEGMENTS[1:])]
    masks = [sum(chosen) for chosen in combinations(segments, AGREEING)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    return F.explode(F.array(*[F.hash(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)]))


def _near(a: str, b: str, most_bits: int) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= most_bits


def fingerprint_components(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(print, component) for every one of some distinct fingerprints.

    ``prints`` has print and docs, the number of its documents; ``most_bits``
    is at most 4.  A component is named after one of its fingerprints.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"segments find up to {MOST_BITS} differing bits, not {most_bits}")
    keyed = prints.select("print", "docs", segment_keys().alias("key"))
    heaviest = F.least("docs", F.lit(1 << 30)) * (1 << 32) + F.hash("print")
    hubs = store(keyed.groupBy(F.col("key").alias("hub_key")).agg(F.max_by("print", heaviest).alias("hub"),
                                                                  F.count("*").alias("prints"))
                 .filter("prints > 1"), "print-hubs")
    to_hub = keyed.join(broadcast_if_small(hubs), (F.col("key") == F.col("hub_key")) & (F.col("print") != F.col("hub"))
                        & _near("print", "hub", most_bits))
    first = connected_components(to_hub.select(F.col("hub").alias("a"), F.col("print").alias("b")))

    placed = store(prints.join(broadcast_if_small(first.withColumnRenamed("node", "print")), "print", "left")
                   .select("print", F.coalesce("component", "print").alias("component")), "placed-prints")
    crowded = hubs.filter("prints > 2").join(broadcast_if_small(placed.withColumnRenamed("component", "hub_component")),
                                             F.col("hub") == F.col("print")).select("hub_key", "hub_component")
    crowded = store(crowded, "crowded-keys")
    keyed = placed.select("print", "component", segment_keys().alias("key"))
    apart = store(keyed.join(broadcast_if_small(crowded), (F.col("key") == F.col("hub_key"))
                             & (F.col("component") != F.col("hub_component")))
                  .select("hub_key", F.col("print").alias("other"), F.col("component").alias("beside")), "apart-prints")
    pairs = keyed.join(broadcast_if_small(apart), (F.col("key") == F.col("hub_key"))
                       & (F.col("component") != F.col("beside")) & _near("print", "other", most_bits))
    second = connected_components(pairs.select(F.col("component").alias("a"), F.col("beside").alias("b")))
    merged = broadcast_if_small(second.select(F.col("node").alias("component"), F.col("component").alias("merged")))
    return (placed.join(merged, "component", "left").select("print", F.coalesce("merged", "component").alias("component")))


def near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = MOST_BITS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest key among all it is linked to.

    Columns: ``key``, text_key, fingerprint, component_id, kept.  Links join
    fingerprints with at most ``most_bits`` differing bits, directly or through
    others.  Texts without words have fingerprint 0 and link like any other.
    One text of each group is kept: that of the smallest key, where null keys
    come last and rows of one key go by the hash of their text.
    """
    marked = store(add_fingerprints(docs.select(F.col(key), F.col(text)), words, text)
                   .select(key, F.xxhash64(text).alias("text_key"), "fingerprint"), "fingerprints")
    first = F.min(F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("id"), "text_key"))
    prints = store(marked.groupBy(F.col("fingerprint").alias("print"))
                   .agg(first.alias("first"), F.count("*").alias("docs")), "prints")
    placed = store(prints.join(fingerprint_components(prints, most_bits).hint("merge"), "print"), "print-groups")
    smallest = placed.groupBy("component").agg(F.min("first").alias("smallest")).hint("merge")
    named = store(placed.join(smallest, "component").select("print", "smallest"), "print-ids")
    stays = F.col(key).eqNullSafe(F.col("smallest.id")) & (F.col("text_key") == F.col("smallest.text_key"))
    return (marked.join(broadcast_if_small(named), marked["fingerprint"] == named["print"])
            .select(key, "text_key", "fingerprint", F.col("smallest.id").alias("component_id"), stays.alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = MOST_BITS, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each linked group, that with the smallest key."""
    return keep_rows(docs, near_duplicates(docs, words, most_bits, key, text), key, text)
