"""Exact deduplication by progressive refinement.

Texts are compared after each run of white space became one blank.  A first
scan notes only their length and the hash of their beginning.  Rows are grouped
by length, then by that hash, and only rows whose group still has others are
hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.common import SPACE, broadcast_if_small, keep_rows, same, store

BEGINNING = 64


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one blank; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", all_digests: bool = False) -> DataFrame:
    """For each row of ``docs`` the row that stands for its text.

    Columns: ``key``, text_key, digest (SHA-256 of the normalised text; null
    for rows ruled out earlier, unless ``all_digests``), keep_id (smallest key
    with that text, nulls last), group_size and kept.  One row of each group is
    kept, also where rows are equal in key and text.
    """
    clean = docs.select(F.col(key), F.xxhash64(text).alias("text_key"), normalised(text).alias("clean"))
    marks = [F.length("clean").alias("length"), F.xxhash64(F.left("clean", F.lit(BEGINNING))).alias("beginning")]
    # Rows alone with their length are alone with length and beginning too: one grouping finds both.
    shared = store(clean.select(*marks).groupBy(F.col("length").alias("__length"), F.col("beginning").alias("__begin"))
                   .count().filter("count > 1").drop("count"), "shared-marks")

    again = clean.select("*", *marks)
    open_rows = again.join(broadcast_if_small(shared), same(again, shared, {"length": "__length", "beginning": "__begin"}),
                           "left")
    possible = F.col("__length").isNotNull()
    digest = F.when(possible | F.lit(all_digests), F.sha2("clean", 256))
    hashed = store(open_rows.select(key, "text_key", possible.alias("possible"), digest.alias("digest"),
                                    F.monotonically_increasing_id().alias("row")), "text-digests")

    first = F.min(F.struct(F.col(key).isNull(), F.col(key).alias("id"), F.col("row")))
    groups = store(hashed.filter("possible").groupBy(F.col("digest").alias("__digest"))
                   .agg(F.count("*").alias("group_size"), first.alias("first")).filter("group_size > 1"), "copy-groups")
    joined = hashed.join(broadcast_if_small(groups), F.col("digest") == F.col("__digest"), "left")
    return joined.select(
        key, "text_key", "digest", F.when(F.col("first").isNull(), F.col(key)).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each normalised text; columns are unchanged."""
    return keep_rows(docs, copy_groups(docs, key, text), key, text)
