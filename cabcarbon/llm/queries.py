"""Training-data jobs over a folder of tables: documents, labels, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.bpe import SparkBpe
from cabcarbon.llm.exact_dedup import copy_groups
from cabcarbon.llm.language_id import fit_language_id
from cabcarbon.llm.mixing import mix_plan, repeating_weights
from cabcarbon.llm.neighbours import nearest
from cabcarbon.llm.quality import fit_quality
from cabcarbon.llm.repeated_passages import remove_repeats
from cabcarbon.llm.secret_scan import find_secrets
from cabcarbon.llm.sharding import kd_shards
from cabcarbon.llm.simhash import near_duplicates
from cabcarbon.llm.url_filter import judge_urls
from cabcarbon.sources.tables import read_table

MIX_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24
KEEP_SCORE = 0.3
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(folds: int) -> Column:
    """A fixed part of the documents, by their id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = fit_quality(docs, labels.filter(_fold(5) != 0))
    return (docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
                        model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix as large as the corpus takes of every document, by source weights."""
    docs = read_table(spark, tables, "documents")
    plan = mix_plan(docs, repeating_weights(docs, MIX_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, with checksums of its tokens and of the text they decode to."""
    trip = SparkBpe(spark, tokenizer_path()).round_trip(F.col("text"))
    done = read_table(spark, tables, "documents").select("doc_id", trip.alias("done")).select("doc_id", "done.*")
    return done.select("doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allows or blocks every page by rules and host reputation.

    A page's path names the document taken from it, whose quality label is the
    page's outcome.
    """
    pages, labels = read_table(spark, tables, "pages"), read_table(spark, tables, "labels")
    number = F.regexp_extract("url", r"://[^/?#]*/[a-z]+/([0-9]{1,18})", 1)
    named = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id")).filter("doc_id IS NOT NULL")
    bad = labels.groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    return judge_urls(pages, named.join(bad, "doc_id"), URL_RULES)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document; shards have nearly equal bytes.

    The dimensions are length and bytes for each character, which tells scripts and
    accented languages apart.  Both follow from the text, so copies share them.
    """
    docs = read_table(spark, tables, "documents")
    dims = {"length": F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1) * 128,
            "accents": F.log2(F.octet_length("text") / F.greatest(F.length("text"), F.lit(1))) * 2048}
    return kd_shards(docs, dims, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def text_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the one that stands for its text."""
    groups = copy_groups(read_table(spark, tables, "documents"), all_digests=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables, "documents")
    found = fit_language_id(docs.filter(_fold(4) != 2)).identify(F.col("text"))
    return docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    groups = near_duplicates(read_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets found in every document: counts by pattern, and all spans."""
    found = find_secrets(read_table(spark, tables, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage of 100 bytes, and a checksum of the rest."""
    left = remove_repeats(read_table(spark, tables, "documents"))
    removed = F.reduce("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
