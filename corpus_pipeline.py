"""From raw documents to a tokenised, mixed training corpus.

Each stage takes (spark, docs, tables) and returns the documents it keeps; the
last returns their tokens.  ``tables`` is the folder that also holds ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.bpe import encode_documents
from cabcarbon.llm.common import store
from cabcarbon.llm.exact_dedup import drop_copies
from cabcarbon.llm.mixing import mix_sources, repeating_weights
from cabcarbon.llm.quality import fit_quality
from cabcarbon.llm.queries import KEEP_SCORE, MIX_WEIGHTS, tokenizer_path
from cabcarbon.llm.simhash import drop_near_duplicates
from cabcarbon.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on all labels, rejects."""
    model = fit_quality(docs, read_table(spark, tables, "labels"))
    return docs.filter(model.score(F.col("text")) >= KEEP_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mixes the sources to their weights, which repeats some documents and leaves out others."""
    return mix_sources(docs, repeating_weights(docs, MIX_WEIGHTS))


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces texts by their token ids."""
    return encode_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents``, each stored before the next reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables), f"corpus/{name.replace(' ', '-')}")
    return docs
