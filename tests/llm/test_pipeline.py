"""The corpus pipeline over small made-up tables with odd rows, stage by stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Extra columns carry names that the stages use themselves.
DOCS = "doc_id long, text string, lang string, source string, size long, kept string, fingerprint double, `a.b` int"


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeimnorstu") for _ in range(pick.randint(2, 9))) for _ in range(count))


@pytest.fixture
def stored(spark, tmp_path):
    def write(rows, labels):
        extra = (7, "x", 0.5, 1)
        spark.createDataFrame([(*r, *extra) for r in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)
    return write


def test_stages_keep_the_right_documents(spark, stored):
    good = [(i, prose(i, 60), "en", f"s{i % 3}") for i in range(60)]
    bad = [(100 + i, "BUY!! NOW!! $$$ " * (10 + i), "en", "s0") for i in range(30)]
    long = prose(5, 400)
    copies = [(200, long, "en", "s1"), (201, long.replace(" ", "  "), "en", "s1"), (202, long + " end", None, None)]
    odd = [(None, None, None, None), (300, "", None, "s2"), good[0], good[0]]
    folder = stored([*good, *bad, *copies, *odd], [(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(20)])

    docs, kept = corpus_pipeline.read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        if len(kept) < len(corpus_pipeline.STAGES):
            assert [f.name for f in docs.schema] == [c.name for c in corpus_pipeline.read_table(spark, folder, "documents").schema]
    scored, exact, near, mixed, tokens = kept
    assert not set(scored) & set(range(100, 130)) and set(range(60)) <= set(scored)
    assert exact.count(0) == 1 and {200, 202} <= set(exact) and 201 not in exact
    assert {*range(60), 200} <= set(near) and 202 not in near and len(near) == len(set(near))
    assert set(mixed) <= set(near) and sorted(map(str, mixed)) == sorted(map(str, tokens))
    assert docs.filter(F.length("tokens") != F.col("n_tokens") * 4).isEmpty()


def test_empty_documents_give_no_tokens(spark, stored):
    assert corpus_pipeline.run(spark, stored([], [])).count() == 0
