"""The training-data jobs over a folder of tables, on small made-up documents."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabcarbon.llm import queries


@pytest.fixture(scope="module")
def texts():
    """Made-up texts; the first five recur in two languages."""
    pick = random.Random(2)
    plain = [" ".join(pick.choices(["été", "über", "the", "of", "trip", "don't", "x1", "日本"], k=pick.randint(1, 400))) for _ in range(300)]
    return [*plain, *plain[:5], None, "", "a" * 70_000]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i < 300 else "de", f"s{i % 3}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_token_round_trip_equals_the_library(spark, tables, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_round_trip(spark, tables).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                          hashlib.sha256(decoded.encode()).hexdigest())


def test_equal_texts_share_a_shard_in_any_language(spark, tables, texts, monkeypatch):
    monkeypatch.setattr(queries, "SHARDS", 3)
    got = queries.document_shards(spark, tables).collect()
    shard = {r.doc_id: r.shard for r in got}
    assert len(got) == len(texts) and set(shard.values()) == {0, 1, 2}
    assert all(shard[i] == shard[300 + i] for i in range(5)) and shard[305] == shard[306]


def test_removed_passages_leave_the_rest(spark, tables, texts):
    got = {r.doc_id: r for r in queries.passages_removed(spark, tables).collect()}
    assert got[300].n_removed == (got[300].n_bytes if got[300].n_bytes >= 100 else 0)
    assert (got[307].n_removed, got[307].n_spans) == (70_000 - 1, 1)
    assert got[307].kept_sha256 == hashlib.sha256(b"a").hexdigest()
    assert (got[305].n_bytes, got[305].n_removed, got[305].n_spans) == (0, 0, 0)


def test_copies_point_to_the_smallest_id(spark, tables, texts):
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
                for text, ids in same.items() for i in ids}
    assert {r.doc_id: tuple(r)[1:] for r in queries.text_copies(spark, tables).collect()} == expected


def test_mix_comes_near_its_targets(spark, tables, texts):
    sizes, weights = {}, {"s0": 5, "s1": 2, "s2": 1}
    for i, text in enumerate(texts):
        sizes[f"s{i % 3}"] = sizes.get(f"s{i % 3}", 0) + len((text or "").split())
    targets, left = {}, dict(sizes)
    # Sources whose share exceeds three times their size get just that; the others share the rest.
    while left:
        rest = sum(sizes.values()) - sum(targets.values())
        shares = {s: rest * weights[s] / sum(weights[o] for o in left) for s in left}
        full = [s for s in left if shares[s] > 3 * sizes[s]]
        targets |= {s: 3 * sizes[s] for s in full} or shares
        left = {s: n for s, n in left.items() if s not in targets}
    got = queries.source_mix(spark, tables).collect()
    assert len(got) == len(texts)
    for source, target in targets.items():
        rows = [r for r in got if f"s{r.doc_id % 3}" == source]
        assert all(r["size"] == len((texts[r.doc_id] or "").split()) and r.source_size == sizes[source] for r in rows)
        assert all(r.target == pytest.approx(target) and r.taken <= 3 * r["size"] for r in rows)
        assert abs(sum(r.taken for r in rows) - target) <= max(r["size"] for r in rows)
