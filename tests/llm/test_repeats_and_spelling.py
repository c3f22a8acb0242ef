"""Repeated passages, spelling variants and periodic runs against brute-force versions, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from cabcarbon.llm import repeated_passages
from cabcarbon.llm.periodic_runs import factor_runs, longest_runs
from cabcarbon.llm.repeated_passages import corpus_order, remove_repeats
from cabcarbon.llm.spelling import count_words, near_pairs, sorted_words, spelling_variants


def left_over(rows, length):
    """Each text's removed spans and remaining bytes, by looking up every string."""
    seen, found = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        spans = [m.span() for m in re.finditer(b"\1+", gone)]
        found[key] = (len(data), spans, bytes(b for b, g in zip(data, gone) if not g))
    return found


def patchwork(letters, pick):
    """Texts that share pieces of one passage, among null, empty, short and periodic ones."""
    passage = "".join(pick.choice(letters) for _ in range(400))
    rows = [(None, passage[20:90]), (7, None), (8, ""), (9, "a" * 300), (10, "b" + "a" * 150), (11, passage[:19])]
    for i in range(12, 130):
        text = "".join(pick.choice(letters) for _ in range(pick.randint(0, 60)))
        for _ in range(pick.randint(0, 4)):
            start = pick.randrange(380)
            text += passage[start:start + pick.randint(5, 90)] + pick.choice(letters) * pick.randint(0, 3)
        rows.append((i, text))
    return rows


@pytest.mark.parametrize("crowded", [2000, 1])
@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyzé"])
def test_repeated_passages(spark, monkeypatch, crowded, letters):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    rows = patchwork(letters, random.Random(crowded))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, n_bytes int").repartition(4)
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(docs, 20).collect()}
    assert got == left_over(rows, 20)


def test_repeated_passages_of_equal_ids_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    docs = spark.createDataFrame([(1, text), (1, text), (2, f"x{text}")], "doc_id bigint, text string")
    assert sorted((r.doc_id, len(r.kept)) for r in remove_repeats(docs).collect()) == [(1, 150), (1, 150), (2, 1)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_long_texts_are_hashed_in_pieces():
    letters = np.random.default_rng(3).integers(97, 123, 300_000, dtype=np.uint8)
    offsets = np.array([0, 150, 150, 200, 300_000])
    strings = sum(part[2].sum() for part in repeated_passages.phrases(letters, offsets, 100))
    assert strings == sum(max(0, size - 99) for size in np.diff(offsets))


def test_suffixes_are_in_the_order_of_their_bytes():
    pick = random.Random(5)
    for letters in ("ab", "\0a", "abcdefghijkl"):
        for _ in range(40):
            texts = ["".join(pick.choice(letters) for _ in range(pick.randint(11, 70))).encode() for _ in range(pick.randint(1, 9))]
            texts += texts[:2]
            count = np.array([pick.randint(1, len(t) - 10) for t in texts])
            suffixes = [texts[i][at:] for i, at in zip(*corpus_order(texts, count))]
            assert suffixes == sorted(suffixes) and len(suffixes) == count.sum()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_words_one_edit_apart():
    pick = random.Random(3)
    for _ in range(300):
        words = sorted({"".join(pick.choice("abc") for _ in range(pick.randint(0, 6))) for _ in range(pick.randint(1, 40))})
        everyone, most = np.arange(len(words)), np.array([pick.randint(0, 7) for _ in words])
        found = near_pairs(sorted_words(words), everyone, 0 * everyone, 0 * everyone + len(words), most)
        assert sorted(zip(*map(np.ndarray.tolist, found))) == [
            (i, j) for i, a in enumerate(words) for j, b in enumerate(words)
            if one_edit(a, b) and len(commonprefix((a, b))) <= most[i]]


def test_spelling_variants(spark):
    pick = random.Random(4)
    counts = {"".join(pick.choice("abcÀ") for _ in range(pick.randint(5, 9))): pick.choice([3, 4, 7, 9, 20, 50, 100])
              for _ in range(900)} | {"z" * 3000: 3, "z" * 3001: 6}
    form, expected = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        leads = bool(near) and -near[0][0] >= 2 * n
        form[word] = near[0][1] if leads else None
        expected[word] = [form[word], n, len(near), -near[0][0] if leads else None]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        expected[word].insert(1, root)
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(got) == len(counts) and {r.word: list(r)[1:] for r in got} == expected
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = ["Hello hello HELLO, four four four", None, "", "Élan élan élan élan x9hello", "hello " * 5000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in count_words(docs, least_length=4).collect()} == {("hello", 5004), ("four", 3), ("élan", 3)}


def slow_runs(words, least_words, least_repeats):
    found = []
    for q in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if j > i and len(run) >= max(least_words, least_repeats * q) and not any(
                    run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic(pick, letters, most):
    """Random letters, part of which may repeat a block."""
    words = [pick.choice(letters) for _ in range(pick.randint(0, most))]
    if words and pick.random() < 0.7:
        start, period = pick.randrange(len(words)), pick.randint(1, 12)
        for i in range(start + period, min(len(words), start + pick.randint(period, most))):
            words[i] = words[i - period]
    return words


def test_periodic_runs():
    pick = random.Random(6)
    for _ in range(1500):
        words, least = periodic(pick, pick.choice(["a", "ab", "abcde"]), 70), pick.choice([1, 5, 12])
        got = factor_runs(np.array([ord(w) for w in words], np.int64), least, 3)
        assert [tuple(r) for r in got.tolist()] == slow_runs(words, least, 3)
    with pytest.raises(ValueError):
        factor_runs(np.zeros(9, np.int64), 1, 2)


def test_longest_runs_and_collapsed_texts(spark):
    pick = random.Random(8)
    texts = [" ".join(periodic(pick, "ab", 200)) for _ in range(80)] + [None, "", " \t", "no run", "the same line \n" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0]), (None, "x " * 30)], "doc_id bigint, text string")
    got = longest_runs(docs).collect()
    assert Counter(r.doc_id for r in got)[0] == 2 and len(got) == len(texts) + 2
    for r in got:
        if r.doc_id == len(texts) - 1:
            assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (1, 0, 150_000, 3, 50_000_000)
            continue
        words = ("x " * 30 if r.doc_id is None else texts[r.doc_id] or "").split()
        runs = slow_runs(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()
