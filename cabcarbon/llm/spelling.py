"""Groups spelling variants: words one edit apart, led by the most frequent.

Two words one edit apart agree before and after the edit.  Every word is cut into
three parts of fixed places, and filed under what is left without one of them, so
that near words meet in the files of the part that holds their edit.  Each file is
a sorted list, scanned for each of its words with a band of the edit matrix: letters
shared with the previous word keep their rows, and all words that share
a beginning already more than one edit away are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.common import store

LETTERS = "[A-Za-zÀ-ÿ]+"
PARTS = 3
# Words looked up at a time by one task.
QUERIES = 20_000


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS, least_length: int = 5,
                least_count: int = 3) -> DataFrame:
    """(word, n) for every long and frequent enough run of ``letters``, with A-Z in lower case.

    A null text has no words.  Words are counted before they are shuffled.
    """
    word = F.explode(F.regexp_extract_all(text, F.lit(letters), F.lit(0)))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select(word.alias("run")).filter(F.length("run") >= least_length)
            .groupBy(lower.alias("word")).agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


def _files(words: DataFrame) -> DataFrame:
    """Each word under every file it belongs to: file, middle, most_shared, longer, word, n.

    Files are made for pairs by the length of their shorter word, so that a word
    is filed with words of its own length and, as the ``longer``, with those a letter shorter.
    Their middles may share at most ``most_shared`` first letters, so that each
    pair counts in one file only.
    """
    entries = []
    length = F.length("word")
    for longer in (0, 1):
        shorter = length - longer
        for part in range(PARTS):
            start, end = (F.floor(shorter * i / PARTS).cast("int") for i in (part, part + 1))
            after = shorter - end
            name = F.concat_ws(" ", shorter, F.lit(part), F.left("word", start), F.right("word", after))
            most_shared = end - start - 1 if part < PARTS - 1 else end - start
            entries.append(F.struct(name.alias("file"), F.expr("word").substr(start + 1, length - after - start).alias("middle"),
                                    most_shared.alias("most_shared"), F.lit(bool(longer)).alias("longer")))
    return words.select("word", "n", F.explode(F.array(*entries)).alias("entry")).select("entry.*", "word", "n")


class SortedWords(NamedTuple):
    """Sorted words as one array of letters, with padding for looks past either end."""

    letters: np.ndarray
    start: np.ndarray
    length: np.ndarray
    shared: np.ndarray  # letters each word shares with the one before it


def sorted_words(words: list[str]) -> SortedWords:
    letters = np.frombuffer(f"\0{''.join(words)}\0\0".encode("utf-32-le"), np.uint32)
    length = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(length) - length + 1
    shared = np.zeros(len(words), np.int64)
    alike, depth = np.arange(1, len(words)), 0
    while len(alike):
        alike = alike[np.minimum(length[alike], length[alike - 1]) > depth]
        alike = alike[letters[start[alike] + depth] == letters[start[alike - 1] + depth]]
        depth += 1
        shared[alike] = depth
    return SortedWords(letters, start, length, shared)


def near_pairs(words: SortedWords, query: np.ndarray, low: np.ndarray, high: np.ndarray,
               most_shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) that differ by one edit, as indices of ``words``.

    ``query[i]`` is looked up among the words from ``low[i]`` up to ``high[i]``, at
    least one, but not those that begin with more than ``most_shared[i]`` letters of it.

    All queries walk down the list together.  Words with the same first letters are one
    range with one row of the edit matrix: the edits between these letters and
    the query's first depth - 1, depth and depth + 1.
    """
    by_shared = np.argsort(words.shared, kind="stable")
    ends = np.searchsorted(words.shared[by_shared], np.arange(words.shared.max(initial=0) + 2))
    before, level, ahead = (np.full(len(query), edits, np.int8) for edits in (2, 0, 1))
    found = [(query[:0], low[:0])]
    depth = 0
    while len(query):
        # The shortest word of a range comes first and may end here.
        ended = words.length[low] == depth
        column = words.length[query] - depth + 1
        edits = np.select([column == 0, column == 1, column == 2], [before, level, ahead], 2)
        hit = ended & (edits == 1)
        found.append((query[hit], low[hit]))
        low = low + ended
        left = np.flatnonzero(low < high)

        # The others are parted by their next letter.
        borders = by_shared[ends[depth]:ends[depth + 1]] if depth + 1 < len(ends) else by_shared[:0]
        first = np.searchsorted(borders, low[left], side="right")
        ranges = np.searchsorted(borders, high[left]) - first + 1
        parent = np.repeat(left, ranges)
        nth = np.arange(len(parent)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
        cuts = np.concatenate((borders, [0]))
        border = np.repeat(first, ranges) + nth
        low = np.where(nth == 0, low[parent], cuts[border - 1])
        high = np.where(nth == np.repeat(ranges, ranges) - 1, high[parent], cuts[np.minimum(border, len(borders))])

        query, most_shared = query[parent], most_shared[parent]
        letter = words.letters[words.start[low] + depth]
        at = np.minimum(words.start[query] + depth, len(words.letters) - 2)
        back = np.minimum(before[parent] + (words.letters[at - 1] != letter), level[parent] + 1)
        here = np.minimum(np.minimum(level[parent] + (words.letters[at] != letter), ahead[parent] + 1), back + 1)
        front = np.minimum(ahead[parent] + (words.letters[at + 1] != letter), here + 1)
        depth += 1
        agree = np.where(here == 0, np.minimum(depth, words.length[query]), 0)
        open_ = (np.minimum(np.minimum(back, here), front) <= 1) & (agree <= most_shared)
        query, low, high, most_shared = query[open_], low[open_], high[open_], most_shared[open_]
        before, level, ahead = back[open_], here[open_], front[open_]
    return tuple(np.concatenate(side) for side in zip(*found))


def _search_files(entries: pa.Table) -> pa.RecordBatch:
    """(word, n_near, form_n, form) of every word within each of some whole files."""
    middles = sorted_words(entries["middle"].to_pylist())
    lists = entries["file"].combine_chunks().dictionary_encode().indices.to_numpy() * 2 + entries["longer"].to_numpy()
    most_shared, n = entries["most_shared"].to_numpy(), entries["n"].to_numpy()
    pairs = []
    for start in range(0, len(lists), QUERIES):
        own = np.arange(start, min(start + QUERIES, len(lists)))
        # Two longer words meet in the files made for their length.
        query = np.concatenate((own, own[lists[own] % 2 == 0]))
        wanted = np.concatenate((lists[own] // 2 * 2, lists[own[lists[own] % 2 == 0]] + 1))
        low, high = np.searchsorted(lists, wanted), np.searchsorted(lists, wanted, side="right")
        some = low < high
        pairs.append(near_pairs(middles, query[some], low[some], high[some], most_shared[query[some]]))
    query, near = (np.concatenate(side) for side in zip(*pairs))

    words = entries["word"].combine_chunks()
    place = np.empty(len(words), np.int64)
    place[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[near], -n[near], query))
    query, near = query[order], near[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(query[first])), pa.array(np.diff(np.append(first, len(query)))), pa.array(n[near[first]]),
         words.take(pa.array(near[first]))], ["word", "n_near", "form_n", "form"])


def _search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches the files of one partition, which come in order, some whole ones at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        names = batch["file"]
        if sum(map(len, waiting)) >= QUERIES and len(batch) and names[-1] != waiting[0]["file"][0]:
            # The last file of the batch may go on in the next one.
            cut = pc.index(names, names[-1]).as_py()
            if cut or waiting[-1]["file"][-1] != names[-1]:
                yield _search_files(pa.Table.from_batches([*waiting, batch[:cut]]))
                waiting, batch = [], batch[cut:]
        if len(batch):
            waiting.append(batch)
    if waiting:
        yield _search_files(pa.Table.from_batches(waiting))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word that has a form: the last word reached by following forms."""
    steps = store(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        further = store(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "spelling-roots")
        steps = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, least_ratio: Column | int = 2) -> DataFrame:
    """For each of some distinct words (word, n) the form it is a variant of.

    Columns: word, form, root, n, n_near, form_n.  Near words differ by exactly one
    inserted, deleted or replaced code point; there are ``n_near`` of them.  The form is
    the near word with the largest n (ties: the first in code-point order) if that,
    ``form_n``, is at least ``least_ratio`` (2 or more) times the word's own n; else null.  The
    root is the last word reached by following forms, or the word itself.

    A file holds words that agree in two thirds of their letters, and is
    searched in one task.  No words give no rows.
    """
    words = store(words, "spelling-words")
    files = _files(words).repartition("file").sortWithinPartitions("file", "longer", "middle")
    near = (files.mapInArrow(_search_partition, "word string, n_near bigint, form_n bigint, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")))
    most = -F.col("best.col1")
    leads = most >= F.col("n") * least_ratio
    found = store(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, most).alias("form_n")), "spelling-forms")
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")
