"""Stretches of text that repeat one block of words over and over.

A dictionary of basic factors names every stretch of 1, 2, 4, ... words so that
equal stretches share a name; a name of one length is a pair of names of half
of it.  Where a stretch occurs again no further on than it is long, both
occurrences overlap or touch, and their distance is a period.  In a run with
period q this holds from its first word on, at one distance for each start: an
arithmetic progression, whose first and last occurrence give the whole run.

Each period is taken at the shortest length that is not below it.  There the next
occurrence is exactly one period away, so that no run is found twice and none
by a multiple of its period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text that a task compares at a time; one longer text is a block alone.
BLOCK_BYTES = 2_000_000

RUNS = "struct<runs array<struct<start bigint, length bigint, period bigint>>, collapsed string>"


def factor_runs(names: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Runs in a sequence of word names: rows of (start, length, period), by start, then period.

    A run has at least ``least_words`` words and ``least_repeats`` (3 or more)
    periods.  Texts that share no names can be searched as one sequence: a
    stretch across two of them occurs only once.
    """
    if least_repeats < 3:
        raise ValueError(f"runs are found from three periods on, not {least_repeats}")
    found = [np.empty((0, 3), np.int64)]
    at, size = np.arange(len(names)), 1
    while len(at):
        order = np.argsort(names, kind="stable")
        alike = names[order[1:]] == names[order[:-1]]
        gap = np.zeros(len(at), np.int64)
        gap[order[:-1]] = np.where(alike, at[order[1:]] - at[order[:-1]], 0)

        near = np.flatnonzero((gap > size // 2) & (gap <= size))
        if len(near):
            starts, periods = at[near], gap[near]
            breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(periods) != 0)) + 1
            first, last = np.append(0, breaks), np.append(breaks, len(near)) - 1
            lengths = starts[last] - starts[first] + periods[first] + size
            runs = np.stack((starts[first], lengths, periods[first]), axis=1)
            found.append(runs[lengths >= np.maximum(least_words, least_repeats * periods[first])])

        # Only stretches that occur again can be part of longer ones that do.
        again = np.zeros(len(at), bool)
        again[order[1:]] = alike
        again[order[:-1]] |= alike
        ranks = np.empty(len(at), np.int64)
        ranks[order] = np.append(0, np.cumsum(~alike))
        at, ranks = at[again], ranks[again]
        after = np.minimum(np.searchsorted(at, at + size), max(len(at) - 1, 0))
        whole = at[after] == at + size
        names = ranks[whole] * (len(order) + 1) + ranks[after[whole]]
        at, size = at[whole], size * 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, each run cut down to its first period."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _search(texts: list[bytes], least_words: int, least_repeats: int) -> list[tuple[np.ndarray, bytes]]:
    """Runs and collapsed text of each of some texts, compared together."""
    split, names, known = [t.split() for t in texts], [], count()  # bytes split at ASCII white space only
    for words in split:
        own = defaultdict(known.__next__)
        names.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
    runs = factor_runs(np.concatenate(names), least_words, least_repeats)
    starts = np.cumsum([0, *map(len, split)])
    cuts = np.searchsorted(runs[:, 0], starts)
    found = []
    for i, words in enumerate(split):
        own = runs[cuts[i]:cuts[i + 1]] - (starts[i], 0, 0)
        found.append((own, _collapsed(words, own)))
    return found


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block, size = [], 0
    for value in texts:
        text = value.as_buffer().to_pybytes() if value.is_valid else b""
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def find_runs(text: Column, least_words: int = 24, least_repeats: int = 3) -> Column:
    """The runs of each text, and the text with each run cut down to its first period.

    A struct of ``runs`` (start, length and period in words, numbered from 0, by start,
    then period) and ``collapsed``, the words left, joined by single blanks.
    Words are parted by ASCII white space.  A run is as long as its smallest
    period allows.  Runs may overlap; a word goes if any run repeats it.
    A null text counts as empty: no runs, and an empty collapsed text.  A text is
    searched whole in one task, in about 60 bytes of memory for each of its bytes.
    """

    @F.arrow_udf(RUNS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [f for block in _blocks(texts) for f in _search(block, least_words, least_repeats)]
            runs = np.concatenate([np.empty((0, 3), np.int64), *[r for r, _ in found]])
            offsets = np.cumsum([0, *[len(r) for r, _ in found]]).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"])
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, spans),
                                              pa.array([c for _, c in found], pa.binary()).cast(pa.string())],
                                             ["runs", "collapsed"])

    return search(text)


def longest_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: its number of runs, the most repeated one, and checksums of all runs and of the text left.

    Columns: ``key``, n_runs, start, length, period, exponent_milli (a thousand
    times the periods in the run, cut to an integer), runs_sha256 (of a line
    ``start,length,period`` for each run) and collapsed_sha256.  Ties go to the
    earlier start, then the shorter period; without runs the four are null.
    """
    found = docs.select(key, find_runs(F.col(text)).alias("found")).select(key, "found.*")
    nothing = F.lit(None).cast("struct<start bigint, length bigint, period bigint>")
    # Fractions are compared by cross products, which are exact.
    most = F.reduce("runs", nothing, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", most).select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
