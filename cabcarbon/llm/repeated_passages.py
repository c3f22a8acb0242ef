"""Removes passages that occur earlier in the corpus, by prefix-free parsing.

A trigger is a place whose rolling hash is the smallest in some string of the
wanted length.  Each such string belongs to its own smallest trigger, wherever it
occurs, so that triggers cut texts into phrases: neighbouring strings with one trigger.
The corpus is then handled as a dictionary of distinct phrases and as the sequence of
their occurrences.  A repeated phrase repeats all its strings.  What is left to
compare are different phrases with the same trigger, at the edges of repeated
passages.  They are put into the order of a suffix array, which follows from
the suffix arrays of their own dictionary and parse; equal strings are neighbours there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.common import store, text_blocks

# Places that are hashed at a time; their number has to fit below the hash in 64 bits.
PIECE = 1 << 17
# Phrases that one task orders together, and phrases of one trigger beyond which
# their strings are compared one by one over all tasks.
TOGETHER = 8_000
CROWDED = 2_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(0).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = [np.uint64(pow(_BASE, 1 << k, 1 << 64)) for k in range(20)]
_PARSE_BYTES = 4  # of a trigger within the ordered phrases


def _hashes(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Rolling hashes of 1, 2, 4, ... bytes from each place, up to ``length``."""
    levels = [_BYTES[data]]
    while 2 << (len(levels) - 1) <= length:
        half = 1 << (len(levels) - 1)
        levels.append(levels[-1][:-half] * _POWERS[len(levels) - 1] + levels[-1][half:])
    return levels


def _hash_at(levels: list[np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each of some places."""
    value = np.zeros(len(at), np.uint64)
    for k in reversed(range(len(levels))):
        if length >> k & 1:
            value = value * _POWERS[k] + levels[k][at]
            at = at + (1 << k)
    return value


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count, reach = len(values) - width + 1, 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:count], values[width - reach:width - reach + count])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Phrases of some texts: text number, place, number of strings, trigger and phrase, both as hashes."""
    gram = 1 << ((length // 3).bit_length() - 1)
    for start in range(0, len(data) - length + 1, PIECE):
        piece = data[start:start + PIECE + length - 1]
        levels = _hashes(piece, length)
        grams = levels[gram.bit_length() - 1]
        place = np.uint64(2 * PIECE - 1)
        trigger = _smallest(grams & ~place | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & place

        # Strings that reach past the end of their text do not count.
        whole = np.ones(len(trigger), bool)
        ends = offsets[np.searchsorted(offsets, start, side="right"):np.searchsorted(offsets, start + len(piece))] - start
        across = (ends[:, None] - np.arange(1, length)).ravel()
        whole[across[(across >= 0) & (across < len(whole))]] = False
        change = trigger[1:] != trigger[:-1]
        first, last = whole.copy(), whole.copy()
        first[1:] &= change | ~whole[:-1]
        last[:-1] &= change | ~whole[1:]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        if len(first):
            strings = last - first + 1
            phrase = (_hash_at(levels, first, length) * _POWERS[0] + _hash_at(levels, last, length)) * _POWERS[1] \
                + strings.astype(np.uint64)
            text = np.searchsorted(offsets, start + first, side="right") - 1
            yield (text, start + first - offsets[text], strings, grams[trigger[first].astype(np.int64)].view(np.int64),
                   phrase.view(np.int64))


def _parsed(docs: DataFrame, length: int) -> DataFrame:
    """The phrases of ``docs`` (doc, version, text): doc, version, at, strings, trigger, phrase."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in text_blocks(batch["text"]):
                for text, at, strings, trigger, phrase in phrases(data, offsets, length):
                    rows = pa.array(text + done)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc"].take(rows), batch["version"].take(rows), pa.array(at, pa.int32()),
                         pa.array(strings, pa.int32()), pa.array(trigger), pa.array(phrase)],
                        ["doc", "version", "at", "strings", "trigger", "phrase"])
                done += len(offsets) - 1

    doc = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(parse, f"doc {doc}, version int, at int, strings int, trigger bigint, phrase bigint")


def suffix_ranks(symbols: np.ndarray, ends: np.ndarray, known: int = 1) -> np.ndarray:
    """Rank of the suffix from each place up to its end, from 1; equal suffixes share a rank.

    ``symbols`` order the suffixes by their first ``known`` elements.
    """
    places = np.arange(len(symbols))
    ranks = np.unique(symbols, return_inverse=True)[1] + 1
    longest = (ends - places).max(initial=0)
    while known < longest:
        after = places + known
        following = np.where(after < ends, ranks[np.minimum(after, len(ranks) - 1)], 0)
        ranks = np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)[1] + 1
        known *= 2
    return ranks


def corpus_order(texts: list[bytes], strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, place) of the first ``strings`` suffixes of each text, in the order of a suffix array.

    Texts are parsed once more, at triggers of a few bytes.  A suffix is ordered by
    the rest of its own phrase, from the suffix array of the dictionary, then by the
    phrases that follow, from that of the parse.  Phrases overlap by a trigger, so that
    no rest of a phrase begins with another one.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    value = np.zeros(len(data), np.uint32)
    for i in range(_PARSE_BYTES):
        value[:len(data) - i] = value[:len(data) - i] * np.uint32(0x01000193) + data[i:]
    cut = (value * np.uint32(_BASE & 0xFFFFFFFF) >> np.uint32(28)) == 0
    for i in range(_PARSE_BYTES):
        cut[starts + lengths - 1 - i] = False
    cut[starts] = True
    begin = np.flatnonzero(cut)
    text = np.searchsorted(starts, begin, side="right") - 1
    text_end = (starts + lengths)[text]
    end = np.minimum(np.append(begin[1:], len(data)) + _PARSE_BYTES, text_end)

    joined = data.tobytes()
    ids: dict[bytes, int] = {}
    parse = np.fromiter((ids.setdefault(joined[a:b], len(ids)) for a, b in zip(begin.tolist(), end.tolist())),
                        np.int64, len(begin))
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    dictionary = np.frombuffer(b"".join(ids), np.uint8)
    ends = np.repeat(np.cumsum(sizes), sizes)
    rest = ends - np.arange(len(dictionary))
    # Seven bytes at once; the eighth tells zeros from the end of the phrase.
    packed = np.minimum(rest, 7).astype(np.uint64)
    for i in range(7):
        packed[:len(dictionary) - i] |= np.where(rest > i, 1, 0)[:len(dictionary) - i].astype(np.uint64) \
            * dictionary[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    in_phrase = suffix_ranks(packed, ends, 7)
    first = np.cumsum(sizes) - sizes
    # Parse suffixes end with their text.
    parse_ends = np.searchsorted(begin, text_end)
    following = np.append(suffix_ranks(in_phrase[first[parse]], parse_ends), 0)

    owner = np.repeat(np.arange(len(texts)), strings)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = starts[owner] + place
    phrase = np.searchsorted(begin, at, side="right") - 1
    after = np.where(phrase + 1 < parse_ends[phrase], following[phrase + 1], 0)
    order = np.lexsort((after, in_phrase[first[parse[phrase]] + at - begin[phrase]]))
    return owner[order], place[order]


def repeats_between(texts: list[bytes], strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, place) of every string that also begins one of the ``strings`` first places of an earlier text.

    No string may occur twice in one text.
    """
    owner, place = corpus_order(texts, strings)
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum([0, *map(len, texts)])
    content = np.lib.stride_tricks.sliding_window_view(data, length)[starts[owner] + place]
    groups = np.flatnonzero(np.append(True, (content[1:] != content[:-1]).any(axis=1)))
    earliest = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, len(owner))))
    later = owner > earliest
    return owner[later], place[later]


def _place() -> Column:
    """The order of the corpus; documents without id come last."""
    return F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "version", "at")


def _edge_repeats(rivals: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings in phrases (doc, version, at, strings, trigger, bytes) that share triggers."""
    columns = ["doc", "version", "start", "end"]

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc", "version", "at")])  # nulls last
        text, place = repeats_between(table["bytes"].to_pylist(), table["strings"].to_numpy(), length)
        order = np.lexsort((place, text))
        text, place = text[order], place[order]
        new = np.append(True, (np.diff(text) != 0) | (np.diff(place) != 1))[:len(text)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(text))[:len(first)] - 1
        found = table.take(pa.array(text[first]))
        at = found["at"].to_numpy()
        return pa.table([found["doc"], found["version"], pa.array(at + place[first], pa.int32()),
                         pa.array(at + place[last] + length, pa.int32())], columns)

    parts = max(1, -(-rivals.count() // TOGETHER))
    doc = rivals.schema["doc"].dataType.simpleString()
    return (rivals.groupBy(F.pmod(F.xxhash64("trigger"), F.lit(parts)).alias("part"))
            .applyInArrow(search, f"doc {doc}, version int, start int, end int"))


def _crowded_repeats(rivals: DataFrame, length: int) -> DataFrame:
    """The same for triggers with very many phrases: every string is looked up among all others."""
    each = store(rivals.select("doc", "version", "at", "bytes", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("i"))
                 .select("doc", "version", (F.col("at") + F.col("i")).alias("at"),
                         F.substring("bytes", F.col("i") + 1, F.lit(length)).alias("string")), "crowded-strings")
    first = store(each.groupBy("string").agg(F.min(_place()).alias("first"), F.count("*").alias("n")).filter("n > 1"),
                  "crowded-firsts")
    return (each.join(first, "string").filter(_place() != F.col("first"))
            .select("doc", "version", F.col("at").alias("start"), (F.col("at") + length).alias("end")))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc, version, start, end) of repeated strings in ``docs`` (doc, version, text); spans may overlap."""
    parsed = _parsed(docs, length)
    again = store(parsed.groupBy("trigger").count().filter("count > 1").select("trigger"), "repeated-triggers")
    shared = store(parsed.join(again, "trigger", "left_semi"), "shared-phrases")
    dictionary = store(shared.groupBy("trigger", "phrase").agg(
        F.min(F.struct(_place().alias("place"), "strings")).alias("first"), F.count("*").alias("n")), "phrase-dictionary")
    later = (shared.join(dictionary.filter("n > 1"), ["trigger", "phrase"]).filter(_place() != F.col("first.place"))
             .select("doc", "version", F.col("at").alias("start"), (F.col("at") + F.col("strings") + (length - 1)).alias("end")))

    triggers = store(dictionary.groupBy("trigger").agg(F.count("*").alias("rivals")).filter("rivals > 1"), "shared-triggers")
    wanted = (dictionary.join(triggers, "trigger").select("first.place.*", "first.strings", "trigger", "rivals")
              .groupBy("doc", "version").agg(F.collect_list(F.struct("at", "strings", "trigger", "rivals")).alias("wanted"))
              .withColumnsRenamed({"doc": "in_doc", "version": "in_version"}))
    found = docs.join(wanted, F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("version") == F.col("in_version")))
    rivals = store(found.select("doc", "version", F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("part"))
                   .select("doc", "version", "part.*", F.substring("text", F.col("part.at") + 1, F.col("part.strings") + (length - 1))
                           .alias("bytes"))
                   .dropDuplicates(["doc", "version", "at"]), "rival-phrases")
    crowded = F.col("rivals") > CROWDED
    return (later.unionByName(_edge_repeats(rivals.filter(~crowded), length))
            .unionByName(_crowded_repeats(rivals.filter(crowded), length)))


def _cut(text: bytes, spans: np.ndarray) -> tuple[list[tuple[int, int]], bytes]:
    """The joined spans, and the text without them."""
    spans = spans[np.argsort(spans[:, 0])]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    starts, ends = spans[new, 0].tolist(), reach[np.append(new[1:], len(spans)) - 1].tolist()
    return list(zip(starts, ends)), b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus.

    Columns: ``key``, n_bytes, removed (array of start and end in bytes, in order, not touching) and kept,
    the remaining bytes, which may lack parts of a character.  A byte goes if a
    string of ``length`` bytes covers it that also starts earlier: in a document with a smaller
    key (nulls last) or before in the same one.  Strings are judged on the texts as given.

    Null texts count as empty.  Documents of one key are ordered by the hash of their text; rows
    equal in both are one document, and all get its result.
    """
    docs = docs.select(F.col(key).alias("doc"), F.hash(text).alias("version"), F.coalesce(text, F.lit("")).alias("text"))
    spans = (repeated_spans(docs, length).groupBy(F.col("doc").alias("in_doc"), F.col("version").alias("in_version"))
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    @F.arrow_udf("struct<removed array<struct<start int, end int>>, kept binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for t, s in zip(texts, spans):
            content, places = t.as_buffer().to_pybytes(), s.values
            removed, kept = ([], content) if places is None else _cut(content, np.stack(
                [places.field(name).to_numpy() for name in ("start", "end")], axis=1))
            found.append({"removed": [{"start": a, "end": b} for a, b in removed], "kept": kept})
        return pa.array(found, pa.struct([("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                                          ("kept", pa.binary())]))

    joined = docs.join(spans, F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("version") == F.col("in_version")), "left")
    return (joined.select(F.col("doc").alias(key), F.octet_length("text").cast("long").alias("n_bytes"),
                          cut("text", "spans").alias("cut")).select(key, "n_bytes", "cut.*"))
