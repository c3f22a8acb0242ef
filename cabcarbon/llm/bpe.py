"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are split into pieces as the tokenizer's file says, and the pieces not
met before are merged together: an index maps every active merge rank to all
positions of its pair, the smallest active rank is applied at all of them at
once, and only the lists of the neighbouring pairs change.  A merged token
first occurs in pairs of higher rank, so ascending order gives each piece the
same result as merging it alone.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

# The split of byte-level BPE: English contractions, words, numbers, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters of text, and pieces remembered, that one task holds at a time.
BLOCK_CHARS = 4_000_000
# The same where tokens are decoded as well, which keeps three forms of each text.
ROUND_TRIP_CHARS = 500_000
KNOWN_PIECES = 200_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one tokenizer file in JSON, given as text."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        splitter = content["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or content["normalizer"]:
            raise ValueError("not a byte-level BPE tokenizer without normalisation")
        byte = byte_characters()
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = {i: bytes(byte[c] for c in token) for token, i in model["vocab"].items()}
        self.bytes |= {i: token.encode() for token, i in self.added.items()}
        ids = model["vocab"]
        self.of_byte = np.zeros(256, np.int32)
        for character, value in byte.items():
            self.of_byte[value] = ids[character]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.size = max(self.bytes) + 1
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.split = regex.compile(PIECES)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") \
            if self.added else None
        self.known: dict[str, bytes] = {t: np.int32(i).tobytes() for t, i in self.added.items()}
        self.assigned: set[str] = set()
        self.library = ByteLevel(add_prefix_space=False)

    def pieces(self, text: str) -> list[str]:
        """The text's pieces; added tokens are pieces of their own."""
        if self.special and self.special.search(text):
            return [p for part in self.special.split(text)
                    for p in ([part] if part in self.added else self._pieces(part))]
        return self._pieces(text)

    def _pieces(self, text: str) -> list[str]:
        if not text.isascii() and (new := set(text) - self.assigned):
            # Recent additions to Unicode may be letters here and signs to the tokenizer's own library.
            if recent := {c for c in new if unicodedata.category(c) == "Cn"}:
                alike = str.maketrans({c: self._alike(c) for c in recent})
                return [text[m.start():m.end()] for m in self.split.finditer(text.translate(alike))]
            self.assigned |= new
        return self.split.findall(text)

    def _alike(self, character: str) -> str:
        """A common character that is split like this one."""
        for common in "a1":
            if len(self.library.pre_tokenize_str(common + character)) == 1:
                return common
        return "§"

    def ranks(self, tokens: np.ndarray, at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Merge rank of the pair at each position, -1 if it never merges."""
        keys = tokens[at].astype(np.int64) * self.size + tokens[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.order[found], -1)

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece, packed as little-endian 32-bit integers."""
        raw = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(lengths)
        tokens = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        n = len(tokens)
        after = np.arange(1, n + 1, dtype=np.int32)
        after[ends - 1] = n  # past the end: a position that never pairs
        before = np.arange(-1, n - 1, dtype=np.int32)
        before[(ends - lengths)] = n
        tokens, before, after = np.append(tokens, -1), np.append(before, n), np.append(after, n)

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = self.ranks(tokens, at, after[at])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if len(at):
                order = np.argsort(ranks, kind="stable")
                at, ranks = at[order], ranks[order]
                borders = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                starts = [0, *borders.tolist()]
                for a, b, rank in zip(starts, [*starts[1:], len(at)], ranks[starts].tolist()):
                    if rank not in index:
                        heapq.heappush(active, rank)
                    index[rank].append(at[a:b])

        everywhere = np.arange(n, dtype=np.int32)
        add(everywhere[after[:-1] < n])
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else np.unique(lists[0])
            left, right = self.left[rank], self.right[rank]
            at = at[(tokens[at] == left) & (tokens[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a run of equal tokens every other pair merges, from the left.
                chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follows = after[gone]
            tokens[at], tokens[gone] = self.merged[rank], -1
            after[at], before[follows] = follows, at
            before[n] = n
            previous = before[at]
            add(np.concatenate((previous[previous < n], at[follows < n])))
        kept = np.flatnonzero(tokens >= 0)
        packed = tokens[kept].astype("<i4").tobytes()
        cuts = (np.searchsorted(kept, np.concatenate(([0], ends))) * 4).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        split = [self.pieces(t) for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known = {t: self.known[t] for t in self.added}
        new = list(set().union(*split) - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge(new)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(packed, "<i4").tolist())).decode("utf-8", "replace")


def _blocks(texts: pa.Array, most_chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Texts in lists of about ``most_chars`` characters; null as empty."""
    block, chars = [], 0
    for value in texts:
        text = value.as_py() or ""
        if block and chars + len(text) > most_chars:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text)
    if block:
        yield block


class SparkBpe:
    """A tokenizer for DataFrame columns.

    ``path`` names a tokenizer file in JSON that this program can read; its
    content, a few MB, goes to the executors as a broadcast variable.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids as binary, each a little-endian unsigned 32-bit integer; null texts as empty."""
        definition = self._definition

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = ByteBpe(definition.value)
            for texts in batches:
                yield pa.array([ids for block in _blocks(texts) for ids in bpe.encode(block)], pa.binary())

        return encode(text)

    def decode(self, tokens: Column) -> Column:
        """The text of a column that ``encode`` made; null stays null."""
        definition = self._definition

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = ByteBpe(definition.value)
            for packed in batches:
                yield pa.array([bpe.decode(p.as_py()) if p.is_valid else None for p in packed], pa.string())

        return decode(tokens)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``tokens``, as by ``encode``, and ``decoded``, the text that they decode to.

        One worker does both, so that each task holds the vocabulary once.
        """
        definition = self._definition

        @F.arrow_udf("struct<tokens binary, decoded string>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = ByteBpe(definition.value)
            for texts in batches:
                parts = []
                for block in _blocks(texts, ROUND_TRIP_CHARS):
                    tokens = bpe.encode(block)
                    parts.append(pa.StructArray.from_arrays(
                        [pa.array(tokens, pa.binary()), pa.array(map(bpe.decode, tokens), pa.string())], ["tokens", "decoded"]))
                yield pa.concat_arrays(parts)

        return both(text)


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with tokens (packed ids, see ``SparkBpe.encode``) and n_tokens in place of their text.

    Columns named so before are replaced.
    """
    tokens = SparkBpe(docs.sparkSession, path).encode(F.col(text))
    return (docs.withColumn("tokens", tokens).withColumn("n_tokens", (F.length("tokens") / 4).cast("long")).drop(text))
