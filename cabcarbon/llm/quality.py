"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of the lines
beside it.  Forward-backward gives each line's marginal probability; a
document's marginals are averaged by line length, and a logistic curve turns
the average into the probability of a good document.

Only documents carry labels.  Lines start with their document's label; after
each fit the lines of bad documents that look good are set to good, as long as
one bad line remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.common import store, text_blocks

# Documents that training collects, and the lines of all of them, about 100 bytes each.
TRAIN_DOCS = 3000
TRAIN_LINES = 2_000_000
# Training cuts longer documents into chains of so many lines, as its steps take turns along a chain.
CHAIN_LINES = 2000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_LETTER = _UPPER | _LOWER | (np.arange(256) > 127)
_STOPS = np.isin(np.arange(256), list(b".,;:'-"))
_SIGN = (np.arange(256) > 32) & (np.arange(256) < 127) & ~(_UPPER | _LOWER | _DIGIT | _STOPS)
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))  # odd factors, modulo 2^64
OWN = 8
FEATURES = 1 + 3 * OWN


@dataclass
class Lines:
    """Lines of several documents: features, bytes, and each document's first line (and the end)."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def _between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` from each start to its end."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[ends] - total[starts]


def line_features(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Features of every line of the UTF-8 texts that ``offsets`` cut out of ``data``.

    Every text has at least one line.  A line's own features are its shares of
    upper case, signs, digits, words equal to the word before and words without
    letters, its words' length, its length, and whether it has words.
    """
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    counts = np.bincount(owner, minlength=len(offsets) - 1) + 1
    first = np.concatenate(([0], np.cumsum(counts)))
    starts = np.empty(first[-1], np.int64)
    is_first = np.zeros(first[-1], bool)
    is_first[first[:-1]] = True
    starts[is_first], starts[~is_first] = offsets[:-1], breaks + 1
    ends = np.empty_like(starts)
    is_last = np.zeros(first[-1], bool)
    is_last[first[1:] - 1] = True
    ends[is_last], ends[~is_last] = offsets[1:], breaks

    size = np.maximum(ends - starts, 1)
    upper, lower = _between(_UPPER[data], starts, ends), _between(_LOWER[data], starts, ends)

    inked = ~_SPACE[data]
    opens = inked.copy()
    opens[1:] &= ~inked[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    opens[text_starts] = inked[text_starts]
    word_starts = np.flatnonzero(opens)
    letters = _between(_LETTER[data], word_starts, np.append(word_starts[1:], len(data))[:len(word_starts)])
    if len(word_starts):
        span = np.diff(np.append(word_starts, len(data)))
        place = np.arange(word_starts[0], len(data)) - np.repeat(word_starts, span)
        inner = data[word_starts[0]:]
        values = np.where(_SPACE[inner], 0, inner.astype(np.uint64) + 1) * _POWERS[place & 255]
        hashes = np.add.reduceat(values, word_starts - word_starts[0])
        again = np.concatenate(([False], hashes[1:] == hashes[:-1]))
    else:
        again = np.zeros(0, bool)
    a, b = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    words = np.maximum(b - a, 1)
    own = np.stack([upper / np.maximum(upper + lower, 1), _between(_SIGN[data], starts, ends) / words,
                    _between(_DIGIT[data], starts, ends) / size, _between(again, a, b) / words,
                    _between(letters == 0, a, b) / words, np.minimum(size / words, 50) / 10,
                    np.log1p(size) / 10, b > a], axis=1).astype(np.float32)
    beside = np.zeros((len(own), 2 * OWN), np.float32)
    beside[1:, :OWN], beside[:-1, OWN:] = own[:-1], own[1:]
    beside[is_first, :OWN], beside[is_last, OWN:] = 0, 0
    return Lines(np.hstack([np.ones((len(own), 1), np.float32), own, beside]), ends - starts, first)


@dataclass
class LineModel:
    """``weights`` score a line as good against bad, ``moves`` each pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    base: float = 0.0

    def chains(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Marginals that each line is good, and summed marginals of neighbouring labels (2 x 2)."""
        score = np.stack([np.zeros(len(lines.features)), lines.features @ self.weights], axis=1)
        count = np.diff(lines.first)
        order = np.argsort(-count, kind="stable")
        first, count = lines.first[:-1][order], count[order]
        longest = count[0] if len(count) else 0
        active = np.searchsorted(-count, -np.arange(longest), side="left")  # chains longer than t
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[first] = score[first]
        for t in range(1, longest):
            at = first[:active[t]] + t
            ahead[at] = score[at] + np.logaddexp(ahead[at - 1, :1] + self.moves[0], ahead[at - 1, 1:] + self.moves[1])
        for t in range(longest - 2, -1, -1):
            at = first[:active[t + 1]] + t
            nxt = back[at + 1] + score[at + 1]
            back[at] = np.logaddexp(nxt[:, :1] + self.moves[:, 0], nxt[:, 1:] + self.moves[:, 1])
        both = ahead + back
        good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
        inner = np.ones(len(score), bool)
        inner[lines.first[:-1]] = False
        at = np.flatnonzero(inner)
        joint = ahead[at - 1][:, :, None] + self.moves + (score[at] + back[at])[:, None, :]
        joint -= np.logaddexp(both[at, 0], both[at, 1])[:, None, None]
        return good, np.exp(joint).sum(0)

    def document_means(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean of each document's line marginals, as a log-scaled badness."""
        good, _ = self.chains(lines)
        weight = lines.lengths + 1.0
        bad = np.add.reduceat((1 - good) * weight, lines.first[:-1]) / np.add.reduceat(weight, lines.first[:-1])
        return np.log(bad + 1e-3)

    def scores(self, lines: Lines) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-(self.base + self.slope * self.document_means(lines)), -500, 500)))


def _ascend(values: list[np.ndarray], gradient, steps: int, rate: float) -> list[np.ndarray]:
    """Adam on a concave function."""
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        for i, g in enumerate(gradient(values)):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g * g
            values[i] = values[i] + rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-9)
    return values


def fit_line_model(lines: Lines, labels: np.ndarray, rounds: int = 3, steps: int = 120) -> LineModel:
    """Fits the chain to lines whose documents have ``labels`` (1 good, 0 bad)."""
    model = LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    starts = [np.arange(a, b, CHAIN_LINES) for a, b in zip(lines.first, lines.first[1:])]
    chains = Lines(lines.features, lines.lengths, np.append(np.concatenate(starts), lines.first[-1]))
    owner = np.repeat(np.arange(len(labels)), np.diff(lines.first))
    truth = labels[owner].astype(float)
    inner = np.ones(len(owner), bool)
    inner[chains.first[:-1]] = False
    at = np.flatnonzero(inner)

    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[at - 1].astype(int), truth[at].astype(int)), 1)

        def gradient(values: list[np.ndarray]) -> list[np.ndarray]:
            good, moved = LineModel(*values).chains(chains)
            return [((truth - good) @ lines.features) / len(truth) - 1e-4 * values[0],
                    (seen - moved) / len(truth) - 1e-4 * values[1]]

        model = LineModel(*_ascend([model.weights, model.moves], gradient, steps, 0.15))
        good, _ = model.chains(chains)
        worst = good <= np.minimum.reduceat(good, lines.first[:-1])[owner]
        truth = np.where((labels[owner] == 1) | ((good > 0.5) & ~worst), 1.0, 0.0)

    means = model.document_means(lines)

    def curve(values: list[np.ndarray]) -> list[np.ndarray]:
        missed = labels - 1 / (1 + np.exp(-(values[0] + values[1] * means)))
        return [missed.mean() - 1e-4 * values[0], (missed * means).mean() - 1e-4 * values[1]]

    model.base, model.slope = map(float, _ascend([np.zeros(()), np.full((), -1.0)], curve, 800, 0.1))
    return model


def collect_lines(docs: DataFrame, text: str, label: str) -> tuple[Lines, np.ndarray]:
    """Line features and labels of ``docs``; the features are computed by the tasks."""

    @F.arrow_udf("struct<features: binary, lengths: binary>")
    def lines_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for data, offsets in text_blocks(texts):
                lines = line_features(data, offsets)
                rows += [(lines.features[a:b].tobytes(), lines.lengths[a:b].tobytes())
                         for a, b in zip(lines.first, lines.first[1:])]
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)],
                                             ["features", "lengths"])

    rows = docs.select(lines_of(F.col(text)).alias("lines"), F.col(label).cast("int").alias("label")).collect()
    features = np.frombuffer(b"".join(r.lines.features for r in rows), np.float32).reshape(-1, FEATURES)
    lengths = np.frombuffer(b"".join(r.lines.lengths for r in rows), np.int64)
    first = np.cumsum([0, *(len(r.lines.lengths) // lengths.itemsize for r in rows)])
    return Lines(features, lengths, first), np.array([r.label for r in rows], np.int64)


class QualityClassifier:
    """A fitted model that scores text columns."""

    def __init__(self, docs: DataFrame, model: LineModel):
        self._model = docs.sparkSession.sparkContext.broadcast(model)

    def score(self, text: F.Column) -> F.Column:
        """Probability that a text is good, a double; null texts count as empty."""
        model = self._model

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                blocks = [model.value.scores(line_features(*block)) for block in text_blocks(texts)]
                yield pa.array(np.concatenate(blocks) if blocks else [], pa.float64())

        return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", sample: int = TRAIN_DOCS, sample_lines: int = TRAIN_LINES) -> QualityClassifier:
    """Fits the classifier on labelled documents.

    ``labels`` has ``key`` and ``label`` (1 good, 0 bad).  At most ``sample``
    documents are used, chosen by a hash of the key, with at most ``sample_lines``
    lines in all; beyond that the longest are left out.  Nulls and further labels of a key are ignored.
    Unless both labels occur there is nothing to tell apart, and every text
    scores the smoothed share of good documents: 0.5 without labels.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(
        F.max(label).alias("__label"))
    chosen = known.orderBy(F.xxhash64(key), key).limit(sample)
    count = F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\n]+", "")) + 1
    rows = store(docs.select(key, text).join(F.broadcast(chosen), key).select(
        F.col(text).alias("text"), "__label", count.alias("lines")), "labelled-texts")
    # At most one sum for each length; the longest documents that still fit set the limit.
    lengths = rows.groupBy("lines").agg(F.sum("lines").alias("sum")).orderBy("lines").limit(sample).collect()
    fits = np.cumsum([r["sum"] for r in lengths]) <= sample_lines
    longest = max((r.lines for r, fit in zip(lengths, fits) if fit), default=0)
    lines, truth = collect_lines(rows.filter(F.col("lines") <= longest), "text", "__label")
    if len(set(truth.tolist())) < 2:
        odds = (truth.sum() + 1) / (len(truth) - truth.sum() + 1)
        return QualityClassifier(docs, LineModel(np.zeros(FEATURES), np.zeros((2, 2)), slope=0.0, base=float(np.log(odds))))
    return QualityClassifier(docs, fit_line_model(lines, truth))
