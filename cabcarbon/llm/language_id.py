"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its words' byte n-grams, which are
hashed into a fixed number of buckets; a linear softmax turns the mean into
probabilities.  Both are trained together by stochastic gradient descent.  On
texts kept from training a temperature is fitted, so that probabilities are
calibrated, and the threshold below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.common import text_blocks

BUCKETS = 1 << 16
GRAMS = (3, 4)
SIZE = 16
TRAIN_DOCS = 2000
# Times that a pass of the training visits a text at most.
MOST_VISITS = 20
UNKNOWN = "und"
# Bytes of text times languages that are scored at a time.
PIECE_CELLS = 1 << 21
# Share of accepted predictions that should be right.
PRECISION = 0.99

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[:65], _FOLD[91:97], _FOLD[123:128] = 32, 32, 32


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, and each text's first one (and the end).

    Every text gets one bucket for each byte and n; n-grams that reach into
    another word or text count as bucket 0.
    """
    folded = np.concatenate((_FOLD[data], np.full(max(GRAMS), 32, np.uint8))).astype(np.uint32)
    n = len(data)
    last = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)  # bytes left in the text
    blank = folded == 32
    found = np.empty((n, len(GRAMS)), np.int32)
    for i, size in enumerate(GRAMS):
        value = np.zeros(n, np.uint32)
        across = last < size
        for j in range(size):
            value |= folded[j:n + j] << np.uint32(8 * j)
            if 0 < j < size - 1:
                across |= blank[j:n + j]
        value = (value * np.uint32(2654435769) >> np.uint32(15)) % np.uint32(BUCKETS - 1) + np.uint32(1)
        found[:, i] = np.where(across, 0, value)
    return found.ravel(), offsets * len(GRAMS)


def gram_pieces(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The buckets of ``grams`` for at most ``size`` bytes at a time.

    Each piece has the number of its first text, its buckets, and where each of its texts
    starts in them (and the end).  A long text is spread over pieces.
    """
    for start in range(0, len(data), size):
        end = min(start + size, len(data))
        first = int(np.searchsorted(offsets, start, side="right")) - 1
        last = int(np.searchsorted(offsets, end))
        # N-grams that begin in the piece may end beyond it.
        borders = np.clip(offsets[first:last + 1], start, end + max(GRAMS) - 1) - start
        buckets, _ = grams(data[start:start + borders[-1]], borders)
        own = np.minimum(borders, end - start) * len(GRAMS)
        yield first, buckets[:own[-1]], own


@dataclass
class LanguageModel:
    """``table`` holds each bucket's share of the scores, that is embeddings times output weights."""

    languages: list[str]
    table: np.ndarray
    base: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        scores, used = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for first, buckets, starts in gram_pieces(data, offsets, max(1024, PIECE_CELLS // max(1, len(self.languages)))):
            full = np.flatnonzero(np.diff(starts))
            scores[first + full] += np.add.reduceat(self.table[buckets], starts[full], axis=0, dtype=np.float64)
            used[first + full] += np.add.reduceat(buckets > 0, starts[full], dtype=np.int64)
        scores /= np.maximum(used, 1)[:, None]
        return softmax((scores + self.base) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def fit_language_model(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], passes: int = 8,
                       rate: float = 0.5) -> LanguageModel:
    """Trains on bags of (buckets, shares); every fifth text of a language is kept for calibration."""
    languages = sorted(set(labels))
    truth = np.array([languages.index(x) for x in labels])
    random = np.random.default_rng(7)
    embeddings = random.normal(0, 0.1, (BUCKETS, SIZE))
    output, base = random.normal(0, 0.1, (SIZE, len(languages))), np.zeros(len(languages))
    kept = np.zeros(len(bags), bool)
    if len(bags) >= 50:
        for i in range(len(languages)):
            kept[np.flatnonzero(truth == i)[4::5]] = True
    train = np.flatnonzero(~kept)
    # Texts of rarer languages are seen more often, or the others would drown them.
    often = np.bincount(truth[train], minlength=len(languages))
    visits = np.repeat(train, np.clip(often.max() // often, 1, MOST_VISITS)[truth[train]])
    for step in range(passes):
        pace = rate * (1 - step / passes)
        for i in random.permutation(visits):
            buckets, shares = bags[i]
            mean = shares @ embeddings[buckets]
            missed = -softmax(mean @ output + base)
            missed[truth[i]] += 1
            back = output @ missed
            output += pace * np.outer(mean, missed)
            base += 0.1 * pace * missed
            embeddings[buckets] += pace * 20 * shares[:, None] * back
    table = embeddings @ output
    table[0] = 0
    model = LanguageModel(languages, table.astype(np.float32), base)

    check = np.flatnonzero(kept) if kept.any() else train
    scores = np.array([bags[i][1] @ table[bags[i][0]] for i in check]) + base
    loss = {t: -np.log(softmax(scores / t)[np.arange(len(check)), truth[check]] + 1e-12).mean()
            for t in np.geomspace(0.5, 5, 40)}
    model.temperature = float(min(loss, key=loss.get))
    sure = softmax(scores / model.temperature)
    order = np.argsort(-sure.max(1))
    right = np.cumsum((sure.argmax(1) == truth[check])[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= PRECISION)
    model.threshold = float(sure.max(1)[order][good[-1]]) if len(good) else 1.0
    return model


class LanguageIdentifier:
    """A fitted model for text columns."""

    def __init__(self, docs: DataFrame, model: LanguageModel):
        self._model = docs.sparkSession.sparkContext.broadcast(model)

    def identify(self, text: Column) -> Column:
        """Struct of language, score and accepted.

        The language is always one of those learned; ``accepted`` is false where
        the model is not sure enough.  Scores take the learned languages as about
        equally common.  Texts that are null or have no letter get
        ``und``, score 0 and are not accepted; so does every text if no language was learned.
        """
        model = self._model
        if not model.value.languages:
            return F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))

        @F.arrow_udf("struct<language: string, score: double>")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names = np.array(model.value.languages, object)
            for texts in batches:
                found = [model.value.probabilities(*block) for block in text_blocks(texts)]
                odds = np.concatenate(found) if found else np.zeros((0, len(names)))
                yield pa.StructArray.from_arrays([pa.array(names[odds.argmax(1)], pa.string()),
                                                  pa.array(odds.max(1), pa.float64())], ["language", "score"])

        written = F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))
        found = identify(text)
        return F.struct(F.when(written, found["language"]).otherwise(UNKNOWN).alias("language"),
                        F.when(written, found["score"]).otherwise(0.0).alias("score"),
                        (written & (found["score"] >= model.value.threshold)).alias("accepted"))


def _shares(counts: list[int], total: int) -> list[int]:
    """``total`` dealt evenly, but to none more than its count; ``counts`` ascend."""
    shares = []
    for i, count in enumerate(counts):
        shares.append(min(count, (total - sum(shares)) // (len(counts) - i)))
    return shares


def fit_language_id(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    sample: int = TRAIN_DOCS) -> LanguageIdentifier:
    """Fits the model on the labelled rows of ``docs``.

    At most ``sample`` rows are used, as many of each language as there are or as
    an even share allows, so rare languages are learned too.  Beyond ``sample``
    languages the most frequent are learned.  Within a language a hash of ``key``
    and text chooses; rows with null text or language are passed over.  The tasks
    count the n-grams, so the driver holds at most ``sample`` bags of ``BUCKETS`` entries.
    """

    @F.arrow_udf("struct<buckets: binary, shares: binary>")
    def bag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for data, offsets in text_blocks(texts):
                for a, b in zip(offsets, offsets[1:]):
                    met = np.zeros(BUCKETS, np.int64)
                    for _, buckets, _ in gram_pieces(data[a:b], np.array([0, b - a]), PIECE_CELLS):
                        met += np.bincount(buckets, minlength=BUCKETS)
                    met[0] = 0
                    ids = np.flatnonzero(met)
                    counts = met[ids]
                    rows.append((ids.astype(np.int32).tobytes(), (counts / max(1, counts.sum())).astype(np.float32).tobytes()))
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)],
                                             ["buckets", "shares"])

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key, text).alias("turn"))
    known = known.filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = (known.groupBy("lang").agg(F.count("*").alias("texts"), F.min("turn").alias("first"))
              .orderBy(F.desc("texts"), "lang").limit(sample).collect())[::-1]
    if not counts:
        return LanguageIdentifier(docs, LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0)))
    # Hashes up to ``last`` hold somewhat more rows than wanted; the texts are read again for these alone.
    limits = []
    for r, share in zip(counts, _shares([r.texts for r in counts], sample)):
        part = min(1.0, (share + 5 * share ** 0.5 + 20) / r.texts)
        limits.append((r.lang, share, max(r.first, min(2 ** 63 - 1, int((part - 0.5) * 2 ** 64)))))
    limits = F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, share int, last long"))
    near = known.join(limits, "lang").filter("turn <= last").groupBy("lang", "share", "turn").agg(F.first("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn"))
    chosen = near.withColumn("place", place).filter("place <= share")
    rows = chosen.select("lang", "turn", bag("text").alias("bag")).collect()
    rows.sort(key=lambda r: (r.turn, r.lang))
    bags = [(np.frombuffer(r.bag.buckets, np.int32), np.frombuffer(r.bag.shares, np.float32)) for r in rows]
    return LanguageIdentifier(docs, fit_language_model(bags, [r.lang for r in rows]))
