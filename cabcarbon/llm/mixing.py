"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in hash order, repeated up to
``max_repeats`` times.  A document's virtual finish time is its source's words
up to and including it, divided by the source's weight.  Sorted by that time,
the sources advance in proportion to their weights, and the mix is the sorted
sequence up to the word budget.  A source whose repeats run out stops there and
the others go on, which shares its excess by weight.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.common import WORD, Cut, broadcast_if_small, refine_cuts, running_total, same, store

SEED = 20
# Virtual times are compared as integers of this many bits, 2 at the fair end.
TIME_BITS = 48
DIGIT = 12


def repeating_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """(source, weight): ``weights`` in turn for the sources by code point, null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    return docs.select(source).distinct().select(
        F.col(source).alias("source"), F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int, share: float) -> DataFrame:
    """(source, weight, source_size, target, fair_end), one row for each source.

    The budget is ``share`` of all words.  With sources ordered by the time at
    which their repeats run out, the largest of the candidate end times is the
    one at which the targets add up to the budget.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = totals.join(weights.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    known = known.drop("__source").withColumn("cap", F.col("source_size") * max_repeats)
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    everything = Window.partitionBy()
    run_out = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ends = known.withColumn("end", (F.sum("source_size").over(everything) * share - run_out) / still)
    return (ends.withColumn("fair_end", F.max("end").over(everything))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("fair_end")))
            .select("source", "weight", "source_size", "target", "fair_end"))


def finish_times(max_repeats: int) -> list[Column]:
    """Virtual finish time of each repeat, relative to the fair end."""
    return [(F.col("source_size") * n + F.col("queued")) / F.col("weight") / F.col("fair_end")
            for n in range(max_repeats)]


def _time_key(time: Column) -> Column:
    return F.floor(F.least(time, F.lit(2.0)) * 2.0 ** (TIME_BITS - 2)).cast("long")


def mix_plan(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, share: float = 1.0,
             key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document; one row for each row of ``docs``.

    ``weights`` has (source, weight), weights above 0; sources without a weight
    are left out.  Columns: ``key``, text_key, size (words; null and empty texts
    have 0), source, source_size, target (words for the source), times (array of
    virtual finish times) and copies (how many of them the mix takes).  Sources
    come near their target, within about one document.  The result depends on
    the rows alone; rows equal in all columns used are interchangeable.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sizes = store(docs.select(F.col(key), F.col(source).alias("source"), words.alias("size"),
                              F.xxhash64(text).alias("text_key"))
                  .withColumn("turn", F.xxhash64(F.lit(SEED), key, "text_key")), "mix-sizes")
    targets = store(source_targets(sizes, weights, max_repeats, share), "mix-targets")
    queued = running_total(sizes, ["source"], "turn", [key, "size"], "size", "queued")
    of = targets.withColumnRenamed("source", "__source")
    timed = queued.join(broadcast_if_small(of), same(queued, of, {"source": "__source"})).drop("__source")
    timed = store(timed.withColumn("times", F.when(F.col("fair_end") > 0, F.array(*finish_times(max_repeats)))),
                  "mix-times")

    # The budget in the global order of finish times is found digit by digit.
    budget = (targets.agg(F.sum("source_size")).first()[0] or 0) * share
    cuts = {0: Cut(budget)}
    keys = timed.select(F.lit(0).alias("node"), F.explode("times").alias("time"), F.col("size").alias("weight"))
    keys = keys.withColumn("key", _time_key(F.col("time")))
    for shift in range(TIME_BITS - DIGIT, -1, -DIGIT):
        cuts = refine_cuts(keys, cuts, shift, DIGIT)
    taken = [F.coalesce((_time_key(F.col("times")[n]) < cuts[0].prefix).cast("int"), F.lit(0))
             for n in range(max_repeats)]
    return timed.select(key, "text_key", "size", "source", "source_size", "target", "times",
                        reduce(add, taken).alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, share: float = 1.0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs`` in order of virtual finish time, each as often as taken.

    Columns are those of ``docs``.  Rows equal in key, text and source share one
    place in the queue.  Documents without words have no weight in the mix and
    stay once.
    """
    plan = mix_plan(docs, weights, max_repeats, share, key, text, source)
    places = (plan.groupBy(F.col(key).alias("__key"), F.col("text_key").alias("__text_key"), F.col("source").alias("__source"))
              .agg(F.max(F.when(F.col("size") > 0, F.col("copies")).otherwise(1)).alias("__copies"),
                   F.min("times").alias("__times"), (F.max("size") == 0).alias("__empty"))
              .filter("__copies > 0"))
    times = F.when(F.col("__times").isNull(), F.array(F.lit(0.0))).otherwise(
        F.slice("__times", F.lit(1), F.col("__copies")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Only these short rows are ordered by a sort of the whole; texts then go straight to their part.
    moments = store(places.select("__key", "__text_key", "__source", "__empty", F.posexplode(times).alias("__repeat", "__time"))
                    .repartitionByRange(parts, "__time").withColumn("__part", F.spark_partition_id()), "mix-moments")
    turn = F.xxhash64(F.lit(SEED), "__key", "__text_key")
    stretches = store(moments.groupBy(F.col("__source").alias("__of"), F.col("__empty").alias("__wordless"),
                                      F.col("__repeat").alias("__round"), F.col("__part").alias("__to"))
                      .agg(F.min(turn).alias("__first"), F.max(turn).alias("__last")), "mix-stretches")
    marked = docs.withColumn("__hash", F.xxhash64(text)).withColumns({
        "__turn": F.xxhash64(F.lit(SEED), key, "__hash"), "__no_words": ~F.coalesce(F.col(text).rlike(WORD), F.lit(False))})
    # A source's queue is in order of turns, so each part takes one stretch of them for each repeat.
    sent = marked.join(broadcast_if_small(stretches),
                       same(marked, stretches, {source: "__of", "__no_words": "__wordless"})
                       & marked["__turn"].between(stretches["__first"], stretches["__last"]))
    sent, moments = sent.repartitionById(parts, F.col("__to")), moments.repartitionById(parts, F.col("__part"))
    exact = same(sent, moments, {key: "__key", "__hash": "__text_key", source: "__source", "__round": "__repeat"})
    return (sent.join(moments.hint("merge"), (sent["__to"] == moments["__part"]) & exact)
            .sortWithinPartitions("__time").select(*[F.col(f"`{c}`") for c in docs.columns]))
