"""Secret scanning by patterns and by sliding-window entropy.

Known forms of secrets are found by their patterns.  Other long strings of
key-like characters are candidates: the Shannon entropy of each window of
characters is compared with a threshold for the candidate's character class.
As the window slides, one character leaves and one enters, and the entropy's
sum changes by terms of these two characters' counts alone.  Strings on the
allow list are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.common import store

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which equal starts are listed.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    # Whole strings of key characters with a digit among them, or of letters alone.
    "entropy": r"(?<![A-Za-z0-9+/=_-])(?:(?=[A-Za-z+/=_-]*+[0-9])[A-Za-z0-9+/=_-]{20,}|[A-Za-z]{20,}+=*+(?![A-Za-z0-9+/_-]))",
}
LEAST_VALUE = 12
WINDOW = 20
# Character classes, the first that fits counts, and the entropy in bits that a window must reach; at most
# log2(20) = 4.32.  Random keys of 20 characters reach it in over 90 % of cases.  Only for letters of one case is it
# two thirds (94 % at 32 characters), as long words come up to 3.58 bits.
CLASSES = {
    "hex": (r"^[0-9a-fA-F]+$", 3.0),
    "letters of one case": (r"^([a-z]+|[A-Z]+)=*$", 3.6),
    "letters": (r"^[A-Za-z]+=*$", 3.7),
    # Base32 and lower case with digits.
    "one case": (r"^([a-z0-9]+|[A-Z0-9]+)=*$", 3.4),
    "base64": (r"", 3.8),
}
ALLOWED = r"(?i)example|sample|placeholder|xxxx|0123456789|abcdefgh|^[0-9_/=+-]+$|^[0-9]+[a-z]+$|^[a-z]+[0-9]+$"


def _found(text: str, kind: int, pattern: str) -> Column:
    """Matches of the pattern, each with the length of the text since the last one."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.transform(matches, lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("turn"),
                                                       F.element_at(gaps, i + 1).alias("gap"), m.alias("match")))
    return F.when(F.rlike(text, F.lit(pattern)), pairs).otherwise(F.array().cast(
        "array<struct<kind: int, turn: int, gap: int, match: string>>"))


def _term(count: Column) -> Column:
    """count * log2(count), 0 for 0."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def dense_strings(strings: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, start, bits): the largest entropy of any window of each string.

    ``strings`` has row, start and match, of at least ``window`` characters.
    """
    signs = strings.select("row", "start", F.posexplode(F.split("match", "")).alias("at", "sign")).filter("sign != ''")
    alike = Window.partitionBy("row", "start", "sign").orderBy("at")
    entering = F.count("*").over(alike.rangeBetween(1 - window, -1))
    leaving = F.count("*").over(alike.rangeBetween(1, window - 1))
    order = Window.partitionBy("row", "start").orderBy("at")
    steps = signs.select("row", "start", "at", (_term(entering + 1) - _term(entering)).alias("gain"),
                         (_term(leaving + 1) - _term(leaving)).alias("loss"))
    gained = F.sum("gain").over(order.rowsBetween(Window.unboundedPreceding, 0))
    lost = F.coalesce(F.sum("loss").over(order.rowsBetween(Window.unboundedPreceding, -window)), F.lit(0.0))
    bits = F.log2(F.lit(float(window))) - (F.col("gained") - F.col("lost")) / window
    return (steps.select("row", "start", "at", gained.alias("gained"), lost.alias("lost")).filter(F.col("at") >= window - 1)
            .groupBy("row", "start").agg(F.max(bits).alias("bits")))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its ``spans``: an array of (start, order, kind, end).

    Offsets count code points, the end is exclusive, and spans are sorted by
    start, then by kind as in ``PATTERNS``.  Kinds are found independently, so
    one secret can appear under several.  Null and empty texts have no spans.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = F.concat(*[_found("text", i, p) for i, p in enumerate(PATTERNS.values())])
    # Documents without matches keep one row, with a null kind.
    matches = (rows.select(key, F.monotonically_increasing_id().alias("row"), found.alias("found"))
               .select(key, "row", F.explode_outer("found").alias("m")).select(key, "row", "m.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    located = store(matches.select(key, "row", "kind", (end - F.length("match")).alias("start"), end.alias("end"), "match"),
                    "secret-matches")

    names = list(PATTERNS)
    candidates = located.filter((F.col("kind") == names.index("entropy")) & ~F.rlike("match", F.lit(ALLOWED)))
    least = F.coalesce(*[F.when(F.rlike("match", F.lit(form)), bits) for form, bits in CLASSES.values()])
    bits = dense_strings(candidates.select("row", "start", "match")).select(
        F.col("row").alias("__row"), F.col("start").alias("__start"), "bits")
    dense = (candidates.join(bits, (F.col("row") == F.col("__row")) & (F.col("start") == F.col("__start")))
             .filter(F.col("bits") >= least).select(*located.columns))
    value = F.length(F.regexp_extract("match", ASSIGN, 1))
    known = located.filter(F.col("kind").isNull() | (F.col("kind") != names.index("entropy"))).withColumn(
        "kind", F.when((F.col("kind") == names.index("assign")) & (value < LEAST_VALUE), None).otherwise(F.col("kind")))
    name = F.element_at(F.array(*map(F.lit, names)), F.col("kind") + 1)
    span = F.when(F.col("kind").isNotNull(), F.struct("start", F.col("kind").alias("order"), name.alias("kind"), "end"))
    # Documents whose only matches were passed over come from this row of theirs.
    every = located.select(key, "row").distinct().select(key, "row", *[F.lit(None).cast(t).alias(c) for c, t in
                                                                       located.dtypes[2:]])
    return (known.unionByName(dense).unionByName(every).groupBy("row")
            .agg(F.first(key).alias(key), F.array_sort(F.collect_list(span)).alias("spans")).drop("row"))
