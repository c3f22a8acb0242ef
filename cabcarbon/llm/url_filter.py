"""URL filtering by rules and by the reputation of hosts.

A host's share of bad pages is estimated from labelled pages.  Few labels say
little, so each estimate is shrunk by a beta prior towards the host's registered
domain, the domain's towards its suffix, and the suffix's towards all pages.
How strongly is learned from how much hosts, domains and suffixes differ.  A
host is blocked if even the lower bound of its share is too high.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.common import broadcast_if_small, store

# Suffixes of two labels under which anyone registers domains; others have one label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
                 "com.br", "com.mx", "com.ar", "co.in", "co.za", "com.cn", "com.tr", "co.kr", "com.tw")
# Largest share of bad pages that a host may have at its lower bound, and that bound's standard deviations.
MOST_BAD = 0.5
DEVIATIONS = 2.0
LEVELS = ("suffix", "domain", "host")
# Sizes of the prior sample to choose from, each a quarter above the last.
STRENGTHS = [0.1 * 1.25 ** i for i in range(42)]


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty for null and for URLs without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], string.ascii_uppercase, string.ascii_lowercase), parts[1]


def rule_for(rules: dict[str, str], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null where none fits.

    ``rules`` maps ``host/path`` to a verdict.  A rule fits its host and the
    host's subdomains, for paths that start with the rule's.  The rules become
    one expression, so their number should stay in the hundreds.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = text.partition("/")
        fits = ((F.col(host) == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _registered(host: str) -> tuple[Column, Column]:
    """Public suffix and registered domain of a host."""
    two = F.substring_index(host, ".", -2)
    long = two.isin(*LONG_SUFFIXES)
    return (F.when(long, two).otherwise(F.substring_index(host, ".", -1)),
            F.when(long, F.substring_index(host, ".", -3)).otherwise(two))


def _log_rise(start: Column, count: Column) -> Column:
    """log(gamma(start + count) / gamma(start)) by Stirling's series, to about 1e-5."""
    def log_gamma(x: Column) -> Column:
        y = x + 3
        return (y - 0.5) * F.log(y) - y + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(x * (x + 1) * (x + 2))
    return log_gamma(start + count) - log_gamma(start)


def _strength(groups: DataFrame) -> float:
    """Size of the prior sample under which the groups' counts are likeliest, each beta-binomial around ``prior``.

    A group's likelihood changes with the strength by little more than the log
    of its pages, so one group with most of the pages doesn't decide it.
    ``groups`` has seen, bad, prior and around, the labelled pages behind the
    prior.  A group that has all of these says nothing on how groups differ.
    Without others the prior is kept as it is.
    """
    n, bad, p, s = F.col("seen"), F.col("bad"), F.col("prior"), F.col("strength")
    fit = _log_rise(s * p, bad) + _log_rise(s * (1 - p), n - bad) - _log_rise(s, n)
    fits = (groups.filter((n > 1) & (n < F.col("around")))
            .select("seen", "bad", "prior", F.explode(F.array(*map(F.lit, STRENGTHS))).alias("strength"))
            .groupBy("strength").agg(F.sum(fit).alias("fit")).collect())
    return max(fits, key=lambda r: (r.fit, r.strength)).strength if fits else STRENGTHS[-1]


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(host, seen, bad, bad_share, bad_low) for every host of ``pages``.

    ``pages`` has ``host``; ``outcomes`` has ``host`` and ``bad`` (1 or 0, null
    ignored) for the labelled pages.  bad_share is the posterior mean and
    bad_low its lower bound.
    """
    suffix, domain = _registered("host")
    judged = outcomes.filter("bad IS NOT NULL").groupBy("host").agg(F.count("*").alias("seen"), F.sum("bad").alias("bad"))
    hosts = store(pages.select("host").distinct().join(judged, "host", "left").fillna(0, ["seen", "bad"])
                  .select("host", "seen", "bad", suffix.alias("suffix"), domain.alias("domain")), "hosts")
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen")).first()
    above, prior, around = None, F.lit(((total.bad or 0) + 1) / ((total.seen or 0) + 2)), F.lit(total.seen or 0)
    for i, level in enumerate(LEVELS):
        groups = hosts.groupBy(*LEVELS[max(0, i - 1):i + 1]).agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
        if above is not None:
            groups = groups.join(broadcast_if_small(above), LEVELS[i - 1])
        groups = store(groups.withColumn("prior", prior).withColumn("around", around), "reputation")
        strength = _strength(groups)
        good_sample = F.col("seen") + strength
        groups = groups.withColumn("share", (F.col("bad") + strength * F.col("prior")) / good_sample)
        above = groups.select(level, F.col("share").alias("above"), F.col("seen").alias("above_seen"))
        prior, around = F.col("above"), F.col("above_seen")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (good_sample + 1))
    return groups.select("host", "seen", "bad", F.col("share").alias("bad_share"),
                         F.greatest(F.lit(0.0), F.col("share") - DEVIATIONS * spread).alias("bad_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], key: str = "page_id",
               url: str = "url") -> DataFrame:
    """Allows or blocks every page.

    ``outcomes`` has ``url`` and ``bad`` for labelled pages.  Columns: ``key``,
    host, path, rule (null if none fits), verdict (the rule's, else by the
    host's reputation), bad_low.  Without outcomes every host is allowed.
    """
    host, path = url_parts(url)
    parsed = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    seen = outcomes.select(host.alias("host"), F.col("bad").cast("long").alias("bad"))
    known = store(host_reputation(parsed, seen).select("host", "bad_low"), "host-bounds")
    rule, verdict = rule_for(rules)
    by_host = F.when(F.col("bad_low") > MOST_BAD, "block").otherwise("allow")
    return (parsed.join(broadcast_if_small(known), "host")
            .select(key, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "bad_low"))
