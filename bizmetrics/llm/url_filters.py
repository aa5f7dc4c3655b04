"""Filtering pages by URL: fixed rules, and the reputation of their hosts.

A rule names a host and the start of a path.  Where no rule fits, the host's
own record decides.  Few pages of a host have been labelled, so its share of
bad pages is drawn towards that of its registered domain, which is drawn
towards that of its suffix, which is drawn towards that of all pages.  How
strongly is estimated from the data: the less groups differ beyond chance, the
more a small group is pulled in.  A host is blocked only if even the lower
bound of its share is above the limit.

Everything is built-in functions and joins of counts per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written

#: Share of bad pages above which a host is blocked, and deviations between mean and bound.
MAX_BAD_SHARE, DEVIATIONS = 0.5, 1.645
#: Registries that give out names below a second label.
SECOND_LEVEL = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "co.nz", "com.br", "com.cn", "co.in", "co.za")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, capitals, capitals.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to ``allow`` or ``block``) that fits, or null.

    A rule fits its host and all subdomains.  The rules become one expression,
    so this is for lists that a person keeps, not for millions of entries.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without user name and port."""
    name = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), ":[0-9]*$", "")
    last = lambda n: F.substring_index(name, ".", -n)
    long = last(2).isin(*SECOND_LEVEL)
    return F.when(long, last(3)).otherwise(last(2)), F.when(long, last(2)).otherwise(last(1))


def _pull(groups: DataFrame) -> DataFrame:
    """One row with ``pull``: how many pages the group above counts for.

    Moment estimate of the correlation within groups of a beta-binomial model.
    """
    sums = groups.agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.when(F.col("n") > 0, F.col("bad") * F.col("bad") / F.col("n"))).alias("fit"),
        F.sum((F.col("n") > 0).cast("long")).alias("groups"),
    )
    p = F.col("bad") / F.col("n")
    chance, spread = p * (1 - p), F.col("fit") - F.col("n") * p * p
    rest = F.col("n") - F.col("squares") / F.col("n") - (F.col("groups") - 1)
    within = F.when((F.col("n") > 0) & (chance > 0) & (rest > 0), (spread - chance * (F.col("groups") - 1)) / (chance * rest))
    within = F.least(F.greatest(F.coalesce(within, F.lit(0.01)), F.lit(0.001)), F.lit(0.5))
    return sums.select(((1 - within) / within).alias("pull"))


def host_reputation(pages: DataFrame) -> DataFrame:
    """``host, n, bad, bad_share, lower_bound`` for each host.

    ``pages`` has ``host`` and ``bad``: true, false, or null for pages that
    nobody labelled.  Hosts without labels take the record of their domain.
    Without any label, every share is one half and every bound far below it.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    domain, suffix = _domain(F.col("host"))
    hosts = written(hosts.withColumns({"domain": domain, "suffix": suffix}), "reputation")
    count = lambda frame, *keys: frame.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains, suffixes = count(hosts, "domain", "suffix"), count(hosts, "suffix")
    total = hosts.agg(F.coalesce((F.sum("bad") + 1) / (F.sum("n") + 2), F.lit(0.5)).alias("above"))

    def shrunk(groups: DataFrame, above: DataFrame, key: str | None) -> DataFrame:
        # the frames without a key have one row each
        joined = groups.join(above, key) if key else groups.crossJoin(F.broadcast(above))
        joined = joined.crossJoin(F.broadcast(_pull(groups)))
        return joined.withColumn("share", (F.col("bad") + F.col("pull") * F.col("above")) / (F.col("n") + F.col("pull")))

    suffixes = shrunk(suffixes, total, None).select("suffix", F.col("share").alias("above"))
    domains = shrunk(domains, suffixes, "suffix").select("domain", F.col("share").alias("above"))
    share, weight = F.col("share"), F.col("n") + F.col("pull")
    bound = F.greatest(share - DEVIATIONS * F.sqrt(share * (1 - share) / (weight + 1)), F.lit(0.0))
    return shrunk(hosts, domains, "domain").select("host", "n", "bad", share.alias("bad_share"), bound.alias("lower_bound"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", bad: str = "bad") -> DataFrame:
    """Add ``host, path, rule, verdict, bad_share, lower_bound`` to each page.

    Columns of these names are replaced.  A null URL has an empty host, and such
    pages are judged together like those of any other host.
    """
    new = ("host", "path", "rule", "verdict", "bad_share", "lower_bound")
    kept = F.struct(*(pages[f"`{c}`"] for c in pages.columns if c not in new))
    named = pages.select(kept.alias("page"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), F.col(bad).alias("bad"))
    record = host_reputation(named.select("host", "bad")).select("host", "bad_share", "lower_bound")
    joined = named.join(record, "host", "left").withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    by_host = F.when(F.col("lower_bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    return joined.withColumn("verdict", F.coalesce(by_rule, by_host)).select("page.*", *new)
