"""Filtering of web addresses by rules and by the reputation of their hosts.

Pages with a known outcome say how often a host is bad.  Most hosts have few of
them, so a host's rate is drawn towards its registered domain's, the domain's
towards its suffix's, and the suffix's towards the overall rate, each as a beta
prior whose weight the outcomes themselves determine.  A host is blocked when
even the lower bound of its rate is too high.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hosts whose rate of bad pages surely exceeds this are blocked; sure means so
#: many standard deviations of the posterior.
LIMIT, SURE = 0.5, 1.64
#: Second-level names under which domains are registered where the last label has two letters.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
LEVELS = ("suffix", "domain", "host")


def host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path(url: Column | str) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column | str, path: Column | str, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule like ``example.com/de/`` fits its host and all subdomains where the
    path begins with the rule's.
    """
    host, path = (F.col(c) if isinstance(c, str) else c for c in (host, path))
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _with_levels(table: DataFrame) -> DataFrame:
    """Registered domain and suffix of each host; a host of one label is its own.

    User names and ports don't count.  A numeric address is its own domain, and
    all of these share the empty suffix: machines with like numbers needn't
    belong together.
    """
    names = rf"([^.]+\.)?((?:(?:{SECOND_LEVEL})\.[^.]{{2}}|[^.]*))$"
    name = F.regexp_replace("host", r"^.*@|:[0-9]*$", "")
    numeric = name.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*\])$")
    return table.withColumn("domain", F.when(numeric, name).otherwise(F.regexp_extract(name, names, 0))).withColumn(
        "suffix", F.when(numeric, "").otherwise(F.regexp_extract(name, names, 2)))


def reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, domain, suffix, n, rate, bound)`` of every host of ``outcomes(host, bad, n)``.

    ``bad`` of ``n`` pages are bad.  ``rate`` is the posterior mean, ``bound``
    its lower bound.  A host whose ``n`` is 0 has the rate of its registered
    domain, or else its suffix or all pages, and a bound that allows for how much
    hosts differ.  Null hosts are left out.
    """
    hosts = outcomes.where("host IS NOT NULL AND n >= 0").groupBy("host").agg(F.sum("bad").alias("bad_host"), F.sum("n").alias("n_host"))
    table = _with_levels(hosts)
    domains = table.groupBy("suffix", "domain").agg(F.sum("bad_host").alias("bad_domain"), F.sum("n_host").alias("n_domain"))
    suffixes = domains.groupBy("suffix").agg(F.sum("bad_domain").alias("bad_suffix"), F.sum("n_domain").alias("n_suffix"))
    # One row of sums: a broadcast of fixed size.
    every = suffixes.agg(F.sum("bad_suffix").alias("bad_all"), F.sum("n_suffix").alias("n_all"))
    weights = [_prior_weight(t, level) for t, level in ((suffixes, "suffix"), (domains, "domain"), (hosts, "host"))]
    table = table.join(domains, ["suffix", "domain"]).join(suffixes, "suffix")
    for one in (every, *weights):
        table = table.crossJoin(F.broadcast(one))
    mean = (F.col("bad_all") + 1) / (F.col("n_all") + 2)
    for level in LEVELS:
        prior = mean
        strength = F.col(f"n_{level}") + F.col(f"weight_{level}")
        mean = (F.col(f"bad_{level}") + F.col(f"weight_{level}") * prior) / strength
    out = table.withColumn("rate", mean).withColumn("strength", strength)
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("strength") + 1))
    return out.select("host", "domain", "suffix", F.col("n_host").alias("n"), "rate", (F.col("rate") - SURE * spread).alias("bound"))


def _prior_weight(groups: DataFrame, level: str) -> DataFrame:
    """How many pages a level's prior counts for, by the method of moments: the
    more the groups' rates differ beyond chance, the fewer.  Between 1 and 1000."""
    n, bad = F.col(f"n_{level}"), F.col(f"bad_{level}")
    sums = groups.where(n > 0).agg(F.sum(bad).alias("k"), F.sum(n).alias("n"), F.count("*").alias("g"), F.sum(bad * bad / n).alias("q"), F.sum(n * n).alias("n2"))
    mean = F.col("k") / F.col("n")
    chance = mean * (1 - mean)
    between = F.col("q") - F.col("n") * mean * mean - (F.col("g") - 1) * chance
    share = between / F.nullif(chance * (F.col("n") - F.col("n2") / F.col("n") - F.col("g") + 1), F.lit(0))
    weight = F.when(share > 0, 1 / share - 1).otherwise(1000.0)
    return sums.select(F.coalesce(F.least(F.greatest(weight, F.lit(1.0)), F.lit(1000.0)), F.lit(1000.0)).alias(f"weight_{level}"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Mapping[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """``(key, host, path, rule, verdict, rate)``: ``allow`` or ``block`` for every address.

    ``rules`` map ``host/path`` to a verdict and go first; then the host's
    reputation from ``outcomes(host, bad, n)`` decides.  Hosts without an
    outcome are judged by their domain, suffix or all pages.  Addresses without
    ``://``, whose host is empty, are allowed.
    """
    rows = pages.select(F.col(key).alias("key"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    rows = rows.withColumn("rule", matching_rule("host", "path", rules))
    seen = rows.where("host != ''").select("host", F.lit(0).alias("bad"), F.lit(0).alias("n")).distinct()
    known = reputation(outcomes.select("host", "bad", "n").union(seen)).select("host", "rate", "bound")
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map(F.lit(""), F.lit(""))
    own = F.when(F.col("bound") > LIMIT, "block").otherwise("allow")
    verdict = F.coalesce(F.try_element_at(verdicts, F.col("rule")), own)
    return rows.join(known, "host", "left").select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "rate")
