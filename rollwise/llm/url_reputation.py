"""URL filter: fixed rules first, then the reputation of the host.

Reputation is the share of a host's pages with a good outcome. Hosts with few
pages borrow from their registered domain, domains from their suffix, and
suffixes from all pages. Suffixes are those of the public suffix list, and all IP
addresses count as hosts of one empty suffix. At each level a beta prior around the parent's share is
updated with the own pages. How much a level trusts its parent is estimated
from how far its members lie apart. A host is blocked if even the upper bound of
its share is too low.

Defined results for odd input: a null URL, or one without ``://``, has an empty
host and path and is judged as a page of the empty host; repeated rows count as
often as they occur; hosts without any outcome are judged by the prior of all
pages; an empty table gives an empty result; extra columns are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence, Set

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.session import materialize, ship_package

# Standard errors between the mean of a share and its bound.
BOUND_ERRORS = 2.0
MIN_GOOD_SHARE = 0.5
# Suffixes under which domains are registered, as published on publicsuffix.org.
SUFFIX_FILE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "public_suffix_list.dat")

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The name or address in a host, between user and port.
NAME = re.compile(r"(?s)(?:.*@)?(\[.*\]|[^:]*)")
ADDRESS = re.compile(r"\[.*\]|[0-9]+(?:\.[0-9]+){3}", re.DOTALL)


def suffix_rules(path: str = SUFFIX_FILE) -> frozenset[str]:
    """The rules of a public suffix list, with names in both of their spellings."""
    with open(path, encoding="utf-8") as file:
        rules = {line.split()[0] for line in file if line.strip() and not line.startswith("//")}
    encoded = lambda label: label if label.isascii() else "xn--" + label.encode("punycode").decode()
    return frozenset(rules | {".".join(map(encoded, rule.split("."))) for rule in rules})


def registered_domain(host: str, rules: Set[str], depth: int) -> tuple[str, str]:
    """Public suffix and registered domain of a host.

    ``depth`` is the number of labels in the longest rule. A suffix without a
    rule has one label; an address is its own domain, without a suffix.
    """
    name = NAME.match(host)[1].rstrip(".")
    if ADDRESS.fullmatch(name):
        return "", name
    labels = name.split(".")
    for n in range(min(depth, len(labels)), 0, -1):
        suffix = ".".join(labels[-n:])
        if "!" + suffix in rules:
            n -= 1
            break
        if suffix in rules or "*." + suffix.partition(".")[2] in rules:
            break
    return ".".join(labels[-n:]), ".".join(labels[-n - 1 :])


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, with A to Z in lower case, and ``path``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), PARTS, i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), LETTERS, LETTERS.lower()), "path": part(2)})


def matching_rule(rules: Sequence[str]) -> Column:
    """The longest rule ``host/path`` that fits, for a short list of rules.

    A rule fits its host and all hosts below it, for paths that start with its
    own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        below = (F.col("host") == host) | F.col("host").endswith("." + host)
        found = F.when(below & F.col("path").startswith(slash + path), rule).otherwise(found)
    return found


def _prior_weight(groups: DataFrame) -> Column:
    """Pages that the parent's share is worth, from (n, good, prior).

    Method of moments: the more the groups differ beyond chance, the less.
    """
    spread = F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) / (F.col("prior") * (1 - F.col("prior"))))
    excess = (spread - F.sum("n")) / F.greatest(F.sum(F.col("n") * (F.col("n") - 1)), F.lit(1))
    correlation = F.greatest(F.lit(0.001), F.least(F.lit(0.5), excess))
    return groups.agg((1 - correlation) / correlation).first()[0] or 1.0


def host_reputation(outcomes: DataFrame, suffix_file: str = SUFFIX_FILE) -> DataFrame:
    """(host, mean, deviation) of the good share, from rows (host, good)."""
    spark = outcomes.sparkSession
    ship_package(spark)
    rules = suffix_rules(suffix_file)
    depth = max((rule.count(".") + 1 for rule in rules), default=1)

    def places(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for hosts in batches:
            found = [registered_domain(host or "", rules, depth) for host in hosts]
            yield pd.DataFrame(found, columns=["suffix", "domain"])

    hosts = outcomes.groupBy("host").agg(F.count("*").alias("n"), F.count_if("good").alias("good"))
    place = F.pandas_udf(places, "suffix string, domain string")
    hosts = hosts.withColumn("place", place("host")).select("host", "n", "good", "place.*")
    hosts = materialize(spark, hosts, "hosts")
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    parents, key = None, None
    for level in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        groups = hosts.groupBy(*level).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        overall = ((good or 0) + 1) / ((n or 0) + 2)
        if parents is None:
            groups = groups.withColumns({"prior": F.lit(overall), "prior_deviation": F.lit(0.0)})
        else:
            groups = groups.join(parents, key)
        groups = materialize(spark, groups, "reputation")
        weight = _prior_weight(groups)
        mean = (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)
        # What is borrowed from the parent is as uncertain as the parent's share.
        borrowed = weight / (F.col("n") + weight) * F.col("prior_deviation")
        deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + weight + 1) + borrowed * borrowed)
        parents, key = groups.select(*level, mean.alias("prior"), deviation.alias("prior_deviation")), level
    return groups.select("host", mean.alias("mean"), deviation.alias("deviation"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, block: Sequence[str], allow: Sequence[str], suffix_file: str = SUFFIX_FILE
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``good_share_bound`` and ``verdict``.

    ``outcomes`` has a host and whether a page of it was good. Of the rules in
    ``block`` and ``allow``, the longest that fits decides.
    """
    reputation = materialize(pages.sparkSession, host_reputation(outcomes, suffix_file), "host-reputation")
    bound = (F.col("mean") + BOUND_ERRORS * F.col("deviation")).alias("good_share_bound")
    judged = with_url_parts(pages).join(reputation.select("host", bound), "host", "left")
    judged = judged.withColumn("rule", matching_rule([*block, *allow]))
    by_host = F.when(F.col("good_share_bound") < MIN_GOOD_SHARE, "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
    return judged.withColumn("verdict", F.coalesce(by_rule, by_host))
