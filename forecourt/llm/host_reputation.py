"""URL filtering by fixed rules and by the reputation of hosts.

Labelled pages say how often a host's pages turn out bad. Most hosts have few
labels, so their rate is shrunk towards the rate of their registered domain, the
domain's towards its public suffix and the suffix's towards all pages, each time
through a beta prior whose strength is estimated from how much the groups of that
level differ (empirical Bayes). A host is blocked when even the lower bound of
its posterior bad rate is above a limit.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import Scratch

#: Below a country's two letters, names are registered under these labels, as in co.uk or com.mx.
COUNTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: A host is blocked if its bad rate is above this with about 95% posterior probability.
MAX_BAD_RATE = 0.5
BOUND_Z = 1.645


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both empty for a url that is NULL or lacks ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", pattern, i), F.lit(""))
    return pages.withColumns(
        {"host": F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), "path": part(2)}
    )


def matching_rule(rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (such as ``example.net/en/``) that fits host and path, else NULL.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(fits & F.col("path").startswith(slash + path), rule).otherwise(found)
    return found


def _domain_and_suffix(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """The registered domain and public suffix of a host without its port; an IP address is both."""
    name = F.regexp_replace(host, r":[0-9]*$", "")
    labels = F.split(name, r"\.")
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(n)), F.lit(n)), ".")
    size = F.when(last(2).rlike(rf"^({'|'.join(COUNTRY_LABELS)})\.[a-z][a-z]$"), 2).otherwise(1)
    for n in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        size = F.when(last(n).isin(*[s for s in suffixes if s.count(".") + 1 == n]), n).otherwise(size)
    longest = max([2, *(suffix.count(".") + 1 for suffix in suffixes)])
    domain, suffix = last(2), last(1)
    for n in range(2, longest + 1):
        domain, suffix = F.when(size == n, last(n + 1)).otherwise(domain), F.when(size == n, last(n)).otherwise(suffix)
    address = name.rlike(r"^([0-9]{1,3}\.){3}[0-9]{1,3}$|^\[")
    return F.when(address, name).otherwise(domain), F.when(address, name).otherwise(suffix)


def _prior_strength(groups: DataFrame) -> float:
    """How many labels the prior of a level is worth, by the method of moments."""
    known = groups.where("n > 0").select(F.col("n").cast("double"), F.col("bad").cast("double"))
    s = known.agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("n2"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("b2"),
    ).first()
    if s["groups"] < 2 or not 0 < s["bad"] < s["n"]:
        return 10.0
    mean = s["bad"] / s["n"]
    spread, within = s["b2"] - s["n"] * mean**2, mean * (1 - mean)
    room = s["n"] - s["n2"] / s["n"] - (s["groups"] - 1)
    share = (spread / within - (s["groups"] - 1)) / room if room > 0 else 0.0
    return min(max(1 / share - 1, 1.0), 1e6) if share > 0 else 1e6


def host_reputations(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """host, n_labelled, bad_rate (posterior mean) and bad_rate_low (its lower bound).

    ``outcomes`` has a row per page: host, and bad (0 or 1; NULL if unlabelled). ``suffixes``
    are public suffixes, such as those of the public list, beyond single labels and
    COUNTRY_LABELS under a country.
    """
    scratch = Scratch(outcomes.sparkSession, "host-reputation")
    domain, suffix = _domain_and_suffix(F.col("host"), suffixes)
    counted = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = scratch.keep(counted.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains, suffixes = hosts.groupBy("suffix", "domain").agg(*sums), hosts.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    everywhere = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    def shrunk(groups: DataFrame, prior: Column) -> Column:
        strength = _prior_strength(groups)
        return (F.col("bad") + prior * strength) / (F.col("n") + strength)

    by_suffix = suffixes.select("suffix", shrunk(suffixes, F.lit(everywhere)).alias("suffix_rate"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", shrunk(domains, F.col("suffix_rate")).alias("domain_rate"))
    strength = _prior_strength(hosts)
    rate = (F.col("bad") + F.col("domain_rate") * strength) / (F.col("n") + strength)
    deviation = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("n") + strength + 1))
    return (
        hosts.join(by_domain, "domain")
        .withColumn("bad_rate", rate)
        .select("host", F.col("n").alias("n_labelled"), "bad_rate", (F.col("bad_rate") - BOUND_Z * deviation).alias("bad_rate_low"))
    )


def judge_urls(pages: DataFrame, labels: DataFrame, block: Sequence[str], allow: Sequence[str], suffixes: Sequence[str] = ()) -> DataFrame:
    """Allow or block every page by its url; ``suffixes`` as in :func:`host_reputations`.

    ``labels`` (doc_id, quality, toxic) judges pages by their id; a page is bad if it
    is toxic or its quality is 0, and a label repeated for an id counts as bad if any
    is. Returns page_id, host, path, rule (the longest fitting rule or NULL), verdict
    (the rule's, else by the host's reputation), n_labelled, bad_rate and bad_rate_low.
    Pages without a host share the reputation of the empty host. Repeated rows are
    judged alike, each on its own.
    """
    urls = with_host_and_path(pages.select("page_id", "url"))
    is_bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)
    outcomes = labels.groupBy(F.col("doc_id").alias("page_id")).agg(F.max(is_bad).alias("bad"))
    reputations = host_reputations(urls.join(outcomes, "page_id", "left").select("host", "bad"), suffixes)
    judged = urls.join(reputations, "host", "left").withColumn("rule", matching_rule([*block, *allow]))
    verdict = (
        F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isin(*allow), "allow")
        .when(F.col("bad_rate_low") > MAX_BAD_RATE, "block").otherwise("allow")
    )
    return judged.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "n_labelled", "bad_rate", "bad_rate_low"
    )
