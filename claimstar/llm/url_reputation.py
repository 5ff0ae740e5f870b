"""URL filtering: written rules first, then the reputation of the page's host.

A host's share of good pages is estimated from labelled pages by empirical
Bayes. The share over all pages is the prior of a suffix (``com``), the suffix's
estimate that of its registered domains (``example.com``), and the domain's that
of its hosts. Each level is a beta-binomial model whose prior strength comes from
how much the shares at that level really differ, so a host with few labelled pages
is judged mostly by its domain. A host without any takes the estimate of its domain,
else of its suffix, else of all pages. A page is blocked when even the upper bound of
its host's share is below the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.components import stored

# Suffixes under which names are registered one level further down.
SECOND_LEVEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.uk")
LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for every page of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Lower-cased host: from ``://`` to the next ``/``, ``?`` or ``#``. Empty without ``://`` or for null."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    lowered = F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``. Empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(text, verdict) of the longest rule that fits, else null."""
    choice = F.lit(None).cast("struct<text: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        answer = F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(fits, answer).otherwise(choice)
    return choice


def _parents(host: Column) -> tuple[Column, Column]:
    """(suffix, registered domain) of a host."""
    last_two = F.substring_index(host, ".", -2)
    deep = last_two.isin(*SECOND_LEVEL_SUFFIXES)
    suffix = F.when(deep, last_two).otherwise(F.substring_index(host, ".", -1))
    return suffix, F.when(deep, F.substring_index(host, ".", -3)).otherwise(last_two)


def host_reputation(wanted: DataFrame, outcomes: DataFrame, bound_width: float = 1.645) -> DataFrame:
    """(host, share, low, high) per row of ``wanted`` (host): estimated share of good pages and its bounds.

    They come from ``outcomes`` (host, good) of the host, else of its domain, its
    suffix or all pages; without outcomes they are null. ``good`` is 1 or 0; rows with
    a null in either column are left out.
    """
    suffix, domain = _parents(F.col("host"))
    stats = outcomes.where("host IS NOT NULL AND good IS NOT NULL").groupBy("host").agg(
        F.sum("good").cast("double").alias("good"), F.count(F.lit(1)).cast("double").alias("pages")
    )
    hosts = stored(stats.select("host", suffix.alias("suffix"), domain.alias("domain"), "good", "pages"))
    mean, pages = hosts.agg(F.sum("good") / F.sum("pages"), F.sum("pages")).first()
    spread = sqrt(mean * (1 - mean) / (pages + 1)) if pages else None
    overall = F.struct(F.lit(mean).cast("double").alias("share"), F.lit(spread).cast("double").alias("spread"))
    found = wanted.select("host", suffix.alias("suffix"), domain.alias("domain"))
    estimates = None
    for depth, level in enumerate(LEVELS):
        keys = [*LEVELS[:depth], level]
        counts = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        if estimates is None:
            prior = counts.withColumn("prior", F.lit(mean).cast("double"))
        else:
            prior = counts.join(estimates.select(*keys[:-1], F.col("share").alias("prior")), keys[:-1])
        prior = stored(prior)
        strength = F.lit(_prior_strength(prior))
        a = F.col("prior") * strength + F.col("good")
        total = strength + F.col("pages")
        estimates = prior.withColumn("share", a / total).withColumn(
            "spread", F.sqrt(F.col("share") * (1 - F.col("share")) / (total + 1))
        )
        found = found.join(estimates.select(*keys, F.struct("share", "spread").alias(f"of_{level}")), keys, "left")
    nearest = found.select("host", F.coalesce("of_host", "of_domain", "of_suffix", overall).alias("e")).select("host", "e.*")
    width = F.lit(bound_width) * F.col("spread")
    return nearest.select("host", "share", (F.col("share") - width).alias("low"), (F.col("share") + width).alias("high"))


def _prior_strength(groups: DataFrame, least: float = 1.0, most: float = 1e4) -> float:
    """Pages that the prior counts for, by the method of moments on the groups' shares around their priors."""
    noise = F.col("prior") * (1 - F.col("prior"))
    seen = groups.where("pages > 1").agg(
        F.sum(F.col("pages") * F.pow(F.col("good") / F.col("pages") - F.col("prior"), 2)),
        F.sum(noise),
        F.sum(noise * (F.col("pages") - 1)),
    ).first()
    if not seen[0] or not seen[2]:
        return most
    overlap = (seen[0] - seen[1]) / seen[2]  # correlation of two pages' outcomes within a group
    return most if overlap <= 1 / most else max(least, 1 / overlap - 1)


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule],
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """(id, host, path, rule, share, verdict) per row of ``pages``.

    ``outcomes`` (id, good) are labelled pages. The longest fitting rule decides;
    without one, a page is blocked if its host's share of good pages is below
    ``threshold`` with confidence. A host without labelled pages has the share of its
    domain, else of its suffix, else of all pages. Urls that are null or have no host
    are allowed.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).select(
        "id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    labelled = urls.join(outcomes.select(F.col(id_column).alias("id"), "good"), "id").select("host", "good")
    reputation = host_reputation(urls.where("host != ''").select("host").distinct(), labelled.where("host != ''"))
    judged = urls.join(reputation, "host", "left").withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("high") < threshold, "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("match.text").alias("rule"),
        F.coalesce("match.verdict", by_host).alias("verdict"),
        "share",
    )
