"""URL filter by host reputation, shrunk from host to registered domain to suffix.

Pages with a known outcome (good or bad) are counted per host. A beta prior
for each host comes from its registered domain, that of the domain from its
public suffix, that of the suffix from all pages; the strength of each prior
is estimated from how much the units below it differ. A page is allowed if
the lower bound of its host's posterior share of good pages is high enough,
so a host without outcomes is judged by its domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Public suffixes of two labels; every other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp",
                      "ne.jp", "co.nz", "com.br", "com.mx", "com.ar", "co.in", "co.za", "com.tr")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The host, A-Z lower-cased; empty without ``://`` or for a null url."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits, else null.

    ``rules`` is a short list kept by hand; each becomes part of the expression.
    """
    fits = lambda r: ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
    found = [F.when(fits(r), F.struct(F.lit(len(r.name)).alias("length"), F.lit(r.name).alias("rule"),
                                      F.lit(r.verdict).alias("verdict"))) for r in rules]
    nothing = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.greatest(nothing, nothing, *found)


def host_parts(host: Column) -> tuple[Column, Column]:
    """The registered domain and the public suffix of a host."""
    labels = F.split(host, r"\.")
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(n)),
                                          F.least(F.size(labels), F.lit(n))), ".")
    double = last(2).isin(*TWO_LABEL_SUFFIXES)
    return F.when(double, last(3)).otherwise(last(2)), F.when(double, last(2)).otherwise(last(1))


def _strength(units: DataFrame, share: str) -> Column:
    """Moment estimate of how many outcomes a prior at ``share`` is worth to the units below it."""
    n, good, m = F.col("n"), F.col("good"), F.col(share)
    spread = F.sum((good - n * m) * (good - n * m))     # of good counts about the prior's share
    chance = F.sum(n * m * (1 - m))                       # what chance alone gives
    pairs = F.sum(n * (n - 1) * m * (1 - m))              # weight of differences between the units
    alike = F.least(F.greatest((spread - chance) / pairs, F.lit(0.001)), F.lit(0.999))
    return F.coalesce((1 - alike) / alike, F.lit(1.0))


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posterior (a, b) of the share of good pages per host, domain, suffix and over all.

    ``outcomes`` has host and good (boolean), one row per page; rows with a
    null in either tell nothing and are left out.
    """
    known = outcomes.where(F.col("good").isNotNull() & F.col("host").isNotNull())
    domain, suffix = host_parts(F.col("host"))
    add = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    hosts = stage(known.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("good"))
                  .withColumn("domain", domain).withColumn("suffix", suffix), "host-outcomes")
    levels = {"suffix": hosts.groupBy("suffix").agg(*add), "domain": hosts.groupBy("suffix", "domain").agg(*add),
              "host": hosts}
    top = hosts.agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    posterior = {"all": top.select((F.col("good") + 1.0).alias("a"), (F.col("n") - F.col("good") + 1.0).alias("b"))}
    above, keys = posterior["all"], []
    for level, units in levels.items():
        prior = above.select(*keys, (F.col("a") / (F.col("a") + F.col("b"))).alias("share"))
        joined = units.join(prior, keys) if keys else units.join(F.broadcast(prior))  # a single row
        worth = joined.agg(_strength(joined, "share").alias("worth"))  # a single row
        good, bad, k, m = F.col("good"), F.col("n") - F.col("good"), F.col("worth"), F.col("share")
        above = stage(joined.join(F.broadcast(worth)).select(
            level, (good + k * m).alias("a"), (bad + k * (1 - m)).alias("b")), f"{level}-reputation")
        posterior[level], keys = above, [level]
    return posterior


def judge_urls(pages: DataFrame, rules: Sequence[Rule], least: float = 0.5,
               deviations: float = 1.0) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and the posterior bound.

    A rule decides its pages, and their verdicts are the outcomes from which
    the hosts' reputation is learnt. Every other page is allowed if the
    posterior share of good pages less ``deviations`` standard deviations is
    at least ``least``. A url without a host gets the verdict of all pages.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    read = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)))
    known = read.where(F.col("fit").isNotNull()).select(
        "host", (F.col("fit.verdict") == "allow").alias("good"))
    learnt = host_reputation(known)
    domain, suffix = host_parts(F.col("host"))
    found = read.withColumn("domain", domain).withColumn("suffix", suffix)
    for level in ("host", "domain", "suffix"):
        found = found.join(learnt[level].select(level, F.struct("a", "b").alias(f"by_{level}")), level, "left")
    found = found.join(F.broadcast(learnt["all"].select(F.struct("a", "b").alias("by_all"))))  # a single row
    beta = F.coalesce("by_host", "by_domain", "by_suffix", "by_all")
    n = beta["a"] + beta["b"]
    bound = beta["a"] / n - deviations * F.sqrt(beta["a"] * beta["b"] / (n * n * (n + 1)))
    return found.withColumn("bound", bound).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.when(F.col("bound") >= least, "allow").otherwise("block")).alias("verdict"),
        "bound")
