"""URL filtering by rules and by the reputation of hosts, with DataFrame operations only.

A host's share of good pages is estimated from labelled pages. Most hosts have few of them,
so each estimate is shrunk towards its parent's: host to registered domain, domain to public
suffix, suffix to the whole web. Each level's beta prior gets its strength from how much the
groups on that level differ (method of moments on beta-binomial counts). A URL is blocked if
even the upper bound of its host's posterior share stays under the required share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path if one is given."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; '' for null or no ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(str(r)), str(r)))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def suffix_of(host: Column, suffixes: list[str]) -> Column:
    """The longest listed suffix that the host ends in, else its last label."""
    known = [F.when((host == s) | host.endswith("." + s), F.lit(s)) for s in sorted(suffixes, key=len, reverse=True)]
    return F.coalesce(*known, F.substring_index(host, ".", -1))


def domain_of(host: Column, suffix: Column) -> Column:
    """The suffix and the one label before it."""
    before = F.substring_index(F.substring(host, F.lit(1), F.length(host) - F.length(suffix) - 1), ".", -1)
    return F.when(before == "", suffix).otherwise(F.concat_ws(".", before, suffix))


def with_levels(df: DataFrame, suffixes: list[str]) -> DataFrame:
    return (df.withColumn("suffix", suffix_of(F.col("host"), suffixes))
            .withColumn("domain", domain_of(F.col("host"), F.col("suffix"))))


def reputation(outcomes: DataFrame, suffixes: list[str], prior_strength: float = 10.0) -> DataFrame:
    """Posterior (host, alpha, beta) per host, and per domain and suffix under their own names.

    ``outcomes`` has ``host`` and ``good`` (0 or 1; null rows don't count). The row for '' holds
    the estimate for the whole web. Only sums over all groups of a level reach the driver.
    """
    pages = with_levels(outcomes.where("good is not null and host <> ''"), suffixes)
    counts = pages.groupBy("suffix", "domain", "host").agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col("good").cast("double")).alias("k")).persist()
    total = counts.agg(F.sum("n"), F.sum("k")).first()
    n, k = total[0] or 0.0, total[1] or 0.0
    mean = (k + 1) / (n + 2)
    parent = None
    levels = [outcomes.sparkSession.createDataFrame([("", "", k + 1, n - k + 1)], "level string, host string, alpha double, beta double")]
    for at, level in enumerate(LEVELS):
        groups = counts.groupBy(*LEVELS[:at + 1]).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        strength = prior(groups, mean, prior_strength)
        if parent is None:
            groups = groups.withColumn("prior", F.lit(mean))
        else:
            groups = groups.join(parent, list(LEVELS[:at]), "left")
        groups = groups.select(*LEVELS[:at + 1], (F.col("k") + F.col("prior") * strength).alias("alpha"),
                               (F.col("n") - F.col("k") + (1 - F.col("prior")) * strength).alias("beta"))
        levels.append(groups.select(F.lit(level).alias("level"), F.col(level).alias("host"), "alpha", "beta"))
        parent = groups.select(*LEVELS[:at + 1], (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior"))
    found = levels[0]
    for x in levels[1:]:
        found = found.unionByName(x)
    return found


def prior(groups: DataFrame, mean: float, default: float) -> float:
    """Prior observations per group: few if the groups' shares differ more than chance explains."""
    n, squares, sizes, m = groups.where("n >= 2").agg(
        F.sum("n"), F.sum(F.col("n") * (F.col("k") / F.col("n") - mean) ** 2), F.sum(F.col("n") ** 2), F.count("*")).first()
    if not m or m < 3:
        return default
    spread = mean * (1 - mean)
    between = (squares - m * spread) / (n - m)
    return min(1000.0, max(1.0, spread / between - 1)) if between > 0 else 1000.0


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], suffixes: list[str] = (),
               least_good: float = 0.5, deviations: float = 2.0, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule``, ``good_share`` and ``verdict``.

    A rule decides where one fits. Else the URL is blocked if the posterior mean of its host's
    share of good pages plus ``deviations`` standard deviations is under ``least_good``. Hosts
    without labelled pages take their domain's or suffix's estimate, URLs without a host that
    of the whole web. Existing columns with these names are replaced.
    """
    learned = reputation(outcomes, list(suffixes))
    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    deviation = F.sqrt(mean * (1 - mean) / (F.col("alpha") + F.col("beta") + 1))
    learned = learned.select("level", "host", F.struct(mean.alias("share"), (mean + deviations * deviation).alias("bound")).alias("estimate"))
    made = ("host", "path", "rule", "verdict", "good_share")
    rest = [c for c in pages.columns if c not in made]
    judged = pages.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("page"), host_of(F.col(url)).alias("host"),
                          path_of(F.col(url)).alias("path"))
    hosts = with_levels(judged.select("host").distinct(), list(suffixes))
    for level in LEVELS:
        own = learned.where(F.col("level") == level).select(F.col("host").alias("name"), F.col("estimate").alias(f"by {level}"))
        hosts = hosts.join(own, hosts[level] == own["name"], "left").drop("name")
    web = learned.where("level = ''").select("estimate.*").first()
    web = F.struct(F.lit(web.share).alias("share"), F.lit(web.bound).alias("bound"))
    hosts = hosts.select("host", F.coalesce("by host", "by domain", "by suffix", web).alias("estimate"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (judged.join(hosts, "host").withColumn("found", rule)
            .select("page.*", "host", "path", F.col("found.rule").alias("rule"), F.col("estimate.share").alias("good_share"),
                    F.coalesce("found.verdict", F.when(F.col("estimate.bound") < least_good, "block").otherwise("allow")).alias("verdict")))
