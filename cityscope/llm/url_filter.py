"""URL filters: listed rules first, then the host's reputation.

Reputation is the share of bad pages, estimated by empirical Bayes from pages
with a known outcome. Few hosts have many, so each estimate leans on the level
above it: the host on its registered domain, the domain on its suffix, the
suffix on all pages. How strongly is read off the data, from how much more the
shares of a level differ than chance explains (beta-binomial, by moments). A
host is blocked only if the lower bound of its posterior share exceeds a limit,
so hosts with little evidence stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.llm.tables import read_table

# (verdict, host and its subdomains, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MAX_BAD_SHARE = 0.5
DEVIATIONS = 2.0
LEVELS = ("suffix", "domain", "host")
# Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.nz", "co.za", "co.in")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, both empty for null or without ``://``. Only
    A to Z are lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (
        F.translate(F.regexp_extract(url, pattern, 1), upper, lower),
        F.regexp_extract(url, pattern, 2),
    )


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The struct (rule, verdict) of the longest rule that fits, else null."""
    fits = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        inside = (host == rule_host) | host.endswith(f".{rule_host}")
        fits = F.when(
            inside & path.startswith(rule_path),
            F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")),
        ).otherwise(fits)
    return fits


def host_levels(host: Column) -> dict[str, Column]:
    """The suffix and the registered domain of a host, and the host itself."""
    two, three = F.substring_index(host, ".", -2), F.substring_index(host, ".", -3)
    long = two.isin(*LONG_SUFFIXES)
    return {
        "suffix": F.when(long, two).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(long, three).otherwise(two),
        "host": host,
    }


def prior_strength(counts: DataFrame) -> DataFrame:
    """One row: how many pages the level above is worth as evidence for the
    members of this level (``n`` pages each, ``bad`` of them bad). It counts as
    two pages at least, so that a single bad page convicts no host."""
    n, bad = F.col("n").cast("double"), F.col("bad").cast("double")  # squares may pass 64 bits
    sums = counts.agg(
        F.count("*").alias("g"), F.sum("n").alias("all"), F.sum("bad").alias("all_bad"),
        F.sum(n * n).alias("squares"), F.sum(bad * bad / n).alias("s"),
    )
    p = F.col("all_bad") / F.col("all")
    chance = p * (1 - p)
    spread = F.col("s") - F.col("all") * p * p - chance * (F.col("g") - 1)
    room = chance * (F.col("all") - F.col("squares") / F.col("all") - (F.col("g") - 1))
    alike = F.when(room > 0, F.greatest(F.lit(1e-4), F.least(F.lit(1 / 3), spread / room))).otherwise(1e-4)
    return sums.select((1 / alike - 1).alias("strength"), F.coalesce(p, F.lit(0.0)).alias("overall"))


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """host, bad_share and bad_share_floor of every row of ``hosts`` (host).

    ``outcomes`` has host and ``bad`` (boolean) of every page with a known
    outcome. Hosts without one take their domain's share, and so on up; without
    any outcome every share is 0. The floor is the posterior mean less
    DEVIATIONS standard deviations."""
    per_host = outcomes.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad")
    )
    levelled = per_host.select(*[c.alias(k) for k, c in host_levels(F.col("host")).items()], "n", "bad")
    rated = hosts.select(*[c.alias(k) for k, c in host_levels(F.col("host")).items()])
    share, weight = None, None
    for level in LEVELS:
        counts = levelled.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        # One row.
        rated = rated.join(F.broadcast(prior_strength(counts))).join(counts, level, "left").fillna(0, ["n", "bad"])
        above = F.col("overall") if share is None else F.col("share")
        weight = F.col("n") + F.col("strength")
        share = (F.col("bad") + F.col("strength") * above) / weight
        rated = rated.withColumns({"share": share, "weight": weight}).drop("n", "bad", "strength", "overall")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return rated.select("host", F.col("share").alias("bad_share"), (F.col("share") - DEVIATIONS * spread).alias("bad_share_floor"))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    max_bad_share: float = MAX_BAD_SHARE,
) -> DataFrame:
    """page_id, host, path, rule, verdict and bad_share of every row of
    ``pages`` (page_id, url). ``outcomes`` has url and ``bad`` of judged pages;
    rows with a null are ignored. A page without a host is allowed. Repeated
    rows get the same verdict each; other columns are ignored."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = outcomes.where("url IS NOT NULL AND bad IS NOT NULL").select(host.alias("host"), "bad").where("host <> ''")
    reputation = host_reputation(parts.select("host").distinct(), judged)
    verdict = F.when((F.col("host") != "") & (F.col("bad_share_floor") > max_bad_share), "block").otherwise("allow")
    return (
        parts.join(reputation, "host")
        .withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id", "host", "path", F.col("fit.rule").alias("rule"),
            F.coalesce("fit.verdict", verdict).alias("verdict"), "bad_share", "bad_share_floor",
        )
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by rules and host reputation. A page shows the
    document whose number ends its path; the document's label is its outcome."""
    pages, labels = read_table(spark, root, "pages"), read_table(spark, root, "labels")
    document = F.regexp_extract(url_parts(F.col("url"))[1], r"/([0-9]{1,18})(?:[./]|$)", 1)
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = pages.withColumn("doc_id", document.try_cast("long")).join(labels, "doc_id").select("url", bad.alias("bad"))
    return filter_urls(pages, outcomes)
