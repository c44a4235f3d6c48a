"""Allow and block pages by URL rules, and carry blocks over to aliases.

A rule covers a host with its subdomains and all paths that start with its own;
the longest fitting rule decides. Sites escape such lists by redirects and
second addresses. Pages therefore share a verdict with every address they are
connected to by redirects and canonical links: where none of these is allowed
by a rule and one is blocked, all are blocked.

All steps are column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.components import connected_components

#: Addresses that a page names as its own or sends the reader on to.
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
#: What relative addresses of a page refer to, if not to its own address.
BASE = r"""(?i)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """Lower-case host with its port; empty for null or without ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What two spellings of one address share: the scheme, the case of the
    host, the fragment and campaign tags don't count."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(?<=[?&])utm_[^&]*(&|$)", ""), "[?&]$", "")
    return F.concat(host_of(url), path_of(url), query)


def _without_dots(path: Column) -> Column:
    """Carry out the ``.`` and ``..`` steps of a path that starts with a slash."""
    steps = F.split(F.regexp_replace(F.substring(path, 2, 1 << 30), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
    walk = lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    return F.concat(F.lit("/"), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/"))


def resolved(target: Column, base: Column) -> Column:
    """The full address that ``target`` stands for in a page at ``base``."""
    origin, path = F.regexp_extract(base, "^[^:/?#]+://[^/?#]*", 0), path_of(base)
    own, rest = F.regexp_extract(target, "^[^?#]*", 0), F.regexp_extract(target, "[?#].*", 0)
    folder = F.when(F.instr(path, "/") > 0, F.regexp_extract(path, "^.*/", 0)).otherwise("/")
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, "^[^:/?#]+:", 0), target))
        .when(F.startswith(target, F.lit("/")), F.concat(origin, _without_dots(own), rest))
        .when(F.startswith(target, F.lit("?")), F.concat(origin, path, target))
        .when(F.startswith(target, F.lit("#")), F.concat(F.regexp_extract(base, "^[^#]*", 0), target))
        .when(target != "", F.concat(origin, _without_dots(F.concat(folder, own)), rest))
    )


def url_rules(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """A table of rules from texts like ``example.com/private/`` and verdicts."""
    rows = [(rule, rule.partition("/")[0], rule[rule.index("/") :], verdict) for rule, verdict in rules.items()]
    return spark.createDataFrame(rows, "rule string, rule_host string, rule_path string, rule_verdict string")


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links (``source``, ``target``) found in pages
    (``url``, ``html``). Relative targets are completed."""
    named = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    found = pages.select("url", F.regexp_extract("html", BASE, 1).alias("base"), F.explode(named).alias("target")).where("target <> ''")
    base = F.coalesce(resolved(F.col("base"), F.col("url")), "url")
    return found.select(F.col("url").alias("source"), resolved(F.col("target"), base).alias("target")).where("target LIKE '%://%'")


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host`` and ``path``."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (
        urls.select("host", "path").distinct().withColumn("rule_host", F.explode(ends))
        .join(rules, "rule_host")
        .where(F.startswith("path", "rule_path"))
    )
    best = F.max(F.struct(F.length("rule"), "rule", "rule_verdict")).alias("best")
    return fitting.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.rule_verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Judge every page (``page_id``, ``url``).

    ``rules`` comes from :func:`url_rules`, ``links`` holds ``source`` and
    ``target`` addresses. Returns ``page_id``, ``host``, ``path``, ``rule``
    (the one that decides, or null) and ``verdict``. A page without a rule is
    blocked if a connected address is blocked and none is allowed by a rule;
    else it is allowed. Linked addresses count even if they are no pages
    themselves. A null url fits no rule and is allowed. Repeated rows are
    judged alike; other columns are left out.
    """
    url = F.col("url")
    placed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), F.xxhash64(address(url)).alias("node"))
    ends = [F.col(c).alias("url") for c in ("source", "target")]
    linked = links.select(ends[0]).unionByName(links.select(ends[1])).distinct()
    linked = linked.select(host_of(url).alias("host"), path_of(url).alias("path"), F.xxhash64(address(url)).alias("node"))
    aliases = connected_components(links.select(*(F.xxhash64(address(F.col(c))).alias(n) for c, n in (("source", "a"), ("target", "b")))))

    # Only addresses with an alias can pass a verdict on.
    known = placed.select("host", "path", "node").unionByName(linked).join(aliases, "node")
    ruled = known.join(longest_rules(known, rules), ["host", "path"])
    shared = ruled.groupBy("component").agg(F.min("rule_verdict").alias("shared"))  # allow sorts before block
    by_alias = aliases.join(shared, "component").select("node", "shared")
    judged = placed.join(longest_rules(placed, rules), ["host", "path"], "left").join(by_alias, "node", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "shared", F.lit("allow")).alias("verdict"))
