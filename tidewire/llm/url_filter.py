"""Judge page addresses by host and path rules, and by what the rules say about similar addresses.

Addresses without a rule are judged by a path-template tree.  Below each host
the path segments form a tree whose variable segments become wildcards.  Each
branch has a purity, the share that the rules block among its pages with a
rule, smoothed towards its parent's; a branch that does not differ from its
parent beyond chance is merged into it.  Templates of high purity that rest on
enough pages are blocked.  Everything
here is Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str]  # "host/path" and "allow" or "block"

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str = "url") -> Column:
    """What stands after the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: str = "url") -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits: on its host or a subdomain, where the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for text, _ in sorted(rules, key=lambda rule: len(rule[0])):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, text).otherwise(found)
    return found


def template_segments(path: Column, depth: int) -> Column:
    """The first ``depth`` path segments with numbers and long names as ``*``; deeper ones count together as ``**``."""
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    shaped = F.transform(F.slice(parts, 1, depth), lambda x: F.when(x.rlike("[0-9]") | (F.length(x) > 32), "*").otherwise(x))
    return F.when(F.size(parts) > depth, F.concat(shaped, F.array(F.lit("**")))).otherwise(shaped)


def template_purity(pages: DataFrame, depth: int = 3, fan_out: int = 30, prior: float = 5.0, deviation: float = 2.0) -> DataFrame:
    """Smoothed share of blocked pages for each ``host`` and ``segments``, and the number of ``labelled`` pages it rests on.

    ``pages`` has ``host``, ``segments`` and ``blocked`` (1.0, 0.0, or null for
    a page that no rule judges, which counts for neither).  A parent with more
    than ``fan_out`` different children has a wildcard in their place.
    ``prior`` is the weight of the parent's share, and a branch within
    ``deviation`` standard errors of its parent takes its share and its number
    of pages.  Hosts start from the share of all pages, which counts as resting
    on none.
    """
    tree = pages.groupBy("host", "segments").agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0.0)).alias("b"))
    total = tree.agg(F.coalesce(F.sum("b") / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.0)).alias("share"))
    tree = tree.join(F.broadcast(total), F.lit(True)).withColumns({"labelled": F.lit(0).cast("long"), "branch": F.lit("")})  # one row
    for level in range(depth + 2):
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        here = tree.groupBy("host", "branch").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"), F.approx_count_distinct(segment).alias("children"))
        tree = tree.join(here, ["host", "branch"])
        chance = F.sqrt(F.col("share") * (1 - F.col("share")) * F.col("all_n"))
        differs = F.abs(F.col("all_b") - F.col("share") * F.col("all_n")) > deviation * chance
        smoothed = (F.col("all_b") + prior * F.col("share")) / (F.col("all_n") + prior)
        branch = F.concat_ws("/", "branch", F.when(F.col("children") > fan_out, "*").otherwise(segment))
        tree = tree.select("host", "segments", "n", "b", F.when(differs, smoothed).otherwise(F.col("share")).alias("share"), F.when(differs, F.col("all_n")).otherwise(F.col("labelled")).alias("labelled"), branch.alias("branch"))
    return tree.select("host", "segments", F.col("share").alias("purity"), "labelled")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], least_purity: float = 0.7, least_pages: int = 5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for each row of ``pages``.

    ``rules`` are pairs such as ``("example.com/en/", "block")``.  Without a
    rule, ``rule`` is null and the verdict is block if the address's template
    has a purity of ``least_purity`` or more that rests on ``least_pages`` pages.  A null address or one without
    ``://`` has an empty host and path and is allowed; repeated rows stay.
    """
    blocked = [text for text, verdict in rules if verdict == "block"]
    split = pages.select("page_id", host_of().alias("host"), path_of().alias("path"))
    split = split.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path"))).withColumn("segments", template_segments(F.col("path"), 3))
    by_rule = F.when(F.col("rule").isin(blocked), "block").when(F.col("rule").isNotNull(), "allow")
    purity = template_purity(split.select("host", "segments", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("double")).alias("blocked")))
    impure = purity.where((F.col("purity") >= least_purity) & (F.col("labelled") >= least_pages) & (F.col("host") != "")).select("host", "segments", F.lit("block").alias("by_template"))
    judged = split.join(impure, ["host", "segments"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, "by_template", F.lit("allow")).alias("verdict"))
