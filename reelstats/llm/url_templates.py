"""URL filter: templates of paths, judged by the labelled pages that share them.

Each host has a tree of path templates. Segments that vary become wildcards:
those with digits by their form, and under each node the children that are
rare and alike. A child with enough pages, or with a clearly different share
of blocked pages, keeps its name. Within a host, templates whose share of blocked pages doesn't
differ clearly from that of the whole host are merged into it; the others
stay branches of their own. A branch's purity is its share of blocked pages,
smoothed towards that of the same template on all hosts, and that one towards
the share over all labelled pages. Pages of templates that are mostly blocked
are rejected.

Given rules label the pages they fit, and decide those pages themselves. They
are looked up in a table, so there may be very many.

A NULL URL, or one without ``://``, has an empty host and path. Repeated rows
get equal results. Pages are counted by template first, so a host with most
of the pages adds no more rows to later steps than it has templates.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.sources.output import write_once

#: (verdict, host, beginning of the path).
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: Pages from which a child isn't rare.
ENOUGH_PAGES = 5
#: Labelled pages that a prior share weighs as much as.
SMOOTHING = 5.0
#: Standard errors by which a branch must differ from its host, or a rare child from its siblings, to stay apart.
CLEARLY = 2.0
REJECT_FROM = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL."""
    begin = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def best_rules(sites: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``host``, ``path`` and ``best`` (``length``, ``rule``, ``verdict``), the longest rule that fits, for those ``sites`` that one fits.

    Each host is looked up with all the domains it lies in, and each path with
    its beginnings of the lengths that the domain's rules have.
    """
    given = F.from_json(F.lit(json.dumps([{"domain": h, "begins": p, "verdict": v} for v, h, p in rules])), "array<struct<domain: string, begins: string, verdict: string>>")
    table = sites.sparkSession.range(1).select(F.inline(given))
    lengths = table.groupBy("domain").agg(F.collect_set(F.length("begins")).alias("lengths"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    inside = sites.distinct().select("host", "path", F.explode(domains).alias("domain")).join(lengths, "domain")
    begun = inside.select("host", "path", "domain", F.explode("lengths").alias("length")).where(F.col("length") <= F.length("path")).withColumn("begins", F.substring("path", F.lit(1), F.col("length")))
    rule = F.concat("domain", "begins")
    return begun.join(table, ["domain", "begins"]).groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best"))


def template_segments(path: Column) -> Column:
    """The segments of a path, with runs of digits as ``0`` and long mixed ones as ``*``."""
    parts = F.array_remove(F.split(path, "/"), "")
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]") & (F.length(s) > 20), "*").otherwise(F.regexp_replace(s, "[0-9]+", "0")))


def _differs(b: Column, n: Column, usual: Column) -> Column:
    """Whether ``b`` blocked pages of ``n`` labelled ones are clearly more or fewer than the usual share."""
    return F.abs(b - n * usual) > CLEARLY * F.sqrt(n * usual * (1 - usual))


def _with_wildcards(counts: DataFrame) -> DataFrame:
    """``template`` for each (host, segments): rare segments that are like their siblings become ``*``.

    A labelled child whose siblings have no labels stays apart, as it says nothing about them.
    """
    nodes = counts.select("host", "segments", "pages", "labelled", "blocked", F.posexplode("segments").alias("level", "segment"))
    nodes = nodes.withColumn("parent", F.array_join(F.slice("segments", F.lit(1), F.col("level")), "/"))
    node = ["host", "level", "parent"]
    children = nodes.groupBy(*node, "segment").agg(F.sum("pages").alias("pages"), F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    wide = children.groupBy(*node).agg(F.count("*").alias("children"), F.sum("n").alias("all_n"), F.sum("b").alias("all_b")).where("children > 1")
    others = F.col("all_n") - F.col("n")
    apart = (F.col("n") > 0) & ((others == 0) | _differs(F.col("b"), F.col("n"), (F.col("all_b") - F.col("b")) / F.greatest(others, F.lit(1))))
    rare = children.join(wide, node).where((F.col("pages") < ENOUGH_PAGES) & ~apart).select(*node, "segment")
    levels = nodes.join(rare, [*node, "segment"]).groupBy("host", "segments").agg(F.collect_set("level").alias("variable"))
    joined = counts.join(levels, ["host", "segments"], "left")
    return joined.withColumn("template", F.array_join(F.transform("segments", lambda s, i: F.when(F.array_contains("variable", i), "*").otherwise(s)), "/")).drop("variable")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """For each page (``page_id``, ``url``): ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``."""
    host, path = host_and_path(F.col("url"))
    cut = pages.select("page_id", host.alias("host"), path.alias("path"))
    fitting = best_rules(cut.select("host", "path"), RULES if rules is None else rules)
    found = write_once(cut.join(fitting, ["host", "path"], "left").withColumn("segments", template_segments(F.col("path"))), "pages-by-rule")
    blocked = F.when(F.col("best.verdict") == "block", 1)
    counts = write_once(found.groupBy("host", "segments").agg(F.count("*").alias("pages"), F.count("best").alias("labelled"), F.count(blocked).alias("blocked")), "path-counts")
    templates = _with_wildcards(counts)
    sums = lambda *keys: [F.sum(F.sum(c)).over(Window.partitionBy(*keys)) for c in ("blocked", "labelled")]
    branch = templates.groupBy("host", "template").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"),
                                                       *(column.alias(name) for column, name in zip(sums("host"), ("host_b", "host_n"))))
    alike = branch.groupBy("template").agg(F.sum("b").alias("like_b"), F.sum("n").alias("like_n"))
    overall = branch.agg((F.sum("b") / F.greatest(F.sum("n"), F.lit(1))).alias("share"))
    smooth = lambda b, n, prior: (b + SMOOTHING * prior) / (n + SMOOTHING)
    prior = smooth(F.col("like_b"), F.col("like_n"), F.coalesce("share", F.lit(0.0)))
    usual = F.col("host_b") / F.greatest("host_n", F.lit(1))
    merged = (F.col("n") > 0) & ~_differs(F.col("b"), F.col("n"), usual)
    purity = smooth(F.when(merged, F.col("host_b")).otherwise(F.col("b")), F.when(merged, F.col("host_n")).otherwise(F.col("n")), prior)
    judged = branch.join(alike, "template").join(F.broadcast(overall)).select("host", "template", purity.alias("purity"))  # overall: one row
    known = templates.select("host", "segments", "template").join(judged, ["host", "template"])
    verdict = F.coalesce("best.verdict", F.when(F.col("purity") >= REJECT_FROM, "block").otherwise("allow"))
    return found.join(known, ["host", "segments"], "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"), "template", "purity")
