"""URL filter: fixed host and path rules, and learned path templates for every other URL.

Each host's paths form a tree. Segments that vary are turned into wildcards, so that a
template stands for many pages. A template is rejected if most of its labelled
pages, those that a rule covers, are blocked. Templates that are blocked about as often as
their host's other ones are merged, so that they share their evidence.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEPTH = 3  # path segments a template spells out; what follows becomes one wildcard
FEW_BRANCHES = 16  # up to here, the values of a segment stay apart
PRIOR_PAGES = 2.0  # allowed pages added to each template, so that little evidence rejects nothing
SIMILAR = 1.96  # standard errors within which a branch counts as like its host


class Rule(NamedTuple):
    """Covers `host` and its subdomains where the path starts with `path`."""
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Text after the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule that covers a URL, as a struct of its text and verdict; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        covers = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(covers, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                        F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def join_on(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join with a key of its own, so that both sides are shuffled for it and hot keys can be split."""
    key = F.xxhash64(*keys)
    return (left.withColumn("_key", key).join(right.withColumn("_key", key), [*keys, "_key"], "left")
            .drop("_key"))


def add_templates(pages: DataFrame, depth: int = DEPTH, few: int = FEW_BRANCHES) -> DataFrame:
    """Add `template` to rows with `host` and `path`: the path with its variable segments as `*`.

    A segment varies if it is a number or other code, or if the host has many values in its
    place that few pages share.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = pages.withColumn("segments", segments).withColumn("template", F.lit(""))
    for level in range(depth):
        segment = F.get("segments", F.lit(level))
        coded = segment.rlike(r"^[0-9]+(\.\w+)?$|^[0-9a-f-]{16,}$|[0-9].*[0-9].*[0-9]")
        rows = rows.withColumn("segment", F.when(coded, F.lit("*")).otherwise(segment))
        places = (rows.filter("segment is not null").groupBy("host", "template", "segment").agg(F.count("*").alias("n"))
                  .groupBy("host", "template").agg(F.count("*").alias("branches"), F.sum("n").alias("n"))
                  .filter((F.col("branches") > few) & (F.col("n") < 4 * F.col("branches")))
                  .select("host", "template", F.lit(True).alias("varies")))
        part = F.when(F.col("varies"), F.lit("*")).otherwise(F.col("segment"))
        rows = (join_on(rows, places, "host", "template")
                .withColumn("template", F.when(F.col("segment").isNull(), F.col("template"))
                            .otherwise(F.concat("template", F.lit("/"), part))).drop("varies", "segment"))
    longer = F.size("segments") > depth
    return (rows.withColumn("template", F.when(longer, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))
            .drop("segments"))


def template_purity(rows: DataFrame) -> DataFrame:
    """(host, template, purity): smoothed share of blocked pages among a template's labelled pages.

    `rows` has host, template and the rules' verdict, null for unlabelled pages. Templates
    without labelled pages are left out.
    """
    counts = [F.count("verdict").alias("labelled"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")]
    leaves = rows.groupBy("host", "template").agg(*counts).filter("labelled > 0")
    hosts = leaves.groupBy("host").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.col("all_labelled")
    error = F.sqrt(share * (1 - share) / F.col("labelled"))
    alike = F.abs(F.col("blocked") / F.col("labelled") - share) <= SIMILAR * error
    purity = lambda prefix: F.col(f"{prefix}blocked") / (F.col(f"{prefix}labelled") + PRIOR_PAGES)
    return leaves.join(hosts, "host").select(
        "host", "template", F.when(alike, purity("all_")).otherwise(purity("")).alias("purity"))


def judge(pages: DataFrame, rules: Iterable[Rule] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id_col, host, path, rule, verdict, template, purity) for every row.

    The verdict is that of the longest fitting rule, else `block` if the purity of the page's
    template is over one half; `purity` is null without labelled pages, which allows the page. A null URL, or one without `://`, has an empty host and path and is judged by
    the template of such rows. Repeated rows are judged alike and counted each.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    rows = add_templates(rows.select("id", "host", "path", "match.rule", "match.verdict"))
    learned = F.when(F.col("purity") > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return join_on(rows, template_purity(rows), "host", "template").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"),
        "template", "purity")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"))
