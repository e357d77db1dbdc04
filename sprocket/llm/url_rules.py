"""Allow and block urls by host and path rules.

A rule names a host and the start of a path. It fits that host and all of its
subdomains. Instead of comparing every url with every rule, each url is
expanded into the host-suffix and path-prefix expressions that a rule could
have; expressions meet rules in an equi-join on a short prefix of their
SHA-256 digest, and the full digest then confirms the match. Distinct urls
are expanded once, so a url that fills a third of the table costs one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm.tables import corpus_table

PREFIX_HEX_DIGITS = 8

#: host, path, verdict
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Text between the first `://` and the next `/`, `?` or `#`, A-Z lower-cased; empty without `://`."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, the rule that decided, and the verdict.

    `rules` has columns host, path and verdict. Among fitting rules the one
    with the longest host and path decides; of equally long ones `block` wins
    over `allow`. A url without a fitting rule, a null url and a text without
    `://` get a null rule and the default verdict. Rules with a null part or
    an empty host are ignored. Repeated pages each keep their row; further
    columns of either frame are not used.
    """
    rules = (
        rules.select(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"),
                     F.col("verdict").alias("rule_verdict"))
        .where("rule_host != '' and rule_path is not null and rule_verdict is not null")
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("rule_digest", F.sha2("rule", 256))
        .withColumn("prefix", F.substring("rule_digest", 1, PREFIX_HEX_DIGITS))
    )
    # Only suffixes and prefixes as long as some rule's can match: two short lists, however many rules there are.
    shapes = rules.agg(F.collect_set(_labels(F.col("rule_host"))), F.collect_set(F.length("rule_path"))).first()
    depths, lengths = (F.array(*map(F.lit, sorted(x))).cast("array<int>") for x in shapes)
    pages = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    urls = pages.select("url").where("url is not null").distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expressions = (
        urls.where("host != ''")
        .withColumn("depth", F.explode(F.filter(depths, lambda k: k <= _labels(F.col("host")))))
        .withColumn("length", F.explode(F.filter(lengths, lambda k: k <= F.length("path"))))
        .select("url", F.expr("concat(substring_index(host, '.', -depth), substring(path, 1, length))").alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS))
    )
    best = (
        expressions.join(rules, "prefix").where("digest = rule_digest")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("length"), F.col("rule_verdict").alias("verdict"), "rule")).alias("best"))
    )
    return pages.join(best, "url", "left").select(
        F.col(id_col), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every crawled page judged by the crawl rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(corpus_table(spark, base_dir, "pages"), rules)


PAGE_VERDICTS_SQL = """
with rules(host, path, verdict) as (
  values ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts as (
  select row_number() over () as n, page_id,
         coalesce(lower(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1)), '') as host,
         coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') as path
  from pages),
fits as (
  select p.n, max_by(r.host || r.path, length(r.host || r.path)) as rule,
         max_by(r.verdict, length(r.host || r.path)) as verdict
  from parts p join rules r
    on (p.host = r.host or ends_with(p.host, '.' || r.host)) and starts_with(p.path, r.path)
  group by p.n)
select page_id, host, path, rule, coalesce(verdict, 'allow') as verdict from parts left join fits using (n)
"""
