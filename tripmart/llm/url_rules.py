"""Allows or blocks page URLs by given host and path rules, and by rules mined from labelled pages.

Mined rules are combinations of URL tokens that go with bad pages. They come
from FP-growth over the labelled URLs, pruned by support and confidence, and
are found through an inverted index on one token of each rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import read_table, stored

# host, path prefix, verdict
HOST_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8
MIN_PAGES = 20
BAD = "label=bad"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=HOST_RULES) -> Column:
    """The longest fitting rule as struct (rule, verdict), or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fitting = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return F.coalesce(*fitting)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments, each marked with what it is."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path="), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.isin("host=", "path=")))


def document_number(path: Column) -> Column:
    """The number of the document that a page shows: the last path segment's, as in ``/en/4033.html``; else null."""
    return F.regexp_extract(path, r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with bad pages: columns tokens, confidence, support.

    ``labelled`` has an array ``tokens`` and a boolean ``bad``. A rule that
    contains the tokens of a shorter rule of no less confidence is still listed; it changes no verdict.
    """
    marked = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    baskets = stored(labelled.select(F.concat("tokens", marked).alias("items")).where(F.size("items") > 0), "url-baskets")
    pages = baskets.count()
    if not pages:
        return baskets.selectExpr("items AS tokens", "0D AS confidence", "0D AS support")
    # A rule rests on MIN_PAGES bad pages at least, however few are labelled.
    support = min(1.0, max(min_support, MIN_PAGES / pages))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    return model.associationRules.where(F.array_contains("consequent", BAD)).select(
        F.col("antecedent").alias("tokens"), "confidence", "support")


def judge_urls(pages: DataFrame, mined: DataFrame, key: str = "page_id", url: str = "url", rules=HOST_RULES) -> DataFrame:
    """host, path, rule and verdict of every page, one row per row of ``pages``.

    Given rules decide first. Elsewhere a page is blocked when a mined rule's
    tokens all occur in its URL, and allowed otherwise. A null URL, or one
    without ``://``, has empty host and path and is allowed. Other columns are not read.
    """
    judged = (pages.select(F.col(key).alias("_key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
              .withColumn("given", longest_rule(F.col("host"), F.col("path"), rules)))
    # Equal host and path get equal verdicts, so the index is asked once for each.
    asked = judged.where("given IS NULL").select("host", "path").distinct().withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    index = mined.select(F.element_at(F.array_sort("tokens"), -1).alias("token"), F.col("tokens").alias("needed"))
    hits = (asked.withColumn("token", F.explode("tokens")).join(index, "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0)
            .select(F.col("host").alias("h"), F.col("path").alias("p"), F.lit("block").alias("mined")).distinct())
    return judged.join(hits, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")) & F.col("given").isNull(), "left").select(
        F.col("_key").alias(key), "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "mined", F.lit("allow")).alias("verdict"))


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """URL ``tokens`` of the pages whose document has a label, and whether it is ``bad``."""
    path = url_path(F.col("url"))
    shown = pages.select(document_number(path).alias("doc_id"), url_tokens(url_host(F.col("url")), path).alias("tokens"))
    return shown.join(labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")), "doc_id").select("tokens", "bad")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages, with rules mined from those whose document has a label."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, mine_rules(label_pages(pages, read_table(spark, data_dir, "labels"))))
