"""Allow and block rules for URLs, looked up by hash prefixes.

A URL is expanded into every combination of host suffix and path prefix that a
rule could name. These expressions meet the rules in an equi-join on the first
bytes of their SHA-256; the full digest and the rule's own path then confirm
the match, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import read_corpus

#: (host, path, verdict): a rule covers the host, its subdomains and longer paths.
DEFAULT_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
                 ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

RULE_SCHEMA = "host string, path string, verdict string"


def url_parts(url):
    """Columns for the lower-cased host and the path, both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", prefix_bytes: int = 4) -> DataFrame:
    """One row per page: id, host, path, the deciding rule (or NULL) and the verdict.

    The longest host wins, then the longest path; of two equal rules ``block``
    wins. A NULL or malformed URL has an empty host and path and gets
    ``default``. Rules with a NULL in any column are ignored. Repeated pages
    are judged alike. Each distinct host and path is looked up once.
    """
    host, path = url_parts(F.col("_url"))
    parts = (pages.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{url_col}`").alias("_url"))
             .select("_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")))
    # A rule's path is keyed by its part up to the last slash, which every URL below it shares.
    folder = F.regexp_extract("path", r"^.*/", 0)
    listed = (rules.where("host is not null and path is not null and verdict is not null")
              .select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
                      F.sha2(F.concat("host", F.lit("\n"), folder), 256).alias("_digest")))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.split("path", "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)),
                        lambda i: F.when(i == 1, F.lit("")).otherwise(
                            F.concat(F.array_join(F.slice(steps, 1, i - 1), "/"), F.lit("/"))))
    distinct = parts.select("host", "path").distinct()
    expressions = (distinct.withColumn("_host", F.explode(F.array_distinct(hosts)))
                   .withColumn("_path", F.explode(F.array_distinct(paths)))
                   .withColumn("_full", F.sha2(F.concat("_host", F.lit("\n"), "_path"), 256)))
    key = lambda digest: F.substring(digest, 1, 2 * prefix_bytes)
    hits = (expressions.withColumn("_key", key(F.col("_full")))
            .join(listed.withColumn("_key", key(F.col("_digest"))), "_key")
            .where((F.col("_full") == F.col("_digest")) & F.expr("startswith(path, rule_path)")))
    rank = F.struct(F.length("rule_host").alias("h"), F.length("rule_path").alias("p"),
                    (F.col("verdict") == "block").alias("b"),
                    F.concat("rule_host", "rule_path").alias("rule"), F.col("verdict").alias("verdict"))
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("_best"))
    return (parts.join(best, ["host", "path"], "left")
            .select(F.col("_id").alias(id_col), "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the default rules."""
    rules = spark.createDataFrame(list(DEFAULT_RULES), RULE_SCHEMA)
    return judge_urls(read_corpus(spark, data_dir, "pages"), rules)
