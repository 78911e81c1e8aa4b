"""Allow or block URLs by rules on host suffixes and path prefixes.

A rule names a host and the beginning of a path. It fits that host and all its
subdomains when the URL's path starts with the rule's path. The longest fitting
rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a digest that rules and URLs are joined on before the full digests are compared.
PREFIX = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, url, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` holds (host, path, verdict) with the verdict ``allow`` or ``block``.
    Each URL is expanded into the expressions a rule could be written as: every
    suffix of its host at a dot, with every beginning of its path that is as long
    as some rule's path. Expressions meet the rules on a short digest prefix and
    then on the full digest.

    * The longest rule wins; of equally long ones that with the longer host, and
      of repeated rules ``block``.
    * A URL that no rule fits is allowed, with a null rule. So is a null URL, or one
      without ``://``, whose host and path are empty.
    * Rules with a null part or an empty host are ignored.
    * Repeated rows are judged once and returned as often as they came. Other
      columns of ``pages`` are not read.
    """
    rules = rules.select(F.lower("host").alias("host"), "path", "verdict").dropna().where("host <> ''")
    listed = rules.select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
        F.sha2(F.concat_ws(" ", "host", "path"), 256).alias("digest"),
    ).withColumn("prefix", F.substring("digest", 1, PREFIX))
    lengths = rules.agg(F.collect_set(F.length("path")).alias("lengths"))

    host, path = host_and_path(F.col("url"))
    urls = (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .groupBy("id", "url")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("id", "url", "copies", host.alias("host"), path.alias("path"))
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    expressions = (
        urls.join(F.broadcast(lengths))  # one row: the distinct lengths of the rules' paths
        .withColumn("fitting", F.filter("lengths", lambda n: n <= F.length("path")))
        .select("id", "url", "copies", "host", "path", "fitting", F.explode(suffixes).alias("suffix"))
        .select("id", "url", "copies", "host", "path", "suffix", F.explode_outer("fitting").alias("n"))
        .withColumn("digest", F.sha2(F.concat_ws(" ", "suffix", F.expr("substring(path, 1, n)")), 256))
        .withColumn("prefix", F.when(F.col("n").isNotNull(), F.substring("digest", 1, PREFIX)))
    )
    e, r = expressions.alias("e"), listed.alias("r")
    fitting = e.join(r, (F.col("e.prefix") == F.col("r.prefix")) & (F.col("e.digest") == F.col("r.digest")), "left")
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")
    return (
        fitting.groupBy("id", "url", "copies", "host", "path")
        .agg(F.max(F.when(F.col("rule").isNotNull(), rank)).alias("best"))
        .select(
            F.col("id").alias(id_col),
            "url",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
            F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
        )
        .drop("copy")
    )
