"""Allow and block lists for URLs, by host and path.

Each URL is expanded into the expressions a rule could have: suffixes of its host at a dot, followed by
prefixes of its path, both only of the sizes that rules have. Expressions meet rules in a join on the first
bytes of their SHA-256 digest; equal full digests confirm a match, and the longest rule decides.
All of it is built-in Spark functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hexadecimal digits of the digest that expressions and rules are joined on.
PREFIX_DIGITS = 8


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path of `url`; both are empty without a `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict for every row of `pages` (page_id, url) under `rules` (host, path, verdict).

    A rule fits its host and all subdomains of it if the URL's path starts with the rule's path.
    The longest fitting rule decides; between equally long ones, the one with the longer host, and
    `block` before `allow`. URLs that no rule fits, null ones included, get `default`. Repeated
    rows each get their row. Rules with a null host or path are ignored.
    """
    expression = F.concat("host", "path")
    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    # What rules look like: only prefixes and suffixes of these sizes can fit, however long a URL is.
    # Paths that end in a slash only fit at one.
    at_slash = F.col("path").endswith("/")
    sizes = listed.agg(
        F.collect_set(F.size(F.split("host", "[.]"))).alias("labels"),
        F.collect_set(F.when(at_slash, F.length("path"))).alias("at_slash"),
        F.collect_set(F.when(~at_slash, F.length("path"))).alias("anywhere"),
    ).first()
    digest = F.sha2(expression, 256)
    # Rules whose digests start alike share a row, so that the join keeps the number of expressions.
    by_prefix = listed.groupBy(F.substring(digest, 1, PREFIX_DIGITS).alias("prefix")).agg(
        F.collect_list(F.struct(
            F.length(expression).alias("length"), F.length("host").alias("host_length"), "verdict",
            expression.alias("rule"), digest.alias("digest"),
        )).alias("listed")
    )

    def any_of(name: str) -> Column:
        return F.array(*map(F.lit, sorted(sizes[name]))).cast("array<int>")

    labels, length = F.split("host", "[.]"), F.length("path")
    hosts = F.transform(
        F.filter(any_of("labels"), lambda n: n <= F.size(labels)),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    ends = F.concat(
        F.filter(any_of("anywhere"), lambda n: n <= length),
        F.filter(any_of("at_slash"), lambda n: (n <= length) & (F.substring(F.col("path"), n, F.lit(1)) == "/")),
    )
    # Expressions carry the digest of their URL's host and path instead of the URL.
    own = with_host_and_path(pages.select("page_id", "url")).select("page_id", "host", "path", digest.alias("url_key"))
    expanded = own.select("url_key", "path", F.explode(hosts).alias("url_host"), ends.alias("ends")).select(
        "url_key", F.explode(F.transform(
            "ends", lambda n: F.sha2(F.concat("url_host", F.substring(F.col("path"), F.lit(1), n)), 256)
        )).alias("digest")
    ).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    match = F.get(F.filter("listed", lambda rule: rule["digest"] == F.col("digest")), F.lit(0))
    best = expanded.join(by_prefix, "prefix").select("url_key", match.alias("match")).where(
        "match is not null"
    ).groupBy("url_key").agg(F.max("match").alias("best"))
    return own.join(best, "url_key", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
