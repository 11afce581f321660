"""Resolve "not modified" captures of a web archive to the full responses they refer to.

A crawler that gets status 304 stores no content, only the headers of that answer. The content is
that of the latest earlier full response for the same canonical URL, if its validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer may update on the stored response; all others stay as stored.
UPDATABLE_HEADERS = (
    "age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "warning",
)

# Captures are dealt with in this many stretches of time, so that one much-captured URL is spread
# over as many tasks.
TIME_SLICES = 256


def canonical_url(url: Column) -> Column:
    """Fold spellings of one address: no scheme, `www.`, default port, fragment, campaign parameters
    or closing slash; host in lower case; remaining parameters sorted."""
    def part(n: int) -> Column:
        return F.regexp_extract(url, r"^(?is)(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)([^?#]*)\??([^#]*)", n)

    host = F.regexp_replace(F.lower(part(1)), r"^www\d*\.|:(80|443)$", "")
    kept = F.filter(F.split(part(3), "&"), lambda p: (p != "") & ~p.rlike("^(?i)utm_"))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise("")
    return F.concat(host, F.regexp_replace(part(2), "/+$", ""), query)


def _validators_agree(revisit: Column, stored: Column) -> Column:
    """Entity tags decide if both have one, else modification dates; without either they agree."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    return F.coalesce(
        tag(revisit) == tag(stored), revisit["last-modified"] == stored["last-modified"], F.lit(True)
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per "not modified" capture of `captures`, with what it resolves to.

    `captures` has record_id, url, captured_at, http_status, headers (map with lower-case names) and
    payload_digest. Full responses have status 200. The result has record_id, url, captured_at,
    outcome, response_id, payload_digest and headers:

    - `resolved`: the latest strictly earlier full response for the URL has agreeing validators;
      headers are its own, updated by those of the revisit that may be.
    - `changed`: the validators of that response disagree, so the content is unknown.
    - `missing`: there is no earlier full response, or the revisit has no url or time.

    Of full responses at the same moment, the one with the largest record_id counts. Repeated rows
    each give a row. Null headers count as none.
    """
    micros = F.unix_micros(F.col("captured_at").cast("timestamp"))
    events = captures.where("http_status in (200, 304)").select(
        "record_id", "url", "captured_at", "http_status", "payload_digest",
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"),
        F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("address"), micros.alias("at"),
    )
    steps = [i / TIME_SLICES for i in range(1, TIME_SLICES)]
    bounds = events.agg(F.percentile_approx("at", steps)).first()[0] or []
    limits = F.array(*map(F.lit, sorted(set(bounds)))).cast("array<long>")
    dated = events.withColumn("slice", F.size(F.filter(limits, lambda b: b <= F.col("at"))))
    full = (F.col("http_status") == 200) & F.col("url").isNotNull() & F.col("at").isNotNull()
    # Maps have no order, so the response carries its headers as a list.
    response = F.when(full, F.struct(
        "at", "record_id", "payload_digest", F.map_entries("headers").alias("entries")
    ))
    earlier = Window.partitionBy("address", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = dated.withColumn("own_slice", F.max(response).over(earlier)).where("http_status = 304")

    # The latest response of all earlier slices: at most one row per address and slice to go through.
    latest = dated.where(full).groupBy("address", "slice").agg(F.max(response).alias("latest"))
    asked = within.where("own_slice is null").select("address", "slice").distinct()
    before = Window.partitionBy("address").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    carried = latest.unionByName(asked, allowMissingColumns=True).groupBy("address", "slice").agg(
        F.max("latest").alias("latest")
    ).withColumn("earlier_slice", F.max("latest").over(before)).select("address", "slice", "earlier_slice")

    found = within.join(carried, ["address", "slice"], "left").withColumn(
        "found", F.when(F.col("url").isNotNull() & F.col("at").isNotNull(), F.coalesce("own_slice", "earlier_slice"))
    ).withColumn("stored", F.map_from_entries("found.entries"))
    outcome = (
        F.when(F.col("found").isNull(), "missing")
        .when(_validators_agree(F.col("headers"), F.col("stored")), "resolved").otherwise("changed")
    )
    updates = F.map_filter("headers", lambda k, v: k.isin(*UPDATABLE_HEADERS))
    kept = F.map_filter("stored", lambda k, v: ~F.map_contains_key(updates, k))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(resolved, F.col("found.record_id")).alias("response_id"),
        F.when(resolved, F.col("found.payload_digest")).alias("payload_digest"),
        F.when(resolved, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
    )


def with_payloads(resolved: DataFrame, captures: DataFrame) -> DataFrame:
    """Add to resolved revisits the `payload` of the response each refers to; null for the others."""
    payloads = captures.where("http_status = 200 and record_id is not null").groupBy(
        F.col("record_id").alias("response_id")
    ).agg(F.max("payload").alias("payload"))
    return resolved.join(payloads, "response_id", "left")
