"""Web-archive revisits: what a "not modified" record stands for.

A crawler that gets a 304 answer stores no page. The page is that of the latest earlier full response of
the same URL, if the validators agree, with the headers that a 304 answer may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer carries for the stored response (RFC 9110, 15.4.5).
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
SPAN_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port, no fragment, and a path of at least ``/``."""
    parts = [F.regexp_extract(url, r"(?s)^([^:/?#]+)://([^/?#]*)([^?#]*)(\?[^#]*)?", i) for i in range(1, 5)]
    scheme, host = F.lower(parts[0]), F.lower(parts[1])
    port = F.when(scheme == "http", ":80$").when(scheme == "https", ":443$").otherwise("^$")
    path = F.when(parts[2] == "", "/").otherwise(parts[2])
    return F.when(scheme != "", F.concat(scheme, F.lit("://"), F.regexp_replace(host, port, F.lit("")), path, parts[3])).otherwise(url)


def _headers(headers: Column) -> Column:
    """Header names in lower case; of names that differ in case alone the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(
        entries,
        F.create_map().cast("map<string,string>"),
        lambda m, e: F.map_concat(F.map_filter(m, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])),
    )


def resolve_revisits(captures: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """For each 304 capture, the full response it refers to.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``status`` and ``headers``. Returns, for every row of
    status 304, ``capture_id``, ``url`` (canonical), ``captured_at``, ``response_id``, ``outcome`` and ``headers`` (the
    response's, renewed). Outcomes: ``resolved``, ``changed`` (a validator differs), ``unchecked`` (no validator on both
    sides) and ``missing`` (no earlier full response, or no URL or time). Headers are merged if not ``changed``. Of
    responses at the same time the largest id counts; one at the revisit's own time isn't earlier.

    A URL captured very often isn't sorted in one task: each span of time finds its own latest responses,
    and only one row per span is carried on to later spans.
    """
    headers = _headers(F.col("headers"))
    rows = captures.select(
        "capture_id", canonical_url(F.col("url")).alias("url"), "captured_at", (F.col("status") == 304).alias("revisit"), F.col("status").alias("status"), headers.alias("headers")
    ).filter("revisit or status = 200")
    full = F.when(~F.col("revisit") & F.col("captured_at").isNotNull() & F.col("url").isNotNull(), F.struct("captured_at", "capture_id", "headers"))
    rows = rows.withColumn("full", full).withColumn("span", F.floor(F.unix_timestamp("captured_at") / span_seconds))
    in_span = Window.partitionBy("url", "span").orderBy("captured_at", F.col("revisit").desc(), "capture_id").rowsBetween(Window.unboundedPreceding, 0)
    near = rows.withColumn("near", F.last("full", ignorenulls=True).over(in_span)).filter("revisit")
    spans = rows.groupBy("url", "span").agg(F.max_by("full", F.when(F.col("full").isNotNull(), F.struct("captured_at", "capture_id"))).alias("latest"))
    before = Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(F.col("url").alias("of_url"), F.col("span").alias("of_span"), F.last("latest", ignorenulls=True).over(before).alias("carried"))
    found = near.join(carried, (F.col("url") == F.col("of_url")) & (F.col("span") == F.col("of_span")), "left").withColumn("response", F.coalesce("near", "carried"))

    def agree(name: str, clean: str) -> Column:
        ours, theirs = (F.regexp_replace(h[name], clean, "") for h in (F.col("headers"), F.col("response.headers")))
        return ours == theirs

    same = F.coalesce(agree("etag", "^W/"), agree("last-modified", r"\s+$"))
    outcome = F.when(F.col("response").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter("response.headers", lambda k, _: ~F.array_contains(F.map_keys(renewed), k)), renewed)
    return found.select(
        "capture_id", "url", "captured_at", F.col("response.capture_id").alias("response_id"), outcome.alias("outcome"), F.when(outcome.isin("resolved", "unchecked"), merged).alias("headers")
    )
