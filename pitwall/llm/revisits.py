"""Resolving not-modified records of web archives.

A crawler that is told "304 Not Modified" stores a revisit without content. Its content is
that of the latest earlier full response of the same address, provided that the validators
of both agree; its headers are those of that response, updated by the ones a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers of the stored response that a 304 answer never replaces.
FIXED_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "connection", "keep-alive",
                 "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
#: Query parameters that name a session or a campaign, not a page.
IGNORED_PARAMETERS = r"(utm_[a-z]+|gclid|fbclid|phpsessid|jsessionid|sid|sessionid)"


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of one page: no scheme, ``www.``, default port, fragment, session or campaign
    parameters or final slash; lower-case host; sorted parameters."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$|\.$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"(?i);jsessionid=[^/]*|/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike(f"(?i)^{IGNORED_PARAMETERS}(=|$)"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of repeated names the last in order counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e.key)))
    last = lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e.key) == n), -1).value
    return F.map_from_arrays(names, F.transform(names, last))


def latest_response(records: DataFrame) -> DataFrame:
    """For each revisit (``id``, ``page``, ``time``, ``full`` false), the id of the latest strictly earlier full record
    of its page, or NULL.

    A page's records are searched within an hour, and across hours among one record for each, so a page
    with very many captures is spread over its hours.
    """
    at = F.unix_micros("time")
    own = F.when(F.col("full"), F.struct(at.alias("at"), F.col("id").alias("id")))
    rows = records.select("id", "page", "full", at.alias("at"), F.date_trunc("hour", "time").alias("hour"), own.alias("own"))
    within = Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("page", "hour").agg(F.max("own").alias("last")).withColumn("last", F.max("last").over(before))
    near = rows.withColumn("near", F.max("own").over(within)).where(~F.col("full"))
    return near.join(hours, ["page", "hour"]).select("id", F.coalesce("near", "last").getField("id").alias("refers_to"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every not-modified record the content it stands for.

    ``records`` has ``record_id`` (unique), ``url``, ``captured_at``, ``status`` (200 for full responses, 304 for
    revisits; others are ignored), ``headers`` (map) and ``payload``. Returns one row per revisit: ``record_id``, ``url``,
    ``captured_at``, ``refers_to``, ``outcome``, ``headers``, ``payload``. Outcomes: ``resolved``; ``changed`` (the entity
    tags, or without a pair of them the modification dates, differ); ``missing`` (no earlier response, or no address
    or time). Only resolved rows have a payload; the others keep their own headers.
    """
    own = records.where(F.col("status").isin(200, 304)).select(
        F.col("record_id").alias("id"), canonical_url(F.col("url")).alias("page"), F.col("captured_at").alias("time"),
        (F.col("status") == 200).alias("full"))
    found = latest_response(own.where("page IS NOT NULL AND time IS NOT NULL"))
    full = records.where("status = 200").select(
        F.col("record_id").alias("refers_to"), _lower_names(F.col("headers")).alias("stored"), F.col("payload").alias("content"))
    revisits = records.where("status = 304").select("record_id", "url", "captured_at", _lower_names(F.col("headers")).alias("sent"))
    rows = revisits.join(found.withColumnRenamed("id", "record_id"), "record_id", "left").join(full, "refers_to", "left")
    tag = lambda h: F.regexp_replace(F.trim(F.col(h)["etag"]), "^W/", "")
    date = lambda h: F.trim(F.col(h)["last-modified"])
    agree = F.coalesce(tag("sent") == tag("stored"), date("sent") == date("stored"), F.lit(True))
    outcome = F.when(F.col("refers_to").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    new = F.map_filter("sent", lambda k, _: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(new, k))
    return rows.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "refers_to", "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, new)).otherwise(F.col("sent")).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("content")).alias("payload"))
