"""Resolve "not modified" revisits in web archives to the response they stand for.

A crawler that asks again for a page it has may get status 304 without a body.
Such a revisit record stands for the latest earlier full response of the same
canonical URL, if the validators agree. The result has that response's payload
and headers, updated by those headers that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may update in the stored response.
UPDATED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "warning")


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Scheme and host in lower case, no scheme difference between http and https, no
    default port, user or fragment, no `www.`, an empty path as `/`, and query
    parameters in order without those that only track visitors.
    """
    parts = lambda group: F.regexp_extract(F.trim(url), r"^(?i:https?)://(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?", group)
    host = F.regexp_replace(F.regexp_replace(F.lower(parts(1)), r":(80|443)?$", ""), r"^www\.", "")
    query = F.array_join(F.array_sort(F.filter(F.split(parts(3), "&"), lambda p: (p != "") & ~p.rlike(r"^(?:utm_\w+|ref|gclid|fbclid)(?:=|$)"))), "&")
    known = F.concat(host, F.when(parts(2) == "", "/").otherwise(parts(2)), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(parts(1) == "", F.trim(url)).otherwise(known)


def headers(block: Column) -> Column:
    """An HTTP header block as a map with lower-case names; of repeated names the last counts."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda line: line.rlike(r"^[^\s:]+:"))
    pair = lambda line: F.struct(F.lower(F.substring_index(line, ":", 1)).alias("k"), F.trim(F.regexp_replace(line, r"^[^:]*:", "")).alias("v"))
    return F.aggregate(lines, F.create_map().cast("map<string,string>"), lambda m, line: F.map_concat(F.map_filter(m, lambda k, v: k != pair(line)["k"]), F.create_map(pair(line)["k"], pair(line)["v"])))


def latest_response(records: DataFrame) -> DataFrame:
    """For each revisit (record_id, url_key, captured_at) the id of the latest earlier full response.

    Captures of an address are dealt out by the hour. Within an hour the last response
    is carried forward; what stood before it comes from the hours' own last
    responses. An address captured very often is thus spread over many tasks.
    """
    hour = records.withColumn("_hour", F.date_trunc("hour", "captured_at"))
    response = F.when(F.col("full"), F.struct("captured_at", F.col("record_id").alias("id")))
    ends = hour.groupBy("url_key", "_hour").agg(F.max(response).alias("end"))
    carried = ends.withColumn("before", F.max("end").over(Window.partitionBy("url_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))).drop("end")
    inside = hour.withColumn("within", F.max(response).over(Window.partitionBy("url_key", "_hour").orderBy("captured_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    last = inside.where(~F.col("full")).join(carried, ["url_key", "_hour"], "left")
    return last.select("record_id", F.coalesce("within", "before")["id"].alias("response_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per "not modified" revisit: its response, the merged headers and the payload.

    records: record_id (unique), type (`response` or `revisit`), url, captured_at
    (timestamp), status, headers (text block) and payload. A full response has status
    200. `outcome` is `resolved`; `changed` if both records have an ETag (or, failing
    that, a Last-Modified) and they differ; or `no response` if none is earlier. Only
    resolved rows have headers and a payload. Records without URL or time are left out.
    """
    known = records.where("url is not null and captured_at is not null and record_id is not null")
    full, again = (F.col("type") == "response") & (F.col("status") == 200), (F.col("type") == "revisit") & (F.col("status") == 304)
    events = known.where(full | again).select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", full.alias("full"))
    revisits = known.where(again).select("record_id", "url", "captured_at", headers(F.col("headers")).alias("new")).join(latest_response(events), "record_id", "left")
    stored = known.where(full).select(F.col("record_id").alias("response_id"), headers(F.col("headers")).alias("old"), "payload")
    tag = lambda name: F.regexp_replace(F.col(name)["etag"], "^W/", "")
    differ = F.coalesce(tag("old") != tag("new"), F.col("old")["last-modified"] != F.col("new")["last-modified"], F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "no response").when(differ, "changed").otherwise("resolved")
    fresh = F.map_filter("new", lambda k, v: k.isin(*UPDATED))
    merged = F.map_concat(F.map_filter("old", lambda k, v: ~F.map_contains_key(fresh, k)), fresh)
    found = revisits.join(stored, "response_id", "left").withColumn("outcome", outcome)
    good = F.col("outcome") == "resolved"
    return found.select("record_id", "url", "captured_at", "outcome", "response_id", F.when(good, merged).alias("headers"), F.when(good, F.col("payload")).alias("payload"))
