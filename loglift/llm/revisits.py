"""Resolution of not-modified revisits in web archives.

A crawler that gets "304 Not Modified" stores a revisit record without a body.  Each
revisit is joined as of its time to the latest earlier full response of the same
canonical URL.  The validators of both must agree; then the response stands for the
revisit, with those headers renewed that a 304 may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Headers that describe the stored body or the connection; a 304 never changes them.
KEPT_HEADERS = ["content-encoding", "content-length", "content-md5", "content-range", "content-type", "connection",
                "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]
#: A URL's records are ordered within blocks of so many seconds, so one busy URL is spread over many tasks.
BLOCK_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that mean the same page.

    Scheme and host in lower case, no ``www.``, default port, fragment or final slash,
    and the query's parameters in order.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    site = F.regexp_replace(F.regexp_replace(site, r"://(?:[^@/]*@)?(?:www\.)?", "://"), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?]*)?([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(plain, r"\?(.+)$", 1)
    return F.concat(site, path, F.when(query != "", F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))).otherwise(F.lit("")))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that differ in case only, the last value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def _agree(revisit: Column, response: Column) -> Column:
    """Entity tags decide if both records have one (weakly compared), else the dates of last change."""
    def tag(headers):
        return F.regexp_replace(headers["etag"], "^W/", "")

    by_tag, by_date = tag(revisit) == tag(response), revisit["last-modified"] == response["last-modified"]
    return F.coalesce(by_tag, by_date, F.lit(False))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolves the records with status 304 among ``record_id, url, captured_at, status, headers``.

    Returns one row per revisit: ``record_id``, the canonical ``url``, ``captured_at``, ``refers_to`` and
    the merged ``headers``, or null for both, and ``resolution``: ``resolved``, ``no_response`` if no full
    response (status 200) is earlier, or ``changed`` if the validators disagree or are missing.  Of
    records captured at the same time, that with the lower id is earlier.  Null URLs and times are never
    joined.
    """
    known = records.select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "status", _lower_names(F.col("headers")).alias("headers"))
    full = F.when((F.col("status") == 200) & F.col("url").isNotNull() & F.col("captured_at").isNotNull(), F.struct("captured_at", "record_id", "headers"))
    known = known.where("status IN (200, 304)").withColumn("full", full).withColumn(
        "block", F.floor(F.unix_timestamp("captured_at") / BLOCK_SECONDS))

    earlier_blocks = W.partitionBy("url").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = known.where("url IS NOT NULL AND block IS NOT NULL").groupBy("url", "block").agg(
        F.max_by("full", F.when(F.col("full").isNotNull(), F.struct("captured_at", "record_id"))).alias("last"))
    blocks = blocks.select("url", "block", F.last("last", ignorenulls=True).over(earlier_blocks).alias("before"))

    earlier = W.partitionBy("url", "block").orderBy("captured_at", "record_id").rowsBetween(W.unboundedPreceding, -1)
    found = known.withColumn("inside", F.last("full", ignorenulls=True).over(earlier)).where("status = 304").join(blocks, ["url", "block"], "left")
    found = found.withColumn("response", F.when(F.col("url").isNotNull() & F.col("captured_at").isNotNull(), F.coalesce("inside", "before")))
    good = F.col("response").isNotNull() & _agree(F.col("headers"), F.col("response.headers"))
    renewed = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_HEADERS))
    kept = F.map_filter("response.headers", lambda name, _: ~F.map_contains_key(renewed, name))
    return found.select(
        "record_id", "url", "captured_at", F.when(good, F.col("response.record_id")).alias("refers_to"), F.when(good, F.map_concat(kept, renewed)).alias("headers"),
        F.when(good, "resolved").when(F.col("response").isNull(), "no_response").otherwise("changed").alias("resolution"))
