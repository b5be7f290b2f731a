"""Resolve the "not modified" revisit records of web archives.

A crawler that gets a 304 answer stores a revisit record without a body.  Its content is
that of the latest earlier full response of the same page: an as-of join by canonical URL.
Validators (ETag, Last-Modified) must not contradict it, and of the headers only those that
a 304 may update replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.session import materialize

# Headers of a 304 answer that replace those of the stored response.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Records of one URL that one task orders; a URL with more is ordered in several ranges of time.
CHUNK = 100_000


def canonical_url(url: Column) -> Column:
    """A URL without scheme, leading www, default port, fragment, session ids and final slash.

    The host is in lower case and the parameters are sorted.
    """
    bare = F.regexp_replace(F.trim(url), r"^(?i)https?://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\d*\.|:(80|443)$|\.$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(
        F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")),
        lambda p: (p != "") & ~F.lower(p).rlike(r"^(jsessionid|phpsessid|sid|sessionid|utm_\w+)="),
    )
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit record with the response it stands for.

    ``records`` holds record_id, url, fetched (timestamp), kind (``response`` or ``revisit``),
    status (int) and headers (map of names to values).  Full responses are those of kind
    ``response`` with status 200.  The result has record_id, url_key, fetched, response_id,
    verdict and headers.  The verdict is ``resolved``, ``changed`` (a validator of the 304
    contradicts the response, so it stands for a version that was not archived) or
    ``missing`` (no earlier response); only resolved revisits have response_id and headers.
    The body stays where it is, under response_id, so a page with many revisits is not copied.

    Of responses at one time the largest record_id counts as the latest, and a response of
    the revisit's own time is earlier.  Records with a null URL or time take no part in the
    search, and revisits among them are missing.  Header names are compared in lower case; the
    values of a name that occurs several times are joined by commas, and null headers are none.  Repeated records give repeated rows; other columns are ignored;
    an empty table gives an empty result.
    """
    rows = materialize(records.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "fetched", F.lower("kind").alias("kind"), "status",
        _lower_names(F.col("headers")).alias("headers"),
    ))
    usable = F.col("url_key").isNotNull() & F.col("fetched").isNotNull()
    full = F.col("kind").eqNullSafe("response") & F.col("status").eqNullSafe(200)
    placed = rows.where(usable & (full | F.col("kind").eqNullSafe("revisit"))).select("record_id", "url_key", "fetched", full.alias("full"))

    # A URL with very many records is cut into ranges of time, and each range is told the last
    # response before it.
    busy = placed.groupBy("url_key").agg(
        F.count("*").alias("n"), F.percentile_approx(F.col("fetched").cast("double"), F.array(*[F.lit(i / 64) for i in range(1, 64)])).alias("cuts")
    ).where(F.col("n") > CHUNK).select("url_key", F.array_distinct("cuts").alias("cuts"))
    part = F.coalesce(F.size(F.filter("cuts", lambda c: c < F.col("fetched").cast("double"))), F.lit(0))
    cut = placed.join(busy, "url_key", "left").withColumn("part", F.when(F.col("cuts").isNull(), 0).otherwise(part)).drop("cuts")
    newest = F.max(F.when(F.col("full"), F.struct("fetched", "record_id")))
    carried = cut.groupBy("url_key", "part").agg(newest.alias("last")).withColumn(
        "before", F.max("last").over(Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("url_key", "part", "before")
    so_far = Window.partitionBy("url_key", "part").orderBy("fetched").rangeBetween(Window.unboundedPreceding, 0)
    latest = cut.withColumn("own", newest.over(so_far)).where("not full").join(carried, ["url_key", "part"])
    latest = latest.select("record_id", "url_key", "fetched", F.coalesce("own", "before")["record_id"].alias("response_id")).distinct()

    revisits = rows.where(F.col("kind").eqNullSafe("revisit")).withColumnRenamed("headers", "answer")
    responses = rows.where(full).groupBy(F.col("record_id").alias("response_id")).agg(F.first("headers").alias("stored"))
    joined = revisits.join(latest, ["record_id", "url_key", "fetched"], "left").join(responses, "response_id", "left")
    same_tag = _agree("etag", r'^[Ww]/|"')
    same_time = _agree("last-modified", r"\s")
    verdict = F.when(F.col("response_id").isNull(), "missing").when(same_tag & same_time, "resolved").otherwise("changed")
    merged = F.map_concat(
        F.map_filter("stored", lambda k, _: ~(k.isin(*UPDATED) & F.coalesce(F.map_contains_key("answer", k), F.lit(False)))),
        F.map_filter("answer", lambda k, _: k.isin(*UPDATED)),
    )
    resolved = F.col("verdict") == "resolved"
    return joined.withColumn("verdict", verdict).select(
        "record_id", "url_key", "fetched", F.when(resolved, F.col("response_id")).alias("response_id"), "verdict",
        F.when(resolved, merged).alias("headers"),
    )


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case, each once."""
    def value(name: Column) -> Column:
        given = F.filter(F.map_entries(headers), lambda e: (F.lower(e["key"]) == name) & e["value"].isNotNull())
        return F.when(F.size(given) > 0, F.array_join(F.transform(given, lambda e: e["value"]), ", "))

    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    return F.coalesce(
        F.map_from_entries(F.transform(names, lambda n: F.struct(n.alias("key"), value(n).alias("value")))),
        F.create_map().cast("map<string, string>"),
    )


def _agree(name: str, ignored: str) -> Column:
    """Whether a validator is absent on either side or equal on both."""
    ours, theirs = (F.regexp_replace(F.col(side)[name], ignored, "") for side in ("stored", "answer"))
    return F.coalesce(ours == theirs, F.lit(True))
