"""URL filter lists applied as they stood when each page was fetched.

A list is kept as dated changes per site.  Each change holds until the site's
next one, which turns the list into validity intervals; a capture meets the
intervals of its host, the host's parent domains and its path prefixes, and the
most specific one that covers the fetch time decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URL_PARTS = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?(/[^?#]*)?"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (site, verdict, valid_from, valid_to) from dated ``changes`` (site, verdict, since).

    A null verdict takes the site off the list.  Of several changes at one time a
    verdict goes before a removal, and ``block`` before ``allow``.  Changes without
    a site or a date are void; sites are compared in lower case.
    """
    dated = changes.select(F.lower("site").alias("site"), "verdict", "since").filter("site is not null and since is not null")
    settled = dated.groupBy("site", "since").agg(F.max("verdict").alias("verdict"))
    following = F.lead("since").over(Window.partitionBy("site").orderBy("since"))
    return (
        settled.select("site", "verdict", F.col("since").alias("valid_from"), following.alias("valid_to"))
        .filter("verdict is not null")
    )


def site_keys(url: Column) -> Column:
    """Everything a list may name a URL by: its host, parent domains of two labels or more, and path prefixes."""
    host, path = F.lower(F.regexp_extract(url, URL_PARTS, 1)), F.regexp_extract(url, URL_PARTS, 2)
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(path, "/"), lambda x: x != "")
    whole = host.rlike(r"^[0-9.]+$") | (F.size(labels) < 3)
    domains = F.when(whole, F.array(host)).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    )
    prefixes = F.when(F.size(folders) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(folders), F.lit(1))),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(folders, F.lit(1), i), "/")),
    )).otherwise(F.array().cast("array<string>"))
    return F.concat(domains, F.transform(prefixes, F.lower))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per row of ``captures`` (page_id, url, fetched_at) with the list entry in force and whether it blocks.

    ``listed_site`` and ``verdict`` are null where no entry covers the fetch time,
    as for null or malformed URLs and unknown fetch times.  Repeated rows are judged
    each on its own, empty tables are fine, and other columns are ignored.
    """
    rows = captures.select("page_id", "url", "fetched_at").withColumn("row_id", F.monotonically_increasing_id())
    keyed = rows.select("*", F.explode_outer(site_keys(F.coalesce("url", F.lit("")))).alias("site"))
    covers = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    entry = F.when(F.col("verdict").isNotNull(), F.struct(F.char_length("site").alias("length"), "site", "verdict", "valid_from"))
    return (
        keyed.join(validity_intervals(changes).withColumnRenamed("site", "listed"), (F.col("site") == F.col("listed")) & covers, "left")
        .groupBy("row_id", "page_id", "url", "fetched_at")
        .agg(F.max(entry).alias("entry"))
        .select(
            "page_id", "url", "fetched_at", F.col("entry.site").alias("listed_site"), F.col("entry.verdict").alias("verdict"),
            F.col("entry.valid_from").alias("listed_since"), F.coalesce(F.col("entry.verdict") == "block", F.lit(False)).alias("blocked"),
        )
    )
