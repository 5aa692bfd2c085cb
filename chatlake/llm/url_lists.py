"""Judge captured URLs by block lists as they stood when each was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDED = ("host", "blocked", "entry", "category", "listed_from")


AUTHORITY = r"(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//"
"""What stands before the authority of a full URL."""
OTHER_SCHEME = r"[^/?#:]*:(?!\d{0,5}(?:[/?#]|$))"
"""A colon that begins no port, as in mailto: and data:, so what follows names no host."""
HOST = rf"^\s*(?:{AUTHORITY}|(?!{OTHER_SCHEME}))(?:[^/?#\\]*@)?(\[[^\]/?#]*\]|[^:/?#\\\s]*)"


def host_of(url: str) -> Column:
    """Lower-case host of a URL without a final dot; null if it has none.

    It is cut out of the authority, so a URL with characters that are not
    allowed in its host, path or query still has one, as has one without a scheme.
    """
    host = F.rtrim(F.lower(F.regexp_extract(F.col(f"`{url}`"), HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def validity(changes: DataFrame) -> DataFrame:
    """(entry, category, valid_from, valid_to) from dated changes (entry, category, listed, changed_at).

    Each category is a list of its own; ``listed`` says whether the entry is on
    it from then on. A row holds until the next one of its entry and category;
    the last has no end. Of several changes at one time, one that lists wins.
    Changes without an entry or a time are left out.
    """
    known = changes.filter("entry is not null and changed_at is not null").groupBy(F.lower("entry").alias("entry"), "category", "changed_at")
    last = known.agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    nearest = Window.partitionBy("entry", "category").orderBy("changed_at")
    held = last.withColumn("valid_to", F.lead("changed_at").over(nearest)).filter("listed")
    return held.select("entry", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def judge(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """The captures with the entry that blocked each at its fetch time.

    An entry names a domain and covers its subdomains; the most specific active
    one counts, and of its categories the last by name. Added columns: ``host``, ``blocked``, ``entry``, ``category`` and
    ``listed_from``. A capture without a host or a fetch time is not blocked. An
    input column named as an added one is replaced.

    Every distinct host meets the list once; captures then look up their
    host's intervals, so a host with a third of all captures costs no more.
    """
    captures = captures.drop(*ADDED).withColumn("host", host_of(url))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    domains = captures.select("host").filter("host is not null").distinct().select("host", F.explode(above).alias("entry"))
    interval = F.struct(F.length("entry").alias("detail"), "entry", "category", "valid_from", "valid_to")
    listed = domains.join(validity(changes), "entry").groupBy("host").agg(F.collect_list(interval).alias("intervals"))
    at = F.col(fetched_at)
    active = F.filter("intervals", lambda x: (x.valid_from <= at) & (x.valid_to.isNull() | (at < x.valid_to)))
    found = captures.join(listed, "host", "left").withColumn("found", F.array_max(active)).drop("intervals")
    return found.select(
        *(F.col(c) for c in captures.columns if c != "host"),
        "host",
        F.col("found").isNotNull().alias("blocked"),
        "found.entry",
        "found.category",
        F.col("found.valid_from").alias("listed_from"),
    )
