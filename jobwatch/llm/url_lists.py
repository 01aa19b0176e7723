"""Judging page captures by the URL lists that were in force when they were fetched.

Lists change: entries are added, removed and added again. Each entry's history
becomes a set of validity intervals, and a capture is matched with the interval
of each entry for its URL that was open at the time of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals ``list, pattern, valid_from, valid_until`` of dated list entries.

    ``entries`` has ``list``, ``pattern``, ``changed_at`` and ``listed``: true
    for an addition, false for a removal. An interval runs from an addition up
    to, but not including, the next removal; the last is open (null). Repeated
    additions change nothing. If both happen at one instant, the removal holds.
    Rows with a null in any of the four columns are ignored. Patterns are a
    domain (``example.com``, which covers its subdomains) or a host with the
    beginning of a path (``www.example.com/a/``, in whole path segments); case,
    scheme, a trailing dot and the port don't matter.
    """
    clean = (entries.select("list", _address(F.col("pattern")).alias("pattern"), "changed_at", "listed").dropna()
             .groupBy("list", "pattern", "changed_at").agg(F.min("listed").alias("listed")))
    history = Window.partitionBy("list", "pattern").orderBy("changed_at")
    turns = clean.withColumn("before", F.lag("listed").over(history)).where("listed != coalesce(before, false)")
    return (turns.withColumn("valid_until", F.lead("changed_at").over(history)).where("listed")
            .select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_until"))


def _address(url: Column) -> Column:
    """Host and path of a URL: lower-case host without user, port and trailing dot; no scheme, query or fragment."""
    bare = F.regexp_replace(F.trim(url), r"^(?i)[a-z][a-z0-9+.-]*://|^//", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/]*", 0)), r"^.*@|\.?(:\d*)?$", "")
    return F.concat(host, F.regexp_extract(bare, r"/.*$", 0))


def _patterns(address: Column) -> Column:
    """All patterns that cover an address: its domains, and its host with each beginning of the path."""
    host = F.substring_index(address, "/", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.split(address, "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")))
    return F.array_distinct(F.concat(domains, F.when(F.size(steps) > 1, F.concat(folders, F.array(address))).otherwise(F.array().cast("array<string>"))))


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """``key, url, fetched_at`` of every capture with ``lists`` and ``patterns`` that held at its fetch, and ``blocked``.

    ``key`` identifies a capture. Captures without a URL or a time match
    nothing. Captures and intervals meet by pattern and month, so the captures
    of a busy host are spread over the months, and each meets only entries that
    were in force in its month.
    """
    captures = captures.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at"))
    month = lambda time: F.year(time) * 12 + F.month(time)
    last = captures.agg(F.max("fetched_at").alias("last"))
    periods = (listed_intervals(entries).crossJoin(F.broadcast(last)).where("valid_from <= last")
               .withColumn("month", F.explode(F.sequence(month(F.col("valid_from")), month(F.least("valid_until", "last"))))).drop("last"))
    wanted = (captures.where("url is not null and fetched_at is not null")
              .select("key", "fetched_at", month(F.col("fetched_at")).alias("month"), _address(F.col("url")).alias("address"))
              .withColumn("pattern", F.explode(_patterns(F.col("address")))).drop("address"))
    held = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    matches = (wanted.join(periods, ["pattern", "month"]).where(held).groupBy("key")
               .agg(F.sort_array(F.collect_set("list")).alias("lists"), F.sort_array(F.collect_set("pattern")).alias("patterns")))
    none = F.array().cast("array<string>")
    return captures.join(matches, "key", "left").select(
        F.col("key").alias(key), F.col("url").alias(url), F.col("fetched_at").alias(fetched_at),
        F.coalesce("lists", none).alias("lists"), F.coalesce("patterns", none).alias("patterns"), F.col("lists").isNotNull().alias("blocked"))
