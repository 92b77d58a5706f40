"""Judging captured addresses by the filter lists as they were when the page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def list_intervals(entries: DataFrame) -> DataFrame:
    """``domain, list, valid_from, valid_to`` from dated changes ``domain, list, changed_at, listed``.

    A domain is on a list from a change with ``listed`` true to its next change; ``valid_to`` is null if there
    is none. Of changes at the same time, one that lists wins. Changes that lack a domain or a time are left out.
    """
    changes = (entries.where("domain is not null and changed_at is not null and listed is not null")
               .groupBy(F.lower("domain").alias("domain"), F.coalesce("list", F.lit("")).alias("list"), "changed_at")
               .agg(F.max("listed").alias("listed")))
    after = Window.partitionBy("domain", "list").orderBy("changed_at")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(after)).where("listed")
            .select("domain", "list", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_domains(url: str) -> Column:
    """The host of an address and the domains above it, longest first, without the top level on its own."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    labels = F.split(host, r"\.")
    levels = F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1)))
    return F.transform(levels, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, blocked, lists, domain`` for every row of ``page_id, url, fetched_at``.

    A capture is blocked if its host or a domain above it was on a list at ``fetched_at``: from the moment of the entry
    up to, but not including, that of its removal. ``lists`` names the lists in order, and ``domain`` the longest listed domain.
    Null or malformed addresses and null times are never blocked. Repeated rows are judged each.

    Intervals are cut by month and joined on domain and month. So a domain with a long history, or with a large part of
    all captures, is spread over its months, and each capture only meets the few entries of its own month.
    """
    intervals = list_intervals(entries)
    newest = F.lit(captures.agg(F.max("fetched_at")).first()[0]).cast("timestamp")
    last = F.least(F.coalesce("valid_to", newest), newest)
    monthly = intervals.where(F.col("valid_from") <= last).withColumn("month", F.explode(F.sequence(
        F.trunc("valid_from", "month"), F.trunc(last, "month"), F.expr("interval 1 month"))))
    places = captures.select("url", "fetched_at").distinct()
    asked = places.where("url is not null and fetched_at is not null").select(
        "url", "fetched_at", F.trunc("fetched_at", "month").alias("month"), F.explode(url_domains("url")).alias("domain"))
    during = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (asked.join(monthly, ["domain", "month"]).where(during).groupBy("url", "fetched_at")
            .agg(F.array_sort(F.collect_set("list")).alias("lists"), F.max_by("domain", F.length("domain")).alias("domain")))
    return captures.select("page_id", "url", "fetched_at").join(hits, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("domain").isNotNull().alias("blocked"), "lists", "domain")
