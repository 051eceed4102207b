"""Judge web captures by the block lists that were in force when they were fetched.

Lists change over time: an entry is added on one day, removed on another, and
perhaps added again.  The dated changes become validity intervals, and every
capture is judged by the entries active on its fetch date, not by today's list.
All steps are DataFrame expressions.

Captures of one host and day share their verdict, so the interval join runs on
distinct (key, day) pairs: a host that holds a third of all captures costs no
more there than one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import let


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host without user, port or final dot, and the path without query or fragment."""
    rest = F.regexp_replace(F.trim(url), "^(?i)[a-z][a-z0-9+.-]*:", "")
    rest = F.regexp_replace(rest, "^//", "")
    authority = F.regexp_extract(rest, "^([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), "\\.?(:[0-9]*)?$", ""))
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def lookup_keys(url: Column, depth: int) -> Column:
    """Every list key that covers a URL: the host and its parent domains, and the host with each leading path.

    No list entry may have more than ``depth`` path parts; longer keys would match nothing.
    """
    host, path = host_and_path(url)

    def keys(parts: Column) -> Column:
        host, labels, path = parts["host"], parts["labels"], parts["path"]
        parents = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
            lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
        )
        prefixes = F.transform(path, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, 1, i + 1), "/")))
        return F.when(host != "", F.array_distinct(F.concat(parents, prefixes)))

    leading = F.slice(F.filter(F.split(path, "/"), lambda p: p != ""), 1, depth)
    return let(let(host, lambda h: F.struct(h.alias("host"), F.split(h, "\\.").alias("labels"), leading.alias("path"))), keys)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals.

    ``changes`` has list_name, entry (host or host/path), action (``block`` or
    ``allow``), listed (true: added, false: removed) and changed_on (date).  An
    entry is active from the day it is added to the day before its next change;
    without a later change it stays active.  Of several changes of one entry on
    one day a removal wins, then ``allow``.  Rows with a null entry or date count for nothing.

    Returns list_name, entry, action, valid_from, valid_until (exclusive, null: open).
    """
    host, path = host_and_path(F.col("entry"))
    daily = (
        changes.where("entry is not null and changed_on is not null")
        .withColumn("entry", F.concat(host, F.regexp_replace(path, "/+$", "")))
        .groupBy("list_name", "entry", "changed_on")
        .agg(F.min(F.struct("listed", "action")).alias("state"))
    )
    order = Window.partitionBy("list_name", "entry").orderBy("changed_on")
    return (
        daily.withColumn("valid_until", F.lead("changed_on").over(order))
        .where("state.listed")
        .select("list_name", "entry", "state.action", F.col("changed_on").alias("valid_from"), "valid_until")
    )


def judge_captures(
    captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """Judge every capture by the list entries active on its fetch date.

    The most specific active entry decides (longest key); between lists with
    the same entry ``allow`` wins, then the first list name.  A capture without
    url or fetch time, or that no active entry covers, is not blocked.  Equal
    rows (same id, url and time) give one result.  Both tables may have any
    other columns.

    Returns one row per capture: page_id, url, fetched_at, blocked, entry,
    list_name, valid_from (the last three null without a match).
    """
    rows = captures.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at")
    )
    depth = max(changes.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0, 0)
    keyed = rows.select(
        "page_id", "url", "fetched_at", F.to_date("fetched_at").alias("day"), F.explode_outer(lookup_keys(F.col("url"), depth)).alias("entry")
    )
    asked = keyed.where("entry is not null and day is not null").select("entry", "day").distinct()
    active = validity_intervals(changes)
    verdicts = (
        asked.join(active, "entry")
        .where("day >= valid_from and (valid_until is null or day < valid_until)")
        .groupBy("entry", "day")
        .agg(F.min(F.struct("action", "list_name", "valid_from")).alias("match"))
    )
    best = F.max(F.when(F.col("match").isNotNull(), F.struct(F.length("entry").alias("n"), "entry", "match")))
    return (
        keyed.join(verdicts, ["entry", "day"], "left")
        .groupBy("page_id", "url", "fetched_at")
        .agg(best.alias("best"))
        .select(
            "page_id", "url", "fetched_at",
            F.coalesce(F.col("best.match.action") == "block", F.lit(False)).alias("blocked"),
            "best.entry", "best.match.list_name", "best.match.valid_from",
        )
    )
