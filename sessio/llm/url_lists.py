"""Judge crawled pages by dated URL lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SITE = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)"


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port and final dot; empty where there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, SITE, 1)), r"\.$", "")


def intervals(entries: DataFrame) -> DataFrame:
    """When each pattern was on each list: list_name, pattern, valid_from and valid_to (exclusive, null: still).

    ``entries`` are dated changes: list_name, pattern, action (add or remove) and listed_at. An action
    holds until the next one of its list and pattern; at one instant remove wins. Rows with a null in
    any of these columns and with other actions are left out.
    """
    changes = entries.select("list_name", F.regexp_replace(F.lower("pattern"), "/$", "").alias("pattern"), "action", "listed_at")
    changes = changes.dropna().where("action in ('add', 'remove')").groupBy("list_name", "pattern", "listed_at").agg(F.max("action").alias("action"))
    later = Window.partitionBy("list_name", "pattern").orderBy("listed_at")
    return (
        changes.withColumn("valid_to", F.lead("listed_at").over(later))
        .where("action = 'add'")
        .select("list_name", "pattern", F.col("listed_at").alias("valid_from"), "valid_to")
    )


def patterns_of(url: Column, depth: int) -> Column:
    """What a list could hold against a URL: its host, each parent domain, and the host with each leading part of the path."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    if not depth:
        return domains
    steps = F.slice(F.filter(F.split(F.lower(F.regexp_extract(url, PATH, 1)), "/"), lambda s: s != ""), 1, depth)
    paths = F.transform(steps, lambda _, k: F.concat_ws("/", host_of(url), F.array_join(F.slice(steps, 1, k + 1), "/")))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every row of ``captures`` with the lists that held its URL when it was fetched.

    ``captures`` has url and fetched_at; ``entries`` are dated list changes, see ``intervals``. A pattern
    is a domain, which covers its subdomains, or a host with the beginning of a path; case doesn't count.

    Added columns: lists (names, sorted) and blocked (any list holds it). Columns of these names are
    replaced. A null or relative URL, or a null time, is on no list. Repeated captures are judged once and
    all returned.
    """
    captures = captures.drop("lists", "blocked")
    listed = intervals(entries)
    depth = listed.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1
    asked = captures.select("url", "fetched_at").dropna().distinct()
    asked = asked.select("url", "fetched_at", F.explode(patterns_of(F.col("url"), depth - 1)).alias("pattern")).where("pattern != ''")
    active = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    held = asked.join(listed, "pattern").where(active).groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    return (
        captures.join(held, ["url", "fetched_at"], "left")
        .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
        .withColumn("blocked", F.size("lists") > 0)
        .select(*captures.columns, "lists", "blocked")
    )
