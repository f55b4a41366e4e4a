"""Temporal joins between anchor events and the later history of their key.

None of these operators pairs every anchor with every event of its key, which
would be quadratic in a busy key (one case may hold a large share of all rows).

* Window evidence (``window_flags``): evidence is first reduced to one row per
  (key, day, kind) with the first and last instant of that day, and each
  anchor is expanded into the days of its window (a few days, at most the
  calendar horizon). One equi-join on (key, day) then decides every flag
  exactly, because a window of two or more days is cut by its bounds only on
  its first and last day.
* As-of join (``first_after``): the earliest event strictly after each anchor
  is either on the anchor's own day, found by a sorted running minimum inside
  the (key, day) group, or on a later day, found by a running minimum over the
  per-day aggregates of the key, which hold one row per day whatever the
  volume.
* First record of a window (``first_in_windows``): the as-of join from the
  window's start, compared with its end. It suits windows of any length, also
  within one day, and returns the record itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TimeWindow:
    """Per-anchor window ``[lo, hi]`` (``(lo, hi]`` when ``lo_strict``).

    ``lo`` and ``hi`` name TIMESTAMP_NTZ columns of the anchors. The window
    must start and end on different days.
    """

    lo: str
    hi: str
    lo_strict: bool = False


def evidence_by_day(events: DataFrame, key: str, ts: str, kind: str) -> DataFrame:
    """Reduce evidence to (key, dia, kind, first_ts, last_ts): repeats collapse, partial agg map-side."""
    return events.groupBy(F.col(key), F.to_date(ts).alias("dia"), F.col(kind)).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )


def window_flags(
    anchors: DataFrame,
    id_col: str,
    key: str,
    evidence: DataFrame,
    flags: dict[str, tuple[Sequence[str], TimeWindow]],
) -> DataFrame:
    """One row per anchor with a non-NULL boolean per flag.

    ``evidence`` has columns (key, ``ts``, ``kind``). ``flags`` maps an output flag
    name to the evidence kinds that raise it and the window they must fall in.
    Anchors whose window bounds are NULL get false.
    """
    return window_flags_by_day(anchors, id_col, key, evidence_by_day(evidence, key, "ts", "kind"), flags)


def window_flags_by_day(
    anchors: DataFrame,
    id_col: str,
    key: str,
    days_of_evidence: DataFrame,
    flags: dict[str, tuple[Sequence[str], TimeWindow]],
) -> DataFrame:
    """``window_flags`` for evidence that ``evidence_by_day`` has reduced already."""
    return with_window_flags(anchors, id_col, key, days_of_evidence, flags).select(id_col, *flags)


def with_window_flags(
    anchors: DataFrame,
    id_col: str,
    key: str,
    days_of_evidence: DataFrame,
    flags: dict[str, tuple[Sequence[str], TimeWindow]],
) -> DataFrame:
    """The anchors with all their columns and the flags of ``window_flags_by_day``."""
    windows = {w for _, w in flags.values()}
    lo_day = F.least(*[F.to_date(w.lo) for w in windows]) if len(windows) > 1 else F.to_date(next(iter(windows)).lo)
    hi_day = F.greatest(*[F.to_date(w.hi) for w in windows]) if len(windows) > 1 else F.to_date(next(iter(windows)).hi)
    bound_cols = sorted({c for w in windows for c in (w.lo, w.hi)})
    present = F.lit(True)
    for c in bound_cols:
        present = present & F.col(c).isNotNull()
    days = (
        anchors.select(id_col, key, *bound_cols)
        .where(present)
        .withColumn("dia", F.explode(F.sequence(lo_day, hi_day)))
    )
    wanted = sorted({k for kinds, _ in flags.values() for k in kinds})
    joined = days.join(days_of_evidence.where(F.col("kind").isin(*wanted)), [key, "dia"])

    def inside(w: TimeWindow) -> Column:
        lo, hi = F.col(w.lo), F.col(w.hi)
        after_lo = (F.col("last_ts") > lo) if w.lo_strict else (F.col("last_ts") >= lo)
        return (
            F.col("dia").between(F.to_date(lo), F.to_date(hi))
            & ((F.col("dia") > F.to_date(lo)) | after_lo)
            & ((F.col("dia") < F.to_date(hi)) | (F.col("first_ts") <= hi))
        )

    aggs = [
        F.max(F.col("kind").isin(*kinds) & inside(w)).alias(name) for name, (kinds, w) in flags.items()
    ]
    found = joined.groupBy(id_col).agg(*aggs)
    out = anchors.join(found, id_col, "left")
    return out.select(*anchors.columns, *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in flags])


def first_after(
    anchors: DataFrame,
    anchor_id: str,
    key: str,
    anchor_ts: str,
    events: DataFrame,
    event_ts: str,
    tie: str,
    payload: Sequence[str] = (),
    with_count: bool = False,
    inclusive: bool = False,
) -> DataFrame:
    """Forward as-of join: per anchor, the earliest event of its key strictly after it.

    With ``inclusive``, an event at the anchor's own instant counts too. Ties on the event time go to the lower ``tie`` value. Returns
    (anchor_id, nxt) where ``nxt`` is a struct (ts, tie, *payload) or NULL,
    plus ``n_after`` (events strictly after the anchor) when ``with_count``.
    Every anchor is kept.
    """
    rec = F.struct(F.col(event_ts).alias("ts"), F.col(tie).alias("tie"), *[F.col(p) for p in payload])
    ev = events.select(F.col(key).alias("k"), F.to_date(event_ts).alias("dia"), F.col(event_ts).alias("t"), rec.alias("rec"))
    an = anchors.select(F.col(anchor_id).alias("aid"), F.col(key).alias("k"), F.col(anchor_ts).alias("t")).withColumn(
        "dia", F.to_date("t")
    )

    # Same day: events after the anchor within its (key, day) group. Sorted by
    # time descending with anchors ahead of events at the same instant, the
    # running frame of an anchor holds exactly the events strictly after it.
    # With events ahead of anchors, it holds those at the same instant too.
    u = an.select("k", "dia", "t", F.lit(1).alias("is_anchor"), "aid", F.lit(None).cast(ev.schema["rec"].dataType).alias("rec")).unionByName(
        ev.select("k", "dia", "t", F.lit(0).alias("is_anchor"), F.lit(None).cast(an.schema["aid"].dataType).alias("aid"), "rec")
    )
    ahead = F.col("is_anchor").asc() if inclusive else F.col("is_anchor").desc()
    w_day = (
        Window.partitionBy("k", "dia")
        .orderBy(F.col("t").desc(), ahead)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same = u.withColumn("same_first", F.min("rec").over(w_day))
    if with_count:
        same = same.withColumn("same_n", F.sum(1 - F.col("is_anchor")).over(w_day))
    same = same.where(F.col("is_anchor") == 1).select("aid", "k", "dia", "same_first", *(["same_n"] if with_count else []))

    # Later days: one row per (key, day) with that day's first event and count,
    # then a running minimum (and sum) over strictly later days of the key.
    per_day = (
        ev.groupBy("k", "dia").agg(F.min("rec").alias("day_first"), F.count(F.lit(1)).alias("day_n"))
        .unionByName(
            an.select("k", "dia").distinct().select(
                "k", "dia", F.lit(None).cast(ev.schema["rec"].dataType).alias("day_first"), F.lit(0).cast("long").alias("day_n")
            )
        )
        .groupBy("k", "dia")
        .agg(F.min("day_first").alias("day_first"), F.sum("day_n").alias("day_n"))
    )
    w_later = Window.partitionBy("k").orderBy(F.col("dia").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = per_day.select(
        "k", "dia", F.min("day_first").over(w_later).alias("later_first"),
        F.sum("day_n").over(w_later).alias("later_n"),
    )
    res = same.join(later, ["k", "dia"], "left")
    cols = [F.col("aid").alias(anchor_id), F.coalesce("same_first", "later_first").alias("nxt")]
    if with_count:
        cols.append(
            (F.coalesce(F.col("same_n"), F.lit(0)) + F.coalesce(F.col("later_n"), F.lit(0))).cast("long").alias("n_after")
        )
    return res.select(*cols)


def all_after(
    anchors: DataFrame,
    anchor_id: str,
    key: str,
    anchor_ts: str,
    events: DataFrame,
    event_ts: str,
    tie: str,
    payload: Sequence[str] = (),
) -> DataFrame:
    """Every (anchor, event) of the same key with the event strictly after the anchor,
    numbered from 1 by event time, ties by ``tie``. The output itself is the
    pair list, so its size is the work."""
    an = anchors.select(F.col(anchor_id).alias("aid"), F.col(key).alias("k"), F.col(anchor_ts).alias("t"))
    ev = events.select(F.col(key).alias("k"), F.col(event_ts).alias("ets"), F.col(tie).alias("tie"), *payload)
    pairs = an.join(ev, "k").where(F.col("ets") > F.col("t"))
    w = Window.partitionBy("aid").orderBy("ets", "tie")
    return pairs.select(
        F.col("aid").alias(anchor_id), "tie", "ets", *payload, F.row_number().over(w).alias("ordem")
    )


def first_in_windows(windows: DataFrame, events: DataFrame) -> DataFrame:
    """The first event of each window and how many it has, for windows between any two instants.

    ``windows`` has ``id``, ``key``, ``lo`` and ``hi``, both ends included; ``events`` has ``key``, ``ts`` and ``tie``, a
    value or struct by which events of one instant are ordered. Returns one row per ``id``: ``first_ts``, ``first_tie``
    (NULL without an event) and ``n``. Windows that end before they start, or lack an end, have no events.
    """
    after_end = F.col("hi") + F.expr("interval 1 microsecond")
    bounds = windows.select("key", "hi", F.explode(F.array(
        F.struct("id", F.lit(True).alias("starts"), F.col("lo").alias("t")), F.struct("id", F.lit(False).alias("starts"), after_end.alias("t")),
    )).alias("b")).select(F.struct("b.id", "b.starts", "hi").alias("bound"), "key", "b.t")
    found = first_after(bounds.where("t is not null"), "bound", "key", "t", events, "ts", "tie", with_count=True, inclusive=True)
    starts, hi = F.col("bound.starts"), F.col("bound.hi")
    inside = F.when(starts & (F.col("nxt.ts") <= hi), F.col("nxt"))
    count = F.sum(F.when(starts, F.col("n_after")).otherwise(-F.col("n_after")))
    # Without an end nothing is subtracted, so the count holds only if both bounds were found.
    whole = F.count("*") == 2
    return found.groupBy(F.col("bound.id").alias("id")).agg(F.max(inside).alias("first"), F.when(whole, F.greatest(count, F.lit(0))).otherwise(0).alias("n")).select(
        "id", F.col("first.ts").alias("first_ts"), F.col("first.tie").alias("first_tie"), "n"
    )
