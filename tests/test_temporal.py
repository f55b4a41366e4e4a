"""The as-of join and windowed evidence against brute force on generated rows with ties."""

from __future__ import annotations

import datetime as dt
import random

from sessio.operators.temporal import TimeWindow, all_after, first_after, window_flags

BASE = dt.datetime(2024, 1, 1)


def _rows(seed: int):
    rnd = random.Random(seed)
    anchors, events = [], []
    # Key 0 is hot: it holds about a third of all rows.
    for i in range(300):
        key = 0 if rnd.random() < 0.33 else rnd.randint(1, 25)
        t = BASE + dt.timedelta(hours=rnd.randint(0, 24 * 20), minutes=rnd.choice([0, 0, 30]))
        anchors.append((i, key, t, t.replace(hour=0, minute=0) + dt.timedelta(days=rnd.randint(1, 4), seconds=86399)))
    for j in range(900):
        key = 0 if rnd.random() < 0.33 else rnd.randint(1, 25)
        anchor_time = rnd.choice(anchors)[2]
        if rnd.random() < 0.2:
            t = anchor_time  # an event at exactly an anchor's instant
        else:
            t = BASE + dt.timedelta(hours=rnd.randint(0, 24 * 22), minutes=rnd.choice([0, 0, 30]))
        events.append((10_000 + j, key, t, rnd.choice(["a", "b"])))
    return anchors, events


def test_first_after_matches_brute_force(spark):
    anchors, events = _rows(7)
    a = spark.createDataFrame(anchors, "aid long, k long, t timestamp_ntz, hi timestamp_ntz")
    e = spark.createDataFrame(events, "eid long, k long, ts timestamp_ntz, kind string")
    got = {
        r["aid"]: (r["nxt"]["tie"] if r["nxt"] else None, r["n_after"])
        for r in first_after(a, "aid", "k", "t", e, "ts", "eid", ["kind"], with_count=True).collect()
    }
    want = {}
    for aid, k, t, _ in anchors:
        later = sorted((ts, eid) for eid, ek, ts, _ in events if ek == k and ts > t)
        want[aid] = (later[0][1] if later else None, len(later))
    assert got == want


def test_all_after_numbers_every_later_event(spark):
    anchors, events = _rows(11)
    a = spark.createDataFrame(anchors, "aid long, k long, t timestamp_ntz, hi timestamp_ntz")
    e = spark.createDataFrame(events, "eid long, k long, ts timestamp_ntz, kind string")
    got = {(r["aid"], r["tie"], r["ordem"]) for r in all_after(a, "aid", "k", "t", e, "ts", "eid").collect()}
    want = set()
    for aid, k, t, _ in anchors:
        later = sorted((ts, eid) for eid, ek, ts, _ in events if ek == k and ts > t)
        want |= {(aid, eid, i + 1) for i, (_, eid) in enumerate(later)}
    assert got == want


def test_window_flags_match_brute_force(spark):
    anchors, events = _rows(3)
    a = spark.createDataFrame(anchors, "aid long, k long, t timestamp_ntz, hi timestamp_ntz").selectExpr(
        "aid", "k", "t", "hi", "cast(to_date(t) as timestamp_ntz) as lo"
    )
    e = spark.createDataFrame(events, "eid long, k long, ts timestamp_ntz, kind string")
    flags = {
        "closed_a": (["a"], TimeWindow("lo", "hi")),
        "open_b": (["b"], TimeWindow("t", "hi", lo_strict=True)),
    }
    got = {r["aid"]: (r["closed_a"], r["open_b"]) for r in window_flags(a, "aid", "k", e, flags).collect()}
    want = {}
    for aid, k, t, hi in anchors:
        lo = t.replace(hour=0, minute=0)
        ca = any(ek == k and kind == "a" and lo <= ts <= hi for _, ek, ts, kind in events)
        ob = any(ek == k and kind == "b" and t < ts <= hi for _, ek, ts, kind in events)
        want[aid] = (ca, ob)
    assert got == want
