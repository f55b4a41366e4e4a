"""Records behind labels, and windows between any two instants, against plain searches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessio.functions import codes
from sessio.operators.temporal import first_in_windows
from sessio.plans import evidence
from sessio.plans.hearings import CASE, ID, HearingRun, follow_up_documents, open_exams, verdict_events
from sessio.sources.tables import Sources


def test_windows_between_any_two_instants(spark):
    chance = np.random.default_rng(3)
    start = dt.datetime(2025, 3, 1, 23)
    at = lambda: start + dt.timedelta(minutes=int(chance.integers(0, 300)))
    events = [(int(chance.integers(0, 4)), at(), int(chance.integers(0, 3))) for _ in range(200)]
    windows = [(i, int(chance.integers(0, 5)), at(), at()) for i in range(300)]
    windows += [(1000, 0, *[events[0][1]] * 2), (1001, 0, start, None), (1002, 0, None, start)]
    found = first_in_windows(
        spark.createDataFrame(windows, "id long, key long, lo timestamp_ntz, hi timestamp_ntz"),
        spark.createDataFrame(events, "key long, ts timestamp_ntz, tie long"),
    ).collect()
    expected = set()
    for i, key, lo, hi in windows:
        inside = [(t, tie) for k, t, tie in events if k == key and lo and hi and lo <= t <= hi]
        expected.add((i, *(min(inside) if inside else (None, None)), len(inside)))
    assert set(map(tuple, found)) == expected and sum(n for *_, n in expected) > 100


@pytest.fixture(scope="module")
def run(spark, data_root):
    return HearingRun(Sources(spark, str(data_root / "sf0.001")))


@pytest.fixture(scope="module")
def records(run):
    """Every record of a case by kind: (time, table, id)."""
    found = defaultdict(list)

    def add(kind, rows, case, ts, table, key):
        for row in rows.select(case, ts, key).distinct().collect():
            found[kind, row[0]].append((row[1], table, row[2]))

    hearings = run.src.hearings.where("dt_marcacao is not null")
    add("jurisdiction", run.src.docket_events.where(F.col("id_evento").isin(*codes.JURISDICTION_EVENTS)), "id_processo", "dt_atualizacao", "evento", "id_evento")
    add("verdict", verdict_events(run.src.docket_events), "id_processo", "dt_atualizacao", "evento", "id_evento")
    add("measure", follow_up_documents(run.src), CASE, "dt_criacao_expediente", "documento", "id_processo_expediente")
    add("measure", open_exams(run.src, run.p.as_of), CASE, "dt_marcacao", "pericia", "id_proc_parte_exp_ultimo")
    add("booking", hearings, CASE, "dt_marcacao", "audiencia", ID)
    add("closing", hearings.where(F.col("id_tipo_audiencia").isin(*codes.ENCERRAMENTO)), CASE, "dt_marcacao", "audiencia", ID)
    add("judgment", hearings.where(F.col("id_tipo_audiencia").isin(*codes.JUDGMENT_BOOKING_TYPES)), CASE, "dt_marcacao", "audiencia", ID)
    return found


def test_deciding_record_of_every_label(run, records):
    cases = {r[ID]: r for r in run.population.collect()}
    expected = set()
    for row in run.published_v2.collect():
        hearing = cases[row[ID]]
        case, start = hearing[CASE], hearing["dt_inicio"]
        midnight = lambda day: dt.datetime.combine(day, dt.time())
        end = midnight(row["limite_3du"])
        recorded = lambda kind: [r for r in records[kind, case] if midnight(start.date()) <= r[0] <= end + dt.timedelta(seconds=86_399)]
        booked = lambda kind: [r for r in records[kind, case] if start < r[0] <= end]
        after = lambda kind: [r for r in records[kind, case] if r[0] > start]
        met = {
            "jurisdiction": recorded("jurisdiction"), "measure": recorded("measure"), "next": after("booking"), "later_verdict": after("verdict"),
            "closing": booked("closing"), "judgment": recorded("verdict") + booked("judgment"),
        }
        first = [min(met[need]) for need in evidence.NEEDS.get(row["regra"], ()) if met[need]]
        last = max((r[0] for r in first), default=None)
        record = min(first if row["regra"] == "2" else [r for r in first if r[0] == last], default=(None, None, None))
        kind = hearing["id_tipo_audiencia"]
        rite = "Sumário" if kind in (7, 9) else "Sumaríssimo" if kind in (12, 16, 19, 27, 29, 31) else "Ordinário"
        expected.add((row[ID], rite, row["regra"], record[1], record[2], record[0]))
        assert (record[0] is None) == (row["regra"] in ("1.5", "default"))
    found = evidence.deciding_evidence(run).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 100


@pytest.mark.parametrize("hours", [2, -3])
def test_what_a_case_got_at_once(run, records, hours):
    expected = set()
    for hearing in run.eligible_v2.collect():
        case, start = hearing[CASE], hearing["dt_inicio"]
        end = hearing["dt_fim"] + dt.timedelta(hours=hours)
        kinds = [r[:2] for kind in ("verdict", "measure") for r in records[kind, case] if start <= r[0] <= end and r[1] != "pericia"]
        kinds += [r[:2] for r in records["booking", case] if start < r[0] <= end]
        expected.add((hearing[ID], len(kinds), *min(kinds, default=(None, None))))
    assert set(map(tuple, evidence.immediate_outcome(run, hours).collect())) == expected
    assert hours < 0 or sum(n > 0 for _, n, *_ in expected) > 10
