"""One case per rule and boundary of the v2 and v1 classifiers, on rows built here.

Default setup: a hearing on Monday 2024-01-08 10:00 with no holidays, so its
third business day L is 2024-01-11; the run date is 2024-02-15. Evidence falls
on 2024-01-09 unless it is late (2024-01-22).
"""

from __future__ import annotations

import datetime as dt

import pytest

from sessio.plans.hearings import HearingRun, RunParams
from sessio.sources.tables import Sources

from .scenario_data import Scenario

START = "2024-01-08T10:00:00"
BOOKED = "2023-12-01T09:00:00"
IN_W = "2024-01-09T09:00:00"
LATE = "2024-01-22T09:00:00"
AS_OF = dt.date(2024, 2, 15)

# (case id, anchor type, [(next type, booking instant)], evidence, expected rule, expected status)
CASES = [
    (1, 3, [], [("event", 941, IN_W)], "0", "Efetiva"),
    (2, 5, [], [("event", 371, IN_W)], "0", "Efetiva"),
    (3, 3, [], [("event", 941, LATE)], "default", "Adiada"),
    (4, 5, [(5, "2024-01-08T12:00:00")], [("event", 941, IN_W)], "0", "Efetiva"),
    (5, 3, [(3, "2024-01-08T12:00:00")], [], "1", "Adiada"),
    (6, 3, [(16, "2024-01-08T12:00:00")], [], "1", "Adiada"),
    (7, 5, [(23, "2024-01-08T12:00:00")], [], "1", "Adiada"),
    (8, 8, [], [], "1.5", "Efetiva"),
    (9, 8, [(8, "2024-01-08T12:00:00")], [], "1", "Adiada"),
    (10, 8, [(4, "2024-01-08T12:00:00")], [], "1.5", "Efetiva"),
    (11, 3, [(5, "2024-03-01T12:00:00")], [], "2", "Efetiva"),
    (12, 3, [], [("event", 466, LATE)], "2", "Efetiva"),
    (13, 5, [(6, "2024-01-08T12:00:00"), (10, "2024-01-09T09:00:00")], [("doc", IN_W)], "3a", "Efetiva"),
    (14, 5, [(6, "2024-01-08T12:00:00"), (4, "2024-01-09T09:00:00")], [], "3b", "Efetiva"),
    (15, 5, [(6, "2024-01-08T12:00:00")], [("event", 219, IN_W)], "3b", "Efetiva"),
    (16, 5, [(6, "2024-01-08T12:00:00")], [], "3c", "Adiada"),
    (17, 5, [(6, "2024-01-08T12:00:00")], [("doc", IN_W)], "3c", "Adiada"),
    (18, 5, [(6, "2024-01-08T12:00:00"), (4, "2024-01-09T09:00:00")], [("doc", IN_W)], "3c", "Adiada"),
    (19, 5, [(10, "2024-01-08T12:00:00")], [], "3c", "Adiada"),
    (20, 5, [(4, "2024-01-08T12:00:00")], [], "3d", "Efetiva"),
    (21, 5, [(2, "2024-01-08T12:00:00")], [], "3d", "Efetiva"),
    (22, 5, [], [("event", 219, IN_W)], "default", "Adiada"),
    (23, 6, [(10, "2024-01-08T12:00:00")], [("doc", IN_W)], "4", "Efetiva"),
    (24, 6, [(10, "2024-01-08T12:00:00")], [("exam", IN_W, "2024-03-01T00:00:00", "L")], "4", "Efetiva"),
    (25, 6, [(4, "2024-01-08T12:00:00")], [("doc", IN_W)], "4a", "Efetiva"),
    (26, 6, [(4, "2024-01-08T12:00:00")], [], "4b", "Efetiva"),
    (27, 6, [], [("event", 219, IN_W)], "4b", "Efetiva"),
    (28, 6, [(10, "2024-01-08T12:00:00")], [("exam", IN_W, "2024-01-20T00:00:00", "L")], "4c", "Adiada"),
    (29, 6, [(10, "2024-01-08T12:00:00")], [("exam", IN_W, "2024-03-01T00:00:00", "F")], "4c", "Adiada"),
    (30, 6, [(4, "2024-01-30T12:00:00")], [], "4d", "Efetiva"),
    (31, 6, [], [], "default", "Adiada"),
    (32, 6, [], [("event", 50126, IN_W)], "default", "Adiada"),
    (33, 6, [], [("doc_near_miss", IN_W)], "default", "Adiada"),
    # Boundaries of W = [d 00:00:00, L 23:59:59] and B = (t, L 00:00:00].
    (40, 3, [], [("event", 941, "2024-01-08T08:00:00")], "0", "Efetiva"),
    (41, 3, [], [("event", 941, "2024-01-11T23:59:59")], "0", "Efetiva"),
    (42, 3, [], [("event", 941, "2024-01-11T23:59:59.500000")], "default", "Adiada"),
    (43, 5, [(6, "2024-01-08T12:00:00"), (10, "2024-01-11T00:00:00")], [("doc", IN_W)], "3a", "Efetiva"),
    (44, 5, [(6, "2024-01-08T12:00:00"), (10, "2024-01-11T09:00:00")], [("doc", IN_W)], "3c", "Adiada"),
    (45, 3, [(5, START)], [], "default", "Adiada"),
    (46, 3, [], [("event", 466, "2024-01-08T08:00:00")], "default", "Adiada"),
]


def _build(tmp_path) -> str:
    sc = Scenario()
    for case_id, tipo, nxt, evidence, _, _ in CASES:
        sc.case(case_id)
        sc.hearing(case_id, tipo, START, BOOKED, hid=case_id * 100)
        for i, (t, when) in enumerate(nxt):
            sc.hearing(case_id, t, "2024-02-20T10:00:00", when, status="M", hid=case_id * 100 + 1 + i)
        for ev in evidence:
            if ev[0] == "event":
                sc.event(case_id, ev[1], ev[2])
            elif ev[0] == "doc":
                sc.document(case_id, ev[1])
            elif ev[0] == "doc_near_miss":
                from .scenario_data import DOC_NEAR_MISS

                sc.document(case_id, ev[1], DOC_NEAR_MISS)
            elif ev[0] == "exam":
                sc.exam(case_id, ev[1], ev[2], ev[3])
    # Ties: two bookings at one instant; the lower hearing id is the successor.
    sc.case(50)
    sc.hearing(50, 3, START, BOOKED, hid=5000)
    sc.hearing(50, 6, "2024-02-20T10:00:00", "2024-01-09T09:00:00", status="M", hid=5002)
    sc.hearing(50, 3, "2024-02-21T10:00:00", "2024-01-09T09:00:00", status="M", hid=5001)
    # A hearing booked after its own start succeeds itself.
    sc.case(51)
    sc.hearing(51, 5, START, "2024-01-08T11:00:00", hid=5100)
    return sc.write(tmp_path / "scenarios")


@pytest.fixture(scope="module")
def scenario_run(spark, tmp_path_factory):
    folder = _build(tmp_path_factory.mktemp("rules"))
    return HearingRun(Sources(spark, folder), RunParams(as_of=AS_OF))


@pytest.fixture(scope="module")
def published(scenario_run):
    return {r["id_processo_audiencia"]: r for r in scenario_run.published_v2.collect()}


@pytest.mark.parametrize("case", CASES, ids=[f"case{c[0]}" for c in CASES])
def test_rule_and_status(published, case):
    case_id, _, _, _, rule, status = case
    row = published[case_id * 100]
    assert (row["regra"], row["status"]) == (rule, status)
    assert row["limite_3du"] == dt.date(2024, 1, 11)


def test_every_rule_reached(published):
    rules = {r["regra"] for r in published.values()}
    assert {"0", "1", "1.5", "2", "3a", "3b", "3c", "3d", "4", "4a", "4b", "4c", "4d", "default"} <= rules


def test_tie_goes_to_lower_id(scenario_run):
    nb = {r["id_processo_audiencia"]: r for r in scenario_run.next_booking.collect()}
    assert nb[5000]["id_proxima"] == 5001
    assert nb[5000]["id_tipo_audiencia_proxima"] == 3
    assert nb[5100]["id_proxima"] == 5100


def test_booking_at_start_is_not_a_successor(scenario_run):
    nb = {r["id_processo_audiencia"] for r in scenario_run.next_booking.collect()}
    assert 4500 not in nb


def test_modality_and_label(published):
    row = published[100]
    assert row["tipo_audiencia"] == "Tipo 3" and row["modalidade"] == "Presencial"


def test_one_row_per_anchor_and_flags_never_null(scenario_run):
    flags = scenario_run.fact_flags.collect()
    ids = [r["id_processo_audiencia"] for r in flags]
    assert len(ids) == len(set(ids))
    assert all(v is not None for r in flags for v in r)


def test_held_back_then_classified(spark, tmp_path):
    from .scenario_data import COURT

    sc = Scenario()
    sc.case(1)
    sc.hearing(1, 3, "2024-01-08T10:00:00", BOOKED, end="2024-01-08T11:00:00", hid=1)
    # A court closure on 9 and 10 January moves L from the 11th to the 15th.
    sc.holiday(9, 1, 2024, dia_f=10, org=COURT)
    folder = sc.write(tmp_path / "held")
    too_early = HearingRun(Sources(spark, folder), RunParams(as_of=dt.date(2024, 1, 11)))
    assert too_early.published_v2.count() == 0 and too_early.held_back.count() == 0
    open_window = HearingRun(Sources(spark, folder), RunParams(as_of=dt.date(2024, 1, 12)))
    assert open_window.published_v2.count() == 0
    assert [(r["limite_3du"], r["motivo"]) for r in open_window.held_back.collect()] == [
        (dt.date(2024, 1, 15), "janela_aberta")
    ]
    closed = HearingRun(Sources(spark, folder), RunParams(as_of=dt.date(2024, 1, 16)))
    assert closed.published_v2.count() == 1 and closed.held_back.count() == 0


def test_v1_window_bounds(spark, tmp_path):
    sc = Scenario()
    for case_id, when in ((1, "2024-01-13T00:00:00"), (2, "2024-01-13T00:00:01")):
        sc.case(case_id)
        sc.hearing(case_id, 3, START, BOOKED, hid=case_id)
        sc.event(case_id, 941, when)
    sc.case(3)
    sc.hearing(3, 3, START, BOOKED, hid=3)
    sc.event(3, 51, IN_W, "Conclusos para sentença")
    sc.case(4)
    sc.hearing(4, 3, START, BOOKED, hid=4)
    sc.hearing(4, 4, "2024-03-01T10:00:00", "2024-01-12T10:00:00", status="M", hid=40)
    folder = sc.write(tmp_path / "v1")
    run = HearingRun(Sources(spark, folder), RunParams(as_of=AS_OF))
    got = {r["id_processo_audiencia"]: r["status"] for r in run.published_v1.collect()}
    assert got == {1: "Efetiva", 2: "Adiada", 3: "Efetiva", 4: "Efetiva"}
