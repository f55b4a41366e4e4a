"""Calendar changes, waiting exams, delays to a verdict and replayed loads against plain versions on sample tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from sessio.plans import revisions
from sessio.plans.exams import hearings_awaiting_exam
from sessio.plans.hearings import CASE, ID, HearingRun, RunParams, verdict_events
from sessio.plans.pending import daily_load_replay
from sessio.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, data_root):
    return Sources(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def run(src):
    return HearingRun(src)


@pytest.fixture(scope="module")
def published(run):
    return run.published_v2.collect()


def test_moved_deadlines_and_their_labels(src, run, published):
    revised = HearingRun(src, RunParams(calendar="calendar_rules"))
    limits = [{r[ID]: (r["limite_3du"], r["id_orgao_julgador"]) for r in one.deadlines.collect()} for one in (run, revised)]
    labels = [{r[ID]: (r["status"], r["regra"]) for r in rows} for rows in (published, revised.published_v2.collect())]
    expected = set()
    for hearing, (limit, court) in limits[0].items():
        if limits[1][hearing][0] != limit:
            (old, rule), (new, new_rule) = (one.get(hearing, (None, None)) for one in labels)
            effect = "igual" if old == new else "retida" if new is None else "liberada" if old is None else "muda"
            expected.add((hearing, court, limit, limits[1][hearing][0], old, rule, new, new_rule, effect))
    found = revisions.calendar_change_impact(src, RunParams()).select(ID, "id_orgao_julgador", "limite_atual", "limite_novo", "status_atual", "regra_atual", "status_novo", "regra_nova", "efeito")
    assert set(map(tuple, found.collect())) == expected and expected


def test_hearings_that_wait_for_an_exam(src, run):
    origin = {r[0]: r["ds_origem_expediente"] for r in src.issued_documents.select("id_processo_expediente", "ds_origem_expediente").collect()}
    deadline = {r["id_processo_parte_expediente"]: r["dt_prazo_legal_parte"] for r in src.party_deadlines.collect() if origin.get(r["id_processo_expediente"]) == "PERICIA"}
    exams = defaultdict(set)
    for row in src.expert_exams.collect():
        if row["cd_status_pericia"] in ("L", "S", "A", "M"):
            exams[row[CASE]].add(row)
    expected = set()
    for row in run.scheduled.collect():
        own = exams.get(row["id_processo"])
        if own:
            limits = [deadline.get(e["id_proc_parte_exp_ultimo"]) for e in own]
            known = sorted(x for x in limits if x)
            first, last = (known[0], known[-1]) if known else (None, None)
            state = "vencido" if first and first < dt.datetime(2026, 1, 9) else "apos_audiencia" if last and last > row["dt_audiencia"] else "sem_prazo" if None in limits else "no_prazo"
            expected.add((row[ID], row["dt_audiencia"], row["id_orgao_julgador"], len(own), first, last, state))
    assert set(map(tuple, hearings_awaiting_exam(run).collect())) == expected


def test_days_to_a_verdict(src, run, published):
    verdicts = defaultdict(list)
    for row in verdict_events(src.docket_events).where("kind <> 'conclusos'").collect():
        verdicts[row["id_processo"]].append(row["dt_atualizacao"])
    classes = {r["id_processo"]: r["id_classe_judicial"] for r in src.cases.collect()}
    hearings, groups = defaultdict(list), defaultdict(list)
    for row in published:
        hearings[row["id_processo"]].append((row["dt_audiencia"], row["status"]))
    for case, own in hearings.items():
        start = min(own)[0]
        verdict = min((t for t in verdicts[case] if t >= start), default=None)
        late = sum(status == "Adiada" and (verdict is None or t < verdict) for t, status in own)
        groups[classes[case], late].append(verdict and (verdict.date() - start.date()).days)
    expected = set()
    for key, days in groups.items():
        known = [d for d in days if d is not None]
        expected.add((*key, len(days), len(known), float(median(known)) if known else None))
    assert set(map(tuple, revisions.postponement_cost(run).collect())) == expected and len(expected) > 3


def test_replayed_loads_publish_or_lose_each_hearing(src):
    days = sorted({r["dt_execucao"].date() for r in src.run_log.where("versao_regra = '2.0' and status = 'SUCESSO'").withColumn("dt_execucao", F.to_utc_timestamp("dt_execucao", F.current_timezone())).collect()})
    run = HearingRun(src, RunParams(as_of=days[-1]))
    ready = defaultdict(list)
    for row in run.anchors.where(run.closed).collect():
        first = next(d for d in days if d >= row["dt_fim"].date() + dt.timedelta(days=4) and d > row["limite_3du"])
        ready[first].append(row)
    watermark, expected = dt.date(2000, 1, 1), set()
    for day in days:
        loaded = [row for row in ready[day] if row["dt_inicio"].date() > watermark]
        for row in ready[day]:
            expected.add((row[ID], row["dt_inicio"], row["id_orgao_julgador"], row["limite_3du"], day, day if row in loaded else None, row not in loaded))
        watermark = max([watermark, *(row["dt_inicio"].date() for row in loaded)])
    assert set(map(tuple, daily_load_replay(src).collect())) == expected and {e[-1] for e in expected} == {True, False}
