"""Label revisions, rule choices, calendar gaps, long waits, scorecards and pruning, against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sessio.jobs import classification, reporting
from sessio.operators import monitor
from sessio.operators.calendar import calendar_gaps
from sessio.plans import revisions
from sessio.plans.hearings import ID, HearingRun, RunParams, follow_up_documents
from sessio.plans.pending import stale_pending
from sessio.sources.schemas import RUN_LOG_SCHEMA, TABLES
from sessio.sources.storage import FACT_STORED_SCHEMA, FactTable
from sessio.sources.tables import Sources


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


class KnownBefore(Sources):
    """The tables as a day knew them: without later bookings and docket events."""

    def __init__(self, spark, folder, day):
        super().__init__(spark, folder)
        self.day = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")

    def table(self, name):
        rows = super().table(name)
        if name == "hearings":
            return rows.withColumn("dt_marcacao", F.when(F.col("dt_marcacao") < self.day, F.col("dt_marcacao")))
        return rows.where(F.col("dt_atualizacao") < self.day) if name == "docket_events" else rows


def test_first_labels_equal_a_run_on_the_day_after_the_window(spark, small):
    found = {r[ID]: r for r in revisions.label_revisions(HearingRun(Sources(spark, small))).collect()}
    revised = Counter(r["limite_3du"] for r in found.values() if r["revisado"]).most_common(2)
    assert revised
    compared = 0
    for limit, _ in revised:
        day = limit + dt.timedelta(days=1)
        then = HearingRun(KnownBefore(spark, small, day), RunParams(as_of=day)).published_v2.where(F.col("limite_3du") == F.lit(limit))
        for row in then.collect():
            compared += 1
            assert (row["status"], row["regra"]) == (found[row[ID]]["status_inicial"], found[row[ID]]["regra_inicial"])
    assert compared


def test_rule_choices_equal_full_runs(spark, small):
    impact = {(r["variante"], r["categoria"]): r for r in revisions.rule_variant_impact(HearingRun(Sources(spark, small))).collect()}
    run = HearingRun(Sources(spark, small))
    base = run.decided.where(run.closed).select(ID, "categoria", F.col("status").alias("base"))
    others = {
        "una_veredito": classification.una_verdict_variant(spark, small),
        "una_veredito_sem_473": HearingRun(Sources(spark, small), RunParams(una_verdict_rule=True, count_473=False)).published_v2,
        "pericia_marcada": classification.booked_exam_variant(spark, small),
    }
    for name, other in others.items():
        rows = base.join(other.select(ID, "status"), ID).collect()
        for category, n in Counter(r["categoria"] for r in rows).items():
            own = impact[name, category]
            flips = Counter((r["base"], r["status"]) for r in rows if r["categoria"] == category)
            assert (own["qtd"], own["qtd_para_efetiva"], own["qtd_para_adiada"]) == (n, flips["Adiada", "Efetiva"], flips["Efetiva", "Adiada"])


def test_change_evidence_counts_documents_in_the_window(spark, small):
    run = HearingRun(Sources(spark, small))
    found = revisions.change_evidence(run).collect()
    changed = {r["tipo_delta"]: r["qtd"] for r in reporting.diff_versions(spark, small).collect()}
    assert len(found) == changed["Mudou"]
    anchors = {r[ID]: r for r in run.anchors.collect()}
    documents = follow_up_documents(run.src).collect()
    for row in found:
        a = anchors[row[ID]]
        inside = [d for d in documents if d["id_processo_trf"] == a["id_processo_trf"] and a["w_lo"] <= d["dt_criacao_expediente"] <= a["w_hi"]]
        assert row["qtd_diligencias"] == len(inside)


def test_calendar_gaps_join_closures_that_follow_each_other(spark):
    rooms = spark.createDataFrame([(1, 10, 50), (2, 10, 50), (3, 11, None)], "id_sala_fisica long, id_orgao_julgador long, id_municipio long")
    closed = dict(dt_ano=2024, dt_ano_final=2024, id_orgao_julgador=10, in_ativo="S", in_suspende_prazo="S", dt_dia=1, dt_mes=3, dt_dia_final=31, dt_mes_final=3)
    rows = [closed, closed | dict(dt_mes=4, dt_mes_final=4, dt_dia_final=30)]
    schema = TABLES["calendar_rules"].schema
    rules = spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)
    # With a horizon of 30 days, the last start day before the closure that still finds three business days
    # is 26 February 2024 (27, 28 and 29 February); from 28 April on, 1 to 3 May come soon enough.
    found = calendar_gaps(rooms, rules, dt.date(2024, 1, 1), dt.date(2024, 6, 30), horizon=30).collect()
    assert [tuple(r) for r in found] == [(10, 50, dt.date(2024, 2, 27), dt.date(2024, 4, 2), 36, 0)]


def test_waiting_hearings_equal_a_count_over_all_run_days(spark, small):
    src = Sources(spark, small)
    runs = {r["dt_execucao"].astimezone(dt.timezone.utc).date() for r in src.run_log.where("versao_regra = '2.0' and status = 'SUCESSO'").toLocalIterator()}
    run = HearingRun(src, RunParams(as_of=max(runs), calendar="calendar_rules"))
    want = set()
    for row in run.population.join(run.deadlines.select(ID, "limite_3du"), ID).collect():
        ready = row["dt_fim"].date() + dt.timedelta(days=4)
        days = sorted(r for r in runs if r >= ready and (row["limite_3du"] is None or r <= row["limite_3du"]))
        if days and (days[-1] - days[0]).days > 60:
            want.add((row[ID], row["id_orgao_julgador"], row["dt_inicio"].date(), days[0], days[-1], len(days)))
    assert {tuple(r) for r in stale_pending(src).collect()} == want


def runs_of(spark, *rows):
    base = dict(versao_regra="2.0", status="SUCESSO", origem_execucao="CRON")
    return spark.createDataFrame([tuple((base | r).get(n) for n in RUN_LOG_SCHEMA.names) for r in rows], RUN_LOG_SCHEMA)


def day(n, **more):
    return dict(id_execucao=f"run-{n}", dt_execucao=dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc), **more)


def test_metric_history(spark):
    counts = lambda e, p: dict(qtd_classificadas_efetiva=e, qtd_audiencias_processadas=p)
    jump = dict(watermark_entrada_dt_audiencia=dt.datetime(2025, 1, 1), watermark_saida_dt_audiencia=dt.datetime(2025, 2, 15, 0, 0, 1))
    runs = runs_of(spark, day(1, **counts(99, 100), duracao_ms=3_600_000), day(2, **counts(85, 100), duracao_ms=3_600_001, **jump), day(3, **counts(1, 0)), day(4, status="FALHA"))
    found = {(r["id_execucao"], r["tipo_metrica"]): (r["valor"], r["alerta"], r["limiar_alerta"], r["recomendacao"] is not None) for r in monitor.metric_history(runs).collect()}
    assert len(found) == 12
    assert found["run-1", "pct_efetiva"] == (Decimal("99.00"), True, 98, True) and found["run-2", "pct_efetiva"] == (Decimal("85.00"), False, 80, False)
    assert found["run-1", "regressao"] == (None, False, -5, False) and found["run-2", "regressao"] == (Decimal("-14.00"), True, -5, True)
    assert found["run-1", "duracao_min"] == (Decimal("60.00"), False, 60, False) and found["run-2", "duracao_min"] == (Decimal("60.00"), True, 60, True)
    assert found["run-2", "salto_watermark"] == (Decimal("45.00"), True, 45, True) and found["run-3", "pct_efetiva"][0] is None


def test_scorecard_always_has_five_rows(spark):
    audit = spark.createDataFrame([(1, 150)], "missing long, total long")
    runs = runs_of(spark, day(1, qtd_classificadas_efetiva=90, qtd_audiencias_processadas=100), day(2, qtd_classificadas_efetiva=82, qtd_audiencias_processadas=100, duracao_ms=60_000))
    found = {r["indicador"]: (round(r["valor"], 3), r["faixa"]) for r in monitor.scorecard(runs, audit).collect()}
    assert found == {
        "pct_efetiva": (82.0, "amarelo"), "regressao": (8.0, "vermelho"), "duracao_min": (1.0, "verde"),
        "auditoria": (0.667, "amarelo"), "perda_dados": (0.0, "verde"),
    }
    empty = {r["indicador"]: (r["valor"], r["faixa"]) for r in monitor.scorecard(runs.where("false"), audit.where("false").groupBy().sum().toDF("missing", "total")).collect()}
    assert len(empty) == 5 and empty["pct_efetiva"] == (None, None) and empty["perda_dados"] == (0.0, "verde")


def test_pruning_keeps_a_row_of_every_hearing(spark, tmp_path):
    table = FactTable(spark, str(tmp_path / "fact"))
    now = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    row = lambda hearing, version: tuple({ID: hearing, "versao_regra": version, "dt_audiencia": dt.datetime(2025, hearing, 1)}.get(n) for n in names)
    schema = FACT_STORED_SCHEMA
    names = [n for n in schema.names if n != "mes"]
    make = lambda *rows: spark.createDataFrame([row(*r) for r in rows], "struct<" + ",".join(f"{n}:{schema[n].dataType.simpleString()}" for n in names) + ">")
    table.upsert(make((1, "1.0"), (2, "1.0"), (3, "1.0"), (1, "2.0"), (2, "2.0")), "first", now)
    table.upsert(make((2, "1.0")), "again", now)
    files = table.read().inputFiles()
    for _ in range(2):
        table.prune("2.0")
        assert sorted((r[ID], r["versao_regra"]) for r in table.read().collect()) == [(1, "2.0"), (2, "1.0"), (2, "2.0"), (3, "1.0")]
    assert spark.read.parquet(*files).count() == 5  # a query that reads the old files is not disturbed
