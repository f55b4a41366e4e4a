"""Run-log monitoring and version reconciliation on run rows built here (ids are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sessio.operators import monitor as mon
from sessio.operators import quality as q
from sessio.operators import reconcile as rc
from sessio.operators.audit_chain import link_runs, verify_chain
from sessio.sources.schemas import RUN_LOG_SCHEMA
from sessio.sources.storage import RunLog

UTC = dt.timezone.utc


def _runs(spark, rows):
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in RUN_LOG_SCHEMA.fields))
    return spark.createDataFrame(full, RUN_LOG_SCHEMA)


def _run(i, version, status, day, proc=100, eff=90, ms=1_000, hour=3):
    return {
        "id_execucao": f"r{i:03d}", "versao_regra": version, "status": status, "origem_execucao": "CRON",
        "dt_execucao": dt.datetime(2025, 1, day, hour, tzinfo=UTC), "qtd_audiencias_processadas": proc,
        "qtd_classificadas_efetiva": eff, "qtd_classificadas_adiada": None if proc is None else proc - (eff or 0),
        "duracao_ms": ms,
    }


def test_drift_levels_from_a_ninety_percent_rate(spark):
    expected = {88: "OK", 87: "AVISO: Regressão > 2%", 85: "AVISO: Regressão > 2%", 84: "ALERTA: Regressão > 5%"}
    for new_rate, level in expected.items():
        runs = _runs(spark, [_run(1, "2.0", "SUCESSO", 1, eff=90), _run(2, "2.0", "SUCESSO", 2, eff=new_rate)])
        row = mon.rate_drift(runs).collect()[0]
        assert row["status_alerta"] == level
        assert float(row["delta_pct"]) == new_rate - 90
        m = mon.integrity_metrics(runs).collect()[0]
        assert m["alerta"] == level


def test_single_run_gives_no_drift_row_and_empty_run_is_ok(spark):
    runs = _runs(spark, [_run(1, "2.0", "SUCESSO", 1)])
    assert mon.rate_drift(runs).count() == 0
    runs = _runs(spark, [_run(1, "2.0", "SUCESSO", 1), _run(2, "2.0", "SUCESSO", 2, proc=0, eff=0)])
    assert mon.rate_drift(runs).collect()[0]["status_alerta"] == "OK"


def test_alerts(spark):
    runs = _runs(spark, [
        _run(1, "2.0", "FALHA", 1, proc=None, eff=None),
        _run(2, "2.0", "FALHA", 2, proc=None, eff=None),
        _run(3, "2.0", "FALHA", 3, proc=None, eff=None, ms=4_000_000),
        _run(4, "1.0", "SUCESSO", 4),
    ])
    got = sorted((r["alerta"], r["id_execucao"]) for r in mon.run_alerts(runs, dt.datetime(2025, 1, 10, tzinfo=UTC)).collect())
    assert got == [
        ("DURACAO", "r003"), ("FALHA", "r001"), ("FALHA", "r002"), ("FALHA", "r003"),
        ("SEM_EXECUCAO", None), ("TERCEIRA_FALHA", "r003"),
    ]
    recent = mon.run_alerts(runs, dt.datetime(2025, 1, 4, 12, tzinfo=UTC))
    assert recent.where(F.col("alerta") == "SEM_EXECUCAO").count() == 0


def test_recovery_volume_and_bands(spark):
    runs = _runs(spark, [
        _run(1, "2.0", "SUCESSO", 1, proc=100), _run(2, "2.0", "FALHA", 2, proc=None, eff=None),
        _run(3, "2.0", "SUCESSO", 2, proc=100, hour=5), _run(4, "2.0", "SUCESSO", 3, proc=130, eff=128),
    ])
    rec = mon.recovery_time(runs).collect()[0]
    assert rec["id_recuperacao"] == "r003" and rec["minutos"] == 120.0
    vol = {r["id_execucao"]: r for r in mon.volume_anomaly(runs, 7, 20.0).collect()}
    assert vol["r001"]["media"] is None and vol["r001"]["alerta"] is False
    assert vol["r004"]["media"] == 100.0 and vol["r004"]["alerta"] is True
    bands = {r["id_execucao"]: r["faixa_taxa"] for r in mon.kpi_bands(runs).collect()}
    assert bands["r001"] == "verde" and bands["r004"] == "vermelho"


def test_retention_keeps_failures_and_unknown_status(spark):
    runs = _runs(spark, [
        _run(1, "2.0", "SUCESSO", 1), _run(2, "2.0", "FALHA", 1), _run(3, "2.0", None, 1),
        {**_run(4, "2.0", "SUCESSO", 1), "dt_execucao": dt.datetime(2025, 12, 1, tzinfo=UTC)},
    ])
    kept = {r["id_execucao"] for r in mon.retention_keep(runs, dt.date(2026, 1, 10), 6).collect()}
    assert kept == {"r002", "r003", "r004"}


def _breaks(logged):
    return {r["id_execucao"] for r in verify_chain(logged).where("quebra").collect()}


def test_audit_chain_finds_altered_removed_and_inserted_records(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    log.append(_runs(spark, [_run(i, "2.0", "SUCESSO", i) for i in range(1, 4)]))
    log.append(_runs(spark, [_run(4, "2.0", "SUCESSO", 4), _run(6, "1.0", "SUCESSO", 2), _run(7, None, "FALHA", 2)]))
    log.append(_runs(spark, [_run(5, "2.0", "SUCESSO", 5)]))
    stored = log.read_linked()
    assert stored.count() == 7 and _breaks(stored) == set()
    other = {"int": F.lit(77), "bigint": F.lit(77), "string": F.lit("x"), "timestamp": F.lit("2020-02-02").cast("timestamp"),
             "timestamp_ntz": F.lit("2020-02-02").cast("timestamp_ntz")}
    for field in RUN_LOG_SCHEMA:
        if field.name in ("id_execucao", "versao_regra"):
            continue
        value = F.when(F.col("id_execucao") == "r003", other[field.dataType.simpleString()]).otherwise(F.col(field.name))
        assert _breaks(stored.withColumn(field.name, value)) == {"r003", "r004"}, field.name
    assert _breaks(stored.where("id_execucao != 'r002'")) == {"r003"}
    copy = stored.where("id_execucao = 'r002'").withColumn("id_execucao", F.lit("forged"))
    assert {"forged", "r002", "r003"} <= _breaks(stored.unionByName(copy))
    # A record altered and hashed again by itself still breaks the link of the next one.
    forged = link_runs(_runs(spark, [{**_run(1, "2.0", "SUCESSO", 1), "duracao_ms": 5}]))
    assert _breaks(stored.where("id_execucao != 'r001'").unionByName(forged)) == {"r002"}


def test_audit_chain_holds_in_any_session_zone(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    log.append(_runs(spark, [_run(i, "2.0", "SUCESSO", i) for i in range(1, 4)]))
    spark.conf.set("spark.sql.session.timeZone", "America/Porto_Velho")
    try:
        assert _breaks(log.read_linked()) == set()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_constraints_count_every_rule(spark):
    runs = _runs(spark, [
        _run(1, "2.0", "SUCESSO", 1),
        {**_run(2, "2.0", "OK", 2), "origem_execucao": "cron"},
        {**_run(3, None, "SUCESSO", 3), "qtd_classificadas_adiada": 99},
        _run(3, "2.0", "SUCESSO", 4),
        _run(5, "2.0", "FALHA", 5, proc=None, eff=None),
    ])
    got = {r["restricao"]: r["qtd_violacoes"] for r in q.check_constraints(q.run_log_violations(runs)).collect()}
    assert got == {"nn_versao_regra": 1, "nn_dt_execucao": 0, "enum_origem": 1, "enum_status": 1,
                   "pk_id_execucao": 2, "check_volume": 1}


def _result(spark, rows):
    return spark.createDataFrame(rows, "id_processo_audiencia long, status string")


def test_audit_thresholds_995_passes_994_is_critical(spark):
    a = _result(spark, [(i, "Efetiva") for i in range(1000)])
    assert rc.integrity_audit(a, _result(spark, [(i, "Efetiva") for i in range(995)])).first()["resultado"] == "OK"
    assert rc.integrity_audit(a, _result(spark, [(i, "Efetiva") for i in range(994)])).first()["resultado"] == "CRITICO"


def test_diff_transitions_and_gate(spark):
    a = _result(spark, [(1, "Efetiva"), (2, "Adiada"), (3, "Adiada"), (4, "Efetiva")])
    b = _result(spark, [(1, "Efetiva"), (2, "Efetiva"), (3, "Adiada"), (5, "Adiada")])
    diff = {r["tipo_delta"]: (r["qtd"], float(r["pct"])) for r in rc.diff_versions(a, b).collect()}
    assert diff == {"Igual": (2, 40.0), "Mudou": (1, 20.0), "Removido em v2": (1, 20.0), "Novo em v2": (1, 20.0)}
    trans = {(r["status_v1"], r["status_v2"]): r["qtd"] for r in rc.transition_matrix(a, b).collect()}
    assert trans == {("Adiada", "Efetiva"): 1, ("Efetiva", None): 1, (None, "Adiada"): 1}
    gate = rc.release_gate(a, b).first()
    assert gate["volume_pct"] == 100.0 and gate["unchanged_pct"] == 40.0 and gate["decisao"] == "NO-GO"
