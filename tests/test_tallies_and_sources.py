"""Tallies of outcomes and runs, calendars, courts, the type catalog and rejected source rows.

All rows are made up for the tests, and expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from sessio.jobs import reporting
from sessio.operators import calendar, monitor, quality, reconcile
from sessio.operators.rules import signal_hash
from sessio.plans.catalog import catalog_seed, upsert_catalog
from sessio.plans.hearings import ID
from sessio.sources.schemas import RUN_LOG_SCHEMA, TABLES
from sessio.sources.storage import replace_table
from sessio.sources.tables import Sources
from tests.scenario_data import Scenario


@pytest.fixture(scope="module")
def five_hearings(tmp_path_factory) -> str:
    """Three initial hearings in person, two of them effective, one postponed by video and one effective trial."""
    s = Scenario()
    for case, kind, code in [(1, 3, 941), (2, 3, None), (3, 3, 371), (4, 22, None), (5, 8, None)]:
        s.case(case)
        s.hearing(case, kind, f"2024-01-{7 + case:02d}T10:00:00", "2023-12-01T09:00:00")
        if code:
            s.event(case, code, f"2024-01-{8 + case:02d}T09:00:00")
    return s.write(tmp_path_factory.mktemp("five") / "tables")


def runs_of(spark, rows):
    """Runs given as (id, version, status, time, processed, effective, rows before, rows after)."""
    names = ["id_execucao", "versao_regra", "status", "dt_execucao", "qtd_audiencias_processadas", "qtd_classificadas_efetiva", "qtd_audiencias_antes", "qtd_audiencias_depois"]
    full = [dict(zip(names, row, strict=False)) for row in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in RUN_LOG_SCHEMA.fields) for r in full], RUN_LOG_SCHEMA)


def at(day: int, hour: int = 3) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)


def test_summary_counts_hearings_since_an_instant(spark, five_hearings):
    assert [tuple(r) for r in reporting.run_summary(spark, five_hearings).collect()] == [(5, 3, 2)]
    later = reporting.run_summary(spark, five_hearings, dt.datetime(2024, 1, 10, 10))
    assert [tuple(r) for r in later.collect()] == [(3, 2, 1)]


def test_outcomes_by_category_and_variant(spark, five_hearings):
    rows = reporting.outcome_by_type(spark, five_hearings).collect()
    assert sorted((*r[:5], float(r["pct_efetiva"])) for r in rows) == [
        ("Inicial", "presencial", 3, 2, 1, 66.67),
        ("Inicial", "videoconferência", 1, 0, 1, 0.0),
        ("Instrução e Julgamento", "presencial", 1, 1, 0, 100.0),
    ]


def test_combinations_of_signals(spark, five_hearings):
    rows = {r["flags01"]: (r["qtd"], r["qtd_efetiva"]) for r in reporting.signal_combinations(spark, five_hearings).collect()}
    # Lack of jurisdiction is the first flag, the hearing type for trials the eighth.
    assert rows == {"100000000": (2, 2), "000000000": (2, 0), "000000010": (1, 1)}


def test_signal_hash_tells_flags_apart(spark):
    rows = spark.createDataFrame([(True, False), (False, True)], "a boolean, b boolean").select(signal_hash(["a", "b"])).collect()
    assert [r[0] for r in rows] == [hashlib.md5(flags).hexdigest() for flags in (b"tf", b"ft")]


def test_daily_rate_is_the_plain_mean_of_a_days_runs(spark):
    runs = runs_of(spark, [
        ("a", "2.0", "SUCESSO", at(1), 100, 50), ("b", "2.0", "SUCESSO", at(1, 23), 10, 10),
        ("c", "2.0", "FALHA", at(2), None, None), ("d", "1.0", "SUCESSO", at(3), 0, 0),
    ])
    found = [(r["dia"].day, r["qtd_execucoes"], r["pct_media"] and float(r["pct_media"])) for r in monitor.daily_rate(runs).collect()]
    assert found == [(3, 1, None), (1, 2, 75.0)]
    assert [r["dia"].day for r in monitor.daily_rate(runs, days=1).collect()] == [3]


def test_recent_and_latest_runs(spark):
    runs = runs_of(spark, [
        ("a", "2.0", "SUCESSO", at(1), 3, 2, 10, 13), ("b", "2.0", "SUCESSO", at(4), 8, 1, 13, 12),
        ("c", "1.0", "SUCESSO", at(2), 0, 0, 5, 5), ("d", "1.0", "FALHA", at(3)), ("e", "2.0", "FALHA", at(2)),
        ("f", "2.0", "PARCIAL", at(5)),
    ])
    recent = monitor.recent_runs(runs, 3).collect()
    assert [(r["id_execucao"], r["pct_efetiva"] and float(r["pct_efetiva"]), r["delta_registros"]) for r in recent] == [
        ("f", None, None), ("b", 12.5, -1), ("d", None, None),
    ]
    latest = {(r["tipo"], r["versao_regra"], r["id_execucao"]) for r in monitor.latest_run(runs).collect()}
    assert latest == {("ultimo_sucesso", "2.0", "b"), ("ultimo_sucesso", "1.0", "c"), ("ultima_falha", None, "d")}


def test_watermark_gap_over_forty_five_days(spark):
    start = dt.datetime(2025, 1, 1)
    ends = [start + dt.timedelta(days=45), start + dt.timedelta(days=45, seconds=1), None, start - dt.timedelta(days=60)]
    rows = [(str(i), at(1), start, end) for i, end in enumerate(ends)]
    runs = spark.createDataFrame(rows, "id_execucao string, dt_execucao timestamp, watermark_entrada_dt_audiencia timestamp_ntz, watermark_saida_dt_audiencia timestamp_ntz")
    assert {r["id_execucao"]: r["alerta"] for r in monitor.watermark_gaps(runs).collect()} == {"0": False, "1": True, "3": False}


def test_results_side_by_side(spark):
    frame = lambda rows: spark.createDataFrame(rows, f"{ID} long, status string")
    named = {"v1": frame([(1, "Efetiva"), (2, "Adiada"), (3, "Adiada")]), "v2": frame([(1, "Efetiva"), (1, "Efetiva")])}
    assert sorted(map(tuple, reconcile.stack_results(named).collect())) == [
        ("v1", 1, "Efetiva"), ("v1", 2, "Adiada"), ("v1", 3, "Adiada"), ("v2", 1, "Efetiva"), ("v2", 1, "Efetiva"),
    ]
    rates = {r["versao"]: (r["total"], r["qtd_efetiva"], float(r["pct_efetiva"])) for r in reconcile.compare_versions(named).collect()}
    assert rates == {"v1": (3, 1, 33.33), "v2": (2, 2, 100.0)}


def test_population_profile(spark):
    start = dt.datetime(2024, 1, 8, 10)
    rows = [(5, start, None, 1), (3, start + dt.timedelta(days=1), start, None), (5, start, start, None)]
    population = spark.createDataFrame(rows, "id_tipo_audiencia long, dt_inicio timestamp_ntz, dt_fim timestamp_ntz, id_sala_fisica long")
    assert tuple(quality.population_profile(population).first()) == (3, 2, [3, 5], start, start + dt.timedelta(days=1), 1, 2)
    assert tuple(quality.population_profile(population.limit(0)).first()) == (0, 0, [], None, None, 0, 0)


def test_weekdays_after_a_friday(spark):
    friday = spark.createDataFrame([(1, dt.date(2024, 1, 5))], "id long, day date")
    assert [r["dia"].day for r in calendar.weekday_spine(friday, "day", 5).orderBy("dia").collect()] == [8, 9, 10]


def test_courts_with_and_without_a_municipality(spark):
    rooms = spark.createDataFrame(
        [(1, 10, " Vara Um ", None), (2, 10, " Vara Um ", 5), (3, 11, "Vara Dois", None)],
        "id_sala_fisica long, id_orgao_julgador long, ds_orgao_julgador string, id_municipio long",
    )
    assert sorted(map(tuple, calendar.court_scopes(rooms).collect())) == [(10, "Vara Um", 5), (11, "Vara Dois", None)]


def test_seeding_the_catalog_again_keeps_notes(spark, five_hearings, tmp_path):
    seed, path = catalog_seed(Sources(spark, five_hearings)), str(tmp_path / "catalog")
    first = upsert_catalog(spark, path, seed)
    rows = {r["id_tipo_audiencia"]: (r["categoria_regra"], r["variante"], r["descricao"]) for r in first.collect()}
    assert sorted(rows) == list(range(1, 38))
    assert rows[3] == ("Inicial", "presencial", "Tipo 3") and rows[37] == ("Fora do Escopo", None, "Tipo 37")
    replace_table(first.withColumns({"categoria_regra": F.lit("?"), "notas": F.lit("checked")}), path)
    again = upsert_catalog(spark, path, seed).collect()
    assert {r["id_tipo_audiencia"]: r["categoria_regra"] for r in again} == {i: row[0] for i, row in rows.items()}
    assert {r["notas"] for r in again} == {"checked"}


def test_source_rows_that_break_rules_are_set_aside(spark):
    good, null, other = (1, "0001", 200, 100, 10, "D"), (2, "0002", 200, None, 10, "D"), (1, "0001", 200, 100, 11, "D")
    cases = spark.createDataFrame([good, good, null, other], TABLES["cases"].schema)
    rejects = quality.typed_load_rejects(cases, "cases").collect()
    assert sorted((r["id_orgao_julgador"], r["motivo"]) for r in rejects) == [(10, "null:id_classe_judicial"), (11, "conflicting_key:id_processo")]
    events = spark.createDataFrame([(1, 51, dt.datetime(2024, 1, 1), None)] * 2, TABLES["docket_events"].schema)
    assert quality.typed_load_rejects(events, "docket_events").count() == 0


def test_flag_texts_become_booleans(spark):
    lookups = spark.createDataFrame([(i, "evento", "x", flag) for i, flag in enumerate(["S", "true", "N", None])], TABLES["lookups"].schema)
    assert [r["in_ativo"] for r in quality.normalize_flags(lookups, "lookups").orderBy("id").collect()] == [True, True, False, False]
