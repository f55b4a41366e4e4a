"""Loads that are checked before they are published, days without a load, alert episodes, and stored snapshots."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessio.operators.intervals import uncovered
from sessio.operators.monitor import alert_episodes, scorecard
from sessio.operators.reconcile import outcome_totals, release_gate, review_sample
from sessio.operators.snapshots import compare_snapshots, differing_groups, store_snapshot
from sessio.plans.guarded_load import guarded_load, rate_loads
from sessio.plans.hearings import ID, HearingRun, RunParams
from sessio.plans.load import LoadTarget
from sessio.sources.schemas import TABLES
from sessio.sources.storage import checkpoint_table
from sessio.sources.tables import Sources

UTC = dt.timezone.utc


def test_loads_are_compared_with_those_before(spark):
    chance = np.random.default_rng(1)
    rows = [(f"{2020 + i // 12}-{i % 12 + 1:02d}", int(chance.integers(80, 130)), int(chance.integers(0, 12) == 0), float(chance.integers(20, 32)), float(chance.integers(50, 62))) for i in range(40)]
    rows[1] = (rows[1][0], rows[0][1] * 6 // 5 if rows[0][1] % 5 == 0 else rows[0][1], 0, rows[0][3] + 5, rows[0][4] - 5)
    expected = {}
    for i, (month, n, without, default, effective) in enumerate(rows):
        past = rows[max(0, i - 7) : i]
        off = lambda k, own: own - mean(r[k] for r in past) if past else 0
        failed = {"volume": bool(past) and abs(off(1, n)) > 0.2 * mean(r[1] for r in past), "sem_limite": without > 0, "omissao": off(3, default) > 5, "efetiva": abs(off(4, effective)) > 5}
        expected[month] = [name for name, bad in failed.items() if bad]
    found = rate_loads(spark.createDataFrame(rows, "mes string, qtd long, sem_limite long, pct_omissao double, pct_efetiva double")).collect()
    assert {r["mes"]: r["falhas"] for r in found} == expected and all(r["publicada"] == (not r["falhas"]) for r in found)
    assert expected[rows[1][0]] == [] and {name for own in expected.values() for name in own} == {"volume", "sem_limite", "omissao", "efetiva"}


def test_only_loads_that_pass_are_published(spark, data_root, tmp_path):
    run = HearingRun(Sources(spark, str(data_root / "sf0.001")))
    target = LoadTarget(spark, str(tmp_path / "guarded"))
    loads = {r["mes"]: r for r in guarded_load(run, target).collect()}
    published = defaultdict(set)
    for row in run.published_v2.select(F.date_format("dt_audiencia", "yyyy-MM"), ID).collect():
        published[row[0]].add(row[1])
    assert {month: row["qtd"] for month, row in loads.items()} == {month: len(ids) for month, ids in published.items()}
    passed = {month for month, row in loads.items() if row["publicada"]}
    assert 0 < len(passed) < len(loads)
    readers = lambda: {(r["mes"], r[ID], r["id_execucao"]) for r in target.fact.read().collect()}
    before = readers()
    assert {(month, i) for month, i, _ in before} == {(month, i) for month in passed for i in published[month]}
    log = target.runs.read().collect()
    assert sorted(r["status"] for r in log) == sorted("SUCESSO" if row["publicada"] else "FALHA" for row in loads.values())
    assert all(("volume" in r["mensagem_erro"]) == ("volume" in loads[r["watermark_saida_dt_audiencia"].strftime("%Y-%m")]["falhas"]) for r in log if r["status"] == "FALHA")
    # With a short horizon many deadlines are missing; readers of months that now fail keep what they had.
    again = {r["mes"] for r in guarded_load(HearingRun(run.src, RunParams(horizon=4)), target).where("publicada").collect()}
    assert not passed <= again
    assert {r for r in readers() if r[0] not in again} == {r for r in before if r[0] not in again}


def test_days_that_no_span_covers(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    chance = np.random.default_rng(2)
    spans = [("a", day(0), day(3)), ("a", day(4), day(5)), ("a", day(8), day(20)), ("a", day(9), day(10)), ("a", day(12), day(11)), ("a", day(22), day(22)), ("a", None, day(30)), ("b", day(1), day(2))]
    spans += [("c", day(int(a)), day(int(a + n))) for a, n in zip(chance.integers(0, 400, 60), chance.integers(-3, 9, 60))]
    expected = set()
    for version in "abc":
        covered = {d for v, a, b in spans if v == version and a for d in range((a - day(0)).days, (b - day(0)).days + 1)}
        start = None
        for d in range(min(covered), max(covered) + 1):
            if d in covered:
                if start is not None:
                    expected.add((version, day(start), day(d - 1), d - start))
                start = None
            elif start is None:
                start = d
    found = uncovered(spark.createDataFrame(spans, "v string, first date, last date"), "v", "first", "last").collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert ("a", day(6), day(7), 2) in expected and not [e for e in expected if e[0] == "b"]


def runs_frame(spark, rows):
    names = TABLES["run_log"].schema.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLES["run_log"].schema)


def test_alerts_join_into_episodes(spark):
    start, hour = dt.datetime(2025, 5, 1, tzinfo=UTC), dt.timedelta(hours=1)
    times = [0 * hour, 36 * hour, 72 * hour + dt.timedelta(microseconds=1), 100 * hour, 137 * hour, 500 * hour]
    rows = [{"id_execucao": str(i), "versao_regra": "2.0", "status": "FALHA", "dt_execucao": start + t} for i, t in enumerate(times)]
    rows += [{"id_execucao": f"ok{i}", "versao_regra": "2.0", "status": "SUCESSO", "dt_execucao": start + t + hour, "qtd_audiencias_processadas": 10, "qtd_classificadas_efetiva": e} for i, (t, e) in enumerate(zip(times, (9, 9, 8, 8, 8, 9)))]
    for as_of, still_open in ((start + 173 * hour, True), (start + 174 * hour, False)):
        begun = F.timestamp_diff("MICROSECOND", F.lit(start), "inicio").alias("begun")
        found = alert_episodes(runs_frame(spark, rows), as_of).select("alerta", begun, "qtd_execucoes", "aberto").collect()
        micro = lambda n: times[n] // dt.timedelta(microseconds=1)
        assert {tuple(r)[1:] for r in found if r["alerta"] == "FALHA"} == {(0, 2, False), (micro(2), 2, False), (micro(4), 1, still_open)}
        assert [r["qtd_execucoes"] for r in found if r["alerta"] == "REGRESSAO"] == [1]


def test_limits_that_are_met_exactly(spark):
    result = lambda effective: spark.range(1000).select(F.col("id").alias(ID), F.when(F.col("id") < effective, "Efetiva").otherwise("Adiada").alias("status"))
    gate = release_gate(result(644), result(594)).first()
    assert gate["rate_gap"] == -5 and gate["rate_ok"] and gate["decisao"] == "GO"
    rows = [{"id_execucao": str(i), "versao_regra": "2.0", "status": "SUCESSO", "dt_execucao": dt.datetime(2025, 5, i + 1, tzinfo=UTC), "qtd_audiencias_processadas": 1000, "qtd_classificadas_efetiva": e, "duracao_ms": 3_000_000 * (i + 1)} for i, e in enumerate((644, 594))]
    card = {r["indicador"]: (r["valor"], r["faixa"]) for r in scorecard(runs_frame(spark, rows), spark.sql("select 1 missing, 100 total")).collect()}
    assert card["regressao"] == (5.0, "amarelo") and card["duracao_min"] == (100.0, "vermelho") and card["auditoria"] == (1.0, "amarelo")


@pytest.fixture(scope="module")
def results(spark):
    chance = np.random.default_rng(9)
    rows = [(i, str(chance.choice(["Inicial", "UNA"])), [None, "RS", "presencial"][chance.integers(3)], int(chance.integers(3)), f"2025-0{chance.integers(1, 4)}", str(chance.choice(["Efetiva", "Adiada"]))) for i in range(400)]
    return spark.createDataFrame(rows, f"{ID} long, categoria_regra string, variante string, id_orgao_julgador long, mes string, status string")


def test_levels_add_up(spark, results):
    found = outcome_totals(results).collect()
    columns = ("categoria_regra", "variante", "id_orgao_julgador", "mes")
    expected = defaultdict(lambda: [0, 0])
    for row in results.collect():
        for depth, level in enumerate(("total", "categoria", "variante", "orgao", "mes")):
            counts = expected[level, *(row[c] for c in columns[:depth]), *[None] * (4 - depth)]
            counts[0] += 1
            counts[1] += row["status"] == "Efetiva"
    assert {tuple(r)[:5]: [r["qtd"], r["qtd_efetiva"]] for r in found} == dict(expected) and len(found) == len(expected)
    assert outcome_totals(results.limit(0)).count() == 0


def test_sample_is_whole_for_small_groups_and_repeats(spark, results):
    import hashlib

    changes = results.select(ID, F.when(F.col(ID) > 5, F.col("categoria_regra")).alias("categoria"), F.concat(F.lit("Adiada->"), "status").alias("direcao"), F.lit("1").alias("regra"))
    groups = defaultdict(list)
    for row in changes.collect():
        groups[row["categoria"], row["direcao"]].append((hashlib.md5(f"7:{row[ID]}".encode()).hexdigest(), row[ID]))
    expected = {(i, *group, "1", place + 1, len(own)) for group, own in groups.items() for place, (_, i) in enumerate(sorted(own)[:20])}
    for parts in (1, 7):
        assert set(map(tuple, review_sample(changes.repartition(parts), 20, "7").collect())) == expected
    plan = review_sample(changes, 20, "7")._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan


def test_only_differing_months_are_read(spark, results, tmp_path):
    old = results.withColumns({"versao_regra": F.lit("1.0"), "seen": F.lit("monday")})
    gone, added, other = F.col(ID) % 50 == 1, F.col(ID) % 50 == 2, F.col(ID) % 50 == 3
    march = F.col("mes") == "2025-03"
    new = old.where(~(march & gone)).withColumns({"variante": F.when(march & other, F.lit(None)).otherwise(F.col("variante")), "seen": F.lit("friday")})
    paths = [str(tmp_path / name) for name in ("old", "new")]
    for rows, path in zip((old.where(~(march & added)), new), paths):
        store_snapshot(rows, path, ignore=("seen",))
    rows = [r for r in old.collect() if r["mes"] == "2025-03"]
    expected = defaultdict(lambda: [0, 0, 0])
    for row in rows:
        for k, hit in enumerate((row[ID] % 50 == 2, row[ID] % 50 == 1, row[ID] % 50 == 3 and row["variante"] is not None)):
            expected[row["id_orgao_julgador"]][k] += hit
    changes = compare_snapshots(spark, *paths, ID, old.schema, ignore=("seen",))
    assert {r["id_orgao_julgador"]: [*r][3:] for r in changes.collect()} == {court: n for court, n in expected.items() if any(n)}
    assert {r["mes"] for r in differing_groups(spark, *paths).collect()} == {"2025-03"}
    plan = changes._jdf.queryExecution().toString()
    assert "2025-03" in plan and "2025-01" not in plan and "PartitionFilters" in plan
    assert compare_snapshots(spark, paths[0], paths[0], ID, old.schema).count() == 0


def test_earlier_run_over_the_signals_of_a_later_one(spark, data_root):
    src, days = Sources(spark, str(data_root / "sf0.001")), (dt.date(2025, 12, 1), dt.date(2026, 1, 10))
    fresh, last = (HearingRun(src, RunParams(as_of=day)) for day in days)
    last.signals, last.signals_v1 = checkpoint_table(last.signals, "signals"), checkpoint_table(last.signals_v1, "signals")
    earlier = last.as_of(days[0])
    for rows, expected in ((earlier.published_v2, fresh.published_v2), (earlier.published_v1, fresh.published_v1)):
        assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect())) != []
        assert "docket_events" not in "".join(rows.inputFiles())
    with pytest.raises(ValueError, match="after its date"):
        earlier.as_of(days[1])
