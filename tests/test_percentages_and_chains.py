"""Exact percentages, source loads with odd flags, and chains that end outside the population."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sessio.functions.expressions import pct_half_up
from sessio.operators.monitor import rate_drift
from sessio.operators.quality import normalize_flags
from sessio.plans.chains import resolve_chains


def test_percentages_are_rounded_once(spark):
    rows = spark.createDataFrame([(2917, 23629), (-2917, 23629), (1, 3), (1, 800), (5, 0), (None, 4)], "n long, d long")
    found = [r[0] for r in rows.select(pct_half_up(F.col("n"), F.col("d"))).collect()]
    assert found == [Decimal("12.34"), Decimal("-12.34"), Decimal("33.33"), Decimal("0.13"), None, None]


def test_rate_drift_returns_full_doubles(spark):
    runs = spark.createDataFrame(
        [("a", "2.0", "2025-01-01", "SUCESSO", 2, 3), ("b", "2.0", "2025-01-02", "SUCESSO", 1, 3)],
        "id_execucao string, versao_regra string, dt string, status string, qtd_classificadas_efetiva int, qtd_audiencias_processadas int",
    ).withColumn("dt_execucao", F.col("dt").cast("timestamp"))
    row = rate_drift(runs).first()
    assert abs(row["pct_efetiva_atual"] - 100 / 3) < 1e-12 and row["delta_pct"] == Decimal("-33.33") and row["status_alerta"].startswith("ALERTA")


def test_flags_become_booleans(spark):
    rules = spark.createDataFrame([("S", "true", "true"), (None, "N", "S")], "in_ativo string, in_suspende_prazo string, in_suspende_audiencia string")
    assert [tuple(r) for r in normalize_flags(rules, "holiday_rules").collect()] == [(True, True, False), (False, False, True)]


def test_chain_ends_at_a_hearing_outside_the_population(spark):
    nodes = spark.createDataFrame([(1,), (2,), (5,)], "id_processo_audiencia long")
    links = spark.createDataFrame([(1, 2), (2, 9)], "id_processo_audiencia long, nxt long")
    assert sorted(map(tuple, resolve_chains(nodes, links).collect())) == [(1, 9, 2), (2, 9, 1), (5, 5, 0)]
