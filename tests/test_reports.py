"""Reports over the classified hearings and the exam panel, compared with counts made row by row."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessio.jobs import reporting
from sessio.plans.exams import open_exam_panel
from sessio.plans.hearings import ID, HearingRun
from sessio.sources.tables import Sources
from tests.scenario_data import Scenario


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def published(spark, small):
    return HearingRun(Sources(spark, small)).published_v2.collect()


def test_open_exam_panel_lists_open_exams_only(spark, tmp_path):
    s = Scenario()
    s.case(1)
    s.rows["lookups"].append({"id": 1, "dominio": "especialidade", "descricao": " Contábil ", "in_ativo": "S"})
    s.exam(1, "2025-01-02T10:00:00", "2025-02-01T00:00:00")
    s.exam(1, "2025-01-03T10:00:00", "2025-02-01T00:00:00", status="F")
    rows = open_exam_panel(Sources(spark, s.write(tmp_path / "exams")), dt.date(2026, 1, 10)).collect()
    assert [tuple(r) for r in rows] == [
        ("0001", "Vara Um", "Contábil", "Perito Exemplo", "perito", "02/01/2025", "Aguardando Laudo", "01/02/2025", "09/01/2026")
    ]


def test_outcome_share_and_rule_coverage(spark, small, published):
    share = {r["classificacao"]: r["qtd"] for r in reporting.outcome_share(spark, small).collect()}
    assert share == Counter(r["status"] for r in published)
    coverage = {(r["regra"], r["status"]): r["qtd"] for r in reporting.rule_coverage(spark, small).collect()}
    assert coverage == Counter((r["regra"], r["status"]) for r in published)


def test_rules_of_a_judges_month_add_up(spark, small, published):
    rows = reporting.hearing_outcome_by_judge(spark, small).collect()
    assert sum(r["qtd_regra"] for r in rows) == len(published)
    months = Counter()
    for r in rows:
        months[r["id_pessoa_realizador"], r["mes"]] += r["qtd_regra"]
    assert all(months[r["id_pessoa_realizador"], r["mes"]] == r["qtd"] for r in rows)


def test_hearings_missed_by_the_watermark(spark, tmp_path):
    s = Scenario()
    for case in (1, 2, 3):
        s.case(case)
    s.hearing(1, 3, "2025-06-10T10:00:00", "2025-01-01T00:00:00")
    # Of the watermark's day, but it ended only after the earlier load.
    late = s.hearing(2, 3, "2025-06-10T09:00:00", "2025-01-01T00:00:00", end="2025-07-05T10:00:00")
    s.hearing(3, 3, "2025-06-11T09:00:00", "2025-01-01T00:00:00", end="2025-07-05T10:00:00")
    rows = reporting.missed_by_watermark(spark, s.write(tmp_path / "missed")).collect()
    assert [(r[ID], r["watermark"]) for r in rows] == [(late, dt.datetime(2025, 6, 10, 10))]


def test_panel_feed_has_each_hearing_once_and_the_same_watermark(spark, small, published):
    rows = reporting.hearing_panel_feed(spark, small)
    held = rows.where(F.col("status") != "Programada").collect()
    assert {r[ID] for r in held} == {r[ID] for r in published} and rows.select(ID).distinct().count() == rows.count()
    assert rows.where("status = 'Programada' and dt_audiencia < '2026-01-10'").count() == 0
