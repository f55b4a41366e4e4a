"""Business-day calendar cases: holiday shapes, scopes, the horizon and New Year ranges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessio.operators import calendar as cal
from sessio.plans.hearings import HearingRun, RunParams
from sessio.sources.tables import Sources

from .scenario_data import COURT, MUNI, Scenario

D = dt.date


def _deadline(spark, tmp_path, start: str, holidays: list[dict], wrap: bool = False, as_of=D(2027, 6, 1)):
    sc = Scenario()
    sc.case(1)
    sc.hearing(1, 3, start, "2020-01-01T09:00:00", hid=1)
    for h in holidays:
        sc.holiday(**h)
    folder = sc.write(tmp_path / "cal")
    run = HearingRun(Sources(spark, folder), RunParams(as_of=as_of, wrap_new_year=wrap))
    return run.deadlines.collect()[0]["limite_3du"]


CASES = [
    # Year-end recess dated in both years: 23 Dec is inside the window.
    ("2026-12-18T10:00:00", [dict(dia=20, mes=12, ano=2026, dia_f=31, mes_f=12, ano_f=2026),
                             dict(dia=1, mes=1, ano=2027)], D(2027, 1, 6)),
    ("2024-12-27T10:00:00", [dict(dia=20, mes=12, ano=2024, dia_f=31, mes_f=12),
                             dict(dia=1, mes=1, ano=2025)], D(2025, 1, 6)),
    ("2025-01-28T10:00:00", [], D(2025, 1, 31)),
    # A holiday of another state does not apply; one of the court's own municipality does.
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, ano=2025, estado=35)], D(2025, 1, 31)),
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, ano=2025, muni=MUNI)], D(2025, 2, 3)),
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, ano=2025, muni=MUNI + 1)], D(2025, 1, 31)),
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, ano=2025, estado=26)], D(2025, 2, 3)),
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, org=COURT)], D(2025, 2, 3)),
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, org=COURT, muni=MUNI + 1)], D(2025, 1, 31)),
    # Inactive, non-suspending and hearing-only rules.
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, ativo="N")], D(2025, 1, 31)),
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, prazo="N", audiencia="S")], D(2025, 2, 3)),
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, prazo="false", audiencia="true")], D(2025, 1, 31)),
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, ativo="true", prazo="true")], D(2025, 2, 3)),
    # A dated recess across New Year, and the same range with no year, which never matches.
    ("2024-12-19T10:00:00", [dict(dia=20, mes=12, ano=2024, dia_f=20, mes_f=1, ano_f=2025)], D(2025, 1, 23)),
    ("2024-12-19T10:00:00", [dict(dia=20, mes=12, dia_f=20, mes_f=1)], D(2024, 12, 24)),
    # Invalid dates cover nothing; a reversed range covers nothing.
    ("2025-04-29T10:00:00", [dict(dia=31, mes=4, ano=2025), dict(dia=30, mes=4, ano=2025, dia_f=31, mes_f=4)],
     D(2025, 5, 2)),
    ("2025-01-28T10:00:00", [dict(dia=30, mes=1, ano=2025, dia_f=29, mes_f=1)], D(2025, 1, 31)),
    # A yearly 29 February applies in leap years only.
    ("2024-02-27T10:00:00", [dict(dia=29, mes=2)], D(2024, 3, 4)),
    ("2025-02-26T10:00:00", [dict(dia=29, mes=2, dia_f=3, mes_f=3)], D(2025, 3, 3)),
    # Past the horizon: sixty days of holidays leave no third business day.
    ("2025-01-28T10:00:00", [dict(dia=29, mes=1, ano=2025, dia_f=31, mes_f=3)], None),
]


@pytest.mark.parametrize("start,holidays,expected", CASES)
def test_third_business_day(spark, tmp_path, start, holidays, expected):
    assert _deadline(spark, tmp_path, start, holidays) == expected


def test_wrap_honours_yearly_new_year_range(spark, tmp_path):
    recess = [dict(dia=20, mes=12, dia_f=20, mes_f=1)]
    assert _deadline(spark, tmp_path, "2024-12-19T10:00:00", recess, wrap=False) == D(2024, 12, 24)
    assert _deadline(spark, tmp_path, "2024-12-19T10:00:00", recess, wrap=True) == D(2025, 1, 23)


def test_expand_holidays_against_brute_force(spark, tmp_path):
    """Every (day, scope) from the joins equals a day-by-day check of every rule."""
    sc = Scenario()
    shapes = [
        dict(dia=1, mes=1), dict(dia=20, mes=12, dia_f=20, mes_f=1), dict(dia=29, mes=2),
        dict(dia=31, mes=4), dict(dia=10, mes=3, ano=2025, dia_f=5, mes_f=3), dict(dia=2, mes=11, ano=2024, dia_f=4),
        dict(dia=28, mes=12, ano=2025, dia_f=3, mes_f=1, ano_f=2026), dict(dia=7, mes=9, muni=MUNI),
        dict(dia=8, mes=9, org=COURT, ativo="N"), dict(dia=9, mes=9, estado=26, prazo=None, audiencia="S"),
    ]
    for h in shapes:
        sc.holiday(**h)
    sc.holiday(**shapes[0])
    folder = sc.write(tmp_path / "exp")
    rules = Sources(spark, folder).holiday_rules
    got = {tuple(r) for r in cal.expand_holidays(rules, 2024, 2026).collect()}
    assert len(got) == cal.expand_holidays(rules, 2024, 2026).count()

    def valid(y, m, d):
        try:
            return D(y, m, d)
        except ValueError:
            return None

    want = set()
    rows = rules.collect()
    day = D(2024, 1, 1)
    while day <= D(2026, 12, 31):
        for r in rows:
            ok = r["in_ativo"] in ("S", "true") and (
                r["in_suspende_prazo"] in ("S", "true") or r["in_suspende_audiencia"] == "S"
            )
            if not ok:
                continue
            y0 = r["dt_ano"] if r["dt_ano"] is not None else day.year
            y1 = (r["dt_ano_final"] or r["dt_ano"]) if r["dt_ano"] is not None else day.year
            s = valid(y0, r["dt_mes"], r["dt_dia"])
            e = valid(y1, r["dt_mes_final"] or r["dt_mes"], r["dt_dia_final"] or r["dt_dia"])
            if s and e and s <= day <= e:
                want.add((day, r["id_orgao_julgador"], r["id_estado"], r["id_municipio"]))
        day += dt.timedelta(days=1)
    assert got == want


def test_holiday_counts_count_rules_not_days(spark, tmp_path):
    sc = Scenario()
    sc.holiday(1, 1)
    sc.holiday(1, 1)
    sc.holiday(20, 12, 2024, dia_f=31)
    sc.holiday(2, 2, 2024, ativo="N")
    folder = sc.write(tmp_path / "cnt")
    got = {r["dt_ano"]: r["n_rules"] for r in cal.holiday_counts(Sources(spark, folder).holiday_rules).collect()}
    assert got == {None: 2, 2024: 1}


def test_scoped_calendar_has_weekends_and_holidays(spark, tmp_path):
    sc = Scenario()
    sc.holiday(29, 1, 2025, muni=MUNI)
    folder = sc.write(tmp_path / "sc")
    src = Sources(spark, folder)
    days = cal.scoped_calendar(src.rooms, src.holiday_rules, D(2025, 1, 27), D(2025, 2, 2))
    got = sorted(r["dia"] for r in days.where(F.col("id_orgao_julgador") == COURT).collect())
    assert got == [D(2025, 1, 29), D(2025, 2, 1), D(2025, 2, 2)]
