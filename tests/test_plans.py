"""Physical-plan checks: no Python UDF, no pairing without a key, filters reach the scan."""

from __future__ import annotations

import pytest

from sessio.jobs import calendar_jobs, classification, reporting
from sessio.plans.hearings import HearingRun, RunParams
from sessio.sources.tables import Sources

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [classification.classify_hearings_v1, classification.hearing_signal_flags, classification.next_booking,
     calendar_jobs.third_business_day, reporting.diff_versions, reporting.open_exam_panel],
)
def test_no_python_and_no_keyless_pairing(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    for word in BANNED:
        assert word not in plan, word


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_population_filters_reach_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    run = HearingRun(Sources(spark, str(data_root / "sf0.001")), RunParams())
    text = _formatted(run.eligible_v2.select("id_processo_audiencia", "dt_inicio"))
    block = text[text.index("hearings.parquet") - 400:]
    block = block[: block.index("ReadSchema") + 400]
    assert "EqualTo(cd_status_audiencia,F)" in block
    assert "GreaterThanOrEqual(dt_inicio" in block and "LessThan(dt_fim" in block
    assert "dt_marcacao" not in block.split("ReadSchema")[1].splitlines()[0]


def test_signals_read_only_their_own_sources(spark, data_root):
    run = HearingRun(Sources(spark, str(data_root / "sf0.001")), RunParams())
    plan = _formatted(run.window_signals("jurisdiction"))
    assert plan.count("docket_events.parquet") == 1
    for other in ("issued_documents", "party_deadlines", "expert_exams", "hearings"):
        assert f"{other}.parquet" not in plan, other
    assert "docket_events.parquet" not in _formatted(run.window_signals("closing", "exam"))


def test_all_rules_share_one_pass_over_the_docket(spark, data_root):
    run = HearingRun(Sources(spark, str(data_root / "sf0.001")), RunParams())
    assert _formatted(run.docket_days(("jur", "verdict", "verdict473"))).count("docket_events.parquet") == 1
    assert "docket_events.parquet" not in _formatted(run.published_v2)
