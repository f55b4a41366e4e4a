"""Keyed upserts, audited loads, range reloads and the streaming load, on sample tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessio.plans.load import LoadTarget, fact_rows, replace_range_reload, run_load
from sessio.plans.hearings import HearingRun, RunParams
from sessio.sources.storage import DuplicateKeyError, FactTable, RunLog, run_row
from sessio.sources.tables import Sources
from sessio.streaming import stream_load
from sessio.streaming.stream_load import StreamLoad

NOW = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def _published(spark, folder, **kw):
    return HearingRun(Sources(spark, folder), RunParams(**kw)).published_v2


def test_upsert_twice_counts_two_and_retry_is_harmless(spark, small, tmp_path):
    rows = fact_rows(HearingRun(Sources(spark, small), RunParams()), "2.0").cache()
    table = FactTable(spark, str(tmp_path / "fact"))
    table.upsert(rows, "run-a", NOW)
    table.upsert(rows, "run-a", NOW)
    assert {r[0] for r in table.read().select("nro_reprocessamento").distinct().collect()} == {1}
    table.upsert(rows, "run-b", NOW)
    got = table.read()
    assert got.count() == rows.count()
    assert {r[0] for r in got.select("nro_reprocessamento").distinct().collect()} == {2}
    assert got.groupBy("id_processo_audiencia", "versao_regra").count().where("count > 1").count() == 0
    table.upsert(rows.withColumn("versao_regra", F.lit("2.1")), "run-c", NOW)
    assert table.read().count() == 2 * rows.count()


def test_duplicate_update_keys_are_rejected(spark, small, tmp_path):
    rows = fact_rows(HearingRun(Sources(spark, small), RunParams()), "2.0")
    table = FactTable(spark, str(tmp_path / "fact"))
    with pytest.raises(DuplicateKeyError):
        table.upsert(rows.unionByName(rows.limit(1)), "run-a", NOW)
    assert not table.exists()


def test_incremental_load_then_lookback(spark, small, tmp_path):
    src = Sources(spark, small)
    target = LoadTarget(spark, str(tmp_path / "target"))
    first = run_load(src, target, "2.0", dt.date(2026, 1, 10), run_id="run-1")
    published = _published(spark, small)
    assert first.count() == published.count()
    assert {r[0] for r in first.select("nro_reprocessamento").distinct().collect()} == {1}
    # A retry with the same run id changes nothing.
    again = run_load(src, target, "2.0", dt.date(2026, 1, 10), run_id="run-1")
    assert {r[0] for r in again.select("nro_reprocessamento").distinct().collect()} == {1}
    # A second daily run: nothing starts after the watermark day, so nothing changes.
    second = run_load(src, target, "2.0", dt.date(2026, 1, 10), run_id="run-2")
    assert {r[0] for r in second.select("nro_reprocessamento").distinct().collect()} == {1}
    # The look-back run reclassifies the trailing 45 days.
    back = run_load(src, target, "2.0", dt.date(2026, 1, 10), run_id="run-3", origin="REPROCESSAMENTO", lookback_days=45)
    raised = back.where(F.col("nro_reprocessamento") == 2).count()
    assert raised > 0 and back.count() == published.count()
    log = target.runs.read()
    assert log.count() == 3 and log.where(F.col("status") != "SUCESSO").count() == 0
    assert {r[0] for r in log.select("origem_execucao").distinct().collect()} == {"CRON", "REPROCESSAMENTO"}


def test_failed_load_is_logged_and_leaves_target(spark, small, tmp_path):
    target = LoadTarget(spark, str(tmp_path / "target"))
    with pytest.raises(Exception):
        run_load(Sources(spark, str(tmp_path / "missing")), target, "2.0", dt.date(2026, 1, 10), run_id="bad")
    log = target.runs.read().collect()
    assert [(r["id_execucao"], r["status"]) for r in log] == [("bad", "FALHA")]
    assert not target.fact.exists()


def test_replace_range_is_idempotent(spark, small, tmp_path):
    src = Sources(spark, small)
    target = LoadTarget(spark, str(tmp_path / "target"))
    run_load(src, target, "2.0", dt.date(2026, 1, 10), run_id="run-1")
    run_load(src, target, "2.0", dt.date(2026, 1, 10), run_id="run-2", lookback_days=30)
    cols = ["id_processo_audiencia", "classificacao", "motivo_classificacao", "nro_reprocessamento"]
    once = replace_range_reload(src, target, "2.0", dt.date(2025, 6, 1), dt.date(2025, 6, 30), run_id="r1")
    once_rows = sorted(map(tuple, once.select(cols).collect()))
    twice = replace_range_reload(src, target, "2.0", dt.date(2025, 6, 1), dt.date(2025, 6, 30), run_id="r2")
    assert once_rows == sorted(map(tuple, twice.select(cols).collect()))
    full = replace_range_reload(src, target, "2.0", run_id="r3")
    assert {r[0] for r in full.select("nro_reprocessamento").distinct().collect()} == {1}
    assert full.count() == _published(spark, small).count()


def test_stream_equals_batch(spark, small, tmp_path):
    load = StreamLoad(spark, small, str(tmp_path / "stream"))
    got = load.run()
    want = _published(spark, small).select("id_processo_audiencia", "status", "regra", "limite_3du")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # A restart from the checkpoint finds no new input and leaves the result as it was.
    assert sorted(map(tuple, load.run().collect())) == sorted(map(tuple, want.collect()))
    held = HearingRun(Sources(spark, small), RunParams()).held_back.count()
    assert load.pending().where("motivo is not null").count() == held


def test_stream_stopped_while_it_writes_pending_hearings_loses_none(spark, small, tmp_path, monkeypatch):
    root = str(tmp_path / "stopped")
    StreamLoad(spark, small, root, dt.date(2025, 6, 30)).run()
    waiting = {r[0] for r in StreamLoad(spark, small, root).pending().select("id_processo_audiencia").collect()}

    def stop(df, path):
        df.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/99999999999999999999")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(stream_load, "replace_table", stop)
        with pytest.raises(KeyboardInterrupt):
            StreamLoad(spark, small, root).run()
    assert {r[0] for r in StreamLoad(spark, small, root).pending().select("id_processo_audiencia").collect()} == waiting
    got = StreamLoad(spark, small, root).run()
    want = _published(spark, small).select("id_processo_audiencia", "status", "regra", "limite_3du")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_restarted_at_a_later_date_equals_that_dates_batch(spark, small, tmp_path):
    root = str(tmp_path / "later")
    StreamLoad(spark, small, root, dt.date(2025, 6, 30)).run()
    got = StreamLoad(spark, small, root, dt.date(2026, 1, 10)).run()
    assert got.count() == _published(spark, small).count()


def test_reset_at_an_earlier_date_leaves_that_dates_rows(spark, small, tmp_path):
    src = Sources(spark, small)
    target = LoadTarget(spark, str(tmp_path / "reset"))
    run_load(src, target, "2.0", dt.date(2026, 1, 10))
    earlier = HearingRun(src, RunParams(as_of=dt.date(2025, 6, 30)))
    after = replace_range_reload(src, target, "2.0", as_of=dt.date(2025, 6, 30))
    assert after.count() == fact_rows(earlier, "2.0").count()


def test_success_follows_a_failure_of_the_same_run(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    for status in ("FALHA", "SUCESSO", "SUCESSO", "FALHA"):
        log.append(run_row(spark, id_execucao="x", versao_regra="2.0", status=status, mensagem_erro="e" * 5000))
    assert sorted(r["status"] for r in log.read().collect()) == ["FALHA", "SUCESSO"] and log.has_success("x")
