"""Run-log monitoring, data-quality checks and audited load jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes
from ..operators import monitor as mon
from ..operators import quality as q
from ..operators.intervals import uncovered
from ..plans.guarded_load import guarded_load as _guarded_load
from ..plans.load import LoadTarget, replace_range_reload as _replace_range, run_load
from ..plans.hearings import ID
from ..plans.pending import daily_load_replay as _replay, stale_pending as _stale_pending
from ..sources.schemas import SOURCE_NAMES
from ..sources.storage import fresh_path, materialize
from ..sources.tables import Sources
from .classification import AS_OF, _run

AS_OF_INSTANT = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).run_log


# ---- run-log monitoring -------------------------------------------------------------
def daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean effective rate of each day's successful runs, last ninety days that have one."""
    return mon.daily_rate(_runs(spark, data_dir), 90)


def rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest minus previous successful rate per version, with the alert level."""
    return mon.rate_drift(_runs(spark, data_dir))


def kpi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green / amber / red bands for each successful run's rate and duration."""
    return mon.kpi_bands(_runs(spark, data_dir))


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed, slow, third-failure-in-a-row and no-run-in-a-day alerts."""
    return mon.run_alerts(_runs(spark, data_dir), AS_OF_INSTANT)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts joined into episodes, with start, end, number of runs and whether they are still open."""
    return mon.alert_episodes(_runs(spark, data_dir), AS_OF_INSTANT, gap_hours=36)


def uncovered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of hearing days that no successful load of a version covered, with the held hearings on them."""
    src = Sources(spark, data_dir)
    first, last = F.date_add(F.to_date("watermark_entrada_dt_audiencia"), 1), F.to_date("watermark_saida_dt_audiencia")
    loads = mon.successes(src.table("load_trail")).select("versao_regra", first.alias("first"), last.alias("last"))
    gaps = uncovered(loads, "versao_regra", "first", "last")
    held = src.hearings.where(F.col("cd_status_audiencia") == codes.HELD).groupBy(F.to_date("dt_inicio").alias("dia")).agg(F.count("*").alias("n"))
    days = gaps.withColumn("dia", F.explode(F.sequence("inicio", "fim"))).join(held, "dia", "left")
    return days.groupBy("versao_regra", "inicio", "fim", "qtd_dias").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("qtd_audiencias"))


def watermark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input-to-output watermark span of each run, flagged over 45 days."""
    return mon.watermark_gaps(_runs(spark, data_dir), 45)


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed volume against the mean of the previous seven successes of the version."""
    return mon.volume_anomaly(_runs(spark, data_dir), 7, 20.0)


def recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from each failure to the next success of its version."""
    return mon.recovery_time(_runs(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty newest runs."""
    return mon.recent_runs(_runs(spark, data_dir), 50)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last success per version and last failure overall."""
    return mon.latest_run(_runs(spark, data_dir))


def integrity_metrics_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: current and previous successful rate, drift and alert, upserted in long form."""
    from ..sources.storage import upsert_metrics

    now = dt.datetime.now(dt.timezone.utc)
    wide = mon.integrity_metrics(_runs(spark, data_dir))
    path = fresh_path(spark, "metrica_integridade")
    long = mon.metrics_long(wide, now)
    upsert_metrics(spark, path, long)
    stored = upsert_metrics(spark, path, long)
    return mon.metrics_wide(stored).select(
        "versao_regra", "id_execucao", "pct_efetiva_atual", "pct_efetiva_anterior", "drift", "alerta"
    )


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics of all successful runs, written anew; stored rows of unknown runs are set aside."""
    runs = _runs(spark, data_dir)
    stored = materialize(mon.metric_history(runs), fresh_path(spark, "historico_metricas"))
    unknown = stored.join(runs.select("id_execucao"), "id_execucao", "left_anti")
    materialize(unknown, fresh_path(spark, "quarentena_metricas"))
    return stored.join(runs.select("id_execucao"), "id_execucao", "left_semi")


def kpi_scorecard(spark: SparkSession, data_dir: str, version: str = "2.0") -> DataFrame:
    """Rate, regression, duration, audit gap and data-loss events of a version, each with its band."""
    run = _run(spark, data_dir)
    both = run.deadlines.join(run.eligible_v1.select(ID), ID, "left_semi")
    audit = both.agg(F.count_if(~F.coalesce(run.closed, F.lit(False))).alias("missing"), F.count("*").alias("total"))
    before = F.col("dt_execucao") < F.lit(AS_OF_INSTANT).cast("timestamp")
    return mon.scorecard(_runs(spark, data_dir).where((F.col("versao_regra") == version) & before), audit)


def stale_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hearings that stay pending for over sixty days of load runs, with their court."""
    return _stale_pending(Sources(spark, data_dir))


def daily_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the daily loads would have published each hearing, and which ones they would have lost."""
    return _replay(Sources(spark, data_dir), "2.0")


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop successful runs older than six months, keep the rest, and write the trimmed log."""
    kept = mon.retention_keep(_runs(spark, data_dir), AS_OF, 6)
    saved = materialize(kept, fresh_path(spark, "trilha_execucao_retida"))
    return saved.select("id_execucao", "status", "dt_execucao")


# ---- data quality -------------------------------------------------------------------
def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the run log's declared constraints; violating rows go to a quarantine table."""
    bad = q.run_log_violations(_runs(spark, data_dir))
    stored = materialize(bad, fresh_path(spark, "quarentena_trilha_execucao"))
    return q.check_constraints(stored)


def source_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose references point nowhere, per reference; NULL references counted apart."""
    s = Sources(spark, data_dir)
    types, events = (s.lookup_domain(domain).select("id") for domain in ("tipo_audiencia", "evento"))
    cases = s.cases.select("id_processo")
    found = [
        q.orphan_counts(s.hearings, {
            "hearing_case": ("id_processo_trf", cases),
            "hearing_room": ("id_sala_fisica", s.rooms.select("id_sala_fisica")),
            "hearing_judge": ("id_pessoa_realizador", s.staff.select("id_usuario")),
            "hearing_type": ("id_tipo_audiencia", types),
        }),
        q.orphan_counts(s.docket_events, {"event_case": ("id_processo", cases), "event_code": ("id_evento", events)}),
        q.orphan_counts(s.expert_exams, {
            "exam_deadline": ("id_proc_parte_exp_ultimo", s.party_deadlines.select("id_processo_parte_expediente")),
        }),
        q.orphan_counts(s.party_deadlines, {
            "deadline_document": ("id_processo_expediente", s.issued_documents.select("id_processo_expediente")),
        }),
    ]
    return reduce(DataFrame.unionByName, found)


def typed_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every source with its schema and flags as booleans, quarantine rows that break its rules, and count."""
    s = Sources(spark, data_dir)
    root = fresh_path(spark, "quarentena_fontes")
    out = None
    for name in SOURCE_NAMES:
        if name in ("run_log", "load_trail", "calendar_rules"):  # written by the loads; the holiday rules again, with a key
            continue
        df = q.normalize_flags(s.table(name), name)
        rejects = materialize(q.typed_load_rejects(df, name), f"{root}/{name}")
        tally = df.select(F.lit(1).alias("r"), F.lit(0).alias("j")).unionByName(
            rejects.select(F.lit(0).alias("r"), F.lit(1).alias("j"))
        )
        counts = tally.agg(F.sum("r").cast("long").alias("rows_read"), F.sum("j").cast("long").alias("rows_rejected"))
        part = counts.select(
            F.lit(name).alias("table_name"), "rows_read", "rows_rejected",
            (F.col("rows_read") - F.col("rows_rejected")).alias("rows_kept"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def population_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, types, period and NULLs of the eligible v2 population."""
    run = _run(spark, data_dir)
    return q.population_profile(run.eligible_v2)


# ---- audited loads --------------------------------------------------------------------
def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily load into a new, empty target: watermark, classify, upsert, log, metrics."""
    target = LoadTarget(spark, fresh_path(spark, "carga"))
    run_load(Sources(spark, data_dir), target, "2.0", AS_OF, origin="CRON")
    return target.dated_fact()


def guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loads into a new target, each checked against the seven before it and published only if it passes."""
    return _guarded_load(_run(spark, data_dir), LoadTarget(spark, fresh_path(spark, "carga")), "2.0", n=7)


def lookback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opt-in load that reclassifies the 45 days before the watermark (new, empty target)."""
    target = LoadTarget(spark, fresh_path(spark, "carga"))
    return run_load(Sources(spark, data_dir), target, "2.0", AS_OF, origin="REPROCESSAMENTO", lookback_days=45)


def replace_range_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, then reset the whole span of version 2.0 by recomputing it."""
    src = Sources(spark, data_dir)
    target = LoadTarget(spark, fresh_path(spark, "carga"))
    run_load(src, target, "2.0", AS_OF)
    return _replace_range(src, target, "2.0", as_of=AS_OF)
