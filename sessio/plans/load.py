"""Audited loads of the classified fact: incremental, look-back and range reload.

A load is a short driver function around a few Spark actions: read the
watermark (one aggregate row), classify newer hearings, upsert the fact,
append one run-log row (also on failure) and refresh the integrity metrics.
There is no multi-table transaction, so the fact is written first and the log
last; a retry with the same run id is harmless (the upsert recognises rows it
already wrote, and a logged success short-circuits the retry).
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes
from ..operators.monitor import integrity_metrics, metrics_long, metrics_wide
from ..operators.rules import signal_hash
from ..sources.schemas import FACT_COLUMNS, FLAG_COLUMNS
from ..sources.storage import FactTable, RunLog, checkpoint_table, run_row, upsert_metrics
from ..sources.tables import Sources
from .hearings import ID, HearingRun, RunParams, fact_flag_columns

EMPTY_WATERMARK = dt.datetime(2000, 1, 1)


def fact_rows(run: HearingRun, version: str) -> DataFrame:
    """Published hearings of a run as fact rows (classification, reason, nine flags, hash).

    The hearing time and type ride along for the watermark, range reloads and reports.
    """
    pub = run.decided.where(run.closed).select(
        ID, F.col("dt_inicio").alias("dt_audiencia"), "status", "regra", "id_tipo_audiencia", *fact_flag_columns()
    )
    return pub.select(
        ID,
        F.lit(version).alias("versao_regra"),
        F.col("status").alias("classificacao"),
        F.col("regra").alias("motivo_classificacao"),
        *FLAG_COLUMNS,
        signal_hash(FLAG_COLUMNS).alias("hash_condicoes_sinal"),
        "dt_audiencia",
        "id_tipo_audiencia",
    )


def high_watermark(published: DataFrame, time_col: str = "dt_audiencia", status_col: str = "status") -> DataFrame:
    """One row: latest hearing time already published (status not 'Programada'), or 2000-01-01."""
    return published.agg(
        F.coalesce(
            F.max(F.when(F.col(status_col) != codes.PROGRAMADA, F.col(time_col))),
            F.lit(EMPTY_WATERMARK).cast("timestamp_ntz"),
        ).alias("watermark")
    )


@dataclass
class LoadTarget:
    """Folder holding the fact table, the run log and the metrics of one deployment."""

    spark: SparkSession
    root: str

    @property
    def fact(self) -> FactTable:
        return FactTable(self.spark, f"{self.root}/fato_audiencia_classificada")

    @property
    def runs(self) -> RunLog:
        return RunLog(self.spark, f"{self.root}/trilha_execucao")

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/metrica_integridade"

    def fact_view(self) -> DataFrame:
        return self.fact.read().select(*FACT_COLUMNS)

    def dated_fact(self) -> DataFrame:
        """The fact with the time of each hearing and the run that last wrote its row."""
        key, version, *others = FACT_COLUMNS
        return self.fact.read().select(key, version, "dt_audiencia", *others, "id_execucao")


def _watermark_of(target: LoadTarget, version: str) -> dt.datetime:
    fact = target.fact.read().where(F.col("versao_regra") == version)
    wm = high_watermark(fact, status_col="classificacao").first()[0]
    return wm


def refresh_metrics(target: LoadTarget, now: dt.datetime) -> DataFrame:
    """Recompute per-version integrity metrics from the run log and upsert them (long form)."""
    wide = integrity_metrics(target.runs.read())
    long = metrics_long(wide, now)
    stored = upsert_metrics(target.spark, target.metrics_path, long)
    return metrics_wide(stored)


def run_load(
    src: Sources,
    target: LoadTarget,
    version: str = "2.0",
    as_of: dt.date = dt.date(2026, 1, 10),
    run_id: str | None = None,
    user: str = "sessio",
    origin: str | None = None,
    lookback_days: int | None = None,
    params: RunParams | None = None,
) -> DataFrame:
    """Watermark → classify → upsert → log → metrics. Returns the fact after the run.

    ``lookback_days`` moves the watermark back so hearings skipped by the
    same-day watermark are reclassified (origin 'REPROCESSAMENTO').
    """
    spark = target.spark
    run_id = run_id or str(uuid.uuid4())
    origin = origin or ("REPROCESSAMENTO" if lookback_days else "CRON")
    if target.runs.has_success(run_id):
        return target.fact_view()
    started = time.monotonic()
    now = dt.datetime.now(dt.timezone.utc)
    wm_in = None
    try:
        wm_in = _watermark_of(target, version)
        wm = wm_in - dt.timedelta(days=lookback_days) if lookback_days else wm_in
        p = (params or RunParams()).with_(watermark=wm, as_of=as_of)
        run = HearingRun(src, p)
        rows = checkpoint_table(fact_rows(run, version), "fact-updates")
        current = target.fact.read().where(F.col("versao_regra") == version)
        before = current.count()
        # Everything the log needs is known before the fact changes, so only a load that was published is logged as one.
        stats = rows.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("classificacao") == codes.EFETIVA).alias("e"),
            F.count_if(F.col("classificacao") == codes.ADIADA).alias("a"), F.max("dt_audiencia").alias("last"),
        ).first()
        after = before + rows.join(current.select(ID), ID, "left_anti").count()
        log = dict(
            status="SUCESSO", qtd_audiencias_processadas=stats["n"], qtd_classificadas_efetiva=stats["e"],
            qtd_classificadas_adiada=stats["a"], watermark_saida_dt_audiencia=max(wm_in, stats["last"] or wm_in),
            qtd_audiencias_antes=before, qtd_audiencias_depois=after,
        )
        target.fact.upsert(rows, run_id, now)
        error = None
    except Exception as exc:
        log = dict(status="FALHA", mensagem_erro=str(exc))
        error = exc
    target.runs.append(
        run_row(
            spark, id_execucao=run_id, versao_regra=version, dt_execucao=now, usuario=user,
            origem_execucao=origin, watermark_entrada_dt_audiencia=wm_in,
            duracao_ms=int((time.monotonic() - started) * 1000),
            reprocessa_apos_dias=lookback_days, **log,
        )
    )
    if error is not None:
        raise error
    refresh_metrics(target, now)
    return target.fact_view()


def replace_range_reload(
    src: Sources,
    target: LoadTarget,
    version: str = "2.0",
    first: dt.date | None = None,
    last: dt.date | None = None,
    as_of: dt.date = dt.date(2026, 1, 10),
    run_id: str | None = None,
) -> DataFrame:
    """Replace the version's rows whose hearing starts in [first, last] by a fresh classification.

    A missing bound is open, so without bounds this is the full reset. Applying it twice gives the same
    rows.
    """
    run_id = run_id or str(uuid.uuid4())
    run = HearingRun(src, RunParams(as_of=as_of))
    rows = checkpoint_table(fact_rows(run, version), "fact-updates")
    target.fact.replace_range(version, first, last, rows, run_id, dt.datetime.now(dt.timezone.utc))
    return target.fact_view()
