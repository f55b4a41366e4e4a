"""Run-log monitoring: rates, drift, alerts, bands, gaps and anomalies.

The run log holds one row per classification run; it is small and its size
does not grow with the data, so windows partitioned only by rule version are
safe here. Runs are ordered by
``dt_execucao`` with ties broken by ``id_execucao`` everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import pct_half_up, ratio_pct, utc_date

OK = "OK"
WARN = "AVISO: Regressão > 2%"
ALERT = "ALERTA: Regressão > 5%"
SUCCESS = "SUCESSO"
FAILURE = "FALHA"
ORDER = ("dt_execucao", "id_execucao")


def _drift_level(diff: Column) -> Column:
    return F.when(diff < -5, ALERT).when(diff < -2, WARN).otherwise(OK)


def _by_version_order() -> Window:
    return Window.partitionBy("versao_regra").orderBy(*ORDER)


def successes(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == SUCCESS)


def daily_rate(runs: DataFrame, days: int = 90) -> DataFrame:
    """Per UTC day of successful runs: run count and the unweighted mean effective rate."""
    s = successes(runs).select(
        utc_date(F.col("dt_execucao")).alias("dia"),
        F.when(
            F.col("qtd_audiencias_processadas") != 0,
            F.col("qtd_classificadas_efetiva").cast("decimal(20,0)")
            / F.col("qtd_audiencias_processadas").cast("decimal(20,0)"),
        ).alias("ratio"),
    )
    g = s.groupBy("dia").agg(F.count(F.lit(1)).alias("qtd_execucoes"), F.avg("ratio").alias("mean_ratio"))
    return g.orderBy(F.col("dia").desc()).limit(days).select(
        "dia", "qtd_execucoes", F.round(F.col("mean_ratio") * 100, 2).cast("decimal(5,2)").alias("pct_media")
    )


def _last_two_successes(runs: DataFrame) -> DataFrame:
    """Per version: latest and previous successful run with their effective and processed hearings."""
    w = Window.partitionBy("versao_regra").orderBy(*[F.col(c).desc() for c in ORDER])
    s = successes(runs).select(
        "versao_regra", "id_execucao", "dt_execucao",
        F.col("qtd_classificadas_efetiva").cast("decimal(10,0)").alias("e"), F.col("qtd_audiencias_processadas").cast("decimal(10,0)").alias("p"),
    )
    s = s.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    cur = s.where("rn = 1").select(
        "versao_regra", F.col("id_execucao").alias("id_atual"), F.col("dt_execucao").alias("dt_atual"),
        F.col("e").alias("e_atual"), F.col("p").alias("p_atual"),
    )
    prev = s.where("rn = 2").select(
        "versao_regra", F.col("id_execucao").alias("id_anterior"), F.col("dt_execucao").alias("dt_anterior"),
        F.col("e").alias("e_anterior"), F.col("p").alias("p_anterior"),
    )
    return cur.join(prev, "versao_regra", "left")


def _drift_parts() -> tuple[Column, Column]:
    """Latest rate minus the previous one as a fraction of whole numbers; NULL when a run processed nothing."""
    e1, p1, e0, p0 = (F.col(c) for c in ("e_atual", "p_atual", "e_anterior", "p_anterior"))
    return e1 * p0 - e0 * p1, p1 * p0


def rate_drift(runs: DataFrame) -> DataFrame:
    """Per version with two or more successes: latest rate minus the previous, with alert level."""
    t = _last_two_successes(runs).where(F.col("id_anterior").isNotNull())
    num, den = _drift_parts()
    return t.select(
        "versao_regra",
        F.col("dt_atual").alias("dt_execucao_atual"),
        ratio_pct(F.col("e_atual"), F.col("p_atual")).alias("pct_efetiva_atual"),
        F.col("dt_anterior").alias("dt_execucao_anterior"),
        ratio_pct(F.col("e_anterior"), F.col("p_anterior")).alias("pct_efetiva_anterior"),
        pct_half_up(num, den, 2, 7).alias("delta_pct"),
        F.when(den != 0, F.when(100 * num < -5 * den, ALERT).when(100 * num < -2 * den, WARN)).alias("_level"),
    ).select("*", F.coalesce("_level", F.lit(OK)).alias("status_alerta")).drop("_level")


def integrity_metrics(runs: DataFrame) -> DataFrame:
    """Per version with a success: current rate, previous rate, rounded drift and alert.

    The drift is rounded before it is compared with the thresholds; a first
    run, or a NULL drift, is 'OK'.
    """
    t = _last_two_successes(runs)
    drift = pct_half_up(*_drift_parts(), 2, 7)
    return t.select(
        "versao_regra",
        F.col("id_atual").alias("id_execucao"),
        pct_half_up(F.col("e_atual"), F.col("p_atual")).alias("pct_efetiva_atual"),
        pct_half_up(F.col("e_anterior"), F.col("p_anterior")).alias("pct_efetiva_anterior"),
        drift.cast("decimal(5,2)").alias("drift"),
        _drift_level(drift).alias("alerta"),
    )


METRIC_NAMES = ("pct_efetiva_atual", "pct_efetiva_anterior", "drift")


def metrics_long(wide: DataFrame, computed_at: dt.datetime) -> DataFrame:
    """Wide integrity metrics → one row per (run, metric), as the metrics table stores them."""
    long = wide.unpivot(
        ["versao_regra", "id_execucao", "alerta"], list(METRIC_NAMES), "tipo_metrica", "valor"
    )
    return long.select(
        "id_execucao", "versao_regra", "tipo_metrica",
        F.col("valor").cast("decimal(12,2)").alias("valor_numerico"),
        F.col("alerta").alias("valor_texto"),
        (F.col("alerta") != OK).alias("alerta"),
        F.lit(computed_at).cast("timestamp").alias("dt_calculo"),
    )


def metrics_wide(long: DataFrame) -> DataFrame:
    """Latest run's metrics per version, back in wide form."""
    w = Window.partitionBy("versao_regra")
    latest = long.withColumn("last_calc", F.max("dt_calculo").over(w)).where(F.col("dt_calculo") == F.col("last_calc"))
    return latest.groupBy("versao_regra", "id_execucao").agg(
        *[F.max(F.when(F.col("tipo_metrica") == m, F.col("valor_numerico"))).cast("decimal(5,2)").alias(m) for m in METRIC_NAMES],
        F.max("valor_texto").alias("alerta"),
    )


def _band(value: Column, red: Column, amber: Column) -> Column:
    return F.when(value.isNull(), F.lit(None)).when(red, "vermelho").when(amber, "amarelo").otherwise("verde")


def kpi_bands(runs: DataFrame) -> DataFrame:
    """Rate and duration bands of each successful run."""
    s = successes(runs)
    pct = ratio_pct(F.col("qtd_classificadas_efetiva"), F.col("qtd_audiencias_processadas"))
    ms = F.col("duracao_ms")
    return s.select(
        "id_execucao",
        pct.alias("pct_efetiva"),
        _band(pct, (pct < 80) | (pct > 98), (pct < 83) | (pct > 97)).alias("faixa_taxa"),
        (ms / 60000.0).alias("duracao_min"),
        _band(ms, ms > 3_600_000, ms > 3_000_000).alias("faixa_duracao"),
    )


#: What to do about each stored metric when it raises an alert.
ADVICE = {
    "pct_efetiva": "Conferir sinais e regras da execução: taxa fora da faixa esperada",
    "regressao": "Comparar com a execução anterior e investigar as audiências que mudaram",
    "duracao_min": "Verificar volume e recursos da carga",
    "salto_watermark": "Reprocessar o intervalo saltado: audiências podem ter ficado de fora",
}


def metric_history(runs: DataFrame) -> DataFrame:
    """Four metrics of every successful run, each with its alert, threshold and advice.

    pct_efetiva should lie in 80 to 98, regressao (change from the version's previous success) not below -5,
    duracao_min not above 60 and salto_watermark (days between input and output watermark) not above 45.
    """
    e, p = (F.col(c).cast("decimal(10,0)") for c in ("qtd_classificadas_efetiva", "qtd_audiencias_processadas"))
    s = successes(runs).withColumns({"e_atual": e, "p_atual": p})
    s = s.withColumns({f"{c}_anterior": F.lag(f"{c}_atual").over(_by_version_order()) for c in "ep"})
    now_e, now_p = F.col("e_atual"), F.col("p_atual")
    span = F.timestamp_diff("MICROSECOND", F.col("watermark_entrada_dt_audiencia"), F.col("watermark_saida_dt_audiencia"))
    drift = pct_half_up(*_drift_parts(), 2, 12)
    too_high = F.coalesce((now_p != 0) & (100 * now_e > 98 * now_p), F.lit(False))
    metrics = {
        "pct_efetiva": (pct_half_up(now_e, now_p, 2, 12), too_high | ((now_p != 0) & (100 * now_e < 80 * now_p)), F.when(too_high, 98).otherwise(80)),
        "regressao": (drift, drift < -5, F.lit(-5)),
        "duracao_min": (pct_half_up(F.col("duracao_ms"), F.lit(6_000_000), 2, 12), F.col("duracao_ms") > 3_600_000, F.lit(60)),
        "salto_watermark": (pct_half_up(span, F.lit(8_640_000_000_000), 2, 12), span > 45 * 86_400_000_000, F.lit(45)),
    }
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("tipo_metrica"), value.cast("decimal(12,2)").alias("valor"), F.coalesce(alert, F.lit(False)).alias("alerta"),
            limit.cast("decimal(5,2)").alias("limiar_alerta"), F.when(alert, ADVICE[name]).alias("recomendacao"),
        )
        for name, (value, alert, limit) in metrics.items()
    ])
    return s.select("id_execucao", F.explode(rows).alias("m")).select("id_execucao", "m.*")


def scorecard(runs: DataFrame, audit: DataFrame) -> DataFrame:
    """Five indicators of one version's ``runs`` with their bands: indicador, valor, faixa.

    ``audit`` is one row with ``missing`` and ``total``: hearings of both rule versions that the newer one
    left out, and all of them. Every indicator has a row, with a null value where there is none.
    """
    names = ("e_atual", "p_atual", "e_anterior", "p_anterior")
    last = _last_two_successes(runs).agg(*[F.max(c).alias(c) for c in names])
    latest = successes(runs).agg(F.max_by("duracao_ms", F.struct(*ORDER)).alias("ms"))
    num, den = _drift_parts()
    # A quotient of whole numbers, so that a change of exactly five points is not taken for more.
    found = last.join(latest).select(
        ratio_pct(F.col("e_atual"), F.col("p_atual")).alias("pct_efetiva"), ratio_pct(-num, den).alias("regressao"),
        (F.col("ms") / 60000.0).alias("duracao_min"),
    )
    found = found.unpivot([], found.columns, "indicador", "valor")
    for name, value in {
        "auditoria": audit.select(ratio_pct(F.col("missing"), F.col("total"))),
        "perda_dados": watermark_gaps(runs).agg(F.count_if("alerta").cast("double")),
    }.items():
        found = found.unionByName(value.toDF("valor").withColumn("indicador", F.lit(name)))
    v = F.col("valor")
    bands = {
        "pct_efetiva": ((v < 80) | (v > 98), (v < 83) | (v > 97)), "regressao": (v > 5, v > 2), "duracao_min": (v > 60, v > 50),
        "auditoria": (v > 1, v > 0.5), "perda_dados": (v >= 2, v >= 1),
    }
    band = F.coalesce(*[F.when(F.col("indicador") == name, _band(v, red, amber)) for name, (red, amber) in bands.items()])
    return found.withColumn("faixa", band)


def run_alerts(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Failed runs, runs over an hour, third failure in a row, and no run in the last day."""
    cutoff = F.lit(as_of).cast("timestamp")
    r = runs.where(F.col("dt_execucao") <= cutoff)
    w = _by_version_order()
    r = r.withColumn("prev1", F.lag("status", 1).over(w)).withColumn("prev2", F.lag("status", 2).over(w))
    cols = ["id_execucao", "versao_regra", "dt_execucao"]
    failed = r.where(F.col("status") == FAILURE).select(F.lit("FALHA").alias("alerta"), *cols)
    slow = r.where(F.col("duracao_ms") > 3_600_000).select(F.lit("DURACAO").alias("alerta"), *cols)
    third = r.where(
        (F.col("status") == FAILURE) & (F.col("prev1") == FAILURE) & (F.col("prev2") == FAILURE)
    ).select(F.lit("TERCEIRA_FALHA").alias("alerta"), *cols)
    day_before = F.lit(as_of - dt.timedelta(hours=24)).cast("timestamp")
    silent = r.agg(
        F.max("dt_execucao").alias("dt_execucao"),
        F.count(F.when(F.col("dt_execucao") >= day_before, 1)).alias("recent"),
    ).where(F.col("recent") == 0).select(
        F.lit("SEM_EXECUCAO").alias("alerta"), F.lit(None).cast("string").alias("id_execucao"),
        F.lit(None).cast("string").alias("versao_regra"), "dt_execucao",
    )
    return failed.unionByName(slow).unionByName(third).unionByName(silent)


#: Alert of each stored metric that can raise one for a run.
METRIC_ALERTS = {"regressao": "REGRESSAO", "salto_watermark": "SALTO_WATERMARK"}


def alert_episodes(runs: DataFrame, as_of: dt.datetime, gap_hours: int = 36) -> DataFrame:
    """Alerts of one kind and rule version joined into episodes, with their runs and whether they go on.

    An alert belongs to the episode before it if it comes at most ``gap_hours`` later; runs without the alert don't
    end one. An episode is open if its last alert is no longer ago than that. Runs after ``as_of`` are ignored.
    """
    known = runs.where(F.col("dt_execucao") <= F.lit(as_of).cast("timestamp"))
    raised = run_alerts(known, as_of).where("id_execucao is not null").select("alerta", "id_execucao", "versao_regra", "dt_execucao")
    kinds = F.create_map(*[F.lit(x) for pair in METRIC_ALERTS.items() for x in pair])
    metrics = metric_history(known).where("alerta").select(F.try_element_at(kinds, F.col("tipo_metrica")).alias("alerta"), "id_execucao").where("alerta is not null")
    raised = raised.unionByName(metrics.join(known.select("id_execucao", "versao_regra", "dt_execucao"), "id_execucao"))
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    episode = F.session_window("dt_execucao", f"{gap_hours} hours")
    found = raised.groupBy("alerta", "versao_regra", episode).agg(F.min("dt_execucao").alias("inicio"), F.max("dt_execucao").alias("fim"), F.count_distinct("id_execucao").alias("qtd_execucoes"))
    return found.select("alerta", "versao_regra", "inicio", "fim", "qtd_execucoes", (F.col("fim") + gap >= F.lit(as_of).cast("timestamp")).alias("aberto"))


def _minutes_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(60_000_000.0)


def watermark_gaps(runs: DataFrame, days: int = 45) -> DataFrame:
    """Span between input and output watermarks, in days, flagged over ``days``."""
    r = runs.where(
        F.col("watermark_entrada_dt_audiencia").isNotNull() & F.col("watermark_saida_dt_audiencia").isNotNull()
    )
    span = F.timestamp_diff(
        "MICROSECOND", F.col("watermark_entrada_dt_audiencia"), F.col("watermark_saida_dt_audiencia")
    ) / F.lit(86_400_000_000.0)
    return r.select("id_execucao", "dt_execucao", span.alias("dias"), (span > days).alias("alerta"))


def volume_anomaly(runs: DataFrame, n: int = 7, pct: float = 20.0) -> DataFrame:
    """Processed volume against the mean of the previous ``n`` successes of the version."""
    s = successes(runs)
    w = _by_version_order().rowsBetween(-n, -1)
    s = s.withColumn("media", F.avg(F.col("qtd_audiencias_processadas").cast("double")).over(w))
    proc = F.col("qtd_audiencias_processadas").cast("double")
    dev = F.when((F.col("media") != 0) & proc.isNotNull(), F.lit(100.0) * (proc - F.col("media")) / F.col("media"))
    return s.select(
        "id_execucao", "versao_regra", "media", dev.alias("desvio_pct"),
        F.coalesce(F.abs(dev) > pct, F.lit(False)).alias("alerta"),
    )


def recovery_time(runs: DataFrame) -> DataFrame:
    """Minutes from each failed run to the next successful run of its version."""
    w = Window.partitionBy("versao_regra").orderBy(*[F.col(c).desc() for c in ORDER]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nxt = F.min(F.when(F.col("status") == SUCCESS, F.struct("dt_execucao", "id_execucao"))).over(w)
    r = runs.withColumn("rec", nxt).where(F.col("status") == FAILURE)
    return r.select(
        "id_execucao", "versao_regra", F.col("rec.id_execucao").alias("id_recuperacao"),
        _minutes_between(F.col("dt_execucao"), F.col("rec.dt_execucao")).alias("minutos"),
    )


def recent_runs(runs: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest runs with effective rate and row-count change."""
    return runs.orderBy(F.col("dt_execucao").desc(), F.col("id_execucao").desc()).limit(n).select(
        "id_execucao", "versao_regra", "dt_execucao", "status", "qtd_audiencias_processadas",
        pct_half_up(F.col("qtd_classificadas_efetiva"), F.col("qtd_audiencias_processadas")).alias("pct_efetiva"),
        "duracao_ms",
        (F.col("qtd_audiencias_depois") - F.col("qtd_audiencias_antes")).alias("delta_registros"),
    )


def latest_run(runs: DataFrame) -> DataFrame:
    """Last success per version, and the last failure of any version."""
    last = F.max(F.struct(*ORDER))
    ok = successes(runs).groupBy("versao_regra").agg(last.alias("r")).select(
        F.lit("ultimo_sucesso").alias("tipo"), "versao_regra", F.col("r.id_execucao").alias("id_execucao"),
        F.col("r.dt_execucao").alias("dt_execucao"),
    )
    bad = runs.where(F.col("status") == FAILURE).agg(last.alias("r")).where(F.col("r").isNotNull()).select(
        F.lit("ultima_falha").alias("tipo"), F.lit(None).cast("string").alias("versao_regra"),
        F.col("r.id_execucao").alias("id_execucao"), F.col("r.dt_execucao").alias("dt_execucao"),
    )
    return ok.unionByName(bad)


def retention_keep(runs: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Rows kept by the retention policy: drop only successes older than ``months`` (UTC)."""
    cutoff_date = F.add_months(F.lit(as_of), -months)
    old = utc_date(F.col("dt_execucao")) < cutoff_date
    drop = F.coalesce((F.col("status") == SUCCESS) & old, F.lit(False))
    return runs.where(~drop)
