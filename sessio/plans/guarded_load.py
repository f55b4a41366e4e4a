"""Loads that are written, checked and only then published.

Each load is one month of classified hearings. All are staged as partitions of one folder; a load that passes is
published by letting the fact table point at its partition, so nothing is written twice, and a load that fails
leaves readers on what they had.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.expressions import ratio_pct
from ..sources.schemas import RUN_LOG_SCHEMA
from ..sources.storage import FACT_STORED_SCHEMA, checkpoint_table
from .hearings import HearingRun
from .load import LoadTarget, fact_rows

CHECKS = ("volume", "sem_limite", "omissao", "efetiva")


def rate_loads(loads: DataFrame, n: int = 7, volume_pct: int = 20, points: float = 5.0) -> DataFrame:
    """Add ``falhas``, the failed checks of each load, and ``publicada``: whether it passed them all.

    ``loads`` has mes, qtd, sem_limite, pct_omissao and pct_efetiva, one row for each month. A load is compared with the
    mean of up to ``n`` loads before it, refused ones included: its volume may be ``volume_pct`` percent off, its
    effective rate ``points`` points, and its share of default decisions may be as much above. Hearings
    without a deadline fail a load by themselves. The first load has nothing to be compared with.
    """
    past = Window.orderBy("mes").rowsBetween(-n, -1)
    total, count = F.sum("qtd").over(past), F.count("*").over(past)
    over = lambda name: F.col(name) - F.avg(name).over(past)
    failed: dict[str, Column] = {
        "volume": 100 * F.abs(F.col("qtd") * count - total) > volume_pct * total, "sem_limite": F.col("sem_limite") > 0,
        "omissao": over("pct_omissao") > points, "efetiva": F.abs(over("pct_efetiva")) > points,
    }
    rated = loads.withColumn("falhas", F.array_compact(F.array(*[F.when(failed[name], name) for name in CHECKS])))
    return rated.withColumn("publicada", F.size("falhas") == 0)


def guarded_load(run: HearingRun, target: LoadTarget, version: str = "2.0", n: int = 7) -> DataFrame:
    """Stage one load for each month of ``run``, publish those that pass, log all, and return their checks."""
    staged = f"{target.root}/_cargas/{uuid.uuid4().hex}"
    now = dt.datetime.now(dt.timezone.utc)
    clock = F.lit(now).cast("timestamp")
    rows = fact_rows(run, version).withColumns({
        "mes": F.date_format("dt_audiencia", "yyyy-MM"), "nro_reprocessamento": F.lit(1), "data_calculo": clock, "data_ult_reprocessamento": clock,
        "id_execucao": F.concat_ws("/", F.lit(staged.rsplit("/", 1)[1]), F.date_format("dt_audiencia", "yyyy-MM")),
    })
    rows.select(FACT_STORED_SCHEMA.names).write.partitionBy("versao_regra", "mes").parquet(staged)
    stored = run.src.spark.read.schema(FACT_STORED_SCHEMA).parquet(staged)

    no_limit = run.anchors.where("limite_3du is null").groupBy(F.date_format("dt_inicio", "yyyy-MM").alias("mes")).agg(F.count("*").alias("sem_limite"))
    effective = F.count_if(F.col("classificacao") == codes.EFETIVA)
    loads = stored.groupBy("mes", "id_execucao").agg(
        F.count("*").alias("qtd"), effective.alias("efetivas"), F.max("dt_audiencia").alias("ate"), F.min("dt_audiencia").alias("de"),
        ratio_pct(F.count_if(F.col("motivo_classificacao") == "default"), F.count("*")).alias("pct_omissao"), ratio_pct(effective, F.count("*")).alias("pct_efetiva"),
    )
    loads = loads.join(no_limit, "mes", "left").withColumn("sem_limite", F.coalesce("sem_limite", F.lit(0)))
    rated = checkpoint_table(rate_loads(loads, n), "rated-loads")

    passed = [(version, r["mes"]) for r in rated.where("publicada").select("mes").collect()]
    if passed:
        target.fact.point_at(staged, passed)
    values = {
        "id_execucao": "id_execucao", "watermark_entrada_dt_audiencia": "de", "watermark_saida_dt_audiencia": "ate",
        "qtd_audiencias_processadas": "qtd", "qtd_classificadas_efetiva": "efetivas",
    }
    log = rated.withColumns({
        **{name: F.col(column) for name, column in values.items()}, "versao_regra": F.lit(version), "dt_execucao": clock, "usuario": F.lit("sessio"), "origem_execucao": F.lit("CRON"),
        "qtd_classificadas_adiada": F.col("qtd") - F.col("efetivas"), "status": F.when(F.col("publicada"), "SUCESSO").otherwise("FALHA"),
        "mensagem_erro": F.when(~F.col("publicada"), F.concat(F.lit("não publicada: "), F.array_join("falhas", ", "))),
    })
    target.runs.append(log.select(*[(F.col(f.name) if f.name in log.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RUN_LOG_SCHEMA]))
    return rated.select("mes", "qtd", "sem_limite", "pct_omissao", "pct_efetiva", "falhas", "publicada")
